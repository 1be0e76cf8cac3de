"""Tables that micro-batches keep current by writing new versions.

A batch writes under its own number and reads only earlier numbers.  Stopped
at any point and repeated, it finds the same table and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fluxline.session import path_exists, remove_folder


def newest_parts(spark: SparkSession, path: str, schema: StructType, part: str, before: int | None = None) -> DataFrame:
    """Each part's newest version (a part is one value of ``part``), of those written by batches before ``before``."""
    versions = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    newest = versions.groupBy(part).agg(F.max("batch").alias("batch"))
    return versions.join(newest, [part, "batch"]).drop("batch")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the write into ``folder`` was committed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the committed ``batch=<number>`` folders in ``folder``, ascending."""
    if not path_exists(spark, folder):
        return []
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)]
    numbers = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
    return [n for n in numbers if is_complete(spark, f"{folder}/batch={n}")]


class SmallVersions:
    """Whole versions of a small table, one folder a batch.

    Readers open the newest complete version while the next one is written.
    Of the versions written through this object, all but the newest ``keep``
    are removed again; it touches no others.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 16):
        self.spark, self.folder, self.keep, self.written = spark, folder, keep, []

    def newest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or the newest of a batch before ``before``; None if there is none."""
        numbers = [n for n in complete_versions(self.spark, self.folder) if before is None or n < before]
        return self.spark.read.parquet(f"{self.folder}/batch={numbers[-1]}") if numbers else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self.written = [p for p in self.written if p != path] + [path]
        while len(self.written) > self.keep:
            remove_folder(self.spark, self.written.pop(0))
