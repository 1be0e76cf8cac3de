"""An append-only history filed by day, whose many small files are merged now and then.

Appends and merges are numbered.  A merge takes in all appends up to its own
number and rewrites only the days that these touch.  Its number is thus all a
reader needs to find every row once: each day's newest merged files, and the
appends behind the last merge.  Writes that never finished are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fluxline.session import remove_folder
from fluxline.streaming.versions import complete_versions

DAY = "arrival_day"


def by_day(values: dict) -> Column:
    """The value that a dictionary gives for each row's day."""
    return F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), F.col(DAY))


class FiledHistory:
    """The history under ``folder``, with rows of ``schema`` and their ``arrival_day``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, rows_per_file: int = 5_000_000):
        self.spark, self.folder, self.rows_per_file = spark, folder, rows_per_file
        self.schema = StructType([*schema.fields, StructField(DAY, DateType()), StructField("batch", LongType())])
        self.made: set[str] = set()
        self.merges: dict = {}

    def _scan(self, kind: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{kind}").select("*", F.col("_metadata.file_path").alias("file"))

    def append(self, rows: DataFrame, number: int) -> None:
        """File rows under append ``number``, counted from 1; repeating a stopped append replaces it."""
        path = f"{self.folder}/appended/batch={number}"
        rows.write.mode("overwrite").partitionBy(DAY).parquet(path)
        self.made.add(path)

    def read(self) -> DataFrame:
        """Every row once, with its ``file``."""
        merged, appended = (complete_versions(self.spark, f"{self.folder}/{kind}") for kind in ("merged", "appended"))
        last = max(merged, default=0)
        parts = []
        if merged:
            rows = self._scan("merged").where(F.col("batch").isin(merged))
            newest = rows.groupBy(DAY).agg(F.max("batch").alias("batch")).collect()
            # A condition on the folders alone: outdated files aren't even opened.
            parts.append(rows.where(F.col("batch") == by_day({r[DAY]: r.batch for r in newest})) if newest else rows)
        new = [n for n in appended if n > last]
        if new or not parts:
            parts.append(self._scan("appended").where(F.col("batch").isin(new)))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def merge(self) -> None:
        """Merge the files of every day that has new appends, then remove what no reader needs any more.

        A day gets one file for every ``rows_per_file`` rows, and never more than it had.  Files that this merge
        replaces stay until the next one, for readers that have them open.
        Only folders that this object wrote are removed.
        """
        merged, appended = (complete_versions(self.spark, f"{self.folder}/{kind}") for kind in ("merged", "appended"))
        last = max(merged, default=0)
        upto = max(appended, default=0)
        if upto <= last:
            return
        rows = self.read()
        days = rows.groupBy(DAY).agg(
            F.count("*").alias("rows"), F.count_distinct("file").alias("files"), F.max("batch").alias("newest"),
            F.max(F.contains("file", F.lit("/appended/"))).alias("touched"),
        ).where("touched").collect()
        if days:
            files = {d[DAY]: min(d.files, math.ceil(d.rows / self.rows_per_file)) for d in days}
            spread = F.pmod(F.xxhash64(*[f.name for f in self.schema.fields[:2]]), by_day(files))
            path = f"{self.folder}/merged/batch={upto}"
            kept = rows.where(F.col(DAY).isin(list(files))).drop("batch", "file")
            kept.repartition(F.col(DAY), spread).write.mode("overwrite").partitionBy(DAY).parquet(path)
            for day in files:
                self.merges.setdefault(day, []).append(upto)
        for day, numbers in self.merges.items():
            # The newest merge that readers of before may have open stays, like all after it.
            while len(numbers) > 1 and numbers[1] <= last:
                remove_folder(self.spark, f"{self.folder}/merged/batch={numbers.pop(0)}/{DAY}={day}")
        for number in appended:
            path = f"{self.folder}/appended/batch={number}"
            if number <= last and path in self.made:
                remove_folder(self.spark, path)
                self.made.remove(path)
