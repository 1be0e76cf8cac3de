"""Helpers shared by the text operators."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.session import fresh_folder, ship_library

# A table is broadcast only when it has at most this many rows and bytes of text.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 8_000_000

# Bytes in one Arrow batch on its way to a Python worker.
BATCH_BYTES = 4_000_000

# White space and words as this package counts them: ASCII white space parts words.
WORD = r"[^\x20\x09-\x0D]+"
GAP = re.compile(rb"[\x20\x09-\x0D]")

# A join key with more than one in HOT_KEYS of all rows is dealt over LANES tasks.
HOT_KEYS = 1000
LANES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, text_column: str) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is within the limits.

    Otherwise the join shuffles, and adaptive execution splits hot keys.
    """
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES else df


def prepare_workers(spark: SparkSession) -> None:
    """Send this library along to Python workers, and bound the batches of text they get.

    A batch exists several times at once: in the JVM, in Arrow and as Python
    objects.
    """
    ship_library()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package's functions sent along to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[list[list]]:
    """The batches' columns as Python lists, at most ``rows`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(at, rows).columns]


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for its later tasks."""
    kept = sys.modules.setdefault("fluxline_worker_cache", types.ModuleType("fluxline_worker_cache"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def word_pieces(text: bytes | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, cut into lists of about ``size`` bytes of text."""
    text, start = text or b"", 0
    while start < len(text):
        gap = GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def spread_join(rows: DataFrame, found: DataFrame, key: str, counts: DataFrame, deal: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to the one row of ``found`` for their ``key``, hot keys in many tasks.

    ``counts`` holds ``key`` and ``n``, the rows it has.  A key with more than
    one in HOT_KEYS of all rows is hot, so there are fewer hot keys than that
    and they can always be broadcast.  Their rows are dealt over LANES tasks by
    the column ``deal``, and each lane gets its copy of the found row.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("n") * HOT_KEYS > total).select(key, F.lit(True).alias("_hot")))
    lane = F.when(F.col("_hot"), F.pmod(F.xxhash64(deal), F.lit(LANES)).cast("int")).otherwise(0)
    lanes = F.explode(F.sequence(F.lit(0), F.when(F.col("_hot"), LANES - 1).otherwise(0)))
    dealt = rows.join(hot, key, "left").withColumn("_lane", lane).drop("_hot")
    copied = found.join(hot, key, "left").withColumn("_lane", lanes).drop("_hot")
    return dealt.join(copied, [key, "_lane"], how).drop("_lane")
