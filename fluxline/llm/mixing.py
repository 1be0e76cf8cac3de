"""Mixing sources to target weights by repeating whole documents.

A source's repetition rate is its target size over its size.  Each document is
emitted floor(rate) times, and once more if a number hashed from its id falls
below the fraction.  The same input thus always gives the same mix, whatever
the partitions, and the words taken from a source come near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxline.llm.shared import WORD, broadcast_if_small, read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words of a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Target size of each source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all sizes.  No target exceeds ``most_repeats`` times its
    source; what that leaves over goes to the others by weight.  That is the
    level at which water stands in vessels of width ``weight`` and volume
    ``cap``: the highest level found when the fullest-first vessels are taken
    as full one after another.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.array(*map(F.lit, weights))
    vessels = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", most_repeats * F.col("source_size"))
    )
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    width = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = vessels.withColumn("level", left / width)
    target = F.least("cap", F.col("weight") * F.max("level").over(every))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc`` (the input row as a struct, so that its columns may have
    any names), ``size``, ``source_size``, ``target`` and ``copies``.  A null
    text has size 0, a null source is a source of its own, and rows with equal
    ``doc_id`` are taken equally often.  No document is taken from a source
    without words.
    """
    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    totals = stored(
        source_targets(sized.select("doc.source", "size"), weights, share, most_repeats).withColumnsRenamed(
            {"source": "mixed_source"}
        ),
        "source-targets",
    )
    joined = sized.join(broadcast_if_small(totals, "mixed_source"), F.col("doc.source").eqNullSafe(F.col("mixed_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = unit_hash(seed, F.col("doc.doc_id")) < rate - F.floor(rate)
    return joined.select(
        "doc", "size", "source_size", "target", (F.floor(rate) + extra.cast("long")).cast("long").alias("copies")
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the input's rows and columns, each row as often as :func:`plan_mix` says."""
    plan = plan_mix(docs, **settings).where("copies > 0")
    return plan.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its source's size and target and the words that the mix takes from it."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
