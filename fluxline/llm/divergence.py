"""Audit of how the word use of a language's sources differs, with frequent-pattern trees.

Every source gives each term of its language a smoothed share, in whole billionths.
The divergence of two sources is the sum, over all terms, of the squared difference
of their shares over the second one's share.  Most terms occur in few sources, so
the sum starts from what it would be if no term occurred anywhere, and only terms
that do occur add corrections:

1. A term is a row of its nonzero counts, ordered by source.  Equal rows are one
   row with a multiplicity.
2. The rows form a prefix tree: a node is a source with a count, below the nodes of
   earlier sources, and holds the multiplicity of all rows that run through it.
3. A node alone corrects its source's pairs with all others.  A node and one of its
   ancestors correct the pair of their two sources, once for all rows they share.

The rows are dealt over trees of bounded size, whose corrections add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxline.llm.shared import broadcast_if_small, map_batches, read_table, stored, word_pieces
from fluxline.session import ship_library

# Terms are runs of ASCII letters and all other characters; A-Z count as a-z.
TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
# Distinct terms a task counts before it hands them on.
OPEN_TERMS = 200_000
# Counts in the rows of one tree, and numbers in a table of rows by sources.
TREE = 1_000_000
TABLE = 4_000_000
# Shares are whole numbers out of this, plus one.
UNIT = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents with it, in parts to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                in_docs = held[lang, source]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()), "count": pa.array(terms.values(), pa.int64()),
                    "docs": pa.array(map(in_docs.__getitem__, terms), pa.int64()),
                })
            found.clear()
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group, own = (lang.as_py(), source.as_py()), set()
                for words in word_pieces(text.as_py().translate(TERMS)):
                    found[group].update(words)
                    own.update(words)
                held[group].update(own)
                if sum(map(len, found.values())) > OPEN_TERMS:
                    yield from counted()
        yield from counted()

    texts = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary"))
    return map_batches(texts, count, "lang string, source string, term binary, count long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group with ``total`` occurrences, plus one."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), (total + terms).cast("decimal(19,0)"))


def gap(share: Column, other: Column) -> Column:
    return F.call_function("div", (share - other) * (share - other), other)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same shares for whole arrays, by long division in three steps of three digits."""
    rest, found = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def gaps(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def tree_corrections(counts: np.ndarray, terms: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Corrections of all source pairs by the prefix tree of these rows.

    ``counts`` has a row per pattern and a column per source, ``terms`` the rows'
    multiplicities and ``totals`` the sources' denominators.  Sums may pass
    64 bits and wrap; as the final values fit, they come out right in the end.
    """
    order = np.lexsort(counts.T[::-1])
    counts, terms = counts[order], terms[order]
    none = shares(np.zeros_like(totals), totals)
    found = np.zeros((len(totals), len(totals)), np.int64)
    starts = np.zeros(len(counts), bool)
    starts[:1] = True
    for source in range(len(totals)):
        # A node starts where this source's count or that of an earlier one changes.
        starts[1:] |= counts[1:, source] != counts[:-1, source]
        nodes = np.flatnonzero(starts)
        times = np.add.reduceat(terms, nodes)
        there = counts[nodes, source] > 0
        nodes, times = nodes[there], times[there]
        own, zero = shares(counts[nodes, source], totals[source]), none[source]
        for other in range(len(totals)):
            if other == source:
                continue
            alone, back = gaps(own, none[other]), gaps(none[other], own)
            found[source, other] += times @ (alone - gaps(zero, none[other]))
            found[other, source] += times @ (back - gaps(none[other], zero))
            if other < source:
                above = np.flatnonzero(counts[nodes, other])
                met, mine = shares(counts[nodes[above], other], totals[other]), own[above]
                found[source, other] += times[above] @ (gaps(mine, met) - alone[above] - gaps(zero, met) + gaps(zero, none[other]))
                found[other, source] += times[above] @ (gaps(met, mine) - back[above] - gaps(met, zero) + gaps(none[other], zero))
    return found


def correct_pairs(patterns: pa.Table, groups: pa.Table) -> pa.Table:
    """Corrections (lang, source, item, value) by one tree's rows, given its language's sources."""
    groups = groups.sort_by("source")
    sources, rows = groups["source"].combine_chunks(), patterns["counts"].combine_chunks()
    if not len(rows):
        return pa.table({"lang": pa.array([], pa.string()), "source": sources[:0], "item": sources[:0], "value": pa.array([], pa.int64())})
    items = rows.flatten()
    columns = pc.index_in(items.field("source"), value_set=sources).to_numpy(zero_copy_only=False)
    values, ends = items.field("count").to_numpy(), np.cumsum(rows.value_lengths().to_numpy())
    terms, totals = patterns["terms"].to_numpy(), (groups["total"].to_numpy() + groups["terms"].to_numpy())
    found, step = np.zeros((len(sources), len(sources)), np.int64), max(1, TABLE // len(sources))
    for at in range(0, len(rows), step):
        lengths = np.diff(ends[at : at + step], prepend=ends[at - 1] if at else 0)
        table, inside = np.zeros((len(lengths), len(sources)), np.int64), slice(ends[at] - lengths[0], ends[at] - lengths[0] + lengths.sum())
        table[np.repeat(np.arange(len(lengths)), lengths), columns[inside]] = values[inside]
        found += tree_corrections(table, terms[at : at + step], totals)
    n = len(sources)
    return pa.table({
        "lang": pa.array([groups["lang"][0].as_py()] * n * n, pa.string()), "source": sources.take(np.repeat(np.arange(n), n)),
        "item": sources.take(np.tile(np.arange(n), n)), "value": found.ravel(),
    })


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Divergence of each source from the other sources of its language, and its most typical terms.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part
    ``pair`` has every other source of the language with the divergence from it.
    Part ``term`` has up to ``top`` terms with a larger share here than in the
    whole language, by their part in the divergence.  Only terms in at least
    ``min_docs`` documents of the language count; without any, pairs have value 0.

    Null languages, sources and texts are empty ones.  Each row is a document,
    repeated or not.  Ties rank by the item's UTF-8 bytes.  Other columns don't
    matter.  The number of sources must allow a result row for every pair.
    """
    ship_library()
    counts = count_terms(docs).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    rows = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("counts")
    )
    kept = stored(rows.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    known = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source"))).distinct()
    spread = kept.select("lang", "term", "total", F.inline("counts"))
    totals = spread.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    groups = known.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "terms", "lang_total"]), "source-totals")

    here = share(F.col("count"), F.col("total"), F.col("terms"))
    whole = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = spread.withColumnRenamed("total", "in_lang").join(broadcast_if_small(groups, "source"), ["lang", "source"])
    terms = terms.select("lang", "source", F.col("term").cast("string").alias("item"), here.alias("p"), whole.alias("q")).where("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", gap(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    patterns = stored(kept.groupBy("lang", "counts").agg(F.count("*").alias("terms")), "term-rows")
    trees = stored(patterns.groupBy("lang").agg(F.ceil(F.sum(F.size("counts")) / TREE).cast("int").alias("trees")), "trees")
    dealt = patterns.join(trees, "lang").withColumn("tree", F.pmod(F.xxhash64("counts"), "trees").cast("int")).drop("trees")
    copied = groups.join(trees, "lang").select(*groups.columns, F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    corrections = dealt.groupBy("lang", "tree").cogroup(copied.groupBy("lang", "tree")).applyInArrow(
        lambda rows, sources: correct_pairs(rows, sources), "lang string, source string, item string, value long"
    )
    corrections = corrections.groupBy("lang", "source", "item").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("corrected"))

    none = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).alias("none")
    first = groups.select("lang", "source", "terms", none)
    other = groups.select("lang", F.col("source").alias("item"), none.alias("other"))
    pairs = first.join(other, "lang").where("source <> item").join(corrections, ["lang", "source", "item"], "left")
    start = F.col("terms").cast("decimal(19,0)") * gap(F.col("none"), F.col("other")).cast("decimal(18,0)")
    value = F.pmod(start + F.col("corrected"), F.lit(str(2**64)).cast("decimal(20,0)")).cast("long")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(terms)


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, language by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
