"""Jaccard join of documents on word shingles, with token-combination prefixes.

Documents whose shingle sets are equal are one node.  For the others the join
goes through these steps, none of which loses a link:

1. Shingles are ordered by hash.  Two sets that link share all but a few of
   their elements, so the start of one set holds at least ``extension`` elements
   of the other's start.  Only the starts are shuffled.
2. Elements that one node alone has are dropped, and with them every node that
   keeps fewer than a partner must share.
3. The rest is ordered by frequency.  Up to a known place in this order a
   linked pair shares a rare element, or one more frequent element than there
   are classes.  So rare elements are indexed alone, and frequent ones as pairs
   within a class.
4. Nodes under one index entry are compared with its most typical node, not with
   each other.  Entries whose nodes are then all connected need nothing more.
5. What is left falls into clusters of nodes that meet in the index.  Their sets
   are compared in blocks of bounded size, and each block returns only the links
   that connect its nodes, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import map_batches, read_table, slices, stored

# Elements in more nodes than this are indexed as pairs.
FREQUENT = 256
# Shingles in a block of sets that are compared with each other.
BLOCK = 400_000
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    for multiplier in MULTIPLIERS:
        values = (values ^ values >> np.uint64(32)) * np.uint64(multiplier)
    return values ^ values >> np.uint64(29)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    words = (text or b"").lower().split()
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1) if words else 0
    total = np.full(runs, min(width, len(words)), np.uint64)
    for place in range(min(width, len(words))):
        total = mixed(total + found[place : place + runs])
    return np.unique(total)


def least_shared(size: int, percent: int) -> int:
    """Elements that a set of this size shares with any set it links to."""
    return -(-percent * size // 100)


def extension(size: int) -> int:
    """How many shared elements the start of a set must hold."""
    return max(2, -(-size // 12))


def start_length(size: int, percent: int) -> int:
    return min(size, size - least_shared(size, percent) + extension(size))


def classes(size: int) -> int:
    """Classes of frequent elements for pairs whose larger set has this size: a power of two."""
    return 1 << max(0, (size // 32).bit_length() - 1)


def index_entries(size: int, elements: np.ndarray, counts: np.ndarray, percent: int, frequent: int) -> np.ndarray:
    """Index entries of one node from its shared elements and in how many nodes each is."""
    elements, first = np.unique(elements, return_index=True)
    counts = counts[first]
    spare = len(elements) - extension(least_shared(size, percent))
    if spare < 0:
        return elements[:0]
    order = np.lexsort((elements, counts))
    elements, rare = elements[order], counts[order] <= frequent
    found = [elements[: spare + 1][rare[: spare + 1]]]
    for n in {classes(size), classes(size * 100 // percent)}:
        common = np.sort(elements[: spare + n + 1][~rare[: spare + n + 1]])
        of = common & np.uint64(n - 1)
        common = common[np.argsort(of, kind="stable")]
        of = np.sort(of)
        for step in range(1, len(common)):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            found.append(mixed(common[step:][same] * np.uint64(3) + mixed(common[:-step][same] + np.uint64(n))))
    return np.unique(np.concatenate(found))


def shingle_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document row: ``size`` and ``digest`` of its set, and the set's start."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            sets = [shingles(x, width) for x in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "size": pa.array(map(len, sets), pa.int64()),
                "digest": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                "start": [x[: start_length(len(x), percent)].tobytes() for x in sets],
            })

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(texts, describe, "doc_id long, size long, digest binary, start binary")


def index_table(nodes: DataFrame, percent: int, frequent: int) -> DataFrame:
    """Rows of (entry, node, size, rank) under which every linked pair of nodes meets.

    ``rank`` is lowest for the node whose elements most other nodes have.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, starts in slices(batches):
            counts = [len(x) // 8 for x in starts]
            yield pa.RecordBatch.from_pydict({
                "node": np.repeat(np.array(ids, np.int64), counts),
                "size": np.repeat(np.array(sizes, np.int32), counts),
                "element": np.frombuffer(b"".join(starts), "<i8"),
            })

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, elements, counts = batch.columns
            entries = [
                index_entries(size.as_py(), e.values.to_numpy().view(np.uint64), c.values.to_numpy(), percent, frequent)
                for size, e, c in zip(sizes, elements, counts)
            ]
            lengths = list(map(len, entries))
            ranks = [-sum(c.as_py()) / start_length(size.as_py(), percent) for size, c in zip(sizes, counts)]
            yield pa.RecordBatch.from_pydict({
                "entry": np.concatenate([np.empty(0, np.uint64), *entries]).view(np.int64),
                "node": np.repeat(ids.to_numpy(), lengths),
                "size": np.repeat(sizes.to_numpy(), lengths),
                "rank": np.repeat(np.array(ranks, np.float64), lengths),
            })

    # A set too small to link to one with a single element more links to equal sets only.
    several = nodes.where(F.expr(f"{percent} * (size + 1) <= 100 * size")).select("node", "size", "start")
    spread_out = map_batches(several, spread, "node long, size int, element long")
    shared = spread_out.groupBy("element").agg(F.count("*").alias("nodes")).where("nodes > 1")
    held = spread_out.join(shared, "element").groupBy("node", "size").agg(
        F.collect_list("element").alias("elements"), F.collect_list("nodes").alias("counts")
    )
    return map_batches(held.select("node", "size", "elements", "counts"), index, "entry long, node long, size int, rank double")


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents whose whole shingle sets link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for firsts, seconds, texts, others in slices(batches):
            kept = []
            for a, b, text, other in zip(firsts, seconds, texts, others):
                if last != b:
                    last, known = b, shingles(other, width)
                own = shingles(text, width)
                both = len(np.intersect1d(own, known, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(known) - both):
                    kept.append((a, b))
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in kept], pa.int64()), "b": pa.array([x[1] for x in kept], pa.int64())})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    first = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
    second = first.join(texts.withColumnsRenamed({"doc_id": "b", "text": "other"}), "b")
    return map_batches(second.select("a", "b", "text", "other"), compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node that each linked node reaches.

    Each turn replaces both ends of every link by the smallest node known to
    them, so that links shrink to stars; links whose ends have met drop out.
    """
    roots, open_links = None, links.select("a", "b").where("a <> b")
    while True:
        both = open_links.union(open_links.select("b", "a"))
        lowest = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "lowest")
        if not lowest.limit(1).count():
            return lowest if roots is None else roots
        # Follow chains of smaller and smaller neighbours for two steps.
        step = lowest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        lowest = lowest.join(step, "root").select("node", F.col("next").alias("root"))
        lowest = stored(lowest.join(step, "root").select("node", F.col("next").alias("root")), "lowest")
        if roots is None:
            roots = lowest
        else:
            moved = roots.join(lowest.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            roots = stored(moved.select("node", F.coalesce("next", "root").alias("root")), "roots")
        ends = open_links.join(lowest.select(F.col("node").alias("a"), F.col("root").alias("low_a")), "a")
        ends = ends.join(lowest.select(F.col("node").alias("b"), F.col("root").alias("low_b")), "b")
        open_links = stored(ends.where("low_a <> low_b").select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).distinct(), "open-links")


def block_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that connect the rows (node, text) of one block as all its links would."""
    nodes = table["node"].to_pylist()
    sets = [shingles(x.as_py(), width) for x in table["text"]]
    sizes = np.array(list(map(len, sets)), np.int64)
    holder = np.repeat(np.arange(len(sets)), sizes)
    elements, place, often = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    holder, starts = holder[order], np.concatenate([[0], np.cumsum(often)])
    ends, group, found = np.cumsum(sizes), np.arange(len(sets)), []
    for i, size in enumerate(sizes):
        own = place[ends[i] - size : ends[i]]
        own = own[often[own] > 1]
        if not len(own):
            continue
        both = np.bincount(np.concatenate([holder[starts[e] : starts[e + 1]] for e in own]), minlength=len(sets))
        linked = np.flatnonzero(100 * both >= percent * (size + sizes - both))
        for other in linked[group[linked] != group[i]]:
            if group[other] != group[i]:
                found.append((nodes[i], nodes[other]))
                group[group == group[other]] = group[i]
    return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})


def links_in_blocks(members: DataFrame, docs: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links inside each cluster of (cluster, node, size), whose sets are compared block by block.

    A block holds about ``block`` shingles, and each pair of a cluster's blocks
    is a group of its own, so no group grows with its cluster.
    """
    lanes = members.groupBy("cluster").agg(F.ceil(F.sum("size") / block).cast("int").alias("lanes"))
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))
    lane = F.pmod(F.xxhash64("node"), "lanes").cast("int")
    rows = members.join(lanes, "cluster").select("cluster", "node", lane.alias("lane"), "lanes").join(texts, "node")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    groups = rows.select("cluster", F.least("lane", "other").alias("low"), F.greatest("lane", "other").alias("high"), "node", "text")
    return groups.groupBy("cluster", "low", "high").applyInArrow(lambda table: block_links(table, width, percent), "a long, b long")


def link_nodes(index: DataFrame, docs: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Connect the nodes that link, as rows (node, root); nodes without links may be missing."""
    pivots = index.groupBy("entry").agg(F.min(F.struct("rank", "node", "size")).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    pivots = stored(pivots.select("entry", F.col("pivot.node").alias("b"), F.col("pivot.size").alias("b_size")), "pivots")
    met = index.join(pivots, "entry").where(f"node <> b and 100 * least(size, b_size) >= {percent} * greatest(size, b_size)")
    pairs = stored(met.select(F.col("node").alias("a"), "b").distinct(), "pairs")
    links = stored(verified(pairs, docs, width, percent), "links")
    roots = connected(links)

    rest = index.join(pivots, "entry").where("node <> b").join(roots, "node", "left").select("entry", "node", "size", F.coalesce("root", "node").alias("root"))
    several = rest.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("first")).where("low < high")
    open_rows = stored(rest.join(several.select("entry", "first"), "entry").select("node", "size", "first").distinct(), "open-nodes")
    clusters = connected(open_rows.select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = open_rows.select("node", "size").distinct().join(clusters.withColumnRenamed("root", "cluster"), "node")
    more = stored(links_in_blocks(members, docs, width, percent, block), "more-links")
    return connected(links.union(more)) if more.limit(1).count() else roots


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, frequent: int = FREQUENT, block: int = BLOCK) -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  A text with fewer words is one
    shingle.  Null and empty texts link with nothing.  Rows with equal ``doc_id``
    count as one document.  A null ``doc_id`` links with nothing and has a null
    component.
    """
    described = stored(shingle_table(docs, width, percent), "shingles")
    usable = described.where("size > 0 and doc_id is not null")
    equal = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = usable.join(equal.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"]).withColumnRenamed("doc_id", "node")
    index = stored(index_table(nodes, percent, frequent), "index")
    roots = link_nodes(index, docs, width, percent, block)
    of_set = equal.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("found"))
    joined = described.select("doc_id", "size", "digest").join(of_set, "digest", "left")
    component = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: four-word shingles, similarity 0.85."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
