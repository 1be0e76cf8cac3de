"""Exact search for the largest inner products, with a KD-tree in every shard.

Vectors are gathered into shards of bounded size, which are dealt over lanes.
Median splits along the widest side order each shard's rows into equal leaves,
and every node has the tight box of its vectors.  The queries are shuffled to
every lane ahead of its shards, and blocks of them walk each tree best first:
a box bounds every inner product inside it, and nodes that cannot reach a
query's k-th score so far, carried on from shard to shard, are left out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxline.llm.shared import LANES, map_batches, read_table

SHARD = "width long, kind string, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"
LEAF = 64
# About how many components of queries a lane holds at once.
QUERY_COMPONENTS = 1 << 24
NO_ID = np.iinfo(np.int64).max
# Scores fill a long but for its two lowest values; the higher one of these stands for "none".
NO_SCORE, LOWEST, HIGHEST = -(2**63) + 1, -(2**63) + 2, 2**63 - 1


def packed_rows(df: DataFrame, scale: float, most: int) -> DataFrame:
    """The usable vectors, scaled and floored, ``most`` to a row and of one width each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: dict[int, list[tuple[int, np.ndarray]]] = {}

        def closed(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*open_rows.pop(width))
            vectors = np.stack(vectors)
            # The smallest type that holds these whole numbers.
            kind = next((x for x in ("<i2", "<i4") if np.abs(vectors).max(initial=0) <= np.iinfo(x).max), "<f8")
            data = {"width": [width], "kind": [kind], "ids": [np.array(ids, "<i8").tobytes()], "vectors": [vectors.astype(kind).tobytes()]}
            return pa.RecordBatch.from_pydict(data)

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if vec_id is None or values is None or values.null_count or not np.isfinite(x := values.to_numpy()).all():
                    continue
                rows = open_rows.setdefault(len(x), [])
                with np.errstate(over="ignore"):
                    rows.append((vec_id, np.nan_to_num(np.floor(scale * x.astype(np.float64)))))
                if len(rows) == most:
                    yield closed(len(x))
        for width in list(open_rows):
            yield closed(width)

    return map_batches(df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), pack, SHARD)


def exact_products(queries: np.ndarray, vectors: np.ndarray, reach: float) -> np.ndarray:
    """All inner products of whole numbers as longs; none is farther from zero than about ``reach``."""
    if reach < 2.0**53:
        return (queries @ vectors.T).astype(np.int64)
    if reach < 2.0**62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, LOWEST, HIGHEST).astype(np.int64)


class Tree:
    """A balanced KD-tree over the rows of one shard; node i has children 2 i + 1 and 2 i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high, self.rows = {}, {}, {}
        self.largest = np.abs(vectors).max(initial=0)
        todo = [(0, np.arange(len(ids)))]
        while todo:
            node, rows = todo.pop()
            inside = vectors[rows]
            self.low[node], self.high[node] = inside.min(axis=0, initial=np.inf), inside.max(axis=0, initial=-np.inf)
            if len(rows) <= LEAF or not vectors.shape[1]:
                self.rows[node] = rows
                continue
            side = int((self.high[node] - self.low[node]).argmax())
            half = len(rows) // 2
            order = np.argpartition(inside[:, side], half)
            todo += [(2 * node + 1, rows[order[:half]]), (2 * node + 2, rows[order[half:]])]

    def bound(self, node: int, up: np.ndarray, down: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have inside the node's box."""
        return up @ self.high[node] + down @ self.low[node]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improve each query's best ``scores`` and ``found`` ids, best first, in place.

        Where doubles can't hold every product exactly, no node is left out.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        with np.errstate(over="ignore"):
            reach = np.abs(queries).max(initial=0) * self.largest * max(1, queries.shape[1])
        bound = self.bound if reach < 2.0**53 else lambda *_: np.full(len(queries), np.inf)
        first = bound(0, up, down)
        heap = [(-first.max(initial=-np.inf), 0, first)]
        while heap:
            _, node, bounds = heapq.heappop(heap)
            active = np.flatnonzero(bounds >= scores[:, -1])
            if not len(active):
                continue
            if node not in self.rows:
                for child in (2 * node + 1, 2 * node + 2):
                    best = bound(child, up, down)
                    heapq.heappush(heap, (-best[active].max(), child, best))
                continue
            rows = self.rows[node]
            ids = np.broadcast_to(self.ids[rows], (len(active), len(rows)))
            new = exact_products(queries[active], self.vectors[rows], reach)
            new[ids == query_ids[active][:, None]] = NO_SCORE
            better = (new >= scores[active, -1][:, None]).any(axis=1)
            active, new, ids = active[better], new[better], ids[better]
            both, names = np.hstack([scores[active], new]), np.hstack([found[active], ids])
            best = np.lexsort((names, -both), axis=1)[:, : scores.shape[1]]
            scores[active], found[active] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)


def top_products(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 1024.0, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products over all vectors with another id.

    Both inputs have ``vec_id`` and ``embedding``.  Components become
    floor(scale * x), at most the largest double.  Products are exact; those
    that a long can't hold count as the nearest long.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller
    ``vec_id``.  Null vectors, those with a null or non-finite component and
    rows without an id take no part, and vectors meet only those of their own
    width.  Of query rows that share an id the smallest vector asks; among the
    candidates each row counts.  Every query meets every shard once.  Queries
    too many for one worker's memory are parted into teams with lanes of their own.
    """
    lanes = max(LANES, 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    components = queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    teams = 1 + max(0, components) // QUERY_COMPONENTS
    dealt = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Sorted, a repeated task packs the same blocks again.
    own = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).sortWithinPartitions("vec_id")
    asking = packed_rows(own, scale, block_rows).select("*", F.lit(0).alias("turn"), dealt(teams).alias("team"), each(lanes).alias("lane"))
    shards = packed_rows(vectors, scale, shard_rows).select("*", F.lit(1).alias("turn"), dealt(lanes).alias("lane"), each(teams).alias("team"))
    place = ["lane", "team"]
    met = asking.unionByName(shards).repartition(*place).sortWithinPartitions(*place, "turn").select(*place, "turn", "width", "kind", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, arrived, blocks = None, {}, {}

        def gathered(width: int) -> list[tuple[np.ndarray, ...]]:
            """Blocks of the queries that arrived: ids, vectors, best scores and the ids found."""
            ids, rows = (np.concatenate(x) for x in zip(*arrived.pop(width)))
            cuts = (slice(i, i + block_rows) for i in range(0, len(ids), block_rows))
            return [(ids[x], rows[x], np.full((len(ids[x]), k), NO_SCORE), np.full((len(ids[x]), k), NO_ID)) for x in cuts]

        def results() -> Iterator[pa.RecordBatch]:
            for asked, _, best, found in (block for same_width in blocks.values() for block in same_width):
                real = best != NO_SCORE
                rows = {"query_id": np.repeat(asked, real.sum(axis=1)), "vec_id": found[real]}
                yield pa.RecordBatch.from_pydict(rows | {"score": best[real]})

        for batch in batches:
            for row in range(batch.num_rows):
                lane, team, turn, width, kind, ids, rows = (x[row].as_py() for x in batch.columns)
                if (lane, team) != here:
                    yield from results()
                    here, arrived, blocks = (lane, team), {}, {}
                ids = np.frombuffer(ids, "<i8")
                rows = np.frombuffer(rows, kind).reshape(len(ids), width)
                if turn == 0:
                    arrived.setdefault(width, []).append((ids, rows))
                    continue
                if width in arrived:
                    blocks[width] = gathered(width)
                if width in blocks:
                    tree = Tree(ids, rows.astype(np.float64))
                    for asked, vectors_, best, found in blocks[width]:
                        tree.search(asked, vectors_.astype(np.float64), best, found)
        yield from results()

    merged = map_batches(met, search, FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)
