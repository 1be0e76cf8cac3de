"""Near-copy detection with SimHash fingerprints and a segment-popcount embedding.

A fingerprint's 64 bits are cut into equal segments, and the numbers of set bits
in the segments make a point on a small grid.  One differing bit moves that point
by one step, so the Manhattan distance of two points never exceeds the number of
differing bits.  This gives the join in three steps that lose no link:

1. Two points at most two steps apart have a grid cell at most one step from
   both.  Every fingerprint is entered under its own cell and the cells one step
   away; cells with a single fingerprint drop out.
2. In the cells that are left, each fingerprint names the 64-bit values that lie
   in the cell and differ from it in at most one bit.  Two fingerprints name the
   same value exactly if they differ in at most two bits.  So this check is exact,
   and as a value is named by at most 65 fingerprints, no pairs are compared.
3. Fingerprints under one value are linked in a star, and stars are connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import map_batches, read_table, slices, spread_join, stored, word_pieces
from fluxline.llm.similarity import connected

BITS = 64
SEED = 42


def simhash(text: bytes | None, width: int = 3) -> int:
    """The bits set in over half of the hashes of all runs of ``width`` words, as a signed integer.

    Repeated runs count again; a shorter text is one run, one without words has no bits.
    """
    ones, runs, words = np.zeros(BITS, np.int64), 0, []
    for piece in word_pieces((text or b"").lower()):
        words = words + piece
        found = [xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*(words[i:] for i in range(width)))]
        if found:
            ones += bit_counts(found)
            runs += len(found)
            words = words[len(words) - width + 1 :]
    if not runs and words:
        ones, runs = bit_counts([xxhash.xxh64_intdigest(b" ".join(words), SEED)]), 1
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def bit_counts(values: list[int]) -> np.ndarray:
    """How many of the values have each bit set, lowest bit first."""
    octets = np.array(values, "<u8").view(np.uint8).reshape(-1, BITS // 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint_table(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(doc_ids, pa.int64()), "fingerprint": pa.array([simhash(x, width) for x in texts], pa.int64())}
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(texts, describe, "doc_id long, fingerprint long")


def near_cells(fingerprint: Column, segments: int) -> Column:
    """The cells at most one step from the fingerprint's own, each with the bits whose change leads there."""
    size, room = BITS // segments, (BITS // segments).bit_length()
    masks = [(((1 << size) - 1) << size * i) - (1 << BITS if size * (i + 1) == BITS else 0) for i in range(segments)]
    counts = [F.bit_count(fingerprint.bitwiseAND(F.lit(m))) for m in masks]
    own = sum(c.cast("long") * F.lit(1 << room * i) for i, c in enumerate(counts))
    step = lambda cell, bits: F.struct(cell.alias("cell"), bits.alias("bits"))
    found = [step(own, F.lit(0).cast("long"))]
    for i, (count, mask) in enumerate(zip(counts, masks)):
        one = F.lit(1 << room * i)
        found.append(F.when(count > 0, step(own - one, fingerprint.bitwiseAND(F.lit(mask)))))
        found.append(F.when(count < size, step(own + one, F.bitwise_not(fingerprint).bitwiseAND(F.lit(mask)))))
    return F.array_compact(F.array(*found))


def fingerprint_links(prints: DataFrame, segments: int = 16) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most two bits.

    ``prints`` has ``node`` (a long) and ``fingerprint``, each fingerprint once.
    Up to 16 ``segments`` fit into one long; more of them leave fewer chance meetings.
    """
    entries = prints.select("node", "fingerprint", F.inline(near_cells(F.col("fingerprint"), segments)))
    shared = stored(entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "shared-cells")
    met = spread_join(entries, shared.select("cell"), "cell", shared, deal="node", how="inner")
    changed = F.expr(f"transform(filter(sequence(0, {BITS - 1}), i -> (shiftrightunsigned(bits, i) & 1L) = 1L), i -> fingerprint ^ shiftleft(1L, i))")
    values = met.select("node", F.explode(F.when(F.col("bits") == 0, F.array("fingerprint")).otherwise(changed)).alias("value"))
    stars = values.groupBy("value").agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes")).where("size(nodes) > 1")
    return stars.select(F.explode("nodes").alias("a"), "b").where("a <> b").distinct()


def near_copies(docs: DataFrame, width: int = 3, segments: int = 16) -> DataFrame:
    """Per document row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link when at most two of their bits differ; ``component_id`` is
    the smallest ``doc_id`` that links lead to.  Null and empty texts have
    fingerprint zero, which links like any other.  Of a repeated ``doc_id`` each
    row counts by its own text.  A null ``doc_id`` links with nothing and has a
    null component.  Only ``doc_id`` and ``text`` are read; other columns don't matter.
    """
    described = stored(fingerprint_table(docs, width), "fingerprints")
    prints = described.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    prints = stored(prints, "distinct-fingerprints")
    roots = connected(stored(fingerprint_links(prints.select("node", "fingerprint"), segments), "fingerprint-links"))
    classes = prints.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("found"))
    joined = spread_join(described, stored(classes, "fingerprint-classes"), "fingerprint", prints.select("fingerprint", "n"), deal="doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.col("found")).alias("component_id")
    return joined.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), component)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))
