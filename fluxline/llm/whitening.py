"""Whitening of embeddings: decorrelated components of unit variance.

Two passes gather the mean and the covariance of all vectors, in whole numbers so
that the result doesn't depend on how the rows are dealt.  The largest principal
components come from a contour integration (see ``contour``).  A third pass
measures how far the whitened vectors are from being uncorrelated, and the last
one returns them.  Only sums the size of the covariance matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.contour import largest_pairs
from fluxline.llm.shared import map_batches, read_table

# Scaled components beyond this have no exact whole-number form.
LARGEST = 2.0**52
# Numbers in a block of vectors.
BLOCK = 1_000_000


@dataclass
class Whitening:
    """What one width's vectors need: ``vectors`` has a column per component, divided by its deviation."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre - (self.sums - self.n * self.centre) / self.n) @ self.vectors

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Per row, the sum of (n x - S)^2, exactly; None where no long can hold it."""
        rest = self.sums - self.n * self.centre
        near = rows - self.centre
        if rows.shape[1] * (self.n * (np.abs(near).max(initial=0) + 1.0)) ** 2 < 2.0**63:
            return ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - r) ** 2 for x, r in zip(row, rest.tolist())) for row in near.tolist()]
        return [x if x < 2**63 else None for x in exact]


def whole_vectors(batch: pa.RecordBatch, scale: float, offset: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors floor(scale * c) + offset of the usable rows, a block of one width at a time."""
    ids, vectors = batch.columns
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
        bad = np.repeat(np.arange(len(lengths)), lengths)[~(np.abs(values) < LARGEST)]
    usable, starts = lengths > 0, np.cumsum(lengths) - lengths
    usable[bad] = False
    for width in np.unique(lengths[usable]).tolist():
        rows, step = np.flatnonzero(usable & (lengths == width)), max(1, BLOCK // width)
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            yield ids.take(pa.array(some)), values[starts[some][:, None] + np.arange(width)].astype(np.int64) + offset


def summed(rows: DataFrame, blocks: Callable, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Per width, the sum over all blocks of an array that ``measure`` gives for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, block in blocks(batch):
                found = measure(block).ravel()
                width = block.shape[1]
                sums[width] = sums[width] + found if width in sums else found
        for width, found in sums.items():
            yield pa.RecordBatch.from_pydict({"width": np.full(len(found), width), "place": np.arange(len(found)), "value": found})

    parts = map_batches(rows, add, f"width long, place long, value {kind}")
    found: dict[int, list] = {}
    for width, _, value in parts.groupBy("width", "place").agg(F.sum("value")).orderBy("width", "place").collect():
        found.setdefault(width, []).append(value)
    return {width: np.array(values) for width, values in found.items()}


def whitened_vectors(vectors: DataFrame, components: int = 32, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """Each vector's first ``components`` whitened principal components.

    Reads ``vec_id`` and ``embedding``.  Components of vectors become whole
    numbers, floor(scale * c) + offset.  Columns: ``vec_id``, ``component`` from 1
    by falling variance, ``n`` (vectors fitted), ``deviation`` (sum over the
    dimensions of (n x - S)^2, S being the sum over all vectors; null if beyond a
    long), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest entry by which the whitened vectors' covariance
    differs from the identity).

    Null vectors and those with a null or non-finite component, or one too large
    for an exact whole number, take no part.  Vectors of another width are fitted
    on their own.  Components without variance are left out, so equal vectors
    have none.  Repeated rows and null ids count like others.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    blocks = lambda batch: whole_vectors(batch, scale, offset)
    first = summed(rows, blocks, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, counts = {w: x[:-1] for w, x in first.items()}, {w: int(x[-1]) for w, x in first.items()}
    centres = {w: np.rint(x / counts[w]).astype(np.int64) for w, x in sums.items()}

    def products(block: np.ndarray) -> np.ndarray:
        near = (block - centres[block.shape[1]]).astype(np.float64)
        return near.T @ near

    fitted = {}
    for width, found in summed(rows, blocks, products, "double").items():
        n, rest = counts[width], (sums[width] - counts[width] * centres[width]) / counts[width]
        covariance = found.reshape(width, width) / n - np.outer(rest, rest)
        values, axes = largest_pairs(covariance, components)
        explained = values / np.trace(covariance) if len(values) else values
        fitted[width] = Whitening(n, sums[width], centres[width], axes / np.sqrt(values), explained)

    def spread(block: np.ndarray) -> np.ndarray:
        made = fitted[block.shape[1]].apply(block)
        return np.vstack([made.sum(axis=0), made.T @ made])

    for width, found in summed(rows, blocks, spread, "double").items():
        made, size = fitted[width], len(fitted[width].explained)
        mean, squares = np.split(found.reshape(size + 1, size) / made.n, [1])
        made.identity_error = float(np.abs(squares - mean.T @ mean - np.eye(size)).max(initial=0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in blocks(batch):
                made = fitted[block.shape[1]]
                size, rows = len(made.explained), len(block)
                each = np.repeat(np.arange(rows), size)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.take(pa.array(each)), "component": np.tile(np.arange(1, size + 1, dtype=np.int32), rows),
                    "n": np.full(rows * size, made.n), "deviation": pa.array(made.deviations(block), pa.int64()).take(pa.array(each)),
                    "whitened": made.apply(block).ravel(), "explained": np.tile(made.explained, rows),
                    "identity_error": np.full(rows * size, made.identity_error),
                })

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return map_batches(
        rows, whiten, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
