"""Packing by powers of two: each document is cut into pieces of binary lengths.

A document of 2,600 tokens becomes pieces of 2048, 512, 32 and 8.  Every piece
is a training sequence of its own, so no sequence holds parts of two documents
and none needs padding.  Sequences of one length form a bucket, from which a
trainer draws batches of equal shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import map_batches, read_table, slices
from fluxline.llm.tokens import encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def binary_lengths(total: int, longest: int) -> list[int]:
    """``total`` as descending powers of two, none above ``longest`` (itself a power of two)."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut the documents' token ids into sequences of power-of-two lengths.

    Columns: ``doc_id``; ``start`` (the document's ids before the piece);
    ``length``, which is also the bucket; ``doc_tokens`` (all its ids, with
    ``end_id`` after the text); ``ids`` (little-endian unsigned 32-bit);
    ``sequence_id``, unique; ``offset`` of the piece in its sequence, always 0.

    A null or empty text gives one piece with the end id alone.  Repeated rows
    are documents of their own.  A null ``doc_id`` stays null.  No row is
    shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for doc_ids, texts in slices(batches):
            rows = []
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids += end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
            kinds = [pa.int64()] * 4 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    pieces = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write packed sequences with one sub-folder for each sequence length."""
    packed.write.partitionBy("length").parquet(folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
