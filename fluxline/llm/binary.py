"""Token ids in seekable zstandard files, one independent frame for each document.

A file is a directory frame, the documents' frames and the seek table of the
public zstandard seekable format, which holds every frame's sizes and checksum
(the low 32 bits of XXH64).  Any zstandard tool can unpack it; a reader that
wants some documents decompresses their frames alone.

Spark's text writer stores the files, one row each, so its commit protocol
covers them on any file system: a task that is repeated leaves no second copy.
The writer ends each row with a separator, which here is the seek table's
closing magic number.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxline.llm.shared import broadcast_if_small, map_batches, read_table, slices, stored
from fluxline.llm.tokens import encoder, tokenizer_file
from fluxline.session import fresh_folder

DIRECTORY_MAGIC = 0x184D2A50  # a skippable frame
SEEK_TABLE_MAGIC = 0x184D2A5E  # the skippable frame of the seekable format
SEEKABLE_END = b"\xb1\xea\x92\x8f"
CHECKSUMS = 0x80  # descriptor bit: entries have checksums
HEADER = "<II"  # magic number, size
PLACE = "<IIQ"  # partition, file in it, documents
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "u1")])
ROWS = "partition long, file long, start_in_file long, doc_id long, ids binary"


def pack_file(partition: int, file: int, doc_ids: list[int | None], frames: list[bytes], entries: list[tuple]) -> bytes:
    """One whole file but for the closing magic number."""
    listed = np.array([(x or 0, x is None) for x in doc_ids], DOCUMENT).tobytes()
    listed = struct.pack(PLACE, partition, file, len(doc_ids)) + listed
    directory = struct.pack(HEADER, DIRECTORY_MAGIC, len(listed)) + listed
    table = np.array([(len(directory), 0, 0), *entries], ENTRY).tobytes()
    footer = struct.pack("<IB", len(entries) + 1, CHECKSUMS)
    size = len(table) + len(footer) + len(SEEKABLE_END)
    return b"".join([directory, *frames, struct.pack(HEADER, SEEK_TABLE_MAGIC, size), table, footer])


def unpack_file(content: bytes, wanted: Collection[int] | None = None) -> Iterator[tuple]:
    """Rows of ``ROWS`` from one file; with ``wanted``, other documents stay compressed (and have no start)."""
    if content[-4:] != SEEKABLE_END:
        raise ValueError("not a seekable zstandard file")
    count, _ = struct.unpack("<IB", content[-9:-4])
    table = np.frombuffer(content, ENTRY, count, len(content) - 9 - count * ENTRY.itemsize)
    at = struct.calcsize(HEADER)
    partition, file, documents = struct.unpack_from(PLACE, content, at)
    listed = np.frombuffer(content, DOCUMENT, documents, at + struct.calcsize(PLACE))
    ends = np.cumsum(table["packed"], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(table["size"][1:], dtype=np.int64) // 4])
    unpack = zstandard.ZstdDecompressor().decompress
    for i, (doc_id, null) in enumerate(listed.tolist()):
        if wanted is not None and (null or doc_id not in wanted):
            continue
        ids = unpack(content[ends[i] : ends[i + 1]], max_output_size=int(table["size"][i + 1]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table["checksum"][i + 1]:
            raise ValueError(f"checksum of document {doc_id} differs")
        yield partition, file, int(starts[i]), None if null else doc_id, ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, file_bytes: int = 32 << 20) -> None:
    """Encode the documents in ascending ``doc_id`` order into files under ``folder``.

    A file closes after ``file_bytes`` of ids.  A null or empty text is the end
    id alone.  Rows with equal ``doc_id`` are stored one after another, those
    without one first.  An empty table gives no documents.
    """
    end = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = encoder(tokenizer_path).encode, zstandard.ZstdCompressor(level=3).compress
        partition, file, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, frames, entries = [], [], []
        for ids_of_slice, texts in slices(batches):
            for doc_id, ids in zip(ids_of_slice, encode(texts)):
                ids += end
                doc_ids.append(doc_id)
                frames.append(pack(ids))
                entries.append((len(frames[-1]), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                size += len(ids)
                if size >= file_bytes:
                    yield pa.RecordBatch.from_pydict({"content": [pack_file(partition, file, doc_ids, frames, entries)]})
                    doc_ids, frames, entries = [], [], []
                    file, size = file + 1, 0
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"content": [pack_file(partition, file, doc_ids, frames, entries)]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id")
    content = map_batches(ordered, files, "content binary").select(F.col("content").cast("string"))
    content.write.options(maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep=SEEKABLE_END.decode("latin-1")).text(folder)


def read_token_files(spark: SparkSession, folder: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """Documents from the files under ``folder``: their place in the order, ``doc_id`` and ``ids``.

    ``wanted`` names the documents to decompress; without it, all are.
    """
    chosen = None if wanted is None else frozenset(wanted)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["partition", "file", "start_in_file", "doc_id", "ids"], [pa.int64()] * 4 + [pa.binary()]
        for (contents,) in slices(batches, rows=1):
            rows = []
            for row in unpack_file(contents[0], chosen) if contents[0] else ():
                rows.append(row)
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return map_batches(spark.read.format("binaryFile").load(folder).select("content"), documents, ROWS)


def with_starts(read: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one, from one total per file."""
    key = ["partition", "file"]
    totals = read.groupBy(key).agg(F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        totals.select(*key, F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("before"), F.lit("").alias("name")),
        "file-starts",
    )
    joined = read.join(broadcast_if_small(bases, "name"), key)
    return joined.withColumn("start", F.col("before") + F.col("start_in_file"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each one's place, length and checksum."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    ids = F.col("ids")
    read = read_token_files(spark, folder).select(
        "partition", "file", "start_in_file", "doc_id",
        (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"),
    )
    return with_starts(stored(read, "token-places")).select("doc_id", "start", "n_tokens", "ids_crc32")
