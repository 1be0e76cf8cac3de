"""Removal of lines that many documents share.

Lines are normalised and hashed; the distinct documents of each hash are
counted; a line over the threshold stays only in the first document that holds
it, and the other lines are put together again in their order.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import prepare_workers, read_table, spread_join, stored


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer ASCII white space and A-Z lower-cased; None if too short."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def dedup_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Drop each line found in at least ``min_docs`` documents, except in the smallest ``doc_id``.

    Columns: ``doc`` (the input row as a struct) and ``kept``, a struct of
    ``text``, ``n_lines`` (before dropping) and ``n_dropped``.  Lines end at
    \\n and count by their key; keys under ``min_chars`` code points always
    stay.  A null or empty text is one empty line.  Rows with equal ``doc_id``
    count as one document.  Rows with a null ``doc_id`` lose nothing and count
    for nothing.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({line_key(x, min_chars) for x in t.split(b"\n")} - {None}) for t in texts])

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, dropped):
            lines = text.split(b"\n")
            if drop is None:
                rows.append((text.decode(), len(lines), 0))
                continue
            drop = set(drop)
            kept = [x for x in lines if line_key(x, min_chars) not in drop]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    held = stored(
        docs.where("doc_id is not null").select("doc_id", F.explode(keys(text)).alias("key")), "line-keys"
    )
    shared = stored(
        held.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_doc"))
        .where(F.col("n") >= min_docs), "shared-lines"
    )
    lost = (
        spread_join(held, shared.drop("n"), "key", shared, deal="doc_id", how="inner").where("doc_id <> first_doc")
        .groupBy(F.col("doc_id").alias("lost_by")).agg(F.collect_set("key").alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(lost, F.col("doc.doc_id") == F.col("lost_by"), "left")
    text = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    return joined.select("doc", rebuild(text, F.col("dropped")).alias("kept"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines before dropping, the lines it lost and a digest of what stays."""
    found = dedup_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
