"""Training data from raw documents, in five stages.

Each stage takes all rows that the one before kept.  Between stages the rows are
written as Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm import language, lines, mixing, packing, shared, similarity, tokens

# Below this share of known n-grams a text is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.3


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents have."""
    learned = language.learn_filter(docs.select("lang", "text"))
    found = language.identify_language(docs, learned)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; every document stays."""
    found = lines.dedup_lines(docs)
    changed = {"text": F.when(F.col("doc.text").isNotNull(), F.col("kept.text")), "n_chars": F.char_length("kept.text").cast("long")}
    return found.select(*(changed.get(x, F.col(f"doc.{x}")).alias(x) for x in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five words, similarity 0.8)."""
    found = similarity.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths."""
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_shared_lines),
    ("near-copy removal", one_of_each_group),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = shared.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
