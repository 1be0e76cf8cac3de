"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit per language.  The bits that all slots of
an n-gram share name every language that contains it, so one look-up answers
for all languages.  A text's n-grams are counted per language, the false hits
that the filter's filling predicts are taken off, and the language with most
hits wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxline.llm.shared import map_batches, prepare_workers, read_table, slices, stored

N = 4
GAP = b" " * (N - 1)
BLANK = int.from_bytes(b" " * N, "little")
# ASCII letters in lower case, all other ASCII as space; bytes of other characters stay.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 if b < 128 else b for b in range(256))
LETTERS_OR_NUMBERS = re.compile(r"[^\W\d_]+")
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and Roman number signs are none."""
    return any(c.isalpha() for run in LETTERS_OR_NUMBERS.finditer(text) for c in run[0])


def ngrams(text: bytes) -> np.ndarray:
    """Every run of four bytes, letters in lower case, as one integer each."""
    padded = GAP + text.translate(LETTERS) + GAP
    return np.ndarray((len(padded) - N + 1,), "<u4", padded, strides=(1,))


@dataclass
class LanguageFilter:
    """``slices[i][slot]`` has the bits of languages 8 i to 8 i + 7."""

    languages: list[str]
    bits: int
    slices: np.ndarray

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, which: np.ndarray) -> LanguageFilter:
        """From pairs of an n-gram and the position of a language that contains it."""
        bits = max(16, int(8 * max(1, len(codes))).bit_length())
        made = cls(languages, bits, np.zeros((max(1, -(-len(languages) // 8)), 1 << bits), np.uint8))
        for slot in made.slots(codes.astype(np.uint32)):
            np.bitwise_or.at(made.slices, (which // 8, slot), (1 << which % 8).astype(np.uint8))
        return made

    def slots(self, codes: np.ndarray) -> list[np.ndarray]:
        mixed = codes ^ codes >> np.uint32(15)
        return [(mixed * np.uint32(h)) >> np.uint32(32 - self.bits) for h in HASHES]

    def false_rates(self) -> np.ndarray:
        """Per language, how often an n-gram it lacks seems to be there."""
        filled = [np.unpackbits(x[:, None], axis=1, bitorder="little").mean(axis=0) for x in self.slices]
        return np.concatenate(filled)[: len(self.languages)] ** len(HASHES)

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """Per language, how many of the n-grams the filter says it contains."""
        slots = self.slots(codes)
        every = np.arange(256, dtype=np.uint8)[:, None]
        counts = []
        for part in self.slices:
            masks = part[slots[0]]
            for slot in slots[1:]:
                masks &= part[slot]
            counts.append(np.bincount(masks, minlength=256) @ np.unpackbits(every, axis=1, bitorder="little"))
        return np.concatenate(counts)[: len(self.languages)]


def learn_filter(labelled: DataFrame, min_share: float = 2e-5, near: float = 0.25) -> LanguageFilter:
    """Count the n-grams of every labelled text and build the filter.

    A language contains an n-gram that makes up at least ``min_share`` of its
    n-grams and is at least ``near`` times as frequent there as in the language
    where it is most frequent; stray foreign words thus leave no mark.  The
    filter holds at most 1 / ``min_share`` n-grams a language, whatever the
    input's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in slices(batches, rows=4096):
            by_language: dict[str, list[bytes]] = {}
            for language, text in zip(languages, texts):
                by_language.setdefault(language, []).append(text)
            for language, parts in by_language.items():
                codes, counts = np.unique(ngrams(GAP.join(parts)), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"language": pa.array([language] * len(codes)), "code": codes.astype(np.int64), "count": counts}
                )

    texts = labelled.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary"))
    found = map_batches(texts, count, "language string, code long, count long").where(F.col("code") != BLANK)
    counts = stored(found.groupBy("language", "code").agg(F.sum("count").alias("count")), "language-ngrams")
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    share = (F.col("count") / F.col("total")).alias("share")
    shares = counts.join(totals, "language").select("language", "code", share).where(F.col("share") >= min_share)
    most = F.max("share").over(Window.partitionBy("code"))
    kept = shares.withColumn("most", most).where(F.col("share") >= near * F.col("most")).select("language", "code").toArrow()
    languages = sorted(set(kept["language"].to_pylist()))
    place = {x: i for i, x in enumerate(languages)}
    which = np.array([place[x] for x in kept["language"].to_pylist()], np.int64)
    return LanguageFilter.build(languages, kept["code"].to_numpy(), which)


def identify_language(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text alone.

    ``score`` is the share of the text's n-grams that the language contains,
    less the expected false hits.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text when nothing was learned.  Equal
    counts go to the first language by name.  The input's columns stay in the
    struct ``doc``.
    """
    false = learned.false_rates()

    def predict(text: str | None) -> tuple[str, float]:
        if not text or not learned.languages or not has_letter(text):
            return UNKNOWN, 0.0
        codes = ngrams(text.encode())
        codes = codes[codes != BLANK]
        if not len(codes):
            return learned.languages[0], 0.0
        true = (learned.hits(codes) - len(codes) * false) / (1 - false)
        best = int(true.argmax())
        return learned.languages[best], min(1.0, max(0.0, float(true[best]) / len(codes)))

    prepare_workers(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        found = [predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"]
        )

    # Only the text goes through Python; the generator keeps later filters from calling it again.
    rows = docs.select(F.struct("*").alias("doc")).withColumn("found", label("doc.text"))
    return rows.select("doc", F.inline(F.array("found")))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    learned = learn_filter(docs.where(~held_out).select("lang", "text"))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify_language(rows, learned).select("doc.doc_id", "doc.held_out", "lang_pred", "score")
