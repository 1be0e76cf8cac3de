"""Language identification by held-out accuracy, vector search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fluxline.llm import search
from fluxline.llm.language import UNKNOWN, LanguageFilter, has_letter, identified_documents, identify_language, learn_filter
from fluxline.llm.search import nearest_embeddings, top_products


def test_held_out_accuracy(spark, medium_tables):
    found = identified_documents(spark, medium_tables).join(spark.read.parquet(f"{medium_tables}/documents.parquet"), "doc_id")
    rows = [r for r in found.collect() if r.held_out]
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_texts(spark, odd_documents):
    labelled = spark.createDataFrame([("en", "the thing and the other thing"), ("fr", "une chose et une autre"), (None, "x"), ("de", None)], "lang string, text string")
    learned = learn_filter(labelled)
    assert learned.languages == ["en", "fr"]
    rows = identify_language(odd_documents, learned).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        letters = any(c.isalpha() for c in row.doc.text or "")
        assert (row.lang_pred == UNKNOWN) == (not letters) and 0 <= row.score <= 1
    nothing = learn_filter(labelled.where("false"))
    assert {r.lang_pred for r in identify_language(odd_documents, nothing).collect()} == {UNKNOWN}


def test_more_languages_than_bits_in_a_byte():
    codes = np.arange(12, dtype=np.int64) * 7919 + 5
    made = LanguageFilter.build([f"l{i:02}" for i in range(12)], codes, np.arange(12))
    assert all(made.hits(codes[i : i + 1].astype(np.uint32))[i] == 1 for i in range(12))


def brute_force(queries, vectors, k):
    usable = []
    for vec_id, x in vectors:
        if x is not None and all(c is not None and math.isfinite(c) for c in x):
            usable.append((vec_id, [math.floor(1024 * c) for c in x]))
    rows = []
    for query_id, q in usable:
        if query_id in queries:
            scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query_id and len(v) == len(q)]
            rows += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_rows", [70, 5000])
def test_search_with_ties_and_odd_vectors(spark, shard_rows):
    random = np.random.default_rng(1)
    rows = [(i, random.integers(-2, 3, 3).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None, 1.0, 2.0]), (302, [math.nan, 1.0, 2.0]), (303, [math.inf, 1.0, 2.0]), (304, [1.0]), (320, [2.0]), (340, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = top_products(vectors.where("vec_id % 20 = 0"), vectors, k=7, shard_rows=shard_rows, block_rows=5)
    assert sorted(map(tuple, found.collect())) == brute_force({i for i, _ in rows if i % 20 == 0}, rows, 7)
    assert top_products(vectors, vectors.where("false"), k=7).count() == 0


def test_search_sends_no_queries_through_the_driver(spark, monkeypatch):
    """Queries reach their lanes by a shuffle, and in several teams when they are many."""
    random = np.random.default_rng(3)
    rows = [(i, random.integers(-9, 10, 4).astype(float).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    monkeypatch.setattr(search, "QUERY_COMPONENTS", 30)
    found = top_products(vectors.where("vec_id % 20 = 0"), vectors, k=7, shard_rows=50, block_rows=2)
    assert sorted(map(tuple, found.collect())) == brute_force(set(range(0, 400, 20)), rows, 7)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_with_large_components(spark):
    """Products near 2**60 that differ by one keep their order; larger ones than a long are held at its end."""
    random = np.random.default_rng(2)
    rows = [(i, [2.0**20 + a / 1024, 2.0**19, b / 1024]) for i, (a, b) in enumerate(random.integers(0, 3, (200, 2)).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = top_products(vectors.where("vec_id % 20 = 0"), vectors, k=9)
    assert sorted(map(tuple, found.collect())) == brute_force({i for i, _ in rows if i % 20 == 0}, rows, 9)
    huge = spark.createDataFrame([(1, [1e306, 1.0]), (2, [1e306, -1.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.score > 2**62) for r in top_products(huge.where("vec_id = 1"), huge, k=5).orderBy("rank").collect()] == [(2, True), (3, False)]


def test_search_of_stored_embeddings(spark, medium_tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium_tables}/embeddings.parquet").collect()]
    wanted = brute_force({i for i, _ in rows if i % 100 == 0}, rows, 10)
    assert sorted(map(tuple, nearest_embeddings(spark, medium_tables).collect())) == wanted


def test_texts_without_letters_have_no_language():
    """Fractions, superscripts and Roman number signs are numbers, not letters."""
    assert not any(map(has_letter, ["", "½ ² ③", "Ⅷ", "12_3", "…"]))
    assert all(map(has_letter, ["½ a", "ß", "語", "3é"]))
