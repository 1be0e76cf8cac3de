"""The language model's counts, normalisation and held-out gain, and the whole pipeline."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from fluxline.llm import scoring
from fluxline.llm.scoring import CLASSES, count_words, learn_vocabulary, learn_words, score_texts, scored_documents
from fluxline.llm.shared import stored


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), scoring.END_WORD]


def check_base(docs, found, held_out):
    counts = Counter(t for d in docs if not held_out(d) for t in tokens(d.text))
    n, v = sum(counts.values()), len(counts)
    for doc, row in zip(docs, found):
        own = tokens(doc.text)
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in counts for t in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    return n


@pytest.mark.parametrize("known_words", [scoring.KNOWN_WORDS, 2000])
def test_stored_documents(spark, medium_tables, monkeypatch, known_words):
    monkeypatch.setattr(scoring, "KNOWN_WORDS", known_words)
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").orderBy("doc_id").collect()
    found = scored_documents(spark, medium_tables).orderBy("doc_id").collect()
    n = check_base(docs, found, lambda d: zlib.crc32(str(d.doc_id).encode()) % 7 == 2)
    assert {r.train_tokens for r in found} == {n}
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_odd_documents_and_total_probability(spark, odd_documents):
    texts = odd_documents.select("text")
    counts = stored(count_words(texts), "counts")
    known = learn_vocabulary(counts)
    model, words = learn_words(texts, known, epochs=3)
    assert np.allclose((10**model.scores).sum(axis=1), 1) and model.scores.shape == (CLASSES, CLASSES)
    found = score_texts(odd_documents, words, known, model).collect()
    docs = {d.doc_id: d for d in odd_documents.collect()}
    check_base([docs[r.doc.doc_id] for r in found], found, lambda d: False) if len(docs) == len(found) else None
    assert len(found) == odd_documents.count() and all(r.score < 0 for r in found)


def test_nothing_to_learn_from(spark, odd_documents):
    none = odd_documents.where("false").select("text")
    counts = stored(count_words(none), "counts")
    known = learn_vocabulary(counts)
    model, words = learn_words(none, known, epochs=1)
    rows = score_texts(odd_documents, words, known, model).collect()
    assert {r.n_known for r in rows} == {0} and all(math.isfinite(r.score) for r in rows)


def test_order_of_rare_words(spark):
    """Made-up texts: rare words with one ending in two groups, each group with its own neighbours."""
    common = [f"c{i}" for i in range(1000)]
    texts = [" ".join(common)] * 60
    texts += [f"{side} {side}{i}zz {side}" for side in ("left", "right") for i in range(20) for _ in range(40)]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    known = learn_vocabulary(stored(count_words(docs), "counts"))
    model, words = learn_words(docs, known)
    asked = ["left left3zz left", "right right3zz right", "right left3zz right", "left right3zz left"]
    rows = spark.createDataFrame(list(enumerate(asked)), "id long, text string")
    score = {r.doc.id: r.score for r in score_texts(rows, words, known, model).collect()}
    assert score[0] + score[1] > score[2] + score[3] + 0.5

    own = words.where("word = cast('left3zz' as binary)").first()
    outer = np.frombuffer(own.vectors, np.float16)[scoring.WIDTH :].astype(float)
    following = 10 ** model.scores[known.classes()[b"left3zz"]] * np.exp(model.after @ outer - own["shift"])
    assert following.sum() == pytest.approx(1, abs=1e-4)


def test_words_are_learned_in_one_pass(spark, odd_documents):
    texts = odd_documents.select("text")
    known = learn_vocabulary(stored(count_words(texts), "counts"))
    read = spark.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    learn_words(texts.mapInArrow(pass_on, "text string"), known, epochs=1)
    assert read.value == texts.count()


def test_counts_of_neighbours(spark):
    """Made-up texts of frequent words, each with a class of its own, and one rare word."""
    texts = [" ".join(f"c{i:04}" for i in range(1000))] * 3 + ["c0001 rare c0002", "C0001 rare", None]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    known = learn_vocabulary(stored(count_words(docs), "counts"))
    classes = known.classes()
    expected, beside = Counter(), Counter()
    for text in texts:
        line = [known.end, *(classes[w] for w in tokens(text)[:-1]), known.end]
        expected.update(zip(line, line[1:]))
        beside.update((line[i], line[i + 2]) for i, w in enumerate(tokens(text)) if w == b"rare")
    table = stored(scoring.neighbour_table(docs, known), "neighbours")
    pairs = scoring.pair_counts(table, known)
    assert {(i, j): pairs[i, j] for i, j in zip(*np.nonzero(pairs))} == expected
    found = b"".join(bytes(r.beside) for r in table.where("word = cast('rare' as binary)").collect())
    assert Counter(map(tuple, np.frombuffer(found, np.int16).reshape(-1, 2).tolist())) == beside


def test_pipeline_stages(spark, medium_tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    names, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, medium_tables), "stage")
        assert docs.columns == names
        kept.append(docs.count())
    assert kept[0] * 0.97 < kept[1] == kept[2] and kept[3] < kept[2]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, medium_tables)
    assert pieces.where("start = 0").count() == kept[4]


def test_pipeline_of_odd_documents(spark, odd_documents, tmp_path):
    odd_documents.selectExpr("*", "length(text) as n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    import corpus_pipeline

    corpus_pipeline.run(spark, str(tmp_path)).count()
