"""The Jaccard join against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fluxline.llm import similarity
from fluxline.llm.similarity import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, width: int, percent: int):
    sets = {}
    for d in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        runs = [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
        sets[d.doc_id] = set(runs)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d.doc_id, len(sets[d.doc_id]), find(d.doc_id)) for d in docs)


@pytest.mark.parametrize("frequent, block", [(0, 400_000), (3, 2000), (256, 400_000)])
def test_groups_passages_and_chains(spark, frequent, block):
    """Made-up texts: edited copies of one base, a shared passage, chains of small edits, and unrelated texts."""
    draw = random.Random(frequent)
    word = lambda: draw.choice("abcdefghij") + str(draw.randrange(300))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = [" ".join(passage + [word() for _ in range(draw.choice((5, 20, 80)))]) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randrange(8)):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(120)]
    for i in range(20):
        chain[i * 6] = word()
        texts.append(" ".join(chain))
    texts += [" ".join(word() for _ in range(n)) for n in range(1, 30)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, similar_documents(docs, 4, 85, frequent, block).collect()))
    assert found == brute_force(docs.collect(), 4, 85)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_short_texts_with_one_word_more(spark, width, percent):
    """Made-up texts of 1 to 12 words, each also with one word added in front or behind."""
    texts = []
    for n in range(1, 13):
        for side in ("front", "behind"):
            text = " ".join(f"{side}{n}w{i}" for i in range(n))
            texts += [text, f"more {text}" if side == "front" else f"{text} more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, similar_documents(docs, width, percent).collect()))
    assert found == brute_force(docs.collect(), width, percent)


def test_odd_documents(odd_documents):
    found = sorted(map(tuple, similar_documents(odd_documents).collect()))
    assert found == brute_force(odd_documents.collect(), 5, 80)
    assert similar_documents(odd_documents.where("false")).count() == 0
    nameless = similar_documents(odd_documents.selectExpr("cast(null as long) as doc_id", "text"))
    assert {r.component_id for r in nameless.collect()} == {None}


def test_index_meets_every_linked_pair():
    draw = np.random.default_rng(3)
    for size in (7, 20, 63, 64, 75, 400):
        for _ in range(50):
            a = np.unique(draw.integers(0, 2**63, size, np.uint64))
            shared = similarity.least_shared(size, 85)
            b = np.unique(np.concatenate([draw.permutation(a)[:shared], draw.integers(0, 2**63, draw.integers(0, 2), np.uint64)]))
            if 100 * shared < 85 * (len(a) + len(b) - shared):
                continue
            starts = [x[: similarity.start_length(len(x), 85)] for x in (a, b)]
            counts = {e: int(draw.integers(2, 9)) for e in np.concatenate(starts)}
            entries = [similarity.index_entries(len(x), s, np.array([counts[e] for e in s]), 85, 4) for x, s in zip((a, b), starts)]
            assert len(np.intersect1d(*entries))


def test_stored_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    assert sorted(map(tuple, similarity.joined_documents(spark, medium_tables).collect())) == brute_force(docs, 4, 85)
