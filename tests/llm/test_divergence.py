"""Source divergence against the sums written out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fluxline.llm import divergence
from fluxline.llm.divergence import source_divergence

UNIT = 10**9


def plain_divergence(rows: list[tuple], top: int) -> dict[tuple, tuple[int, int]]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = {}
    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= 3]

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept)
            return {t: 1 + UNIT * (own[t] + 1) // (total + len(kept)) for t in kept}

        groups = {s: c for (x, s), c in counts.items() if x == lang}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, own in groups.items():
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode()): (-v, i + 1) for i, (v, item) in enumerate(values)}
    return found


def test_equals_plain_sums(spark, odd_documents, monkeypatch):
    # Small bounds give several trees, tables and parts of counts.
    for name in ("TREE", "TABLE", "OPEN_TERMS"):
        monkeypatch.setattr(divergence, name, 40)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdeÄéß語" for b in "vwxyz"]
    rows = [(r.lang, r.source, r.text) for r in odd_documents.collect()]
    for i in range(150):
        text = rng.choice(" ,\n7").join(rng.choice(words[: 5 + i % 40]) for _ in range(i % 30))
        rows.append((rng.choice(["en", "de", None]), rng.choice(["a", "b", "", None, "B", "é"]), text))
    rows += [("en", "no words", "12 !"), ("it", "x", "only once"), ("it", "y", None), ("pl", "z", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS count", "3 AS rank").repartition(4)
    found = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in source_divergence(docs, top=7).collect()}
    assert found == plain_divergence(rows, top=7)
    assert found["it", "x", "pair", "y"] == (0, 1)


def test_without_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([0, 1, 10**12, 9 * 10**14]), np.array([10**15, 3, 10**12 + 7, 10**15])
    expected = [1 + UNIT * (c + 1) // t for c, t in zip(counts.tolist(), totals.tolist())]
    assert divergence.shares(counts, totals).tolist() == expected
