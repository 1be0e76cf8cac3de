"""Fingerprint groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from fluxline.llm.fingerprints import fingerprint_links, near_copies, simhash
from fluxline.llm.shared import word_pieces


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int]) -> dict[int, int]:
    """Per id, the smallest id reached over pairs that differ in at most two bits."""
    found = {x: x for x in prints}
    while True:
        lower = {a: min(found[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if lower == found:
            return found
        found = lower


def test_groups_of_odd_documents(spark, odd_documents):
    rng = random.Random(5)
    long = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(400)) for _ in range(4)]
    copies = [x.replace(" ", "\t", 3).upper() for x in long] + [x + " end" for x in long] + [x + " end of it" for x in long]
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    rows += [(100 + i, x) for i, x in enumerate(long + copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS node", "1 AS fingerprint", "2 AS n").repartition(5)
    found = near_copies(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert len(found) == len(rows)
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints)
    assert any(a != b for a, b in smallest_reachable(prints).items())


@pytest.mark.parametrize("segments", [4, 8, 16])
def test_links_connect_what_differs_in_two_bits(spark, segments):
    rng = random.Random(segments)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in rng.sample(range(64), rng.choice((1, 2, 3))):
                value ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()]
    links = fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"), segments).collect()
    assert all((prints[x.a] ^ prints[x.b]).bit_count() <= 2 for x in links)
    found = {x: x for x in prints}
    for _ in prints:
        for x in links:
            found[x.a] = found[x.b] = min(found[x.a], found[x.b])
    assert found == smallest_reachable(prints)


def test_without_documents_or_ids(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = near_copies(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "d")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (4, 4), (4, 4)]


def test_pieces_hold_all_words_in_order():
    text = b"  one two\tthree\n\nfour five" * 50
    for size in (1, 7, 64, 10**6):
        assert [w for piece in word_pieces(text, size) for w in piece] == text.split()
    assert simhash(None) == simhash(b" \n") == 0
