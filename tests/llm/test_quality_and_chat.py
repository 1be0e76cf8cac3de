"""Quality rules against plain Python, and linked tool calls."""

from __future__ import annotations

import json
import re
from collections import Counter

import numpy as np
import pytest

from fluxline.llm.chat import format_chats
from fluxline.llm.quality import host_rates, judge_documents, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_measures_of_odd_documents(odd_documents):
    found = judge_documents(odd_documents).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == sorted((d.doc_id, *plain_measures(d.text)) for d in odd_documents.collect())
    assert judge_documents(odd_documents.where("false")).count() == 0


def test_measures_of_stored_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    found = judged_documents(spark, medium_tables).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((d.doc_id, *plain_measures(d.text)) for d in docs)
    assert not any(r.kept for r in found if r.base_failed)
    assert all(r.kept for r in found if not r.rule_failed)
    assert len({r.kept for r in found if r.rule_failed and not r.base_failed}) == 2


def test_small_hosts_are_shrunk_and_bad_hosts_fall(spark):
    rows = [("good", False)] * 400 + [("bad", True)] * 380 + [("bad", False)] * 20 + [("tiny", True)] + [(None, False)] * 200
    rates = {r.host: r.host_rate for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.05 and rates[None] < 0.05
    assert 0.4 < rates["tiny"] < 0.9


SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "ping": {}}


def test_results_follow_their_calls(spark):
    """Made-up chat turns: a result before its call, an orphan, wrong arguments, a call without a result."""
    call = "struct<call_id string, name string, arguments string>".replace(" string", ":string")
    good, bad = '{"query": "x", "limit": 3}', '{"limit": "three"}'
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 2, "assistant", None, [("b", "search", good), ("a", "ping", "{}")], None),
        (1, 1, "tool", "A", None, "a"),
        (1, 3, "tool", "B", None, "b"),
        (1, 4, "tool", "lost", None, "z"),
        (1, 5, "assistant", "so", [("c", "search", bad)], None),
        (1, 6, "tool", "C", None, "c"),
        (1, 7, "assistant", "and", [("d", "search", good)], None),
        (1, 8, "assistant", "", [("e", "nothing", "[1"), (None, None, None)], None),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, calls array<{call}>, result_of string")
    found = sorted(format_chats(messages, SCHEMAS).where("conv_id = 1").collect(), key=lambda r: (r.turn, r.position))
    assert [(r.turn, r.place, r.call_id, r.status) for r in found] == [
        (0, 0, None, "ok"), (2, 0, None, "ok"), (2, 1, "b", "ok"), (2, 2, "a", "ok"), (4, 0, "z", "unlinked"),
        (5, 0, None, "invalid call"), (5, 1, "c", "ok"), (7, 0, None, "unanswered"), (8, 0, None, "invalid call"),
    ]
    for row in found:
        assert row.message == json.dumps(json.loads(row.message), sort_keys=True, separators=(",", ":"))
    assert json.loads(found[1].message)["tool_calls"][0] == {"arguments": {"limit": 3, "query": "x"}, "id": "b", "name": "search"}
    assert format_chats(messages, SCHEMAS).count() == len(rows)
    assert format_chats(messages.where("false"), SCHEMAS).count() == 0


def test_results_with_calls_of_their_own(spark):
    """Made-up chat turns: results that call tools again, with right and wrong arguments, unanswered, and before their call."""
    call = "struct<call_id:string, name:string, arguments:string>"
    good = '{"query": "x"}'
    rows = [
        (0, "assistant", "go", [("a", "search", good), ("b", "ping", "{}"), ("c", "ping", "{}")], None),
        (1, "tool", "A", [("d", "search", good)], "a"),
        (2, "tool", "B", [("e", "search", "{}")], "b"),
        (3, "tool", "C", [("f", "ping", "{}")], "c"),
        (4, "tool", "D", None, "d"),
        (5, "tool", "E", [], "e"),
        (6, "tool", "G", [("h", "ping", "{}")], "g"),
        (7, "assistant", "late", [("g", "ping", "{}")], None),
        (8, "tool", "H", None, "h"),
    ]
    messages = spark.createDataFrame([(1, *r) for r in rows], f"conv_id long, turn long, role string, text string, calls array<{call}>, result_of string")
    found = sorted(format_chats(messages, SCHEMAS).collect(), key=lambda r: (r.turn, r.position))
    assert [(r.turn, r.place, r.call_id, r.status) for r in found] == [
        (0, 0, None, "ok"), (1, 0, "a", "ok"), (1, 1, "d", "ok"), (2, 0, "b", "invalid call"), (2, 1, "e", "ok"),
        (3, 0, "c", "unanswered"), (7, 0, None, "ok"), (7, 0, "g", "ok"), (7, 1, "h", "ok"),
    ]
    assert json.loads(found[1].message) == {
        "content": "A", "role": "tool", "tool_call_id": "a", "tool_calls": [{"arguments": {"query": "x"}, "id": "d", "name": "search"}],
    }
    for row in found:
        assert row.message == json.dumps(json.loads(row.message), sort_keys=True, separators=(",", ":"))


def test_chains_of_calls_in_any_order(spark):
    """Made-up chat turns: a chain of calls in random order; walking the links shows that every result follows its call."""
    call = "struct<call_id:string, name:string, arguments:string>"
    turns = np.random.default_rng(3).permutation(41).tolist()
    rows = [(1, turns[i], "tool" if i else "assistant", f"m{i}", [(f"c{i}", "ping", "{}")] if i < 40 else None, f"c{i - 1}" if i else None) for i in range(41)]
    rows += [(2, 0, "tool", "x", [("p", "ping", "{}")], "q"), (2, 1, "tool", "y", [("q", "ping", "{}")], "p"), (2, 2, "tool", "z", [("s", "ping", "{}")], "s")]
    columns = f"conv_id long, turn long, role string, text string, calls array<{call}>, result_of string, open string, asked string"
    messages = spark.createDataFrame([(*r, "extra", "extra") for r in rows], columns)
    found = sorted(format_chats(messages, SCHEMAS).collect(), key=lambda r: (r.conv_id, r.turn, r.position))
    assert [json.loads(r.message)["content"] for r in found if r.conv_id == 1] == [f"m{i}" for i in range(41)]
    assert {r.status for r in found if r.conv_id == 1} == {"ok"}
    assert [(r.turn, r.status) for r in found if r.conv_id == 2] == [(0, "circular"), (1, "circular"), (2, "circular")]


def test_verdict_of_soft_failures_follows_the_host(spark):
    """Made-up hosts: the same text with many symbols stays where few documents fail and goes where many do."""
    word = lambda i: "".join(chr(97 + (i // 26**k) % 26) for k in range(3))
    clean = " ".join(word(7 * i) for i in range(80))
    symbols = clean + " |" * 30
    rows = [("good", clean)] * 60 + [("good", symbols)] * 2 + [("bad", clean)] * 26 + [("bad", symbols)] * 24 + [("worst", symbols)] * 40 + [("worst", clean), ("good", "short")]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    failed = {h: [t != clean for x, t in rows if x == h] for h, _ in rows}
    usual = sum(map(sum, failed.values())) / len(rows)
    noise = usual * (1 - usual)
    apart = sum((sum(f) / len(f) - usual) ** 2 - noise / len(f) for f in failed.values()) / len(failed)
    weight = min(1000, max(2, noise / apart - 1))
    for i, (host, text) in enumerate(rows):
        rate = (sum(failed[host]) + weight * usual) / (len(failed[host]) + weight)
        assert found[i].host_rate == pytest.approx(rate)
        assert found[i].kept == (text != "short" and rate <= 0.5 and (text == clean or rate <= usual))
    assert {(h, t == clean): found[i].kept for i, (h, t) in enumerate(rows) if t != "short"} == {
        ("good", True): True, ("good", False): True, ("bad", True): True, ("bad", False): False, ("worst", True): False, ("worst", False): False,
    }
