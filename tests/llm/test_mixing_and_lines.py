"""Source mixing and line removal against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from fluxline.llm.lines import dedup_lines, deduplicated_lines
from fluxline.llm.mixing import mix_sources, mixed_documents, plan_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out by weight, again and again, what full sources leave over."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_names = [x for x in names if x not in full]
        level = left / max(1, sum(weight[x] for x in open_names))
        over = [x for x in open_names if weight[x] * level > 2 * sizes[x]]
        if not over:
            return full | {x: weight[x] * level for x in open_names}
        for x in over:
            full[x] = 2.0 * sizes[x]
            left -= full[x]


def check_plan(docs, plan):
    sizes = defaultdict(int)
    for d in docs:
        sizes[d.source] += len(WORD.findall(d.text or ""))
    wanted, source = targets(sizes), {d.doc_id: d.source for d in docs}
    for row in plan:
        assert row.source_size == sizes[source[row.doc_id]]
        assert row.target == pytest.approx(wanted[source[row.doc_id]])
        assert row.taken % max(1, row.size) == 0 and row.taken <= 2 * row.size


def test_mix_of_stored_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    plan = mixed_documents(spark, medium_tables).collect()
    check_plan(docs, plan)
    assert sorted(plan) == sorted(mixed_documents(spark, medium_tables).collect())
    total = sum(r.taken for r in plan) / sum(r.size for r in plan)
    assert total == pytest.approx(1.5, rel=0.05)


def test_mix_of_odd_documents(spark, odd_documents):
    plan = plan_mix(odd_documents).selectExpr("doc.doc_id", "size", "source_size", "target", "size * copies as taken", "copies")
    check_plan(odd_documents.collect(), plan.collect())
    mixed = mix_sources(odd_documents)
    assert mixed.columns == odd_documents.columns
    copies = Counter({r.doc_id: 0 for r in plan.collect()})
    for row in plan.collect():
        copies[row.doc_id] += row.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mix_sources(odd_documents.where("false")).count() == 0
    assert mix_sources(odd_documents.where("text is null")).count() == 0


def plain_dedup(docs) -> dict:
    """Per document row: lines, dropped lines, kept text."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for d in docs:
        for line in (d.text or "").split("\n"):
            holders[key(line)].add(d.doc_id)
    rows = []
    for d in docs:
        lines = (d.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == d.doc_id]
        rows.append((d.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows)


def test_lines_of_odd_documents(odd_documents):
    found = dedup_lines(odd_documents).selectExpr("doc.doc_id", "kept.n_lines", "kept.n_dropped", "kept.text").collect()
    assert sorted(map(tuple, found)) == plain_dedup(odd_documents.collect())
    assert dedup_lines(odd_documents.where("false")).count() == 0
    nameless = dedup_lines(odd_documents.selectExpr("cast(null as long) as doc_id", "text")).select("kept.n_dropped")
    assert {r.n_dropped for r in nameless.collect()} == {0}


def test_lines_of_stored_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    wanted = [(a, b, c, hashlib.sha256(text.encode()).hexdigest()) for a, b, c, text in plain_dedup(docs)]
    assert sorted(map(tuple, deduplicated_lines(spark, medium_tables).collect())) == wanted
    assert sum(x[2] for x in wanted) > 0
