"""Source mixing: budgets against a plain water-filling loop, documents against their budget."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from starforge.llm.source_mixing import mix_sources, mixing_plan


def budgets(sizes, weights, most):
    """Share by weight and reshare the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def rows():
    out = [(n, "word " * (n % 7 + 1), "en", f"s{n % 5}" if n % 3 else "big") for n in range(900)]
    return out + [(900, None, None, None), (901, "a b\tc\nd", "en", None), (902, "w " * 5000, "en", "s1"), (903, "tiny", "en", "a")]


def test_plan(make_docs):
    found = mixing_plan(make_docs(rows())).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    source = {n: s for n, _, _, s in rows()}
    words = {n: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for n, t, _, _ in rows()}
    assert {row.doc_id: row.size for row in found} == words
    for row in found:
        name = source[row.doc_id]
        sizes[name] += row.size
        taken[name] += row.taken
        largest[name] = max(largest[name], row.size)
        assert row.taken == row.size * row.copies <= 3 * row.size
    expected = budgets(sizes, (5, 2, 1), 3)
    for row in found:
        assert row.target == pytest.approx(expected[source[row.doc_id]])
        assert row.source_size == sizes[source[row.doc_id]]
    for name, target in expected.items():
        assert abs(taken[name] - target) <= largest[name] / 2 + 1e-6


def test_mix_follows_plan_and_repeats(make_docs):
    docs = make_docs(rows())
    plan = {row.doc_id: row.copies for row in mixing_plan(docs).collect()}
    again = {row.doc_id: row.copies for row in mixing_plan(docs.repartition(7)).collect()}
    assert plan == again
    counts = {row.doc_id: row["count"] for row in mix_sources(docs).groupBy("doc_id").count().collect()}
    assert counts == {n: c for n, c in plan.items() if c}


def test_empty_tables(make_docs):
    assert mixing_plan(make_docs([])).count() == 0
    assert mixing_plan(make_docs([None, ""])).agg({"taken": "sum"}).first()[0] == 0
