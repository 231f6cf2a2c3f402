"""Exact de-duplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from starforge.llm.exact_copies import drop_exact_copies, mark_exact_copies

ROWS = [(n, "the same text" if n % 3 == 0 else f"text {n // 2}", "en", "web") for n in range(200)]
ROWS += [(200, None, None, None), (201, "", "en", "web"), (202, "x" * 100_000, "en", "web"), (202, "x" * 100_000, "en", "web")]


def test_marks_match_grouping(make_docs):
    groups = defaultdict(list)
    for n, text, *_ in ROWS:
        groups[text or ""].append(n)
    # A support of 5% makes the text on a third of the rows a heavy hitter and leaves the rest to the shuffle.
    found = mark_exact_copies(make_docs(ROWS), support=0.05).collect()
    assert len(found) == len(ROWS)
    texts = {n: text or "" for n, text, *_ in ROWS}
    for row in found:
        group = groups[texts[row.doc_id]]
        assert (row.keep_id, row.group_size) == (max(group), len(group))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert sum(row.kept for row in found) == len(groups)


def test_drop_keeps_one_row_per_text_and_clashing_columns(make_docs):
    docs = make_docs(ROWS).selectExpr("*", "source AS _digest", "source AS _rank", "source AS _stay")
    kept = drop_exact_copies(docs, support=0.05)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(row.doc_id for row in rows) == sorted({t or "": n for n, t, *_ in ROWS}.values())


def test_empty_table(make_docs):
    assert mark_exact_copies(make_docs([])).count() == 0
    assert drop_exact_copies(make_docs([])).count() == 0
