"""Removal of repeated passages against a dictionary of all 100-byte strings."""

from __future__ import annotations

import random

import pytest

from starforge.llm.repeated_passages import COMMON, remove_repeated_passages, sorted_runs


def brute_force(texts):
    seen, out = set(), []
    for text in texts:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(body[at : at + 100])
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        runs = [i for i, g in enumerate(gone) if g and (not i or not gone[i - 1])]
        out.append((len(body), len(runs), kept))
    return out


@pytest.mark.parametrize("common_from", [COMMON, 20, 1])
def test_matches_brute_force(make_docs, common_from):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    passages = [" ".join(word() for _ in range(draw.randint(15, 60))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(draw.randint(0, 5)):
            passage = draw.choice(passages)
            cut = draw.randint(0, len(passage) // 2)
            parts.append(draw.choice([passage, passage[cut:], passage[: -cut or None], " ".join(word() for _ in range(20))]))
        texts.append(draw.choice([" ", "\n", ""]).join(parts))
    texts += [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "\0" * 130, "x" + "\0" * 130, texts[3], texts[3]]
    found = {row.doc_id: row for row in remove_repeated_passages(make_docs(texts), common_from=common_from).collect()}
    for n, (size, runs, kept) in enumerate(brute_force(texts)):
        assert (found[n].n_bytes, len(found[n].removed), bytes(found[n].kept)) == (size, runs, kept), n


def test_one_of_several_equal_rows_keeps_its_text(make_docs):
    text = "".join(random.Random(1).choices("abcdefgh ", k=400))
    rows = [(7, text, "en", "web")] * 3 + [(-5, "x" + text, "en", "web"), (7, text[:150], "en", "web"), (None, text, "en", "web")]
    found = sorted((str(row.doc_id), row.n_bytes, bytes(row.kept)) for row in remove_repeated_passages(make_docs(rows[:3])).collect())
    assert [len(kept) for _, _, kept in found] in ([0, 0, 400], [0, 400, 0], [400, 0, 0])
    found = remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((row.doc_id or 0, len(row.kept)) for row in found) == [(-5, 401), (0, 400), (7, 0), (7, 0), (7, 0), (7, 0)]


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_common_passage_is_spread_over_buckets(make_docs):
    draw = random.Random(5)
    other = lambda: "".join(draw.choice("abcdefgh ") for _ in range(150))
    passage = other() + other()
    texts = make_docs([other() + passage + other() for _ in range(600)]).selectExpr("doc_id AS id", "text").coalesce(2)
    runs = sorted_runs(texts, 32, common_from=100).filter("shared IS NOT NULL")
    suffixes = [row.n for row in runs.selectExpr("bucket", "length(shared) AS n").groupBy("bucket").sum("n").toDF("bucket", "n").collect()]
    assert max(suffixes) < 3 * sum(suffixes) / 32
