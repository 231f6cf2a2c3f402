"""Near-copy groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from starforge.llm import near_copies
from starforge.llm.components import connected_groups
from starforge.llm.near_copies import drop_near_copies, near_copy_groups


def shingle_set(text):
    words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts):
    sets = [shingle_set(t) for t in texts]
    links, group = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return links, group


def made_up_texts():
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(3000)]
    originals = [[draw.choice(vocabulary) for _ in range(draw.randint(30, 300))] for _ in range(60)]
    texts = [" ".join(words) for words in originals]
    for words in originals[:25]:
        for _ in range(6):
            changed = list(words)
            for _ in range(draw.randint(0, 3 + len(words) // 60)):
                changed[draw.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts + [None, "", " \n", "one two", "one two", "one\ntwo", "one two three"]


@pytest.mark.parametrize("small", [False, True])
def test_matches_brute_force(make_docs, monkeypatch, small):
    if small:  # buckets that must be split, and groups compared piece by piece
        monkeypatch.setattr(near_copies, "BUCKET", 3)
        monkeypatch.setattr(near_copies, "PIECE", 3)
    texts = made_up_texts()
    links, groups = brute_force(texts)
    found = {row.doc_id: row for row in near_copy_groups(make_docs(texts)).collect()}
    assert [found[n].n_links for n in range(len(texts))] == links
    assert [found[n].group_id for n in range(len(texts))] == groups


def test_drop_keeps_first_of_each_group(make_docs):
    texts = made_up_texts()
    docs = make_docs(texts).selectExpr("*", "source AS group_id", "source AS digest")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_force(texts)[1]))
    assert drop_near_copies(make_docs([])).count() == 0


def test_connected_groups(spark):
    chain = [(n, n + 1) for n in range(40)] + [(100, 102), (101, 102), (7, 7)]
    found = {r.node: r.group for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {101: 100, 102: 100}
