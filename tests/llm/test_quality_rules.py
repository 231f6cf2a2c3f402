"""Quality rules: measures equal a plain version, and weighed votes tell planted poor text from good."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm.quality_rules import MEASURES, VoteModel, measure, quality_judged, weigh_votes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
ODD = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "same line\nsame line\n\n \n \nsame line \nsame line",
    "é è ü 中文 字 符 \U0001F600", "### $$$ || && %5 <a>", "tab\tand\x0Bvertical\x0Cfeed\r\nend\r\nend\r", "WORD!! WORD!! -- .. no", "\x00 \x00 ok",
    "long " + "y" * 100_000, "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8",
]


def plain(text):
    """All measures of one text, straight from their definitions."""
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for n, window in enumerate(windows):
        if counts[window] > 1:
            covered |= set(range(n, n + 8))
    letters = [c for c in text if c.isascii() and c.isalpha()]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), len(lines),
        len(letters), sum(c.isupper() for c in letters), sum(text.count(c) for c in MARKS),
        sum(a == b and a in MARKS for a, b in zip(text, text[1:])), sum(all(c in MARKS for c in word) for word in words),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def test_measures_equal_plain_version(make_docs):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choices("ab", k=draw.randint(1, 60))) for _ in range(200)]
    texts += ["\n".join(" ".join(draw.choices(["x", "y!", "", "Z"], k=3)) for _ in range(draw.randint(1, 30))) for _ in range(100)]
    docs = make_docs(texts).selectExpr("*", "0 AS n_words")
    found = {row.doc_id: tuple(row)[1:] for row in measure(docs).select("doc_id", *MEASURES).collect()}
    assert found == {n: plain(text) for n, text in enumerate(texts)}


@pytest.mark.parametrize("documents", [300, 20_000])
def test_learns_planted_accuracies(documents):
    draw = np.random.default_rng(1)
    good = draw.random(documents) < 0.8
    on_good, on_poor = np.array([0.99, 0.98, 0.99, 0.97, 0.99]), np.array([0.9, 0.6, 0.8, 0.7, 0.5])
    right = draw.random((documents, 5)) < np.where(good[:, None], on_good, on_poor)
    votes = np.where(right == good[:, None], 1, -1) * (draw.random((documents, 5)) < 0.9)
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    model = VoteModel.learn(patterns, counts)
    assert (((model.chance(patterns) > 0.5)[index.ravel()]) == good).mean() > 0.95
    if documents > 1000:
        assert abs(model.good - 0.8) < 0.02
        assert np.abs(model.right - [on_good, on_poor]).max() < 0.05


def test_one_false_alarm_is_forgiven_and_poor_text_goes(spark, make_docs, scratch):
    # Made-up documents: plain sentences, one of them rich in capitals, and shouted or decorated ones.
    draw = random.Random(2)
    sentence = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(12)) + "."
    good = ["\n".join(sentence() for _ in range(8)) for _ in range(150)]
    poor = [re.sub(" ", "!! ", text).upper() for text in good[:10]] + [re.sub(" ", "### ", text) for text in good[10:20]]
    texts = good + poor + [good[30].upper(), "too short", None, ""]
    make_docs(texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in quality_judged(spark, scratch).collect()}
    assert {n for n, row in rows.items() if row.kept} == {*range(len(good)), len(good) + len(poor)}
    assert {n for n, row in rows.items() if row.base_failed} == {len(texts) - 3, len(texts) - 2, len(texts) - 1}


def test_no_documents(make_docs):
    judged, _ = weigh_votes(measure(make_docs([])))
    assert judged.count() == 0 and judged.columns[-2:] == ["quality", "kept"]
