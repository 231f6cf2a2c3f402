"""Ordinal ratings: planted grades are found in held-out documents, gradients are right, odd rows are harmless."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starforge.llm.quality import OrdinalModel, graded, keep_good, learn_quality, quality_ratings, rate

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def planted(spark, make_docs):
    """Made-up documents whose words tell their grade: poor ones shout, toxic ones insult."""
    draw, texts, labels = random.Random(1), [], []
    for n in range(900):
        grade = n % 3
        words = ["".join(draw.choices("abcdefghij", k=3)) for _ in range(60)]
        for _ in range(8):
            words[draw.randrange(60)] = (["buynow", "clickhere"], ["stupid", "idiot"], ["because", "therefore"])[grade][draw.random() < 0.5]
        texts.append(" ".join(words))
        labels.append((n, int(grade > 0), int(grade == 1)))
    return make_docs(texts), spark.createDataFrame(labels, LABELS)


def test_planted_grades_are_found_in_held_out_documents(planted):
    docs, labels = planted
    model = learn_quality(docs, graded(labels.filter("doc_id < 600")))
    rows = rate(docs.filter("doc_id >= 600"), model).collect()
    assert np.mean([row.keep == (row.doc_id % 3 == 2) for row in rows]) > 0.95
    mean = [np.mean([row.expected_grade for row in rows if row.doc_id % 3 == grade]) for grade in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert {row.doc_id % 3 for row in keep_good(docs, labels).collect()} == {2}


def test_learned_weights_are_a_maximum():
    # Compares the learned log-likelihood with that of slightly moved weights.
    draw = np.random.default_rng(2)
    grades = draw.integers(0, 3, 400)
    rows, buckets = np.nonzero(draw.random((400, 6)) < np.array([0.2, 0.5, 0.8])[grades][:, None])
    model = OrdinalModel.learn(rows, buckets, grades, steps=3000)
    scale = model.scale(rows, 400)

    def fit(weights):
        score = np.bincount(rows, weights[np.searchsorted(model.buckets, buckets)], 400) * scale
        edges = np.hstack([np.ones((400, 1)), model.reached(score, model.thresholds), np.zeros((400, 1))])
        return np.log(edges[np.arange(400), grades] - edges[np.arange(400), grades + 1]).sum() - (weights**2).sum() / 2

    best = fit(model.weights)
    for at in range(len(model.weights)):
        for move in (-0.05, 0.05):
            moved = model.weights.copy()
            moved[at] += move
            assert fit(moved) < best


def test_without_ratings_everything_stays(spark, make_docs):
    docs = make_docs(["some text", None, "", "some text"])
    for labels in ([], [(None, 1, 0)], [(1, None, None)], [(99, 1, 0)]):
        assert keep_good(docs, spark.createDataFrame(labels, LABELS)).count() == 4


def test_odd_rows(spark, planted, make_docs, scratch):
    _, labels = planted
    model = learn_quality(*(planted[0], graded(labels.unionByName(labels.limit(5)))))
    odd = make_docs([None, "", "because " * 100_000, "same", "same"]).selectExpr("*", "'clash' AS keep", "1 AS features")
    rows = {row.doc_id: row for row in rate(odd, model).collect()}
    assert len(rows) == 5 and rows[0].best_chance == rows[1].best_chance and rows[3].best_chance == rows[4].best_chance
    assert all(0 <= row.expected_grade <= 2 for row in rows.values()) and rows[2].features == 1
    assert rate(odd.limit(0), model).count() == 0
    planted[0].write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert quality_ratings(spark, scratch).count() == 900
