"""Languages: planted ones are told apart in held-out texts, and odd rows have defined answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starforge.llm.languages import LanguageModel, identify_languages, languages_identified, learn_languages

# Made-up languages: each draws its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "oui", "que"], "dd": ["ción", "ñor", "el"], "ee": ["при", "ять", "не"]}


@pytest.fixture(scope="module")
def planted(make_docs):
    draw, rows = random.Random(3), []
    for n in range(600):
        lang = [*SYLLABLES][n % 5 if n % 2 else 0]
        rows.append((n, " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(30)), lang, "web"))
    return make_docs(rows)


def test_held_out_texts(spark, planted, scratch):
    planted.write.parquet(f"{scratch}/documents.parquet")
    truth = {row.doc_id: row.lang for row in planted.collect()}
    rows = languages_identified(spark, scratch).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 600 and len(held_out) > 100
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in held_out]) > 0.98


def test_decoding_takes_the_code_word_of_least_loss():
    draw = np.random.default_rng(1)
    profiles = draw.random((60, 8)).astype(np.float32)
    model = LanguageModel.learn(profiles, np.array(["x", "y", "z"])[profiles[:, :3].argmax(axis=1)])
    best, likely = model.decode(profiles)
    for row, profile in enumerate(profiles):
        margins = profile @ model.weights[:-1] + model.weights[-1]
        losses = [sum(np.log1p(np.exp(-bit * margin)) for bit, margin in zip(code, margins, strict=True)) for code in model.code]
        assert best[row] == np.argmin(losses) and 0 < likely[row] <= 1


def test_odd_rows(planted, make_docs):
    model = learn_languages(planted.unionByName(planted.limit(3)))
    odd = make_docs([None, "", " 123 !!", "kato mika " * 50_000, "schung", "schung"]).selectExpr("*", "'clash' AS score")
    rows = {row.doc_id: row for row in identify_languages(odd, model).collect()}
    assert [rows[n].lang_pred for n in range(6)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert all(rows[n].score == 0 for n in range(3)) and rows[4].score == rows[5].score > 0
    assert identify_languages(odd.limit(0), model).count() == 0
    assert learn_languages(planted.limit(0)) is None
    assert {row.lang_pred for row in identify_languages(odd, None).collect()} == {"und"}
