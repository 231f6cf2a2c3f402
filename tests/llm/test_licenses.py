"""License scans: phrases against a regular expression, templates on varied wordings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.license_templates import TEMPLATES, TemplateAutomaton, compile_templates, words_of
from starforge.llm.licenses import find_licenses, scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
WORDS = ["MIT", "License", "apache", "General", "public", "license", "licenses", "é", "x-y", "2.0", "\n", "Mit-License"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(WORDS), max_size=20))
def test_phrases(parts):
    text = " ".join(parts)
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    assert [w.decode() for w in words_of(text)] == words
    expected = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
    assert sorted((at, label) for label, at in find_licenses(words_of(text), {})[0]) == expected


def test_optional_and_replaceable_wording():
    automaton = TemplateAutomaton("by {2} the [very [best]] end")
    for text in ("by me the end", "by you two the end", "by me the very end", "by me the very best end"):
        assert automaton.accepts(words_of(text), 0), text
    for text in ("by the end", "by one two three the end", "by me the best end", "by me the very", "by me an end"):
        assert not automaton.accepts(words_of(text), 0), text


def test_own_wording_is_accepted():
    automata = compile_templates()
    for label, template in TEMPLATES.items():
        full = re.sub(r"\{\d+\}", "somebody", template).replace("[", "").replace("]", "")
        short = template
        while "[" in short:
            short = re.sub(r"\[[^\[\]]*\]", "", short)
        for text in (full, re.sub(r"\{\d+\}", "somebody", short)):
            assert label in {found for found, _ in find_licenses(words_of("before " + text + " after"), automata)[1]}, label


def test_scan(make_docs):
    texts = [None, "", "x Released under the MIT License.", "license " * 50_000, "Licensed under CC BY-NC 4.0"]
    rows = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    assert [rows[n].n_words for n in range(5)] == [0, 0, 6, 50_000, 7]
    assert [tuple(x) for x in rows[2].named] == [("mit", 4)]
    assert [tuple(x) for x in rows[2].matched] == [("mit", 1)]
    assert [x.label for x in rows[4].matched] == ["cc-by-nc-4.0"]
    assert scan_licenses(make_docs([])).count() == 0
