"""Secret scans; all credentials below are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.guess_cost import guess_cost
from starforge.llm.secrets import find_secrets, frequent_words, scan_secrets

LETTERS = {c: f"[{c.upper()}{c}]" for c in "abcdefghijklmnopqrstuvwxyz"}


def plain(text):
    """The fixed patterns as stated: match anything, then drop what is too short."""
    names = "|".join("".join(LETTERS.get(c, c) for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
    found = [
        ("assign", m.start(), m.end())
        for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6
    ]
    found += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


PARTS = st.sampled_from(["password", "Token", "api_key", "apiKEY", "toKen", "ſecret", "=", ": ", '"', "abc12", "deadbeef", "AKIA", "Q7Z", "AKIAAKIA", " ", "é", "\n"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=25))
def test_fixed_patterns(parts):
    text = "".join(parts)
    assert [s for s in find_secrets(text) if s[0] != "strong"] == plain(text)


def test_guess_cost_tells_placeholders_from_keys():
    for placeholder in ("changeme2024", "password123", "aaaaaaaaaaaaaaaa", "qwertyuiop", "yourtokenhere", "Example-1999"):
        assert guess_cost(placeholder) < 10, placeholder
    for key in ("9f3b7c1e0a5d", "Tr7#kV!p2Lq9", "mZx83hQpLw0s"):
        assert guess_cost(key) >= 10, key
    assert guess_cost("") == 0


def test_scan(make_docs):
    texts = [None, "", "pwd: Tr7#kV!p2Lq9 end", "password=changeme2024", "a" * 200_000, "the password is secret: none"]
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(make_docs(texts)).collect()}
    assert rows == {0: [], 1: [], 2: [("strong", 5, 17)], 3: [("assign", 0, 21)], 4: [("hex", 0, 200_000)], 5: []}
    assert scan_secrets(make_docs([])).count() == 0


def strong(text):
    return [text[start:end] for kind, start, end in find_secrets(text) if kind == "strong"]


def test_values_are_read_to_their_end():
    assert strong('password="Tr7(kV!p2Lq9"') == ["Tr7(kV!p2Lq9"]
    assert strong("{'api_key': 'Tr7, kV!p2 Lq9;x'}") == ["Tr7, kV!p2 Lq9;x"]
    assert strong('password="Tr7#kV!p2Lq9\nnext line') == ["Tr7#kV!p2Lq9"]
    assert strong('secret: "nobody should ever read this, please."') == []
    assert strong("token = tokenizer.next_token()") == []


def test_words_of_the_corpus_are_no_secrets(make_docs):
    prose = ["Authentication is mandatory, as ever.", "mandatory authentication: Mandatory rules", None, ""]
    assert frequent_words(make_docs(prose))[:2] == ["authentication", "mandatory"]
    assert frequent_words(make_docs([*prose, "authentication"]), many=1) == ["authentication"]
    # Both words stand in two documents, so there is no most frequent one.
    assert frequent_words(make_docs(prose), many=1) == frequent_words(make_docs([])) == []
    found = scan_secrets(make_docs(["Password: mandatory", "token: authentication", "pwd: mZx83hQpLw0s", *prose])).collect()
    assert {r.doc_id: [s.kind for s in r.spans if s.kind == "strong"] for r in found if r.doc_id < 3} == {0: [], 1: [], 2: ["strong"]}
