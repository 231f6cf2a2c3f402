"""Word tokens: the same ids as the tokenizer gives, for usual and odd texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from starforge.llm.word_tokens import WordTokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "word_bpe_49k.json")), reason="TOKENIZER_DIR names no tokenizer folder")
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", "m", "a", "b", " ", "\n", "1", "2", ".", ",", "!", "_", "-", "É", "é", "ß", "<|", "|>", "\x1c", "\t"]
PARTS += ["the", "'s", "''", "&", "ǅ", "\x7f", "~", "\0", "İ", "Σ", "́", "中", " ", "²", "×", "\U0001F600", "<|endoftext|>"]


@needs_tokenizer
def test_same_ids_as_the_tokenizer():
    tokens, draw = WordTokens(os.path.join(FOLDER, "word_bpe_49k.json")), random.Random(4)
    texts = ["", "x" * 50_000, "don't 'tis we'll o'clock rock'n'roll ''s 's's"]
    texts += ["".join(draw.choices(PARTS[: draw.choice([22, 35, len(PARTS)])], k=draw.randint(1, 14))) for _ in range(20_000)]
    for text in texts:
        expected = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == expected, text[:80]


@needs_tokenizer
def test_other_kinds_of_vocabularies_are_refused():
    with pytest.raises(ValueError, match="no byte-pair vocabulary with marked word ends"):
        WordTokens(os.path.join(FOLDER, "byte_bpe_50k.json"))
