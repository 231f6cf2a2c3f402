"""Packing: an exact round trip of the token ids, and sequences near the lower bound."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starforge.llm.packing import pack_documents
from starforge.llm.packing_plan import PackingPlan

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer folder")


@needs_tokenizer
def test_round_trip(make_docs):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello,  world!\n\tSo it's 42.", "café é ̈ <|endoftext|> \x1c x y", "a b c " * 900, "A,b. (C) it's 'Tis x_y e\u0301! \u039F\u03A3 \u0130x 3rd,4 a<|endoftext|>b!?...", "\u00C9t\u00E9, don't; WE'LL!! go... a-b's", "e\u0301,x"]
    texts += ["some words here " * n for n in range(1, 60)] + ["", "same", "same"]
    tokenizer, sequences, pieces = Tokenizer.from_file(TOKENIZER), defaultdict(dict), defaultdict(dict)
    for row in pack_documents(make_docs(texts), TOKENIZER, capacity=128).collect():
        assert row.length == len(row.ids) <= 128
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        sequences[row.sequence_id][row.offset] = row.length
        pieces[row.doc_id][row.start] = row.ids
    for n, text in enumerate(texts):
        ids = [i for _, part in sorted(pieces[n].items()) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places.items()):
            assert offset == end
            end += length
        assert end <= 128


@pytest.mark.parametrize("spread", ["long", "even", "one length", "full"])
def test_plan_places_all_near_the_lower_bound(spread):
    draw = random.Random(7)
    lengths = {
        "long": lambda: min(4096, int(draw.lognormvariate(6.5, 1)) + 1), "even": lambda: draw.randint(1, 4096),
        "one length": lambda: 1365, "full": lambda: 4096,
    }[spread]
    counts = np.bincount([lengths() for _ in range(20_000)], minlength=4097)
    plan = PackingPlan(counts, 4096)
    used = defaultdict(list)
    for length, first, last, sequence, per_sequence, offset in plan.table():
        for n in range(last - first):
            used[sequence + n // per_sequence].append((offset + n % per_sequence * length, length))
    assert sum(map(len, used.values())) == counts.sum()
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    bound = -(-int(counts @ np.arange(4097)) // 4096)
    assert len(used) <= bound * 1.02 + 2


@needs_tokenizer
def test_empty_table(make_docs):
    assert pack_documents(make_docs([]), TOKENIZER).count() == 0
