"""Token alignment: equal to a plain version that reads one text at a time with the reference tokenizers."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm.token_alignment import align_documents, group_ends, tokens_aligned

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="TOKENIZER_DIR names no tokenizer folder")
TEXTS = [
    None, "", " ", "\n", "a", "Hello,  world!\n\tSo it's 42.", "café é ̈ <|endoftext|> <s> </s> x y", "1234567 12 345", "▁ already a mark",
    "▁", "中文字符 и русский", "\U0001F600 \U0001F468‍\U0001F469", "\x00\x01 odd", "  leading and trailing  ", "a b c " * 3000,
    "internationalisation uncharacteristically " * 40, "<0x41> bytes", "same text", "same text", "\r\n\r\n  \t x", "x" * 5000,
]


def plain(texts):
    """Rows as the registered query gives them, from byte offsets kept in dictionaries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}
    assert ByteLevel().decode([chr(256 + 32)]) == " "
    rows, pairs = [], Counter()
    for text in texts:
        body = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != body or b"".join(bytes_b) != body:
            rows.append(([], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [[i for i, at in zip(ids, ends, strict=True) if start < at <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append(sides)
            start = end
        links = [(left[-1], right[-1]) for left, right in groups]
        pairs.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((a, b, links, hashlib.sha256(written.encode()).hexdigest()))
    most = Counter()
    for (_, right), count in pairs.items():
        most[right] = max(most[right], count)
    return [
        (n, len(a), len(b), len(links), len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), digest)
        for n, (a, b, links, digest) in enumerate(rows)
    ]


@needs_tokenizers
def test_equals_plain_version(spark, make_docs, scratch):
    docs = make_docs(TEXTS)
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, tokens_aligned(spark, scratch).collect())) == plain(TEXTS)


@needs_tokenizers
def test_groups_are_returned_and_clashing_columns_ignored(make_docs):
    paths = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    docs = make_docs(["Hello there"]).selectExpr("*", "1 AS links", "2 AS n_a")
    row = align_documents(docs, *paths).first()
    assert row.groups.count(";") + 1 == row.n_groups == len(row.links)
    assert align_documents(docs.limit(0), *paths).count() == 0


@pytest.mark.parametrize("alike", [0.05, 0.5, 0.98])
def test_group_ends_on_random_cuts(alike):
    draw = random.Random(3)
    ends = [set(), set()]
    for at in range(1, 5000):
        if draw.random() < alike:
            for side in ends:
                side.add(at)
        elif draw.random() < 0.7:
            ends[draw.random() < 0.5].add(at)
    a, b = (np.array(sorted(side | {5000})) for side in ends)
    last_a, last_b = group_ends(a, b)
    assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
