"""The stages run together: kept documents can be read back from the packed sequences, odd rows included."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer folder")
LABELS = "doc_id long, quality int, toxic int"


def rebuilt(rows):
    """Token ids of each document as often as it was packed, read from the sequences."""
    sequences, found = defaultdict(dict), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id][row.offset] = row
    for parts in sequences.values():
        end = 0
        for offset, row in sorted(parts.items()):
            assert offset == end and len(row.ids) == row.length
            end += row.length
            found[row.doc_id].append(list(row.ids))
        assert end <= 4096
    return found


def test_pipeline_without_ratings_keeps_one_of_each_text(spark, make_docs, scratch):
    from tokenizers import Tokenizer

    # Made-up documents: distinct ones, an exact copy, a near copy, a repeated row, null and empty texts.
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(30)]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "web"), (101, texts[1] + " more", "en", "web"), rows[2], (102, None, None, None), (103, "", "en", "web")]
    make_docs(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    found, tokenizer = rebuilt(corpus_pipeline.run(spark, scratch).collect()), Tokenizer.from_file(TOKENIZER)
    text_of = {row[0]: row[1] or "" for row in rows}
    for number, copies in found.items():
        expected = tokenizer.encode(text_of[number], add_special_tokens=False).ids + [1]
        assert all(ids == expected for ids in copies)
    assert set(range(2, 30)) | {100} <= found.keys()
    assert 0 not in found and len({1, 101} & found.keys()) == 1 and len({102, 103} & found.keys()) <= 1


def test_pipeline_of_no_documents(spark, make_docs, scratch):
    make_docs([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
