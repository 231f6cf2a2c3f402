"""Finding license statements and license texts in documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.license_templates import TEMPLATES, compile_templates, words_of
from starforge.llm.tables import read_table

# Phrases that name a license; all end in the same word, which is looked up first.
PHRASES = {(b"mit", b"license"): "mit", (b"apache", b"license"): "apache", (b"general", b"public", b"license"): "gpl"}


def places(words: list[bytes], word: bytes) -> Iterator[int]:
    """Every place of a word."""
    at = -1
    try:
        while True:
            at = words.index(word, at + 1)
            yield at
    except ValueError:
        return


def find_licenses(words: list[bytes], automata: dict) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """(label, first word) of every named license and of every template found."""
    named = [
        (label, at + 1 - len(phrase))
        for at in places(words, b"license") for phrase, label in PHRASES.items()
        if at + 1 >= len(phrase) and tuple(words[at + 1 - len(phrase) : at + 1]) == phrase
    ]
    matched = [
        (label, at) for first, starting in automata.items() for at in places(words, first)
        for label, automaton in starting if automaton.accepts(words, at)
    ]
    return named, matched


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Licenses of every document, found in its whole text.

    Returns the id column, n_words, ``named`` (label and first word of every
    phrase naming a license) and ``matched`` (the same for every template
    whose mandatory wording stands in the text). A null or empty text has no
    words and no licenses. Repeated rows are each reported. Other input
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = compile_templates(templates)
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        as_rows = lambda found: [{"label": label, "word": at} for label, at in sorted(found, key=lambda x: x[::-1])]
        for batch in batches:
            counts, named, matched = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                names, texts = find_licenses(words, automata)
                counts.append(len(words))
                named.append(as_rows(names))
                matched.append(as_rows(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(named, kind), pa.array(matched, kind)],
                ["id", "n_words", "named", "matched"],
            )

    kind, found = docs.schema[id_column].dataType.simpleString(), "array<struct<label: string, word: long>>"
    out = docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(scan, f"id {kind}, n_words long, named {found}, matched {found}")
    return out.withColumnRenamed("id", id_column)


def licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named and quoted by every document.

    The score is 1 where a template matched, 0.5 where a license is only
    named, else 0.
    """
    label = lambda found: F.transform(found, lambda x: x["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.transform("named", lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform("named", lambda x: x["word"])).alias("last_word"),
        listed(label("named")).alias("base_labels"),
        listed(F.concat(label("named"), label("matched"))).alias("labels"),
        F.when(F.size("matched") > 0, 1.0).when(F.size("named") > 0, 0.5).otherwise(0.0).alias("score"),
    )
