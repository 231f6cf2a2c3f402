"""Finding secrets in documents.

Fixed patterns find assignments to credential names, access keys and long hex
strings. Beside them, the values written after any credential-like name are
judged by how many guesses they would take: a ``strong`` span is a value that
looks like a real secret rather than a placeholder. Words that many documents
use are cheap guesses, so their ranking is taken from the corpus itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.guess_cost import KNOWN_WORDS, guess_cost, word_costs
from starforge.llm.tables import read_table, stored

KINDS = ("assign", "access", "hex", "strong")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Names that announce a credential, and the value after them: up to the closing quote, or up to white space, a quote
# or a bracket. A name followed by an opening bracket is a call in a program, not a value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|(?:api|access|private|client|auth)[_-]?key)"""
    r"""["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\n]{6,}+)"|'([^'\n]{6,}+)'|["']?([^\s"'`<>(){}\[\],;]{6,}+)(?!\())""",
    re.ASCII | re.IGNORECASE,
)
NAMES = ("pass", "pwd", "secret", "token", "credential", "bearer", "key")
# Values needing at least 10^10 guesses count as strong.
STRONG = 10.0
# How many of the corpus's words are ranked; the ranking is sent to every task.
RANKED_WORDS = 50_000


def frequent_words(docs: DataFrame, text_column: str = "text", many: int = RANKED_WORDS) -> list[str]:
    """At most ``many`` words that most documents use, the most frequent first, then by alphabet.

    Words used by equally many documents are taken or left together. Only words
    of 3 to 24 letters that stand between blanks or punctuation count, so parts
    of keys don't become words.
    """
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_column), r"[\s.,;:!?]+"))).alias("word"))
    counts = stored(words.where(F.col("word").rlike(r"^\p{L}{3,24}$")).groupBy("word").count(), "word-counts")
    # How many words share each count: a short table, however many words there are.
    shared = counts.groupBy("count").agg(F.count("*").alias("words"))
    reached = shared.withColumn("reached", F.sum("words").over(Window.orderBy(F.desc("count")))).where(F.col("reached") <= many)
    least = reached.agg(F.min("count")).first()[0]
    if least is None:
        return []
    frequent = counts.where(F.col("count") >= least).collect()
    return [row["word"] for row in sorted(frequent, key=lambda row: (-row["count"], row["word"]))]


def value_cost(value: str, words: dict[str, float] = KNOWN_WORDS) -> float:
    """Guesses for a value as a power of ten; in one with blanks, plain words count as prose and cost nothing."""
    parts = value.split()
    if len(parts) > 1:
        parts = [part for part in parts if not part.strip(".,;:!?").isalpha()]
    return sum(guess_cost(part, words) for part in parts)


def find_secrets(text: str, strong: float = STRONG, words: dict[str, float] = KNOWN_WORDS) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in code points, by start, then kind in the order of ``KINDS``."""
    spans = [("access", *found.span()) for found in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [("hex", *found.span()) for found in HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [("assign", *found.span()) for found in ASSIGN.finditer(text) if len(found[2]) >= 6]
        spans += [("strong", *found.span(found.lastindex)) for found in CONTEXT.finditer(text) if value_cost(found[found.lastindex], words) >= strong]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", strong: float = STRONG) -> DataFrame:
    """Secrets of every document: the id column and ``spans``, an array of (kind, start, end).

    The corpus's frequent words are ranked first, over all documents.
    Whole texts are searched; positions count code points, the end excluded.
    A null or empty text has no spans. Repeated rows are each reported. Other
    input columns are ignored.
    """

    words = word_costs(frequent_words(docs, text_column))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "", strong, words)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>"
    )
    return found.withColumnRenamed("id", id_column)


def _count(kind: str):
    """Number of spans of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans):
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Counts of secrets per document, their spans, and a digest of those found by fixed patterns."""
    found = scan_secrets(read_table(spark, root, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "strong")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
