"""Quality rules that vote, weighed by weak supervision.

No single rule tells good text from poor text, and demanding that a document
pass them all discards good ones for any false alarm. Here each rule votes for
good, for poor, or abstains. Expectation-maximisation finds, without any labels,
how often each rule is right on good and on poor documents, and with that the
chance that a document with given votes is good.

Votes are counted per pattern over the whole corpus. The number of patterns
depends on the number of rules only, so learning takes the same small table
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import in_chunks, read_table, stored, utf8
from starforge.llm.text_hashing import SPACE, Words, mixed, powers

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_marks", "n_mark_pairs", "n_bare_words", "n_stutters")
# Rules as conditions on the measures: votes for good, votes for poor; neither is an abstention.
RULES = {
    "enough words": ("n_words >= 50", "n_words < 20"),
    "usual word length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    "few symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "few punctuation marks": ("n_marks <= 0.5 * n_words", "n_marks > n_words"),
    "few decorations": ("n_mark_pairs <= 0.05 * n_words", "n_mark_pairs > 0.25 * n_words"),
    "words hold letters": ("n_bare_words <= 0.05 * n_words", "n_bare_words > 0.2 * n_words"),
    "few capitals": ("n_capitals <= 0.15 * n_letters", "n_capitals > 0.3 * n_letters"),
    "few repeated lines": ("n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"),
    "few repeated passages": ("n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    "no stuttering": ("n_stutters <= 0.03 * n_words", "n_stutters > 0.1 * n_words"),
}
# Words in a repeated passage.
WINDOW = 8
_NEW_LINE = np.zeros(256, bool)
_NEW_LINE[10] = True


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _CAPITAL = _bytes("#*$%&|<>"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes("abcdefghijklmnopqrstuvwxyz")
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def _again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs several times in its row, and whether it is the first of its kind."""
    _, first, index, counts = np.unique(mixed(hashes + mixed(rows.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return counts[index] > 1, is_first


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The MEASURES of every row of a run of texts."""
    rows = len(offsets) - 1

    def number(chosen: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(chosen)])
        return total[offsets[1:]] - total[offsets[:-1]]

    words, lines = Words(data, offsets), Words(data, offsets, between=_NEW_LINE)
    solid = ~SPACE[data]
    filled = np.concatenate([[0], np.cumsum(solid)])
    with_words = filled[lines.ends] > filled[lines.starts]
    line_rows = lines.rows[with_words]
    repeated_lines = ~_again(lines.hashes[with_words], line_rows)[1]
    # Hashes of every run of WINDOW words inside a row, and the words that repeated ones cover.
    windows = max(len(words.hashes) - WINDOW + 1, 0)
    hashes = np.zeros(windows, np.uint64)
    for n in range(WINDOW):
        hashes += words.hashes[n : n + windows] * powers(WINDOW + 1)[n + 1]
    starts = np.flatnonzero(words.rows[:windows] == words.rows[WINDOW - 1 :][:windows])
    starts = starts[_again(hashes[starts], words.rows[starts])[0]]
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    plain = np.concatenate([[0], np.cumsum(solid & ~_MARK[data])])
    bare = plain[words.ends] == plain[words.starts]
    pairs = np.zeros(len(data), bool)
    pairs[1:] = _MARK[data[1:]] & (data[1:] == data[:-1])
    stutters = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    per_row = lambda owners: np.bincount(owners, minlength=rows)
    return [
        per_row(words.rows), number(solid & ((data & 0xC0) != 0x80)), number(_SYMBOL[data]), per_row(line_rows[repeated_lines]),
        per_row(words.rows[covered]), per_row(line_rows), number(_LETTER[data]), number(_CAPITAL[data]), number(_MARK[data]),
        number(pairs), per_row(words.rows[bare]), per_row(words.rows[1:][stutters]),
    ]


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and MEASURES of every whole text; a null text counts as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier one, ``n_repeat_words`` words in
    8-word passages that the text holds several times, ``n_mark_pairs``
    punctuation marks equal to the one before, ``n_bare_words`` words of
    nothing else, ``n_stutters`` words equal to the one before.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for start, end in in_chunks(offsets):
                part = offsets[start : end + 1]
                found = measure_texts(data[part[0] : part[-1]], part - part[0])
                columns = [pa.array(values.astype(np.int64)) for values in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns], ["id", *MEASURES])

    schema = f"id {docs.schema[id_column].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in MEASURES)
    return docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(measured, schema).withColumnRenamed("id", id_column)


class VoteModel:
    """The share of good documents, and how often each rule votes rightly on good and on poor ones."""

    # What is assumed at first, and the number of documents that this counts for.
    GOOD, RIGHT_ON_GOOD, RIGHT_ON_POOR, WEIGHT = 0.8, 0.98, 0.4, 10
    # No rule is thought to accuse more of the good documents than this leaves, or a kind of poor text
    # that only few rules notice would pass for good.
    LEAST_RIGHT_ON_GOOD = 0.97

    def __init__(self, rules: int):
        self.good = self.GOOD
        self.right = np.array([np.full(rules, self.RIGHT_ON_GOOD), np.full(rules, self.RIGHT_ON_POOR)])

    def chance(self, votes: np.ndarray) -> np.ndarray:
        """Chance of being good for each row of votes: 1 for good, -1 for poor, 0 for none."""
        on_good, on_poor = self.right
        odds = np.where(votes > 0, np.log(on_good / (1 - on_poor)), 0) + np.where(votes < 0, np.log((1 - on_good) / on_poor), 0)
        return 1 / (1 + np.exp(np.clip(-np.log(self.good / (1 - self.good)) - odds.sum(axis=1), -40, 40)))

    @classmethod
    def learn(cls, votes: np.ndarray, documents: np.ndarray, steps: int = 200) -> VoteModel:
        """Expectation-maximisation over patterns of votes and the number of documents with each."""
        model = cls(votes.shape[1])
        for _ in range(steps):
            good = model.chance(votes) * documents
            poor = documents - good
            model.good = (good.sum() + cls.WEIGHT * cls.GOOD) / (documents.sum() + cls.WEIGHT)
            for row, (weights, vote, start) in enumerate(((good, 1, cls.RIGHT_ON_GOOD), (poor, -1, cls.RIGHT_ON_POOR))):
                right, voted = weights @ (votes == vote), weights @ (votes != 0)
                model.right[row] = (right + cls.WEIGHT * start) / (voted + cls.WEIGHT)
            model.right[0] = np.maximum(model.right[0], cls.LEAST_RIGHT_ON_GOOD)
            # A rule says good no less often of good documents than of poor ones, so the classes can't change places.
            model.right[1] = np.maximum(model.right[1], 1 - model.right[0])
        return model


def weigh_votes(measured: DataFrame, rules: dict[str, tuple[str, str]] | None = None, keep_from: float = 0.5) -> tuple[DataFrame, VoteModel]:
    """Add ``quality``, the chance that a document is good, and ``kept``, whether it reaches ``keep_from``.

    ``measured`` should be a stored table, as it is read twice; columns of
    those names in it are replaced. ``rules`` are conditions on its columns; a
    rule votes for poor where both hold and abstains where they are null. An
    empty table gives an empty result. Also returns what was learned.
    """
    rules = rules or RULES
    vote = lambda good, poor: F.when(F.expr(poor), 0).when(F.expr(good), 2).otherwise(1)
    pattern = reduce(lambda total, rule: total * 3 + vote(*rule), rules.values(), F.lit(0).cast("long"))
    voted = measured.drop("quality", "kept").withColumn("_votes", pattern)
    counted = voted.groupBy("_votes").agg(F.count("*").alias("documents")).orderBy("_votes").collect()
    patterns, documents = (np.array([row[n] for row in counted], np.int64) for n in (0, 1))
    votes = patterns[:, None] // 3 ** np.arange(len(rules) - 1, -1, -1) % 3 - 1
    model = VoteModel.learn(votes, documents)
    chances = measured.sparkSession.createDataFrame(
        [*zip(patterns.tolist(), model.chance(votes).tolist(), strict=True)], "_votes long, quality double"
    )
    joined = voted.join(F.broadcast(chances), "_votes").drop("_votes")
    return joined.withColumn("kept", F.col("quality") >= keep_from), model


def quality_judged(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, whether it fails fixed limits, and whether it is kept by the weighed votes."""
    measured = stored(measure(read_table(spark, root, "documents")), "text-measures")
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = weigh_votes(measured)[0].withColumn("base_failed", failed)
    return judged.select("doc_id", *MEASURES[:5], "base_failed", (F.col("kept") & ~failed).alias("kept"), "quality")
