"""Rating documents with an ordinal regression on hashed text.

Graded ratings are learned with a cumulative-link model: one weight per hashed
feature is shared by all grades, and ordered thresholds cut the score into
grades. It gives the expected grade and the chance of reaching the best one,
by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import free_name, in_chunks, read_table, utf8
from starforge.llm.text_hashing import NOT_WORD, Words, mixed

# Hash buckets of the text features.
BUCKETS = 1 << 22
# At most this many labelled documents are learned from, those whose hashed ids are smallest.
LEARN_FROM = 8192
# A feature needs this many of them, and a link to the grades this many standard errors from chance.
SEEN_IN, LINKED = 8, 3.5
GRADES = 3


def text_features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) features of a run of rows: words, how words end, and the share of repeated words.

    ``known`` tells which buckets matter; others are left out early.
    """
    words, rows = Words(data, offsets, fold_case=True, between=NOT_WORD), len(offsets) - 1
    repeated = np.zeros(len(words.rows), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    share = np.bincount(words.rows[repeated], minlength=rows) * 10 // np.maximum(np.bincount(words.rows, minlength=rows), 1)
    # Two bytes that are no letters in a row, with their row: decorations, table borders, markup.
    marks = NOT_WORD[data]
    at = np.flatnonzero(marks[:-1] & marks[1:]) if len(data) else np.zeros(0, np.int64)
    owners = np.searchsorted(offsets, at, side="right") - 1
    at, owners = at[at + 1 < offsets[owners + 1]], owners[at + 1 < offsets[owners + 1]]
    pairs = np.unique((owners << 16) + (data[at].astype(np.int64) << 8) + data[at + 1])
    keys = np.concatenate([words.hashes, mixed((pairs & 0xFFFF).astype(np.uint64) + np.uint64(1 << 40)), mixed(share.astype(np.uint64) + np.uint64(1 << 41))])
    keys = (keys & np.uint64(BUCKETS - 1)).astype(np.int64)
    owners = np.concatenate([words.rows, pairs >> 16, np.arange(rows)])
    if known is not None:
        keys, owners = keys[known[keys]], owners[known[keys]]
    found = np.unique(owners * BUCKETS + keys)
    return found // BUCKETS, found % BUCKETS


class OrdinalModel:
    """Weights of hashed features and the thresholds between grades."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.buckets, self.weights, self.thresholds = buckets, weights, thresholds

    @staticmethod
    def reached(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade above the lowest: one column per threshold."""
        return 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -40, 40)))

    @staticmethod
    def scale(rows: np.ndarray, many: int) -> np.ndarray:
        """Weight of a document's features by their number, so that long texts aren't judged by length."""
        return 10 / np.sqrt(np.maximum(np.bincount(rows, minlength=many), 1))

    @classmethod
    def learn(cls, rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, levels: int = GRADES, steps: int = 150) -> OrdinalModel:
        """Maximum likelihood with a small ridge penalty, by adaptive gradient steps.

        ``rows`` and ``buckets`` list the features present in each rated document.
        """
        kept, index, seen = np.unique(buckets, return_inverse=True, return_counts=True)
        useful = np.zeros(len(kept), bool)
        for cut in range(levels - 1):
            above = (grades > cut).astype(float)
            share = above.mean() if len(above) else 0.0
            excess = np.bincount(index, (above - share)[rows], len(kept)) if len(kept) else np.zeros(0)
            useful |= np.abs(excess) > LINKED * np.sqrt(seen * share * (1 - share))
        useful &= seen >= SEEN_IN
        number = np.cumsum(useful) - 1
        rows, index, kept = rows[useful[index]], number[index[useful[index]]], kept[useful]
        scale = cls.scale(rows, len(grades))
        share = (np.bincount(grades, minlength=levels) + 1) / (len(grades) + levels)
        above = 1 - np.cumsum(share)[:-1]
        weights, thresholds = np.zeros(len(kept)), np.log((1 - above) / above)
        moves = [np.full(len(kept), 1e-8), np.full(levels - 1, 1e-8)]
        for _ in range(steps if len(grades) else 0):
            score = np.bincount(rows, weights[index], len(grades)) * scale
            up = cls.reached(score, thresholds)
            edges = np.hstack([np.ones((len(grades), 1)), up, np.zeros((len(grades), 1))])
            each = np.arange(len(grades))
            upper, lower = edges[each, grades], edges[each, grades + 1]
            slope = np.bincount(index, ((1 - upper - lower) * scale)[rows], len(kept)) - weights
            chance = np.maximum(upper - lower, 1e-9)
            turn = up * (1 - up) / chance[:, None]
            shift = np.array([turn[grades == k, k].sum() - turn[grades == k + 1, k].sum() for k in range(levels - 1)])
            for values, change, moved in ((weights, slope, moves[0]), (thresholds, shift, moves[1])):
                moved += change**2
                values += 0.3 * change / np.sqrt(moved)
            thresholds = np.maximum.accumulate(thresholds + np.arange(levels - 1) * 1e-3)
        return cls(kept, weights, thresholds)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The weight of every bucket, and whether the model knows it."""
        dense, known = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, bool)
        dense[self.buckets], known[self.buckets] = self.weights, True
        return dense, known


def _rated_features(docs: DataFrame, ratings: DataFrame, learn_from: int, id_column: str, text_column: str) -> list:
    """(grade, features as bytes) of a bounded sample of rated documents."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            found = []
            for start, end in in_chunks(offsets):
                part = offsets[start : end + 1]
                rows, buckets = text_features(data[part[0] : part[-1]], part - part[0])
                cuts = np.searchsorted(rows, np.arange(end - start + 1))
                found += [buckets[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "features"])

    sample = ratings.filter("id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("id"), "id", "grade").limit(learn_from)
    rated = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
    # The order fixes the sums, so that a rerun learns the same weights.
    return rated.select(F.col("grade").cast("int"), "text").mapInArrow(extract, "grade int, features binary").orderBy("features", "grade").collect()


def learn_quality(
    docs: DataFrame, ratings: DataFrame, learn_from: int = LEARN_FROM, id_column: str = "doc_id", text_column: str = "text",
) -> OrdinalModel:
    """Learn from ``ratings`` (id, grade from 0 to 2) of documents.

    At most ``learn_from`` ratings are used, spread at random over all of
    them. Null ids and grades are left out. Without any ratings, all
    documents get the same middling grade.
    """
    rated = _rated_features(docs, ratings, learn_from, id_column, text_column)
    features = [np.frombuffer(row["features"], "<i4") for row in rated]
    rows = np.repeat(np.arange(len(rated)), [len(f) for f in features])
    return OrdinalModel.learn(rows, np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64), np.array([r["grade"] for r in rated], np.int64))


def rate(docs: DataFrame, model: OrdinalModel, text_column: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Add expected_grade, best_chance and keep to every document, judged by its whole text.

    ``keep`` says that the chance of the best grade is at least
    ``keep_from``. A null text counts as empty. Columns of those names in the
    input are replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = model.table()
        for batch in batches:
            data, offsets = utf8(batch.column(batch.schema.get_field_index(text_column)))
            chances = [np.zeros((0, len(model.thresholds)))]
            for start, end in in_chunks(offsets):
                part = offsets[start : end + 1]
                rows, buckets = text_features(data[part[0] : part[-1]], part - part[0], known)
                scores = np.bincount(rows, weights[buckets], end - start) * model.scale(rows, end - start)
                chances.append(model.reached(scores, model.thresholds))
            chance = np.vstack(chances)
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name in passed]
            added = [pa.array(chance.sum(axis=1)), pa.array(chance[:, -1]), pa.array(chance[:, -1] >= keep_from)]
            yield pa.RecordBatch.from_arrays(columns + added, [*passed, "expected_grade", "best_chance", "keep"])

    new = ("expected_grade", "best_chance", "keep")
    passed = [c for c in docs.columns if c.lower() not in new]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in passed)
    return docs.select(*passed).mapInArrow(score, f"{schema}, expected_grade double, best_chance double, keep boolean")


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 for poor text, 1 for good but toxic text, 2 for good text.

    Documents missing either label have no grade, unless their quality is poor.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2))
    return labels.select(F.col("doc_id").alias("id"), grade.alias("grade"))


def quality_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, its chance of the best grade, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_quality(docs, graded(read_table(spark, root, "labels")))
    return rate(docs, model).drop("text")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model keeps, all columns as they were.

    Nothing is dropped if the labels teach nothing: without any ratings of
    ``docs``, or if no trait of the texts is linked to them.
    """
    model = learn_quality(docs, graded(labels))
    if not len(model.buckets):
        return docs
    text = free_name(docs, "rated")
    rated = rate(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias(text)), model, text_column=text)
    return rated.filter("keep").select("doc.*")
