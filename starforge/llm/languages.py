"""Language identification with error-correcting output codes.

Every language has a codeword; one binary classifier per bit is learned on
letter trigrams. A text's language is the codeword whose bits fit the
classifiers with the lowest total loss, so a few wrong bits are corrected. A
text with nearly equal losses for two languages is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import free_name, in_chunks, read_table, stored, utf8

UNKNOWN = "und"
TRIGRAMS = 4096
# At most this many documents are learned from, equally many of each language.
LEARN_FROM = 4096
# A best language less likely than this is ambiguous.
CLEAR = 0.6

# ASCII letters in lower case and the bytes of other characters; the rest counts as a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, rows far apart.

    Up to six languages get every way of splitting them in two. More get
    random splits, 16 per doubling, the best of several draws.
    """
    if languages <= 6:
        splits = [[1] + [1 if split >> n & 1 else -1 for n in range(languages - 1)] for split in range(2 ** max(languages - 1, 0) - 1)]
        return np.array(splits or [[1]] * min(languages, 1), float).reshape(-1, languages).T
    draw = np.random.default_rng(5)
    tries = [draw.choice([-1.0, 1.0], (languages, 16 * int(np.ceil(np.log2(languages))))) for _ in range(20)]
    return min(tries, key=lambda code: (code @ code.T - 2 * code.shape[1] * np.eye(languages)).max())


def trigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the trigram shares of a run of rows, one row each."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, TRIGRAMS), np.float32)
    letters = _LETTERS[data]
    hashed = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    owners = np.repeat(np.arange(rows), np.diff(offsets))
    keys = owners[:-2] * TRIGRAMS + hashed
    counts = np.bincount(keys[owners[:-2] == owners[2:]], minlength=rows * TRIGRAMS).reshape(rows, TRIGRAMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def profiles_in_chunks(column: pa.Array) -> Iterator[np.ndarray]:
    """Trigram profiles of a text column, a bounded number of rows at a time."""
    data, offsets = utf8(column)
    for start, end in in_chunks(offsets, most_rows=512):
        part = offsets[start : end + 1]
        yield trigram_profiles(data[part[0] : part[-1]], part - part[0])


class LanguageModel:
    """Codewords and one linear classifier per bit."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.code, self.weights = languages, codewords(len(languages)), weights

    @classmethod
    def learn(cls, profiles: np.ndarray, langs: np.ndarray, steps: int = 200) -> LanguageModel:
        """Logistic regression of every bit by accelerated gradient steps; languages count equally."""
        languages, index, counts = np.unique(langs, return_inverse=True, return_counts=True)
        bits = codewords(len(languages))[index].astype(np.float32)
        share = (1 / (len(languages) * counts))[index][:, None].astype(np.float32)
        # A constant feature, so that bits can lean to one side.
        profiles = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
        weights = np.zeros((profiles.shape[1], bits.shape[1]), np.float32)
        ahead = weights
        for step in range(steps):
            slope = profiles.T @ (share * bits / (1 + np.exp(np.clip(bits * (profiles @ ahead), -30, 30)))) - 1e-5 * ahead
            moved = ahead + 2 * slope
            ahead, weights = moved + step / (step + 3) * (moved - weights), moved
        return cls(languages.tolist(), weights)

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language with the lowest loss for each row, and its likelihood."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins) @ ((1 + self.code.T) / 2) + np.logaddexp(0, margins) @ ((1 - self.code.T) / 2)
        # Every language differs from another in about half of all bits, which counts them that often.
        fit = np.exp((loss.min(axis=1, keepdims=True) - loss) * 2 / max(self.code.shape[1], 1))
        return loss.argmin(axis=1), fit.max(axis=1) / fit.sum(axis=1)


def learn_languages(docs: DataFrame, learn_from: int = LEARN_FROM, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel | None:
    """Learn from documents with a language; None if there is none.

    At most ``learn_from`` documents are used, drawn by hashed id, equally
    many of each language.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for part in profiles_in_chunks(batch.column(1)) for row in part.astype("<f2")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "profile"])

    known = docs.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    known = known.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    languages = known.select("lang").distinct().count()
    if not languages:
        return None
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= max(learn_from // languages, 1))
    sample = known.select("id", "text").join(F.broadcast(stored(chosen.select("id", "lang"), "language-sample")), "id")
    rows = sample.select("lang", "text").mapInArrow(profile, "lang string, profile binary").orderBy("lang", "profile").collect()
    return LanguageModel.learn(np.stack([np.frombuffer(row["profile"], "<f2") for row in rows]).astype(np.float32), np.array([row["lang"] for row in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every document, judged by its whole text.

    A text that is null or has no letter gets ``und`` with score 0. Columns of
    those names in the input are replaced.
    """
    new = ("lang_pred", "score", "ambiguous")
    passed = [c for c in docs.columns if c.lower() not in new]
    letters = free_name(docs, "letters")
    judged = docs.select(*passed, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias(letters))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            has_letters = columns.pop(letters).to_numpy(zero_copy_only=False)
            best, likely = np.zeros(len(batch), int), np.zeros(len(batch))
            if model and len(batch):
                found = [model.decode(part) for part in profiles_in_chunks(columns[text_column])]
                best, likely = (np.concatenate(x) for x in zip(*found, strict=True))
                likely = np.where(has_letters, likely, 0.0)
            names = np.where(has_letters & (model is not None), np.array(model.languages if model else [UNKNOWN], object)[best], UNKNOWN)
            added = [pa.array(names, pa.string()), pa.array(likely.astype(float)), pa.array(has_letters & (likely < CLEAR))]
            yield pa.RecordBatch.from_arrays([*columns.values(), *added], [*columns, *new])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in passed)
    return judged.mapInArrow(identify, f"{schema}, lang_pred string, score double, ambiguous boolean")


def languages_identified(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of all documents, by hashed id, is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
