"""Aligning the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, the text falls into groups: the
smallest parts that both tokenizers cut alike. The last tokens of a group are
linked. Links are counted over the whole corpus, which tells for every token
of one vocabulary its usual partner in the other.

Groups are found by skipping along diagonals: while both tokenizers cut
alike, their lists of token ends agree at a constant shift of the indexes, so
ever longer stretches are compared at once. Only where they differ are single
tokens walked through, which gives the shift to go on with.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts tokenized together, and tokens compared at once to begin with.
TOGETHER, STRETCH = 64, 8

_vocabularies: dict[tuple[str, str], Vocabularies] = {}


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the last tokens of every group, from the rising token ends ``a`` and ``b`` of the same text.

    Both must finish with the same end.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bytes_a, bytes_b, size = a.tobytes(), b.tobytes(), a.itemsize
    a, b, i, j, runs = a.tolist(), b.tolist(), 0, 0, []
    many = len(a)
    while i < many:
        # Walk to where both end together again; this sets the shift between the indexes.
        end, other = a[i], b[j]
        while end != other:
            if end < other:
                i += 1
                end = a[i]
            else:
                j += 1
                other = b[j]
        runs += (i, j - i)
        # Skip stretches that agree at this shift, each twice as long as the one before.
        length = STRETCH
        while i < many and bytes_a[size * i : size * (i + length)] == bytes_b[size * j : size * (j + length)]:
            i, j, length = i + length, j + length, 2 * length
        # The first difference lies in the last stretch: halve it, then look at single tokens.
        while i < many and length > STRETCH:
            length //= 2
            if bytes_a[size * i : size * (i + length)] == bytes_b[size * j : size * (j + length)]:
                i, j = i + length, j + length
        while i < many and a[i] == b[j]:
            i, j = i + 1, j + 1
        runs.append(min(i, many))
    start, shift, stop = np.array(runs).reshape(-1, 3).T
    lengths = stop - start
    last = np.arange(lengths.sum()) + np.repeat(start - np.cumsum(lengths) + lengths, lengths)
    return last, last + np.repeat(shift, lengths)


class Vocabularies:
    """A byte-level BPE (ranks file) and a sentence-piece model, with the bytes of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        many = len(self.second)
        self.tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens_a[rank] = token
        self.tokens_b = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in enumerate(map(self.second.id_to_piece, range(many)))
        ]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, tokens))) for tokens in (self.tokens_a, self.tokens_b))
        # Ids as written in a list of groups, followed by what parts them from the next id.
        self.written = [f"{n}{mark}".encode() for tokens, last in ((self.tokens_a, "|"), (self.tokens_b, ";")) for n in range(len(tokens)) for mark in (",", last)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text, begun with a space, by both; none where the tokens don't spell the text."""
        spaced = [" " + text for text in texts]
        first, second = list(map(self.first.encode_ordinary, spaced)), self.second.encode(texts, num_threads=1)
        for row, text in enumerate(spaced):
            spelled = b"".join(map(self.tokens_a.__getitem__, first[row])), b"".join(map(self.tokens_b.__getitem__, second[row]))
            if len(text) == 1 or not spelled[0] == spelled[1] == text.encode():
                first[row], second[row] = [], []
        return first, second

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
        """Per text: numbers of tokens in both, the links of its groups, and the groups as text.

        Ids are parted by commas, both sides of a group by ``|``, groups by ``;``.
        """
        ids = self.encode(texts)
        many_a, many_b = (np.cumsum([0, *map(len, side)]) for side in ids)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, total[-1]) for side, total in zip(ids, (many_a, many_b), strict=True))
        # All texts are aligned as one, as tokens of both end where a text does.
        last_a, last_b = group_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        links = (a[last_a] << 32) + b[last_b]
        marks_a, marks_b = 2 * a, 2 * (b + len(self.tokens_a))
        marks_a[last_a] += 1
        marks_b[last_b] += 1
        # The second side of a group follows the first.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = marks_a
        written[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = marks_b
        written, groups = written.tolist(), np.searchsorted(last_a, many_a)
        for row in range(len(texts)):
            (from_a, to_a), (from_b, to_b), (start, end) = (side[row : row + 2].tolist() for side in (many_a, many_b, groups))
            yield to_a - from_a, to_b - from_b, links[start:end], b"".join(map(self.written.__getitem__, written[from_a + from_b : to_a + to_b]))[:-1]


def vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    """The two vocabularies, loaded once per worker."""
    key = (ranks_path, pieces_path)
    return _vocabularies.get(key) or _vocabularies.setdefault(key, Vocabularies(*key))


def align_documents(
    docs: DataFrame, ranks_path: str, pieces_path: str, keep_groups: bool = True, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokens of each text by both tokenizers, cut into groups.

    Returns per document: the id column, n_a, n_b, n_groups, groups_sha256,
    ``links`` (first id shifted left by 32 bits, plus the second id, per
    group) and, with ``keep_groups``, ``groups`` as text. Null and empty
    texts, and those that one of the tokenizers doesn't reproduce byte by
    byte, have no tokens: zeros, empty texts and no links. Repeated rows are
    each aligned. Other input columns are ignored. An empty table gives an
    empty result. Both files must be readable under these paths by all workers.
    """
    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "links", *["groups"] * keep_groups]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.string()]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(ranks_path, pieces_path)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part, rows = batch.slice(at, TOGETHER), []
                for many_a, many_b, links, groups in both.align([text or "" for text in part.column(1).to_pylist()]):
                    digest = hashlib.sha256(groups).hexdigest() if many_a else ""
                    rows.append((many_a, many_b, len(links), digest, links, groups.decode() if keep_groups else ""))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns][: len(names)], names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>" + ", groups string" * keep_groups
    return docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(align, schema).withColumnRenamed("id", id_column)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: (link, links, best), ``best`` if no pair with the same second id has more.

    Of two linked tokens one ends with the other, so the result has at most
    one row per token of either vocabulary and ending of it, however large
    the corpus.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("links"))
    counted = stored(counted, "link-counts").withColumn("second", F.col("link").bitwiseAND(0xFFFFFFFF))
    most = counted.groupBy("second").agg(F.max("links").alias("most"))
    return counted.join(most, "second").select("link", "links", (F.col("links") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, n_best (those that are the second id's commonest) and count_sum (of their counts)."""
    # Bounded by the vocabularies, see count_links.
    table = counts.orderBy("link").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast([table[name].to_numpy() for name in ("link", "links", "best")])
    passed = [name for name in aligned.columns if name != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, links, best = known.value
        for batch in batches:
            lists = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            found = np.searchsorted(link, lists.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[found], dtype=np.int64)]) for values in (best, links)]
            columns = [np.diff(ends), *[values[ends[1:]] - values[ends[:-1]] for values in sums]]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in passed], *map(pa.array, columns)], [*passed, "n_links", "n_best", "count_sum"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in passed)
    return aligned.mapInArrow(rate, f"{schema}, n_links long, n_best long, count_sum long")


def tokens_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its groups of tokens cut alike, and how usual their links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = stored(align_documents(read_table(spark, root, "documents"), *paths, keep_groups=False), "aligned-tokens")
    return rate_links(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
