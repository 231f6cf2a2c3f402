"""Joining documents whose word shingles are similar, by chosen paths.

Sets are split recursively: at each node of a tree one or two places of the
documents' min-wise signatures are drawn, and documents sharing the value
there go to the same child. Similar documents stay together with high chance,
others part at once. Buckets that have become small are searched by brute
force, and the whole is repeated until the target recall. What remains
together is then compared exactly, each text against the others of its
candidate group, so every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_groups
from starforge.llm.tables import in_chunks, read_table, stored, utf8, whole_groups
from starforge.llm.text_hashing import Words, mixed, shingles

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.995
# Places of a signature, and how far its estimate may fall below the similarity (4 standard errors).
PLACES, SLACK = 64, 0.2
# Buckets up to this size are searched by brute force; larger ones are split up to this depth.
BUCKET, DEPTH = 1024, 3
# Texts compared with each other in one piece; larger groups are compared piece by piece.
PIECE = 512

_SEEDS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Repetitions after which a pair at the similarity limit has met in a bucket with chance ``recall``."""
    more, missed = 1 / similarity - 1, 0.0
    for _ in range(depth):
        missed = (1 - similarity * (1 - missed)) * (1 - more * similarity * (1 - missed))
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed)))


def children(nodes: np.ndarray, signatures: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of documents in tree nodes: (row, child).

    Every node draws one place of the signature, and another one so often
    that 1 / similarity places are drawn on average.
    """
    drawn = mixed(nodes ^ np.uint64(0xA5A5A5A5))
    rows = np.arange(len(nodes))
    first = (drawn % np.uint64(PLACES)).astype(np.int64)
    second = ((drawn >> np.uint64(8)) % np.uint64(PLACES)).astype(np.int64)
    twice = (drawn >> np.uint64(32)).astype(float) / 2**32 < 1 / similarity - 1
    rows, places = np.concatenate([rows, rows[twice]]), np.concatenate([first, second[twice]])
    return rows, mixed(nodes[rows] + signatures[rows, places] * np.uint64(PLACES) + places.astype(np.uint64))


def _signature_table(docs: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """(id, digest, signature) of every document; the signature is null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            signatures: list[bytes | None] = []
            for start, end in in_chunks(offsets):
                part = offsets[start : end + 1]
                hashes, rows = shingles(Words(data[part[0] : part[-1]], part - part[0]), shingle)
                owners, firsts = np.unique(rows, return_index=True)
                lowest = np.zeros((len(owners), PLACES), "<u4")
                for place, seed in enumerate(_SEEDS if len(owners) else ()):
                    lowest[:, place] = np.minimum.reduceat(hashes * seed, firsts) >> np.uint64(32)
                found = dict(zip(owners.tolist(), lowest, strict=True))
                signatures += [found[row].tobytes() if row in found else None for row in range(end - start)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signatures, pa.binary())], ["id", "digest", "signature"])

    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), digest.alias("digest"), F.col(text_column).alias("text"))
    return stored(texts.mapInArrow(sign, "id long, digest binary, signature binary"), "signatures")


def _as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, PLACES)


def _linked(same: np.ndarray) -> np.ndarray:
    """Smallest connected row of every row of a symmetric matrix."""
    labels = np.arange(len(same))
    while True:
        reach = np.where(same, labels, len(same)).min(axis=1)
        lower = np.minimum(labels, reach)
        lower = lower[lower]
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def candidate_links(signed: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links (a, b) between documents of a stored table (id, signature) that may be similar.

    Links every document of a bucket to the first one it resembles, so their
    number is linear in the size of the buckets.
    """
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs_needed(similarity, recall)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = batch.column("id"), _as_matrix(batch.column("signature"))
            if "bucket" in batch.schema.names:
                rows, buckets = children(batch.column("bucket").to_numpy().view(np.uint64), signatures, similarity)
            else:
                roots = mixed(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(batch)))
                rows, buckets = children(roots, np.tile(signatures, (runs, 1)), similarity)
                rows %= max(len(batch), 1)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(buckets.view(np.int64))], ["id", "bucket"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            ids, signatures = table["id"].to_numpy(), _as_matrix(table["signature"])
            ends = [np.zeros(0, np.int64)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                labels, own = np.arange(start, end), signatures[start:end]
                for row in range(end - start):
                    others = np.flatnonzero(labels != labels[row])
                    near = others[(own[others] == own[row]).mean(axis=1) >= similarity - SLACK]
                    if len(near):
                        joined = np.append(labels[near], labels[row])
                        labels[np.isin(labels, joined)] = joined.min()
                ends.append(labels)
            first = np.concatenate(ends)
            apart = first != np.arange(len(table))
            yield pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[first[apart]])], ["a", "b"])

    nodes, links = signed, None
    for depth in range(1, DEPTH + 1):
        paths = stored(nodes.mapInArrow(split, "id long, bucket long"), "paths")
        sizes = stored(paths.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("first")).filter("size > 1"), "buckets")
        small = paths.join(sizes.filter(F.col("size") <= BUCKET).select("bucket"), "bucket").join(signed, "id")
        found = small.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")
        links = found if links is None else links.union(found)
        large = sizes.filter(F.col("size") > BUCKET)
        if large.isEmpty():
            break
        if depth == DEPTH:
            # Documents that agree in so many places are compared exactly in any case.
            links = links.union(paths.join(large, "bucket").filter("id <> first").select("id", "first"))
        nodes = paths.join(large.select("bucket"), "bucket").join(signed, "id")
    return links


def exact_links(texts: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Compare all texts within their candidate groups: (id, first, links).

    ``texts`` holds (id, copies, text, group, pieces). Returns rows per text
    and piece of its group: the first text it is connected with there, and
    how many documents it is similar to, copies counted.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "group", "low", "high"):
            ids, copies, low, high, sides = (table[c].to_numpy() for c in ("id", "copies", "low", "high", "side"))
            data, offsets = utf8(pa.concat_arrays(table["text"].chunks))
            firsts, links = np.arange(len(table)), np.zeros(len(table), np.int64)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                part = offsets[start : end + 1]
                same = _similar(data[part[0] : part[-1]], part - part[0], similarity, shingle)
                if low[start] != high[start]:  # two pieces of a larger group: only pairs between them
                    same &= sides[start:end, None] != sides[start:end]
                links[start:end] = same @ copies[start:end]
                firsts[start:end] = start + _linked(same)
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[firsts[linked]]), pa.array(links[linked])], ["id", "first", "links"])

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = F.pmod(F.xxhash64("id"), F.col("pieces"))
    cells = (
        texts.withColumn("piece", piece)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        .select(
            "group", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"),
            (F.col("piece") > F.col("other")).cast("int").alias("side"), "id", "copies", "text",
        )
    )
    sorted_cells = cells.repartition(parts, "group", "low", "high").sortWithinPartitions("group", "low", "high")
    return sorted_cells.mapInArrow(compare, "id long, first long, links long")


def _similar(data: np.ndarray, offsets: np.ndarray, similarity: float, shingle: int) -> np.ndarray:
    """Which rows have shingle sets of at least the given Jaccard similarity; no row with itself."""
    many = len(offsets) - 1
    hashes, rows = shingles(Words(data, offsets), shingle)
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    sizes = np.bincount(rows, minlength=many).astype(np.float32)
    number = np.cumsum(np.append(True, hashes[1:] != hashes[:-1])) - 1 if len(hashes) else np.zeros(0, np.int64)
    shared = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)
    number, rows = number[shared], rows[shared]
    common = np.zeros((many, many), np.float32)
    # The document-by-shingle matrix, a bounded number of shingles at a time.
    ids = np.cumsum(np.append(True, number[1:] != number[:-1])) - 1 if len(number) else number
    width = max(64, (1 << 22) // many)
    for first in range(0, int(ids[-1]) + 1 if len(ids) else 0, width):
        here = slice(*np.searchsorted(ids, [first, first + width]))
        has = np.zeros((many, min(width, int(ids[-1]) + 1 - first)), np.float32)
        has[rows[here], ids[here] - first] = 1
        common += has @ has.T
    same = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    same &= common > 0
    np.fill_diagonal(same, False)
    return same


def near_copy_groups(
    docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, recall: float = RECALL,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group and number of links of every document.

    Documents are linked if their sets of word shingles have at least the
    given Jaccard similarity; words are separated by ASCII white space, and a
    text shorter than a shingle has one shingle of all its words. Returns one
    row per document: the id column, group_id (the smallest id it is
    connected with, itself included) and n_links (documents it is linked to,
    exact copies included). Texts without words, null among them, have no
    links. Ids must be whole numbers; rows repeating one are in one group, and
    rows with a null id are in none. Other input columns are ignored.
    """
    signed = _signature_table(docs, shingle, id_column, text_column)
    texts = signed.filter("id IS NOT NULL AND signature IS NOT NULL").groupBy("digest")
    texts = stored(texts.agg(F.min("id").alias("first"), F.count("*").alias("copies")), "texts")
    chosen = signed.join(texts, "digest").filter("id = first").select("id", "signature", "copies").dropDuplicates(["id"])
    chosen = stored(chosen, "distinct-texts")

    maybe = connected_groups(candidate_links(chosen.select("id", "signature"), similarity, recall))
    maybe = maybe.union(maybe.select(F.col("group").alias("node"), "group").distinct())
    sizes = maybe.groupBy("group").agg(F.ceil(F.count("*") / PIECE).cast("long").alias("pieces"))
    members = maybe.join(sizes, "group").join(chosen.select(F.col("id").alias("node"), "copies"), "node")
    members = stored(members, "candidate-groups")
    bodies = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = stored(exact_links(bodies.join(members.withColumnRenamed("node", "id"), "id"), similarity, shingle), "exact-links")

    groups = connected_groups(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = texts.join(links.withColumnRenamed("id", "first"), "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    result = result.select("digest", "first", "copies", "links", F.coalesce("group", "first").alias("group_id"))
    return (
        signed.select("id", "digest", F.col("signature").isNotNull().alias("worded"))
        .join(result, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("worded") & F.col("id").isNotNull(), F.col("group_id")).otherwise(F.col("id")).alias("group_id"),
            F.when(F.col("worded") & F.col("id").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
        )
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns kept.

    Rows that share an id stay or go together, so remove repeated rows first.
    """
    groups = near_copy_groups(docs, similarity, id_column=id_column, text_column=text_column)
    others = groups.filter(F.col(id_column) != F.col("group_id")).select(id_column).distinct()
    return docs.join(others, id_column, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: five-word shingles, Jaccard similarity from 0.8."""
    return near_copy_groups(read_table(spark, root, "documents"))
