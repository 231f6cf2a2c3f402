"""Removing passages that occur earlier in the corpus, by a distributed suffix sort.

Every byte inside a 100-byte string that also starts earlier is removed.
Equal strings share an anchor, a short part chosen by its hash, so only
suffixes starting at anchors are sorted, and only those whose anchor occurs
more than once. Tasks sort the suffixes of their texts into front-coded runs;
runs with the same anchors meet in one task, which merges them with a loser
tree that never compares known prefixes again. The common prefixes of
neighbours then tell which strings are equal.

A passage found all over the corpus must not gather in one task. Of anchors
with the same surroundings, a task passes on only the earliest, as the others
are known to repeat it; and strings at very common anchors are dealt out one
by one, by their whole content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.suffix_runs import LEFT, LENGTH, Anchors, copies, covering, front_code, merge_runs, repeated_starts, served, single_strings
from starforge.llm.tables import in_chunks, read_table, stored, utf8, whole_groups

# Strings at anchors whose key occurs more often than this are dealt out one by one.
COMMON = 4096
# So many of these anchors are taken apart at a time, and so many rows make a full set of runs.
APART, FULL = 2048, 1 << 18


def _anchors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Anchors]]:
    """First row, bytes, offsets and anchors of a text column, a run of rows at a time."""
    data, offsets = utf8(column)
    for start, end in in_chunks(offsets):
        part = offsets[start : end + 1]
        yield start, data[part[0] : part[-1]], part - part[0], Anchors(data[part[0] : part[-1]], part - part[0])


def shared_anchors(texts: DataFrame, common_from: int = COMMON) -> DataFrame:
    """Places of all anchors whose key occurs more than once: (id, places, common).

    A row without id lists in ``common`` the keys that occur more than ``common_from`` times.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, _, offsets, found in _anchors(batch.column(1)):
                columns = [found.keys.view(np.int64), ids[start + found.rows], (found.at - offsets[found.rows]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "place"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places(rows: pa.Table) -> list[pa.RecordBatch]:
            rows = rows.select(["id", "place"]).append_column("common", pa.nulls(len(rows), pa.int64()))
            return rows.combine_chunks().to_batches()

        held, last, many = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            own = batch.column("key").to_numpy()
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            counts, before = np.diff(np.append(first, len(own))), np.zeros(len(first), np.int64)
            before[0] = many if own[0] == last else 0
            common = own[first[(before <= common_from) & (before + counts > common_from)]]
            last, many = own[-1], before[-1] + counts[-1]
            if len(common):
                none = [pa.nulls(len(common), kind) for kind in (pa.int64(), pa.int32())]
                yield pa.RecordBatch.from_arrays([*none, pa.array(common)], ["id", "place", "common"])
            # The last row waits for the next batch, and stays before it for comparison.
            table = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held is not None else pa.Table.from_batches([batch])
            keys, known = table["key"].to_numpy(), held is not None and held["known"][0].as_py()
            same = keys[1:] == keys[:-1]
            kept = np.append(same, False) | np.insert(same, 0, known)
            yield from places(table.slice(0, len(table) - 1).filter(pa.array(kept[:-1])))
            held = table.slice(len(table) - 1).set_column(3, table.schema.field("known"), pa.array([bool(kept[-1])]))
        if held is not None and held["known"][0].as_py():
            yield from places(held)

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = texts.mapInArrow(find, "key long, id long, place int").repartition(parts, "key").sortWithinPartitions("key")
    places = anchors.withColumn("known", F.lit(False)).mapInArrow(repeated, "id long, place int, common long")
    return stored(places.groupBy("id").agg(F.collect_list("place").alias("places"), F.collect_list("common").alias("common")), "shared-anchors")


def sorted_runs(texts: DataFrame, buckets: int, common_from: int = COMMON) -> DataFrame:
    """Front-coded runs of the suffixes at shared anchors: (bucket, shared, rest, lefts, marks).

    Equal strings are in the same bucket. A row without suffixes holds in
    ``marks`` the (id, start, end) of ranges already known to be repeated.
    """
    anchors = shared_anchors(texts, common_from)
    common = np.array([key for row in anchors.filter("id IS NULL").collect() for key in row["common"]], np.int64).view(np.uint64)

    def pack(around: np.ndarray, marks: np.ndarray, key: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A run for every bucket."""
        if not len(key):
            return
        left, right = around[:, :LEFT], np.ascontiguousarray(around[:, LEFT:])
        order = np.lexsort((marks[:, 1], marks[:, 0], right.view(f"S{LENGTH}").ravel(), key))
        bounds = np.flatnonzero(np.diff(key[order].astype(np.int64), prepend=-1, append=-1))
        rows = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        coded = [front_code(right[r]) for r in rows]
        columns = [[s for s, _ in coded], [t for _, t in coded], [left[r].tobytes() for r in rows], [marks[r].astype("<i8").tobytes() for r in rows]]
        yield batch_of([int(key[r[0]]) for r in rows], columns)

    def known(marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The ranges of anchors that repeat an earlier one."""
        if len(marks):
            ids, at, nearest, farthest = marks.T
            spans = np.stack(covering(ids, at - farthest, at - nearest + LENGTH), axis=1)
            yield batch_of([int(ids[0] % buckets)], [[None], [None], [None], [spans.astype("<i8").tobytes()]])

    def batch_of(bucket: list[int], columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket, pa.int64()), *[pa.array(c, pa.binary()) for c in columns]], ["bucket", "shared", "rest", "lefts", "marks"]
        )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("id").to_numpy(), batch.column("places")
            arounds, keys, marks = [], [], []
            for start, data, offsets, found in _anchors(batch.column("text")):
                own = places.slice(start, len(offsets) - 1)
                rows = np.repeat(np.arange(len(own)), pc.list_value_length(own).to_numpy())
                use = np.isin(found.at, own.flatten().to_numpy() + offsets[rows])
                at, row = found.at[use], found.rows[use]
                nearest, farthest = at - found.high[use], at - found.low[use]
                padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                arounds.append(served(np.lib.stride_tricks.sliding_window_view(padded, LEFT + LENGTH)[at], nearest, farthest))
                keys.append(found.keys[use])
                marks.append(np.stack([ids[start + row], at - offsets[row], nearest, farthest], axis=1))
            if not sum(map(len, keys)):
                continue
            around, key, mark = map(np.concatenate, (arounds, keys, marks))
            again, apart = copies(around, mark)[1], np.isin(key, common)
            yield from known(mark[again])
            whole = ~again & ~apart
            # One run for each bucket, unless there are very many strings.
            held = [(around[whole], mark[whole], key[whole] % np.uint64(buckets))]
            rows = np.flatnonzero(~again & apart)
            for start in range(0, len(rows), APART):
                if sum(len(part[2]) for part in held) >= FULL:
                    yield from pack(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
                strings, own = single_strings(around[rows[start : start + APART]], mark[rows[start : start + APART]])
                hashes, again = copies(strings, own)
                yield from known(own[again])
                held.append((strings[~again], own[~again], hashes[~again] % np.uint64(buckets)))
            yield from pack(*map(np.concatenate, zip(*held, strict=True)))

    used = texts.join(anchors.select("id", "places"), "id")
    return used.mapInArrow(runs, "bucket long, shared binary, rest binary, lefts binary, marks binary")


def repeated_spans(texts: DataFrame, common_from: int = COMMON) -> DataFrame:
    """Byte ranges that earlier text covers: (id, start, end), overlapping where strings do."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                bucket = table[start:end]
                known = bucket.filter(pc.is_null(bucket["shared"]))["marks"].to_pylist()
                spans = [np.frombuffer(b"".join(known), "<i8").reshape(-1, 3)]
                bucket = bucket.filter(pc.is_valid(bucket["shared"]))
                if len(bucket):
                    shared, rest, left, mark = (bucket[c].to_pylist() for c in ("shared", "rest", "lefts", "marks"))
                    order, prefixes = merge_runs(list(zip(shared, rest, strict=True)))
                    # Rows of all runs, in the order in which the merge gave them out.
                    place = np.empty(len(order), np.int64)
                    place[np.argsort(order, kind="stable")] = np.arange(len(order))
                    lefts = np.frombuffer(b"".join(left), np.uint8).reshape(-1, LEFT)[place]
                    ids, at, nearest, farthest = np.frombuffer(b"".join(mark), "<i8").reshape(-1, 4)[place].T
                    rank = np.empty(len(order), np.int64)
                    rank[np.lexsort((at, ids))] = np.arange(len(order))
                    first, last = repeated_starts(prefixes, lefts, nearest, farthest, rank)
                    found = first >= 0
                    spans.append(np.stack([ids[found], (at - first)[found], (at - last)[found] + LENGTH], axis=1))
                columns = covering(*np.concatenate(spans).T)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "end"])

    runs = sorted_runs(texts, buckets, common_from)
    return runs.repartition(buckets // 4, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, "id long, start long, end long")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", common_from: int = COMMON) -> DataFrame:
    """Every document without the bytes that an earlier 100-byte string covers.

    Earlier means in a document with a smaller id, or further left in the
    same one; strings are judged on the texts as given and never cross
    documents. Returns one row per document: the id column, n_bytes,
    ``removed`` (start and end of every maximal removed run) and ``kept`` (the
    remaining bytes, which may split a character). A null text counts as
    empty. Ids must be whole numbers. Rows that share one count as documents
    of their own, in the order of their texts, so one of two equal rows keeps
    its text. Rows without id stay whole and count for no other. Other input
    columns are ignored. ``common_from`` only decides how the work is dealt
    out, not the result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    most = texts.filter("id IS NOT NULL").groupBy("id").count().agg(F.max("count")).first()[0] or 1
    if most > 1:
        # Room for as many rows after each id.
        copy = F.row_number().over(Window.partitionBy("id").orderBy("text")) - 1
        texts = stored(texts.select((F.col("id") * most + copy).alias("id"), "text"), "numbered-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                body, runs, rest, at = text.as_py().encode("utf-8", "surrogatepass"), [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    end = min(end, len(body))
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    elif start < end:
                        runs.append({"start": start, "end": end})
                for run in runs:
                    rest.append(body[at : run["start"]])
                    at = run["end"]
                sizes.append(len(body))
                removed.append(runs)
                kept.append(b"".join([*rest, body[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    spans = stored(repeated_spans(texts.filter("id IS NOT NULL"), common_from), "repeated-spans").groupBy("id")
    joined = texts.join(spans.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "id", "left")
    found = joined.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return found.withColumn("id", F.expr(f"(id - pmod(id, {most}L)) div {most}L")).withColumnRenamed("id", id_column)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the SHA-256 of what remains."""
    length = lambda run: run["end"] - run["start"]
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + length(run)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
