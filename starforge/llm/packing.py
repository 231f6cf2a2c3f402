"""Packing tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.packing_plan import PackingPlan
from starforge.llm.tables import read_table, stored
from starforge.llm.word_tokens import WordTokens

CAPACITY = 4096
END_OF_DOCUMENT = 1

_tokenizers: dict[str, WordTokens] = {}


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = True,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Documents as token ids, each ended by id 1, those above ``capacity`` cut into pieces.

    Returns per piece: id, piece (from 0), start, length, ids_crc32 (of the
    ids as little-endian 32-bit numbers) and, with ``keep_ids``, the ids.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizers.get(tokenizer_path) or _tokenizers.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        for batch in batches:
            owner, piece, start, length, checksum, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = tokens.encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(whole), 4 * capacity)):
                    part = whole[at : at + 4 * capacity]
                    owner.append(row)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    checksum.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [
                batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(checksum, pa.int64()),
            ]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(tokenize, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces with id, piece and length.

    Pieces of one length are numbered in salted parts, so that a length most
    pieces share is no hot group. The plan is made from the count of each
    length and has a size bounded by the capacity.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    sizes = stored(salted.groupBy("length", "part").agg(F.count("*").alias("pieces")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    plan = PackingPlan(counts, capacity).table()
    # One number orders the ranges: the length above, the first document of the range below.
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            found = plan[np.searchsorted(starts, (length << 48) + number, side="right") - 1]
            within = number - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found[:, 3] + within // found[:, 4]), pa.array(found[:, 5] + within % found[:, 4] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("id", "piece")
    numbered = salted.withColumn("number", F.row_number().over(inside).cast("long")).join(firsts, ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("first") + F.col("number") - 1).alias("number"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = True,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences as the linear grouping scheme finds.

    Returns one row per piece of a document: its id column, piece, start,
    length, ids_crc32, ids (with ``keep_ids``), sequence_id and offset. A null
    or empty text is one piece holding only the end id. Repeated rows are
    packed as often as they occur. Other input columns are ignored. An empty
    table gives an empty result.
    """
    pieces = stored(tokenize_pieces(docs, tokenizer_path, capacity, keep_ids, id_column, text_column), "pieces")
    return place_pieces(pieces, capacity).withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path, keep_ids=False)
