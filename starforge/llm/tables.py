"""Helpers the corpus operators share: scratch tables, free column names, Arrow text access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, fixes the rows for everything computed from them
    (a lost executor re-reads files instead of recomputing), and gives Spark
    the table's true size for choosing joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``embeddings``) under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet (case ignored)."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and the offsets of its rows; null counts as empty.

    Both are views of the Arrow buffers wherever the column has no nulls.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


def in_chunks(offsets: np.ndarray, limit: int = 1 << 21, most_rows: int = 1 << 16):
    """Split rows into runs of about ``limit`` bytes and at most ``most_rows`` rows; a longer row gets a run of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), start + most_rows, rows)
        yield start, end
        start = end


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by integer keys as tables that split no group, with the bounds of their groups.

    Holds one batch and the rows of one group at a time.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not len(table):
            continue
        bounds = _bounds(table, keys)
        if len(bounds) > 2:
            yield table[: bounds[-2]], bounds[:-1]
        held = table[bounds[-2] :]
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def _bounds(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    changes = np.zeros(len(table) - 1, bool)
    for key in keys:
        values = table[key].to_numpy()
        changes |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(table)]])
