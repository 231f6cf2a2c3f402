"""Row-level cleansing: empty-row removal, whole-row de-duplication, sentinels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_null(columns: list[str]) -> Column:
    """True when every one of ``columns`` is NULL (NaN is a value, not NULL)."""
    return F.expr(" AND ".join(f"`{c}` IS NULL" for c in columns))


def drop_all_null(df: DataFrame) -> DataFrame:
    """Drop rows whose columns are all NULL.

    A row property, so it runs before any shuffle and shrinks what follows.
    """
    return df.where(~all_null(df.columns))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, NULLs comparing equal.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so exact repeats collapse before the shuffle.
    """
    return df.dropDuplicates()


def exclude_codes(df: DataFrame, column: str, sentinels: tuple[str, ...]) -> DataFrame:
    """Remove rows whose ``column`` is exactly one of ``sentinels``; NULLs go too."""
    return df.where(~F.col(column).isin(*sentinels))


def drop_null_any(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL column."""
    return df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in df.columns)))
