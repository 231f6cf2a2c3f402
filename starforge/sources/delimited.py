"""Readers for the separator-delimited demographics and airport exports.

Columns bind by position to a declared schema; the header line is skipped
and its names are ignored. A field that does not parse as its type gives
NULL and the row stays (permissive mode), so one bad value never drops a
city or an airport. Quoting is off unless a quote character is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.schemas import AIRPORTS_SCHEMA, DEMOGRAPHICS_SCHEMA


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";", quote: str | None = None) -> DataFrame:
    """Read a headed, separator-delimited file with ``schema`` bound by position.

    With ``quote``, separators and line breaks inside quotes belong to the
    field and a doubled quote is one quote. Line breaks in fields keep Spark
    from splitting a file, so each file is then read by one task.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("quote", quote or "\u0000")
        .option("escape", quote or "\\")
        .option("multiLine", quote is not None)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_demographics_csv(spark: SparkSession, path: str, sep: str = ";", quote: str | None = None) -> DataFrame:
    """City demographics: 12 typed columns, ``;``-separated by default."""
    return read_delimited(spark, path, DEMOGRAPHICS_SCHEMA, sep, quote)


def read_airports_csv(spark: SparkSession, path: str, sep: str = ";", quote: str | None = None) -> DataFrame:
    """Airport codes: 12 columns (``elevation_ft`` double, the rest text)."""
    return read_delimited(spark, path, AIRPORTS_SCHEMA, sep, quote)
