"""Raw input tables stored as Parquet folders ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import (
    AIRPORTS_SCHEMA,
    ARRIVALS_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    LABEL_FILES_SCHEMA,
)

_SCHEMAS = {
    "arrivals": ARRIVALS_SCHEMA,
    "label_files": LABEL_FILES_SCHEMA,
    "city_demographics": DEMOGRAPHICS_SCHEMA,
    "airport_codes": AIRPORTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class RawTables:
    """Lazy access to the four raw inputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def arrivals(self) -> DataFrame:
        return read_table(self.spark, self.root, "arrivals")

    @property
    def label_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "label_files")

    @property
    def city_demographics(self) -> DataFrame:
        return read_table(self.spark, self.root, "city_demographics")

    @property
    def airport_codes(self) -> DataFrame:
        return read_table(self.spark, self.root, "airport_codes")
