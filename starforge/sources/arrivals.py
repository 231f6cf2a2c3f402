"""Readers for arrival records: Parquet, SAS7BDAT, and Parquet-else-SAS.

All readers return the declared 28-column arrival schema, so later stages
never depend on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.schemas import ARRIVALS_COLUMNS, ARRIVALS_SCHEMA
from starforge.sources.sas import SasDataSource


def stored_types_differ(spark: SparkSession, files: list[str]) -> bool:
    """Whether any of the Parquet files stores a declared column in another type. Only footers are read, by Spark tasks."""
    try:
        stored = {f.name.lower(): f.dataType for f in spark.read.option("mergeSchema", True).parquet(*files).schema}
    except Exception as error:
        if "MERGE" not in str(error).upper():
            raise
        return True
    return any(stored.get(f.name, f.dataType) != f.dataType for f in ARRIVALS_SCHEMA)


def read_arrivals_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read arrival Parquet files with the declared schema.

    Every stored row comes back unchanged. A file lacking a declared column
    gives NULL there; a file whose column has an incompatible type makes the
    job fail with an error that names the file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(*paths)
    if stored_types_differ(spark, paths):
        files = sorted(arrivals.inputFiles())
        # Halve the list until one such file is left.
        while len(files) > 1:
            half = files[: len(files) // 2]
            files = half if stored_types_differ(spark, half) else files[len(half) :]
        stored = spark.read.parquet(*files).schema
        wrong = [f"{f.name} {f.dataType.simpleString()}" for f in stored if f.name.lower() in ARRIVALS_COLUMNS and f.dataType != ARRIVALS_SCHEMA[f.name.lower()].dataType]
        raise ValueError(f"{files[0]} stores columns in other types than declared: {', '.join(wrong)}")
    return arrivals


def read_arrivals_sas(spark: SparkSession, path: str, file_column: str | None = None, range_bytes: int | None = None) -> DataFrame:
    """Read SAS7BDAT arrival files, each split over tasks by page ranges of ``range_bytes``.

    SAS missing values and blank text are NULL; dates stay day numbers.
    ``file_column`` adds a last column with the name of each record's file.
    """
    spark.dataSource.register(SasDataSource)
    named = [StructField(file_column, StringType())] if file_column else []
    reader = spark.read.format(SasDataSource.name()).schema(StructType(ARRIVALS_SCHEMA.fields + named))
    if file_column:
        reader = reader.option("fileColumn", file_column)
    if range_bytes:
        reader = reader.option("pageRangeBytes", range_bytes)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a location exists, asked through Spark's own file system layer.

    Works for any URI Spark can read (local, HDFS, object stores).
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_arrivals(spark: SparkSession, parquet_path: str, sas_path: str) -> DataFrame:
    """Read arrivals from Parquet when that location exists, otherwise from SAS7BDAT.

    Never reads both: the SAS location is only touched when the Parquet
    location is missing.
    """
    if path_exists(spark, parquet_path):
        try:
            return read_arrivals_parquet(spark, parquet_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    return read_arrivals_sas(spark, sas_path)


def drop_unknown_columns(df: DataFrame) -> DataFrame:
    """Keep the declared arrival columns, in declared order."""
    return df.select([F.col(c) for c in ARRIVALS_COLUMNS])
