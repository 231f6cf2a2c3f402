"""Parquet sinks for the star schema and typed read-back of what was written.

The fact is written partitioned by ``entry_year``, ``entry_month`` and
``port_code``. Before writing, its rows are dealt out by those columns over an
explicit number of tasks, so that all cores write and each folder gets few
files; a port measured to be large is dealt over several tasks and files. A fact
built from arrivals is dealt out by the shuffle that removes repeats.

Reads always pass the declared schema, so partition values keep their
types: a port code such as ``007`` stays text and years stay integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import DIMENSION_SCHEMAS, FACT_COLUMNS, FACT_PARTITION_COLUMNS, FACT_SCHEMA
from starforge.session import few_listing_tasks, remove_own_path, scratch_path

# A folder with more rows than this is written as several files.
ROWS_PER_FILE = 4_000_000

# Folder name Hive-style partitioning uses for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_dimensions(dimensions: dict[str, DataFrame], root: str) -> DataFrame:
    """Overwrite one unpartitioned Parquet folder per dimension under ``root``.

    Returns (table_name, rows), the rows counted by reading each folder back.
    """
    spark = next(iter(dimensions.values())).sparkSession
    for name, df in dimensions.items():
        df.write.mode("overwrite").parquet(_join(root, name))
    return read_back_counts(spark, root, list(dimensions))


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a written dimension with its declared schema."""
    return spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(_join(root, name))


def read_back_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, rows) for written star tables, counted from the files."""
    counts = []
    for name in names:
        df = read_fact(spark, _join(root, name)) if name == "fact_immigration" else read_dimension(spark, root, name)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _checked_port() -> Column:
    """The port code; an empty one stops the write, as its folder name would read back as NULL."""
    message = F.lit("port_code holds an empty text, which a partition folder cannot keep; set it to NULL or a code")
    return F.when(F.col("port_code") == "", F.raise_error(message)).otherwise(F.col("port_code")).alias("port_code")


def number_files(rows: DataFrame, partitions: list[str], rows_per_file: int = ROWS_PER_FILE, spread_by: tuple[str, ...] = ("cicid", "admission_number")) -> DataFrame:
    """Add ``_file``: which of its folder's files a row goes to, one per ``rows_per_file`` rows.

    ``rows`` is counted first, so it should be a persisted or written table, or a plain scan.
    """
    large = (
        rows.groupBy(*partitions).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_file)
        .select(F.struct(*partitions).alias("_folder"), F.ceil(F.col("_rows") / rows_per_file).alias("_files"))
    )
    # One row per large folder, so at most one per ``rows_per_file`` rows: the rows needn't be shuffled to meet them.
    spread = rows.join(F.broadcast(large), F.struct(*partitions).eqNullSafe(F.col("_folder")), "left")
    return spread.select(*rows.columns, F.pmod(F.xxhash64(*spread_by), F.coalesce("_files", F.lit(1))).alias("_file"))


def write_tasks(spark: SparkSession) -> int:
    """Over how many tasks rows are dealt out at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def deal_by_folder(rows: DataFrame, partitions: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal out rows so that each folder's are in one task per ``rows_per_file`` rows; ``rows`` is counted first."""
    numbered = number_files(rows, partitions, rows_per_file)
    return numbered.repartition(write_tasks(rows.sparkSession), *partitions, "_file").select(*rows.columns)


def deal_by_partition(fact: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The fact dealt out by its partition columns, in declared column order."""
    return checked_fact(deal_by_folder(fact, FACT_PARTITION_COLUMNS, rows_per_file))


def checked_fact(fact: DataFrame) -> DataFrame:
    """The fact in declared column order; a port code that no folder can keep stops its write."""
    return fact.select(*[_checked_port() if c == "port_code" else c for c in FACT_COLUMNS])


def write_fact_partitioned(fact: DataFrame, path: str, dealt: bool = False) -> None:
    """Overwrite the fact folder, partitioned by entry year, month and port.

    ``dealt`` says that the rows already lie by folder, as those of
    ``Star.fact_by_folder`` do; they are written as they come. Any other fact
    is first written to a scratch table, so that it is computed once for
    counting and writing.
    """
    if dealt:
        _write_folders(checked_fact(fact), path, "static")
        return
    spark, staging = fact.sparkSession, scratch_path(fact.sparkSession, "fact")
    fact.select(*FACT_COLUMNS).write.parquet(staging)
    _write_folders(deal_by_partition(spark.read.schema(FACT_SCHEMA).parquet(staging)), path, "static")
    remove_own_path(spark, staging)


def copy_fact(fact: DataFrame, path: str) -> None:
    """Overwrite a fact folder with one that is already laid out: its files are taken over without a shuffle."""
    _write_folders(fact.select(*FACT_COLUMNS), path, "static")


def _write_folders(fact: DataFrame, path: str, overwrite: str) -> None:
    """Write folders; ``static`` replaces the whole table, ``dynamic`` only the folders written."""
    writer = fact.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    writer.partitionBy(*FACT_PARTITION_COLUMNS).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned fact folder with the declared 19-column schema."""
    with few_listing_tasks(spark):
        return spark.read.schema(FACT_SCHEMA).option("basePath", path).parquet(path).select(*FACT_COLUMNS)


def fact_partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per written partition (entry_year, entry_month, port_code)."""
    return read_fact(spark, path).groupBy(*FACT_PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def read_fact_slice(
    spark: SparkSession, path: str, entry_year: int, entry_month: int, port_code: str | None = None
) -> DataFrame:
    """Fact rows of one delivery month (and optionally one port).

    The filter is on partition columns only, so Spark lists and reads just
    the matching partition folders.
    """
    cond = (F.col("entry_year") == F.lit(entry_year)) & (F.col("entry_month") == F.lit(entry_month))
    if port_code is not None:
        cond = cond & (F.col("port_code") == F.lit(port_code))
    return read_fact(spark, path).where(cond)


def _partition_value(v) -> str:
    return NULL_PARTITION if v is None else str(v)


def replace_fact_months(new_rows: DataFrame, path: str, months: list[tuple[int | None, int | None]]) -> None:
    """Replace the listed delivery months of a written fact, leaving others untouched.

    ``new_rows`` holds the complete new content of those months (rows of
    other months are ignored). It is first written to a staging table under
    the checkpoint root, as it may be read from the very folders to replace.
    All months are then written in one job that swaps folders in only when
    every task has succeeded, and ports without rows left are emptied last.
    If anything fails after staging, the staging table is kept and named in
    the error: calling this function again with its rows finishes the work.
    """
    if not months:
        return
    spark = new_rows.sparkSession
    keys = spark.createDataFrame(list(months), "_year int, _month int")
    in_months = F.col("entry_year").eqNullSafe(F.col("_year")) & F.col("entry_month").eqNullSafe(F.col("_month"))
    staging = scratch_path(spark, "fact-months")
    new_rows.select(*FACT_COLUMNS).join(F.broadcast(keys), in_months, "left_semi").write.parquet(staging)
    staged = spark.read.schema(FACT_SCHEMA).parquet(staging)
    try:
        folders = [F.col(c) for c in FACT_PARTITION_COLUMNS]
        old = read_fact(spark, path).join(F.broadcast(keys), in_months, "left_semi").select(*folders).distinct()
        emptied = old.exceptAll(staged.select(*folders).distinct()).collect()
        _write_folders(deal_by_partition(staged), path, "dynamic")
        nothing = spark.createDataFrame([], FACT_SCHEMA).drop(*FACT_PARTITION_COLUMNS)
        for row in emptied:
            folder = "/".join(f"{c}={_partition_value(row[c])}" for c in FACT_PARTITION_COLUMNS)
            nothing.write.mode("overwrite").parquet(_join(path, folder))
    except Exception as error:
        raise RuntimeError(f"months {list(months)} of {path} may be incomplete; their new rows are kept in {staging}") from error
    remove_own_path(spark, staging)
