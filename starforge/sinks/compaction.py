"""Merging the small files that repeated loads leave in the partitioned fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import FACT_PARTITION_COLUMNS, FACT_SCHEMA
from starforge.session import few_listing_tasks
from starforge.sinks.journal import FILE, Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sinks.parquet import fact_partition_counts

# What Spark lists of any file, and the fact's partition columns with their types.
_FILES = "path string, modificationTime timestamp, length long, content binary, entry_year int, entry_month int, port_code string"


def fact_files(spark: SparkSession, path: str) -> DataFrame:
    """The fact's data files: partition columns, folder and length. Only listed, not read."""
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").schema(_FILES).option("basePath", path).option("pathGlobFilter", "*.parquet").load(path)
    return files.select(*FACT_PARTITION_COLUMNS, F.regexp_replace("path", "/[^/]*$", "").alias("folder"), "length")


def scattered_folders(spark: SparkSession, path: str, max_mb: int) -> list:
    """Folders with more files than their size calls for: (folder, files, needed)."""
    sizes = fact_files(spark, path).groupBy("folder").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    needed = F.greatest(F.ceil(F.col("bytes") / (max_mb << 20)), F.lit(1)).cast("int")
    return sizes.select("folder", "files", needed.alias("needed")).where("files > needed").collect()


def compact_fact(spark: SparkSession, path: str, max_mb: int = 128) -> DataFrame:
    """Merge a partitioned fact's files in place, without changing a row.

    Afterwards a partition whose files took at most ``max_mb`` megabytes has
    one file, a larger one about one per ``max_mb``. Partitions that need
    nothing aren't read. A run that was stopped is finished by the next one.
    Returns rows and files per partition, read back.
    """
    finish_pending(spark, journal_path(path))
    before = None
    # Merged files are smaller together, so a partition may then need fewer.
    while (folders := scattered_folders(spark, path, max_mb)) and (before is None or sum(f["files"] for f in folders) < before):
        before = sum(f["files"] for f in folders)
        with few_listing_tasks(spark):
            rows = spark.read.schema(FACT_SCHEMA).option("basePath", path).parquet(*[f["folder"] for f in folders])
        split = {f["folder"]: f["needed"] for f in folders if f["needed"] > 1}
        file = F.lit(0)
        if split:
            needed = spark.createDataFrame([*split.items()], "_folder string, _needed int")
            own = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
            rows = rows.withColumn("_folder", own).join(F.broadcast(needed), "_folder", "left")
            file = F.pmod(F.xxhash64("cicid", "admission_number"), F.coalesce("_needed", F.lit(1)))
        staged = stage(rows.select(*FACT_SCHEMA.names, file.cast("int").alias(FILE)), "compacted")
        replace_together(spark, journal_path(path), [Replacement(path, staged, FACT_PARTITION_COLUMNS)])
    rows = fact_partition_counts(spark, path).withColumn("files", F.lit(0))
    files = fact_files(spark, path).select(*FACT_PARTITION_COLUMNS, F.lit(0).alias("rows"), F.lit(1).alias("files"))
    both = rows.unionByName(files).groupBy(*FACT_PARTITION_COLUMNS)
    return both.agg(F.sum("rows").cast("long").alias("rows"), F.sum("files").cast("int").alias("files"))
