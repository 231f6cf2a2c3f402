"""Laying out the fact's files so that filters on several columns skip most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_bounded
from starforge.schemas import FACT_COLUMNS, FACT_SCHEMA
from starforge.sinks.journal import stage

# The columns analysts filter by that are no partition columns.
FILTER_COLUMNS = ["arrival_date", "origin_country_code", "us_state_code"]


def slices(target_files: int, columns: int) -> list[int]:
    """Into how many slices to cut each column so that they make about ``target_files`` tiles."""
    parts, left = [], float(target_files)
    for more in range(columns, 0, -1):
        parts.append(max(round(left ** (1 / more)), 1))
        left /= parts[-1]
    return parts


def tiled(rows: DataFrame, columns: list[str], parts: list[int]) -> DataFrame:
    """Add ``_tile``: the rows cut into equal slices by the first column, each slice by the second, and so on.

    Only the counts per tile and value are sorted, never the rows. A value
    stays in one slice unless it fills more than one alone; then its rows are
    spread by their hash, so that no tile outgrows the others. ``rows`` is read
    once per column, so it should be a written table.
    """
    rows = rows.withColumn("_tile", F.lit(0))
    for column, many in zip(columns, parts, strict=True):
        tile = Window.partitionBy("_tile")
        counts = rows.groupBy("_tile", column).agg(F.count("*").alias("_rows"))
        counts = counts.select(
            F.col("_tile").alias("_in"), F.col(column).alias("_value"), "_rows",
            (F.sum("_rows").over(tile.orderBy(column)) - F.col("_rows")).alias("_before"), F.sum("_rows").over(tile).alias("_all"),
        )
        counts = rows.sparkSession.read.parquet(stage(counts, "tile-counts"))
        spread = F.pmod(F.xxhash64(F.lit(column), "cicid", "admission_number", "flight_number"), F.lit(1 << 20)) / (1 << 20)
        within = F.when(F.col("_rows") * many > F.col("_all"), spread).otherwise(0.5)
        slice_number = F.least(F.floor((F.col("_before") + within * F.col("_rows")) * many / F.col("_all")), F.lit(many - 1))
        # One row per tile and value: unless there are very many, the rows stay where they are.
        joined = rows.join(broadcast_bounded(counts, counts.count()), (F.col("_tile") == F.col("_in")) & F.col(column).eqNullSafe(F.col("_value")))
        rows = joined.select(*FACT_COLUMNS, (F.col("_tile") * many + slice_number).cast("int").alias("_tile"))
    return rows


def cluster_fact_files(fact: DataFrame, path: str, target_files: int = 64) -> DataFrame:
    """Write a copy of the fact to the new folder ``path``, one file per tile of the filter columns.

    A file holds a narrow range of arrival dates, countries of residence and
    destination states, so a filter on any of them skips most files. There are
    about ``target_files`` files of similar size (fewer if there are too few
    rows). Returns ``files_per_filter`` of the copy. An existing folder is
    never replaced.
    """
    spark, parts = fact.sparkSession, slices(target_files, len(FILTER_COLUMNS))
    rows = spark.read.schema(FACT_SCHEMA).parquet(stage(fact.select(*FACT_COLUMNS), "fact"))
    tiles = 1
    for many in parts:
        tiles *= many
    dealt = tiled(rows, FILTER_COLUMNS, parts).repartitionById(tiles, "_tile")
    dealt.sortWithinPartitions(*FILTER_COLUMNS).select(*FACT_COLUMNS).write.parquet(path)
    return files_per_filter(spark, path)


def files_per_filter(spark: SparkSession, path: str) -> DataFrame:
    """For every value of the filter columns, how many files a filter on it has to read.

    These are the files whose least and greatest value enclose it. Nulls are
    ignored. Files and values are brought into one order and open files
    counted along it, so no value is compared with every file.
    """
    copy = spark.read.schema(FACT_SCHEMA).parquet(path)
    named = [F.struct(F.lit(c).alias("filter_column"), F.col(c).cast("string").alias("filter_value")) for c in FILTER_COLUMNS]
    held = copy.select(F.col("_metadata.file_path").alias("file"), F.inline(F.array(*named))).where("filter_value IS NOT NULL")
    held = held.groupBy("file", "filter_column", "filter_value").agg(F.count("*").alias("rows"))
    held = spark.read.parquet(stage(held, "file-values"))
    values = held.groupBy("filter_column", "filter_value").agg(F.sum("rows").alias("rows"), F.lit(0).alias("opened"), F.lit(1).alias("step"))
    ranges = held.groupBy("file", "filter_column").agg(F.min("filter_value").alias("least"), F.max("filter_value").alias("greatest"))
    ends = [
        ranges.groupBy("filter_column", F.col(end).alias("filter_value")).agg(
            F.lit(None).cast("long").alias("rows"), (F.count("*") * sign).cast("int").alias("opened"), F.lit(step).alias("step"))
        for end, sign, step in (("least", 1, 0), ("greatest", -1, 2))
    ]
    along = Window.partitionBy("filter_column").orderBy("filter_value", "step")
    counted = values.unionByName(ends[0]).unionByName(ends[1]).withColumn("files_read", F.sum("opened").over(along).cast("int"))
    files = F.lit(len(copy.inputFiles())).alias("files")
    return counted.where("step = 1").select("filter_column", "filter_value", "rows", "files_read", files)
