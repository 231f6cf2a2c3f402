"""Incremental maintenance of a written fact: month refreshes and record merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.facts import CodeDimensions, fact_immigration, stage_arrivals
from starforge.operators.joins import broadcast_bounded
from starforge.sinks.journal import stage
from starforge.sinks.parquet import read_fact, replace_fact_months
from starforge.schemas import FACT_COLUMNS, FACT_SCHEMA
from starforge.session import remove_own_path, scratch_path


def refresh_fact_months(
    arrivals: DataFrame,
    dims: CodeDimensions,
    fact_path: str,
    months: list[tuple[int, int]] = ((2016, 11), (2016, 12)),
) -> DataFrame:
    """Rebuild the fact for the listed delivery months and replace only their partitions.

    Arrivals are filtered on their delivery year and month before staging;
    as staging only merges equal rows, and equal rows share those columns,
    the filtered fact equals the full fact restricted to the months. The
    filter reaches the Parquet scan. Returns the whole fact read back.
    """
    months = [(int(y), int(m)) for y, m in months]
    # Delivery year and month become integers by dropping the fraction, so a
    # listed month takes every value from it up to the next whole number.
    loose = None
    for y, m in months:
        c = (F.col("i94yr") >= y) & (F.col("i94yr") < y + 1) & (F.col("i94mon") >= m) & (F.col("i94mon") < m + 1)
        loose = c if loose is None else loose | c
    new_fact = fact_immigration(stage_arrivals(arrivals.where(loose)), dims)
    replace_fact_months(new_fact, fact_path, months)
    return read_fact(arrivals.sparkSession, fact_path)


def merge_into_fact(spark: SparkSession, fact_path: str, batch_staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Merge a batch of staged arrivals into a written fact by record id.

    Every existing row whose ``cicid`` occurs among the batch's fact rows
    is replaced by the batch's rows; rows of other record ids stay. Only
    the delivery months touched by the batch are rewritten: those holding
    replaced rows and those receiving new ones. The batch's fact rows are
    computed once and kept in a scratch table meanwhile. Returns the merged
    fact read back.
    """
    existing = read_fact(spark, fact_path)
    staging = scratch_path(spark, "merge-batch")
    fact_immigration(batch_staged, dims).select(*FACT_COLUMNS).write.parquet(staging)
    batch_fact = spark.read.schema(FACT_SCHEMA).parquet(staging)
    # Only ids and months are moved to find the rows to replace; unless there are very many, the others stay where they are.
    keys = existing.select("cicid", "entry_year", "entry_month").join(batch_fact.select("cicid"), "cicid", "left_semi")
    found = stage(keys.distinct(), "merge-replaced")
    replaced = spark.read.parquet(found)
    touched = replaced.drop("cicid").unionByName(batch_fact.select("entry_year", "entry_month")).distinct()
    months = [(r["entry_year"], r["entry_month"]) for r in touched.collect()]
    in_months = F.lit(False)
    for year, month in months:
        in_months |= F.col("entry_year").eqNullSafe(F.lit(year)) & F.col("entry_month").eqNullSafe(F.lit(month))
    kept = existing.where(in_months).join(broadcast_bounded(replaced.select("cicid"), replaced.count()), "cicid", "left_anti")
    replace_fact_months(kept.unionByName(batch_fact), fact_path, months)
    for path in (staging, found):
        remove_own_path(spark, path)
    return read_fact(spark, fact_path)
