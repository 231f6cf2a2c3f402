"""Arrival and traveler counts per state, port and country, stored per delivery month.

Travelers are distinct admission numbers. As distinct counts of months can't
be added up, each stored row keeps a small sketch of its admission numbers
beside the count; sketches of several months merge into that of all of them.
Refreshing some months reads only their fact rows and replaces only their
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sinks.journal import FILE, Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sources.arrivals import path_exists

DIMENSIONS = {"state": "us_state_code", "port": "port_code", "country": "origin_country_code"}
MONTH = ["entry_year", "entry_month"]
# Sketches of 2^14 registers: a standard error of 0.8 %, and at most 16 KB each.
PRECISION = 14
_STORED = "dimension string, code string, arrivals bigint, admissions binary, entry_year int, entry_month int"


def count_months(fact: DataFrame) -> DataFrame:
    """Counts and sketches per dimension, code and delivery month."""
    codes = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).alias("code")) for name, column in DIMENSIONS.items()])
    rows = fact.select(*MONTH, "admission_number", F.inline(codes))
    return rows.groupBy("dimension", "code", *MONTH).agg(
        F.count("*").alias("arrivals"), F.hll_sketch_agg("admission_number", PRECISION).alias("admissions")
    )


def refresh_rollups(fact: DataFrame, path: str, months: list[tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Store the counts of the given delivery months anew, or of all months, and return all counts.

    Months that have no fact rows any more lose their counts. Other months
    are neither read from the fact nor written. A refresh that was stopped is
    finished by the next one.
    """
    spark = fact.sparkSession
    finish_pending(spark, journal_path(path))
    emptied = []
    if months is not None:
        listed = F.lit(False)
        for year, month in months:
            listed |= F.col("entry_year").eqNullSafe(F.lit(year)) & F.col("entry_month").eqNullSafe(F.lit(month))
        fact = fact.where(listed)
    staged = stage(count_months(fact).withColumn(FILE, F.lit(0)), "rollups")
    if months is not None:
        filled = {tuple(row) for row in spark.read.parquet(staged).select(*MONTH).distinct().collect()}
        value = lambda part: "__HIVE_DEFAULT_PARTITION__" if part is None else part
        folders = [f"entry_year={value(year)}/entry_month={value(month)}" for year, month in months if (year, month) not in filled]
        emptied = [folder for folder in folders if path_exists(spark, f"{path}/{folder}")]
    replace_together(spark, journal_path(path), [Replacement(path, staged, MONTH, emptied)])
    return read_rollups(spark, path)


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Counts per month, and over all months as rows with ``all_months`` and no month, merged from the stored ones."""
    stored = spark.read.schema(_STORED).option("basePath", path).parquet(path)
    keys, travelers = ["dimension", "code"], lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("travelers")
    monthly = stored.select(*keys, F.lit(False).alias("all_months"), *MONTH, "arrivals", travelers("admissions"))
    merged = stored.groupBy(*keys).agg(F.sum("arrivals").alias("arrivals"), F.hll_union_agg("admissions").alias("admissions"))
    none = [F.lit(None).cast("int").alias(name) for name in MONTH]
    return monthly.unionByName(merged.select(*keys, F.lit(True).alias("all_months"), *none, "arrivals", travelers("admissions")))
