"""What changed between two versions of the fact, and between two monthly deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starforge.schemas import FACT_COLUMNS, FACT_PARTITION_COLUMNS
from starforge.sinks.journal import Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sinks.parquet import read_fact


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct fact rows that two versions hold in different numbers.

    ``change`` is 'added' or 'removed' and ``copies`` says by how many. One
    aggregation over both versions; equal rows meet before the shuffle.
    """
    counted = old.select(*FACT_COLUMNS, F.lit(-1).alias("_one")).unionByName(new.select(*FACT_COLUMNS, F.lit(1).alias("_one")))
    changed = counted.groupBy(*FACT_COLUMNS).agg(F.sum("_one").alias("_more")).where("_more <> 0")
    return changed.select(F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"), F.abs("_more").alias("copies"), *FACT_COLUMNS)


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Bring a written fact up to date by ``changes`` alone, rewriting only the partitions they touch.

    Fails before anything is replaced if the fact lacks rows to remove. If
    the job is stopped, call ``finish_pending`` before comparing versions again.
    """
    if finish_pending(spark, journal_path(path)):
        return
    listed = spark.read.parquet(stage(changes, "changes"))
    # One row per folder of the table.
    touched = F.broadcast(listed.select(F.struct(*FACT_PARTITION_COLUMNS).alias("_touched")).distinct())
    present = read_fact(spark, path)
    present = present.join(touched, F.struct(*FACT_PARTITION_COLUMNS).eqNullSafe(F.col("_touched")), "left_semi")
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    both = present.withColumn("_copies", F.lit(1).cast("long")).unionByName(listed.select(*FACT_COLUMNS, signed.alias("_copies")))
    left = both.groupBy(*FACT_COLUMNS).agg(F.sum("_copies").alias("_copies"))
    checked = F.when(F.col("_copies") < 0, F.raise_error(F.lit("the fact lacks rows that the changes remove"))).otherwise(F.col("_copies"))
    rows = left.withColumn("_copies", checked.cast("int")).select(*FACT_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_file"))
    staged = stage(rows, "changed-partitions")
    folders = lambda df: df.select(*FACT_PARTITION_COLUMNS).distinct()
    value = lambda part: "__HIVE_DEFAULT_PARTITION__" if part is None else part
    gone = folders(present).exceptAll(folders(spark.read.parquet(staged))).collect()
    emptied = ["/".join(f"{c}={value(row[c])}" for c in FACT_PARTITION_COLUMNS) for row in gone]
    replace_together(spark, journal_path(path), [Replacement(path, staged, FACT_PARTITION_COLUMNS, emptied)])


def delivery_drift(arrivals: DataFrame) -> DataFrame:
    """How differently each column is distributed in a monthly delivery and in the one before.

    ``distance`` is half the summed difference of all values' shares: 0 for
    equal distributions, 1 if no value is shared. Each value's count is added
    to its own month and taken from the next, so months are compared without
    a join, and values are aggregated before anything is shuffled.
    """
    delivery = ["i94yr", "i94mon"]
    others = [f for f in arrivals.schema if f.name not in delivery]
    dated = arrivals.where("i94yr IS NOT NULL AND i94mon IS NOT NULL AND NOT isnan(i94yr) AND NOT isnan(i94mon)")
    # A few rows: one per month.
    months = dated.groupBy(*delivery).agg(F.count("*").alias("_rows")).withColumn("_place", F.row_number().over(Window.orderBy(*delivery)))
    # Numbers stay numbers: as text, they take far more time and room to group. One of the two is always null.
    value = ["number", "text"]
    parts = lambda f: (F.col(f.name), F.lit(None).cast("string")) if isinstance(f.dataType, DoubleType) else (F.lit(None).cast("double"), F.col(f.name).cast("string"))
    values = F.inline(F.array(*[F.struct(F.lit(n).alias("_column"), *[part.alias(name) for part, name in zip(parts(f), value)]) for n, f in enumerate(others)]))
    counts = dated.select(*delivery, values).groupBy(*delivery, "_column", *value).agg(F.count("*").alias("_count"))
    shares = counts.join(F.broadcast(months), delivery).select("_place", "_column", *value, (F.col("_count") / F.col("_rows")).alias("_share"))
    now = F.struct(F.col("_place").alias("_at"), F.col("_share").alias("_now"), F.lit(0.0).alias("_before"))
    later = F.struct((F.col("_place") + 1).alias("_at"), F.lit(0.0).alias("_now"), F.col("_share").alias("_before"))
    pairs = shares.select("_column", *value, F.inline(F.array(now, later))).groupBy("_at", "_column", *value)
    no_value = F.col("number").isNull() & F.col("text").isNull()
    compared = pairs.agg(F.sum("_now").alias("_now"), F.sum("_before").alias("_before")).groupBy("_at", "_column").agg(
        F.coalesce(F.sum(F.when(no_value, F.col("_now"))), F.lit(0.0)).alias("null_share"),
        F.coalesce(F.sum(F.when(no_value, F.col("_before"))), F.lit(0.0)).alias("previous_null_share"),
        (F.sum(F.abs(F.col("_now") - F.col("_before"))) / 2).alias("distance"),
    )
    named = compared.join(F.broadcast(months.where("_place > 1")), F.col("_at") == F.col("_place"))
    column_name = F.element_at(F.array(*[F.lit(f.name) for f in others]), F.col("_column") + 1).alias("column_name")
    return named.select(*delivery, column_name, "null_share", "previous_null_share", "distance")
