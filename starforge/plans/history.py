"""Keeping only the records of a delivery that no earlier delivery held.

Accepted records are kept in a history table, in folders by the month in which
a record was added to its file. Equal records share that month, so only these
folders can hold repeats. Of them, a short key per record is read first; whole
records are read only from files in which such a key occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starforge.operators.facts import deal_arrivals, staged_columns
from starforge.sinks.journal import Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sources.arrivals import path_exists

FOLDERS = ["delivery", "added_month"]


def row_key(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash that equal rows share; all NaN are equal, and so are both zeros."""
    number = lambda c: F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c) + F.lit(0.0))
    return F.xxhash64(*[number(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema if f.name in columns])


def read_history(spark: SparkSession, path: str, staged: DataFrame) -> DataFrame:
    """The history's records in the staged columns, with row_key and the folder columns."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in staged.schema)
    return spark.read.schema(f"{columns}, row_key long, delivery string, added_month string").option("basePath", path).parquet(path)


def possible_repeats(spark: SparkSession, path: str, keyed: DataFrame, columns: list[str], delivery: str) -> DataFrame | None:
    """Earlier records that may equal one of ``keyed``; None if there can't be any."""
    if not path_exists(spark, path):
        return None
    months = [row[0] for row in keyed.select("added_month").distinct().collect()]
    history = read_history(spark, path, keyed.select(*columns))
    listed = F.col("added_month").isin([m for m in months if m is not None])
    listed = (listed | F.col("added_month").isNull()) if None in months else listed
    earlier = history.where(listed & (F.col("delivery") != delivery))
    keys = earlier.select("row_key", F.col("_metadata.file_path").alias("file"))
    files = [row[0] for row in keys.join(keyed.select("row_key"), "row_key", "left_semi").select("file").distinct().collect()]
    return spark.read.schema(history.schema).option("basePath", path).parquet(*files) if files else None


def keep_unseen(arrivals: DataFrame, path: str, delivery: str) -> DataFrame:
    """Stage a delivery, keep the rows that no other delivery in the history at ``path`` held, and add them to it.

    Rows are compared in all staged columns: nulls equal each other, and so
    do NaN. Loading a delivery again under its name gives the same rows again
    and replaces them in the history, so a stopped run can be repeated.
    """
    spark = arrivals.sparkSession
    finish_pending(spark, journal_path(path))
    staged = staged_columns(arrivals)
    columns = staged.columns
    month = F.substring("dtadfile", 1, 6)
    added = staged.withColumn("added_month", F.when(month != "", month))
    earlier = possible_repeats(spark, path, added.withColumn("row_key", row_key(staged, columns)), columns, delivery)
    both = added.withColumn("_seen", F.lit(False))
    if earlier is not None:
        both = both.unionByName(earlier.select(*columns, "added_month", F.lit(True).alias("_seen")))
    # One shuffle brings repeats together, within the delivery and from earlier ones, and deals rows out by folder.
    distinct = deal_arrivals(both, ["added_month"]).groupBy(*columns, "added_month", "_file").agg(F.max("_seen").alias("_seen"))
    new = distinct.where("NOT _seen").select(*columns, row_key(staged, columns).alias("row_key"), F.lit(delivery).alias("delivery"), "added_month")
    unseen = stage(new, "unseen-rows")
    months = lambda df: {row[0] for row in df.select("added_month").distinct().collect()}
    own = f"{path}/delivery={delivery}"
    emptied = []
    if path_exists(spark, own):
        gone = months(read_history(spark, path, staged).where(F.col("delivery") == delivery)) - months(spark.read.parquet(unseen))
        emptied = [f"delivery={delivery}/added_month={'__HIVE_DEFAULT_PARTITION__' if m is None else m}" for m in gone]
    replace_together(spark, journal_path(path), [Replacement(path, unseen, FOLDERS, emptied, dealt=True)])
    return read_history(spark, path, staged).where(F.col("delivery") == delivery).select(*columns)
