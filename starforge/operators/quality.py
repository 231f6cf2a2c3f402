"""Data-quality checks on the star schema and the gate that blocks publishing.

Each check returns a small report DataFrame with a ``passed`` column. Checks
over the fact read it once per check: codes are stacked into
(column, value) pairs and reduced with map-side partial aggregation, and
dimension keys are matched through broadcast lookups of proven size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_bounded
from starforge.schemas import DIMENSION_KEYS, STAR_TABLES

# Each fact code column with the dimension and key column it comes from.
FACT_CODE_LOOKUPS = [
    ("visa_type_code", "dim_visa", "visa_type_id"),
    ("us_state_code", "dim_state", "state_code"),
    ("travel_mode_code", "dim_travel_mode", "mode_id"),
    ("origin_country_code", "dim_country", "country_code"),
    ("port_code", "dim_port", "port_code"),
]


class QualityCheckError(RuntimeError):
    """Raised by the gate when any check fails; carries the full report and the failing rows."""

    def __init__(self, report: list[dict]):
        self.report, self.failures = report, [row for row in report if not row["passed"]]
        super().__init__(f"{len(self.failures)} data-quality check(s) failed: {self.failures}")


def _names(spark: SparkSession, column: str, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


REPORT_SCHEMA = "check string, subject string, passed boolean, details map<string, string>"


def _stack(df: DataFrame, pairs: list[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    """Unpivot ``(label, column)`` pairs of ``df`` into (name_col, value_col) rows."""
    args = ", ".join(f"'{label}', CAST(`{column}` AS STRING)" for label, column in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {args}) AS ({name_col}, {value_col})")


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per star table: whether it holds at least one row."""
    spark = next(iter(tables.values())).sparkSession
    probes = [df.limit(1).select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    found = reduce(DataFrame.unionByName, probes).withColumn("_hit", F.lit(1))
    report = _names(spark, "table_name", list(tables)).join(found, "table_name", "left")
    has_rows = F.max(F.coalesce(F.col("_hit"), F.lit(0))) > 0
    return report.groupBy("table_name").agg(has_rows.alias("has_rows")).withColumn("passed", F.col("has_rows"))


def check_domain_cardinality(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct codes used by the fact against distinct codes offered, per code column.

    NULL counts as one value on both sides. Passes when the fact uses no more
    codes than its dimension offers.
    """
    spark = fact.sparkSession
    fact_side = (
        _stack(fact, [(c, c) for c, _, _ in FACT_CODE_LOOKUPS], "fact_column", "value")
        .distinct()
        .groupBy("fact_column")
        .agg(F.count(F.lit(1)).alias("fact_distinct"))
    )
    dim_side = reduce(
        DataFrame.unionByName,
        [dims[d].select(F.lit(c).alias("fact_column"), F.col(k).cast("string").alias("value")) for c, d, k in FACT_CODE_LOOKUPS],
    ).distinct().groupBy("fact_column").agg(F.count(F.lit(1)).alias("dimension_distinct"))
    names = _names(spark, "fact_column", [c for c, _, _ in FACT_CODE_LOOKUPS])
    report = names.join(fact_side, "fact_column", "left").join(dim_side, "fact_column", "left")
    fact_n = F.coalesce("fact_distinct", F.lit(0)).cast("bigint")
    dim_n = F.coalesce("dimension_distinct", F.lit(0)).cast("bigint")
    return report.select(
        "fact_column", fact_n.alias("fact_distinct"), dim_n.alias("dimension_distinct"), (fact_n <= dim_n).alias("passed")
    )


def _flag_known(df: DataFrame, lookups: list[tuple[str, DataFrame, str]], row_bound: int | None) -> DataFrame:
    """Add a boolean ``_known_<column>`` per lookup: the value equals some key."""
    out = df
    for column, dim, key in lookups:
        keys = broadcast_bounded(dim.select(F.col(key).alias(f"_key_{column}")).distinct(), row_bound)
        out = out.join(keys, out[column] == keys[f"_key_{column}"], "left").withColumn(
            f"_known_{column}", F.col(f"_key_{column}").isNotNull()
        ).drop(f"_key_{column}")
    return out


def check_referential_integrity(fact: DataFrame, dims: dict[str, DataFrame], row_bound: int | None = None) -> DataFrame:
    """Fact rows whose code is NULL or equals no dimension key, per code column."""
    flagged = _flag_known(
        fact.select([c for c, _, _ in FACT_CODE_LOOKUPS]),
        [(c, dims[d], k) for c, d, k in FACT_CODE_LOOKUPS],
        row_bound,
    )
    counts = flagged.agg(
        *[F.sum(F.when(F.col(f"_known_{c}"), 0).otherwise(1)).alias(c) for c, _, _ in FACT_CODE_LOOKUPS]
    )
    args = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c, _, _ in FACT_CODE_LOOKUPS)
    stacked = counts.selectExpr(f"stack({len(FACT_CODE_LOOKUPS)}, {args}) AS (fact_column, orphan_rows)")
    return stacked.withColumn("passed", F.col("orphan_rows") == 0)


def check_primary_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Per documented dimension key: NULL keys and keys found on several rows."""
    spark = next(iter(dims.values())).sparkSession
    keys = reduce(
        DataFrame.unionByName,
        [
            dims[t].select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key"))
            for t, k in DIMENSION_KEYS.items()
        ],
    )
    per_key = keys.groupBy("table_name", "key_column", "key").agg(F.count(F.lit(1)).alias("n"))
    per_table = per_key.groupBy("table_name").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("key").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("duplicated_keys"),
    )
    names = spark.createDataFrame(list(DIMENSION_KEYS.items()), "table_name string, key_column string")
    report = names.join(per_table, "table_name", "left")
    nulls = F.coalesce("null_keys", F.lit(0)).cast("bigint")
    dups = F.coalesce("duplicated_keys", F.lit(0)).cast("bigint")
    return report.select(
        "table_name", "key_column", nulls.alias("null_keys"), dups.alias("duplicated_keys"), ((nulls == 0) & (dups == 0)).alias("passed")
    )


def quality_report(star_tables: dict[str, DataFrame], row_bound: int | None = None) -> dict[str, DataFrame]:
    """All four checks over the star tables, by check name."""
    fact = star_tables["fact_immigration"]
    dims = {name: df for name, df in star_tables.items() if name != "fact_immigration"}
    return {
        "check_not_empty": check_not_empty({n: star_tables[n] for n in STAR_TABLES}),
        "check_domain_cardinality": check_domain_cardinality(fact, dims),
        "check_referential_integrity": check_referential_integrity(fact, dims, row_bound),
        "check_primary_keys": check_primary_keys(dims),
    }


def report_table(report: dict[str, DataFrame]) -> DataFrame:
    """All rows of the four checks in one form: what was observed, what was expected, and the verdict."""
    shapes = {
        "check_not_empty": ("table_name", "NULL", "has_rows", "1"),
        "check_domain_cardinality": ("'fact_immigration'", "fact_column", "fact_distinct", "dimension_distinct"),
        "check_referential_integrity": ("'fact_immigration'", "fact_column", "orphan_rows", "0"),
        "check_primary_keys": ("table_name", "key_column", "null_keys + duplicated_keys", "0"),
    }
    parts = [
        report[check].selectExpr(
            f"'{check}' AS check_name", f"{table} AS table_name", f"CAST({column} AS STRING) AS column_name",
            f"CAST({observed} AS BIGINT) AS observed", f"CAST({expected} AS BIGINT) AS expected", "passed",
        )
        for check, (table, column, observed, expected) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def full_report(report: dict[str, DataFrame]) -> list[dict]:
    """Every row of every check, passed or failed: check, subject, passed and details (a few rows each)."""
    rows = []
    for check, df in report.items():
        for row in df.collect():
            values = row.asDict()
            passed, subject = values.pop("passed"), str(values[df.columns[0]])
            rows.append({"check": check, "subject": subject, "passed": passed, "details": {k: str(v) for k, v in values.items()}})
    return rows


def checked_report(report: dict[str, DataFrame]) -> list[dict]:
    """The full report; raises ``QualityCheckError`` carrying it when any check fails."""
    rows = full_report(report)
    if not all(row["passed"] for row in rows):
        raise QualityCheckError(rows)
    return rows
