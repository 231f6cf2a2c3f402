"""Audits of what staging and code matching keep or discard, plus arrival versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import decimal_value, mmddyyyy_date, number_text, yyyymmdd_date
from starforge.operators.cleansing import all_null
from starforge.operators.facts import CodeDimensions
from starforge.operators.joins import broadcast_bounded
from starforge.schemas import ARRIVALS_COLUMNS

# Lookup name, arrival column, and whether the codes compare as numbers.
LOOKUPS = [
    ("country", "i94res", True),
    ("port", "i94port", False),
    ("state", "i94addr", False),
    ("visa", "i94visa", True),
    ("mode", "i94mode", True),
]


def _lookup_keys(dims: CodeDimensions) -> dict[str, DataFrame]:
    """Distinct match keys of each code-list dimension."""
    return {
        "country": dims.country.select(decimal_value("country_code").alias("_k")),
        "port": dims.port.select(F.col("port_code").alias("_k")),
        "state": dims.state.select(F.col("state_code").alias("_k")),
        "visa": dims.visa.select(decimal_value("visa_type_id").alias("_k")),
        "mode": dims.travel_mode.select(decimal_value("mode_id").alias("_k")),
    }


def match_flags(staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Staged arrivals with a boolean ``matched_<lookup>`` per code lookup.

    Each lookup joins the distinct keys of its dimension, broadcast when
    bounded, so no arrival is multiplied and nothing is shuffled.
    """
    keys = _lookup_keys(dims)
    out = staged
    for lookup, column, _ in LOOKUPS:
        k = broadcast_bounded(
            keys[lookup].where(F.col("_k").isNotNull()).distinct().withColumnRenamed("_k", f"_k_{lookup}"), dims.row_bound
        )
        out = out.join(k, out[column] == k[f"_k_{lookup}"], "left").withColumn(
            f"matched_{lookup}", F.col(f"_k_{lookup}").isNotNull()
        ).drop(f"_k_{lookup}")
    return out


def arrivals_rejected(staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Staged rows each lookup discards, judged alone, and rows missing the fact."""
    flagged = match_flags(staged.select([c for _, c, _ in LOOKUPS]), dims)
    matched = [F.col(f"matched_{lookup}") for lookup, _, _ in LOOKUPS]
    every = matched[0]
    for m in matched[1:]:
        every = every & m
    sums = [F.sum(F.when(m, 0).otherwise(1)).alias(lookup) for (lookup, _, _), m in zip(LOOKUPS, matched)]
    sums.append(F.sum(F.when(every, 0).otherwise(1)).alias("all"))
    counts = flagged.agg(*sums)
    names = [lookup for lookup, _, _ in LOOKUPS] + ["all"]
    args = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {args}) AS (lookup, unmatched_rows)")


def unmatched_codes(staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Arrival code values missing from the code book, with the rows carrying them.

    Numbers are shown as whole-number text when integral. One pass over the
    staged rows: flags, an unpivot, then a partially aggregated count.
    """
    flagged = match_flags(staged.select([c for _, c, _ in LOOKUPS]), dims)
    parts = []
    for lookup, column, numeric in LOOKUPS:
        text = number_text(column) if numeric else F.col(column)
        parts.append(F.struct(F.lit(lookup).alias("lookup"), text.alias("code"), F.col(f"matched_{lookup}").alias("m")))
    exploded = flagged.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return (
        exploded.where(~F.col("m") & F.col("code").isNotNull())
        .groupBy("lookup", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def staging_row_audit(arrivals: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw rows, all-empty rows, rows left after staging and rows removed."""
    raw = arrivals.select(
        F.lit(1).alias("_raw"), all_null(ARRIVALS_COLUMNS).cast("int").alias("_empty"), F.lit(0).alias("_staged")
    )
    kept = staged.select(F.lit(0).alias("_raw"), F.lit(0).alias("_empty"), F.lit(1).alias("_staged"))
    totals = raw.unionByName(kept).agg(
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("bigint").alias("all_null_rows"),
        F.coalesce(F.sum("_staged"), F.lit(0)).cast("bigint").alias("staged_rows"),
    )
    return totals.withColumn("removed_rows", F.col("raw_rows") - F.col("staged_rows"))


def repeat_admissions(fact: DataFrame) -> DataFrame:
    """Admission numbers found on more than one fact row."""
    return (
        fact.where(F.col("admission_number").isNotNull())
        .groupBy("admission_number")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("cicid").alias("distinct_cicids"))
        .where(F.col("fact_rows") > 1)
    )


def latest_arrival_version(arrivals: DataFrame) -> DataFrame:
    """One current version per record id: the latest delivered.

    ``arrivals`` are staged rows, which may still hold repeats: picking one row
    per id removes them, so they need no de-duplication before. The greatest
    ``dtadfile`` wins; ties go to a known departure date, then the later one,
    then the greater admission number. Written as a ``max`` over a struct,
    which aggregates partially (after a sort) on each partition, so a record id
    with very many versions never gathers in one task.
    """
    order = ["dtadfile", "depdate", "admnum"]
    rest = [c for c in ARRIVALS_COLUMNS if c not in order and c != "cicid"]
    latest = (
        arrivals.where(F.col("cicid").isNotNull())
        .groupBy("cicid")
        .agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_v"))
    )
    return latest.select([F.col("cicid") if c == "cicid" else F.col(f"_v.{c}").alias(c) for c in ARRIVALS_COLUMNS])


def late_arrivals_report(staged: DataFrame, days: int = 14) -> DataFrame:
    """Records, late records and longest delay per delivery month.

    The delay is the date in ``dtadfile`` minus the arrival date.
    """
    delay = F.datediff(yyyymmdd_date("dtadfile"), F.col("arrdate"))
    rows = staged.select(
        F.col("i94yr").try_cast("int").alias("year"),
        F.col("i94mon").try_cast("int").alias("month"),
        delay.alias("delay"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("delay") > days, 1).otherwise(0)).cast("bigint").alias("late"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def admitted_until_audit(staged: DataFrame) -> DataFrame:
    """Per delivery month: admitted-until texts that are dates, 'D/S', missing or invalid.

    'D/S' (duration of status) has no end date; any other text that is not a
    valid ``MMddyyyy`` date is invalid and leaves the fact's entry date empty.
    """
    text = F.col("dtaddto")
    kind = (
        F.when(text.isNull(), "missing")
        .when(text == "D/S", "duration_of_status")
        .when(mmddyyyy_date("dtaddto").isNotNull(), "valid_date")
        .otherwise("invalid")
    )
    rows = staged.select(
        F.col("i94yr").try_cast("int").alias("year"), F.col("i94mon").try_cast("int").alias("month"), kind.alias("kind")
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())

    def n(k: str):
        return F.sum(F.when(F.col("kind") == k, 1).otherwise(0)).cast("bigint").alias(k)

    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"), n("valid_date"), n("duration_of_status"), n("missing"), n("invalid")
    )


def unmatched_cities(staged_demographics: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Demographic cities that match no port city, with their summed totals.

    Matching is the city-demographics join's: lower-cased city name and exact
    state code. These are the cities that join drops.
    """
    from starforge.operators.dimensions import city_totals

    totals = city_totals(staged_demographics)
    ports = dim_port.select(F.lower("city_name").alias("_city"), F.col("state_code").alias("_state")).distinct()
    missing = totals.join(
        ports, (F.lower(totals["city"]) == ports["_city"]) & (totals["state_code"] == ports["_state"]), "left_anti"
    )
    return missing.select("city", "state_code", "total_population")
