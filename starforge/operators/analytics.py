"""Analyst queries over the star schema.

Every query aggregates the fact by its codes first and attaches names from
the dimensions afterwards, so joins and windows only ever see aggregated
rows. Aggregations run with a map-side partial step, so a port or country
holding a large share of all rows is combined before the shuffle. Top-k
reports use ``orderBy(...).limit(k)``, which keeps k rows per partition
before merging, and rank rows by a total order so ties are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_bounded


def _rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Keep the first k rows in ``order`` and number them from 1."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def stay_days(fact: DataFrame) -> DataFrame:
    """Fact rows with a valid stay: both dates known, departure not before arrival."""
    valid = (
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & (F.col("departure_date") >= F.col("arrival_date"))
    )
    return fact.where(valid).withColumn("stay_days", F.datediff("departure_date", "arrival_date"))


def tourist_flow(fact: DataFrame, dim_state: DataFrame, visa_code: str | None = None, row_bound: int | None = None) -> DataFrame:
    """Arrivals per destination state and delivery month, optionally for one visa code."""
    rows = fact if visa_code is None else fact.where(F.col("visa_type_code") == visa_code)
    counts = rows.groupBy("us_state_code", "entry_year", "entry_month").agg(F.count(F.lit(1)).alias("arrivals"))
    names = broadcast_bounded(dim_state.select(F.col("state_code").alias("_code"), "state_name"), row_bound)
    joined = counts.join(names, counts["us_state_code"] == names["_code"], "left")
    return joined.select("us_state_code", "state_name", "entry_year", "entry_month", "arrivals")


def top_city_by_month(fact: DataFrame, dim_port: DataFrame, k: int = 1, row_bound: int | None = None) -> DataFrame:
    """The k most visited cities of each delivery month.

    A city is a port's (city_name, state_code); ports sharing a city add up.
    """
    per_port = fact.groupBy("entry_year", "entry_month", "port_code").agg(F.count(F.lit(1)).alias("n"))
    ports = broadcast_bounded(dim_port.select(F.col("port_code").alias("_code"), "city_name", "state_code"), row_bound)
    per_city = (
        per_port.join(ports, per_port["port_code"] == ports["_code"], "inner")
        .groupBy("entry_year", "entry_month", "city_name", "state_code")
        .agg(F.sum("n").alias("arrivals"))
    )
    w = Window.partitionBy("entry_year", "entry_month").orderBy(
        F.desc("arrivals"), F.asc_nulls_first("city_name"), F.asc_nulls_first("state_code")
    )
    ranked = per_city.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("entry_year", "entry_month", "rank", "city_name", "state_code", "arrivals")


def busiest_ports(fact: DataFrame, dim_port: DataFrame, k: int = 10, row_bound: int | None = None) -> DataFrame:
    """The k ports with the most fact rows, ties broken by port code."""
    counts = fact.groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    top = _rank_top(counts, [F.desc("arrivals"), F.asc_nulls_first("port_code")], k)
    names = broadcast_bounded(dim_port.select(F.col("port_code").alias("_code"), "city_name", "state_code"), row_bound)
    joined = top.join(names, top["port_code"] == names["_code"], "left")
    return joined.select("rank", "port_code", "city_name", "state_code", "arrivals")


def airports_by_location(dim_airport: DataFrame) -> DataFrame:
    """Airport counts per (continent, country, municipality) with rolled-up subtotals.

    ``level`` adds 1 when municipality, 2 when country and 4 when continent
    is rolled up, so real NULLs and subtotals stay apart.
    """
    return dim_airport.rollup("continent", "country_code", "municipality").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("airports")
    ).select("continent", "country_code", "municipality", "level", "airports")


def travelers_by_category(fact: DataFrame, dim_visa: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Travelers by gender and visa category with every subtotal (a cube)."""
    cube = fact.cube("gender", "visa_type_code").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("travelers")
    )
    names = broadcast_bounded(dim_visa.select(F.col("visa_type_id").alias("_code"), "visa_type"), row_bound)
    joined = cube.join(names, cube["visa_type_code"] == names["_code"], "left")
    return joined.select("gender", "visa_type_code", "visa_type", "level", "travelers")


def top_origin_countries(fact: DataFrame, dim_country: DataFrame, k: int = 10, row_bound: int | None = None) -> DataFrame:
    """The k countries of residence with the most travelers, counted by code."""
    counts = fact.groupBy("origin_country_code").agg(F.count(F.lit(1)).alias("arrivals"))
    top = _rank_top(counts, [F.desc("arrivals"), F.asc_nulls_first("origin_country_code")], k)
    names = broadcast_bounded(dim_country.select(F.col("country_code").alias("_code"), "country_name"), row_bound)
    joined = top.join(names, top["origin_country_code"] == names["_code"], "left")
    return joined.select("rank", "origin_country_code", "country_name", "arrivals")


def arrivals_per_capita(fact: DataFrame, dim_city_demographics: DataFrame) -> DataFrame:
    """Arrivals per thousand residents for every port with city demographics."""
    counts = fact.groupBy(F.col("port_code").alias("_code")).agg(F.count(F.lit(1)).alias("_n"))
    joined = dim_city_demographics.join(counts, dim_city_demographics["port_code"] == counts["_code"], "left")
    arrivals = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    total = F.col("total_population")
    return joined.select(
        "port_code",
        "city_name",
        "state_code",
        total.alias("total_population"),
        arrivals.alias("arrivals"),
        F.when(total.isNotNull() & (total != 0), arrivals * F.lit(1000.0) / total).alias("per_thousand"),
    )


def port_monthly_trend(fact: DataFrame) -> DataFrame:
    """Month-over-month change in arrivals per port.

    The preceding month of January is December of the year before; a month
    without arrivals counts 0.
    """
    counts = fact.groupBy("port_code", "entry_year", "entry_month").agg(F.count(F.lit(1)).alias("arrivals"))
    # One row per port and month is left, so a port's history is short.
    history = Window.partitionBy("port_code").orderBy("_month")
    months = counts.withColumn("_month", F.col("entry_year") * 12 + F.col("entry_month"))
    adjacent = F.lag("_month").over(history) == F.col("_month") - 1
    joined = months.withColumn("_prev", F.when(adjacent, F.lag("arrivals").over(history)))
    known = F.col("entry_year").isNotNull() & F.col("entry_month").isNotNull()
    prev_arrivals = F.when(known, F.coalesce(F.col("_prev"), F.lit(0))).cast("bigint")
    return joined.select(
        "port_code",
        "entry_year",
        "entry_month",
        "arrivals",
        prev_arrivals.alias("prev_arrivals"),
        (F.col("arrivals") - prev_arrivals).alias("change"),
    )


def visa_mix_by_country(fact: DataFrame) -> DataFrame:
    """Visa-category counts per country of residence, one column per category."""
    code = F.col("visa_type_code")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return fact.groupBy("origin_country_code").agg(
        n(code == "1").alias("business"),
        n(code == "2").alias("pleasure"),
        n(code == "3").alias("student"),
        n(code.isNull() | ~code.isin("1", "2", "3")).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def age_band_profile(fact: DataFrame) -> DataFrame:
    """Travelers per ten-year age band and gender, with each group's share."""
    band = F.when(F.col("age") >= 0, (F.floor(F.col("age") / 10) * 10).cast("int"))
    counts = fact.groupBy(band.alias("age_band"), F.col("gender")).agg(F.count(F.lit(1)).alias("travelers"))
    total = F.sum("travelers").over(Window.partitionBy())
    return counts.select("age_band", "gender", "travelers", (F.col("travelers") / total).alias("share"))


def visitors_present(fact: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Visitors present in each destination state on each day.

    All days of all stays are reported, or only those from ``first_day`` and
    up to ``last_day`` where given. A stay counts on every day from arrival to
    departure, both included; stays without both dates or ending before they
    began are left out. Stays become one arrival and one leaving change,
    summed per state and day before anything is ordered, so the running sum
    sees at most one row per state and day, however long the stays are.
    """
    stays, begin, end = fact.where(F.col("departure_date") >= F.col("arrival_date")), F.col("arrival_date"), F.col("departure_date")
    if first_day is not None:
        first = F.lit(first_day).cast("date")
        stays, begin = stays.where(F.col("departure_date") >= first), F.greatest(begin, first)
    if last_day is not None:
        last = F.lit(last_day).cast("date")
        stays, end = stays.where(F.col("arrival_date") <= last), F.least(end, last)
    changes = F.inline(
        F.array(
            F.struct(begin.alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("change")),
        )
    )
    per_day = stays.select("us_state_code", changes).groupBy("us_state_code", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("us_state_code").orderBy("day")
    spans = per_day.select(
        "us_state_code", "day", F.sum("change").over(by_day).alias("present"), F.lead("day").over(by_day).alias("next_day")
    )
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day")
    return spans.where(F.col("present") > 0).select("us_state_code", days, "present")


def stay_length_stats(fact: DataFrame) -> DataFrame:
    """Stay length per visa category: count, min, max, mean and median days.

    The median is the smallest value with at least half the values at or
    below it. Its aggregation state is a map of distinct stay lengths, which
    the calendar bounds, and it merges partially across partitions.
    """
    return stay_days(fact).groupBy("visa_type_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.min("stay_days").cast("int").alias("min_days"),
        F.max("stay_days").cast("int").alias("max_days"),
        F.avg("stay_days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay_days)").cast("int").alias("median_days"),
    )


def overstayed(as_of: str = "2016-12-31") -> Column:
    """Whether a traveler left after the admitted-until date, or had not left when it had passed."""
    limit = F.col("entry_date")
    dep = F.col("departure_date")
    over = (dep > limit) | (dep.isNull() & (limit < F.lit(as_of).cast("date")))
    return F.coalesce(over, F.lit(False))


def overstay_flags(fact: DataFrame, as_of: str = "2016-12-31") -> DataFrame:
    """Fact rows with an admitted-until date, flagged when the traveler overstayed."""
    return fact.where(F.col("entry_date").isNotNull()).withColumn("overstay", overstayed(as_of))


def overstay_report(fact: DataFrame, as_of: str = "2016-12-31") -> DataFrame:
    """Overstays per country of residence: rows with a limit, overstays and rate."""
    flagged = overstay_flags(fact, as_of)
    return (
        flagged.groupBy("origin_country_code")
        .agg(
            F.count(F.lit(1)).alias("with_limit"),
            F.sum(F.col("overstay").cast("int")).cast("bigint").alias("overstays"),
        )
        .withColumn("rate", F.col("overstays") / F.col("with_limit"))
    )


def airline_port_share(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k leading airlines at each port and their share of its arrivals."""
    counts = (
        fact.where(F.col("airline").isNotNull())
        .groupBy("port_code", "airline")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    by_port = Window.partitionBy("port_code")
    ranked = counts.select(
        "port_code",
        "airline",
        "arrivals",
        F.row_number().over(by_port.orderBy(F.desc("arrivals"), F.asc("airline"))).cast("int").alias("rank"),
        (F.col("arrivals") / F.sum("arrivals").over(by_port)).alias("share"),
    )
    return ranked.where(F.col("rank") <= k).select("port_code", "rank", "airline", "arrivals", "share")


def flight_passenger_counts(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k fullest flights, a flight being (airline, flight number, arrival date)."""
    keys = ["airline", "flight_number", "arrival_date"]
    counts = (
        fact.where(F.col("airline").isNotNull() & F.col("flight_number").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    top = _rank_top(counts, [F.desc("passengers"), F.asc("airline"), F.asc("flight_number"), F.asc("arrival_date")], k)
    return top.select("rank", *keys, "passengers")


def arrivals_calendar_rollup(fact: DataFrame) -> DataFrame:
    """Arrival counts per day, month, year and overall in one table."""
    return fact.rollup("entry_year", "entry_month", "arrival_date").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("arrivals")
    ).select("entry_year", "entry_month", "arrival_date", "level", "arrivals")


def origin_destination_matrix(fact: DataFrame) -> DataFrame:
    """Rows and distinct travelers between each country of residence and state."""
    return fact.groupBy("origin_country_code", "us_state_code").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("admission_number").alias("travelers")
    )


def stay_by_country(fact: DataFrame) -> DataFrame:
    """Stay length per country of residence: count, mean and share over 30 days."""
    return stay_days(fact).groupBy("origin_country_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay_days").alias("mean_days"),
        F.avg(F.when(F.col("stay_days") > 30, 1.0).otherwise(0.0)).alias("share_over_30"),
    )


def visa_class_mix(fact: DataFrame) -> DataFrame:
    """Arrivals per visa class within each visa category, per delivery month,
    with the class's share of its category in that month."""
    counts = fact.groupBy("entry_year", "entry_month", "visa_type_code", "visa_type").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    category = Window.partitionBy("entry_year", "entry_month", "visa_type_code")
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(category))


def port_airports(dim_port: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Airports in the city and state of each port (city compared lower-cased)."""
    per_city = dim_airport.groupBy(F.lower("municipality").alias("_city"), F.col("state_code").alias("_state")).agg(
        F.count(F.lit(1)).alias("_airports"), F.count("iata_code").alias("_iata")
    )
    joined = dim_port.join(
        per_city,
        (F.lower(dim_port["city_name"]) == per_city["_city"]) & (dim_port["state_code"] == per_city["_state"]),
        "left",
    )
    return joined.select(
        "port_code",
        "city_name",
        "state_code",
        F.coalesce("_airports", F.lit(0)).cast("bigint").alias("airports"),
        F.coalesce("_iata", F.lit(0)).cast("bigint").alias("with_iata"),
    )
