"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw
Parquet tables (``<root>/arrivals.parquet``, ``label_files.parquet``,
``city_demographics.parquet``, ``airport_codes.parquet``) and returns the
result as a DataFrame, with default parameters.

They are thin: each builds the lazy ``Star`` over the folder and calls one
operator, so the same operators serve batch jobs, notebooks and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import analytics as A
from starforge.operators import approx as X
from starforge.operators import audits as U
from starforge.operators import changes as C
from starforge.operators import keys as K
from starforge.operators import models as M
from starforge.operators import nearby as N
from starforge.operators import quality as Q
from starforge.operators.dimensions import city_totals as _city_totals
from starforge.operators.facts import staged_columns
from starforge.plans.star import Star
from starforge.sources import labels as L
from starforge.sources.tables import read_table


def _star(spark: SparkSession, root: str) -> Star:
    return Star.from_root(spark, root)


# Code lists and dimensions -------------------------------------------------


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and value pairs of the five code lists from every code-book document."""
    return L.label_codes(read_table(spark, root, "label_files"))


def code_list(spark: SparkSession, root: str, label: str = "I94PORT") -> DataFrame:
    """One code list as extracted: code, value."""
    return L.code_list(_star(spark, root).codes, label)


def label_lines_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Code-book block lines skipped for holding zero or several '='."""
    return L.label_lines_rejected(read_table(spark, root, "label_files"))


def code_list_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes given several distinct values within one code list."""
    return L.code_list_conflicts(_star(spark, root).codes)


def dim_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_travel_mode


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_state


def dim_visa(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_visa


def dim_port(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_port


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_country


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_airport


def stage_demographics(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).staged_demographics


def city_totals(spark: SparkSession, root: str, agg: str = "sum") -> DataFrame:
    return _city_totals(_star(spark, root).staged_demographics, agg)


def dim_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_city_demographics


def stage_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).staged_arrivals


def fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_immigration


# Analyst queries -------------------------------------------------------------


def tourist_flow(spark: SparkSession, root: str, visa_code: str | None = None) -> DataFrame:
    s = _star(spark, root)
    return A.tourist_flow(s.fact_immigration, s.dim_state, visa_code, s.code_row_bound)


def top_city_by_month(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    s = _star(spark, root)
    return A.top_city_by_month(s.fact_immigration, s.dim_port, k, s.code_row_bound)


def busiest_ports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = _star(spark, root)
    return A.busiest_ports(s.fact_immigration, s.dim_port, k, s.code_row_bound)


def airports_by_location(spark: SparkSession, root: str) -> DataFrame:
    return A.airports_by_location(_star(spark, root).dim_airport)


def travelers_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return A.travelers_by_category(s.fact_immigration, s.dim_visa, s.code_row_bound)


def top_origin_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = _star(spark, root)
    return A.top_origin_countries(s.fact_immigration, s.dim_country, k, s.code_row_bound)


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return A.arrivals_per_capita(s.fact_immigration, s.dim_city_demographics)


def port_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.port_monthly_trend(_star(spark, root).fact_immigration)


def visa_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.visa_mix_by_country(_star(spark, root).fact_immigration)


def age_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.age_band_profile(_star(spark, root).fact_immigration)


def stay_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.stay_length_stats(_star(spark, root).fact_immigration)


def overstay_report(spark: SparkSession, root: str, as_of: str = "2016-12-31") -> DataFrame:
    return A.overstay_report(_star(spark, root).fact_immigration, as_of)


def airline_port_share(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return A.airline_port_share(_star(spark, root).fact_immigration, k)


def flight_passenger_counts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return A.flight_passenger_counts(_star(spark, root).fact_immigration, k)


def arrivals_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.arrivals_calendar_rollup(_star(spark, root).fact_immigration)


def origin_destination_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.origin_destination_matrix(_star(spark, root).fact_immigration)


def stay_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.stay_by_country(_star(spark, root).fact_immigration)


def visa_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per visa class within each visa category and delivery month."""
    return A.visa_class_mix(_star(spark, root).fact_immigration)


def visitors_present(spark: SparkSession, root: str, first_day: str | None = "2016-01-01", last_day: str | None = "2016-12-31") -> DataFrame:
    """Visitors present in each destination state on each day of a period; without its ends, on each day of any stay."""
    return A.visitors_present(_star(spark, root).fact_immigration, first_day, last_day)


def port_airports(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return A.port_airports(s.dim_port, s.dim_airport)


def airport_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest other airports of every airport."""
    return N.airport_neighbours(_star(spark, root).dim_airport, k)


def match_cities_fuzzy(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Ports whose city is spelled almost like a demographic city that matches no port."""
    s = _star(spark, root)
    return N.match_cities_fuzzy(s.staged_demographics, s.dim_port, max_distance)


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """How differently each column is distributed in a monthly delivery and in the one before."""
    return C.delivery_drift(read_table(spark, root, "arrivals"))


# Quality checks and audits -----------------------------------------------------


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return Q.check_not_empty(s.tables() | {"fact_immigration": s.matched_arrivals})


def check_domain_cardinality(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return Q.check_domain_cardinality(s.matched_arrivals, s.tables())


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return Q.check_referential_integrity(s.fact_immigration, s.tables(), s.code_row_bound)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_primary_keys(_star(spark, root).tables())


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of columns that identifies a row in each star table."""
    return K.discover_keys(_star(spark, root).tables())


def star_quality_report(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """All four checks written as one report table, whether they pass or fail, and read back.

    Without ``output_root`` the report goes to a fresh folder under the
    checkpoint root.
    """
    from starforge.session import scratch_path

    s = _star(spark, root)
    checks = {
        "check_not_empty": Q.check_not_empty(s.tables() | {"fact_immigration": s.matched_arrivals}),
        "check_domain_cardinality": Q.check_domain_cardinality(s.matched_arrivals, s.tables()),
        "check_referential_integrity": Q.check_referential_integrity(s.fact_immigration, s.tables(), s.code_row_bound),
        "check_primary_keys": Q.check_primary_keys({n: t for n, t in s.tables().items() if n != "fact_immigration"}),
    }
    target = f"{(output_root or scratch_path(spark, 'report')).rstrip('/')}/star_quality_report"
    report = Q.report_table(checks)
    report.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.schema(report.schema).parquet(target)


def arrivals_rejected(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return U.arrivals_rejected(s.staged_arrivals, s.code_dimensions)


def staging_row_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return U.staging_row_audit(s.arrivals, s.staged_arrivals)


def repeat_admissions(spark: SparkSession, root: str) -> DataFrame:
    return U.repeat_admissions(_star(spark, root).fact_immigration)


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return U.unmatched_codes(s.staged_arrivals, s.code_dimensions)


def latest_arrival_version(spark: SparkSession, root: str) -> DataFrame:
    return U.latest_arrival_version(staged_columns(read_table(spark, root, "arrivals")))


def late_arrivals_report(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return U.late_arrivals_report(_star(spark, root).staged_arrivals, days)


def admitted_until_audit(spark: SparkSession, root: str) -> DataFrame:
    """Admitted-until texts per delivery month: dates, 'D/S', missing, invalid."""
    return U.admitted_until_audit(_star(spark, root).staged_arrivals)


def unmatched_cities(spark: SparkSession, root: str) -> DataFrame:
    """Demographic cities that the city join matches to no port."""
    s = _star(spark, root)
    return U.unmatched_cities(s.staged_demographics, s.dim_port)


# Approximate answers, sampling and models ----------------------------------------


def approx_distinct_admissions(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_admissions(_star(spark, root).matched_arrivals)


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_stay_quantiles(_star(spark, root).fact_immigration)


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_top_ports(_star(spark, root).fact_immigration)


def stratified_sample_by_port(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return X.stratified_sample_by_port(_star(spark, root).fact_immigration, fraction, seed)


def airport_clusters(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    return M.airport_clusters(_star(spark, root).dim_airport, k, seed)


def arrivals_forecast(spark: SparkSession, root: str) -> DataFrame:
    return M.arrivals_forecast(_star(spark, root).fact_immigration)


def overstay_classifier(spark: SparkSession, root: str) -> DataFrame:
    return M.overstay_classifier(_star(spark, root).fact_immigration)


# Sources, sinks and SQL ------------------------------------------------------------


def scan_arrivals_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The arrival Parquet files read with the declared 28-column schema."""
    from starforge.sources.arrivals import read_arrivals_parquet
    from starforge.sources.tables import table_path

    return read_arrivals_parquet(spark, table_path(root, "arrivals"))


def write_fact_partitioned(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the fact partitioned by year, month and port; rows per partition read back.

    Without ``output_root`` the fact goes to a fresh folder under the
    checkpoint root.
    """
    from starforge.session import scratch_path
    from starforge.sinks import parquet as P

    target = f"{(output_root or scratch_path(spark, 'star')).rstrip('/')}/fact_immigration"
    P.write_fact_partitioned(_star(spark, root).fact_by_folder, target, dealt=True)
    return P.fact_partition_counts(spark, target)


def sql_over_views(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Answer analyst SQL over the star tables registered as temporary views."""
    from starforge.plans.views import SAMPLE_ANALYST_SQL, run_sql

    return run_sql(_star(spark, root), sql or SAMPLE_ANALYST_SQL)


# Building blocks over the tables -------------------------------------------------
# Each runs one cleansing step, lookup or column function of the star build on
# the real inputs, so it can be inspected on its own.


def _code_values(spark: SparkSession, root: str, label: str) -> DataFrame:
    return L.code_list(_star(spark, root).codes, label)


def port_city(spark: SparkSession, root: str) -> DataFrame:
    """Port code-list values with the city taken before the first comma."""
    from starforge.functions import port_city as city

    return _code_values(spark, root, "I94PORT").select("code", "value", city("value").alias("city_name"))


def port_state(spark: SparkSession, root: str) -> DataFrame:
    """Port code-list values with the state taken from the second comma field."""
    from starforge.functions import port_state as state

    return _code_values(spark, root, "I94PORT").select("code", "value", state("value").alias("state_code"))


def mask_invalid_names(spark: SparkSession, root: str) -> DataFrame:
    """Country code-list values with unusable names masked as 'NA'."""
    from starforge.functions import mask_invalid_names as mask

    return _code_values(spark, root, "I94RES").select("code", "value", mask("value").alias("country_name"))


def exclude_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """State code-list pairs without the catch-all code 99 (repeats kept)."""
    from starforge.operators.cleansing import exclude_codes

    return exclude_codes(_code_values(spark, root, "I94ADDR"), "code", ("99",))


def drop_null_any(spark: SparkSession, root: str) -> DataFrame:
    """Port codes split into city and state, rows with any NULL removed (repeats kept)."""
    from starforge.functions import port_city as city
    from starforge.functions import port_state as state
    from starforge.operators.cleansing import drop_null_any as drop

    ports = _code_values(spark, root, "I94PORT")
    return drop(ports.select(F.col("code").alias("port_code"), city("value").alias("city_name"), state("value").alias("state_code")))


def drop_null_all(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrivals without the rows whose 28 columns are all NULL (repeats kept)."""
    from starforge.operators.cleansing import drop_all_null

    return drop_all_null(read_table(spark, root, "arrivals"))


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrivals with day numbers decoded and birth years validated, before de-duplication."""
    from starforge.functions import sas_date_sql, valid_birth_year_sql

    return read_table(spark, root, "arrivals").selectExpr(
        "*",
        f"{sas_date_sql('arrdate')} AS arrival_date",
        f"{sas_date_sql('depdate')} AS departure_date",
        f"{valid_birth_year_sql('biryear')} AS birth_year",
    )


def sas_date(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival's day numbers next to the dates they decode to."""
    from starforge.functions import sas_date as decode

    arrivals = read_table(spark, root, "arrivals")
    return arrivals.select("cicid", "arrdate", decode("arrdate").alias("arrival_date"), "depdate", decode("depdate").alias("departure_date"))


def valid_birth_year(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival's birth year next to its validated value."""
    from starforge.functions import valid_birth_year as valid

    return read_table(spark, root, "arrivals").select("cicid", "biryear", valid("biryear").alias("birth_year"))


def region_state(spark: SparkSession, root: str) -> DataFrame:
    """Every airport's ISO region next to the state code taken from it."""
    from starforge.functions import region_state as state

    return read_table(spark, root, "airport_codes").select("ident", "iso_region", state("iso_region").alias("state_code"))


def coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every airport's coordinates text next to latitude and longitude."""
    from starforge.functions import latitude, longitude

    airports = read_table(spark, root, "airport_codes")
    return airports.select("ident", "coordinates", latitude("coordinates").alias("latitude"), longitude("coordinates").alias("longitude"))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Airports with region and coordinates split out and the source columns dropped."""
    from starforge.functions import latitude, longitude, region_state as state

    airports = read_table(spark, root, "airport_codes")
    derived = airports.withColumns(
        {"state_code": state("iso_region"), "latitude": latitude("coordinates"), "longitude": longitude("coordinates")}
    )
    return derived.drop("iso_region", "coordinates")


def _lookup(spark: SparkSession, root: str, which: str) -> DataFrame:
    """Staged arrivals joined to one code-list dimension, as the fact matches it."""
    from starforge.operators.facts import CodeDimensions, match_one

    from starforge.schemas import ARRIVALS_COLUMNS

    s = _star(spark, root)
    dims: CodeDimensions = s.code_dimensions
    code = {
        "country": ("_country_code", "country_code"),
        "port": ("_port_code", "port_code"),
        "state": ("_state_code", "state_code"),
        "visa": ("_visa_code", "visa_type_id"),
        "travel_mode": ("_mode_code", "mode_id"),
    }[which]
    return match_one(s.staged_arrivals, dims, which).select(*ARRIVALS_COLUMNS, F.col(code[0]).alias(code[1]))


def join_country(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root, "country")


def join_port(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root, "port")


def join_state(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root, "state")


def join_visa(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root, "visa")


def join_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root, "travel_mode")


def distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each fact code column, NULL counting as one value."""
    from starforge.operators.quality import FACT_CODE_LOOKUPS, _stack

    fact = _star(spark, root).matched_arrivals
    stacked = _stack(fact, [(c, c) for c, _, _ in FACT_CODE_LOOKUPS], "fact_column", "value")
    return stacked.distinct().groupBy("fact_column").agg(F.count(F.lit(1)).alias("distinct_values"))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the eight star tables, counted in one job."""
    from functools import reduce

    tables = _star(spark, root).tables()
    tagged = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
