"""Dimension builders: code-list dimensions, airports and city demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import latitude, longitude, mask_invalid_names, port_city, port_state, region_state
from starforge.operators.cleansing import dedupe_rows, drop_all_null, drop_null_any, exclude_codes
from starforge.operators.joins import broadcast_bounded
from starforge.schemas import DIMENSION_SCHEMAS
from starforge.sources.labels import code_list

# Population columns summed per city, with the name each takes in the output.
POPULATION_COLUMNS = [
    ("male_population", "male_population"),
    ("female_population", "female_population"),
    ("total_population", "total_population"),
    ("number_of_veterans", "number_of_veterans"),
    ("foreign_born", "num_foreign_born"),
]


def _code_dimension(codes: DataFrame, label: str, key: str, name: str) -> DataFrame:
    pairs = code_list(codes, label).select(F.col("code").alias(key), F.col("value").alias(name))
    return dedupe_rows(drop_null_any(pairs))


def dim_travel_mode(codes: DataFrame) -> DataFrame:
    """Travel modes from list I94MODE: mode_id, mode_name."""
    return _code_dimension(codes, "I94MODE", "mode_id", "mode_name")


def dim_state(codes: DataFrame, excluded: tuple[str, ...] = ("99",)) -> DataFrame:
    """Destination states from list I94ADDR, without the catch-all code ``99``."""
    pairs = code_list(codes, "I94ADDR").select(F.col("code").alias("state_code"), F.col("value").alias("state_name"))
    return dedupe_rows(drop_null_any(exclude_codes(pairs, "state_code", excluded)))


def dim_visa(codes: DataFrame) -> DataFrame:
    """Visa categories from list I94VISA: visa_type_id, visa_type."""
    return _code_dimension(codes, "I94VISA", "visa_type_id", "visa_type")


def dim_port(codes: DataFrame) -> DataFrame:
    """Ports from list I94PORT, names split into city and state.

    ``'CITY, ST'`` gives CITY and ST; a name without a comma has no state and
    its port is dropped, along with the arrivals through it.
    """
    ports = code_list(codes, "I94PORT").select(
        F.col("code").alias("port_code"),
        port_city("value").alias("city_name"),
        port_state("value").alias("state_code"),
    )
    return dedupe_rows(drop_null_any(ports))


def dim_country(codes: DataFrame) -> DataFrame:
    """Countries from list I94RES, with unusable names masked as 'NA'."""
    countries = code_list(codes, "I94RES").select(
        F.col("code").alias("country_code"), mask_invalid_names("value").alias("country_name")
    )
    return dedupe_rows(drop_null_any(countries))


def dim_airport(airport_codes: DataFrame, longitude_first: bool = False) -> DataFrame:
    """Airports with a state code from the region and coordinates split in two.

    Whole-row repeats and all-NULL rows are removed; nothing is filtered by
    type, country or continent. ``longitude_first`` tells how the coordinates
    are ordered.
    """
    first, second = ("longitude", "latitude") if longitude_first else ("latitude", "longitude")
    airports = airport_codes.select(
        "ident",
        "type",
        "name",
        "elevation_ft",
        "continent",
        "country_code",
        "municipality",
        "gps_code",
        "iata_code",
        "local_code",
        region_state("iso_region").alias("state_code"),
        latitude("coordinates").alias(first),
        longitude("coordinates").alias(second),
    ).select(*[f.name for f in DIMENSION_SCHEMAS["dim_airport"].fields])
    return dedupe_rows(drop_all_null(airports))


def stage_demographics(city_demographics: DataFrame) -> DataFrame:
    """City demographics without whole-row repeats or all-NULL rows."""
    return dedupe_rows(drop_all_null(city_demographics))


def city_totals(staged_demographics: DataFrame, agg: str = "sum") -> DataFrame:
    """Population totals per (city, state_code) as written.

    ``agg='sum'`` adds the group's values; as a city's totals repeat on each
    population-group row this multiplies them. ``agg='max'`` takes the
    city's own total. All-NULL groups give NULL. 64-bit results.
    """
    if agg not in ("sum", "max"):
        raise ValueError("agg must be 'sum' or 'max'")
    fn = F.sum if agg == "sum" else F.max
    return staged_demographics.groupBy("city", "state_code").agg(
        *[fn(F.col(src).cast("bigint")).alias(dst) for src, dst in POPULATION_COLUMNS]
    )


def dim_city_demographics(
    staged_demographics: DataFrame,
    ports: DataFrame,
    port_rows_bound: int | None = None,
    agg: str = "sum",
) -> DataFrame:
    """City totals attached to every port of the city.

    Cities match ports on the lower-cased city name and the exact state
    code; ports sharing a city each receive its full totals. Totals are
    aggregated before the join, so the join sees one row per city.
    """
    totals = city_totals(staged_demographics, agg).select(
        F.lower("city").alias("_city_key"),
        F.col("state_code").alias("_state_key"),
        *[dst for _, dst in POPULATION_COLUMNS],
    )
    port_side = broadcast_bounded(
        ports.select("port_code", "city_name", "state_code", F.lower("city_name").alias("_port_city")),
        port_rows_bound,
    )
    joined = totals.join(
        port_side,
        (totals["_city_key"] == port_side["_port_city"]) & (totals["_state_key"] == port_side["state_code"]),
        "inner",
    )
    return joined.select(
        "port_code",
        "city_name",
        "state_code",
        *[dst for _, dst in POPULATION_COLUMNS],
    )
