"""Arrival staging and the arrival fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    decimal_value_sql,
    mmddyyyy_date_sql,
    sas_date_sql,
    valid_birth_year_sql,
    whole_number_sql,
)
from starforge.operators.cleansing import all_null, dedupe_rows
from starforge.operators.joins import BROADCAST_ROW_LIMIT, broadcast_bounded
from starforge.schemas import ARRIVALS_COLUMNS
from starforge.sinks.parquet import number_files, write_tasks

# The arrival columns that decide a fact row's folder.
FOLDER_COLUMNS = ["i94yr", "i94mon", "i94port"]
# A task removes repeats among about this many whole arrival rows in memory (some 350 bytes each).
ROWS_PER_TASK = 1_000_000


def stage_arrivals(arrivals: DataFrame, birth_year_range: tuple[int, int] = (1900, 2016), carried: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw arrival records.

    Day numbers become dates, out-of-range birth years become NULL, rows
    that are all NULL are dropped and whole-row repeats are removed. The
    empty-row filter is a row property, so it runs before the one shuffle
    that de-duplication needs. ``carried`` names further columns to keep; rows
    that differ in them are no repeats.
    """
    return dedupe_rows(staged_columns(arrivals, birth_year_range, carried))


def matched_in_place(dims: CodeDimensions) -> bool:
    """Whether matching against ``dims`` leaves the rows in their tasks, as all lookups are broadcast."""
    return dims.row_bound is not None and dims.row_bound <= BROADCAST_ROW_LIMIT


def stage_by_folder(arrivals: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows of ``stage_arrivals``, those of a delivery month and port together in few tasks.

    Equal rows share their month and port, so one shuffle brings repeats
    together and deals the rows out for a fact that is partitioned by these.
    """
    return dedupe_rows(deal_arrivals(staged_columns(arrivals), FOLDER_COLUMNS, rows_per_task)).drop("_file")


def deal_arrivals(rows: DataFrame, folders: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal out arrival rows by ``folders`` and the added ``_file``, so that equal rows meet.

    Grouping by these and other columns needs no further shuffle. ``rows`` is
    read twice more, only to count them per folder and in all.
    """
    numbered = number_files(rows, folders, rows_per_task, ("cicid", "admnum"))
    tasks = max(write_tasks(rows.sparkSession), 2 * rows.count() // rows_per_task)
    return numbered.repartition(tasks, *folders, "_file")


def staged_columns(arrivals: DataFrame, birth_year_range: tuple[int, int] = (1900, 2016), carried: tuple[str, ...] = ()) -> DataFrame:
    """The row-wise part of staging: decoded dates, valid birth years, no empty rows."""
    low, high = birth_year_range
    derived = {
        "arrdate": sas_date_sql("arrdate"),
        "depdate": sas_date_sql("depdate"),
        "biryear": valid_birth_year_sql("biryear", low, high),
    }
    staged = arrivals.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else f"`{c}`" for c in ARRIVALS_COLUMNS], *carried)
    return staged.where(~all_null(ARRIVALS_COLUMNS))


@dataclass
class CodeDimensions:
    """The five code-list dimensions the fact is matched against.

    ``row_bound`` is a proven upper bound on the rows of each of them (the
    number of extracted code-book lines); it decides whether they are
    broadcast.
    """

    country: DataFrame
    port: DataFrame
    state: DataFrame
    visa: DataFrame
    travel_mode: DataFrame
    row_bound: int | None = None


def _numeric_lookup(dim: DataFrame, code: str, key: str) -> DataFrame:
    return dim.selectExpr(f"{decimal_value_sql(code)} AS {key}", f"`{code}` AS {key}_code").where(f"{key} IS NOT NULL")


def _lookup_sides(dims: CodeDimensions) -> dict[str, tuple[DataFrame, str, str]]:
    """Per lookup: the broadcast key side, the arrival column and the key column."""

    def b(df: DataFrame) -> DataFrame:
        return broadcast_bounded(df, dims.row_bound)

    return {
        "country": (b(_numeric_lookup(dims.country, "country_code", "_country")), "i94res", "_country"),
        "port": (b(dims.port.select(F.col("port_code").alias("_port_code"))), "i94port", "_port_code"),
        "state": (b(dims.state.select(F.col("state_code").alias("_state_code"))), "i94addr", "_state_code"),
        "visa": (b(_numeric_lookup(dims.visa, "visa_type_id", "_visa")), "i94visa", "_visa"),
        "travel_mode": (b(_numeric_lookup(dims.travel_mode, "mode_id", "_mode")), "i94mode", "_mode"),
    }


def match_one(staged: DataFrame, dims: CodeDimensions, lookup: str) -> DataFrame:
    """Staged arrivals joined to the matching rows of one code-list dimension."""
    side, column, key = _lookup_sides(dims)[lookup]
    return staged.join(side, staged[column] == side[key], "inner")


def match_codes(staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Staged arrivals joined to one matching row of each code-list dimension.

    Country, visa and mode codes are read as decimal numbers and compared
    with the numeric arrival codes; port and state codes compare exactly.
    Arrivals without a match in every dimension are dropped; a code listed
    with two names yields a row per name. Each dimension is broadcast when
    its size is bounded, so the fact needs no shuffle beyond staging.
    """
    matched = staged
    for side, column, key in _lookup_sides(dims).values():
        matched = matched.join(side, matched[column] == side[key], "inner")
    return matched


def fact_columns(matched: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The nineteen fact columns, renamed and typed, and any ``carried`` ones as they are."""
    return matched.selectExpr(
        f"{whole_number_sql('cicid', 'bigint')} AS cicid",
        f"{whole_number_sql('i94yr', 'int')} AS entry_year",
        f"{whole_number_sql('i94mon', 'int')} AS entry_month",
        "_country_code AS origin_country_code",
        "_port_code AS port_code",
        "arrdate AS arrival_date",
        "_mode_code AS travel_mode_code",
        "_state_code AS us_state_code",
        "depdate AS departure_date",
        f"{whole_number_sql('i94bir', 'int')} AS age",
        "_visa_code AS visa_type_code",
        "occup AS occupation",
        "gender",
        f"{whole_number_sql('biryear', 'int')} AS birth_year",
        f"{mmddyyyy_date_sql('dtaddto')} AS entry_date",
        "airline",
        f"{whole_number_sql('admnum', 'bigint')} AS admission_number",
        "fltno AS flight_number",
        "visatype AS visa_type",
        *carried,
    )


def fact_immigration(staged: DataFrame, dims: CodeDimensions, carried: tuple[str, ...] = ()) -> DataFrame:
    """The arrival fact: staged arrivals matching all five code lists, 19 columns and any ``carried`` ones."""
    return fact_columns(match_codes(staged, dims), carried)
