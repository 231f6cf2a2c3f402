"""Column functions used to cleanse arrival records and code lists.

Each function takes a column name (or any Spark SQL expression text) and
returns a ``pyspark.sql.Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and never
raises on dirty input under ANSI mode: parsing uses ``try_cast`` and
``try_to_date``, and array access uses ``get``, which yields NULL past the
end. Expressions are written as Spark SQL text and parsed once into the same
Catalyst expressions the Column API would build, which keeps building a
plan cheap for the Python driver. The ``*_sql`` variants return the text so
that expressions compose without a round trip per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the SAS calendar in which arrival and departure dates are stored.
SAS_EPOCH = "1960-01-01"
# Day numbers, relative to SAS_EPOCH, of 0001-01-01 and 9999-12-31: the
# range of dates a result may take.
SAS_MIN_DAY = -715509
SAS_MAX_DAY = 2936549

# A decimal number written as text, optionally signed and with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space (space, tab, carriage return, ...).
_EDGE_SPACE = r"^\s+|\s+$"
# White space, then any run of single quotes, then white space, at either end.
_EDGE_QUOTED = r"^\s*'*\s*|\s*'*\s*$"

# Country names that only say a code is unused or merged; masked to 'NA'.
INVALID_NAME_PATTERN = r"(?s)^No Country.*|INVALID.*|Collapsed.*"


def lit_sql(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A column name as a quoted identifier; SQL expression text is kept as is."""
    return f"`{name}`" if name.isidentifier() else name


def _expr(text: str) -> Column:
    return F.expr(text)


def strip_sql(x: str) -> str:
    return f"regexp_replace({ident(x)}, {lit_sql(_EDGE_SPACE)}, '')"


def strip(x: str) -> Column:
    """Remove white space, tabs and carriage returns included, from both ends."""
    return _expr(strip_sql(x))


def unquote_sql(x: str) -> str:
    return f"regexp_replace({ident(x)}, {lit_sql(_EDGE_QUOTED)}, '')"


def unquote(x: str) -> Column:
    """Strip white space, then single quotes, then white space, from both ends."""
    return _expr(unquote_sql(x))


def part_sql(x: str, sep: str, index: int) -> str:
    pattern = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return strip_sql(f"get(split(nullif({ident(x)}, ''), {lit_sql(pattern)}), {index})")


def part(x: str, sep: str, index: int) -> Column:
    """Zero-based field ``index`` of ``x`` split on the literal ``sep``, stripped.

    NULL when ``x`` is NULL or empty, or has fewer fields.
    """
    return _expr(part_sql(x, sep, index))


def port_city(port_name: str) -> Column:
    """City of a port name such as ``'CITY, ST'``: the text before the first comma."""
    return part(port_name, ",", 0)


def port_state(port_name: str) -> Column:
    """State of a port name: the second comma field, NULL without a comma."""
    return part(port_name, ",", 1)


def region_state(iso_region: str) -> Column:
    """State of an ISO region such as ``'US-PA'``: the second hyphen field."""
    return part(iso_region, "-", 1)


def _degrees_sql(text: str) -> str:
    """A plain decimal number as a double; NaN, infinities and type suffixes are no numbers here."""
    return f"CASE WHEN trim({text}) RLIKE {lit_sql(DECIMAL_TEXT)} THEN try_cast({text} AS DOUBLE) END"


def latitude(coordinates: str) -> Column:
    """First comma field of ``'lat, lon'`` as a double; NULL when absent or not a number."""
    return _expr(_degrees_sql(part_sql(coordinates, ",", 0)))


def longitude(coordinates: str) -> Column:
    """Second comma field of ``'lat, lon'`` as a double; NULL when absent or not a number."""
    return _expr(_degrees_sql(part_sql(coordinates, ",", 1)))


def sas_date_sql(day_number: str, zero_is_null: bool = True) -> str:
    d = ident(day_number)
    valid = f"{d} >= {SAS_MIN_DAY} AND {d} < {SAS_MAX_DAY + 1} AND NOT isnan({d})"
    if zero_is_null:
        valid += f" AND {d} <> 0"
    return f"CASE WHEN {valid} THEN date_add(DATE'{SAS_EPOCH}', CAST(floor({d}) AS INT)) END"


def sas_date(day_number: str, zero_is_null: bool = True) -> Column:
    """Decode a SAS day number (days since 1960-01-01) to a date.

    Fractions are floored. NULL, NaN and results outside years 1 to 9999
    give NULL; so does day 0 unless ``zero_is_null`` is false.
    """
    return _expr(sas_date_sql(day_number, zero_is_null))


def valid_birth_year_sql(year: str, low: int = 1900, high: int = 2016) -> str:
    return f"CASE WHEN {ident(year)} BETWEEN {low} AND {high} THEN {ident(year)} END"


def valid_birth_year(year: str, low: int = 1900, high: int = 2016) -> Column:
    """Keep a birth year between ``low`` and ``high`` inclusive, else NULL."""
    return _expr(valid_birth_year_sql(year, low, high))


def mask_invalid_names(name: str) -> Column:
    """Replace unusable country names with 'NA'.

    A name starting with 'No Country' becomes 'NA'; otherwise the text from
    the first 'INVALID' or 'Collapsed' to the end is replaced by 'NA'.
    """
    return _expr(f"regexp_replace({ident(name)}, {lit_sql(INVALID_NAME_PATTERN)}, 'NA')")


def decimal_value_sql(code: str) -> str:
    c = ident(code)
    return f"CASE WHEN {c} RLIKE {lit_sql(DECIMAL_TEXT)} THEN try_cast({c} AS DOUBLE) END"


def decimal_value(code: str) -> Column:
    """A code read as a decimal number; NULL when the text is not one."""
    return _expr(decimal_value_sql(code))


def whole_number_sql(x: str, to: str = "bigint") -> str:
    return f"try_cast({ident(x)} AS {to.upper()})"


def whole_number(x: str, to: str = "bigint") -> Column:
    """A double as an integer type, fraction dropped; NULL for NaN or overflow."""
    return _expr(whole_number_sql(x, to))


def mmddyyyy_date_sql(text: str) -> str:
    t = ident(text)
    return f"CASE WHEN {t} RLIKE '^[0-9]{{8}}$' AND substring({t}, 5, 4) <> '0000' THEN try_to_date({t}, 'MMddyyyy') END"


def mmddyyyy_date(text: str) -> Column:
    """Parse ``MMddyyyy`` text, NULL unless it is a valid calendar date."""
    return _expr(mmddyyyy_date_sql(text))


def yyyymmdd_date_sql(text: str) -> str:
    t = ident(text)
    return f"CASE WHEN {t} RLIKE '^[0-9]{{8}}$' AND substring({t}, 1, 4) <> '0000' THEN try_to_date({t}, 'yyyyMMdd') END"


def yyyymmdd_date(text: str) -> Column:
    """Parse ``yyyyMMdd`` text, NULL unless it is a valid calendar date."""
    return _expr(yyyymmdd_date_sql(text))


def number_text_sql(x: str) -> str:
    v = ident(x)
    shortest = f"CAST({v} AS STRING)"
    plain = f"regexp_replace(CAST(try_cast({v} AS DECIMAL(38,18)) AS STRING), {lit_sql(r'\.?0+$')}, '')"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL"
        f" WHEN isnan({v}) OR abs({v}) >= 1e38 THEN {shortest}"
        f" WHEN abs({v}) >= 1e18 THEN CAST(CAST({v} AS DECIMAL(38,0)) AS STRING)"
        f" WHEN floor({v}) = {v} THEN CAST(CAST({v} AS BIGINT) AS STRING)"
        f" WHEN NOT contains({shortest}, 'E') THEN {shortest}"
        f" ELSE coalesce({plain}, {shortest}) END"
    )


def number_text(x: str) -> Column:
    """A double as text: whole-number text when integral, else plain decimal text."""
    return _expr(number_text_sql(x))


def equals_count(text: str) -> Column:
    """Number of '=' characters in a text."""
    t = ident(text)
    return _expr(f"CAST(length({t}) - length(replace({t}, '=', '')) AS INT)")
