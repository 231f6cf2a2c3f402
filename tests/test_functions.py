"""Edge cases of the column functions, evaluated by Spark under ANSI mode."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge import functions as SF


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name, city, state",
    [
        ("ALPHA, AK ", "ALPHA", "AK"),
        ("A, B, C", "A", "B"),
        ("NOWHERE", "NOWHERE", None),
        ("A,", "A", ""),
        ("", None, None),
        (None, None, None),
        ("CITY, ST (HWY)", "CITY", "ST (HWY)"),
        ("\tTAB CITY ,\tST\r", "TAB CITY", "ST"),
    ],
)
def test_port_city_and_state(spark, name, city, state):
    assert one(spark, SF.port_city, name, "string") == city
    assert one(spark, SF.port_state, name, "string") == state


@pytest.mark.parametrize(
    "day, expected",
    [
        (20545.0, dt.date(2016, 4, 1)),
        (20545.9, dt.date(2016, 4, 1)),
        (-1.0, dt.date(1959, 12, 31)),
        (-0.5, dt.date(1959, 12, 31)),
        (0.0, None),
        (None, None),
        (float("nan"), None),
        (1e12, None),
        (-1e300, None),
        (2936549.0, dt.date(9999, 12, 31)),
        (-715509.0, dt.date(1, 1, 1)),
    ],
)
def test_sas_date(spark, day, expected):
    assert one(spark, SF.sas_date, day, "double") == expected


@pytest.mark.parametrize("year, expected", [(1899.0, None), (1900.0, 1900.0), (2016.0, 2016.0), (2017.0, None), (None, None)])
def test_valid_birth_year(spark, year, expected):
    assert one(spark, SF.valid_birth_year, year, "double") == expected


@pytest.mark.parametrize(
    "coords, lat, lon",
    [("40.5, -74.25", 40.5, -74.25), ("40.5", 40.5, None), ("", None, None), (None, None, None), (" 1.5 ,  2.5 ", 1.5, 2.5), ("x, y", None, None)],
)
def test_coordinates(spark, coords, lat, lon):
    assert one(spark, SF.latitude, coords, "string") == lat
    assert one(spark, SF.longitude, coords, "string") == lon


@pytest.mark.parametrize("region, state", [("US-PA", "PA"), ("US-U-A", "U"), ("US", None), (None, None), ("US- PA ", "PA")])
def test_region_state(spark, region, state):
    assert one(spark, SF.region_state, region, "string") == state


@pytest.mark.parametrize(
    "name, masked",
    [
        ("No Country Code (5)", "NA"),
        ("INVALID: X", "NA"),
        ("Collapsed Y", "NA"),
        ("Z INVALID: X", "Z NA"),
        ("A Collapsed (x)", "A NA"),
        ("A No Country", "A No Country"),
        ("invalid", "invalid"),
        ("A Collapsed INVALID", "A NA"),
    ],
)
def test_mask_invalid_names(spark, name, masked):
    assert one(spark, SF.mask_invalid_names, name, "string") == masked


@pytest.mark.parametrize(
    "text, value",
    [("  'x'  ", "x"), ("''", ""), ("' ' '", "'"), ("\t'A B'\r", "A B"), ("x '  ' ", "x '"), ("''x''", "x")],
)
def test_unquote_matches_strip_quote_strip(spark, text, value):
    assert one(spark, SF.unquote, text, "string") == value
    assert text.strip().strip("'").strip() == value


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=" \t'ab=\r", max_size=12))
def test_unquote_property(spark, text):
    assert one(spark, SF.unquote, text, "string") == text.strip().strip("'").strip()


@pytest.mark.parametrize(
    "text, expected",
    [("10292016", dt.date(2016, 10, 29)), ("D/S", None), ("02302016", None), ("00000000", None), ("1292016", None), ("01010000", None)],
)
def test_mmddyyyy_date(spark, text, expected):
    assert one(spark, SF.mmddyyyy_date, text, "string") == expected


@pytest.mark.parametrize("code, value", [("101", 101.0), ("101.0", 101.0), ("X1", None), ("", None), ("1e2", 100.0), ("101d", None)])
def test_decimal_value(spark, code, value):
    assert one(spark, SF.decimal_value, code, "string") == value


@pytest.mark.parametrize("x, text", [(999.0, "999"), (101.5, "101.5"), (-3.0, "-3"), (0.25, "0.25")])
def test_number_text(spark, x, text):
    assert one(spark, SF.number_text, x, "double") == text


@pytest.mark.parametrize("x, expected", [(2016.9, 2016), (-1.5, -1), (float("nan"), None), (1e30, None)])
def test_whole_number(spark, x, expected):
    got = one(spark, lambda c: SF.whole_number(c, "int"), x, "double")
    assert got == expected or (expected is None and got is None)


@settings(max_examples=30, deadline=None)
@given(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)))
def test_sas_date_never_raises(spark, day):
    got = one(spark, SF.sas_date, day, "double")
    if day is None or (isinstance(day, float) and (math.isnan(day) or day == 0)):
        assert got is None
