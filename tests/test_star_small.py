"""Builders and checks on small inputs built by the tests, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators import analytics as A
from starforge.operators import dimensions as D
from starforge.operators import quality as Q
from starforge.operators.facts import stage_arrivals
from starforge.plans.star import Star
from starforge.schemas import ARRIVALS_SCHEMA, DEMOGRAPHICS_SCHEMA
from starforge.sources.labels import code_list, label_codes, label_lines_rejected

# An invented code book in SAS value syntax, with the quirks real ones have:
# a comment inside a block holding '=', a value holding a second '=', a
# repeated code, tabs, a blank code and a port name without a comma.
CODE_BOOK = """/* I94MODE - how the traveler arrived */
value modes
    1 = 'Air'
    9 = 'Not reported' ;
/* I94VISA */
value visas
   1 = 'Business'
   2 = 'Pleasure'
   3 = 'Student'
   3 = 'Student'
;
/* I94ADDR */
value states
\t'AK'\t=\t'ALASKA'
\t'99'='ALL OTHER CODES'
\t''='BLANK'
;
/* I94PORT - where */
value $ports
    'AAA' = 'ALPHA, AK   '
    'BBB' = 'x=y'
    'CCC' = 'No PORT Code (CCC)'
    'DDD' = 'DELTA, AK (HWY)'
    'EEE' = 'alpha, AK'
;
/* I94RES */
value countries
   101 = 'ALBANIA'
   102 = 'No Country Code (102)'
   103 = 'INVALID: X'
   /* codes 700 and up = reserved */
   104 = 'ZED Collapsed (x)'
   101 = 'ALBANIA AGAIN'
;
"""


def _arrival(**values):
    row = {f.name: None for f in ARRIVALS_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in ARRIVALS_SCHEMA.fields)


@pytest.fixture()
def book(spark):
    return spark.createDataFrame([("book.sas", CODE_BOOK)], "file_name string, text string")


def test_label_codes_follow_the_block_rules(spark, book):
    codes = {(r.label, r.code, r.value) for r in label_codes(book).collect()}
    assert ("I94MODE", "1", "Air") in codes and ("I94MODE", "9", "Not reported") in codes
    assert ("I94PORT", "AAA", "ALPHA, AK") in codes
    assert not any(c == "BBB" for _, c, _ in codes)
    assert ("I94ADDR", "", "BLANK") in codes
    assert ("I94RES", "/* codes 700 and up", "reserved */") in codes
    rows = label_codes(book).where("label = 'I94VISA'").collect()
    assert sorted(r.code for r in rows) == ["1", "2", "3", "3"]
    rejected = {(r.label, r.line.strip()) for r in label_lines_rejected(book).collect()}
    assert ("I94PORT", "'BBB' = 'x=y'") in rejected


def test_missing_list_or_terminator_gives_no_rows(spark):
    doc = spark.createDataFrame([("d", "I94MODE 1='Air'")], "file_name string, text string")
    assert label_codes(doc).count() == 0
    assert code_list(label_codes(doc), "I94VISA").count() == 0


def test_code_list_dimensions(spark, book):
    codes = label_codes(book)
    assert {tuple(r) for r in D.dim_visa(codes).collect()} == {("1", "Business"), ("2", "Pleasure"), ("3", "Student")}
    states = {tuple(r) for r in D.dim_state(codes).collect()}
    assert states == {("AK", "ALASKA"), ("", "BLANK")}
    ports = {tuple(r) for r in D.dim_port(codes).collect()}
    assert ports == {("AAA", "ALPHA", "AK"), ("DDD", "DELTA", "AK (HWY)"), ("EEE", "alpha", "AK")}
    countries = dict(((r.country_code, r.country_name), 1) for r in D.dim_country(codes).collect())
    assert ("102", "NA") in countries and ("103", "NA") in countries and ("104", "ZED NA") in countries
    assert ("101", "ALBANIA") in countries and ("101", "ALBANIA AGAIN") in countries


def test_staging_merges_invalid_birth_years_and_drops_empty_rows(spark):
    rows = [
        _arrival(cicid=1.0, i94port="AAA", biryear=1800.0, depdate=20712.0),
        _arrival(cicid=1.0, i94port="AAA", biryear=1850.0, depdate=20712.5),
        _arrival(cicid=1.0, i94port="AAA", biryear=1850.0, depdate=20712.5, dtadfile="20160102"),
        _arrival(),
        _arrival(),
    ]
    staged = stage_arrivals(spark.createDataFrame(rows, ARRIVALS_SCHEMA))
    assert staged.count() == 2


def _star(spark, book, arrivals, demographics=None, airports=None):
    from starforge.schemas import AIRPORTS_SCHEMA

    return Star(
        book,
        spark.createDataFrame(arrivals, ARRIVALS_SCHEMA),
        spark.createDataFrame(demographics or [], DEMOGRAPHICS_SCHEMA),
        spark.createDataFrame(airports or [], AIRPORTS_SCHEMA),
    )


def test_fact_doubles_rows_for_a_code_with_two_names_and_checks_catch_it(spark, book):
    base = dict(i94res=101.0, i94port="AAA", i94addr="AK", i94visa=2.0, i94mode=1.0, arrdate=20545.0, dtaddto="10292016")
    star = _star(spark, book, [_arrival(cicid=7.0, admnum=5.5e10, **base), _arrival(cicid=8.0, **{**base, "i94res": 999.0})])
    fact = star.fact_immigration.collect()
    assert len(fact) == 2 and {r.cicid for r in fact} == {7}
    assert fact[0].entry_date.isoformat() == "2016-10-29" and fact[0].admission_number == 55000000000
    keys = {r.table_name: r for r in Q.check_primary_keys(star.tables()).collect()}
    assert keys["dim_country"].duplicated_keys == 1 and not keys["dim_country"].passed
    card = {r.fact_column: r for r in Q.check_domain_cardinality(star.fact_immigration, star.tables()).collect()}
    assert card["visa_type_code"].fact_distinct == 1 and card["visa_type_code"].passed
    ri = {r.fact_column: r.orphan_rows for r in Q.check_referential_integrity(star.fact_immigration, star.tables()).collect()}
    assert set(ri.values()) == {0}


def test_numeric_codes_match_as_numbers_and_text_codes_exactly(spark, book):
    base = dict(i94res=101.0, i94port="AAA", i94addr="AK", i94visa=2.0, i94mode=1.0)
    arrivals = [
        _arrival(cicid=1.0, **base),
        _arrival(cicid=2.0, **{**base, "i94port": "aaa"}),
        _arrival(cicid=3.0, **{**base, "i94addr": "99"}),
        _arrival(cicid=4.0, **{**base, "i94addr": None}),
        _arrival(cicid=5.0, **{**base, "i94mode": None}),
    ]
    star = _star(spark, book, arrivals)
    assert sorted({r.cicid for r in star.fact_immigration.collect()}) == [1]


def test_city_totals_sum_and_max(spark):
    rows = [
        ("Town", "State", 30.0, 40, 60, 100, 5, 7, 2.0, "AK", "Group A", 10),
        ("Town", "State", 30.0, 40, 60, 100, 5, 7, 2.0, "AK", "Group B", 20),
    ]
    staged = D.stage_demographics(spark.createDataFrame(rows, DEMOGRAPHICS_SCHEMA))
    assert D.city_totals(staged, "sum").first().total_population == 200
    assert D.city_totals(staged, "max").first().total_population == 100


def test_checks_fail_on_empty_table(spark, book):
    star = _star(spark, book, [])
    report = {r.table_name: r.passed for r in Q.check_not_empty(star.tables()).collect()}
    assert report["fact_immigration"] is False and report["dim_visa"] is True
    with pytest.raises(Q.QualityCheckError) as error:
        Q.checked_report(Q.quality_report(star.tables()))
    assert {row["check"] for row in error.value.report} == set(Q.quality_report(star.tables()))
    assert 0 < len(error.value.failures) < len(error.value.report)


def test_orphan_codes_are_reported(spark, book):
    fact = spark.createDataFrame(
        [("1", "AK", "1", "101", "ZZZ"), (None, "AK", "1", "101", "AAA")],
        "visa_type_code string, us_state_code string, travel_mode_code string, origin_country_code string, port_code string",
    )
    star = _star(spark, book, [])
    report = {r.fact_column: r.orphan_rows for r in Q.check_referential_integrity(fact, star.tables()).collect()}
    assert report == {"visa_type_code": 1, "us_state_code": 0, "travel_mode_code": 0, "origin_country_code": 0, "port_code": 1}


def test_dim_city_demographics_ignores_city_case_but_not_spaces(spark, book):
    rows = [
        ("Alpha", "S", 1.0, 1, 1, 10, 1, 1, 1.0, "AK", "G", 1),
        ("Delta ", "S", 1.0, 1, 1, 20, 1, 1, 1.0, "AK", "G", 1),
    ]
    staged = D.stage_demographics(spark.createDataFrame(rows, DEMOGRAPHICS_SCHEMA))
    dim = D.dim_city_demographics(staged, D.dim_port(label_codes(book)))
    got = {(r.port_code, r.total_population) for r in dim.collect()}
    assert got == {("AAA", 10), ("EEE", 10)}


def test_dim_airport_splits_and_dedupes(spark):
    from starforge.schemas import AIRPORTS_SCHEMA

    row = ("A1", "t", "n", 10.0, "NA", "US", "US-PA", "Town", "G", None, "L", "40.5, -74.25")
    rows = [row, row, ("A2", None, None, None, None, None, "US", None, None, None, None, "12.5"), tuple([None] * 12)]
    dim = D.dim_airport(spark.createDataFrame(rows, AIRPORTS_SCHEMA)).orderBy("ident").collect()
    assert len(dim) == 2
    assert (dim[0].state_code, dim[0].latitude, dim[0].longitude) == ("PA", 40.5, -74.25)
    assert (dim[1].state_code, dim[1].latitude, dim[1].longitude) == (None, 12.5, None)


def test_latest_version_prefers_later_delivery_then_known_departure(spark):
    from starforge.operators.audits import latest_arrival_version
    from starforge.operators.facts import staged_columns

    rows = [
        _arrival(cicid=1.0, dtadfile="20160101", admnum=1.0),
        _arrival(cicid=1.0, dtadfile="20160105", admnum=2.0),
        _arrival(cicid=1.0, dtadfile="20160105", depdate=20500.0, admnum=3.0),
        _arrival(cicid=2.0, dtadfile=None, admnum=4.0),
        _arrival(cicid=None, dtadfile="20170101"),
    ]
    latest = {r.cicid: r.admnum for r in latest_arrival_version(staged_columns(spark.createDataFrame(rows, ARRIVALS_SCHEMA))).collect()}
    assert latest == {1.0: 3.0, 2.0: 4.0}


def test_unmatched_codes_print_whole_numbers(spark, book):
    from starforge.operators.audits import unmatched_codes

    rows = [_arrival(cicid=1.0, i94res=999.0, i94port="xx ", i94visa=2.5), _arrival(cicid=2.0, i94res=999.0)]
    star = _star(spark, book, rows)
    got = {(r.lookup, r.code): r.rows for r in unmatched_codes(star.staged_arrivals, star.code_dimensions).collect()}
    assert got == {("country", "999"): 2, ("port", "xx "): 1, ("visa", "2.5"): 1}


def test_stratified_sample_is_deterministic_and_keeps_repeats_independent(spark):
    from starforge.operators.approx import stratified_sample_by_port

    df = spark.range(20000).select(F.lit("P").alias("port_code"), (F.col("id") % 50).alias("k"))
    a = stratified_sample_by_port(df, 0.1, 7)
    b = stratified_sample_by_port(df.repartition(3), 0.1, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = a.count()
    assert 1600 <= n <= 2400
    assert a.select("k").distinct().count() == 50
    per_value = a.groupBy("k").count().agg(F.max("count")).first()[0]
    assert per_value < 400


def test_dedupe_is_idempotent_and_keeps_one_copy(spark):
    from starforge.operators.cleansing import dedupe_rows

    df = spark.range(3000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3).alias("b"))
    once = dedupe_rows(df)
    assert sorted(map(tuple, dedupe_rows(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    assert once.count() == df.distinct().count()


def test_visitors_present_covers_every_day_of_every_stay(spark):
    stays = [("NY", "2015-12-30", "2016-01-01"), ("NY", "2016-12-31", "2017-01-02"), ("NY", "2019-05-05", "2019-05-05"), ("NY", "2016-03-02", "2016-03-01")]
    fact = spark.createDataFrame(stays, "us_state_code string, arrival string, departure string").selectExpr(
        "us_state_code", "CAST(arrival AS DATE) AS arrival_date", "CAST(departure AS DATE) AS departure_date"
    )
    days = lambda *period: sorted(str(r.day) for r in A.visitors_present(fact, *period).collect())
    every = ["2015-12-30", "2015-12-31", "2016-01-01", "2016-12-31", "2017-01-01", "2017-01-02", "2019-05-05"]
    assert days() == every
    assert days("2016-01-01", "2017-01-01") == every[2:5]
    assert days("2017-01-02") == every[5:]
