"""Key discovery, file layout and record linkage against plain computations on made-up rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

import pytest
from starforge.operators.keys import discover_keys, smallest_covers
from starforge.schemas import FACT_SCHEMA
from starforge.sinks.layout import FILTER_COLUMNS, cluster_fact_files, slices
from tests.compare import normalise

NAN = float("nan")


def keys_by_trying(columns, rows):
    """Every minimal unique column set, found by trying all sets by size."""
    found = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if any(set(smaller) <= set(chosen) for smaller in found):
                continue
            values = [tuple("NaN" if row[n] != row[n] else row[n] for n in chosen) for row in rows]
            if len(set(values)) == len(values):
                found.append(chosen)
    return {(",".join(columns[n] for n in chosen), any(row[n] is None for row in rows for n in chosen)) for chosen in found}


def test_keys_equal_trying_all_sets(spark):
    draw = random.Random(5)
    columns, schema = ["a", "b", "c", "d", "e", "f"], "a int, b string, c double, d int, e string, f int"
    tables = {"empty": [], "one": [(1, None, NAN, 2, "", 3)], "repeated": [(1, "x", 1.0, 1, "y", 1)] * 2}
    for seed, many in enumerate((12, 60)):
        rows = {
            (draw.randint(0, 3), draw.choice(["x", "X", "x ", None]), draw.choice([NAN, None, 0.5]), draw.randint(0, 9), draw.choice(["", "y", None]), draw.randint(0, 5))
            for _ in range(many)
        }
        # NaN differs from itself in a Python set, so equal rows are dropped by their text.
        tables[f"drawn{seed}"] = list({str(row): row for row in rows}.values())
    tables["planted"] = [(n // 8, str(n % 8), None, 0, "same", n % 3) for n in range(64)]
    found = discover_keys({name: spark.createDataFrame(rows, schema) for name, rows in tables.items()}).collect()
    for name, rows in tables.items():
        assert {(r.key_columns, r.has_nulls) for r in found if r.table_name == name} == keys_by_trying(columns, rows), name
    assert [r.key_columns for r in found if r.table_name == "planted"] == ["a,b"]


def test_keys_of_a_single_column(spark):
    tables = {"numbers": spark.range(3), "repeats": spark.range(3).selectExpr("id % 2 AS id")}
    assert [tuple(r) for r in discover_keys(tables).collect()] == [("numbers", "id", False)]


def test_smallest_covers():
    draw = random.Random(1)
    for _ in range(50):
        sets = [draw.randint(1, 63) for _ in range(draw.randint(0, 6))]
        covers = [s for s in range(64) if all(s & other for other in sets)]
        assert smallest_covers(sets) == {s for s in covers if not any(c != s and c & s == c for c in covers)}


def made_up_fact(spark, many):
    """Fact rows of which a third name one country, some without the filtered columns, some repeated."""
    draw, rows = random.Random(3), []
    for n in range(many):
        values = {
            "cicid": n // 2 * 2 if n % 10 == 0 else n, "entry_year": 2016, "entry_month": 1, "port_code": "NYC",
            "arrival_date": None if n % 40 == 0 else date(2016, 1, 1) + timedelta(days=draw.randint(0, 90)),
            "origin_country_code": "582" if n % 3 == 0 else None if n % 41 == 0 else str(draw.randint(100, 160)),
            "us_state_code": draw.choice(["NY", "CA", "FL", "TX", "WA", "HI", "NV", None, "IL", "GU", "é"]),
        }
        rows.append(tuple(values.get(c) for c in FACT_SCHEMA.names))
    return spark.createDataFrame(rows + rows[:20], FACT_SCHEMA)


def test_clustered_files_keep_rows_and_skip(spark, scratch):
    fact = made_up_fact(spark, 3000)
    report = cluster_fact_files(fact, f"{scratch}/copy").collect()
    copy = spark.read.schema(FACT_SCHEMA).parquet(f"{scratch}/copy")
    assert normalise(copy.collect()) == normalise(fact.collect())
    files = {}
    for row in copy.select("_metadata.file_path", *FILTER_COLUMNS).collect():
        files.setdefault(row.file_path, []).append(row)
    assert 32 <= len(files) <= 128
    expected = set()
    for column in FILTER_COLUMNS:
        held = [[str(r[column]).encode() for r in rows if r[column] is not None] for rows in files.values()]
        for value in {v for values in held for v in values}:
            read = sum(1 for values in held if values and min(values) <= value <= max(values))
            expected.add((column, value.decode(), sum(values.count(value) for values in held), read, len(files)))
    assert {tuple(row) for row in report} == expected
    assert len(report) == len(expected)
    for column in FILTER_COLUMNS:
        shares = [row.files_read / row.files for row in report if row.filter_column == column]
        assert sum(shares) / len(shares) <= 0.5, column
    with pytest.raises(Exception, match="already exists"):
        cluster_fact_files(fact, f"{scratch}/copy")


def test_clustering_nothing(spark, scratch):
    assert cluster_fact_files(spark.createDataFrame([], FACT_SCHEMA), f"{scratch}/copy").collect() == []
    assert spark.read.schema(FACT_SCHEMA).parquet(f"{scratch}/copy").count() == 0


def test_slices_make_about_as_many_tiles():
    for target in range(1, 3000):
        a, b, c = slices(target, 3)
        assert target / 2 <= a * b * c <= target * 2, target


def made_up_arrivals(many, seed):
    """Arrival records of different travelers, as dictionaries."""
    draw = random.Random(seed)
    return [
        {
            "cicid": float(n), "i94yr": 2016.0, "i94mon": 3.0, "i94cit": float(draw.randint(100, 130)), "i94res": float(draw.randint(100, 130)),
            "i94port": draw.choice(["NYC", "MIA", "LOS", "CHI"]), "arrdate": float(20500 + draw.randint(0, 5)), "i94mode": 1.0,
            "i94addr": draw.choice(["NY", "CA", "FL", "TX"]), "i94bir": float(draw.randint(1, 90)), "i94visa": float(draw.randint(1, 3)),
            "biryear": float(draw.randint(1930, 2010)), "dtaddto": f"0{draw.randint(1, 9)}1{draw.randint(0, 9)}2016", "gender": draw.choice("FM"),
            "airline": draw.choice(["AA", "DL", "LH", "BA"]), "admnum": float(10_000_000_000 + n), "fltno": str(draw.randint(100, 400)), "visatype": draw.choice(["B1", "B2", "WT"]),
        }
        for n in range(many)
    ]
