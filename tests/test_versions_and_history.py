"""Rollups, seen-row filters, version changes and near matches against plain computations."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.operators.changes import apply_changes, delivery_drift, fact_changes
from starforge.operators.nearby import airport_neighbours, match_cities_fuzzy
from starforge.operators.reports_sql import DELIVERY_DRIFT, MATCH_CITIES_FUZZY
from starforge.plans import history
from starforge.plans.rollups import DIMENSIONS, refresh_rollups
from starforge.plans.star import Star
from starforge.schemas import ARRIVALS_SCHEMA, FACT_SCHEMA
from starforge.sinks.parquet import read_fact, write_fact_partitioned
from tests.compare import assert_same, normalise


def made_up_fact(spark, many, seed, months=4):
    """Fact rows of few ports and months, some repeated, some without a month."""
    draw = random.Random(seed)
    rows = []
    for n in range(many):
        values = {
            "cicid": n // 2, "entry_year": None if n % 50 == 0 else 2016, "entry_month": None if n % 50 == 0 else draw.randint(1, months),
            "port_code": draw.choice(["007", "NYC"]), "origin_country_code": draw.choice("ABC"), "us_state_code": draw.choice(["AK", "NY"]),
            "admission_number": draw.choice([None, *range(many)]),
        }
        rows += [tuple(values.get(name) for name in FACT_SCHEMA.names)] * draw.choice([1, 1, 2])
    return spark.createDataFrame(rows, FACT_SCHEMA).persist()


def test_rollups_equal_a_full_count_and_touch_listed_months_only(spark, scratch):
    fact, path = made_up_fact(spark, 3000, 1), f"{scratch}/rollups"
    months = [(2016, 2), (None, None), (2016, 9)]
    later = F.col("entry_month").isNull() | (F.col("entry_month") == 2)
    refresh_rollups(fact.where(~later | (F.col("port_code") == "007")), path)
    before = {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet") if "month=2" not in str(file) and "HIVE" not in str(file)}
    found = {tuple(row)[:5]: row for row in refresh_rollups(fact, path, months).collect()}
    assert before == {file: file.stat().st_mtime_ns for file in before}
    arrivals, travelers = Counter(), {}
    for row in fact.collect():
        for name, column in DIMENSIONS.items():
            for month in ((False, row.entry_year, row.entry_month), (True, None, None)):
                key = (name, row[column], *month)
                arrivals[key] += 1
                travelers.setdefault(key, set()).add(row.admission_number)
    assert {key: row.arrivals for key, row in found.items()} == arrivals
    for key, numbers in travelers.items():
        exact = len(numbers - {None})
        assert abs(found[key].travelers - exact) <= math.ceil(0.05 * exact)
    # A month that lost its rows loses its counts.
    left = refresh_rollups(fact.where(~later), path, months[:2])
    assert left.where("NOT all_months AND (entry_month = 2 OR entry_month IS NULL)").count() == 0


def test_only_unseen_rows_are_kept(spark, scratch):
    # Made-up records: text apart by a space only, zeros of both signs, NaN, nulls.
    def record(number, **values):
        values = {"cicid": float(number), "dtadfile": "20161005", **values}
        return tuple(values.get(name) for name in ARRIVALS_SCHEMA.names)

    old = [record(1), record(2, gender="F"), record(3, admnum=float("nan")), record(4, i94bir=0.0), record(5, dtadfile=None), record(6, dtadfile="20160105")]
    new = [record(1), record(1), record(2, gender="F "), record(3, admnum=float("nan")), record(4, i94bir=-0.0), record(5, dtadfile=None), record(7), record(8, dtadfile="")]
    frames = [spark.createDataFrame(rows, ARRIVALS_SCHEMA) for rows in (old, new)]
    path = f"{scratch}/history"
    assert history.keep_unseen(frames[0], path, "first").count() == 6
    for _ in range(2):
        kept = history.keep_unseen(frames[1], path, "second")
        assert sorted((row.cicid, row.gender) for row in kept.collect()) == [(2.0, "F "), (7.0, None), (8.0, None)]
    assert history.keep_unseen(frames[1], path, "third").count() == 0
    # Records of other months are never read.
    keyed = history.read_history(spark, path, frames[0]).where("cicid = 7")
    read = history.possible_repeats(spark, path, keyed, ARRIVALS_SCHEMA.names, "fourth")
    assert 0 < len(read.inputFiles()) < len(list(Path(path).rglob("*.parquet")))
    assert history.keep_unseen(frames[0].limit(0), path, "none").count() == 0


def test_changes_lead_from_one_version_to_the_other(spark, scratch):
    old, new, path = made_up_fact(spark, 400, 1, 5), made_up_fact(spark, 400, 2, 3), f"{scratch}/fact"
    changes = fact_changes(old, new)
    swapped = fact_changes(new, old).replace({"added": "removed", "removed": "added"}, subset="change")
    assert normalise(changes.collect()) == normalise(swapped.collect())
    assert fact_changes(old, old).count() == 0
    write_fact_partitioned(old, path)
    apply_changes(spark, path, changes)
    assert normalise(read_fact(spark, path).collect()) == normalise(new.collect())
    with pytest.raises(Exception, match="lacks rows"):
        apply_changes(spark, path, changes)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, tables_dir, scale):
    root = str(tables_dir / scale)
    star = Star.from_root(spark, root)
    assert_same(match_cities_fuzzy(star.staged_demographics, star.dim_port), root, MATCH_CITIES_FUZZY)
    drift = {tuple(row)[:3]: tuple(row)[3:] for row in delivery_drift(star.arrivals).collect()}
    from tests.compare import duckdb_rows

    expected = {row[:3]: row[3:] for row in duckdb_rows(root, DELIVERY_DRIFT)[1]}
    assert drift.keys() == expected.keys()
    assert all(value == pytest.approx(expected[key], abs=1e-9) for key, value in drift.items())


@pytest.mark.parametrize(("many", "k"), [(600, 5), (3, 5), (40, 1)])
def test_neighbours_equal_brute_force(spark, many, k):
    draw = random.Random(many)
    spots = [(90.0, 10.0), (90.0, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.9), (10.0, 20.0)]
    places = {(f"A{n % (many - 2)}", *(draw.choice(spots) if n % 5 == 0 else (draw.uniform(40, 50) if n % 2 else draw.uniform(-90, 90), draw.uniform(-180, 180)))) for n in range(many)}
    rows = [*places, ("odd", None, 1.0), ("odd", 91.0, 1.0), (None, 1.0, 1.0), ("odd", float("nan"), 1.0)]
    found = airport_neighbours(spark.createDataFrame(rows + rows[:3], "ident string, latitude double, longitude double"), k).collect()

    def km(a, b):
        (la, lo), (lb, lp) = [map(math.radians, place[1:]) for place in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2)))

    by_place = {}
    for row in found:
        by_place.setdefault((row.ident, row.latitude, row.longitude), []).append(row)
    for place in places:
        nearest = sorted(km(place, other) for other in places if other[0] != place[0])[:k]
        own = sorted(by_place.get(place, []), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, len(nearest) + 1))
        assert [row.distance_km for row in own] == pytest.approx(nearest, abs=1e-6)
        assert all(row.neighbour_ident != place[0] for row in own)
    assert by_place.keys() <= places
