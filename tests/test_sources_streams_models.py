"""Sources (Parquet, Parquet else SAS, delimited text), the file
streams with a restart, plan shapes, approximate answers and models."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators import approx as X
from starforge.operators import analytics as A
from starforge.plans.build import load_airport_export
from starforge.plans.star import Star
from starforge.schemas import ARRIVALS_COLUMNS
from starforge.sinks.parquet import read_fact
from starforge.sources.arrivals import read_arrivals, read_arrivals_parquet
from starforge.sources.delimited import read_airports_csv, read_demographics_csv
from starforge.streaming import arrivals as S
from tests.compare import normalise


@pytest.fixture(scope="module")
def root(tables_dir):
    return str(tables_dir / "sf0.001")


def test_parquet_scan_fails_on_a_type_mismatch_naming_the_file(spark, scratch):
    spark.createDataFrame([("x",)], "cicid string").write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception) as err:
        read_arrivals_parquet(spark, f"{scratch}/bad").collect()
    assert "part-" in str(err.value)
    spark.createDataFrame([(1.0,)], "cicid double").write.parquet(f"{scratch}/narrow")
    row = read_arrivals_parquet(spark, f"{scratch}/narrow").first()
    assert row.cicid == 1.0 and row.visatype is None and len(row) == 28


@pytest.mark.parametrize("kind", ["int", "float", "bigint", "string"])
def test_parquet_scan_names_the_one_file_with_another_type(spark, scratch, kind):
    spark.range(40).selectExpr("CAST(id AS double) AS cicid", "'x' AS i94port").repartition(5).write.parquet(f"{scratch}/a")
    assert read_arrivals_parquet(spark, f"{scratch}/a").count() == 40
    spark.sql(f"SELECT CAST(1 AS {kind}) AS cicid").write.mode("append").parquet(f"{scratch}/a")
    wrong = max(Path(scratch, "a").glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    with pytest.raises(ValueError, match=wrong.name):
        read_arrivals_parquet(spark, f"{scratch}/a")


def test_fallback_reads_parquet_and_never_touches_sas(spark, scratch, root):
    Path(scratch, "x.sas7bdat").write_bytes(b"not sas")
    df = read_arrivals(spark, f"{root}/arrivals.parquet", scratch)
    assert df.count() == spark.read.parquet(f"{root}/arrivals.parquet").count()
    with pytest.raises(Exception, match="not a 64-bit little-endian SAS7BDAT file"):
        read_arrivals(spark, f"{root}/missing.parquet", scratch).count()


def test_delimited_readers_bind_by_position(spark, scratch):
    Path(scratch, "dem").mkdir()
    # Made-up rows: a trailing space, an empty field, a non-number.
    Path(scratch, "dem", "d.csv").write_text(
        "City;State;Median Age;a;b;c;d;e;f;g;h;i\n"
        "Town ;S;30.5;1;2;3;;5;2.5;AK;Group A;9\n"
        "Town ;S;x;1;2;3;4;5;2.5;AK;Group A;9\n"
        ";;;;;;;;;;;\n"
    )
    rows = read_demographics_csv(spark, f"{scratch}/dem").collect()
    assert len(rows) == 3 and rows[0].city == "Town " and rows[0].number_of_veterans is None
    assert rows[1].median_age is None and rows[1]["count"] == 9 and all(v is None for v in rows[2])
    Path(scratch, "air").mkdir()
    Path(scratch, "air", "a.csv").write_text("h1|h2|h3|h4|h5|h6|h7|h8|h9|h10|h11|h12\nA1|t|n|10|NA|US|US-PA|T|G||L|40.5, -74.25\n")
    a = read_airports_csv(spark, f"{scratch}/air", sep="|").first()
    assert a.coordinates == "40.5, -74.25" and a.iata_code is None and a.elevation_ft == 10.0


def _land(spark, root, source, wave):
    arrivals = spark.read.parquet(f"{root}/arrivals.parquet")
    first = F.coalesce(F.col("i94mon") <= 6, F.lit(False))
    arrivals.where(first if wave == 1 else ~first).repartition(3).write.mode("append").parquet(source)


def test_daily_stream_restarts_without_loss(spark, scratch, root):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for wave in (1, 2):
        _land(spark, root, source, wave)
        S.start_daily_arrivals_stream(spark, source, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = S.read_daily_arrivals(spark, out)
    expected = S.daily_port_counts(spark.read.parquet(f"{root}/arrivals.parquet"))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_incremental_fact_stream_equals_batch_fact(spark, scratch, root):
    star = Star.from_root(spark, root)
    source, out, ckpt = f"{scratch}/in", f"{scratch}/fact", f"{scratch}/ckpt"
    # Both waves also carry a copy of the same rows, which must stay single.
    for wave in (1, 2):
        _land(spark, root, source, wave)
        spark.read.parquet(f"{root}/arrivals.parquet").limit(50).write.mode("append").parquet(source)
        S.start_incremental_fact_stream(spark, source, star.code_dimensions, out, ckpt, 2).awaitTermination()
    assert normalise(read_fact(spark, out).collect()) == normalise(star.fact_immigration.collect())


def test_fact_plan_broadcasts_dimensions_without_python(spark, root):
    plan = Star.from_root(spark, root).fact_immigration._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    fact = Star.from_root(spark, root).fact_immigration
    fact.write.format("noop").mode("overwrite").save()
    final = fact._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") == 5


def test_approximate_answers_within_tolerance(spark, tables_dir):
    fact = Star.from_root(spark, str(tables_dir / "sf0.01")).fact_immigration
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("entry_year", "entry_month").agg(F.count_distinct("admission_number")).collect()}
    for r in X.approx_distinct_admissions(fact).collect():
        assert abs(r.travelers - exact[(r.entry_year, r.entry_month)]) <= 0.05 * exact[(r.entry_year, r.entry_month)]
    stays = A.stay_days(fact).select("visa_type_code", "stay_days").toPandas()
    for r in X.approx_stay_quantiles(fact).collect():
        values = np.sort(stays[stays.visa_type_code == r.visa_type_code].stay_days.to_numpy())
        n = len(values)
        assert r.stays == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = int(np.ceil(q * n))
            positions = np.nonzero(values == v)[0] + 1
            assert np.min(np.abs(positions - target)) <= 0.01 * n + 1
    n = fact.count()
    counts = {r.port_code: r[1] for r in fact.groupBy("port_code").count().collect()}
    reported = {r.port_code: r.arrivals for r in X.approx_top_ports(fact).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(reported)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in reported.items())


def test_quoted_export_with_longitude_first(spark, scratch):
    # Made-up airports with separators, quotes and a line break inside fields.
    header = "a,b,c,d,e,f,g,h,i,j,k,l\n"
    rows = 'K1,small,"Bar ""X"", North",12.5,NA,US,US-NY,"Two\nLines",,,,"-74.25, 40.5"\nK2,small, Plain ,,NA,US,US-PA,"",,,,40.5\n'
    with open(f"{scratch}/airports.csv", "w") as file:
        file.write(header + rows)
    first, second = load_airport_export(spark, f"{scratch}/airports.csv").orderBy("ident").collect()
    assert (first.name, first.municipality, first.longitude, first.latitude) == ('Bar "X", North', "Two\nLines", -74.25, 40.5)
    assert (second.name, second.municipality, second.longitude, second.latitude) == (" Plain ", None, 40.5, None)


def test_arrival_columns_are_declared_once():
    assert len(ARRIVALS_COLUMNS) == len(set(ARRIVALS_COLUMNS)) == 28
