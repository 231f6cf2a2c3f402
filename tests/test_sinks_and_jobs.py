"""Round trips through the Parquet sinks, publishing, the warehouse refresh,
month refreshes, merges and the checked batch job."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.operators.facts import fact_immigration, stage_arrivals, stage_by_folder
from starforge.operators.quality import QualityCheckError
from starforge.plans.build import build_star_schema
from starforge.plans.refresh import merge_into_fact, refresh_fact_months
from starforge.plans.star import Star
from starforge.schemas import DIMENSION_NAMES, DIMENSION_SCHEMAS, FACT_SCHEMA
from starforge.sinks import parquet as P
from tests.compare import normalise


@pytest.fixture(scope="module")
def root(tables_dir):
    return str(tables_dir / "sf0.001")


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_fact_round_trip_keeps_text_ports_and_null_partitions(spark, scratch):
    rows = [
        (1, 2016, 3, "101", "007", None, "1", "AK", None, 30, "2", None, "F", 1986, None, "AA", 5, "0123", "B2"),
        (2, None, None, "101", "007", None, "1", "AK", None, 30, "2", None, "F", 1986, None, "AA", 6, "0123", "B2"),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    path = f"{scratch}/fact_immigration"
    P.write_fact_partitioned(fact, path)
    P.write_fact_partitioned(fact, path)
    back = P.read_fact(spark, path)
    assert back.schema == FACT_SCHEMA
    _same(back, fact)
    parts = {tuple(r) for r in P.fact_partition_counts(spark, path).collect()}
    assert parts == {(2016, 3, "007", 1), (None, None, "007", 1)}


def test_repeats_are_removed_by_the_shuffle_that_deals_out_folders(spark, scratch, root):
    """Whole arrival rows move once, and busy ports are spread over tasks without repeats escaping."""
    star = Star.from_root(spark, root)
    # Made up for the test: every row twice, once with the other zero, and rows without a port or month.
    rows = star.arrivals.withColumn("count", F.lit(0.0))
    rows = rows.unionByName(rows.withColumn("count", F.lit(-0.0))).unionByName(rows.limit(20).withColumns({"i94port": F.lit(None).cast("string"), "i94mon": F.lit(float("nan"))}))
    rows.write.parquet(f"{scratch}/arrivals")
    arrivals = spark.read.parquet(f"{scratch}/arrivals")
    dealt = stage_by_folder(arrivals, rows_per_task=10)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("_file" in line for line in shuffles) == 1 and not any("fltno" in line for line in shuffles)
    _same(dealt, stage_arrivals(arrivals))
    P.write_fact_partitioned(star.fact_by_folder, f"{scratch}/fact", dealt=True)
    _same(P.read_fact(spark, f"{scratch}/fact"), star.fact_immigration)


def test_read_fact_slice_prunes_partitions(spark, scratch, root):
    fact = Star.from_root(spark, root).fact_immigration
    path = f"{scratch}/fact_immigration"
    P.write_fact_partitioned(fact, path)
    sliced = P.read_fact_slice(spark, path, 2016, 3)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "entry_year" in plan
    _same(sliced, fact.where("entry_year = 2016 AND entry_month = 3"))
    assert P.read_fact_slice(spark, path, 1999, 1).count() == 0


def test_write_dimensions_replaces_older_folders(spark, scratch, root):
    star = Star.from_root(spark, root)
    for name in DIMENSION_NAMES:
        spark.createDataFrame([tuple([None] * len(DIMENSION_SCHEMAS[name]))], DIMENSION_SCHEMAS[name]).write.parquet(
            f"{scratch}/{name}"
        )
    dims = {n: star.table(n) for n in DIMENSION_NAMES}
    report = {r.table_name: r.rows for r in P.write_dimensions(dims, scratch).collect()}
    for name in DIMENSION_NAMES:
        assert report[name] == dims[name].count()
        _same(P.read_dimension(spark, scratch, name), dims[name])


def test_replace_months_leaves_other_partitions_untouched(spark, scratch, root):
    star = Star.from_root(spark, root)
    months = [(2016, 11), (2016, 12)]
    listed = ((F.col("i94yr") == 2016.0) & F.col("i94mon").isin(11.0, 12.0))
    partial = fact_immigration(star.staged_arrivals.where(~F.coalesce(listed, F.lit(False))), star.code_dimensions)
    path = f"{scratch}/fact_immigration"
    P.write_fact_partitioned(partial, path)
    other = sorted(p for p in Path(path).rglob("*.parquet") if "entry_month=11" not in str(p) and "entry_month=12" not in str(p))
    before = {p: os.stat(p).st_mtime_ns for p in other}
    merged = refresh_fact_months(star.arrivals, star.code_dimensions, path, months)
    _same(merged, star.fact_immigration)
    assert {p: os.stat(p).st_mtime_ns for p in other} == before


def test_merge_replaces_changed_records(spark, scratch, root):
    star = Star.from_root(spark, root)
    staged = star.staged_arrivals
    earlier = F.coalesce(F.col("dtadfile") < "20161001", F.lit(False))
    path = f"{scratch}/fact_immigration"
    P.write_fact_partitioned(fact_immigration(staged.where(earlier), star.code_dimensions), path)
    merged = merge_into_fact(spark, path, staged.where(~earlier), star.code_dimensions)
    old = fact_immigration(staged.where(earlier), star.code_dimensions)
    new = fact_immigration(staged.where(~earlier), star.code_dimensions)
    expected = old.join(new.select("cicid").distinct(), "cicid", "left_anti").unionByName(new)
    _same(merged, expected)


def test_build_star_schema_writes_nothing_when_a_check_fails(spark, scratch, root):
    labels = Path(scratch) / "labels"
    labels.mkdir()
    # A made-up code book missing the travel-mode list, so its dimension is empty.
    (labels / "book.sas").write_text("/* I94VISA */\n 1 = 'Business'\n;\n")
    raw = Star.from_root(spark, root)
    for name, df in (("dem", raw.city_demographics), ("air", raw.airport_codes)):
        df.select([F.col(c).cast("string") for c in df.columns]).write.option("sep", ";").option("header", True).csv(
            f"{scratch}/{name}"
        )
    out = f"{scratch}/out"
    with pytest.raises(QualityCheckError):
        build_star_schema(spark, str(labels), f"{root}/arrivals.parquet", f"{scratch}/dem", f"{scratch}/air", out)
    assert not Path(out).exists()


def test_dealing_rows_out_shuffles_them_once(spark, scratch):
    spark.range(100).selectExpr("id AS cicid", "id AS admission_number", "id % 3 AS folder").write.parquet(f"{scratch}/rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = P.deal_by_folder(spark.read.parquet(f"{scratch}/rows"), ["folder"], rows_per_file=20)
        plan = dealt._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert sorted(row.cicid for row in dealt.collect()) == list(range(100))
