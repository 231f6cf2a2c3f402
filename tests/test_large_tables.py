"""Steps that must leave whole rows in place, or small, when tables are large."""

from __future__ import annotations

import re

import pytest

from starforge.operators.changes import delivery_drift
from starforge.plans import refresh
from starforge.schemas import ARRIVALS_SCHEMA, FACT_SCHEMA
from starforge.sinks.compaction import fact_files
from starforge.sinks.layout import tiled
from starforge.sinks.parquet import read_fact, write_fact_partitioned


@pytest.fixture()
def large(spark):
    """Let Spark plan as for tables that it can't broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def fact_rows(spark, *rows):
    """Made-up fact rows of (cicid, year, month)."""
    named = [dict(zip(("cicid", "entry_year", "entry_month"), row), port_code="NYC") for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in FACT_SCHEMA.names) for row in named], FACT_SCHEMA)


def test_a_fact_of_many_folders_is_listed_by_few_tasks(spark, scratch):
    # Made-up ports.
    ports = [tuple({"entry_year": 2016, "entry_month": 1, "port_code": f"P{n}"}.get(c) for c in FACT_SCHEMA.names) for n in range(60)]
    write_fact_partitioned(spark.createDataFrame(ports, FACT_SCHEMA).coalesce(1), f"{scratch}/fact")
    setting, context = "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext
    before = spark.conf.get(setting)
    for name, opened in (("read", read_fact), ("files", fact_files)):
        context.setJobGroup(f"{scratch}-{name}", "listing")
        try:
            found = opened(spark, f"{scratch}/fact")
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        status = context.statusTracker()
        stages = [stage for job in status.getJobIdsForGroup(f"{scratch}-{name}") for stage in status.getJobInfo(job).stageIds]
        assert stages and all(status.getStageInfo(stage).numTasks <= 4 * context.defaultParallelism for stage in stages)
        assert found.count() == 60
    assert spark.conf.get(setting) == before


def test_drift_groups_numbers_as_numbers(spark, capsys):
    # Made-up records: the second month has one number less and one more that is no number.
    values = {1.0: [0.0, -0.0, 2.0, None], 2.0: [0.0, 0.0, float("nan"), None]}
    rows = [tuple({"i94yr": 2016.0, "i94mon": month, "i94bir": age}.get(c) for c in ARRIVALS_SCHEMA.names) for month, ages in values.items() for age in ages]
    drift = delivery_drift(spark.createDataFrame(rows, ARRIVALS_SCHEMA))
    found = {row.column_name: (row.null_share, row.previous_null_share, row.distance) for row in drift.collect()}
    assert len(found) == len(ARRIVALS_SCHEMA) - 2
    assert found["i94bir"] == (0.25, 0.25, 0.25) and found["airline"] == (1.0, 1.0, 0.0)
    drift.explain()
    assert not re.search(r"cast\(\(?i94bir", capsys.readouterr().out)


def test_merge_leaves_kept_rows_where_they_are(spark, large, scratch, monkeypatch, capsys):
    write_fact_partitioned(fact_rows(spark, (1, 2016, 1), (2, 2016, 1), (None, 2016, 1), (3, 2016, 2), (4, None, None)), f"{scratch}/fact")
    replace = refresh.replace_fact_months

    def explained(rows, *args):
        rows.explain()
        replace(rows, *args)

    monkeypatch.setattr(refresh, "replace_fact_months", explained)
    monkeypatch.setattr(refresh, "fact_immigration", lambda batch, dims: batch)
    refresh.merge_into_fact(spark, f"{scratch}/fact", fact_rows(spark, (2, 2016, 3), (4, 2016, 3), (5, 2016, 1)), None)
    merged = {(row.cicid, row.entry_year, row.entry_month) for row in read_fact(spark, f"{scratch}/fact").collect()}
    assert merged == {(1, 2016, 1), (None, 2016, 1), (3, 2016, 2), (2, 2016, 3), (4, 2016, 3), (5, 2016, 1)}
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_rows_are_tiled_where_they_are(spark, large, scratch, capsys):
    fact_rows(spark, *[(n, 2016, n % 3) for n in range(9)]).write.parquet(f"{scratch}/rows")
    rows = tiled(spark.read.schema(FACT_SCHEMA).parquet(f"{scratch}/rows"), ["cicid"], [3])
    assert sorted((row["cicid"], row["_tile"]) for row in rows.collect()) == [(n, n // 3) for n in range(9)]
    rows.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
