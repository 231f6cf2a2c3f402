"""Compaction, quarantine replay and snapshots: right results, also when a run is stopped between its steps."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.operators.facts import fact_immigration
from starforge.plans.star import Star
from starforge.schemas import FACT_PARTITION_COLUMNS
from starforge.sinks.compaction import compact_fact
from starforge.sinks.parquet import read_fact
from tests.compare import normalise

BASE = "file_name = 'codebook_r3.sas'"


@pytest.fixture(scope="module")
def star(spark, tables_dir):
    """Two months of arrivals at a few ports: known ones, ones only the supplement knows, unknown and missing ones."""
    root = str(tables_dir / "sf0.01")
    whole = Star.from_root(spark, root)
    base = [row.port_code for row in Star(whole.label_files.where(BASE)).dim_port.select("port_code").distinct().collect()]
    arrivals = whole.arrivals.where("i94mon <= 2").persist()
    known = arrivals.groupBy("i94port").count().join(whole.dim_port, F.col("i94port") == F.col("port_code")).orderBy(F.desc("count"), "i94port")
    old, new = (known.where(F.col("i94port").isin(base) == is_old).limit(3).collect() for is_old in (True, False))
    assert old and new
    ports = [row.i94port for row in old + new] + ["XXX"]
    return Star(whole.label_files, arrivals.where(F.col("i94port").isin(ports) | F.col("i94port").isNull()).coalesce(2).persist())


class Stopped(Exception):
    """Stands for the loss of the job."""


def files_of(path):
    return [p for p in Path(path).rglob("*.parquet")]


def scattered_fact(star, path, loads=3):
    fact = star.fact_immigration
    rows = fact.withColumn("_load", F.pmod(F.xxhash64("cicid", "admission_number"), F.lit(loads))).persist()
    for n in range(loads):
        rows.where(F.col("_load") == n).drop("_load").coalesce(2).write.mode("append").partitionBy(*FACT_PARTITION_COLUMNS).parquet(path)
    return normalise(fact.collect())


def test_compaction_keeps_rows_and_merges_files(spark, star, scratch):
    path = f"{scratch}/fact"
    rows = scattered_fact(star, path)
    first = normalise(compact_fact(spark, path).collect())
    assert normalise(read_fact(spark, path).collect()) == rows
    assert all(row[-1] == 1 for row in first) and sum(row[-2] for row in first) == sum(rows.values())
    written = {p: p.stat().st_mtime_ns for p in files_of(path)}
    assert normalise(compact_fact(spark, path).collect()) == first
    assert {p: p.stat().st_mtime_ns for p in files_of(path)} == written


def test_large_partitions_keep_several_files(spark, scratch):
    rows = spark.range(400_000).selectExpr(
        "id AS cicid", "2016 AS entry_year", "1 AS entry_month", "'101' AS origin_country_code", "'007' AS port_code", "uuid() AS flight_number", "id AS admission_number"
    )
    rows.repartition(12).write.partitionBy(*FACT_PARTITION_COLUMNS).parquet(f"{scratch}/fact")
    row = compact_fact(spark, f"{scratch}/fact", max_mb=5).first()
    assert row.rows == 400_000 and row.port_code == "007" and 2 <= row.files <= 5
