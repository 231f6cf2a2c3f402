"""Writers that keep rows where the removal of repeats left them, by folder."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.operators.facts import deal_arrivals, stage_by_folder
from starforge.plans import history
from starforge.plans.quarantine import load_with_quarantine
from starforge.plans.star import Star
from starforge.schemas import ARRIVALS_SCHEMA
from starforge.sinks import parquet as P
from starforge.sinks.snapshots import publish_snapshot, read_snapshot
from starforge.streaming import arrivals as S
from tests.compare import normalise


@pytest.fixture()
def star(spark, tables_dir, scratch):
    """The star over a few of the arrivals, each delivered twice."""
    whole = Star.from_root(spark, str(tables_dir / "sf0.001"))
    few = whole.arrivals.limit(60)
    few.unionByName(few).coalesce(1).write.parquet(f"{scratch}/arrivals")
    return Star(whole.label_files, spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{scratch}/arrivals"), whole.city_demographics, whole.airport_codes)


def no_second_shuffle(*_, **__):
    raise AssertionError("the rows are dealt out a second time")


def test_quarantine_is_loaded_with_one_shuffle(spark, star, scratch, monkeypatch):
    monkeypatch.setattr(P, "deal_by_partition", no_second_shuffle)
    load_with_quarantine(stage_by_folder(star.arrivals), star.code_dimensions, f"{scratch}/fact", f"{scratch}/quarantine", dealt=True)
    assert normalise(P.read_fact(spark, f"{scratch}/fact").collect()) == normalise(star.fact_immigration.collect())


def test_snapshot_is_published_with_one_shuffle(spark, star, scratch, monkeypatch):
    monkeypatch.setattr(P, "deal_by_partition", no_second_shuffle)
    publish_snapshot(spark, star.tables() | {"fact_immigration": star.fact_by_folder}, f"{scratch}/out", dealt=True)
    assert normalise(read_snapshot(spark, f"{scratch}/out")["fact_immigration"].collect()) == normalise(star.fact_immigration.collect())


def test_stream_deals_rows_once_and_knows_older_keys(spark, star, scratch, monkeypatch):
    monkeypatch.setattr(S, "deal_by_partition", no_second_shuffle)
    for _ in range(2):
        star.arrivals.write.mode("append").parquet(f"{scratch}/in")
        S.start_incremental_fact_stream(spark, f"{scratch}/in", star.code_dimensions, f"{scratch}/fact", f"{scratch}/ckpt").awaitTermination()
    assert normalise(P.read_fact(spark, f"{scratch}/fact").collect()) == normalise(star.fact_immigration.collect())
    # Older checkpoints hold keys as text.
    spark.range(1).select(F.sha2(F.lit("row"), 256).alias("row_key")).write.parquet(f"{scratch}/keys")
    old = spark.read.schema("row_key binary").parquet(f"{scratch}/keys").select(S.short_key(F.col("row_key")), S.short_key(S.short_key(F.col("row_key"))))
    expected = spark.range(1).select(F.substring(F.unhex(F.sha2(F.lit("row"), 256)), 1, 16)).first()[0]
    assert list(old.first()) == [expected, expected]


def test_a_large_month_of_the_history_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "deal_arrivals", partial(deal_arrivals, rows_per_task=5))
    # Made-up records of one month.
    rows = [tuple({"cicid": float(n), "dtadfile": "20161005"}.get(c) for c in ARRIVALS_SCHEMA.names) for n in range(40)]
    kept = history.keep_unseen(spark.createDataFrame(rows + rows, ARRIVALS_SCHEMA), f"{scratch}/history", "first")
    assert sorted(row.cicid for row in kept.collect()) == [float(n) for n in range(40)]
    assert len(list(Path(f"{scratch}/history").rglob("*.parquet"))) > 1
