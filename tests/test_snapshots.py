"""Published versions: whole, switched at once, and untouched by a failed publication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans.star import Star
from starforge.schemas import STAR_TABLES
from starforge.sinks import snapshots
from tests.compare import normalise


def values(tables):
    return {name: normalise(df.collect()) for name, df in tables.items()}


def test_readers_see_one_whole_version(spark, tables_dir, scratch, monkeypatch):
    star = Star.from_root(spark, str(tables_dir / "sf0.001"))
    # Few ports keep the number of partitions small.
    some = star.arrivals.where("i94mon <= 6 AND i94port < 'D'")
    old = Star(star.label_files, some.where("i94mon <= 3"), star.city_demographics.limit(50), star.airport_codes.limit(50)).tables()
    new = Star(star.label_files, some, star.city_demographics, star.airport_codes).tables()
    expected = values(old), values(new)
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, scratch, "star")
    report = snapshots.publish_snapshot(spark, old, scratch, "star").collect()
    assert [row.is_current for row in report] == [True] * 8
    early_reader = snapshots.read_snapshot(spark, scratch, "star")
    # A publication that fails at the last table, which fails to compute.
    broken = new | {"fact_immigration": new["fact_immigration"].withColumn("gender", F.raise_error(F.lit("lost")))}
    with pytest.raises(Exception, match="lost"):
        snapshots.publish_snapshot(spark, broken, scratch, "star")
    assert values(snapshots.read_snapshot(spark, scratch, "star")) == expected[0]

    # While the new version is written, new readers still get the old one.
    seen, real = [], snapshots.write_text
    monkeypatch.setattr(snapshots, "write_text", lambda *args: (seen.append(snapshots.read_snapshot(spark, scratch, "star")), real(*args)))
    report = snapshots.publish_snapshot(spark, new, scratch, "star").collect()
    assert values(seen[0]) == values(early_reader) == expected[0]
    assert values(snapshots.read_snapshot(spark, scratch, "star")) == expected[1]
    rows = {(row.is_current, row.table_name): row.rows for row in report}
    assert rows == {(n == 1, name): sum(expected[n][name].values()) for n in (0, 1) for name in STAR_TABLES}


def test_all_tables_are_needed(spark, scratch):
    with pytest.raises(ValueError, match="dim_port"):
        snapshots.publish_snapshot(spark, {}, scratch)
