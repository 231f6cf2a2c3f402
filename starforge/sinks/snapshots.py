"""Publishing the star as one version after another.

All tables of a version are written to a folder of its own. One small file
beside the versions names the current one, and is replaced in one step once
everything is written. Readers ask it once and then stay with their version,
so they never see tables of two versions, and a failed publication is never
seen at all. The former version stays, for readers that began on it. Older
ones may be deleted by the owner of the destination.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import STAR_TABLES
from starforge.sinks.journal import read_text, write_text
from starforge.sinks.parquet import write_fact_partitioned
from starforge.sinks.publish import _join, read_star_table


def published_versions(spark: SparkSession, destination: str, prefix: str = "") -> dict[str, str]:
    """Folders of the ``current`` and the ``former`` version, as far as there are any."""
    names = json.loads(read_text(spark, _join(destination, prefix, "_current_version")) or "{}")
    return {which: _join(destination, prefix, name) for which, name in names.items()}


def read_snapshot(spark: SparkSession, destination: str, prefix: str = "") -> dict[str, DataFrame]:
    """All tables of the version that is current now; they stay those of this version."""
    versions = published_versions(spark, destination, prefix)
    if not versions:
        raise FileNotFoundError(f"nothing is published under {_join(destination, prefix)}")
    return {name: read_star_table(spark, versions["current"], name) for name in STAR_TABLES}


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], destination: str, prefix: str = "", dealt: bool = False) -> DataFrame:
    """Publish the eight star tables as a new version and make it current for all of them at once.

    ``tables`` maps the star's table names to DataFrames; ``dealt`` says that the
    fact among them is ``Star.fact_by_folder``. Fails before
    anything is written if one is missing. Returns is_current, table_name and
    rows for this version and the former one, counted at the destination.
    """
    missing = [name for name in STAR_TABLES if name not in tables]
    if missing:
        raise ValueError(f"a version needs all star tables; {missing} are missing")
    former = published_versions(spark, destination, prefix).get("current")
    version = f"version-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    for name in STAR_TABLES:
        path = _join(destination, prefix, version, name)
        if name == "fact_immigration":
            write_fact_partitioned(tables[name], path, dealt)
        else:
            tables[name].write.parquet(path)
    names = {"current": version} | ({"former": former.rsplit("/", 1)[-1]} if former else {})
    write_text(spark, _join(destination, prefix, "_current_version"), json.dumps(names))
    return snapshot_rows(spark, destination, prefix)


def snapshot_rows(spark: SparkSession, destination: str, prefix: str = "") -> DataFrame:
    """Rows of every published table in the current and the former version."""
    versions = published_versions(spark, destination, prefix)
    counted = [(which == "current", name, read_star_table(spark, path, name).count()) for which, path in versions.items() for name in STAR_TABLES]
    return spark.createDataFrame(counted, "is_current boolean, table_name string, rows bigint")
