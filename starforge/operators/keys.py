"""Finding every smallest set of columns that identifies a row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sinks.journal import stage

# Column sets checked in one job; each one adds a copy of the rows' columns to the shuffle.
SETS_PER_JOB = 24
# Pairs of equal rows looked at for each column set that isn't unique.
EXAMPLES = 8
KEYS_SCHEMA = "table_name string, key_columns string, has_nulls boolean"


def smallest_covers(differences: Iterable[int]) -> set[int]:
    """The smallest column sets that share a column with each given set; sets are bit masks."""
    covers = {0}
    for difference in sorted(differences, key=int.bit_count):
        hit = {cover for cover in covers if cover & difference}
        bits = [1 << n for n in range(difference.bit_length()) if difference >> n & 1]
        longer = {cover | bit for cover in covers - hit for bit in bits}
        covers = hit | {cover for cover in longer if not any(h & cover == h for h in hit)}
    return covers


def _same(a, b) -> bool:
    """Equality as grouping sees it: nulls are equal, and so are NaNs."""
    return a == b or (a != a and b != b)


def differences_within(rows: DataFrame, columns: list[str], sets: list[int]) -> set[int]:
    """In which columns some rows differ that agree in all columns of one of the sets.

    Every set that isn't unique contributes at least one pair of rows.
    ``rows`` is a written table with the row number ``_row``.
    """
    names = [[c for n, c in enumerate(columns) if s >> n & 1] for s in sets]
    used = [c for c in columns if any(c in chosen for chosen in names)]
    groups = rows.groupingSets(names, *used).agg(F.grouping_id().alias("_set"), F.min("_row").alias("one"), F.max("_row").alias("other"))
    some = groups.where("one < other").groupBy("_set", F.pmod(F.hash("one"), F.lit(EXAMPLES)).alias("_example"))
    pairs = some.agg(F.min_by("other", "one").alias("other"), F.min("one").alias("one")).select("one", "other").distinct().collect()
    wanted = sorted({number for pair in pairs for number in pair})
    found = {row["_row"]: row for row in rows.where(F.col("_row").isin(wanted)).collect()} if wanted else {}
    return {
        sum(1 << n for n, c in enumerate(columns) if not _same(found[one][c], found[other][c])) for one, other in pairs
    }


def minimal_keys(rows: DataFrame, columns: list[str]) -> set[int]:
    """All minimal unique column sets, as bit masks.

    A set is unique exactly if it holds, for every two rows, a column in which
    they differ. So the smallest sets that do so for the pairs seen so far are
    the only candidates. They are checked against all rows; those that fail
    yield new pairs, until none fails. The first pairs are rows that differ in
    a single column, which rule out most sets at once.
    """
    everything = (1 << len(columns)) - 1
    if 0 in differences_within(rows, columns, [everything]):
        return set()
    singles = {1 << n for n in range(len(columns))}
    covers, unique, differences = singles, set(), set()
    candidates = {everything ^ one for one in singles} - {0}
    while candidates:
        batch = sorted(candidates, key=int.bit_count)[:SETS_PER_JOB]
        seen = differences_within(rows, columns, batch)
        unique |= {s for s in batch if all(s & difference for difference in seen)}
        differences |= seen
        covers = smallest_covers(differences) if differences else singles
        candidates = covers - unique
    return covers


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal set of columns without two equal rows, for each table.

    Nulls count as equal to each other; ``has_nulls`` marks sets that can't
    serve as a primary key because a column holds a null. A table with two
    equal rows has no such set; in a table of one row or none, each column is one.
    """
    spark, found = next(iter(tables.values())).sparkSession, []
    for name, table in tables.items():
        columns = table.columns
        rows = spark.read.parquet(stage(table.withColumn("_row", F.monotonically_increasing_id()), "key-rows"))
        keys = minimal_keys(rows, columns)
        if keys:
            empty = rows.agg(*[F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias(c) for c in columns]).first()
            for key in keys:
                chosen = [c for n, c in enumerate(columns) if key >> n & 1]
                found.append((name, ",".join(chosen), any(empty[c] for c in chosen)))
    return spark.createDataFrame(found, KEYS_SCHEMA)
