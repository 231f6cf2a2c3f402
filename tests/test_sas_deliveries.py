"""SAS7BDAT files: every value against an independent reader, splitting, and loads by file."""

from __future__ import annotations

import io
from pathlib import Path

import pandas as pd
import pytest

from starforge.operators.facts import fact_immigration, stage_arrivals
from starforge.plans.deliveries import load_sas_deliveries
from starforge.plans.star import Star
from starforge.schemas import ARRIVALS_SCHEMA
from starforge.sources.arrivals import read_arrivals_sas
from starforge.sources.sas import SasDataSource, expand


def write_files(spark, root, folder):
    Path(folder).mkdir()
    for row in spark.read.parquet(f"{root}/arrival_sas_files.parquet").collect():
        Path(folder, row.file_name).write_bytes(row.content)
    return sorted(Path(folder).iterdir())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_files_read_as_pandas_reads_them(spark, tables_dir, scratch, scale):
    files = write_files(spark, tables_dir / scale, f"{scratch}/in")
    read = read_arrivals_sas(spark, f"{scratch}/in", "file", range_bytes=32_768)
    assert read.rdd.getNumPartitions() > len(files) == 12
    rows, seen = read.toPandas(), set()
    for file in files:
        content = file.read_bytes()
        encoding = {20: "utf-8", 62: "windows-1252"}[content[70]]
        seen.add((encoding, b"SASYZCRL" in content))
        expected = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding=encoding)
        for day in ("arrdate", "depdate"):
            expected[day] = (expected[day] - pd.Timestamp("1960-01-01")) // pd.Timedelta(days=1)
        found = rows[rows["file"] == file.name].reset_index(drop=True)
        # The independent reader drops fractions of days.
        found[["arrdate", "depdate"]] //= 1
        for name in ARRIVALS_SCHEMA.names:
            pd.testing.assert_series_equal(found[name], expected[name], check_dtype=False, obj=f"{file.name} {name}")
    assert len(seen) == 4


def test_schema_is_inferred_and_wrong_types_are_refused(spark, tables_dir, scratch):
    file = write_files(spark, tables_dir / "sf0.001", f"{scratch}/in")[0]
    spark.dataSource.register(SasDataSource)
    inferred = spark.read.format("sas7bdat").load(str(file))
    assert {f.name: f.dataType for f in inferred.schema} == {f.name: f.dataType for f in ARRIVALS_SCHEMA}
    some = spark.read.format("sas7bdat").schema("visatype string, absent double, cicid double").load(str(file))
    assert some.where("cicid IS NOT NULL AND absent IS NULL").count() == some.count() > 0
    with pytest.raises(Exception, match="holds numbers, not string"):
        spark.read.format("sas7bdat").schema("cicid string").load(str(file)).collect()


def test_every_compression_command():
    packed = bytes([0x82]) + b"abc" + bytes([0x40, 1]) + b"x" + bytes([0x61, 0]) + bytes([0xC0]) + b"y" + bytes([0xD0, 0xE1, 0xF2, 0x50, 0, 0x70, 2])
    packed += bytes([0x00, 1]) + b"q" * 65 + bytes([0x21]) + b"r" * 97 + bytes([0x90]) + b"s" * 17 + bytes([0xA0]) + b"t" * 33 + bytes([0xB0]) + b"u" * 49
    plain = b"abc" + b"x" * 19 + b" " * 273 + b"yyy" + b"@@" + b"   " + b"\0" * 4 + b"@" * 17 + b"\0" * 19
    plain += b"q" * 65 + b"r" * 97 + b"s" * 17 + b"t" * 33 + b"u" * 49
    assert expand(packed, len(plain)) == plain
    with pytest.raises(ValueError, match="instead of"):
        expand(packed, len(plain) + 1)


def test_a_file_left_without_matching_rows_is_emptied(spark, tables_dir, scratch):
    root = str(tables_dir / "sf0.001")
    files = write_files(spark, root, f"{scratch}/in")
    for file in files[2:]:
        file.rename(f"{scratch}/{file.name}")
    star = Star.from_root(spark, root)
    load_sas_deliveries(spark, f"{scratch}/in", f"{scratch}/fact", star.code_dimensions)
    none_match = Star(star.label_files.where("false")).code_dimensions
    files[0].rename(f"{scratch}/{files[0].name}")
    loaded = load_sas_deliveries(spark, f"{scratch}/in", f"{scratch}/fact", none_match)
    assert {row.file_name for row in loaded.select("file_name").distinct().collect()} == {files[0].name}
