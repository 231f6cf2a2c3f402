"""The batch job: code book and raw files in, a checked star schema out.

Steps: extract the code lists, stage arrivals, demographics and airports,
build seven dimensions and the fact, run the four quality checks, and only
when all pass, overwrite the seven dimension folders and the partitioned
fact under the output root, with the full check report beside them. When a
check fails nothing is written and ``QualityCheckError`` carries the report.

The fact is persisted once (memory, spilling to disk) so the checks and the
write evaluate staging and matching a single time; persisted blocks lost
with an executor are recomputed from lineage. Every write is an overwrite,
so rerunning after a stop replaces any partial output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starforge.operators.dimensions import dim_airport
from starforge.operators.quality import REPORT_SCHEMA, checked_report, quality_report
from starforge.plans.star import Star
from starforge.schemas import DIMENSION_NAMES, STAR_TABLES
from starforge.sinks.parquet import read_back_counts, write_dimensions, write_fact_partitioned
from starforge.sources.arrivals import read_arrivals, read_arrivals_parquet
from starforge.sources.delimited import read_airports_csv, read_demographics_csv
from starforge.sources.labels import read_label_documents

# Folder of the check report beside the star tables.
REPORT_TABLE = "quality_report"


def publish_checked_star(star: Star, output_root: str) -> DataFrame:
    """Check the star and, when every check passes, write it under ``output_root``.

    Returns (table_name, rows) for the eight tables, counted from the files.
    """
    spark = star.label_files.sparkSession
    fact = star.fact_by_folder.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {name: (fact if name == "fact_immigration" else star.table(name)) for name in STAR_TABLES}
        report = checked_report(quality_report(tables, star.code_row_bound))
        spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{output_root.rstrip('/')}/{REPORT_TABLE}"
        )
        write_dimensions({name: tables[name] for name in DIMENSION_NAMES}, output_root)
        write_fact_partitioned(fact, f"{output_root.rstrip('/')}/fact_immigration", dealt=True)
    finally:
        fact.unpersist()
    return read_back_counts(spark, output_root, STAR_TABLES)


def load_airport_export(
    spark: SparkSession, path: str, sep: str = ",", quote: str | None = '"', longitude_first: bool = True
) -> DataFrame:
    """The airport dimension from an export with quoted fields and the longitude written first."""
    return dim_airport(read_airports_csv(spark, path, sep, quote), longitude_first)


def build_star_schema(
    spark: SparkSession,
    labels_path: str,
    arrivals_path: str,
    demographics_path: str,
    airports_path: str,
    output_root: str,
    sas_path: str | None = None,
    airports_sep: str = ";",
    airports_quote: str | None = None,
) -> DataFrame:
    """Run the whole job from files: code-book text, arrival Parquet (or SAS7BDAT
    when the Parquet location is missing and ``sas_path`` is given), and the
    two ``;``-separated exports."""
    arrivals = (
        read_arrivals(spark, arrivals_path, sas_path) if sas_path else read_arrivals_parquet(spark, arrivals_path)
    )
    star = Star(
        label_files=read_label_documents(spark, labels_path),
        arrivals=arrivals,
        city_demographics=read_demographics_csv(spark, demographics_path),
        airport_codes=read_airports_csv(spark, airports_path, airports_sep, airports_quote),
    )
    return publish_checked_star(star, output_root)
