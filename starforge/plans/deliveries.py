"""Loading delivered SAS7BDAT files into a fact that remembers each row's file.

Every delivery replaces the rows of the files it holds and leaves all others
alone, so a file can be delivered again, corrected or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starforge.operators.facts import CodeDimensions, fact_immigration, stage_arrivals
from starforge.schemas import FACT_SCHEMA
from starforge.sinks.journal import Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sources.arrivals import path_exists, read_arrivals_sas
from starforge.sources.sas import list_files

FILE_NAME = "file_name"
DELIVERED_SCHEMA = StructType([StructField(FILE_NAME, StringType()), *FACT_SCHEMA.fields])


def read_delivered_fact(spark: SparkSession, path: str) -> DataFrame:
    """The written fact with the file that each row comes from."""
    return spark.read.schema(DELIVERED_SCHEMA).option("basePath", path).parquet(path).select(*DELIVERED_SCHEMA.names)


def load_sas_deliveries(spark: SparkSession, deliveries: str, path: str, dims: CodeDimensions) -> DataFrame:
    """Load all SAS7BDAT files under ``deliveries`` into the fact at ``path``, partitioned by file.

    Each file is cleaned and matched by itself: equal records in two files
    give a row for each. File names must be unique within a delivery. A load
    that was stopped is finished by the next one. Returns the whole table.
    """
    journal = journal_path(path)
    finish_pending(spark, journal)
    names = [file.rsplit("/", 1)[-1] for file in list_files(deliveries)]
    if len(set(names)) < len(names):
        raise ValueError(f"{deliveries} holds several files of the same name")
    records = read_arrivals_sas(spark, deliveries, FILE_NAME)
    fact = fact_immigration(stage_arrivals(records, carried=(FILE_NAME,)), dims, carried=(FILE_NAME,))
    staged = stage(fact.select(*DELIVERED_SCHEMA.names), "deliveries")
    filled = {row[0] for row in spark.read.parquet(staged).select(FILE_NAME).distinct().collect()}
    folder_of = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    emptied = [folder for name in names if name not in filled and path_exists(spark, f"{path}/{(folder := folder_of(FILE_NAME, name))}")]
    replace_together(spark, journal, [Replacement(path, staged, [FILE_NAME], emptied)])
    return read_delivered_fact(spark, path)
