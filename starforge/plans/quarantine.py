"""A second chance for arrivals whose codes the code book lacks.

Such arrivals can't enter the fact. They are kept in a quarantine table that
names the lookups that failed, and move into the fact once a supplement of the
code book names their codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.audits import LOOKUPS, match_flags
from starforge.operators.facts import CodeDimensions, fact_immigration, matched_in_place
from starforge.schemas import ARRIVALS_COLUMNS, FACT_COLUMNS, FACT_PARTITION_COLUMNS, FACT_SCHEMA
from starforge.session import remove_own_path
from starforge.sinks.journal import Replacement, finish_pending, journal_path, replace_together, stage
from starforge.sinks.parquet import read_fact, write_fact_partitioned


def judge_codes(staged: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Staged arrivals with ``failed_lookups``: the lookups without a match, comma-joined, empty if all match."""
    flagged = match_flags(staged.select(*ARRIVALS_COLUMNS), dims)
    failed = [F.when(~F.col(f"matched_{lookup}"), F.lit(lookup)) for lookup, _, _ in LOOKUPS]
    return flagged.select(*ARRIVALS_COLUMNS, F.concat_ws(",", *failed).alias("failed_lookups"))


def load_with_quarantine(staged: DataFrame, dims: CodeDimensions, fact_path: str, quarantine_path: str, dealt: bool = False) -> None:
    """Write matching arrivals as the fact and all others to the quarantine, replacing earlier content.

    ``dealt`` says that ``staged`` comes from ``stage_by_folder``; its rows then need no other shuffle.
    """
    # Judged once for both tables. The files keep the rows of a folder together.
    judged_path = stage(judge_codes(staged, dims), "judged-arrivals")
    judged = staged.sparkSession.read.parquet(judged_path)
    fact = fact_immigration(judged.where("failed_lookups = ''"), dims)
    write_fact_partitioned(fact, fact_path, dealt and matched_in_place(dims))
    judged.where("failed_lookups <> ''").write.mode("overwrite").parquet(quarantine_path)
    remove_own_path(staged.sparkSession, judged_path)


def replay_quarantine(spark: SparkSession, fact_path: str, quarantine_path: str, dims: CodeDimensions) -> DataFrame:
    """Match quarantined arrivals again and move those that now match into the written fact.

    Both tables change together: a run that is stopped either did nothing or
    is finished by the next one, so no arrival is lost or doubled. Only
    partitions that receive rows are rewritten. Returns the quarantine as it
    is afterwards, with its reasons brought up to date.
    """
    journal = journal_path(fact_path)
    finish_pending(spark, journal)
    quarantine = spark.read.parquet(quarantine_path)
    judged_path = stage(judge_codes(quarantine, dims), "judged-arrivals")
    judged = spark.read.schema(quarantine.schema).parquet(judged_path)
    recovered_path = stage(fact_immigration(judged.where("failed_lookups = ''"), dims).select(*FACT_COLUMNS), "recovered-rows")
    recovered = spark.read.schema(FACT_SCHEMA).parquet(recovered_path)
    # One row per folder of the table, so the fact needn't be shuffled to find them.
    touched = F.broadcast(recovered.select(F.struct(*FACT_PARTITION_COLUMNS).alias("_touched")).distinct())
    present = read_fact(spark, fact_path)
    joined = present.join(touched, F.struct(*[present[c] for c in FACT_PARTITION_COLUMNS]).eqNullSafe(F.col("_touched")), "left_semi")
    changes = [
        Replacement(fact_path, stage(joined.unionByName(recovered), "fact-partitions"), FACT_PARTITION_COLUMNS),
        Replacement(quarantine_path, stage(judged.where("failed_lookups <> ''"), "quarantine")),
    ]
    replace_together(spark, journal, changes)
    for path in (judged_path, recovered_path):
        remove_own_path(spark, path)
    return spark.read.schema(quarantine.schema).parquet(quarantine_path)
