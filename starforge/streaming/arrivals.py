"""Structured Streaming jobs over arrival files as they land.

Both jobs read a folder of arrival Parquet files as a file stream with the
declared schema, keep their progress and state in a checkpoint, and can be
stopped and restarted at any point: the checkpoint records which files each
micro-batch took, and the sinks are idempotent per batch (a replayed batch
overwrites its own output) or transactional (the Parquet file sink's log),
so no row is lost or counted twice.

Neither job uses a watermark: a record arriving months late must still
update its day or be de-duplicated against earlier copies. The daily count
keeps one state row per (port, day), which the calendar and the code book
bound. The fact stream keeps no state: the keys of rows seen before lie in
files by delivery month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import sas_date
from starforge.operators.cleansing import dedupe_rows
from starforge.operators.facts import FOLDER_COLUMNS, CodeDimensions, deal_arrivals, fact_immigration, matched_in_place, staged_columns
from starforge.operators.joins import BROADCAST_ROW_LIMIT, broadcast_bounded
from starforge.schemas import ARRIVALS_COLUMNS, ARRIVALS_SCHEMA, FACT_PARTITION_COLUMNS, FACT_SCHEMA
from starforge.session import remove_own_path, scratch_path
from starforge.sinks.journal import stage
from starforge.sinks.parquet import ROWS_PER_FILE, checked_fact, deal_by_partition

# Keys of arrival rows that earlier batches held.
SEEN_SCHEMA = "row_key binary, batch_id long, month long"
# Files per micro-batch: bounds the work and the state changes of one batch.
DEFAULT_FILES_PER_TRIGGER = 200


def arrival_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival Parquet files under ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def daily_port_counts(arrivals: DataFrame) -> DataFrame:
    """Arrival records per (port_code, arrival_date), repeats included."""
    rows = arrivals.select(F.col("i94port").alias("port_code"), sas_date("arrdate").alias("arrival_date"))
    return (
        rows.where(F.col("port_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("port_code", "arrival_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def start_daily_arrivals_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily count stream.

    Each micro-batch emits the counts it changed (update mode), written to
    ``output/batch_id=N`` with overwrite, so a replayed batch replaces its
    own folder. ``read_daily_arrivals`` assembles the current counts.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    counts = daily_port_counts(arrival_file_stream(spark, source, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Current count per (port_code, arrival_date): the value of its latest batch."""
    updates = spark.read.schema("port_code string, arrival_date date, arrivals bigint, batch_id bigint").parquet(output)
    return updates.groupBy("port_code", "arrival_date").agg(F.max_by("arrivals", "batch_id").alias("arrivals"))


def short_key(key: Column) -> Column:
    """16 bytes of a row's SHA-256 given as hexadecimal text; keys that are short already stay.

    Older checkpoints hold whole texts, which are shortened as they are read.
    """
    return F.when(F.octet_length(key) == 64, F.substring(F.unhex(key.cast("string")), 1, 16)).otherwise(key)


def start_incremental_fact_stream(
    spark: SparkSession,
    source: str,
    dims: CodeDimensions,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Add the fact rows of newly landed arrival files to a partitioned fact.

    Equal rows share their delivery month, so repeats across batches are
    found by looking up each batch's rows among the row keys already seen in
    its months, kept in ``<checkpoint>-seen`` by month and batch; no state
    stays in memory. The code lists are static.

    Each batch's fact rows go to partitions ``entry_year/entry_month/
    port_code/batch_id=N`` with dynamic overwrite and its row keys to a folder
    of their own, so a replayed batch replaces exactly what it wrote before;
    ``read_fact`` reads the table and drops the batch level.
    """
    rows = staged_columns(arrival_file_stream(spark, source, max_files_per_trigger))
    seen_path = f"{checkpoint.rstrip('/')}-seen"
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    month = F.expr("coalesce(try_cast(i94yr * 100 + i94mon AS BIGINT), -1) AS month")
    row_key = short_key(F.sha2(F.to_json(F.struct(*ARRIVALS_COLUMNS), {"ignoreNullFields": "false"}), 256).cast("binary")).alias("row_key")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, staging = batch.sparkSession, [scratch_path(spark, "stream-batch")]
        # The one shuffle of whole rows. The files keep the rows of a fact folder together.
        dedupe_rows(deal_arrivals(batch, FOLDER_COLUMNS)).select(*ARRIVALS_COLUMNS, month, row_key).write.parquet(staging[0])
        staged = session.read.parquet(staging[0])
        new_rows, in_place = staged, matched_in_place(dims)
        if batch_id:
            months = [r["month"] for r in staged.select("month").distinct().collect()]
            seen = session.read.schema(SEEN_SCHEMA).parquet(seen_path)
            seen = seen.where(F.col("month").isin(months) & (F.col("batch_id") < batch_id)).select(short_key(F.col("row_key")).alias("row_key"))
            # Only keys are shuffled to find the rows seen before; unless there are very many, the others stay where they are.
            staging.append(stage(staged.select("row_key").join(seen, "row_key", "left_semi"), "stream-repeats"))
            repeats = session.read.parquet(staging[-1])
            many = repeats.count()
            in_place = in_place and many <= BROADCAST_ROW_LIMIT
            new_rows = staged.join(broadcast_bounded(repeats, many), "row_key", "left_anti")
        fact = fact_immigration(new_rows.select(*ARRIVALS_COLUMNS), dims)
        if in_place:
            fact = checked_fact(fact)
        else:
            staging.append(stage(fact, "stream-fact"))
            fact = deal_by_partition(session.read.schema(FACT_SCHEMA).parquet(staging[-1]))
        writer = fact.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*FACT_PARTITION_COLUMNS, "batch_id").parquet(output)
        keys = new_rows.select("row_key", "month", F.lit(batch_id).cast("long").alias("batch_id"))
        spread = 1 + staged.count() // ROWS_PER_FILE
        writer = keys.repartition(tasks, "month", F.pmod(F.xxhash64("row_key"), F.lit(spread))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", "month").parquet(seen_path)
        for path in staging:
            remove_own_path(session, path)

    writer = rows.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
