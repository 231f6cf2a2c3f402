"""Approximate aggregates and sampling over the fact.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge partially on every partition, so their cost grows with the
data only through the scan, and a hot group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.analytics import stay_days

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Copies of one repeated row that a single task numbers when sampling.
SAMPLE_CHUNK = 1 << 20


def approx_distinct_admissions(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct admission numbers per delivery month."""
    return fact.groupBy("entry_year", "entry_month").agg(
        F.approx_count_distinct("admission_number", rsd).cast("bigint").alias("travelers")
    )


def approx_stay_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact stay counts with approximate median and 90th percentile per visa code."""
    q = F.percentile_approx("stay_days", [0.5, 0.9], accuracy)
    return (
        stay_days(fact)
        .groupBy("visa_type_code")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select(
            "visa_type_code",
            "stays",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def approx_top_ports(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``share`` of all fact rows, with their counts.

    Port codes come from a bounded code book, so per-port counts are exact
    and cheap: each partition sends one partial count per port to the
    shuffle. The total comes from the same aggregated rows.
    """
    counts = fact.groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("arrivals") >= F.col("_total") * share).select(
        "port_code", "arrivals"
    )


def _uniform(*cols) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from a hash of ``cols``."""
    mask = (1 << 53) - 1
    return (F.xxhash64(*cols).bitwiseAND(F.lit(mask))).cast("double") / float(1 << 53)


def stratified_sample_by_port(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every fact row kept independently with probability ``fraction``.

    An independent draw per row is the same fraction within every port, so
    the sample is stratified by port without knowing the ports. Draws come
    from a hash of the row, the seed and the row's occurrence number among
    equal rows, so the same seed and input give the same rows however the
    data is partitioned, and repeated rows are drawn independently.
    """
    cols = fact.columns
    n = F.col("_copies")
    groups = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Ordinary rows: number their copies in place.
    small = groups.where(n <= SAMPLE_CHUNK).withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    # A row repeated very many times is cut into chunks that are spread over
    # tasks before their copies are numbered, so no task draws them all.
    chunk = F.col("_chunk").cast("bigint")
    big = (
        groups.where(n > SAMPLE_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / SAMPLE_CHUNK).cast("int"))))
        .repartition("_chunk", *cols)
        .withColumn(
            "_copy",
            F.explode(F.sequence(chunk * SAMPLE_CHUNK + 1, F.least((chunk + 1) * SAMPLE_CHUNK, n))),
        )
        .drop("_chunk")
    )
    copies = small.unionByName(big)
    draw = _uniform(*[F.col(c) for c in cols], F.col("_copy"), F.lit(seed))
    return copies.where(draw < fraction).select(*cols)
