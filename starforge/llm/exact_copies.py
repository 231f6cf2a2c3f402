"""Exact de-duplication with a heavy-hitter split.

A text copied millions of times would send all its rows to one shuffle task.
A Misra-Gries summary (``freqItems``) finds every digest frequent enough to
matter, an exact count verifies them, and the few winners are broadcast so
their copies are settled on the map side. All other digests occur too rarely
to be skewed and go through an ordinary shuffle. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import free_name, read_table, stored

# A digest on more than this share of all rows is settled on the map side; the
# summary and the broadcast hold at most 1 / SUPPORT digests whatever the input.
SUPPORT = 1e-3


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Digests above ``support`` with their verified copy count and the row that stays.

    ``digests`` holds (digest, id, tag), the tag being unique per row. Returns
    at most ``1 / support`` rows: digest, group_size, winner (id, tag).
    """
    # As text, since the summary tells binary values apart even when they are equal.
    summary = digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
    candidates = summary.select(F.explode(F.transform("digest_freqItems", F.unhex)).alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "tag")).alias("winner"))
        .filter("group_size > 1")
    )


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", support: float = SUPPORT) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when identical; a null text counts as empty. The row with
    the largest id stays (a null id is smallest); among repeated rows with
    that id exactly one stays. Returns one row per input row: the id column,
    keep_id, group_size, kept and text_sha256 (lowercase hex). Other input
    columns are ignored. An empty table gives an empty result.
    """
    digests = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("tag"),
        ),
        "text-digests",
    )
    winners = stored(frequent_digests(digests, support), "frequent-digests")
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (
        digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("winner", F.max(F.struct("id", "tag")).over(group))
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("tag") == F.col("winner.tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", support: float = SUPPORT) -> DataFrame:
    """The documents without exact copies of another, all columns kept.

    Follows ``mark_exact_copies``: the largest id of each text stays. Copies
    of frequent texts are removed before the shuffle.
    """
    digest, rank = free_name(docs, "digest"), free_name(docs, "rank")
    text = F.coalesce(F.col(text_column), F.lit(""))
    tagged = docs.withColumn(digest, F.unhex(F.sha2(text, 256)))
    plain = stored(tagged.select(F.col(digest).alias("digest"), F.col(id_column).alias("id"), F.lit(0).alias("tag")), "text-digests")
    stay = free_name(tagged, "stay")
    winners = stored(frequent_digests(plain, support), "frequent-digests").select(
        F.col("digest").alias(digest), F.struct(F.col("winner.id").alias("id")).alias(stay)
    )
    left = tagged.join(F.broadcast(winners), digest, "left").filter(
        F.col(stay).isNull() | F.col(stay)["id"].eqNullSafe(F.col(id_column))
    )
    order = Window.partitionBy(digest).orderBy(F.col(id_column).desc_nulls_last(), F.xxhash64(*[F.col(c) for c in docs.columns]))
    return left.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) == 1).select(*docs.columns)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, the group's size and the text's SHA-256."""
    return mark_exact_copies(read_table(spark, root, "documents"))
