"""Mixing sources to target weights.

Every document gets a random key by hashing its id. Ordering a source by that
key is a random order that any rerun repeats; equal-width ranges of the key
hold about equally many documents, so a huge source is sorted in many small
pieces. Prefix sums of word counts over the ranges, then inside each range,
give each document its place in its source, and the source is cut where its
budget ends. A budget above the source's size repeats whole epochs first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import free_name, read_table, stored

# Sources in code-point order take these weights in turn.
WEIGHTS = (5.0, 2.0, 1.0)
# A source is repeated at most this often.
MAX_EPOCHS = 3
# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget per source: (source, source_size, target), one row per source of ``sizes``.

    The total of all sizes is shared by weight. A source stops at
    ``max_epochs`` times its size and the excess goes to the others by
    weight, until none is above; that fixed point is one common level, found
    here with running sums over the sources ordered by where they stop.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = totals.withColumn("weight", pick).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    capped = capped.withColumn("stops_at", F.col("cap") / F.col("weight"))
    by_stop = Window.orderBy("stops_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    levels = capped.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "level"))
    levels = levels.withColumn("common", F.min(fits).over(everything)["level"])
    # Rounding can leave the last source a hair above its stop; then every source is at its stop.
    target = F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def source_cuts(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where to cut each source: (source, source_size, target, epochs, cut).

    ``sizes`` holds (id, source, size, key) and must be a stored table. All
    documents are taken ``epochs`` times; those whose (key, id) does not
    exceed ``cut`` once more. The document at the budget's end is taken if
    that brings the source nearer to its target.
    """
    bits = min(16, max(0, math.ceil(math.log2(max(sizes.count(), 1) / 512))))
    keyed = sizes.withColumn("part", F.shiftright("key", 63 - bits) if bits else F.lit(0).cast("long"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(source_targets(sizes, weights, max_epochs).withColumn("epochs", epochs), "source-targets")

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
        .alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .selectExpr("p.source AS part_source", "part AS source_part", "start", "target - epochs * source_size AS rest")
    )
    inside = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        keyed.withColumn("until", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("source_part")))
        .filter(F.col("start") + F.col("until") - F.col("size") / 2 < F.col("rest"))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.max(F.struct("key", "id")).alias("cut"))
    )
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"), "source-cuts")


def random_key(id_column: str):
    """A fixed random key of 63 bits for a document id."""
    return F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(2**63 - 1))


def document_sizes(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(id, source, size, key) per document, written once; a null text has size 0."""
    words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD))
    return stored(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.cast("long").alias("size"),
            random_key(id_column).alias("key"),
        ),
        "document-sizes",
    )


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """What the mix takes of every document.

    Returns one row per document: the id column, size (words), source_size,
    target (the word budget of its source), taken (words taken, repeats
    counted) and copies (how often the mix holds it). Null sources form one
    source, ordered last; null texts have size 0. Rows that repeat an id are
    taken or left together. An empty table gives an empty result.
    """
    sizes = document_sizes(docs, id_column, text_column, source_column)
    cuts = source_cuts(sizes, weights, max_epochs).withColumnRenamed("source", "cut_source")
    extra = F.when(F.struct("key", "id") <= F.col("cut"), 1).otherwise(0)
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * (F.col("epochs") + extra)).alias("taken"), (F.col("epochs") + extra).alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """The mixed corpus: documents of ``mixing_plan`` as often as it takes them, all columns kept."""
    cuts = source_cuts(document_sizes(docs, id_column, text_column, source_column), weights, max_epochs)
    plan = free_name(docs, "plan")
    cuts = cuts.select(F.struct("source", "epochs", "cut").alias(plan))
    place = F.struct(random_key(id_column).alias("key"), F.col(id_column).alias("id"))
    copies = F.col(plan)["epochs"] + F.when(place <= F.col(plan)["cut"], 1).otherwise(0)
    mixed = docs.join(cuts, F.col(source_column).eqNullSafe(F.col(plan)["source"]))
    return mixed.withColumn(plan, F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Word budgets of all sources and the words the mix takes from every document."""
    return mixing_plan(read_table(spark, root, "documents"))
