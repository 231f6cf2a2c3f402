"""A manifest of a dataset as Merkle trees, one per group of rows and one over the groups.

Rows become leaf digests, runs of three neighbours become their parents until
one digest is left per group, and the groups' digests are joined likewise. A
row's proof lists the digests beside its way up, so anyone holding the row and
the root can tell whether the row changed.

Levels are built with windows: the digest of a node stands on the row of its
first leaf, so lag and lead columns with one fixed offset per level reach its
siblings, and rows of first children hash the parents. A window never holds
more than the leaves of one block. Blocks become the leaves of the next pass,
so that a group holding most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored

# Nodes hashed together, and levels built in one pass.
RUN, LEVELS = 3, 5
STEP = "struct<before: string, after: string>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of column values: ``-`` for null, otherwise the byte count, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) within the group and the group's ``size``.

    Rows are dealt out by range, numbered within each range, and moved up by
    the counts of the ranges before, so no group is sorted in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, group, *order).withColumn("part", F.spark_partition_id()), "ranged-leaves")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group, "part").agg(F.count("*").alias("rows")).select(
        group, "part",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
        F.sum("rows").over(Window.partitionBy(group)).alias("size"),
    )
    inside = Window.partitionBy(group, "part").orderBy(*order)
    ranked = ranged.withColumn("number", F.row_number().over(inside) - 1).join(counts, [group, "part"])
    return ranked.withColumn("place", F.col("first") + F.col("number")).drop("part", "number", "first")


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Build up to ``levels`` levels over ``nodes`` (tree, place, size, node).

    Adds ``block``, ``steps`` (the siblings on a node's way up, null above the
    root) and ``top``, on the first row of each block its highest digest.
    """
    rows = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.expr(f"place div {RUN**levels}")).withColumn("top", F.col("node"))
    for level in range(levels):
        apart = RUN**level
        near = {f"{name}_{n}": move("top", n * apart).over(rows) for n in range(1, RUN) for name, move in (("lag", F.lag), ("lead", F.lead))}
        slot = F.expr(f"place div {apart} % {RUN}")
        sibling = lambda name, needed: F.when(needed, F.coalesce(F.col(name), F.lit(""))).otherwise("")
        before = F.concat(*[sibling(f"lag_{n}", slot >= n) for n in range(RUN - 1, 0, -1)])
        after = F.concat(*[sibling(f"lead_{n}", slot < RUN - n) for n in range(1, RUN)])
        # Rows holding a node of this level, which exists while the tree has several nodes below it.
        holds = (F.col("size") > apart) & (F.col("place") % apart == 0)
        nodes = (
            nodes.withColumns(near)
            .withColumns({"before": before, "after": after})
            .withColumn(f"step_{level}", F.when(holds, F.struct("before", "after")))
            .withColumn("top", F.when(~holds, F.col("top")).when(slot == 0, F.sha2(F.concat("top", "after"), 256)))
            .drop(*near, "before", "after")
        )
    # The step of a row's ancestor stands on the ancestor's first leaf, the nearest row so far that has one.
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.last(f"step_{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    return nodes.withColumn("steps", F.array(*steps)).drop(*[f"step_{level}" for level in range(levels)])


def climb_to_roots(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All passes over the trees of ``leaves``, from the leaves up, and the roots (tree, root)."""
    block, passes = RUN**levels, [climb(leaves, levels)]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > block:
        firsts = passes[-1].filter(f"place % {block} = 0")
        size = F.expr(f"(size + {block - 1}) div {block}")
        above = firsts.select("tree", F.col("block").alias("place"), size.alias("size"), F.col("top").alias("node"))
        passes.append(climb(stored(above, "tree-blocks"), levels))
        largest = -(-largest // block)
    return passes, passes[-1].filter("place = 0").select("tree", F.col("top").alias("root"))


def descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their path, continued by that of their tree in ``above`` (tree, path, subroot, root).

    Joins go down block by block, so no key has more rows than a block.
    """
    keys = ["tree"]
    for nodes in reversed(passes):
        steps = F.filter("steps", lambda step: step.isNotNull())
        joined = nodes.join(above.withColumnRenamed("path", "upper"), keys)
        leaves = joined.withColumn("path", F.concat(steps, "upper")).drop("upper", "steps", "top", "block")
        above = leaves.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
        keys = ["tree", "block"]
    return leaves


def build_manifest(
    docs: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source",
    extra: dict[str, Column] | None = None, levels: int = LEVELS,
) -> DataFrame:
    """Leaf, path and roots of every row.

    ``columns`` make up a row's digest. Within a group, leaves ascend by id,
    equal ids by digest; groups ascend by their text, bytewise, null first.
    Returns one row per input row: the id column, leaf, subroot (of its
    group), root, path (siblings as (before, after) from the leaf to the root)
    and the ``extra`` columns, computed from the input. Nulls and empty texts
    are told apart. Repeated rows are leaves of their own. An empty table
    gives an empty result. ``levels`` only decides how much is built in one
    pass, not the result.
    """
    extra = extra or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(id_column).alias("id"), row_digest([F.col(c) for c in columns]).alias("node"),
        F.struct(F.lit(0).alias("none"), *[value.alias(name) for name, value in extra.items()]).alias("extra"),
    )
    passes, subroots = climb_to_roots(stored(numbered(leaves, "tree", ["id", "node"]), "leaves"), levels)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    upper_passes, root = climb_to_roots(stored(numbered(groups, "tree", ["name"]), "groups"), levels)
    nothing = F.array().cast(f"array<{STEP}>").alias("path")
    above = descend(upper_passes, root.select("tree", nothing, F.col("root").alias("subroot"), "root"))
    above = stored(above.select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot"), "root"), "group-paths")
    return descend(passes, above).select(
        F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root", "path", *[F.col("extra")[name].alias(name) for name in extra],
    )


def tampering_found(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still holds after line ends vanish from half of the texts."""
    docs = read_table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = build_manifest(docs, columns, extra={"seen": row_digest([*[F.col(c) for c in columns[:-1]], changed])})
    folded = found.withColumn("folded_root", fold(F.col("seen"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
