"""Exact search for the highest inner products, over an M-tree spread across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.metric_tree import build_pages, lifted, search
from starforge.llm.tables import read_table, stored

# Vectors in one subtree and queries that search it together; at most so many regions below the root.
SUBTREE, QUERIES, REGIONS = 4096, 1024, 1024
SCALE = 256


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) with whole-number components floor(256 x); incomplete vectors are left out."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [np.floor(SCALE * np.array(v, np.float64)).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["id", "vector"])

    # A null component makes the comparison null, and the vector is left out like one with NaN.
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
    return usable.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>")).mapInArrow(scale, "id long, vector binary")


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    out = np.zeros((len(rows), width))
    for n, row in enumerate(rows):
        out[n, : len(row)] = row
    return out


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The k highest-scoring other vectors of every query: (query_id, rank, <id column>, score).

    Components x count as floor(256 x); the score is the inner product, exact
    while it stays below 2^53. Ties go to the smaller id. Vectors that are
    null or hold a null or non-finite component take no part; shorter vectors
    count as padded with zeros. With fewer than k others, all are returned.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column), "vectors")
    many = whole.count()
    if not many:
        return whole.selectExpr("id AS query_id", "1 AS rank", f"id AS `{id_column}`", "id AS score")
    width = whole.agg(F.max(F.length("vector"))).first()[0] // 8

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.sqrt((_matrix(batch.column(0), width) ** 2).sum(axis=1)))], ["length"])

    longest = whole.select("vector").mapInArrow(lengths, "length double").agg(F.max("length")).first()[0]
    # The root: a bounded number of regions around vectors drawn by hashed id.
    drawn = whole.orderBy(F.xxhash64("id"), "id").limit(min(REGIONS, -(-many // SUBTREE))).select("vector").collect()
    centres = lifted(_matrix(pa.array([bytes(row["vector"]) for row in drawn]), width), longest)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = lifted(_matrix(batch.column("vector"), width), longest)
            away = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
            region = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(region), pa.array(np.sqrt(away[np.arange(len(region)), region]))],
                ["id", "vector", "region", "away"],
            )

    placed = stored(whole.mapInArrow(assign, "id long, vector binary, region long, away double"), "regions")
    regions = {
        row["region"]: (row["radius"], -(-row["many"] // SUBTREE))
        for row in placed.groupBy("region").agg(F.max("away").alias("radius"), F.count("*").alias("many")).collect()
    }
    splits = F.element_at(F.create_map(*[F.lit(x) for r, (_, n) in regions.items() for x in (r, n)]), F.col("region"))
    trees = placed.select("region", F.pmod(F.xxhash64("id"), splits).alias("part"), "id", "vector")
    blocks = -(-many // QUERIES)
    queries = whole.withColumnRenamed("id", id_column).filter(is_query).withColumnRenamed(id_column, "id")

    def visits(first: bool):
        """Subtrees a query must search: the nearest one, or all others that can still beat its floor."""

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _matrix(batch.column("vector"), width)
                floors = batch.column("floor").to_numpy(zero_copy_only=False)
                rows, found = [], []
                for n, point in enumerate(points):
                    away = np.sqrt(((centres - np.append(point, 0.0)) ** 2).sum(axis=1))
                    nearest = min(regions, key=lambda r: away[r])
                    reach = float(point @ point) + longest**2
                    for region, (radius, split) in regions.items():
                        least = max(away[region] - radius, 0.0)
                        beats = (reach - least**2) / 2 + 1 + 1e-9 * reach >= floors[n]
                        for part in range(split):
                            if first == (region == nearest and part == 0) and (first or beats):
                                rows.append(n)
                                found.append((region, part, away[region]))
                taken = batch.take(pa.array(rows, pa.int64()))
                region, part, away = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(region, pa.int64()), pa.array(part, pa.int64()), pa.array(away, pa.float64())],
                    ["id", "vector", "floor", "region", "part", "away"],
                )

        return visit

    def answer(asked: pa.Table, tree: pa.Table) -> pa.Table:
        """All queries of one block against one subtree."""
        found = []
        if len(asked) and len(tree):
            parent = centres[tree["region"][0].as_py()]
            pages = build_pages(tree["id"].to_numpy(), lifted(_matrix(tree["vector"], width), longest), parent)
            for own, point, floor, away in zip(
                asked["id"].to_pylist(), _matrix(asked["vector"], width), asked["floor"].to_pylist(), asked["away"].to_pylist(), strict=True
            ):
                found += [(own, score, other) for score, other in search(pages, own, point, away, longest, k, floor)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "score", "id"])

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        wanted = asked.mapInArrow(visits(first), "id long, vector binary, floor double, region long, part long, away double")
        wanted = stored(wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "visits")
        key = ["region", "part", "block"]
        # Read anew, so that Spark tells its columns from those of the queries.
        used = stored(wanted.select(*key).distinct(), "visited-subtrees")
        held = trees.join(used, ["region", "part"])
        return stored(
            wanted.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(answer, "query_id long, score long, id long"),
            "found-vectors",
        )

    near = searched(queries.withColumn("floor", F.lit(float("-inf"))), True)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    floors = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    asked = queries.join(floors, "id", "left").select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    found = near.union(searched(asked, False)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
