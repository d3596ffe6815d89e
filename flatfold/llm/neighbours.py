"""Approximate nearest neighbours by cosine, over a forest of random-projection trees.

The trees are fitted on a bounded sample: each node splits its part of the sample in halves along
the line between two of its points. Every vector of the table is then filed in one leaf of each tree.
A query looks into all trees at once. One priority queue holds the branches not taken, nearest to the
query's side first, and the leaves that it yields are searched. Within a leaf, scores are exact
cosines in double precision.

Equal vectors are filed once, with their smallest ids, so a vector that a third of the rows share
takes one place in a leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatfold.llm.storage import stored

#: The trees are fitted on this many distinct vectors at most; all vectors are filed and searched.
SAMPLE = 20_000
TREES = 12
#: Distinct vectors in a leaf, about, as long as the sample leaves SAMPLE_IN_LEAF of its own in it.
LEAF = 512
SAMPLE_IN_LEAF = 8
#: A query searches this many times the square root of the number of leaves.
EFFORT = 4.0


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth. Node n of a tree has the children 2n + 1 and 2n + 2."""

    planes: np.ndarray  # tree, node, dimension
    middles: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        found = np.empty((len(self.planes), len(vectors)), np.int64)
        for tree, (planes, middles) in enumerate(zip(self.planes, self.middles)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                above = np.einsum("ij,ij->i", planes[node], vectors) > middles[node]
                node = 2 * node + 1 + above
            found[tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def nearest_leaves(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first leaves that a queue over all trees yields, by distance to the splits on the way."""
        away = self.planes @ vector - self.middles
        inner = away.shape[1]
        queue = [(0.0, tree, 0) for tree in range(len(away))]
        found: list[int] = []
        while queue and len(found) < visits:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                split = away[tree, node]
                near = 2 * node + 1 + int(split > 0)
                heapq.heappush(queue, (max(far, abs(split)), tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + tree * (inner + 1))
        return found


def fit_forest(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Trees over unit vectors, each node splitting its share of the sample at the median."""
    random = np.random.default_rng(seed)
    planes, middles = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        parts = [np.arange(len(sample))]
        for node in range(2**depth - 1):
            own = parts[node]
            if len(own) > 1:
                one, other = random.choice(own, 2, replace=False)
                plane = sample[one] - sample[other]
                length = np.linalg.norm(plane)
                planes[tree, node] = plane / length if length else random.normal(size=len(plane)) / len(plane) ** 0.5
            along = sample[own] @ planes[tree, node]
            middles[tree, node] = np.median(along) if len(own) else 0.0
            above = along > middles[tree, node]
            parts += [own[~above], own[above]]
    return Forest(planes, middles, depth)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, trees: int = TREES, effort: float = EFFORT, leaf: int = LEAF) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` (vec_id, embedding) where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id. A vector that is null
    or zero, or has a null or non-finite component, takes no part; nor does one whose length differs
    from the most frequent one. Rows that repeat an id and a vector count once. With fewer than
    ``k`` candidates all are returned; an empty table gives no rows.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_usable(F.col("embedding")))
    most = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = usable.where(F.size("embedding") == (most["length"] if most else 0)).where("vec_id is not null")
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = rows.withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1)
    classes = stored(first_ids.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    asked = stored(rows.where(queries).distinct().join(classes, "embedding").select("vec_id", F.col("ids")[0].alias("class_id"), "embedding"), "queries")

    n_classes = classes.count()
    drawn = classes.orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sample = _unit(np.stack(drawn)) if len(drawn) else np.zeros((0, 1))
    depth = max(0, int(np.log2(max(1.0, min(n_classes / leaf, len(sample) / SAMPLE_IN_LEAF)))))
    visits = int(np.ceil(effort * (trees * 2**depth) ** 0.5))
    forest = vectors.sparkSession.sparkContext.broadcast(fit_forest(sample, depth, trees))

    def array_of(column: pa.Array) -> np.ndarray:
        return np.stack([np.asarray(x, np.float64) for x in column.to_numpy(zero_copy_only=False)])

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for leaves in forest.value.leaves(_unit(array_of(batch.column(1)))):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves), batch.column(0), batch.column(1)], names=["leaf", "class_id", "embedding"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [forest.value.nearest_leaves(vector, visits) for vector in _unit(array_of(batch.column(1)))]
                row = np.repeat(np.arange(batch.num_rows), [len(own) for own in leaves])
                columns = [pa.array(np.concatenate(leaves).astype(np.int64)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=["leaf", "query_class", "embedding"])

    def best_in_leaf(members: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        if members.empty or probes.empty:
            return pd.DataFrame({"query_class": [], "found": []})
        there, ids = np.stack(members["embedding"]), members["class_id"].to_numpy()
        lengths = np.sqrt((there * there).sum(axis=1))
        found = []
        for vector in probes["embedding"]:
            score = (there * vector).sum(axis=1) / (lengths * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids, -score))[: k + 1]
            found.append([{"score": -s, "class_id": i} for s, i in zip(score[best].tolist(), ids[best].tolist())])
        return pd.DataFrame({"query_class": probes["query_class"].to_numpy(), "found": found})

    members = classes.select(F.col("ids")[0].alias("class_id"), "embedding").mapInArrow(filed, "leaf long, class_id long, embedding array<double>")
    distinct = asked.select("class_id", "embedding").distinct()
    probes = distinct.mapInArrow(probed, "leaf long, query_class long, embedding array<double>")
    in_leaves = members.groupBy("leaf").cogroup(probes.groupBy("leaf")).applyInPandas(
        best_in_leaf, "query_class long, found array<struct<score: double, class_id: long>>"
    )
    found = in_leaves.groupBy("query_class").agg(F.flatten(F.collect_list("found")).alias("found"))
    # Scores are negated, so the natural order of the structs is the nearest first.
    best = found.select("query_class", F.explode(F.slice(F.sort_array(F.array_distinct("found")), 1, k + 1)).alias("hit"))
    ids = best.join(classes.select(F.col("ids")[0].alias("hit_class"), "ids"), F.col("hit.class_id") == F.col("hit_class"))
    hits = ids.select("query_class", F.explode("ids").alias("vec_id"), (-F.col("hit.score")).alias("score"))
    per_class = hits.groupBy("query_class").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("hits"))
    answered = asked.select(F.col("vec_id").alias("query_id"), "class_id").join(per_class, F.col("class_id") == F.col("query_class"))
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
