"""Whitening of embeddings with distributed block matrices.

The centred vectors are the rows of a matrix that Spark holds in blocks. Its transpose times itself is
the scatter of all rows, a square of the dimension, whose eigenvectors are found locally. The same blocks
times the whitening matrix project every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.storage import stored

COMPONENTS = 8
#: Vectors are worked on as whole numbers: this many steps to one, moved by SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Numbers in one block, and blocks that one task multiplies.
BLOCK, BLOCKS_IN_TASK = 1 << 16, 32
_EXACT = "decimal(38,0)"


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors of a covariance, one in each column, by falling variance."""

    axes: np.ndarray
    variances: np.ndarray
    total: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def _numbered(vectors: DataFrame) -> DataFrame:
    """(row, vec_id, x): usable vectors as whole numbers, stored, with row numbers from 0 without gaps."""
    entry = F.col("embedding").cast("array<double>")
    sized = vectors.select(F.col("vec_id").cast("long"), entry.alias("embedding")).where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    most = sized.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    whole = F.transform("embedding", lambda c: F.floor(c * STEPS) + SHIFT)
    rows = sized.where(F.size("embedding") == (most["length"] if most else 0)).select("vec_id", whole.alias("x"))
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "whole-vectors")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    # One number for each task that stored the rows.
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["count"] for r in sizes)]).tolist()))
    if not starts:
        return rows.select(F.col("id").alias("row"), "vec_id", "x")
    start = F.create_map([F.lit(value).cast("long") for pair in starts.items() for value in pair])[part.cast("long")]
    return rows.select((start + place).alias("row"), "vec_id", "x")


def _product(one: BlockMatrix, other: BlockMatrix, splits: int) -> BlockMatrix:
    """``one`` times ``other``, with the dimension that they share cut in ``splits``, each for one task."""
    product = one._java_matrix_wrapper.call("multiply", other._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, one.rowsPerBlock, other.colsPerBlock)


def principal_components(centred: BlockMatrix) -> Components:
    """The components of the covariance of the rows, without those that have no variance beyond rounding."""
    n, width = centred.numRows(), centred.numCols()
    splits = 1 + n // (centred.rowsPerBlock * BLOCKS_IN_TASK)
    covariance = _product(centred.transpose(), centred, splits).toLocalMatrix().toArray() / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    real = variances > variances[0] * width * np.finfo(float).eps
    return Components(axes[:, real], variances[real], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of each row of ``vectors`` (vec_id, embedding), and its distance from the mean.

    Returns vec_id, component (from 1), n (rows used), deviation (the exact sum of squares of n times the
    row less the sum of all rows, in whole numbers), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of the result is from the identity, at most).

    Rows without a vector, with a null or non-finite entry or another length than most are left out;
    repeated rows count each. Components without variance can't be whitened and give no rows, so equal
    vectors alone, or none, give an empty result.
    """
    spark = vectors.sparkSession
    rows = _numbered(vectors)
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n = rows.count()
    if not n:
        return spark.createDataFrame([], result)
    summed = rows.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum")).orderBy("place").collect()
    sums, width = [r["sum"] for r in summed], len(summed)
    # The whole part of the mean is taken off in whole numbers, so that centring loses nothing.
    middle = F.array([F.lit(total // n).cast("long") for total in sums])
    rest = F.array([F.lit(total % n / n) for total in sums])
    apart = F.zip_with(F.zip_with("x", middle, lambda x, m: (x - m).cast("double")), rest, lambda x, r: x - r)

    centred = rows.select("row", array_to_vector(apart).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width)
    # Read by the scatter's two sides and by the projection.
    blocks = matrix.toBlockMatrix(max(1, BLOCK // width), width).persist(StorageLevel.DISK_ONLY)
    found = principal_components(blocks)
    kept = min(components, len(found.variances))
    if not kept:
        return spark.createDataFrame([], result)
    scaled = found.axes[:, :kept] / np.sqrt(found.variances[:kept])
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, scaled.ravel("F").tolist()))], 1), width, kept)
    projected = blocks.multiply(whitening).toIndexedRowMatrix()
    placed = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    white = stored(placed.select(F.col("index").alias("row"), vector_to_array("vector").alias("white")), "whitened-rows")
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)

    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    spread = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for (i, j), value in zip(pairs, spread))

    exact = F.zip_with("x", F.array([F.lit(total).cast("long") for total in sums]), lambda x, total: (x.cast(_EXACT) * n - total).cast(_EXACT))
    squares = F.aggregate(exact, F.lit(0).cast(_EXACT), lambda total, x: (total + x * x).cast(_EXACT))
    explained = F.array([F.lit(float(share)) for share in found.variances[:kept] / found.total])
    return rows.select("row", "vec_id", squares.alias("deviation")).join(white, "row").select(
        "vec_id", "deviation", F.posexplode("white").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding; deviation is null beyond the range of a long."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
