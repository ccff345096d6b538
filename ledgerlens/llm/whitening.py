"""Whitening of embeddings with distributed block matrices.

Components are laid on an integer grid, so that sums over any number of vectors are exact.
Every distinct grid vector counts once: the list of them is numbered, centred and cut into
blocks of rows.  Spark's block matrices multiply the transposed blocks by themselves, which
gives the scatter matrix; its eigenvectors are found locally, as it is only as wide as a vector;
and a second block product projects the rows on them.

Spark deals the blocks of a product over a square grid of tasks.  A matrix that is one block
wide would fill only one side of that grid, so blocks are placed over both of its sides.
"""

from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed, numbered

ROWS = 1_024  # of a block
TOGETHER = 64  # blocks that one task multiplies
COLUMNS = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def grid_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``x``, the components times ``scale`` rounded down, of vectors without null or non-finite ones."""
    values = F.col("embedding")
    return (vectors.where("size(embedding) > 0")
            .where(~F.exists(values, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
            .select("vec_id", F.transform(values, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _side(cells: int) -> int:
    return isqrt(max(cells, 1) - 1) + 1


class Blocks:
    """Numbered blocks of ``ROWS`` rows each; the last one is filled up with zeros."""

    def __init__(self, rows: DataFrame, means: np.ndarray, count: int):
        self.width, self.count = len(means), ceil(count / ROWS)

        def block(group: pd.DataFrame) -> pd.DataFrame:
            matrix = np.zeros((ROWS, len(means)))
            matrix[group["index"].to_numpy() % ROWS] = np.stack(group["x"].to_numpy()) - means
            return pd.DataFrame({"block": group["index"].iloc[:1] // ROWS, "matrix": [matrix.tobytes("F")]})

        number = F.floor(F.col("index") / ROWS)
        self.rows = checkpointed(rows.withColumn("_of", number).repartition(ceil(self.count / TOGETHER), "_of")
                                 .groupBy("_of").applyInPandas(block, "block long, matrix binary"))

    def placed(self, place: callable, high: int, wide: int) -> BlockMatrix:
        """A matrix of ``high`` by ``wide`` blocks with each block where ``place`` puts its number."""
        width = self.width
        blocks: RDD = self.rows.rdd.map(
            lambda row: (place(row["block"]), DenseMatrix(ROWS, width, np.frombuffer(row["matrix"]))))
        return BlockMatrix(blocks, ROWS, width, high * ROWS, wide * width)

    def scatter(self) -> np.ndarray:
        """The sum of all blocks' transposed products with themselves.

        Each cell of the product's grid sums up ``TOGETHER`` blocks; adding up the cells is left.
        """
        side = _side(ceil(self.count / TOGETHER))
        left = self.placed(lambda b: (b, b // TOGETHER // side), self.count, side)
        right = self.placed(lambda b: (b, b // TOGETHER % side), self.count, side)
        return left.transpose().multiply(right).blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add)

    def projected(self, onto: np.ndarray) -> DataFrame:
        """index and ``whitened``: every row multiplied by the matrix ``onto``."""
        side, context = _side(self.count), self.rows.sparkSession.sparkContext
        height, width = onto.shape
        diagonal = BlockMatrix(
            context.range(side).map(lambda i: ((i, i), DenseMatrix(height, width, onto.ravel("F")))),
            height, width, side * height, side * width)
        product = self.placed(lambda b: (b // side, b % side), side, side).multiply(diagonal)

        def rows(cell: tuple) -> list:
            (i, j), matrix = cell
            return [((i * side + j) * ROWS + at, row) for at, row in enumerate(matrix.toArray().tolist())]

        return self.rows.sparkSession.createDataFrame(product.blocks.flatMap(rows), "index long, whitened array<double>")


def _identity_error(projected: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of the projected rows differs from the identity."""
    cells = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
             for i in range(components) for j in range(i + 1)]
    return max(projected.agg(*cells).first())


def whitened_vectors(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector on the first principal components, scaled to variance 1.

    Returns a row per vector and component: vec_id; component, from 1 by falling variance; n, the
    number of distinct vectors; deviation, the exact squared distance of ``n * x`` from the sum of
    all distinct ``x``; whitened; explained, the component's share of the whole variance; and
    identity_error, how far the whitened vectors' covariance is from the identity at most.

    Vectors are of one width.  Null and empty vectors and those with null or non-finite
    components are left out.  Repeated rows are returned as often as they come, and copies do not
    weigh on the components.  Directions without variance are no components, so equal vectors or
    an empty table give no rows.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors, scale)
    listed = checkpointed(numbered(checkpointed(rows.select("x").distinct()), [], ["x"], "index"))
    sums = [tuple(row) for row in listed.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.sum("x"), F.count("*")).orderBy("at").collect()]  # one for each dimension
    if not sums:
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {COLUMNS}")
    n, totals = sums[0][2], [total for _, total, _ in sums]
    if any(count != n for _, _, count in sums):
        raise ValueError("vectors differ in width")

    blocks = Blocks(listed, np.array([total / n for total in totals]), n)
    variances, vectors_of = np.linalg.eigh(blocks.scatter() / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * len(totals) * np.finfo(float).eps]
    if not len(order):
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {COLUMNS}")
    projected = blocks.projected(vectors_of[:, order] / np.sqrt(variances[order]))
    projected = checkpointed(projected.where(F.col("index") < n))
    explained = F.array(*[F.lit(float(share)) for share in variances[order] / variances.sum()])

    def whole(number: int):
        return F.lit(str(number)).cast("decimal(38,0)")

    def summed(products):
        return F.aggregate(products, F.lit(0).cast("long"), lambda total, value: total + value)

    squares = summed(F.transform("x", lambda c: c * c))
    shared = summed(F.zip_with("x", F.array(*[F.lit(total).cast("long") for total in totals]), lambda c, total: c * total))
    deviation = whole(n * n) * squares - whole(2 * n) * shared + whole(sum(total * total for total in totals))
    known = listed.join(projected, "index").select("x", "whitened", deviation.cast("decimal(38,0)").alias("deviation"))
    return (rows.join(known, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("_at")].alias("explained"),
                    F.lit(float(_identity_error(projected, len(order)))).alias("identity_error")))
