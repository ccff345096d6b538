"""Approximate nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors get one more component that makes all of them equally long, so that the largest inner
product is the smallest distance; then all are rotated at random.  An index of lists around
centres, fitted on a bounded sample, holds every vector.  How many lists a query scans is
measured on that sample against brute force.  The nearest vectors of the sample also bound how
far away a query's neighbours can be.  Lists are scanned in blocks of columns: after each block
a hypothesis test on the partial distances abandons vectors that are very unlikely to stay
within the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed

SAMPLE = 20_000  # vectors that the centres are fitted on
PROBES = 300  # sample vectors whose true neighbours show how many lists a query must scan
TARGET = 0.96  # share of true neighbours in the scanned lists
BLOCK = 2_048  # most vectors or queries that are handled together
COLUMNS = 16
SLACK = 2.1  # as in the test: abandon when partial > (1 + SLACK / sqrt(columns seen)) * limit
FEW_LEFT = 0.1  # share of pairs from which down each is followed by itself, not as part of a matrix


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part: not null, finite and not all zero."""
    values = F.col("embedding")
    return (vectors.where("vec_id IS NOT NULL AND size(embedding) > 0")
            .where(~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
            .where(F.exists(values, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), values.cast("array<double>").alias("embedding"))
            .dropDuplicates(["vec_id"]))


class ListIndex:
    """Rotation and centres; says to which lists vectors belong and how far neighbours can be."""

    def __init__(self, sample_ids: np.ndarray, sample: np.ndarray, longest: float, rows: int, k: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample_ids, self.sample, self.longest, self.k = sample_ids, sample, longest, k
        width = sample.shape[1] + 1
        self.rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        points = self.turned(sample)
        lists = int(min(np.sqrt(rows), len(points) / 8, 4096)) or 1
        centres = points[random.choice(len(points), lists, replace=False)]
        for _ in range(8):
            of = self._nearest(points, centres, 1)[:, 0]
            sums = np.zeros_like(centres)
            np.add.at(sums, of, points)
            sizes = np.bincount(of, minlength=lists)[:, None]
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        self.centres = centres
        of = self.sample_lists = self._nearest(points, centres, 1)[:, 0]
        sizes = np.sort(np.bincount(of, minlength=lists))
        enough = int(np.searchsorted(sizes.cumsum(), 2 * k)) + 1  # so many lists always hold 2k vectors
        self.probed = min(lists, max(enough, self._lists_to_scan(sample, of, k)))

    def _lists_to_scan(self, sample: np.ndarray, of: np.ndarray, k: int) -> int:
        """So many of its nearest lists hold the target share of a query's true neighbours."""
        scores = sample[:PROBES] @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
        order = self._nearest(self.turned(sample[:PROBES], True), self.centres, len(self.centres))
        places = np.take_along_axis(np.argsort(order, axis=1), of[near], axis=1)
        return int(np.quantile(places, TARGET)) + 1 if places.size else 1

    def turned(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
        found = [np.zeros((0, n), dtype=np.int64)]
        for at in range(0, len(points), 4096):
            distance = (centres ** 2).sum(1) - 2 * points[at:at + 4096] @ centres.T
            found.append(np.argsort(distance, axis=1, kind="stable")[:, :n])
        return np.concatenate(found)

    def lists(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """The lists of each vector: one to be held in, several to be asked."""
        return self._nearest(self.turned(vectors, queries), self.centres, self.probed if queries else 1)

    def limits(self, query_ids: np.ndarray, queries: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """A squared distance within which each query's ``lists`` hold at least ``2 * k`` neighbours.

        Twice as many as asked for, so that enough are left should the tests abandon some of them.
        """
        found = [np.zeros(0)]
        for at in range(0, len(queries), 256):
            some = slice(at, at + 256)
            scanned = np.zeros((len(queries[some]), len(self.centres)), dtype=bool)
            np.put_along_axis(scanned, lists[some], True, axis=1)
            counts = scanned[:, self.sample_lists] & (query_ids[some, None] != self.sample_ids)
            scores = np.where(counts, queries[some] @ self.sample.T, -np.inf)
            last = min(2 * self.k, len(self.sample))
            least = np.partition(scores, -last, axis=1)[:, -last]
            least = np.where(counts.sum(1) < 2 * self.k, -np.inf, least)
            found.append(self.longest ** 2 + (queries[some] ** 2).sum(1) - 2 * least)
        return np.concatenate(found)


def _blocks(vectors: DataFrame, index: Broadcast, queries: bool) -> DataFrame:
    """list, ids and vectors of blocks of about ``BLOCK`` vectors at most; a long list has many."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["embedding"].to_numpy())
                ids, lists = batch["vec_id"].to_numpy(), index.value.lists(values, queries)
                limits = index.value.limits(ids, values, lists) if queries else np.zeros(len(ids))
                vectors = np.array([v.tobytes() for v in values], dtype=object)
                columns = {"vec_id": ids, "within": limits, "vector": vectors}
                yield pd.DataFrame({"list": lists.ravel()} | {c: np.repeat(v, lists.shape[1]) for c, v in columns.items()})

    assigned = checkpointed(vectors.mapInPandas(assign, "list long, vec_id long, within double, vector binary"))
    sizes = assigned.groupBy("list").agg(F.count("*").alias("size"))  # a row for each centre at most
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / BLOCK))
    rows = F.collect_list(F.struct("vec_id", "within", "vector"))
    return (assigned.join(F.broadcast(sizes), "list").groupBy("list", part.alias("part")).agg(rows.alias("rows"))
            .select("list", F.col("rows.vec_id").alias("ids"), F.col("rows.within").alias("within"),
                    F.col("rows.vector").alias("vectors")))


def _within(turned: np.ndarray, queries: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the queries and vectors of all pairs that no test has abandoned."""
    width = turned.shape[1]

    def kept(partial: np.ndarray, limit: np.ndarray, seen: int) -> np.ndarray:
        slack = SLACK / np.sqrt(seen) if seen < width else 1e-9
        return partial * (width / seen) <= limit * (1 + slack) ** 2

    distances, keep, seen = np.zeros((len(queries), len(turned))), np.ones((len(queries), len(turned)), dtype=bool), 0
    while seen < width and keep.mean() > FEW_LEFT:
        q, v = queries[:, seen:seen + COLUMNS], turned[:, seen:seen + COLUMNS]
        distances += (q ** 2).sum(1)[:, None] + (v ** 2).sum(1) - 2 * q @ v.T
        seen = min(seen + COLUMNS, width)
        keep &= kept(distances, limits[:, None], seen)
    asking, near = np.nonzero(keep)
    distances = distances[asking, near]
    while seen < width:
        columns = slice(seen, seen + COLUMNS)
        distances = distances + ((queries[asking, columns] - turned[near, columns]) ** 2).sum(1)
        seen = min(seen + COLUMNS, width)
        left = kept(distances, limits[asking], seen)
        asking, near, distances = asking[left], near[left], distances[left]
    return asking, near


def _scan(index: Broadcast, k: int) -> callable:
    """The ``k`` nearest found of every query in a pair of blocks."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rounding = 1e-9 * index.value.longest ** 2
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.asarray(row.ids), np.asarray(row.query_ids)
                vectors = np.frombuffer(b"".join(row.vectors)).reshape(len(ids), -1)
                queries = np.frombuffer(b"".join(row.queries)).reshape(len(query_ids), -1)
                asking, near = _within(index.value.turned(vectors), index.value.turned(queries, True),
                                          np.asarray(row.limits) + rounding)
                other = query_ids[asking] != ids[near]
                asking, near = asking[other], near[other]
                scores = np.concatenate([np.zeros(0)] + [
                    (vectors[near[at:at + 100_000]] * queries[asking[at:at + 100_000]]).sum(axis=1)
                    for at in range(0, len(near), 100_000)])
                order = np.lexsort((ids[near], -scores, asking))
                asking, near, scores = asking[order], near[order], scores[order]
                best = np.arange(len(asking)) - np.searchsorted(asking, asking) < k
                yield pd.DataFrame({"query_id": query_ids[asking[best]], "vec_id": ids[near[best]], "score": scores[best]})
    return scan


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for every query.

    Both tables hold vec_id and embedding, all of one width; a vector is never its own
    neighbour.  Null, zero and non-finite vectors take no part, and of rows with equal vec_id
    one does.  Equal scores go by vec_id.  With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    vectors, queries = checkpointed(valid_vectors(vectors)), valid_vectors(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    rows, longest = vectors.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not rows:
        return spark.createDataFrame([], schema)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    index = spark.sparkContext.broadcast(
        ListIndex(sample["vec_id"].to_numpy(), np.stack(sample["embedding"].to_numpy()), float(np.sqrt(longest)), rows, k))
    lists = _blocks(vectors, index, False).drop("within")
    asked = _blocks(queries, index, True).toDF("list", "query_ids", "limits", "queries")
    found = lists.join(asked, "list").mapInPandas(_scan(index, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
