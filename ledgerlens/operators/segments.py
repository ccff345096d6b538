"""Groups of customers who behave alike, from their monthly balances and activity."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import customer_days, customer_months
from ledgerlens.session import ensure_checkpoint_dir, shared_dir

SEGMENTS = 4
FEATURES = ["balance", "turnover", "activity", "overdrawn"]


def behaviour(ledger: DataFrame) -> DataFrame:
    """One row per customer: mean balance, deposits and transactions a month, and share of overdrawn months.

    Amounts and counts are on a logarithmic scale, so that single large customers don't stretch it.
    """
    months = customer_months(customer_days(ledger))
    mean = F.avg(F.col("closing_balance").cast("double"))
    return months.groupBy("customer_id").agg(
        (F.signum(mean) * F.log1p(F.abs(mean))).alias("balance"),
        F.log1p(F.avg(F.col("deposit_total").cast("double"))).alias("turnover"),
        F.log1p(F.avg("txn_count")).alias("activity"),
        F.avg((F.col("min_balance") < 0).cast("double")).alias("overdrawn"))


def train(customers: DataFrame, segments: int = SEGMENTS, seed: int = 1) -> PipelineModel:
    """Fit the centres of ``segments`` groups to customers' behaviour."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=50, predictionCol="cluster")]).fit(customers)


def assign(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Customers with their segment; segments are numbered by the balance of their centres, lowest first."""
    centres = model.stages[-1].clusterCenters()
    rank = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    number = F.array(*[F.lit(rank.index(i)) for i in range(len(centres))])
    return model.transform(customers).select("customer_id", number[F.col("cluster")].alias("segment"), *FEATURES)


def agreement(first: DataFrame, second: DataFrame) -> float:
    """How far two assignments group the same customers together: 1 if always, 0 as by chance (adjusted Rand index)."""
    cells = (first.select("customer_id", F.col("segment").alias("a")).join(second.select("customer_id", F.col("segment").alias("b")), "customer_id")
             .groupBy("a", "b").count().toPandas())  # one row per pair of segments

    def pairs(counts) -> float:
        return float((counts * (counts - 1) / 2).sum())

    both, a, b = pairs(cells["count"]), pairs(cells.groupby("a")["count"].sum()), pairs(cells.groupby("b")["count"].sum())
    total = cells["count"].sum() * (cells["count"].sum() - 1) / 2
    chance = a * b / total if total else 0.0
    return 1.0 if (a + b) / 2 == chance else (both - chance) / ((a + b) / 2 - chance)


def stability(customers: DataFrame, segments: int = SEGMENTS) -> float:
    """Agreement of the segments that two separate halves of the customers lead to."""
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2))
    return agreement(*(assign(train(customers.where(half == part), segments), customers) for part in (0, 1)))


def customer_segments(ledger: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """customer_id, segment (from 0) and the behaviour that it rests on; no rows without customers."""
    ensure_checkpoint_dir(ledger.sparkSession, shared_dir(ledger.sparkSession))
    customers = behaviour(ledger).checkpoint()  # training reads them again and again
    if customers.isEmpty():
        return customers.select("customer_id", F.lit(0).alias("segment"), *FEATURES)
    return assign(train(customers, segments), customers)
