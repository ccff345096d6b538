"""Each customer's risk of a negative closing balance in the month to come.

Features describe a customer as of a month's end and use nothing later.  The model learns from
months whose next month is known; to judge it, it is trained up to some month and scored on the
months after, beside the guess that a balance stays on the side of zero where it is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_index
from ledgerlens.operators.calendar import closing_balance_calendar, ledger_last_date

RECENT = 3  # months
FEATURES = ["balance", "negative", "change", "recent_change", "months_covered", "negative_share", "recent_activity"]
SCORES = "customer_id bigint, year int, month int, closing_balance bigint, risk double"


def _log(amount: Column) -> Column:
    """Amounts span many orders of magnitude on both sides of zero."""
    return F.signum(amount) * F.log1p(F.abs(amount))


def month_features(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Features per customer and calendar month, and ``label``: whether the next one closes below zero.

    The label is null before a month in which the whole ledger has no transactions, as nothing can
    be learned from it, and for the ledger's last month.
    """
    by_month = Window.partitionBy("customer_id").orderBy("at")
    recent, so_far = by_month.rowsBetween(1 - RECENT, 0), by_month.rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("closing_balance").cast("double")
    months = closing_balance_calendar(ledger, last_date).withColumn("at", month_index())
    change = balance - F.coalesce(F.lag(balance).over(by_month), F.lit(0.0))
    months = months.withColumn("monthly", change)
    negative = (balance < 0).cast("double")
    spent = F.avg(F.greatest(-F.col("monthly"), F.lit(0.0))).over(so_far)
    busy = ledger.select((month_index(F.year("txn_date"), F.month("txn_date")) - 1).alias("at"), F.lit(True).alias("goes_on")).distinct()
    features = months.select(
        "customer_id", "at", "closing_balance",
        _log(balance).alias("balance"), negative.alias("negative"), _log(F.col("monthly")).alias("change"),
        _log(F.avg("monthly").over(recent)).alias("recent_change"), _log(balance / (spent + 1)).alias("months_covered"),
        F.avg(negative).over(so_far).alias("negative_share"),
        F.avg(F.col("active").cast("double")).over(recent).alias("recent_activity"),
        (F.lead("closing_balance").over(by_month) < 0).cast("double").alias("next"))
    return features.join(busy, "at", "left").withColumn("label", F.when(F.col("goes_on"), F.col("next"))).drop("goes_on", "next")


def train(months: DataFrame) -> PipelineModel:
    """Fit to the months whose label is known."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), GBTClassifier(maxIter=20, maxDepth=4, seed=1)]
    return Pipeline(stages=steps).fit(months.where("label IS NOT NULL"))


def ranking_quality(months: DataFrame, last_known: int) -> tuple[float, float]:
    """Area under the ROC curve on later months, of the model and of "as this month".

    The model is trained as if the month with index ``last_known`` were the newest one.
    """
    model = train(months.where(F.col("at") < last_known))
    later = model.transform(months.where((F.col("at") >= last_known) & F.col("label").isNotNull()))
    return tuple(BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(later) for c in ("rawPrediction", "negative"))


def overdraft_risk(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Every customer's risk for the month after the ledger's last one, and the balance it starts from.

    Without two months to learn from there are no rows.
    """
    months = month_features(ledger, last_date)
    if months.where("label IS NOT NULL").isEmpty():
        return ledger.sparkSession.createDataFrame([], SCORES)
    last_date = ledger_last_date(ledger, last_date)
    last = month_index(F.year(last_date), F.month(last_date))
    scored = train(months).transform(months.where(F.col("at") == last))
    coming = F.col("at") + 1
    return scored.select("customer_id", F.floor(coming / 12).cast("int").alias("year"), (coming % 12 + 1).cast("int").alias("month"),
                         "closing_balance", vector_to_array("probability")[1].alias("risk"))
