"""Distinct active customers over any range of days, from one small sketch per day.

A day's sketch summarizes the set of its customers in a few kilobytes.  Sketches can be united, so
any range of days is answered from them alone, without the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%, so 5% are six of them


def daily_summaries(ledger: DataFrame) -> DataFrame:
    """day and the sketch of its customers, for every day with transactions."""
    return ledger.groupBy(F.col("txn_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def distinct_customers(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the estimated number of distinct customers from ``first`` through ``last``."""
    united = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).select(
        F.coalesce(united, F.lit(0)).cast("double").alias("approx_customers"))


def rolling_distinct_customers(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """For each calendar day, the estimate for the ``window_days`` days that end with it.

    Days are cut into blocks of ``window_days``.  A window is then the end of one block and the
    beginning of the next, so each is the union of two running ones, however long the window.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"),
                       F.lit(window_days).alias("_width"), "first")
    block = F.floor(F.datediff("day", "first") / F.col("_width"))
    dense = days.join(summaries, "day", "left").select("day", block.alias("block"), "customers")

    def running(order: Column) -> Column:
        upto = Window.partitionBy("block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.count("customers").over(upto) > 0, F.hll_union_agg("customers").over(upto))

    both = dense.select("day", running(F.asc("day")).alias("begun"), running(F.desc("day")).alias("ending"))
    # All days in one window: there is one small row per calendar day.
    earlier = F.lag("ending", window_days - 1).over(Window.orderBy("day"))
    united = both.select("day", "begun", earlier.alias("earlier"))
    estimate = F.hll_sketch_estimate(F.coalesce(F.hll_union("begun", "earlier"), "begun", "earlier"))
    return united.select("day", F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_customers"))
