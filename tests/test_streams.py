"""Streaming jobs: a stop and restart in the middle of the arrivals loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from ledgerlens.sources.ledger import clean_ledger
from ledgerlens.sources.schemas import CUSTOMER_TRANSACTIONS
from ledgerlens.streaming import overdraft_alerts
from tests.compare import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _arrive(raw, folder, low, high):
    """Append the rows that arrived in (low, high] as one new file."""
    arrival = F.unix_micros("loaded_at")
    part = raw.where((arrival > low) & (arrival <= high))
    part.coalesce(1).write.mode("append").parquet(folder)


def _deposit(txn_id, day, arrived_after_days=1, amount=10):
    """A deposit made up for the tests, arriving at 02:00 UTC."""
    arrived = dt.datetime(day.year, day.month, day.day, 2, tzinfo=dt.timezone.utc) + dt.timedelta(arrived_after_days)
    return (txn_id, 1, day, "deposit", amount, arrived)


def _deliver(spark, folder, *rows):
    spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS).coalesce(1).write.mode("append").parquet(folder)


def test_a_busy_customers_alerts_are_found_day_by_day(spark):
    at = [dt.datetime(2020, 3, day, hour, tzinfo=dt.timezone.utc) for day, hour in ((1, 1), (1, 2), (2, 1), (2, 2))]
    rows = spark.createDataFrame(
        [(i, 7, at[i].date(), at[i], at[i].date(), amount) for i, amount in enumerate((-5, 3, 3, -2))],
        "txn_id long, customer_id long, txn_date date, loaded_at timestamp, arrival_date date, amount long")
    known = spark.createDataFrame([(7, 1)], "customer_id long, balance long")
    days = overdraft_alerts.arrival_days(rows, known)
    assert _rows(days.select("before", "after")) == _rows(spark.createDataFrame([(1, -1), (-1, 0)], "a long, b long"))
    found = overdraft_alerts.falls_below_zero(rows, days).select("txn_id", "balance").collect()
    assert [tuple(r) for r in found] == [(0, -4)]
