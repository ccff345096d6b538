"""One alert each time a customer's balance, as known at that moment, falls below zero.

The state is one number per customer, the balance of all rows that have arrived.  Rows of a batch
are taken in the order of their arrival, so the alerts are the same however arrivals are cut into
batches, as long as no batch holds rows that arrived before those of an earlier one.  An alert is
written once and never withdrawn.

A batch is first added up per customer and arrival day, which gives the balance that each day
starts with; only the rows of one day are then put in order together.  So a very busy customer's
rows are spread over as many tasks as there are days, however long a history is waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import signed_amount
from ledgerlens.operators.quality import utc_date
from ledgerlens.streaming.ledger_streams import read_ledger_stream, start_query
from ledgerlens.streaming.log import KeyedLog

ALERTS = "txn_id bigint, customer_id bigint, txn_date date, loaded_at timestamp, balance bigint"
CUSTOMER_DAY = ["customer_id", "arrival_date"]


def alerts_log(path: str) -> KeyedLog:
    return KeyedLog(path, ["txn_id"], ALERTS, snapshot_every=0)


def known_balances_log(path: str) -> KeyedLog:
    return KeyedLog(path, ["customer_id"], "customer_id bigint, balance bigint")


def arrival_days(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Per customer and arrival day, the balance known before and after it; ``known`` is the one before all ``rows``."""
    days = rows.groupBy(*CUSTOMER_DAY).agg(F.sum("amount").alias("net"))
    so_far = Window.partitionBy("customer_id").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.coalesce("balance", F.lit(0)) + F.sum("net").over(so_far)
    return (days.join(known, "customer_id", "left").withColumn("after", after)
            .select(*CUSTOMER_DAY, (F.col("after") - F.col("net")).alias("before"), "after"))


def falls_below_zero(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows that take their customer's known balance from zero or more to below zero."""
    in_order = (Window.partitionBy(*CUSTOMER_DAY).orderBy("loaded_at", "txn_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balances = rows.join(days, CUSTOMER_DAY).withColumn("balance", F.col("before") + F.sum("amount").over(in_order))
    return (balances.where((F.col("balance") < 0) & (F.col("balance") - F.col("amount") >= 0))
            .select("txn_id", "customer_id", "txn_date", "loaded_at", "balance"))


def start_overdraft_alerts(spark: SparkSession, ledger_path: str, alerts_path: str, balances_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the clean ledger into the table of alerts."""
    found, known = alerts_log(alerts_path), known_balances_log(balances_path)

    def store(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        days = arrival_days(rows, known.current(session, batch_id - 1))
        found.write(falls_below_zero(rows, days), batch_id)
        known.write(days.groupBy("customer_id").agg(F.max_by("after", "arrival_date").alias("balance")), batch_id)

    rows = read_ledger_stream(spark, ledger_path).select(
        "txn_id", "customer_id", "txn_date", "loaded_at", utc_date("loaded_at").alias("arrival_date"),
        signed_amount().alias("amount"))
    return start_query(rows, checkpoint, available_now, batch_writer=store)


def alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return alerts_log(alerts_path).current(spark)
