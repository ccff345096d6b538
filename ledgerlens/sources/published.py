"""The clean ledger as a published table: later sessions read its newest complete version.

A version holds the ledger and the quarantine.  It is written aside, every arrival day is
accounted for, and only then is its number committed; so readers see either the old or the new
version, and one that does not add up is never published.  Publishing the same input again
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signed_amount
from ledgerlens.functions.sql import CLEAN_LEDGER_CTE
from ledgerlens.operators.quality import utc_date
from ledgerlens.sources.ledger import write_clean_ledger
from ledgerlens.sources.schemas import CUSTOMER_TRANSACTIONS, LEDGER_COLUMNS
from ledgerlens.sources.tables import read_written

VERSIONS = "number long, folder string, delivered long, content decimal(38,0)"
REJECTED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_TRANSACTIONS.fields) + ", reason string"


class UnaccountedRows(ValueError):
    """Delivered rows of some day are neither in the ledger nor in the quarantine, or in both."""


def _newest(spark: SparkSession, root: str):
    return read_written(spark, f"{root}/versions", VERSIONS).orderBy(F.desc("number")).first()


def published_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest published ledger below ``root``."""
    return spark.read.schema(CUSTOMER_TRANSACTIONS).parquet(f"{_folder(spark, root)}/ledger")


def published_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected rows that belong to the newest published ledger, with their reasons."""
    return spark.read.schema(REJECTED).parquet(f"{_folder(spark, root)}/quarantine")


def _folder(spark: SparkSession, root: str) -> str:
    newest = _newest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no ledger is published below {root}")
    return newest["folder"]


def control_totals(raw: DataFrame, ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per arrival day: delivered, repeated, rejected and accepted rows, and what the accepted add up to.

    Repeated rows are counted from the deliveries alone, so that the parts can fail to add up.
    """
    day = utc_date("loaded_at").alias("arrival_date")
    counts = ["delivered_rows", "repeated_rows", "rejected_rows", "accepted_rows", "accepted_net"]

    def part(rows: DataFrame, **known) -> DataFrame:
        return rows.groupBy("arrival_date").agg(*(known.get(c, F.sum(F.lit(0))).cast("long").alias(c) for c in counts))

    delivered = raw.groupBy(day, "txn_id").agg(F.count(F.lit(1)).alias("n"))
    return (part(delivered, delivered_rows=F.sum("n"), repeated_rows=F.sum(F.col("n") - 1))
            .unionByName(part(quarantine.select(day), rejected_rows=F.count(F.lit(1))))
            .unionByName(part(ledger.select(day, signed_amount().alias("net")), accepted_rows=F.count(F.lit(1)), accepted_net=F.sum("net")))
            .groupBy("arrival_date").agg(*(F.sum(c).alias(c) for c in counts)))


def check_totals(totals: DataFrame) -> None:
    """Raise :class:`UnaccountedRows` if a day's parts do not add up to its delivered rows."""
    wrong = totals.where("delivered_rows != repeated_rows + rejected_rows + accepted_rows").orderBy("arrival_date").first()
    if wrong is not None:
        raise UnaccountedRows(f"{wrong['arrival_date']}: {wrong.asDict()}")


def publish_ledger(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Publish the clean ledger and quarantine of ``raw`` below ``root``, unless the newest version has them."""
    rows, content = raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*LEDGER_COLUMNS).cast("decimal(38,0)"))).first()
    newest = _newest(spark, root)
    if newest is not None and (newest["delivered"], newest["content"]) == (rows, content):
        return
    folder = f"{root}/{uuid.uuid4().hex}"
    write_clean_ledger(raw, f"{folder}/ledger", f"{folder}/quarantine")
    check_totals(control_totals(raw, spark.read.schema(CUSTOMER_TRANSACTIONS).parquet(f"{folder}/ledger"),
                                spark.read.schema(REJECTED).parquet(f"{folder}/quarantine")))
    number = 1 if newest is None else newest["number"] + 1
    spark.createDataFrame([(number, folder, rows, content)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")


# --- reference SQL (DuckDB, source tables as views) -------------------------

LEDGER_CONTROL_TOTALS_SQL = "WITH" + CLEAN_LEDGER_CTE + """,
accepted AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS n,
                    sum(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END) AS net
             FROM ledger GROUP BY ALL),
delivered AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS n, count(DISTINCT txn_id) AS ids
              FROM customer_transactions GROUP BY ALL)
SELECT arrival_date, d.n AS delivered_rows, d.n - d.ids AS repeated_rows, d.ids - coalesce(a.n, 0) AS rejected_rows,
       coalesce(a.n, 0) AS accepted_rows, CAST(coalesce(a.net, 0) AS BIGINT) AS accepted_net
FROM delivered d LEFT JOIN accepted a USING (arrival_date)"""
