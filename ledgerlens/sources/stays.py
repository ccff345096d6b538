"""Cleaning of the node-assignment history (``customer_nodes``).

A stay whose ``end_date`` is earlier than its ``start_date`` is impossible and
is quarantined; exact copies of a row count once.  Stays with a NULL
``end_date``, the open-stay marker 9999-12-31 or a region unknown to the
lookup are kept; each analysis decides about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.sql import CLEAN_STAYS_CTE
from ledgerlens.sources.schemas import STAY_COLUMNS
from ledgerlens.sources.tables import read_customer_nodes


def impossible_stay() -> Column:
    return F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))


def valid_stays(raw: DataFrame) -> DataFrame:
    """Possible stays with their repeated rows, enough for distinct values."""
    return raw.where(~impossible_stay()).select(*STAY_COLUMNS)


def clean_stays(raw: DataFrame) -> DataFrame:
    """Distinct valid stays, hash-partitioned by customer.

    Partitioning by ``customer_id`` before dropping copies lets every
    per-customer window over the stays reuse this one exchange.
    """
    return valid_stays(raw).repartition("customer_id").dropDuplicates()


def quarantined_stays(raw: DataFrame) -> DataFrame:
    """Impossible stays, once per distinct row, with their reason."""
    return (raw.where(impossible_stay()).select(*STAY_COLUMNS).dropDuplicates()
            .withColumn("reason", F.lit("end_before_start")))


def read_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean stays of a data folder, computed lazily."""
    return clean_stays(read_customer_nodes(spark, source_dir))


def read_delivered_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid stays of a data folder with their repeated rows, see :func:`valid_stays`."""
    return valid_stays(read_customer_nodes(spark, source_dir))


def load_customer_nodes(spark: SparkSession, source_dir: str, stays_path: str,
                        quarantine_path: str) -> DataFrame:
    """Load job: read, quarantine impossible stays, drop copies and write; returns the table."""
    raw = read_customer_nodes(spark, source_dir)
    clean_stays(raw).write.mode("overwrite").parquet(stays_path)
    quarantined_stays(raw).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(stays_path).select(*STAY_COLUMNS)


# --- reference SQL (DuckDB, source tables as views) -------------------------

LOAD_CUSTOMER_NODES_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT customer_id, region_id, node_id, start_date, end_date FROM stays"""
