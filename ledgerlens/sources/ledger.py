"""Validation, deduplication and quarantine of the raw ledger extract.

The raw extract may deliver a transaction more than once (identical copies
sharing one ``txn_id``), carries types in mixed case, and has rows without a
date, type or amount, or with a negative amount.  Every ledger analysis works
on the *clean ledger*: valid rows, one per ``txn_id``, ``txn_type`` lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.sql import CLEAN_LEDGER_CTE
from ledgerlens.sources.schemas import LEDGER_COLUMNS
from ledgerlens.sources.tables import read_customer_transactions

# Quarantine reasons, in the order the checks are applied; a row gets the first that fails.
REJECT_REASONS = ("null_date", "null_type", "null_amount", "negative_amount")

# Rows whose ids one task holds in memory to find copies: about 250 MB.
ROWS_PER_TASK = 500_000


def reject_reason() -> Column:
    """The first failing validity check of a ledger row, or NULL for a valid row."""
    return (F.when(F.col("txn_date").isNull(), F.lit("null_date"))
            .when(F.col("txn_type").isNull(), F.lit("null_type"))
            .when(F.col("txn_amount").isNull(), F.lit("null_amount"))
            .when(F.col("txn_amount") < 0, F.lit("negative_amount")))


def is_valid() -> Column:
    """Validity as a conjunction of simple predicates, so it reaches the Parquet scan."""
    return (F.col("txn_date").isNotNull() & F.col("txn_type").isNotNull()
            & F.col("txn_amount").isNotNull() & (F.col("txn_amount") >= 0))


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Valid rows with ``txn_type`` lower-cased, repeated deliveries included.

    Enough for what copies cannot change, such as a maximum or distinct values.
    """
    return raw.where(is_valid()).withColumn("txn_type", F.lower("txn_type")).select(*LEDGER_COLUMNS)


def dealt_by_id(rows: DataFrame, count: int) -> DataFrame:
    """Rows with those of a ``txn_id`` together, at most about ``ROWS_PER_TASK`` of ``count`` in a task.

    Spark sizes tasks by compressed bytes.  Ledger rows compress so well that the ids of one task
    would take gigabytes, so a large ledger gets a number of tasks that follows its rows.
    """
    tasks = -(-count // ROWS_PER_TASK)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition("txn_id")
    return rows.repartition(tasks, "txn_id")


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Valid rows, one per ``txn_id``, with ``txn_type`` lower-cased.

    Copies of a ``txn_id`` are identical, so keeping any one is exact.  With
    ``txn_type`` among the keys, Spark deduplicates by hashing instead of
    sorting, and filters on the type reach the scan.  The ids spread a heavy
    customer's rows evenly over all tasks; as few rows are copies, they are
    dealt out before any are dropped.
    """
    return dealt_by_id(valid_deliveries(raw), raw.count()).dropDuplicates(["txn_id", "txn_type"])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Invalid rows, once per ``txn_id``, with the reason they were rejected."""
    return (raw.where(~is_valid())
            .dropDuplicates(["txn_id"])
            .select(*LEDGER_COLUMNS, reject_reason().alias("reason")))


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean ledger of a data folder, computed lazily from the raw extract."""
    return clean_ledger(read_customer_transactions(spark, source_dir))


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid rows of a data folder as delivered, see :func:`valid_deliveries`."""
    return valid_deliveries(read_customer_transactions(spark, source_dir))


def write_clean_ledger(raw: DataFrame, ledger_path: str, quarantine_path: str) -> None:
    """Write the clean ledger and its quarantine.

    Both writes overwrite their folder, so rerunning on the same input leaves
    the same tables behind.
    """
    clean_ledger(raw).write.mode("overwrite").parquet(ledger_path)
    quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)


def load_customer_transactions(spark: SparkSession, source_dir: str, ledger_path: str,
                               quarantine_path: str) -> DataFrame:
    """Load job: read the extract with its schema, validate, deduplicate, write.

    Returns the written clean ledger.
    """
    raw = read_customer_transactions(spark, source_dir)
    write_clean_ledger(raw, ledger_path, quarantine_path)
    return spark.read.parquet(ledger_path).select(*LEDGER_COLUMNS)


# --- reference SQL (DuckDB, source tables as views) -------------------------

LOAD_CUSTOMER_TRANSACTIONS_SQL = "WITH" + CLEAN_LEDGER_CTE + """
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at FROM ledger"""
