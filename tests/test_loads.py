"""Load jobs: restartable incremental loading, idempotent reruns and month-wise overwrite."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.operators import balances
from ledgerlens.plans import jobs, loads
from ledgerlens.session import dataset_path
from ledgerlens.sources import ledger as ledger_source
from ledgerlens.sources.ledger import clean_ledger
from ledgerlens.sources.tables import read_customer_transactions
from tests.compare import normalized
from tests.conftest import data_root


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def test_summary_rerun_replaces_only_rewritten_months(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/summary"
    ledger = clean_ledger(read_customer_transactions(spark, small_dir))
    summary = balances.customer_month_summary(ledger)
    loads.write_customer_month_summary(summary, path, buckets=4)
    full = _rows(loads.read_customer_month_summary(spark, path))
    # Rewriting one month leaves every other month as it was.
    one_month = summary.where((F.col("year") == 2020) & (F.col("month") == 3))
    loads.write_customer_month_summary(one_month, path, buckets=4)
    assert _rows(loads.read_customer_month_summary(spark, path)) == full
    assert len(os.listdir(path)) >= 2


def test_rows_that_arrive_later_the_same_day_are_loaded(spark, scratch_dir):
    # Made-up arrivals: the table grows between two runs on one day.
    morning = dt.datetime(2020, 3, 2, 2, tzinfo=dt.timezone.utc)
    rows = [(i, 10, dt.date(2020, 3, 1), "deposit", 5, morning + dt.timedelta(hours=i)) for i in range(3)]
    schema = read_customer_transactions(spark, _odd_dir()).schema
    folder = f"{scratch_dir}/table"
    spark.createDataFrame(rows[:1], schema).write.parquet(f"{folder}/customer_transactions.parquet")
    assert loads.incremental_ledger_load(spark, folder).count() == 1
    spark.createDataFrame(rows[1:], schema).write.mode("append").parquet(f"{folder}/customer_transactions.parquet")
    assert sorted(r.txn_id for r in loads.incremental_ledger_load(spark, folder).collect()) == [0, 1, 2]


def test_allocation_report_is_written(spark, small_dir):
    report = loads.data_allocation_options(spark, small_dir)
    months = [(r.year, r.month) for r in report.collect()]
    assert months == sorted(months) and months
    written = spark.read.parquet(dataset_path(spark, small_dir, "data_allocation_options"))
    assert _rows(written) == _rows(report)


def test_report_run_writes_every_report(spark, small_dir, scratch_dir):
    index = {r.report: r for r in loads.ledger_report_run(spark, small_dir, f"{scratch_dir}/run").collect()}
    assert set(index) == {*loads.STAY_REPORTS, *loads.REGION_REPORTS, *loads.LEDGER_REPORTS, *loads.ATTRIBUTION_REPORTS,
                          "regional_monthly_interest"}
    for name, report in index.items():
        written = spark.read.parquet(report.path)
        assert report.row_count == written.count(), name
        job = getattr(jobs, name, None) or getattr(loads, name)
        if not name.startswith("approx"):
            assert _rows(written) == _rows(job(spark, small_dir)), name


def test_tasks_that_find_copies_stay_small_in_a_large_ledger(spark, monkeypatch):
    ids = spark.range(40_000).select(
        F.col("id").alias("txn_id"), F.lit(1).cast("long").alias("customer_id"), F.lit("2020-01-01").cast("date").alias("txn_date"),
        F.lit("deposit").alias("txn_type"), F.lit(1).cast("long").alias("txn_amount"), F.lit("2020-01-02").cast("timestamp").alias("loaded_at"))
    monkeypatch.setattr(ledger_source, "ROWS_PER_TASK", 500)
    ledger = ledger_source.clean_ledger(ids.unionByName(ids))
    per_task = ledger.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 1000 and per_task[1] == 40_000
