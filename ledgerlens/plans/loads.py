"""Jobs that write tables: the load jobs, the customer-month summary, the reports and the full report run.

Every written table lives below the session's shared folder
(``spark.checkpoint.dir``), in a folder of its own per data folder, so that
reruns overwrite their own output and never touch anything else.  Each job
returns the table it wrote, read back from storage, so the lineage of what
it returns is one Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    activity,
    ageing,
    allocation,
    assignments,
    balances,
    calendar,
    distinct_customers,
    interest,
    monthly,
    movements,
    quality,
    regional,
    reports,
    statements,
    storage,
)
from ledgerlens.session import dataset_path
from ledgerlens.sources import incremental, published
from ledgerlens.sources import ledger as ledger_source
from ledgerlens.sources import stays as stay_source
from ledgerlens.sources.ledger import read_ledger
from ledgerlens.sources.stays import read_stays
from ledgerlens.sources.tables import read_customer_transactions, read_regions

SUMMARY_COLUMNS = ["customer_id", "year", "month", "txn_count", "deposit_count", "deposit_total",
                   "first_balance", "closing_balance", "min_balance", "max_balance"]


# --- load jobs ----------------------------------------------------------------

def load_customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean ledger and its quarantine; returns the clean ledger."""
    return ledger_source.load_customer_transactions(
        spark, source_dir, dataset_path(spark, source_dir, "ledger"),
        dataset_path(spark, source_dir, "ledger_quarantine"))


def load_customer_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean stays and the quarantined impossible stays; returns the clean stays."""
    return stay_source.load_customer_nodes(
        spark, source_dir, dataset_path(spark, source_dir, "stays"),
        dataset_path(spark, source_dir, "stays_quarantine"))


def incremental_ledger_load(spark: SparkSession, source_dir: str, cutoffs: list[int] | None = None,
                            cutoffs_per_job: int = 1000) -> DataFrame:
    """Load the ledger batch by batch of arrival, resuming after the last committed cutoff.

    ``cutoffs`` are microseconds since the epoch (UTC); by default every
    midnight covering the arrivals, of which the last stays open for what else
    arrives that day.  Returns the ledger table as loaded up to the last cutoff.
    """
    raw = read_customer_transactions(spark, source_dir)
    whole_days = cutoffs is None
    cutoffs = incremental.default_cutoffs(raw) if cutoffs is None else cutoffs
    ledger_path = dataset_path(spark, source_dir, "incremental", "ledger")
    incremental.load_batches(spark, raw, cutoffs, ledger_path,
                             dataset_path(spark, source_dir, "incremental", "quarantine"),
                             dataset_path(spark, source_dir, "incremental", "commits"),
                             cutoffs_per_job=cutoffs_per_job, last_stays_open=whole_days)
    return incremental.read_loaded_ledger(spark, ledger_path)


# --- customer-month summary ---------------------------------------------------

def write_customer_month_summary(summary: DataFrame, path: str, buckets: int = 32) -> None:
    """Write the summary partitioned by year and month, replacing only the months it holds.

    Rows are spread over ``buckets`` tasks per month by customer, so a month
    is written by several tasks in files of similar size, and one task never
    writes every month.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets))
    (summary.repartition("year", "month", bucket).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))


def read_customer_month_summary(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    return table.select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c) for c in SUMMARY_COLUMNS])


def customer_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize one row per customer and active month, the base of the monthly reports."""
    path = dataset_path(spark, source_dir, "customer_month_summary")
    write_customer_month_summary(balances.customer_month_summary(read_ledger(spark, source_dir)), path)
    return read_customer_month_summary(spark, path)


# --- tables that later sessions read ---------------------------------------------

def ledger_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the clean ledger and account for every delivered row per arrival day."""
    raw, root = read_customer_transactions(spark, source_dir), dataset_path(spark, source_dir, "published")
    published.publish_ledger(spark, raw, root)
    totals = published.control_totals(raw, published.published_ledger(spark, root), published.published_quarantine(spark, root))
    written = _write_report(spark, totals, dataset_path(spark, source_dir, "ledger_control_totals"))
    published.check_totals(written)
    return written


def customer_month_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write account statements partitioned by month, so that one month is read alone."""
    path = dataset_path(spark, source_dir, "customer_month_statements")
    rows = statements.customer_month_statements(read_ledger(spark, source_dir))
    (rows.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def daily_customer_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one sketch of the active customers per day; any range of days is answered from them."""
    summaries = distinct_customers.daily_summaries(read_ledger(spark, source_dir))
    return _write_report(spark, summaries, dataset_path(spark, source_dir, "daily_customer_summaries"))


def rolling_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers in the 30 days up to each day, from stored summaries."""
    return distinct_customers.rolling_distinct_customers(daily_customer_summaries(spark, source_dir))


# --- reports --------------------------------------------------------------------

def _write_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def region_assignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The node-assignment report, one row per region name, largest first."""
    report = reports.region_assignment_report(read_stays(spark, source_dir), read_regions(spark, source_dir))
    written = _write_report(spark, report.coalesce(1), dataset_path(spark, source_dir, "region_assignment_report"))
    return written.orderBy(F.desc("customer_count"), "region_name")


def ledger_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction report in one row."""
    report = reports.ledger_summary_report(read_ledger(spark, source_dir))
    return _write_report(spark, report, dataset_path(spark, source_dir, "ledger_summary_report"))


def data_allocation_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data needed per month under each balance policy, and the interest, in calendar order."""
    report = allocation.data_allocation_options(read_ledger(spark, source_dir))
    written = _write_report(spark, report.coalesce(1), dataset_path(spark, source_dir, "data_allocation_options"))
    return written.orderBy("year", "month")


# --- the full report run --------------------------------------------------------

StayReport = Callable[[DataFrame], DataFrame]
RegionReport = Callable[[DataFrame, DataFrame], DataFrame]
LedgerReport = Callable[[DataFrame], DataFrame]

# Reports over the clean stays alone.
STAY_REPORTS: dict[str, StayReport] = {
    "unique_nodes": assignments.unique_nodes,
    "closed_assignments": assignments.closed_assignments,
    "assignment_durations": assignments.assignment_durations,
    "avg_assignment_days": assignments.avg_assignment_days,
    "avg_end_year": assignments.avg_end_year,
    "impute_open_end_dates": assignments.impute_open_end_dates,
    "avg_assignment_days_imputed": assignments.avg_assignment_days_imputed,
    "duration_percent_rank": assignments.duration_percent_rank,
    "region_duration_stats": assignments.region_duration_stats,
    "current_assignment": assignments.current_assignment,
    "node_transition_counts": assignments.node_transition_counts,
    "customer_tenure": assignments.customer_tenure,
    "approx_duration_percentiles": assignments.approx_duration_percentiles,
    "assignment_history_check": assignments.assignment_history_check,
    "node_occupancy_daily": assignments.node_occupancy_daily,
    "reallocation_survival": movements.reallocation_survival,
}

# Reports over the clean stays and the region lookup.
REGION_REPORTS: dict[str, RegionReport] = {
    "nodes_per_region": assignments.nodes_per_region,
    "customers_per_region": assignments.customers_per_region,
    "duration_median_by_region": assignments.duration_median_by_region,
    "duration_p80_by_region": assignments.duration_p80_by_region,
    "duration_p95_by_region": assignments.duration_p95_by_region,
    "region_assignment_report": reports.region_assignment_report,
    "region_lookup_check": assignments.region_lookup_check,
}

# Reports over the clean ledger: activity, balances, allocation, interest, calendars and distributions.
LEDGER_REPORTS: dict[str, LedgerReport] = {
    "txn_type_counts": activity.txn_type_counts,
    "monthly_type_amounts": activity.monthly_type_amounts,
    "avg_deposit_amount": activity.avg_deposit_amount,
    "customer_deposit_totals": activity.customer_deposit_totals,
    "avg_deposits_per_customer": activity.avg_deposits_per_customer,
    "depositor_count": activity.depositor_count,
    "deposit_count": activity.deposit_count,
    "deposit_total": activity.deposit_total,
    "customer_count": activity.customer_count,
    "monthly_repeat_depositors": activity.monthly_repeat_depositors,
    "monthly_active_customers": activity.monthly_active_customers,
    "distinct_months": activity.distinct_months,
    "signed_transactions": balances.signed_transactions,
    "running_balance": balances.running_balance,
    "transaction_gaps": balances.transaction_gaps,
    "monthly_closing_balance": balances.monthly_closing_balance,
    "monthly_balance_growth": balances.monthly_balance_growth,
    "balance_growth_share": balances.balance_growth_share,
    "previous_month_balance": balances.previous_month_balance,
    "cumulative_balance_stats": balances.cumulative_balance_stats,
    "previous_month_avg_balance": balances.previous_month_avg_balance,
    "allocation_previous_close": allocation.allocation_previous_close,
    "allocation_previous_average": allocation.allocation_previous_average,
    "allocation_running_balance": allocation.allocation_running_balance,
    "data_allocation_options": allocation.data_allocation_options,
    "balance_days": interest.balance_days,
    "average_daily_balance": interest.average_daily_balance,
    "customer_month_interest": interest.customer_month_interest,
    "monthly_interest": interest.monthly_interest,
    "daily_interest_accrual": calendar.daily_interest_accrual,
    "compounded_interest_balance": calendar.compounded_interest_balance,
    "customer_month_interest_calendar": interest.customer_month_interest_calendar,
    "daily_balance_snapshot": calendar.daily_balance_snapshot,
    "closing_balance_calendar": calendar.closing_balance_calendar,
    "overdraft_days_per_month": calendar.overdraft_days_per_month,
    "negative_balance_episodes": calendar.negative_balance_episodes,
    "dormant_customers": calendar.dormant_customers,
    "customer_lifetime_stats": calendar.customer_lifetime_stats,
    "monthly_allocation_calendar": calendar.monthly_allocation_calendar,
    "growth_share_per_customer": calendar.growth_share_per_customer,
    "trailing_30day_avg_balance": calendar.trailing_30day_avg_balance,
    "closing_balance_percentiles": monthly.closing_balance_percentiles,
    "approx_closing_balance_quantiles": monthly.approx_closing_balance_quantiles,
    "approx_monthly_customers": monthly.approx_monthly_customers,
    "top_depositors_per_month": monthly.top_depositors_per_month,
    "activity_cohort_retention": monthly.activity_cohort_retention,
    "month_over_month_deposits": monthly.month_over_month_deposits,
    "month_end_restatements": statements.month_end_restatements,
    "deposit_ageing": ageing.deposit_ageing,
    "amount_outliers": quality.amount_outliers,
    "heavy_customers": quality.heavy_customers,
    "late_arrival_report": quality.late_arrival_report,
    "ledger_summary_report": reports.ledger_summary_report,
}


# Reports over the clean ledger and the clean stays.
ATTRIBUTION_REPORTS: dict[str, RegionReport] = {
    "txn_region_attribution": regional.txn_region_attribution,
    "regional_closing_balances": regional.regional_closing_balances,
    "node_storage_peaks": storage.node_storage_peaks,
}
REPORTS_AT_ONCE = 4


def ledger_report_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run every assignment, ledger, allocation and interest report and write each to its own folder.

    A report is an analysis that only reads the clean tables; load jobs, streams and models are
    none.  The clean ledger and stays are written once, and the customer-days and customer-months
    that most reports rest on are kept while the run lasts: Spark puts them in wherever a report
    derives them.  Several reports run at a time, since most leave a cluster idle.
    Returns one row per report: its name, folder and row count.
    """
    root = output_dir or dataset_path(spark, source_dir, "report_run")
    ledger = ledger_source.load_customer_transactions(spark, source_dir, f"{root}/_tables/ledger",
                                                      f"{root}/_tables/ledger_quarantine")
    stays = stay_source.load_customer_nodes(spark, source_dir, f"{root}/_tables/stays",
                                            f"{root}/_tables/stays_quarantine")
    regions = read_regions(spark, source_dir)
    shared = [balances.customer_days(ledger).persist()]
    shared.append(balances.customer_months(shared[0]).persist())
    results = {name: report(stays) for name, report in STAY_REPORTS.items()}
    results |= {name: report(stays, regions) for name, report in REGION_REPORTS.items()}
    results |= {name: report(ledger) for name, report in LEDGER_REPORTS.items()}
    results |= {name: report(ledger, stays) for name, report in ATTRIBUTION_REPORTS.items()}
    results["regional_monthly_interest"] = regional.regional_monthly_interest(ledger, stays, regions)

    def written(name: str) -> tuple[str, str, int]:
        path = f"{root}/{name}"
        results[name].write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    try:
        with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
            index = list(pool.map(written, results))
    finally:
        for table in reversed(shared):
            table.unpersist()
    return spark.createDataFrame(index, "report string, path string, row_count bigint")
