"""Jobs: every analysis bound to a data folder.

Each function takes a session and the folder holding the source tables
(``regions``, ``customer_nodes``, ``customer_transactions`` as Parquet) and
returns the analysis as a lazy DataFrame.  Ledger analyses run on the clean
ledger and assignment analyses on the clean stays, both derived here from
the raw tables exactly as the load jobs derive them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlens.operators import (
    activity,
    ageing,
    allocation,
    assignments,
    balances,
    calendar,
    interest,
    monthly,
    movements,
    quality,
    regional,
    risk,
    segments,
    statements,
    storage,
)
from ledgerlens.sources.ledger import quarantined_rows, read_deliveries, read_ledger
from ledgerlens.sources.stays import clean_stays, quarantined_stays, read_delivered_stays, read_stays
from ledgerlens.sources.tables import (
    read_customer_nodes,
    read_customer_transactions,
    read_mobile_customer_nodes,
    read_regions,
)


def last_date(spark: SparkSession, source_dir: str) -> Column:
    """The ledger's latest date, found without removing repeated deliveries."""
    return calendar.ledger_last_date(read_deliveries(spark, source_dir))


# --- node assignments -------------------------------------------------------

def unique_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.unique_nodes(read_delivered_stays(spark, source_dir))


def nodes_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.nodes_per_region(read_delivered_stays(spark, source_dir), read_regions(spark, source_dir))


def customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.customers_per_region(read_delivered_stays(spark, source_dir), read_regions(spark, source_dir))


def closed_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.closed_assignments(read_stays(spark, source_dir))


def assignment_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.assignment_durations(read_stays(spark, source_dir))


def avg_assignment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.avg_assignment_days(read_stays(spark, source_dir))


def avg_end_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.avg_end_year(read_stays(spark, source_dir))


def impute_open_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.impute_open_end_dates(read_stays(spark, source_dir))


def avg_assignment_days_imputed(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.avg_assignment_days_imputed(read_stays(spark, source_dir))


def duration_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.duration_percent_rank(read_stays(spark, source_dir))


def duration_median_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.duration_median_by_region(read_stays(spark, source_dir), read_regions(spark, source_dir))


def duration_p80_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.duration_p80_by_region(read_stays(spark, source_dir), read_regions(spark, source_dir))


def duration_p95_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.duration_p95_by_region(read_stays(spark, source_dir), read_regions(spark, source_dir))


def region_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.region_duration_stats(read_stays(spark, source_dir))


def approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.approx_duration_percentiles(read_stays(spark, source_dir))


def current_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.current_assignment(read_stays(spark, source_dir))


def node_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.node_transition_counts(read_stays(spark, source_dir))


def customer_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.customer_tenure(read_stays(spark, source_dir))


def assignment_history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.assignment_history_check(read_stays(spark, source_dir))


def node_occupancy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.node_occupancy_daily(read_stays(spark, source_dir))


def region_lookup_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignments.region_lookup_check(read_stays(spark, source_dir), read_regions(spark, source_dir))


# --- ledger activity ----------------------------------------------------------

def txn_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.txn_type_counts(read_ledger(spark, source_dir))


def monthly_type_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_type_amounts(read_ledger(spark, source_dir))


def avg_deposit_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.avg_deposit_amount(read_ledger(spark, source_dir))


def customer_deposit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.customer_deposit_totals(read_ledger(spark, source_dir))


def avg_deposits_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.avg_deposits_per_customer(read_ledger(spark, source_dir))


def depositor_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.depositor_count(read_deliveries(spark, source_dir))


def deposit_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.deposit_count(read_ledger(spark, source_dir))


def deposit_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.deposit_total(read_ledger(spark, source_dir))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.customer_count(read_deliveries(spark, source_dir))


def monthly_repeat_depositors(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_repeat_depositors(read_ledger(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_active_customers(read_ledger(spark, source_dir))


def distinct_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.distinct_months(read_deliveries(spark, source_dir))


# --- balances -----------------------------------------------------------------

def signed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.signed_transactions(read_ledger(spark, source_dir))


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.running_balance(read_ledger(spark, source_dir))


def transaction_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.transaction_gaps(read_ledger(spark, source_dir))


def monthly_closing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.monthly_closing_balance(read_ledger(spark, source_dir))


def monthly_balance_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.monthly_balance_growth(read_ledger(spark, source_dir))


def balance_growth_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.balance_growth_share(read_ledger(spark, source_dir))


def previous_month_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.previous_month_balance(read_ledger(spark, source_dir))


def cumulative_balance_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.cumulative_balance_stats(read_ledger(spark, source_dir))


def previous_month_avg_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances.previous_month_avg_balance(read_ledger(spark, source_dir))


# --- allocation and interest ----------------------------------------------------

def allocation_previous_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.allocation_previous_close(read_ledger(spark, source_dir))


def allocation_previous_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.allocation_previous_average(read_ledger(spark, source_dir))


def allocation_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.allocation_running_balance(read_ledger(spark, source_dir))


def balance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest.balance_days(read_ledger(spark, source_dir))


def average_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest.average_daily_balance(read_ledger(spark, source_dir))


def customer_month_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest.customer_month_interest(read_ledger(spark, source_dir))


def monthly_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest.monthly_interest(read_ledger(spark, source_dir))


# --- calendars ------------------------------------------------------------------

def daily_balance_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.daily_balance_snapshot(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def closing_balance_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.closing_balance_calendar(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def growth_share_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.growth_share_per_customer(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def trailing_30day_avg_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.trailing_30day_avg_balance(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def overdraft_days_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.overdraft_days_per_month(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def daily_interest_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.daily_interest_accrual(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def compounded_interest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.compounded_interest_balance(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def negative_balance_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.negative_balance_episodes(read_ledger(spark, source_dir))


def dormant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.dormant_customers(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def customer_lifetime_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.customer_lifetime_stats(read_ledger(spark, source_dir))


def monthly_allocation_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.monthly_allocation_calendar(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


# --- monthly distributions, rankings and trends -------------------------------------

def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.approx_monthly_customers(read_deliveries(spark, source_dir))


def approx_closing_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.approx_closing_balance_quantiles(read_ledger(spark, source_dir))


def closing_balance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.closing_balance_percentiles(read_ledger(spark, source_dir))


def top_depositors_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.top_depositors_per_month(read_ledger(spark, source_dir))


def activity_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.activity_cohort_retention(read_ledger(spark, source_dir))


def month_over_month_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.month_over_month_deposits(read_ledger(spark, source_dir))


# --- data quality -------------------------------------------------------------------

def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(read_customer_transactions(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_ledger(spark, source_dir))


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.amount_outliers(read_ledger(spark, source_dir))


def heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.heavy_customers(read_ledger(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quarantine_summary(quarantined_rows(read_customer_transactions(spark, source_dir)),
                                      quarantined_stays(read_customer_nodes(spark, source_dir)))


# --- regional attribution -------------------------------------------------------------

def txn_region_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.txn_region_attribution(read_ledger(spark, source_dir), read_stays(spark, source_dir),
                                           last_date=last_date(spark, source_dir))


def regional_closing_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.regional_closing_balances(read_ledger(spark, source_dir), read_stays(spark, source_dir),
                                              last_date=last_date(spark, source_dir))


def regional_monthly_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.regional_monthly_interest(read_ledger(spark, source_dir), read_stays(spark, source_dir),
                                              read_regions(spark, source_dir), last_date=last_date(spark, source_dir))


# --- planning and corrections -----------------------------------------------------------

def node_storage_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.node_storage_peaks(read_ledger(spark, source_dir), read_stays(spark, source_dir),
                                      last_date=last_date(spark, source_dir))


def region_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.region_transfer_flows(clean_stays(read_mobile_customer_nodes(spark, source_dir)))


def reallocation_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.reallocation_survival(read_stays(spark, source_dir))


def month_end_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return statements.month_end_restatements(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def deposit_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return ageing.deposit_ageing(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def customer_month_interest_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest.customer_month_interest_calendar(read_ledger(spark, source_dir), last_date=last_date(spark, source_dir))


def overdraft_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.overdraft_risk(read_ledger(spark, source_dir), last_date(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.customer_segments(read_ledger(spark, source_dir))
