"""Running balances and the customer-day / customer-month summaries.

A customer's balance is the running sum of signed amounts in date order;
all rows of one customer and day share the end-of-day value.  Instead of a
window over ledger rows (which would put a heavy customer's whole history
into one task), the ledger is first reduced to one row per customer and
active day with a partial aggregate.  Windows then run over customer-days,
whose number per customer is bounded by the calendar span, and every
monthly measure is an aggregate of customer-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    DEBIT_TYPES,
    calendar_month_columns,
    grew_more_than,
    rounded_quotient,
    signed_amount,
    truncated_quotient,
)
from ledgerlens.functions.sql import CUSTOMER_MONTHS_CTE, LEDGER_ROWS_CTE, rounded_quotient_sql

CUSTOMER_MONTH = ["customer_id", "year", "month"]
_UNBOUNDED_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)


def signed_transactions(ledger: DataFrame, debit_types: tuple[str, ...] = DEBIT_TYPES) -> DataFrame:
    """Every ledger row plus ``signed_amount``: debits negative, everything else positive."""
    return ledger.withColumn("signed_amount", signed_amount(debit_types=debit_types))


def daily_aggregates(ledger: DataFrame, debit_types: tuple[str, ...] = DEBIT_TYPES) -> DataFrame:
    """One row per customer and active day with the day's mergeable totals.

    Every column is a sum, count, min or max, so the same aggregation also
    runs as a streaming aggregation whose state is one row per customer-day.
    Columns: ``customer_id, txn_date, n, net, credit_total, debit_total,
    deposit_count, deposit_total, first_txn_id, last_txn_id``.
    """
    signed = signed_amount(debit_types=debit_types)
    is_debit = F.col("txn_type").isin(*debit_types)
    is_deposit = F.col("txn_type") == "deposit"
    return ledger.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(signed).alias("net"),
        F.sum(F.when(~is_debit, F.col("txn_amount")).otherwise(0)).alias("credit_total"),
        F.sum(F.when(is_debit, F.col("txn_amount")).otherwise(0)).alias("debit_total"),
        F.count_if(is_deposit).alias("deposit_count"),
        F.sum(F.when(is_deposit, F.col("txn_amount")).otherwise(0)).alias("deposit_total"),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
    )


def with_day_balances(daily: DataFrame) -> DataFrame:
    """Customer-day totals plus the end-of-day ``balance`` and the neighbouring active days."""
    # (customer_id, txn_date) is unique here, so a ROWS frame equals the
    # RANGE frame of an end-of-day balance and runs as a streaming sum.
    by_date = Window.partitionBy("customer_id").orderBy("txn_date")
    return daily.select(
        "*",
        F.sum("net").over(by_date.rowsBetween(*_UNBOUNDED_TO_CURRENT)).alias("balance"),
        F.lag("txn_date").over(by_date).alias("prev_date"),
        F.lead("txn_date").over(by_date).alias("next_date"),
    )


def customer_days(ledger: DataFrame, debit_types: tuple[str, ...] = DEBIT_TYPES) -> DataFrame:
    """One row per customer and active day with the end-of-day balance.

    Columns: ``customer_id, txn_date, n, net, credit_total, debit_total,
    deposit_count, deposit_total, first_txn_id, last_txn_id, balance,
    prev_date, next_date``.
    """
    return with_day_balances(daily_aggregates(ledger, debit_types))


def running_balance(ledger: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every ledger row plus the customer's end-of-day ``balance`` on its date."""
    days = customer_days(ledger) if days is None else days
    return ledger.join(days.select("customer_id", "txn_date", "balance"),
                       ["customer_id", "txn_date"]).select(*ledger.columns, "balance")


def transaction_gaps(ledger: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every ledger row plus ``days_since_prev`` and ``days_to_next``.

    Rows of a customer are ordered by ``(txn_date, txn_id)``.  Within a day
    the gaps are 0; only the day's first row looks back to the previous
    active day and only its last row looks ahead to the next one.  Both come
    from the customer-day summary, so no window runs over ledger rows.
    """
    days = customer_days(ledger) if days is None else days
    d = days.select("customer_id", "txn_date", "first_txn_id", "last_txn_id", "prev_date", "next_date")
    joined = ledger.join(d, ["customer_id", "txn_date"])
    since = F.when(F.col("txn_id") == F.col("first_txn_id"),
                   F.datediff("txn_date", "prev_date")).otherwise(F.lit(0))
    to_next = F.when(F.col("txn_id") == F.col("last_txn_id"),
                     F.datediff("next_date", "txn_date")).otherwise(F.lit(0))
    return joined.select(*ledger.columns, since.alias("days_since_prev"), to_next.alias("days_to_next"))


def customer_months(days: DataFrame) -> DataFrame:
    """One row per customer and active month, aggregated from customer-days.

    ``month_balance_days`` and ``period_days`` are the month's sums of
    ``balance * days_to_next`` and ``days_to_next`` over its ledger rows: a
    day's last row carries the gap to the next active day and the others 0;
    on the customer's last day every row is 0 except the last, which is NULL,
    so the day contributes 0 when it has several rows and NULL otherwise.
    Weighted sums are decimals so that a very busy customer cannot overflow.
    """
    gap = F.datediff("next_date", "txn_date")
    has_next = F.col("next_date").isNotNull()
    day_period = F.when(has_next, gap).when(F.col("n") > 1, F.lit(0))
    day_balance_days = F.when(has_next, F.col("balance").cast("decimal(38,0)") * gap) \
        .when(F.col("n") > 1, F.lit(0).cast("decimal(38,0)"))
    return days.groupBy("customer_id", F.year("txn_date").alias("year"),
                        F.month("txn_date").alias("month")).agg(
        F.sum("n").alias("txn_count"),
        F.sum("deposit_count").alias("deposit_count"),
        F.sum("deposit_total").alias("deposit_total"),
        F.min_by("balance", "txn_date").alias("first_balance"),
        F.max_by("balance", "txn_date").alias("closing_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        F.sum(F.col("n").cast("decimal(38,0)") * F.col("balance")).alias("balance_sum"),
        F.sum(day_balance_days).alias("month_balance_days"),
        F.sum(day_period).alias("period_days"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def month_history(months: DataFrame, daily_rate: str = "0.000164") -> DataFrame:
    """Customer-months with the values that look back over earlier months.

    Adds ``prev_closing_balance``, the cumulative ``min_balance_to_date``,
    ``max_balance_to_date`` and row-weighted ``avg_balance`` (4 places),
    ``prev_avg_balance``, ``cum_balance_days``, ``avg_daily_balance`` and the
    month's simple ``interest`` at ``daily_rate`` (2 places).  "Previous"
    means the customer's previous active month.  Unused columns are pruned
    by the optimizer, so reports can share this one definition.
    """
    by_month = Window.partitionBy("customer_id").orderBy("year", "month")
    to_date = by_month.rowsBetween(*_UNBOUNDED_TO_CURRENT)
    with_cum = months.select(
        "*",
        F.lag("closing_balance").over(by_month).alias("prev_closing_balance"),
        F.min("min_balance").over(to_date).alias("min_balance_to_date"),
        F.max("max_balance").over(to_date).alias("max_balance_to_date"),
        F.sum("balance_sum").over(to_date).alias("cum_balance_sum"),
        F.sum("txn_count").over(to_date).alias("cum_txn_count"),
        F.sum("month_balance_days").over(to_date).alias("cum_balance_days"),
    )
    with_avg = with_cum.withColumn("avg_balance", rounded_quotient("cum_balance_sum", "cum_txn_count", 4, 30))
    adb = truncated_quotient(F.col("cum_balance_days"), F.col("period_days"))
    return (with_avg
            .withColumn("prev_avg_balance", F.lag("avg_balance").over(by_month))
            .withColumn("avg_daily_balance", adb)
            .withColumn("interest", simple_interest("avg_daily_balance", "period_days", daily_rate)))


def simple_interest(balance: str, days: str, daily_rate: str) -> Column:
    """Balance x days x rate, computed exactly, rounded half away from zero to cents."""
    product = F.col(balance).cast("decimal(20,0)") * F.col(days).cast("decimal(20,0)")
    return F.round(product * F.lit(daily_rate).cast(_rate_type(daily_rate)), 2).cast("decimal(38,2)")


def _rate_type(rate: str) -> str:
    digits = rate.split(".")[1] if "." in rate else ""
    return f"decimal({max(len(digits), 1) + 1},{len(digits)})"


def ledger_month_history(ledger: DataFrame, daily_rate: str = "0.000164") -> DataFrame:
    """:func:`month_history` straight from the clean ledger."""
    return month_history(customer_months(customer_days(ledger)), daily_rate)


def _with_month_name(df: DataFrame) -> DataFrame:
    return df.withColumn("month_name", calendar_month_columns())


def monthly_closing_balance(ledger: DataFrame) -> DataFrame:
    """Closing balance of each customer for every month in which they transacted."""
    months = customer_months(customer_days(ledger))
    return (_with_month_name(months)
            .select(*CUSTOMER_MONTH, "month_name", "closing_balance")
            .orderBy(*CUSTOMER_MONTH))


def monthly_balance_growth(ledger: DataFrame) -> DataFrame:
    """Within each active month, growth from the first active day's close to the month's close."""
    months = customer_months(customer_days(ledger))
    growth = rounded_quotient(F.col("closing_balance") - F.col("first_balance"),
                              F.abs("first_balance"), 4, 30)
    return _with_month_name(months).select(*CUSTOMER_MONTH, "month_name", "first_balance",
                                           "closing_balance", growth.alias("growth"))


def balance_growth_share(ledger: DataFrame, threshold: str = "0.05") -> DataFrame:
    """Percent of ledger rows whose customer-month grew by more than ``threshold``.

    A month qualifies when its first balance is non-zero and
    ``closing - first > threshold * |first|``, compared exactly in whole numbers.
    Each ledger row weighs once, so the month's row count is the weight.
    """
    months = customer_months(customer_days(ledger))
    grew = (F.col("first_balance") != 0) & grew_more_than("closing_balance", "first_balance", threshold)
    totals = months.agg(
        F.sum(F.when(grew, F.col("txn_count")).otherwise(0)).alias("qualifying_rows"),
        F.sum("txn_count").alias("all_rows"))
    pct = rounded_quotient(F.col("qualifying_rows") * 100, F.col("all_rows"), 2, 10)
    return totals.select(pct.alias("pct"))


def previous_month_balance(ledger: DataFrame) -> DataFrame:
    """Each active customer-month with the close of the customer's previous active month."""
    hist = ledger_month_history(ledger)
    return _with_month_name(hist).select(*CUSTOMER_MONTH, "month_name", "prev_closing_balance")


def cumulative_balance_stats(ledger: DataFrame) -> DataFrame:
    """Min, row-weighted mean and max of a customer's balances up to each active month's end."""
    hist = ledger_month_history(ledger)
    return _with_month_name(hist).select(
        *CUSTOMER_MONTH, "month_name",
        F.col("min_balance_to_date").alias("min_balance"),
        "avg_balance",
        F.col("max_balance_to_date").alias("max_balance"))


def previous_month_avg_balance(ledger: DataFrame) -> DataFrame:
    """Each active customer-month with the cumulative mean balance as of the previous active month."""
    hist = ledger_month_history(ledger)
    return _with_month_name(hist).select(*CUSTOMER_MONTH, "month_name", "prev_avg_balance")


def customer_month_summary(ledger: DataFrame) -> DataFrame:
    """The shared base of the monthly reports: counts, deposits and balances per customer-month."""
    return summary_from_days(customer_days(ledger))


def summary_from_days(days: DataFrame) -> DataFrame:
    """The customer-month summary from customer-days with their balances."""
    months = customer_months(days)
    return months.select(*CUSTOMER_MONTH, "txn_count", "deposit_count", "deposit_total",
                         "first_balance", "closing_balance", "min_balance", "max_balance")


# --- reference SQL (DuckDB, source tables as views) -------------------------

SIGNED_TRANSACTIONS_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, signed_amount FROM rows"""

RUNNING_BALANCE_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, CAST(balance AS BIGINT) AS balance FROM rows"""

TRANSACTION_GAPS_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, days_since_prev, days_to_next FROM rows"""

MONTHLY_CLOSING_BALANCE_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """
SELECT customer_id, year, month, month_name, CAST(closing_balance AS BIGINT) AS closing_balance
FROM cm ORDER BY customer_id, year, month"""

MONTHLY_BALANCE_GROWTH_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """
SELECT customer_id, year, month, month_name, CAST(first_balance AS BIGINT) AS first_balance,
       CAST(closing_balance AS BIGINT) AS closing_balance,
       """ + rounded_quotient_sql("closing_balance - first_balance", "abs(first_balance)", 4, 30) + """ AS growth
FROM cm"""

BALANCE_GROWTH_SHARE_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """,
flagged AS (SELECT r.customer_id,
                   (c.first_balance <> 0 AND (c.closing_balance - c.first_balance) * 100 > 5 * abs(c.first_balance)) AS grew
            FROM rows r JOIN cm c USING (customer_id, year, month))
SELECT """ + rounded_quotient_sql("100 * count(*) FILTER (WHERE grew)", "count(*)", 2, 10) + """ AS pct FROM flagged"""

PREVIOUS_MONTH_BALANCE_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """
SELECT customer_id, year, month, month_name, CAST(prev_closing_balance AS BIGINT) AS prev_closing_balance FROM cm"""

CUMULATIVE_BALANCE_STATS_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """
SELECT customer_id, year, month, month_name, CAST(min_to_date AS BIGINT) AS min_balance, avg_balance,
       CAST(max_to_date AS BIGINT) AS max_balance FROM cm"""

PREVIOUS_MONTH_AVG_BALANCE_SQL = "WITH" + CUSTOMER_MONTHS_CTE + """
SELECT customer_id, year, month, month_name, prev_avg_balance FROM cm"""

CUSTOMER_MONTH_SUMMARY_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT customer_id, year, month, count(*) AS txn_count,
       count(*) FILTER (WHERE txn_type = 'deposit') AS deposit_count,
       CAST(coalesce(sum(txn_amount) FILTER (WHERE txn_type = 'deposit'), 0) AS BIGINT) AS deposit_total,
       CAST(arg_min(balance, txn_date) AS BIGINT) AS first_balance,
       CAST(arg_max(balance, txn_date) AS BIGINT) AS closing_balance,
       CAST(min(balance) AS BIGINT) AS min_balance, CAST(max(balance) AS BIGINT) AS max_balance
FROM rows GROUP BY customer_id, year, month"""
