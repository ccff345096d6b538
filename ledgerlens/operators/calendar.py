"""Calendar views of the balance: every day and every month, active or not.

A customer's end-of-day balance is a step function: it changes only on
active days.  The customer-day summary therefore gives *segments* - an
active day and the balance that holds from it up to the day before the next
active day (or up to the ledger's last day).  Day-weighted measures are sums
over the overlap of segments with months or trailing windows, so only the
dense daily snapshot itself expands rows into days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar_month_columns, grew_more_than, month_index, rounded_quotient
from ledgerlens.functions.sql import DAILY_BALANCES_CTE, LEDGER_ROWS_CTE, rounded_quotient_sql
from ledgerlens.operators.balances import customer_days, customer_months

ANNUAL_RATE = 0.06


def ledger_last_date(ledger: DataFrame, known: Column | None = None) -> Column:
    """The latest ``txn_date`` of the whole ledger as a scalar subquery, unless the caller knows it."""
    return ledger.agg(F.max("txn_date")).scalar() if known is None else known


def balance_segments(days: DataFrame, last_date: Column) -> DataFrame:
    """Per customer-day: the balance that holds on ``[seg_start, seg_end]``."""
    seg_end = F.coalesce(F.date_sub("next_date", 1), last_date)
    return days.select("customer_id", F.col("txn_date").alias("seg_start"), seg_end.alias("seg_end"),
                       "balance", "n")


def _month_start_range(first: Column, last: Column) -> Column:
    """First days of the months from ``first``'s month through ``last``'s month."""
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))


def segment_months(segments: DataFrame) -> DataFrame:
    """Segments split at month ends: one row per segment and month it touches, with ``days``."""
    per_month = segments.select("*", F.explode(_month_start_range(F.col("seg_start"), F.col("seg_end")))
                                .alias("month_start"))
    lo = F.greatest("seg_start", "month_start")
    hi = F.least("seg_end", F.last_day("month_start"))
    return per_month.select("customer_id", "balance", "seg_start",
                            F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                            (F.datediff(hi, lo) + 1).alias("days"))


def daily_balance_snapshot(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """One end-of-day balance per customer and calendar day, from the first active day to the ledger's end."""
    segments = balance_segments(customer_days(ledger), ledger_last_date(ledger, last_date))
    exploded = segments.select("customer_id", "seg_start", "balance", "n",
                               F.explode(F.sequence("seg_start", "seg_end")).alias("day"))
    txn_count = F.when(F.col("day") == F.col("seg_start"), F.col("n")).otherwise(F.lit(0)).cast("long")
    return exploded.select("customer_id", "day", "balance", txn_count.alias("txn_count"))


def closing_balance_calendar(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Closing balance for every calendar month from the customer's first active month to the ledger's last."""
    months = customer_months(customer_days(ledger)).withColumn("idx", month_index())
    last_date = ledger_last_date(ledger, last_date)
    last_idx = month_index(F.year(last_date), F.month(last_date))
    by_month = Window.partitionBy("customer_id").orderBy("idx")
    upto = F.coalesce(F.lead("idx").over(by_month) - 1, last_idx)
    spans = months.select("customer_id", "idx", "closing_balance", upto.alias("upto"))
    cal = spans.select("customer_id", "closing_balance", "idx",
                       F.explode(F.sequence("idx", "upto")).alias("m"))
    year = F.floor(F.col("m") / 12).cast("int")
    month = (F.col("m") % 12 + 1).cast("int")
    out = cal.select("customer_id", year.alias("year"), month.alias("month"), "closing_balance",
                     (F.col("m") == F.col("idx")).alias("active"))
    return out.select("customer_id", "year", "month", calendar_month_columns().alias("month_name"),
                      "closing_balance", "active")


def growth_share_per_customer(ledger: DataFrame, threshold: str = "0.05", last_date: Column | None = None) -> DataFrame:
    """Per month, the share of customers whose close grew by more than ``threshold`` over the previous month.

    Customers are counted once per calendar month; a customer-month is
    eligible when the previous calendar month has a non-zero close.
    """
    cal = closing_balance_calendar(ledger, last_date)
    by_month = Window.partitionBy("customer_id").orderBy("year", "month")
    prev = F.lag("closing_balance").over(by_month)
    with_prev = cal.select("year", "month", "month_name", "closing_balance", prev.alias("prev"))
    eligible = with_prev.where(F.col("prev").isNotNull() & (F.col("prev") != 0))
    grew = grew_more_than("closing_balance", "prev", threshold)
    agg = eligible.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(grew).alias("grew"))
    return agg.select("year", "month", "month_name", "eligible", "grew",
                      rounded_quotient(F.col("grew") * 100, F.col("eligible"), 2, 10).alias("pct"))


def trailing_30day_avg_balance(ledger: DataFrame, window_days: int = 30, last_date: Column | None = None) -> DataFrame:
    """Mean end-of-day balance over the ``window_days`` days before each calendar month starts.

    A segment ``[a, b]`` overlaps the window ``[M - 30, M - 1]`` of a month
    starting on ``M`` exactly when ``a + 1 <= M <= b + 30``, so each segment
    is paired only with those months; days before the customer's first
    active day belong to no segment and do not count.
    """
    last_date = ledger_last_date(ledger, last_date)
    segments = balance_segments(customer_days(ledger), last_date)
    after = F.date_add("seg_start", 1)
    first_m = F.when(F.dayofmonth(after) == 1, after).otherwise(F.add_months(F.trunc(after, "month"), 1))
    last_m = F.least(F.trunc(F.date_add("seg_end", window_days), "month"), F.trunc(last_date, "month"))
    bounded = segments.select("*", first_m.alias("first_m"), last_m.alias("last_m")) \
        .where(F.col("first_m") <= F.col("last_m"))
    pairs = bounded.select("customer_id", "seg_start", "seg_end", "balance",
                           F.explode(F.sequence("first_m", "last_m", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    lo = F.greatest("seg_start", F.date_sub("m", window_days))
    hi = F.least("seg_end", F.date_sub("m", 1))
    overlap = pairs.select("customer_id", "m", "balance", (F.datediff(hi, lo) + 1).alias("days")) \
        .where(F.col("days") > 0)
    agg = overlap.groupBy("customer_id", "m").agg(
        F.sum(F.col("balance").cast("decimal(38,0)") * F.col("days")).alias("balance_days"),
        F.sum("days").alias("days"))
    avg = F.col("balance_days").cast("double") / F.col("days")
    return agg.select("customer_id", F.year("m").alias("year"), F.month("m").alias("month"),
                      F.date_format("m", "MMMM").alias("month_name"), avg.alias("avg_balance_30d"))


def overdraft_days_per_month(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Per customer and calendar month: days ending below zero and the month's lowest end-of-day balance."""
    segments = balance_segments(customer_days(ledger), ledger_last_date(ledger, last_date))
    parts = segment_months(segments)
    agg = parts.groupBy("customer_id", "year", "month").agg(
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("negative_days"),
        F.min("balance").alias("min_balance"))
    return agg.where(F.col("negative_days") > 0).select(
        "customer_id", "year", "month", calendar_month_columns().alias("month_name"),
        "negative_days", "min_balance")


def daily_interest_accrual(ledger: DataFrame, annual_rate: float = ANNUAL_RATE, last_date: Column | None = None) -> DataFrame:
    """Simple interest on every day's end-of-day balance at ``annual_rate / 365``, per customer and month."""
    segments = balance_segments(customer_days(ledger), ledger_last_date(ledger, last_date))
    parts = segment_months(segments)
    agg = parts.groupBy("customer_id", "year", "month").agg(
        F.sum("days").cast("int").alias("days"),
        F.sum(F.col("balance").cast("decimal(38,0)") * F.col("days")).alias("balance_days"))
    interest = F.col("balance_days").cast("double") * F.lit(annual_rate / 365.0)
    return agg.select("customer_id", "year", "month", calendar_month_columns().alias("month_name"),
                      "days", interest.alias("interest"))


def compounded_interest_balance(ledger: DataFrame, annual_rate: float = ANNUAL_RATE, last_date: Column | None = None) -> DataFrame:
    """Balance when positive balances earn daily interest that is added back, day after day.

    Between active days the balance only compounds, so a stretch of ``k``
    days multiplies a positive balance by ``(1 + r)^k``.  The recurrence
    folds over each customer's active days (bounded by the calendar span)
    with a built-in higher-order ``aggregate``, inside the JVM.
    """
    r = annual_rate / 365.0
    days = customer_days(ledger)
    # The ledger-wide last day enters as a column: subqueries may not sit inside a lambda.
    per_customer = days.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("txn_date", F.col("net").cast("double").alias("net"))))
        .alias("days")).withColumn("last_date", ledger_last_date(ledger, last_date))
    last_date = F.col("last_date")
    growth = F.lit(1.0 + r)

    def step(acc: Column, day: Column) -> Column:
        k = F.coalesce(F.datediff(day["txn_date"], acc["prev"]), F.lit(0))
        positive = acc["b"] > 0
        grown = F.when(positive, acc["b"] * F.pow(growth, k)).otherwise(acc["b"])
        return F.struct(
            (grown + day["net"]).alias("b"),
            (acc["interest"] + grown - acc["b"]).alias("interest"),
            (acc["idays"] + F.when(positive, k).otherwise(0)).alias("idays"),
            day["txn_date"].alias("prev"))

    def finish(acc: Column) -> Column:
        k = F.datediff(last_date, acc["prev"])
        positive = acc["b"] > 0
        grown = F.when(positive, acc["b"] * F.pow(growth, k)).otherwise(acc["b"])
        return F.struct(grown.alias("final_balance"),
                        (acc["interest"] + grown - acc["b"]).alias("total_interest"),
                        (acc["idays"] + F.when(positive, k).otherwise(0)).cast("int").alias("interest_days"))

    start = F.struct(F.lit(0.0).alias("b"), F.lit(0.0).alias("interest"), F.lit(0).alias("idays"),
                     F.lit(None).cast("date").alias("prev"))
    folded = per_customer.select("customer_id", F.aggregate("days", start, step, finish).alias("r"))
    return folded.select("customer_id", "r.final_balance", "r.total_interest", "r.interest_days")


def negative_balance_episodes(ledger: DataFrame) -> DataFrame:
    """Runs of active days with a negative end-of-day balance, ended by the next non-negative day."""
    days = customer_days(ledger)
    by_date = Window.partitionBy("customer_id").orderBy("txn_date")
    negative = F.col("balance") < 0
    flagged = days.select("customer_id", "txn_date", "balance", "next_date",
                          negative.alias("neg"),
                          F.coalesce(F.lag(negative).over(by_date), F.lit(False)).alias("prev_neg"))
    starts = flagged.withColumn(
        "episode", F.sum((F.col("neg") & ~F.col("prev_neg")).cast("int"))
        .over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = starts.where("neg").groupBy("customer_id", "episode").agg(
        F.min("txn_date").alias("start_date"),
        F.max_by("next_date", "txn_date").alias("end_date"),
        F.min("balance").alias("min_balance"))
    return runs.select("customer_id", "start_date", "end_date",
                       F.datediff("end_date", "start_date").alias("days"), "min_balance")


def dormant_customers(ledger: DataFrame, idle_days: int = 30, last_date: Column | None = None) -> DataFrame:
    """Customers whose latest transaction is more than ``idle_days`` before the ledger's last day."""
    last_date = ledger_last_date(ledger, last_date)
    per_customer = customer_days(ledger).groupBy("customer_id").agg(
        F.max("txn_date").alias("last_txn_date"), F.sum("net").alias("final_balance"))
    idle = F.datediff(last_date, "last_txn_date")
    return per_customer.select("customer_id", "last_txn_date", idle.alias("days_idle"), "final_balance") \
        .where(F.col("days_idle") > idle_days)


def customer_lifetime_stats(ledger: DataFrame) -> DataFrame:
    """One profile row per customer: span, counts, credit and debit totals, final balance."""
    days = customer_days(ledger)
    return days.groupBy("customer_id").agg(
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.sum("n").alias("txn_count"),
        F.count_distinct(F.year("txn_date"), F.month("txn_date")).alias("active_months"),
        F.sum("credit_total").alias("credit_total"),
        F.sum("debit_total").alias("debit_total"),
    ).withColumn("final_balance", F.col("credit_total") - F.col("debit_total"))


def monthly_allocation_calendar(ledger: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Allocation per policy with each customer counted once per calendar month."""
    cal = closing_balance_calendar(ledger, last_date)
    by_month = Window.partitionBy("customer_id").orderBy("year", "month")
    cal = cal.withColumn("prev_close", F.lag("closing_balance").over(by_month))
    trailing = trailing_30day_avg_balance(ledger, last_date=last_date).select("customer_id", "year", "month", "avg_balance_30d")
    both = cal.join(trailing, ["customer_id", "year", "month"], "left")
    agg = both.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("prev_close").alias("prev_close_total"),
        F.sum("avg_balance_30d").alias("avg_30d_total"),
        F.sum("closing_balance").alias("close_total"))
    return agg.select("year", "month", "month_name", "customers", "prev_close_total",
                      "avg_30d_total", "close_total")


# --- reference SQL (DuckDB, source tables as views) -------------------------
# These expand every customer into every calendar day, the direct definition.

DAILY_BALANCE_SNAPSHOT_SQL = "WITH" + DAILY_BALANCES_CTE + """
SELECT customer_id, day, CAST(balance AS BIGINT) AS balance, CAST(txn_count AS BIGINT) AS txn_count FROM daily"""

CLOSING_BALANCE_CALENDAR_SQL = "WITH" + DAILY_BALANCES_CTE + """
SELECT customer_id, year, month, month_name, CAST(closing_balance AS BIGINT) AS closing_balance, active
FROM calendar_months"""

GROWTH_SHARE_PER_CUSTOMER_SQL = "WITH" + DAILY_BALANCES_CTE + """,
with_prev AS (SELECT *, lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY year, month) AS prev
              FROM calendar_months)
SELECT year, month, any_value(month_name) AS month_name, count(*) AS eligible,
       count(*) FILTER (WHERE (closing_balance - prev) * 100 > 5 * abs(prev)) AS grew,
       """ + rounded_quotient_sql("100 * count(*) FILTER (WHERE (closing_balance - prev) * 100 > 5 * abs(prev))",
                                  "count(*)", 2, 10) + """ AS pct
FROM with_prev WHERE prev IS NOT NULL AND prev <> 0 GROUP BY year, month"""

TRAILING_30DAY_AVG_BALANCE_SQL = "WITH" + DAILY_BALANCES_CTE + """
SELECT customer_id, year, month, month_name, CAST(avg_balance_30d AS DOUBLE) AS avg_balance_30d FROM trailing_avg"""

OVERDRAFT_DAYS_PER_MONTH_SQL = "WITH" + DAILY_BALANCES_CTE + """
SELECT customer_id, year, month, any_value(month_name) AS month_name,
       CAST(count(*) FILTER (WHERE balance < 0) AS INTEGER) AS negative_days, CAST(min(balance) AS BIGINT) AS min_balance
FROM daily GROUP BY customer_id, year, month HAVING count(*) FILTER (WHERE balance < 0) > 0"""

DAILY_INTEREST_ACCRUAL_SQL = "WITH" + DAILY_BALANCES_CTE + """
SELECT customer_id, year, month, any_value(month_name) AS month_name, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(balance) AS DOUBLE) * (0.06 / 365) AS interest
FROM daily GROUP BY customer_id, year, month"""

NEGATIVE_BALANCE_EPISODES_SQL = "WITH" + DAILY_BALANCES_CTE + """,
active AS (SELECT customer_id, day, balance, balance < 0 AS neg,
                  coalesce(lag(balance < 0) OVER w, false) AS prev_neg,
                  lead(day) OVER w AS next_day
           FROM daily WHERE txn_count > 0 WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
numbered AS (SELECT *, sum(CASE WHEN neg AND NOT prev_neg THEN 1 ELSE 0 END)
                           OVER (PARTITION BY customer_id ORDER BY day) AS episode FROM active)
SELECT customer_id, min(day) AS start_date,
       CASE WHEN bool_or(next_day IS NULL) THEN NULL ELSE max(next_day) END AS end_date,
       CAST(date_diff('day', min(day), CASE WHEN bool_or(next_day IS NULL) THEN NULL ELSE max(next_day) END)
            AS INTEGER) AS days,
       CAST(min(balance) AS BIGINT) AS min_balance
FROM numbered WHERE neg GROUP BY customer_id, episode"""

DORMANT_CUSTOMERS_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT customer_id, max(txn_date) AS last_txn_date,
       CAST(date_diff('day', max(txn_date), (SELECT max(txn_date) FROM ledger)) AS INTEGER) AS days_idle,
       CAST(sum(signed_amount) AS BIGINT) AS final_balance
FROM signed GROUP BY customer_id
HAVING date_diff('day', max(txn_date), (SELECT max(txn_date) FROM ledger)) > 30"""

CUSTOMER_LIFETIME_STATS_SQL = "WITH" + LEDGER_ROWS_CTE + """
SELECT customer_id, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date, count(*) AS txn_count,
       count(DISTINCT (year(txn_date), month(txn_date))) AS active_months,
       CAST(sum(CASE WHEN signed_amount > 0 THEN signed_amount ELSE 0 END) AS BIGINT) AS credit_total,
       CAST(sum(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount ELSE 0 END) AS BIGINT) AS debit_total,
       CAST(sum(signed_amount) AS BIGINT) AS final_balance
FROM signed GROUP BY customer_id"""

MONTHLY_ALLOCATION_CALENDAR_SQL = "WITH" + DAILY_BALANCES_CTE + """,
with_prev AS (SELECT *, lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY year, month) AS prev
              FROM calendar_months)
SELECT p.year, p.month, any_value(p.month_name) AS month_name, count(*) AS customers,
       CAST(sum(p.prev) AS BIGINT) AS prev_close_total, CAST(sum(t.avg_balance_30d) AS DOUBLE) AS avg_30d_total,
       CAST(sum(p.closing_balance) AS BIGINT) AS close_total
FROM with_prev p LEFT JOIN trailing_avg t USING (customer_id, year, month) GROUP BY p.year, p.month"""
