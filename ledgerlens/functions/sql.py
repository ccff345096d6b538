"""SQL text shared by the reference queries that state results in plain SQL.

The reference queries are written for DuckDB over the three source tables
registered as views under their own names.  They compute at transaction
grain with ordinary window functions, independently of the customer-day and
customer-month algebra of the operators, and serve as tests of it.
"""

from __future__ import annotations


def rounded_quotient_sql(num: str, den: str, scale: int, precision: int = 38) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, in integers."""
    unit = 10 ** scale
    return (f"CAST(CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {unit} + abs({den})) // (2 * abs({den}))) END "
            f"AS DECIMAL(38,0)) / {unit} AS DECIMAL({precision},{scale}))")


# The clean ledger: valid rows, one per txn_id, types lower-cased.
CLEAN_LEDGER_CTE = """
ledger AS (
    SELECT txn_id, customer_id, txn_date, lower(txn_type) AS txn_type, txn_amount, loaded_at
    FROM customer_transactions
    WHERE txn_date IS NOT NULL AND txn_type IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount >= 0
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) = 1
)"""

# Ledger rows with their signed amount, end-of-day balance and gaps to the
# neighbouring rows of the customer in (txn_date, txn_id) order.
LEDGER_ROWS_CTE = CLEAN_LEDGER_CTE + """,
signed AS (
    SELECT *, CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END AS signed_amount
    FROM ledger
),
rows AS (
    SELECT *,
        sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance,
        CAST(date_diff('day', lag(txn_date) OVER w, txn_date) AS INTEGER) AS days_since_prev,
        CAST(date_diff('day', txn_date, lead(txn_date) OVER w) AS INTEGER) AS days_to_next,
        CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
        monthname(txn_date) AS month_name
    FROM signed
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date, txn_id)
)"""

# Customer-months at row grain, with the look-back values of the monthly reports.
CUSTOMER_MONTHS_CTE = LEDGER_ROWS_CTE + """,
cm_base AS (
    SELECT customer_id, year, month, any_value(month_name) AS month_name,
        count(*) AS txn_count,
        arg_min(balance, txn_date) AS first_balance,
        arg_max(balance, txn_date) AS closing_balance,
        min(balance) AS min_balance, max(balance) AS max_balance,
        sum(balance) AS balance_sum,
        sum(balance * days_to_next) AS month_balance_days,
        sum(days_to_next) AS period_days
    FROM rows GROUP BY customer_id, year, month
),
cm_cum AS (
    SELECT *,
        lag(closing_balance) OVER m AS prev_closing_balance,
        min(min_balance) OVER c AS min_to_date,
        max(max_balance) OVER c AS max_to_date,
        sum(balance_sum) OVER c AS cum_balance_sum,
        sum(txn_count) OVER c AS cum_txn_count,
        sum(month_balance_days) OVER c AS cum_balance_days
    FROM cm_base
    WINDOW m AS (PARTITION BY customer_id ORDER BY year, month),
           c AS (PARTITION BY customer_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cm_avg AS (
    SELECT *, """ + rounded_quotient_sql("cum_balance_sum", "cum_txn_count", 4, 30) + """ AS avg_balance,
        CASE WHEN period_days IS NULL OR period_days = 0 OR cum_balance_days IS NULL THEN NULL
             ELSE CAST(sign(cum_balance_days) * (abs(CAST(cum_balance_days AS HUGEINT)) // period_days) AS BIGINT)
        END AS avg_daily_balance
    FROM cm_cum
),
cm AS (
    SELECT *, lag(avg_balance) OVER (PARTITION BY customer_id ORDER BY year, month) AS prev_avg_balance,
        """ + rounded_quotient_sql("CAST(avg_daily_balance AS HUGEINT) * period_days * 164", "1000000", 2) + """ AS interest
    FROM cm_avg
)"""

# The clean stays: distinct rows whose end is not before their start.
CLEAN_STAYS_CTE = """
stays AS (
    SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date
    FROM customer_nodes
    WHERE NOT (end_date IS NOT NULL AND end_date < start_date)
),
closed AS (
    SELECT *, CAST(date_diff('day', start_date, end_date) AS INTEGER) AS days
    FROM stays WHERE end_date IS NOT NULL AND year(end_date) <> 9999
)"""

# Every customer and calendar day from the first active day to the ledger's
# last day, with the end-of-day balance and the day's row count.
DAILY_BALANCES_CTE = LEDGER_ROWS_CTE + """,
firsts AS (SELECT customer_id, min(txn_date) AS first_date FROM ledger GROUP BY customer_id),
ledger_end AS (SELECT max(txn_date) AS last_date FROM ledger),
net AS (SELECT customer_id, txn_date AS day, sum(signed_amount) AS net, count(*) AS n FROM signed GROUP BY ALL),
calendar_days AS (
    SELECT f.customer_id, CAST(g.d AS DATE) AS day
    FROM firsts f, ledger_end e, generate_series(f.first_date, e.last_date, INTERVAL 1 DAY) AS g(d)),
daily AS (
    SELECT c.customer_id, c.day,
        sum(coalesce(net.net, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.day) AS balance,
        coalesce(net.n, 0) AS txn_count,
        CAST(year(c.day) AS INTEGER) AS year, CAST(month(c.day) AS INTEGER) AS month,
        monthname(c.day) AS month_name
    FROM calendar_days c LEFT JOIN net USING (customer_id, day)),
calendar_months AS (
    SELECT customer_id, year, month, any_value(month_name) AS month_name,
        arg_max(balance, day) AS closing_balance, sum(txn_count) > 0 AS active
    FROM daily GROUP BY customer_id, year, month),
trailing_avg AS (
    SELECT m.customer_id, m.year, m.month, m.month_name,
        (SELECT avg(d.balance) FROM daily d
         WHERE d.customer_id = m.customer_id
           AND d.day BETWEEN make_date(m.year, m.month, 1) - INTERVAL 30 DAY
                         AND make_date(m.year, m.month, 1) - INTERVAL 1 DAY) AS avg_balance_30d
    FROM calendar_months m
    WHERE make_date(m.year, m.month, 1) > (SELECT first_date FROM firsts f WHERE f.customer_id = m.customer_id))"""
