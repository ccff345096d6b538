"""Node-assignment analytics over the cleaned stays of ``customer_nodes``.

A node is a (region_id, node_id) pair.  A stay is *open* while its end date
lies in the marker year (9999); a stay is *closed* when its end date is known
and not in the marker year.  Region names come from the ``regions`` lookup,
which holds a handful of rows and is broadcast after its size is checked.

Regional ranks and tile percentiles are computed from a histogram of
(region_id, days) counts rather than with windows partitioned by region:
with a few regions such windows would sort all stays in a few tasks, while
the histogram is bounded by regions x distinct durations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rounded_quotient
from ledgerlens.functions.sql import CLEAN_STAYS_CTE, rounded_quotient_sql
from ledgerlens.operators.common import broadcast_if_small

OPEN_YEAR = 9999
FILL_YEAR = 2020


def _in_year(col: str, year: int) -> Column:
    # A date range rather than year(col) = year, so the filter reaches the Parquet scan.
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) <= F.lit(dt.date(year, 12, 31)))


def is_open(open_year: int = OPEN_YEAR) -> Column:
    return _in_year("end_date", open_year)


def is_closed(open_year: int = OPEN_YEAR) -> Column:
    return F.col("end_date").isNotNull() & ~is_open(open_year)


def closed_assignments(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Finished stays: end date known and not in the open-stay marker year."""
    return stays.where(is_closed(open_year))


def assignment_durations(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Closed stays plus ``days`` from start to end (0 for a same-day stay)."""
    return closed_assignments(stays, open_year).withColumn("days", F.datediff("end_date", "start_date"))


def unique_nodes(stays: DataFrame) -> DataFrame:
    """Number of distinct (region_id, node_id) nodes; unknown regions count too."""
    per_region = stays.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))
    return per_region.agg(F.sum("nodes").alias("unique_nodes"))


def _named(pairs: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach region names; stays of ids missing from the lookup drop out."""
    return pairs.join(broadcast_if_small(regions.select("region_id", "region_name")), "region_id")


def nodes_per_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct node numbers per region name (ids sharing a name form one row)."""
    pairs = stays.select("region_id", "node_id").distinct()
    return _named(pairs, regions).groupBy("region_name").agg(F.count_distinct("node_id").alias("node_count"))


def customers_per_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers ever assigned to each region name, largest first."""
    pairs = stays.select("region_id", "customer_id").distinct()
    counts = _named(pairs, regions).groupBy("region_name").agg(
        F.count_distinct("customer_id").alias("customer_count"))
    return counts.orderBy(F.desc("customer_count"), "region_name")


def avg_assignment_days(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Mean closed-stay length, 2 places, rounded from the exact mean."""
    d = assignment_durations(stays, open_year)
    return d.agg(rounded_quotient(F.sum("days"), F.count("days"), 2, 20).alias("avg_days"))


def avg_end_year(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Mean calendar year in which closed stays end, 4 places."""
    closed = closed_assignments(stays, open_year)
    y = F.year("end_date")
    return closed.agg(rounded_quotient(F.sum(y), F.count(y), 4, 14).alias("avg_end_year"))


def impute_open_end_dates(stays: DataFrame, fill_year: int = FILL_YEAR,
                          open_year: int = OPEN_YEAR) -> DataFrame:
    """Move open ends into ``fill_year``, keep ends already there, blank all others."""
    moved = F.make_date(F.lit(fill_year), F.month("end_date"), F.dayofmonth("end_date"))
    imputed = F.when(F.year("end_date") == open_year, moved) \
        .when(F.year("end_date") == fill_year, F.col("end_date"))
    return stays.withColumn("imputed_end_date", imputed)


def avg_assignment_days_imputed(stays: DataFrame, fill_year: int = FILL_YEAR,
                                open_year: int = OPEN_YEAR) -> DataFrame:
    """Mean stay length up to the imputed end date, 2 places; negative lengths count as they are."""
    imputed = impute_open_end_dates(stays, fill_year, open_year)
    days = F.datediff("imputed_end_date", "start_date")
    return imputed.agg(rounded_quotient(F.sum(days), F.count(days), 2, 20).alias("avg_days"))


def duration_histogram(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Closed stays counted per (region_id, days), with the counts below and the region total.

    Columns: ``region_id, days, cnt, below, total``.  The window runs over the
    histogram, not over stays.
    """
    hist = assignment_durations(stays, open_year).groupBy("region_id", "days").agg(
        F.count(F.lit(1)).alias("cnt"))
    by_days = Window.partitionBy("region_id").orderBy("days")
    return hist.select(
        "region_id", "days", "cnt",
        F.coalesce(F.sum("cnt").over(by_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("below"),
        F.sum("cnt").over(Window.partitionBy("region_id")).alias("total"))


def duration_percent_rank(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Per closed stay: ``(r - 1) / (n - 1)`` within its region, 0 when the region has one stay.

    ``r - 1`` is the count of shorter stays, read from the histogram; the
    histogram is joined back to the stays on (region_id, days) and is small
    enough for adaptive execution to broadcast it.
    """
    hist = duration_histogram(stays, open_year)
    rank = F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).otherwise(F.lit(0.0))
    ranks = hist.select("region_id", "days", rank.cast("double").alias("pct_rank"))
    return assignment_durations(stays, open_year).select("region_id", "days").join(ranks, ["region_id", "days"])


def region_tile_values(stays: DataFrame, tiles: int, open_year: int = OPEN_YEAR) -> DataFrame:
    """Per region_id: the smallest length in the last of ``tiles`` equal-count tiles.

    With ``n`` closed stays the earlier tiles take the remainder, so the last
    tile starts at 1-based position ``n - floor(n / tiles) + 1``; that is the
    smallest length whose cumulative count reaches the position.  A region
    with fewer than ``tiles`` stays has no such position and no row.
    """
    hist = duration_histogram(stays, open_year)
    position = F.col("total") - F.floor(F.col("total") / tiles) + 1
    reached = hist.where((F.col("below") + F.col("cnt") >= position) & (F.col("below") < position))
    return reached.select("region_id", F.col("days").alias("value"))


def duration_tile_by_region(stays: DataFrame, regions: DataFrame, tiles: int,
                            open_year: int = OPEN_YEAR) -> DataFrame:
    """Per region name, the smallest tile value among its ids."""
    values = _named(region_tile_values(stays, tiles, open_year), regions)
    return values.groupBy("region_name").agg(F.min("value").alias("days"))


def duration_median_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    return duration_tile_by_region(stays, regions, 2)


def duration_p80_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    return duration_tile_by_region(stays, regions, 5)


def duration_p95_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    return duration_tile_by_region(stays, regions, 20)


def region_duration_stats(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Count, shortest, longest and exact mean closed-stay length per region_id."""
    return assignment_durations(stays, open_year).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("stay_count"), F.min("days").alias("min_days"),
        F.max("days").alias("max_days"), F.avg("days").cast("double").alias("mean_days"))


def approx_duration_percentiles(stays: DataFrame, accuracy: int = 10000,
                                open_year: int = OPEN_YEAR) -> DataFrame:
    """Approximate median, 80th and 95th percentile per region_id (rank error about 1/accuracy)."""
    q = F.percentile_approx("days", [0.5, 0.8, 0.95], accuracy)
    per_region = assignment_durations(stays, open_year).groupBy("region_id").agg(q.alias("q"))
    return per_region.select("region_id", *[F.col("q")[i].cast("int").alias(name)
                                            for i, name in enumerate(["p50", "p80", "p95"])])


def current_assignment(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Each customer's open stay (the latest-starting one if several)."""
    latest = F.max(F.struct("start_date", "region_id", "node_id")).alias("s")
    return stays.where(is_open(open_year)).groupBy("customer_id").agg(latest).select(
        "customer_id", "s.region_id", "s.node_id", "s.start_date")


def _consecutive(stays: DataFrame) -> DataFrame:
    """Each stay with the customer's next stay by start date (``next_*`` columns)."""
    by_start = Window.partitionBy("customer_id").orderBy("start_date")
    return stays.select(
        "*",
        F.lead("node_id").over(by_start).alias("next_node_id"),
        F.lead("region_id").over(by_start).alias("next_region_id"),
        F.lead("start_date").over(by_start).alias("next_start_date"))


def node_transition_counts(stays: DataFrame) -> DataFrame:
    """Moves from each node to the node of the customer's next stay, under the earlier stay's region."""
    pairs = _consecutive(stays).where(F.col("next_start_date").isNotNull())
    return pairs.groupBy("region_id", F.col("node_id").alias("from_node"),
                         F.col("next_node_id").alias("to_node")).agg(F.count(F.lit(1)).alias("moves"))


def customer_tenure(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Per customer: closed stays, their total days, and node changes between consecutive stays."""
    pairs = _consecutive(stays)
    closed = is_closed(open_year)
    changed = F.col("next_start_date").isNotNull() & (
        (F.col("next_node_id") != F.col("node_id")) | (F.col("next_region_id") != F.col("region_id")))
    return pairs.groupBy("customer_id").agg(
        F.count_if(closed).alias("closed_stays"),
        F.sum(F.when(closed, F.datediff("end_date", "start_date"))).cast("long").alias("total_days"),
        F.count_if(changed).alias("node_changes"))


def assignment_history_check(stays: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Issues between consecutive stays of a customer, keyed by the later stay's start date.

    ``gap``: the earlier stay closed and the later starts more than a day after
    it; ``overlap``: the later starts on or before the earlier's known end
    (an open earlier stay always overlaps); ``region_change``: regions differ.
    """
    by_start = Window.partitionBy("customer_id").orderBy("start_date")
    pairs = stays.select(
        "customer_id", "start_date", "region_id",
        F.lag("end_date").over(by_start).alias("prev_end"),
        F.lag("region_id").over(by_start).alias("prev_region"),
        F.lag("start_date").over(by_start).alias("prev_start"))
    pairs = pairs.where(F.col("prev_start").isNotNull())
    prev_closed = F.col("prev_end").isNotNull() & ~_in_year("prev_end", open_year)
    issues = F.array_compact(F.array(
        F.when(prev_closed & (F.col("start_date") > F.date_add("prev_end", 1)), F.lit("gap")),
        F.when(F.col("prev_end").isNotNull() & (F.col("start_date") <= F.col("prev_end")), F.lit("overlap")),
        F.when(F.col("region_id") != F.col("prev_region"), F.lit("region_change"))))
    return pairs.select("customer_id", "start_date", F.explode(issues).alias("issue"))


def node_occupancy_daily(stays: DataFrame, first_day: dt.date = dt.date(2020, 1, 1),
                         last_day: dt.date = dt.date(2020, 12, 31),
                         open_year: int = OPEN_YEAR) -> DataFrame:
    """Distinct customers on each node for every day of ``[first_day, last_day]``.

    Rather than expanding every stay into days, a customer's stays on one node
    are merged into disjoint intervals (so nobody is counted twice), each
    interval becomes a +1 at its first day and a -1 after its last, and a
    running sum over the event days of each node gives the occupancy; only
    the output rows themselves are expanded.
    """
    end = F.when(is_open(open_year), F.lit(last_day)).otherwise(F.col("end_date"))
    clipped = stays.where(F.col("end_date").isNotNull()).select(
        "customer_id", "region_id", "node_id",
        F.greatest(F.col("start_date"), F.lit(first_day)).alias("s"),
        F.least(end, F.lit(last_day)).alias("e")).where(F.col("s") <= F.col("e"))
    key = ["customer_id", "region_id", "node_id"]
    by_s = Window.partitionBy(*key).orderBy("s", "e")
    reach = F.max("e").over(by_s.rowsBetween(Window.unboundedPreceding, -1))
    starts = clipped.withColumn("new_run", (reach.isNull() | (F.col("s") > reach)).cast("int"))
    runs = starts.withColumn("run", F.sum("new_run").over(by_s.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*key, "run").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    events = merged.select("region_id", "node_id", F.explode(F.array(
        F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))).alias("ev")) \
        .select("region_id", "node_id", "ev.day", "ev.delta")
    per_day = events.groupBy("region_id", "node_id", "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy("region_id", "node_id").orderBy("day")
    level = per_day.select(
        "region_id", "node_id", "day",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("customers"),
        F.lead("day").over(by_day).alias("next_day"))
    spans = level.where((F.col("customers") > 0) & (F.col("day") <= F.lit(last_day)))
    days = F.sequence(F.col("day"), F.date_sub(F.coalesce("next_day", F.date_add(F.lit(last_day), 1)), 1))
    return spans.select("region_id", "node_id", F.explode(days).alias("day"),
                        F.col("customers").cast("long").alias("customers"))


def region_lookup_check(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Region ids used but missing from the lookup, lookup ids never used, and shared names."""
    used = stays.groupBy("region_id").agg(F.count(F.lit(1)).alias("stay_count"))
    lookup = regions.select("region_id", "region_name",
                            F.count(F.lit(1)).over(Window.partitionBy("region_name")).alias("same_name"))
    both = used.join(lookup, "region_id", "full")
    issue = F.when(F.col("region_name").isNull(), F.lit("missing_region")) \
        .when(F.col("stay_count").isNull(), F.lit("unused_region"))
    first = both.select("region_id", issue.alias("issue"),
                        F.coalesce("stay_count", F.lit(0)).alias("stay_count")).where(F.col("issue").isNotNull())
    shared = both.where(F.col("same_name") > 1).select(
        "region_id", F.lit("shared_name").alias("issue"), F.coalesce("stay_count", F.lit(0)).alias("stay_count"))
    return first.unionByName(shared).select("region_id", "issue", F.col("stay_count").cast("long"))


# --- reference SQL (DuckDB, source tables as views) -------------------------

UNIQUE_NODES_SQL = "WITH" + CLEAN_STAYS_CTE + """,
per_region AS (SELECT region_id, count(DISTINCT node_id) AS nodes FROM stays GROUP BY region_id)
SELECT CAST(sum(nodes) AS BIGINT) AS unique_nodes FROM per_region"""

NODES_PER_REGION_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT r.region_name, count(DISTINCT s.node_id) AS node_count
FROM stays s JOIN regions r ON s.region_id = r.region_id GROUP BY r.region_name"""

CUSTOMERS_PER_REGION_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT r.region_name, count(DISTINCT s.customer_id) AS customer_count
FROM stays s JOIN regions r ON s.region_id = r.region_id GROUP BY r.region_name
ORDER BY customer_count DESC, region_name"""

CLOSED_ASSIGNMENTS_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT customer_id, region_id, node_id, start_date, end_date FROM closed"""

ASSIGNMENT_DURATIONS_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT customer_id, region_id, node_id, start_date, end_date, days FROM closed"""

AVG_ASSIGNMENT_DAYS_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT """ + rounded_quotient_sql("sum(days)", "count(days)", 2, 20) + """ AS avg_days FROM closed"""

AVG_END_YEAR_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT """ + rounded_quotient_sql("sum(year(end_date))", "count(*)", 4, 14) + """ AS avg_end_year FROM closed"""

_IMPUTED = """,
imputed AS (
    SELECT *, CASE WHEN year(end_date) = 9999 THEN make_date(2020, month(end_date), day(end_date))
                   WHEN year(end_date) = 2020 THEN end_date END AS imputed_end_date
    FROM stays)"""

IMPUTE_OPEN_END_DATES_SQL = "WITH" + CLEAN_STAYS_CTE + _IMPUTED + """
SELECT customer_id, region_id, node_id, start_date, end_date, imputed_end_date FROM imputed"""

AVG_ASSIGNMENT_DAYS_IMPUTED_SQL = "WITH" + CLEAN_STAYS_CTE + _IMPUTED + """
SELECT """ + rounded_quotient_sql("sum(date_diff('day', start_date, imputed_end_date))",
                                  "count(imputed_end_date)", 2, 20) + """ AS avg_days FROM imputed"""

DURATION_PERCENT_RANK_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT region_id, days, percent_rank() OVER (PARTITION BY region_id ORDER BY days) AS pct_rank FROM closed"""


def _tile_sql(tiles: int) -> str:
    return "WITH" + CLEAN_STAYS_CTE + f""",
tiled AS (SELECT region_id, days, ntile({tiles}) OVER (PARTITION BY region_id ORDER BY days) AS tile FROM closed)
SELECT r.region_name, min(t.days) AS days
FROM tiled t JOIN regions r ON t.region_id = r.region_id
WHERE t.tile = {tiles} GROUP BY r.region_name"""


DURATION_MEDIAN_BY_REGION_SQL = _tile_sql(2)
DURATION_P80_BY_REGION_SQL = _tile_sql(5)
DURATION_P95_BY_REGION_SQL = _tile_sql(20)

REGION_DURATION_STATS_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT region_id, count(*) AS stay_count, min(days) AS min_days, max(days) AS max_days,
       CAST(avg(days) AS DOUBLE) AS mean_days
FROM closed GROUP BY region_id"""

CURRENT_ASSIGNMENT_SQL = "WITH" + CLEAN_STAYS_CTE + """
SELECT customer_id, region_id, node_id, start_date FROM stays WHERE year(end_date) = 9999
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC) = 1"""

NODE_TRANSITION_COUNTS_SQL = "WITH" + CLEAN_STAYS_CTE + """,
pairs AS (SELECT region_id, node_id AS from_node,
                 lead(node_id) OVER (PARTITION BY customer_id ORDER BY start_date) AS to_node,
                 lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start
          FROM stays)
SELECT region_id, from_node, to_node, count(*) AS moves FROM pairs WHERE next_start IS NOT NULL
GROUP BY region_id, from_node, to_node"""

CUSTOMER_TENURE_SQL = "WITH" + CLEAN_STAYS_CTE + """,
pairs AS (SELECT *, lag(node_id) OVER w AS prev_node, lag(region_id) OVER w AS prev_region,
                 lag(start_date) OVER w AS prev_start
          FROM stays WINDOW w AS (PARTITION BY customer_id ORDER BY start_date))
SELECT customer_id,
       count(*) FILTER (WHERE end_date IS NOT NULL AND year(end_date) <> 9999) AS closed_stays,
       CAST(sum(date_diff('day', start_date, end_date))
            FILTER (WHERE end_date IS NOT NULL AND year(end_date) <> 9999) AS BIGINT) AS total_days,
       count(*) FILTER (WHERE prev_start IS NOT NULL AND (node_id <> prev_node OR region_id <> prev_region))
           AS node_changes
FROM pairs GROUP BY customer_id"""

ASSIGNMENT_HISTORY_CHECK_SQL = "WITH" + CLEAN_STAYS_CTE + """,
pairs AS (SELECT customer_id, start_date, region_id, lag(end_date) OVER w AS prev_end,
                 lag(region_id) OVER w AS prev_region, lag(start_date) OVER w AS prev_start
          FROM stays WINDOW w AS (PARTITION BY customer_id ORDER BY start_date))
SELECT customer_id, start_date, 'gap' AS issue FROM pairs
WHERE prev_start IS NOT NULL AND prev_end IS NOT NULL AND year(prev_end) <> 9999 AND start_date > prev_end + 1
UNION ALL
SELECT customer_id, start_date, 'overlap' FROM pairs
WHERE prev_start IS NOT NULL AND prev_end IS NOT NULL AND start_date <= prev_end
UNION ALL
SELECT customer_id, start_date, 'region_change' FROM pairs
WHERE prev_start IS NOT NULL AND region_id <> prev_region"""

NODE_OCCUPANCY_DAILY_SQL = "WITH" + CLEAN_STAYS_CTE + """,
covered AS (
    SELECT customer_id, region_id, node_id, CAST(d AS DATE) AS day
    FROM stays,
         generate_series(greatest(start_date, DATE '2020-01-01'),
                         least(CASE WHEN year(end_date) = 9999 THEN DATE '2020-12-31' ELSE end_date END,
                               DATE '2020-12-31'),
                         INTERVAL 1 DAY) AS g(d)
    WHERE end_date IS NOT NULL)
SELECT region_id, node_id, day, count(DISTINCT customer_id) AS customers FROM covered
GROUP BY region_id, node_id, day"""

REGION_LOOKUP_CHECK_SQL = "WITH" + CLEAN_STAYS_CTE + """,
used AS (SELECT region_id, count(*) AS stay_count FROM stays GROUP BY region_id),
named AS (SELECT region_id, region_name, count(*) OVER (PARTITION BY region_name) AS same_name FROM regions)
SELECT u.region_id, 'missing_region' AS issue, u.stay_count FROM used u
WHERE u.region_id NOT IN (SELECT region_id FROM regions)
UNION ALL
SELECT n.region_id, 'unused_region', 0 FROM named n WHERE n.region_id NOT IN (SELECT region_id FROM used)
UNION ALL
SELECT n.region_id, 'shared_name', coalesce(u.stay_count, 0) FROM named n LEFT JOIN used u USING (region_id)
WHERE n.same_name > 1"""
