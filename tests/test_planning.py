"""Storage, corrections, ageing, risk and segments on small cases worked out by hand and on held-out data."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from ledgerlens.operators import distinct_customers, risk, segments
from ledgerlens.plans import loads
from ledgerlens.session import dataset_path
from ledgerlens.sources import published
from ledgerlens.sources.ledger import read_ledger
from ledgerlens.sources.schemas import CUSTOMER_TRANSACTIONS
from ledgerlens.sources.tables import read_customer_transactions


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2020-{text}")


def _ledger(spark, *rows):
    """Ledger rows from (txn_id, customer, day, type, amount, arrival day), made up for the tests."""
    return spark.createDataFrame(
        [(i, c, _day(d), t, a, dt.datetime.combine(_day(at), dt.time(), dt.timezone.utc)) for i, c, d, t, a, at in rows],
        CUSTOMER_TRANSACTIONS)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sketches_answer_any_range_of_days_within_their_error(spark, medium_dir):
    summaries = loads.daily_customer_summaries(spark, medium_dir)
    active = {}
    for row in read_ledger(spark, medium_dir).select("txn_date", "customer_id").distinct().collect():
        active.setdefault(row[0], set()).add(row[1])
    first, last = min(active), max(active)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for width in (1, 30):
        found = {r["day"]: r["approx_customers"] for r in distinct_customers.rolling_distinct_customers(summaries, width).collect()}
        assert sorted(found) == days
        for day in days:
            exact = len(set().union(*(active.get(day - dt.timedelta(i), set()) for i in range(width))))
            assert abs(found[day] - exact) <= 0.05 * exact
    everyone = len(set().union(*active.values()))
    assert abs(distinct_customers.distinct_customers(summaries, first, last).first()[0] - everyone) <= 0.05 * everyone
    assert distinct_customers.distinct_customers(summaries, _day("12-01"), _day("12-02")).first()[0] == 0


def test_a_second_process_finds_the_published_ledger(spark, small_dir):
    totals = loads.ledger_control_totals(spark, small_dir).collect()
    root = dataset_path(spark, small_dir, "published")
    versions = spark.read.parquet(f"{root}/versions").count()
    assert _sorted(loads.ledger_control_totals(spark, small_dir)) == sorted(map(tuple, totals), key=str)
    assert spark.read.parquet(f"{root}/versions").count() == versions
    program = ("import sys; from ledgerlens.session import build_session; from ledgerlens.sources.published import published_ledger; "
               "print('rows', published_ledger(build_session('local[1]'), sys.argv[1]).count())")
    said = subprocess.run([sys.executable, "-c", program, root], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    assert f"rows {sum(row['accepted_rows'] for row in totals)}" in said


def test_a_day_that_does_not_add_up_is_not_published(spark, small_dir, scratch_dir, monkeypatch):
    raw = read_customer_transactions(spark, small_dir)
    published.publish_ledger(spark, raw, scratch_dir)
    rows = published.published_ledger(spark, scratch_dir).count()

    def lossy(some, ledger_path, quarantine_path):  # stands for a write that loses a row
        write(some.where(f"txn_id != {1 << 40}"), ledger_path, quarantine_path)

    write = published.write_clean_ledger
    more = raw.unionByName(_ledger(spark, (1 << 40, 7, "01-01", "deposit", 10, "01-02")))
    monkeypatch.setattr(published, "write_clean_ledger", lossy)
    with pytest.raises(published.UnaccountedRows, match="2020-01-02"):
        published.publish_ledger(spark, more, scratch_dir)
    assert published.published_ledger(spark, scratch_dir).count() == rows
    monkeypatch.setattr(published, "write_clean_ledger", write)
    published.publish_ledger(spark, more, scratch_dir)
    assert published.published_ledger(spark, scratch_dir).count() == rows + 1


def test_risk_ranks_later_months_better_than_the_present_balance(spark, medium_dir):
    months = risk.month_features(read_ledger(spark, medium_dir)).persist()
    model, as_now = risk.ranking_quality(months, 2020 * 12 + 3)
    months.unpersist()
    assert model > as_now + 0.01
    assert risk.overdraft_risk(_ledger(spark, (1, 7, "01-01", "deposit", 10, "01-02"))).count() == 0


def test_segments_are_stable_under_resampling(spark, medium_dir):
    ledger = read_ledger(spark, medium_dir)
    customers = segments.behaviour(ledger).persist()
    assert segments.stability(customers) > 0.8
    found = segments.customer_segments(ledger)
    assert {r[0] for r in found.select("segment").distinct().collect()} == set(range(segments.SEGMENTS))
    assert found.count() == customers.count()
    assert not found.inputFiles()  # the ledger is not read again for the result
    assert segments.customer_segments(ledger.limit(0)).count() == 0
