"""Column expressions decided in whole numbers: growth beyond a threshold."""

from __future__ import annotations

from ledgerlens.functions import grew_more_than


def test_growth_threshold_is_exact(spark):
    # Made-up balance pairs around 5% growth: 73 > 72.8 grows, exactly 5% does not.
    rows = [(1529, 1456, True), (1050, 1000, False), (1051, 1000, True), (-900, -1000, True),
            (-950, -1000, False), (10**17 + 5 * 10**15 + 1, 10**17, True), (10**17 + 5 * 10**15, 10**17, False)]
    df = spark.createDataFrame(rows, "new long, old long, expected boolean")
    got = df.select(grew_more_than("new", "old", "0.05").alias("grew"), "expected").collect()
    assert [r.grew for r in got] == [r.expected for r in got]


def test_written_tables_have_the_same_place_in_every_session():
    """Two separate processes with one setting agree on where a data folder's tables lie."""
    import subprocess
    import sys

    code = ("from ledgerlens.session import build_session, dataset_path\n"
            "s = build_session('local[1]', extra_conf={'spark.checkpoint.dir': '/tmp/ledgerlens-shared'})\n"
            "print('PATH', dataset_path(s, '/data/bank', 'ledger'))")
    found = {subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split("PATH ")[1]
             for _ in range(2)}
    assert len(found) == 1


def test_deposits_are_filtered_before_the_shuffle_and_nothing_is_sorted(spark, small_dir):
    from ledgerlens.plans import jobs

    plan = jobs.deposit_total(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan
    assert "deposit" in plan[plan.rindex("HashAggregate"):]
