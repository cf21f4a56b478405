"""Physical plan shapes that the jobs rely on at scale."""

import os

from quotegrid.operators import history as hist
from quotegrid.operators.metrics import asset_metrics, leaderboard
from quotegrid.operators.observations import dedup_observations
from quotegrid.sources.history import append_partitioned, read_history
from quotegrid.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_latest_date_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "history")
    append_partitioned(read_table(spark, _data("sf0.01"), "price_history"), path)
    plan = _plan(hist.current_rows(read_history(spark, path)))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "current_price" in line]
    assert scan and "Subquery" in scan[0].split("PartitionFilters")[1]


def test_metrics_scan_reads_only_needed_columns(spark):
    history = read_table(spark, _data("sf0.01"), "price_history")
    plan = _plan(asset_metrics(history))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = schema.split("ReadSchema: struct<")[1]
    for column in ("current_price", "market_cap", "name", "total_volume"):
        assert column in read
    assert "ath" not in read and "last_updated" not in read


def test_dedup_is_a_hash_aggregate(spark):
    raw = read_table(spark, _data("sf0.01"), "market_snapshots")
    plan = _plan(dedup_observations(raw))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_python_in_core_plans(spark):
    history = read_table(spark, _data("sf0.01"), "price_history")
    raw = read_table(spark, _data("sf0.01"), "market_snapshots")
    for df in (leaderboard(history), dedup_observations(raw), hist.daily_rankings(history, "current_price", "r")):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ranks_do_not_use_an_unpartitioned_window_over_rows(spark):
    history = read_table(spark, _data("sf0.01"), "price_history")
    plan = _plan(hist.daily_rankings(history, "current_price", "r"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # every window is partitioned (by date and bucket, or by date for the
    # bucket offsets), never a single global ordering of the rows
    assert windows and all("__bucket" in w or "updated_date" in w for w in windows)
