"""Queries without a SQL restatement, checked against brute force in Python."""

import json
import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotegrid.plans import jobs
from quotegrid.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_coins_within_ten_percent(spark, folder):
    history = read_table(spark, _dir(folder), "price_history")
    exact = {
        r.updated_date: r.n
        for r in history.groupBy("updated_date").agg(F.count_distinct("id").alias("n")).collect()
    }
    approx = {r.updated_date: r.approx_coins for r in jobs.approx_daily_distinct_coins(spark, _dir(folder)).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.1 * n


def _bad(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v < 0


def _python_quality(body):
    try:
        records = json.loads(body)
    except ValueError:
        records = [{}]
    if not isinstance(records, list):
        records = [records]
    observations = {}
    for rec in records:
        rec = rec if isinstance(rec, dict) else {}
        key = json.dumps({k: v for k, v in rec.items() if k != "last_updated"}, sort_keys=True)
        observations[key] = rec
    valid = 0
    for rec in observations.values():
        crit = [rec.get(c) for c in ("current_price", "market_cap", "total_volume", "circulating_supply", "total_supply")]
        if isinstance(rec.get("market_cap"), float) and not float(rec["market_cap"]).is_integer():
            crit[1] = None
        if not any(_bad(v) for v in crit) and rec["total_volume"] < rec["market_cap"]:
            valid += 1
    return len(records), len(observations), valid


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_quality_report_matches_python(spark, folder):
    files = read_table(spark, _dir(folder), "landing_files").collect()
    got = {r.file_name: r for r in jobs.snapshot_quality_report(spark, _dir(folder)).collect()}
    for f in files:
        read, before, after = _python_quality(f.body)
        row = got[f.file_name]
        assert (row.rows_read, row.rows_before, row.rows_after) == (read, before, after)
        assert row.passed == (before > 0 and after * 10 > before)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_all_snapshots_matches_python(spark, folder):
    files = read_table(spark, _dir(folder), "landing_files").collect()
    expected = defaultdict(list)
    for f in files:
        try:
            records = json.loads(f.body)
        except ValueError:
            records = [{}]
        for rec in records:
            expected[f.file_name].append(rec.get("id"))
    got = defaultdict(list)
    for r in jobs.scan_all_snapshots(spark, _dir(folder)).collect():
        got[r.source_file].append(r.id)
    assert {k: sorted(map(str, v)) for k, v in got.items()} == {
        k: sorted(map(str, v)) for k, v in expected.items()
    }


def test_timestamp_failures_match_python(spark):
    raw = read_table(spark, _dir("sf0.01"), "market_snapshots").collect()
    expected = sorted(
        (r.snapshot_file, str(r.id), c, r[c])
        for r in raw
        for c in ("last_updated", "ath_date", "atl_date")
        if r[c] is not None and not ISO.match(r[c])
    )
    got = sorted(
        (r.snapshot_file, str(r.id), r.column_name, r.value)
        for r in jobs.timestamp_parse_failures(spark, _dir("sf0.01")).collect()
    )
    # the grammar is a superset check: calendar-invalid texts fail too
    assert set(expected) <= set(got)


def test_sql_view_equals_dataframe_averages(spark):
    via_sql = {tuple(r) for r in jobs.sql_over_view(spark, _dir("sf0.01")).collect()}
    caps = {r.name: r for r in jobs.avg_market_cap_ranking(spark, _dir("sf0.01")).collect()}
    prices = {r.name: r for r in jobs.avg_price_ranking(spark, _dir("sf0.01")).collect()}
    expected = {
        (n, caps[n].avg_market_cap, caps[n].avg_market_cap_rank, prices[n].average_price, prices[n].avg_price_rank)
        for n in caps
    }
    assert via_sql == expected


def test_measure_columns(spark):
    rows = [tuple(r) for r in jobs.select_measure_columns(spark, _dir("sf0.01")).collect()]
    assert [r[0] for r in rows] == [
        "ath", "atl", "circulating_supply", "current_price", "fully_diluted_valuation",
        "high_24h", "low_24h", "market_cap", "market_cap_rank", "max_supply",
        "total_supply", "total_volume",
    ]
    assert rows[4] == ("fully_diluted_valuation", "bigint", 9)


def test_joined_tables_equal_fused_on_data(spark):
    fused = [tuple(r) for r in jobs.top_performing_assets(spark, _dir("sf0.01")).collect()]
    joined = [tuple(r) for r in jobs.join_metric_tables(spark, _dir("sf0.01")).collect()]
    assert fused == joined
