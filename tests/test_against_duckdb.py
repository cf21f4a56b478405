"""Each job equals its DuckDB restatement on the dataset at sf0.01 and on the
odd-rows copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from quotegrid.plans import duckdb_sql as sql
from quotegrid.plans import jobs, storage_jobs
from tests.compare import diff, duckdb_rows

PAIRS = {
    "top_performing_assets": (jobs.top_performing_assets, sql.WEIGHTED_LEADERBOARD),
    "leaderboard_top_n": (jobs.leaderboard_top_n, sql.LEADERBOARD_TOP_FIVE),
    "leaderboard_by_id": (jobs.leaderboard_by_id, sql.LEADERBOARD_BY_ID),
    "leaderboard_history": (jobs.leaderboard_history, sql.LEADERBOARD_AS_OF_EACH_DATE),
    "archive_leaderboard": (jobs.archive_leaderboard, sql.ARCHIVE_LEADERBOARD),
    "avg_market_cap_ranking": (jobs.avg_market_cap_ranking, sql.AVG_MARKET_CAP_RANKING),
    "avg_price_ranking": (jobs.avg_price_ranking, sql.AVG_PRICE_RANKING),
    "volume_ratio_ranking": (jobs.volume_ratio_ranking, sql.VOLUME_RATIO_RANKING),
    "peak_ratio_detail": (jobs.peak_ratio_detail, sql.PEAK_RATIO_DETAIL),
    "current_price_ranking": (jobs.current_price_ranking, sql.LATEST_DATE_PRICE_RANKING),
    "current_market_cap_order": (jobs.current_market_cap_order, sql.LATEST_DATE_CAP_ORDER),
    "rank_current_market_cap": (jobs.rank_current_market_cap, sql.LATEST_DATE_CAP_RANKING),
    "current_price_top_n": (jobs.current_price_top_n, sql.LATEST_DATE_PRICE_TOP_TEN),
    "daily_price_rankings": (jobs.daily_price_rankings, sql.DAILY_PRICE_RANKINGS),
    "daily_market_cap_rankings": (jobs.daily_market_cap_rankings, sql.DAILY_CAP_RANKINGS),
    "daily_coverage": (jobs.daily_coverage, sql.DAILY_NAMED_ROWS),
    "daily_total_market_cap": (jobs.daily_total_market_cap, sql.DAILY_TOTAL_CAP),
    "asset_day_coverage": (jobs.asset_day_coverage, sql.ASSET_DAY_COVERAGE),
    "latest_row_per_asset": (jobs.latest_row_per_asset, sql.NEWEST_ROW_PER_COIN),
    "latest_per_asset_price_ranking": (
        jobs.latest_per_asset_price_ranking,
        sql.NEWEST_ROW_PRICE_RANKING,
    ),
    "stale_assets": (jobs.stale_assets, sql.STALE_COINS),
    "shared_names": (jobs.shared_names, sql.NAMES_SHARED_BY_COINS),
    "guarded_ratio": (jobs.guarded_ratio, sql.GUARDED_VOLUME_RATIO),
    "daily_price_changes": (jobs.daily_price_changes, sql.DAILY_CLOSE_CHANGES),
    "market_index": (jobs.market_index, sql.LIKE_FOR_LIKE_CAP_INDEX),
    "asset_risk_report": (jobs.asset_risk_report, sql.RISK_OF_DAILY_CLOSES),
    "hourly_price_series": (jobs.hourly_price_series, sql.HOURLY_SERIES_PRICES),
    "asset_dimension": (jobs.asset_dimension, sql.NAME_AND_SYMBOL_PERIODS),
    "reconcile_history": (jobs.reconcile_history, sql.ARCHIVE_AGAINST_HISTORY),
    "sparkline_stats": (jobs.sparkline_stats, sql.SERIES_STATS),
    "dedup_observations": (jobs.dedup_observations_job, sql.DEDUPLICATED_OBSERVATIONS),
    "validate_observations": (jobs.validate_observations, sql.VALID_OBSERVATIONS),
    "validation_report": (jobs.validation_report, sql.VALIDATION_COUNTS),
    "rejected_ids": (jobs.rejected_ids, sql.IDS_WITHOUT_VALID_ROWS),
    "rejection_reason_counts": (jobs.rejection_reason_counts, sql.FAILED_ROWS_PER_RULE),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, sql.QUARANTINED_OBSERVATIONS),
    "replay_daily_runs": (jobs.replay_daily_runs, sql.PER_FILE_DAILY_RUNS),
    "late_observations": (jobs.late_observations, sql.ROWS_DATED_BEFORE_FETCH),
    "timestamp_parse_failures": (jobs.timestamp_parse_failures, sql.UNPARSABLE_TIMESTAMP_TEXTS),
    "snapshot_duplicate_report": (jobs.snapshot_duplicate_report, sql.DUPLICATES_PER_FILE),
    "snapshot_file_inventory": (jobs.snapshot_file_inventory, sql.LANDED_FILE_INVENTORY),
    "process_backfill": (jobs.process_backfill, sql.VALID_OBSERVATIONS),
    "labelled_history": (jobs.labelled_history, sql.HISTORY_WITH_LABELS),
    "leaderboard_backtest": (jobs.leaderboard_backtest, sql.GROWTH_OF_LEADING_COINS),
    "silent_coin_alerts": (storage_jobs.silent_coin_alerts, sql.GAPS_BETWEEN_FETCHES),
    "republish_changed_dates": (storage_jobs.republish_changed_dates, sql.RANKS_CHANGED_BY_LATE_ROWS),
    "publish_analytics": (jobs.publish_analytics, sql.WEIGHTED_LEADERBOARD),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, statement = PAIRS[name]
    got = job(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, statement)
    problem = diff(got, expected)
    assert not problem, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trailing_estimates_are_close_to_exact_counts(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {row[0]: row[1:] for row in duckdb_rows(data_dir, sql.EXACT_TRAILING_COINS)}
    estimated = {row[0]: row[1:] for row in jobs.trailing_distinct_coins(spark, data_dir).collect()}
    assert estimated.keys() == exact.keys()
    for date, counts in exact.items():
        assert estimated[date] == pytest.approx(counts, rel=0.03)
