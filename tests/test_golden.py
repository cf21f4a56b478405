"""The hand-worked thirteen-record example, end to end."""

import datetime as dt

from quotegrid.operators import history as hist
from quotegrid.operators.metrics import (
    avg_market_cap_table,
    avg_price_table,
    join_metric_tables,
    leaderboard,
    volume_ratio_table,
)
from quotegrid.operators.observations import dedup_observations
from quotegrid.operators.validation import (
    quarantine,
    rejected_ids,
    rejection_reason_counts,
    valid_rows,
    validation_report,
    with_rule_flags,
)
from tests.rows import golden_rows, raw_frame


def _flagged(spark):
    return with_rule_flags(dedup_observations(raw_frame(spark, golden_rows()), keep_text_flag=True))


def test_counts_gate_and_rejections(spark):
    flagged = _flagged(spark)
    report = validation_report(flagged).first().asDict()
    assert report == {
        "rows_before": 12,
        "rows_after": 8,
        "rows_rejected": 4,
        "unparsed_timestamps": 0,
        "passed": True,
    }
    assert sorted(r.id for r in rejected_ids(flagged).collect()) == ["f", "g", "h"]
    counts = {r.rule: r.failed_rows for r in rejection_reason_counts(flagged).collect()}
    assert counts == {
        "current_price": 1,
        "market_cap": 0,
        "total_volume": 0,
        "circulating_supply": 0,
        "total_supply": 1,
        "volume_below_cap": 2,
    }
    assert quarantine(flagged).count() + valid_rows(flagged).count() == 12


def test_dedup_keeps_latest_update(spark):
    alpha = valid_rows(_flagged(spark)).filter("id = 'a'").orderBy("updated_date").collect()
    assert [r.last_updated for r in alpha] == [
        dt.datetime(2024, 3, 1, 10),
        dt.datetime(2024, 3, 2, 11),
    ]
    assert {(r.avg_7d, r.max_7d, r.low_7d) for r in alpha} == {(3.0, 6.0, 1.0)}


def test_current_tables(spark):
    history = valid_rows(_flagged(spark))
    ranks = {r.name: r.current_price_rank for r in hist.current_price_ranking(history).collect()}
    assert ranks == {"Alpha": 1, "Beta": 1, "Idle": 3, "Gamma": 4}
    order = [r.name for r in hist.current_market_cap_order(history).collect()]
    assert order == ["Beta", "Alpha", "Idle", "Gamma"]
    coverage = {r.updated_date: r.coin_count for r in hist.daily_coverage(history).collect()}
    assert coverage == {dt.date(2024, 3, 1): 4, dt.date(2024, 3, 2): 4}
    totals = [tuple(r) for r in hist.daily_total_market_cap(history).collect()]
    assert totals == [(dt.date(2024, 3, 2), 4900), (dt.date(2024, 3, 1), 4000)]


EXPECTED_BOARD = [
    ("Alpha", 1100.0, 2, 105.0, 1, 360.0, 0.3, 2, 2.0, 1),
    ("Beta", 2200.0, 1, 80.0, 2, 200.0, 0.1, 4, 2.0, 1),
    ("Gamma", 500.0, 4, 1.0, 4, 250.0, 0.5, 1, 3.0, 3),
    ("Delta", 500.0, 4, 1.0, 4, 140.0, 0.2, 3, 4.0, 4),
]


def test_leaderboard(spark):
    history = valid_rows(_flagged(spark))
    board = [tuple(r) for r in leaderboard(history).collect()]
    assert board == EXPECTED_BOARD
    averages = {r.name: r.avg_market_cap_rank for r in avg_market_cap_table(history).collect()}
    assert averages["Idle"] == 3


def test_joined_tables_equal_fused_leaderboard(spark):
    history = valid_rows(_flagged(spark))
    joined = join_metric_tables(
        avg_market_cap_table(history), avg_price_table(history), volume_ratio_table(history)
    ).orderBy("top_performing_rank", "name")
    assert [tuple(r) for r in joined.collect()] == EXPECTED_BOARD


def test_null_name_is_ranked_but_not_listed(spark):
    rows = golden_rows()
    rows.append({**rows[0], "name": None, "id": "z", "market_cap": 999999})
    history = valid_rows(with_rule_flags(dedup_observations(raw_frame(spark, rows))))
    caps = avg_market_cap_table(history).collect()
    assert any(r.name is None and r.avg_market_cap_rank == 1 for r in caps)
    names = [r.name for r in leaderboard(history).collect()]
    assert None not in names and names[0] in ("Alpha", "Beta")


def test_results_do_not_depend_on_partitioning(spark):
    raw = raw_frame(spark, golden_rows())
    one = leaderboard(valid_rows(with_rule_flags(dedup_observations(raw.coalesce(1)))))
    many = leaderboard(valid_rows(with_rule_flags(dedup_observations(raw.repartition(7)))))
    assert [tuple(r) for r in one.collect()] == [tuple(r) for r in many.collect()]


def test_dedup_is_idempotent_and_duplicates_do_not_count(spark):
    raw = raw_frame(spark, golden_rows())
    doubled = raw.unionByName(raw)
    once = validation_report(with_rule_flags(dedup_observations(raw, keep_text_flag=True)))
    twice = validation_report(with_rule_flags(dedup_observations(doubled, keep_text_flag=True)))
    assert once.first() == twice.first()
    obs = dedup_observations(raw)
    assert obs.count() == obs.groupBy(*[c for c in obs.columns if c != "last_updated"]).count().count()
