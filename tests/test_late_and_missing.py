"""Late rows, silent coins, field drift and periods, on rows made up for the tests."""

import datetime as dt

import pytest

from quotegrid.operators.coverage import daily_coin_sketches, distinct_coins, trailing_distinct_coins
from quotegrid.operators.history import daily_rankings
from quotegrid.operators.labels import label_history
from quotegrid.operators.validation import QualityGateError
from quotegrid.plans.corrections import republish_changed_dates
from quotegrid.schema import CURRENT_COLUMNS, PROCESSED_SCHEMA
from quotegrid.sources.history import append_partitioned, read_history, replace_partitions
from quotegrid.streaming.silences import follow_silences, silences
from tests.compare import diff
from tests.rows import golden_rows, raw_frame


def day(number):
    return dt.date(2024, 3, number)


def time(number, hour=0):
    return dt.datetime(2024, 3, number, hour)


def test_alerts_come_while_a_coin_is_silent_and_only_once(spark, scratch):
    def land(*sightings):
        rows = [(i, f"crypto_market_data_raw_2024-03-{d:02}_{h:02}-00-00.json") for i, d, h in sightings]
        spark.createDataFrame(rows, "id string, snapshot_file string").write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema("id string, snapshot_file string").parquet(f"{scratch}/in")
        follow_silences(records, f"{scratch}/alerts", f"{scratch}/checkpoint")
        written = spark.read.parquet(f"{scratch}/alerts").count()
        return written, {tuple(r) for r in silences(spark, f"{scratch}/alerts").collect()}

    assert land(("a", 1, 0), ("b", 1, 0), ("b", 1, 0), (None, 8, 0)) == (0, set())  # exactly seven days
    assert land(("b", 8, 0), (None, 8, 1)) == (1, {("a", time(1), None)})
    assert land(("b", 9, 0)) == (1, {("a", time(1), None)})
    assert land(("a", 10, 0), ("c", 10, 0), ("c", 20, 0))[1] == {
        ("a", time(1), time(10)), ("a", time(10), None), ("b", time(9), None), ("c", time(10), time(20)),
    }


def test_late_rows_correct_only_their_dates(spark, scratch):
    history, rankings = f"{scratch}/history", f"{scratch}/rankings"
    stored = [dict.fromkeys(PROCESSED_SCHEMA.names) | {"id": i, "name": i, "current_price": p, "updated_date": day(d)}
              for i, p, d in [("x", 105.0, 2), ("y", 200.0, 2), ("z", 105.0, 2), ("x", 1.0, 9)]]
    append_partitioned(spark.createDataFrame([tuple(r.values()) for r in stored], PROCESSED_SCHEMA), history)
    replace_partitions(daily_rankings(read_history(spark, history), "current_price", "current_price_rank"), rankings)
    records = raw_frame(spark, golden_rows())

    with pytest.raises(QualityGateError):
        republish_changed_dates(spark, records, history, rankings, min_survival=0.99)
    assert read_history(spark, history).count() == 4

    # On the second of March, two new prices of 110 come before the two of 105.
    changed = republish_changed_dates(spark, records, history, rankings).orderBy("updated_date").collect()
    assert [tuple(r) for r in changed] == [(day(1), 0, 4, 0), (day(2), 3, 4, 2)]
    assert republish_changed_dates(spark, records, history, rankings).collect() == []
    columns = [*CURRENT_COLUMNS, "current_price_rank"]
    whole = daily_rankings(read_history(spark, history), "current_price", "current_price_rank")
    assert not diff(spark.read.parquet(rankings).select(columns).collect(), whole.select(columns).collect())


def test_rows_take_the_labels_of_their_time(spark):
    periods = spark.createDataFrame(
        [("a", time(2), time(5), "Old", "o", "x"), ("a", time(5), None, "New", "n", None), ("b", time(1), None, "B", None, "y")],
        "id string, valid_from timestamp, valid_to timestamp, name string, symbol string, image string",
    )
    rows = [("a", time(1)), ("a", time(4, 23)), ("a", time(5)), ("a", time(5)), ("a", None), ("c", time(3)), (None, time(3))]
    history = spark.createDataFrame(
        [(i, "n", None, t, 1.0, 1) for i, t in rows],
        "id string, name string, updated_date date, last_updated timestamp, current_price double, market_cap long",
    )
    found = label_history(history, periods).select("id", "last_updated", "latest_name", "symbol", "image").collect()
    labels = [("New", "o", "x")] * 2 + [("New", "n", None)] * 2 + [("New", None, None)] + [(None, None, None)] * 2
    assert not diff(found, [(*row, *label) for row, label in zip(rows, labels)])


def test_coins_of_any_period(spark):
    rows = [("a", day(1)), ("a", day(2)), ("", day(2)), (None, day(8)), ("b", day(8)), ("c", None), (None, day(20))]
    sketches = daily_coin_sketches(spark.createDataFrame(rows * 2, "id string, updated_date date"))
    trailing = trailing_distinct_coins(sketches).orderBy("updated_date").collect()
    assert [tuple(r) for r in trailing] == [(day(1), 1, 1), (day(2), 2, 2), (day(8), 3, 3), (day(20), 0, 3)]
    assert distinct_coins(sketches, day(1), day(7)).first()[0] == 2
    assert distinct_coins(sketches, day(9), day(10)).first()[0] == 0
