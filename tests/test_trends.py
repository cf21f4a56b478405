"""Hand-worked prices, names and caps over time (all values made up)."""

import datetime as dt

import pytest

from quotegrid.operators.trends import asset_periods, asset_risk, hourly_prices, market_index
from tests.rows import golden_rows, raw_frame, record


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_newest_record_decides_each_hour(spark):
    rows = [
        record(id="a", last_updated="2024-03-02T10:59:00Z", prices=[1.0, None, 3.0]),
        record(id="a", last_updated="2024-03-02T13:05:00+02:00", prices=[float("nan"), 7.0, 4.0]),
        record(id="a", last_updated="N/A", prices=[9.0]),
        record(id=None, last_updated="2024-03-02T10:59:00Z", prices=[9.0]),
        record(id="b", last_updated="2024-03-02T10:59:00Z"),
    ]
    found = hourly_prices(raw_frame(spark, rows * 2)).orderBy("hour").collect()
    assert [tuple(r) for r in found] == [
        ("a", at(2, 8), 1.0, 1.0, 1.0, 1),
        ("a", at(2, 10), 7.0, 3.0, 7.0, 2),
        ("a", at(2, 11), 4.0, 4.0, 4.0, 1),
    ]


def test_a_name_that_returns_opens_a_new_period(spark):
    def named(day, hour, name, symbol, image=None):
        return record(id="a", last_updated=f"2024-03-0{day}T{hour:02}:00:00Z", name=name, symbol=symbol, image=image)

    rows = [
        named(1, 1, "Old", None, "x"), named(1, 2, "Old", None), named(3, 1, "Old", None, "z"), named(3, 1, "Old", None, "y"),
        named(3, 2, "New", None), named(3, 3, "New", "n"), named(3, 3, "Other", "a", "w"),
        named(4, 1, "Old", None), named(5, 1, None, "n"),
    ]
    found = asset_periods(raw_frame(spark, rows + rows[:3])).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [
        ("a", at(1, 1), at(3, 2), "Old", None, "y"),
        ("a", at(3, 2), at(3, 3), "New", None, None),
        ("a", at(3, 3), at(4, 1), "New", "n", None),
        ("a", at(4, 1), None, "Old", None, None),
    ]


HISTORY = "id string, updated_date date, last_updated timestamp, current_price double, market_cap long"


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        ("a", 1, 1, 10.0, 100), ("a", 1, 2, 20.0, 200), ("a", 2, 1, 10.0, 300), ("a", 4, 1, 30.0, 600),
        ("b", 2, 1, 5.0, 1000), ("b", 3, 1, 0.0, 1000), (None, 3, 1, 1.0, 1),
    ]
    return spark.createDataFrame([(i, at(d).date(), at(d, h), p, c) for i, d, h, p, c in rows * 2], HISTORY)


def test_new_coins_do_not_move_the_index(history):
    found = [tuple(r)[1:] for r in market_index(history).orderBy("updated_date").collect()]
    assert found == [
        (1, 200, None, 100.0),
        (2, 1300, 1.5, 150.0),
        (2, 1300, 1.0, 150.0),
        (2, 1600, pytest.approx(16 / 13), pytest.approx(150 * 16 / 13)),
    ]
    assert market_index(history.limit(0)).collect() == []


def test_risk_of_closes(history):
    found = {r.id: tuple(r)[1:] for r in asset_risk(history).collect()}
    assert found == {"a": (3, 0.5, pytest.approx(2.5 / 2**0.5), 0.5), "b": (1, 0.0, None, 0.0)}


def test_hourly_prices_are_taken_apart_after_the_shuffle(spark):
    plan = hourly_prices(raw_frame(spark, golden_rows()))._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("posexplode") < plan.index("Exchange hashpartitioning")
