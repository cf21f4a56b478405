import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotegrid.functions import (
    date_from_text,
    exact_mean_half_up,
    guarded_ratio,
    parse_timestamp,
    series_high,
    series_low,
    series_mean,
    unparsable_text,
    volume_cap_ratio,
    weighted_rank_score,
)
from quotegrid.functions.numeric import exact_sum
from quotegrid.functions.timestamps import fetch_date_from_name, fetch_time_from_name

UTC = dt.timezone.utc


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T10:00:00.123Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123000)),
        ("2024-03-01T10:00:00+00:00", dt.datetime(2024, 3, 1, 10)),
        ("2024-01-01T23:30:00-05:00", dt.datetime(2024, 1, 2, 4, 30)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
        ("2024-02-30T25:61:00Z", None),
        ("2024-02-30T10:00:00Z", None),
        ("1709287200", None),
        ("2024/03/01 10:00", None),
        ("N/A", None),
        ("", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_parse_timestamp_accepts_only_iso_texts(spark, text, expected):
    got = _one(spark, parse_timestamp("t"), "t string", text)
    assert got == expected


def test_written_date_keeps_local_calendar_day(spark):
    assert _one(spark, date_from_text("t"), "t string", "2024-01-01T23:30:00-05:00") == dt.date(2024, 1, 1)
    assert _one(spark, date_from_text("t"), "t string", "N/A") is None
    assert _one(spark, unparsable_text("t"), "t string", "") is True
    assert _one(spark, unparsable_text("t"), "t string", None) is False


def test_fetch_time_from_snapshot_name(spark):
    name = "crypto_market_data_raw_2024-03-01_10-05-07.json"
    assert _one(spark, fetch_time_from_name("n"), "n string", name) == dt.datetime(2024, 3, 1, 10, 5, 7)
    assert _one(spark, fetch_date_from_name("n"), "n string", name) == dt.date(2024, 3, 1)
    assert _one(spark, fetch_time_from_name("n"), "n string", "other.json") is None


@pytest.mark.parametrize(
    "prices, mean, high, low",
    [
        ([1.0, 2.0, 6.0], 3.0, 6.0, 1.0),
        ([1.0, None, 3.0], None, 3.0, 1.0),
        ([], None, None, None),
        (None, None, None, None),
        ([None, None], None, None, None),
    ],
)
def test_series_statistics(spark, prices, mean, high, low):
    df = spark.createDataFrame([(prices,)], "p array<double>")
    row = df.select(series_mean("p"), series_high("p"), series_low("p")).first()
    assert tuple(row) == (mean, high, low)


@pytest.mark.parametrize(
    "volume, cap, expected",
    [
        (123455.0, 1000000, 0.12346),  # an exact half rounds up
        (1.0, 3, 0.33333),
        (2.0, 3, 0.66667),
        (1.0, 8, 0.125),
        (0.0, 5, 0.0),
        (5.0, 0, None),
        (None, 5, None),
    ],
)
def test_volume_cap_ratio_rounds_half_up(spark, volume, cap, expected):
    got = _one(spark, volume_cap_ratio("v", "c"), "v double, c bigint", volume, cap)
    assert got == expected


def test_guarded_ratio_is_zero_without_positive_cap(spark):
    schema = "v double, c bigint"
    assert _one(spark, guarded_ratio("v", "c"), schema, 10.0, 0) == 0.0
    assert _one(spark, guarded_ratio("v", "c"), schema, 10.0, None) == 0.0
    assert _one(spark, guarded_ratio("v", "c"), schema, None, 10) is None
    assert _one(spark, guarded_ratio("v", "c"), schema, 1.0, 4) == 0.25


def test_exact_mean_rounds_the_decimal_half(spark):
    df = spark.createDataFrame([(0.0004,), (0.0006,), (0.0005,)], "p double")
    got = df.agg(exact_mean_half_up(exact_sum("p"), F.count("p"), 3).alias("m")).first()["m"]
    assert got == 0.001
    df2 = spark.createDataFrame([(12345.6785,)], "p double")
    assert df2.agg(exact_mean_half_up(exact_sum("p"), F.count("p"), 3)).first()[0] == 12345.679


@pytest.mark.parametrize(
    "ranks, score",
    [((2, 1, 2), 2.0), ((1, 2, 4), 2.0), ((4, 4, 1), 3.0), ((4, 4, 3), 4.0), ((2, 4, 27), 8.0), ((1, 1, 52), 11.0), ((7, 13, 26), 13.0), ((35, 3, 8), 17.0), ((37, 2, 11), 18.0)],
)
def test_weighted_rank_score(spark, ranks, score):
    df = spark.createDataFrame([ranks], "a int, b int, c int")
    got = df.select(weighted_rank_score(["a", "b", "c"])).first()[0]
    assert got == score and not math.isnan(got)
