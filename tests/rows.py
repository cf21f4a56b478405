"""Builders for small record frames used by the tests (all values made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotegrid.schema import RECORD_COLUMNS, RECORD_SCHEMA, SNAPSHOT_FILE

RAW_SCHEMA = T.StructType([T.StructField(SNAPSHOT_FILE, T.StringType())] + RECORD_SCHEMA.fields)


def record(**values):
    """A raw record dict: every field NULL unless given."""
    row = {c: None for c in RECORD_COLUMNS}
    row[SNAPSHOT_FILE] = values.pop(SNAPSHOT_FILE, "crypto_market_data_raw_2024-03-02_12-00-00.json")
    prices = values.pop("prices", None)
    if prices is not None:
        row["sparkline_in_7d"] = {"price": prices}
    row.update(values)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(r[c] for c in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA
    )


def golden_rows() -> list[dict]:
    """Thirteen hand-worked records: dedup, ties, shared names, rule breaks.

    Invented coins.  Every row has circulating supply 10 and the series
    [1, 2, 6]; rows differ where the comment on the right says.
    """
    base = dict(circulating_supply=10.0, prices=[1.0, 2.0, 6.0], total_supply=20.0)

    def r(id_, name, ts, price, cap, vol, **kw):
        return record(
            id=id_, name=name, last_updated=ts, current_price=price, market_cap=cap,
            total_volume=vol, **{**base, **kw}
        )

    return [
        r("a", "Alpha", "2024-03-01T10:00:00.000Z", 100.0, 1000, 100.0),
        r("a", "Alpha", "2024-03-02T10:00:00.000Z", 110.0, 1200, 360.0),  # repeat of the next
        r("a", "Alpha", "2024-03-02T11:00:00.000Z", 110.0, 1200, 360.0),  # survives dedup
        r("b", "Beta", "2024-03-01T10:00:00.000Z", 50.0, 2000, 200.0),
        r("b", "Beta", "2024-03-02T10:00:00.000Z", 110.0, 2400, 120.0),  # ties Alpha on price
        r("b", "Beta", "2024-03-02T12:00:00.000Z", 110.0, 2400, 9999.0),  # rejected
        r("c", "Gamma", "2024-03-02T10:00:00.000Z", 1.0001, 500, 250.0),
        r("d1", "Delta", "2024-03-01T10:00:00.000Z", 1.0004, 700, 140.0),  # stale
        r("d2", "Delta", "2024-03-01T10:00:00.000Z", 1.0002, 300, 60.0),  # shares a name
        r("e", "Idle", "2024-03-02T10:00:00.000Z", 5.0, 800, 0.0),  # no ratio
        r("f", "Minus", "2024-03-02T10:00:00.000Z", -1.0, 100, 10.0),  # negative price
        r("g", "Blank", "2024-03-02T10:00:00.000Z", 1.0, 100, 10.0, total_supply=None),
        r("h", "Equal", "2024-03-02T10:00:00.000Z", 1.0, 100, 100.0),  # volume equals cap
    ]
