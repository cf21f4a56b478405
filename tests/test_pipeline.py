"""Writing steps: gates before writes, append semantics, idempotent merges,
and replay-safe streaming ingestion."""

import json
import os

import pytest
from pyspark.sql import functions as F

from quotegrid.operators.history import daily_coverage
from quotegrid.operators.validation import QualityGateError
from quotegrid.plans import pipeline
from quotegrid.schema import PROCESSED_COLUMNS, RECORD_COLUMNS
from quotegrid.sources.history import append_partitioned, overwrite_partitioned, read_history
from quotegrid.sources.releases import Release, read_release
from quotegrid.streaming.ingest import IngestPaths, ingest_incremental, ingest_report, streamed_coverage
from tests.rows import golden_rows, raw_frame, record


def _body(rows):
    return json.dumps([{c: r[c] for c in RECORD_COLUMNS if r[c] is not None} for r in rows])


def _history(spark, scratch, rows=None):
    path = os.path.join(scratch, "history")
    valid = pipeline.validate_and_stage(
        raw_frame(spark, rows or golden_rows()), os.path.join(scratch, "seed-stage")
    ).valid
    append_partitioned(valid, path)
    return path


def _files(spark, pairs):
    return spark.createDataFrame(pairs, "file_name string, body string")


def _multiset(df):
    return sorted(repr(tuple(r)) for r in df.select(*PROCESSED_COLUMNS).collect())


def test_process_latest_appends_newest_file_each_run(spark, scratch):
    history = _history(spark, scratch)
    before = read_history(spark, history).count()
    new = [record(id="n", name="New", last_updated="2024-03-05T00:00:00Z", current_price=1.0,
                  market_cap=100, total_volume=1.0, circulating_supply=1.0, total_supply=1.0)]
    files = _files(spark, [("crypto_market_data_raw_2024-03-04_00-00-00.json", "[]"),
                           ("crypto_market_data_raw_2024-03-05_00-00-00.json", _body(new))])
    assert pipeline.process_latest(spark, files, history).count() == before + 1
    assert pipeline.process_latest(spark, files, history).count() == before + 2


def test_gate_failure_writes_nothing(spark, scratch):
    history = _history(spark, scratch)
    before = _multiset(read_history(spark, history))
    bad = [record(id=f"x{i}", current_price=-1.0, last_updated="2024-03-05T00:00:00Z") for i in range(9)]
    good = [record(id="ok", current_price=1.0, market_cap=10, total_volume=1.0,
                   circulating_supply=1.0, total_supply=1.0, last_updated="2024-03-05T00:00:00Z")]
    files = _files(spark, [("crypto_market_data_raw_2024-03-05_00-00-00.json", _body(bad + good))])
    with pytest.raises(QualityGateError):  # exactly 10% valid fails
        pipeline.process_latest(spark, files, history)
    assert _multiset(read_history(spark, history)) == before
    with pytest.raises(FileNotFoundError):
        pipeline.process_latest(spark, _files(spark, []), history)


def test_backfill_replaces_every_date(spark, scratch):
    history = _history(spark, scratch)
    only_new = [record(id="n", name="New", last_updated="2024-04-01T00:00:00Z", current_price=1.0,
                       market_cap=100, total_volume=1.0, circulating_supply=1.0, total_supply=1.0)]
    out = pipeline.process_backfill(spark, raw_frame(spark, only_new), history)
    assert [r.id for r in out.collect()] == ["n"]
    first = _multiset(out)
    again = pipeline.process_backfill(spark, raw_frame(spark, only_new), history)
    assert _multiset(again) == first


def test_merge_is_idempotent_and_raises_update_times(spark, scratch):
    history = _history(spark, scratch)
    rows = golden_rows()
    later = dict(rows[0], last_updated="2024-03-01T18:00:00.000Z")  # same observation, later time
    new = dict(rows[0], id="n", name="New")
    records = raw_frame(spark, [later, new])
    merged = pipeline.merge_into_history(spark, records, history)
    alpha = merged.filter("id = 'a' and updated_date = '2024-03-01'").collect()
    assert len(alpha) == 1 and alpha[0].last_updated.hour == 18
    assert merged.filter("id = 'n'").count() == 1
    first = _multiset(merged)
    again = pipeline.merge_into_history(spark, records, history)
    assert _multiset(again) == first


def test_compact_collapses_repeats_in_place(spark, scratch):
    history = _history(spark, scratch)
    stored = _multiset(read_history(spark, history))
    append_partitioned(read_history(spark, history), os.path.join(scratch, "copy"))
    append_partitioned(read_history(spark, os.path.join(scratch, "copy")), history)
    assert len(_multiset(read_history(spark, history))) == 2 * len(stored)
    assert _multiset(pipeline.compact_history(spark, history)) == stored
    assert _multiset(pipeline.compact_history(spark, history)) == stored


def _land(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(_body(rows) if isinstance(rows, list) else rows)


def test_stream_ingest_survives_restart_and_replay(spark, scratch):
    history = _history(spark, scratch, golden_rows()[:4])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = IngestPaths(landing, history, os.path.join(scratch, "ckpt"),
                        os.path.join(scratch, "state"), os.path.join(scratch, "coverage"))
    rows = golden_rows()
    _land(landing, "crypto_market_data_raw_2024-03-02_00-00-00.json", rows[4:10])
    _land(landing, "crypto_market_data_raw_2024-03-02_06-00-00.json", '[{"id": "a"')
    first = _multiset(ingest_incremental(spark, paths))
    assert len(first) == 3 + 5  # the corrupt file adds nothing
    # restart with nothing new: unchanged
    assert _multiset(ingest_incremental(spark, paths)) == first
    # the same content under a new name, plus a late row for an old date
    _land(landing, "crypto_market_data_raw_2024-03-03_00-00-00.json", rows[4:10])
    late = dict(rows[0], id="late", name="Late")
    _land(landing, "crypto_market_data_raw_2024-03-04_00-00-00.json", [late])
    after = ingest_incremental(spark, paths)
    assert after.count() == len(first) + 1
    assert after.filter("id = 'late'").first().updated_date.isoformat() == "2024-03-01"
    # a fresh checkpoint replays every file: nothing is added twice
    replay = IngestPaths(landing, history, os.path.join(scratch, "ckpt2"),
                         os.path.join(scratch, "state2"))
    assert _multiset(ingest_incremental(spark, replay)) == _multiset(after)
    report = {r.snapshot_file: r.passed for r in ingest_report(spark, paths).collect()}
    assert report["crypto_market_data_raw_2024-03-02_06-00-00.json"] is False
    coverage = {r.updated_date: r.coin_count for r in streamed_coverage(spark, paths).collect()}
    expected = {r.updated_date: r.coin_count for r in daily_coverage(after).collect()}
    assert coverage == expected


def test_file_names_decide_whatever_the_write_times(spark, scratch):
    rows = golden_rows()
    results = []
    for times in ((1, 2, 3), (3, 2, 1)):
        base = os.path.join(scratch, f"run-{times[0]}")
        os.makedirs(base)
        history = _history(spark, base, rows[:4])
        landing = os.path.join(base, "landing")
        os.makedirs(landing)
        later = [dict(r, last_updated="2024-03-02T09:00:00Z") for r in rows[4:8]]
        for hour, (time, content) in enumerate(zip(times, (rows[4:8], later, rows[4:10]), strict=True)):
            name = f"crypto_market_data_raw_2024-03-02_0{hour}-00-00.json"
            _land(landing, name, content)
            os.utime(os.path.join(landing, name), (1e9 + time, 1e9 + time))
        paths = IngestPaths(landing, history, os.path.join(base, "ckpt"), os.path.join(base, "state"))
        results.append(_multiset(ingest_incremental(spark, paths)))
    assert results[0] == results[1]


def test_interrupted_append_is_made_good(spark, scratch):
    """Part of a batch is stored already when the stream runs it again."""
    history = _history(spark, scratch, golden_rows()[:4])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = IngestPaths(landing, history, os.path.join(scratch, "ckpt"),
                        os.path.join(scratch, "state"), os.path.join(scratch, "coverage"))
    new = [dict(golden_rows()[0], id=f"n{d}", name=f"N{d}", last_updated=f"2024-05-0{d}T00:00:00Z") for d in (1, 2)]
    _land(landing, "crypto_market_data_raw_2024-05-01_00-00-00.json", "[]")
    ingest_incremental(spark, paths)
    half = pipeline.validate_and_stage(raw_frame(spark, new[:1]), os.path.join(scratch, "half")).valid
    append_partitioned(half, history)
    _land(landing, "crypto_market_data_raw_2024-05-03_00-00-00.json", new)
    after = ingest_incremental(spark, paths)
    assert after.filter("id like 'n%'").count() == 2
    kept = {r.updated_date: r.coin_count for r in streamed_coverage(spark, paths).collect()}
    assert kept == {r.updated_date: r.coin_count for r in daily_coverage(after).collect()}
    report = {r.snapshot_file: (r.rows_before, r.passed) for r in ingest_report(spark, paths).collect()}
    assert report["crypto_market_data_raw_2024-05-01_00-00-00.json"] == (0, False)


def test_daily_runs_on_two_days_publish_to_one_place(spark, scratch):
    history, analytics = _history(spark, scratch), os.path.join(scratch, "analytics")
    landing = os.path.join(scratch, "landed")
    for day in (5, 6, 6):
        name = f"crypto_market_data_raw_2024-03-0{day}_00-00-00.json"
        new = [dict(golden_rows()[0], id=i, name=i, last_updated=f"2024-03-0{day}T00:00:00Z", snapshot_file=name) for i in "xy"]
        board = pipeline.run_pipeline(spark, raw_frame(spark, new), landing, history, analytics)
        names = {r.name for r in board.collect()}
        assert {"x", "y"} <= names and board.count() == len(names)
    assert sorted(n for n in os.listdir(landing) if n.endswith(".json")) == [
        f"crypto_market_data_raw_2024-03-0{day}_00-00-00.json" for day in (5, 6)
    ]
    stored = read_history(spark, history)
    for table in pipeline.ANALYTICS_TABLES:
        published = read_release(spark, analytics)[table]
        if table.startswith("current"):
            dates = {str(r[0]): r[1] for r in published.groupBy("updated_date").count().collect()}
            # the second day was run twice, and appended twice
            assert dates == {"2024-03-05": 2, "2024-03-06": 4}
        else:
            assert published.count() == published.select("name").distinct().count() > 2
    assert stored.filter("updated_date = '2024-03-06'").count() == 4


def test_validation_delivers_report_and_rejected_ids(spark, scratch):
    bad = record(id="bad", current_price=-1.0, last_updated="2024-03-05T00:00:00Z")
    outcome = pipeline.validate_and_stage(raw_frame(spark, [*golden_rows(), bad]), os.path.join(scratch, "run"))
    assert "bad" in {r[0] for r in outcome.rejected_ids.collect()}
    assert outcome.report["rows_before"] > outcome.report["rows_after"] == outcome.valid.count()
    written = spark.read.parquet(os.path.join(scratch, "run_report")).first()
    assert written.rows_before == outcome.report["rows_before"]


def test_catching_up_skips_failing_files(spark, scratch):
    history, analytics = _history(spark, scratch), os.path.join(scratch, "analytics")
    days = [[dict(golden_rows()[0], id="n", name="N", last_updated=f"2024-04-0{d}T00:00:00Z")] for d in (1, 2)]
    names = [f"crypto_market_data_raw_2024-04-0{d}_00-00-00.json" for d in (1, 2, 3)]
    files = _files(spark, list(zip(names, [*map(_body, days), "[]"], strict=True)))
    published, failed = pipeline.catch_up_daily_runs(spark, files, history, analytics)
    assert list(failed) == names[2:]
    assert sorted(str(r.updated_date) for r in published.collect()) == ["2024-04-01", "2024-04-02"]
    report = {r.file_name: r for r in spark.read.parquet(os.path.join(analytics, "run_report")).collect()}
    assert [report[name].passed for name in names] == [True, True, False]
    assert report[names[0]].rows_after == 1 and report[names[2]].error == failed[names[2]]


def test_a_longer_backlog_takes_no_more_jobs(spark, scratch):
    def catch_up(runs):
        folder = os.path.join(scratch, str(len(runs)))
        history, files = _history(spark, folder), []
        for number, days in enumerate(runs, 1):
            rows = [dict(golden_rows()[0], id=f"run{number}", name=f"run{number}", last_updated=f"2024-{day}T00:00:00Z") for day in days]
            files.append((f"crypto_market_data_raw_2024-05-{number:02d}_00-00-00.json", _body(rows)))
        spark.sparkContext.setJobGroup(folder, "")
        published, failed = pipeline.catch_up_daily_runs(spark, _files(spark, files), history, os.path.join(folder, "analytics"))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert not failed
        return jobs, sorted((str(r.updated_date)[5:], r.name) for r in published.collect() if r.name.startswith("run"))

    short, found = catch_up([["04-01"], ["04-02"]])
    assert found == [("04-01", "run1"), ("04-02", "run2")]
    # Run 1 brings nothing new.  Run 4 comes too late for 04-01, run 5 skips a day that run 6 brings.
    runs = [["03-01"], ["04-01"], ["04-01"], ["04-01", "04-02"], ["04-04"], ["04-03", "04-04"]]
    long, found = catch_up(runs)
    assert found == [("04-01", "run2"), ("04-01", "run3"), ("04-02", "run4"), ("04-04", "run5"), ("04-04", "run6")]
    assert long < 1.5 * short


def test_failed_replacement_leaves_the_history(spark, scratch):
    history = _history(spark, scratch)
    before = read_history(spark, history)
    rows = _multiset(before)
    failing = before.withColumn("name", F.when(F.col("id") == "a", F.raise_error(F.lit("made up"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="made up"):
        overwrite_partitioned(failing, history)
    assert _multiset(read_history(spark, history)) == rows
    overwrite_partitioned(before.filter("id = 'a'"), history)
    append_partitioned(before.filter("id = 'c'"), history)
    assert {r.id for r in read_history(spark, history).collect()} == {"a", "c"}


def test_readers_see_tables_of_one_run(spark, scratch):
    def table(**columns):
        return spark.createDataFrame([tuple(columns.values())], list(columns)).withColumn("updated_date", F.to_date("updated_date"))

    assert read_release(spark, scratch) == {}
    for day, value in (("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-02", 3)):
        release = Release(spark, scratch)
        release.write_dates("by_date", table(n=value, updated_date=day))
        release.write("whole", spark.range(value))
        release.write_dates("empty", table(n=0, updated_date=day).limit(0))
        release.finish()
    before = read_release(spark, scratch)
    broken = Release(spark, scratch)  # dies before its last table
    broken.write_dates("by_date", table(n=9, updated_date="2024-03-01"))
    broken.write("whole", spark.range(9))
    for tables in (before, read_release(spark, scratch)):
        assert sorted(tables) == ["by_date", "whole"]
        assert sorted((r.n, str(r.updated_date)) for r in tables["by_date"].collect()) == [(1, "2024-03-01"), (3, "2024-03-02")]
        assert tables["whole"].count() == 3
    following = Release(spark, scratch)
    following.write("whole", spark.range(4))
    following.finish()
    after = read_release(spark, scratch)
    assert after["whole"].count() == 4 and {r.n for r in after["by_date"].collect()} == {1, 3}
