"""Jobs over a dataset folder: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name: ``market_snapshots`` (raw coin
records with their ``snapshot_file``), ``price_history`` (the processed
history) and ``landing_files`` (raw snapshot files, one row per file with its
name and body).  Every job returns a lazy DataFrame; jobs that validate run
the quality gate first, and jobs that publish write under a fresh folder of
the session's shared job folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotegrid.functions.timestamps import (
    date_from_text,
    fetch_date_from_name,
    fetch_time_from_name,
    unparsable_text,
)
from quotegrid.operators import history as hist
from quotegrid.operators.metrics import (
    asset_metrics,
    avg_market_cap_table,
    avg_price_table,
    join_metric_tables as join_metric_tables_op,
    volume_ratio_table,
    leaderboard,
    peak_ratio_rows,
    rank_avg_market_cap,
    rank_avg_price,
    rank_peak_ratio,
)
from quotegrid.operators import coverage, trends
from quotegrid.operators.labels import label_history
from quotegrid.operators.observations import dedup_observations, with_series_stats
from quotegrid.operators.validation import (
    rejected_ids as rejected_ids_op,
    rejection_reason_counts as rejection_counts_op,
    valid_rows,
    validation_report as validation_report_op,
    with_rule_flags,
)
from quotegrid.plans import pipeline
from quotegrid.plans.leaderboard_history import leaderboard_backtest as board_backtest
from quotegrid.plans.leaderboard_history import leaderboard_history as board_history
from quotegrid.plans.sql_view import averages_via_sql
from quotegrid.schema import (
    PROCESSED_COLUMNS,
    RECORD_COLUMNS,
    SNAPSHOT_FILE,
    TIMESTAMP_COLUMNS,
    measure_columns,
)
from quotegrid.sources import snapshots
from quotegrid.sources.drift import schema_drift
from quotegrid.sources.snapshots import is_whole_json, land_snapshots, parse_snapshot_bodies
from quotegrid.sources.history import overwrite_table, replace_partitions
from quotegrid.sources.tables import (
    LANDING_FILES,
    MARKET_SNAPSHOTS,
    PRICE_HISTORY,
    read_table,
    work_dir,
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_HISTORY)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKET_SNAPSHOTS)


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)


def _flagged(raw: DataFrame, per_file: bool = False) -> DataFrame:
    return with_rule_flags(dedup_observations(raw, per_file=per_file, keep_text_flag=True))


def _gated_valid(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Valid observations of ``raw``; raises if the survival gate fails.

    The flagged observations are staged once under the shared job folder:
    the gate reads three columns of the staged table and the valid rows come
    from it, so the dedup shuffle runs once.
    """
    return pipeline.validate_and_stage(raw, work_dir(spark, "validated")).valid


def _published_by_date(table: DataFrame, path: str) -> DataFrame:
    replace_partitions(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(table.columns)


def _published(table: DataFrame, path: str) -> DataFrame:
    overwrite_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# --- reports over the processed history -----------------------------------


def current_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date's rows ranked by price, highest first."""
    ranked = hist.current_price_ranking(_history(spark, data_dir))
    return _published_by_date(ranked, work_dir(spark, "current-prices"))


def current_market_cap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date's rows ordered by cap, largest first."""
    stored = _published_by_date(hist.current_rows(_history(spark, data_dir)), work_dir(spark, "current-caps"))
    return stored.orderBy(F.col("market_cap").desc_nulls_last())


def rank_current_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date's rows with a computed cap rank."""
    return hist.current_market_cap_ranking(_history(spark, data_dir))


def current_price_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-priced rows of the latest date, with price ranks."""
    top = hist.top_n(
        hist.current_rows(_history(spark, data_dir)),
        n,
        F.col("current_price").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("market_cap").desc_nulls_last(),
        F.col("total_volume").desc_nulls_last(),
    )
    # Whatever is priced above a row of the top is in the top as well.
    by_price = Window.orderBy(F.col("current_price").desc_nulls_last())
    return top.withColumn("current_price_rank", F.rank().over(by_price))


def avg_market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cap per name over the whole history, ranked highest first."""
    metrics = asset_metrics(_history(spark, data_dir)).select("name", "avg_market_cap")
    ranked = rank_avg_market_cap(metrics).select("name", "avg_market_cap", "avg_market_cap_rank")
    return _published(ranked, work_dir(spark, "average-caps"))


def avg_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean price per name, rounded to 3 places, ranked highest first."""
    metrics = asset_metrics(_history(spark, data_dir)).select("name", "average_price")
    ranked = rank_avg_price(metrics).select("name", "average_price", "avg_price_rank")
    return _published(ranked, work_dir(spark, "average-prices"))


def volume_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's peak volume-to-cap ratio, ranked highest first."""
    metrics = asset_metrics(_history(spark, data_dir)).select(
        "name", "vol_market_ratio", "total_volume"
    )
    ranked = rank_peak_ratio(metrics).select("name", "vol_market_ratio", "total_volume", "vol_market_rank")
    return _published(ranked, work_dir(spark, "volume-ratios"))


def peak_ratio_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's peak ratio row with its price, cap and date, ranked."""
    return peak_ratio_rows(_history(spark, data_dir))


def top_performing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted leaderboard by name, best first."""
    board = _published(leaderboard(_history(spark, data_dir), "name"), work_dir(spark, "leaderboard"))
    return board.orderBy("top_performing_rank", "name")


def leaderboard_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best leaderboard rows, ties at the cut ordered by name."""
    board = leaderboard(_history(spark, data_dir), "name")
    return board.orderBy("top_performing_rank", "name").limit(n)


def leaderboard_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted leaderboard keyed by coin id, best first."""
    return leaderboard(_history(spark, data_dir), "id")


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard as of each date, from rows dated up to that date."""
    return board_history(_history(spark, data_dir), "name")


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a known name per date."""
    return hist.daily_coverage(_history(spark, data_dir))


def daily_total_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cap per date, newest first."""
    return hist.daily_total_market_cap(_history(spark, data_dir))


def daily_price_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date's rows ranked by price, as each daily run would publish.

    Written to a fresh folder, partitioned by date, and read back.
    """
    ranked = hist.daily_rankings(_history(spark, data_dir), "current_price", "current_price_rank")
    return _published_by_date(ranked, work_dir(spark, "price-rankings"))


def daily_market_cap_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date's rows ranked by cap, written by date as the price ranking is."""
    ranked = hist.daily_rankings(
        _history(spark, data_dir), "market_cap", "current_market_cap_rank"
    )
    return _published_by_date(ranked, work_dir(spark, "cap-rankings"))


def approx_daily_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct coin ids per date (1% standard error)."""
    return hist.approx_daily_distinct_ids(_history(spark, data_dir))


def asset_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: distinct dates seen, rows, first and last date, span."""
    return hist.asset_day_coverage(_history(spark, data_dir))


def latest_row_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's own newest row."""
    return hist.latest_row_per_asset(_history(spark, data_dir))


def latest_per_asset_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin's newest row ranked by price."""
    return hist.latest_per_asset_price_ranking(_history(spark, data_dir))


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins missing from the latest date, with their lag in days."""
    return hist.stale_assets(_history(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by more than one coin id."""
    return hist.shared_names(_history(spark, data_dir))


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's daily close and its change since its previous date."""
    return hist.daily_price_changes(_history(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A like-for-like capitalisation index over the history's dates."""
    return trends.market_index(_history(spark, data_dir))


def asset_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's total return, volatility and deepest fall."""
    return trends.asset_risk(_history(spark, data_dir))


def trailing_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated coins of the past seven days and of all days so far, per date."""
    path = work_dir(spark, "coin-sketches")
    return coverage.trailing_distinct_coins(pipeline.stage(coverage.daily_coin_sketches(_history(spark, data_dir)), path))


def leaderboard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, whether the leaderboard's best coins gained more than all ranked ones."""
    return board_backtest(_history(spark, data_dir))


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with each coin's symbol and logo at the time, and its latest name."""
    return label_history(_history(spark, data_dir), trends.asset_periods(_raw(spark, data_dir)))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-to-cap ratio of every history row, 0.0 without a positive cap."""
    return hist.guarded_ratio(_history(spark, data_dir))


def publish_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six analytics tables from the stored history.

    Tables go to a fresh folder under the shared job folder; the leaderboard
    is returned as written.
    """
    return pipeline.publish_analytics(
        spark, _history(spark, data_dir), work_dir(spark, "analytics")
    )


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history in its processed column order."""
    return _history(spark, data_dir).select(*PROCESSED_COLUMNS)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the history's latest date."""
    return hist.latest_date(_history(spark, data_dir))


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name averages computed in SQL over the ``crypto_prices`` view."""
    return averages_via_sql(_history(spark, data_dir))


def join_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard built by joining the three ranked metric tables."""
    history = _history(spark, data_dir)
    board = join_metric_tables_op(
        avg_market_cap_table(history), avg_price_table(history), volume_ratio_table(history)
    )
    return board.orderBy("top_performing_rank", "name")


# --- processing of raw records ---------------------------------------------


def sparkline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with its price series reduced to mean, high and low."""
    return with_series_stats(_raw(spark, data_dir))


def hourly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's hourly prices, rebuilt from the series of all raw records."""
    return trends.hourly_prices(_raw(spark, data_dir))


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's names, symbols and logos with their periods of validity."""
    return trends.asset_periods(_raw(spark, data_dir))


def dedup_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records collapsed to observations, in processed form."""
    return dedup_observations(_raw(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid processed observations; raises if the survival gate fails."""
    return _gated_valid(spark, _raw(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw archive."""
    return validation_report_op(_flagged(_raw(spark, data_dir)))


def rejected_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin ids left without any valid observation."""
    return rejected_ids_op(_flagged(_raw(spark, data_dir)))


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations failing each of the six rules."""
    return rejection_counts_op(_flagged(_raw(spark, data_dir)))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid observations with their rule flags, written beside the history."""
    return pipeline.quarantine_rejected(spark, _raw(spark, data_dir), work_dir(spark, "history"))


def archive_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard over the validated archive of all raw records."""
    return leaderboard(_gated_valid(spark, _raw(spark, data_dir)), "name")


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history a daily job would build, one snapshot file at a time.

    Each file is deduplicated and gated on its own; valid rows of passing
    files are kept, so an observation in several files appears once per
    file.
    """
    flagged = pipeline.stage(_flagged(_raw(spark, data_dir), per_file=True), work_dir(spark, "replay"))
    per_file = flagged.groupBy(SNAPSHOT_FILE).agg(
        F.count(F.lit(1)).alias("__before"),
        F.count_if(F.col("__valid")).alias("__after"),
    )
    passing = per_file.filter(
        (F.col("__before") > 0) & (F.col("__after") > F.lit(0.1) * F.col("__before"))
    ).select(SNAPSHOT_FILE)
    kept = flagged.join(passing, SNAPSHOT_FILE, "left_semi")
    return valid_rows(kept)


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records dated before the day their snapshot was fetched."""
    raw = _raw(spark, data_dir).select(SNAPSHOT_FILE, "id", "name", "last_updated")
    dated = raw.withColumns(
        {
            "updated_date": date_from_text("last_updated"),
            "fetch_date": fetch_date_from_name(SNAPSHOT_FILE),
        }
    )
    return dated.filter(F.col("updated_date") < F.col("fetch_date")).withColumn(
        "days_late", F.datediff("fetch_date", "updated_date")
    )


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw record and timestamp column whose text is unparsable."""
    raw = _raw(spark, data_dir).select(SNAPSHOT_FILE, "id", *TIMESTAMP_COLUMNS)
    long = raw.unpivot([SNAPSHOT_FILE, "id"], TIMESTAMP_COLUMNS, "column_name", "value")
    return long.filter(unparsable_text("value"))


def snapshot_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: rows, exact repeats and observations after dedup."""
    raw = _raw(spark, data_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_file = distinct_rows.groupBy(SNAPSHOT_FILE).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("__distinct")
    )
    observations = (
        dedup_observations(raw, per_file=True)
        .groupBy(SNAPSHOT_FILE)
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    return per_file.join(observations, SNAPSHOT_FILE).select(
        SNAPSHOT_FILE,
        F.col("row_count").cast("bigint"),
        (F.col("row_count") - F.col("__distinct")).cast("bigint").alias("exact_repeats"),
        "observations",
    )


def select_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measure columns of the raw record schema."""
    raw = _raw(spark, data_dir).drop(SNAPSHOT_FILE)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.lit(pos).cast("int").alias("position"),
        )
        for name, dtype, pos in measure_columns(raw.schema)
    ]
    empty = F.array().cast("array<struct<column_name:string,data_type:string,position:int>>")
    return spark.range(1).select(F.inline(F.array(*rows) if rows else empty))


def land_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each snapshot's records as JSON under a fresh folder."""
    raw = _raw(spark, data_dir).select(SNAPSHOT_FILE, *RECORD_COLUMNS)
    return land_snapshots(raw, work_dir(spark, "landed"))


def process_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a history from the whole raw archive, in a fresh folder."""
    return pipeline.process_backfill(
        spark, _raw(spark, data_dir), work_dir(spark, "history")
    )


# --- landed snapshot files --------------------------------------------------


def scan_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file parsed with the fixed record schema."""
    return parse_snapshot_bodies(_landing(spark, data_dir))


def scan_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive stored as JSON Lines, which many tasks can share, and read back."""
    path = work_dir(spark, "record-lines")
    snapshots.write_record_lines(_raw(spark, data_dir), path)
    return snapshots.scan_record_lines(spark, path).drop("source_file")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON kinds found in landed files, with the values that reading loses."""
    return schema_drift(_landing(spark, data_dir))


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file: fetch time, parse status, counts and earlier copy.

    Parsing status and counts are per-row expressions over the body (the
    array of one file lives in one row anyway).  Identical bodies are found
    by SHA-256 digest: one narrow aggregate of (digest, name) pairs, never
    shuffling the bodies themselves.
    """
    files = _landing(spark, data_dir)
    ids = F.from_json("body", "array<struct<id:string>>")
    described = files.select(
        "file_name",
        fetch_time_from_name("file_name").alias("fetched_at"),
        F.when(is_whole_json("body"), F.json_array_length("body")).cast("bigint").alias("records"),
        F.size(
            F.array_distinct(
                F.filter(F.transform(ids, lambda r: r["id"]), lambda i: i.isNotNull())
            )
        ).alias("__ids"),
        F.sha2("body", 256).alias("__digest"),
    )
    first_copy = described.groupBy("__digest").agg(F.min("file_name").alias("__first"))
    return described.join(first_copy, "__digest").select(
        "file_name",
        "fetched_at",
        F.col("records").isNotNull().alias("parsed"),
        "records",
        F.when(
            F.col("records").isNotNull(), F.coalesce(F.col("__ids"), F.lit(0))
        ).cast("bigint").alias("distinct_ids"),
        F.when(F.col("__first") < F.col("file_name"), F.col("__first")).alias(
            "duplicate_of"
        ),
    )


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records read, observations, valid rows, gate outcome."""
    files = _landing(spark, data_dir)
    records = parse_snapshot_bodies(files, source_col=SNAPSHOT_FILE)
    read_counts = records.groupBy(SNAPSHOT_FILE).agg(F.count(F.lit(1)).alias("rows_read"))
    flagged = _flagged(records, per_file=True)
    counts = flagged.groupBy(SNAPSHOT_FILE).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("__valid")).alias("rows_after"),
    )
    names = files.select(F.col("file_name"))
    out = names.join(
        read_counts, names["file_name"] == read_counts[SNAPSHOT_FILE], "left"
    ).drop(SNAPSHOT_FILE)
    out = out.join(counts, out["file_name"] == counts[SNAPSHOT_FILE], "left").drop(
        SNAPSHOT_FILE
    )
    before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint")
    after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        before.alias("rows_before"),
        after.alias("rows_after"),
        ((before > 0) & (after > F.lit(0.1) * before)).alias("passed"),
    )


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the coins of the raw archive and of the history, and where they differ."""
    valid = valid_rows(_flagged(_raw(spark, data_dir)))
    return hist.reconcile(valid, _history(spark, data_dir))
