"""The jobs' results restated as DuckDB SQL, for cross-engine checks.

Each constant is one query over views named after the dataset's tables
(``market_snapshots``, ``price_history``, ``landing_files``) and returns what
the job of the same purpose returns.  The SQL is written independently of
the Spark plans: plain window ranks, exact integer arithmetic for half-up
rounding (prices and volumes taken as their shortest decimal text), and
timestamps parsed with DuckDB's own casts behind the same grammar check.
"""

from __future__ import annotations


def _parse(text: str) -> str:
    """SQL: timestamp of an accepted ISO text, else NULL (UTC when no offset)."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]"
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_cast(CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _written_date(text: str) -> str:
    return f"CASE WHEN ({_parse(text)}) IS NOT NULL THEN try_cast(substr({text}, 1, 10) AS DATE) END"


def _units(value: str, scale: int) -> str:
    """SQL: a double's shortest decimal text as an integer count of 10^-scale units."""
    return (
        f"replace(CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38,{scale})) AS VARCHAR), "
        f"'.', '')::HUGEINT"
    )


def _half_up_ratio(volume: str, cap: str) -> str:
    """SQL: round(volume / cap, 5) half away from zero, exactly (non-negative inputs)."""
    units = _units(volume, 10)
    den = f"({cap})::HUGEINT * 10000000000"
    return f"((200000 * {units} + {den}) // (2 * {den}))::DOUBLE / 100000"


def _half_up_mean_price(price: str) -> str:
    """SQL aggregate: exact mean of prices rounded half up to 3 places."""
    units = f"sum({_units(price, 18)})"
    n = f"count({price})::HUGEINT * 1000000000000000000"
    return f"((2000 * {units} + {n}) // (2 * {n}))::DOUBLE / 1000"


_RECORD_KEY = (
    "ath, ath_change_percentage, ath_date, atl, atl_change_percentage, atl_date, "
    "circulating_supply, current_price, fully_diluted_valuation, high_24h, id, image, "
    "low_24h, market_cap, market_cap_change_24h, market_cap_change_percentage_24h, "
    "market_cap_rank, max_supply, name, price_change_24h, price_change_percentage_24h, "
    "roi, symbol, total_supply, total_volume, avg_7d, max_7d, low_7d, updated_date"
)

_PROCESSED = (
    "ath, ath_change_percentage, ath_date, atl, atl_change_percentage, atl_date, "
    "circulating_supply, current_price, fully_diluted_valuation, high_24h, id, last_updated, "
    "low_24h, market_cap, market_cap_change_24h, market_cap_change_percentage_24h, "
    "market_cap_rank, max_supply, name, price_change_24h, price_change_percentage_24h, "
    "total_supply, total_volume, avg_7d, max_7d, low_7d, updated_date"
)

_SERIES_STATS = """
    CASE WHEN len(sparkline_in_7d.price) > 0
              AND list_count(sparkline_in_7d.price) = len(sparkline_in_7d.price)
         THEN list_sum(sparkline_in_7d.price) / len(sparkline_in_7d.price) END AS avg_7d,
    list_max(sparkline_in_7d.price) AS max_7d,
    list_min(sparkline_in_7d.price) AS low_7d"""

# Raw records collapsed to observations (optionally per snapshot file), in
# processed form, with the six rule flags and a validity column.
def _observations(per_file: bool) -> str:
    extra = "snapshot_file, " if per_file else ""
    return f"""
enriched AS (
  SELECT *, {_SERIES_STATS},
    {_written_date('last_updated')} AS updated_date,
    ({_parse('last_updated')}) AS parsed_last_updated
  FROM market_snapshots
),
grouped AS (
  SELECT {extra}{_RECORD_KEY},
         max(parsed_last_updated) AS last_updated,
         bool_or(last_updated IS NOT NULL) AS text_present
  FROM enriched
  GROUP BY ALL
),
observations AS (
  SELECT {extra}ath, ath_change_percentage, ({_parse('ath_date')}) AS ath_date, atl,
         atl_change_percentage, ({_parse('atl_date')}) AS atl_date, circulating_supply,
         current_price, fully_diluted_valuation, high_24h, id, last_updated, low_24h,
         market_cap, market_cap_change_24h, market_cap_change_percentage_24h,
         market_cap_rank, max_supply, name, price_change_24h, price_change_percentage_24h,
         total_supply, total_volume, avg_7d, max_7d, low_7d, updated_date, text_present
  FROM grouped
),
flagged AS (
  SELECT *,
    (current_price IS NULL OR isnan(current_price) OR current_price < 0) AS bad_current_price,
    (market_cap IS NULL OR market_cap < 0) AS bad_market_cap,
    (total_volume IS NULL OR isnan(total_volume) OR total_volume < 0) AS bad_total_volume,
    (circulating_supply IS NULL OR isnan(circulating_supply) OR circulating_supply < 0)
        AS bad_circulating_supply,
    (total_supply IS NULL OR isnan(total_supply) OR total_supply < 0) AS bad_total_supply,
    (total_volume IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(total_volume)
        AND total_volume >= market_cap) AS volume_not_below_cap
  FROM observations
),
checked AS (
  SELECT *, NOT (bad_current_price OR bad_market_cap OR bad_total_volume
      OR bad_circulating_supply OR bad_total_supply OR volume_not_below_cap) AS is_valid
  FROM flagged
)"""


def _leaderboard(key: str, source: str) -> str:
    """SQL CTEs ending in ``board``: the weighted leaderboard keyed by ``key``."""
    return f"""
metrics AS (
  SELECT {key},
         sum(market_cap)::DOUBLE / count(market_cap) AS avg_market_cap,
         {_half_up_mean_price('current_price')} AS average_price,
         max(CASE WHEN total_volume <> 0 AND market_cap <> 0
                  THEN {{'r': {_half_up_ratio('total_volume', 'market_cap')}, 'v': total_volume}}
             END) AS peak
  FROM {source}
  GROUP BY {key}
),
ranked AS (
  SELECT {key}, avg_market_cap, average_price, peak.r AS vol_market_ratio,
         peak.v AS total_volume,
         rank() OVER (ORDER BY avg_market_cap DESC NULLS LAST)::INTEGER AS avg_market_cap_rank,
         rank() OVER (ORDER BY average_price DESC NULLS LAST)::INTEGER AS avg_price_rank
  FROM metrics
),
with_ratio AS (
  SELECT *, rank() OVER (ORDER BY vol_market_ratio DESC)::INTEGER AS vol_market_rank
  FROM ranked WHERE vol_market_ratio IS NOT NULL
),
scored AS (
  SELECT *, ((2 * (2 * avg_market_cap_rank + 2 * avg_price_rank + vol_market_rank) + 5) // 10)::DOUBLE
            AS top_performing_score
  FROM with_ratio WHERE {key} IS NOT NULL
),
board AS (
  SELECT {key}, avg_market_cap, avg_market_cap_rank, average_price, avg_price_rank,
         total_volume, vol_market_ratio, vol_market_rank, top_performing_score,
         rank() OVER (ORDER BY top_performing_score)::INTEGER AS top_performing_rank
  FROM scored
)"""


WEIGHTED_LEADERBOARD = f"""
WITH {_leaderboard('name', 'price_history')}
SELECT * FROM board ORDER BY top_performing_rank, name
"""

LEADERBOARD_TOP_FIVE = f"""
WITH {_leaderboard('name', 'price_history')}
SELECT * FROM board ORDER BY top_performing_rank, name LIMIT 5
"""

LEADERBOARD_BY_ID = f"""
WITH {_leaderboard('id', 'price_history')}
SELECT * FROM board ORDER BY top_performing_rank, id
"""

ARCHIVE_LEADERBOARD = f"""
WITH {_observations(False)},
valid AS (SELECT * FROM checked WHERE is_valid),
{_leaderboard('name', 'valid')}
SELECT * FROM board ORDER BY top_performing_rank, name
"""

AVG_MARKET_CAP_RANKING = f"""
WITH {_leaderboard('name', 'price_history')}
SELECT name, avg_market_cap, avg_market_cap_rank FROM ranked
"""

AVG_PRICE_RANKING = f"""
WITH {_leaderboard('name', 'price_history')}
SELECT name, average_price, avg_price_rank FROM ranked
"""

VOLUME_RATIO_RANKING = f"""
WITH {_leaderboard('name', 'price_history')}
SELECT name, vol_market_ratio, total_volume, vol_market_rank FROM with_ratio
"""

PEAK_RATIO_DETAIL = f"""
WITH peaks AS (
  SELECT name,
         max({{'r': {_half_up_ratio('total_volume', 'market_cap')}, 'v': total_volume,
              'd': coalesce(updated_date, DATE '0001-01-01'), 'p': current_price,
              'c': market_cap}}) AS peak
  FROM price_history
  WHERE total_volume <> 0 AND market_cap <> 0
  GROUP BY name
)
SELECT name, peak.r AS vol_market_ratio, peak.v AS total_volume, peak.p AS current_price,
       peak.c AS market_cap,
       CASE WHEN peak.d <> DATE '0001-01-01' THEN peak.d END AS updated_date,
       rank() OVER (ORDER BY peak.r DESC)::INTEGER AS vol_market_rank
FROM peaks
"""

_LATEST = """
latest AS (
  SELECT name, current_price, market_cap, market_cap_rank, updated_date, total_volume
  FROM price_history
  WHERE updated_date = (SELECT max(updated_date) FROM price_history)
)"""

LATEST_DATE_PRICE_RANKING = f"""
WITH {_LATEST}
SELECT *, rank() OVER (ORDER BY current_price DESC NULLS LAST)::INTEGER AS current_price_rank
FROM latest
"""

LATEST_DATE_CAP_ORDER = f"""
WITH {_LATEST}
SELECT * FROM latest ORDER BY market_cap DESC
"""

LATEST_DATE_CAP_RANKING = f"""
WITH {_LATEST}
SELECT *, rank() OVER (ORDER BY market_cap DESC NULLS LAST)::INTEGER AS current_market_cap_rank
FROM latest
"""

LATEST_DATE_PRICE_TOP_TEN = f"""
WITH {_LATEST},
ranked AS (
  SELECT *, rank() OVER (ORDER BY current_price DESC NULLS LAST)::INTEGER AS current_price_rank
  FROM latest
)
SELECT * FROM ranked
ORDER BY current_price_rank, name COLLATE "binary" ASC NULLS LAST, market_cap DESC NULLS LAST,
         total_volume DESC NULLS LAST
LIMIT 10
"""

DAILY_PRICE_RANKINGS = """
SELECT name, current_price, market_cap, market_cap_rank, updated_date, total_volume,
       rank() OVER (PARTITION BY updated_date ORDER BY current_price DESC NULLS LAST)::INTEGER
         AS current_price_rank
FROM price_history WHERE updated_date IS NOT NULL
"""

DAILY_CAP_RANKINGS = """
SELECT name, current_price, market_cap, market_cap_rank, updated_date, total_volume,
       rank() OVER (PARTITION BY updated_date ORDER BY market_cap DESC NULLS LAST)::INTEGER
         AS current_market_cap_rank
FROM price_history WHERE updated_date IS NOT NULL
"""

DAILY_NAMED_ROWS = """
SELECT updated_date, count(name) AS coin_count FROM price_history GROUP BY updated_date
"""

DAILY_TOTAL_CAP = """
SELECT updated_date, sum(market_cap)::BIGINT AS total_market_cap
FROM price_history GROUP BY updated_date ORDER BY updated_date DESC NULLS LAST
"""

ASSET_DAY_COVERAGE = """
SELECT id, count(DISTINCT updated_date) AS days_seen, count(*) AS row_count,
       min(updated_date) AS first_date, max(updated_date) AS last_date,
       (max(updated_date) - min(updated_date) + 1)::INTEGER AS span_days
FROM price_history WHERE id IS NOT NULL GROUP BY id
"""

_NEWEST_ROW = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY updated_date DESC NULLS LAST, last_updated DESC NULLS LAST,
               current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
               ath DESC NULLS LAST, ath_change_percentage DESC NULLS LAST, ath_date DESC NULLS LAST, atl DESC NULLS LAST, atl_change_percentage DESC NULLS LAST, atl_date DESC NULLS LAST, circulating_supply DESC NULLS LAST, fully_diluted_valuation DESC NULLS LAST, high_24h DESC NULLS LAST, id DESC NULLS LAST, low_24h DESC NULLS LAST, market_cap_change_24h DESC NULLS LAST, market_cap_change_percentage_24h DESC NULLS LAST, market_cap_rank DESC NULLS LAST, max_supply DESC NULLS LAST, name DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST, total_supply DESC NULLS LAST, total_volume DESC NULLS LAST, avg_7d DESC NULLS LAST, max_7d DESC NULLS LAST, low_7d DESC NULLS LAST) AS rn
    FROM price_history)
  WHERE rn = 1
)"""

NEWEST_ROW_PER_COIN = f"""
WITH {_NEWEST_ROW}
SELECT {_PROCESSED} FROM newest
"""

NEWEST_ROW_PRICE_RANKING = f"""
WITH {_NEWEST_ROW}
SELECT id, name, current_price, market_cap, updated_date, total_volume,
       rank() OVER (ORDER BY current_price DESC NULLS LAST)::INTEGER AS current_price_rank
FROM newest
"""

STALE_COINS = """
WITH dated AS (
  SELECT * FROM price_history WHERE id IS NOT NULL AND updated_date IS NOT NULL
),
top AS (
  SELECT * FROM (
    SELECT id, name, updated_date, row_number() OVER (
      PARTITION BY id ORDER BY updated_date DESC, last_updated DESC NULLS LAST,
                               name COLLATE "binary" ASC NULLS LAST) AS rn
    FROM dated)
  WHERE rn = 1
)
SELECT id, name, updated_date AS last_seen_date,
       ((SELECT max(updated_date) FROM price_history) - updated_date)::INTEGER AS days_stale
FROM top
WHERE updated_date < (SELECT max(updated_date) FROM price_history)
"""

NAMES_SHARED_BY_COINS = """
SELECT name, count(DISTINCT id) AS id_count, list_sort(list(DISTINCT id)) AS ids
FROM price_history WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
"""

GUARDED_VOLUME_RATIO = f"""
SELECT id, name, updated_date, last_updated, total_volume, market_cap,
       CASE WHEN market_cap > 0 THEN {_half_up_ratio('total_volume', 'market_cap')}
            ELSE 0.0 END AS vol_market_ratio
FROM price_history
"""

LEADERBOARD_AS_OF_EACH_DATE = f"""
WITH dates AS (SELECT DISTINCT updated_date AS as_of_date FROM price_history
               WHERE updated_date IS NOT NULL),
rows_as_of AS (
  SELECT d.as_of_date, h.* FROM dates d JOIN price_history h
    ON h.updated_date IS NOT NULL AND h.updated_date <= d.as_of_date
),
metrics AS (
  SELECT as_of_date, name,
         sum(market_cap)::DOUBLE / count(market_cap) AS avg_market_cap,
         {_half_up_mean_price('current_price')} AS average_price,
         max(CASE WHEN total_volume <> 0 AND market_cap <> 0
                  THEN {{'r': {_half_up_ratio('total_volume', 'market_cap')}, 'v': total_volume}}
             END) AS peak
  FROM rows_as_of GROUP BY as_of_date, name
),
ranked AS (
  SELECT as_of_date, name, avg_market_cap, average_price, peak.r AS vol_market_ratio,
         peak.v AS total_volume,
         rank() OVER (PARTITION BY as_of_date ORDER BY avg_market_cap DESC NULLS LAST)::INTEGER
           AS avg_market_cap_rank,
         rank() OVER (PARTITION BY as_of_date ORDER BY average_price DESC NULLS LAST)::INTEGER
           AS avg_price_rank
  FROM metrics
),
with_ratio AS (
  SELECT *, rank() OVER (PARTITION BY as_of_date ORDER BY vol_market_ratio DESC)::INTEGER
           AS vol_market_rank
  FROM ranked WHERE vol_market_ratio IS NOT NULL
),
scored AS (
  SELECT *, ((2 * (2 * avg_market_cap_rank + 2 * avg_price_rank + vol_market_rank) + 5) // 10)::DOUBLE
            AS top_performing_score
  FROM with_ratio WHERE name IS NOT NULL
)
SELECT as_of_date, name, avg_market_cap, avg_market_cap_rank, average_price, avg_price_rank,
       total_volume, vol_market_ratio, vol_market_rank, top_performing_score,
       rank() OVER (PARTITION BY as_of_date ORDER BY top_performing_score)::INTEGER
         AS top_performing_rank
FROM scored
"""

SERIES_STATS = f"""
SELECT * EXCLUDE (sparkline_in_7d), {_SERIES_STATS}
FROM market_snapshots
"""

DEDUPLICATED_OBSERVATIONS = f"""
WITH {_observations(False)}
SELECT {_PROCESSED} FROM observations
"""

VALID_OBSERVATIONS = f"""
WITH {_observations(False)}
SELECT {_PROCESSED} FROM checked WHERE is_valid
"""

VALIDATION_COUNTS = f"""
WITH {_observations(False)}
SELECT count(*) AS rows_before, count(*) FILTER (WHERE is_valid) AS rows_after,
       count(*) FILTER (WHERE NOT is_valid) AS rows_rejected,
       count(*) FILTER (WHERE updated_date IS NULL AND text_present) AS unparsed_timestamps,
       count(*) > 0 AND count(*) FILTER (WHERE is_valid) * 10 > count(*) AS passed
FROM checked
"""

IDS_WITHOUT_VALID_ROWS = f"""
WITH {_observations(False)}
SELECT id FROM checked GROUP BY id HAVING NOT bool_or(is_valid)
"""

FAILED_ROWS_PER_RULE = f"""
WITH {_observations(False)}
SELECT * FROM (
  SELECT 'current_price' AS rule, count(*) FILTER (WHERE bad_current_price) AS failed_rows FROM checked
  UNION ALL SELECT 'market_cap', count(*) FILTER (WHERE bad_market_cap) FROM checked
  UNION ALL SELECT 'total_volume', count(*) FILTER (WHERE bad_total_volume) FROM checked
  UNION ALL SELECT 'circulating_supply', count(*) FILTER (WHERE bad_circulating_supply) FROM checked
  UNION ALL SELECT 'total_supply', count(*) FILTER (WHERE bad_total_supply) FROM checked
  UNION ALL SELECT 'volume_below_cap', count(*) FILTER (WHERE volume_not_below_cap) FROM checked
)
"""

QUARANTINED_OBSERVATIONS = f"""
WITH {_observations(False)}
SELECT {_PROCESSED}, bad_current_price, bad_market_cap, bad_total_volume,
       bad_circulating_supply, bad_total_supply, volume_not_below_cap
FROM checked WHERE NOT is_valid
"""

PER_FILE_DAILY_RUNS = f"""
WITH {_observations(True)},
passing AS (
  SELECT snapshot_file FROM checked GROUP BY snapshot_file
  HAVING count(*) > 0 AND count(*) FILTER (WHERE is_valid) * 10 > count(*)
)
SELECT {_PROCESSED} FROM checked
WHERE is_valid AND snapshot_file IN (SELECT snapshot_file FROM passing)
"""

ROWS_DATED_BEFORE_FETCH = f"""
WITH dated AS (
  SELECT snapshot_file, id, name, last_updated,
         {_written_date('last_updated')} AS updated_date,
         try_cast(regexp_extract(snapshot_file,
           '^crypto_market_data_raw_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.json$', 1)
           AS DATE) AS fetch_date
  FROM market_snapshots
)
SELECT *, (fetch_date - updated_date)::INTEGER AS days_late
FROM dated WHERE updated_date < fetch_date
"""

UNPARSABLE_TIMESTAMP_TEXTS = f"""
WITH long AS (
  SELECT snapshot_file, id, 'last_updated' AS column_name, last_updated AS value FROM market_snapshots
  UNION ALL SELECT snapshot_file, id, 'ath_date', ath_date FROM market_snapshots
  UNION ALL SELECT snapshot_file, id, 'atl_date', atl_date FROM market_snapshots
)
SELECT * FROM long WHERE value IS NOT NULL AND ({_parse('value')}) IS NULL
"""

DUPLICATES_PER_FILE = f"""
WITH {_observations(True)},
copies AS (
  SELECT snapshot_file, count(*) AS row_count FROM market_snapshots GROUP BY snapshot_file
),
distinct_rows AS (
  SELECT snapshot_file, count(*) AS n
  FROM (SELECT DISTINCT * FROM market_snapshots) GROUP BY snapshot_file
),
obs AS (SELECT snapshot_file, count(*) AS observations FROM checked GROUP BY snapshot_file)
SELECT c.snapshot_file, c.row_count, (c.row_count - d.n) AS exact_repeats, o.observations
FROM copies c JOIN distinct_rows d USING (snapshot_file) JOIN obs o USING (snapshot_file)
"""

LANDED_FILE_INVENTORY = """
WITH checked AS (
  SELECT file_name, body, CASE WHEN json_valid(body) THEN body END AS good_body
  FROM landing_files
),
described AS (
  SELECT file_name, body, good_body,
    CASE WHEN regexp_full_match(file_name,
           'crypto_market_data_raw_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\\.json')
         THEN try_strptime(file_name, 'crypto_market_data_raw_%Y-%m-%d_%H-%M-%S.json') END
      AS fetched_at,
    CASE WHEN json_type(good_body) = 'ARRAY' THEN json_array_length(good_body) END AS records
  FROM checked
)
SELECT file_name, fetched_at, records IS NOT NULL AS parsed, records::BIGINT AS records,
  CASE WHEN records IS NOT NULL THEN
    (SELECT count(DISTINCT x) FROM unnest(json_extract_string(good_body, '$[*].id')) t(x)
     WHERE x IS NOT NULL) END::BIGINT AS distinct_ids,
  (SELECT min(o.file_name) FROM landing_files o
     WHERE o.body = described.body AND o.file_name < described.file_name) AS duplicate_of
FROM described
"""

DAILY_CLOSE_CHANGES = """
WITH ordered AS (
  SELECT id, updated_date, current_price,
         row_number() OVER (PARTITION BY id, updated_date
                            ORDER BY last_updated DESC NULLS LAST,
                                     current_price DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id, updated_date) AS observations
  FROM price_history
  WHERE id IS NOT NULL AND updated_date IS NOT NULL
),
closes AS (
  SELECT id, updated_date, current_price AS close_price, observations FROM ordered WHERE rn = 1
),
lagged AS (
  SELECT *, lag(updated_date) OVER (PARTITION BY id ORDER BY updated_date) AS previous_date,
         lag(close_price) OVER (PARTITION BY id ORDER BY updated_date) AS previous_close
  FROM closes
)
SELECT id, updated_date, close_price, observations, previous_date, previous_close,
       close_price - previous_close AS price_change,
       CASE WHEN previous_close <> 0 THEN (close_price - previous_close) * 100.0 / previous_close END
         AS price_change_pct
FROM lagged
"""

HOURLY_SERIES_PRICES = f"""
WITH series AS (
  SELECT id, {_parse('last_updated')} AS seen, sparkline_in_7d.price AS prices FROM market_snapshots
),
placed AS (
  SELECT id, seen, len(prices) AS n, unnest(prices) AS price, unnest(range(1, len(prices) + 1)) AS k
  FROM series WHERE id IS NOT NULL AND seen IS NOT NULL
)
SELECT id, date_trunc('hour', seen) - to_hours(n - k) AS hour, max({{'seen': seen, 'price': price}}).price AS price,
       min(price) AS low_price, max(price) AS high_price, count(DISTINCT seen) AS sources
FROM placed WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
"""

NAME_AND_SYMBOL_PERIODS = f"""
WITH known AS (
  SELECT id, {_parse('last_updated')} AS seen, name, symbol, image FROM market_snapshots
  WHERE id IS NOT NULL AND name IS NOT NULL
),
states AS (
  SELECT id, seen, name, symbol FROM known WHERE seen IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, seen ORDER BY name, symbol NULLS LAST) = 1
),
changes AS (
  SELECT *, (lag(name) OVER w IS DISTINCT FROM name OR lag(symbol) OVER w IS DISTINCT FROM symbol)::INT AS changed
  FROM states WINDOW w AS (PARTITION BY id ORDER BY seen)
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY id ORDER BY seen) AS period FROM changes),
logos AS (
  SELECT n.id, n.period, k.image FROM numbered n
  JOIN known k ON k.id = n.id AND k.seen = n.seen AND k.name = n.name AND k.symbol IS NOT DISTINCT FROM n.symbol
  WHERE k.image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.id, n.period ORDER BY n.seen DESC, k.image) = 1
),
periods AS (SELECT id, period, min(seen) AS valid_from, min(name) AS name, min(symbol) AS symbol FROM numbered GROUP BY ALL)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, name, symbol, image
FROM periods LEFT JOIN logos USING (id, period)
"""

LIKE_FOR_LIKE_CAP_INDEX = """
WITH newest AS (
  SELECT id, updated_date, market_cap FROM price_history WHERE id IS NOT NULL AND updated_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, updated_date ORDER BY last_updated DESC NULLS LAST, market_cap DESC) = 1
),
dates AS (
  SELECT updated_date, lag(updated_date) OVER (ORDER BY updated_date) AS previous
  FROM (SELECT DISTINCT updated_date FROM newest)
),
known AS (
  SELECT d.updated_date AS day, d.previous, n.id, arg_max(n.market_cap, n.updated_date) AS cap,
         arg_max(n.market_cap, n.updated_date) FILTER (n.updated_date <= d.previous) AS cap_before
  FROM dates d JOIN newest n ON n.updated_date <= d.updated_date GROUP BY ALL
),
days AS (
  SELECT day, count(*) AS coins, sum(cap) AS known_market_cap,
         sum(cap) FILTER (cap_before IS NOT NULL) / nullif(sum(cap_before), 0) AS growth
  FROM known GROUP BY day
)
SELECT day, coins, known_market_cap::BIGINT, growth, 100 * product(coalesce(growth, 1)) OVER (ORDER BY day) FROM days
"""

RISK_OF_DAILY_CLOSES = """
WITH closes AS (
  SELECT id, updated_date, current_price AS price FROM price_history
  WHERE id IS NOT NULL AND updated_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, updated_date ORDER BY last_updated DESC NULLS LAST, current_price DESC) = 1
),
steps AS (
  SELECT *, price / lag(price) OVER w - 1 AS gain, 1 - price / max(price) OVER w AS fall
  FROM closes WHERE price <> 0 WINDOW w AS (PARTITION BY id ORDER BY updated_date)
)
SELECT id, count(*) AS days, arg_max(price, updated_date) / arg_min(price, updated_date) - 1 AS total_return,
       stddev_samp(gain) AS volatility, max(fall) AS max_drawdown
FROM steps GROUP BY id
"""

ARCHIVE_AGAINST_HISTORY = f"""
WITH archived AS (SELECT DISTINCT id, updated_date, 1 AS a FROM ({VALID_OBSERVATIONS})),
stored AS (SELECT DISTINCT id, updated_date, 1 AS s FROM price_history)
SELECT updated_date, count(a), count(s), count(a + s), count(*) - count(s), count(*) - count(a)
FROM archived FULL JOIN stored USING (id, updated_date)
WHERE id IS NOT NULL AND updated_date IS NOT NULL
GROUP BY updated_date
"""

HISTORY_WITH_LABELS = f"""
WITH periods AS ({NAME_AND_SYMBOL_PERIODS}),
named AS (SELECT id, max_by(name, valid_from) AS latest_name, min(valid_from) AS first_from FROM periods GROUP BY id)
SELECT h.id, h.name, n.latest_name, p.symbol, p.image, h.updated_date, h.last_updated, h.current_price, h.market_cap
FROM price_history h
LEFT JOIN named n ON n.id = h.id
LEFT JOIN periods p ON p.id = h.id AND p.valid_from <= greatest(h.last_updated, n.first_from)
  AND (p.valid_to IS NULL OR greatest(h.last_updated, n.first_from) < p.valid_to) AND h.last_updated IS NOT NULL
"""

GROWTH_OF_LEADING_COINS = f"""
WITH boards AS ({LEADERBOARD_AS_OF_EACH_DATE.replace("name", "id")}),
dates AS (
  SELECT updated_date, lag(updated_date) OVER (ORDER BY updated_date) AS previous
  FROM (SELECT DISTINCT updated_date FROM price_history WHERE updated_date IS NOT NULL)
),
prices AS (
  SELECT d.updated_date, h.id, h.current_price AS price
  FROM dates d JOIN price_history h ON h.updated_date <= d.updated_date
  QUALIFY row_number() OVER (PARTITION BY d.updated_date, h.id
    ORDER BY h.updated_date DESC, h.last_updated DESC NULLS LAST, h.current_price DESC) = 1
),
growth AS (
  SELECT d.updated_date, b.top_performing_rank <= 5 AS is_top, now.price / before.price AS growth
  FROM dates d JOIN boards b ON b.as_of_date = d.previous
  JOIN prices before ON before.updated_date = d.previous AND before.id = b.id AND before.price <> 0
  JOIN prices now ON now.updated_date = d.updated_date AND now.id = b.id
),
means AS (
  SELECT updated_date, count(*) FILTER (is_top) AS top_coins, avg(growth) FILTER (is_top) AS top_growth,
         avg(growth) AS all_growth
  FROM growth GROUP BY updated_date
)
SELECT updated_date, coalesce(top_coins, 0) AS top_coins, top_growth, all_growth,
       100 * product(coalesce(top_growth, 1)) OVER w AS top_value,
       100 * product(coalesce(all_growth, 1)) OVER w AS all_value
FROM dates LEFT JOIN means USING (updated_date)
WINDOW w AS (ORDER BY updated_date)
"""

GAPS_BETWEEN_FETCHES = """
WITH fetches AS (
  SELECT DISTINCT id, try_strptime(snapshot_file, 'crypto_market_data_raw_%Y-%m-%d_%H-%M-%S.json')::TIMESTAMP AS seen
  FROM market_snapshots
),
gaps AS (
  SELECT id, seen AS last_seen, lead(seen) OVER (PARTITION BY id ORDER BY seen) AS seen_again
  FROM fetches WHERE id IS NOT NULL AND seen IS NOT NULL
)
SELECT id, last_seen, seen_again FROM gaps
WHERE coalesce(seen_again, (SELECT max(seen) FROM fetches)) > last_seen + INTERVAL 7 DAY
"""

# Every processed column but the update time, null matching null.
_SAME_OBSERVATION = " AND ".join(
    f"s.{column} IS NOT DISTINCT FROM v.{column}" for column in _PROCESSED.split(", ") if column != "last_updated"
)

RANKS_CHANGED_BY_LATE_ROWS = f"""
WITH {_observations(False)},
added AS (
  SELECT v.updated_date, v.current_price FROM checked v
  WHERE v.is_valid AND v.updated_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM price_history s WHERE {_SAME_OBSERVATION})
),
stored AS (
  SELECT updated_date, current_price, false AS is_new,
         rank() OVER (PARTITION BY updated_date ORDER BY current_price DESC) AS old_rank
  FROM price_history WHERE updated_date IN (SELECT updated_date FROM added)
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY updated_date ORDER BY current_price DESC) AS new_rank
  FROM (SELECT * FROM stored UNION ALL SELECT *, true, NULL FROM added)
)
SELECT updated_date, count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS added_rows,
       count(*) FILTER (old_rank <> new_rank) AS reranked_rows
FROM ranked GROUP BY updated_date
"""

# Exact counts, which estimates can be held against.
EXACT_TRAILING_COINS = """
SELECT d.updated_date,
       count(DISTINCT h.id) FILTER (h.updated_date >= d.updated_date - 6) AS coins_7d,
       count(DISTINCT h.id) AS coins_to_date
FROM (SELECT DISTINCT updated_date FROM price_history WHERE updated_date IS NOT NULL) d
JOIN price_history h ON h.updated_date <= d.updated_date
GROUP BY d.updated_date
"""
