"""The history exposed to Spark SQL as the ``crypto_prices`` view.

Analysts query the five columns that the rankings use with plain SQL and
CTEs; Catalyst inlines the CTEs and prunes the scan to those columns.  The
per-name averages are computed in SQL, the ranks with the distributed rank
operator, since a SQL ``RANK() OVER (ORDER BY ...)`` without a partition
runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotegrid.operators.rank import with_rank

VIEW_NAME = "crypto_prices"
VIEW_COLUMNS = ["name", "current_price", "market_cap", "total_volume", "updated_date"]

# Mean capitalisation per name (exact: summed as decimal), mean price per
# name rounded half up to three places (exact decimal mean).
PER_NAME_AVERAGES_SQL = f"""
WITH per_name AS (
    SELECT name,
           CAST(SUM(CAST(market_cap AS DECIMAL(38,0))) AS DOUBLE) / COUNT(market_cap)
               AS avg_market_cap,
           SUM(CAST(current_price AS DECIMAL(38,18))) AS price_sum,
           COUNT(current_price) AS price_n
    FROM {VIEW_NAME}
    GROUP BY name
)
SELECT name,
       avg_market_cap,
       CAST(ROUND(price_sum / CAST(NULLIF(price_n, 0) AS DECIMAL(20,0)), 3) AS DOUBLE)
           AS average_price
FROM per_name
"""


def register_prices_view(history: DataFrame, name: str = VIEW_NAME) -> None:
    """Register the five ranking columns of ``history`` as a temp view."""
    history.select(*VIEW_COLUMNS).createOrReplaceTempView(name)


def averages_via_sql(history: DataFrame) -> DataFrame:
    """Per-name average cap and price from SQL over the view, both ranked."""
    register_prices_view(history)
    averages = history.sparkSession.sql(PER_NAME_AVERAGES_SQL)
    ranked = with_rank(averages, "avg_market_cap", "avg_market_cap_rank")
    ranked = with_rank(ranked, "average_price", "avg_price_rank")
    return ranked.select(
        "name", "avg_market_cap", "avg_market_cap_rank", "average_price", "avg_price_rank"
    )
