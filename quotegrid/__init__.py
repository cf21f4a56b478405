"""quotegrid: Spark jobs for periodic crypto market snapshots.

Raw snapshot files (JSON arrays of coin records) are parsed with a fixed
schema, summarised, deduplicated and validated into a date-partitioned
history; the history feeds current and all-time rankings of assets by
price, capitalisation and volume-to-capitalisation ratio, and a weighted
leaderboard.  Every step is a lazy DataFrame transformation built from
Spark's own functions; only the pipeline functions run actions.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming"]
