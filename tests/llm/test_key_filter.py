"""The key filter never loses a match and lets few others pass."""

from pyspark.sql import functions as F

from quotegrid.llm.key_filter import with_match


def test_passes_all_wanted_keys_and_few_others(spark):
    rows = spark.range(-5000, 5000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    wanted = spark.range(0, 5000, 3).withColumnRenamed("id", "key")
    found = {r.id: r.maybe for r in with_match(rows, F.col("id"), wanted, "key", "maybe").collect()}
    assert len(found) == 10000 and found[None] is False
    assert all(found[i] for i in range(0, 5000, 3))
    assert sum(found.values()) < 1700
    assert not any(r.maybe for r in with_match(rows, F.col("id"), wanted.limit(0), "key", "maybe").collect())
