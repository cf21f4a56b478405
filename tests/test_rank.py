import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotegrid.operators.rank import with_rank


@pytest.mark.parametrize("groups", [[], ["g"]])
@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("buckets", [2, 7, None])
def test_distributed_rank_equals_window_rank(spark, groups, descending, buckets):
    rnd = random.Random(7)
    hot = 5.0  # a value a third of the rows share
    rows = []
    for i in range(900):
        v = rnd.choice([None, float("nan"), hot, hot, hot, rnd.randint(0, 40) / 3])
        rows.append((i, rnd.choice([None, 1, 2]), v))
    df = spark.createDataFrame(rows, "id long, g int, v double")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    expected = df.withColumn("e", F.rank().over(Window.partitionBy(*groups).orderBy(order)))
    got = with_rank(df, "v", "r", groups, descending, buckets)
    joined = got.join(expected.select("id", "e"), "id")
    assert joined.count() == df.count()
    assert joined.filter(F.col("r") != F.col("e")).count() == 0


def test_rank_of_empty_frame(spark):
    df = spark.createDataFrame([], "v double")
    assert with_rank(df, "v", "r").count() == 0


def test_many_buckets_give_the_same_ranks(spark):
    rows = spark.range(3000).selectExpr("id", "cast(id * id % 977 as double) as v")
    for buckets in (65, 200, 1000):
        ranked = with_rank(rows, "v", "r", buckets=buckets)
        expected = rows.selectExpr("id", "rank() over (order by v desc) as e")
        assert ranked.join(expected, "id").filter("r <> e").count() == 0
