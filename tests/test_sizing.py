"""Size checks and row spreading."""

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import sizing


def test_spread_leaves_finely_split_and_shuffled_inputs_alone(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1)
    assert sizing.spread_rows(one).rdd.getNumPartitions() == target
    many = spark.range(0, 1000, numPartitions=target + 2)
    assert sizing.spread_rows(many).rdd.getNumPartitions() == target + 2
    shuffled = one.groupBy((F.col("id") % 7).alias("k")).count()
    assert sizing.spread_rows(shuffled) is shuffled


def test_spread_keeps_every_row(spark):
    df = spark.range(0, 5000, numPartitions=1)
    assert sorted(r.id for r in sizing.spread_rows(df).collect()) == list(range(5000))


def test_small_rows_stops_above_the_limit(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "word")
    assert len(sizing.small_rows(df, 10, "word")) == 10
    assert sizing.small_rows(df, 9) is None
    with pytest.raises(ValueError):
        sizing.word_list(df, "word", limit=5)


def test_broadcast_only_below_the_limit(spark):
    df = spark.range(0, 10)
    hinted = sizing.broadcast_if_small(df, limit=100)
    plain = sizing.broadcast_if_small(df, limit=5)
    big = spark.range(0, 100000)
    assert "BroadcastHashJoin" in big.join(hinted, "id")._jdf.queryExecution().executedPlan().toString()
    assert plain is df


def test_fields_once_blocks_filter_pushdown(spark):
    df = spark.range(0, 100).withColumn("s", F.col("id").cast("string"))
    staged = sizing.with_fields_once(df, F.struct(F.length("s").alias("n")))
    plan = staged.where(F.col("n") > 1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")
    assert staged.where(F.col("n") > 1).count() == 90
