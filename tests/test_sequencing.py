"""Distributed numbering, ranking, lags and quantiles agree with brute force on odd inputs."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.profiling import describe_numeric, exact_quantiles
from ordermill.operators.sequencing import global_rank, number_rows, previous_in_group, prefix_sum


def test_numbering_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 1001, f"k{i}") for i in range(1001)], "pos long, name string")
    for parts in (None, 5):
        keyed = number_rows(df, ["pos"], "key", start=40, num_partitions=parts).orderBy("pos").collect()
        assert [r.key for r in keyed] == list(range(41, 41 + 1001))


def test_rank_matches_spark_rank_with_ties_nulls_and_a_hot_value(spark):
    random.seed(3)
    values = [random.choice([5] * 30 + [1, 2, 3, 8, None]) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int")
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    for parts in (1, 3, 16):
        got = global_rank(df, "v", "r", num_partitions=parts)
        assert got.exceptAll(expected).count() == 0 and got.count() == 3000


def test_prefix_sums(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(500)], "k long, w long")
    got = {r.k: r.before for r in prefix_sum(df, ["k"], "w", "before", num_partitions=7).collect()}
    running = 0
    for k in range(500):
        assert got[k] == running
        running += k % 4


def test_previous_in_group_matches_window_lag(spark):
    random.seed(5)
    rows = [(random.choice(["hot"] * 20 + ["a", "b", "c"]), random.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, day int, id long")
    expected = df.withColumn("prev", F.lag("day").over(Window.partitionBy("g").orderBy("day", "id")))
    got = previous_in_group(df, "g", ["day", "id"], "day", "prev", num_partitions=9)
    assert got.exceptAll(expected).count() == 0 and got.count() == 2000


def test_quartiles_interpolate_between_ranks(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "q double")
    assert exact_quantiles(df, "q", [0.25, 0.5, 0.75]) == [1.75, 2.5, 3.25]
    random.seed(9)
    values = [float(random.randint(-5, 40)) for _ in range(999)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "q double")
    row = describe_numeric(df, "q").first()
    clean = np.array([v for v in values if v is not None])
    assert row.n == 999
    assert np.allclose([row.q25, row.q50, row.q75], np.percentile(clean, [25, 50, 75]))
    assert np.isclose(row.stddev, clean.std(ddof=1)) and row.min == clean.min() and row.max == clean.max()
