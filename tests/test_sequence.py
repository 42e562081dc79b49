"""Next/previous values across range partitions equal a plain window, hot keys included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from omspark.operators.sequence import adjacent_value


def test_matches_window_with_a_hot_key(spark):
    # Made-up rows: key 1 holds most rows, so it spans several range partitions.
    rows = [(1, t, f"v{t % 7}" if t % 5 else None) for t in range(3000)]
    rows += [(k, t, f"w{t}") for k in range(2, 40) for t in range(k % 4 + 1)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    w = Window.partitionBy("k").orderBy("t")
    for direction, fn in (("next", F.lead), ("previous", F.lag)):
        got = adjacent_value(df, "k", "t", "v", "n", direction, partitions=8)
        want = df.withColumn("n", fn("v").over(w))
        assert sorted(got.collect()) == sorted(want.collect()), direction
    spread = (
        df.repartitionByRange(8, "k", "t")
        .where("k = 1")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 1
