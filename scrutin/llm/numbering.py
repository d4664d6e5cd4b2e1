"""Gapless numbers inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def number_in_groups(df: DataFrame, group: str, spread: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``, gapless.

    ``spread`` deals a group's rows over buckets (any hash of a row's own key); each bucket is
    numbered by itself and then moved behind the buckets before it. One task holds one bucket
    of one group, so a group with a third of all rows still spreads over the cluster. The
    bucket counts are one small row per group value and bucket. Rows that ``order`` leaves
    equal get any order among themselves. ``df`` must be stored (not recomputed), since it
    is read twice.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.withColumn("_bucket", F.pmod(spread, F.lit(n)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (dealt.withColumn("_rank", F.row_number().over(inner))
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(out, F.col("_start") + F.col("_rank") - 1)
            .drop("_bucket", "_group", "_b", "_start", "_rank"))


