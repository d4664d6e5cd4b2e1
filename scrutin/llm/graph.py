"""Connected components of a graph that is only ever held as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.session import cut_lineage


def _low_links(pairs: DataFrame) -> DataFrame:
    """(u, v, low): each pair with the smallest node that u reaches in one step, itself included."""
    low = pairs.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("m"))
    return pairs.join(low, F.col("u") == F.col("c")).select("u", "v", F.least("u", "m").alias("low"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links`` but the roots; root is the component's smallest node.

    Alternating star steps: each node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until only stars are left. A step moves one row per link, so
    a node with very many links spreads over tasks (the join on it can be split), and the
    number of steps grows with the logarithm of the graph. Each step is written to the
    shared checkpoint folder, so a lost executor costs one step at most.
    """
    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = cut_lineage(df.where("u != v").distinct())
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    stars, state = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    while state[0]:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _low_links(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        small = _low_links(large)
        small = (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionAll(small.select("u", F.col("low").alias("v"))))
        stars, after = stored(small)
        if after == state:
            break
        state = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
