"""Reusable relational operators: keep-latest, keep-first, lookups and dense ids.

All of them are aggregations or joins that Spark plans with partial (map-side)
aggregation, so a key holding a large share of the rows is reduced inside each task
before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_by(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    ``order`` is a list of columns compared left to right (for example published time, then
    id). Implemented as ``max_by(struct(row), struct(order))`` in a grouped aggregate, which
    combines partially before the shuffle.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.struct(*_cols(order))).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def first_by(df: DataFrame, keys, order, columns) -> DataFrame:
    """One row per ``keys``: the whole row (nulls included) whose ``order`` is smallest."""
    row = F.struct(*[F.col(c) for c in columns])
    out = df.groupBy(*keys).agg(F.min_by(row, F.struct(*_cols(order))).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def first_valid_by(df: DataFrame, keys, order, columns) -> DataFrame:
    """Per key and per column, the first non-null value in ``order`` (column by column)."""
    ordering = F.struct(*_cols(order))
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def join_one_to_one(left: DataFrame, right: DataFrame, key: str, name: str, how: str = "full") -> DataFrame:
    """Join two tables that hold each ``key`` once; a repeated key stops the job with ``name`` and the key.

    The check is part of the plan: the rows of a key are counted as they meet for the join, so it
    costs no pass of its own, and no result leaves the job unchecked.
    """
    def checked(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c != key]
        once = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *(F.any_value(c).alias(c) for c in others))
        message = F.concat(F.lit(f"{name}: {key} "), F.coalesce(F.col(key), F.lit("null")), F.lit(" is repeated"))
        return once.where(F.when(F.col("_n") == 1, True).otherwise(F.raise_error(message).cast("boolean"))).drop("_n")

    return checked(left).join(checked(right), key, how)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Copy the columns of a one-row aggregate onto every row, as scalar subqueries.

    ``one_row`` is a global aggregate (exactly one row). Each of its columns becomes a
    scalar subquery, which Spark evaluates once (merging subqueries over the same
    aggregate) and substitutes as a value: no join pairs rows with rows.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def dense_id(df: DataFrame, key: str, id_col: str, prefix_len: int = 2) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... in ascending binary order of the distinct ``key``.

    A single global ``row_number`` would send every key to one task. Instead keys are
    grouped into buckets by their first ``prefix_len`` characters; a prefix bucket orders
    the same way as the keys it holds. Each key is ranked inside its bucket (a window
    partitioned by bucket), and the bucket's offset is the running count of all smaller
    buckets, computed over the small table of bucket counts. The result is deterministic
    on recomputation because the buckets are a pure function of the key.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("_bucket", F.substring(F.col(key), 1, prefix_len))
    counts = keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The bucket table has at most (alphabet size)^prefix_len rows: bounded metadata.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = keys.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    ids = ranked.join(F.broadcast(offsets), "_bucket").select(
        key, (F.col("_offset") + F.col("_local")).cast("long").alias(id_col)
    )
    return df.join(ids, key, "left")


def argmax_label(df: DataFrame, keys, label: str, value: str) -> DataFrame:
    """Per key, the label with the largest value; ties go to the smallest label.

    Returns keys, ``label`` and ``value`` (the maximum). Uses ``max_by`` over the pair
    (value, reversed label order), a partial aggregate.
    """
    # Larger value wins; for equal values the smaller label must win, so order by the
    # value then by a key that is larger for smaller labels.
    win = F.max_by(F.col(label), F.struct(F.col(value), _descending_text(F.col(label))))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        win.alias(label), F.max(value).alias(value)
    )


def _descending_text(c: Column) -> Column:
    """A binary value whose order is the reverse of the text's binary order.

    Each byte b becomes 255 - b, followed by a terminator 0xFF so that a prefix sorts
    after its extensions (as required for reversed order of "A" and "AB").
    """
    bytes_hex = F.hex(F.encode(c, "UTF-8"))
    # complement every byte: hex digit d -> 15 - d, done with translate on the hex text
    comp = F.translate(bytes_hex, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.unhex(F.concat(comp, F.lit("FF")))
