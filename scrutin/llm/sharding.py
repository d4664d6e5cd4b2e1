"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side, and within one
text by a hash of the row. Shard boundaries are keys in that order. Instead of sorting to find
them, each round counts the exact bytes below a few candidate keys in every interval that
still holds a boundary, and narrows the interval, until each boundary is as near to its target
as asked. The rounds read only a narrow stored table; rows move once, at the end.

A boundary falls between two texts where that is near enough, so copies share a shard; it
divides the copies of one text only when they weigh too much for that.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.numbering import number_in_groups
from scrutin.session import cut_lineage

PROBES = 64  # candidate keys per boundary and round
ONE_TEXT = 1 << 64  # keys are 128 bits: text hash, then row hash


@dataclass
class Boundary:
    """A boundary under search: ``below_low`` <= target < ``below_high`` bytes lie below its two ends."""

    target: int
    low: int
    high: int
    below_low: int
    below_high: int

    def probes(self) -> list[int]:
        """Keys to try next, at the edges of texts for as long as the interval spans several."""
        width = self.high - self.low
        grain = ONE_TEXT if width > ONE_TEXT else 1
        steps = min(PROBES, width // grain)
        found = {self.low + width * i // (steps + 1) // grain * grain for i in range(1, steps + 1)}
        found |= {(self.low // grain + 1) * grain} if steps < PROBES else set()
        return [p for p in found if self.low < p < self.high]

    def off(self) -> int:
        return min(self.target - self.below_low, self.below_high - self.target)

    def key(self) -> int:
        return self.low if self.target - self.below_low <= self.below_high - self.target else self.high


def _as_bytes(text_hash: np.ndarray, row_hash: np.ndarray) -> np.ndarray:
    """Keys as 16 big-endian bytes, which sort as the numbers do."""
    pair = np.stack([text_hash.astype("int64"), row_hash.astype("int64")], axis=1).view("uint64") ^ np.uint64(1 << 63)
    return np.frombuffer(pair.astype(">u8").tobytes(), dtype="S16")


def _number(spot) -> int:
    """A (text hash, row hash) pair as a key."""
    return ((spot["text_hash"] + (1 << 63)) << 64) + spot["row_hash"] + (1 << 63)


def keys_below(text_hash: Column, row_hash: Column, keys: list[int]) -> Column:
    """How many of the sorted ``keys`` are at or below a row's key."""
    edges = np.array([k.to_bytes(16, "big") for k in keys], dtype="S16")

    @pandas_udf("int")
    def below(texts: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, _as_bytes(texts.to_numpy(), rows.to_numpy()), side="right"))

    return below(text_hash, row_hash)


def split_keys(rows: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """The ``shards`` - 1 boundary keys of stored ``rows`` (text_hash, row_hash, size).

    Each lies within ``tolerance`` of a shard's fair share from its target, or as near as the
    size of single rows allows. A round sends one count per candidate key to the driver.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    found = [Boundary(total * i // shards, 0, 1 << 128, 0, total) for i in range(1, shards)]
    while True:
        open_ = [b for b in found if b.off() > tolerance * total / shards]
        keys = sorted({p for b in open_ for p in b.probes()})
        if not keys:
            return sorted(b.key() for b in found)
        spot = F.struct("text_hash", "row_hash")
        gaps = (rows.groupBy(keys_below(F.col("text_hash"), F.col("row_hash"), keys).alias("gap"))
                .agg(F.sum("size").alias("n"), F.min(spot).alias("first"), F.max(spot).alias("last")).collect())
        gaps = {r["gap"]: r for r in gaps}
        below = np.cumsum([gaps[i]["n"] if i in gaps else 0 for i in range(len(keys))]).tolist()
        for b in open_:
            for key, n in zip(keys, below):
                if b.low < key < b.high:
                    if n <= b.target:
                        b.low, b.below_low = key, n
                    else:
                        b.high, b.below_high = key, n
            held = gaps[bisect_right(keys, b.low)]  # the interval has rows, since its ends differ in bytes
            b.low = max(b.low, _number(held["first"]))
            b.high = min(b.high, _number(held["last"]) + 1)


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.01) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    size is the text's UTF-8 bytes plus 8; a null text has none and its row 8. Slots number a
    shard's rows from 0. Rows equal in id and text share a key and so a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.xxhash64(F.col(id_col), F.lit(1)).alias("row_hash")))
    keys = split_keys(rows, shards, tolerance)
    placed = rows.withColumn("shard", keys_below(F.col("text_hash"), F.col("row_hash"), keys))
    numbered = number_in_groups(cut_lineage(placed), "shard", F.col("row_hash"), [F.col("text_hash"), F.col("row_hash")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
