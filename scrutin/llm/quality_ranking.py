"""Document quality learned from preference pairs.

A Bradley-Terry model gives each document a strength, linear in features of its text, so that
of two documents the stronger is the better with the logistic probability of their
difference. The features are how a text looks and how often its words and pairs of words fall into
hashed buckets. The model is fitted on pairs of a labelled good and a labelled poor document, and every
labelled document outside the test fold takes part: they are dealt into blocks, paired within their block,
and each step of the fit adds up the blocks where they lie. A quantile of all their strengths, at the share
of poor documents, is the cut between the two.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.labelled import held_out, logistic_sums, most_probable, sigmoid, training_labels
from scrutin.session import cut_lineage

BLOCK_ROWS = 4096  # labelled documents that are paired with each other, about
PAIRS_EACH = 8  # comparisons of each document of the rarer kind, at least
ACCEPT = 0.7  # score at the cut
BUCKETS = 256
DAMPING = 100  # added to a text's count of words and pairs, so that a few words say little
_LETTERS = re.compile(r"[^\W\d_]+")
_MARKS = re.compile(r"[#*$%&|<>=~^\\{}\[\]@]")


def features(text: str) -> np.ndarray:
    """All features of a text."""
    words = text.split()
    return np.concatenate([surface(text, words), word_rates(words)]).astype("float32")


def word_rates(words: list[str]) -> np.ndarray:
    """How often lower-cased words, and pairs of neighbouring words, fall into each bucket."""
    hashes = np.fromiter((zlib.crc32(w.lower().encode()) for w in words), dtype="uint64", count=len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B1) + hashes[1:]) >> np.uint64(20)
    grams = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return np.bincount(grams.astype("int64"), minlength=BUCKETS) / (len(grams) + DAMPING)


def surface(text: str, words: list[str]) -> list[float]:
    """What a text looks like, free of its language: rates between 0 and 1, and its length's logarithm."""
    n = max(1, len(words))
    chars = max(1, len(text))
    lines = [line for line in text.split("\n") if line.strip()]
    runs = sum(a == b for a, b in zip(words, words[1:]))
    upper = sum(map(str.isupper, words))
    letters = sum(map(len, _LETTERS.findall(text)))
    marks = len(_MARKS.findall(text))
    return [min(1.0, 5 * marks / chars), min(1.0, marks / n), upper / n, runs / n, 1 - len(set(words)) / n,
            min(1.0, text.count("!") / n), 1 - len(set(lines)) / max(1, len(lines)), letters / chars,
            min(1.0, len(text) / n / 20), np.log1p(len(words)) / 10, float(not words)]


@dataclass
class Ranking:
    """Centre, scale and weights of the features; the cut, and how steeply the score leaves it."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, rising with the strength, and ``ACCEPT`` at the cut."""
        return sigmoid(self.slope * (self.strength(x) - self.cut) + np.log(ACCEPT / (1 - ACCEPT)))


def pairs(good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the better and the poorer document of each pair; every row is in one, if there are both kinds."""
    better, poorer = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(poorer):
        return better[:0], poorer[:0]
    n = max(len(better), len(poorer), PAIRS_EACH * min(len(better), len(poorer)))
    return better[np.arange(n) % len(better)], np.random.default_rng(7).permutation(poorer[np.arange(n) % len(poorer)])


def blocks_of(described: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled rows outside the test fold in blocks: their features as one matrix, and which are good."""
    ids = training_labels(labels, "quality", 4, 2)
    n = max(1, math.ceil(ids.count() / BLOCK_ROWS))
    rows = described.join(ids, F.col("doc_id") == F.col("_id")).select(F.xxhash64("doc_id", "x").alias("place"), "x", "label")

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return pd.DataFrame({"x": [np.stack(block["x"]).astype("float32").tobytes()], "good": [(block["label"] == 1).to_numpy().tobytes()]})

    return rows.withColumn("block", F.pmod("place", F.lit(n))).groupBy("block").applyInPandas(pack, "x binary, good binary")


def fit_ranking(blocks: DataFrame) -> Ranking:
    """Fit on all rows of all blocks; with one class only, every document gets the score at the cut."""
    width = len(features(""))
    plain = Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    if blocks.isEmpty():
        return plain

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``part(features, good)`` over the blocks; only sums leave them."""
        def of(row):
            return part(np.frombuffer(row["x"], "float32").reshape(-1, width).astype("float64"), np.frombuffer(row["good"], "bool"))

        return blocks.rdd.map(of).treeReduce(add)

    sums = total(lambda x, good: np.stack([x.sum(axis=0), (x * x).sum(axis=0), np.full(width, len(x)), np.full(width, good.sum())]))
    rows, n_good = sums[2, 0], sums[3, 0]
    if n_good in (0, rows):
        return plain
    centre = sums[0] / rows
    scale = np.sqrt(np.maximum(sums[1] / rows - centre ** 2, 0)) + 1e-3
    scale[-BUCKETS:] *= np.sqrt(BUCKETS)  # all buckets together weigh as much beforehand as one other feature

    def compared(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            better, poorer = pairs(good)
            z = ((x - centre) / scale).astype("float32")
            return logistic_sums(z[better] - z[poorer], np.ones(len(better)), w)

        return total(part)

    ranking = Ranking(centre, scale, most_probable(compared, np.zeros(width), 1.0), 0.0, 1.0)
    ranking.cut = cut_between(blocks, ranking, float(1 - n_good / rows))

    def separated(w: np.ndarray) -> np.ndarray:
        return total(lambda x, good: logistic_sums(np.stack([np.ones(len(x)), ranking.strength(x) - ranking.cut], axis=1), good, w))

    ranking.slope = float(max(most_probable(separated, np.array([0.0, 1.0]), 1.0)[1], 1e-3))
    return ranking


def cut_between(blocks: DataFrame, ranking: Ranking, poor: float) -> float:
    """The strength that the share ``poor`` of all labelled documents stays below, between two neighbouring strengths."""
    def strengths(parts):
        for part in parts:
            for x in part["x"]:
                yield pd.DataFrame({"s": ranking.strength(np.frombuffer(x, "float32").reshape(-1, len(ranking.centre)))})

    found = blocks.mapInPandas(strengths, "s double")
    below = found.agg(F.percentile_approx("s", poor)).first()[0]
    above = found.where(F.col("s") > below).agg(F.min("s")).first()[0]
    return below if above is None else below + (above - below) * (1 - poor)


def feature_column(text: Column) -> Column:
    @pandas_udf("array<float>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    return describe(F.coalesce(text, F.lit("")))


def described_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, x): every document's features, stored once to learn from and to score."""
    return cut_lineage(docs.select("doc_id", feature_column(F.col("text")).alias("x")))


def learn(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents outside the test fold."""
    return learn_described(described_documents(docs), labels)


def learn_described(described: DataFrame, labels: DataFrame) -> Ranking:
    return fit_ranking(cut_lineage(blocks_of(described, labels)))


def described_quality(ranking: Ranking, x: Column) -> Column:
    """Score column from 0 to 1 of documents whose features are known."""

    @pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array(rows.tolist(), "float64").reshape(len(rows), len(ranking.centre))), dtype="float64")

    return score(x)


def quality(ranking: Ranking, text: Column) -> Column:
    """Score column from 0 to 1 (a null text scores as an empty one)."""
    return described_quality(ranking, feature_column(text))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it reaches 0.7."""
    docs = described_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    ranking = learn_described(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), described_quality(ranking, F.col("x")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
