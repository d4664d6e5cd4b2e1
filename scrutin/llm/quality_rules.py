"""Quality rules and a corpus-fit score, all in Spark SQL functions.

The rules count words, symbols, repeated lines and repeated word windows in each text. The
score compares two word models over hashed one- and two-word sequences: that of trusted
documents and that of the whole raw corpus. A document's log-likelihood ratio, divided by its
length, says how much more it reads like the trusted ones. A fixed quantile of the trusted
documents' own scores is the threshold for every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm.bind import SPACE, bind, words_of
from scrutin.session import cut_lineage

BUCKETS = 10_000
TRUSTED_LOST = 0.001  # share of the trusted documents that may score below the threshold
STEPS = 10_000  # steps of 1 in which scores are counted to find that share
SMOOTHING = 1.0


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the same text.

    Windows are compared by their 64-bit hashes. Sorting (hash, position) pairs brings equal
    windows together; the positions of repeated ones are then merged into covered words.
    """
    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.concat(F.array(F.lit(-3)), F.slice(starts, 1, F.size(starts) - 1)), lambda a, b: F.least(a - b, F.lit(3)))
        return F.when(F.size(starts) == 0, 0).otherwise(F.aggregate(gaps, F.lit(0), lambda s, n: s + n))

    def repeated(hashes: Column) -> Column:
        def starts(order: Column) -> Column:
            kept = F.filter(order, lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"]))
            return bind(F.sort_array(F.transform(kept, lambda x: x["i"])), covered)

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(pairs, starts))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))), lambda c, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), c))

    return bind(windows(words), repeated)


def text_rules(text: Column, weights: list[float]) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the fit to trusted documents."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"), fit_score(w, weights).alias("fit")))


def hashed_words(words: Column) -> Column:
    """Bucket numbers of a text's words."""
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def with_pairs(h: Column) -> Column:
    """Bucket numbers of words, followed by those of their pairs of neighbours."""
    pairs = F.zip_with(h, F.concat(F.slice(h, 2, F.size(h)), F.array(F.lit(0))), lambda a, b: F.pmod(a.cast("long") * 31 + b, F.lit(BUCKETS)).cast("int"))
    return F.when(F.size(h) == 0, h).otherwise(F.concat(h, pairs))


def gram_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's probability in the ``trusted`` ids' texts and in all of ``docs`` (one number per bucket).

    Only word buckets, two bytes each, travel to the join with the ids, at every size: the labels
    grow with the corpus, so they are never sent to all tasks. Without trusted texts all are 0.
    """
    hashed = docs.select("doc_id", hashed_words(words_of(F.col("text"))).cast("array<short>").alias("h"))
    marked = hashed.join(trusted.withColumn("trusted", F.lit(True)).hint("merge"), "doc_id", "left")
    grams = marked.select("trusted", F.explode(bind(F.col("h").cast("array<int>"), with_pairs)).alias("bucket"))
    rows = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good")).collect()  # one per bucket at most
    weights = [0.0] * BUCKETS
    if not any(r["good"] for r in rows):
        return weights
    good, raw = (sum(r[c] for r in rows) + SMOOTHING * BUCKETS for c in ("good", "raw"))
    for r in rows:
        weights[r["bucket"]] = math.log((r["good"] + SMOOTHING) / good) - math.log((r["raw"] + SMOOTHING) / raw)
    return weights


def fit_score(words: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio of a text's grams; 0 for a text without words."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")  # folded to a constant
    return bind(table, lambda t: bind(bind(hashed_words(words), with_pairs), lambda g: F.when(F.size(g) == 0, 0.0).otherwise(
        F.aggregate(g, F.lit(0.0), lambda s, b: s + F.get(t, b)) / F.size(g))))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, base_failed, fit and kept for every row of ``docs``.

    base_failed: fewer than 50 words, or more than half of them in repeated windows. kept: the
    rules hold and the fit reaches the threshold. Without labelled documents all weights are
    equal and the rules alone decide.
    """
    whole = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    weights = gram_weights(whole, trusted)
    counted = cut_lineage(whole.select("doc_id", F.explode(F.array(text_rules(F.col("text"), weights))).alias("rules")).select("doc_id", "rules.*"))
    # scores are log ratios of at most a few dozen, so their steps are few however many documents there are
    steps = counted.join(trusted, "doc_id", "left_semi").groupBy(F.floor(F.col("fit") * STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    threshold = (steps.agg(F.percentile("step", F.lit(TRUSTED_LOST), F.col("n"))).first()[0] or 0.0) / STEPS
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("fit") >= threshold)))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
