"""Collocations of two or three words, by language, found best first.

A phrase's score compares its count with those of the two parts it is cut into, at the weakest
cut. Counts of prefixes bound the scores of what they grow into: a phrase occurs at most as
often as its first words do, and so does its remainder at least as often as the phrase itself.
A word pair w1 w2 can therefore only grow into three-word phrases that score at most
f(w1 w2) / f(w1).

Pairs are taken up best bound first. A round counts the three-word phrases that grow from the
pairs above a score, and those that decide whether such a pair is only part of a longer phrase.
Once as many phrases as asked for survive at or above that score, nothing below can matter and
ties at the last place are known; otherwise the next round goes further down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrutin.session import cut_lineage

UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_MARKS = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
WORDS_AT_ONCE = 1 << 18  # words counted in one step; also keeps three word numbers within 63 bits
FILTER_BITS = 27  # size of a filter of phrases: 16 MB, however many phrases it holds
LOOK_AHEAD = 2  # the first round goes down to the pair at this multiple of the wanted rank


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _word_keys(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype="uint64")


def _places(keys: list[np.ndarray]) -> np.ndarray:
    """A phrase's place in a filter, from the keys of its words."""
    mixed = np.zeros(len(keys[0]), dtype="uint64")
    for k in keys:
        mixed = _spread(mixed + k)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype("int64")


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase of ``phrases`` (lang, phrase): a set that may hold more than was put in, never less.

    The driver receives at most 2^21 numbers, whatever the number of phrases.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [[lang.encode(), *p.encode().split(b" ")] for lang, p in zip(b["lang"], b["phrase"])]
            if parts:
                at = _places([_word_keys(list(column)) for column in zip(*parts)])
                yield pd.DataFrame({"word": at >> 6, "bit": np.int64(1) << (at & 63)})

    bits = (phrases.select("lang", "phrase").mapInPandas(place, "word long, bit long")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    held = np.zeros(1 << (FILTER_BITS - 6), dtype="int64")
    held[bits["word"].to_numpy("int64")] = bits["bits"].to_numpy("int64")
    return held


def _in_filter(held: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    at = _places(keys)
    return (held[at >> 6] >> (at & 63)) & 1 == 1


def marked_words(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, with a full stop where a phrase cannot go on."""
    return text.encode("utf-8", "surrogatepass").lower().translate(TO_MARKS).replace(b".", b" . ").split()


def count_in(words: list[bytes], size: int, lang: str, allowed) -> tuple[list[str], np.ndarray]:
    """The phrases of ``size`` words that start in ``words`` and their counts; ``allowed`` picks phrases by word keys."""
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    numbers, known = pd.factorize(flat)
    keys = _word_keys(known)
    real = known != b"."
    windows = [numbers[i:len(numbers) - size + 1 + i] for i in range(size)]
    inside = np.logical_and.reduce([real[w] for w in windows])
    windows = [w[inside] for w in windows]
    if allowed is not None and len(windows[0]):
        start = np.full(len(windows[0]), _word_keys([lang.encode()])[0])
        keep = allowed(start, [keys[w] for w in windows])
        windows = [w[keep] for w in windows]
    joint = windows[0].astype("int64")
    for w in windows[1:]:
        joint = joint * len(known) + w
    found, counts = np.unique(joint, return_counts=True)
    parts = []
    for _ in range(size):
        found, last = np.divmod(found, max(1, len(known)))
        parts.append(known[last])
    return [b" ".join(p).decode("utf-8", "surrogatepass") for p in zip(*reversed(parts))], counts


def phrase_counts(docs: DataFrame, size: int, allowed=None) -> DataFrame:
    """(lang, phrase, f): how often each phrase of ``size`` words occurs in ``docs`` (lang, text), overlaps included.

    A task counts portions of its texts before anything is sent on, so a common phrase costs a few
    rows per task. ``allowed(lang key, word keys)`` may leave out phrases that cannot matter.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def flush() -> Iterator[pd.DataFrame]:
            while waiting:
                lang, words = waiting.popitem()
                phrases, counts = count_in(words, size, lang, allowed)
                yield pd.DataFrame({"lang": [lang] * len(counts), "phrase": phrases, "f": counts}).astype({"lang": object, "phrase": object})

        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                words = marked_words(text)
                for i in range(0, len(words), WORDS_AT_ONCE):
                    portion = words[i:i + WORDS_AT_ONCE + size - 1]  # holds the phrases that start in it
                    waiting.setdefault(lang, []).extend([*portion, b"."])
                    held += len(portion)
                    if held >= WORDS_AT_ONCE:
                        yield from flush()
                        held = 0
        yield from flush()

    counted = docs.select("lang", "text").mapInPandas(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _part(phrase: str, first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of a phrase, from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left · right)), exact also where the products pass 64 bits."""
    return F.expr(f"(cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) * 1000000BD) div "
                  f"(cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")


def _scored(phrases: DataFrame, parts: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``phrases`` (lang, phrase, a) with l, r and score at their weakest cut; ``parts`` holds the counts for each cut."""
    out, cuts = phrases, []
    for k, (left, right) in enumerate(parts, start=1):
        size = len(parts) + 1
        for side, counts, words in (("l", left, (1, k)), ("r", right, (k + 1, size))):
            known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("f").alias(f"{side}{k}"))
            out = out.join(known, (F.col("lang") == F.col("_lang")) & (_part("phrase", *words) == F.col("_part"))).drop("_lang", "_part")
        cuts.append(F.struct(cut_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"),
                             F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    return out.withColumn("_cut", F.array_min(F.array(*cuts))).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def best_phrases(docs: DataFrame, top: int = 2000, least: int = 10, part_of_longer: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """lang, rank, phrase, a (its count), l and r (those of its parts), n (all words) and score: each language's ``top`` phrases.

    Phrases have two or three words and occur at least ``least`` times. A pair is left out when a
    three-word phrase that holds it has at least ``part_of_longer`` percent of its count. Order:
    score, then count, both descending, then the phrase's bytes. A null language is ``und``, a
    null text has no words, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = cut_lineage(phrase_counts(texts, 1))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    common = words.where(F.col("f") >= least)
    vocabulary = phrase_filter(common)
    pairs = cut_lineage(phrase_counts(texts, 2, lambda lang, keys: np.logical_and.reduce(
        [_in_filter(vocabulary, [lang, k]) for k in keys])).where(F.col("f") >= least))
    scored = _scored(pairs.withColumnRenamed("f", "a"), [(common, common)])
    first = common.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_w"), F.col("f").alias("f1"))
    scored = cut_lineage(scored.join(first, (F.col("lang") == F.col("_lang")) & (_part("phrase", 1, 1) == F.col("_w")))
                         .withColumn("bound", F.expr("a * 1000000 div f1")).drop("_lang", "_w", "f1"))

    reach = top * LOOK_AHEAD
    while True:
        # one row per language: the score that this round settles, 0 once every pair is taken up
        in_order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        floor = (scored.withColumn("_i", in_order).where(F.col("_i") <= reach).groupBy("lang")
                 .agg(F.when(F.count(F.lit(1)) < reach, 0).otherwise(F.min("score")).alias("floor")))
        floor = F.broadcast(cut_lineage(floor))
        open_pairs = scored.join(floor, "lang")
        grows = phrase_filter(open_pairs.where("bound >= floor"))
        judged = phrase_filter(open_pairs.where("score >= floor"))
        triples = phrase_counts(texts, 3, lambda lang, keys: _in_filter(grows, [lang, *keys[:2]]) | _in_filter(judged, [lang, *keys[1:]]))
        triples = cut_lineage(triples.where(F.col("f") >= least).withColumnRenamed("f", "a"))
        longer = triples.select("lang", F.explode(F.array(_part("phrase", 1, 2), _part("phrase", 2, 3))).alias("phrase"), "a")
        longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
        alone = (open_pairs.where("score >= floor").join(longer, ["lang", "phrase"], "left")
                 .where(F.coalesce(100 * F.col("_longer") < part_of_longer * F.col("a"), F.lit(True))))
        grown = _scored(triples, [(common, pairs), (pairs, common)]).join(floor, "lang").where("score >= floor")
        columns = ["lang", "phrase", "a", "l", "r", "score", "floor"]
        survivors = cut_lineage(alone.select(columns).unionByName(grown.select(columns)))
        settled = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
        if floor.join(settled, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("_n", F.lit(0)) < top)).isEmpty():
            break
        reach *= 4

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    return (survivors.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return best_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
