"""Documents that contain passages of a benchmark, exact or edited.

Each test item is cut into word trigrams. How many documents of the corpus hold each trigram
is counted over all of them; the rarer half of an item's trigrams are its seeds. A seed in a
document makes the passage around it a candidate, and a Smith-Waterman alignment of the item
with that passage decides: its score is 1 for a verbatim copy and falls with every word
changed, dropped or added.

The benchmark is the query set. It is handled in blocks of at most ``BLOCK_BYTES`` of item
text, each held by every task, and all documents are read against each block.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BLOCK_BYTES = 16 << 20
MIN_SCORE = 0.5
MATCHES = "array<struct<item_id:long,score:double,first_word:int,last_word:int>>"
_WORD = re.compile(r"\w+")


@dataclass
class Items:
    """A block of test items: their words as numbers from 1, and their sorted distinct trigrams."""

    vocabulary: dict[str, int]
    item_ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    seeds: dict[int, list[tuple[int, int]]] | None = None  # trigram: [(item, position in it)]

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Items:
        vocabulary: dict[str, int] = {}
        ids, words = [], []
        for item_id, text in items:
            found = _WORD.findall(text.lower())
            if len(found) >= 3:  # shorter items say nothing about where they came from
                ids.append(item_id)
                words.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in found], dtype="int64"))
        block = cls(vocabulary, ids, words, np.zeros(0, dtype="int64"))
        if words:
            block.grams = np.unique(np.concatenate([block.grams_of(w) for w in words]))
        return block

    def numbers(self, text: str) -> np.ndarray:
        """The words of a text as numbers; 0 for a word that no item has."""
        get = self.vocabulary.get
        return np.array([get(w, 0) for w in _WORD.findall(text.lower())], dtype="int64")

    def grams_of(self, words: np.ndarray) -> np.ndarray:
        """A number per trigram, negative where a word is unknown."""
        base = len(self.vocabulary) + 1
        if len(words) < 3:
            return np.zeros(0, dtype="int64")
        a, b, c = words[:-2], words[1:-1], words[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, -1)

    def found_in(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words of the text, positions of item trigrams in it, their index in ``grams``)."""
        words = self.numbers(text)
        grams = self.grams_of(words)
        at = np.flatnonzero(grams >= 0)
        if not len(at) or not len(self.grams):
            return words, at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        known = self.grams[index] == grams[at]
        return words, at[known], index[known]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: (score from 0 to 1, first and last aligned word of the passage).

    A matched word gains 2, a replaced, added or missing one costs 1; the score is the part
    of the gain that a verbatim copy of the item would have.
    """
    steps = np.arange(len(passage) + 1)
    row, start = np.zeros(len(passage) + 1, dtype="int64"), steps.copy()
    best, first, last = 0, 0, 0
    for word in item:
        moved = np.zeros_like(row)
        moved[1:] = row[:-1] + np.where(passage == word, 2, -1)
        begun = steps.copy()
        begun[1:] = start[:-1]
        skip = row - 1 > moved
        moved, begun = np.where(skip, row - 1, moved), np.where(skip, start, begun)
        begun = np.where(moved <= 0, steps, begun)
        moved = np.maximum(moved, 0)
        raised = np.maximum.accumulate(moved + steps)  # a gap of n words costs n
        source = np.maximum.accumulate(np.where(moved + steps == raised, steps, 0))
        row, start = raised - steps, begun[source]
        top = int(row.argmax())
        if row[top] > best:
            best, first, last = int(row[top]), int(start[top]), top - 1
    return best / (2 * len(item)), first, last


def _passages(hits: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int]]:
    """Stretches of a document where an item of ``length`` words may lie, from (position, offset in item) seeds."""
    spans = sorted((p - q - length // 4, p - q + length + length // 4) for p, q in hits)
    low, high = spans[0]
    for a, b in spans[1:]:
        if a > low + length // 2:  # another copy further on; it gets a stretch of its own
            yield low, high
            low, high = a, b
        high = max(high, b)
    yield low, high


def matches(items: Items, text: str, min_score: float) -> list[dict]:
    """Items found in a text, each with its best passage."""
    words, at, index = items.found_in(text)
    hits = defaultdict(list)
    for p, g in zip(at.tolist(), index.tolist()):
        for item, q in items.seeds.get(g, ()):
            hits[item].append((p, q))
    out = []
    for item, found in hits.items():
        best = (0.0, 0, 0)
        for low, high in _passages(found, len(items.words[item])):
            low = max(low, 0)
            score, first, last = align(items.words[item], words[low:high])
            best = max(best, (score, low + first, low + last), key=lambda x: x[0])
        if best[0] >= min_score:
            out.append({"item_id": items.item_ids[item], "score": best[0], "first_word": best[1], "last_word": best[2]})
    return sorted(out, key=lambda m: m["item_id"])


def _with_seeds(docs: DataFrame, text: Column, items: Items) -> Items:
    """Choose the rarer half of each item's trigrams by how many documents hold them."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(shared.value.grams), dtype="int64")
        for batch in batches:
            for t in batch["t"]:
                seen[np.unique(shared.value.found_in(t)[2])] += 1
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": held, "n": seen[held]})

    counts = docs.select(F.coalesce(text, F.lit("")).alias("t")).mapInPandas(count, "gram long, n long")
    held = np.zeros(len(items.grams), dtype="int64")
    for r in counts.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # one row per trigram of the block at most
        held[r["gram"]] = r["n"]
    items.seeds = defaultdict(list)
    for i, words in enumerate(items.words):
        index = np.searchsorted(items.grams, items.grams_of(words))
        for q in np.flatnonzero(held[index] <= np.median(held[index])):
            items.seeds[int(index[q])].append((i, int(q)))
    items.seeds = dict(items.seeds)
    return items


def _finder(shared: Broadcast, min_score: float):
    @pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([matches(shared.value, t, min_score) for t in texts], dtype="object")

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", min_score: float = MIN_SCORE) -> Column:
    """Column for ``docs``: the benchmark items found in each text, with score and word range.

    Null and empty texts hold none. Null items and items of under three words are left out.
    Repeated items are reported under each of their ids.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == k).collect()
        block = _with_seeds(docs, F.col(text_col), Items.of([(r["i"], r["t"]) for r in rows]))
        found.append(_finder(spark.sparkContext.broadcast(block), min_score)(F.coalesce(F.col(text_col), F.lit(""))))
    return found[0] if blocks == 1 else F.concat(*found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return docs.where(F.size(benchmark_matches(docs, benchmark, text_col)) == 0)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
