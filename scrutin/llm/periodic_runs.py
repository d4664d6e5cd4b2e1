"""Stretches of a text whose words repeat with a fixed period, such as looping generated text.

A run is a stretch of consecutive words in which words one period apart are the same, holds at
least three periods, and cannot be extended on either side. Every word of a run therefore
occurs at least three times in any segment that holds the run: a word that occurs less often
splits its segment. Splitting goes on, with the counts of each new segment, until no segment
changes. Most texts end there. What survives is scanned lag by lag, comparing whole blocks of
words by hashes first and word by word where the hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LEAST_WORDS = 24
LEAST_PERIODS = 3
BLOCKS_AT_ONCE = 1 << 20  # blocks compared in one step
WORDS_AT_ONCE = 1 << 17  # words of short texts handled together
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def split_at_rare_words(words: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS,
                        least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """Places that can belong to a run, and the segment of each.

    ``words`` are word numbers of several texts in a row, ``text`` the text that each belongs to.
    """
    place, segment = np.arange(len(words)), text
    while len(place):
        pair, _ = pd.factorize(segment.astype("int64") * (int(words.max()) + 1) + words[place])
        keep = np.bincount(pair)[pair] >= least_periods
        place, old = place[keep], segment[keep]
        segment = np.cumsum(np.r_[False, (np.diff(place) != 1) | (np.diff(old) != 0)])
        long_enough = np.bincount(segment)[segment] >= least_words if len(place) else keep[:0]
        if keep.all() and long_enough.all():
            break
        place, segment = place[long_enough], segment[long_enough]
    return place, segment


def _blocks(n: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lag, start) of neighbouring blocks of one lag's length, lags ascending, in bounded portions."""
    first, last = 1, n // periods
    while first <= last:
        lags = np.arange(first, min(last, first + max(0, BLOCKS_AT_ONCE * first // n)) + 1)
        counts = n // lags - 1
        lag = np.repeat(lags, counts)
        yield lag, (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        first = int(lags[-1]) + 1


def _same_until(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place from ``at`` on, going by ``step`` (1 or -1), whose word differs from that one lag back."""
    width = 64
    while 0 <= at < len(words) and 0 <= at - step * lag < len(words):
        room = min(width, len(words) - at if step > 0 else at + 1)
        here = words[at:at + room] if step > 0 else words[at + 1 - room:at + 1][::-1]
        back = words[at - lag:at - lag + room] if step > 0 else words[at + lag + 1 - room:at + lag + 1][::-1]
        differ = np.flatnonzero(here != back)
        if len(differ):
            return at + step * int(differ[0])
        at += step * room
        width *= 2
    return at


def scan_lags(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of one segment as (start, length, smallest period).

    A run of three or more periods holds two neighbouring blocks of one period each that start at
    a multiple of the period, so comparing those blocks finds every run; their number grows as
    n log n. Blocks inside a run already found at a smaller lag repeat that run.
    """
    n = len(words)
    mixed = (words.astype("uint64") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    power = np.cumprod(np.r_[np.uint64(1), np.full(n, 0xD6E8FEB86659FD93, dtype="uint64")])
    total = np.r_[np.uint64(0), np.cumsum(mixed * power[:n])]
    reach = np.zeros(n, dtype="int64")  # where the farthest run over a place ends
    runs = []
    for lag, start in _blocks(n, least_periods):
        middle = total[start + lag]
        alike = np.flatnonzero((middle - total[start]) * power[lag] == total[start + 2 * lag] - middle)
        lags, firsts = np.unique(lag[alike], return_index=True)
        for q, places in zip(lags.tolist(), np.split(start[alike], firsts[1:])):
            places = places[reach[places] < places + 2 * q]
            while len(places):
                i = int(places[0])
                if not np.array_equal(words[i:i + q], words[i + q:i + 2 * q]):
                    places = places[1:]
                    continue
                end = _same_until(words, i + 2 * q, q, 1)
                begin = _same_until(words, i - 1, q, -1) + 1
                if end - begin >= max(least_words, least_periods * q):
                    runs.append((begin, end - begin, q))
                    reach[begin:end] = np.maximum(reach[begin:end], end)
                places = places[places + 2 * q > end]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]], least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text (a list of words) that has any, by its index."""
    sizes = np.array([len(t) for t in texts], dtype="int64")
    if not sizes.sum():
        return {}
    flat = np.empty(sizes.sum(), dtype=object)
    flat[:] = [w for t in texts for w in t]
    words, _ = pd.factorize(flat)
    text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    found: dict[int, list[tuple[int, int, int]]] = {}
    place, segment = split_at_rare_words(words, text, least_words, least_periods)
    edges = np.flatnonzero(np.diff(segment)) + 1
    for part in np.split(place, edges) if len(place) else []:
        t = int(text[part[0]])
        shift = int(part[0] - first[t])
        runs = scan_lags(words[part], least_words, least_periods)
        if runs:
            found.setdefault(t, []).extend((s + shift, n, q) for s, n, q in runs)
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k]


def _portions(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded number at a time (or one longer text)."""
    held, size = [], 0
    for t in texts:
        words = t.encode("utf-8", "surrogatepass").split()
        if held and size + len(words) > WORDS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """Struct of ``runs``, ordered by start and period, and ``collapsed``, the text with each run cut to one period.

    Words are what lies between ASCII white space; the collapsed text joins them by one space. A
    null text counts as an empty one: no runs, and an empty collapsed text.
    """

    @pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        listed, kept = [], []
        for words in _portions(texts):
            found = runs_of_texts(words, least_words, least_periods)
            listed += [[{"start": s, "length": n, "period": q} for s, n, q in found.get(i, [])] for i in range(len(words))]
            kept += [b" ".join(collapse(w, found[i]) if i in found else w).decode("utf-8", "surrogatepass") for i, w in enumerate(words)]
        return pd.DataFrame({"runs": pd.Series(listed, dtype=object), "collapsed": pd.Series(kept, dtype=object)})

    return find(F.coalesce(text, F.lit("")))


def strongest(runs: Column) -> Column:
    """The run with most repeats of its period (exact ratio); ties go to the earlier, then to the shorter period. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every run cut to its first period. Texts without runs, and null ones, stay as they are."""
    found = docs.withColumn("_found", periodic_runs(F.col(text_col)))
    text = F.when(F.col(text_col).isNotNull() & (F.size("_found.runs") > 0), F.col("_found.collapsed")).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).drop("_found")
