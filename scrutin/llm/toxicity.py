"""Toxic documents by a lexicon that tolerates misspelling and tells quotation from abuse.

The lexicon is learned from labelled documents: words, and stems with varying endings, that
occur almost only in toxic ones. A term's support is counted over distinct preceding words,
so many copies of one toxic text do not make its other words look abusive.

The terms form a trie. A Levenshtein automaton of each new word runs over the trie, so a word
within one edit of a term is found without comparing it with every term. Each hit is then
read in its context: inside quotation marks or after a reporting word it counts as
quotation, elsewhere as abuse. A logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.labelled import fit_logistic, held_out, sigmoid, training_rows
from scrutin.session import cut_lineage

TRAINING_ROWS = 12_000
MIN_SUPPORT = 5  # distinct preceding words in toxic documents
MAX_CLEAN = 0.02  # share of a term's contexts that may lie in clean documents
SHORTEST, LONGEST, FUZZY_FROM = 4, 24, 5  # letters of a stem, of a term, of a term that may be misspelled
FUZZY_STEM_FROM = 7  # letters of a stem that may be misspelled: more, since any ending may follow
END = "$"  # closes a whole word; no word contains it
STEM = (-1, 0)
NEAR_STEM = (-2, 1)  # a misspelled stem was read; further letters do not matter
MEMO_WORDS = 300_000
CONTEXT_WORDS = 6
# Words that report speech or name a word as a word, in the languages of the corpus.
REPORTING = frozenset("said says called quoted wrote writes word term quote dit mot cita dijo palabra sagte schrieb wort zitat".split())
# Weights before training: a document without any evidence, then what one hit adds as abuse and
# as quotation, and how that changes when the term is misspelled.
PRIOR = np.array([-4.0, 6.0, 1.5, -0.5, -0.5])

_WORD = re.compile(r"\w+")
_MARK = re.compile("[\"“”«»„\n]")
CLOSING = {'"': '"', "“": "”", "«": "»", "„": "“"}


def quotations(text: str) -> list[tuple[int, int]]:
    """Where quotations begin and end. One ends with its own closing mark; a line end drops it."""
    found, begin, close = [], 0, None
    for m in _MARK.finditer(text):
        mark = m[0]
        if mark == close:
            found.append((begin, m.end()))
            close = None
        elif mark == "\n":
            close = None
        elif close is None and mark in CLOSING:
            begin, close = m.start(), CLOSING[mark]
    return found


def grow_lexicon(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Terms from prefix counts {prefix: (toxic, clean)}; whole words carry ``END``.

    Every qualifying prefix of the shortest length leads to a term: it is extended while one
    longer prefix keeps nearly all of its support, which ends in a word or a stem.
    """
    good = {p: t for p, (t, c) in counts.items() if t >= MIN_SUPPORT and c <= MAX_CLEAN * (t + c)}
    longer: dict[str, list[str]] = {}
    for p in good:
        longer.setdefault(p[:-1], []).append(p)
    terms = []
    for p in sorted(good):
        if p[:-1] in good:
            continue
        while (best := max(longer.get(p, ()), key=lambda q: (good[q], q), default=None)) and good[best] >= 0.9 * good[p]:
            p = best
        terms.append(p)
    return terms


@dataclass
class Lexicon:
    """A trie of terms, run together with the Levenshtein automata of its words.

    Reading a word letter by letter, a state is the set of trie nodes reachable so far, each
    with 0 or 1 edits. States are built when first met and remembered, so a further word
    costs one look-up per letter, and most words reach the empty state within a few letters.
    """

    terms: list[str]
    ordinary: frozenset[str] = frozenset()  # clean words that merely look like a misspelling
    weights: np.ndarray = field(default_factory=lambda: PRIOR)

    def __post_init__(self):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, int]] = {}  # node: (whole word, letters)
        for term in self.terms:
            node, letters = 0, term.removesuffix(END)
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = (term.endswith(END), len(letters))
        self.alphabet = {letter for c in self.children for letter in c}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []  # per state: the next one by letter
        self._number(frozenset())  # state 0: nothing is near enough any more
        self._number(frozenset({STEM}))  # state 1: the word starts with a stem
        self.start = self._closed({(0, 0)})
        self.seen: dict[str, int] = {}

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _closed(self, state: set[tuple[int, int]]) -> int:
        """Number of the state with the nodes that one missing letter reaches."""
        if any(not edits and node in self.ends and not self.ends[node][0] for node, edits in state):
            return 1
        if any(edits and node in self.ends and not self.ends[node][0] and self.ends[node][1] >= FUZZY_STEM_FROM for node, edits in state):
            state = state | {NEAR_STEM}
        return self._number(frozenset(
            state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}))

    def _step(self, state: int, letter: str) -> int:
        """Read a letter that matches, stands for another one, or is extra."""
        after = set(self.states[state] & {NEAR_STEM})
        for node, edits in self.states[state] - after:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after |= {(child, 1) for child in self.children[node].values()}
        return self._closed(after)

    def edits(self, word: str) -> int:
        """0 if ``word`` is a term or starts with a stem, 1 if it is one edit from a whole word or starts one edit from a stem, else 2."""
        state, steps = self.start, self.steps
        for letter in word:
            if letter not in self.alphabet:
                letter = ""  # all foreign letters act alike
            following = steps[state].get(letter)
            if following is None:
                following = steps[state][letter] = self._step(state, letter)
            state = following
            if state < 2:
                return 2 * (1 - state)
        ends = [(edits, *self.ends[node]) for node, edits in self.states[state] if node in self.ends]
        if any(not edits for edits, _, _ in ends):
            return 0
        near = NEAR_STEM in self.states[state] or any(whole and length >= FUZZY_FROM for _, whole, length in ends)
        return 1 if near and word not in self.ordinary else 2

    def kinds(self, words: list[str]) -> list[int]:
        """``edits`` of each word, remembered for words that come again."""
        seen = self.seen
        if len(seen) > MEMO_WORDS:
            seen.clear()
        for w in set(words).difference(seen):
            seen[w] = self.edits(w) if len(w) >= SHORTEST - 1 else 2
        return [seen[w] for w in words]

    def evidence(self, text: str) -> np.ndarray:
        """1, then damped counts: terms as abuse, as quotation, and the misspelled ones of each."""
        lower = text.lower()
        words = _WORD.findall(lower)
        kinds = self.kinds(words)
        found = np.zeros(5)
        found[0] = 1
        if min(kinds, default=2) == 2:
            return found
        quoted = quotations(lower)
        q = 0
        for i, (kind, m) in enumerate(zip(kinds, _WORD.finditer(lower))):
            if kind < 2:
                while q < len(quoted) and quoted[q][1] <= m.start():
                    q += 1
                cited = q < len(quoted) and quoted[q][0] < m.start() or not REPORTING.isdisjoint(words[max(0, i - CONTEXT_WORDS):i])
                found[1 + cited] += 1
                found[3 + cited] += kind
        found[1:] = np.log2(1 + found[1:])
        return found

    def score(self, text: str) -> float:
        return float(sigmoid(self.evidence(text) @ self.weights))


def _prefix_counts(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Distinct preceding words of each prefix in toxic and in clean texts, for prefixes that may become terms."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"), "")
    pairs = rows.select("label", words.alias("w")).select(
        "label", F.inline(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))))
    by_word = (pairs.where(F.length("word").between(SHORTEST, LONGEST)).distinct()
               .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))
    ended = F.concat("word", F.lit(END))
    prefixes = by_word.select("toxic", "clean", F.explode(F.transform(
        F.sequence(F.lit(SHORTEST), F.length(ended)), lambda n: F.substring(ended, F.lit(1), n))).alias("prefix"))
    sums = prefixes.groupBy("prefix").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    kept = sums.where(f"t >= {MIN_SUPPORT} and c <= {MAX_CLEAN} * (t + c)").collect()
    return {r["prefix"]: (r["t"], r["c"]) for r in kept}


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn terms, look-alikes and weights from at most ``max_rows`` labelled rows outside the test fold.

    Without labelled rows the lexicon is empty and every text scores the prior's low value.
    """
    rows = cut_lineage(training_rows(docs, labels, "toxic", 3, 1, max_rows))
    terms = grow_lexicon(_prefix_counts(rows))
    shared = docs.sparkSession.sparkContext.broadcast(Lexicon(terms))

    @pandas_udf("array<string>")
    def similar(texts: pd.Series) -> pd.Series:
        found = []
        for t in texts:
            words = sorted(set(_WORD.findall(t.lower())))
            found.append([w for w, k in zip(words, shared.value.kinds(words)) if k == 1])
        return pd.Series(found)

    alike = rows.where("label = 0").select(F.explode(similar("text")).alias("w")).distinct().collect()
    lexicon = Lexicon(terms, frozenset(r["w"] for r in alike))
    evidence = _evidence_column(docs.sparkSession.sparkContext.broadcast(lexicon))
    known = rows.select("label", evidence(F.col("text")).alias("x")).collect()
    if known:
        lexicon.weights = fit_logistic(np.array([r["x"] for r in known]), np.array([r["label"] for r in known]), PRIOR, 1.0)
    return Lexicon(terms, lexicon.ordinary, lexicon.weights)


def _evidence_column(shared: Broadcast):
    @pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.evidence(t) for t in texts])

    return evidence


def toxicity(docs: DataFrame, lexicon: Lexicon, text: Column) -> Column:
    """Score column from 0 to 1 for ``docs`` (null and empty texts score as texts without evidence)."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it reaches 0.7."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lexicon = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), toxicity(docs, lexicon, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
