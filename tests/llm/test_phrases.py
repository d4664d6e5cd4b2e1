"""Best phrases against a count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scrutin.llm import phrases


def slow_best(rows, top, least, share=50):
    counts = defaultdict(Counter)
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        longer = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and 100 * longer[p] >= share * a):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of common and rare words in which some phrases recur."""
    rng = np.random.default_rng(13)
    words = [f"w{i}" for i in range(300)] + ["É", "Ab", "ß\x1c", "🙂"]
    fixed = [" ".join(rng.choice(words, rng.integers(2, 6))) for _ in range(40)]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else words[min(303, int(rng.zipf(1.3)))] for _ in range(rng.integers(0, 90))]
        text = "".join(p + str(rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "\v"])) for p in parts)
        rows.append((["en", "fr", None][i % 3], text if i % 50 else None))
    return rows + [("xx", "only rare words"), ("yy", ""), ("en", "A b " * 3000)] + [("zz", "same line here. ")] * 30


@pytest.mark.parametrize("top,ahead", [(2000, 2), (25, 1), (3, 1)])
def test_equals_brute_force(spark, corpus, top, ahead, monkeypatch):
    monkeypatch.setattr(phrases, "LOOK_AHEAD", ahead)
    table = spark.createDataFrame([(*r, 1, "s") for r in corpus], "lang string, text string, a int, score string").repartition(5)
    got = phrases.best_phrases(table, top=top, least=5)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == slow_best(corpus, top, 5)


def test_long_texts_are_counted_in_portions(monkeypatch, spark):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 7)
    rows = [("en", "a b c d e f, g " * 40), ("en", "a b c " * 5)]
    for size in (1, 2, 3):
        held = Counter()
        for _, t in rows:
            words = phrases.marked_words(t)
            for i in range(0, len(words), 7):
                p, c = phrases.count_in([*words[i:i + 7 + size - 1], b"."], size, "en", None)
                held.update(dict(zip(p, c.tolist())))
        whole = Counter()
        for _, t in rows:
            p, c = phrases.count_in([*phrases.marked_words(t), b"."], size, "en", None)
            whole.update(dict(zip(p, c.tolist())))
        assert held == whole


def test_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(3_000_000_000_000, 4_000_000_000_001, 3_999_999_999_999)], "a long, l long, r long")
    assert row.select(phrases.cut_score("a", "l", "r")).first()[0] == 10**6 * 3_000_000_000_000**2 // (4_000_000_000_001 * 3_999_999_999_999)


def test_no_rows(no_docs):
    assert phrases.best_phrases(no_docs).count() == 0
