"""Periodic runs against a comparison of all places at all lags."""

import numpy as np

from scrutin.llm import periodic_runs as pr


def slow_runs(words, least=24, periods=3):
    """Every maximal stretch at every lag; a stretch counts at its smallest lag only."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, periods * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def random_texts(rng):
    for _ in range(300):
        words = rng.integers(0, rng.integers(1, 30), rng.integers(0, 200)).tolist()
        for _ in range(rng.integers(0, 4)):
            unit = rng.integers(0, 30, rng.integers(1, 25)).tolist()
            words += (unit * 12)[:rng.integers(1, 12 * len(unit) + 1)]
        yield words


def test_runs_equal_brute_force():
    rng = np.random.default_rng(11)
    texts = list(random_texts(rng)) + [[7] * 500, [1, 2] * 200 + [1] * 60, []]
    found = pr.runs_of_texts([[str(w).encode() for w in t] for t in texts])
    assert sum(map(len, found.values())) > 200
    for i, t in enumerate(texts):
        assert sorted(found.get(i, [])) == slow_runs(t), t


def test_long_looping_text_is_scanned_in_one_go():
    words = np.r_[np.arange(100_000), np.tile(np.arange(50), 4_000), np.zeros(200_000, dtype=int)]
    assert pr.scan_lags(words) == [(100_000, 200_001, 50), (300_000, 200_000, 1)]


def test_odd_texts_and_columns(spark, docs, texts, no_docs):
    loop = "a b c " * 10
    table = spark.createDataFrame([(1, "x " + loop + "y", "r"), (2, loop.replace(" ", "\n"), None), (3, None, None), (4, "", "")],
                                  "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r["f"] for r in table.select("doc_id", pr.periodic_runs(table.text).alias("f")).collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(1, 30, 3)] and rows[1]["collapsed"] == "x a b c y"
    assert [tuple(r) for r in rows[2]["runs"]] == [(0, 30, 3)] and rows[2]["collapsed"] == "a b c"
    assert [rows[i]["runs"] for i in (3, 4)] == [[], []] and [rows[i]["collapsed"] for i in (3, 4)] == ["", ""]
    cut = pr.collapse_repeats(table)
    assert cut.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "x a b c y", 2: "a b c", 3: None, 4: ""}
    same = pr.collapse_repeats(docs)
    assert sorted(map(str, same.collect())) == sorted(map(str, docs.collect()))
    assert pr.collapse_repeats(no_docs).count() == 0


def test_strongest_run_is_exact(spark):
    table = spark.createDataFrame([([(0, 30, 10), (5, 31, 10), (9, 62, 20)],), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    assert [r[0] and tuple(r[0]) for r in table.select(pr.strongest(table.runs)).collect()] == [(5, 31, 10), None]
