"""Toxicity, quality, rules and personal data: held-out accuracy, brute force and odd rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrutin.llm import pii, quality_ranking, quality_rules, toxicity
from scrutin.llm.labelled import held_out


def accuracy(scores, labels, label: str) -> dict:
    rows = scores.where("held_out").join(labels, "doc_id").groupBy(label, "predicted").count().collect()
    return {(r[0], r[1]): r[2] for r in rows}


def test_toxicity_on_held_out_documents(spark, small_dir):
    got = accuracy(toxicity.toxicity_scores(spark, small_dir), spark.read.parquet(f"{small_dir}/labels.parquet"), "toxic")
    # few labelled toxic texts at this size, so rare stems stay unknown; clean texts must stay clean
    assert got.get((1, 1), 0) >= 0.7 * (got.get((1, 0), 0) + got.get((1, 1), 0)) and got.get((0, 1), 0) <= 0.02 * got[0, 0]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = np.random.default_rng(1)
    terms = ["abcab$", "bacba$", "cab", "aaccb$", "abca$", "bbcabca"]
    lexicon = toxicity.Lexicon(terms)
    for word in {"".join(rng.choice(list("abcx"), rng.integers(1, 9))) for _ in range(3000)}:
        expected = 2
        for t in terms:
            if t.endswith("$"):
                d = edit_distance(word, t[:-1])
                expected = min(expected, 0 if d == 0 else 1 if d == 1 and len(t) > 5 else 2)
            elif word.startswith(t):
                expected = 0
            elif len(t) >= 7 and any(edit_distance(word[:n], t) == 1 for n in range(6, 9)):
                expected = min(expected, 1)
        assert lexicon.edits(word) == expected, word


def test_misspelling_and_quotation():
    lexicon = toxicity.Lexicon(["grumblefoot$"])  # a made-up insult
    plain, wrong, quoted, clean = (lexicon.score(t) for t in (
        "you grumblefoot", "you grumbelfoot grumblfoot", 'the word "grumblefoot" is old', "a fine day"))
    assert plain > 0.7 and wrong > 0.7 and clean < quoted < plain and quoted < 0.7


def test_long_words_and_long_quotations():
    lexicon = toxicity.Lexicon(["grumble", "snort"])  # made-up insults
    assert lexicon.kinds(["grumble" + "o" * 90, "grumbel" + "o" * 90, "snrot", "x" * 200]) == [0, 1, 2, 2]
    assert lexicon.kinds(["grumblr" + "o" * 90, "grmble"]) == [1, 1]
    long = "he went on " * 100
    assert lexicon.score(f'"{long} grumble {long}"') < 0.7 < lexicon.score(f'" {long}\n grumble {long}"')
    assert toxicity.quotations('a "b" c “d” „e“ «f\n» "g') == [(2, 5), (8, 11), (12, 15)]


def test_scores_of_odd_rows(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lexicon, ranking = toxicity.learn(docs, labels), quality_ranking.learn(docs, labels)
    for score in (toxicity.toxicity(docs, lexicon, F.col("text")), quality_ranking.quality(ranking, F.col("text"))):
        values = [r[0] for r in docs.select(score).collect()]
        assert len(values) == len(texts) and all(0 <= v <= 1 for v in values)
    assert no_docs.select(toxicity.toxicity(no_docs, lexicon, F.col("text"))).count() == 0


def test_quality_on_held_out_documents(spark, small_dir):
    got = accuracy(quality_ranking.quality_scores(spark, small_dir), spark.read.parquet(f"{small_dir}/labels.parquet"), "quality")
    assert (got[1, 1] + got[0, 0]) / sum(got.values()) > 0.95


def test_words_tell_texts_apart_that_look_alike(spark):
    """Made-up texts of the same shape, good and poor ones from different words."""
    rng = np.random.default_rng(4)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(80)]
    rows = [(i, " ".join(rng.choice(words[:50] if i % 2 else words[30:], 60)), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_ranking.learn(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    tested = table.where(held_out(F.col("doc_id"), 4, 2)).select("quality", quality_ranking.quality(ranking, F.col("text")).alias("score")).collect()
    right = sum((r["score"] >= quality_ranking.ACCEPT) == (r["quality"] == 1) for r in tested)
    assert len(tested) > 100 and right > 0.95 * len(tested)


def test_quality_learns_from_every_labelled_document(spark):
    """Among very many good texts, made up here, one poor text is enough to learn from, whichever it is."""
    ids = spark.range(30_000).select(F.col("id").alias("doc_id"))
    learned = ids.where(~held_out(F.col("doc_id"), 4, 2))
    last = learned.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    labels = ids.select("doc_id", (F.col("doc_id") != last).cast("int").alias("quality"))
    docs = ids.select("doc_id", F.when(F.col("doc_id") == last, "### $$$ ###").otherwise("a fine plain day").alias("text"))
    ranking = quality_ranking.learn(docs, labels)
    good, poor = (ranking.score(quality_ranking.features(text)) for text in ("a fine plain day", "### $$$ ###"))
    assert poor < quality_ranking.ACCEPT <= good


def test_every_labelled_document_is_compared():
    for n_good, n_poor in ((5, 5), (1, 40), (40, 1), (9, 4), (200, 3)):
        better, poorer = quality_ranking.pairs(np.arange(n_good + n_poor) < n_good)
        assert set(better) == set(range(n_good)) and set(poorer) == set(range(n_good, n_good + n_poor))


def test_held_out_follows_the_checksum(spark):
    import zlib

    rows = spark.range(50).select("id", held_out(F.col("id"), 3, 1)).collect()
    assert all(r[1] == (zlib.crc32(str(r[0]).encode()) % 3 == 1) for r in rows)


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_rules(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_rules_equal_brute_force(spark, docs, texts, no_docs):
    odd = [(50, "a b c a b c a b"), (51, "x x x x"), (52, "l 1\nl 1\n\n \nl 1 "), (53, "#*$ %&|<> 🙂"), (54, "a b c d e a b c"), (55, "a\x0bb\x0cc\rd")]
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    table = docs.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality_rules.judge(table, labels)
    assert Counter(map(tuple, got.select(columns).collect())) == Counter((i, *slow_rules(t)) for i, t in [*texts, *odd])
    assert got.where("base_failed and kept").count() == 0
    assert quality_rules.judge(no_docs, labels).count() == 0


def test_every_trusted_document_counts(spark):
    """The fit follows from the counts of all trusted texts, however many there are."""
    n = 25_000
    table = spark.range(2 * n).select(F.col("id").alias("doc_id"), F.when(F.col("id") < n, "good").otherwise("bad").alias("text"))
    labels = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    fit = quality_rules.judge(table, labels).where("doc_id = 0").first()["fit"]
    # each text has two grams, its word and the pair with nothing
    assert fit == pytest.approx(np.log((2 * n * 2 + quality_rules.BUCKETS) / (2 * n + quality_rules.BUCKETS)), abs=1e-4)


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
          "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
# Made-up personal data in awkward places.
PERSONAL = [
    "write to a.b+c@mail.example.com, or a@b.c_d@e.fg and x@y", "10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 0000010.1.1.1 99999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111111111111111", "call +1 (555) 010-9999 or +33 1 23 45 67 89.",
    "🙂 é 4111111111111111 🙂 a@b.co", "+1 (208) 555-1177 4111111111111111", "", None, "5", "1" * 5000, "a" * 5000 + "@", "+" * 300,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text: str | None) -> list[tuple]:
    out = []
    for k, (kind, pattern) in enumerate(STRICT.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


@pytest.fixture(scope="module")
def detector(spark, small_dir):
    return pii.train(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_strict_spans_equal_the_patterns_and_all_holds_them(spark, detector):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(PERSONAL)], "i int, text string")
    rows = table.select("i", detector.spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for r in rows:
        strict = [tuple(x) for x in r["s"]["strict"]]
        assert strict == slow_spans(PERSONAL[r["i"]]), PERSONAL[r["i"]]
        assert set(strict) <= {tuple(x) for x in r["s"]["all"]}
    spoiled = next(r for r in rows if r["i"] == 5)["s"]  # each number spoils the other's strict match
    assert not spoiled["strict"] and {(x["start"], x["end"]) for x in spoiled["all"]} == {(0, 17), (18, 34)}


def test_long_texts_are_read_whole(spark, detector):
    """Spans of a long text are those of its lines, wherever pieces begin, and numbers take no undue time."""
    rng = np.random.default_rng(6)
    lines = [(PERSONAL[i] or "") + "".join(rng.choice(list("ab 1é,"), rng.integers(0, 30))) for i in rng.integers(0, len(PERSONAL), 900)]
    texts = ["\n".join(lines), ", ".join(str(n) for n in rng.integers(10, 10**9, 100_000)), "+1 208 555 1177;" * 30_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
    got = {r["i"]: r for r in table.select("i", detector.spans(table.text).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert [tuple(x) for x in got[i]["s"]["strict"]] == slow_spans(t)
    alone = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, text string")
    apart = sum(r[0] for r in alone.select(F.size(detector.spans(alone.text)["all"])).collect())
    assert abs(len(got[0]["s"]["all"]) - apart) <= 0.01 * apart  # context reaches over line ends
    clean = pii.redact(table, detector).orderBy("i").collect()
    assert clean[2]["text"] == "[PHONE];" * 30_000


def test_redaction(spark, docs, no_docs, detector):
    table = spark.createDataFrame([("🙂 a@b.co, 10.0.0.1!", 1), (None, 2), ("nothing", 3)], "text string, spans int")
    assert [r["text"] for r in pii.redact(table, detector).orderBy("spans").collect()] == ["🙂 [EMAIL], [IP]!", None, "nothing"]
    assert pii.redact(docs, detector).exceptAll(docs).count() == 0 and pii.redact(no_docs, detector).count() == 0
    assert pii.train(no_docs).score is None


def test_every_kind_is_learned_from_a_large_corpus(spark):
    """Few formats with thousands of copies each: none may crowd out another."""
    line = "a@b.co x 10.0.0.1 x 4111111111111111 x +1 208 555 1177 x "  # made-up personal data
    table = spark.range(300).select(F.concat(F.col("id").cast("string"), F.lit(" x "), F.repeat(F.lit(line), F.lit(25))).alias("text"))
    trained = pii.train(table)
    assert trained.score is not None and 0.9 not in trained.thresholds  # 0.9 stands for a kind without examples
