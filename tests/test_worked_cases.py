"""Worked cases: code keys, labels, rounding and shares on small rows built here."""

from __future__ import annotations

from scrutin.functions.codes import normalize_codgeo, safe_label, split_label
from scrutin.functions.numeric import exact_mean_round_even, round_even
from scrutin.operators.relational import argmax_label, dense_id


def test_commune_keys(spark):
    rows = [("1", "4"), ("1.0", "53.0"), ("2a", "7"), ("971", "5"), (None, "5"), (" 01 ", "004"), ("", "12")]
    df = spark.createDataFrame(rows, "d string, c string")
    got = [r[0] for r in df.select(normalize_codgeo("d", "c")).collect()]
    assert got == ["01004", "01053", "2A007", "971005", "", "01004", "00012"]


def test_labels_and_split(spark):
    # Made-up candidate names with accents, apostrophes and padding.
    df = spark.createDataFrame([(" DE L'ÉTANG ",), ("Jean-Luc MARTIN",), ("X",)], "n string")
    lab = safe_label("n")
    nom, prenom = split_label(lab)
    got = [tuple(r) for r in df.select(lab, nom, prenom).collect()]
    assert got == [("DE_L__TANG", "TANG", "DE L"), ("Jean_Luc_MARTIN", "MARTIN", "Jean Luc"), ("X", "X", "")]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1 / 32,), (0.125,), (0.375,)], "x double")
    got = [r[0] for r in df.select(round_even("x", 4)).collect()]
    assert got == [0.0312, 0.125, 0.375]
    got2 = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert got2 == [0.03, 0.12, 0.38]


def test_exact_mean_ties_round_to_even(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.00015), ("b", 2.5), ("b", 1.5)], "k string, x double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean_round_even("x", 4).alias("m")).collect()}
    assert got == {"a": 1.0001, "b": 2.0}


def test_argmax_ties_to_smallest_label(spark):
    df = spark.createDataFrame([("g", "B", 4), ("g", "A", 4), ("g", "C", 2), ("h", "AB", 3), ("h", "A", 3)],
                               "g string, candidat string, voix long")
    got = {r["g"]: (r["candidat"], r["voix"]) for r in argmax_label(df, ["g"], "candidat", "voix").collect()}
    assert got == {"g": ("A", 4), "h": ("A", 3)}


def test_dense_ids_in_binary_order(spark):
    keys = ["2B001", "01001", "2A004", "97105", "01002", "10081", "01001"]
    df = spark.createDataFrame([(k,) for k in keys], "code_geo string")
    got = {r["code_geo"]: r["Id"] for r in dense_id(df.distinct(), "code_geo", "Id").collect()}
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(set(keys))
    assert sorted(got.values()) == list(range(1, 7))


def test_row_shares_example(spark):
    from scrutin.plans.gold import with_row_shares

    slots = [{"slot": 0, "candidat": "A", "voix": 30}, {"slot": 1, "candidat": "B", "voix": 10},
             {"slot": 2, "candidat": "C", "voix": None}]
    df = spark.createDataFrame([(1, slots)], "result_id long, slots array<struct<slot:int,candidat:string,voix:bigint>>")
    got = [(s["candidat"], s["part_voix"]) for s in with_row_shares(df).first()["shares"]]
    assert got == [("A", 0.75), ("B", 0.25), ("C", None)]


def test_repeated_label_keeps_first_slot(spark):
    from scrutin.plans.feed import labelled_slots

    df = spark.createDataFrame([([("A", 5), ("B", 2), ("A", 9), (None, 4), (" a", 1)],)],
                               "candidats array<struct<nom:string,voix:bigint>>")
    got = [(s["slot"], s["candidat"], s["voix"]) for s in df.select(labelled_slots().alias("s")).first()["s"]]
    assert got == [(0, "A", 5), (1, "B", 2), (4, "a", 1)]


def test_ballots_without_repeats_or_names(spark):
    from scrutin.plans.feed import labelled_slots

    df = spark.createDataFrame([(1, [("B", 5), ("A", None)]), (2, []), (3, None), (4, [(None, 1)])],
                               "id int, candidats array<struct<nom:string,voix:bigint>>")
    got = {r["id"]: r["s"] and [tuple(s) for s in r["s"]] for r in df.select("id", labelled_slots().alias("s")).collect()}
    assert got == {1: [(0, "B", 5), (1, "A", None)], 2: [], 3: None, 4: []}
