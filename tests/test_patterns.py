"""Voters between elections, and neighbours on a sphere, against plain recomputation."""

from __future__ import annotations

import itertools
from datetime import datetime

import numpy as np
import pytest
from scrutin.plans import patterns
from scrutin.sources.boundaries import commune_centres

SCHEMA = ("result_id long, election string, code_departement string, code_commune string, bureau string, "
          "candidats array<struct<nom:string,voix:long>>, published_at timestamp")


def feed(spark, folder, results):
    """Made-up results: one station per commune and election."""
    when = datetime(2017, 4, 23)
    rows = [(i, election, "1", str(commune), "1", list(votes.items()), when) for i, (election, commune, votes) in enumerate(results)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "poll_results.parquet"))
    return str(folder)


def test_known_transfers_are_found_again(spark, tmp_path):
    moves = {"A": {"C": 0.75, "D": 0.25}, "B": {"D": 1.0}}
    found = []
    for commune, (a, b) in enumerate([(400, 600), (800, 200), (100, 900), (500, 500)]):
        found += [("2012_presidentielle", commune, {"A": a, "B": b}),
                  ("2017_presidentielle", commune, {"C": int(a * 0.75), "D": b + int(a * 0.25), "E": 0})]
    found += [("2012_presidentielle", 8, {"A": 5}), ("2017_presidentielle", 9, {"C": 5}), ("2017_presidentielle", 8, {"C": 0})]
    got = {(r["label_2012"], r["label_2017"]): r for r in patterns.vote_transfers(spark, feed(spark, tmp_path, found)).collect()}
    assert set(got) == set(itertools.product("AB", "CD"))
    for (a, b), r in got.items():
        assert r["rate"] == pytest.approx(moves[a].get(b, 0), abs=1e-3)
        assert r["voters"] == pytest.approx(r["rate"] * {"A": 1800, "B": 2200}[a])


def test_no_common_commune_gives_no_transfers(spark, tmp_path):
    assert patterns.vote_transfers(spark, feed(spark, tmp_path, [("2012_presidentielle", 1, {"A": 5})])).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_no_other_rates_fit_better(seed):
    rng = np.random.default_rng(seed)
    x, y = rng.dirichlet([1, 1], 30), rng.dirichlet([1, 2], 30)

    def error(t):
        return np.mean(np.sum((y - x @ t) ** 2, axis=1))

    t = patterns.best_rates(x.T @ x / 30, x.T @ y / 30, np.mean(np.sum(y * y, axis=1)))
    assert t.min() >= 0 and np.allclose(t.sum(axis=1), 1)
    steps = np.linspace(0, 1, 101)
    assert error(t) <= 1.0001 * min(error(np.array([[p, 1 - p], [q, 1 - q]])) for p in steps for q in steps)


def test_alike_communes_still_give_rates():
    x, y = np.array([0.3, 0.7, 0.0]), np.array([0.1, 0.9])
    t = patterns.best_rates(np.outer(x, x), np.outer(x, y), y @ y)
    assert np.allclose(x @ t, y, atol=1e-4) and np.allclose(t.sum(axis=1), 1)


def test_centres_of_boundaries(spark, tmp_path):
    square = '{"type":"Polygon","coordinates":[[[0,0],[2,0],[2.0,4],[0, 4e0],[0,0]]]}'
    rows = [("1001", "a", square), ("01001", "b", '{"type":"Polygon","coordinates":[[[5,5]]]}'), ("01002", "c", None),
            ("01003", "d", '{"type":"Polygon","coordinates":[]}'), ("01004", "e", square), ("01004", "e", square), (None, "f", square)]
    spark.createDataFrame(rows, "code string, nom string, geometry string").write.parquet(str(tmp_path / "commune_shapes.parquet"))
    got = {r["code_geo"]: r["centre"] for r in commune_centres(spark, str(tmp_path)).collect()}
    assert got == {"01001": [5.0, 5.0], "01004": [1.0, 2.0]}
