"""Model metrics on worked cases, and fits that must recover a planted signal."""

from __future__ import annotations

import itertools
import threading

import numpy as np
import pytest

from scrutin.plans import features as feat
from scrutin.plans import gold, models, silver
from tests.conftest import sf_dir


def test_metrics_worked_case(spark):
    df = spark.createDataFrame([(0.1, 0.105), (0.2, 0.215), (0.3, 0.275), (0.4, 0.44)],
                               "target double, prediction double")
    m = models.regression_metrics(df).first()
    assert m["MAE"] == pytest.approx(0.02125)
    assert m["R2"] == pytest.approx(0.9505, abs=1e-4)
    assert (m["acc_1pt"], m["acc_2pt"], m["acc_3pt"]) == (0.25, 0.5, 0.75)


def planted_table(spark, n=240, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (n, 4))
    y = 0.2 + 0.5 * x[:, 0] - 0.3 * x[:, 1] + rng.normal(0, 0.01, n)
    rows = [(f"{i:05d}", float(y[i]), *map(float, x[i])) for i in range(n)]
    cols = feat.feature_columns(4)
    df = spark.createDataFrame(rows, ["code_geo", "target", *cols])
    return feat.TrainingTable(df, ["signal_a", "signal_b", "noise_c", "noise_d"])


@pytest.mark.parametrize("preset", ["gb", "light", "rf"])
def test_fit_beats_mean(spark, preset):
    tt = planted_table(spark)
    small = {"gb": dict(maxIter=20), "light": dict(maxIter=20), "rf": dict(numTrees=20)}[preset]
    fit = models.fit_and_score(tt, preset, **small)
    m = fit.metrics.first()
    mean = fit.train.agg({"target": "avg"}).first()[0]
    base = fit.test.selectExpr(f"avg(abs(target - {mean})) AS mae").first()["mae"]
    assert m["n_test"] == 48 and m["n_train"] == 192
    assert m["MAE"] < base / 2
    imp = models.top_features(models.importances(fit), 2).toPandas()
    assert set(imp["feature"]) == {"signal_a", "signal_b"}


def test_split_is_exact_and_seeded(spark):
    tt = planted_table(spark, n=898)
    a = feat.assign_split(tt.df.select("code_geo")).toPandas()
    b = feat.assign_split(tt.df.select("code_geo")).toPandas()
    assert a["is_test"].sum() == 180
    assert a.sort_values("code_geo")["is_test"].tolist() == b.sort_values("code_geo")["is_test"].tolist()


def test_contiguous_folds_sizes(spark):
    tt = planted_table(spark, n=898)
    f = models.contiguous_folds(tt.df.select("code_geo")).toPandas().sort_values("code_geo")
    assert f.groupby("fold").size().tolist() == [180, 180, 180, 179, 179]
    assert f["fold"].is_monotonic_increasing


def test_no_feature_comes_from_the_target_election(spark):
    tables = {year: feat.build_training_table(spark, sf_dir("0.01"), year=year, report=False) for year in (2012, 2017)}
    assert not [f for f in tables[2012].features if "2012" in f or f in feat.BLOC_COLUMNS]
    assert [f for f in tables[2017].features if "2012" in f] and set(feat.BLOC_COLUMNS) <= set(tables[2017].features)
    assert tables[2017].df.count() > 0


def test_a_saved_model_scores_another_year(spark):
    """A made-up second year with the same rule between shares and target, five years earlier."""
    def table(year, n=200):
        rng = np.random.default_rng(year)
        x = rng.uniform(0, 1, (n, 3))
        rows = [(f"{i:05d}", float(0.6 * a + 0.1 * b), *map(float, (a, b, c))) for i, (a, b, c) in enumerate(x)]
        names = ["tauxSec", f"part_voix_A_{year - 5}_presidentielle", f"part_voix_B{year}_{year - 5}_legislative"]
        return feat.TrainingTable(spark.createDataFrame(rows, ["code_geo", "target", *feat.feature_columns(3)]), names)

    fit = models.fit_and_score(table(2017), "gb", maxIter=20)
    other = models.score_other_year(fit.model, fit.features, table(2012), -5).first()
    assert other["n"] == 200 and other["R2"] > 0.8
    lacking = table(2012)
    lacking.features[0] = "tauxDec"
    assert models.score_other_year(fit.model, fit.features, lacking, -5) is None


def test_every_commune_gets_a_predicted_winner(spark):
    root = sf_dir("0.01")
    got = models.predicted_commune_winners(spark, root, maxIter=2, maxDepth=2).toPandas()
    table = feat.build_training_table(spark, root, report=False).df.select("code_geo").toPandas()
    split = feat.train_test_assignment(spark, root).toPandas()
    assert sorted(got["code_geo"]) == sorted(table["code_geo"])
    assert dict(zip(got["code_geo"], got["is_test"])) == dict(zip(split["code_geo"], split["is_test"]))
    assert got["predicted_leader"].notna().all() and (got["hit"] == (got["predicted_leader"] == got["actual_leader"])).all()
    shares = gold.first_row_shares(spark, root).where("part_voix IS NOT NULL").toPandas()
    learned = shares[shares["code_geo"].isin(got[~got["is_test"]]["code_geo"])]["candidat"].unique()
    saved = models.scan_metrics(spark).where("model = 'shared_split'").toPandas()
    assert sorted(saved["target"]) == sorted(learned)


def test_candidates_share_their_features(spark, monkeypatch):
    root, read, constituencies = sf_dir("0.01"), [], silver.silver_constituencies
    labels = gold.first_row_shares(spark, root).where("candidat <> 'VALMORIN'").groupBy("candidat").count().orderBy("count", "candidat").collect()[-2:]
    monkeypatch.setattr(silver, "silver_constituencies", lambda *a: read.append(a) or constituencies(*a))
    tables = [feat.build_training_table(spark, root, label["candidat"], report=False) for label in labels]
    assert len(read) <= 1
    a, b = (t.df.drop("target").toPandas().set_index("code_geo").sort_index() for t in tables)
    both = a.index.intersection(b.index)
    assert len(both) and a.loc[both].equals(b.loc[both])


def test_boosting_rows_lie_in_few_partitions(spark, monkeypatch):
    class Fit:
        def fit(self, train):
            return train.rdd.getNumPartitions()

    monkeypatch.setattr(models, "make_pipeline", lambda *args, **params: Fit())
    rows = planted_table(spark).df.repartition(8)
    assert (models.fit_pipeline(rows, []), models.fit_pipeline(rows, [], "rf")) == (1, 8)
    monkeypatch.setattr(models, "ROWS_PER_TASK", 50)
    assert models.fit_pipeline(rows, []) == 5


def test_models_of_many_candidates_grow_at_once(spark, monkeypatch):
    class Together(Exception):
        pass

    started, together = itertools.count(1), threading.Event()

    def fit(*args, **params):
        if next(started) > 4:
            together.set()
        raise Together if together.wait(60) else TimeoutError

    monkeypatch.setattr(models, "fit_pipeline", fit)
    with pytest.raises(Together):
        models.predicted_shares(spark, sf_dir("0.01"))
