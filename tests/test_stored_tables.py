"""Tables that jobs store beside their result, versions of a table, and saved models."""

import json
import os

import pytest
from scrutin.plans import feed, models, silver
from test_models import planted_table


def test_long_layout_takes_each_figure_from_the_first_row_that_has_it(spark, tmp_path):
    # Two made-up stations: the earlier one lacks its registered voters.
    ballot = [("A", 10)], [("A", 15)]
    rows = [(1, "2022_legislative", "1", "Ain", "4", None, "0001", None, 60, 55, ballot[0], "2022-06-12 20:00:00"),
            (2, "2022_legislative", "1", "Ain", "4", " Bourg ", "0002", 200, 90, 80, ballot[1], "2022-06-12 21:00:00")]
    schema = ("result_id long, election string, code_departement string, libelle_departement string, "
              "code_commune string, libelle_commune string, bureau string, inscrits long, votants long, exprimes long, "
              "candidats array<struct<nom:string,voix:long>>, published_at string")
    table = spark.createDataFrame(rows, schema).withColumn("published_at", feed.F.to_timestamp("published_at"))
    table.write.parquet(str(tmp_path / "poll_results.parquet"))
    got = [tuple(r) for r in silver.silver_elections_long(spark, str(tmp_path)).collect()]
    assert got == [("01004", "A", 25, 200, 60, 55, "Bourg")]


def test_a_saved_model_only_meets_the_data_it_was_fitted_on(spark, tmp_path):
    for name in ("a", "b"):
        spark.range(3).write.parquet(str(tmp_path / name))
    fit = models.fit_and_score(planted_table(spark), "gb", maxIter=3)
    models.save_fit(spark, str(tmp_path / "a"), fit, "planted", "boosting")
    model, names = models.load_fit(spark, str(tmp_path / "a"), "planted", "boosting")
    again = model.transform(fit.test).select("prediction").collect()
    assert sorted(again) == sorted(fit.predictions.select("prediction").collect())
    assert names == fit.features
    assert models.load_fit(spark, str(tmp_path / "b"), "planted", "boosting") is None
    saved = models.scan_metrics(spark).where("target = 'planted'").collect()
    assert [r["model"] for r in saved] == ["boosting"]
    assert saved[0]["MAE"] == pytest.approx(fit.metrics.first()["MAE"])
