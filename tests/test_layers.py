"""Header helpers, layer round trips and the wide feature view."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import sf_dir
from scrutin.plans import features, pipeline, silver
from scrutin.sources import files


def test_conform_and_resolve(spark):
    df = spark.createDataFrame([(1, 2, 3)], ['" Libellé de la commune "', "Code d'arrondissement", "OBS_STATUS"])
    c = files.conform_headers(df, {"Code d_arrondissement": "code"})
    assert c.columns == ["Libelle de la commune", "code", "OBS_STATUS"]
    assert files.resolve_column(c, ["OBS_VALUE", "value"], contains="obs") == "OBS_STATUS"
    assert files.resolve_column(c, ["code"], contains="obs") == "code"
    assert files.project_existing(c, ["code"], ["missing"], prefix="Lib").columns == ["code", "Libelle de la commune"]
    assert files.project_existing(c, ["absent"]) is None


def test_silver_layer_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="silver-test-"), "silver")
    written = pipeline.write_silver_layer(spark, sf_dir("0.001"), out)
    back = pipeline.load_layer(spark, out)
    assert set(back) == set(pipeline.SILVER_NAMES)
    for name in pipeline.SILVER_NAMES:
        assert back[name].count() == spark.read.parquet(written[name]).count()


def test_silver_layer_holds_every_survey_year(spark):
    root = sf_dir("0.001")
    stored = pipeline.silver_tables(spark, root)["unemployment_survey"]
    on_file = {r[0] for r in silver.kept_survey_answers(spark, root).where("status in ('employed', 'unemployed')").select("annee").distinct().collect()}
    assert len(on_file) > 1 and {r[0] for r in stored.select("annee").distinct().collect()} == on_file


def test_wide_view_one_row_per_commune(spark):
    w = features.wide_view(spark, sf_dir("0.01"))
    n = w.count()
    assert n == w.select("code_geo").distinct().count() == features.commune_features(spark, sf_dir("0.01")).count()
    share_cols = [c for c in w.columns if c.startswith("part_voix_2017_")]
    assert share_cols
    row_sums = w.selectExpr(" + ".join(f"coalesce({c}, 0)" for c in share_cols) + " AS s").collect()
    assert all(abs(r["s"] - 1.0) < 1e-5 or r["s"] == 0 for r in row_sums)


def test_share_names_differ_by_more_than_case():
    assert features.share_column_names("p_", ["Ab", "AB", "c", "ab"]) == ["p_Ab", "p_AB_2", "p_c", "p_ab_3"]
