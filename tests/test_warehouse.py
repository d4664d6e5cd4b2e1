"""The warehouse refresh: every layer from the stored one before it."""

from __future__ import annotations

import os
import shutil

import pytest

from compare import same_rows
from tests.conftest import sf_dir
from scrutin.plans import features, gold, pipeline, silver
from scrutin.session import clear_shared


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """A copy of the raw tables that a test may change."""
    return shutil.copytree(sf_dir("0.01"), tmp_path_factory.mktemp("raw") / "tables", copy_function=shutil.copyfile)


def test_gold_needs_no_raw_table(spark, raw, tmp_path):
    root, jobs = str(raw), [gold.geo_dimension, gold.stat_table, gold.resultat_fact, gold.current_vote_shares, gold.past_vote_shares,
                            gold.commune_winner, gold.candidate_dimension, features.commune_features, features.bloc_features]
    from_raw = [job(spark, root).toPandas() for job in jobs]
    pipeline.write_silver_layer(spark, root, str(tmp_path / "silver"))
    layer = pipeline.stored_silver(spark, str(tmp_path / "silver"))
    clear_shared()
    for f in raw.iterdir():
        f.write_bytes(b"")  # the copies made above: any read of them fails from here on
    for job, want in zip(jobs, from_raw):
        same_rows(job(spark, layer).toPandas(), want)


def test_stored_survey_has_every_year(spark, tmp_path):
    pipeline.write_silver_layer(spark, sf_dir("0.001"), str(tmp_path))
    layer = pipeline.stored_silver(spark, str(tmp_path))
    for year in (2016, 2017):
        same_rows(silver.silver_unemployment_survey(spark, layer, year).toPandas(),
                  silver.silver_unemployment_survey(spark, sf_dir("0.001"), year).toPandas())
