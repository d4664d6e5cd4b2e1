"""Merged polling stations: how work is dealt out, and what is read or moved again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scrutin.plans import feed, gold, silver
from scrutin.plans.silver import StoredSilver

FEED = ("result_id long, election string, code_departement string, libelle_departement string, code_commune string, "
        "libelle_commune string, bureau string, inscrits long, votants long, exprimes long, "
        "candidats array<struct<nom:string,voix:long>>, published_at timestamp")


@pytest.fixture
def root(spark, tmp_path):
    """Made-up results of four stations in each of two communes and two elections, and the communes' population."""
    rows = [(100 * e + 10 * c + b, name, "01", "Ain", f"00{c}", f"Ville {c}", str(b), 90, 60, 50, [("MARTIN", 20 + b), ("PETIT", 30 - b)])
            for e, name in enumerate(("2012_presidentielle", "2017_presidentielle")) for c in (1, 2) for b in range(4)]
    known = spark.createDataFrame(rows, FEED.rsplit(",", 1)[0])
    known.withColumn("published_at", F.timestamp_seconds("result_id")).write.parquet(str(tmp_path / "poll_results.parquet"))
    people = [(f"0100{c}", y, "Vols", 20_000, "1,5", "NA") for c in (1, 2) for y in (2016, 2017)]
    spark.createDataFrame(people, "codgeo_2025 string, annee int, indicateur string, insee_pop long, taux_pour_mille string, "
                                  "complement_info_taux string").write.parquet(str(tmp_path / "local_indicators.parquet"))
    return str(tmp_path)


@pytest.fixture
def no_small_tables(spark):
    """Joins as they are planned when no table is known to be small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_large_feed_is_merged_by_more_tasks(spark, root, monkeypatch):
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 1)
    merged = feed.counted_rows(feed.read_feed(spark, root), slots=True)
    assert merged.rdd.getNumPartitions() == 16 and merged.count() == 16


def test_a_large_population_table_is_merged_by_more_tasks(spark, root, monkeypatch):
    """No task sorts what it reads: rows move to their commune first, and only once."""
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        merged = silver._build_geography(spark, root, 2017)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert plan(merged).count("Exchange") == 1 and merged.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, merged.collect())) == [(f"0100{c}", y, "Vols", 20_000, 1.5) for c in (1, 2) for y in (2016, 2017)]


def test_an_election_is_merged_once(spark, root, monkeypatch):
    merged, merge = [], silver.merge_stations
    monkeypatch.setattr(silver, "merge_stations", lambda s, r, elections: merged.extend(elections) or merge(s, r, elections))
    assert silver.counted_stations(spark, root, ["2012_presidentielle"]).count() == 8
    assert silver.counted_stations(spark, root, ["2012_presidentielle", "2017_presidentielle"]).count() == 16
    assert merged == ["2012_presidentielle", "2017_presidentielle"]


def test_past_ballots_stay_where_they_are(spark, root, no_small_tables):
    rows = gold.past_rows(spark, root, ["2012_presidentielle"])
    assert "Exchange hashpartitioning" not in plan(rows)
    assert {r["part_voix"] for r in rows.where("candidat = 'MARTIN'").collect()} == {0.4, 0.42, 0.44, 0.46}


def test_stations_are_read_from_stored_ballots_without_grouping(spark, root, tmp_path):
    layer = StoredSilver(tmp_path / "layer")
    for name, election in (("current", "2017_presidentielle"), ("past", "2012_presidentielle")):
        silver.stored_ballots(spark, root, [election]).write.parquet(os.path.join(layer, f"silver_elections_{name}"))
    stations = silver.stations_of_ballots(spark, layer, ["2017_presidentielle"])
    assert "Exchange" not in plan(stations)
    wanted = silver.counted_stations(spark, root, ["2017_presidentielle"])
    assert sorted(stations.select("result_id", "slots").collect()) == sorted(wanted.select("result_id", "slots").collect())


def test_past_ballots_are_opened_once(spark, root):
    shares = gold._build_past_vote_shares(spark, root, ["2012_presidentielle"], 1, 2017, 10_000)
    assert "Generate" not in plan(shares)  # what is left to do starts from sums per commune and label
    assert sorted(map(tuple, shares.collect())) == [
        ("2012_presidentielle", "01001", "PETIT", 0.57), ("2012_presidentielle", "01002", "PETIT", 0.57)]
