"""Late and early corrections, changed inputs, annotated cells and colours."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scrutin import session
from scrutin.plans import maps, silver
from scrutin.plans import feed as feed_jobs
from scrutin.plans.feed import results_latest
from scrutin.sources import files, tables
from tests.conftest import sf_dir


def test_upsert_in_any_order_gives_the_latest_results(spark, tmp_path):
    feed = spark.read.parquet(f"{sf_dir('0.01')}/poll_results.parquet")
    cut = feed.agg(F.percentile_approx("result_id", 0.5)).first()[0]
    expected = {tuple(r) for r in results_latest(spark, sf_dir("0.01")).select("election", "code_geo", "bureau", "result_id").collect()}
    parts = {"new": feed.where(F.col("result_id") > cut), "old": feed.where(F.col("result_id") <= cut)}
    for name, part in parts.items():
        part.write.parquet(str(tmp_path / name / "poll_results.parquet"))
    for order in (["new", "old"], ["old", "new"]):
        for name in order:
            got = feed_jobs.upsert_latest(spark, str(tmp_path / name), str(tmp_path / "-".join(order)))
        assert {tuple(r) for r in got.select("election", "code_geo", "bureau", "result_id").collect()} == expected


def test_ballots_are_sorted_only_within_their_stations_share(spark):
    """Scan tasks are as large as the files make them, so no ballot is sorted before it reaches its station's task."""
    rows = [(i, "2017_presidentielle", "01", "004", str(i % 3), [("MARTIN", i)], i) for i in range(9)]
    feed = spark.createDataFrame(rows, "result_id long, election string, code_departement string, code_commune string, bureau string, "
                                       "candidats array<struct<nom:string,voix:long>>, published_at long")
    merged = feed_jobs.counted_rows(feed.withColumn("published_at", F.timestamp_seconds("published_at")), slots=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
    assert sorted((r["bureau"], r["result_id"], r["slots"][0]["voix"]) for r in merged.collect()) == [("0", 6, 6), ("1", 7, 7), ("2", 8, 8)]


def test_changed_files_give_new_shared_results(spark, tmp_path):
    path = str(tmp_path / "in")

    def count() -> int:
        return session.shared(spark, ("rows", path), lambda: spark.read.parquet(path)).count()

    spark.range(3).write.parquet(path)
    assert count() == 3
    shutil.rmtree(path)
    spark.range(5).write.parquet(path)
    assert count() == 5


def test_only_a_missing_path_is_absent(spark, tmp_path):
    assert tables.read_if_present(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        tables.read_if_present(lambda: spark.read.parquet(str(tmp_path / "empty")))


def test_annotated_cells_survive(spark, tmp_path):
    rows = [("a\tb",), ("line\nbreak\r",), ("back\\slash \\t \\0",), ("name",), ("discrete",)]
    files.write_annotated(spark.createDataFrame(rows, "name string"), str(tmp_path / "t"))
    assert sorted(map(tuple, files.scan_annotated(spark, str(tmp_path / "t")).collect())) == sorted(rows)


def test_every_candidate_has_a_colour_of_its_own():
    colours = maps.distinct_colours([f"label {i}" for i in range(30)])
    assert len(set(colours.values())) == 30 and maps.NO_WINNER_COLOUR not in colours.values()


def test_headers_lose_accents():
    assert files.conform_name(' "Code de l\'unité çà" ') == "Code de l_unite ca"


def test_unreadable_education_total_keeps_its_commune(spark, tmp_path):
    rows = [("01001", "_T", "x"), ("01001", "001T003_RP", "5"), ("01002", "_T", "10"), ("01002", "001T003_RP", "5"), ("01003", "001T003_RP", "5")]
    cube = spark.createDataFrame([("DIPLOMES", g, "COM", 2022, None, None, e, "A", v) for g, e, v in rows],
                                 "dataset string, geo string, geo_object string, time_period int, ep_measure string, sex string, educ string, obs_status string, obs_value string")
    cube.write.parquet(str(tmp_path / "stat_cube.parquet"))
    got = {r["code_geo"]: r["part_sans_diplome"] for r in silver.silver_education(spark, str(tmp_path)).collect()}
    assert got == {"01001": None, "01002": 0.5}
