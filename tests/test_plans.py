"""Plan shape: feed-scale jobs stay in the JVM, push filters to the scan and never funnel the feed."""

from __future__ import annotations

import pytest

from tests.conftest import sf_dir
from scrutin.plans import feed, gold, results, silver

FEED_JOBS = {
    "commune_vote_totals": results.commune_vote_totals,
    "commune_turnout": results.commune_turnout,
    "results_latest": lambda spark, root: feed.merge_results(feed.station_results(spark, root)),
    "feed_quality_report": feed.feed_quality_report,
    "counted_stations": lambda spark, root: silver.merge_stations(spark, root, ["2017_presidentielle"]),
    "results_slots_long": feed.results_slots_long,
    "silver_elections_current": silver.current_ballots,
    "silver_elections_long": silver.silver_elections_long,
    "current_vote_shares": gold.current_vote_shares,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(FEED_JOBS))
def test_feed_jobs_stay_distributed(spark, name):
    plan = executed_plan(FEED_JOBS[name](spark, sf_dir("0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_election_filter_reaches_the_scan(spark):
    df = silver.merge_stations(spark, sf_dir("0.01"), ["2017_presidentielle"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(election), EqualTo(election,2017_presidentielle)]" in plan \
        or "EqualTo(election,2017_presidentielle)" in plan
    assert "ReadSchema: struct<result_id:bigint,election:string" in plan


def test_quality_report_never_shuffles_the_feed_by_election(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    try:
        plan = executed_plan(feed.feed_quality_report(spark, sf_dir("0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
