"""Worked cases of the checks of a published count."""

from __future__ import annotations

import pytest

from scrutin.operators.relational import join_one_to_one
from scrutin.plans import feed


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up results: twelve alike stations, one with the votes swapped, a lone station, and a late correction."""
    rows = [(i, "e", "1", "1", f"{i:04d}", 100, 80, [("A", 50), ("B", 30)], "2017-04-23 18:10:00") for i in range(12)]
    rows += [(12, "e", "1", "1", "0012", 100, 80, [("A", 10), ("B", 70)], "2017-04-23 19:20:00"),
             (13, "e", "1", "2", "0001", 100, 10, [("C", 10)], "2017-04-23 19:59:59"),
             (14, "e", "1", "2", "0001", 100, 12, [("C", 4), ("D", 8)], "2017-04-25 09:00:00")]
    schema = ("result_id long, election string, code_departement string, code_commune string, bureau string, inscrits long, votants long, "
              "candidats array<struct<nom:string,voix:long>>, published_at string")
    table = spark.createDataFrame(rows, schema).withColumn("published_at", feed.F.to_timestamp("published_at"))
    table.unionAll(table.limit(2)).write.parquet(str(tmp_path / "poll_results.parquet"))
    return str(tmp_path)


def test_a_repeated_key_stops_the_join_with_the_name(spark):
    once, twice = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int"), spark.createDataFrame([("a",), ("a",)], "k string")
    with pytest.raises(Exception, match="income: k a is repeated"):
        join_one_to_one(once, twice, "k", "income").count()
    got = join_one_to_one(once, twice.distinct().withColumn("y", feed.F.lit(3)), "k", "income").orderBy("k").collect()
    assert [tuple(r) for r in got] == [("a", 1, 3), ("b", 2, None)]
