"""Writers: the feed ingestion split, the layers, and the map layer as JSON features."""

from __future__ import annotations

import json
import os
import tempfile

from tests.conftest import sf_dir
from scrutin.plans import feed, maps, pipeline


def test_ingest_splits_every_row(spark):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    paths = feed.ingest_feed(spark, sf_dir("0.01"), os.path.join(out, "ok"), os.path.join(out, "bad"))
    ok = spark.read.parquet(paths["accepted"]).count()
    bad = spark.read.parquet(paths["quarantine"])
    total = feed.read_feed(spark, sf_dir("0.01")).count()
    assert ok + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_layers_and_map_layer(spark):
    out = tempfile.mkdtemp(prefix="layers-test-")
    root = sf_dir("0.01")
    gold_paths = pipeline.write_gold_layer(spark, root, os.path.join(out, "gold"))
    assert spark.read.parquet(gold_paths["geo"]).count() == spark.read.parquet(gold_paths["stat"]).count()
    assert spark.read.parquet(gold_paths["vote"]).count() == 1
    path = maps.write_map_layer(spark, root, os.path.join(out, "map"))
    lines = [line for f in sorted(os.listdir(path)) if f.startswith("part-")
             for line in open(os.path.join(path, f), encoding="utf-8")]
    assert len(lines) == spark.read.parquet(os.path.join(root, "commune_shapes.parquet")).count()
    feat = json.loads(lines[0])
    assert feat["type"] == "Feature" and feat["geometry"]["type"] == "Polygon"
    assert "couleur" in feat["properties"]


def test_whole_run_can_be_repeated_for_another_minimum_population(spark, tmp_path):
    out = str(tmp_path / "out")
    eligible = []
    for minimum in (10_000, 50_000):
        written = pipeline.run(spark, sf_dir("0.001"), out, min_population=minimum, target=None)
        winners = spark.read.json(written["map_layer"]).where("properties.ville IS NOT NULL").count()
        assert winners == spark.read.parquet(written["gold"]["geo"]).count()
        eligible.append(winners)
    assert eligible[0] > eligible[1]
    assert pipeline.load_layer(spark, os.path.join(out, "silver"))["marriages"].count() > 0
