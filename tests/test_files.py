"""File readers and writers: round trips and small made-up files with odd lines."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from scrutin.sources import files


def test_csv_round_trip_keeps_codes_as_text(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t")
    df = spark.createDataFrame([("01004", "L'Abergement; Clémenciat", "2,5"), ("2A004", 'Ajaccio "centre"', "NA")],
                               "code string, nom string, taux string")
    files.write_csv(df, out)
    back = files.scan_locale_csv(spark, out, ["code", "nom"], ["taux"])
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("01004", "L'Abergement; Clémenciat", 2.5), ("2A004", 'Ajaccio "centre"', None)]


def test_tolerant_csv_drops_long_and_pads_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="tolerant-test-")
    # Made-up lines: one too long, one short, one quoted with a separator inside.
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as f:
        f.write('a;b;c\n1;2;3\n4;5;6;7\n8;9\n"1;0";x;y\n')
    got = sorted(tuple(r) for r in files.scan_tolerant_csv(spark, folder, ["a", "b", "c"]).collect())
    assert got == [("1", "2", "3"), ("1;0", "x", "y"), ("8", "9", None)]


def test_geojson_features(spark):
    folder = tempfile.mkdtemp(prefix="geojson-test-")
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "1004", "nom": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[4.1, 45.0], [4.2, 45.0], [4.1, 45.1], [4.1, 45.0]]]}},
        {"type": "Feature", "properties": {"code": "2A004", "nom": "B"}, "geometry": None}]}
    with open(os.path.join(folder, "c.geojson"), "w", encoding="utf-8") as f:
        json.dump(fc, f)
    got = {r["code_geo"]: r for r in files.scan_boundaries_geojson(spark, folder).collect()}
    assert set(got) == {"01004", "2A004"}
    assert json.loads(got["01004"]["geometry"])["type"] == "Polygon"


def test_annotated_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tab-test-"), "view")
    df = spark.createDataFrame([("01004", "A", 0.25, 3.0), ("01005", "B", None, 4.5), ("01006", "C", 0.5, None)],
                               "code_geo string, ville string, target double, x double").repartition(2)
    roled = files.assign_roles(df, "target", ["x"], ["code_geo", "ville"])
    files.write_annotated(roled, out)
    back = files.scan_annotated(spark, out)
    assert [f.name for f in back.schema.fields] == ["x", "target", "code_geo", "ville"]
    assert back.schema["target"].metadata["role"] == "class"
    assert isinstance(back.schema["x"].dataType, T.DoubleType)
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[2])
    assert got == [(3.0, 0.25, "01004", "A"), (4.5, None, "01005", "B"), (None, 0.5, "01006", "C")]
