"""Commune boundaries: one row per feature, keyed by the padded commune code.

Geometry stays GeoJSON text: the jobs join boundaries by key and never evaluate a
spatial predicate, so parsing polygons into objects would only cost memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.functions.codes import zero_pad
from scrutin.sources.tables import read_table

# A coordinate pair opens with "[" followed by a number and a comma; nested ring and
# polygon brackets are followed by another "[" instead, so they are not counted.
COORDINATE_PAIR = r"\[\s*[-+0-9.eE]+\s*,"
COORDINATES = r"\[\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)"


def read_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary rows: code_geo (trimmed code padded to 5), nom, geometry text, n_points."""
    shapes = read_table(spark, root, "commune_shapes", ["code", "nom", "geometry"])
    return shapes.select(
        zero_pad("code", 5).alias("code_geo"), "nom", "geometry",
        F.regexp_count("geometry", F.lit(COORDINATE_PAIR)).cast("int").alias("n_points"),
    )


def boundaries_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Commune boundary features keyed by padded commune code, geometry kept as text."""
    return read_boundaries(spark, root)


def commune_centres(spark: SparkSession, root: str) -> DataFrame:
    """(code_geo, centre array<double>): the mean longitude and latitude of the distinct points of each commune's rings.

    Where several boundaries share a key, the one with the smallest stored code counts. A boundary
    without points has no centre and no row.
    """
    shapes = read_table(spark, root, "commune_shapes", ["code", "geometry"]).where("code IS NOT NULL")
    shapes = shapes.groupBy(zero_pad("code", 5).alias("code_geo")).agg(F.min(F.struct("code", "geometry"))["geometry"].alias("geometry"))
    axes = [F.regexp_extract_all("geometry", F.lit(COORDINATES), F.lit(i)) for i in (1, 2)]
    points = F.array_distinct(F.zip_with(*axes, lambda lon, lat: F.struct(
        lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat"))))
    known = shapes.select("code_geo", F.filter(points, lambda p: p["lon"].isNotNull() & p["lat"].isNotNull()).alias("points")).where(F.size("points") > 0)

    def mean(axis: str) -> Column:
        return F.aggregate("points", F.lit(0.0), lambda total, p: total + p[axis]) / F.size("points")

    return known.select("code_geo", F.array(mean("lon"), mean("lat")).alias("centre"))


def write_feature_table(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Write rows as GeoJSON features to the new folder ``path``, one JSON object per line.

    Each line is {"type": "Feature", "geometry": <the stored GeoJSON text>, "properties":
    {every other column}}. The geometry text is spliced in unchanged, so coordinates keep
    their exact digits, and a map tool reads the part files directly.
    """
    props = [c for c in df.columns if c != geometry]
    out = df.select(F.concat(
        F.lit('{"type":"Feature","geometry":'), F.coalesce(F.col(geometry), F.lit("null")),
        F.lit(',"properties":'), F.to_json(F.struct(*props)), F.lit("}"),
    ).alias("value"))
    out.write.text(path)
