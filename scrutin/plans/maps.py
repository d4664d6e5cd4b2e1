"""The winners' map layer: every commune boundary with its winner, labels and indicators.

Boundaries, the commune dimension, winners and statistics are each one row per
commune (bounded by the number of communes, not by the feed), so the layer is a
chain of left joins on ``code_geo`` that Spark plans as shuffle or broadcast joins
by their measured size.
"""

from __future__ import annotations

import colorsys
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.plans import gold
from scrutin.session import cut_lineage
from scrutin.sources.boundaries import read_boundaries, write_feature_table
from scrutin.sources.versions import add_version, output_folder

NO_WINNER_COLOUR = "#cccccc"


def distinct_colours(labels: list[str]) -> dict[str, str]:
    """A colour for each label, evenly spaced around the colour wheel, so no two are alike."""
    spaced = (colorsys.hls_to_rgb(i / len(labels), 0.42, 0.75) for i in range(len(labels)))
    return {label: "#" + "".join(f"{round(255 * c):02x}" for c in rgb) for label, rgb in zip(sorted(labels), spaced)}


def colour_of(label: Column, colours: dict[str, str]) -> Column:
    """The label's colour; grey without a winner."""
    known = F.create_map(*[F.lit(x) for kv in sorted(colours.items()) for x in kv]) if colours else None
    found = F.lit(NO_WINNER_COLOUR) if known is None else F.try_element_at(known, label)
    return F.when(label.isNull(), F.lit(NO_WINNER_COLOUR)).otherwise(found)


def map_layer(spark: SparkSession, root: str, colours: dict | None = None, year: int = gold.ELECTION_YEAR,
              min_population: int = gold.MIN_POPULATION, shapes_root: str | None = None) -> DataFrame:
    """One row per boundary, left-joined to the commune dimension, winner and statistics.

    ``colours`` fixes the colour of some labels; the others get distinct ones. ``shapes_root`` holds
    the boundaries when ``root`` is a stored Silver layer, which has none.
    """
    shapes = read_boundaries(spark, shapes_root or root).select("code_geo", "geometry")
    geo = gold.geo_dimension(spark, root, year, min_population).select("code_geo", "ville", "departement")
    win = gold.commune_winner(spark, root, year, min_population)
    stat = gold.stat_table(spark, root, year, min_population).select(
        "code_geo", "pop_commune", "tauxChomage", "taux_pauvrette", "med_niveau_vie")
    labels = [r[0] for r in win.select("candidat").distinct().collect() if r[0] is not None]  # one per candidate
    colours = distinct_colours(labels) | (colours or {})
    out = shapes.join(geo, "code_geo", "left").join(win, "code_geo", "left").join(stat, "code_geo", "left")
    return out.select(
        "code_geo", "geometry", "ville", "departement", "candidat", "score_max",
        colour_of(F.col("candidat"), colours).alias("couleur"),
        "pop_commune", "tauxChomage", "taux_pauvrette", "med_niveau_vie",
    )


def winner_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Winners, labels and indicators of every commune boundary, also stored as JSON features."""
    layer = cut_lineage(map_layer(spark, root))
    add_version(layer, os.path.join(output_folder(spark, root), "map_layer"), write_feature_table)
    return layer


def write_map_layer(spark: SparkSession, root: str, path: str, colours: dict | None = None,
                    year: int = gold.ELECTION_YEAR, min_population: int = gold.MIN_POPULATION,
                    shapes_root: str | None = None) -> str:
    """Build the map layer and write it as the newest JSON feature table at ``path``; returns its folder."""
    return add_version(map_layer(spark, root, colours, year, min_population, shapes_root), path, write_feature_table)
