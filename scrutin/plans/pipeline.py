"""The warehouse: raw tables to Silver, Gold and reports, each layer built from the stored one before it.

A run writes its tables to a new folder and enters that folder last, so readers see all
tables of a run or none, and a failed run leaves the earlier one in place. Gold jobs read
the stored Silver tables, never the raw ones. A source that yields no rows is written
empty, so a later job takes its documented fallback rather than a stale table.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.plans import features, gold, maps, models, silver
from scrutin.plans.silver import StoredSilver
from scrutin.sources.tables import read_if_present
from scrutin.sources.versions import add_version, enter_version, latest_version, next_version, output_folder

log = logging.getLogger(__name__)


def silver_tables(spark: SparkSession, root: str, year: int = silver.ELECTION_YEAR) -> dict[str, DataFrame]:
    """The Silver tables of one election year, by name; survey unemployment covers every survey year."""
    return {
        "elections_current": silver.stored_ballots(spark, root, [silver.current_election(year)]),
        "elections_past": silver.stored_ballots(spark, root, silver.PAST_ELECTIONS),
        "elections_long": silver.silver_elections_long(spark, root),
        "geography": silver.silver_geography(spark, root, year),
        "marriages": silver.silver_marriages(spark, root, year),
        "deaths_by_dep": silver.silver_deaths_by_dep(spark, root),
        "births_by_dep": silver.silver_births_by_dep(spark, root),
        "unemployment_survey": silver.survey_unemployment(spark, root),
        "deaths_by_commune": silver.silver_deaths_by_commune(spark, root, year),
        "births_by_commune": silver.silver_births_by_commune(spark, root, year),
        "constituencies": silver.silver_constituencies(spark, root),
        "population_dep": silver.silver_population_dep(spark, root, year),
        "income": silver.silver_income(spark, root),
        "education": silver.silver_education(spark, root),
        "population_commune": silver.silver_population_commune(spark, root, year),
        "unemployment_dep": silver.silver_unemployment_dep(spark, root, year),
        "civil_events": silver.kept_civil_events(spark, root),
        "civil_events_quarantine": silver.civil_events_quarantine(spark, root),
        "survey_answers": silver.kept_survey_answers(spark, root),
        "survey_answers_quarantine": silver.survey_answers_quarantine(spark, root),
    }


def gold_tables(spark: SparkSession, root: str, year: int = silver.ELECTION_YEAR,
                min_population: int = gold.MIN_POPULATION) -> dict[str, DataFrame]:
    """The Gold tables: dimensions, bridges, the vote fact, statistics and the feature view."""
    bridges = gold.vote_bridges(spark, root, year, min_population)
    return {
        "geo": gold.geo_dimension(spark, root, year, min_population),
        "vote": bridges.select("Id_vote").distinct(),
        "DateDuVote": bridges.select("Id_DateDuVote", "fuseauxHoraire", "Id_vote").distinct(),
        "candidat": gold.candidate_dimension(spark, root, year).select("Id_candidat", "nom", "prenom", "Id_vote"),
        "parti_politique": gold.candidate_dimension(spark, root, year).select(
            "Id_parti_politique", F.col("parti_nom").alias("nom"), "orientation", "Id_candidat"),
        "stat": gold.stat_table(spark, root, year, min_population),
        "situe": bridges.select("Id_geo", "Id_vote"),
        "possede": bridges.select("Id_geo", "Id_stat"),
        "resultat": gold.resultat_fact(spark, root, year, min_population),
        "feature_view": features.commune_features(spark, root, year=year, min_population=min_population),
    }


def write_tables(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Store each table as the newest version of ``out/<name>``; returns the folders they went to."""
    return {name: add_version(df, os.path.join(out, name)) for name, df in tables.items()}


def store_together(tables: dict[str, DataFrame], folder: str, parallelism: int = 4) -> dict[str, str]:
    """Write independent tables side by side below ``folder``; returns where each went."""
    def store(name: str) -> str:
        path = os.path.join(folder, name)
        tables[name].write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(tables, pool.map(store, tables)))


def write_silver_layer(spark: SparkSession, root: str, out: str, year: int = silver.ELECTION_YEAR) -> dict:
    """Store the Silver layer as the newest version of ``out``; returns the folder of each table."""
    version = next_version(out)
    tables = silver_tables(spark, root, year)
    written = store_together({f"silver_{name}": df for name, df in tables.items()}, version)
    enter_version(spark, version)
    return {name: written[f"silver_{name}"] for name in tables}


def stored_silver(spark: SparkSession, folder: str) -> StoredSilver:
    """The newest Silver layer at ``folder``, to be given to Gold jobs, features and models as their data folder."""
    return StoredSilver(latest_version(spark, folder))


def write_gold_layer(spark: SparkSession, root: str, out: str, year: int = silver.ELECTION_YEAR,
                     min_population: int = gold.MIN_POPULATION) -> dict:
    return write_tables(gold_tables(spark, root, year, min_population), out)


def run(spark: SparkSession, root: str, out: str, year: int = silver.ELECTION_YEAR,
        min_population: int = gold.MIN_POPULATION, target: str | None = features.DEFAULT_TARGET,
        preset: str = "gb") -> dict:
    """Raw tables to Silver and Gold tables, an optional model of ``target``, and the winners' layer."""
    written = {"silver": write_silver_layer(spark, root, os.path.join(out, "silver"), year)}
    layer = stored_silver(spark, os.path.join(out, "silver"))
    written["gold"] = write_gold_layer(spark, layer, os.path.join(out, "gold"), year, min_population)
    if target:
        tt = features.build_training_table(spark, layer, target, year, min_population)
        fit = models.fit_and_score(tt, preset, preset)
        written["model"] = models.save_fit(spark, root, fit, target, preset, year)
        log.info("model of %s: %s", target, fit.metrics.first().asDict())
    written["map_layer"] = maps.write_map_layer(spark, layer, os.path.join(out, "map_layer"), None, year, min_population, root)
    return written


# Tables of the Silver layer that a refresh publishes; the others are quarantines and cleaned events.
PUBLISHED_SILVER = ("elections_current", "elections_past", "elections_long", "geography", "marriages", "deaths_by_dep",
                    "births_by_dep", "unemployment_survey", "deaths_by_commune", "births_by_commune", "constituencies",
                    "population_dep", "income", "education", "population_commune", "unemployment_dep")


def refresh(spark: SparkSession, root: str, warehouse: str, year: int = silver.ELECTION_YEAR,
            min_population: int = gold.MIN_POPULATION) -> DataFrame:
    """Rebuild every table of the warehouse and list what was stored: layer, table and rows.

    Tables go to ``<version>/<layer>/<table>`` below ``warehouse``, and the list beside them; tables
    without rows are not listed. Running it again adds a version with the same tables.
    """
    version = next_version(warehouse)
    layer = StoredSilver(os.path.join(version, "silver"))
    stored: list[tuple[str, str, int]] = []

    def store(name: str, tables: dict[str, DataFrame]) -> None:
        for table, path in store_together(tables, os.path.join(version, name)).items():
            stored.append((name, table, spark.read.parquet(path).count()))

    cleaned = silver_tables(spark, root, year)
    store("silver", {f"silver_{name}": cleaned[name] for name in PUBLISHED_SILVER})
    at = (spark, layer, year, min_population)
    store("gold", {
        "geo_dimension": gold.geo_dimension(*at), "vote_bridges": gold.vote_bridges(*at),
        "candidate_dimension": gold.candidate_dimension(spark, layer, year), "stat_table": gold.stat_table(*at),
        "resultat_fact": gold.resultat_fact(*at), "current_vote_shares": gold.current_vote_shares(*at),
        "past_vote_shares": gold.past_vote_shares(spark, layer, year=year, min_population=min_population),
        "commune_features": features.commune_features(spark, layer, year=year, min_population=min_population)})
    store("report", {
        "commune_winner": gold.commune_winner(*at), "winner_tally": gold.winner_tally(*at),
        "winner_map_layer": maps.map_layer(*at[:2], None, year, min_population, root)})
    contents = os.path.join(version, "contents")
    spark.createDataFrame([s for s in stored if s[2]], "layer string, table string, rows long").coalesce(1).write.parquet(contents)
    enter_version(spark, version)
    return spark.read.parquet(contents)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse of the data in ``root`` and list its tables."""
    return refresh(spark, root, os.path.join(output_folder(spark, root), "warehouse"))


REQUIRED_SILVER = ("elections_current", "geography", "marriages")
SILVER_NAMES = ("elections_current", "elections_past", "elections_long", "geography", "marriages",
                "deaths_by_dep", "births_by_dep", "unemployment_survey", "deaths_by_commune",
                "births_by_commune", "constituencies", "population_dep", "income", "education",
                "population_commune", "unemployment_dep", "civil_events", "survey_answers")


def load_layer(spark: SparkSession, folder: str, names=None) -> dict:
    """Read a written layer back: each table by name, or None when it was not written.

    The tables in ``REQUIRED_SILVER`` must be present for a Silver layer; a missing
    optional table is None, so the jobs built on it take their documented fallback.
    """
    names = list(names or SILVER_NAMES)
    version = latest_version(spark, folder)
    out = {}
    for name in names:
        path = None if version is None else os.path.join(version, f"silver_{name}")
        out[name] = path and read_if_present(lambda path=path: spark.read.parquet(path))
    missing = [n for n in REQUIRED_SILVER if n in names and out.get(n) is None]
    if missing:
        raise FileNotFoundError(f"required tables missing from {folder}: {missing}")
    return out
