"""Silver layer: typed, cleaned tables per theme, one job per source.

Each job reads only the columns it needs (pruned at the Parquet scan), filters as
early as it can (pushed to the scan where the predicate allows), and aggregates
with partial aggregation. "First row in stored order" uses the ``_row`` order
captured at the scan, never an order that a shuffle could change.
"""

from __future__ import annotations

import os
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrutin.functions.codes import (
    DEPARTMENT_ZONE,
    civil_department,
    department_prefix,
    digit_year,
    first_non_empty,
    four_digit_year,
    is_valid_commune,
    normalize_department,
    to_number,
    to_number_comma,
    truncate_to_long,
    zero_pad,
)
from scrutin.functions import reference_sql as R
from scrutin.functions.numeric import round_even, row_mean, safe_ratio
from scrutin.operators.relational import first_by, first_valid_by
from scrutin.plans.feed import counted_rows, read_feed, task_shares
from scrutin.session import shared
from scrutin.sources.tables import read_table, read_with_order, table_files
from scrutin.sources.versions import publish

ELECTION_YEAR = 2017
PAST_ELECTIONS = ("2012_presidentielle", "2012_legislative")
LONG_LAYOUT_ELECTION = "2022_legislative"
CIVIL_KINDS = ("NAIS", "DEC", "MAR")
PREFERRED_EDUCATION_YEAR = 2022
# Education codes: no diploma (substring match) and higher education (exact codes).
NO_DIPLOMA_PATTERN = "001T003"
HIGHER_EDUCATION_CODES = ("500T702_RP", "600_RP", "700_RP")

ELECTION_COLS = ["result_id", "election", "code_departement", "libelle_departement",
                  "code_commune", "libelle_commune", "bureau", "inscrits", "votants",
                  "exprimes", "candidats", "published_at"]


def current_election(year: int = ELECTION_YEAR) -> str:
    return f"{year}_presidentielle"


class StoredSilver(str):
    """The folder of a stored Silver layer; every later job takes it in place of the raw tables' folder.

    It holds the tables of one election year, each in a folder named after the function that builds it.
    """


class StoredStations(StoredSilver):
    """A stored Silver layer that holds the merged stations themselves, in the folder ``stations``."""


def kept_in_silver(build):
    """Let a Silver job read its own stored table when it is given a :class:`StoredSilver` folder."""
    @wraps(build)
    def table(spark, root, *args, **kwargs):
        if isinstance(root, StoredSilver):
            return spark.read.parquet(os.path.join(root, build.__name__))
        return build(spark, root, *args, **kwargs)
    return table


# ---------------------------------------------------------------------------------------
# Elections
# ---------------------------------------------------------------------------------------

def merge_stations(spark: SparkSession, root: str, elections) -> DataFrame:
    """Counted rows of the given elections with their labelled slots; ``has_label`` if there are any."""
    return labelled_stations(read_feed(spark, root, ELECTION_COLS), elections)


def labelled_stations(feed: DataFrame, elections=None) -> DataFrame:
    return counted_rows(feed, elections, slots=True).withColumn("has_label", F.size("slots") > 0)


def counted_stations(spark: SparkSession, root: str, elections) -> DataFrame:
    """The rows of :func:`merge_stations`, stored once per election; Silver and Gold tables start from them.

    The ballot stays nested, so a row's shares and winner need no shuffle, and a job that
    only lists communes or labels reads only that column.
    """
    if isinstance(root, StoredStations):
        return spark.read.parquet(os.path.join(root, "stations")).where(F.col("election").isin(*elections))
    merge = stations_of_ballots if isinstance(root, StoredSilver) else merge_stations
    merged = [shared(spark, ("counted_stations", root, e), lambda e=e: merge(spark, root, [e])) for e in elections]
    return reduce(DataFrame.unionByName, merged)


def stations_of_ballots(spark: SparkSession, layer: StoredSilver, elections) -> DataFrame:
    """The rows of :func:`merge_stations` that have a label, read from the stored ballots."""
    ballots = [spark.read.parquet(os.path.join(layer, name)).select(*STORED_BALLOT_COLS)
               for name in ("silver_elections_current", "silver_elections_past")]
    rows = ballots[0].unionByName(ballots[1]).where(F.col("election").isin(*elections))
    stations = rows.where(F.col("slots").isNotNull()).drop("slot", "candidat", "voix")
    return stations.withColumnRenamed("libelle_dep", "libelle_departement").withColumn("has_label", F.lit(True))


def election_rows(stations: DataFrame) -> DataFrame:
    """One row per (counted row, label); the first of a counted row also holds all its ``slots``."""
    return stations.select(
        "result_id", "election", "code_geo",
        normalize_department("code_departement").alias("code_dep"),
        F.trim("libelle_departement").alias("libelle_dep"),
        F.trim("libelle_commune").alias("libelle_commune"),
        "inscrits", "votants", "exprimes", "published_at", "bureau",
        "slots", F.posexplode("slots").alias("_at", "_s"),
    ).withColumn("slots", F.when(F.col("_at") == 0, F.col("slots"))).select("*", "_s.*").drop("_at", "_s")


_SILVER_ELECTION_COLS = ["result_id", "code_geo", "code_dep", "libelle_dep", "libelle_commune",
                         "inscrits", "votants", "exprimes", "candidat", "voix"]
# What the stored ballots also hold, so that later layers can read whole stations from them without grouping.
STORED_BALLOT_COLS = [*_SILVER_ELECTION_COLS, "election", "bureau", "slot", "published_at", "slots"]


def current_ballots(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Current election: one row per counted polling row and candidate label."""
    return election_rows(counted_stations(spark, root, [current_election(year)])).select(*_SILVER_ELECTION_COLS)


def stored_ballots(spark: SparkSession, root: str, elections) -> DataFrame:
    """Ballots with everything that later layers need: one row per counted polling row and label."""
    return election_rows(counted_stations(spark, root, elections)).select(*STORED_BALLOT_COLS)


def silver_elections_current(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Store the current election's ballots as a Silver table, replacing an earlier one."""
    return publish(spark, root, "silver/elections_current", current_ballots(spark, root, year))


def past_ballots(spark: SparkSession, root: str, elections=PAST_ELECTIONS) -> DataFrame:
    """Past elections in slot layout: one row per counted polling row and label."""
    return election_rows(counted_stations(spark, root, elections)).select(*_SILVER_ELECTION_COLS, "election")


def silver_elections_past(spark: SparkSession, root: str, elections=PAST_ELECTIONS) -> DataFrame:
    """Store the past elections' ballots as a Silver table, replacing an earlier one."""
    return publish(spark, root, "silver/elections_past", past_ballots(spark, root, elections))


def silver_elections_long(spark: SparkSession, root: str, election: str = LONG_LAYOUT_ELECTION) -> DataFrame:
    """Long layout: votes summed per commune and label, with the commune's first known figures.

    Each turnout count and the commune's name is the first value that is not null among its
    counted rows, earliest published first.
    """
    stations = counted_stations(spark, root, [election])
    votes = stations.select("code_geo", F.explode("slots").alias("_s")).groupBy(
        "code_geo", F.col("_s.candidat").alias("candidat")).agg(F.sum("_s.voix").cast("long").alias("voix"))
    known = first_valid_by(stations.withColumn("libelle_commune", F.trim("libelle_commune")), ["code_geo"],
                           ["published_at", "result_id"], ["inscrits", "votants", "exprimes", "libelle_commune"])
    return votes.join(known, "code_geo", "left").select(
        "code_geo", "candidat", "voix", "inscrits", "votants", "exprimes", "libelle_commune"
    )


# ---------------------------------------------------------------------------------------
# Population and crime indicators
# ---------------------------------------------------------------------------------------

@kept_in_silver
def silver_geography(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Population and indicator rates per (commune, year, indicator) for the year and the one before."""
    return shared(spark, ("silver_geography", root, year), lambda: _build_geography(spark, root, year))


def _build_geography(spark: SparkSession, root: str, year: int) -> DataFrame:
    li = read_with_order(spark, root, "local_indicators",
                         ["codgeo_2025", "annee", "indicateur", "insee_pop",
                          "taux_pour_mille", "complement_info_taux"])
    li = li.where(F.col("annee").isin(year - 1, year))
    taux = F.coalesce(to_number_comma("taux_pour_mille"), to_number_comma("complement_info_taux"))
    li = li.select(zero_pad("codgeo_2025", 5).alias("code_geo"), "annee", "indicateur",
                   "insee_pop", taux.alias("taux"), "_row")
    # Rows meet their commune before they are sorted: one large file would else be sorted whole by the task that reads it.
    li = li.repartition(*task_shares(li), "code_geo")
    per_ind = li.groupBy("code_geo", "annee", "indicateur").agg(
        F.max("insee_pop").alias("_pop"),
        F.min_by("taux", F.when(F.col("taux").isNotNull(), F.col("_row"))).alias("taux"),
    )
    pop = F.max("_pop").over(Window.partitionBy("code_geo", "annee"))
    return per_ind.select("code_geo", F.col("annee").cast("int"), "indicateur",
                          pop.cast("long").alias("population"), "taux")


# ---------------------------------------------------------------------------------------
# Civil-status events
# ---------------------------------------------------------------------------------------

def clean_civil_events(events: DataFrame) -> DataFrame:
    """Civil events with ``code_dep``, ``annee`` and a ``reason`` (null when kept)."""
    annee = four_digit_year("event_year")
    reason = (F.when(~F.coalesce(F.col("kind").isin(*CIVIL_KINDS), F.lit(False)), F.lit("unknown_kind"))
              .when(annee.isNull(), F.lit("malformed_year")))
    return events.select(
        "*", civil_department("dep_code").alias("code_dep"), annee.alias("annee"), reason.alias("reason")
    )


def civil_events_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated civil-status events; rejected ones are stored in a quarantine table with a reason."""
    publish(spark, root, "silver/civil_events_quarantine", civil_events_quarantine(spark, root))
    return kept_civil_events(spark, root)


def kept_civil_events(spark: SparkSession, root: str) -> DataFrame:
    """Civil-status events of a known kind and a four-digit year."""
    ev = clean_civil_events(read_table(spark, root, "civil_events"))
    commune = F.when(F.col("commune_code").isNotNull(), zero_pad("commune_code", 5))
    return ev.where(F.col("reason").isNull()).select(
        "event_id", "kind", "code_dep", "annee", commune.alias("commune_code"), "sex", "age"
    )


def civil_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Civil-status events rejected by :func:`civil_events_clean`, with the reason."""
    ev = clean_civil_events(read_table(spark, root, "civil_events"))
    return ev.where(F.col("reason").isNotNull()).drop("code_dep", "annee")


def _count_by_department(spark, root, kind: str, out: str, year: int | None) -> DataFrame:
    ev = read_table(spark, root, "civil_events", ["kind", "dep_code", "event_year"]).where(F.col("kind") == kind)
    if year is not None:
        ev = ev.where(F.col("event_year") == str(year))
    return ev.groupBy(civil_department("dep_code").alias("code_dep")).agg(
        F.count(F.lit(1)).cast("long").alias(out)
    )


@kept_in_silver
def silver_marriages(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Marriages of the election year per department."""
    return _count_by_department(spark, root, "MAR", "nb_mariages", year)


@kept_in_silver
def silver_deaths_by_dep(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per department, all years (the source is not filtered by year)."""
    return _count_by_department(spark, root, "DEC", "nb_deces", None)


@kept_in_silver
def silver_births_by_dep(spark: SparkSession, root: str) -> DataFrame:
    """Births per department, all years."""
    return _count_by_department(spark, root, "NAIS", "nb_naissances", None)


# ---------------------------------------------------------------------------------------
# Labour-force survey
# ---------------------------------------------------------------------------------------

def survey_region(nfrred="nfrred", enfred="enfred"):
    """Region group: the dbf column if non-empty, else the csv column, else 0 (both kinds alike)."""
    return F.coalesce(first_non_empty(nfrred, enfred), F.lit("0"))


def survey_answers_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated survey answers; those with a malformed year are stored in a quarantine table."""
    publish(spark, root, "silver/survey_answers_quarantine", survey_answers_quarantine(spark, root))
    return kept_survey_answers(spark, root)


def kept_survey_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers of both file kinds in one table with a status."""
    sa = read_table(spark, root, "survey_answers")
    a = F.trim("acteu")
    status = F.coalesce(
        F.when(a == "1", "employed").when(a == "2", "unemployed").when(a == "3", "inactive"),
        F.lit("unknown"),
    )
    return sa.where(four_digit_year("annee").isNotNull()).select(
        "answer_id", four_digit_year("annee").alias("annee"), survey_region().alias("code_region"),
        status.alias("status"), "weight",
    )


def survey_answers_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Survey answers whose year is malformed."""
    sa = read_table(spark, root, "survey_answers")
    return sa.where(four_digit_year("annee").isNull()).withColumn("reason", F.lit("malformed_year"))


def survey_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted survey unemployment rate per survey year and region group."""
    sa = read_table(spark, root, "survey_answers", ["annee", "acteu", "nfrred", "enfred"])
    a = F.trim("acteu")
    sa = sa.where(digit_year("annee").between(1000, 9999) & a.isin("1", "2"))
    g = sa.groupBy(digit_year("annee").alias("annee"), survey_region().alias("code_region")).agg(
        F.count(F.lit(1)).alias("_active"), F.count_if(a == "2").alias("_unemployed")
    )
    return g.select("annee", "code_region", round_even(100.0 * safe_ratio("_unemployed", "_active"), 4).alias("taux_chomage"))


def silver_unemployment_survey(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Unweighted survey unemployment rate per region group for one survey year."""
    if isinstance(root, StoredSilver):  # the stored table holds every survey year
        return spark.read.parquet(os.path.join(root, "silver_unemployment_survey")).where(F.col("annee") == year)
    return survey_unemployment(spark, root).where(F.col("annee") == year)


# ---------------------------------------------------------------------------------------
# Statistical cube
# ---------------------------------------------------------------------------------------

def _cube(spark, root, columns):
    return read_table(spark, root, "stat_cube", columns)


def _commune_counts(spark, root, dataset: str, out: str, year: int) -> DataFrame:
    c = _cube(spark, root, ["dataset", "geo", "geo_object", "time_period", "obs_status", "obs_value"])
    c = c.where((F.col("dataset") == dataset) & (F.col("geo_object") == "COM")
                & (F.col("time_period") == year) & (F.col("obs_status") == "A"))
    value = F.coalesce(truncate_to_long(to_number("obs_value")), F.lit(0).cast("long"))
    return c.groupBy(zero_pad("geo", 5).alias("code_geo")).agg(F.sum(value).cast("long").alias(out))


@kept_in_silver
def silver_deaths_by_commune(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Commune deaths of the election year (final status only), values truncated then summed."""
    return _commune_counts(spark, root, "DECES_COM", "nb_deces", year)


@kept_in_silver
def silver_births_by_commune(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Commune births of the election year (final status only)."""
    return _commune_counts(spark, root, "NAIS_COM", "nb_naissances", year)


@kept_in_silver
def silver_population_dep(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Department population on 1 January of the election year: first readable row per department."""
    c = read_with_order(spark, root, "stat_cube",
                        ["dataset", "geo", "geo_object", "ep_measure", "time_period", "sex", "obs_value"])
    c = c.where((F.col("dataset") == "POP_DEP") & (F.col("geo_object") == "DEP")
                & (F.col("ep_measure") == "POP_JAN_1ST") & (F.col("time_period") == year)
                & (F.col("sex") == "_T"))
    c = c.select(zero_pad("geo", 2).alias("code_dep"), to_number("obs_value").alias("pop_dep"), "_row")
    c = c.where(F.col("pop_dep").isNotNull())
    return first_by(c, ["code_dep"], ["_row"], ["pop_dep"])


@kept_in_silver
def silver_population_commune(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Commune population of the election year summed per valid commune code."""
    c = _cube(spark, root, ["dataset", "geo", "geo_object", "time_period", "obs_value"])
    c = c.where((F.col("dataset") == "POP_COM") & (F.col("geo_object") == "COM")
                & (F.col("time_period") == year))
    c = c.select(zero_pad("geo", 5).alias("code_geo"), to_number("obs_value").alias("v"))
    c = c.where(F.col("v").isNotNull() & is_valid_commune("code_geo"))
    return c.groupBy("code_geo").agg(F.sum("v").alias("pop_commune"))


@kept_in_silver
def silver_education(spark: SparkSession, root: str, preferred: int = PREFERRED_EDUCATION_YEAR,
                     no_diploma=NO_DIPLOMA_PATTERN, higher=HIGHER_EDUCATION_CODES) -> DataFrame:
    """Share without diploma and with higher education per commune, for the preferred year."""
    c = _cube(spark, root, ["dataset", "geo", "geo_object", "time_period", "educ", "obs_value"])
    c = c.where((F.col("dataset") == "DIPLOMES") & (F.col("geo_object") == "COM"))
    # The preferred year if present, else the latest: one row from a global aggregate.
    chosen = c.agg(F.coalesce(F.max(F.when(F.col("time_period") == preferred, F.col("time_period"))),
                              F.max("time_period")).alias("_year"))
    c = c.join(F.broadcast(chosen), F.col("time_period") == F.col("_year"))
    c = c.select(zero_pad("geo", 5).alias("code_geo"), "educ", to_number("obs_value").alias("v"))
    g = c.groupBy("code_geo").agg(
        F.count_if(F.col("educ") == "_T").alias("_n_total"),
        F.sum(F.when(F.col("educ") == "_T", F.col("v"))).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("educ").contains(no_diploma), F.col("v"))), F.lit(0.0)).alias("_sans"),
        F.coalesce(F.sum(F.when(F.col("educ").isin(*higher), F.col("v"))), F.lit(0.0)).alias("_bac"),
    )
    return g.where(F.col("_n_total") > 0).select(
        "code_geo",
        round_even(safe_ratio("_sans", "_total"), 4).alias("part_sans_diplome"),
        round_even(safe_ratio("_bac", "_total"), 4).alias("part_bac_plus"),
    )


# ---------------------------------------------------------------------------------------
# Lookup tables: constituencies and income
# ---------------------------------------------------------------------------------------

@kept_in_silver
def silver_constituencies(spark: SparkSession, root: str) -> DataFrame:
    """Each commune's first listed (constituency, region) pair."""
    m = read_with_order(spark, root, "constituency_map", ["commune_resid", "circo", "reg"])
    m = m.select(zero_pad("commune_resid", 5).alias("code_geo"), "circo", F.col("reg").alias("REG"), "_row")
    return first_by(m, ["code_geo"], ["_row"], ["circo", "REG"])


@kept_in_silver
def silver_income(spark: SparkSession, root: str) -> DataFrame:
    """Median living standard and poverty rate per valid commune code, first row per code."""
    i = read_with_order(spark, root, "income_stats", ["codgeo", "med17", "tp6017"])
    i = i.select(zero_pad("codgeo", 5).alias("code_geo"), to_number("med17").alias("med_niveau_vie"),
                 to_number("tp6017").alias("taux_pauvrette"), "_row")
    i = i.where(is_valid_commune("code_geo"))
    return first_by(i, ["code_geo"], ["_row"], ["med_niveau_vie", "taux_pauvrette"])


@kept_in_silver
def silver_unemployment_dep(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Department unemployment rate for the year: mean over series of each series' quarterly mean."""
    cat = read_table(spark, root, "series_catalog", ["idbank", "zone_geo"])
    cat = cat.where(F.trim("zone_geo").rlike(DEPARTMENT_ZONE)).select(
        truncate_to_long(to_number("idbank")).alias("_id"), department_prefix("zone_geo").alias("code_dep")
    )
    # The file that has quarters of the year (a schema read, no data): a year without
    # published series gives an empty table rather than an error.
    names = [f"y{year}_t{q}" for q in (1, 2, 3, 4)]
    files = [spark.read.parquet(f) for f in table_files(spark, root, "series_values")]
    on_file = next((f for f in files if set(names) & set(f.columns)), None)
    if on_file is None:
        return spark.createDataFrame([], "code_dep string, taux_chomage double")
    quarters = [q for q in names if q in on_file.columns]
    vals = on_file.select("idbank", *[F.col(q).cast("double").alias(q) for q in quarters])
    vals = vals.select(truncate_to_long(to_number("idbank")).alias("_id"),
                       row_mean(quarters).alias("_series_mean"))
    joined = vals.where(F.col("_id").isNotNull()).join(cat.where(F.col("_id").isNotNull()), "_id")
    g = joined.where(F.col("_series_mean").isNotNull()).groupBy("code_dep").agg(
        F.avg("_series_mean").alias("_m")
    )
    return g.select("code_dep", round_even(F.col("_m"), 4).alias("taux_chomage"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results above, for the test suite
# ---------------------------------------------------------------------------------------

def _election_rows_sql(elections: str) -> str:
    return f"""WITH {R.counted_ctes(f"election IN ({elections})")},{R.slot_ctes()}
SELECT result_id, code_geo, {R.department('code_departement')} AS code_dep,
       trim(libelle_departement) AS libelle_dep, trim(libelle_commune) AS libelle_commune,
       inscrits, votants, exprimes, candidat, voix, election, published_at
FROM slots"""


_SILVER_COLUMNS = ("result_id, code_geo, code_dep, libelle_dep, libelle_commune, inscrits, votants, exprimes, "
                   "candidat, voix")

SILVER_ELECTIONS_CURRENT_SQL = f"""SELECT {_SILVER_COLUMNS}
FROM ({_election_rows_sql("'2017_presidentielle'")})"""

SILVER_ELECTIONS_PAST_SQL = f"""SELECT {_SILVER_COLUMNS}, election
FROM ({_election_rows_sql("'2012_presidentielle', '2012_legislative'")})"""

SILVER_ELECTIONS_LONG_SQL = f"""WITH {R.counted_ctes("election = '2022_legislative'")},{R.slot_ctes()},
votes AS (SELECT code_geo, candidat, CAST(sum(voix) AS BIGINT) AS voix FROM slots GROUP BY ALL),
f AS (
  SELECT code_geo,
         first(inscrits ORDER BY published_at, result_id) FILTER (WHERE inscrits IS NOT NULL) AS inscrits,
         first(votants ORDER BY published_at, result_id) FILTER (WHERE votants IS NOT NULL) AS votants,
         first(exprimes ORDER BY published_at, result_id) FILTER (WHERE exprimes IS NOT NULL) AS exprimes,
         first(trim(libelle_commune) ORDER BY published_at, result_id)
           FILTER (WHERE libelle_commune IS NOT NULL) AS libelle_commune
  FROM counted GROUP BY code_geo
)
SELECT code_geo, candidat, voix, inscrits, votants, exprimes, libelle_commune FROM votes LEFT JOIN f USING (code_geo)"""

SILVER_GEOGRAPHY_SQL = f"""WITH li AS (
  SELECT {R.pad('trim(codgeo_2025)', 5)} AS code_geo, annee, indicateur, insee_pop,
         coalesce(
           CASE WHEN trim(taux_pour_mille) NOT IN ('NA', 'na', '') THEN {R.to_number("replace(trim(taux_pour_mille), ',', '.')")} END,
           CASE WHEN trim(complement_info_taux) NOT IN ('NA', 'na', '') THEN {R.to_number("replace(trim(complement_info_taux), ',', '.')")} END
         ) AS taux, file_row_number AS rn
  FROM local_indicators WHERE annee IN (2016, 2017)
), per AS (
  SELECT code_geo, annee, indicateur, max(insee_pop) AS pop,
         first(taux ORDER BY rn) FILTER (WHERE taux IS NOT NULL) AS taux
  FROM li GROUP BY ALL
)
SELECT code_geo, CAST(annee AS INTEGER) AS annee, indicateur,
       CAST(max(pop) OVER (PARTITION BY code_geo, annee) AS BIGINT) AS population, taux
FROM per"""

SILVER_MARRIAGES_SQL = f"""SELECT {R.department('dep_code')} AS code_dep, CAST(count(*) AS BIGINT) AS nb_mariages
FROM civil_events WHERE kind = 'MAR' AND event_year = '2017' GROUP BY 1"""

SILVER_DEATHS_BY_DEP_SQL = f"""SELECT {R.department('dep_code')} AS code_dep, CAST(count(*) AS BIGINT) AS nb_deces
FROM civil_events WHERE kind = 'DEC' GROUP BY 1"""

SILVER_BIRTHS_BY_DEP_SQL = f"""SELECT {R.department('dep_code')} AS code_dep, CAST(count(*) AS BIGINT) AS nb_naissances
FROM civil_events WHERE kind = 'NAIS' GROUP BY 1"""

SILVER_UNEMPLOYMENT_SURVEY_SQL = f"""WITH a AS (
  SELECT coalesce(CASE WHEN length(trim(nfrred)) > 0 THEN trim(nfrred) END,
                  CASE WHEN length(trim(enfred)) > 0 THEN trim(enfred) END, '0') AS code_region,
         trim(acteu) AS acteu
  FROM survey_answers
  WHERE regexp_matches(trim(annee), '^[0-9]+$') AND TRY_CAST(trim(annee) AS INTEGER) = 2017
    AND trim(acteu) IN ('1', '2')
)
SELECT CAST(2017 AS INTEGER) AS annee, code_region,
       {R.round_even("100.0 * count(*) FILTER (WHERE acteu = '2') / count(*)", 4)} AS taux_chomage
FROM a GROUP BY code_region"""


def _cube_counts_sql(dataset: str, out: str) -> str:
    return f"""SELECT {R.pad('trim(geo)', 5)} AS code_geo,
       CAST(sum(coalesce(CAST(trunc({R.to_number('obs_value')}) AS BIGINT), 0)) AS BIGINT) AS {out}
FROM stat_cube
WHERE dataset = '{dataset}' AND geo_object = 'COM' AND time_period = 2017 AND obs_status = 'A'
GROUP BY 1"""


SILVER_DEATHS_BY_COMMUNE_SQL = _cube_counts_sql("DECES_COM", "nb_deces")
SILVER_BIRTHS_BY_COMMUNE_SQL = _cube_counts_sql("NAIS_COM", "nb_naissances")

SILVER_INCOME_SQL = f"""WITH i AS (
  SELECT {R.pad('trim(codgeo)', 5)} AS code_geo, {R.to_number('med17')} AS med_niveau_vie,
         {R.to_number('tp6017')} AS taux_pauvrette, file_row_number AS rn
  FROM income_stats
)
SELECT code_geo, med_niveau_vie, taux_pauvrette FROM i WHERE {R.valid_commune('code_geo')}
QUALIFY row_number() OVER (PARTITION BY code_geo ORDER BY rn) = 1"""

SILVER_CONSTITUENCIES_SQL = f"""WITH m AS (
  SELECT {R.pad('trim(commune_resid)', 5)} AS code_geo, circo, reg AS REG, file_row_number AS rn
  FROM constituency_map
)
SELECT code_geo, circo, REG FROM m QUALIFY row_number() OVER (PARTITION BY code_geo ORDER BY rn) = 1"""

SILVER_POPULATION_DEP_SQL = f"""WITH c AS (
  SELECT {R.pad('trim(geo)', 2)} AS code_dep, {R.to_number('obs_value')} AS pop_dep, file_row_number AS rn
  FROM stat_cube
  WHERE dataset = 'POP_DEP' AND geo_object = 'DEP' AND ep_measure = 'POP_JAN_1ST' AND time_period = 2017
    AND sex = '_T'
)
SELECT code_dep, pop_dep FROM c WHERE pop_dep IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_dep ORDER BY rn) = 1"""

SILVER_POPULATION_COMMUNE_SQL = f"""WITH c AS (
  SELECT {R.pad('trim(geo)', 5)} AS code_geo, {R.to_number('obs_value')} AS v
  FROM stat_cube WHERE dataset = 'POP_COM' AND geo_object = 'COM' AND time_period = 2017
)
SELECT code_geo, sum(v) AS pop_commune FROM c WHERE v IS NOT NULL AND {R.valid_commune('code_geo')} GROUP BY 1"""

SILVER_EDUCATION_SQL = f"""WITH c AS (
  SELECT * FROM stat_cube WHERE dataset = 'DIPLOMES' AND geo_object = 'COM'
), y AS (
  SELECT coalesce(max(time_period) FILTER (WHERE time_period = 2022), max(time_period)) AS yr FROM c
), v AS (
  SELECT {R.pad('trim(geo)', 5)} AS code_geo, educ, {R.to_number('obs_value')} AS v
  FROM c, y WHERE time_period = yr
), g AS (
  SELECT code_geo, count(*) FILTER (WHERE educ = '_T') AS n_t, sum(v) FILTER (WHERE educ = '_T') AS total,
         coalesce(sum(v) FILTER (WHERE contains(educ, '001T003')), 0) AS sans,
         coalesce(sum(v) FILTER (WHERE educ IN ('500T702_RP', '600_RP', '700_RP')), 0) AS bac
  FROM v GROUP BY code_geo
)
SELECT code_geo, {R.round_even(R.ratio('sans', 'total'), 4)} AS part_sans_diplome,
       {R.round_even(R.ratio('bac', 'total'), 4)} AS part_bac_plus
FROM g WHERE n_t > 0"""

SILVER_UNEMPLOYMENT_DEP_SQL = f"""WITH cat AS (
  SELECT CAST(trunc({R.to_number('idbank')}) AS BIGINT) AS id, substr(trim(zone_geo), 1, 2) AS code_dep
  FROM series_catalog WHERE regexp_matches(trim(zone_geo), '{DEPARTMENT_ZONE}')
), vals AS (
  SELECT CAST(trunc({R.to_number('idbank')}) AS BIGINT) AS id,
         (coalesce(y2017_t1, 0) + coalesce(y2017_t2, 0) + coalesce(y2017_t3, 0) + coalesce(y2017_t4, 0))
         / NULLIF((y2017_t1 IS NOT NULL)::INT + (y2017_t2 IS NOT NULL)::INT + (y2017_t3 IS NOT NULL)::INT
                  + (y2017_t4 IS NOT NULL)::INT, 0) AS m
  FROM series_values
)
SELECT code_dep, {R.round_even('avg(m)', 4)} AS taux_chomage
FROM vals JOIN cat USING (id) WHERE m IS NOT NULL AND id IS NOT NULL GROUP BY code_dep"""

CIVIL_EVENTS_CLEAN_SQL = f"""SELECT event_id, kind, {R.department('dep_code')} AS code_dep,
       CAST(trim(event_year) AS INTEGER) AS annee,
       CASE WHEN commune_code IS NOT NULL THEN {R.pad('trim(commune_code)', 5)} END AS commune_code, sex, age
FROM civil_events
WHERE kind IN ('NAIS', 'DEC', 'MAR') AND regexp_matches(trim(event_year), '^[0-9]{{4}}$')"""

SURVEY_ANSWERS_CLEAN_SQL = """SELECT answer_id, CAST(trim(annee) AS INTEGER) AS annee,
       coalesce(CASE WHEN length(trim(nfrred)) > 0 THEN trim(nfrred) END,
                CASE WHEN length(trim(enfred)) > 0 THEN trim(enfred) END, '0') AS code_region,
       CASE trim(acteu) WHEN '1' THEN 'employed' WHEN '2' THEN 'unemployed' WHEN '3' THEN 'inactive'
            ELSE 'unknown' END AS status,
       weight
FROM survey_answers WHERE regexp_matches(trim(annee), '^[0-9]{4}$')"""
