"""Gold layer: the commune dimension, indicators, vote facts, shares and winners.

Eligible communes (population at least a minimum in either year, with current
results) restrict every Gold table; the restriction is a semi join on a set of
commune keys reduced by aggregation first, so the large feed is never joined
whole against another large table.

Per-row vote shares and winners are computed inside each result row with array
functions (a row holds one ballot), so they need no shuffle at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrutin.functions import reference_sql as R
from scrutin.functions.codes import department_prefix, split_label
from scrutin.functions.numeric import exact_mean_round_even, round_even, safe_ratio
from scrutin.operators.relational import attach_scalar, dense_id, first_by
from scrutin.plans import silver
from scrutin.plans.silver import ELECTION_YEAR, PAST_ELECTIONS, current_election
from scrutin.session import cut_lineage, shared

MIN_POPULATION = 10_000
TOP_PAST_CANDIDATES = 15
TIME_ZONE = "Europe/Paris"


def stations(spark: SparkSession, root: str, elections) -> DataFrame:
    """Counted rows of ``elections`` that carry at least one label, with their slot array."""
    return silver.counted_stations(spark, root, elections).where("has_label")


def current_stations(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    return stations(spark, root, [current_election(year)])


def with_row_shares(df: DataFrame) -> DataFrame:
    """Add ``shares``: array<struct<candidat, voix, part_voix>> for the row's labels.

    part_voix = voix / the row's sum of non-null votes (not ``exprimes``), rounded half to
    even at 6 decimals; null when voix is null or the sum is 0. The sum is handed to the slots as
    a list of one value, so that it is worked out once per row and not again for every slot.
    """
    total = F.aggregate("slots", F.lit(0).cast("long"),
                        lambda a, s: a + F.coalesce(s["voix"], F.lit(0).cast("long")))
    shares = F.transform(F.array(total), lambda row_total: F.transform("slots", lambda s: F.struct(
        s["candidat"].alias("candidat"), s["voix"].alias("voix"),
        round_even(safe_ratio(s["voix"], row_total), 6).alias("part_voix"))))
    return df.withColumn("_row_total", total).withColumn("shares", shares[0])


# ---------------------------------------------------------------------------------------
# Eligibility and dimensions
# ---------------------------------------------------------------------------------------

def max_population(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Maximum population per commune over the election year and the one before."""
    geo = silver.silver_geography(spark, root, year)
    return geo.groupBy("code_geo").agg(F.max("population").cast("long").alias("max_population"))


def eligible(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
             min_population: int = MIN_POPULATION) -> DataFrame:
    """Eligible communes: population reaches the minimum in either year, and current results exist."""
    def build():
        pop = max_population(spark, root, year).where(F.col("max_population") >= min_population)
        with_results = current_stations(spark, root, year).select("code_geo").distinct()
        return pop.join(with_results, "code_geo", "left_semi")
    # One row per eligible commune, reused by every Gold job of the session.
    return shared(spark, ("eligible", root, year, min_population), build)


def eligible_communes(spark: SparkSession, root: str) -> DataFrame:
    return eligible(spark, root)


def eligible_current_stations(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                              min_population: int = MIN_POPULATION) -> DataFrame:
    # One key per eligible commune: broadcast, so that no ballot moves and a large commune fills no task.
    el = F.broadcast(eligible(spark, root, year, min_population).select("code_geo"))
    return current_stations(spark, root, year).join(el, "code_geo", "left_semi")


def first_current_rows(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                       min_population: int = MIN_POPULATION) -> DataFrame:
    """Each eligible commune's first current row: earliest published, then smallest id.

    The rows are chosen by their ids alone, so only one ballot per commune is ever sorted or moved.
    """
    def build():
        st = eligible_current_stations(spark, root, year, min_population)
        cols = ["result_id", "libelle_commune", "libelle_departement", "published_at", "slots"]
        order = ["published_at", "result_id"]
        chosen = F.broadcast(first_by(st.select("code_geo", *order), ["code_geo"], order, ["result_id"]))
        return first_by(st.join(chosen, ["code_geo", "result_id"], "left_semi"), ["code_geo"], order, cols)
    return shared(spark, ("first_current_rows", root, year, min_population), build)


def geo_dimension(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                  min_population: int = MIN_POPULATION) -> DataFrame:
    """One row per eligible commune with labels of its first current row and a dense id."""
    def build():
        first = first_current_rows(spark, root, year, min_population).select(
            "code_geo", F.trim("libelle_commune").alias("ville"),
            F.trim("libelle_departement").alias("departement"),
        )
        return dense_id(first, "code_geo", "Id_geo").select("Id_geo", "code_geo", "ville", "departement")
    return shared(spark, ("geo_dimension", root, year, min_population), build)


def candidate_dimension(spark: SparkSession, root: str, year: int = ELECTION_YEAR) -> DataFrame:
    """Candidates of the current election with dense ids in label order, and party placeholders."""
    labels = current_stations(spark, root, year).select(F.explode("slots.candidat").alias("label")).distinct()
    ided = dense_id(labels, "label", "Id_candidat", prefix_len=1)
    nom, prenom = split_label("label")
    return ided.select(
        "Id_candidat", "label", nom.alias("nom"), prenom.alias("prenom"),
        F.lit(1).cast("long").alias("Id_vote"), F.col("Id_candidat").alias("Id_parti_politique"),
        F.lit("Parti").alias("parti_nom"), F.lit("N/A").alias("orientation"),
    )


# ---------------------------------------------------------------------------------------
# Indicators per eligible commune
# ---------------------------------------------------------------------------------------

def _eligible_keys(spark, root, year, min_population, keys=None):
    """The eligible commune keys, or ``keys`` when the caller already computed them."""
    if keys is not None:
        return keys.select("code_geo")
    return eligible(spark, root, year, min_population).select("code_geo")


def commune_crime_index(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                        min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """Mean of the commune's election-year indicator rates (0 everywhere if there is no indicator)."""
    geo = silver.silver_geography(spark, root, year)
    keys = _eligible_keys(spark, root, year, min_population, keys)
    mean = geo.where(F.col("annee") == year).groupBy("code_geo").agg(
        exact_mean_round_even("taux", 4).alias("_m"))
    has_any = geo.agg(F.count("indicateur").alias("_n_ind"))
    out = attach_scalar(keys.join(mean, "code_geo", "left"), has_any)
    return out.select("code_geo", F.when(F.col("_n_ind") == 0, F.lit(0.0))
                      .otherwise(F.col("_m")).alias("tauxSec"))


def commune_marriage_count(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                           min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """The department's marriage count of the year (a count, named a rate in the view)."""
    mar = silver.silver_marriages(spark, root, year)
    keys = _eligible_keys(spark, root, year, min_population, keys).withColumn(
        "code_dep", department_prefix("code_geo"))
    return keys.join(mar, "code_dep", "left").select(
        "code_geo", F.coalesce(F.col("nb_mariages").cast("double"), F.lit(0.0)).alias("TauxMariage"))


def _residents(spark, root, year):
    geo = silver.silver_geography(spark, root, year)
    return geo.where(F.col("annee") == year).groupBy("code_geo").agg(
        F.max("population").alias("_residents"))


def _vital_rate(spark, root, year, min_population, commune_table, dep_table, count_col, out_col, keys=None):
    """Events per 1,000 residents; department fallback only when the commune table is empty."""
    keys = _eligible_keys(spark, root, year, min_population, keys)
    residents = _residents(spark, root, year)
    per_commune = keys.join(residents, "code_geo", "left").join(commune_table, "code_geo", "left")
    commune_rate = round_even(
        1000.0 * safe_ratio(F.coalesce(F.col(count_col), F.lit(0)), F.col("_residents")), 4)
    commune_rate = F.when(F.col("_residents") > 0, commune_rate)

    dep_pop = max_population(spark, root, year).groupBy(
        department_prefix("code_geo").alias("code_dep")).agg(F.sum("max_population").alias("_dep_pop"))
    dep = dep_table.withColumnRenamed(count_col, "_dep_count").join(dep_pop, "code_dep", "left")
    per_commune = per_commune.withColumn("code_dep", department_prefix("code_geo")).join(
        dep, "code_dep", "left")
    dep_rate = round_even(1000.0 * safe_ratio(F.col("_dep_count"), F.col("_dep_pop")), 4)

    n_commune_rows = commune_table.agg(F.count(F.lit(1)).alias("_n_src"))
    out = attach_scalar(per_commune, n_commune_rows)
    return out.select("code_geo", F.when(F.col("_n_src") > 0, commune_rate).otherwise(dep_rate).alias(out_col))


def commune_death_rate(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                       min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """Deaths per 1,000 residents of each eligible commune."""
    return _vital_rate(spark, root, year, min_population,
                       silver.silver_deaths_by_commune(spark, root, year),
                       silver.silver_deaths_by_dep(spark, root), "nb_deces", "TauxDec", keys)


def commune_birth_rate(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                       min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """Births per 1,000 residents of each eligible commune."""
    return _vital_rate(spark, root, year, min_population,
                       silver.silver_births_by_commune(spark, root, year),
                       silver.silver_births_by_dep(spark, root), "nb_naissances", "tauxNatalite", keys)


def commune_unemployment(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                         min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """The department's unemployment rate; the survey mean only when that table is empty."""
    dep = silver.silver_unemployment_dep(spark, root, year)
    survey = silver.silver_unemployment_survey(spark, root, year)
    keys = _eligible_keys(spark, root, year, min_population, keys).withColumn(
        "code_dep", department_prefix("code_geo"))
    out = attach_scalar(keys.join(dep, "code_dep", "left"), dep.agg(F.count(F.lit(1)).alias("_n_dep")))
    out = attach_scalar(out, survey.agg(F.avg("taux_chomage").alias("_survey_mean")))
    return out.select("code_geo", F.when(F.col("_n_dep") > 0, F.col("taux_chomage"))
                      .otherwise(F.col("_survey_mean")).alias("tauxChomage"))


def stat_table(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
               min_population: int = MIN_POPULATION) -> DataFrame:
    """One statistics row per commune of the geo dimension, with every indicator.

    The geo dimension is bounded by the number of communes; it is shared (checkpointed
    once) so the five indicator plans do not each re-derive eligibility from the feed.
    """
    return shared(spark, ("stat_table", root, year, min_population),
                  lambda: _build_stat_table(spark, root, year, min_population))


def _build_stat_table(spark, root, year, min_population):
    geo = geo_dimension(spark, root, year, min_population).select("Id_geo", "code_geo")
    keys = geo.select("code_geo")
    parts = [
        commune_unemployment(spark, root, year, min_population, keys),
        commune_birth_rate(spark, root, year, min_population, keys),
        commune_death_rate(spark, root, year, min_population, keys),
        commune_marriage_count(spark, root, year, min_population, keys),
        commune_crime_index(spark, root, year, min_population, keys),
        silver.silver_income(spark, root),
        silver.silver_education(spark, root),
        silver.silver_population_commune(spark, root, year),
    ]
    out = geo
    for p in parts:
        out = out.join(p, "code_geo", "left")
    return out.select(
        F.col("Id_geo").alias("Id_stat"), "code_geo", "tauxChomage", "tauxNatalite", "TauxDec",
        "TauxMariage", "tauxSec", "med_niveau_vie", "taux_pauvrette", "part_sans_diplome",
        "part_bac_plus", "pop_commune",
    )


def vote_bridges(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                 min_population: int = MIN_POPULATION) -> DataFrame:
    """Constant vote and date rows, and the commune-to-vote and commune-to-stat bridges."""
    geo = geo_dimension(spark, root, year, min_population).select("Id_geo", "code_geo")
    stat = stat_table(spark, root, year, min_population).select("code_geo", "Id_stat")
    return geo.join(stat, "code_geo", "left").select(
        "Id_geo", F.lit(1).cast("long").alias("Id_vote"), F.lit(1).cast("long").alias("Id_DateDuVote"),
        F.lit(TIME_ZONE).alias("fuseauxHoraire"), F.col("Id_stat").cast("long"),
    )


# ---------------------------------------------------------------------------------------
# Vote facts and shares
# ---------------------------------------------------------------------------------------

def resultat_fact(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                  min_population: int = MIN_POPULATION) -> DataFrame:
    """Every current row of an eligible commune crossed with every candidate (0 when absent).

    The candidate list is one row built by a global aggregate over the candidate
    dimension (one entry per distinct label); each result row expands it with a map
    lookup of its own votes, so no join pairs rows with rows.
    """
    st = eligible_current_stations(spark, root, year, min_population)
    geo = geo_dimension(spark, root, year, min_population).select("code_geo", "Id_geo")
    cands = candidate_dimension(spark, root, year).agg(
        F.collect_list(F.struct("Id_candidat", "label")).alias("_all_candidates"))
    votes = F.map_from_entries(F.transform("slots", lambda s: F.struct(s["candidat"], s["voix"])))
    rows = attach_scalar(st.select("result_id", "code_geo", votes.alias("_votes")), cands)
    rows = rows.join(geo, "code_geo", "left")
    exploded = rows.select("result_id", "Id_geo", F.explode("_all_candidates").alias("_c"), "_votes")
    return exploded.select(
        "result_id", F.col("Id_geo").cast("long"), F.col("_c.Id_candidat").cast("long").alias("Id_candidat"),
        F.coalesce(F.element_at("_votes", F.col("_c.label")), F.lit(0).cast("long")).alias("nb_voix"),
    )


def current_vote_shares(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                        min_population: int = MIN_POPULATION) -> DataFrame:
    """Each label's share of its current result row, for eligible communes."""
    st = with_row_shares(eligible_current_stations(spark, root, year, min_population))
    return st.select("result_id", "code_geo", F.explode("shares").alias("_s")).select(
        "result_id", "code_geo", F.col("_s.candidat").alias("candidat"), F.col("_s.part_voix").alias("part_voix"))


def _winner_of(shares: Column) -> Column:
    """Label with the largest share, ties to the smallest label, as struct<neg, candidat>."""
    scored = F.filter(shares, lambda s: s["part_voix"].isNotNull())
    return F.array_min(F.transform(scored, lambda s: F.struct(
        (-s["part_voix"]).alias("neg"), s["candidat"].alias("candidat"))))


def commune_winner(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                   min_population: int = MIN_POPULATION) -> DataFrame:
    """Leading current candidate and score of each eligible commune's first result row."""
    first = with_row_shares(first_current_rows(spark, root, year, min_population))
    w = first.select("code_geo", _winner_of(F.col("shares")).alias("_w")).where(F.col("_w").isNotNull())
    return w.select("code_geo", F.col("_w.candidat").alias("candidat"),
                    round_even(-100.0 * F.col("_w.neg"), 2).alias("score_max"))


def winner_tally(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                 min_population: int = MIN_POPULATION) -> DataFrame:
    """Communes won per candidate."""
    return tally(commune_winner(spark, root, year, min_population))


def tally(winners: DataFrame) -> DataFrame:
    return winners.groupBy("candidat").agg(F.count(F.lit(1)).alias("communes"))


def first_row_shares(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                     min_population: int = MIN_POPULATION) -> DataFrame:
    """(code_geo, candidat, part_voix) from each eligible commune's first current row."""
    first = with_row_shares(first_current_rows(spark, root, year, min_population))
    return first.select("code_geo", F.explode("shares").alias("_s")).select(
        "code_geo", F.col("_s.candidat").alias("candidat"), F.col("_s.part_voix").alias("part_voix"))


def low_variance_targets(spark: SparkSession, root: str, threshold: float = 0.02) -> DataFrame:
    """Candidates whose first-row commune share barely varies (sample deviation under 0.02)."""
    s = first_row_shares(spark, root)
    g = s.groupBy("candidat").agg(F.count("part_voix").alias("n"), F.stddev_samp("part_voix").alias("sd"))
    return g.select("candidat", "n", "sd", F.coalesce(F.col("sd") < threshold, F.lit(False)).alias("low_variance"))


# ---------------------------------------------------------------------------------------
# Past elections
# ---------------------------------------------------------------------------------------

def past_rows(spark: SparkSession, root: str, elections=PAST_ELECTIONS, year: int = ELECTION_YEAR,
              min_population: int = MIN_POPULATION, keys: DataFrame | None = None) -> DataFrame:
    """Past-election rows of eligible communes whose vote sum is above 0, with row shares."""
    keys = F.broadcast(_eligible_keys(spark, root, year, min_population, keys))
    st = stations(spark, root, elections).join(keys, "code_geo", "left_semi")
    st = with_row_shares(st).where(F.col("_row_total") > 0)
    return st.select("election", "result_id", "code_geo", F.explode("shares").alias("_s")).select(
        "election", "result_id", "code_geo", F.col("_s.candidat").alias("candidat"),
        F.col("_s.voix").alias("voix"), F.col("_s.part_voix").alias("part_voix"))


def top_candidates(rows: DataFrame, k: int = TOP_PAST_CANDIDATES) -> DataFrame:
    totals = rows.groupBy("election", "candidat").agg(F.sum("voix").cast("long").alias("total_voix"))
    # Window per election over one row per label: bounded by the ballot size.
    rank = F.row_number().over(Window.partitionBy("election").orderBy(F.desc("total_voix"), F.asc("candidat")))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def past_election_top_candidates(spark: SparkSession, root: str, elections=PAST_ELECTIONS) -> DataFrame:
    """Top fifteen labels of each past election by total votes over eligible communes."""
    return top_candidates(past_rows(spark, root, elections)).select("election", "candidat", "total_voix", "rank")


def past_vote_shares(spark: SparkSession, root: str, elections=PAST_ELECTIONS, k: int = TOP_PAST_CANDIDATES,
                     year: int = ELECTION_YEAR, min_population: int = MIN_POPULATION) -> DataFrame:
    """Mean share per eligible commune of each past election's top labels.

    Shares are rounded per row, averaged over the rows where the label has a share, then
    rounded again. The mean is taken over integers (shares × 10^6) so it does not depend
    on summation order.
    """
    made = [shared(spark, ("past_vote_shares", root, e, k, year, min_population),
                   lambda e=e: _build_past_vote_shares(spark, root, [e], k, year, min_population)) for e in elections]
    return reduce(DataFrame.unionByName, made)


def _build_past_vote_shares(spark, root, elections, k, year, min_population):
    # The ballots are read once: the top labels are chosen from the same sums that give the means.
    sums = cut_lineage(past_rows(spark, root, elections, year, min_population).groupBy("election", "code_geo", "candidat").agg(
        F.sum("voix").alias("voix"), F.sum(F.rint(F.col("part_voix") * 1e6).cast("long")).alias("_s"), F.count("part_voix").alias("_n")))
    # At most k labels per election: a broadcast bounded by construction.
    top = F.broadcast(top_candidates(sums, k).select("election", "candidat"))
    kept = sums.join(top, ["election", "candidat"], "left_semi").where(F.col("_n") > 0)
    return kept.select("election", "code_geo", "candidat",
                    (F.rint(F.col("_s") / F.col("_n")) / 1e6).alias("part_voix"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results above, for the test suite
# ---------------------------------------------------------------------------------------

_CURRENT_ROWS_SQL = f"""WITH {R.counted_ctes("election = '2017_presidentielle'")},{R.slot_ctes()}
SELECT result_id, election, code_geo, bureau, trim(libelle_departement) AS libelle_dep,
       trim(libelle_commune) AS libelle_commune, published_at, candidat, voix, slot FROM slots"""

_BASE_CTES = f"""
geo AS ({silver.SILVER_GEOGRAPHY_SQL}),
cur AS ({_CURRENT_ROWS_SQL}),
pop AS (SELECT code_geo, max(population) AS max_population FROM geo GROUP BY code_geo),
eligible AS (
  SELECT code_geo, CAST(max_population AS BIGINT) AS max_population FROM pop
  WHERE max_population >= {MIN_POPULATION} AND code_geo IN (SELECT code_geo FROM cur)
),
firsts AS (
  SELECT DISTINCT result_id, code_geo, published_at, libelle_commune, libelle_dep FROM cur
  WHERE code_geo IN (SELECT code_geo FROM eligible)
  QUALIFY row_number() OVER (PARTITION BY code_geo ORDER BY published_at, result_id) = 1
),
geo_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY code_geo) AS BIGINT) AS Id_geo, code_geo,
         libelle_commune AS ville, libelle_dep AS departement
  FROM firsts
),
shares AS (
  SELECT c.*, {R.round_even(R.ratio('voix', 'sum(voix) OVER (PARTITION BY election, code_geo, bureau)'), 6)}
         AS part_voix
  FROM cur c WHERE code_geo IN (SELECT code_geo FROM eligible)
),
first_shares AS (SELECT s.* FROM shares s JOIN firsts f USING (result_id, code_geo))"""

ELIGIBLE_COMMUNES_SQL = f"WITH {_BASE_CTES}\nSELECT code_geo, max_population FROM eligible"

GEO_DIMENSION_SQL = f"WITH {_BASE_CTES}\nSELECT Id_geo, code_geo, ville, departement FROM geo_dim"

CANDIDATE_DIMENSION_SQL = f"""WITH {_BASE_CTES},
l AS (SELECT DISTINCT candidat AS label FROM cur),
w AS (SELECT label, list_filter(string_split(label, '_'), lambda x: x <> '') AS words FROM l)
SELECT CAST(row_number() OVER (ORDER BY label) AS BIGINT) AS Id_candidat, label,
       words[len(words)] AS nom,
       CASE WHEN len(words) > 1 THEN array_to_string(words[1:len(words) - 1], ' ') ELSE '' END AS prenom,
       CAST(1 AS BIGINT) AS Id_vote, CAST(row_number() OVER (ORDER BY label) AS BIGINT) AS Id_parti_politique,
       'Parti' AS parti_nom, 'N/A' AS orientation
FROM w"""

_INDICATOR_CTES = f"""{_BASE_CTES},
crime AS (
  SELECT e.code_geo,
         CASE WHEN (SELECT count(indicateur) FROM geo) = 0 THEN 0.0 ELSE m.m END AS tauxSec
  FROM eligible e LEFT JOIN (SELECT code_geo, {R.exact_mean_round_even('taux', 4)} AS m
                             FROM geo WHERE annee = 2017 GROUP BY 1) m USING (code_geo)
),
mar AS ({silver.SILVER_MARRIAGES_SQL}),
marriage AS (
  SELECT e.code_geo, coalesce(CAST(m.nb_mariages AS DOUBLE), 0.0) AS TauxMariage
  FROM eligible e LEFT JOIN mar m ON m.code_dep = substr(e.code_geo, 1, 2)
),
residents AS (SELECT code_geo, max(population) AS r FROM geo WHERE annee = 2017 GROUP BY 1),
dep_pop AS (SELECT substr(code_geo, 1, 2) AS code_dep, sum(max_population) AS p FROM pop GROUP BY 1),
dc AS ({silver.SILVER_DEATHS_BY_COMMUNE_SQL}),
dd AS ({silver.SILVER_DEATHS_BY_DEP_SQL}),
bc AS ({silver.SILVER_BIRTHS_BY_COMMUNE_SQL}),
bd AS ({silver.SILVER_BIRTHS_BY_DEP_SQL}),
deaths AS (
  SELECT e.code_geo,
    CASE WHEN (SELECT count(*) FROM dc) > 0
         THEN CASE WHEN r.r > 0 THEN {R.round_even("1000.0 * coalesce(dc.nb_deces, 0) / r.r", 4)} END
         ELSE {R.round_even(R.ratio("1000.0 * dd.nb_deces", "dp.p"), 4)} END AS TauxDec
  FROM eligible e LEFT JOIN residents r USING (code_geo) LEFT JOIN dc USING (code_geo)
  LEFT JOIN dd ON dd.code_dep = substr(e.code_geo, 1, 2) LEFT JOIN dep_pop dp ON dp.code_dep = substr(e.code_geo, 1, 2)
),
births AS (
  SELECT e.code_geo,
    CASE WHEN (SELECT count(*) FROM bc) > 0
         THEN CASE WHEN r.r > 0 THEN {R.round_even("1000.0 * coalesce(bc.nb_naissances, 0) / r.r", 4)} END
         ELSE {R.round_even(R.ratio("1000.0 * bd.nb_naissances", "dp.p"), 4)} END AS tauxNatalite
  FROM eligible e LEFT JOIN residents r USING (code_geo) LEFT JOIN bc USING (code_geo)
  LEFT JOIN bd ON bd.code_dep = substr(e.code_geo, 1, 2) LEFT JOIN dep_pop dp ON dp.code_dep = substr(e.code_geo, 1, 2)
),
ud AS ({silver.SILVER_UNEMPLOYMENT_DEP_SQL}),
us AS ({silver.SILVER_UNEMPLOYMENT_SURVEY_SQL}),
unemployment AS (
  SELECT e.code_geo,
    CASE WHEN (SELECT count(*) FROM ud) > 0 THEN u.taux_chomage ELSE (SELECT avg(taux_chomage) FROM us) END
      AS tauxChomage
  FROM eligible e LEFT JOIN ud u ON u.code_dep = substr(e.code_geo, 1, 2)
),
income AS ({silver.SILVER_INCOME_SQL}),
education AS ({silver.SILVER_EDUCATION_SQL}),
popc AS ({silver.SILVER_POPULATION_COMMUNE_SQL}),
stat AS (
  SELECT g.Id_geo AS Id_stat, g.code_geo, u.tauxChomage, b.tauxNatalite, d.TauxDec, m.TauxMariage, c.tauxSec,
         i.med_niveau_vie, i.taux_pauvrette, ed.part_sans_diplome, ed.part_bac_plus, p.pop_commune
  FROM geo_dim g LEFT JOIN unemployment u USING (code_geo) LEFT JOIN births b USING (code_geo)
  LEFT JOIN deaths d USING (code_geo) LEFT JOIN marriage m USING (code_geo) LEFT JOIN crime c USING (code_geo)
  LEFT JOIN income i USING (code_geo) LEFT JOIN education ed USING (code_geo) LEFT JOIN popc p USING (code_geo)
)"""

COMMUNE_CRIME_INDEX_SQL = f"WITH {_INDICATOR_CTES}\nSELECT code_geo, tauxSec FROM crime"
COMMUNE_MARRIAGE_COUNT_SQL = f"WITH {_INDICATOR_CTES}\nSELECT code_geo, TauxMariage FROM marriage"
COMMUNE_DEATH_RATE_SQL = f"WITH {_INDICATOR_CTES}\nSELECT code_geo, TauxDec FROM deaths"
COMMUNE_BIRTH_RATE_SQL = f"WITH {_INDICATOR_CTES}\nSELECT code_geo, tauxNatalite FROM births"
COMMUNE_UNEMPLOYMENT_SQL = f"WITH {_INDICATOR_CTES}\nSELECT code_geo, tauxChomage FROM unemployment"
STAT_TABLE_SQL = f"WITH {_INDICATOR_CTES}\nSELECT * FROM stat"

VOTE_BRIDGES_SQL = f"""WITH {_INDICATOR_CTES}
SELECT g.Id_geo, CAST(1 AS BIGINT) AS Id_vote, CAST(1 AS BIGINT) AS Id_DateDuVote,
       '{TIME_ZONE}' AS fuseauxHoraire, CAST(s.Id_stat AS BIGINT) AS Id_stat
FROM geo_dim g LEFT JOIN stat s USING (code_geo)"""

RESULTAT_FACT_SQL = f"""WITH {_BASE_CTES},
cands AS (SELECT label, CAST(row_number() OVER (ORDER BY label) AS BIGINT) AS Id_candidat
          FROM (SELECT DISTINCT candidat AS label FROM cur)),
rows AS (SELECT DISTINCT result_id, code_geo FROM cur WHERE code_geo IN (SELECT code_geo FROM eligible))
SELECT r.result_id, g.Id_geo, c.Id_candidat, CAST(coalesce(v.voix, 0) AS BIGINT) AS nb_voix
FROM rows r CROSS JOIN cands c JOIN geo_dim g USING (code_geo)
LEFT JOIN cur v ON v.result_id = r.result_id AND v.candidat = c.label"""

CURRENT_VOTE_SHARES_SQL = f"""WITH {_BASE_CTES}
SELECT result_id, code_geo, candidat, part_voix FROM shares"""

_WINNER_CTES = f"""{_BASE_CTES},
winner AS (
  SELECT code_geo, candidat, {R.round_even('100.0 * part_voix', 2)} AS score_max FROM first_shares
  WHERE part_voix IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_geo ORDER BY part_voix DESC, candidat) = 1
)"""

COMMUNE_WINNER_SQL = f"WITH {_WINNER_CTES}\nSELECT code_geo, candidat, score_max FROM winner"

WINNER_TALLY_SQL = f"""WITH {_WINNER_CTES}
SELECT candidat, CAST(count(*) AS BIGINT) AS communes FROM winner GROUP BY candidat"""

LOW_VARIANCE_TARGETS_SQL = f"""WITH {_BASE_CTES}
SELECT candidat, CAST(count(part_voix) AS BIGINT) AS n, stddev_samp(part_voix) AS sd,
       coalesce(stddev_samp(part_voix) < 0.02, FALSE) AS low_variance
FROM first_shares GROUP BY candidat"""

_PAST_CTES = f"""{_BASE_CTES},
past_raw AS ({silver.SILVER_ELECTIONS_PAST_SQL}),
past AS (
  SELECT election, result_id, code_geo, candidat, voix,
         {R.round_even(R.ratio('voix', 'sum(voix) OVER (PARTITION BY election, result_id)'), 6)} AS part_voix,
         sum(voix) OVER (PARTITION BY election, result_id) AS row_total
  FROM past_raw WHERE code_geo IN (SELECT code_geo FROM eligible)
),
kept AS (SELECT * FROM past WHERE row_total > 0),
top AS (
  SELECT election, candidat, CAST(sum(voix) AS BIGINT) AS total_voix,
         CAST(row_number() OVER (PARTITION BY election ORDER BY sum(voix) DESC, candidat) AS INTEGER) AS rank
  FROM kept GROUP BY election, candidat
  QUALIFY rank <= {TOP_PAST_CANDIDATES}
)"""

PAST_ELECTION_TOP_CANDIDATES_SQL = f"WITH {_PAST_CTES}\nSELECT election, candidat, total_voix, rank FROM top"

PAST_VOTE_SHARES_SQL = f"""WITH {_PAST_CTES}
SELECT election, code_geo, candidat,
       round_even(sum(round_even(part_voix * 1e6, 0)) / count(*), 0) / 1e6 AS part_voix
FROM kept JOIN top USING (election, candidat) WHERE part_voix IS NOT NULL
GROUP BY election, code_geo, candidat"""
