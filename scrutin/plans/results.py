"""Vote totals, shares, turnout and rankings from the counted rows of the feed.

Votes stay in long form (election, commune, label). The only wide output is none:
callers that want one column per candidate pivot a bounded list of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrutin.functions import reference_sql as R
from scrutin.functions.codes import department_of_key
from scrutin.functions.numeric import round_even, safe_ratio
from scrutin.operators.relational import argmax_label
from scrutin.plans.feed import counted_rows, read_feed, slots_long

SLOT_COLUMNS = ["result_id", "election", "code_departement", "code_commune", "bureau",
                "candidats", "published_at"]
COUNT_COLUMNS = ["result_id", "election", "code_departement", "code_commune", "bureau",
                 "inscrits", "votants", "exprimes", "published_at"]

PRESIDENTIAL_PAIR = ("2012_presidentielle", "2017_presidentielle")
QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def vote_totals(counted: DataFrame) -> DataFrame:
    """(election, code_geo, candidat) -> voix, part_voix, stations over counted rows.

    The first aggregation combines partially inside each task, so a commune holding a
    large share of the feed is reduced before the shuffle. The share's denominator is a
    window over the already-aggregated rows (a few dozen labels per commune).
    """
    long = slots_long(counted.where(F.col("code_geo") != ""))
    per_label = long.groupBy("election", "code_geo", "candidat").agg(
        F.coalesce(F.sum("voix"), F.lit(0)).cast("long").alias("voix"),
        F.count(F.lit(1)).cast("int").alias("stations"),
    )
    total = F.sum("voix").over(Window.partitionBy("election", "code_geo"))
    return per_label.select(
        "election", "code_geo", "candidat", "voix",
        round_even(safe_ratio(F.col("voix"), total), 6).alias("part_voix"), "stations",
    )


def commune_vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each label's votes per commune and election over counted stations, with shares."""
    return vote_totals(counted_rows(read_feed(spark, root, SLOT_COLUMNS), slots=True, carry=["result_id", "slots"]))


def department_vote_shares(spark: SparkSession, root: str) -> DataFrame:
    """Label votes rolled up to departments (97x overseas keep three characters)."""
    t = commune_vote_totals(spark, root).withColumn("code_dep", department_of_key("code_geo"))
    d = t.groupBy("election", "code_dep", "candidat").agg(
        F.sum("voix").cast("long").alias("voix"),
        F.count_if(F.col("voix") > 0).cast("int").alias("communes"),
    )
    total = F.sum("voix").over(Window.partitionBy("election", "code_dep"))
    return d.select("election", "code_dep", "candidat", "voix",
                    round_even(safe_ratio(F.col("voix"), total), 6).alias("part_voix"), "communes")


def national_results(spark: SparkSession, root: str) -> DataFrame:
    """Labels ranked nationally per election by total counted votes."""
    return rank_nationally(commune_vote_totals(spark, root))


def rank_nationally(totals: DataFrame) -> DataFrame:
    """:func:`national_results` from the :func:`vote_totals` of all communes."""
    n = totals.groupBy("election", "candidat").agg(F.sum("voix").cast("long").alias("voix"))
    # One partition per election over one row per label: bounded by the ballot size.
    by_election = Window.partitionBy("election")
    rank = F.row_number().over(by_election.orderBy(F.desc("voix"), F.asc("candidat")))
    return n.select(
        "election", "candidat", "voix",
        round_even(safe_ratio(F.col("voix"), F.sum("voix").over(by_election)), 6).alias("part_voix"),
        rank.cast("int").alias("rank"),
    )


def commune_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Registered, turned-out and valid votes per commune and election, with rates."""
    c = counted_rows(read_feed(spark, root, COUNT_COLUMNS), carry=["inscrits", "votants", "exprimes"]).where(
        F.col("code_geo") != "")
    g = c.groupBy("election", "code_geo").agg(
        F.sum("inscrits").cast("long").alias("inscrits"),
        F.sum("votants").cast("long").alias("votants"),
        F.sum("exprimes").cast("long").alias("exprimes"),
        F.count(F.lit(1)).cast("int").alias("stations"),
    )
    return g.select(
        "election", "code_geo", "inscrits", "votants", "exprimes", "stations",
        round_even(safe_ratio("votants", "inscrits"), 4).alias("turnout"),
        round_even(safe_ratio("exprimes", "votants"), 4).alias("valid_rate"),
    )


def presidential_share_swing(spark: SparkSession, root: str, pair=PRESIDENTIAL_PAIR) -> DataFrame:
    """Each label's commune share in two presidential elections and the swing between them."""
    before, after = pair
    t = vote_totals(counted_rows(
        read_feed(spark, root, SLOT_COLUMNS).where(F.col("election").isin(before, after)), slots=True,
        carry=["result_id", "slots"])).where(F.col("part_voix").isNotNull())
    a = t.where(F.col("election") == before).select("code_geo", "candidat", F.col("part_voix").alias("part_2012"))
    b = t.where(F.col("election") == after).select("code_geo", "candidat", F.col("part_voix").alias("part_2017"))
    return a.join(b, ["code_geo", "candidat"]).select(
        "code_geo", "candidat", "part_2012", "part_2017",
        (F.col("part_2017") - F.col("part_2012")).alias("swing"),
    )


def approx_share_quantiles(spark: SparkSession, root: str, probs=QUANTILE_PROBS,
                           accuracy: int = 10000) -> DataFrame:
    """Quartiles and deciles of commune shares per election and label.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), with
    rank error at most n / ``accuracy``; n is exact.
    """
    t = commune_vote_totals(spark, root).where(F.col("part_voix").isNotNull())
    q = t.groupBy("election", "candidat").agg(
        F.percentile_approx("part_voix", list(probs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(
        "election", "candidat", "n",
        F.posexplode(F.arrays_zip(p_arr.alias("p"), F.col("_q").alias("q"))).alias("_i", "_pq"),
    ).select("election", "candidat", F.col("_pq.p").alias("p"), F.col("_pq.q").alias("q"),
             F.col("n").cast("long"))


def department_winner(spark: SparkSession, root: str) -> DataFrame:
    """Leading label of each department and election, its votes and share; ties to the smallest label."""
    d = department_vote_shares(spark, root)
    lead = argmax_label(d, ["election", "code_dep"], "candidat", "voix")
    return lead.join(d.select("election", "code_dep", "candidat", "part_voix"),
                     ["election", "code_dep", "candidat"]).select(
        "election", "code_dep", "candidat", "voix", "part_voix")


def turnout_swing(spark: SparkSession, root: str, pair=PRESIDENTIAL_PAIR) -> DataFrame:
    """Turnout of each commune in two presidential elections and the change between them."""
    before, after = pair
    t = commune_turnout(spark, root).where(F.col("election").isin(before, after))
    g = t.groupBy("code_geo").agg(
        F.max(F.when(F.col("election") == before, F.col("turnout"))).alias("turnout_2012"),
        F.max(F.when(F.col("election") == after, F.col("turnout"))).alias("turnout_2017"))
    g = g.where(F.col("turnout_2012").isNotNull() & F.col("turnout_2017").isNotNull())
    return g.select("code_geo", "turnout_2012", "turnout_2017",
                    round_even(F.col("turnout_2017") - F.col("turnout_2012"), 4).alias("swing"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results above, for the test suite
# ---------------------------------------------------------------------------------------


_TOTALS_CTE = f"""{R.counted_ctes()},{R.slot_ctes()},
totals AS (
  SELECT election, code_geo, candidat, CAST(coalesce(sum(voix), 0) AS BIGINT) AS voix,
         CAST(count(*) AS INTEGER) AS stations
  FROM slots WHERE code_geo <> '' GROUP BY ALL
),
commune_totals AS (
  SELECT *, {R.round_even(R.ratio('voix', 'sum(voix) OVER (PARTITION BY election, code_geo)'), 6)} AS part_voix
  FROM totals
)"""

COMMUNE_VOTE_TOTALS_SQL = f"""WITH {_TOTALS_CTE}
SELECT election, code_geo, candidat, voix, part_voix, stations FROM commune_totals"""

DEPARTMENT_VOTE_SHARES_SQL = f"""WITH {_TOTALS_CTE},
dep AS (
  SELECT election,
         CASE WHEN length(code_geo) = 6 AND starts_with(code_geo, '97') THEN substr(code_geo, 1, 3)
              ELSE substr(code_geo, 1, 2) END AS code_dep,
         candidat, CAST(sum(voix) AS BIGINT) AS voix, CAST(count(*) FILTER (WHERE voix > 0) AS INTEGER) AS communes
  FROM commune_totals GROUP BY ALL
)
SELECT election, code_dep, candidat, voix,
       {R.round_even(R.ratio('voix', 'sum(voix) OVER (PARTITION BY election, code_dep)'), 6)} AS part_voix, communes
FROM dep"""

NATIONAL_RESULTS_SQL = f"""WITH {_TOTALS_CTE},
nat AS (SELECT election, candidat, CAST(sum(voix) AS BIGINT) AS voix FROM commune_totals GROUP BY ALL)
SELECT election, candidat, voix,
       {R.round_even(R.ratio('voix', 'sum(voix) OVER (PARTITION BY election)'), 6)} AS part_voix,
       CAST(row_number() OVER (PARTITION BY election ORDER BY voix DESC, candidat) AS INTEGER) AS rank
FROM nat"""

COMMUNE_TURNOUT_SQL = f"""WITH {R.counted_ctes()},
g AS (
  SELECT election, code_geo, CAST(sum(inscrits) AS BIGINT) AS inscrits, CAST(sum(votants) AS BIGINT) AS votants,
         CAST(sum(exprimes) AS BIGINT) AS exprimes, CAST(count(*) AS INTEGER) AS stations
  FROM counted WHERE code_geo <> '' GROUP BY ALL
)
SELECT *, {R.round_even(R.ratio('votants', 'inscrits'), 4)} AS turnout,
       {R.round_even(R.ratio('exprimes', 'votants'), 4)} AS valid_rate
FROM g"""

PRESIDENTIAL_SHARE_SWING_SQL = f"""WITH {_TOTALS_CTE}
SELECT a.code_geo, a.candidat, a.part_voix AS part_2012, b.part_voix AS part_2017,
       b.part_voix - a.part_voix AS swing
FROM commune_totals a JOIN commune_totals b USING (code_geo, candidat)
WHERE a.election = '2012_presidentielle' AND b.election = '2017_presidentielle'
  AND a.part_voix IS NOT NULL AND b.part_voix IS NOT NULL"""

DEPARTMENT_WINNER_SQL = f"""WITH d AS ({DEPARTMENT_VOTE_SHARES_SQL})
SELECT election, code_dep, candidat, voix, part_voix FROM d WHERE voix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY election, code_dep ORDER BY voix DESC, candidat) = 1"""

TURNOUT_SWING_SQL = f"""WITH t AS ({COMMUNE_TURNOUT_SQL}),
g AS (
  SELECT code_geo, max(turnout) FILTER (WHERE election = '2012_presidentielle') AS turnout_2012,
         max(turnout) FILTER (WHERE election = '2017_presidentielle') AS turnout_2017
  FROM t GROUP BY code_geo
)
SELECT code_geo, turnout_2012, turnout_2017, {R.round_even('turnout_2017 - turnout_2012', 4)} AS swing
FROM g WHERE turnout_2012 IS NOT NULL AND turnout_2017 IS NOT NULL"""
