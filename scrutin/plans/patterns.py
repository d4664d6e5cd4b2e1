"""Patterns in the votes of all communes: where they cluster on the map, and how voters moved between elections.

Both jobs start from votes per commune and label, so what they hold grows with the number of
communes and the length of the ballot, not with the feed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrutin.operators.neighbours import great_circle, nearest
from scrutin.operators.relational import attach_scalar
from scrutin.plans import results
from scrutin.plans.feed import counted_rows, read_feed
from scrutin.session import cut_lineage
from scrutin.sources.boundaries import COORDINATES, commune_centres

CURRENT_ELECTION = "2017_presidentielle"
LEAST_NATIONAL_SHARE = 0.01
NEIGHBOURS = 8
LEAST_SCORE = 1.96
OTHERS = "(other)"


def commune_shares(spark: SparkSession, root: str, elections) -> DataFrame:
    """(election, code_geo, candidat, voix, all_voix, major) of communes with votes, stored once.

    ``major`` marks labels with at least a hundredth of the national vote: never more than a
    hundred of them.
    """
    feed = read_feed(spark, root, results.SLOT_COLUMNS)
    totals = results.vote_totals(counted_rows(feed, elections, slots=True, carry=["result_id", "slots"]))
    totals = cut_lineage(totals.select("election", "code_geo", "candidat", "voix"))
    national = results.rank_nationally(totals).select(
        "election", "candidat", F.coalesce(F.col("part_voix") >= LEAST_NATIONAL_SHARE, F.lit(False)).alias("major"))
    here = F.sum("voix").over(Window.partitionBy("election", "code_geo"))
    return cut_lineage(totals.withColumn("all_voix", here).where("all_voix > 0").join(national, ["election", "candidat"]))


# ---------------------------------------------------------------------------------------
# Clusters on the map
# ---------------------------------------------------------------------------------------

def share_hotspots(spark: SparkSession, root: str, election: str = CURRENT_ELECTION, neighbours: int = NEIGHBOURS,
                   least_score: float = LEAST_SCORE) -> DataFrame:
    """Communes that, with their nearest neighbours, give a label unusually many (hot) or few (cold) votes.

    The score is the Getis-Ord statistic of a commune and its ``neighbours`` nearest others: how many
    standard deviations the sum of their shares lies from what as many communes picked at random would
    give. Communes without votes or without a boundary take no part. With too few communes for a
    group, and for a label with the same share everywhere, there are no rows.
    """
    votes = commune_shares(spark, root, [election])
    voting = votes.select("code_geo").distinct()
    communes = cut_lineage(commune_centres(spark, root).join(voting, "code_geo", "left_semi").withColumnsRenamed({"code_geo": "id", "centre": "x"}))

    # every commune has a share of every major label, if only 0
    labels = votes.where("major").agg(F.collect_set("candidat").alias("labels"))
    grid = attach_scalar(communes.select(F.col("id").alias("code_geo")), labels).select("code_geo", F.explode("labels").alias("candidat"))
    shares = votes.select("code_geo", "candidat", (F.col("voix") / F.col("all_voix")).alias("part_voix"))
    grid = cut_lineage(grid.join(shares, ["code_geo", "candidat"], "left").fillna(0.0, ["part_voix"]))
    usual = grid.groupBy("candidat").agg(
        F.count(F.lit(1)).alias("n"), F.avg("part_voix").alias("m"), F.stddev_pop("part_voix").alias("s"),
        (F.min("part_voix") < F.max("part_voix")).alias("varies"))

    near = nearest(communes, neighbours, great_circle).select(F.col("id").alias("centre"), F.col("other").alias("code_geo"))
    groups = near.unionByName(communes.select(F.col("id").alias("centre"), F.col("id").alias("code_geo")))
    sums = groups.join(grid, "code_geo").groupBy(F.col("centre").alias("code_geo"), "candidat").agg(F.sum("part_voix").alias("t"))

    n, k = F.col("n"), neighbours + 1
    score = F.when(F.col("varies") & (n > k), (F.col("t") - k * F.col("m")) / (F.col("s") * F.sqrt((n * k - k * k) / (n - 1))))
    scored = grid.join(sums, ["code_geo", "candidat"]).join(usual, "candidat").withColumn("score", score)
    return scored.where(F.abs("score") >= least_score).select(
        "code_geo", "candidat", "part_voix", "score", F.when(F.col("score") > 0, "hot").otherwise("cold").alias("kind"))


# ---------------------------------------------------------------------------------------
# Voters between two elections
# ---------------------------------------------------------------------------------------

def vote_transfers(spark: SparkSession, root: str, pair=results.PRESIDENTIAL_PAIR) -> DataFrame:
    """How each label's voters in the first election of ``pair`` spread over the labels of the second.

    This is an ecological regression: the rates are those that best explain every commune's second
    result from its first, weighted by votes. Spark reduces all communes to sums of products of two
    labels' shares, a table bounded by the ballots; the rates follow from these sums alone. Labels with
    under a hundredth of the national vote are pooled. Without common communes there are no rows.
    """
    before, after = pair
    votes = commune_shares(spark, root, pair).withColumn("candidat", F.when(F.col("major"), F.col("candidat")).otherwise(OTHERS))
    votes = votes.groupBy("election", "code_geo", "all_voix", "candidat").agg(F.sum("voix").alias("voix")).where("voix > 0")

    def ballots(election: str, side: str) -> DataFrame:
        entry = F.struct(F.lit(side).alias("side"), F.col("candidat").alias("label"), (F.col("voix") / F.col("all_voix")).alias("share"))
        return votes.where(F.col("election") == election).groupBy("code_geo", F.col("all_voix").alias(f"{side}_voix")).agg(
            F.sort_array(F.collect_list(entry)).alias(side))

    def products(weight: Column) -> Column:
        return F.flatten(F.transform("x", lambda a: F.transform(F.concat("x", "y"), lambda b: F.struct(
            a["label"].alias("label"), b["side"].alias("side"), b["label"].alias("other"), (weight * a["share"] * b["share"]).alias("product"),
            F.when((b["side"] == "x") & (a["label"] == b["label"]), a["share"] * F.col("x_voix")).alias("voix")))))

    communes = ballots(before, "x").join(ballots(after, "y"), "code_geo")
    squares = F.aggregate("y", F.lit(0.0), lambda total, b: total + b["share"] * b["share"])
    whole = F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit("y").alias("side"), F.lit(None).cast("string").alias("other"),
                             (F.col("y_voix") * squares).alias("product"), F.col("y_voix").cast("double").alias("voix")))
    sums = communes.select(F.inline(F.concat(products(F.col("y_voix")), whole))).groupBy("label", "side", "other").agg(
        F.sum("product").alias("product"), F.sum("voix").alias("voix")).collect()

    schema = "label_2012 string, label_2017 string, rate double, voters double"
    total = [r for r in sums if r["label"] is None]
    if not total:
        return spark.createDataFrame([], schema)
    entries = [r for r in sums if r["label"] is not None]
    old, new = (sorted({r["other"] for r in entries if r["side"] == side}) for side in "xy")
    xx, xy, counts = np.zeros((len(old), len(old))), np.zeros((len(old), len(new))), dict.fromkeys(old, 0.0)
    for r in entries:
        table, columns = (xx, old) if r["side"] == "x" else (xy, new)
        table[old.index(r["label"]), columns.index(r["other"])] = r["product"] / total[0]["voix"]
        counts[r["label"]] += r["voix"] or 0.0
    rates = best_rates(xx, xy, total[0]["product"] / total[0]["voix"])
    return spark.createDataFrame([(a, b, float(rates[i, j]), float(rates[i, j]) * counts[a])
                                  for i, a in enumerate(old) for j, b in enumerate(new)], schema)


def best_rates(xx: np.ndarray, xy: np.ndarray, yy: float, rel: float = 1e-5, least: float = 1e-11, steps: int = 200_000) -> np.ndarray:
    """Rates t >= 0 whose rows sum to 1 and that minimise the mean of |y - x t|², from the means xx, xy and yy of x'x, x'y and |y|².

    Accelerated projected gradient steps. They end once the linear bound on what any other rates could
    still gain is below ``rel`` of the error or ``least``.
    """
    t = ahead = np.full(xy.shape, 1 / xy.shape[1])
    size, speed = max(np.linalg.eigvalsh(xx)[-1], 1e-300), 1.0
    for _ in range(steps):
        slope = xx @ t - xy
        error = yy + np.sum(t * (slope - xy))
        if 2 * np.sum(np.sum(slope * t, axis=1) - slope.min(axis=1)) <= max(rel * error, least):
            break
        moved = onto_simplex(ahead - (xx @ ahead - xy) / size)
        if np.sum((ahead - moved) * (moved - t)) > 0:  # heading uphill: start again from here
            speed = 1.0
        following = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = moved + (speed - 1) / following * (moved - t)
        t, speed = moved, following
    return t


def onto_simplex(rows: np.ndarray) -> np.ndarray:
    """The nearest rows that are nowhere negative and sum to 1."""
    falling = -np.sort(-rows, axis=1)
    excess = (np.cumsum(falling, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    last = np.sum(falling > excess, axis=1) - 1
    return np.maximum(rows - excess[np.arange(len(rows)), last][:, None], 0)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the hot spots, for the test suite
# ---------------------------------------------------------------------------------------

SHARE_HOTSPOTS_SQL = f"""WITH totals AS ({results.COMMUNE_VOTE_TOTALS_SQL}), national AS ({results.NATIONAL_RESULTS_SQL}),
votes AS (
  SELECT code_geo, candidat, voix / sum(voix) OVER (PARTITION BY code_geo) AS share FROM totals WHERE election = '{CURRENT_ELECTION}'
  QUALIFY sum(voix) OVER (PARTITION BY code_geo) > 0
), shapes AS (
  SELECT CASE WHEN length(trim(code)) < 5 THEN lpad(trim(code), 5, '0') ELSE trim(code) END AS code_geo, arg_min(geometry, code) AS geometry
  FROM commune_shapes GROUP BY ALL
), points AS (
  SELECT DISTINCT code_geo, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat FROM (
    SELECT code_geo, unnest(regexp_extract_all(geometry, '{COORDINATES}', 1)) AS lon, unnest(regexp_extract_all(geometry, '{COORDINATES}', 2)) AS lat FROM shapes)
), centres AS (
  SELECT code_geo, radians(avg(lon)) AS lon, radians(avg(lat)) AS lat FROM points WHERE code_geo IN (SELECT code_geo FROM votes) GROUP BY ALL
), members AS (
  SELECT a.code_geo AS centre, b.code_geo FROM centres a, centres b
  QUALIFY row_number() OVER (PARTITION BY a.code_geo ORDER BY a.code_geo <> b.code_geo,
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2, b.code_geo) <= 9
), grid AS (
  SELECT c.code_geo, n.candidat, coalesce(v.share, 0) AS share
  FROM centres c JOIN national n ON n.election = '{CURRENT_ELECTION}' AND n.part_voix >= 0.01 LEFT JOIN votes v ON v.code_geo = c.code_geo AND v.candidat = n.candidat
), usual AS (SELECT candidat, count(*) AS n, avg(share) AS m, stddev_pop(share) AS s FROM grid GROUP BY ALL),
sums AS (SELECT centre AS code_geo, candidat, sum(share) AS t FROM members JOIN grid USING (code_geo) GROUP BY ALL),
scored AS (
  SELECT code_geo, candidat, share AS part_voix, (t - 9 * m) / (s * sqrt((n * 9 - 81) / (n - 1))) AS score
  FROM grid JOIN sums USING (code_geo, candidat) JOIN usual USING (candidat) WHERE n > 9 AND s > 0
)
SELECT *, CASE WHEN score > 0 THEN 'hot' ELSE 'cold' END AS kind FROM scored WHERE abs(score) >= 1.96"""
