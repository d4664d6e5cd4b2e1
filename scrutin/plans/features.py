"""Feature rows per commune for modelling and mining.

The feature view is one row per eligible commune (a bounded dimension: the number
of communes does not grow with the feed). Past-election shares become columns only
for a bounded list of labels (the top fifteen of each past election).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.functions.codes import department_prefix
from scrutin.operators.relational import attach_scalar, dense_id
from scrutin.plans import gold, silver
from scrutin.plans.silver import ELECTION_YEAR
from scrutin.session import shared

log = logging.getLogger(__name__)

INDICATORS = ["tauxChomage", "tauxNatalite", "TauxDec", "TauxMariage", "tauxSec",
              "med_niveau_vie", "taux_pauvrette", "part_sans_diplome", "part_bac_plus"]
DEFAULT_TARGET = "VALMORIN"
BLOC_ELECTION = "2012_presidentielle"
EPSILON = 1e-6


@dataclass(frozen=True)
class Blocs:
    """Candidate labels that make up the political blocs (parameters, not data)."""
    right: tuple = ("VALMORIN", "ESTRAD_")
    left: tuple = ("KERVALEC", "OSTERMAN")
    centre: tuple = ("DUMONTIER",)


def commune_features(spark: SparkSession, root: str, target: str = DEFAULT_TARGET,
                     year: int = ELECTION_YEAR, min_population: int = gold.MIN_POPULATION) -> DataFrame:
    """Numeric feature row per commune: indicators, constituency, region, department population, target."""
    return shared(spark, ("commune_features", root, target, year, min_population),
                  lambda: with_target(spark, root, commune_statistics(spark, root, year, min_population), target, year, min_population))


def with_target(spark: SparkSession, root: str, communes: DataFrame, target: str, year: int, min_population: int) -> DataFrame:
    """Add ``target``: the label's share in each commune's first current row."""
    shares = gold.first_row_shares(spark, root, year, min_population).where(F.col("candidat") == target)
    return communes.join(shares.select("code_geo", F.col("part_voix").alias("target")), "code_geo", "left")


def commune_statistics(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                       min_population: int = gold.MIN_POPULATION) -> DataFrame:
    """The commune features without a target: the same for every candidate, so built once."""
    return shared(spark, ("commune_statistics", root, year, min_population),
                  lambda: _build_commune_statistics(spark, root, year, min_population))


def _build_commune_statistics(spark, root, year, min_population):
    stat = gold.stat_table(spark, root, year, min_population)
    circo = silver.silver_constituencies(spark, root)
    pop_dep = silver.silver_population_dep(spark, root, year)
    out = (stat.select("code_geo", *INDICATORS)
           .join(circo, "code_geo", "left")
           .withColumn("code_dep", department_prefix("code_geo"))
           .join(pop_dep, "code_dep", "left"))
    return out.select("code_geo", *INDICATORS, "circo", "REG", "pop_dep")


def bloc_features(spark: SparkSession, root: str, blocs: Blocs = Blocs(),
                  election: str = BLOC_ELECTION, year: int = ELECTION_YEAR,
                  min_population: int = gold.MIN_POPULATION) -> DataFrame:
    """Right, left and centre blocs and two ratios from the shares of an earlier presidential election."""
    shares = gold.past_vote_shares(spark, root, [election], year=year, min_population=min_population).where(F.col("election") == election)
    labels = sorted(set(blocs.right) | set(blocs.left) | set(blocs.centre))
    wide = shares.groupBy("code_geo").agg(*[
        F.max(F.when(F.col("candidat") == lab, F.col("part_voix"))).alias(f"_s_{i}")
        for i, lab in enumerate(labels)])
    col = {lab: F.col(f"_s_{i}") for i, lab in enumerate(labels)}

    def total(names):
        return sum((F.coalesce(col[n], F.lit(0.0)) for n in names), F.lit(0.0))

    r1, r2 = blocs.right[0], blocs.right[1]
    r2_safe = F.when(F.coalesce(col[r2], F.lit(0.0)) == 0, F.lit(EPSILON)).otherwise(col[r2])
    return wide.select(
        "code_geo",
        total(blocs.right).alias("bloc_droite"),
        total(blocs.left).alias("bloc_gauche"),
        total(blocs.centre).alias("bloc_centre"),
        (total(blocs.left) / (total(blocs.right) + F.lit(EPSILON))).alias("ratio_gauche_droite"),
        F.when(col[r1].isNotNull(), col[r1] / r2_safe).alias("ratio_r1_r2"),
    )


BLOC_COLUMNS = ["bloc_droite", "bloc_gauche", "bloc_centre", "ratio_gauche_droite", "ratio_r1_r2"]


@dataclass
class TrainingTable:
    """Model input and the report of what was dropped.

    Feature names can differ only by case (labels keep their case) while Spark resolves
    column names case-insensitively, so ``df`` holds positional columns ``columns[i]``
    and ``features[i]`` is the display name of column i.
    """
    df: DataFrame                       # code_geo, target, one double column per feature
    features: list
    dropped_rows: int = 0
    all_missing: list = field(default_factory=list)

    @property
    def n_features(self) -> int:
        return len(self.features)

    @property
    def columns(self) -> list:
        return feature_columns(len(self.features))

    def as_map(self) -> DataFrame:
        m = F.create_map(*[x for f, c in zip(self.features, self.columns) for x in (F.lit(f), F.col(c))])
        return self.df.select("code_geo", "target", m.alias("features"))


def feature_columns(n: int) -> list:
    return [f"_f{i}" for i in range(n)]


def past_feature_name(election: str, label: str) -> str:
    return f"part_voix_{label}_{election}"


def build_training_table(spark: SparkSession, root: str, target: str = DEFAULT_TARGET,
                         year: int = ELECTION_YEAR, min_population: int = gold.MIN_POPULATION,
                         past_elections=silver.PAST_ELECTIONS, report: bool = True,
                         bloc_election: str = BLOC_ELECTION) -> TrainingTable:
    """Leak-free, fully numeric features per commune; rows with any gap are dropped.

    Only elections before ``year`` give features: shares of the target election, or of later
    ones, never do, nor blocs made from them. Past shares are missing as 0. circo and REG
    are cast to numbers, so a non-numeric code drops the row. The list of past-share columns
    is bounded metadata (at most fifteen labels per past election) read on the driver.
    """
    past_elections = [e for e in past_elections if int(e[:4]) < year]
    past = gold.past_vote_shares(spark, root, past_elections, year=year, min_population=min_population) if past_elections else None
    names = [] if past is None else [
        (r["election"], r["candidat"]) for r in
        past.select("election", "candidat").distinct().orderBy("election", "candidat").collect()]
    bloc_columns = BLOC_COLUMNS if int(bloc_election[:4]) < year else []
    features = INDICATORS + ["circo", "REG", "pop_dep"] + bloc_columns + [past_feature_name(e, c) for e, c in names]
    cols = feature_columns(len(features))

    def build():
        df = commune_statistics(spark, root, year, min_population)
        if bloc_columns:
            df = df.join(bloc_features(spark, root, election=bloc_election, year=year, min_population=min_population), "code_geo", "left")
        if names:
            df = df.join(past.groupBy("code_geo").agg(*[
                F.max(F.when((F.col("election") == e) & (F.col("candidat") == c), F.col("part_voix")))
                .alias(f"_p{i}") for i, (e, c) in enumerate(names)]), "code_geo", "left")
        exprs = [F.col(c).cast("double") for c in INDICATORS]
        exprs += [F.trim("circo").try_cast("double"), F.trim("REG").try_cast("double"),
                  F.col("pop_dep").cast("double")]
        exprs += [F.col(c).cast("double") for c in bloc_columns]
        exprs += [F.coalesce(F.col(f"_p{i}"), F.lit(0.0)) for i in range(len(names))]
        return df.select("code_geo", *[e.alias(c) for e, c in zip(exprs, cols)])

    # The features are the same for every target, so models of many candidates build them once.
    key = (year, min_population, tuple(past_elections), tuple(names), bloc_election)
    rows = shared(spark, ("training_features", root, *key), build)
    df = shared(spark, ("training_rows", root, target, *key), lambda: with_target(
        spark, root, rows, target, year, min_population).select("code_geo", F.col("target").cast("double").alias("target"), *cols))
    kept = df.dropna(subset=["target", *cols])
    tt = TrainingTable(kept, features)
    if report:
        # Bounded report: one row of counts over the feature view.
        stats = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in cols]).first()
        tt.all_missing = [f for f, c in zip(features, cols) if stats[c] == 0]
        tt.dropped_rows = int(stats["_n"]) - kept.count()
        if tt.all_missing:
            log.warning("features missing in every row (every row is dropped): %s", tt.all_missing)
        log.info("training table: %d features, %d rows dropped", tt.n_features, tt.dropped_rows)
    return tt


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Model input: one numeric row per commune with the target and a feature map."""
    return build_training_table(spark, root).as_map()


def assign_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2, key: str = "code_geo") -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction * n) rows, chosen by a seeded hash order.

    Rows are ranked by xxhash64(seed, key) with the distributed dense ranking, so the split
    is reproducible for the same seed and rows, and needs no global sort on one task.
    """
    order_key = F.concat(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col(key))), 16, "0"), F.lit("|"), F.col(key))
    ranked = dense_id(df.withColumn("_order", order_key), "_order", "_rank", prefix_len=2)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalar(ranked, n)
    return out.withColumn("is_test", F.col("_rank") <= F.ceil(F.col("_n") * F.lit(test_fraction))).drop(
        "_order", "_rank", "_n")


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the training rows."""
    tt = build_training_table(spark, root, report=False)
    return assign_split(tt.df.select("code_geo")).select("code_geo", "is_test")


def mean_imputation_df(features: DataFrame, columns=INDICATORS + ["target"]) -> DataFrame:
    """Nulls replaced by the column mean over all rows; an all-null column stays null."""
    means = features.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    out = attach_scalar(features, means)
    return out.select("code_geo", *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) for c in columns])


def mean_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Commune features with missing values filled by the column mean."""
    return mean_imputation_df(commune_features(spark, root))


def share_column_names(prefix: str, labels) -> list:
    """Column names for per-label shares; labels equal up to case get a numeric suffix."""
    seen, names = {}, []
    for lab in labels:
        key = lab.lower()
        seen[key] = seen.get(key, 0) + 1
        names.append(f"{prefix}{lab}" if seen[key] == 1 else f"{prefix}{lab}_{seen[key]}")
    return names


def wide_view(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
              min_population: int = gold.MIN_POPULATION, past_elections=silver.PAST_ELECTIONS) -> DataFrame:
    """The feature view in wide form: indicators, then one column per current and past share.

    Shares are pivoted only over bounded, explicit label lists (the current candidates, and
    the top labels of each past election), so the schema never depends on an unbounded
    discovery pass and no commune row is widened by the size of the feed.
    """
    base = commune_features(spark, root, year=year, min_population=min_population).drop("target")
    current = gold.first_row_shares(spark, root, year, min_population)
    labels = [r["label"] for r in gold.candidate_dimension(spark, root, year).orderBy("Id_candidat").collect()]
    cur_names = share_column_names(f"part_voix_{year}_", labels)
    cur = current.groupBy("code_geo").agg(*[
        F.max(F.when(F.col("candidat") == lab, F.col("part_voix"))).alias(n) for lab, n in zip(labels, cur_names)])
    past = gold.past_vote_shares(spark, root, past_elections)
    pairs = [(r["election"], r["candidat"]) for r in
             past.select("election", "candidat").distinct().orderBy("election", "candidat").collect()]
    past_names = share_column_names("part_voix_", [f"{c}_{e}" for e, c in pairs])
    past_w = past.groupBy("code_geo").agg(*[
        F.max(F.when((F.col("election") == e) & (F.col("candidat") == c), F.col("part_voix"))).alias(n)
        for (e, c), n in zip(pairs, past_names)])
    return base.join(cur, "code_geo", "left").join(past_w, "code_geo", "left")
