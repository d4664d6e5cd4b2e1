"""Vote-share regression with MLlib tree ensembles, and their evaluation.

Each fit is a distributed MLlib fit over the training table (one row per commune).
Metrics are one aggregate over the predictions. Models and metrics are stored under
a shared model folder: the session setting ``spark.scrutin.model.dir`` if given, else a
``models`` folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.operators.relational import attach_scalar, dense_id
from scrutin.plans import features as feat
from scrutin.plans import gold
from scrutin.plans.silver import ELECTION_YEAR, PAST_ELECTIONS
from scrutin.session import checkpoint_dir, cut_lineage, files_state
from scrutin.sources.tables import WithPast, read_if_present

SEED = 42
# Training rows held by one task of a boosting fit.
ROWS_PER_TASK = 10_000
# Candidates whose models grow side by side. A fit is a chain of short jobs that leaves most cores idle.
FITS_AT_ONCE = 12
TOLERANCES = (0.01, 0.02, 0.03)

# Model presets (trees, depth, leaf size, learning rate) of the vote-share regressors.
PRESETS = {
    "gb": ("gbt", dict(maxIter=180, maxDepth=6, minInstancesPerNode=4, stepSize=0.08)),
    "light": ("gbt", dict(maxIter=100, maxDepth=5, stepSize=0.1)),
    # Deep trees: MLlib caps depth at 30.
    "rf": ("rf", dict(numTrees=200, minInstancesPerNode=5, featureSubsetStrategy="sqrt", maxDepth=30)),
}

# Tuning grid: trees x depth x learning rate x leaf minimum, in this nesting order.
GRID_TREES = (120, 150, 180)
GRID_DEPTH = (4, 5, 6)
GRID_RATE = (0.06, 0.08, 0.1)
GRID_LEAF = (3, 4, 5)

METRICS_SCHEMA = "model string, n_train bigint, n_test bigint, MAE double, RMSE double, R2 double, " \
                 "acc_1pt double, acc_2pt double, acc_3pt double"


def model_root(spark: SparkSession) -> str:
    path = spark.conf.get("spark.scrutin.model.dir", None)
    return path or os.path.join(checkpoint_dir(spark), "models")


def make_regressor(kind: str, seed: int = SEED, **params):
    if kind == "gbt":
        return GBTRegressor(featuresCol="features", labelCol="target", seed=seed, maxBins=64, **params)
    if kind == "rf":
        return RandomForestRegressor(featuresCol="features", labelCol="target", seed=seed, maxBins=64, **params)
    raise ValueError(f"unknown regressor kind {kind!r}")


def make_pipeline(features, preset: str = "gb", **override) -> Pipeline:
    kind, params = PRESETS[preset]
    params = {**params, **override}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, make_regressor(kind, **params)])


def fit_pipeline(train: DataFrame, features, preset: str = "gb", **override) -> PipelineModel:
    """Fit a preset on the columns ``features`` of the training rows.

    Boosting runs about a thousand short jobs one after another. Each costs more with every task,
    so the rows lie in no more partitions than they fill.
    """
    if PRESETS[preset][0] == "gbt":
        train = train.coalesce(max(1, -(-train.count() // ROWS_PER_TASK)))
    return make_pipeline(features, preset, **override).fit(train)


def regression_metrics(pred: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: n, MAE, RMSE, R2 (1 - MSE / population variance of the label), accuracy at tolerances."""
    err = F.col(prediction) - F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(label))).alias("R2"),
    ]
    for i, t in enumerate(TOLERANCES, start=1):
        # A small slack absorbs binary rounding of differences such as 0.215 - 0.2.
        aggs.append(F.avg((F.abs(err) <= F.lit(t + 1e-12)).cast("double")).alias(f"acc_{i}pt"))
    return pred.agg(*aggs)


@dataclass
class FitResult:
    model: PipelineModel
    features: list
    train: DataFrame
    test: DataFrame
    predictions: DataFrame
    metrics: DataFrame  # one row, METRICS_SCHEMA
    columns: list = None  # positional input columns, in the order of ``features``


def split_training(tt: feat.TrainingTable, seed: int = SEED):
    s = cut_lineage(feat.assign_split(tt.df, seed=seed))
    return s.where(~F.col("is_test")).drop("is_test"), s.where(F.col("is_test")).drop("is_test")


def fit_and_score(tt: feat.TrainingTable, preset: str = "gb", name: str | None = None,
                  features=None, seed: int = SEED, parts=None, **override) -> FitResult:
    """Split, fit on the training rows and score the test rows.

    ``features`` selects a subset of ``tt.features`` by display name (all by default); ``parts``
    are the training and test rows if they are split already.
    """
    chosen = list(features or tt.features)
    by_name = dict(zip(tt.features, tt.columns))
    parts = parts or split_training(tt, seed)
    model = fit_pipeline(parts[0], [by_name[f] for f in chosen], preset, **override)
    return score(model, tt, chosen, name or preset, parts)


def score(model: PipelineModel, tt: feat.TrainingTable, chosen: list, name: str, parts) -> FitResult:
    """Predictions and metrics of a fitted model on the test part of ``parts`` (training, test)."""
    by_name = dict(zip(tt.features, tt.columns))
    train, test = parts
    pred = model.transform(test).select("code_geo", "target", "prediction")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    m = attach_scalar(regression_metrics(pred), n_train).select(
        F.lit(name).alias("model"), F.col("n_train").cast("long"), F.col("n").cast("long").alias("n_test"),
        "MAE", "RMSE", "R2", "acc_1pt", "acc_2pt", "acc_3pt")
    return FitResult(model, chosen, train, test, pred, m, [by_name[f] for f in chosen])


def _data_name(spark: SparkSession, root: str) -> str:
    """Names the files a model was fitted on, so that other or changed data never meets it."""
    return json.dumps([root.rstrip("/"), *map(str, files_state(spark, root))])


def save_fit(spark: SparkSession, root: str, fit: FitResult, target: str, name: str, year: int = ELECTION_YEAR) -> str:
    """Store a new version of the model, with its metrics, feature list, target and the data it was fitted on."""
    base = os.path.join(model_root(spark), str(year), target, name, f"{time.time_ns():020d}")
    fit.model.write().save(os.path.join(base, "model"))
    fit.metrics.select(F.lit(year).alias("election_year"), F.lit(target).alias("target"),
                       F.struct("MAE", "RMSE", "R2", "acc_1pt", "acc_2pt", "acc_3pt").alias("metrics")) \
        .coalesce(1).write.json(os.path.join(base, "metrics"))
    # Written last: a version without it is incomplete and never loaded.
    spec = spark.createDataFrame([(json.dumps(fit.features), target, year, _data_name(spark, root))], SPEC_SCHEMA)
    spec.coalesce(1).write.json(os.path.join(base, "spec"))
    return base


SPEC_SCHEMA = "features string, target string, election_year int, data string"


def load_fit(spark: SparkSession, root: str, target: str, name: str, year: int = ELECTION_YEAR):
    """The newest saved model fitted on the files in ``root`` and its features, or None."""
    versions = os.path.join(model_root(spark), str(year), target, name)
    specs = read_if_present(lambda: spark.read.schema(SPEC_SCHEMA).json(os.path.join(versions, "*", "spec")))
    if specs is None:
        return None
    path = F.col("_metadata.file_path")
    fitted = specs.select("features", "data", F.element_at(F.split(path, "/"), -3).alias("version"))
    newest = fitted.where(F.col("data") == _data_name(spark, root)).orderBy(F.desc("version")).first()
    if newest is None:
        return None
    return PipelineModel.load(os.path.join(versions, newest["version"], "model")), json.loads(newest["features"])


def _train_preset(spark, root, preset, name, target=feat.DEFAULT_TARGET) -> FitResult:
    fit = fit_and_score(feat.build_training_table(spark, root, target), preset, name)
    save_fit(spark, root, fit, target, name)
    return fit


def saved_boosting(spark: SparkSession, root: str, target: str = feat.DEFAULT_TARGET) -> FitResult:
    """The boosting model fitted on this data: the saved one, scored again, or a new fit."""
    saved = load_fit(spark, root, target, "boosting")
    if saved is None:
        return _train_preset(spark, root, "gb", "boosting", target)
    tt = feat.build_training_table(spark, root, target)
    model, chosen = saved
    return score(model, tt, chosen, "boosting", split_training(tt))


def boosting_regression(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (180 trees, depth 6, leaf >= 4, rate 0.08): test metrics."""
    return _train_preset(spark, root, "gb", "boosting").metrics


def forest_regression(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (200 trees, leaf >= 5, sqrt features per split, deep trees): test metrics."""
    return _train_preset(spark, root, "rf", "forest").metrics


def light_boosting_regression(spark: SparkSession, root: str) -> DataFrame:
    """Lighter boosting preset (100 trees, depth 5, rate 0.1): test metrics."""
    return _train_preset(spark, root, "light", "light_boosting").metrics


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Test rows' actual and predicted target with the shared axis range."""
    p = saved_boosting(spark, root).predictions
    rng = p.agg(F.least(F.min("target"), F.min("prediction")).alias("lo"),
                F.greatest(F.max("target"), F.max("prediction")).alias("hi"))
    return attach_scalar(p, rng).select(
        "code_geo", F.col("target").alias("actual"), F.col("prediction").alias("predicted"), "lo", "hi")


def importances(fit: FitResult) -> DataFrame:
    """Feature importances of a fitted pipeline as rows (feature, importance)."""
    imp = fit.model.stages[-1].featureImportances.toArray().tolist()
    spark = fit.train.sparkSession
    return spark.createDataFrame(list(zip(fit.features, [float(x) for x in imp])),
                                 "feature string, importance double")


def top_features(imp: DataFrame, k: int = 15) -> DataFrame:
    # One row per feature: a bounded list, ranked in one window.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return imp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def feature_importance_top(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The fifteen most important features of the boosting model."""
    return top_features(importances(saved_boosting(spark, root)), k)


def top_n_feature_refit(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Refit on the N most important features (only when 0 < N < feature count)."""
    tt = feat.build_training_table(spark, root)
    first = saved_boosting(spark, root)
    if not 0 < n < len(tt.features):
        return first.metrics.withColumn("n_features", F.lit(len(tt.features)))
    best = [r["feature"] for r in top_features(importances(first), n).collect()]
    ordered = [f for f in tt.features if f in best]
    refit = fit_and_score(tt, "gb", "boosting_top_n", features=ordered)
    return refit.metrics.withColumn("n_features", F.lit(n))


def contiguous_folds(df: DataFrame, k: int = 5, key: str = "code_geo") -> DataFrame:
    """Add ``fold`` (0..k-1): rows in key order cut into k consecutive folds, larger first."""
    ranked = dense_id(df, key, "_rank")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    r = F.col("_rank") - 1
    base = F.floor(F.col("_n") / k)
    extra = F.col("_n") - base * k
    big = extra * (base + 1)
    fold = F.when(r < big, F.floor(r / (base + 1))).otherwise(extra + F.floor((r - big) / base))
    return attach_scalar(ranked, n).withColumn("fold", fold.cast("int")).drop("_rank", "_n")


def block_cross_validation(spark: SparkSession, root: str, k: int = 5, parallelism: int = 5) -> DataFrame:
    """Five contiguous folds in commune-code order; each scored by a boosting fit on the others."""
    tt = feat.build_training_table(spark, root, report=False)
    data = cut_lineage(contiguous_folds(tt.df, k))

    def run(f):
        train, test = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        if test.isEmpty() or train.isEmpty():
            return (f, test.count(), None, None)  # nothing to fit or to score
        model = fit_pipeline(train, tt.columns)
        m = regression_metrics(model.transform(test)).first()
        return (f, int(m["n"]), m["R2"], m["MAE"])

    # The k fits are independent Spark jobs; they run concurrently.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, range(k)))
    return spark.createDataFrame(rows, "fold int, n bigint, R2 double, MAE double")


def grid_settings():
    """The tuning grid in its order: trees, then depth, then rate, then leaf minimum."""
    return [(t, d, r, leaf) for t in GRID_TREES for d in GRID_DEPTH for r in GRID_RATE for leaf in GRID_LEAF]


def grid_fold_errors(train: DataFrame, columns, k: int = 5, parallelism: int = 8) -> dict:
    """Mean fold MAE of every grid setting, from one boosting fit per (depth, rate, leaf, fold).

    Without subsampling, boosting iteration m depends only on the trees before it (each tree
    has its own seed derived from the model seed and m), so the first 120 or 150 trees of a
    180-tree fit are the 120- or 150-tree model. ``evaluateEachIteration`` with absolute loss
    gives the held-out MAE after every tree, so one fit scores all tree counts of a setting,
    and the fits run concurrently as independent Spark jobs.
    """
    data = VectorAssembler(inputCols=list(columns), outputCol="features").transform(train)
    data = cut_lineage(data.select("code_geo", "target", "features", "fold"))
    max_trees = max(GRID_TREES)
    jobs = [(d, r, leaf, f) for d in GRID_DEPTH for r in GRID_RATE for leaf in GRID_LEAF for f in range(k)]

    def run(job):
        d, r, leaf, f = job
        fit_rows, held = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        model = make_regressor("gbt", maxIter=max_trees, maxDepth=d, stepSize=r, minInstancesPerNode=leaf).fit(
            fit_rows)
        return job, model.evaluateEachIteration(held, "absolute")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        curves = dict(pool.map(run, jobs))
    return {(t, d, r, leaf): sum(curves[(d, r, leaf, f)][t - 1] for f in range(k)) / k
            for (t, d, r, leaf) in grid_settings()}


def boosting_grid_search(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Tune boosting over the grid by five-fold MAE on training rows, refit, and test."""
    tt = feat.build_training_table(spark, root, report=False)
    train, test = split_training(tt)
    train = contiguous_folds(train, 5)
    errors = grid_fold_errors(train, tt.columns, 5, parallelism)
    order = grid_settings()
    best = min(range(len(order)), key=lambda i: (errors[order[i]], i))
    trees, depth, rate, leaf = order[best]
    fit = fit_and_score(tt, "gb", "boosting_tuned", maxIter=trees, maxDepth=depth, stepSize=rate,
                        minInstancesPerNode=leaf)
    return fit.metrics.select(
        "*", F.lit(trees).cast("int").alias("trees"), F.lit(depth).cast("int").alias("depth"),
        F.lit(float(rate)).alias("rate"), F.lit(leaf).cast("int").alias("min_leaf"))


def in_other_year(feature: str, years: int) -> str:
    """The feature that plays the same part ``years`` later: a share in the election as long before its own target."""
    found = re.fullmatch(r"(part_voix_.*_)(\d{4})(_[a-z]+)", feature)
    return feature if found is None else f"{found[1]}{int(found[2]) + years}{found[3]}"


def score_other_year(model: PipelineModel, features: list, tt: feat.TrainingTable, years: int) -> DataFrame | None:
    """n, R2 and MAE of a saved model on the training table of an election ``years`` later (earlier if negative).

    Features are matched by the part they play: shares of the previous presidential election stay
    that, whatever its year. A label that did not stand then has no votes. None when the table
    has no rows, no shares of earlier elections, or lacks another feature.
    """
    by_name = dict(zip(tt.features, tt.columns))
    wanted = [(f, in_other_year(f, years)) for f in features]
    shares = {g for f, g in wanted if f != g}
    if any(f == g and f not in by_name for f, g in wanted) or (shares and not shares & set(by_name)) or tt.df.isEmpty():
        return None
    rows = tt.df.select("target", *[(F.col(by_name[g]) if g in by_name else F.lit(0.0)).alias(c) for (_, g), c in
                                    zip(wanted, feat.feature_columns(len(wanted)))])
    return regression_metrics(model.transform(rows)).select(F.col("n").cast("long"), "R2", "MAE")


def holdout_year_evaluation(spark: SparkSession, root: str, holdout_year: int = 2012,
                            target: str = feat.DEFAULT_TARGET) -> DataFrame:
    """Score the saved boosting model on the feature rows built for another election year.

    Years before the current tables come from the ``past_`` tables. Skipped (no row) when the
    year's results, statistics or earlier elections are missing.
    """
    years = holdout_year - ELECTION_YEAR
    past = [f"{int(e[:4]) + years}{e[4:]}" for e in PAST_ELECTIONS]
    tt = feat.build_training_table(spark, WithPast(root), target, holdout_year, past_elections=past, report=False, bloc_election=past[0])
    if tt.df.isEmpty():
        return spark.createDataFrame([], "n bigint, R2 double, MAE double")
    fit = saved_boosting(spark, root, target)
    scores = score_other_year(fit.model, fit.features, tt, years)
    return spark.createDataFrame([], "n bigint, R2 double, MAE double") if scores is None else scores


def per_candidate_models(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                         parallelism: int = FITS_AT_ONCE) -> DataFrame:
    """One boosting model per current candidate, and the plain means of their metrics.

    A candidate whose communes leave no rows to fit or to test on keeps a row with null metrics.
    """
    labels = [r["label"] for r in gold.candidate_dimension(spark, root, year).select("label").orderBy("label").collect()]

    def run(label):
        tt = feat.build_training_table(spark, root, label, year, report=False)
        parts = split_training(tt)
        if any(part.isEmpty() for part in parts):
            return (year, label, *[None] * 6)
        fit = fit_and_score(tt, "gb", "boosting", parts=parts)
        save_fit(spark, root, fit, label, "boosting", year)
        m = fit.metrics.first()
        return (year, label, m["MAE"], m["RMSE"], m["R2"], m["acc_1pt"], m["acc_2pt"], m["acc_3pt"])

    # Independent fits (one per label, a bounded list) run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, labels))
    schema = T.StructType([T.StructField("election_year", T.IntegerType()), T.StructField("candidat", T.StringType())]
                          + [T.StructField(c, T.DoubleType()) for c in
                             ("MAE", "RMSE", "R2", "acc_1pt", "acc_2pt", "acc_3pt")])
    per = spark.createDataFrame(rows, schema)
    summary = per.groupBy("election_year").agg(*[F.avg(c).alias(c) for c in
                                                 ("MAE", "RMSE", "R2", "acc_1pt", "acc_2pt", "acc_3pt")])
    summary = summary.select("election_year", F.lit("ALL").alias("candidat"),
                             "MAE", "RMSE", "R2", "acc_1pt", "acc_2pt", "acc_3pt")
    return per.unionByName(summary)


def predicted_shares(spark: SparkSession, root: str, year: int = ELECTION_YEAR,
                     min_population: int = gold.MIN_POPULATION, parallelism: int = FITS_AT_ONCE, **override) -> tuple[DataFrame, DataFrame]:
    """Every candidate's predicted share in every commune of the training table, and those communes.

    All candidates share the communes, features and test communes of the default target's training
    table; no current share is among the features. One model per candidate learns from the
    communes outside the test set in which the candidate has a share, and is saved. Returns
    (code_geo, candidat, prediction) and (code_geo, is_test).
    """
    tt = feat.build_training_table(spark, root, year=year, min_population=min_population, report=False)
    communes = cut_lineage(feat.assign_split(tt.df.drop("target")))
    shares = gold.first_row_shares(spark, root, year, min_population).where(F.col("part_voix").isNotNull())
    labels = [r["label"] for r in gold.candidate_dimension(spark, root, year).select("label").orderBy("label").collect()]

    def run(label: str) -> DataFrame | None:
        known = communes.join(shares.where(F.col("candidat") == label).select("code_geo", F.col("part_voix").alias("target")), "code_geo")
        known = cut_lineage(known)
        train, test = known.where(~F.col("is_test")), known.where("is_test")
        if train.isEmpty():
            return None
        model = fit_pipeline(train, tt.columns, **override)
        save_fit(spark, root, score(model, tt, tt.features, "shared_split", (train, test)), label, "shared_split", year)
        return cut_lineage(model.transform(communes).select("code_geo", F.lit(label).alias("candidat"), "prediction"))

    # Independent fits (one per label, a bounded list) run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = [p for p in pool.map(run, labels) if p is not None]
    none = spark.createDataFrame([], "code_geo string, candidat string, prediction double")
    return reduce(DataFrame.unionByName, found, none), communes.select("code_geo", "is_test")


def predicted_commune_winners(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The candidate with the highest predicted share in each commune, beside the actual winner."""
    shares, communes = predicted_shares(spark, root, **settings)
    best = shares.groupBy("code_geo").agg(F.min(F.struct((-F.col("prediction")).alias("lost"), "candidat")).alias("best"))
    actual = gold.commune_winner(spark, root).select("code_geo", F.col("candidat").alias("actual_leader"))
    out = communes.join(best, "code_geo", "left").join(actual, "code_geo", "left")
    return out.select("code_geo", F.col("best.candidat").alias("predicted_leader"), (-F.col("best.lost")).alias("predicted_share"),
                      "actual_leader", (F.col("best.candidat") == F.col("actual_leader")).alias("hit"), "is_test")


METRICS_FILE_SCHEMA = ("election_year int, target string, metrics struct<MAE:double, RMSE:double, R2:double, "
                       "acc_1pt:double, acc_2pt:double, acc_3pt:double>")


def scan_metrics(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Every saved metrics file under the model folder, one row per (year, target, model).

    Files that do not parse leave null fields and are skipped; when a (year, target, model)
    has several files, the last path in name order wins.
    """
    root = folder or model_root(spark)
    m = spark.read.schema(METRICS_FILE_SCHEMA).json(os.path.join(root, "*", "*", "*", "*", "metrics"))
    m = m.withColumn("_path", F.col("_metadata.file_path")).where(F.col("target").isNotNull())
    m = m.withColumn("model", F.element_at(F.split("_path", "/"), -4))
    latest = m.groupBy("election_year", "target", "model").agg(F.max_by("metrics", "_path").alias("metrics"))
    return latest.select("election_year", "target", "model", "metrics.*")
