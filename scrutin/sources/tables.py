"""Declared schemas of the raw input tables and their readers.

Codes are text in every source, so each table has a declared schema and nothing is
inferred. Readers select only the columns a job asks for, so Parquet scans prune
columns and receive pushed-down filters.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

CANDIDATE_SLOT = T.StructType([T.StructField("nom", S), T.StructField("voix", L)])

SCHEMAS: dict[str, T.StructType] = {
    "poll_results": T.StructType([
        T.StructField("result_id", L), T.StructField("election", S),
        T.StructField("code_departement", S), T.StructField("libelle_departement", S),
        T.StructField("code_commune", S), T.StructField("libelle_commune", S),
        T.StructField("bureau", S), T.StructField("inscrits", L), T.StructField("votants", L),
        T.StructField("exprimes", L), T.StructField("candidats", T.ArrayType(CANDIDATE_SLOT)),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "civil_events": T.StructType([
        T.StructField("event_id", L), T.StructField("kind", S), T.StructField("dep_code", S),
        T.StructField("event_year", S), T.StructField("commune_code", S),
        T.StructField("sex", S), T.StructField("age", L),
    ]),
    "survey_answers": T.StructType([
        T.StructField("answer_id", L), T.StructField("source", S), T.StructField("annee", S),
        T.StructField("acteu", S), T.StructField("nfrred", S), T.StructField("enfred", S),
        T.StructField("weight", D),
    ]),
    "local_indicators": T.StructType([
        T.StructField("codgeo_2025", S), T.StructField("annee", I), T.StructField("indicateur", S),
        T.StructField("insee_pop", L), T.StructField("taux_pour_mille", S),
        T.StructField("complement_info_taux", S),
    ]),
    "stat_cube": T.StructType([
        T.StructField("dataset", S), T.StructField("geo", S), T.StructField("geo_object", S),
        T.StructField("time_period", I), T.StructField("ep_measure", S), T.StructField("sex", S),
        T.StructField("educ", S), T.StructField("obs_status", S), T.StructField("obs_value", S),
    ]),
    "income_stats": T.StructType([
        T.StructField("codgeo", S), T.StructField("libgeo", S), T.StructField("med17", S),
        T.StructField("tp6017", S),
    ]),
    "constituency_map": T.StructType([
        T.StructField("commune_resid", S), T.StructField("circo", S), T.StructField("reg", S),
    ]),
    "series_catalog": T.StructType([
        T.StructField("idbank", S), T.StructField("zone_geo", S), T.StructField("frequence", S),
    ]),
    "series_values": T.StructType(
        [T.StructField("libelle", S), T.StructField("idbank", S)]
        + [T.StructField(f"y{y}_t{q}", D) for y in (2016, 2017) for q in (1, 2, 3, 4)]
    ),
    "commune_shapes": T.StructType([
        T.StructField("code", S), T.StructField("nom", S), T.StructField("geometry", S),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


class WithPast(str):
    """A folder of raw tables whose ``past_`` tables are read together with those they extend.

    Jobs for an election before the current one take it as their data folder. Its text differs
    from the plain folder's, so that results shared within a session are kept apart.
    """

    def __new__(cls, root: str):
        return super().__new__(cls, os.path.join(root, "."))


def table_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The files of one raw table: its own, and its past extension where that is asked for and present."""
    files, past = [table_path(root, name)], table_path(root, f"past_{name}")
    if isinstance(root, WithPast) and read_if_present(lambda: spark.read.parquet(past)) is not None:
        files.append(past)
    return files


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one raw table under its declared schema, keeping only ``columns`` if given.

    Columns the file lacks come back null, so an optional column that a publisher
    left out does not break the job.
    """
    schema = SCHEMAS.get(name)
    files = table_files(spark, root, name)
    if schema is None:
        df = spark.read.parquet(*files)
    else:
        df = spark.read.schema(schema).parquet(*files)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_with_order(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read a table with ``_row``, its stored order: file path, then row index within the file.

    Jobs that keep "the first row in stored order" use ``_row`` instead of relying on an
    ordering that a shuffle would lose. The row index comes from Parquet metadata, so the
    order is the same on every read and after any executor loss.
    """
    from pyspark.sql import functions as F

    df = read_table(spark, root, name)
    df = df.withColumn(
        "_row",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("index")),
    )
    if columns is not None:
        df = df.select(*columns, "_row")
    return df


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its path does not exist; any other fault is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in too few splits over the cluster's cores.

    A Parquet file is split by row group, so a feed written as one large row group
    arrives as one task and every per-row step before the first shuffle (keys, labels,
    partial aggregation) would run on one core. When the scan has fewer than half as many
    partitions as the cluster has cores, it is redistributed round-robin (sorted first, so
    a retried task sees the same rows). A scan of many files already has thousands of
    splits and passes through unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < cores:
        return df.repartition(cores)
    return df
