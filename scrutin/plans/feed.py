"""The polling-station results feed: keys, corrections, ballot slots and quality.

The feed is the one table that grows with the data. Every job here keeps it long
(one row per station, or per station and candidate) and never widens it to one
column per candidate, so its schema does not depend on the data.

"Counted rows" are the feed after merging corrections: per (election, code_geo,
bureau) only the version with the latest ``published_at`` (then the largest
``result_id``) counts, and exact re-publications count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.functions import reference_sql as R
from scrutin.functions.codes import (
    is_valid_commune,
    normalize_codgeo,
    normalize_department,
    safe_label,
    split_label,
)
from scrutin.operators.relational import latest_by
from scrutin.session import files_state
from scrutin.sources.tables import read_table, spread
from scrutin.sources.versions import add_version, latest_version, output_folder

STATION_KEY = ["election", "code_geo", "bureau"]
# Rows sorted by one task when repeats and corrections are merged; a ballot takes about a kilobyte of memory.
ROWS_PER_TASK = 100_000
FEED_COLUMNS = [
    "result_id", "election", "code_departement", "libelle_departement", "code_commune",
    "libelle_commune", "bureau", "inscrits", "votants", "exprimes", "candidats", "published_at",
]


def read_feed(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The polling-station feed under its declared schema."""
    return read_table(spark, root, "poll_results", columns)


def with_keys(feed: DataFrame) -> DataFrame:
    """Add the normalised commune key ``code_geo`` and its department ``code_dep``."""
    return feed.withColumn(
        "code_geo", normalize_codgeo("code_departement", "code_commune")
    ).withColumn(
        "code_dep",
        F.when(F.col("code_geo") != "", normalize_department("code_departement")),
    )


def spread_feed(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The feed spread over the cores if needed, for jobs that do much with each row where it is read."""
    return spread(read_feed(spark, root, columns))


def labelled_slots(candidats="candidats"):
    """The row's ballot slots as array<struct<slot, candidat, voix>>.

    ``slot`` is the 0-based position in the stored row; ``candidat`` the safe label of
    the name. Slots with a null name are dropped, and a label repeated within the row
    keeps only its first slot. Labels are computed once per slot. Most ballots name everyone
    once and stay as they are; only the others have each slot compared with those before it.
    No shuffle and no Python are involved.
    """
    c = F.col(candidats) if isinstance(candidats, str) else candidats
    tagged = F.transform(
        c, lambda s, i: F.struct(i.alias("slot"), safe_label(s["nom"]).alias("candidat"),
                                 s["voix"].cast("long").alias("voix"))
    )
    named = F.filter(tagged, lambda s: s["candidat"].isNotNull())

    def first_of_each_label(slots):
        labels = slots["candidat"]
        firsts = F.filter(slots, lambda s, i: F.array_position(labels, s["candidat"]) == i + 1)
        return F.when(F.size(F.array_distinct(labels)) == F.size(labels), slots).otherwise(firsts)

    # Handed over as a list of one value, so that the labels are worked out once per row.
    return F.transform(F.array(named), first_of_each_label)[0]


def counted_rows(feed: DataFrame, elections=None, slots: bool = False, carry=None) -> DataFrame:
    """Counted rows of the feed (corrections merged, repeats once), with keys.

    One row per (election, code_geo, bureau), carrying the winning version's columns. With
    ``slots`` the ballot is carried as its labelled slots (see :func:`labelled_slots`)
    instead of ``candidats``: labelling before the aggregate means the aggregate's output
    holds the labels, so later filters and projections read them instead of relabelling.
    ``carry`` names the columns the caller needs besides the key (all by default); the
    aggregate's struct is not pruned by the optimizer, so naming them keeps the shuffle narrow.

    Rows move to their station before anything is sorted or labelled. Few stations have several
    rows, so combining them before the shuffle would sort every ballot twice, in scan tasks as
    large as the files make them; after it, a task holds no more than its share of the stations.
    A larger feed gets more tasks, not larger ones.
    """
    if elections is not None:
        feed = feed.where(F.col("election").isin(*elections))
    keyed = with_keys(feed)
    cols = [c for c in keyed.columns if c not in STATION_KEY and (carry is None or c in carry or c == "candidats" and slots)]
    keyed = keyed.select(*STATION_KEY, *dict.fromkeys([*cols, "published_at", "result_id"]))
    keyed = keyed.repartition(*task_shares(feed), *STATION_KEY)
    if slots:
        keyed = keyed.withColumn("slots", labelled_slots()).drop("candidats")
        cols = [c for c in cols if c != "candidats"] + ["slots"]
    return latest_by(keyed, STATION_KEY, [F.col("published_at"), F.col("result_id")], cols)


def task_shares(rows: DataFrame) -> list[int]:
    """The number of tasks that many rows are merged by; nothing when the session's own number is enough."""
    shares = -(-rows.count() // ROWS_PER_TASK)
    return [shares] if shares > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def slots_long(counted: DataFrame, keep=("result_id", "election", "code_geo", "bureau")) -> DataFrame:
    """One row per (counted row, label): slot, candidat and voix (null kept); needs ``slots``."""
    return counted.select(*keep, F.explode("slots").alias("s")).select(
        *keep, F.col("s.slot").alias("slot"), F.col("s.candidat").alias("candidat"),
        F.col("s.voix").alias("voix"),
    )


# ---------------------------------------------------------------------------------------
# Registered jobs over the feed
# ---------------------------------------------------------------------------------------

_LATEST_COLUMNS = ["result_id", "published_at", "inscrits", "votants", "exprimes"]


def station_results(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with a commune key, as the keyed results table holds them: key, counts and ids seen."""
    feed = with_keys(spread_feed(spark, root, ["election", "code_departement", "code_commune", "bureau",
                                             *_LATEST_COLUMNS]))
    return feed.where(F.col("code_geo") != "").select(
        *STATION_KEY, *_LATEST_COLUMNS, F.array_compact(F.array("result_id")).alias("ids"))


def merge_results(rows: DataFrame) -> DataFrame:
    """One row per station: the latest published version and every id seen (a few per station)."""
    merged = rows.groupBy(*STATION_KEY).agg(
        F.max_by(F.struct(*_LATEST_COLUMNS), F.struct("published_at", "result_id")).alias("_latest"),
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
    return merged.select(*STATION_KEY, "_latest.*", "ids")


def upsert_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Merge the feed in ``root`` into the keyed results table at ``table``; returns the table.

    The merge keeps the latest published version whatever order the feeds come in, so running
    it again, or on the feed split into several runs, gives the same rows.
    """
    rows = station_results(spark, root)
    known = latest_version(spark, table)
    if known is not None:
        rows = rows.unionByName(spark.read.parquet(known))
    merged = spark.read.parquet(add_version(merge_results(rows), table))
    return merged.select(*STATION_KEY, *_LATEST_COLUMNS, F.size("ids").cast("int").alias("versions"))


def results_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest published version of each polling-station result (corrections merged).

    The keyed table belongs to the files in ``root`` as they are now: another run merges into
    it again, and changed files start a new one.
    """
    n_files, modified, length = files_state(spark, root)
    state = f"{n_files}-{int(modified.timestamp() * 1000)}-{length}"
    return upsert_latest(spark, root, os.path.join(output_folder(spark, root), "results_latest", state))


def results_slots_long(spark: SparkSession, root: str) -> DataFrame:
    """Each counted polling row's ballot slots as one row per candidate label.

    Stations without a commune key stay, with an empty ``code_geo``: their votes are real.
    """
    cols = ["result_id", "election", "code_departement", "code_commune", "bureau",
            "candidats", "published_at"]
    c = counted_rows(read_feed(spark, root, cols), slots=True)
    return slots_long(c).select(
        "result_id", "election", "code_geo", "bureau", F.col("slot").cast("int"), "candidat", "voix"
    )


def commune_code_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every raw (department, commune) code pair with its normalised key and validity."""
    f = spread_feed(spark, root, ["code_departement", "code_commune"])
    pairs = f.groupBy("code_departement", "code_commune").agg(F.count(F.lit(1)).alias("rows"))
    key = normalize_codgeo("code_departement", "code_commune")
    return pairs.select(
        "code_departement", "code_commune", key.alias("code_geo"),
        is_valid_commune(key).alias("valid"), "rows",
    )


def candidate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw candidate name with its column label and surname / first-name split."""
    f = spread_feed(spark, root, ["candidats"])
    names = f.select(F.explode("candidats.nom").alias("raw_name")).where(F.col("raw_name").isNotNull())
    counts = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("occurrences"))
    label = safe_label("raw_name")
    nom, prenom = split_label(label)
    return counts.select("raw_name", label.alias("label"), nom.alias("nom_part"),
                         prenom.alias("prenom_part"), "occurrences")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per election: input rows, repeats, superseded corrections, late rows, gaps.

    Repeated rows share their ``result_id``, so a station's repeats are its rows beyond its
    distinct ids. Everything is counted per station first, and only those counts are grouped
    by election.
    """
    feed = spread_feed(spark, root)
    # One row per election: the broadcast is bounded by the number of elections held.
    first = F.broadcast(feed.groupBy(F.col("election").alias("_election")).agg(
        F.min("published_at").alias("_first_pub")))
    rows = with_keys(feed).join(first, F.col("election").eqNullSafe(F.col("_election")), "left")

    def slots_without(field: str):
        return F.coalesce(F.size(F.filter("candidats", lambda s: s[field].isNull())), F.lit(0))

    any_null_count = F.col("inscrits").isNull() | F.col("votants").isNull() | F.col("exprimes").isNull()
    late = F.col("published_at") >= F.col("_first_pub") + F.expr("INTERVAL 24 HOURS")
    stations = rows.groupBy(*STATION_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.struct("result_id"))).alias("_ids"),
        F.count_if(late).alias("late_rows"),
        F.sum(slots_without("nom")).alias("null_names"),
        F.sum(slots_without("voix")).alias("null_voix"),
        F.count_if(any_null_count).alias("null_counts"),
    )
    return stations.groupBy("election").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("_ids")).alias("repeated_rows"),
        F.sum(F.col("_ids") - 1).cast("long").alias("superseded"),
        *[F.sum(c).alias(c) for c in ("late_rows", "null_names", "null_voix", "null_counts")],
    )


# Reasons a feed row is quarantined, in the order they are checked.
QUARANTINE_RULES = [
    ("empty_code_geo", "code_geo = ''"),
    ("no_candidates", "candidats IS NULL OR size(candidats) = 0"),
    ("negative_count", "inscrits < 0 OR votants < 0 OR exprimes < 0"),
    ("votants_above_inscrits", "votants > inscrits"),
    ("exprimes_above_votants", "exprimes > votants"),
]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with normalised keys and a ``reason`` (null when the row is accepted)."""
    keyed = with_keys(feed)
    reason = None
    for name, cond in reversed(QUARANTINE_RULES):
        test = F.coalesce(F.expr(cond), F.lit(False))
        reason = F.when(test, F.lit(name)) if reason is None else F.when(test, F.lit(name)).otherwise(reason)
    return keyed.withColumn("reason", reason)


def accepted_rows(validated: DataFrame) -> DataFrame:
    voix_total = F.aggregate(F.col("candidats"), F.lit(0).cast("long"),
                             lambda a, s: a + F.coalesce(s["voix"], F.lit(0).cast("long")))
    return validated.where(F.col("reason").isNull()).select(
        "result_id", "election", "code_geo", "code_dep",
        F.trim("libelle_commune").alias("libelle_commune"), "bureau",
        "inscrits", "votants", "exprimes",
        F.size("candidats").cast("int").alias("n_slots"), voix_total.alias("voix_total"),
        "published_at",
    )


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def ingest_feed(spark: SparkSession, root: str, accepted: str, quarantine: str) -> dict:
    """Validate the feed and store its accepted rows and its quarantined rows (with reasons).

    Each becomes the newest version of its table; returns the folders they went to.
    """
    v = validate_feed(spread_feed(spark, root))
    return {"accepted": add_version(accepted_rows(v), accepted),
            "quarantine": add_version(quarantined_rows(v), quarantine)}


def results_ingest_validated(spark: SparkSession, root: str) -> DataFrame:
    """Store the feed's accepted and quarantined rows; returns the accepted ones (repeats included)."""
    out = output_folder(spark, root)
    paths = ingest_feed(spark, root, os.path.join(out, "feed", "accepted"), os.path.join(out, "feed", "quarantine"))
    return spark.read.parquet(paths["accepted"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results above, for the test suite
# ---------------------------------------------------------------------------------------


RESULTS_LATEST_SQL = f"""WITH {R.counted_ctes()},
versions AS (SELECT election, code_geo, bureau, count(DISTINCT result_id) AS versions FROM keyed GROUP BY ALL)
SELECT c.election, c.code_geo, c.bureau, c.result_id, c.published_at, c.inscrits, c.votants, c.exprimes,
       CAST(v.versions AS INTEGER) AS versions
FROM counted c JOIN versions v USING (election, code_geo, bureau)
WHERE c.code_geo <> ''"""

RESULTS_SLOTS_LONG_SQL = f"""WITH {R.counted_ctes()},{R.slot_ctes()}
SELECT result_id, election, code_geo, bureau, CAST(slot AS INTEGER) AS slot, candidat, voix FROM slots"""

COMMUNE_CODE_NORMALIZE_SQL = f"""WITH p AS (
  SELECT code_departement, code_commune, count(*) AS rows FROM poll_results GROUP BY ALL
)
SELECT code_departement, code_commune, {R.code_geo()} AS code_geo,
       {R.valid_commune(R.code_geo())} AS valid, CAST(rows AS BIGINT) AS rows
FROM p"""

CANDIDATE_LABELS_SQL = f"""WITH names AS (
  SELECT unnest(candidats).nom AS raw_name FROM poll_results
), c AS (
  SELECT raw_name, count(*) AS occurrences FROM names WHERE raw_name IS NOT NULL GROUP BY ALL
), l AS (
  SELECT raw_name, {R.label('raw_name')} AS label, occurrences FROM c
), w AS (
  SELECT *, list_filter(string_split(label, '_'), lambda x: x <> '') AS words FROM l
)
SELECT raw_name, label, words[len(words)] AS nom_part,
       CASE WHEN len(words) > 1 THEN array_to_string(words[1:len(words) - 1], ' ') ELSE '' END AS prenom_part,
       CAST(occurrences AS BIGINT) AS occurrences
FROM w"""

FEED_QUALITY_REPORT_SQL = f"""WITH {R.counted_ctes()},
base AS (
  SELECT election, count(*) AS rows, min(published_at) AS first_pub,
         sum(len(list_filter(candidats, lambda s: s.nom IS NULL))) AS null_names,
         sum(len(list_filter(candidats, lambda s: s.voix IS NULL))) AS null_voix,
         count(*) FILTER (WHERE inscrits IS NULL OR votants IS NULL OR exprimes IS NULL) AS null_counts
  FROM keyed GROUP BY election
), rep AS (
  SELECT election, sum(n - 1) AS repeated_rows FROM (
    SELECT election, result_id, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY election
), sup AS (
  SELECT k.election, count(DISTINCT k.result_id) AS superseded
  FROM (SELECT DISTINCT election, code_geo, bureau, result_id FROM keyed) k
  JOIN counted c USING (election, code_geo, bureau)
  WHERE k.result_id <> c.result_id GROUP BY k.election
), late AS (
  SELECT k.election, count(*) AS late_rows FROM keyed k JOIN base b USING (election)
  WHERE k.published_at >= b.first_pub + INTERVAL 24 HOUR GROUP BY k.election
)
SELECT election, CAST(rows AS BIGINT) AS rows, CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(superseded, 0) AS BIGINT) AS superseded, CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows,
       CAST(null_names AS BIGINT) AS null_names, CAST(null_voix AS BIGINT) AS null_voix,
       CAST(null_counts AS BIGINT) AS null_counts
FROM base LEFT JOIN rep USING (election) LEFT JOIN sup USING (election) LEFT JOIN late USING (election)"""

RESULTS_INGEST_VALIDATED_SQL = f"""WITH k AS (
  SELECT *, {R.code_geo()} AS code_geo, {R.department('code_departement')} AS dep FROM poll_results
)
SELECT result_id, election, code_geo, dep AS code_dep, trim(libelle_commune) AS libelle_commune, bureau,
       inscrits, votants, exprimes, CAST(len(candidats) AS INTEGER) AS n_slots,
       CAST(coalesce(list_sum(list_transform(candidats, lambda s: coalesce(s.voix, 0))), 0) AS BIGINT) AS voix_total,
       published_at
FROM k
WHERE code_geo <> '' AND len(candidats) > 0
  AND NOT coalesce(inscrits < 0 OR votants < 0 OR exprimes < 0, FALSE)
  AND NOT coalesce(votants > inscrits, FALSE) AND NOT coalesce(exprimes > votants, FALSE)"""
