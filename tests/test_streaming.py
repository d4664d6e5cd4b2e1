"""The feed as a stream: batches of any size, a stop and a restart give the batch result."""

from __future__ import annotations

import os
import re
import tempfile

from compare import same_rows
from tests.conftest import sf_dir
from scrutin.plans import feed


def write_in_publication_order(spark, src: str, dest: str, parts: int) -> list:
    """Split the feed into ``parts`` files by publication time, earliest first."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # One ordered window over the small test feed: it only stages test input.
    df = feed.read_feed(spark, src).withColumn(
        "_q", F.ntile(parts).over(Window.orderBy("published_at", "result_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(dest, f"stage-{i:03d}")
        df.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def arrive(paths, folder):
    """Move written part files into the watched folder under feed file names."""
    for i, p in enumerate(paths):
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(folder, f"poll_results-{os.path.basename(p)}-{i}.parquet"))


def test_batch_upsert_is_idempotent(spark):
    src = sf_dir("0.01")
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "stations")
    first = feed.upsert_latest(spark, src, table).toPandas()
    again = feed.upsert_latest(spark, src, table).toPandas()
    want = feed.results_latest(spark, src).select(*first.columns).toPandas()
    same_rows(first, want)
    same_rows(again, want)
