"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection over them.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from scrutin.session import build_session

TABLES = ["poll_results", "civil_events", "survey_answers", "local_indicators", "stat_cube",
          "income_stats", "constituency_map", "series_catalog", "series_values", "commune_shapes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scrutin-test-")
    s = build_session("local[8]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.scrutin.model.dir": os.path.join(scratch, "models"),
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="scrutin-out-")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}', file_row_number = true)")
    return con
