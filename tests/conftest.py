"""Shared fixtures: one local Spark session, data folders and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from crease.session import build_session
from crease.sources.schemas import SCHEMAS, TABLE_NAMES
from crease.sources.tables import LeagueTables, load_tables

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="crease-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = build_session("local[8]", app_name="crease-tests", shuffle_partitions=8,
                            extra_conf={"spark.crease.outputDir": f"{scratch}/out",
                                        "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(spark, data_root) -> LeagueTables:
    return load_tables(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def odd(spark, data_root) -> LeagueTables:
    return load_tables(spark, f"{data_root}/odd")


LOADED = dt.datetime(2013, 4, 1, 12, 0, 0)

# The small league used by the hand-checked tests.  Rows are given in the
# column order of each table's declared schema, minus the trailing columns
# that ``make_tables`` fills in (player_match.team_id, ball_by_ball.loaded_at,
# wicket_taken.kind_out, matches.match_date).
MICRO = {
    "team": [(1, "Alpha"), (2, "Bravo"), (3, "Charlie")],
    "season": [(6, 2013), (7, 2014)],
    "venue": [(1, "North Park"), (2, "South Oval")],
    "toss_decision": [(1, "field"), (2, "bat")],
    "bowling_style": [(1, "pace"), (2, "spin")],
    "player": [(1, "Asha", dt.date(1988, 1, 1), 1, 1), (2, "Bo", dt.date(1988, 1, 2), 2, None),
               (3, "Cy", dt.date(1980, 6, 15), 1, 2), (4, "Bo", None, 2, 1)],
    "matches": [(1, 2, 1, 6, 1, 2, 2, 2), (2, 1, 2, 7, 2, 1, 2, 1), (3, 2, 3, 7, 1, 3, 1, None)],
    "player_match": [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4)],
    "ball_by_ball": [
        (1, 1, 1, 1, 2, 1, 1, 3, 4), (1, 1, 1, 2, 2, 1, 1, 3, 0), (1, 1, 1, 3, 2, 1, 1, 3, 0),
        (1, 1, 2, 1, 2, 1, 2, 4, 6),
        (1, 2, 1, 1, 1, 2, 3, 1, 1), (1, 2, 1, 2, 1, 2, 4, 1, 0), (1, 2, 1, 3, 1, 2, 4, 1, 2),
        (2, 1, 1, 1, 1, 2, 3, 2, 6), (2, 1, 1, 2, 1, 2, 3, 2, 0),
        (2, 2, 1, 1, 2, 1, 1, 3, 0), (2, 2, 1, 2, 2, 1, 2, 3, 0)],
    "extra_runs": [(1, 1, 1, 2, 2, 1), (1, 2, 1, 2, 1, 2)],
    "wicket_taken": [(1, 1, 1, 3, 1), (2, 1, 1, 2, 3), (2, 2, 1, 1, 1), (2, 2, 1, 2, 2)],
}

FILL = {
    "player_match": lambda r: (*r, 1),
    "ball_by_ball": lambda r: (*r, LOADED),
    "wicket_taken": lambda r: (*r, 1),
    "matches": lambda r: (*r, dt.date(2013, 4, r[0])),
}


def make_tables(spark: SparkSession, rows: dict[str, list[tuple]] | None = None,
                **overrides: list[tuple]) -> LeagueTables:
    """A table bundle from Python rows (MICRO by default), with trailing columns filled in."""
    source = dict(rows or MICRO)
    source.update(overrides)
    frames = {}
    for name in TABLE_NAMES:
        fill = FILL.get(name, lambda r: r)
        data = [fill(r) if len(r) < len(SCHEMAS[name]) else r for r in source[name]]
        frames[name] = spark.createDataFrame(data, SCHEMAS[name])
    return LeagueTables(**frames)


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
