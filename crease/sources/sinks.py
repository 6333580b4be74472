"""Typed result tables and named session views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import new_run_id
from crease.sources.schemas import SCHEMAS, TABLE_NAMES
from crease.sources.store import TableStore
from crease.sources.tables import LeagueTables

VENUE_RECORD_DDL = ("venue_name VARCHAR(100), wins INT DEFAULT 0, losses INT DEFAULT 0")
VENUE_NAME_LIMIT = 100


def save_venue_record(record: DataFrame, store: TableStore, table: str = "venue_record") -> DataFrame:
    """Store a team's venue record in a typed table and return the table's rows.

    The table is new: its name is ``table`` and the run's id, so tables that
    exist stay as they are.  It is declared ``venue_name VARCHAR(100), wins INT DEFAULT 0,
    losses INT DEFAULT 0`` at this run's location.  Names longer than 100
    characters are neither cut nor inserted: they go to a quarantine table.
    """
    spark = store.spark
    location = store.path(table)
    fits = F.length("venue_name") <= VENUE_NAME_LIMIT
    store.write(f"{table}_quarantine", record.filter(~fits))
    named = f"{table}_{new_run_id().replace('-', '_')}".lower()
    spark.sql(f"CREATE TABLE {named} ({VENUE_RECORD_DDL}) USING parquet LOCATION '{location}'")
    (record.filter(fits)
     .select("venue_name", F.col("wins").cast("int"), F.col("losses").cast("int"))
     .write.insertInto(named))
    return spark.table(named).select(F.col("venue_name").cast("string"), "wins", "losses")


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a cached session view unless a view of that name exists.

    Returns one row per view name with the rows the registered view holds
    (an existing view is counted as it is, not replaced).
    """
    for name, df in views.items():
        if not spark.catalog.tableExists(name):
            df.cache().createTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    return reduce(DataFrame.unionByName, counts)


def table_summary(t: LeagueTables) -> DataFrame:
    """One row per league table: its name, declared column count and rows read."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"),
                      "row_count")
              for name, df in t.items()]
    return reduce(DataFrame.unionByName, counts)


# DuckDB statements of what the sinks hold.
SAVE_VENUE_RECORD_SQL = """
SELECT v.venue_name,
       CAST(COUNT(CASE WHEN m.match_winner = 2 THEN 1 END) AS INTEGER) AS wins,
       CAST(COUNT(CASE WHEN m.match_winner IS NOT NULL AND m.match_winner <> 2 THEN 1 END) AS INTEGER) AS losses
FROM matches m JOIN venue v ON v.venue_id = m.venue_id
WHERE (m.team_1 = 2 OR m.team_2 = 2) AND length(v.venue_name) <= 100
GROUP BY v.venue_name
"""

LOAD_LEAGUE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({len(SCHEMAS[name])} AS INTEGER) AS column_count, "
    f"COUNT(*) AS row_count FROM {name}" for name in TABLE_NAMES)

REGISTER_SUMMARIES_SQL = """
SELECT 'batting_summary' AS view_name, COUNT(DISTINCT p.player_name) AS row_count
FROM ball_by_ball b JOIN matches m ON m.match_id = b.match_id JOIN player p ON p.player_id = b.striker
UNION ALL
SELECT 'bowling_summary', COUNT(DISTINCT p.player_name)
FROM ball_by_ball b JOIN matches m ON m.match_id = b.match_id JOIN player p ON p.player_id = b.bowler
"""
