"""The table bundle every analysis takes, and its loader."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from crease.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


# Matches laid out in one partition: some 200,000 deliveries, which take about 100 MB while they are grouped.
MATCHES_PER_PARTITION = 1000


@dataclass(frozen=True)
class LeagueTables:
    """The eleven league tables as lazy DataFrames with declared schemas."""

    team: DataFrame
    season: DataFrame
    venue: DataFrame
    toss_decision: DataFrame
    bowling_style: DataFrame
    player: DataFrame
    matches: DataFrame
    player_match: DataFrame
    ball_by_ball: DataFrame
    extra_runs: DataFrame
    wicket_taken: DataFrame
    # The cleaned delivery feed, when a job has already stored it; reports
    # that need current deliveries then read it instead of re-deriving it.
    current_deliveries: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.matches.sparkSession

    @cached_property
    def match_partitions(self) -> int:
        """How many partitions hold the feeds by match: a task's share stays the same as the archive grows."""
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                   -(-self.matches.count() // MATCHES_PER_PARTITION))

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown league table {name!r}; expected one of {TABLE_NAMES}")
        return getattr(self, name)

    def items(self):
        """(name, DataFrame) for each of the eleven league tables."""
        return ((name, getattr(self, name)) for name in TABLE_NAMES)

    def register(self) -> None:
        """Register every table as a session view under its own name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "LeagueTables":
        """Bundle DataFrames (e.g. catalog tables) after conforming them to the schemas."""
        return cls(**{name: conform(frames[name], name) for name in TABLE_NAMES})


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Parquet writers differ in whether a timestamp is stored as UTC-adjusted;
    # both hold the same wall-clock instant for a UTC session.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, timestamps) and isinstance(declared, timestamps):
        return True
    return found == declared


def check_schema(found: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if not _same_type(by_name[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a DataFrame against a declared schema and keep only the declared columns."""
    check_schema(df.schema, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


# Files whose footers were found right: (table, path, length, modification time).
_CHECKED: set[tuple[str, str, int, int]] = set()


def _data_files(spark: SparkSession, location: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every data file under a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    files = []
    while listed.hasNext():
        f = listed.next()
        if not f.getPath().getName().startswith(("_", ".")):
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return files


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The schema in each file's footer as JSON; NULL where only Spark can open the store."""
    for batch in batches:
        found = []
        for path in batch["path"]:
            try:
                store, inner = fs.FileSystem.from_uri(path if "://" in path else path.replace(":/", ":///", 1))
            except (pa.ArrowInvalid, OSError):
                found.append(None)
                continue
            with store.open_input_file(inner) as f:
                found.append(from_arrow_schema(pq.read_schema(f)).json())
        yield pd.DataFrame({"path": batch["path"], "found": found})


def check_files(spark: SparkSession, location: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every file under ``location`` has the declared columns.

    Only footers are read, and only those of files that are new or changed
    since this process last looked; many of them are read by Spark tasks.
    """
    new = [f for f in _data_files(spark, location) if (name, *f) not in _CHECKED]
    paths = [path for path, _, _ in new]
    if len(paths) > 1:
        rows = (spark.createDataFrame([(p,) for p in paths], "path string")
                .repartition(min(len(paths), 1000)).mapInPandas(_footer_schemas, "path string, found string"))
        by_schema = rows.groupBy("found").agg(F.collect_list("path").alias("paths")).collect()
        for row in by_schema:
            if row.found:
                check_schema(T.StructType.fromJson(json.loads(row.found)), name)
        paths = [p for row in by_schema if not row.found for p in row.paths]
    for path in paths:
        check_schema(spark.read.parquet(path).schema, name)
    _CHECKED.update((name, *f) for f in new)


def read_table(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table's Parquet data with its declared schema.

    With ``validate`` the footers of all files are checked first, so a missing
    column or a changed type in any of them fails the job instead of being
    filled with NULLs.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    if validate:
        check_files(spark, location, name)
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def load_tables(spark: SparkSession, path: str, validate: bool = True) -> LeagueTables:
    """Load the eleven tables from ``path/<table>.parquet``."""
    return LeagueTables(**{name: read_table(spark, path, name, validate) for name in TABLE_NAMES})
