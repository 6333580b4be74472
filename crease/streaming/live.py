"""Running innings scores and batting tallies from the league's live feeds.

Matches, deliveries, extras and dismissals each arrive as Parquet files in a
landing folder of their own, in any order.  Structured Streaming reads them as
one stream of events per match, so a micro-batch touches only new rows, and a
match, an extra or a wicket that comes after its delivery still counts.

State is kept per match with ``applyInPandasWithState``: the current version of
every delivery (a correction with a later ``loaded_at`` replaces the stored
version, an exact repeat changes nothing) and the distinct extras and
dismissals.  Each micro-batch emits the fresh totals of the matches it touched;
a match stays silent until its own row has arrived.

Results go to an append-only change log (``batch_id`` per micro-batch);
:func:`read_latest` returns the newest row per key.  Progress and state live
in the checkpoint folder, so a stopped job resumes where it left off without
counting any delivery twice, and a retried micro-batch rewrites identical
rows under the same ``batch_id``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from crease.sources.schemas import NO_BALLS, RETIRED_HURT, SCHEMAS, WIDES

# The per-match state functions below are shipped to executors by value, so
# executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a match keeps of each feed's rows, after the place of the delivery.
PLACE = ["innings_no", "over_id", "ball_id"]
KEPT = {
    "matches": [],
    "ball_by_ball": [*PLACE, "loaded_at", "team_batting", "team_bowling", "striker", "runs_scored"],
    "extra_runs": [*PLACE, "extra_type_id", "extra_runs"],
    "wicket_taken": [*PLACE, "player_out", "kind_out"],
}
STATE_SCHEMA = "match string"

INNINGS_SCHEMA = ("match_id long, innings_no int, team_batting long, team_bowling long, bat_runs long, "
                  "extras long, total long, wickets long, legal_balls long")
TALLY_SCHEMA = "match_id long, striker long, runs long, balls long"


def read_feeds(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> dict[str, DataFrame]:
    """The four live feeds, each from the Parquet files that arrive under ``<landing>/<table>``.

    The folders must exist when a job starts; they may be empty.
    """
    return {name: (spark.readStream.schema(SCHEMAS[name])
                   .option("maxFilesPerTrigger", files_per_trigger)
                   .option("recursiveFileLookup", "true")
                   .parquet(f"{landing}/{name}"))
            for name in KEPT}


def _events(feeds: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """The named feeds as one stream ``(match_id, feed, row)``, each row a JSON list of its kept values."""
    def as_number(column: str):
        return F.unix_micros(column) if column == "loaded_at" else F.col(column).cast("long")

    parts = [feeds[name].filter("match_id IS NOT NULL").select(
        "match_id", F.lit(name).alias("feed"),
        F.to_json(F.array(*map(as_number, KEPT[name])).cast("array<bigint>")).alias("row")) for name in names]
    return reduce(DataFrame.unionByName, parts)


def _place(row: list) -> str:
    """The place of a delivery as JSON text; plain formatting is much faster than the encoder."""
    innings, over, ball = row[:3]
    return json.dumps(row[:3]) if None in (innings, over, ball) else f"[{innings}, {over}, {ball}]"


def _updated(state, batches: Iterator[pd.DataFrame]) -> dict:
    """The stored match with new events merged in.

    ``ball_by_ball`` maps the place of a delivery to its newest version; extras
    and dismissals are kept as distinct rows.
    """
    if state.exists:
        match = json.loads(state.get[0])
    else:
        match = {"matches": False, "ball_by_ball": {}, "extra_runs": [], "wicket_taken": [], "reported": []}
    for batch in batches:
        # one call reads all rows of the batch
        for feed, row in zip(batch["feed"], json.loads(f"[{','.join(batch['row'])}]")):
            if feed == "matches":
                match["matches"] = True
            elif feed == "ball_by_ball":
                place = _place(row)
                known = match["ball_by_ball"].get(place)
                if known is None or row[3] >= known[3]:
                    match["ball_by_ball"][place] = row
            elif row not in match[feed]:
                match[feed].append(row)
    return match


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Whole numbers and nulls as they are; converting each small frame would take longer than filling it."""
    return pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")], dtype=object)


def _innings_scores(key, batches, state):
    match = _updated(state, batches)
    state.update((json.dumps(match),))
    if not match["matches"]:
        return
    balls = match["ball_by_ball"]
    extras = [x for x in match["extra_runs"] if _place(x) in balls]
    wickets = [w for w in match["wicket_taken"] if _place(w) in balls]
    illegal = {_place(x) for x in extras if x[3] in (WIDES, NO_BALLS)}
    rows = []
    for innings in sorted({b[0] for b in balls.values()}):
        own = {place: b for place, b in balls.items() if b[0] == innings}
        bat_runs = sum(b[7] or 0 for b in own.values())
        extra = sum(x[4] or 0 for x in extras if x[0] == innings)
        rows.append((*key, innings,
                     min((b[4] for b in own.values() if b[4] is not None), default=None),
                     min((b[5] for b in own.values() if b[5] is not None), default=None),
                     bat_runs, extra, bat_runs + extra,
                     sum(w[0] == innings and w[4] not in (None, RETIRED_HURT) for w in wickets),
                     len(own.keys() - illegal)))
    yield _frame(rows, INNINGS_SCHEMA)


def _batting_tally(key, batches, state):
    match = _updated(state, batches)
    if match["matches"]:
        # A correction can move a delivery to another striker; a striker left
        # with no delivery is reported with zero balls so the change log forgets it.
        tally = {striker: [0, 0] for striker in match["reported"]}
        for ball in match["ball_by_ball"].values():
            runs_balls = tally.setdefault(ball[6], [0, 0])
            runs_balls[0] += ball[7] or 0
            runs_balls[1] += 1
        match["reported"] = [striker for striker, (_, balls) in tally.items() if balls]
        yield _frame([(*key, striker, *counts) for striker, counts in tally.items()], TALLY_SCHEMA)
    state.update((json.dumps(match),))


def _start(updates: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    return (updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(**trigger)
            .start())


def live_innings_scores(feeds: dict[str, DataFrame], sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the running-score job: one row per (match, innings), refreshed as any of the feeds brings news."""
    updates = _events(feeds, list(KEPT)).groupBy("match_id").applyInPandasWithState(
        _innings_scores, INNINGS_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return _start(updates, sink, checkpoint, trigger or {"processingTime": "10 seconds"})


def live_batting_tally(feeds: dict[str, DataFrame], sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the running tally job: runs and balls per (match, striker)."""
    updates = _events(feeds, ["matches", "ball_by_ball"]).groupBy("match_id").applyInPandasWithState(
        _batting_tally, TALLY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return _start(updates, sink, checkpoint, trigger or {"processingTime": "10 seconds"})


def read_latest(spark: SparkSession, sink: str, key: list[str], schema: str) -> DataFrame:
    """The newest row per ``key`` in a change log written by these jobs."""
    log = spark.read.schema(schema + ", batch_id long").parquet(sink)
    newest = Window.partitionBy(*key)
    latest = (log.withColumn("newest", F.max("batch_id").over(newest))
              .filter(F.col("batch_id") == F.col("newest"))
              .drop("batch_id", "newest").dropDuplicates(key))
    return latest


def read_innings_scores(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["match_id", "innings_no"], INNINGS_SCHEMA)


def read_batting_tally(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["match_id", "striker"], TALLY_SCHEMA).filter(F.col("balls") > 0)
