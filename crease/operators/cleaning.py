"""Cleaning the raw feeds: current versions, repeats and quarantines.

Each function returns a :class:`Cleaned` pair of lazy DataFrames, the rows
kept and the rows set aside with every column (plus a reason where several
checks apply).  Writing them is the caller's choice (see
:mod:`crease.sources.store`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.relations import flag_in
from crease.sources.schemas import DELIVERY_KEY, SCHEMAS
from crease.sources.tables import LeagueTables

DELIVERY_COLUMNS = SCHEMAS["ball_by_ball"].fieldNames()
MATCH_COLUMNS = SCHEMAS["matches"].fieldNames()


@dataclass(frozen=True)
class Cleaned:
    """Rows that passed, and rows quarantined."""

    clean: DataFrame
    quarantine: DataFrame


def latest_per_delivery(rows: DataFrame) -> DataFrame:
    """One row per delivery key: the version with the greatest ``loaded_at``.

    Rows with equal key and ``loaded_at`` are identical, so exact repeats
    collapse too, and every ``max_by`` picks its value from the same newest
    row (a NULL there stays NULL).  The per-column buffers are fixed-width,
    so Spark runs this as a hash aggregate whose partial step reduces each
    task's repeats before the shuffle by delivery key.
    """
    others = [c for c in DELIVERY_COLUMNS if c not in DELIVERY_KEY and c != "loaded_at"]
    newest = rows.groupBy(*DELIVERY_KEY).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in others], F.max("loaded_at").alias("loaded_at"))
    return newest.select(*DELIVERY_COLUMNS)


def by_match(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned by ``match_id``; ``LeagueTables.match_partitions`` keeps each task's share small.

    The cleaned feed, extras and dismissals are all laid out this way, so the
    known-match filter, the per-delivery dedupe, the joins on the delivery key
    and per-match aggregations downstream run inside the partition of their
    match, and each feed moves across the network once.  (For the joins this
    needs ``spark.sql.requireAllClusterKeysForCoPartition=false``, which
    :func:`crease.session.build_session` sets; otherwise Spark re-shuffles on
    the full key and the result is the same.)  A match holds a few hundred
    deliveries, so no partition runs hot even for the team in a fifth of all
    matches.
    """
    return rows.repartition(partitions, "match_id") if partitions else rows.repartition("match_id")


def known_matches(matches: DataFrame) -> DataFrame:
    return matches.select("match_id").distinct()


def delivery_versions(t: LeagueTables) -> DataFrame:
    """The stored cleaned feed if the bundle carries one, else every version of every delivery as loaded."""
    return (t.ball_by_ball if t.current_deliveries is None else t.current_deliveries).select(*DELIVERY_COLUMNS)


def clean_deliveries(t: LeagueTables) -> Cleaned:
    """Current row per delivery among deliveries of known matches; orphans quarantined.

    When the bundle already carries a stored cleaned feed
    (``t.current_deliveries``), that table is returned as the kept rows.
    """
    known = known_matches(t.matches)
    orphans = t.ball_by_ball.join(known, "match_id", "left_anti")
    if t.current_deliveries is not None:
        return Cleaned(t.current_deliveries.select(*DELIVERY_COLUMNS), orphans)
    kept = latest_per_delivery(by_match(t.ball_by_ball, t.match_partitions).join(known, "match_id", "left_semi"))
    return Cleaned(kept.select(*DELIVERY_COLUMNS), orphans)


def deliveries_with(t: LeagueTables, *feeds: DataFrame) -> DataFrame:
    """Current deliveries of known matches with the columns of other feeds attached (NULL where they have no row).

    All feeds are stacked and grouped by delivery key, which picks the current
    version of a delivery and attaches the rest to it.  So deliveries cross the
    network once, by match, and reports can group by match in place.  Where a
    feed has several rows for a delivery, the greatest value of each column counts.
    """
    deliveries = delivery_versions(t).withColumn("delivered", F.lit(True))
    stacked = by_match(reduce(lambda a, b: a.unionByName(b.dropna(subset=DELIVERY_KEY), allowMissingColumns=True),
                              feeds, deliveries), t.match_partitions)
    if t.current_deliveries is None:
        # Ids are distinct; Spark would repeat a semi join for each of the stacked feeds.
        stacked = stacked.join(known_matches(t.matches), "match_id")
    attached = [c for feed in feeds for c in feed.columns if c not in DELIVERY_KEY]
    return stacked.groupBy(*DELIVERY_KEY).agg(
        *(F.max_by(c, "loaded_at").alias(c) for c in ("team_batting", "team_bowling", "striker", "bowler", "runs_scored")),
        *(F.max(c).alias(c) for c in (*attached, "delivered"))).filter("delivered").drop("delivered")


def merge_deliveries(target: DataFrame, batch: DataFrame, matches: DataFrame) -> Cleaned:
    """Merge a batch of delivery rows into a clean deliveries table, newest version winning.

    New keys are inserted; a stored row is replaced only by a batch row with
    a greater ``loaded_at``.  Batch rows of unknown matches are quarantined.
    Merging the same batch again changes nothing.

    Only the batch is grouped by delivery key.  Its newest rows meet the
    stored table (one row per key) in an inner join on the key, which Spark
    may broadcast from either side; the keys found in both are split into
    those the batch replaces and those where the stored row stays.  When
    adaptive execution measures the batch as small, the stored table is
    scanned but never shuffled; a large batch takes shuffled joins with the
    same result.
    """
    known = known_matches(matches)
    arriving = batch.select(*DELIVERY_COLUMNS)
    newest = latest_per_delivery(arriving.join(known, "match_id", "left_semi"))
    stored = target.select(*DELIVERY_COLUMNS)
    both = (stored.select(*DELIVERY_KEY, F.col("loaded_at").alias("stored_at"))
            .join(newest.select(*DELIVERY_KEY, F.col("loaded_at").alias("batch_at")), DELIVERY_KEY))
    # Every key found in both lands in exactly one of the two sets, even if a
    # time were missing (a timed row beats an untimed one).
    batch_at, stored_at = F.col("batch_at"), F.col("stored_at")
    newer = F.coalesce(batch_at > stored_at, stored_at.isNull() & batch_at.isNotNull())
    replaced = both.filter(newer).select(*DELIVERY_KEY)
    stays = both.filter(~newer).select(*DELIVERY_KEY)
    winners = newest.join(stays, DELIVERY_KEY, "left_anti")
    kept = stored.join(replaced, DELIVERY_KEY, "left_anti")
    return Cleaned(kept.unionByName(winners), arriving.join(known, "match_id", "left_anti"))


def clean_matches(t: LeagueTables) -> Cleaned:
    """Match rows collapsed to one per match_id and validated.

    A match passes when its venue and both teams exist, the toss winner is
    one of the two teams, and the winner is NULL or one of them.  Failing
    matches are quarantined with the first failed check as ``reason``
    (venue, team, toss, winner).
    """
    rows = t.matches.dropDuplicates()
    rows = flag_in(rows, "venue_id", t.venue, "venue_id", "venue_ok")
    rows = flag_in(rows, "team_1", t.team, "team_id", "team_1_ok")
    rows = flag_in(rows, "team_2", t.team, "team_id", "team_2_ok")
    sides = [F.col("team_1"), F.col("team_2")]
    toss_ok = F.col("toss_winner").isin(*sides)
    winner_ok = F.col("match_winner").isNull() | F.col("match_winner").isin(*sides)
    reason = (F.when(~F.col("venue_ok"), "venue")
              .when(~(F.col("team_1_ok") & F.col("team_2_ok")), "team")
              .when(~F.coalesce(toss_ok, F.lit(False)), "toss")
              .when(~F.coalesce(winner_ok, F.lit(False)), "winner"))
    checked = rows.withColumn("reason", reason)
    return Cleaned(checked.filter(F.col("reason").isNull()).select(*MATCH_COLUMNS),
                   checked.filter(F.col("reason").isNotNull()).select(*MATCH_COLUMNS, "reason"))


def _clean_on_delivery(t: LeagueTables, name: str) -> Cleaned:
    """Both feeds are dealt out by the whole delivery key, so the join moves neither of them again."""
    distinct_rows = t.table(name).repartition(t.match_partitions, *DELIVERY_KEY).distinct()
    keys = t.ball_by_ball.select(*DELIVERY_KEY).repartition(t.match_partitions, *DELIVERY_KEY)
    return Cleaned(distinct_rows.join(keys, DELIVERY_KEY, "left_semi"),
                   distinct_rows.join(keys, DELIVERY_KEY, "left_anti"))


def clean_extra_runs(t: LeagueTables) -> Cleaned:
    """Distinct extras rows whose delivery key exists in ``ball_by_ball``; others quarantined."""
    return _clean_on_delivery(t, "extra_runs")


def clean_wickets(t: LeagueTables) -> Cleaned:
    """Distinct dismissal rows whose delivery key exists in ``ball_by_ball``; others quarantined."""
    return _clean_on_delivery(t, "wicket_taken")


def distinct_extras(t: LeagueTables) -> DataFrame:
    """Extras with repeats collapsed, for joins to clean deliveries.

    Joining to clean deliveries on the delivery key already drops extras of
    unknown deliveries, so this skips the separate existence check (and its
    shuffle of the raw delivery feed) that :func:`clean_extra_runs` makes.
    Laid out by match like the cleaned feed, so the join does not move it again.
    """
    return by_match(t.extra_runs, t.match_partitions).distinct()


def distinct_wickets(t: LeagueTables) -> DataFrame:
    """Dismissal rows with repeats collapsed, for joins to clean deliveries (laid out by match)."""
    return by_match(t.wicket_taken, t.match_partitions).distinct()


KEY_MATCH = ("x.match_id = b.match_id AND x.innings_no = b.innings_no "
             "AND x.over_id = b.over_id AND x.ball_id = b.ball_id")

# DuckDB statements of the kept rows.
CLEAN_DELIVERIES_SQL = """
SELECT match_id, innings_no, over_id, ball_id, team_batting, team_bowling, striker, bowler, runs_scored, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, innings_no, over_id, ball_id ORDER BY loaded_at DESC) AS rn
      FROM ball_by_ball WHERE match_id IN (SELECT match_id FROM matches))
WHERE rn = 1
"""

CLEAN_MATCHES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM matches)
WHERE venue_id IN (SELECT venue_id FROM venue)
  AND team_1 IN (SELECT team_id FROM team) AND team_2 IN (SELECT team_id FROM team)
  AND toss_winner IN (team_1, team_2)
  AND (match_winner IS NULL OR match_winner IN (team_1, team_2))
"""

CLEAN_EXTRA_RUNS_SQL = f"""
SELECT DISTINCT * FROM extra_runs x
WHERE EXISTS (SELECT 1 FROM ball_by_ball b WHERE {KEY_MATCH})
"""

CLEAN_WICKETS_SQL = CLEAN_EXTRA_RUNS_SQL.replace("extra_runs", "wicket_taken")
