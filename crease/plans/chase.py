"""The chasing side's chance of winning after every over, learned from other matches.

A situation is described by the runs still needed, the overs bowled and the
wickets lost.  There are some ten thousand situations however many matches the
archive holds, so matches are first counted by situation, and a logistic curve
is fitted on these counts.  Matches are dealt into folds, and each fold is
judged by the curve of the other folds: no match's own course or result reaches
its probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.relations import unique_matches
from crease.plans.scorecards import scored_deliveries
from crease.sources.tables import LeagueTables

MOST_RUNS, OVERS, WICKETS = 300, 20, 10


def chase_situations(t: LeagueTables) -> DataFrame:
    """Per match and over of the second innings: runs needed, legal balls and wickets so far, and ``won``.

    ``won`` tells whether the chasing side won; it is null unless the winner is
    one of the two batting sides.
    """
    overs = scored_deliveries(t).filter(F.col("innings_no").isin(1, 2)).groupBy("match_id", "innings_no", "over_id").agg(
        F.min("team_batting").alias("team"), F.sum(F.col("bat_runs") + F.col("extras")).alias("runs"),
        F.sum("wickets").alias("wickets"), F.count_if(~F.col("illegal")).alias("balls"))
    match = Window.partitionBy("match_id")
    first, second = F.col("innings_no") == 1, F.col("innings_no") == 2
    so_far = Window.partitionBy("match_id", "innings_no").orderBy("over_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = overs.select(
        "match_id", "innings_no", "over_id",
        F.sum(F.when(first, F.col("runs"))).over(match).alias("target"),
        F.min(F.when(first, F.col("team"))).over(match).alias("defending"),
        F.min(F.when(second, F.col("team"))).over(match).alias("chasing"),
        *(F.sum(c).over(so_far).cast("long").alias(c) for c in ("runs", "balls", "wickets")))
    decided = (F.col("defending") != F.col("chasing")) & F.col("match_winner").isin(F.col("defending"), F.col("chasing"))
    return (rows.filter(second & F.col("target").isNotNull())
            .join(unique_matches(t).select("match_id", "match_winner"), "match_id")
            .select("match_id", "over_id", (F.col("target") + 1 - F.col("runs")).cast("long").alias("runs_needed"),
                    F.col("balls").alias("legal_balls"), "wickets",
                    F.when(decided, F.col("match_winner") == F.col("chasing")).alias("won")))


def _features() -> Column:
    """What the curve weighs, all of about one in size."""
    needed = F.greatest(F.lit(0), F.least(F.col("runs_needed"), F.lit(MOST_RUNS)))
    overs = F.least(F.floor(F.col("legal_balls") / 6), F.lit(OVERS))
    wickets = F.least(F.col("wickets"), F.lit(WICKETS)) / WICKETS
    rate = F.least(needed / (OVERS + 1 - overs) / 10, F.lit(4.0))
    return F.array(*(x.cast("double") for x in (
        F.lit(1), needed / 100, overs / OVERS, wickets, rate, rate * wickets, wickets * wickets, rate * rate,
        (F.col("runs_needed") <= 0).cast("int"))))


def fit_curve(features: np.ndarray, won: np.ndarray, played: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve for situations with ``won`` of ``played`` cases, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (won - played * chance) - penalty * weights
        bend = (features * (played * chance * (1 - chance))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def in_play_win_probability(t: LeagueTables, folds: int = 5) -> DataFrame:
    """``win_probability`` of the chasing side after each over of :func:`chase_situations`.

    Matches without a winner among the two sides are judged but teach nothing.
    Without any decided match in the other folds the chance is one half.
    """
    rows = chase_situations(t).withColumns({
        "features": _features(), "fold": F.pmod(F.xxhash64("match_id"), F.lit(folds)).cast("int")})
    # one row per fold and situation, a number that does not grow with the archive
    counts = rows.filter("won IS NOT NULL").groupBy("fold", "features").agg(
        F.count_if("won").alias("won"), F.count("*").alias("played")).toPandas()
    curves = []
    for fold in range(folds):
        others = counts[counts["fold"] != fold]
        features = np.stack(others["features"].to_numpy()) if len(others) else np.zeros((0, 9))
        curves.append(fit_curve(features, others["won"].to_numpy(float), others["played"].to_numpy(float)))
    curve = F.element_at(F.array(*(F.array(*map(F.lit, c.tolist())) for c in curves)), F.col("fold") + 1)
    total = F.aggregate(F.zip_with("features", curve, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return rows.select("match_id", "over_id", "runs_needed", "legal_balls", "wickets",
                       (1 / (1 + F.exp(-total))).alias("win_probability"))
