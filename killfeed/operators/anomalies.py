"""Anomaly scores for every player-match, beyond the fixed long-range rule.

Each player-match gets kill statistics from the death log (kills, kills beyond
500 m, longest and mean kill distance) and from its match record (damage per
kill). Every statistic is turned into a one-sided robust z-score against all
player-matches, using the median and inter-quartile range from one
``percentile_approx`` pass; the anomaly score sums the "too good" sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.functions.expressions import kill_distance_m, positions_nonzero
from killfeed.schemas import UNKNOWN_PLAYER
from killfeed.session import checkpoint_dir

# Statistic and direction of suspicion: +1 when high is unusual, -1 when low is.
SCORED = (("kills", 1), ("long_kills", 1), ("max_kill_distance_m", 1),
          ("mean_kill_distance_m", 1), ("damage_per_kill", -1))


def player_match_stats(deaths: DataFrame, players: DataFrame, long_m: float = 500) -> DataFrame:
    kills = deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull()
                         & (F.col("killer_name") != UNKNOWN_PLAYER))
    has_pos = positions_nonzero()
    d = F.when(has_pos, kill_distance_m())
    per_killer = (kills.groupBy("match_id", F.col("killer_name").alias("player_name"))
                  .agg(F.count(F.lit(1)).alias("kills"),
                       F.count_if(d > long_m).alias("long_kills"),
                       F.max(d).alias("max_kill_distance_m"),
                       F.avg(d).alias("mean_kill_distance_m")))
    records = (players.where(F.col("match_id").isNotNull() & F.col("player_name").isNotNull())
               .groupBy("match_id", "player_name")
               .agg(F.max("player_dmg").alias("damage")))
    joined = records.join(per_killer, ["match_id", "player_name"], "full")
    kills_or_zero = F.coalesce(F.col("kills"), F.lit(0)).cast("bigint")
    return joined.select(
        "match_id", "player_name", kills_or_zero.alias("kills"),
        F.coalesce("long_kills", F.lit(0)).cast("bigint").alias("long_kills"),
        "max_kill_distance_m", "mean_kill_distance_m",
        F.when(kills_or_zero > 0, F.col("damage") / kills_or_zero).alias("damage_per_kill"))


def anomaly_scores(deaths: DataFrame, players: DataFrame, long_m: float = 500,
                   flag_kills: int = 30) -> DataFrame:
    """Per player-match statistics, a robust anomaly score and the fixed-rule flag."""
    checkpoint_dir(deaths.sparkSession)
    # Materialised once: the quartile pass and the scoring pass both read it.
    stats = player_match_stats(deaths, players, long_m).checkpoint(eager=True)
    aggs = []
    for name, _ in SCORED:
        aggs.append(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"{name}_q"))
        aggs.append(F.stddev(name).alias(f"{name}_sd"))
    summary = stats.agg(*aggs).first()
    score = F.lit(0.0)
    for name, sign in SCORED:
        q = summary[f"{name}_q"] or [0.0, 0.0, 0.0]
        spread = (q[2] - q[0]) / 1.349 if q[2] is not None and q[0] is not None else 0.0
        if not spread:
            spread = summary[f"{name}_sd"] or 1.0
        z = sign * (F.col(name) - F.lit(float(q[1] or 0.0))) / F.lit(float(spread))
        score = score + F.coalesce(F.greatest(z, F.lit(0.0)), F.lit(0.0))
    return (stats.withColumn("anomaly_score", score)
            .withColumn("long_range_flag", F.col("long_kills") >= flag_kills))
