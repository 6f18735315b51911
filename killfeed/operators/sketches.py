"""Approximate aggregates with bounded memory: heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.operators.weapons import _firearm_kills

# Probabilities of the kill-distance quantiles.
QUANTILES = (0.5, 0.9, 0.99)


def kill_distance_quantiles(deaths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile kill distance per firearm.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per weapon and task;
    its rank error is at most ``1 / accuracy`` of the weapon's kills.
    """
    kept = _firearm_kills(deaths)
    q = F.percentile_approx("distance_m", list(QUANTILES), accuracy)
    return (kept.groupBy(F.col("killed_by").alias("weapon")).agg(q.alias("_q"))
            .select("weapon", *[F.col("_q")[i].alias(name)
                                for i, name in enumerate(("p50_m", "p90_m", "p99_m"))])
            .orderBy("weapon"))


def heavy_killers(deaths: DataFrame, share: float = 0.001, error: float = 0.00005,
                  counters: int = 65536) -> DataFrame:
    """Every killer name with at least ``share`` of all kills, in one pass with bounded memory.

    ``approx_top_k`` keeps a frequent-items sketch of ``counters`` names per task and merges them.
    Its counts are off by a few ``1 / counters`` of the kills ``K`` at most, well within ``error``, so
    reporting names whose estimate reaches ``(share - error) K`` finds every name at
    ``share`` and none below ``share - 2 error``.
    """
    most = int(1 / (share - 2 * error)) + 1  # no more names than this can reach the lower bound
    found = deaths.where(F.col("killer_name").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(killer_name, {most}, {counters})").alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= (share - error) * F.col("total"))
            .select(F.col("t.item").alias("killer_name"), F.col("t.count").cast("bigint").alias("kills_estimate"))
            .orderBy(F.desc("kills_estimate"), "killer_name"))
