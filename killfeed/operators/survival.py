"""How long players stay alive, and where the last of them fight."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from killfeed.functions.expressions import positions_nonzero

UNITS_PER_METRE = 100


def match_maps(deaths: DataFrame) -> DataFrame:
    """The map of every match in the death log; null where its rows name none or several."""
    single = F.when(F.min("map_name") == F.max("map_name"), F.min("map_name"))
    return deaths.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(single.alias("map_name"))


def survival_curves(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share still alive at each second, per map and team size.

    Winners leave unbeaten: they count as at risk until their game ends, but never as killed. Exact repeats
    count once. The curves are computed from deaths per second, of which a match has few thousand at most.
    """
    known = players.where(F.col("match_id").isNotNull() & F.col("party_size").isNotNull()
                          & F.col("team_placement").isNotNull() & F.col("player_survive_time").isNotNull()).distinct()
    ends = (known.join(match_maps(deaths).where("map_name is not null"), "match_id")
            .groupBy("map_name", "party_size", F.floor("player_survive_time").cast("int").alias("second"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("team_placement") != 1).alias("died")))
    group = Window.partitionBy("map_name", "party_size").orderBy("second")
    later = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ends.withColumn("at_risk", F.sum("ended").over(later)).where("died > 0")
            .select("map_name", "party_size", "second", "at_risk", "died",
                    F.product(1 - F.col("died") / F.col("at_risk")).over(so_far).alias("survival")))


def smallest_circle(points: list[tuple[float, float]]) -> tuple[float, float, float]:
    """Centre and radius of the smallest circle around all points, found by adding one point after the other.

    A point outside the circle so far lies on the border of the new one; two such points, or three, fix it.
    """
    def holds(circle: tuple[float, float, float], p: tuple[float, float]) -> bool:
        return math.dist(circle[:2], p) <= circle[2] * (1 + 1e-12)

    def around(*border: tuple[float, float]) -> tuple[float, float, float]:
        (ax, ay), (bx, by) = border[0], border[1]
        x, y = (bx - ax) / 2, (by - ay) / 2
        if len(border) == 3:
            bx, by, cx, cy = bx - ax, by - ay, border[2][0] - ax, border[2][1] - ay
            cross = 2 * (bx * cy - by * cx)
            if cross:
                b, c = bx * bx + by * by, cx * cx + cy * cy
                x, y = (cy * b - by * c) / cross, (bx * c - cx * b) / cross
            else:  # Points in a line: the two farthest apart span the circle.
                return max((around(p, q) for p in border for q in border), key=lambda circle: circle[2])
        centre = (ax + x, ay + y)
        return (*centre, max(math.dist(centre, p) for p in border))

    circle = (*points[0], 0.0)
    for i, p in enumerate(points):
        if holds(circle, p):
            continue
        circle = (*p, 0.0)
        for j, q in enumerate(points[:i]):
            if holds(circle, q):
                continue
            circle = around(p, q)
            for r in points[:j]:
                if not holds(circle, r):
                    circle = around(p, q, r)
    return circle


@F.pandas_udf(StructType().add("center_x", DoubleType()).add("center_y", DoubleType()).add("radius", DoubleType()))
def _circles(positions: pd.Series) -> pd.DataFrame:
    found = [smallest_circle([(p["x"], p["y"]) for p in places]) for places in positions]
    return pd.DataFrame(found, columns=["center_x", "center_y", "radius"])


def final_circles(deaths: DataFrame, last: int = 10) -> DataFrame:
    """The smallest circle around the victims of each match's ``last`` deaths, ties with the last of them included.

    Deaths without a position (null or zero) are left out, exact repeats count once. However often rows repeat, the
    last deaths lie in the ``last`` latest seconds with a death. Spark drops earlier rows before the shuffle by
    match; repeats are then removed and the deaths ranked where a match's rows have met.
    """
    latest = Window.partitionBy("match_id").orderBy(F.desc("time"))
    placed = deaths.where(F.col("match_id").isNotNull() & F.col("time").isNotNull()
                          & positions_nonzero("victim_position_x", "victim_position_y"))
    late = placed.withColumn("second", F.dense_rank().over(latest)).where(F.col("second") <= last).drop("second").distinct()
    position = F.struct(F.col("victim_position_x").alias("x"), F.col("victim_position_y").alias("y"))
    ends: Column = F.sort_array(F.collect_set(position))
    return (late.withColumn("place", F.rank().over(latest)).where(F.col("place") <= last).groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("deaths"), ends.alias("positions"))
            .select("match_id", "deaths", _circles("positions").alias("circle"))
            .join(match_maps(deaths), "match_id")
            .select("match_id", "map_name", "deaths", "circle.center_x", "circle.center_y",
                    (F.col("circle.radius") / UNITS_PER_METRE).alias("radius_m")))


# --- the same results stated in DuckDB SQL, for the tests ---

SURVIVAL_CURVES_SQL = """
WITH m AS (SELECT match_id, min(map_name) AS map_name FROM deaths GROUP BY 1 HAVING min(map_name) = max(map_name)),
e AS (SELECT map_name, party_size, floor(player_survive_time)::INT AS second, count(*) AS ended,
             count(*) FILTER (team_placement <> 1)::BIGINT AS died
      FROM (SELECT DISTINCT * FROM players) JOIN m USING (match_id)
      WHERE party_size IS NOT NULL AND team_placement IS NOT NULL AND player_survive_time IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, (sum(ended) OVER (PARTITION BY map_name, party_size ORDER BY second DESC))::BIGINT AS at_risk FROM e)
SELECT map_name, party_size, second, at_risk, died,
       product(1 - died::DOUBLE / at_risk) OVER (PARTITION BY map_name, party_size ORDER BY second) AS survival
FROM r WHERE died > 0"""
