"""Landing-fight centres: k-means over early death positions, per map.

MLlib's k-means (k-means|| initialisation) gives starting centres for each
map; Lloyd iterations then run over all maps at once until the centres rest, so every
point ends with its nearest centre and every centre is the mean of its points, to within a
unit. The k centres of each map travel as one small broadcast array, so
choosing a point's centre is a projection, and recomputing the centres is a
partial aggregation that shuffles k rows per map and task.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.functions.expressions import FIRST_SHRINK_S, positions_nonzero
from killfeed.session import checkpoint_dir


def early_death_points(deaths: DataFrame, before: int = FIRST_SHRINK_S) -> DataFrame:
    """Distinct (map, x, y) victim positions before the first shrink, with their row counts."""
    kept = deaths.where(F.col("map_name").isNotNull() & (F.col("time") < before)
                        & positions_nonzero("victim_position_x", "victim_position_y"))
    return (kept.groupBy("map_name", F.col("victim_position_x").alias("x"),
                         F.col("victim_position_y").alias("y"))
            .agg(F.count(F.lit(1)).alias("w")))


def _measured(points: DataFrame, centres: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """Each point with its nearest centre's number and squared distance (ties to the lower number).

    The centre arrays have a fixed size (k per map), so they are broadcast and
    the assignment needs no shuffle of the points.
    """
    table = points.sparkSession.createDataFrame(
        [(name, [(float(i), x, y) for i, (x, y) in enumerate(own)]) for name, own in centres.items()],
        "map_name string, centres array<struct<cluster: double, cx: double, cy: double>>")
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(
        ((F.col("x") - c["cx"]) ** 2 + (F.col("y") - c["cy"]) ** 2).alias("d2"), c["cluster"].alias("cluster"))))
    return (points.join(F.broadcast(table), "map_name").withColumn("nearest", nearest)
            .select("map_name", "x", "y", "w", "nearest.d2", F.col("nearest.cluster").cast("int").alias("cluster")))


def drop_zone_clusters(deaths: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 500,
                       still: float = 1.0) -> DataFrame:
    """``k`` landing-fight centres per map with at least ``k`` distinct early death points.

    Stops once no centre is ``still`` units or more from the mean of its points. A cluster left
    without points starts again at the point farthest from its centre, so a map always
    ends with ``k``. Raises ``RuntimeError`` when the centres still move after ``max_iter`` rounds.
    """
    spark = deaths.sparkSession
    checkpoint_dir(spark)
    points = early_death_points(deaths).checkpoint()
    sizes = points.groupBy("map_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    centres = {}
    for row in sizes.collect():
        own = assembler.transform(points.where(F.col("map_name") == row["map_name"]))
        model = KMeans(k=k, seed=seed, maxIter=20, weightCol="w").fit(own)
        centres[row["map_name"]] = list(dict.fromkeys((float(x), float(y)) for x, y in model.clusterCenters()))
    if not centres:
        return spark.createDataFrame([], "map_name string, cluster int, center_x double, "
                                         "center_y double, deaths bigint")
    for _ in range(max_iter):
        found = (_measured(points, centres).groupBy("map_name", "cluster")
                 .agg((F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("cx"),
                      (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("cy"), F.sum("w").alias("deaths"),
                      F.max(F.struct("d2", "x", "y")).alias("farthest")).collect())
        moved = {}
        for name in centres:
            own = [r for r in found if r["map_name"] == name]
            moved[name] = [(r["cx"], r["cy"]) for r in sorted(own, key=lambda r: r["cluster"])]
            if len(own) < k:
                far = max(r["farthest"] for r in own)
                moved[name].append((far["x"], far["y"]))
        rows = [(r["map_name"], r["cluster"], *centres[r["map_name"]][r["cluster"]], r["deaths"]) for r in found]
        if (len(rows) == k * len(centres)
                and all(math.hypot(r["cx"] - x, r["cy"] - y) < still
                        for r, (_, _, x, y, _) in zip(found, rows, strict=True))):
            return spark.createDataFrame(rows, "map_name string, cluster int, center_x double, "
                                               "center_y double, deaths bigint").orderBy("map_name", "cluster")
        centres = moved
    raise RuntimeError(f"landing-fight centres still move after {max_iter} rounds")
