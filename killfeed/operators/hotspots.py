"""Where things happen on the map: grid-cell counts and display heat points.

Cells are 8 m (800 position units); a coordinate's cell is the quotient
truncated toward zero. Every map is covered in one scan, grouping by the map
name instead of re-reading the table once per map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.functions.expressions import (FIRST_SHRINK_S, game_phase, grid_cell,
                                            positions_nonzero, positions_present, top_k)
from killfeed.schemas import UNKNOWN_PLAYER


def _victim_cells(kept: DataFrame, size: int = 800) -> DataFrame:
    return kept.select("map_name", grid_cell("victim_position_x", size).alias("cell_x"),
                       grid_cell("victim_position_y", size).alias("cell_y"))


def early_fight_hotspots(deaths: DataFrame, map_name: str | None = None,
                         before: int = FIRST_SHRINK_S, min_count: int = 150,
                         drop_zero_y: bool = True) -> DataFrame:
    """Victim cells with at least ``min_count`` deaths before the first zone shrink.

    ``drop_zero_y=False`` keeps deaths whose victim y is zero; only x then has
    to be non-zero.
    """
    pos = ("victim_position_x", "victim_position_y") if drop_zero_y else ("victim_position_x",)
    kept = deaths.where((F.col("time") < before) & F.col("map_name").isNotNull()
                        & positions_nonzero(*pos) & F.col("victim_position_y").isNotNull())
    if map_name is not None:
        kept = kept.where(F.col("map_name") == map_name)
    return (_victim_cells(kept).groupBy("map_name", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count)
            .orderBy("map_name", F.desc("n"), "cell_x", "cell_y"))


def red_zone_hotspots(deaths: DataFrame, map_name: str | None = "MIRAMAR",
                      min_count: int = 2) -> DataFrame:
    """Victim cells where the bombing zone killed at least ``min_count`` players."""
    kept = deaths.where((F.col("killed_by") == "RedZone") & F.col("map_name").isNotNull()
                        & positions_nonzero("victim_position_x", "victim_position_y"))
    if map_name is not None:
        kept = kept.where(F.col("map_name") == map_name)
    return (_victim_cells(kept).groupBy("map_name", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count)
            .orderBy(F.desc("n"), "map_name", "cell_x", "cell_y"))


def winners(players: DataFrame) -> DataFrame:
    """(match_id, player_name) of named first-place rows; may repeat."""
    return (players.where((F.col("team_placement") == 1) & F.col("match_id").isNotNull()
                          & F.col("player_name").isNotNull())
            .select("match_id", "player_name"))


def final_zone_by_last_kill(players: DataFrame, deaths: DataFrame,
                            map_name: str = "ERANGEL", k: int = 1000) -> DataFrame:
    """Cells of each winning player's latest kill, counted; top ``k`` cells.

    Deaths are semi-joined to the winners (existence only, so repeated winner
    rows cannot multiply kills), then reduced to the latest kill per (match,
    killer) with a partial ``max`` over (time, x, y): ties on time go to the
    larger x, then the larger y. Winners grow with the data, so the join is
    left to adaptive execution rather than forced to broadcast.
    """
    kills = deaths.where((F.col("map_name") == map_name) & F.col("killer_name").isNotNull()
                         & F.col("match_id").isNotNull() & F.col("time").isNotNull()
                         & positions_present("killer_position_x", "killer_position_y"))
    won = winners(players).withColumnRenamed("player_name", "killer_name")
    kills = kills.join(won, ["match_id", "killer_name"], "left_semi")
    last = (kills.groupBy("match_id", "killer_name")
            .agg(F.max(F.struct("time", "killer_position_x", "killer_position_y")).alias("last")))
    cells = last.select(F.lit(map_name).alias("map_name"),
                        grid_cell(F.col("last.killer_position_x")).alias("cell_x"),
                        grid_cell(F.col("last.killer_position_y")).alias("cell_y"))
    counts = cells.groupBy("map_name", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.desc("n"), F.asc("cell_x"), F.asc("cell_y"))


def final_zone_by_duel(deaths: DataFrame, map_name: str | None = None, coarsen: int = 10,
                       k: int = 500) -> DataFrame:
    """Midpoints of kills of second place by first place, in 80 m blocks; top ``k``."""
    kept = deaths.where((F.col("killer_placement") == 1) & (F.col("victim_placement") == 2)
                        & positions_present())
    if map_name is not None:
        kept = kept.where(F.col("map_name") == map_name)

    def block(k_col: str, v_col: str):
        mid = (F.col(k_col) + F.col(v_col)) / 2
        return ((grid_cell(mid) / coarsen).cast("int") * coarsen).cast("int")

    counts = (kept.groupBy(block("killer_position_x", "victim_position_x").alias("cell_x"),
                           block("killer_position_y", "victim_position_y").alias("cell_y"))
              .agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, k, F.desc("n"), F.asc("cell_x"), F.asc("cell_y"))


def hotspots_by_phase(deaths: DataFrame, cell_size: int = 8000) -> DataFrame:
    """Deaths per (map, phase, 80 m victim cell)."""
    kept = deaths.where(F.col("map_name").isNotNull() & F.col("time").isNotNull()
                        & positions_nonzero("victim_position_x", "victim_position_y"))
    return (kept.groupBy("map_name", game_phase().alias("phase"),
                         grid_cell("victim_position_x", cell_size).alias("cell_x"),
                         grid_cell("victim_position_y", cell_size).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("map_name", "phase", F.desc("n"), "cell_x", "cell_y"))


def landing_spots(deaths: DataFrame, before: int = FIRST_SHRINK_S, block: int = 8000) -> DataFrame:
    """Per 80 m block: players who died there early, early killers there, and killers who won.

    Players count once per match and block. A row's victim and killer are judged
    separately, each by its own position.
    """
    def side(name: str, died: bool, won: F.Column) -> F.Column:
        x, y = f"{name}_position_x", f"{name}_position_y"
        counts = F.col(f"{name}_name").isNotNull() & (F.col(f"{name}_name") != UNKNOWN_PLAYER) & positions_nonzero(x, y)
        return F.when(counts, F.struct(F.lit(died).alias("died"), F.col(f"{name}_name").alias("name"),
                                       grid_cell(x, block).alias("block_x"), grid_cell(y, block).alias("block_y"),
                                       won.alias("won")))

    kept = deaths.where((F.col("time") < before) & F.col("map_name").isNotNull() & F.col("match_id").isNotNull())
    won = F.coalesce(F.col("killer_placement") == 1, F.lit(False))
    sides = F.array_compact(F.array(side("victim", True, F.lit(False)), side("killer", False, won)))
    people = (kept.select("map_name", "match_id", F.inline(sides))
              .groupBy("map_name", "block_x", "block_y", "match_id", "name", "died").agg(F.max("won").alias("won")))
    return (people.groupBy("map_name", "block_x", "block_y")
            .agg(F.count_if("died").alias("victims"), F.count_if(~F.col("died")).alias("killers"),
                 F.count_if("won").alias("winners"))
            .withColumn("win_rate", F.when(F.col("killers") > 0, F.col("winners") / F.col("killers"))))


def heat_tiles(deaths: DataFrame, zooms: int = 4, finest: int = 200, tile: int = 256) -> DataFrame:
    """Deaths per pixel of every map tile, for zoom levels 1 to ``zooms``.

    A pixel is ``finest`` position units wide at the last zoom level and twice as wide at each
    level before it, so the coarser levels are summed from the finest pixels, not from the deaths.
    """
    kept = deaths.where(F.col("map_name").isNotNull() & positions_nonzero("victim_position_x", "victim_position_y"))
    pixels = (kept.groupBy("map_name", F.floor(F.col("victim_position_x") / finest).alias("x"),
                           F.floor(F.col("victim_position_y") / finest).alias("y"))
              .agg(F.count(F.lit(1)).alias("n")))
    levels = pixels.withColumn("zoom", F.explode(F.sequence(F.lit(1), F.lit(zooms))))
    wide = F.pow(F.lit(2), zooms - F.col("zoom"))
    placed = levels.select("map_name", "zoom", F.floor(F.col("x") / wide).alias("x"),
                           F.floor(F.col("y") / wide).alias("y"), "n")
    return (placed.groupBy("map_name", "zoom", F.floor(F.col("x") / tile).cast("int").alias("tile_x"),
                           F.floor(F.col("y") / tile).cast("int").alias("tile_y"),
                           F.pmod("x", F.lit(tile)).cast("int").alias("pixel_x"),
                           F.pmod("y", F.lit(tile)).cast("int").alias("pixel_y"))
            .agg(F.sum("n").alias("deaths")))


# --- display layers ---------------------------------------------------------

# How each heat-map layer turns a cell count n into a display weight and radius:
# (count divisor, count offset, radius divisor, radius offset, integer weights).
HEAT_LAYERS = {
    "early_fight": (10000, 1, 2000, 2, False),
    "red_zone": (10, 1, 10, 4, False),
    "final_zone": (1, 20, 1, 10, True),
}


def heat_points(cells: DataFrame, layer: str, map_name: str | None = None,
                top: int | None = None) -> DataFrame:
    """Weighted display points of one layer: lat = cell_y, lng = cell_x."""
    count_div, count_add, radius_div, radius_add, integral = HEAT_LAYERS[layer]
    rows = cells
    if map_name is not None:
        rows = rows.where(F.upper(F.col("map_name")) == map_name.upper())
    if top is not None:
        rows = top_k(rows, top, F.desc("n"), F.asc("cell_x"), F.asc("cell_y"))
    n = F.col("n")
    if integral:
        count = (n / count_div + count_add).cast("bigint") if count_div != 1 else n + count_add
        radius = (n / radius_div + radius_add).cast("bigint") if radius_div != 1 else n + radius_add
    else:
        count = n.cast("double") / count_div + count_add
        radius = n.cast("double") / radius_div + radius_add
    return (rows.select(F.upper(F.col("map_name")).alias("map_name"),
                        F.col("cell_y").alias("lat"), F.col("cell_x").alias("lng"),
                        count.alias("count"), radius.alias("radius"))
            .orderBy("map_name", "lat", "lng"))


def heat_intensity(points: DataFrame, lo: float = 0, hi: float = 100) -> DataFrame:
    """Rebin points to screen pixels at the initial zoom; sum weights, keep the largest radius.

    ``intensity = max(0.01, (min(weight, hi) - lo) / (hi - lo))``.
    """
    px = F.floor(F.col("lng") / 2 + 6 + 0.5).cast("bigint")
    py = F.floor(F.col("lat") / 2 - 6 + 0.5).cast("bigint")
    pixels = (points.groupBy(px.alias("px"), py.alias("py"))
              .agg(F.sum("count").alias("weight"), F.max("radius").alias("radius")))
    intensity = F.greatest(F.lit(0.01),
                           (F.least(F.col("weight"), F.lit(hi)) - lo) / F.lit(float(hi - lo)))
    return (pixels.withColumn("intensity", intensity.cast("double"))
            .orderBy("px", "py"))


# --- the same results stated in DuckDB SQL, for the tests ---

EARLY_FIGHT_HOTSPOTS_SQL = """
SELECT map_name, trunc(victim_position_x / 800)::INT AS cell_x,
       trunc(victim_position_y / 800)::INT AS cell_y, count(*)::BIGINT AS n
FROM deaths
WHERE time < 250 AND map_name IS NOT NULL AND victim_position_x IS NOT NULL
  AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0
GROUP BY 1, 2, 3 HAVING count(*) >= 150"""

RED_ZONE_HOTSPOTS_SQL = """
SELECT map_name, trunc(victim_position_x / 800)::INT AS cell_x,
       trunc(victim_position_y / 800)::INT AS cell_y, count(*)::BIGINT AS n
FROM deaths
WHERE killed_by = 'RedZone' AND map_name = 'MIRAMAR' AND victim_position_x IS NOT NULL
  AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2 ORDER BY n DESC"""

_LAST_KILL_CELLS_SQL = """
w AS (SELECT DISTINCT match_id, player_name FROM players
      WHERE team_placement = 1 AND match_id IS NOT NULL AND player_name IS NOT NULL),
k AS (SELECT d.match_id, d.killer_name, d.time, d.killer_position_x, d.killer_position_y
      FROM deaths d JOIN w ON d.match_id = w.match_id AND d.killer_name = w.player_name
      WHERE d.map_name = 'ERANGEL' AND d.killer_name IS NOT NULL AND d.time IS NOT NULL
        AND d.killer_position_x IS NOT NULL AND d.killer_position_y IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY match_id, killer_name
                                   ORDER BY time DESC, killer_position_x DESC,
                                            killer_position_y DESC) AS rn FROM k),
c AS (SELECT 'ERANGEL' AS map_name, trunc(killer_position_x / 800)::INT AS cell_x,
             trunc(killer_position_y / 800)::INT AS cell_y, count(*)::BIGINT AS n
      FROM l WHERE rn = 1 GROUP BY 1, 2, 3)"""

FINAL_ZONE_LAST_KILL_SQL = f"""
WITH {_LAST_KILL_CELLS_SQL}
SELECT * FROM c ORDER BY n DESC, cell_x, cell_y LIMIT 1000"""

FINAL_ZONE_HEAT_POINTS_SQL = f"""
WITH {_LAST_KILL_CELLS_SQL},
t AS (SELECT * FROM c ORDER BY n DESC, cell_x, cell_y LIMIT 1000),
p AS (SELECT * FROM t ORDER BY n DESC, cell_x, cell_y LIMIT 500)
SELECT upper(map_name) AS map_name, cell_y AS lat, cell_x AS lng, n + 20 AS count,
       n + 10 AS radius FROM p"""

HEAT_MAP_PIXELS_SQL = f"""
WITH {_LAST_KILL_CELLS_SQL},
t AS (SELECT * FROM c ORDER BY n DESC, cell_x, cell_y LIMIT 1000),
p AS (SELECT cell_y AS lat, cell_x AS lng, n + 20 AS count, n + 10 AS radius
      FROM t ORDER BY n DESC, cell_x, cell_y LIMIT 500),
x AS (SELECT floor(lng / 2 + 6 + 0.5)::BIGINT AS px, floor(lat / 2 - 6 + 0.5)::BIGINT AS py,
             sum(count)::BIGINT AS weight, max(radius)::BIGINT AS radius FROM p GROUP BY 1, 2)
SELECT px, py, weight, radius, greatest(0.01, least(weight, 100) / 100.0)::DOUBLE AS intensity
FROM x"""

FINAL_ZONE_DUEL_SQL = """
WITH k AS (SELECT (killer_position_x + victim_position_x) / 2 AS mx,
                  (killer_position_y + victim_position_y) / 2 AS my FROM deaths
           WHERE killer_placement = 1 AND victim_placement = 2
             AND killer_position_x IS NOT NULL AND killer_position_y IS NOT NULL
             AND victim_position_x IS NOT NULL AND victim_position_y IS NOT NULL)
SELECT (trunc(trunc(mx / 800) / 10) * 10)::INT AS cell_x,
       (trunc(trunc(my / 800) / 10) * 10)::INT AS cell_y, count(*)::BIGINT AS n
FROM k GROUP BY 1, 2 ORDER BY n DESC, cell_x, cell_y LIMIT 500"""

EARLY_FIGHT_HEAT_POINTS_SQL = f"""
WITH c AS ({EARLY_FIGHT_HOTSPOTS_SQL})
SELECT upper(map_name) AS map_name, cell_y AS lat, cell_x AS lng,
       n::DOUBLE / 10000 + 1 AS count, n::DOUBLE / 2000 + 2 AS radius FROM c"""

RED_ZONE_HEAT_POINTS_SQL = """
WITH c AS (
  SELECT map_name, trunc(victim_position_x / 800)::INT AS cell_x,
         trunc(victim_position_y / 800)::INT AS cell_y, count(*)::BIGINT AS n
  FROM deaths
  WHERE killed_by = 'RedZone' AND map_name = 'MIRAMAR' AND victim_position_x IS NOT NULL
    AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT map_name, cell_y AS lat, cell_x AS lng, n::DOUBLE / 10 + 1 AS count,
       n::DOUBLE / 10 + 4 AS radius FROM c"""

HOTSPOTS_BY_PHASE_SQL = """
SELECT map_name,
       CASE WHEN time < 250 THEN 'landing' WHEN time < 1200 THEN 'mid' ELSE 'late' END AS phase,
       trunc(victim_position_x / 8000)::INT AS cell_x, trunc(victim_position_y / 8000)::INT AS cell_y,
       count(*)::BIGINT AS n
FROM deaths
WHERE map_name IS NOT NULL AND time IS NOT NULL AND victim_position_x IS NOT NULL
  AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0
GROUP BY 1, 2, 3, 4"""

RED_ZONE_HOTSPOTS_ALL_MAPS_SQL = """
SELECT map_name, trunc(victim_position_x / 800)::INT AS cell_x,
       trunc(victim_position_y / 800)::INT AS cell_y, count(*)::BIGINT AS n
FROM deaths
WHERE killed_by = 'RedZone' AND map_name IS NOT NULL AND victim_position_x IS NOT NULL
  AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

LANDING_SPOT_OUTCOMES_SQL = """
WITH e AS (SELECT * FROM deaths WHERE time < 250 AND map_name IS NOT NULL AND match_id IS NOT NULL),
v AS (SELECT map_name, trunc(victim_position_x / 8000)::INT AS block_x,
             trunc(victim_position_y / 8000)::INT AS block_y, count(DISTINCT (match_id, victim_name)) AS victims
      FROM e WHERE victim_name <> '#unknown' AND victim_position_x <> 0 AND victim_position_y <> 0
      GROUP BY 1, 2, 3),
k AS (SELECT map_name, trunc(killer_position_x / 8000)::INT AS block_x,
             trunc(killer_position_y / 8000)::INT AS block_y, count(DISTINCT (match_id, killer_name)) AS killers,
             count(DISTINCT (match_id, killer_name)) FILTER (killer_placement = 1) AS winners
      FROM e WHERE killer_name <> '#unknown' AND killer_position_x <> 0 AND killer_position_y <> 0
      GROUP BY 1, 2, 3)
SELECT map_name, block_x, block_y, coalesce(victims, 0)::BIGINT AS victims,
       coalesce(killers, 0)::BIGINT AS killers, coalesce(winners, 0)::BIGINT AS winners,
       winners::DOUBLE / killers AS win_rate
FROM v FULL JOIN k USING (map_name, block_x, block_y)"""

HEAT_TILES_SQL = """
WITH p AS (SELECT map_name, zoom::INT AS zoom, floor(victim_position_x / (3200 / 2 ** zoom))::BIGINT AS x,
                  floor(victim_position_y / (3200 / 2 ** zoom))::BIGINT AS y
           FROM deaths, range(1, 5) z(zoom)
           WHERE map_name IS NOT NULL AND victim_position_x <> 0 AND victim_position_y <> 0)
SELECT map_name, zoom, floor(x / 256)::INT AS tile_x, floor(y / 256)::INT AS tile_y,
       (x - 256 * floor(x / 256))::INT AS pixel_x, (y - 256 * floor(y / 256))::INT AS pixel_y,
       count(*)::BIGINT AS deaths
FROM p GROUP BY ALL"""
