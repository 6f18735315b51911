"""Weapon analyses: which causes get kills, from how far, and by whom.

All of them filter the death log, aggregate per cause with a partial (map-side)
aggregation, and only then compute shares. The per-cause result is bounded by
the number of distinct causes, so the share's grand-total window over it is
cheap even when the death log is huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import (game_phase, kill_distance_m, positions_nonzero,
                                            positions_present, rounded_ratio, top_k)
from killfeed.schemas import BASIC_EXCLUSIONS, NON_FIREARMS


def _cause_counts(kept: DataFrame, *keys: str) -> DataFrame:
    return (kept.groupBy(*keys, F.col("killed_by").alias("weapon"))
            .agg(F.count(F.lit(1)).alias("kills")))


def _with_share(counts: DataFrame, digits: int | None, name: str = "share",
                *partition: str) -> DataFrame:
    total = F.sum("kills").over(Window.partitionBy(*partition))
    counts = counts.withColumn("_total", total)
    if digits is None:
        share = (F.col("kills") / F.col("_total")).cast("double")
    else:
        share = rounded_ratio("kills", "_total", digits)
    return counts.withColumn(name, share).drop("_total")


def weapon_usage_share(deaths: DataFrame, k: int = 10, exclude=BASIC_EXCLUSIONS,
                       min_m: float | None = None, max_m: float | None = None) -> DataFrame:
    """Kills and share per cause outside ``exclude``, top ``k`` by kills.

    With ``max_m`` only kills closer than that many metres count, with
    ``min_m`` only kills farther than it; both need the four positions
    (zeros stay). The share is of all kept kills, computed before the cut and
    rounded half up to 3 decimals.
    """
    kept = deaths.where(F.col("killed_by").isNotNull() & ~F.col("killed_by").isin(*exclude))
    if min_m is not None or max_m is not None:
        kept = kept.where(positions_present())
        d = kill_distance_m()
        if max_m is not None:
            kept = kept.where(d < F.lit(float(max_m)))
        if min_m is not None:
            kept = kept.where(d > F.lit(float(min_m)))
    shares = _with_share(_cause_counts(kept), 3)
    return top_k(shares, k, F.desc("kills"), F.asc("weapon"))


def close_range_weapon_share(deaths: DataFrame, max_m: float = 5, k: int = 10) -> DataFrame:
    """Causes of kills made closer than ``max_m`` metres (exactly ``max_m`` is out)."""
    return weapon_usage_share(deaths, k=k, max_m=max_m)


def long_range_weapon_share(deaths: DataFrame, min_m: float = 100, k: int = 10) -> DataFrame:
    """Causes of kills made beyond ``min_m`` metres."""
    return weapon_usage_share(deaths, k=k, min_m=min_m)


def _firearm_kills(deaths: DataFrame, exclude=NON_FIREARMS, known_positions: bool = False
                   ) -> DataFrame:
    positions = positions_nonzero() if known_positions else positions_present()
    return (deaths
            .where(F.col("killed_by").isNotNull() & ~F.col("killed_by").isin(*exclude)
                   & positions)
            .withColumn("distance_m", kill_distance_m()))


def weapon_profile(deaths: DataFrame, by_map: bool = False, exclude=NON_FIREARMS,
                   known_positions: bool = False) -> DataFrame:
    """Per firearm: kills, usage share (6 decimals) and mean distance in whole metres.

    Each kill distance is rounded half up to a metre, summed, and the sum is
    integer-divided by the kill count. ``by_map`` computes all of it per map.
    Zero positions are kept by default, as the dashboard always did;
    ``known_positions=True`` leaves out kills with a zero (unknown) coordinate,
    which otherwise inflate distances.
    """
    kept = _firearm_kills(deaths, exclude, known_positions)
    keys = []
    if by_map:
        kept = kept.where(F.col("map_name").isNotNull())
        keys = ["map_name"]
    agg = (kept.groupBy(*keys, F.col("killed_by").alias("weapon"))
           .agg(F.count(F.lit(1)).alias("kills"),
                F.sum(F.floor(F.col("distance_m") + 0.5)).alias("_metres")))
    prof = _with_share(agg, 6, "usage_rate", *keys)
    prof = prof.withColumn("avg_distance_m", F.expr("`_metres` div kills").cast("bigint"))
    cols = [*keys, "weapon", "kills", "usage_rate", "avg_distance_m"]
    order = [F.asc(c) for c in keys] + [F.desc("usage_rate"), F.asc("weapon")]
    return prof.select(*cols).orderBy(*order)


def kill_distance_histogram(deaths: DataFrame, band_m: int = 25,
                            exclude=NON_FIREARMS) -> DataFrame:
    """Firearm kills per weapon and distance band of ``band_m`` metres."""
    kept = _firearm_kills(deaths, exclude)
    band = (F.floor(F.col("distance_m") / band_m) * band_m).cast("int")
    return (kept.groupBy(F.col("killed_by").alias("weapon"), band.alias("band_start_m"))
            .agg(F.count(F.lit(1)).alias("kills"))
            .orderBy("weapon", "band_start_m"))


def range_bands_by_map(deaths: DataFrame, band_m: int = 25) -> DataFrame:
    """Firearm kills per map and distance band, with the band's share of the map's kills.

    Rows without a map are left out; a kill at exactly a band's start belongs to it.
    """
    kept = _firearm_kills(deaths).where(F.col("map_name").isNotNull())
    bands = (kept.groupBy("map_name", (F.floor(F.col("distance_m") / band_m) * band_m).cast("int")
                          .alias("band_start_m")).agg(F.count(F.lit(1)).alias("kills")))
    total = F.sum("kills").over(Window.partitionBy("map_name"))
    return bands.withColumn("share", F.col("kills") / total).orderBy("map_name", "band_start_m")


def runner_up_weapons(deaths: DataFrame, placement: int = 2, aggregate: bool = True) -> DataFrame:
    """What killed the players whose team finished at ``placement``: kills per cause."""
    kept = deaths.where((F.col("victim_placement") == placement) & F.col("killed_by").isNotNull())
    if not aggregate:
        return kept.select(F.col("killed_by").alias("weapon"), F.lit(1).cast("bigint").alias("kills"))
    return _cause_counts(kept).orderBy(F.desc("kills"), "weapon")


def weapon_win_association(deaths: DataFrame) -> DataFrame:
    """Per cause: kills, kills by players whose team won, and their share."""
    kept = deaths.where(F.col("killed_by").isNotNull() & F.col("killer_placement").isNotNull())
    agg = (kept.groupBy(F.col("killed_by").alias("weapon"))
           .agg(F.count(F.lit(1)).alias("kills"),
                F.count_if(F.col("killer_placement") == 1).alias("winner_kills")))
    return (agg.withColumn("winner_share", (F.col("winner_kills") / F.col("kills")).cast("double"))
            .orderBy(F.desc("kills"), "weapon"))


def weapon_usage_by_phase(deaths: DataFrame) -> DataFrame:
    """Kills and unrounded share per cause within the landing, mid and late phases."""
    kept = deaths.where(F.col("killed_by").isNotNull() & F.col("time").isNotNull())
    counts = (kept.groupBy(game_phase().alias("phase"), F.col("killed_by").alias("weapon"))
              .agg(F.count(F.lit(1)).alias("kills")))
    return (_with_share(counts, None, "share", "phase")
            .orderBy("phase", F.desc("kills"), "weapon"))


def match_modes(players: DataFrame) -> DataFrame:
    """(match_id, match_mode) for matches whose players agree on one mode."""
    return (players.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.min("match_mode").alias("lo"), F.max("match_mode").alias("hi"))
            .where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi")))
            .select("match_id", F.col("lo").alias("match_mode")))


def weapon_share_by_mode(deaths: DataFrame, players: DataFrame,
                         exclude=BASIC_EXCLUSIONS) -> DataFrame:
    """Kills and share (3 decimals) per cause within each match mode.

    Deaths are first counted per (match, cause), which collapses the death log
    before the join with the one-row-per-match mode table; the join therefore
    cannot multiply deaths and moves little data.
    """
    kept = deaths.where(F.col("match_id").isNotNull() & F.col("killed_by").isNotNull()
                        & ~F.col("killed_by").isin(*exclude))
    per_match = (kept.groupBy("match_id", "killed_by").agg(F.count(F.lit(1)).alias("n")))
    joined = per_match.join(match_modes(players), "match_id")
    counts = (joined.groupBy("match_mode", F.col("killed_by").alias("weapon"))
              .agg(F.sum("n").alias("kills")))
    return (_with_share(counts, 3, "share", "match_mode")
            .orderBy("match_mode", F.desc("kills"), "weapon"))


def weapon_summary(deaths: DataFrame, close_m: float = 5, long_m: float = 100) -> DataFrame:
    """Per cause, in one scan: the counts behind every weapon-share table and the profile.

    Columns: weapon, most (kills outside the basic exclusions), close and long
    (those with positions, closer than ``close_m`` or beyond ``long_m``
    metres), firearm (firearm kills with positions) and the firearm kills'
    rounded metres. Its size is the number of causes.
    """
    d = kill_distance_m()
    has_pos = positions_present()
    basic = ~F.col("killed_by").isin(*BASIC_EXCLUSIONS)
    firearm = ~F.col("killed_by").isin(*NON_FIREARMS) & has_pos
    return (deaths.where(F.col("killed_by").isNotNull() & (basic | firearm))
            .groupBy(F.col("killed_by").alias("weapon"))
            .agg(F.count_if(basic).alias("most"),
                 F.count_if(basic & has_pos & (d < close_m)).alias("close"),
                 F.count_if(basic & has_pos & (d > long_m)).alias("long"),
                 F.count_if(firearm).alias("firearm"),
                 F.sum(F.when(firearm, F.floor(d + 0.5))).alias("_metres")))


def weapon_tables(summary: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The overall, close-range and long-range shares and the firearm profile.

    Computed from :func:`weapon_summary`, so persisting the summary lets all
    four tables come from one scan of the death log. The rows equal those of
    :func:`weapon_usage_share`, :func:`close_range_weapon_share`,
    :func:`long_range_weapon_share` and :func:`weapon_profile`.
    """
    def share_table(col: str) -> DataFrame:
        counts = summary.where(F.col(col) > 0).select("weapon", F.col(col).alias("kills"))
        return top_k(_with_share(counts, 3), k, F.desc("kills"), F.asc("weapon"))

    profile = (summary.where(F.col("firearm") > 0)
               .select("weapon", F.col("firearm").alias("kills"), "_metres"))
    profile = (_with_share(profile, 6, "usage_rate")
               .withColumn("avg_distance_m", F.expr("`_metres` div kills").cast("bigint"))
               .select("weapon", "kills", "usage_rate", "avg_distance_m")
               .orderBy(F.desc("usage_rate"), "weapon"))
    return {"most_used_weapons": share_table("most"), "close_range_weapons": share_table("close"),
            "long_range_weapons": share_table("long"), "weapon_profile": profile}


# --- weapon dimension -------------------------------------------------------

def weapon_catalog(weapon_info: DataFrame, profile: DataFrame) -> DataFrame:
    """Weapon dimension rows joined to their kill profile (inner, exact names)."""
    prof = profile.select(F.col("weapon").alias("weapon_name"), "kills", "usage_rate",
                          "avg_distance_m")
    return (weapon_info.join(prof, "weapon_name", "inner")
            .select("weapon_name", "weapon_type", "base_damage", "magazine", "ammo",
                    "kills", "usage_rate", "avg_distance_m")
            .orderBy(F.desc("usage_rate"), "weapon_name", "weapon_type"))


def weapon_types(weapon_info: DataFrame) -> DataFrame:
    """Distinct weapon types and, on every row, how many there are."""
    types = weapon_info.where(F.col("weapon_type").isNotNull()).select("weapon_type").distinct()
    return (types.withColumn("type_count", F.count(F.lit(1)).over(Window.partitionBy()))
            .orderBy("weapon_type"))


def weapon_lookup(weapon_info: DataFrame, names: DataFrame) -> DataFrame:
    """Look each name up in the dimension; found only on exactly one matching row."""
    unique = (weapon_info.groupBy("weapon_name")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.first("weapon_type").alias("weapon_type"),
                   F.first("base_damage").alias("base_damage"),
                   F.first("magazine").alias("magazine"),
                   F.first("ammo").alias("ammo"))
              .where(F.col("_n") == 1)
              .withColumn("_hit", F.lit(True)).drop("_n"))
    found = names.join(unique, "weapon_name", "left")
    return (found.select("weapon_name",
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                         "weapon_type", "base_damage", "magazine", "ammo")
            .orderBy("weapon_name"))


def death_causes(deaths: DataFrame) -> DataFrame:
    """Distinct non-null causes in the death log, as ``weapon_name``."""
    return (deaths.where(F.col("killed_by").isNotNull())
            .select(F.col("killed_by").alias("weapon_name")).distinct())


# --- the same results stated in DuckDB SQL, for the tests ---

_BASIC = "('Down and Out', 'Bluezone', 'Punch')"
_NON_FIREARMS_SQL = "(" + ", ".join("'" + c + "'" for c in NON_FIREARMS) + ")"
_DIST_SQL = ("sqrt((killer_position_x - victim_position_x) * (killer_position_x - victim_position_x)"
             " + (killer_position_y - victim_position_y) * (killer_position_y - victim_position_y))"
             " / 100")
_POS_SQL = ("killer_position_x IS NOT NULL AND killer_position_y IS NOT NULL"
            " AND victim_position_x IS NOT NULL AND victim_position_y IS NOT NULL")


def _share_sql(where: str) -> str:
    return f"""
WITH kept AS (SELECT killed_by FROM deaths WHERE {where}),
c AS (SELECT killed_by AS weapon, count(*)::BIGINT AS kills FROM kept GROUP BY 1),
t AS (SELECT sum(kills)::BIGINT AS total FROM c)
SELECT weapon, kills, ((2 * kills * 1000 + total) // (2 * total)) / 1000.0 AS share
FROM c, t ORDER BY kills DESC, weapon LIMIT 10"""


MOST_USED_WEAPONS_SQL = _share_sql(f"killed_by IS NOT NULL AND killed_by NOT IN {_BASIC}")
CLOSE_RANGE_WEAPONS_SQL = _share_sql(
    f"killed_by IS NOT NULL AND killed_by NOT IN {_BASIC} AND {_POS_SQL} AND {_DIST_SQL} < 5")
LONG_RANGE_WEAPONS_SQL = _share_sql(
    f"killed_by IS NOT NULL AND killed_by NOT IN {_BASIC} AND {_POS_SQL} AND {_DIST_SQL} > 100")

WEAPON_PROFILE_SQL = f"""
WITH kept AS (SELECT killed_by, {_DIST_SQL} AS d FROM deaths
              WHERE killed_by IS NOT NULL AND killed_by NOT IN {_NON_FIREARMS_SQL} AND {_POS_SQL}),
c AS (SELECT killed_by AS weapon, count(*)::BIGINT AS kills, sum(floor(d + 0.5))::BIGINT AS m
      FROM kept GROUP BY 1),
t AS (SELECT sum(kills)::BIGINT AS total FROM c)
SELECT weapon, kills, ((2 * kills * 1000000 + total) // (2 * total)) / 1000000.0 AS usage_rate,
       (m // kills)::BIGINT AS avg_distance_m
FROM c, t ORDER BY usage_rate DESC, weapon"""

_KNOWN_POS_SQL = ("killer_position_x <> 0 AND killer_position_y <> 0"
                  " AND victim_position_x <> 0 AND victim_position_y <> 0")

WEAPON_PROFILE_KNOWN_POSITIONS_SQL = WEAPON_PROFILE_SQL.replace(
    f"AND {_POS_SQL})", f"AND {_POS_SQL} AND {_KNOWN_POS_SQL})")

WEAPON_PROFILE_BY_MAP_SQL = f"""
WITH kept AS (SELECT map_name, killed_by, {_DIST_SQL} AS d FROM deaths
              WHERE killed_by IS NOT NULL AND killed_by NOT IN {_NON_FIREARMS_SQL} AND {_POS_SQL}
                AND map_name IS NOT NULL),
c AS (SELECT map_name, killed_by AS weapon, count(*)::BIGINT AS kills,
             sum(floor(d + 0.5))::BIGINT AS m FROM kept GROUP BY 1, 2),
t AS (SELECT map_name, sum(kills)::BIGINT AS total FROM c GROUP BY 1)
SELECT c.map_name, weapon, kills,
       ((2 * kills * 1000000 + total) // (2 * total)) / 1000000.0 AS usage_rate,
       (m // kills)::BIGINT AS avg_distance_m
FROM c JOIN t USING (map_name)"""

KILL_DISTANCE_HISTOGRAM_SQL = f"""
SELECT killed_by AS weapon, (25 * floor(({_DIST_SQL}) / 25))::INT AS band_start_m,
       count(*)::BIGINT AS kills
FROM deaths WHERE killed_by IS NOT NULL AND killed_by NOT IN {_NON_FIREARMS_SQL} AND {_POS_SQL}
GROUP BY 1, 2"""

RUNNER_UP_KILLER_WEAPONS_SQL = """
SELECT killed_by AS weapon, count(*)::BIGINT AS kills FROM deaths
WHERE victim_placement = 2 AND killed_by IS NOT NULL GROUP BY 1"""

WEAPON_WIN_ASSOCIATION_SQL = """
SELECT killed_by AS weapon, count(*)::BIGINT AS kills,
       count(*) FILTER (WHERE killer_placement = 1)::BIGINT AS winner_kills,
       (count(*) FILTER (WHERE killer_placement = 1))::DOUBLE / count(*) AS winner_share
FROM deaths WHERE killed_by IS NOT NULL AND killer_placement IS NOT NULL GROUP BY 1"""

WEAPON_USAGE_BY_PHASE_SQL = """
WITH c AS (
  SELECT CASE WHEN time < 250 THEN 'landing' WHEN time < 1200 THEN 'mid' ELSE 'late' END AS phase,
         killed_by AS weapon, count(*)::BIGINT AS kills
  FROM deaths WHERE killed_by IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2)
SELECT phase, weapon, kills, kills::DOUBLE / sum(kills) OVER (PARTITION BY phase) AS share FROM c"""

WEAPON_SHARE_BY_MODE_SQL = f"""
WITH modes AS (SELECT match_id, min(match_mode) AS match_mode FROM players
               WHERE match_id IS NOT NULL GROUP BY 1
               HAVING count(DISTINCT match_mode) = 1),
c AS (SELECT m.match_mode, d.killed_by AS weapon, count(*)::BIGINT AS kills
      FROM deaths d JOIN modes m ON d.match_id = m.match_id
      WHERE d.killed_by IS NOT NULL AND d.killed_by NOT IN {_BASIC} GROUP BY 1, 2),
t AS (SELECT match_mode, sum(kills)::BIGINT AS total FROM c GROUP BY 1)
SELECT c.match_mode, weapon, kills, ((2 * kills * 1000 + total) // (2 * total)) / 1000.0 AS share
FROM c JOIN t USING (match_mode)"""

WEAPON_CATALOG_SQL = f"""
WITH kept AS (SELECT killed_by, {_DIST_SQL} AS d FROM deaths
              WHERE killed_by IS NOT NULL AND killed_by NOT IN {_NON_FIREARMS_SQL} AND {_POS_SQL}),
c AS (SELECT killed_by AS weapon, count(*)::BIGINT AS kills, sum(floor(d + 0.5))::BIGINT AS m
      FROM kept GROUP BY 1),
t AS (SELECT sum(kills)::BIGINT AS total FROM c),
p AS (SELECT weapon, kills, ((2 * kills * 1000000 + total) // (2 * total)) / 1000000.0 AS usage_rate,
             (m // kills)::BIGINT AS avg_distance_m FROM c, t)
SELECT w.weapon_name, w.weapon_type, w.base_damage, w.magazine, w.ammo,
       p.kills, p.usage_rate, p.avg_distance_m
FROM weapon_info w JOIN p ON w.weapon_name = p.weapon"""

WEAPON_TYPE_LIST_SQL = """
WITH t AS (SELECT DISTINCT weapon_type FROM weapon_info WHERE weapon_type IS NOT NULL)
SELECT weapon_type, (SELECT count(*) FROM t)::BIGINT AS type_count FROM t"""

WEAPON_LOOKUP_SQL = """
WITH names AS (SELECT DISTINCT killed_by AS weapon_name FROM deaths WHERE killed_by IS NOT NULL),
u AS (SELECT weapon_name, any_value(weapon_type) AS weapon_type,
             any_value(base_damage) AS base_damage, any_value(magazine) AS magazine,
             any_value(ammo) AS ammo
      FROM weapon_info GROUP BY 1 HAVING count(*) = 1)
SELECT n.weapon_name, u.weapon_name IS NOT NULL AS found, u.weapon_type, u.base_damage,
       u.magazine, u.ammo
FROM names n LEFT JOIN u ON n.weapon_name = u.weapon_name"""
