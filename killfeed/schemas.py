"""Schemas of the telemetry tables and the fixed cause lists of the analyses."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per player per match, in the column order of the landing files.
PLAYERS = _struct(
    ("date", StringType()),
    ("game_size", IntegerType()),
    ("match_id", StringType()),
    ("match_mode", StringType()),
    ("party_size", IntegerType()),
    ("player_assists", IntegerType()),
    ("player_dbno", IntegerType()),
    ("player_dist_ride", DoubleType()),
    ("player_dist_walk", DoubleType()),
    ("player_dmg", DoubleType()),
    ("player_kills", IntegerType()),
    ("player_name", StringType()),
    ("player_survive_time", DoubleType()),
    ("team_id", StringType()),
    ("team_placement", IntegerType()),
)

# One row per death, in the column order of the landing files.
DEATHS = _struct(
    ("killed_by", StringType()),
    ("killer_name", StringType()),
    ("killer_placement", IntegerType()),
    ("killer_position_x", DoubleType()),
    ("killer_position_y", DoubleType()),
    ("map_name", StringType()),
    ("match_id", StringType()),
    ("time", IntegerType()),
    ("victim_name", StringType()),
    ("victim_placement", IntegerType()),
    ("victim_position_x", DoubleType()),
    ("victim_position_y", DoubleType()),
)

# The narrow name-and-placement extract read by the optimised win leaderboard.
PLACEMENTS = _struct(("player_name", StringType()), ("team_placement", IntegerType()))

# The weapon dimension.
WEAPON_INFO = _struct(
    ("weapon_name", StringType()),
    ("weapon_type", StringType()),
    ("base_damage", IntegerType()),
    ("magazine", IntegerType()),
    ("ammo", StringType()),
)

# Raw landing files, one row per text line.
LANDING_LINES = _struct(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("received_at", TimestampType()),
)

TABLE_SCHEMAS = {
    "players": PLAYERS,
    "deaths": DEATHS,
    "placements": PLACEMENTS,
    "weapon_info": WEAPON_INFO,
    "player_lines": LANDING_LINES,
    "death_lines": LANDING_LINES,
}

# Causes left out of the weapon-share counts: knock-downs, the blue zone and fists.
BASIC_EXCLUSIONS = ("Down and Out", "Bluezone", "Punch")

# Causes that are not firearms, left out of the weapon profile (23 names).
NON_FIREARMS = (
    "Punch", "Grenade", "Bluezone", "Hit by Car", "death.WeapSawnoff_C",
    "Pickup Truck", "Pan", "Falling", "Buggy", "Motorbike", "Motorbike (SideCar)",
    "death.ProjMolotov_DamageField_C", "Machete", "Sickle", "Van", "death.Buff_FireDOT_C",
    "Drown", "RedZone", "death.ProjMolotov_C", "Aquarail", "death.PG117_A_01_C",
    "Down and Out", "death.PlayerMale_A_C",
)

# The placeholder the death log uses for an anonymised killer or victim.
UNKNOWN_PLAYER = "#unknown"
