"""Player leaderboards and long-range anomaly checks.

Null names are never an identity and are dropped before any shuffle. The
placeholder killer '#unknown' holds about a tenth of the death log, so boards
that exclude it filter it out before aggregating instead of after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import (kill_distance_m, positions_nonzero, rounded_ratio,
                                            top_k)
from killfeed.schemas import UNKNOWN_PLAYER


def win_leaderboard(placements: DataFrame, k: int = 100) -> DataFrame:
    """Named players with the most first places in a name-and-placement table."""
    wins = (placements
            .where((F.col("team_placement") == 1) & F.col("player_name").isNotNull()
                   & (F.col("player_name") != ""))
            .groupBy("player_name").agg(F.count(F.lit(1)).alias("wins")))
    return top_k(wins, k, F.desc("wins"), F.asc("player_name"))


def solo_win_leaderboard(players: DataFrame, party_size: int = 1, k: int = 50) -> DataFrame:
    """Named players with the most wins at one team size."""
    solo = players.where((F.col("party_size") == party_size) & F.col("player_name").isNotNull())
    wins = (solo.where(F.col("team_placement") == 1)
            .groupBy("player_name").agg(F.count(F.lit(1)).alias("wins")))
    return top_k(wins, k, F.desc("wins"), F.asc("player_name"))


def assist_leaderboard(players: DataFrame, k: int = 500) -> DataFrame:
    """Named players with the most assists over all their matches (zero totals kept)."""
    totals = (players.where(F.col("player_name").isNotNull())
              .groupBy("player_name")
              .agg(F.coalesce(F.sum("player_assists"), F.lit(0)).cast("bigint").alias("assists")))
    return top_k(totals, k, F.desc("assists"), F.asc("player_name"))


def death_log_roles(deaths: DataFrame, exclude_unknown: bool = True) -> DataFrame:
    """Per named player: kills, deaths and kills made by a winner (placement 1).

    The death log is unpivoted once into (name, kill, death, winning kill)
    rows, so one scan and one aggregation give all three counts. A row with a
    null name on one side still counts for the other side.
    """
    roles = deaths.select(F.inline(F.array(
        F.struct(F.col("killer_name").alias("player_name"), F.lit(1).alias("k"),
                 F.lit(0).alias("d"),
                 F.when(F.col("killer_placement") == 1, 1).otherwise(0).alias("w")),
        F.struct(F.col("victim_name").alias("player_name"), F.lit(0).alias("k"),
                 F.lit(1).alias("d"), F.lit(0).alias("w")))))
    roles = roles.where(F.col("player_name").isNotNull())
    if exclude_unknown:
        roles = roles.where(F.col("player_name") != UNKNOWN_PLAYER)
    return (roles.groupBy("player_name")
            .agg(F.sum("k").cast("bigint").alias("kills"),
                 F.sum("d").cast("bigint").alias("deaths"),
                 F.sum("w").cast("bigint").alias("winning_kills")))


def _kd_board(deaths: DataFrame, max_kd: float, k: int) -> DataFrame:
    counts = death_log_roles(deaths)
    kept = counts.where((F.col("deaths") >= 1) & (F.col("winning_kills") >= 1)
                        & (F.col("kills") <= F.lit(max_kd) * F.col("deaths")))
    kept = kept.withColumn("kd", (F.col("kills") / F.col("deaths")).cast("double"))
    return top_k(kept, k, F.desc("winning_kills"), F.asc("player_name"))


def kd_leaderboard(deaths: DataFrame, max_kd: float = 20, k: int = 500) -> DataFrame:
    """Kill-to-death board of players who died at least once and won a kill.

    ``winning_kills`` counts kills made by players whose team finished first;
    ``kd`` is kills over deaths and must not exceed ``max_kd``.
    """
    return _kd_board(deaths, max_kd, k).select("player_name", "winning_kills", "kd")


def ranked_kd_board(deaths: DataFrame, max_kd: float = 20, k: int = 500) -> DataFrame:
    """The K/D board numbered from 1 by winning kills, K/D rounded half up to 2 places."""
    board = _kd_board(deaths, max_kd, k)
    rank = F.row_number().over(Window.orderBy(F.desc("winning_kills"), F.asc("player_name")))
    return (board.select(rank.alias("rank"), "player_name", "winning_kills",
                         rounded_ratio("kills", "deaths", 2).alias("kd"))
            .orderBy("rank"))


def ranked_leaderboard(board: DataFrame, by: str) -> DataFrame:
    """Number an already cut board from 1 by ``by`` descending, then name."""
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc("player_name")))
    return board.select(rank.alias("rank"), *board.columns).orderBy("rank")


def leaderboard_page(ranked: DataFrame, order_by: list, search: str | None = None,
                     page: int = 1, size: int = 15) -> DataFrame:
    """One page of a ranked board after a case-insensitive name search.

    Rows keep their original rank; ``position`` is the place on the page.
    """
    rows = ranked
    if search:
        rows = rows.where(F.lower(F.col("player_name")).contains(search.lower()))
    pos = F.row_number().over(Window.orderBy(*order_by))
    first = (page - 1) * size + 1
    return (rows.select(pos.alias("position"), *ranked.columns)
            .where(F.col("position").between(first, first + size - 1))
            .withColumn("position", F.col("position") - (first - 1))
            .orderBy("position"))


def kda_leaderboard(deaths: DataFrame, players: DataFrame, k: int = 100) -> DataFrame:
    """Top players by (kills + assists) / deaths, kills and deaths from the death log."""
    roles = death_log_roles(deaths).where(F.col("deaths") >= 1)
    assists = (players.where(F.col("player_name").isNotNull()
                             & (F.col("player_name") != UNKNOWN_PLAYER))
               .groupBy("player_name")
               .agg(F.sum("player_assists").cast("bigint").alias("assists")))
    joined = (roles.join(assists, "player_name", "left")
              .withColumn("assists", F.coalesce(F.col("assists"), F.lit(0).cast("bigint"))))
    kda = ((F.col("kills") + F.col("assists")) / F.col("deaths")).cast("double")
    board = joined.select("player_name", "kills", "assists", "deaths", kda.alias("kda"))
    return top_k(board, k, F.desc("kda"), F.asc("player_name"))


def long_range_kills(deaths: DataFrame, min_m: float = 500) -> DataFrame:
    """Kills beyond ``min_m`` metres with all four positions present and non-zero."""
    return deaths.where(positions_nonzero() & F.col("killer_name").isNotNull()
                        & F.col("match_id").isNotNull()
                        & (kill_distance_m() > F.lit(float(min_m))))


def long_range_suspects(deaths: DataFrame, min_m: float = 500, min_kills: int = 30) -> DataFrame:
    """(match, killer) pairs with at least ``min_kills`` kills beyond ``min_m`` in one match."""
    return (long_range_kills(deaths, min_m)
            .groupBy("match_id", "killer_name").agg(F.count(F.lit(1)).alias("long_kills"))
            .where(F.col("long_kills") >= min_kills)
            .orderBy(F.desc("long_kills"), "match_id", "killer_name"))


def suspect_weapons(deaths: DataFrame, min_m: float = 500, min_kills: int = 30) -> DataFrame:
    """Causes of the long-range kills of each flagged (match, killer) pair, per killer.

    The long kills are semi-joined to the flagged pairs, so only suspects'
    kills reach the final aggregation.
    """
    long_kills = long_range_kills(deaths, min_m)
    flagged = (long_kills.groupBy("match_id", "killer_name").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_kills).select("match_id", "killer_name"))
    return (long_kills.join(flagged, ["match_id", "killer_name"], "left_semi")
            .groupBy("killer_name", F.col("killed_by").alias("weapon"))
            .agg(F.count(F.lit(1)).alias("long_kills"))
            .orderBy("killer_name", F.desc("long_kills"), "weapon"))


def suspect_profiles(suspects: DataFrame, deaths: DataFrame, players: DataFrame) -> DataFrame:
    """For each flagged name: times flagged, matches, wins and all kills in the log.

    Both fact tables are semi-joined to the flagged names before they are
    aggregated, so only the suspects' rows are shuffled.
    """
    flagged = (suspects.where(F.col("killer_name") != UNKNOWN_PLAYER)
               .groupBy(F.col("killer_name").alias("player_name"))
               .agg(F.count(F.lit(1)).alias("flagged_matches")))
    names = flagged.select("player_name")
    own = (players.where(F.col("match_id").isNotNull())
           .join(names, "player_name", "left_semi")
           .groupBy("player_name")
           .agg(F.countDistinct("match_id").alias("matches"),
                F.countDistinct(F.when(F.col("team_placement") == 1, F.col("match_id")))
                .alias("wins")))
    kills = (deaths.where(F.col("killer_name") != UNKNOWN_PLAYER)
             .select(F.col("killer_name").alias("player_name"))
             .join(names, "player_name", "left_semi")
             .groupBy("player_name").agg(F.count(F.lit(1)).alias("total_kills")))
    out = flagged.join(own, "player_name", "left").join(kills, "player_name", "left")
    return (out.select("player_name", "flagged_matches",
                       F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                       F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
                       F.coalesce("total_kills", F.lit(0)).cast("bigint").alias("total_kills"))
            .orderBy(F.desc("flagged_matches"), "player_name"))


def player_career_stats(players: DataFrame) -> DataFrame:
    """Career totals per named player, counting exact repeated rows once.

    Kill and assist totals are 0 when a player has no values; damage and
    walking distance are plain sums, null when every value is null.
    """
    rows = players.where(F.col("player_name").isNotNull()).dropDuplicates()
    return (rows.groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("team_placement") == 1).alias("wins"),
                 F.count_if(F.col("team_placement") <= 10).alias("top10"),
                 F.coalesce(F.sum("player_kills"), F.lit(0)).cast("bigint").alias("kills"),
                 F.coalesce(F.sum("player_assists"), F.lit(0)).cast("bigint").alias("assists"),
                 F.sum("player_dmg").alias("damage"),
                 (F.sum("player_dist_walk") / 1000).alias("walk_km"),
                 F.avg("team_placement").alias("avg_placement")))


def kill_count_reconciliation(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Player-matches whose reported kills differ from the kills the death log credits."""
    reported = (players.where(F.col("match_id").isNotNull() & F.col("player_name").isNotNull()
                              & F.col("player_kills").isNotNull())
                .groupBy("match_id", "player_name")
                .agg(F.max("player_kills").alias("reported_kills")))
    logged = (deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull())
              .groupBy("match_id", F.col("killer_name").alias("player_name"))
              .agg(F.count(F.lit(1)).alias("logged_kills")))
    joined = reported.join(logged, ["match_id", "player_name"], "left")
    logged_or_zero = F.coalesce(F.col("logged_kills"), F.lit(0).cast("bigint"))
    return (joined.select("match_id", "player_name", "reported_kills",
                          logged_or_zero.alias("logged_kills"))
            .where(F.col("reported_kills") != F.col("logged_kills")))


# --- the same results stated in DuckDB SQL, for the tests ---

SOLO_WIN_LEADERBOARD_SQL = """
SELECT player_name, count(*)::BIGINT AS wins FROM players
WHERE party_size = 1 AND team_placement = 1 AND player_name IS NOT NULL
GROUP BY 1 ORDER BY wins DESC, player_name LIMIT 50"""

EXTRACT_WIN_LEADERBOARD_SQL = """
SELECT player_name, count(*)::BIGINT AS wins FROM placements
WHERE team_placement = 1 AND player_name IS NOT NULL AND player_name <> ''
GROUP BY 1 ORDER BY wins DESC, player_name LIMIT 100"""

ASSIST_LEADERBOARD_SQL = """
SELECT player_name, coalesce(sum(player_assists), 0)::BIGINT AS assists FROM players
WHERE player_name IS NOT NULL GROUP BY 1 ORDER BY assists DESC, player_name LIMIT 500"""

_ROLES_SQL = """
roles AS (
  SELECT killer_name AS player_name, 1 AS k, 0 AS d,
         CASE WHEN killer_placement = 1 THEN 1 ELSE 0 END AS w FROM deaths
  UNION ALL
  SELECT victim_name, 0, 1, 0 FROM deaths),
c AS (SELECT player_name, sum(k)::BIGINT AS kills, sum(d)::BIGINT AS deaths,
             sum(w)::BIGINT AS winning_kills
      FROM roles WHERE player_name IS NOT NULL AND player_name <> '#unknown' GROUP BY 1)"""

KD_LEADERBOARD_SQL = f"""
WITH {_ROLES_SQL}
SELECT player_name, winning_kills, kills::DOUBLE / deaths AS kd FROM c
WHERE deaths >= 1 AND winning_kills >= 1 AND kills <= 20 * deaths
ORDER BY winning_kills DESC, player_name LIMIT 500"""

RANKED_KD_BOARD_SQL = f"""
WITH {_ROLES_SQL},
b AS (SELECT * FROM c WHERE deaths >= 1 AND winning_kills >= 1 AND kills <= 20 * deaths
      ORDER BY winning_kills DESC, player_name LIMIT 500)
SELECT row_number() OVER (ORDER BY winning_kills DESC, player_name)::INT AS rank, player_name,
       winning_kills, ((2 * kills * 100 + deaths) // (2 * deaths)) / 100.0 AS kd
FROM b"""

KD_BOARD_PAGE_SQL = f"""
WITH {_ROLES_SQL},
b AS (SELECT * FROM c WHERE deaths >= 1 AND winning_kills >= 1 AND kills <= 20 * deaths
      ORDER BY winning_kills DESC, player_name LIMIT 500),
r AS (SELECT row_number() OVER (ORDER BY winning_kills DESC, player_name)::INT AS rank, player_name,
             winning_kills, ((2 * kills * 100 + deaths) // (2 * deaths)) / 100.0 AS kd FROM b),
s AS (SELECT row_number() OVER (ORDER BY winning_kills DESC, kd DESC, rank)::INT AS position, *
      FROM r WHERE contains(lower(player_name), 'ka'))
SELECT position, rank, player_name, winning_kills, kd FROM s WHERE position <= 15"""

RANKED_ASSIST_BOARD_SQL = """
WITH b AS (SELECT player_name, coalesce(sum(player_assists), 0)::BIGINT AS assists FROM players
           WHERE player_name IS NOT NULL GROUP BY 1 ORDER BY assists DESC, player_name LIMIT 500)
SELECT row_number() OVER (ORDER BY assists DESC, player_name)::INT AS rank, player_name, assists
FROM b"""

KDA_LEADERBOARD_SQL = f"""
WITH {_ROLES_SQL},
a AS (SELECT player_name, sum(player_assists)::BIGINT AS assists FROM players
      WHERE player_name IS NOT NULL GROUP BY 1)
SELECT c.player_name, c.kills, coalesce(a.assists, 0)::BIGINT AS assists, c.deaths,
       (c.kills + coalesce(a.assists, 0))::DOUBLE / c.deaths AS kda
FROM c LEFT JOIN a ON c.player_name = a.player_name
WHERE c.deaths >= 1 ORDER BY kda DESC, c.player_name LIMIT 100"""

_LONG_KILLS_SQL = """
SELECT match_id, killer_name FROM deaths
WHERE killer_position_x IS NOT NULL AND killer_position_x <> 0
  AND killer_position_y IS NOT NULL AND killer_position_y <> 0
  AND victim_position_x IS NOT NULL AND victim_position_x <> 0
  AND victim_position_y IS NOT NULL AND victim_position_y <> 0
  AND killer_name IS NOT NULL AND match_id IS NOT NULL
  AND sqrt((killer_position_x - victim_position_x) * (killer_position_x - victim_position_x)
         + (killer_position_y - victim_position_y) * (killer_position_y - victim_position_y))
      / 100 > 500"""

LONG_RANGE_SUSPECTS_SQL = f"""
SELECT match_id, killer_name, count(*)::BIGINT AS long_kills FROM ({_LONG_KILLS_SQL})
GROUP BY 1, 2 HAVING count(*) >= 30"""

SUSPECT_PROFILES_SQL = f"""
WITH s AS (SELECT match_id, killer_name FROM ({_LONG_KILLS_SQL}) GROUP BY 1, 2
           HAVING count(*) >= 30),
f AS (SELECT killer_name AS player_name, count(*)::BIGINT AS flagged_matches FROM s
      WHERE killer_name <> '#unknown' GROUP BY 1),
p AS (SELECT player_name, count(DISTINCT match_id)::BIGINT AS matches,
             count(DISTINCT CASE WHEN team_placement = 1 THEN match_id END)::BIGINT AS wins
      FROM players WHERE match_id IS NOT NULL GROUP BY 1),
k AS (SELECT killer_name AS player_name, count(*)::BIGINT AS total_kills FROM deaths GROUP BY 1)
SELECT f.player_name, f.flagged_matches, coalesce(p.matches, 0)::BIGINT AS matches,
       coalesce(p.wins, 0)::BIGINT AS wins, coalesce(k.total_kills, 0)::BIGINT AS total_kills
FROM f LEFT JOIN p ON f.player_name = p.player_name LEFT JOIN k ON f.player_name = k.player_name"""

PLAYER_CAREER_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM players WHERE player_name IS NOT NULL)
SELECT player_name, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE team_placement = 1)::BIGINT AS wins,
       count(*) FILTER (WHERE team_placement <= 10)::BIGINT AS top10,
       coalesce(sum(player_kills), 0)::BIGINT AS kills,
       coalesce(sum(player_assists), 0)::BIGINT AS assists,
       sum(player_dmg)::DOUBLE AS damage,
       sum(player_dist_walk)::DOUBLE / 1000 AS walk_km,
       avg(team_placement)::DOUBLE AS avg_placement
FROM r GROUP BY 1"""

KILL_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT match_id, player_name, max(player_kills) AS reported_kills FROM players
           WHERE match_id IS NOT NULL AND player_name IS NOT NULL AND player_kills IS NOT NULL
           GROUP BY 1, 2),
l AS (SELECT match_id, killer_name, count(*)::BIGINT AS logged_kills FROM deaths
      WHERE match_id IS NOT NULL AND killer_name IS NOT NULL GROUP BY 1, 2)
SELECT r.match_id, r.player_name, r.reported_kills,
       coalesce(l.logged_kills, 0)::BIGINT AS logged_kills
FROM r LEFT JOIN l ON r.match_id = l.match_id AND r.player_name = l.killer_name
WHERE r.reported_kills <> coalesce(l.logged_kills, 0)"""

SUSPECT_WEAPONS_SQL = f"""
WITH k AS (SELECT match_id, killer_name, killed_by FROM deaths
           WHERE killer_position_x IS NOT NULL AND killer_position_x <> 0
             AND killer_position_y IS NOT NULL AND killer_position_y <> 0
             AND victim_position_x IS NOT NULL AND victim_position_x <> 0
             AND victim_position_y IS NOT NULL AND victim_position_y <> 0
             AND killer_name IS NOT NULL AND match_id IS NOT NULL
             AND sqrt((killer_position_x - victim_position_x) * (killer_position_x - victim_position_x)
                    + (killer_position_y - victim_position_y) * (killer_position_y - victim_position_y))
                 / 100 > 500),
f AS (SELECT match_id, killer_name FROM k GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT k.killer_name, k.killed_by AS weapon, count(*)::BIGINT AS long_kills
FROM k JOIN f ON k.match_id = f.match_id AND k.killer_name = f.killer_name GROUP BY 1, 2"""
