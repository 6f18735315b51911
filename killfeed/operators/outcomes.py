"""How kills relate to winning, and simple game-clock summaries.

The aggregations group by small keys (kill count, team size), so their results
are bounded; windows are only applied to those aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def winner_kill_histogram(players: DataFrame, party_size: int | None = 1,
                          win_placement: int = 1) -> DataFrame:
    """Number of winners at each kill count, most frequent first."""
    kept = players.where((F.col("team_placement") == win_placement)
                         & F.col("player_kills").isNotNull())
    if party_size is not None:
        kept = kept.where(F.col("party_size") == party_size)
    return (kept.groupBy(F.col("player_kills").alias("kills"))
            .agg(F.count(F.lit(1)).alias("wins"))
            .orderBy(F.desc("wins"), "kills"))


def winner_kill_curve(histogram: DataFrame, max_kills: int = 30) -> DataFrame:
    """The histogram cut to ``kills <= max_kills``, by kills ascending."""
    return histogram.where(F.col("kills") <= max_kills).orderBy("kills")


def win_rate_by_kills(players: DataFrame, match_mode: str | None = "tpp",
                      party_size: int | None = None, win_placement: int = 1) -> DataFrame:
    """Per team size and individual kill count: rows, wins and the win rate.

    ``win_placement`` picks the placement that counts as a win (first by
    default). The rate is always ``wins / players``, including kill counts
    whose rows all won or all lost.
    """
    kept = players.where(F.col("party_size").isNotNull() & F.col("player_kills").isNotNull()
                         & F.col("team_placement").isNotNull())
    if match_mode is not None:
        kept = kept.where(F.col("match_mode") == match_mode)
    if party_size is not None:
        kept = kept.where(F.col("party_size") == party_size)
    agg = (kept.groupBy("party_size", F.col("player_kills").alias("kills"))
           .agg(F.count(F.lit(1)).alias("players"),
                F.count_if(F.col("team_placement") == win_placement).alias("wins")))
    return (agg.withColumn("win_rate", (F.col("wins") / F.col("players")).cast("double"))
            .orderBy("party_size", "kills"))


def win_share_by_team_kills(players: DataFrame, match_mode: str | None = "tpp",
                            party_size: int | None = None) -> DataFrame:
    """Share of wins by the winning team's kills per member, within each team size."""
    kept = players.where((F.col("team_placement") == 1) & F.col("party_size").isNotNull()
                         & F.col("match_id").isNotNull() & F.col("team_id").isNotNull())
    if match_mode is not None:
        kept = kept.where(F.col("match_mode") == match_mode)
    if party_size is not None:
        kept = kept.where(F.col("party_size") == party_size)
    teams = (kept.groupBy("party_size", "match_id", "team_id")
             .agg(F.sum(F.coalesce(F.col("player_kills"), F.lit(0))).alias("team_kills")))
    per_member = F.when(F.col("party_size") != 0,
                        F.floor(F.col("team_kills") / F.col("party_size"))).cast("bigint")
    counts = (teams.groupBy("party_size", per_member.alias("kills_per_member"))
              .agg(F.count(F.lit(1)).alias("wins")))
    share = F.col("wins") / F.sum("wins").over(Window.partitionBy("party_size"))
    return (counts.withColumn("share", share.cast("double"))
            .orderBy("party_size", "kills_per_member"))


def win_rate_slices(rates: DataFrame, top: int = 10) -> DataFrame:
    """Per team size, the ``top`` kill counts by win rate, with each slice's percentage.

    ``pct`` is the slice's share of the slices shown (after the cut), null when
    their rates sum to zero.
    """
    rank = F.row_number().over(Window.partitionBy("party_size")
                               .orderBy(F.desc("win_rate"), F.asc("kills")))
    kept = rates.withColumn("_r", rank).where(F.col("_r") <= top).drop("_r")
    total = F.sum("win_rate").over(Window.partitionBy("party_size"))
    pct = F.when(total != 0, 100 * F.col("win_rate") / total)
    return (kept.select("party_size", "kills", "win_rate", pct.cast("double").alias("pct"))
            .orderBy("party_size", F.desc("win_rate"), "kills"))


def team_size_kill_share(players: DataFrame) -> DataFrame:
    """Per match mode: kills reported by solo, duo and squad players and their share.

    Kills are the players' own reported counts (null counts as none); the share
    is of all kills reported in that mode.
    """
    kept = players.where(F.col("match_mode").isNotNull() & F.col("party_size").isNotNull())
    counts = (kept.groupBy("match_mode", "party_size")
              .agg(F.coalesce(F.sum("player_kills"), F.lit(0)).cast("bigint").alias("kills")))
    total = F.sum("kills").over(Window.partitionBy("match_mode"))
    share = F.when(total != 0, F.col("kills") / total).cast("double")
    return counts.withColumn("share", share).orderBy("match_mode", "party_size")


def distinct_death_times(deaths: DataFrame) -> DataFrame:
    """Sorted distinct game-clock values of deaths."""
    return (deaths.where(F.col("time").isNotNull()).select("time").distinct()
            .orderBy("time"))


# --- the same results stated in DuckDB SQL, for the tests ---

SOLO_WINNER_KILL_HISTOGRAM_SQL = """
SELECT player_kills AS kills, count(*)::BIGINT AS wins FROM players
WHERE party_size = 1 AND team_placement = 1 AND player_kills IS NOT NULL GROUP BY 1"""

WINNER_KILL_CURVE_SQL = """
SELECT player_kills AS kills, count(*)::BIGINT AS wins FROM players
WHERE party_size = 1 AND team_placement = 1 AND player_kills IS NOT NULL AND player_kills <= 30
GROUP BY 1 ORDER BY 1"""

WIN_RATE_BY_KILLS_SQL = """
SELECT party_size, player_kills AS kills, count(*)::BIGINT AS players,
       count(*) FILTER (WHERE team_placement = 1)::BIGINT AS wins,
       (count(*) FILTER (WHERE team_placement = 1))::DOUBLE / count(*) AS win_rate
FROM players
WHERE match_mode = 'tpp' AND party_size IS NOT NULL AND player_kills IS NOT NULL
  AND team_placement IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

WIN_SHARE_BY_TEAM_KILLS_SQL = """
WITH teams AS (
  SELECT party_size, match_id, team_id, sum(coalesce(player_kills, 0)) AS team_kills
  FROM players
  WHERE match_mode = 'tpp' AND team_placement = 1 AND party_size IS NOT NULL
    AND match_id IS NOT NULL AND team_id IS NOT NULL
  GROUP BY 1, 2, 3),
c AS (SELECT party_size, floor(team_kills / party_size)::BIGINT AS kills_per_member,
             count(*)::BIGINT AS wins FROM teams GROUP BY 1, 2)
SELECT party_size, kills_per_member, wins,
       wins::DOUBLE / sum(wins) OVER (PARTITION BY party_size) AS share FROM c"""

WIN_RATE_PIE_SLICES_SQL = """
WITH r AS (
  SELECT party_size, player_kills AS kills,
         (count(*) FILTER (WHERE team_placement = 1))::DOUBLE / count(*) AS win_rate
  FROM players
  WHERE match_mode = 'tpp' AND party_size IS NOT NULL AND player_kills IS NOT NULL
    AND team_placement IS NOT NULL
  GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY party_size ORDER BY win_rate DESC, kills) AS rn
      FROM r)
SELECT party_size, kills, win_rate,
       CASE WHEN sum(win_rate) OVER (PARTITION BY party_size) <> 0
            THEN 100 * win_rate / sum(win_rate) OVER (PARTITION BY party_size) END AS pct
FROM k WHERE rn <= 10"""

DISTINCT_DEATH_TIMES_SQL = """
SELECT DISTINCT time FROM deaths WHERE time IS NOT NULL ORDER BY time"""

TEAM_SIZE_KILL_SHARE_SQL = """
WITH c AS (SELECT match_mode, party_size, coalesce(sum(player_kills), 0)::BIGINT AS kills
           FROM players WHERE match_mode IS NOT NULL AND party_size IS NOT NULL GROUP BY 1, 2)
SELECT match_mode, party_size, kills,
       CASE WHEN sum(kills) OVER (PARTITION BY match_mode) <> 0
            THEN kills::DOUBLE / sum(kills) OVER (PARTITION BY match_mode) END AS share
FROM c"""
