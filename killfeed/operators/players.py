"""Who plays with whom, who comes back, how many play, and each player's own page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import kill_distance_m, positions_nonzero, utc_day, utc_start
from killfeed.operators.leaderboards import RANKED_KD_BOARD_SQL, ranked_kd_board
from killfeed.schemas import BASIC_EXCLUSIONS, UNKNOWN_PLAYER


def frequent_teammates(players: DataFrame, min_matches: int = 2) -> DataFrame:
    """Pairs of players who shared a team in at least ``min_matches`` matches, and their wins together.

    A match counts as won when either player's row in the shared team came first.
    """
    members = (players.where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull()
                             & F.col("player_name").isNotNull())
               .groupBy("match_id", "team_id", "player_name")
               .agg(F.max(F.coalesce(F.col("team_placement") == 1, F.lit(False))).alias("won")))
    # Both sides of the join are dealt out by team, so Spark shuffles the members once.
    a = members.select("match_id", "team_id", F.col("player_name").alias("player_a"), F.col("won").alias("won_a"))
    b = members.select("match_id", "team_id", F.col("player_name").alias("player_b"), F.col("won").alias("won_b"))
    together = (a.join(b, ["match_id", "team_id"]).where("player_a < player_b")
                .groupBy("player_a", "player_b", "match_id").agg(F.max(F.expr("won_a or won_b")).alias("won")))
    return (together.groupBy("player_a", "player_b")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if("won").alias("wins"))
            .where(F.col("matches") >= min_matches))


def weekly_retention(players: DataFrame) -> DataFrame:
    """Of the players who started in each week (from Monday, UTC), how many play in each week since."""
    day = F.when(utc_start().isNotNull(), F.substring("date", 1, 10).try_cast("date"))
    weeks = (players.where(F.col("player_name").isNotNull())
             .select("player_name", F.date_sub(day, F.weekday(day)).alias("week")).where("week is not null"))
    # A player's distinct weeks are few however often they play.
    careers = weeks.groupBy("player_name").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (careers.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", F.expr("cast(datediff(week, cohort_week) / 7 as int)").alias("week_no"))
              .agg(F.count(F.lit(1)).alias("active_players")))
    # Everybody plays in their first week, so its count is the size of the cohort.
    first = F.max(F.when(F.col("week_no") == 0, F.col("active_players"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_players", first)
            .withColumn("retention", F.col("active_players") / F.col("cohort_players")))


def daily_player_sketches(players: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct named players of each day (UTC), of 16 KB at most.

    Merging a day's sketches twice changes nothing, so a day may be summarised again.
    """
    return (players.where(F.col("player_name").isNotNull()).withColumn("day", utc_day(utc_start()))
            .where("day is not null").groupBy("day").agg(F.hll_sketch_agg("player_name", precision).alias("sketch")))


def active_players(sketches: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Distinct players over the last days up to each day with players, estimated from daily sketches alone.

    Returns ``day`` and a column ``players_<n>d`` for every number of days in ``ranges``; errors stay around 1 %.
    """
    daily = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("ago")
    spread = daily.select("sketch", F.col("day").alias("active"), ago).select(
        F.expr("date_add(active, ago)").alias("day"), "ago", "sketch")
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("sketch")))).alias(f"players_{n}d")
                 for n in ranges]
    return spread.join(daily.select("day"), "day").groupBy("day").agg(*estimates)


def _most(count: str, name: str) -> Column:
    """The name with the greatest count, ties to the smallest, as (minus the count, name)."""
    return F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col(count)).alias("rank"), F.col(name).alias("name"))))


def player_pages(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Record, favourite weapon, longest kill, worst enemy and K/D rank of everybody named in either table.

    Kills are counted per player and weapon, and deaths per player and killer, before a player's rows meet.
    """
    def known(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(name) != UNKNOWN_PLAYER)

    record = (players.where(known("player_name")).groupBy("player_name", "match_id")
              .agg(F.max(F.coalesce(F.col("team_placement") == 1, F.lit(False))).alias("won"))
              .groupBy("player_name").agg(F.count("match_id").alias("matches"),
                                          F.count_if(F.col("won") & F.col("match_id").isNotNull()).alias("wins")))
    counted = F.when(~F.col("killed_by").isin(*BASIC_EXCLUSIONS), F.col("killed_by")).alias("weapon")
    made = (deaths.where(known("killer_name")).groupBy(F.col("killer_name").alias("player_name"), counted)
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.when(positions_nonzero(), kill_distance_m())).alias("longest"))
            .groupBy("player_name").agg(F.sum("n").alias("kills"), _most("n", "weapon").alias("favourite"),
                                        F.max("longest").alias("longest_kill_m")))
    enemy = F.when(known("killer_name") & (F.col("killer_name") != F.col("victim_name")), F.col("killer_name"))
    suffered = (deaths.where(known("victim_name")).groupBy(F.col("victim_name").alias("player_name"), enemy.alias("enemy"))
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("player_name").agg(F.sum("n").alias("deaths"), _most("n", "enemy").alias("nemesis")))
    board = ranked_kd_board(deaths).select("player_name", F.col("rank").alias("kd_rank"))
    pages = record.join(made, "player_name", "full").join(suffered, "player_name", "full").join(board, "player_name", "left")

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return pages.select("player_name", *map(number, ("matches", "wins", "kills", "deaths")),
                        F.col("favourite.name").alias("favourite_weapon"), "longest_kill_m",
                        F.col("nemesis.name").alias("nemesis"),
                        F.coalesce(-F.col("nemesis.rank"), F.lit(0)).cast("long").alias("nemesis_kills"), "kd_rank")


# --- the same results stated in DuckDB SQL, for the tests ---

FREQUENT_TEAMMATES_SQL = """
SELECT a.player_name AS player_a, b.player_name AS player_b, count(DISTINCT a.match_id)::BIGINT AS matches,
       count(DISTINCT a.match_id) FILTER (a.team_placement = 1 OR b.team_placement = 1)::BIGINT AS wins
FROM players a JOIN players b ON a.match_id = b.match_id AND a.team_id = b.team_id AND a.player_name < b.player_name
GROUP BY 1, 2 HAVING count(DISTINCT a.match_id) >= 2"""

WEEKLY_PLAYER_RETENTION_SQL = r"""
WITH w AS (SELECT DISTINCT player_name, date_trunc('week', try_strptime(left(date, 19), '%Y-%m-%dT%H:%M:%S'))::DATE AS week
           FROM players WHERE player_name IS NOT NULL
             AND regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000')),
c AS (SELECT player_name, min(week) AS cohort_week FROM w WHERE week IS NOT NULL GROUP BY 1),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_players FROM c GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*)::BIGINT AS active_players,
       any_value(cohort_players) AS cohort_players, count(*)::DOUBLE / any_value(cohort_players) AS retention
FROM w JOIN c USING (player_name) JOIN s USING (cohort_week) WHERE week IS NOT NULL GROUP BY 1, 2"""

PLAYER_PAGES_SQL = f"""
WITH names AS (SELECT player_name AS p FROM players UNION SELECT killer_name FROM deaths UNION SELECT victim_name FROM deaths),
r AS (SELECT player_name AS p, count(DISTINCT match_id)::BIGINT AS matches,
             count(DISTINCT match_id) FILTER (team_placement = 1)::BIGINT AS wins FROM players GROUP BY 1),
k AS (SELECT killer_name AS p, count(*)::BIGINT AS kills, max(sqrt((killer_position_x - victim_position_x) ** 2
               + (killer_position_y - victim_position_y) ** 2) / 100) FILTER (killer_position_x <> 0 AND killer_position_y <> 0
               AND victim_position_x <> 0 AND victim_position_y <> 0) AS longest_kill_m FROM deaths GROUP BY 1),
d AS (SELECT victim_name AS p, count(*)::BIGINT AS deaths FROM deaths GROUP BY 1),
w AS (SELECT killer_name AS p, killed_by AS favourite_weapon FROM deaths
      WHERE killed_by NOT IN ('Down and Out', 'Bluezone', 'Punch') GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY killer_name ORDER BY count(*) DESC, killed_by) = 1),
n AS (SELECT victim_name AS p, killer_name AS nemesis, count(*)::BIGINT AS nemesis_kills FROM deaths
      WHERE killer_name <> '#unknown' AND killer_name <> victim_name GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY victim_name ORDER BY count(*) DESC, killer_name) = 1),
b AS ({RANKED_KD_BOARD_SQL})
SELECT names.p AS player_name, coalesce(matches, 0) AS matches, coalesce(wins, 0) AS wins, coalesce(kills, 0) AS kills,
       coalesce(deaths, 0) AS deaths, favourite_weapon, longest_kill_m, nemesis, coalesce(nemesis_kills, 0) AS nemesis_kills,
       b.rank AS kd_rank
FROM names LEFT JOIN r USING (p) LEFT JOIN k USING (p) LEFT JOIN d USING (p) LEFT JOIN w USING (p) LEFT JOIN n USING (p)
LEFT JOIN b ON b.player_name = names.p WHERE names.p <> '#unknown'"""
