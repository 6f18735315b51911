"""Per-match and per-day summaries, kill streaks and data-quality counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import cause_group, utc_start
from killfeed.schemas import UNKNOWN_PLAYER


def _single_value(col: str) -> F.Column:
    """The column's only distinct non-null value in the group, else null."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def match_summary(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """One line per match: map, mode, team size, players, teams, deaths, last death, winners."""
    def distinct(col: str) -> F.Column:
        # A match has some hundred players, so their names fit one row; counting them there needs one shuffle.
        return F.size(F.collect_set(col)).cast("bigint")

    per_players = (players.where(F.col("match_id").isNotNull())
                   .groupBy("match_id")
                   .agg(_single_value("match_mode").alias("match_mode"),
                        _single_value("party_size").alias("party_size"),
                        distinct("player_name").alias("players"), distinct("team_id").alias("teams"),
                        F.array_sort(F.collect_set(F.when(F.col("team_placement") == 1,
                                                          F.col("player_name"))))
                        .alias("winners")))
    per_deaths = (deaths.where(F.col("match_id").isNotNull())
                  .groupBy("match_id")
                  .agg(_single_value("map_name").alias("map_name"),
                       F.count(F.lit(1)).alias("deaths"),
                       F.max("time").alias("last_death_time")))
    joined = per_players.join(per_deaths, "match_id", "left")
    return (joined.select("match_id", "map_name", "match_mode", "party_size", "players", "teams",
                          F.coalesce("deaths", F.lit(0)).cast("bigint").alias("deaths"),
                          "last_death_time", "winners"))


def match_durations(deaths: DataFrame, landing_s: int = 250, late_s: int = 1200) -> DataFrame:
    """Per match: first and last death time, and deaths while landing, midway and late."""
    time = F.col("time")
    return (deaths.where(F.col("match_id").isNotNull() & time.isNotNull()).groupBy("match_id")
            .agg(F.min(time).alias("first_death_time"), F.max(time).alias("last_death_time"),
                 F.count_if(time < landing_s).alias("landing_deaths"),
                 F.count_if((time >= landing_s) & (time < late_s)).alias("mid_deaths"),
                 F.count_if(time >= late_s).alias("late_deaths")))


def missing_players(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Player records that the death log proves but the player table lacks.

    A pair of match and name is missing when the match has player rows, but none of that name.
    Match details are taken from its player rows where they agree; kills, survival time
    and placement come from the death log, whose exact repeats count once.

    Both tables are dealt out by match, once: repeats, names and details then meet without moving again,
    and a match's rows travel side by side, where they pack well. A match has some hundred players, so
    their names fit one row.
    """
    by_match = deaths.where(F.col("match_id").isNotNull()).repartition("match_id")
    roles = by_match.distinct().select("match_id", F.inline(F.array(
        F.struct(F.col("killer_name").alias("player_name"), F.col("killer_placement").alias("place"),
                 F.lit(1).alias("kill"), F.lit(None).cast("int").alias("died")),
        F.struct(F.col("victim_name").alias("player_name"), F.col("victim_placement").alias("place"),
                 F.lit(0).alias("kill"), F.col("time").alias("died")))))
    seen = (roles.where(F.col("player_name") != UNKNOWN_PLAYER).groupBy("match_id", "player_name")
            .agg(F.sum("kill").alias("player_kills"), F.max("died").cast("double").alias("player_survive_time"),
                 F.min("place").alias("team_placement")))
    details = ["date", "game_size", "match_mode", "party_size"]
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in details]
    known = (players.where(F.col("match_id").isNotNull()).groupBy("match_id")
             .agg(*agreed, F.collect_set("player_name").alias("names")))
    return (seen.join(known, "match_id").where(~F.array_contains("names", F.col("player_name")))
            .select("match_id", "player_name", *details, "player_kills", "player_survive_time", "team_placement"))


def timed_deaths(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Every death with its match's mode, team size and start, and the death's own time.

    A detail is null where the match's player rows disagree on it or have none.
    """
    details = (players.where(F.col("match_id").isNotNull()).groupBy("match_id")
               .agg(_single_value("match_mode").alias("match_mode"), _single_value("party_size").alias("party_size"),
                    utc_start(_single_value("date")).alias("match_start")))
    return (deaths.join(details, "match_id", "left")
            .select(*deaths.columns, "match_mode", "party_size", "match_start",
                    F.expr("timestampadd(SECOND, time, match_start)").alias("event_time")))


def resent_match_changes(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """How many stored rows of each match sent again have no equal landed row, and the other way round.

    Both tables have the same columns. Equal rows are counted on each side before they meet, so a row
    stored three times and landed once leaves two without a partner. Only matches on both sides are reported.
    """
    columns = stored.columns
    again = stored.join(landed.select("match_id").distinct(), "match_id", "left_semi").select(*columns)
    both = (again.withColumn("side", F.lit(0)).unionByName(landed.select(*columns).withColumn("side", F.lit(1)))
            .where(F.col("match_id").isNotNull()))
    rows = both.groupBy(*columns).agg(F.count_if(F.col("side") == 0).alias("old"), F.count_if(F.col("side") == 1).alias("new"))
    return (rows.groupBy("match_id")
            .agg(F.sum("old").alias("stored_rows"), F.sum("new").alias("landed_rows"),
                 F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed_rows"),
                 F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added_rows"))
            .where("stored_rows > 0"))


def first_blood(deaths: DataFrame) -> DataFrame:
    """The earliest kill of each match; ties give several rows, repeats appear once.

    The per-match minimum is a partial aggregation; the death log is then
    semi-joined back on (match, time), which adaptive execution can split
    when one match is very large (a window would put a whole match in one task).
    """
    kills = deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull()
                         & F.col("time").isNotNull())
    first = kills.groupBy("match_id").agg(F.min("time").alias("time"))
    return (kills.join(first, ["match_id", "time"], "left_semi")
            .select("match_id", "time", "killer_name", "victim_name", "killed_by")
            .distinct())


def friendly_fire(deaths: DataFrame) -> DataFrame:
    """Per match: deaths caused by a teammate and self-inflicted deaths."""
    kept = deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull()
                        & F.col("victim_name").isNotNull() & F.col("killer_placement").isNotNull()
                        & F.col("victim_placement").isNotNull()
                        & (F.col("killer_name") != UNKNOWN_PLAYER)
                        & (F.col("victim_name") != UNKNOWN_PLAYER))
    same_name = F.col("killer_name") == F.col("victim_name")
    team = ~same_name & (F.col("killer_placement") == F.col("victim_placement"))
    kept = kept.where(same_name | team)
    return (kept.groupBy("match_id")
            .agg(F.count_if(team).alias("team_kills"), F.count_if(same_name).alias("self_kills")))


def movement_by_placement(players: DataFrame) -> DataFrame:
    """Average walking, riding and survival per placement decile and team size."""
    kept = players.where(F.col("party_size").isNotNull() & F.col("game_size").isNotNull()
                         & F.col("team_placement").isNotNull()
                         & F.col("player_dist_walk").isNotNull()
                         & F.col("player_dist_ride").isNotNull()
                         & F.col("player_survive_time").isNotNull()
                         & (F.col("game_size") >= 1))
    raw = F.floor(10 * (F.col("team_placement") - 1) / F.col("game_size"))
    decile = F.least(F.greatest(raw, F.lit(0)), F.lit(9)).cast("int")
    return (kept.groupBy("party_size", decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("players"),
                 F.avg("player_dist_walk").alias("avg_walk_m"),
                 F.avg("player_dist_ride").alias("avg_ride_m"),
                 F.avg("player_survive_time").alias("avg_survive_s"))
            .orderBy("party_size", "decile"))


def daily_activity(players: DataFrame) -> DataFrame:
    """Matches, player rows and distinct players per day (date text prefix) and mode."""
    kept = players.where(F.col("date").isNotNull() & F.col("match_mode").isNotNull())
    return (kept.groupBy(F.substring("date", 1, 10).alias("day"), "match_mode")
            .agg(F.countDistinct("match_id").alias("matches"),
                 F.count(F.lit(1)).alias("player_rows"),
                 F.countDistinct("player_name").alias("players"))
            .orderBy("day", "match_mode"))


def approx_distinct_players_by_day(players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct named players per day.

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of players; ``rsd=0.01`` keeps every day well inside 5 %.
    """
    kept = players.where(F.col("date").isNotNull() & F.col("player_name").isNotNull())
    return (kept.groupBy(F.substring("date", 1, 10).alias("day"))
            .agg(F.approx_count_distinct("player_name", rsd).alias("players"))
            .orderBy("day"))


def death_timeline(deaths: DataFrame) -> DataFrame:
    """Deaths per game minute and map, split into zone, environment and weapon deaths."""
    kept = deaths.where(F.col("map_name").isNotNull() & F.col("time").isNotNull()
                        & F.col("killed_by").isNotNull())
    minute = F.floor(F.col("time") / 60).cast("int")
    return (kept.groupBy("map_name", minute.alias("minute"), cause_group().alias("cause_group"))
            .agg(F.count(F.lit(1)).alias("deaths"))
            .orderBy("map_name", "minute", "cause_group"))


def kill_streaks(deaths: DataFrame, gap_s: int = 10, min_streak: int = 3) -> DataFrame:
    """(match, killer) pairs that chained at least ``min_streak`` kills ``gap_s`` apart.

    Exact repeated rows count once. Streaks are gaps-and-islands over each
    killer's kills in time order: a new streak starts where the gap to the
    previous kill exceeds ``gap_s``. The window is partitioned by (match,
    killer), a key far finer than a match.
    """
    key = ["match_id", "killer_name"]
    # De-duplicating before anything else lets partial aggregation collapse
    # repeated rows in each task, so a heavily repeated row never crowds one
    # task; the window then shuffles only distinct kills by (match, killer).
    kills = (deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull()
                          & F.col("time").isNotNull()
                          & (F.col("killer_name") != UNKNOWN_PLAYER))
             .dropDuplicates())
    w = Window.partitionBy(*key).orderBy("time")
    gap = F.col("time") - F.lag("time").over(w)
    starts = F.when(gap.isNull() | (gap > gap_s), 1).otherwise(0)
    marked = kills.select(*key, "time", starts.alias("_start"))
    streak_id = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    streaks = (marked.select(*key, "time", streak_id.alias("_streak"))
               .groupBy(*key, "_streak")
               .agg(F.count(F.lit(1)).cast("int").alias("length"),
                    F.min("time").alias("start")))
    best = (streaks.groupBy(*key)
            .agg(F.max(F.struct("length", (-F.col("start")).alias("neg_start"))).alias("best")))
    return (best.select(*key, F.col("best.length").alias("longest_streak"),
                        (-F.col("best.neg_start")).cast("int").alias("streak_start"))
            .where(F.col("longest_streak") >= min_streak)
            .orderBy(F.desc("longest_streak"), "match_id", "killer_name"))


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal) and exact repeats."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return (out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .orderBy("table_name"))


# --- the same results stated in DuckDB SQL, for the tests ---

MATCH_SUMMARY_SQL = """
WITH p AS (
  SELECT match_id,
         CASE WHEN min(match_mode) = max(match_mode) THEN min(match_mode) END AS match_mode,
         CASE WHEN min(party_size) = max(party_size) THEN min(party_size) END AS party_size,
         count(DISTINCT player_name)::BIGINT AS players, count(DISTINCT team_id)::BIGINT AS teams,
         list_sort(coalesce(list(DISTINCT player_name) FILTER (WHERE team_placement = 1
                                                              AND player_name IS NOT NULL),
                            []::VARCHAR[])) AS winners
  FROM players WHERE match_id IS NOT NULL GROUP BY 1),
d AS (SELECT match_id, CASE WHEN min(map_name) = max(map_name) THEN min(map_name) END AS map_name,
             count(*)::BIGINT AS deaths, max(time) AS last_death_time
      FROM deaths WHERE match_id IS NOT NULL GROUP BY 1)
SELECT p.match_id, d.map_name, p.match_mode, p.party_size, p.players, p.teams,
       coalesce(d.deaths, 0)::BIGINT AS deaths, d.last_death_time, p.winners
FROM p LEFT JOIN d ON p.match_id = d.match_id"""

FIRST_BLOOD_PER_MATCH_SQL = """
WITH k AS (SELECT * FROM deaths
           WHERE match_id IS NOT NULL AND killer_name IS NOT NULL AND time IS NOT NULL),
f AS (SELECT match_id, min(time) AS time FROM k GROUP BY 1)
SELECT DISTINCT k.match_id, k.time, k.killer_name, k.victim_name, k.killed_by
FROM k JOIN f ON k.match_id = f.match_id AND k.time = f.time"""

FRIENDLY_FIRE_DEATHS_SQL = """
WITH k AS (SELECT * FROM deaths
           WHERE match_id IS NOT NULL AND killer_name IS NOT NULL AND victim_name IS NOT NULL
             AND killer_placement IS NOT NULL AND victim_placement IS NOT NULL
             AND killer_name <> '#unknown' AND victim_name <> '#unknown')
SELECT match_id,
       count(*) FILTER (WHERE killer_name <> victim_name
                          AND killer_placement = victim_placement)::BIGINT AS team_kills,
       count(*) FILTER (WHERE killer_name = victim_name)::BIGINT AS self_kills
FROM k GROUP BY 1
HAVING count(*) FILTER (WHERE killer_name = victim_name OR killer_placement = victim_placement) > 0"""

MOVEMENT_BY_PLACEMENT_SQL = """
SELECT party_size,
       least(greatest(floor(10 * (team_placement - 1) / game_size), 0), 9)::INT AS decile,
       count(*)::BIGINT AS players, avg(player_dist_walk) AS avg_walk_m,
       avg(player_dist_ride) AS avg_ride_m, avg(player_survive_time) AS avg_survive_s
FROM players
WHERE party_size IS NOT NULL AND game_size IS NOT NULL AND team_placement IS NOT NULL
  AND player_dist_walk IS NOT NULL AND player_dist_ride IS NOT NULL
  AND player_survive_time IS NOT NULL AND game_size >= 1
GROUP BY 1, 2"""

DAILY_ACTIVITY_SQL = """
SELECT substr(date, 1, 10) AS day, match_mode, count(DISTINCT match_id)::BIGINT AS matches,
       count(*)::BIGINT AS player_rows, count(DISTINCT player_name)::BIGINT AS players
FROM players WHERE date IS NOT NULL AND match_mode IS NOT NULL GROUP BY 1, 2"""

DEATH_TIMELINE_BY_CAUSE_SQL = """
SELECT map_name, floor(time / 60)::INT AS minute,
       CASE WHEN killed_by IN ('Bluezone', 'RedZone') THEN 'zone'
            WHEN killed_by IN ('Falling', 'Drown') THEN 'environment' ELSE 'weapon' END
         AS cause_group,
       count(*)::BIGINT AS deaths
FROM deaths WHERE map_name IS NOT NULL AND time IS NOT NULL AND killed_by IS NOT NULL
GROUP BY 1, 2, 3"""

KILL_STREAKS_SQL = """
WITH k AS (SELECT DISTINCT * FROM deaths
           WHERE match_id IS NOT NULL AND killer_name IS NOT NULL AND time IS NOT NULL
             AND killer_name <> '#unknown'),
g AS (SELECT match_id, killer_name, time,
             CASE WHEN time - lag(time) OVER (PARTITION BY match_id, killer_name ORDER BY time) <= 10
                  THEN 0 ELSE 1 END AS s FROM k),
i AS (SELECT *, sum(s) OVER (PARTITION BY match_id, killer_name ORDER BY time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
st AS (SELECT match_id, killer_name, sid, count(*) AS len, min(time) AS start FROM i
       GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY match_id, killer_name
                                   ORDER BY len DESC, start) AS rn FROM st)
SELECT match_id, killer_name, len::INT AS longest_streak, start::INT AS streak_start
FROM b WHERE rn = 1 AND len >= 3"""

REPEATED_ROW_REPORT_SQL = """
SELECT 'players' AS table_name, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM players))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM players)))::BIGINT AS repeated_rows
FROM players
UNION ALL
SELECT 'deaths', count(*)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deaths))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deaths)))::BIGINT
FROM deaths
UNION ALL
SELECT 'placements', count(*)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM placements))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM placements)))::BIGINT
FROM placements"""

DEATH_EVENTS_SQL = r"""
WITH m AS (SELECT match_id, CASE WHEN min(match_mode) = max(match_mode) THEN min(match_mode) END AS match_mode,
                  CASE WHEN min(party_size) = max(party_size) THEN min(party_size) END AS party_size,
                  CASE WHEN min(date) = max(date) THEN min(date) END AS date
           FROM players WHERE match_id IS NOT NULL GROUP BY 1),
s AS (SELECT * EXCLUDE date, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000')
             THEN try_strptime(left(date, 19), '%Y-%m-%dT%H:%M:%S') END AS match_start FROM m)
SELECT d.*, match_mode, party_size, match_start, match_start + to_seconds(time) AS event_time
FROM deaths d LEFT JOIN s ON d.match_id = s.match_id"""
