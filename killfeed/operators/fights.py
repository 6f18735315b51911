"""How players fight each other: kills that are answered, and pairs who spare each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killfeed.schemas import UNKNOWN_PLAYER
from killfeed.session import checkpoint_dir


def answered_kills(deaths: DataFrame, within_s: int = 10) -> DataFrame:
    """Kills whose killer was killed within ``within_s`` seconds, and whether a teammate of the victim did it.

    Teams are told apart by placement, so only kills between two named players of different placements count.
    A kill and its answer meet by match and by the player who made one and died in the other.
    """
    kills = (deaths.where(F.col("match_id").isNotNull() & F.col("time").isNotNull()
                          & (F.col("killer_name") != UNKNOWN_PLAYER) & (F.col("victim_name") != UNKNOWN_PLAYER)
                          & (F.col("killer_placement") != F.col("victim_placement")))
             .select("match_id", "killer_name", "victim_name", "time", "killer_placement", "victim_placement")
             .distinct())
    answers = kills.select("match_id", F.col("victim_name").alias("killer_name"), F.col("killer_name").alias("answered_by"),
                           F.col("time").alias("answered_at"), F.col("killer_placement").alias("answering_team"))
    seconds = F.col("answered_at") - F.col("time")
    return (kills.join(answers, ["match_id", "killer_name"])
            .where(seconds.between(0, within_s) & (F.col("answered_by") != F.col("victim_name")))
            .select("match_id", "killer_name", "victim_name", "time", "answered_by", seconds.alias("seconds"),
                    (F.col("answering_team") == F.col("victim_placement")).alias("avenged"))
            .distinct())


def poisson_at_most(count: Column, mean: Column) -> Column:
    """Probability of at most ``count`` events where ``mean`` are expected; 1 for a mean of 0."""
    # Terms are followed as logarithms, so that large means do not underflow.
    start = F.struct((-mean).alias("log_term"), F.exp(-mean).alias("total"))

    def add(sum_: Column, i: Column) -> Column:
        log_term = sum_["log_term"] + F.ln(mean / i)
        return F.struct(log_term.alias("log_term"), (sum_["total"] + F.exp(log_term)).alias("total"))

    steps = F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)).otherwise(F.array().cast("array<bigint>"))
    return F.when(mean == 0, 1.0).otherwise(F.least(F.aggregate(steps, start, add)["total"], F.lit(1.0)))


def _solo_matches(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """Solo matches of two players or more: a number for each, its players' names and who killed whom how often.

    Both tables are dealt out by match, once, so that a match's rows travel side by side and pack well. A match
    has some hundred players and deaths, which fit one row.
    """
    named = F.when(F.col("player_name") != UNKNOWN_PLAYER, F.col("player_name"))
    solo = (players.where(F.col("match_id").isNotNull()).groupBy("match_id")
            .agg(F.min("party_size").alias("least"), F.max("party_size").alias("most"), F.collect_set(named).alias("names"))
            .where((F.col("least") == 1) & (F.col("most") == 1) & (F.size("names") > 1)).select("match_id", "names"))
    kills = (deaths.where(F.col("match_id").isNotNull() & (F.col("killer_name") != F.col("victim_name")))
             .repartition("match_id").distinct().groupBy("match_id", "killer_name", "victim_name")
             .agg(F.count(F.lit(1)).alias("kills"))
             .groupBy("match_id").agg(F.collect_list(F.struct("killer_name", "victim_name", "kills")).alias("kills")))
    between_players = F.filter("kills", lambda kill: F.array_contains("names", kill["killer_name"])
                               & F.array_contains("names", kill["victim_name"]))
    checkpoint_dir(players.sparkSession)
    return (solo.join(kills, "match_id", "left")
            .select(F.monotonically_increasing_id().alias("match"), "names", between_players.alias("kills"))
            .checkpoint(eager=True))


def solo_truce_pairs(players: DataFrame, deaths: DataFrame, min_matches: int = 10) -> DataFrame:
    """Pairs who met in ``min_matches`` solo matches or more, their kills of each other, and how many chance would give.

    If every kill could hit any other player of the match alike, a pair would share, in each match, the kills
    both made over the number of possible victims. ``p_value`` is the chance of as few kills as they made.
    Only players with enough solo matches of their own are paired, which leaves few pairs a match. They are
    numbered by how often they played, and of each pair the one who played less gathers what the two shared,
    so nobody's pairs crowd one task. A match sends each player one list of the others, not a row for each.
    """
    solo = _solo_matches(players, deaths)
    regular = (solo.select(F.explode("names").alias("player_name")).groupBy("player_name")
               .agg(F.count(F.lit(1)).alias("played")).where(F.col("played") >= min_matches)
               .orderBy("played").select("player_name", F.monotonically_increasing_id().alias("player"))
               .checkpoint(eager=True))
    made = F.aggregate("kills", F.lit(0).cast("bigint"), lambda total, kill: total
                       + F.when(kill["killer_name"] == F.col("player_name"), kill["kills"]).otherwise(F.lit(0).cast("bigint")))
    entries = (solo.select("match", F.size("names").alias("n"), "kills", F.explode("names").alias("player_name"))
               .select("match", "player_name", (F.coalesce(made, F.lit(0)) / (F.col("n") - 1)).alias("rate")))
    met = (entries.join(regular, "player_name").groupBy("match")
           .agg(F.sort_array(F.collect_list(F.struct("player", "rate"))).alias("met"))
           .select("met", F.posexplode("met").alias("place", "a"))
           .select(F.col("a.player").alias("a"), F.col("a.rate").alias("rate"),
                   F.slice("met", F.col("place") + 2, F.size("met")).alias("others"))
           .where(F.size("others") > 0).repartition("a"))
    pairs = (met.select("a", "rate", F.explode("others").alias("b")).groupBy("a", F.col("b.player").alias("b"))
             .agg(F.count(F.lit(1)).alias("matches"), F.sum(F.col("rate") + F.col("b.rate")).alias("expected_kills"))
             .where(F.col("matches") >= min_matches))
    first = regular.select(F.col("player").alias("a"), F.col("player_name").alias("name_a"))
    second = regular.select(F.col("player").alias("b"), F.col("player_name").alias("name_b"))
    named_pairs = (pairs.join(first, "a").join(second, "b")
                   .select(F.least("name_a", "name_b").alias("player_a"), F.greatest("name_a", "name_b").alias("player_b"),
                           "matches", "expected_kills"))
    between = (solo.select(F.inline("kills"))
               .groupBy(F.least("killer_name", "victim_name").alias("player_a"),
                        F.greatest("killer_name", "victim_name").alias("player_b"))
               .agg(F.sum("kills").alias("kills")))
    count = F.coalesce("kills", F.lit(0)).cast("long")
    return (named_pairs.join(between, ["player_a", "player_b"], "left")
            .select("player_a", "player_b", "matches", count.alias("kills"), "expected_kills")
            .withColumn("p_value", poisson_at_most(F.col("kills"), F.col("expected_kills"))))


# --- the same results stated in DuckDB SQL, for the tests ---

ANSWERED_KILLS_SQL = """
WITH k AS (SELECT DISTINCT match_id, killer_name, victim_name, time, killer_placement, victim_placement FROM deaths
           WHERE match_id IS NOT NULL AND time IS NOT NULL AND killer_name <> '#unknown' AND victim_name <> '#unknown'
             AND killer_placement <> victim_placement)
SELECT DISTINCT a.match_id, a.killer_name, a.victim_name, a.time, b.killer_name AS answered_by,
       b.time - a.time AS seconds, b.killer_placement = a.victim_placement AS avenged
FROM k a JOIN k b ON a.match_id = b.match_id AND b.victim_name = a.killer_name
WHERE b.time BETWEEN a.time AND a.time + 10 AND b.killer_name <> a.victim_name"""

SOLO_TRUCE_PAIRS_SQL = """
WITH solo AS (SELECT match_id FROM players GROUP BY 1 HAVING min(party_size) = 1 AND max(party_size) = 1),
m AS (SELECT DISTINCT match_id, player_name AS p FROM players JOIN solo USING (match_id) WHERE player_name <> '#unknown'),
k AS (SELECT d.match_id, killer_name AS k, victim_name AS v FROM (SELECT DISTINCT * FROM deaths) d
      JOIN m a ON d.match_id = a.match_id AND killer_name = a.p JOIN m b ON d.match_id = b.match_id AND victim_name = b.p
      WHERE killer_name <> victim_name),
e AS (SELECT match_id, p, (SELECT count(*) FROM k WHERE k.match_id = m.match_id AND k.k = m.p) AS made,
             count(*) OVER (PARTITION BY match_id) AS n FROM m),
r AS (SELECT a.p AS player_a, b.p AS player_b, count(*)::BIGINT AS matches,
             sum((a.made + b.made)::DOUBLE / (a.n - 1)) AS expected_kills
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 10),
c AS (SELECT r.*, (SELECT count(*) FROM k WHERE (k = player_a AND v = player_b) OR (k = player_b AND v = player_a))::BIGINT AS kills
      FROM r)
SELECT player_a, player_b, matches, kills, expected_kills,
       CASE WHEN expected_kills = 0 THEN 1.0 ELSE least(1.0, list_sum(list_transform(range(kills + 1),
         lambda i: exp(i * ln(expected_kills) - expected_kills - lgamma(i + 1))))) END::DOUBLE AS p_value
FROM c"""
