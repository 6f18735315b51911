"""Balance of weapons: sets that winners use together, and days on which a weapon's share changed."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import utc_day
from killfeed.operators.matches import timed_deaths
from killfeed.schemas import NON_FIREARMS, UNKNOWN_PLAYER


def _firearm_rows(deaths: DataFrame) -> DataFrame:
    return deaths.where(F.col("killed_by").isNotNull() & ~F.col("killed_by").isin(*NON_FIREARMS))


def winning_weapon_sets(deaths: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of two or more firearms that at least ``min_percent`` of all winning players killed with in one match.

    Frequent sets are mined from the winners' firearms. How many players in all used a set is then counted over
    the distinct combinations of firearms, which are few however many players there are.
    """
    arms = (_firearm_rows(deaths).where(F.col("match_id").isNotNull() & (F.col("killer_name") != UNKNOWN_PLAYER))
            .groupBy("match_id", "killer_name")
            .agg(F.sort_array(F.collect_set("killed_by")).alias("arms"),
                 F.max(F.coalesce(F.col("killer_placement") == 1, F.lit(False))).alias("won")))
    used = arms.groupBy("arms").agg(F.count(F.lit(1)).alias("players"), F.count_if("won").alias("wins"))
    winners = used.agg(F.sum("wins")).first()[0] or 0
    # The share is tested in whole numbers below; mining at slightly less keeps sets that reach it exactly.
    mined = FPGrowth(itemsCol="arms", minSupport=min_percent / 100 * (1 - 1e-9)).fit(arms.where("won").select("arms"))
    sets = (mined.freqItemsets.where((F.size("items") > 1) & (F.col("freq") * 100 >= min_percent * winners))
            .select(F.sort_array("items").alias("items")))
    sets = sets.withColumn("first", F.col("items")[0])
    return (used.withColumn("first", F.explode("arms")).join(sets, "first")
            .where(F.size(F.array_except("items", "arms")) == 0).groupBy("items")
            .agg(F.sum("wins").alias("wins"), F.sum("players").alias("players"))
            .select(F.array_join("items", " + ").alias("weapons"), "wins", "players",
                    (F.col("wins") / F.col("players")).alias("win_rate")))


def _log_likelihood(k: Column, n: Column) -> Column:
    """Log-likelihood of ``k`` of ``n`` kills at their own rate."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.ln(x / n)).otherwise(0.0)
    return part(k) + part(n - k)


def weapon_share_shifts(players: DataFrame, deaths: DataFrame) -> DataFrame:
    """For each firearm, the day from which its share of firearm kills changed most, by likelihood ratio.

    Kills are counted per weapon and day first. Every later step works on one row per weapon and day.
    """
    kills = (_firearm_rows(timed_deaths(players, deaths)).where("match_start is not null")
             .groupBy(F.col("killed_by").alias("weapon"), utc_day(F.col("match_start")).alias("day"))
             .agg(F.count(F.lit(1)).alias("kills")))
    days = kills.groupBy("day").agg(F.sum("kills").alias("kills"), F.map_from_entries(
        F.collect_list(F.struct("weapon", "kills"))).alias("by_weapon"))
    # Days on which a weapon was not used count too, so every day gets a row for each of the few dozen weapons.
    weapons = [r.killed_by for r in _firearm_rows(deaths).select("killed_by").distinct().collect()]
    daily = days.select("day", F.col("kills").alias("n"), "by_weapon",
                        F.explode(F.array(*[F.lit(w) for w in weapons]).cast("array<string>")).alias("weapon"))
    daily = daily.select("weapon", "day", "n", F.coalesce(F.col("by_weapon")[F.col("weapon")], F.lit(0)).alias("k"))
    own = Window.partitionBy("weapon")
    before = own.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("weapon", "day", F.sum("k").over(before).alias("k0"), F.sum("n").over(before).alias("n0"),
                        F.sum("k").over(own).alias("k"), F.sum("n").over(own).alias("n")).where("n0 is not null and k > 0")
    k0, n0, k, n = (F.col(c) for c in ("k0", "n0", "k", "n"))
    gain = 2 * (_log_likelihood(k0, n0) + _log_likelihood(k - k0, n - n0) - _log_likelihood(k, n))
    scored = sums.withColumn("score", F.greatest(gain, F.lit(0.0)))
    best = F.max(F.struct("score", (-F.datediff("day", F.lit("1970-01-01"))).alias("early"), "day",
                          (k0 / n0).alias("share_before"), ((k - k0) / (n - n0)).alias("share_after")))
    return (scored.groupBy("weapon").agg(best.alias("best"))
            .select("weapon", F.col("best.day").alias("change_day"), "best.share_before", "best.share_after", "best.score"))


# --- the same results stated in DuckDB SQL, for the tests ---

_FIREARMS = "killed_by IS NOT NULL AND killed_by NOT IN ({})".format(", ".join(f"'{c}'" for c in NON_FIREARMS))

WINNING_WEAPON_SETS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT match_id, killer_name, list_sort(list(DISTINCT killed_by)) AS arms, bool_or(coalesce(killer_placement = 1, false)) AS won
  FROM deaths WHERE match_id IS NOT NULL AND killer_name <> '#unknown' AND {_FIREARMS} GROUP BY 1, 2),
u AS (SELECT arms, count(*) AS players, count(*) FILTER (won) AS wins FROM p GROUP BY 1),
s AS (SELECT arms, players, wins, 0 AS step, []::VARCHAR[] AS items FROM u
      UNION ALL
      SELECT arms, players, wins, step + 1, unnest([items, list_append(items, arms[step + 1])]) FROM s WHERE step < len(arms))
SELECT array_to_string(items, ' + ') AS weapons, sum(wins)::BIGINT AS wins, sum(players)::BIGINT AS players,
       sum(wins)::DOUBLE / sum(players) AS win_rate
FROM s WHERE step = len(arms) AND len(items) > 1 GROUP BY items HAVING 100 * sum(wins) >= (SELECT sum(wins) FROM u)"""

WEAPON_SHARE_SHIFTS_SQL = rf"""
WITH m AS (SELECT match_id, min(date) AS date FROM players GROUP BY 1 HAVING min(date) = max(date)),
d AS (SELECT killed_by AS weapon, try_strptime(left(date, 19), '%Y-%m-%dT%H:%M:%S')::DATE AS day, count(*) AS k
      FROM deaths JOIN m USING (match_id)
      WHERE {_FIREARMS} AND regexp_full_match(date, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000') GROUP BY 1, 2),
n AS (SELECT day, sum(k) AS n FROM d WHERE day IS NOT NULL GROUP BY 1),
a AS (SELECT w.weapon, n.day, n.n, coalesce(d.k, 0) AS k FROM (SELECT DISTINCT weapon FROM d WHERE day IS NOT NULL) w
      CROSS JOIN n LEFT JOIN d ON d.weapon = w.weapon AND d.day = n.day),
c AS (SELECT weapon, day, sum(k) OVER b AS k0, sum(n) OVER b AS n0, sum(k) OVER w AS k, sum(n) OVER w AS n FROM a
      WINDOW b AS (PARTITION BY weapon ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             w AS (PARTITION BY weapon)),
l AS (SELECT *, list_transform([[k0, n0], [k - k0, n - n0], [k, n]],
             lambda x: CASE WHEN x[1] > 0 THEN x[1]::DOUBLE * ln(x[1]::DOUBLE / x[2]) ELSE 0 END
                + CASE WHEN x[2] > x[1] THEN (x[2] - x[1])::DOUBLE * ln((x[2] - x[1])::DOUBLE / x[2]) ELSE 0 END) AS ll
      FROM c WHERE n0 IS NOT NULL),
s AS (SELECT *, greatest(2 * (ll[1] + ll[2] - ll[3]), 0) AS score FROM l)
SELECT weapon, day AS change_day, k0::DOUBLE / n0 AS share_before, (k - k0)::DOUBLE / (n - n0) AS share_after, score
FROM s QUALIFY row_number() OVER (PARTITION BY weapon ORDER BY score DESC, day) = 1"""
