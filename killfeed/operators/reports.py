"""Reports that reshape analysis results for display: chart series and pie slices.

Their inputs are already aggregated (a few dozen rows per chart), so folding a
chart into arrays collects a bounded list per dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.functions.expressions import kill_distance_m, positions_present, rounded_ratio
from killfeed.schemas import BASIC_EXCLUSIONS

# The dashboard's chart datasets, in display order.
CHART_DATASETS = ("most", "small", "big", "win_rate_1", "win_rate_2", "win_rate_4",
                  "winner_kills")


def slice_percentages(df: DataFrame, label: str, value: str, *by: str) -> DataFrame:
    """Each slice's value as a percentage of the slices shown (null when they sum to 0)."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.select(*by, label, value,
                     F.when(total != 0, 100 * F.col(value) / total).cast("double").alias("pct"))


def chart_series(rows: DataFrame, label: str, value: str, order_by: list[str],
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Fold rows into aligned ``labels`` and ``values`` arrays (and ``{name, value}`` points).

    ``order_by`` names sortable columns that fix the order inside each array.
    """
    item = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_by)],
                    F.col(label).cast("string").alias("name"),
                    F.col(value).cast("double").alias("value"))
    folded = rows.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return folded.select(
        *by,
        F.transform("_items", lambda x: x["name"]).alias("labels"),
        F.transform("_items", lambda x: x["value"]).alias("values"),
        F.transform("_items", lambda x: F.struct(x["name"].alias("name"),
                                                 x["value"].alias("value"))).alias("points"))


def _weapon_share_rows(deaths: DataFrame, k: int = 10) -> DataFrame:
    """Rows of the 'most', 'small' and 'big' charts from one scan of the death log."""
    kept = deaths.where(F.col("killed_by").isNotNull() & ~F.col("killed_by").isin(*BASIC_EXCLUSIONS))
    d = kill_distance_m()
    has_pos = positions_present()
    per_cause = (kept.groupBy(F.col("killed_by").alias("weapon"))
                 .agg(F.count(F.lit(1)).alias("most"),
                      F.count_if(has_pos & (d < 5)).alias("small"),
                      F.count_if(has_pos & (d > 100)).alias("big")))
    stacked = per_cause.select("weapon", F.expr(
        "stack(3, 'most', most, 'small', small, 'big', big) as (dataset, kills)"))
    stacked = stacked.where(F.col("kills") > 0)
    w = Window.partitionBy("dataset")
    ranked = (stacked.withColumn("_total", F.sum("kills").over(w))
              .withColumn("share", rounded_ratio("kills", "_total", 3))
              .withColumn("_rank", F.row_number().over(w.orderBy(F.desc("kills"), "weapon")))
              .where(F.col("_rank") <= k))
    return ranked.select("dataset", (-F.col("kills")).alias("k1"), F.col("weapon").alias("k2"),
                         F.col("weapon").alias("label"), F.col("share").alias("value"))


def dashboard_chart_series(deaths: DataFrame, players: DataFrame) -> DataFrame:
    """The seven dashboard charts, one row each, with ``labels`` and ``values`` arrays.

    'most', 'small' and 'big' are the top-ten weapon shares overall, under 5 m
    and beyond 100 m; 'win_rate_N' is the third-person win rate by kills for
    team size N; 'winner_kills' is the solo winner kill curve up to 30 kills.
    """
    spark = deaths.sparkSession
    weapons_rows = _weapon_share_rows(deaths)
    # One pass over the player records serves both the win-rate and the winner charts.
    tpp = (F.col("match_mode") == "tpp") & F.col("team_placement").isNotNull()
    solo_win = (F.col("party_size") == 1) & (F.col("team_placement") == 1)
    per_kills = (players.where(F.col("player_kills").isNotNull() & F.col("party_size").isNotNull()
                               & ((tpp & F.col("party_size").isin(1, 2, 4)) | solo_win))
                 .groupBy("party_size", F.col("player_kills").alias("kills"))
                 .agg(F.count_if(tpp).alias("players"),
                      F.count_if(tpp & (F.col("team_placement") == 1)).alias("wins"),
                      F.count_if(solo_win).alias("solo_wins")))
    # Each aggregated row yields its win-rate point and its winner-curve point in one
    # projection, so the aggregation above is computed once.
    rate = F.struct(F.when(F.col("players") > 0, F.concat(F.lit("win_rate_"),
                                                          F.col("party_size").cast("string")))
                    .alias("dataset"),
                    F.when(F.col("players") > 0, F.col("wins") / F.col("players"))
                    .cast("double").alias("value"))
    curve = F.struct(F.when((F.col("solo_wins") > 0) & (F.col("kills") <= 30),
                            F.lit("winner_kills")).alias("dataset"),
                     F.col("solo_wins").cast("double").alias("value"))
    player_rows = (per_kills.select("kills", F.inline(F.array(rate, curve)))
                   .where(F.col("dataset").isNotNull())
                   .select("dataset", F.col("kills").cast("bigint").alias("k1"),
                           F.lit("").alias("k2"), F.col("kills").cast("string").alias("label"),
                           "value"))
    rows = reduce(DataFrame.unionByName, [weapons_rows, player_rows])
    series = chart_series(rows, "label", "value", ["k1", "k2"], by=("dataset",))
    names = spark.createDataFrame([(i, n) for i, n in enumerate(CHART_DATASETS)],
                                  "_pos int, dataset string")
    out = names.join(series, "dataset", "left")
    return (out.select("dataset",
                       F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
                       F.coalesce("values", F.array().cast("array<double>")).alias("values"),
                       "_pos")
            .orderBy("_pos").drop("_pos"))


def win_rate_curve(rates: DataFrame, party_size: int, top: int | None = None) -> DataFrame:
    """The win-rate rows of one team size, by kills, or its ``top`` rates for a pie."""
    rows = rates.where(F.col("party_size") == party_size).select("kills", "win_rate")
    if top is None:
        return rows.orderBy("kills")
    return rows.orderBy(F.desc("win_rate"), "kills").limit(top)


# --- the same results stated in DuckDB SQL, for the tests ---

CHART_SERIES_DATASETS_SQL = """
WITH kept AS (
  SELECT killed_by AS weapon,
         killer_position_x IS NOT NULL AND killer_position_y IS NOT NULL
           AND victim_position_x IS NOT NULL AND victim_position_y IS NOT NULL AS has_pos,
         sqrt((killer_position_x - victim_position_x) * (killer_position_x - victim_position_x)
            + (killer_position_y - victim_position_y) * (killer_position_y - victim_position_y))
           / 100 AS d
  FROM deaths WHERE killed_by IS NOT NULL AND killed_by NOT IN ('Down and Out', 'Bluezone', 'Punch')),
s AS (
  SELECT 'most' AS dataset, weapon, count(*)::BIGINT AS kills FROM kept GROUP BY 2
  UNION ALL SELECT 'small', weapon, count(*)::BIGINT FROM kept WHERE has_pos AND d < 5 GROUP BY 2
  UNION ALL SELECT 'big', weapon, count(*)::BIGINT FROM kept WHERE has_pos AND d > 100 GROUP BY 2),
r AS (SELECT *, sum(kills) OVER (PARTITION BY dataset) AS total,
             row_number() OVER (PARTITION BY dataset ORDER BY kills DESC, weapon) AS rn FROM s),
w AS (SELECT dataset, list(weapon ORDER BY kills DESC, weapon) AS labels,
             list(((2 * kills * 1000 + total) // (2 * total)) / 1000.0
                  ORDER BY kills DESC, weapon) AS vals
      FROM r WHERE rn <= 10 GROUP BY 1),
wr AS (
  SELECT 'win_rate_' || party_size AS dataset, player_kills AS kills,
         (count(*) FILTER (WHERE team_placement = 1))::DOUBLE / count(*) AS win_rate
  FROM players
  WHERE match_mode = 'tpp' AND party_size IN (1, 2, 4) AND player_kills IS NOT NULL
    AND team_placement IS NOT NULL
  GROUP BY party_size, player_kills),
rt AS (SELECT dataset, list(kills::VARCHAR ORDER BY kills) AS labels,
              list(win_rate ORDER BY kills) AS vals FROM wr GROUP BY 1),
c AS (SELECT player_kills AS kills, count(*)::DOUBLE AS wins FROM players
      WHERE party_size = 1 AND team_placement = 1 AND player_kills IS NOT NULL
        AND player_kills <= 30 GROUP BY 1),
ct AS (SELECT 'winner_kills' AS dataset, list(kills::VARCHAR ORDER BY kills) AS labels,
              list(wins ORDER BY kills) AS vals FROM c),
names AS (SELECT * FROM (VALUES ('most'), ('small'), ('big'), ('win_rate_1'), ('win_rate_2'),
                                ('win_rate_4'), ('winner_kills')) t(dataset)),
allr AS (SELECT * FROM w UNION ALL SELECT * FROM rt UNION ALL SELECT * FROM ct)
SELECT n.dataset, coalesce(a.labels, []::VARCHAR[]) AS labels,
       coalesce(a.vals, []::DOUBLE[]) AS "values"
FROM names n LEFT JOIN allr a ON n.dataset = a.dataset"""
