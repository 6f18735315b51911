"""Player skill rating, updated match by match in date order.

A match's performance is its placement percentile (1 for a win, 0 for last
place) blended with the kills the death log credits (more kills always count
more, but each less than the one before). The rating is an exponentially
weighted average of performances in date order:

    rating_n = (1 - a) * rating_(n-1) + a * perf_n,    rating_0 = prior

so recent matches weigh most. Written out, rating_n is a weighted sum over the
player's matches, which windows compute without any per-player Python state.
To keep the weights ``(1 - a)^-i`` finite, each player's history is cut into
chunks (394 matches at a = 0.1); a chunk starts from the previous chunk's final
rating, and influence older than one chunk (a factor ``(1 - a)^chunk``, below
1e-18) is dropped. Matches are numbered per player without a
per-player window (see :func:`history_index`), and every window covers one
chunk, so no task holds more than one chunk of one player's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.session import checkpoint_dir, shuffle_partitions


def match_performance(players: DataFrame, deaths: DataFrame, kill_weight: float = 0.25,
                      half_kills: int = 5) -> DataFrame:
    """One row per (player, match): date, placement percentile, kills and performance.

    ``half_kills`` kills earn half of what kills can add.
    """
    records = (players.where(F.col("player_name").isNotNull() & F.col("match_id").isNotNull()
                             & F.col("date").isNotNull() & F.col("team_placement").isNotNull()
                             & F.col("game_size").isNotNull())
               .groupBy("player_name", "match_id")
               .agg(F.min("date").alias("date"), F.min("team_placement").alias("placement"),
                    F.max("game_size").alias("game_size"),
                    F.max("player_kills").alias("reported_kills")))
    logged = (deaths.where(F.col("match_id").isNotNull() & F.col("killer_name").isNotNull())
              .groupBy("match_id", F.col("killer_name").alias("player_name"))
              .agg(F.count(F.lit(1)).alias("logged_kills")))
    joined = records.join(logged, ["match_id", "player_name"], "left")
    pct = F.when(F.col("game_size") > 1,
                 (F.col("game_size") - F.col("placement")) / (F.col("game_size") - 1)) \
        .otherwise(F.when(F.col("placement") == 1, 1.0).otherwise(0.0))
    pct = F.least(F.greatest(pct, F.lit(0.0)), F.lit(1.0))
    kills = F.coalesce("logged_kills", "reported_kills", F.lit(0))
    perf = (1 - kill_weight) * pct + kill_weight * kills / (kills + half_kills)
    return joined.select("player_name", "match_id", "date", pct.alias("placement_pct"),
                         kills.cast("bigint").alias("kills"), perf.alias("perf"))


def history_index(perf: DataFrame, order: tuple[str, ...] = ("date", "match_id")) -> DataFrame:
    """Number each player's rows 1, 2, ... in ``order`` without one task per player.

    Rows are range-partitioned on (player, order), so a long history spans
    several tasks in sequence. Each task numbers its rows; a small table of
    row counts per (player, task) gives every piece the count of the player's
    rows in earlier tasks. No task ever holds more than its range of rows.
    ``(player_name, *order)`` must be unique.
    """
    spark = perf.sparkSession
    keys = ["player_name", *order]
    parts = shuffle_partitions(spark)
    ordered = perf.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    checkpoint_dir(spark)
    # Pin the task numbering: a recomputed task must not renumber its rows.
    tagged = tagged.checkpoint(eager=True)
    pieces = (tagged.groupBy("player_name", "_part")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")))
    earlier = F.sum("_rows").over(Window.partitionBy("player_name").orderBy("_part")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("player_name", "_part", "_first",
                           F.coalesce(earlier, F.lit(0)).alias("_before"))
    return (tagged.join(pieces, ["player_name", "_part"])
            .withColumn("idx", F.col("_before") + F.col("_pos") - F.col("_first") + 1)
            .drop("_part", "_pos", "_first", "_before"))


def chunk_length(alpha: float, dropped: float = 1e-18) -> int:
    """Matches per chunk: enough that ``(1 - alpha)^chunk`` falls below ``dropped``.

    Within a chunk the weights ``(1 - alpha)^-j`` then stay below 1/dropped, far
    from overflow, and carrying only the previous chunk's end is exact to
    double precision.
    """
    return max(1, math.ceil(math.log(dropped) / math.log(1.0 - alpha)))


def skill_ratings(players: DataFrame, deaths: DataFrame, alpha: float = 0.1,
                  prior: float = 0.5, scale: float = 1000.0) -> DataFrame:
    """Per player: matches rated, final rating, peak rating and last match date."""
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    q = 1.0 - alpha
    chunk = chunk_length(alpha)
    perf = match_performance(players, deaths)
    indexed = (history_index(perf)
               .withColumn("chunk", F.floor((F.col("idx") - 1) / chunk))
               .withColumn("j", F.col("idx") - F.col("chunk") * chunk))
    running = (Window.partitionBy("player_name", "chunk").orderBy("j")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weighted = F.col("perf") * F.pow(F.lit(q), -F.col("j"))
    partial = F.lit(alpha) * F.pow(F.lit(q), F.col("j")) * F.sum(weighted).over(running)
    indexed = indexed.withColumn("partial", partial)
    ends = (indexed.groupBy("player_name", "chunk")
            .agg(F.max_by("partial", "j").alias("carry"))
            .select("player_name", (F.col("chunk") + 1).alias("chunk"), "carry"))
    rated = indexed.join(ends, ["player_name", "chunk"], "left")
    start = F.when(F.col("chunk") == 0, F.lit(prior)).otherwise(F.coalesce("carry", F.lit(prior)))
    rating = (F.pow(F.lit(q), F.col("j")) * start + F.col("partial")) * scale
    rated = rated.withColumn("rating", rating)
    return (rated.groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.max_by("rating", "idx").alias("rating"),
                 F.max("rating").alias("peak_rating"),
                 F.max("date").alias("last_match_date")))
