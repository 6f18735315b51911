"""Who will win, judged a quarter of an hour into a match."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.operators.models import training_parts
from killfeed.schemas import UNKNOWN_PLAYER

#: Seconds into a match at which the forecast is made.
FORECAST_AT = 900
FEATURES = ("game_size", "party_size", "tpp", "alive", "teams", "team_alive", "kills", "team_kills", "behind", "share")


def midgame_rows(players: DataFrame, deaths: DataFrame, at: int = FORECAST_AT) -> DataFrame:
    """The player rows still alive after ``at`` seconds, with what is known of their match by then.

    Known are the match's settings, who is alive in the match and in the player's team, and the kills so far:
    the player's, the team's, how far the team is behind the best team, and its share of the kills that
    surviving players made. Survival times only tell who is alive, placements only become the label, and
    deaths after ``at`` are never read. Rows without match, date or placement are left out. Repeated rows
    stay, but count once in the facts about their match; missing facts are 0.

    Both tables are dealt out by match, once: all facts are then found in place, and a match's rows travel
    and are stored side by side, where they pack well. A match has some hundred players, so their kills
    fit one row.
    """
    alive = (players.where(F.col("match_id").isNotNull() & F.col("date").isNotNull()
                           & F.col("team_placement").isNotNull() & (F.col("player_survive_time") > at))
             .select("match_id", "date", "team_id", "player_name", "game_size", "party_size",
                     (F.col("match_mode") == "tpp").cast("int").alias("tpp"),
                     (F.col("team_placement") == 1).cast("double").alias("label"))
             .repartition("match_id"))
    kills = (deaths.where(F.col("match_id").isNotNull() & (F.col("time") <= at)
                          & (F.col("killer_name") != UNKNOWN_PLAYER))
             .select("match_id", F.col("killer_name").alias("player_name"), "victim_name").repartition("match_id")
             .groupBy("match_id", "player_name").agg(F.count_distinct("victim_name").alias("kills"))
             .groupBy("match_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("player_name", "kills"))).alias("by_name")))
    match, team = Window.partitionBy("match_id"), Window.partitionBy("match_id", "team")
    repeats = Window.partitionBy("match_id", "team", "player_name").orderBy("player_name")
    return (alive.join(kills, "match_id", "left")
            .withColumns({"kills": F.coalesce(F.col("by_name")[F.col("player_name")], F.lit(0)),
                          "team": F.coalesce("team_id", F.lit(""))}).drop("by_name")
            .withColumn("once", (F.row_number().over(repeats) == 1).cast("int"))
            .withColumns({"team_alive": F.sum("once").over(team),
                          "team_kills": F.sum(F.col("once") * F.col("kills")).over(team)})
            .withColumns({"alive": F.sum("once").over(match), "best": F.max("team_kills").over(match),
                          "teams": F.size(F.collect_set("team").over(match)).cast("long"),
                          "all_kills": F.sum(F.col("once") * F.col("kills")).over(match)})
            .withColumn("behind", F.col("best") - F.col("team_kills"))
            .withColumn("share", F.col("team_kills") / F.greatest("all_kills", F.lit(1)))
            .select("match_id", "date", "team_id", "player_name", *FEATURES, "label")
            .fillna(0, subset=list(FEATURES)))


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """Logistic regression of winning on the facts of :func:`midgame_rows`."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(maxIter=50)]).fit(training_parts(rows.select(*FEATURES, "label")))


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each row's probability that its team wins, as ``p_win``."""
    return model.transform(rows).select("match_id", "team_id", "player_name",
                                        vector_to_array("probability")[1].alias("p_win"))
