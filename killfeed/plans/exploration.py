"""Exploratory jobs: graph ranks, sketches, clusters, learned models, anomalies, ratings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.operators import anomalies, clustering, forecast, graph, models, ratings, sketches
from killfeed.plans.landing import parse_landed
from killfeed.sources.results import ResultStore, new_run_id
from killfeed.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str, store: ResultStore | None) -> ResultStore:
    return store or ResultStore.for_source(spark, tables_dir)


def kill_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank-style rank of players over the whole kill graph."""
    return graph.kill_rank(read_table(spark, tables_dir, "deaths"))


def rivalry_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected circles of players who killed each other at least twice."""
    return graph.rival_components(read_table(spark, tables_dir, "deaths"))


def approx_heavy_killers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Killer names with at least 0.1 % of all kills, from one bounded-memory pass."""
    return sketches.heavy_killers(read_table(spark, tables_dir, "deaths"))


def approx_kill_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile kill distance per firearm."""
    return sketches.kill_distance_quantiles(read_table(spark, tables_dir, "deaths"))


def drop_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight landing-fight centres per map from early death positions."""
    return clustering.drop_zone_clusters(read_table(spark, tables_dir, "deaths"))


def _save_model(model: PipelineModel, store: ResultStore, name: str) -> None:
    """Save a model in a folder of its own, then name that folder as the current one."""
    path = store.path(f"models/{name}/{new_run_id()}")
    model.save(path)
    store.replace(store.spark.createDataFrame([(path,)], "path string"), f"models/{name}_current")


def _saved_model(store: ResultStore, name: str) -> PipelineModel | None:
    current = store.read(f"models/{name}_current", "path string")
    return None if current is None else PipelineModel.load(current.first()["path"])


def win_probability_model(spark: SparkSession, tables_dir: str,
                          store: ResultStore | None = None) -> DataFrame:
    """Train on matches before 2018, save the model, score later matches with P(win)."""
    train, test = models.split_by_date(read_table(spark, tables_dir, "players"))
    model = models.fit_win_model(train)
    _save_model(model, _store(spark, tables_dir, store), "win_probability")
    return models.score_win_model(model, test)


def placement_percentile_model(spark: SparkSession, tables_dir: str,
                               store: ResultStore | None = None) -> DataFrame:
    """Train on matches before 2018, save the model, predict later placement percentiles."""
    train, test = models.split_by_date(read_table(spark, tables_dir, "players"))
    model = models.fit_placement_model(train)
    _save_model(model, _store(spark, tables_dir, store), "placement")
    return models.score_placement_model(model, test)


def midgame_win_forecast(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Who of the players alive after fifteen minutes will win: train on matches before 2018, forecast later ones.

    The facts are stored first: training passes over them many times, and each pass would join them anew.
    """
    store = _store(spark, tables_dir, store)
    rows = store.replace(forecast.midgame_rows(read_table(spark, tables_dir, "players"),
                                               read_table(spark, tables_dir, "deaths")), "midgame_rows")
    train, later = models.split_by_date(rows)
    model = forecast.fit_forecast(train)
    _save_model(model, store, "midgame_win")
    return forecast.forecast(model, later)


def score_landed_players(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Score the players of newly landed matches with the two saved models.

    A model is trained first only if none was saved yet.
    """
    store = _store(spark, tables_dir, store)
    found = {}
    for name, train in (("win_probability", win_probability_model), ("placement", placement_percentile_model)):
        if _saved_model(store, name) is None:
            train(spark, tables_dir, store)
        found[name] = _saved_model(store, name)
    known = read_table(spark, tables_dir, "players").select("match_id").distinct()
    landed = parse_landed(read_table(spark, tables_dir, "player_lines"), "players")
    rows = landed.where(F.col("match_id").isNotNull()).join(known, "match_id", "left_anti")
    return models.score_with_both(found["win_probability"], found["placement"], rows).select(
        "file_name", "line_no", "match_id", "team_id", "player_name", "p_win", "predicted")


def cheater_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust anomaly score of every player-match's kill statistics."""
    return anomalies.anomaly_scores(read_table(spark, tables_dir, "deaths"),
                                    read_table(spark, tables_dir, "players"))


def player_skill_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill rating per player from placements and kills, match by match in date order."""
    return ratings.skill_ratings(read_table(spark, tables_dir, "players"),
                                 read_table(spark, tables_dir, "deaths"))
