"""The forecast knows nothing of what happens after fifteen minutes, and still finds the winners."""

import re

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from killfeed.operators import forecast
from killfeed.operators.models import split_by_date, training_parts
from killfeed.plans import exploration
from killfeed.sources.results import ResultStore
from killfeed.sources.tables import read_table


def test_forecast_of_later_matches(spark):
    players, deaths = (read_table(spark, data_dir("sf0.01"), name) for name in ("players", "deaths"))
    train, later = split_by_date(forecast.midgame_rows(players, deaths))
    model = forecast.fit_forecast(train)
    scored = model.transform(later)
    assert BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored) > 0.95

    wanted = players.where("match_id is not null and date >= '2018-01-01' and team_placement is not null "
                           "and player_survive_time > 900").select("match_id", "team_id", "player_name")
    result = forecast.forecast(model, later)
    assert wanted.exceptAll(result.drop("p_win")).isEmpty() and result.count() == wanted.count()
    assert result.where("p_win is null or p_win < 0 or p_win > 1").isEmpty()


def test_later_events_change_nothing(spark):
    players, deaths = (read_table(spark, data_dir("odd"), name) for name in ("players", "deaths"))
    changed = deaths.withColumn("killer_name", F.when(F.col("time") > 900, "someone").otherwise(F.col("killer_name")))
    longer = players.withColumn("player_survive_time", F.expr("if(player_survive_time > 900, 9999, player_survive_time)"))
    rows = forecast.midgame_rows(players, deaths)
    assert rows.count() > 0
    assert rows.exceptAll(forecast.midgame_rows(longer, changed)).isEmpty()


def test_facts_of_a_match_with_repeated_rows(spark):
    """A made-up match: a row of team 1 comes twice, a player has no name, another no team."""
    players = spark.createDataFrame(
        [("m", "2018-01-02", team, name, 20, 2, "tpp", place, survived) for team, name, place, survived in (
            ("1", "ann", 1, 1500.0), ("1", "ann", 1, 1500.0), ("1", None, 1, 1500.0), ("2", "bo", 2, 1400.0),
            (None, "cy", 3, 1000.0), ("4", "dead", 9, 300.0))],
        "match_id string, date string, team_id string, player_name string, game_size int, party_size int, "
        "match_mode string, team_placement int, player_survive_time double")
    deaths = spark.createDataFrame(
        [("m", "ann", "v1", 100), ("m", "ann", "v1", 100), ("m", "bo", "v2", 200), ("m", "bo", "dead", 300),
         ("m", "dead", "v3", 250), ("m", "cy", "v4", 901), (None, "ann", "v5", 100)],
        "match_id string, killer_name string, victim_name string, time int")
    facts = forecast.midgame_rows(players, deaths).select(
        "player_name", "alive", "teams", "team_alive", "kills", "team_kills", "behind", "share")
    ann = ("ann", 4, 3, 2, 1, 1, 1, 1 / 3)
    assert sorted(map(tuple, facts.collect()), key=str) == sorted(
        [ann, ann, (None, 4, 3, 2, 0, 1, 1, 1 / 3), ("bo", 4, 3, 1, 2, 2, 0, 2 / 3), ("cy", 4, 3, 1, 0, 0, 2, 0.0)],
        key=str)


def test_facts_travel_by_match_once(spark):
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "-1")  # as for tables too large to send whole to every task
    try:
        rows = forecast.midgame_rows(*(read_table(spark, data_dir("sf0.001"), t) for t in ("players", "deaths")))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(small, before)
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert len(moved) == 2 and all(re.fullmatch(r"match_id#\d+", keys) for keys in moved)


def test_facts_are_joined_once_for_all_passes(spark, tmp_path):
    result = exploration.midgame_win_forecast(spark, data_dir("sf0.001"), ResultStore(spark, str(tmp_path)))
    assert "Join" not in result._jdf.queryExecution().toString()


def test_no_training_part_grows_with_the_table(spark):
    rows = spark.range(1000, numPartitions=1)
    sizes = training_parts(rows, 100).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110
    assert training_parts(rows, 1000).rdd.getNumPartitions() == 1
