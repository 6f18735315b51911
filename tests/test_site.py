"""Stored views, the nightly refresh and rebuilt records, on small made-up tables."""

import datetime as dt
import re

from conftest import data_dir

from killfeed.operators import matches, weapons
from killfeed.plans import dashboard, exploration, site
from killfeed.schemas import DEATHS, LANDING_LINES, PLAYERS
from killfeed.sources.results import ResultStore
from killfeed.sources.tables import read_table


def _death(killer, victim, match="m1", time=30, cause="AKM", x=0.0, place=1, game_map="ERANGEL"):
    return (cause, killer, place, x, 1.0, game_map, match, time, victim, 5, 1.0, 1.0)


def test_range_bands_and_durations(spark):
    rows = [_death("a", "b", x=1.0), _death("a", "c", x=2501.0, time=250), _death("a", "d", x=2500.0, time=1200),
            _death("a", "d", x=1.0, cause="Bluezone", match="m2"), _death("a", "e", game_map=None, match=None)]
    deaths = spark.createDataFrame(rows, DEATHS)
    assert [tuple(r) for r in weapons.range_bands_by_map(deaths).collect()] == [
        ("ERANGEL", 0, 2, 2 / 3), ("ERANGEL", 25, 1, 1 / 3)]
    assert sorted(tuple(r) for r in matches.match_durations(deaths).collect()) == [
        ("m1", 30, 1200, 1, 1, 1), ("m2", 30, 30, 1, 0, 0)]


def test_missing_players_are_rebuilt(spark):
    def player(name, match="m1", **given):
        values = {"player_name": name, "match_id": match, "date": "2018-01-01", "game_size": 50, "match_mode": "tpp",
                  "party_size": 2} | given
        return tuple(values.get(c) for c in PLAYERS.fieldNames())

    players = spark.createDataFrame([player("a"), player(None, party_size=4)], PLAYERS)
    deaths = spark.createDataFrame(
        [_death("a", "lost"), _death("lost", "#unknown", place=3), _death("lost", "#unknown", place=3),
         _death("x", "y", match="elsewhere"), _death(None, "a")], DEATHS)
    assert [tuple(r) for r in matches.missing_players(players, deaths).collect()] == [
        ("m1", "lost", "2018-01-01", 50, "tpp", None, 1, 30.0, 3)]


def test_missing_players_travel_by_match_alone(spark):
    plan = matches.missing_players(*(read_table(spark, data_dir("sf0.001"), t) for t in ("players", "deaths")))
    moved = re.findall(r"hashpartitioning\((.*?), \d+\)", plan._jdf.queryExecution().executedPlan().toString())
    assert moved and all(re.fullmatch(r"match_id#\d+", keys) for keys in moved)


def test_site_views_come_from_stored_results(spark, tmp_path):
    tables, store = data_dir("sf0.001"), ResultStore(spark, str(tmp_path))
    views = site.publish_site_views(spark, tables, store)
    best = [(r["label"], *r["numbers"]) for r in views.where("view = 'best_players'").collect()]
    expected = [(r["player_name"], float(r["winning_kills"]), r["kd"])
                for r in dashboard.ranked_kd_board(spark, tables).collect()]
    assert sorted(best) == sorted(expected)
    series = {r["dataset"]: sorted(zip(r["labels"], r["values"]))
              for r in dashboard.chart_series_datasets(spark, tables).collect()}
    for name, points in series.items():
        assert sorted((r["label"], r["numbers"][0]) for r in views.where(views["view"] == name).collect()) == points
    store.replace(store.read("kd_leaderboard").limit(1), "kd_leaderboard")
    assert site.publish_site_views(spark, tables, store).where("view = 'best_players'").count() == 1


def test_a_merged_match_reaches_the_board(spark, tmp_path):
    folder, store = str(tmp_path / "tables"), ResultStore(spark, str(tmp_path / "store"))
    old = [_death("ann", "bob"), _death("bob", "ann", place=2), _death("bob", "cy")]
    spark.createDataFrame(old, DEATHS).write.parquet(f"{folder}/deaths.parquet")
    spark.createDataFrame([], PLAYERS).write.parquet(f"{folder}/players.parquet")
    at = dt.datetime(2018, 1, 2)
    lines = [(k, "f.csv", k, "AKM,ann,1,1.0,1.0,ERANGEL,m9,5,bob,2,3.0,4.0", at) for k in range(3)]
    spark.createDataFrame(lines, LANDING_LINES).write.parquet(f"{folder}/death_lines.parquet")
    spark.createDataFrame([], LANDING_LINES).write.parquet(f"{folder}/player_lines.parquet")
    for _ in range(2):
        moved = sorted(tuple(r) for r in site.nightly_refresh(spark, folder, store).collect())
        assert moved == [("ann", 1, 1, 1, 4), ("bob", 2, 2, 1, 1)]


def test_saved_models_score_landed_matches(spark, tmp_path):
    tables, store = data_dir("sf0.001"), ResultStore(spark, str(tmp_path))
    scored = exploration.score_landed_players(spark, tables, store)
    rows = scored.collect()
    assert rows and all(0 <= r["p_win"] <= 1 and 0 <= r["predicted"] <= 1 for r in rows)
    saved = store.read("models/placement_current").first()
    exploration.score_landed_players(spark, tables, store)
    assert store.read("models/placement_current").first() == saved
