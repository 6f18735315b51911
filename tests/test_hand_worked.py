"""More analyses on the small made-up matches of the golden tests, with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from killfeed.operators import hotspots, leaderboards, matches, outcomes, weapons
from killfeed.operators import players as careers
from killfeed.schemas import DEATHS, PLAYERS
from test_golden import DEATH_ROWS, PLAYER_ROWS, death, deaths, players, rows  # fixtures among them

__all__ = ["deaths", "players"]


def test_weapon_tables(players, deaths):
    assert rows(weapons.kill_distance_histogram(deaths)) == [
        ("Kar98k", 500, 1), ("Kar98k", 600, 1), ("M416", 0, 1), ("S1897", 0, 2)]
    assert rows(weapons.weapon_win_association(deaths)) == [
        ("Kar98k", 2, 2, 1.0), ("S1897", 2, 2, 1.0), ("Grenade", 1, 1, 1.0), ("M416", 1, 1, 1.0), ("Punch", 1, 0, 0.0)]
    assert [(r.weapon, r.kills, r.share) for r in weapons.weapon_share_by_mode(deaths, players).collect()] == [
        ("Kar98k", 2, 0.25), ("RedZone", 2, 0.25), ("S1897", 2, 0.25), ("Grenade", 1, 0.125), ("M416", 1, 0.125)]


def test_weapon_profile_leaves_out_unknown_positions(spark):
    kills = spark.createDataFrame([death(kx=0.0, vx=90000.0), death(kx=1000.0, vx=3000.0)], DEATHS)
    assert [(r.kills, r.avg_distance_m) for r in weapons.weapon_profile(kills, known_positions=True)
            .toDF("weapon", "kills", "usage_rate", "avg_distance_m").collect()] == [(1, 20)]


def test_weapon_types_and_winner_curve(spark):
    info = spark.createDataFrame([("A", "rifle"), ("B", "smg"), ("C", "rifle"), ("D", None)],
                                 "weapon_name string, weapon_type string")
    assert rows(weapons.weapon_types(info)) == [("rifle", 2), ("smg", 2)]
    histogram = spark.createDataFrame([(30, 2), (31, 1), (2, 5)], "kills int, wins long")
    assert rows(outcomes.winner_kill_curve(histogram)) == [(2, 5), (30, 2)]


def test_team_size_kill_share(players):
    assert rows(outcomes.team_size_kill_share(players)) == [("tpp", 1, 3, 3 / 7), ("tpp", 2, 4, 4 / 7)]


def test_player_tables(players, deaths):
    assert rows(leaderboards.kda_leaderboard(deaths, players))[:4] == [
        ("ann", 4, 1, 1, 5.0), ("bob", 2, 3, 1, 5.0), ("cy", 1, 3, 1, 4.0), ("dee", 0, 0, 2, 0.0)]
    career = {r[0]: r[1:] for r in rows(leaderboards.player_career_stats(players.union(players)))}
    assert career["ann"] == (2, 1, 2, 4, 1, 400.0, 1.6, 1.5)
    assert rows(leaderboards.kill_count_reconciliation(players, deaths)) == []
    more = players.withColumn("player_kills", F.expr("player_kills + if(player_name = 'cy', 1, 0)"))
    assert sorted(rows(leaderboards.kill_count_reconciliation(more, deaths))) == [("m1", "cy", 1, 0), ("m2", "cy", 2, 1)]


def test_suspects(spark, players, deaths):
    flagged = spark.createDataFrame([("m2", "bob", 30), ("m7", "bob", 33), ("m1", "ann", 31), ("m2", "#unknown", 40)],
                                    "match_id string, killer_name string, long_kills long")
    assert rows(leaderboards.suspect_profiles(flagged, deaths, players)) == [("bob", 2, 2, 1, 2), ("ann", 1, 2, 1, 4)]
    assert rows(leaderboards.suspect_weapons(deaths, min_m=400, min_kills=2)) == [("bob", "Kar98k", 2)]


def test_map_tables(deaths):
    assert set(rows(hotspots.hotspots_by_phase(deaths))) == {
        ("ERANGEL", "landing", 1, 1, 1), ("ERANGEL", "mid", 1, 1, 1), ("ERANGEL", "late", 50, 50, 1),
        ("MIRAMAR", "mid", 3, 4, 2), ("MIRAMAR", "late", 20, 12, 1), ("MIRAMAR", "late", 16, 17, 1)}
    assert rows(hotspots.red_zone_hotspots(deaths, map_name=None)) == [("MIRAMAR", 30, 40, 2)]


def test_summaries(players, deaths):
    assert rows(matches.movement_by_placement(players)) == [
        (1, 0, 1, 900.0, 0.0, 1800.0), (1, 2, 1, 800.0, 0.0, 1800.0), (1, 5, 1, 70.0, 0.0, 250.0),
        (1, 7, 1, 60.0, 0.0, 249.0), (2, 0, 2, 900.0, 500.0, 1700.0), (2, 2, 2, 700.0, 0.0, 1695.0),
        (2, 5, 2, 300.0, 0.0, 600.0), (2, 7, 2, 20.0, 0.0, 110.0)]
    assert rows(matches.daily_activity(players)) == [("2018-01-01", "tpp", 1, 4, 4), ("2018-01-02", "tpp", 1, 8, 7)]
    assert rows(matches.death_timeline(deaths)) == [
        ("ERANGEL", 4, "weapon", 2), ("ERANGEL", 30, "weapon", 1), ("MIRAMAR", 1, "weapon", 1),
        ("MIRAMAR", 2, "weapon", 1), ("MIRAMAR", 10, "zone", 2), ("MIRAMAR", 28, "weapon", 2)]
    twice = deaths.union(deaths.where("killed_by = 'S1897'"))
    assert rows(matches.repeated_rows({"deaths": twice})) == [("deaths", 11, 9, 2)]


def test_timed_deaths(spark, players, deaths):
    other_start = [("2018-01-02T11:00:00+0000", *PLAYER_ROWS[4][1:3], "fpp", *PLAYER_ROWS[4][4:])]
    mixed = players.union(spark.createDataFrame(other_start, PLAYERS))
    lost = deaths.union(spark.createDataFrame([death(match="m9"), death(match=None)], DEATHS))
    found = matches.timed_deaths(mixed, lost).withColumn("seconds", F.unix_seconds("event_time"))
    start = int(dt.datetime(2018, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert sorted((r.match_id or "", r.match_mode, r.party_size, r.seconds and r.seconds - start) for r in found.collect()
                  if r.match_id != "m2") == [("", None, None, None), ("m1", "tpp", 1, 249), ("m1", "tpp", 1, 250),
                                             ("m1", "tpp", 1, 1800), ("m9", None, None, None)]
    assert {(r.match_mode, r.party_size, r.match_start) for r in found.collect() if r.match_id == "m2"} == {(None, 2, None)}


def test_heat_tiles(spark):
    at = spark.createDataFrame([death(vx=409600.0, vy=51200.0), death(vx=409650.0, vy=51399.0), death(vx=0.0)], DEATHS)
    assert sorted(rows(hotspots.heat_tiles(at))) == [
        ("ERANGEL", 1, 1, 0, 0, 32, 2), ("ERANGEL", 2, 2, 0, 0, 64, 2),
        ("ERANGEL", 3, 4, 0, 0, 128, 2), ("ERANGEL", 4, 8, 1, 0, 0, 2)]


def test_landing_spots(spark, deaths):
    fall = death("Falling", None, None, None, None, time=10, victim="zed", vx=1000.0, vy=9000.0)
    early = deaths.union(spark.createDataFrame([fall, fall, DEATH_ROWS[0]], DEATHS))
    assert sorted(rows(hotspots.landing_spots(early))) == [
        ("ERANGEL", 0, 1, 1, 0, 0, None), ("ERANGEL", 1, 1, 1, 1, 1, 1.0),
        ("MIRAMAR", 2, 0, 0, 1, 0, 0.0), ("MIRAMAR", 7, 10, 0, 1, 1, 1.0)]


def test_teammates_and_retention(spark, players):
    def later(name, date, match="m3"):
        return (date, 4, match, "tpp", 2, 0, 0, 0.0, 0.0, 0.0, 0, name, 9.0, "1", 3)

    more = [later("bob", "2018-01-15T00:00:00+0000"), later("cy", "2018-01-14T23:59:59+0000"),
            later("cy", "2018-01-14T23:59:59+0000"), later("ann", "yesterday"), later(None, None)]
    both = players.union(spark.createDataFrame(more, PLAYERS))
    assert rows(careers.frequent_teammates(both)) == [("bob", "cy", 2, 1)]
    monday = dt.date(2018, 1, 1)
    assert sorted(rows(careers.weekly_retention(both))) == [
        (monday, 0, 7, 7, 1.0), (monday, 1, 1, 7, 1 / 7), (monday, 2, 1, 7, 1 / 7)]
