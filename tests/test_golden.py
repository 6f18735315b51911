"""Analyses on small hand-built matches with hand-computed answers.

All names and matches below are made up for the tests: a solo match (m1) and a
duo match (m2), plus rows built for particular edge cases.
"""

import pytest

from killfeed.operators import hotspots, leaderboards, matches, outcomes, reports, weapons
from killfeed.schemas import DEATHS, PLAYERS

PLAYER_ROWS = [
    ("2018-01-01T10:00:00+0000", 4, "m1", "tpp", 1, 0, 0, 0.0, 900.0, 300.0, 3, "ann", 1800.0, "1", 1),
    ("2018-01-01T10:00:00+0000", 4, "m1", "tpp", 1, 1, 0, 0.0, 800.0, 0.0, 0, "bob", 1800.0, "2", 2),
    ("2018-01-01T10:00:00+0000", 4, "m1", "tpp", 1, 0, 0, 0.0, 70.0, 0.0, 0, "cy", 250.0, "3", 3),
    ("2018-01-01T10:00:00+0000", 4, "m1", "tpp", 1, 0, 0, 0.0, 60.0, 0.0, 0, "dee", 249.0, "4", 4),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 2, 0, 500.0, 900.0, 200.0, 2, "bob", 1700.0, "1", 1),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 3, 0, 500.0, 900.0, 100.0, 1, "cy", 1700.0, "1", 1),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 1, 1, 0.0, 700.0, 100.0, 1, "ann", 1700.0, "2", 2),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 0, 1, 0.0, 700.0, 0.0, 0, "dee", 1690.0, "2", 2),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 0, 0, 0.0, 300.0, 0.0, 0, "eve", 600.0, "3", 3),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 0, 0, 0.0, 300.0, 0.0, 0, "fay", 600.0, "3", 3),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 0, 0, 0.0, 20.0, 0.0, 0, "gus", 100.0, "4", 4),
    ("2018-01-02T10:00:00+0000", 4, "m2", "tpp", 2, 9, 0, 0.0, 20.0, 0.0, 0, None, 120.0, "4", 4),
]

DEATH_ROWS = [
    ("S1897", "ann", 1, 8100.0, 8000.0, "ERANGEL", "m1", 249, "dee", 4, 8000.0, 8000.0),
    ("S1897", "ann", 1, 8250.0, 8000.0, "ERANGEL", "m1", 250, "cy", 3, 8100.0, 8000.0),
    ("M416", "ann", 1, 400300.0, 400400.0, "ERANGEL", "m1", 1800, "bob", 2, 400000.0, 400000.0),
    ("Punch", "ann", 2, 16000.0, 50.0, "MIRAMAR", "m2", 100, "gus", 4, 16000.0, 0.0),
    ("Grenade", "cy", 1, 60000.0, 80000.0, "MIRAMAR", "m2", 120, "#unknown", 4, 0.0, 0.0),
    ("RedZone", None, None, None, None, "MIRAMAR", "m2", 600, "eve", 3, 24000.0, 32000.0),
    ("RedZone", None, None, None, None, "MIRAMAR", "m2", 600, "fay", 3, 24799.9, 32799.9),
    ("Kar98k", "bob", 1, 100000.0, 100000.0, "MIRAMAR", "m2", 1690, "dee", 2, 160000.0, 100000.0),
    ("Kar98k", "bob", 1, 100000.0, 100000.0, "MIRAMAR", "m2", 1700, "ann", 2, 130000.0, 140000.0),
]


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame(PLAYER_ROWS, PLAYERS)


@pytest.fixture(scope="module")
def deaths(spark):
    return spark.createDataFrame(DEATH_ROWS, DEATHS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def death(killed_by="M416", killer="k", kp=1, kx=1000.0, ky=1000.0, map_name="ERANGEL",
          match="m9", time=500, victim="v", vp=2, vx=1000.0, vy=1000.0):
    return (killed_by, killer, kp, kx, ky, map_name, match, time, victim, vp, vx, vy)


def test_weapon_usage_share(deaths):
    assert rows(weapons.weapon_usage_share(deaths)) == [
        ("Kar98k", 2, 0.25), ("RedZone", 2, 0.25), ("S1897", 2, 0.25),
        ("Grenade", 1, 0.125), ("M416", 1, 0.125)]


def test_close_range_excludes_exactly_five_metres(deaths):
    assert rows(weapons.close_range_weapon_share(deaths)) == [("S1897", 2, 1.0)]


def test_long_range_counts_zero_positions(deaths):
    assert rows(weapons.long_range_weapon_share(deaths)) == [
        ("Kar98k", 2, 0.667), ("Grenade", 1, 0.333)]


def test_weapon_profile_rounds_each_distance_first(deaths):
    assert rows(weapons.weapon_profile(deaths)) == [
        ("Kar98k", 2, 0.4, 550), ("S1897", 2, 0.4, 1), ("M416", 1, 0.2, 5)]


def test_weapon_profile_mean_of_rounded_distances(spark):
    # 0.6 m, 0.6 m and 1.6 m: rounding first gives (1 + 1 + 2) div 3 = 1.
    rows_ = [death(kx=0.0, vx=60.0, kp=1), death(kx=0.0, vx=60.0), death(kx=0.0, vx=160.0)]
    df = spark.createDataFrame(rows_, DEATHS)
    assert rows(weapons.weapon_profile(df)) == [("M416", 3, 1.0, 1)]


def test_share_computed_before_the_cut(spark):
    causes = [f"gun{i:02d}" for i in range(12)]
    df = spark.createDataFrame([death(killed_by=c) for c in causes], DEATHS)
    out = rows(weapons.weapon_usage_share(df))
    assert [r[0] for r in out] == causes[:10]
    assert sum(r[2] for r in out) < 1


def test_runner_up_weapons(deaths):
    assert rows(weapons.runner_up_weapons(deaths)) == [("Kar98k", 2), ("M416", 1)]
    assert len(rows(weapons.runner_up_weapons(deaths, aggregate=False))) == 3


def test_winner_kill_histogram(players):
    assert rows(outcomes.winner_kill_histogram(players)) == [(3, 1)]


def test_win_rate_uses_true_rates(players):
    assert rows(outcomes.win_rate_by_kills(players, party_size=2)) == [
        (2, 0, 5, 0, 0.0), (2, 1, 2, 1, 0.5), (2, 2, 1, 1, 1.0)]
    assert rows(outcomes.win_rate_by_kills(players, party_size=2, win_placement=4)) == [
        (2, 0, 5, 2, 0.4), (2, 1, 2, 0, 0.0), (2, 2, 1, 0, 0.0)]


def test_win_share_by_team_kills(players):
    assert rows(outcomes.win_share_by_team_kills(players, party_size=2)) == [(2, 1, 1, 1.0)]


def test_leaderboards(players, deaths):
    assert rows(leaderboards.solo_win_leaderboard(players)) == [("ann", 1)]
    placements = players.select("player_name", "team_placement")
    assert rows(leaderboards.win_leaderboard(placements)) == [("ann", 1), ("bob", 1), ("cy", 1)]
    assert rows(leaderboards.kd_leaderboard(deaths)) == [
        ("ann", 3, 4.0), ("bob", 2, 2.0), ("cy", 1, 1.0)]
    assert rows(leaderboards.assist_leaderboard(players)) == [
        ("bob", 3), ("cy", 3), ("ann", 1), ("dee", 0), ("eve", 0), ("fay", 0), ("gus", 0)]


def test_kd_board_edges(spark):
    # "top" has K/D exactly 20, "over" just above it, "ghost" never died,
    # "self" killed themself once; '#unknown' is never ranked.
    rows_ = ([death(killer="top", victim=f"x{i}") for i in range(20)] + [death(killer="x0", victim="top")]
             + [death(killer="over", victim=f"y{i}") for i in range(21)] + [death(killer="y0", victim="over")]
             + [death(killer="ghost", victim="z")]
             + [death(killer="self", victim="self")]
             + [death(killer="#unknown", victim="w"), death(killer="w", victim="#unknown")])
    board = dict((n, (wk, kd)) for n, wk, kd in rows(leaderboards.kd_leaderboard(
        spark.createDataFrame(rows_, DEATHS))))
    assert board["top"] == (20, 20.0)
    assert "over" not in board and "ghost" not in board and "#unknown" not in board
    assert board["self"] == (1, 1.0)


def test_long_range_suspects_threshold(deaths, spark):
    assert rows(leaderboards.long_range_suspects(deaths, min_kills=1)) == [("m2", "bob", 1)]
    far = [death(killer="sniper", match="a", kx=1000.0, vx=60000.0)] * 30
    near = [death(killer="almost", match="a", kx=1000.0, vx=60000.0)] * 29
    again = [death(killer="sniper", match="b", kx=1000.0, vx=60000.0)] * 30
    out = rows(leaderboards.long_range_suspects(spark.createDataFrame(far + near + again, DEATHS)))
    assert sorted(out) == [("a", "sniper", 30), ("b", "sniper", 30)]


def test_early_fight_hotspots(deaths):
    assert rows(hotspots.early_fight_hotspots(deaths, min_count=1)) == [("ERANGEL", 10, 10, 1)]
    assert rows(hotspots.early_fight_hotspots(deaths, min_count=1, drop_zero_y=False)) == [
        ("ERANGEL", 10, 10, 1), ("MIRAMAR", 20, 0, 1)]


def test_red_zone_cell_edges(deaths):
    assert rows(hotspots.red_zone_hotspots(deaths)) == [("MIRAMAR", 30, 40, 2)]


def test_final_zone_by_last_kill(players, deaths):
    assert rows(hotspots.final_zone_by_last_kill(players, deaths)) == [("ERANGEL", 500, 500, 1)]


def test_final_zone_ties_and_repeated_winners(spark):
    players_ = spark.createDataFrame([
        ("2018-01-03T10:00:00+0000", 2, "t", "tpp", 2, 0, 0, 0.0, 0.0, 0.0, 2, "p", 9.0, "1", 1),
        ("2018-01-03T10:00:00+0000", 2, "t", "tpp", 2, 0, 0, 0.0, 0.0, 0.0, 2, "p", 9.0, "1", 1),
        ("2018-01-03T10:00:00+0000", 2, "t", "tpp", 2, 0, 0, 0.0, 0.0, 0.0, 1, "q", 9.0, "1", 1),
        ("2018-01-03T10:00:00+0000", 2, "t", "tpp", 2, 0, 0, 0.0, 0.0, 0.0, 0, None, 9.0, "2", 2),
    ], PLAYERS)
    deaths_ = spark.createDataFrame([
        death(killer="p", match="t", time=900, kx=8000.0, ky=8000.0),
        death(killer="p", match="t", time=900, kx=16000.0, ky=800.0),
        death(killer="p", match="t", time=100, kx=-900.0, ky=8000.0),
        death(killer="q", match="t", time=50, kx=-900.0, ky=8000.0),
        death(killer=None, match="t", time=999, kx=0.0, ky=0.0),
    ], DEATHS)
    out = rows(hotspots.final_zone_by_last_kill(players_, deaths_))
    assert sorted(out) == [("ERANGEL", -1, 10, 1), ("ERANGEL", 20, 1, 1)]


def test_final_zone_by_duel(deaths):
    assert rows(hotspots.final_zone_by_duel(deaths)) == [
        (140, 150, 1), (160, 120, 1), (500, 500, 1)]


def test_distinct_death_times(deaths):
    assert [r[0] for r in rows(outcomes.distinct_death_times(deaths))] == [
        100, 120, 249, 250, 600, 1690, 1700, 1800]


def test_heat_intensity_merges_pixels_and_caps_weight(spark):
    points = spark.createDataFrame([(10, 20, 70, 5), (10, 19, 60, 9), (50, 50, 0, 1)],
                                   "lat int, lng int, count bigint, radius bigint")
    out = rows(hotspots.heat_intensity(points))
    assert out == [(16, -1, 130, 9, 1.0), (31, 19, 0, 1, 0.01)]


def test_heat_points_layers(spark):
    cells = spark.createDataFrame([("miramar", 3, 4, 20)],
                                  "map_name string, cell_x int, cell_y int, n bigint")
    assert rows(hotspots.heat_points(cells, "red_zone")) == [("MIRAMAR", 4, 3, 3.0, 6.0)]
    assert rows(hotspots.heat_points(cells, "final_zone")) == [("MIRAMAR", 4, 3, 40, 30)]


def test_ranked_board_and_page(spark, deaths):
    ranked = leaderboards.ranked_kd_board(deaths)
    assert rows(ranked) == [(1, "ann", 3, 4.0), (2, "bob", 2, 2.0), (3, "cy", 1, 1.0)]
    order = [__import__("pyspark.sql.functions", fromlist=["desc"]).desc("kd")]
    page = rows(leaderboards.leaderboard_page(ranked, order, search="B", size=15))
    assert page == [(1, 2, "bob", 2, 2.0)]


def test_slices_and_chart_series(spark):
    rates = spark.createDataFrame([(1, 0, 0.5), (1, 1, 1.5), (2, 0, 0.0)],
                                  "party_size int, kills int, win_rate double")
    pct = rows(reports.slice_percentages(rates, "kills", "win_rate", "party_size"))
    assert sorted(pct) == [(1, 0, 0.5, 25.0), (1, 1, 1.5, 75.0), (2, 0, 0.0, None)]
    series = rows(reports.chart_series(rates, "kills", "win_rate", ["kills"], by=("party_size",))
                  .orderBy("party_size"))
    assert [(r[0], r[1], r[2]) for r in series] == [(1, ["0", "1"], [0.5, 1.5]), (2, ["0"], [0.0])]


def test_match_summary_and_friendly_fire(players, deaths, spark):
    summary = {r[0]: r for r in rows(matches.match_summary(players, deaths))}
    assert summary["m1"][1:8] == ("ERANGEL", "tpp", 1, 4, 4, 3, 1800)
    assert summary["m2"][8] == ["bob", "cy"]
    ff = spark.createDataFrame([death(killer="a", victim="a", kp=3, vp=3),
                                death(killer="a", victim="b", kp=3, vp=3),
                                death(killer="a", victim="#unknown", kp=3, vp=3),
                                death(killer="a", victim="c", kp=3, vp=4)], DEATHS)
    assert rows(matches.friendly_fire(ff)) == [("m9", 1, 1)]


def test_kill_streaks_chain_equal_times(spark):
    kills = [death(killer="s", time=t, victim=f"v{t}-{i}") for i, t in
             enumerate([100, 100, 110, 121, 130, 135, 140, 300])]
    kills += [kills[0]]
    out = rows(matches.kill_streaks(spark.createDataFrame(kills, DEATHS)))
    # Streaks: 100, 100, 110 (three) and 121, 130, 135, 140 (four); 300 stands alone.
    assert out == [("m9", "s", 4, 121)]


def test_weapon_tables_from_one_scan_equal_the_single_jobs(deaths):
    tables = weapons.weapon_tables(weapons.weapon_summary(deaths))
    assert rows(tables["most_used_weapons"]) == rows(weapons.weapon_usage_share(deaths))
    assert rows(tables["close_range_weapons"]) == rows(weapons.close_range_weapon_share(deaths))
    assert rows(tables["long_range_weapons"]) == rows(weapons.long_range_weapon_share(deaths))
    assert rows(tables["weapon_profile"]) == rows(weapons.weapon_profile(deaths))


def test_catalog_and_lookup_with_duplicated_and_missing_weapons(spark):
    # Made-up dimension: SKS listed twice, Scar-L differs from SCAR-L only in case,
    # Groza has no kills, and AWM (killed with) is missing from the dimension.
    info = spark.createDataFrame(
        [("SKS", "marksman", 53, 10, "7.62mm"), ("SKS", "sniper", 53, 10, "7.62mm"),
         ("Scar-L", "rifle", 43, 30, "5.56mm"), ("Groza", "rifle", 49, 30, "7.62mm"),
         ("M416", "rifle", 43, 30, "5.56mm")],
        "weapon_name string, weapon_type string, base_damage int, magazine int, ammo string")
    kills = spark.createDataFrame(
        [death(killed_by=w, kx=0.0, vx=1000.0) for w in ("SKS", "SCAR-L", "AWM", "M416", "M416")],
        DEATHS)
    catalog = sorted(rows(weapons.weapon_catalog(info, weapons.weapon_profile(kills))))
    assert catalog == [("M416", "rifle", 43, 30, "5.56mm", 2, 0.4, 10),
                       ("SKS", "marksman", 53, 10, "7.62mm", 1, 0.2, 10),
                       ("SKS", "sniper", 53, 10, "7.62mm", 1, 0.2, 10)]
    lookup = {r[0]: r for r in rows(weapons.weapon_lookup(info, weapons.death_causes(kills)))}
    assert lookup["M416"] == ("M416", True, "rifle", 43, 30, "5.56mm")
    assert lookup["SKS"] == ("SKS", False, None, None, None, None)
    assert lookup["SCAR-L"][1] is False and lookup["AWM"][1] is False
    assert set(lookup) == {"M416", "SKS", "SCAR-L", "AWM"}


def test_early_fight_threshold(spark):
    cell_a = [death(time=10, vx=8000.0, vy=8000.0)] * 150
    cell_b = [death(time=10, vx=16000.0, vy=8000.0)] * 149
    out = rows(hotspots.early_fight_hotspots(spark.createDataFrame(cell_a + cell_b, DEATHS)))
    assert out == [("ERANGEL", 10, 10, 150)]


def test_win_rate_curve(spark, players):
    rates = outcomes.win_rate_by_kills(players)
    assert rows(reports.win_rate_curve(rates, 2)) == [(0, 0.0), (1, 0.5), (2, 1.0)]
    assert rows(reports.win_rate_curve(rates, 2, top=2)) == [(2, 1.0), (1, 0.5)]
