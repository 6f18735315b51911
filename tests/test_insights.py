"""Final circles against all circles through two or three deaths, and analyses on made-up matches."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from compare import duckdb_rows
from conftest import data_dir
from killfeed.operators import balance, fights, matches, survival
from killfeed.plans import insights
from killfeed.schemas import DEATHS, PLAYERS
from killfeed.sources.results import ResultStore


def table(spark, schema, rows):
    """Rows given as dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def radius_by_trying_all(points):
    """The smallest radius among all circles spanned by two or three points that hold every point."""
    best = math.inf if len(points) > 1 else 0.0
    for some in [*combinations(points, 2), *combinations(points, 3)]:
        (ax, ay), (bx, by), *rest = some
        x, y = (ax + bx) / 2, (ay + by) / 2
        if rest:
            cx, cy = rest[0]
            d = 2 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
            if not d:
                continue
            a, b, c = ax * ax + ay * ay, bx * bx + by * by, cx * cx + cy * cy
            x, y = (a * (by - cy) + b * (cy - ay) + c * (ay - by)) / d, (a * (cx - bx) + b * (ax - cx) + c * (bx - ax)) / d
        r = math.dist((x, y), (ax, ay))
        if r < best and all(math.dist((x, y), p) <= r * (1 + 1e-9) + 1e-9 for p in points):
            best = r
    return best


def test_smallest_circle_of_random_lined_up_and_equal_points():
    rng = random.Random(2)
    for size in range(1, 12):
        for spread in (3, 1000):
            points = [(float(rng.randint(0, spread)), float(rng.randint(0, spread))) for _ in range(size)]
            for chosen in (points, [(x, 2 * x) for x, _ in points], [points[0]] * size):
                x, y, r = survival.smallest_circle(chosen)
                assert all(math.dist((x, y), p) <= r * (1 + 1e-9) for p in chosen)
                assert r == pytest.approx(radius_by_trying_all(sorted(set(chosen))), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_final_circles_of_the_last_deaths(spark, scale):
    tables = data_dir(scale)
    _, rows = duckdb_rows(tables, """
        SELECT match_id, victim_position_x, victim_position_y FROM (SELECT DISTINCT * FROM deaths)
        WHERE match_id IS NOT NULL AND time IS NOT NULL AND victim_position_x <> 0 AND victim_position_y <> 0
        QUALIFY rank() OVER (PARTITION BY match_id ORDER BY time DESC) <= 10""")
    last = defaultdict(list)
    for match, x, y in rows:
        last[match].append((x, y))
    found = {r.match_id: r for r in insights.final_circles(spark, tables).collect()}
    assert set(found) == set(last)
    for match, points in last.items():
        row = found[match]
        assert row.deaths == len(points)
        assert row.radius_m * 100 == pytest.approx(radius_by_trying_all(sorted(set(points))), rel=1e-6, abs=1e-6)
        assert all(math.dist((row.center_x, row.center_y), p) <= row.radius_m * 100 * (1 + 1e-9) + 1e-6 for p in points)


def kill(match, killer, victim, time, killer_team=1, victim_team=2, **more):
    return {"match_id": match, "killer_name": killer, "victim_name": victim, "time": time,
            "killer_placement": killer_team, "victim_placement": victim_team, **more}


def test_final_circles_with_repeats_ties_and_gaps(spark):
    def death(match, time, x=1.0, y=1.0, **more):
        return {"match_id": match, "time": time, "victim_position_x": x, "victim_position_y": y, **more}

    repeated = [death("repeats", 900, 500.0)] * 15 + [death("repeats", t, 100.0 * t) for t in range(1, 13)]
    tied = [death("ties", 90 - t) for t in range(9)] + [death("ties", 50, 301.0, victim_name=n) for n in "abc"] + [death("ties", 49, 9e5)]
    gaps = [death("gaps", 5), death("gaps", None, 7.0), death("gaps", 6, None), death("gaps", 7, 0.0), death(None, 8)]
    none = [death("none", None), death("none", 3, 4.0, 0.0)]
    found = survival.final_circles(table(spark, DEATHS, repeated + tied + gaps + none)).collect()
    assert {r.match_id: (r.map_name, r.deaths, round(r.center_x, 6), round(r.radius_m, 6)) for r in found} == {
        "repeats": (None, 10, 800.0, 4.0), "ties": (None, 12, 151.0, 1.5), "gaps": (None, 1, 1.0, 0.0)}
    assert survival.final_circles(table(spark, DEATHS, [])).count() == 0


def test_final_circles_drop_early_deaths_before_the_shuffle(spark):
    deaths = spark.read.schema(DEATHS).parquet(f"{data_dir('sf0.001')}/deaths.parquet")
    plan = survival.final_circles(deaths)._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"hashpartitioning\((\w+)[^\n]*\n\W*(\w+)[^\n]*?(Partial|partial)", plan)
    assert moved == [("match_id", "WindowGroupLimit", "Partial"), ("match_id", "SortAggregate", "partial")]


def test_teammates_avenge_and_others_join_in(spark):
    deaths = table(spark, DEATHS, [
        kill("m", "ann", "bob", 100, 5, 7), kill("m", "ann", "bob", 100, 5, 7), kill("m", "cat", "ann", 110, 7, 5),
        kill("m", "ann", "dan", 104, 5, 8), kill("m", "ann", "eve", 99, 5, 9), kill("n", "cat", "ann", 101, 7, 5),
        kill("m", "#unknown", "ann", 105, 3, 5), kill("m", "cat", "fay", 111, 7, 7)])
    found = {tuple(r) for r in fights.answered_kills(deaths).collect()}
    assert found == {("m", "ann", "bob", 100, "cat", 10, True), ("m", "ann", "dan", 104, "cat", 6, False)}


def test_pairs_who_spare_each_other(spark):
    solo = [{"match_id": f"m{i}", "player_name": p, "party_size": 1} for i in range(12) for p in ("a", "b", "c", "#unknown")]
    duo = [{"match_id": "d", "player_name": p, "party_size": 2} for p in ("a", "b")]
    kills = [kill(f"m{i}", "a", "c", 5) for i in range(12)] + [kill(f"m{i}", "b", "c", 9) for i in range(6)]
    found = {(r.player_a, r.player_b): r for r in fights.solo_truce_pairs(
        table(spark, PLAYERS, solo + duo), table(spark, DEATHS, kills + kills[:1] + [kill("d", "a", "b", 1)])).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    spared = found["a", "b"]
    assert (spared.matches, spared.kills, spared.expected_kills) == (12, 0, 9.0)
    assert spared.p_value == pytest.approx(math.exp(-9))
    often = found["a", "c"]
    assert (often.kills, often.expected_kills) == (12, 6.0)
    assert often.p_value == pytest.approx(sum(math.exp(-6) * 6**i / math.factorial(i) for i in range(13)))


def test_pairs_need_each_table_only_once(spark):
    alone = [{"match_id": f"m{i}", "player_name": "a", "party_size": 1} for i in range(10)]
    both = [{"match_id": f"n{i}", "player_name": p, "party_size": 1} for i in range(10) for p in ("a", "b")]
    found = fights.solo_truce_pairs(table(spark, PLAYERS, alone + both), table(spark, DEATHS, [kill("n0", "b", "a", 5)]))
    assert "killer_position_x" not in found._jdf.queryExecution().toString()
    assert [(r.player_a, r.player_b, r.matches, r.kills, r.expected_kills) for r in found.collect()] == [("a", "b", 10, 1, 1.0)]


def test_winners_are_at_risk_but_never_die(spark):
    players = [{"match_id": "m", "player_name": p, "party_size": 1, "team_placement": rank, "player_survive_time": end}
               for p, rank, end in [("a", 1, 90.0), ("b", 2, 90.9), ("c", 3, 40.2), ("d", 4, 40.9), ("e", 5, 10.0)]]
    deaths = table(spark, DEATHS, [kill("m", "a", "b", 90, map_name="ERANGEL")])
    found = survival.survival_curves(table(spark, PLAYERS, players + players[:1]), deaths).orderBy("second").collect()
    assert [(r.second, r.at_risk, r.died) for r in found] == [(10, 5, 1), (40, 4, 2), (90, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([0.8, 0.4, 0.2])


def test_share_changes_on_the_day_of_an_update(spark):
    players, kills = [], []
    for day in range(1, 9):
        players.append({"match_id": f"m{day}", "date": f"2017-12-0{day}T10:00:00+0000"})
        kills += [kill(f"m{day}", "a", "b", i, killed_by="M416" if i < (2 if day < 5 else 8) else "AKM") for i in range(10)]
    found = balance.weapon_share_shifts(table(spark, PLAYERS, players), table(spark, DEATHS, kills)).collect()
    assert {(r.weapon, str(r.change_day), r.share_before, r.share_after) for r in found} == {
        ("M416", "2017-12-05", 0.2, 0.8), ("AKM", "2017-12-05", 0.8, 0.2)}


def test_sets_of_winners(spark):
    kills = [kill("m", p, "x", i, 1 if p in "ab" else 4, killed_by=w)
             for p, arms in {"a": ["AKM", "M24", "Pan"], "b": ["AKM", "M24", "UMP9"], "c": ["M24", "AKM"], "d": ["UMP9"]}.items()
             for i, w in enumerate(arms)]
    found = {r.weapons: (r.wins, r.players, r.win_rate) for r in balance.winning_weapon_sets(table(spark, DEATHS, kills)).collect()}
    assert found == {"AKM + M24": (2, 3, 2 / 3), "AKM + UMP9": (1, 1, 1.0), "M24 + UMP9": (1, 1, 1.0), "AKM + M24 + UMP9": (1, 1, 1.0)}
    assert balance.winning_weapon_sets(table(spark, DEATHS, [])).count() == 0


def test_rows_of_resent_matches_pair_off_once(spark):
    old = [kill("m", "a", "b", 1)] * 3 + [kill("m", "a", "c", 2), kill("only stored", "a", "b", 1), kill("same", "a", "b", 1)]
    new = [kill("m", "a", "b", 1), kill("m", "a", "c", 3), kill("only landed", "a", "b", 1), kill("same", "a", "b", 1)]
    found = matches.resent_match_changes(table(spark, DEATHS, old), table(spark, DEATHS, new)).collect()
    assert {tuple(r) for r in found} == {("m", 4, 2, 3, 1), ("same", 1, 1, 0, 0)}


def test_active_players_from_stored_days(spark, tmp_path):
    tables = data_dir("sf0.01")
    store = ResultStore(spark, str(tmp_path))
    first = {r.day: (r.players_7d, r.players_28d) for r in insights.active_player_counts(spark, tables, store).collect()}
    _, rows = duckdb_rows(tables, r"""
        WITH p AS (SELECT DISTINCT try_strptime(left(date, 19), '%Y-%m-%dT%H:%M:%S')::DATE AS day, player_name FROM players
                   WHERE player_name IS NOT NULL AND regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000'))
        SELECT d.day, count(DISTINCT player_name) FILTER (p.day > d.day - 7), count(DISTINCT player_name)
        FROM (SELECT DISTINCT day FROM p WHERE day IS NOT NULL) d JOIN p ON p.day BETWEEN d.day - 27 AND d.day GROUP BY 1""")
    assert set(first) == {day for day, *_ in rows}
    for day, week, month in rows:
        assert first[day] == (pytest.approx(week, rel=0.05), pytest.approx(month, rel=0.05))
    # Taking the newest day again counts nobody twice.
    again = {r.day: (r.players_7d, r.players_28d) for r in insights.active_player_counts(spark, tables, store).collect()}
    assert again == first
    assert store.read("daily_players").count() == len(first) + 1


def test_one_page_is_read_alone(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    assert insights.player_page(store, "nobody") is None
    pages = insights.player_pages(spark, data_dir("sf0.001"), store)
    one = pages.first()
    page = insights.player_page(store, one.player_name)
    assert page.collect() == [one]
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan
