"""Approximate, iterative and learned jobs checked against brute force or their stated laws."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from killfeed.operators import graph
from killfeed.operators.weapons import NON_FIREARMS
from killfeed.plans import dashboard, exploration

SCALES = ["sf0.01", "odd"]


def _duck(tables, sql):
    con = duckdb.connect()
    for t in ("players", "deaths"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_killers_meet_error_bounds(spark, scale):
    tables = data_dir(scale)
    exact = dict(_duck(tables, "SELECT killer_name, count(*) FROM deaths "
                               "WHERE killer_name IS NOT NULL GROUP BY 1"))
    k = sum(exact.values())
    got = {r["killer_name"]: r["kills_estimate"]
           for r in exploration.approx_heavy_killers(spark, tables).collect()}
    for name, c in exact.items():
        if c >= 0.001 * k:
            assert name in got
        if c < 0.0009 * k:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.0001 * k


@pytest.mark.parametrize("scale", SCALES)
def test_kill_distance_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    excluded = ", ".join("'" + c + "'" for c in NON_FIREARMS)
    rows = _duck(tables, f"""
        SELECT killed_by, sqrt((killer_position_x - victim_position_x) ^ 2
                             + (killer_position_y - victim_position_y) ^ 2) / 100
        FROM deaths WHERE killed_by IS NOT NULL AND killed_by NOT IN ({excluded})
          AND killer_position_x IS NOT NULL AND killer_position_y IS NOT NULL
          AND victim_position_x IS NOT NULL AND victim_position_y IS NOT NULL""")
    by_weapon = defaultdict(list)
    for w, d in rows:
        by_weapon[w].append(d)
    got = exploration.approx_kill_distance_quantiles(spark, tables).collect()
    assert {r["weapon"] for r in got} == set(by_weapon)
    for r in got:
        values = sorted(by_weapon[r["weapon"]])
        n = len(values)
        for q, col in ((0.5, "p50_m"), (0.9, "p90_m"), (0.99, "p99_m")):
            lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo - 1e-9 <= r[col] <= hi + 1e-9


def test_ranks_travel_with_numbers_not_names(spark, monkeypatch):
    sent = []
    keep = graph.stationary_edges
    monkeypatch.setattr(graph, "stationary_edges", lambda edges, key: sent.append(dict(edges.dtypes)) or keep(edges, key))
    assert exploration.kill_graph_rank(spark, data_dir("sf0.001")).count() > 0
    assert sent == [{"src": "bigint", "dst": "bigint", "p": "double"}]


@pytest.mark.parametrize("scale", SCALES)
def test_kill_graph_rank_matches_power_iteration(spark, scale):
    tables = data_dir(scale)
    edges = _duck(tables, """
        SELECT victim_name, killer_name, count(*) FROM deaths
        WHERE killer_name IS NOT NULL AND victim_name IS NOT NULL AND killer_name <> '#unknown'
          AND victim_name <> '#unknown' AND killer_name <> victim_name GROUP BY 1, 2""")
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for v, _, w in edges:
        out[idx[v]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * score[out == 0].sum() / n
        for v, k, w in edges:
            new[idx[k]] += 0.85 * score[idx[v]] * w / out[idx[v]]
        done = np.max(np.abs(new - score) / new) < 1e-12
        score = new
        if done:
            break
    got = {r["player_name"]: r["score"] for r in exploration.kill_graph_rank(spark, tables).collect()}
    assert set(got) == set(names)
    for name in names:
        assert abs(got[name] - score[idx[name]]) <= 1e-3 * score[idx[name]]


@pytest.mark.parametrize("scale", SCALES)
def test_rivalry_components_match_union_find(spark, scale):
    tables = data_dir(scale)
    links = _duck(tables, """
        SELECT least(killer_name, victim_name), greatest(killer_name, victim_name) FROM deaths
        WHERE killer_name IS NOT NULL AND victim_name IS NOT NULL AND killer_name <> '#unknown'
          AND victim_name <> '#unknown' AND killer_name <> victim_name
        GROUP BY 1, 2 HAVING count(*) >= 2""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    expected = {x: min(group, key=lambda s: s.encode()) for group in members.values()
                for x in group}
    got = {r["player_name"]: r["component"]
           for r in exploration.rivalry_components(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_drop_zone_clusters_are_a_lloyd_fixed_point(spark, scale):
    tables = data_dir(scale)
    points = _duck(tables, """
        SELECT map_name, victim_position_x, victim_position_y FROM deaths
        WHERE map_name IS NOT NULL AND time < 250 AND victim_position_x IS NOT NULL
          AND victim_position_x <> 0 AND victim_position_y IS NOT NULL AND victim_position_y <> 0""")
    got = exploration.drop_zone_clusters(spark, tables).collect()
    centres = defaultdict(dict)
    for r in got:
        centres[r["map_name"]][r["cluster"]] = (r["center_x"], r["center_y"], r["deaths"])
    by_map = defaultdict(list)
    for m, x, y in points:
        by_map[m].append((x, y))
    for m, pts in by_map.items():
        if len(set(pts)) < 8:
            assert m not in centres
            continue
        cs = centres[m]
        assert sorted(cs) == list(range(8))
        members = defaultdict(list)
        for x, y in pts:
            d = {c: (x - cx) ** 2 + (y - cy) ** 2 for c, (cx, cy, _) in cs.items()}
            best = min(d.values())
            members[min(c for c, v in d.items() if v == best)].append((x, y))
        assert sum(v[2] for v in cs.values()) == len(pts)
        for c, (cx, cy, n) in cs.items():
            assert n >= 1 and len(members[c]) == n
            assert abs(np.mean([p[0] for p in members[c]]) - cx) <= 1
            assert abs(np.mean([p[1] for p in members[c]]) - cy) <= 1


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for t in range(i, j):
            ranks[t] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[t] for t, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_win_probability_model_separates_winners(spark):
    tables = data_dir("sf0.01")
    out = exploration.win_probability_model(spark, tables)
    labels = {(m, t, p): pl == 1 for m, t, p, pl in _duck(tables, """
        SELECT match_id, team_id, player_name, team_placement FROM players
        WHERE date >= '2018-01-01' AND team_placement IS NOT NULL""")}
    rows = out.collect()
    assert len(rows) == len(_duck(tables, "SELECT 1 FROM players WHERE date >= '2018-01-01' "
                                          "AND team_placement IS NOT NULL"))
    assert all(0 <= r["p_win"] <= 1 for r in rows)
    scores = [r["p_win"] for r in rows]
    truth = [labels[(r["match_id"], r["team_id"], r["player_name"])] for r in rows]
    assert _auc(scores, truth) >= 0.85


def test_placement_model_error(spark):
    tables = data_dir("sf0.01")
    out = exploration.placement_percentile_model(spark, tables).collect()
    target = {}
    for m, t, p, gs, pl in _duck(tables, """
            SELECT match_id, team_id, player_name, game_size, team_placement FROM players
            WHERE date >= '2018-01-01' AND team_placement IS NOT NULL AND game_size > 1"""):
        target[(m, t, p)] = (gs - pl) / (gs - 1)
    assert len(out) == len(_duck(tables, "SELECT 1 FROM players WHERE date >= '2018-01-01' "
                                         "AND team_placement IS NOT NULL AND game_size > 1"))
    err = [abs(r["predicted"] - target[(r["match_id"], r["team_id"], r["player_name"])])
           for r in out]
    assert all(0 <= r["predicted"] <= 1 for r in out)
    assert sum(err) / len(err) <= 0.15


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_players_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact = dict(_duck(tables, "SELECT substr(date, 1, 10), count(DISTINCT player_name) "
                               "FROM players WHERE date IS NOT NULL AND player_name IS NOT NULL "
                               "GROUP BY 1"))
    got = {r["day"]: r["players"]
           for r in dashboard.approx_distinct_players_by_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_anomaly_scores_cover_every_player_match(spark, scale):
    tables = data_dir(scale)
    keys = set(_duck(tables, """
        SELECT match_id, player_name FROM players
        WHERE match_id IS NOT NULL AND player_name IS NOT NULL
        UNION SELECT match_id, killer_name FROM deaths
        WHERE match_id IS NOT NULL AND killer_name IS NOT NULL AND killer_name <> '#unknown'"""))
    rows = exploration.cheater_anomaly_scores(spark, tables).collect()
    assert {(r["match_id"], r["player_name"]) for r in rows} == keys
    assert all(r["anomaly_score"] >= 0 for r in rows)
    suspects = {(m, k) for m, k, _ in _duck(tables, """
        SELECT match_id, killer_name, count(*) FROM deaths
        WHERE killer_position_x <> 0 AND killer_position_y <> 0 AND victim_position_x <> 0
          AND victim_position_y <> 0 AND killer_name IS NOT NULL AND match_id IS NOT NULL
          AND killer_name <> '#unknown'
          AND sqrt((killer_position_x - victim_position_x) ^ 2
                 + (killer_position_y - victim_position_y) ^ 2) / 100 > 500
        GROUP BY 1, 2 HAVING count(*) >= 30""")}
    assert {(r["match_id"], r["player_name"]) for r in rows if r["long_range_flag"]} == suspects


def test_skill_rating_follows_the_recurrence(spark):
    tables = data_dir("sf0.01")
    from killfeed.operators.ratings import match_performance
    from killfeed.sources.tables import read_table
    perf = match_performance(read_table(spark, tables, "players"),
                             read_table(spark, tables, "deaths")).collect()
    history = defaultdict(list)
    for r in perf:
        history[r["player_name"]].append((r["date"], r["match_id"], r["perf"]))
    expected = {}
    for name, rows in history.items():
        rating = 0.5
        for _, _, p in sorted(rows):
            rating = 0.9 * rating + 0.1 * p
        expected[name] = rating * 1000
    got = {r["player_name"]: r for r in exploration.player_skill_rating(spark, tables).collect()}
    assert set(got) == set(expected)
    for name, value in expected.items():
        assert abs(got[name]["rating"] - value) <= 1e-6 * max(1.0, value)
        assert got[name]["matches"] == len(history[name])
    counts = Counter(len(v) for v in history.values())
    assert counts


def test_skill_rating_for_one_very_long_history(spark):
    from killfeed.operators.ratings import history_index, skill_ratings
    from killfeed.schemas import DEATHS, PLAYERS
    # Made-up histories: "busy" plays 1200 matches (three chunks), "rare" plays 3.
    rows = []
    for i in range(1200):
        day = f"2017-{11 + i // 600:02d}-{1 + (i // 20) % 28:02d}T{i % 20:02d}:00:00+0000"
        rows.append((day, 10, f"m{i:05d}", "tpp", 1, 0, 0, 0.0, 0.0, 0.0, i % 4, "busy", 1.0,
                     "1", 1 + (i * 7) % 10))
    rows += [("2017-12-01T00:00:00+0000", 10, f"r{i}", "tpp", 1, 0, 0, 0.0, 0.0, 0.0, 1, "rare",
              1.0, "1", 1 + i) for i in range(3)]
    players = spark.createDataFrame(rows, PLAYERS)
    deaths = spark.createDataFrame([], DEATHS)
    got = {r["player_name"]: r for r in skill_ratings(players, deaths).collect()}
    from killfeed.operators.ratings import match_performance
    perf = match_performance(players, deaths)
    numbered = {(r["player_name"], r["match_id"]): r["idx"] for r in history_index(perf).collect()}
    ordered = sorted(((r["player_name"], r["date"], r["match_id"], r["perf"]) for r in perf.collect()))
    expected, counters = {}, {}
    for name, _, match, p in ordered:
        counters[name] = counters.get(name, 0) + 1
        assert numbered[(name, match)] == counters[name]
        expected[name] = 0.9 * expected.get(name, 0.5) + 0.1 * p
    for name, value in expected.items():
        assert got[name]["matches"] == counters[name]
        assert abs(got[name]["rating"] - 1000 * value) <= 1e-6 * 1000


def test_every_small_map_gets_all_its_centres(spark):
    """Made-up maps of 8 to 20 points, some of them nearly equal, one below the minimum."""
    import random

    from killfeed.operators.clustering import drop_zone_clusters
    from killfeed.schemas import DEATHS
    rng = random.Random(4)
    points = {}
    for m in range(9):
        spots = [(rng.uniform(1, 8e5), rng.uniform(1, 8e5)) for _ in range(rng.randint(3, 6))]
        points[f"map{m}"] = [(x + rng.uniform(0, 2), y + rng.uniform(0, 2))
                             for x, y in rng.choices(spots, k=rng.randint(8, 20))]
    points["few"] = [(1.0 + k, 1.0) for k in range(7)] * 2
    rows = [("AKM", "k", 1, 1.0, 1.0, name, "m", 10, "v", 2, x, y) for name, own in points.items() for x, y in own]
    found = drop_zone_clusters(spark.createDataFrame(rows, DEATHS)).collect()
    for name, own in points.items():
        centres = {r["cluster"]: r for r in found if r["map_name"] == name}
        assert sorted(centres) == ([] if name == "few" else list(range(8)))
        if not centres:
            continue
        members = {c: [] for c in centres}
        for x, y in own:
            members[min(centres, key=lambda c: (x - centres[c]["center_x"]) ** 2 + (y - centres[c]["center_y"]) ** 2)].append((x, y))
        for c, r in centres.items():
            assert r["deaths"] == len(members[c]) > 0
            assert abs(sum(x for x, _ in members[c]) / len(members[c]) - r["center_x"]) < 1
            assert abs(sum(y for _, y in members[c]) / len(members[c]) - r["center_y"]) < 1
