"""Matches followed while they run, with a restart after every piece of the feed. The deaths are made up."""

import datetime as dt

from killfeed.schemas import DEATHS, PLAYERS
from killfeed.sources.results import ResultStore, append_result, read_result
from killfeed.streaming import live

T0 = dt.datetime(2018, 1, 1, 12)


def test_matches_show_while_they_run_and_close_once(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    feed = store.path("live_feed")

    def deaths(match, start, *killers):
        """Deaths at the given minutes after noon, each with its killer."""
        return [(match, T0 + dt.timedelta(minutes=start), T0 + dt.timedelta(minutes=at), name) for at, name in killers]

    pieces = [
        deaths("m1", 0, (1, "bo"), (2, "al"), (3, None), (4, "#unknown")),
        deaths("m1", 0, (30, "al"), (31, "al")) + deaths("m2", 20, (31, None)),
        deaths("m3", 80, (81, "cy")),
        deaths("m3", 80, (200, "cy")),
    ]
    seen = []
    for rows in pieces:
        append_result(spark.createDataFrame(rows, live.FEED_SCHEMA), feed)
        live.follow_matches(spark, feed, store)
        seen.append({r.match_id: (r.deaths, r.leader, r.leader_kills, r.final)
                     for r in live.current_matches(spark, store).collect()})
    assert seen[0] == {"m1": (4, "al", 1, False)}
    assert seen[1] == {"m1": (6, "al", 3, False), "m2": (1, None, 0, False)}
    assert seen[2] == {"m1": (6, "al", 3, True), "m2": (1, None, 0, False), "m3": (1, "cy", 1, False)}
    assert seen[3]["m2"] == (1, None, 0, True)
    final = read_result(spark, store.path("live_matches"), live.LIVE_SCHEMA).where("final")
    assert sorted(r.match_id for r in final.collect()) == ["m1", "m2", "m3"]


def test_replay_adds_only_deaths_after_the_end_of_the_feed(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))

    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    players = table(PLAYERS, [{"match_id": m, "date": f"2018-01-{day}T10:00:00+0000"} for m, day in (("a", "01"), ("b", "20"))])
    first = [{"match_id": "a", "time": t} for t in (-1, 0, 5, 3600, 3601, None)] + [{"match_id": None, "time": 5}]
    later = [{"match_id": "b", "time": 7}] * 2
    for rows, expected in ((first, 3), (first, 3), (first + later, 5), (first + later, 5)):
        path = live.replay_deaths(players, table(DEATHS, rows), store)
        assert read_result(spark, path, live.FEED_SCHEMA).count() == expected


def test_many_matches_share_one_state(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    feed = store.path("live_feed")
    rows = [(f"m{i}", T0, T0 + dt.timedelta(minutes=i), "bo") for i in range(9)]
    append_result(spark.createDataFrame(rows, live.FEED_SCHEMA), feed)
    query = live.follow_matches(spark, feed, store, groups=2)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert live.current_matches(spark, store).where("deaths = 1 and leader = 'bo' and not final").count() == 9
