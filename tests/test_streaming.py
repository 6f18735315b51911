"""Streaming jobs over files landing in stages, restarted between stages.

The death rows and landing lines are made up for the tests.
"""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from killfeed.operators.leaderboards import long_range_suspects
from killfeed.schemas import DEATHS, LANDING_LINES
from killfeed.sources.results import ResultStore, read_result
from killfeed.streaming import jobs as streaming


def _land(spark, rows, schema, folder, n):
    staged = os.path.join(tempfile.mkdtemp(prefix="stage-"), "out")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    for part in os.listdir(staged):
        if part.endswith(".parquet"):
            shutil.copy(os.path.join(staged, part), os.path.join(folder, f"{n}-{part}"))


def _far_kill(killer, match, cause="Kar98k"):
    return (cause, killer, 1, 1000.0, 1000.0, "ERANGEL", match, 900, "v", 2, 60000.0, 1000.0)


def test_suspect_alerts_once_across_restarts(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(tables, "deaths.parquet")
    os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="alerts-"))
    stages = [
        [_far_kill("ace", "m1")] * 20 + [_far_kill("bee", "m1")] * 5,
        [_far_kill("ace", "m1")] * 15 + [_far_kill("ace", "m2")] * 30,
        [_far_kill("ace", "m1")] * 3 + [_far_kill("bee", "m1")] * 10,
    ]
    for n, rows in enumerate(stages):
        _land(spark, rows, DEATHS, folder, n)
        streaming.stream_suspects(spark, tables, store)
    alerts = read_result(spark, store.path("suspect_alerts"), streaming.ALERT_SCHEMA)
    firsts = sorted((r["match_id"], r["killer_name"])
                    for r in alerts.where("first_alert").collect())
    assert firsts == [("m1", "ace"), ("m2", "ace")]
    final = sorted(tuple(r) for r in streaming.stream_suspect_alerts(spark, tables, store).collect())
    everything = spark.createDataFrame([r for s in stages for r in s], DEATHS)
    assert final == sorted(tuple(r) for r in long_range_suspects(everything).collect())
    assert final == [("m1", "ace", 38), ("m2", "ace", 30)]


def test_weapon_counts_resume(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(tables, "deaths.parquet")
    os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="counts-"))
    stages = [[_far_kill("a", "m1", "AKM")] * 3, [_far_kill("a", "m1", "M416")] * 2
              + [_far_kill("a", "m1", "AKM")]]
    for n, rows in enumerate(stages):
        _land(spark, rows, DEATHS, folder, n)
        out = streaming.stream_weapon_kill_counts(spark, tables, store)
    assert sorted(tuple(r) for r in out.collect()) == [("AKM", 4), ("M416", 2)]


def test_hourly_landing_activity_over_stages(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(tables, "death_lines.parquet")
    os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="hourly-"))
    good = "M416,k,1,1.0,1.0,ERANGEL,m1,5,v,2,3.0,4.0"
    t0 = dt.datetime(2018, 1, 1, 10, 15)
    stages = [
        [(1, "a.csv", 1, good, t0), (2, "a.csv", 2, "bad", t0), (3, "b.csv", 1, good, t0)],
        [(4, "a.csv", 1, good, t0 + dt.timedelta(minutes=30))],
        [(5, "c.csv", 1, good, t0 + dt.timedelta(hours=3))],
    ]
    for n, rows in enumerate(stages):
        _land(spark, rows, LANDING_LINES, folder, n)
        out = streaming.stream_hourly_landing_activity(spark, tables, store)
    got = sorted((r["window_start"].replace(tzinfo=None), r["lines"], r["good_lines"], r["files"])
                 for r in out.withColumn("window_start", F.col("window_start")).collect())
    assert got == [(dt.datetime(2018, 1, 1, 10), 4, 3, 2), (dt.datetime(2018, 1, 1, 13), 1, 1, 1)]
    # The closed hour was emitted once per file; the newest hour is still open.
    emitted = read_result(spark, store.path("hourly_landing_by_file"), streaming.HOURLY_SCHEMA)
    rows = sorted((r["window_start"].replace(tzinfo=None), r["file_name"], r["lines"])
                  for r in emitted.collect())
    assert rows == [(dt.datetime(2018, 1, 1, 10), "a.csv", 3), (dt.datetime(2018, 1, 1, 10), "b.csv", 1)]


def test_late_lines_are_counted(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(tables, "death_lines.parquet")
    os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="late-"))
    good = "M416,k,1,1.0,1.0,ERANGEL,m1,5,v,2,3.0,4.0"
    t0 = dt.datetime(2018, 1, 1, 10, 15)
    for n, (name, hours) in enumerate([("a.csv", 0), ("b.csv", 5), ("late.csv", 0)]):
        _land(spark, [(n, name, 1, good, t0 + dt.timedelta(hours=hours))], LANDING_LINES, folder, n)
        out = streaming.stream_hourly_landing_activity(spark, tables, store)
    assert [(r["window_start"].hour, r["lines"], r["files"]) for r in out.collect()] == [(10, 2, 2), (15, 1, 1)]
    emitted = read_result(spark, store.path("hourly_landing_by_file"), streaming.HOURLY_SCHEMA)
    assert sorted((r["file_name"], r["lines"]) for r in emitted.collect()) == [("a.csv", 1), ("late.csv", 1)]


def test_micro_batches_hand_on_open_hours_only(spark, monkeypatch):
    tables = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(tables, "death_lines.parquet")
    os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="open-"))
    t0 = dt.datetime(2018, 1, 1, 0, 15)
    for n in range(8):
        _land(spark, [(n, f"{n}.csv", 1, "bad", t0 + dt.timedelta(hours=n))], LANDING_LINES, folder, n)

    def run():
        streaming.stream_landing_activity(spark, tables, store, max_files_per_trigger=1)
        query = streaming.query_id(spark, store.path("hourly_landing_checkpoint"))
        runs = streaming._epoch_runs(spark, store.path("hourly_landing_open"), "*", query)
        emitted = read_result(spark, store.path("hourly_landing_by_file"), streaming.HOURLY_SCHEMA)
        return [spark.read.parquet(r).count() for r in runs], sorted(r["file_name"] for r in emitted.collect())

    handed, emitted = run()
    assert len(handed) == 8
    assert max(handed) <= 2
    assert emitted == [f"{n}.csv" for n in range(6)]
    real = store.path
    monkeypatch.setattr(store, "path", lambda t: real(t + "_new" if t.endswith("_checkpoint") else t))
    handed, again = run()
    assert again == emitted
    # Read again, each emitted hour settles one handed-on row; then the two open hours come.
    assert handed == [5, 4, 3, 2, 1, 0, 1, 2]


def test_new_checkpoint_neither_loses_nor_repeats(spark, monkeypatch):
    """A query that lost its checkpoint reads everything again, over results that are still there."""
    tables = tempfile.mkdtemp(prefix="tables-")
    folder, kills = os.path.join(tables, "death_lines.parquet"), os.path.join(tables, "deaths.parquet")
    os.makedirs(folder)
    os.makedirs(kills)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="again-"))
    good = "M416,k,1,1.0,1.0,ERANGEL,m1,5,v,2,3.0,4.0"
    t0 = dt.datetime(2018, 1, 1, 10, 15)
    real = store.path
    for n in range(3):
        _land(spark, [(n, f"{n}.csv", k, good if k else "bad", t0) for k in range(3)], LANDING_LINES, folder, n)
        _land(spark, [_far_kill("ace", f"m{n}")] * 30, DEATHS, kills, n)
        if n == 1:
            monkeypatch.setattr(store, "path", lambda t: real(t + "_new" if t.endswith("_checkpoint") else t))
        rows = streaming.stream_death_ingest(spark, tables, store).collect()
        assert sorted((r["file_name"], r["line_no"]) for r in rows) == [
            (f"{f}.csv", k) for f in range(n + 1) for k in (1, 2)]
        assert streaming.stream_suspect_alerts(spark, tables, store).count() == n + 1
        hours = streaming.stream_hourly_landing_activity(spark, tables, store).collect()
        assert [r["lines"] for r in hours] == [3 * n + 3]


def test_matches_are_reported_once_both_feeds_carry_them(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    folders = {kind: os.path.join(tables, f"{kind}_lines.parquet") for kind in ("player", "death")}
    for folder in folders.values():
        os.makedirs(folder)
    store = ResultStore(spark, tempfile.mkdtemp(prefix="complete-"))
    death = "M416,k,1,1.0,1.0,ERANGEL,{},5,v,2,3.0,4.0"
    player = "2018-01-01,50,{},tpp,2,0,0,1.0,1.0,1.0,1,ann,100.0,7,3"
    t0 = dt.datetime(2018, 1, 1, 10)
    feeds = [("death", death, ["m1", "m2"]), ("player", player, ["m2"]), ("death", death, ["m2", "m3"]),
             ("player", player, ["m1"])]
    for kind in folders:
        _land(spark, [(99, "empty.csv", 1, "", t0)], LANDING_LINES, folders[kind], 99)
    for n, (kind, line, names) in enumerate(feeds):
        at = t0 + dt.timedelta(hours=n)
        _land(spark, [(n, f"{n}.csv", k, line.format(m), at) for k, m in enumerate(names)], LANDING_LINES, folders[kind], n)
        out = streaming.stream_complete_matches(spark, tables, store)
    hours = sorted((r["match_id"], r["players_at"].hour, r["deaths_at"].hour, r["complete_at"].hour) for r in out.collect())
    assert hours == [("m1", 13, 10, 13), ("m2", 11, 10, 11)]
    reported = read_result(spark, store.path("complete_matches"), streaming.COMPLETE_SCHEMA)
    assert sorted(r["match_id"] for r in reported.collect()) == ["m1", "m2"]
