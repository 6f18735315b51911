"""Readers, writers and result tables, through fresh temporary folders."""

import os
import tempfile

import pytest

from killfeed.schemas import PLACEMENTS
from killfeed.sources.landing import classify_lines
from killfeed.sources.results import (ResultStore, append_result, export_result, latest_export,
                                      read_result, replace_result)
from killfeed.sources.text import read_deaths, read_placements, read_players, write_placements


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


DEATH_HEADER = ("killed_by,killer_name,killer_placement,killer_position_x,killer_position_y,"
                "map_name,match_id,time,victim_name,victim_placement,victim_position_x,"
                "victim_position_y")


def test_two_trailing_carriage_returns_make_a_line_bad(spark):
    good = "M416,k,1,1.0,1.0,ERANGEL,m1,5,v,2,3.0,4.0"
    lines = spark.createDataFrame([("f", 1, good + "\r"), ("f", 2, good + "\r\r"), ("f", 3, good + "\n")],
                                  "file_name string, line_no int, line string")
    assert {r["line_no"]: r["status"] for r in classify_lines(lines, "deaths").collect()} == {
        1: "good", 2: "bad", 3: "bad"}


def test_read_deaths_from_mixed_shards(spark):
    # Made-up landing text: a headed shard with a header repeated mid-file, a
    # carriage return, a short row, bad numbers and a quote in a name; and a
    # headerless shard.
    folder = tempfile.mkdtemp(prefix="deaths-")
    _write(folder, "part-0.csv", "\n".join([
        DEATH_HEADER,
        'M416,"ann,1.0,10.0,20.0,ERANGEL,m1,30,bob,2.0,11.0,21.0\r',
        DEATH_HEADER,
        "Bluezone,,,,,MIRAMAR,m2,600,cy,3.0,1.0,2.0",
        "Kar98k,dee,1,5.0",
        "AKM,eve,abc,1.0,1.0,ERANGEL,m1,40,fay,2,3.0,4.0",
        "AKM,eve,1.5,1.0,1.0,ERANGEL,m1,40,fay,2,3.0,4.0",
        "AKM,eve,1,NaN,1.0,ERANGEL,m1,40,fay,2,3.0,4.0",
        "",
    ]) + "\n")
    _write(folder, "part-1.csv", "S1897,gus,2,1e3,0,MIRAMAR,m3,7,hal,1,2.5,-3\n")
    rows = sorted((tuple(r) for r in read_deaths(spark, folder).collect()), key=str)
    assert rows == [
        ("AKM", "eve", 1, None, 1.0, "ERANGEL", "m1", 40, "fay", 2, 3.0, 4.0),
        ("AKM", "eve", None, 1.0, 1.0, "ERANGEL", "m1", 40, "fay", 2, 3.0, 4.0),
        ("AKM", "eve", None, 1.0, 1.0, "ERANGEL", "m1", 40, "fay", 2, 3.0, 4.0),
        ("Bluezone", None, None, None, None, "MIRAMAR", "m2", 600, "cy", 3, 1.0, 2.0),
        ("Kar98k", "dee", 1, 5.0, None, None, None, None, None, None, None, None),
        ("M416", '"ann', 1, 10.0, 20.0, "ERANGEL", "m1", 30, "bob", 2, 11.0, 21.0),
        ("S1897", "gus", 2, 1000.0, 0.0, "MIRAMAR", "m3", 7, "hal", 1, 2.5, -3.0),
    ]


def test_line_reasons(spark):
    lines = spark.createDataFrame(
        [("f", 1, DEATH_HEADER), ("f", 2, ""), ("f", 3, "a,b"),
         ("f", 4, "AKM,eve,x1,1.0,1.0,ERANGEL,m1,40,fay,2,3.0,4.0"),
         ("f", 5, "AKM;eve;1;1.0,1.0,ERANGEL,m1,40,fay,2,3.0,4.0"),
         ("f", 6, "AKM,eve,3.0,1.0,1.0,ERANGEL,m1,40,fay,2,3.0,4.0\r")],
        "file_name string, line_no int, line string")
    out = {r["line_no"]: (r["status"], r["reason"])
           for r in classify_lines(lines, "deaths").collect()}
    assert out[1] == ("header", None)
    assert out[2] == ("empty", None)
    assert out[3] == ("bad", "expected 12 fields, found 2")
    assert out[4] == ("bad", "not a number: killer_placement")
    assert out[5][0] == "bad"
    assert out[6] == ("good", None)


def test_read_players_and_empty_input(spark):
    folder = tempfile.mkdtemp(prefix="players-")
    _write(folder, "a.csv", "2018-01-01T10:00:00+0000,4,m1,tpp,1,0,0,0.0,900.0,300,3,ann,1800.0,1,1\n")
    _write(folder, "b.csv", "")
    rows = [tuple(r) for r in read_players(spark, folder).collect()]
    assert rows == [("2018-01-01T10:00:00+0000", 4, "m1", "tpp", 1, 0, 0, 0.0, 900.0, 300.0, 3,
                     "ann", 1800.0, "1", 1)]


def test_placement_extract_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    rows = [("ann", 1), (None, 2), ("", 3), ("bob", None), ("ann", 1), ("tab\there", 4)]
    df = spark.createDataFrame(rows, PLACEMENTS)
    first = write_placements(df, os.path.join(folder, "extract"))
    back = sorted((tuple(r) for r in read_placements(spark, first).collect()),
                  key=lambda r: (str(r[0]), str(r[1])))
    assert back == sorted(rows, key=lambda r: (str(r[0]), str(r[1])))
    with open(next(os.path.join(first, f) for f in os.listdir(first)
                   if f.startswith("part-") and os.path.getsize(os.path.join(first, f)))) as fh:
        assert "\x01" in fh.read()
    second = write_placements(df.limit(1), os.path.join(folder, "extract"))
    assert latest_export(spark, os.path.join(folder, "extract")) == second


def test_append_twice_doubles_and_replace_twice_does_not(spark):
    folder = tempfile.mkdtemp(prefix="results-")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    table = os.path.join(folder, "appended")
    assert append_result(df, table).count() == 2
    append_result(df, table)
    assert read_result(spark, table).count() == 4
    replaced = os.path.join(folder, "replaced")
    replace_result(df, replaced)
    replace_result(df.limit(1), replaced)
    assert read_result(spark, replaced).count() == 1
    assert read_result(spark, os.path.join(folder, "missing")) is None


def test_uncommitted_version_is_ignored(spark):
    folder = tempfile.mkdtemp(prefix="results-")
    table = os.path.join(folder, "t")
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    replace_result(df, table)
    # A later version folder without Spark's commit marker, as a failed job leaves it.
    os.makedirs(os.path.join(table, "version=99999999T999999999999-deadbeef"))
    assert [tuple(r) for r in read_result(spark, table).collect()] == [("a", 1)]


def test_json_export_and_store(spark):
    store = ResultStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([("ERANGEL", 1, 2, 3.0, 4.0)],
                               "map_name string, lat int, lng int, count double, radius double")
    back = store.export(df, "points")
    assert [tuple(r) for r in back.collect()] == [("ERANGEL", 1, 2, 3.0, 4.0)]
    path = latest_export(spark, store.path("exports/points"))
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.startswith("part-"))
    assert '"map_name":"ERANGEL"' in text


def test_export_rejects_unknown_format(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        export_result(df, tempfile.mkdtemp(prefix="x-"), "xml")
