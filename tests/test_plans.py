"""Physical plans: pushdown, pruning, single scans, no Python in the analyses."""

import pytest

from conftest import data_dir
from killfeed.operators import hotspots, leaderboards, matches, outcomes, weapons
from killfeed.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(spark):
    tables_dir = data_dir("sf0.01")
    return {name: read_table(spark, tables_dir, name)
            for name in ("players", "deaths", "placements", "weapon_info")}


ANALYSES = {
    "weapon_usage_share": lambda t: weapons.weapon_usage_share(t["deaths"]),
    "weapon_profile": lambda t: weapons.weapon_profile(t["deaths"]),
    "weapon_share_by_mode": lambda t: weapons.weapon_share_by_mode(t["deaths"], t["players"]),
    "win_rate_by_kills": lambda t: outcomes.win_rate_by_kills(t["players"]),
    "kd_leaderboard": lambda t: leaderboards.kd_leaderboard(t["deaths"]),
    "kda_leaderboard": lambda t: leaderboards.kda_leaderboard(t["deaths"], t["players"]),
    "long_range_suspects": lambda t: leaderboards.long_range_suspects(t["deaths"]),
    "early_fight_hotspots": lambda t: hotspots.early_fight_hotspots(t["deaths"]),
    "final_zone_by_last_kill": lambda t: hotspots.final_zone_by_last_kill(t["players"],
                                                                          t["deaths"]),
    "match_summary": lambda t: matches.match_summary(t["players"], t["deaths"]),
    "kill_streaks": lambda t: matches.kill_streaks(t["deaths"]),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_no_python_in_analysis_plans(tables, name):
    text = plan_text(ANALYSES[name](tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_scan(tables):
    text = plan_text(hotspots.red_zone_hotspots(tables["deaths"]))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(killed_by,RedZone)" in pushed[0]
    assert "EqualTo(map_name,MIRAMAR)" in pushed[0]


def test_scan_reads_only_needed_columns(tables):
    text = plan_text(weapons.weapon_usage_share(tables["deaths"]))
    assert "ReadSchema: struct<killed_by:string>" in text


def test_kd_board_scans_the_death_log_once(tables):
    text = plan_text(leaderboards.kd_leaderboard(tables["deaths"]))
    scans = [line for line in text.splitlines()
             if line.startswith("(") and line.rstrip().endswith("Scan parquet")]
    assert len(scans) == 1
    assert "BroadcastExchange" not in text


def test_top_k_is_bounded(spark, tables):
    df = weapons.weapon_usage_share(tables["deaths"])
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 10" in logical


def test_map_partitioned_deaths_are_pruned(spark, tables):
    import tempfile

    from killfeed.sources.tables import write_table
    folder = tempfile.mkdtemp(prefix="partitioned-")
    write_table(tables["deaths"], folder, "deaths", partition_by=("map_name",))
    deaths = read_table(spark, folder, "deaths")
    assert deaths.columns == tables["deaths"].columns
    job = hotspots.red_zone_hotspots(deaths)
    text = plan_text(job)
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "MIRAMAR" in partition_filters[0]
    assert sorted(tuple(r) for r in job.collect()) == sorted(
        tuple(r) for r in hotspots.red_zone_hotspots(tables["deaths"]).collect())
