"""Properties that hold for any input: order and partitioning independence, sums, bounds."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from killfeed.operators import hotspots, leaderboards, matches, outcomes, weapons
from killfeed.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("odd")
    return read_table(spark, folder, "players"), read_table(spark, folder, "deaths")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def _reshuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(seed=parts))


ORDER_FREE = {
    "weapon_usage_share": lambda p, d: weapons.weapon_usage_share(d),
    "weapon_profile": lambda p, d: weapons.weapon_profile(d),
    "kd_leaderboard": lambda p, d: leaderboards.kd_leaderboard(d),
    "assist_leaderboard": lambda p, d: leaderboards.assist_leaderboard(p),
    "final_zone_by_last_kill": lambda p, d: hotspots.final_zone_by_last_kill(p, d),
    "first_blood": lambda p, d: matches.first_blood(d),
    "kill_streaks": lambda p, d: matches.kill_streaks(d),
    "match_summary": lambda p, d: matches.match_summary(p, d),
}


@pytest.mark.parametrize("name", sorted(ORDER_FREE))
def test_results_do_not_depend_on_order_or_partitions(tables, name):
    players, deaths = tables
    build = ORDER_FREE[name]
    expected = _rows(build(players, deaths))
    for parts in (1, 7):
        assert _rows(build(_reshuffled(players, parts), _reshuffled(deaths, parts))) == expected


def test_uncut_shares_sum_to_one(tables):
    _, deaths = tables
    uncut = weapons.weapon_usage_share(deaths, k=10_000)
    total, causes = uncut.agg(F.sum("share"), F.count("*")).first()
    # Each share is rounded to 3 decimals, so the sum may miss 1 by half a unit per cause.
    assert abs(total - 1) <= 0.0005 * causes
    by_phase = (weapons.weapon_usage_by_phase(deaths).groupBy("phase")
                .agg(F.sum("share").alias("s")).collect())
    assert all(abs(r["s"] - 1) < 1e-9 for r in by_phase)


def test_rates_are_fractions(tables):
    players, _ = tables
    rates = outcomes.win_rate_by_kills(players)
    assert rates.where((F.col("win_rate") < 0) | (F.col("win_rate") > 1)).count() == 0


def test_cell_counts_sum_to_kept_rows(tables):
    _, deaths = tables
    cells = hotspots.early_fight_hotspots(deaths, min_count=1).agg(F.sum("n")).first()[0]
    kept = deaths.where((F.col("time") < 250) & F.col("map_name").isNotNull()
                        & (F.col("victim_position_x") != 0) & (F.col("victim_position_y") != 0)).count()
    assert cells == kept


def test_solo_board_equals_extract_board_on_solo_rows(tables):
    players, _ = tables
    solo = players.where(F.col("party_size") == 1)
    extract = solo.select("player_name", "team_placement").where(F.col("player_name") != "")
    assert (_rows(leaderboards.solo_win_leaderboard(solo, k=10_000))
            == _rows(leaderboards.win_leaderboard(extract, k=10_000)))


def test_weapon_tables_equal_single_jobs_on_dirty_rows(tables):
    _, deaths = tables
    shared = weapons.weapon_tables(weapons.weapon_summary(deaths))
    assert _rows(shared["most_used_weapons"]) == _rows(weapons.weapon_usage_share(deaths))
    assert _rows(shared["close_range_weapons"]) == _rows(weapons.close_range_weapon_share(deaths))
    assert _rows(shared["long_range_weapons"]) == _rows(weapons.long_range_weapon_share(deaths))
    assert _rows(shared["weapon_profile"]) == _rows(weapons.weapon_profile(deaths))
