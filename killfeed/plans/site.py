"""What the dashboard site serves: views of stored results, and the nightly run that renews them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.operators import hotspots, leaderboards, outcomes, reports, weapons
from killfeed.plans.dashboard import DASHBOARD_RESULTS, WEAPON_RESULTS, refresh_dashboard_results, refresh_results
from killfeed.plans.landing import merge_landed_deaths, merge_landed_players
from killfeed.sources.results import ResultStore
from killfeed.sources.tables import read_table

RESULT_NAMES = (*WEAPON_RESULTS, *(name for name, _ in DASHBOARD_RESULTS))


def site_views(results: dict[str, DataFrame], weapon_info: DataFrame) -> dict[str, DataFrame]:
    """Every view of the site as rows of ``label`` and ``numbers``, from stored result tables."""
    def view(rows: DataFrame, label: str, *numbers: str) -> DataFrame:
        return rows.select(F.col(label).cast("string").alias("label"),
                           F.array(*[F.col(c).cast("double") for c in numbers]).alias("numbers"))

    views = {
        "best_players": view(results["kd_leaderboard"].withColumn("kd", F.round("kd", 2)),
                             "player_name", "winning_kills", "kd"),
        "best_helpers": view(results["assist_leaderboard"], "player_name", "assists"),
        "most": view(results["most_used_weapons"], "weapon", "share"),
        "small": view(results["close_range_weapons"], "weapon", "share"),
        "big": view(results["long_range_weapons"], "weapon", "share"),
        "winner_kills": view(outcomes.winner_kill_curve(results["solo_winner_kill_histogram"]), "kills", "wins"),
        "weapons": view(weapons.weapon_catalog(weapon_info, results["weapon_profile"]),
                        "weapon_name", "kills", "usage_rate", "avg_distance_m"),
    }
    for size in (1, 2, 4):
        views[f"win_rate_{size}"] = view(reports.win_rate_curve(results["win_rate_by_kills"], size),
                                         "kills", "win_rate")
    for layer, table, top in (("early_fight", "early_fight_hotspots", None), ("red_zone", "red_zone_hotspots", None),
                              ("final_zone", "final_zone_last_kill", 500)):
        views[layer] = view(hotspots.heat_points(results[table], layer, top=top),
                            "map_name", "lat", "lng", "count", "radius")
    return views


def publish_site_views(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Export every view of the site as JSON, from the results of the last dashboard refresh.

    The match data itself is read only when nothing was stored yet.
    """
    store = store or ResultStore.for_source(spark, tables_dir)
    results = {name: store.read(name) for name in RESULT_NAMES}
    if any(rows is None for rows in results.values()):
        refresh_dashboard_results(spark, tables_dir, store)
        results = {name: store.read(name) for name in RESULT_NAMES}
    views = site_views(results, read_table(spark, tables_dir, "weapon_info"))
    published = [store.export(rows, f"site/{name}").select(F.lit(name).alias("view"), "label", "numbers")
                 for name, rows in views.items()]
    return reduce(DataFrame.unionByName, published)


def nightly_refresh(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Merge the landed files, renew every result from the merged tables, report who moved on the K/D board.

    The renewed results have a store of their own, ``nightly``, beside those of the unmerged tables.
    """
    store = store or ResultStore.for_source(spark, tables_dir)
    players, deaths = merge_landed_players(spark, tables_dir, store), merge_landed_deaths(spark, tables_dir, store)
    refresh_results(deaths, players, ResultStore(spark, store.path("nightly")))

    def board(rows: DataFrame, age: str) -> DataFrame:
        return leaderboards.ranked_kd_board(rows).select(
            "player_name", F.col("rank").alias(f"{age}_rank"), F.col("winning_kills").alias(f"{age}_winning_kills"))

    return (board(read_table(spark, tables_dir, "deaths"), "old").join(board(deaths, "new"), "player_name", "full")
            .select("player_name", "old_rank", "new_rank", "old_winning_kills", "new_winning_kills"))
