"""Dashboard jobs: analyses and reports computed from the stored tables.

Each job takes a session and the folder holding the tables, runs one analysis
or report, performs the write the dashboard relies on (append to or replace a
result table, or export JSON points), and returns the result. Where a job
writes, it returns the rows read back from what it wrote, so the answer is
computed once and the caller's action does not re-scan the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.operators import hotspots, leaderboards, matches, outcomes, players, reports, weapons
from killfeed.sources.results import ResultStore
from killfeed.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str, store: ResultStore | None) -> ResultStore:
    return store or ResultStore.for_source(spark, tables_dir)


def _deaths(spark, tables_dir):
    return read_table(spark, tables_dir, "deaths")


def _players(spark, tables_dir):
    return read_table(spark, tables_dir, "players")


# --- weapons ----------------------------------------------------------------

def most_used_weapons(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                      ) -> DataFrame:
    """Top ten causes of death and their share of all counted kills; appended."""
    rows = weapons.weapon_usage_share(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "weapon_share")
    return out.orderBy(F.desc("kills"), "weapon")


def close_range_weapons(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                        ) -> DataFrame:
    """Top ten causes of kills closer than 5 m; replaces the close-range table."""
    rows = weapons.close_range_weapon_share(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "close_range_weapon_share")
    return out.orderBy(F.desc("kills"), "weapon")


def long_range_weapons(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                       ) -> DataFrame:
    """Top ten causes of kills beyond 100 m; replaces the long-range table."""
    rows = weapons.long_range_weapon_share(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "long_range_weapon_share")
    return out.orderBy(F.desc("kills"), "weapon")


def weapon_profile(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                   ) -> DataFrame:
    """Firearm kills, usage share and mean distance; appended to the weapon analysis."""
    rows = weapons.weapon_profile(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "weapon_analysis")
    return out.orderBy(F.desc("usage_rate"), "weapon")


def weapon_profile_by_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weapon profile computed separately for each map."""
    return weapons.weapon_profile(_deaths(spark, tables_dir), by_map=True)


def weapon_profile_known_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weapon profile over kills whose four positions are known (non-zero)."""
    return weapons.weapon_profile(_deaths(spark, tables_dir), known_positions=True)


def kill_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm kills per weapon in 25 m distance bands."""
    return weapons.kill_distance_histogram(_deaths(spark, tables_dir))


def weapon_range_bands_by_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm kills per 25 m band and map, with each band's share of the map's kills."""
    return weapons.range_bands_by_map(_deaths(spark, tables_dir))


def runner_up_killer_weapons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills per cause among players whose team finished second."""
    return weapons.runner_up_weapons(_deaths(spark, tables_dir))


def weapon_win_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cause, how many kills were made by players whose team won."""
    return weapons.weapon_win_association(_deaths(spark, tables_dir))


def weapon_usage_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills and share per cause within the landing, mid and late game."""
    return weapons.weapon_usage_by_phase(_deaths(spark, tables_dir))


def weapon_share_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills and share per cause within each match mode."""
    return weapons.weapon_share_by_mode(_deaths(spark, tables_dir), _players(spark, tables_dir))


def weapon_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon dimension rows joined to their kill profile."""
    profile = weapons.weapon_profile(_deaths(spark, tables_dir))
    return weapons.weapon_catalog(read_table(spark, tables_dir, "weapon_info"), profile)


def weapon_type_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct weapon types of the dimension and how many there are."""
    return weapons.weapon_types(read_table(spark, tables_dir, "weapon_info"))


def weapon_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cause in the death log looked up in the weapon dimension."""
    names = weapons.death_causes(_deaths(spark, tables_dir))
    return weapons.weapon_lookup(read_table(spark, tables_dir, "weapon_info"), names)


# --- kills and winning ------------------------------------------------------

def solo_winner_kill_histogram(spark: SparkSession, tables_dir: str,
                               store: ResultStore | None = None) -> DataFrame:
    """Solo wins at each kill count of the winner; appended to the winner-kills table."""
    rows = outcomes.winner_kill_histogram(_players(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "winner_kills")
    return out.orderBy(F.desc("wins"), "kills")


def winner_kill_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solo winner kill histogram up to 30 kills, by kills."""
    return outcomes.winner_kill_curve(outcomes.winner_kill_histogram(_players(spark, tables_dir)))


def win_rate_by_kills(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                      ) -> DataFrame:
    """Third-person win rate per team size and kill count; replaces the win-rate table."""
    rows = outcomes.win_rate_by_kills(_players(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "win_rate")
    return out.orderBy("party_size", "kills")


def win_share_by_team_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of third-person wins by the winning team's kills per member."""
    return outcomes.win_share_by_team_kills(_players(spark, tables_dir))


def win_rate_pie_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team size, the ten kill counts with the best win rate as pie percentages."""
    return outcomes.win_rate_slices(outcomes.win_rate_by_kills(_players(spark, tables_dir)))


def team_size_kill_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills reported by each team size and their share within each match mode."""
    return outcomes.team_size_kill_share(_players(spark, tables_dir))


def distinct_death_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct game-clock values of deaths."""
    return outcomes.distinct_death_times(_deaths(spark, tables_dir))


# --- leaderboards and anomalies ----------------------------------------------

def solo_win_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty named players with the most solo wins."""
    return leaderboards.solo_win_leaderboard(_players(spark, tables_dir))


def extract_win_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred named players with the most wins in the placement extract."""
    return leaderboards.win_leaderboard(read_table(spark, tables_dir, "placements"))


def kd_leaderboard(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                   ) -> DataFrame:
    """Kill-to-death board; replaces the K/D result table."""
    rows = leaderboards.kd_leaderboard(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "kd_board")
    return out.orderBy(F.desc("winning_kills"), "player_name")


def assist_leaderboard(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                       ) -> DataFrame:
    """Five hundred named players with the most assists; replaces the assist table."""
    rows = leaderboards.assist_leaderboard(_players(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "assist_board")
    return out.orderBy(F.desc("assists"), "player_name")


def ranked_kd_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The K/D board numbered for display, K/D to two decimals."""
    return leaderboards.ranked_kd_board(_deaths(spark, tables_dir))


def ranked_assist_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assist board numbered for display."""
    board = leaderboards.assist_leaderboard(_players(spark, tables_dir))
    return leaderboards.ranked_leaderboard(board, "assists").select("rank", "player_name",
                                                                    "assists")


def kd_board_page(spark: SparkSession, tables_dir: str, search: str = "ka", page: int = 1,
                  size: int = 15) -> DataFrame:
    """One page of the ranked K/D board after a name search, keeping original ranks."""
    ranked = leaderboards.ranked_kd_board(_deaths(spark, tables_dir))
    order = [F.desc("winning_kills"), F.desc("kd"), F.asc("rank")]
    return leaderboards.leaderboard_page(ranked, order, search, page, size)


def kda_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hundred players by kills plus assists per death."""
    return leaderboards.kda_leaderboard(_deaths(spark, tables_dir), _players(spark, tables_dir))


def long_range_suspects(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                        ) -> DataFrame:
    """Players with 30+ kills beyond 500 m in one match; appended to the suspect table."""
    rows = leaderboards.long_range_suspects(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "long_range_suspects")
    return out.orderBy(F.desc("long_kills"), "match_id", "killer_name")


def suspect_weapons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which causes each flagged long-range suspect used for their long kills."""
    return leaderboards.suspect_weapons(_deaths(spark, tables_dir))


def suspect_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag counts and overall record of each long-range suspect."""
    deaths = _deaths(spark, tables_dir)
    suspects = leaderboards.long_range_suspects(deaths)
    return leaderboards.suspect_profiles(suspects, deaths, _players(spark, tables_dir))


def player_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals per named player."""
    return leaderboards.player_career_stats(_players(spark, tables_dir))


def kill_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-matches whose reported kills differ from the death log."""
    return leaderboards.kill_count_reconciliation(_players(spark, tables_dir),
                                                  _deaths(spark, tables_dir))


# --- map hotspots and heat points --------------------------------------------

def early_fight_hotspots(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                         ) -> DataFrame:
    """Cells with 150+ deaths before the first shrink, every map; replaces the table."""
    rows = hotspots.early_fight_hotspots(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).replace(rows, "early_fight_cells")
    return out.orderBy("map_name", F.desc("n"), "cell_x", "cell_y")


def red_zone_hotspots(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                      ) -> DataFrame:
    """MIRAMAR cells where the red zone killed 2+ players; appended to the red-zone table."""
    rows = hotspots.red_zone_hotspots(_deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "red_zone_cells")
    return out.orderBy(F.desc("n"), "map_name", "cell_x", "cell_y")


def red_zone_hotspots_all_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with two or more red-zone deaths on every map, in one result."""
    return hotspots.red_zone_hotspots(_deaths(spark, tables_dir), map_name=None)


def final_zone_last_kill(spark: SparkSession, tables_dir: str, store: ResultStore | None = None
                         ) -> DataFrame:
    """ERANGEL cells of winners' last kills, top 1000; appended to the final-zone table."""
    rows = hotspots.final_zone_by_last_kill(_players(spark, tables_dir),
                                            _deaths(spark, tables_dir))
    out = _store(spark, tables_dir, store).append(rows, "final_zone_cells")
    return out.orderBy(F.desc("n"), "cell_x", "cell_y")


def final_zone_duel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midpoints of first-place kills of second place, in 80 m blocks."""
    return hotspots.final_zone_by_duel(_deaths(spark, tables_dir))


def hotspots_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per 80 m cell for each map and game phase."""
    return hotspots.hotspots_by_phase(_deaths(spark, tables_dir))


def early_fight_heat_points(spark: SparkSession, tables_dir: str,
                            store: ResultStore | None = None) -> DataFrame:
    """Heat points of the early-fight layer, exported as JSON records."""
    cells = hotspots.early_fight_hotspots(_deaths(spark, tables_dir))
    points = hotspots.heat_points(cells, "early_fight")
    return _store(spark, tables_dir, store).export(points, "early_fight_points")


def red_zone_heat_points(spark: SparkSession, tables_dir: str,
                         store: ResultStore | None = None) -> DataFrame:
    """Heat points of the red-zone layer, exported as JSON records."""
    cells = hotspots.red_zone_hotspots(_deaths(spark, tables_dir))
    points = hotspots.heat_points(cells, "red_zone")
    return _store(spark, tables_dir, store).export(points, "red_zone_points")


def _final_zone_points(spark, tables_dir):
    cells = hotspots.final_zone_by_last_kill(_players(spark, tables_dir),
                                             _deaths(spark, tables_dir))
    return hotspots.heat_points(cells, "final_zone", top=500)


def final_zone_heat_points(spark: SparkSession, tables_dir: str,
                           store: ResultStore | None = None) -> DataFrame:
    """Heat points of the 500 busiest final-zone cells, exported as JSON records."""
    points = _final_zone_points(spark, tables_dir)
    return _store(spark, tables_dir, store).export(points, "final_zone_points")


def heat_map_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final-zone points rebinned to screen pixels with display intensity."""
    return hotspots.heat_intensity(_final_zone_points(spark, tables_dir))


# --- matches, days and data quality -----------------------------------------

def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per match."""
    return matches.match_summary(_players(spark, tables_dir), _deaths(spark, tables_dir))


def match_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: time of the first and last death, and deaths in each phase."""
    return matches.match_durations(_deaths(spark, tables_dir))


def recover_missing_players(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Player records lost at the source, rebuilt from the death log and stored apart from the others."""
    out = matches.missing_players(_players(spark, tables_dir), _deaths(spark, tables_dir))
    return _store(spark, tables_dir, store).replace(out, "recovered_players")


def build_death_events(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Every death with its real time, mode and team size; replaces the table kept by map and day.

    Filters on ``map`` and ``day``, the stored table's folders, spare later jobs the rest.
    """
    events = matches.timed_deaths(_players(spark, tables_dir), _deaths(spark, tables_dir))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("match_start") / 86400).cast("int"))
    stored = events.withColumns({"map": F.col("map_name"), "day": day})
    return _store(spark, tables_dir, store).replace(stored, "death_events", ("map", "day")).drop("map", "day")


def build_heat_tiles(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Deaths per pixel at every zoom level of the site's map; replaces the table, one folder a tile."""
    tiles = hotspots.heat_tiles(_deaths(spark, tables_dir)).withColumn("map", F.col("map_name"))
    stored = tiles.withColumn("tile", F.concat_ws("_", "tile_x", "tile_y"))
    return _store(spark, tables_dir, store).replace(stored, "heat_tiles", ("map", "zoom", "tile")).drop("map", "tile")


def landing_spot_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: who died early, who killed early, and how many of the killers won."""
    return hotspots.landing_spots(_deaths(spark, tables_dir))


def frequent_teammates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of players with at least two matches in one team, and their wins together."""
    return players.frequent_teammates(_players(spark, tables_dir))


def weekly_player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players of each starting week still play in the weeks after it."""
    return players.weekly_retention(_players(spark, tables_dir))


def first_blood_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest kill of each match."""
    return matches.first_blood(_deaths(spark, tables_dir))


def friendly_fire_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team kills and self kills per match."""
    return matches.friendly_fire(_deaths(spark, tables_dir))


def movement_by_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average walking, riding and survival per placement decile and team size."""
    return matches.movement_by_placement(_players(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, player rows and distinct players per day and mode."""
    return matches.daily_activity(_players(spark, tables_dir))


def approx_distinct_players_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct players per day."""
    return matches.approx_distinct_players_by_day(_players(spark, tables_dir))


def death_timeline_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per game minute, map and cause group."""
    return matches.death_timeline(_deaths(spark, tables_dir))


def kill_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Killers who chained three or more kills ten seconds apart."""
    return matches.kill_streaks(_deaths(spark, tables_dir))


def repeated_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each typed fact table."""
    return matches.repeated_rows({name: read_table(spark, tables_dir, name)
                                  for name in ("players", "deaths", "placements")})


# --- chart datasets -----------------------------------------------------------

def chart_series_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven dashboard chart datasets as aligned label and value arrays."""
    deaths, players = _deaths(spark, tables_dir), _players(spark, tables_dir)
    return reports.dashboard_chart_series(deaths, players)


# --- refresh of every dashboard result table -----------------------------------

# The result tables the dashboard serves besides the four weapon tables, each recomputed
# as the job of that name computes it.
DASHBOARD_RESULTS = (
    ("solo_winner_kill_histogram", lambda d, p: outcomes.winner_kill_histogram(p)),
    ("win_rate_by_kills", lambda d, p: outcomes.win_rate_by_kills(p)),
    ("kd_leaderboard", lambda d, p: leaderboards.kd_leaderboard(d)),
    ("assist_leaderboard", lambda d, p: leaderboards.assist_leaderboard(p)),
    ("long_range_suspects", lambda d, p: leaderboards.long_range_suspects(d)),
    ("early_fight_hotspots", lambda d, p: hotspots.early_fight_hotspots(d)),
    ("red_zone_hotspots", lambda d, p: hotspots.red_zone_hotspots(d)),
    ("final_zone_last_kill", lambda d, p: hotspots.final_zone_by_last_kill(p, d)),
)
WEAPON_RESULTS = ("most_used_weapons", "close_range_weapons", "long_range_weapons",
                  "weapon_profile")


def refresh_dashboard_results(spark: SparkSession, tables_dir: str,
                              store: ResultStore | None = None, parallel: int = 4) -> DataFrame:
    """Recompute and replace every dashboard result table; one row per table with its size."""
    return refresh_results(_deaths(spark, tables_dir), _players(spark, tables_dir),
                           _store(spark, tables_dir, store), parallel)


def refresh_results(deaths: DataFrame, players: DataFrame, store: ResultStore, parallel: int = 4) -> DataFrame:
    """Recompute every dashboard result from these tables and replace it in ``store``.

    Each table is replaced by committing a new version, so a failed refresh
    leaves the previous tables readable and a rerun gives the same tables.
    The four weapon tables share one scan of the death log; the other jobs are
    submitted from a few threads so the cluster runs them side by side.
    """
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce as _reduce

    from pyspark import StorageLevel

    spark = deaths.sparkSession
    # The per-cause summary behind the four weapon tables is a few dozen rows; it is
    # materialised once, so the death log is read once for all four.
    summary = weapons.weapon_summary(deaths).persist(StorageLevel.MEMORY_AND_DISK)
    summary.count()
    tables = weapons.weapon_tables(summary)
    builds = [(name, (lambda df: lambda d, p: df)(tables[name])) for name in WEAPON_RESULTS]
    builds += list(DASHBOARD_RESULTS)

    def refresh(item):
        name, build = item
        return store.replace(build(deaths, players), name).select(
            F.lit(name).alias("result_table"), F.lit(1).alias("_one"))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            written = list(pool.map(refresh, builds))
    finally:
        summary.unpersist()
    names = spark.createDataFrame([(n,) for n, _ in builds], "result_table string")
    counts = _reduce(DataFrame.unionByName, written)
    return (counts.groupBy("result_table").agg(F.count(F.lit(1)).alias("rows"))
            .join(names, "result_table", "right")
            .select("result_table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("result_table"))


# --- the same results stated in DuckDB SQL, for the tests ---

_RESULT_SQL = {
    "most_used_weapons": weapons.MOST_USED_WEAPONS_SQL,
    "close_range_weapons": weapons.CLOSE_RANGE_WEAPONS_SQL,
    "long_range_weapons": weapons.LONG_RANGE_WEAPONS_SQL,
    "weapon_profile": weapons.WEAPON_PROFILE_SQL,
    "solo_winner_kill_histogram": outcomes.SOLO_WINNER_KILL_HISTOGRAM_SQL,
    "win_rate_by_kills": outcomes.WIN_RATE_BY_KILLS_SQL,
    "kd_leaderboard": leaderboards.KD_LEADERBOARD_SQL,
    "assist_leaderboard": leaderboards.ASSIST_LEADERBOARD_SQL,
    "long_range_suspects": leaderboards.LONG_RANGE_SUSPECTS_SQL,
    "early_fight_hotspots": hotspots.EARLY_FIGHT_HOTSPOTS_SQL,
    "red_zone_hotspots": hotspots.RED_ZONE_HOTSPOTS_SQL,
    "final_zone_last_kill": hotspots.FINAL_ZONE_LAST_KILL_SQL,
}

REFRESH_DASHBOARD_RESULTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_table, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
    for name, sql in _RESULT_SQL.items())
