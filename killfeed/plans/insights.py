"""Jobs that look into players and fights: revenge, truces, survival, weapon balance, activity and player pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.operators import balance, fights, matches, players, survival
from killfeed.plans.landing import parse_landed
from killfeed.sources.results import ResultStore
from killfeed.sources.tables import read_table


def answered_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills whose killer died within ten seconds, and whether the victim's team avenged them."""
    return fights.answered_kills(read_table(spark, tables_dir, "deaths"))


def solo_truce_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs who keep meeting in solo matches, and how unlikely it is that they kill each other so rarely."""
    return fights.solo_truce_pairs(read_table(spark, tables_dir, "players"), read_table(spark, tables_dir, "deaths"))


def survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of players still alive at each second, per map and team size."""
    return survival.survival_curves(read_table(spark, tables_dir, "players"), read_table(spark, tables_dir, "deaths"))


def final_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest circle around the last ten deaths of each match."""
    return survival.final_circles(read_table(spark, tables_dir, "deaths"))


def winning_weapon_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearms that winners use together, and how often players with the same set win."""
    return balance.winning_weapon_sets(read_table(spark, tables_dir, "deaths"))


def weapon_share_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each firearm's share of kills changed most."""
    return balance.weapon_share_shifts(read_table(spark, tables_dir, "players"), read_table(spark, tables_dir, "deaths"))


def resent_match_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the landed files would take from and add to matches that are stored already."""
    def changes(table: str, lines: str) -> DataFrame:
        landed = parse_landed(read_table(spark, tables_dir, lines), table)
        found = matches.resent_match_changes(read_table(spark, tables_dir, table), landed)
        return found.select(F.lit(table).alias("table_name"), *found.columns)
    return changes("players", "player_lines").unionByName(changes("deaths", "death_lines"))


def active_player_counts(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Weekly and monthly active players for every day, from stored daily summaries.

    A run summarises only matches from the newest stored day on. That day is taken again, as matches may
    have joined it since; summaries merge without counting anybody twice.
    """
    store = store or ResultStore.for_source(spark, tables_dir)
    rows = read_table(spark, tables_dir, "players").select("date", "player_name")
    stored = store.read("daily_players", "day date, sketch binary")
    newest = None if stored is None else stored.agg(F.max("day")).first()[0]
    if newest is not None:
        rows = rows.where(F.col("date") >= newest.isoformat())
    store.append(players.daily_player_sketches(rows), "daily_players")
    return players.active_players(store.read("daily_players", "day date, sketch binary"))


PAGE_FOLDERS = 64


def page_folder(player_name: Column) -> Column:
    """The folder of the stored pages that holds a player's page."""
    return F.pmod(F.xxhash64(player_name), F.lit(PAGE_FOLDERS)).cast("int")


def player_pages(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """A page for every player; replaces the stored pages, which :func:`player_page` reads one at a time."""
    pages = players.player_pages(read_table(spark, tables_dir, "players"), read_table(spark, tables_dir, "deaths"))
    store = store or ResultStore.for_source(spark, tables_dir)
    return store.replace(pages.withColumn("folder", page_folder(F.col("player_name"))), "player_pages", ("folder",)).drop("folder")


def player_page(store: ResultStore, player_name: str) -> DataFrame | None:
    """One player's stored page, read from its own folder; ``None`` before pages were stored."""
    pages = store.read("player_pages")
    if pages is None:
        return None
    folder = store.spark.range(1).select(page_folder(F.lit(player_name))).first()[0]
    return pages.where((F.col("folder") == folder) & (F.col("player_name") == player_name)).drop("folder")
