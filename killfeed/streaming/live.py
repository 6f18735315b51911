"""Running matches followed live, from a feed of deaths in the order in which they happen.

Each running match is remembered by its deaths so far, the time of the last one and the kills of each killer.
One hour after its start it is reported as final and forgotten. Matches are followed in groups, as calling
Python costs far more than adding up the few deaths of one match; a group's state holds its running matches only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from killfeed.operators.matches import DEATH_EVENTS_SQL, timed_deaths
from killfeed.schemas import UNKNOWN_PLAYER
from killfeed.session import shuffle_partitions
from killfeed.sources.results import ResultStore, append_result, read_result
from killfeed.sources.tables import read_table
from killfeed.streaming.jobs import _epoch_committed, _epoch_run, _run, query_id

MATCH_SECONDS = 3600
FEED_SCHEMA = "match_id string, match_start timestamp, event_time timestamp, killer_name string"
STATE_SCHEMA = ("matches array<struct<match_id: string, start: timestamp, deaths: bigint, last: timestamp, "
                "killers: array<string>, kills: array<bigint>>>")
LIVE_SCHEMA = ("match_id string, match_start timestamp, deaths long, last_death_at timestamp, leader string, "
               "leader_kills long, final boolean")


def replay_deaths(players: DataFrame, deaths: DataFrame, store: ResultStore, days: int = 7) -> str:
    """Append stored deaths to the live feed in the order in which they happened; returns the feed's folder.

    The feed grows by one run for each ``days`` days, so runs follow each other in time. Only deaths after the
    end of the feed so far are added. Deaths without a time, or outside their match's first hour, stay out.
    """
    path = store.path("live_feed")
    events = (timed_deaths(players, deaths)
              .where(F.col("event_time").isNotNull() & F.col("time").between(0, MATCH_SECONDS))
              .select("match_id", "match_start", "event_time", "killer_name"))
    fed = read_result(store.spark, path, FEED_SCHEMA)
    newest = None if fed is None else fed.agg(F.max("event_time")).first()[0]
    if newest is not None:
        events = events.where(F.col("event_time") > F.lit(newest))
    period = F.floor(F.unix_timestamp("event_time") / (days * 86400))
    events = events.withColumn("period", period).persist()
    for row in events.select("period").distinct().orderBy("period").collect():
        append_result(events.where(F.col("period") == row.period).drop("period"), path)
    events.unpersist()
    return path


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new deaths to a group's running matches and show these, and close the matches whose time is over."""
    running = {}
    if state.exists:
        for match, start, deaths, last, names, counts in state.get[0]:
            running[match] = (start, deaths, last, Counter(dict(zip(names, counts, strict=True))))
    changed = set()
    if not state.hasTimedOut:
        for rows in batches:
            found = rows.groupby("match_id").agg(start=("match_start", "first"), deaths=("event_time", "size"), last=("event_time", "max"))
            for match, start, more, newest in found.itertuples():
                _, deaths, last, kills = running.get(match, (None, 0, None, Counter()))
                newest = newest.to_pydatetime()
                running[match] = (start.to_pydatetime(), deaths + more, newest if last is None else max(last, newest), kills)
                changed.add(match)
            named = rows[rows["killer_name"].notna() & (rows["killer_name"] != UNKNOWN_PLAYER)]
            for match, killer in zip(named["match_id"], named["killer_name"], strict=True):
                running[match][3][killer] += 1
    ends = {match: int(pd.Timestamp(start).timestamp() + MATCH_SECONDS + 1) * 1000 for match, (start, *_) in running.items()}
    over = {match for match, end in ends.items() if end < state.getCurrentWatermarkMs()}
    shown = []
    for match in sorted(changed | over):
        start, deaths, last, kills = running[match]
        leader = min(kills, key=lambda name: (-kills[name], name), default=None)
        shown.append((match, start, deaths, last, leader, kills[leader] if kills else 0, match in over))
    still = [(match, start, int(deaths), last, list(kills), list(kills.values()))
             for match, (start, deaths, last, kills) in running.items() if match not in over]
    if still:
        state.update((still,))
        state.setTimeoutTimestamp(min(end for match, end in ends.items() if match not in over))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(shown, columns=["match_id", "match_start", "deaths", "last_death_at", "leader", "leader_kills", "final"])


def follow_matches(spark: SparkSession, feed: str, store: ResultStore, disorder: str = "10 minutes",
                   trigger: str | None = "available_now", max_files_per_trigger: int = 1000, groups: int = 1024):
    """Follow the matches of a feed of deaths (``FEED_SCHEMA``) into the table ``live_matches``.

    Every micro-batch adds the current row of each match that changed; the row with ``final`` is a match's last.
    ``disorder`` says how much later than others a death may arrive in the feed; later ones are ignored.
    Matches are dealt out to ``groups`` groups, which must stay the same from one run to the next.
    """
    table, checkpoint = store.path("live_matches"), store.path("live_match_groups_checkpoint")

    def each_batch(rows: DataFrame, epoch: int) -> None:
        query = query_id(rows.sparkSession, checkpoint)
        if not _epoch_committed(rows.sparkSession, table, epoch, query):
            rows.write.mode("errorifexists").parquet(_epoch_run(table, epoch, query))

    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
              .option("recursiveFileLookup", "true").parquet(feed))
    live = (stream.withWatermark("event_time", disorder)
            .withColumn("match_group", F.pmod(F.xxhash64("match_id"), F.lit(groups))).groupBy("match_group")
            .applyInPandasWithState(_follow, LIVE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout))
    return _run(live.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger)


def current_matches(spark: SparkSession, store: ResultStore) -> DataFrame:
    """The newest row of every match that was followed; ``final`` says whether the match is over."""
    rows = read_result(spark, store.path("live_matches"), LIVE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], LIVE_SCHEMA)
    columns = rows.columns[1:]
    newest = F.max_by(F.struct(*columns), F.struct("deaths", "final")).alias("row")
    return rows.groupBy("match_id").agg(newest).select("match_id", "row.*")


def stream_live_matches(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Each match's deaths and leading killer, from stored deaths replayed in the order in which they happened."""
    store = store or ResultStore.for_source(spark, tables_dir)
    days = 7
    feed = replay_deaths(read_table(spark, tables_dir, "players"), read_table(spark, tables_dir, "deaths"), store, days)
    follow_matches(spark, feed, store, disorder=f"{days} days", max_files_per_trigger=shuffle_partitions(spark))
    return current_matches(spark, store).drop("final")


LIVE_MATCHES_SQL = f"""
WITH events AS ({DEATH_EVENTS_SQL}),
     counted AS (SELECT * FROM events WHERE event_time IS NOT NULL AND time BETWEEN 0 AND 3600),
     kills AS (SELECT match_id, killer_name, count(*) AS n FROM counted WHERE killer_name <> '#unknown' GROUP BY ALL),
     leaders AS (SELECT match_id, killer_name, n FROM kills
                 QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY n DESC, killer_name) = 1)
SELECT match_id, any_value(match_start) AS match_start, count(*) AS deaths, max(event_time) AS last_death_at,
       any_value(leaders.killer_name) AS leader, coalesce(any_value(n), 0)::BIGINT AS leader_kills
FROM counted LEFT JOIN leaders USING (match_id) GROUP BY match_id"""
