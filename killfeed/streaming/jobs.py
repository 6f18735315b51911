"""Structured Streaming jobs over landing lines and the death log.

Every job writes through ``foreachBatch`` into result tables whose runs carry
the query's id and the micro-batch epoch. A micro-batch replayed after a restart finds its epoch
already committed and writes nothing, so sinks see each batch exactly once;
the query checkpoint (offsets and aggregation state) lives in the result store
and a restarted query resumes from it.

The jobs run with ``availableNow`` by default: they process everything that has
landed and stop, which suits scheduled runs; the ``stream_*`` builders take
``trigger=None`` and return the running query to run continuously instead.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.operators.leaderboards import long_range_kills
from killfeed.plans.landing import _classified_sql, ingest_increment, ingested_rows
from killfeed.schemas import DEATHS, TABLE_SCHEMAS
from killfeed.sources.landing import STATUS_GOOD, classify_lines
from killfeed.sources.results import (ResultStore, _fs, append_result, new_run_id, read_result,
                                      replace_result)
from killfeed.sources.tables import table_path


def _store(spark: SparkSession, tables_dir: str, store: ResultStore | None) -> ResultStore:
    return store or ResultStore.for_source(spark, tables_dir)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming read of a stored table: a folder of Parquet files, or a single file.

    New files landing in a table folder are picked up by later micro-batches, at most
    ``max_files_per_trigger`` by each.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a glob that matches only that file.
    folder = tables_dir.rstrip("/")
    return reader.option("basePath", folder).parquet(f"{folder}/{name}.parque[t]")


def _run(stream_writer, checkpoint: str, trigger: str | None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger == "available_now":
        query.awaitTermination()
    return query


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """Id of the streaming query that owns a checkpoint; a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _epoch_runs(spark: SparkSession, path: str, epoch: str, query: str) -> list[str]:
    """Committed runs of a query, oldest first; ``epoch`` may be a pattern."""
    fs, pattern = _fs(spark, f"{path.rstrip('/')}/run={epoch}-{query}-*/_SUCCESS")
    return sorted(f.getPath().getParent().toString() for f in fs.globStatus(pattern) or [])


def _epoch_committed(spark: SparkSession, path: str, epoch: int, query: str) -> bool:
    return bool(_epoch_runs(spark, path, f"{epoch:012d}", query))


def _epoch_run(path: str, epoch: int, query: str) -> str:
    return f"{path.rstrip('/')}/run={epoch:012d}-{query}-{new_run_id()}"


# --- continuous ingest -----------------------------------------------------------

def stream_ingest(spark: SparkSession, tables_dir: str, kind: str,
                  store: ResultStore | None = None, trigger: str | None = "available_now",
                  max_files_per_trigger: int = 1000):
    """Parse landing lines as they arrive; append typed rows, quarantine bad lines."""
    store = _store(spark, tables_dir, store)
    prefix = f"{kind}_stream"
    line_table = {"deaths": "death_lines", "players": "player_lines"}[kind]

    checkpoint = store.path(f"{prefix}_checkpoint")

    def each_batch(lines: DataFrame, epoch: int) -> None:
        session = lines.sparkSession
        ingest_increment(session, lines, kind, store, prefix=prefix, epoch=epoch,
                         query=query_id(session, checkpoint))

    stream = table_stream(spark, tables_dir, line_table, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def stream_death_ingest(spark: SparkSession, tables_dir: str,
                        store: ResultStore | None = None) -> DataFrame:
    """Stream the death-log lines into typed rows; returns every row committed so far."""
    store = _store(spark, tables_dir, store)
    stream_ingest(spark, tables_dir, "deaths", store)
    return ingested_rows(spark, store, "deaths", "deaths_stream")


def stream_player_ingest(spark: SparkSession, tables_dir: str,
                         store: ResultStore | None = None) -> DataFrame:
    """Stream the per-player match lines into typed rows; returns every row committed so far."""
    store = _store(spark, tables_dir, store)
    stream_ingest(spark, tables_dir, "players", store)
    return ingested_rows(spark, store, "players", "players_stream")


# --- running counts ---------------------------------------------------------------

def stream_weapon_counts(spark: SparkSession, tables_dir: str, store: ResultStore,
                         trigger: str | None = "available_now"):
    """Running kills per cause; every micro-batch replaces the counts table."""
    deaths = table_stream(spark, tables_dir, "deaths")
    counts = (deaths.where(F.col("killed_by").isNotNull())
              .groupBy(F.col("killed_by").alias("weapon"))
              .agg(F.count(F.lit(1)).alias("kills")))
    table = store.path("weapon_kill_counts")

    def each_batch(df: DataFrame, epoch: int) -> None:
        # Complete output mode: the batch holds every cause's current count.
        replace_result(df, table)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch),
                store.path("weapon_kill_counts_checkpoint"), trigger)


def stream_weapon_kill_counts(spark: SparkSession, tables_dir: str,
                              store: ResultStore | None = None) -> DataFrame:
    """Running kill counts per cause of death; returns the current counts table."""
    store = _store(spark, tables_dir, store)
    stream_weapon_counts(spark, tables_dir, store)
    current = read_result(spark, store.path("weapon_kill_counts"),
                          "weapon string, kills bigint")
    if current is None:
        return spark.createDataFrame([], "weapon string, kills bigint")
    return current.orderBy(F.desc("kills"), "weapon")


# --- alerts -------------------------------------------------------------------------

ALERT_SCHEMA = "match_id string, killer_name string, long_kills bigint, epoch long, first_alert boolean"


def stream_suspects(spark: SparkSession, tables_dir: str, store: ResultStore,
                    min_m: float = 500, min_kills: int = 30,
                    trigger: str | None = "available_now"):
    """Alert once per (match, killer) when its kills beyond ``min_m`` reach ``min_kills``.

    Only long-range kills reach the aggregation state, so the state holds one
    counter per pair that has made such a kill. Each micro-batch writes the
    pairs at or over the threshold in one commit, marking the ones never seen
    before as first alerts.
    """
    deaths = table_stream(spark, tables_dir, "deaths")
    counts = (long_range_kills(deaths, min_m).groupBy("match_id", "killer_name")
              .agg(F.count(F.lit(1)).alias("long_kills")))
    table, checkpoint = store.path("suspect_alerts"), store.path("suspect_alerts_checkpoint")

    def each_batch(df: DataFrame, epoch: int) -> None:
        session = df.sparkSession
        query = query_id(session, checkpoint)
        if _epoch_committed(session, table, epoch, query):
            return
        hits = df.where(F.col("long_kills") >= min_kills)
        earlier = read_result(session, table, ALERT_SCHEMA)
        hits = hits.withColumn("epoch", F.lit(epoch).cast("long"))
        if earlier is None:
            marked = hits.withColumn("first_alert", F.lit(True))
        else:
            seen = earlier.select("match_id", "killer_name").distinct().withColumn("_seen", F.lit(1))
            marked = (hits.join(seen, ["match_id", "killer_name"], "left")
                      .withColumn("first_alert", F.col("_seen").isNull()).drop("_seen"))
        marked.select("match_id", "killer_name", "long_kills", "epoch", "first_alert") \
            .write.mode("errorifexists").parquet(_epoch_run(table, epoch, query))

    return _run(counts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger)


def stream_suspect_alerts(spark: SparkSession, tables_dir: str,
                          store: ResultStore | None = None) -> DataFrame:
    """Alerted (match, killer) pairs with their current long-range kill count."""
    store = _store(spark, tables_dir, store)
    stream_suspects(spark, tables_dir, store)
    rows = read_result(spark, store.path("suspect_alerts"), ALERT_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], "match_id string, killer_name string, long_kills bigint")
    return (rows.groupBy("match_id", "killer_name").agg(F.max("long_kills").alias("long_kills"))
            .orderBy(F.desc("long_kills"), "match_id", "killer_name"))


# --- hourly landing activity --------------------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, file_name string, lines bigint, good_lines bigint"
OPEN_SCHEMA = HOURLY_SCHEMA + ", newest timestamp"


def _emitted_hours(spark: SparkSession, store: ResultStore) -> DataFrame:
    emitted = read_result(spark, store.path("hourly_landing_by_file"), HOURLY_SCHEMA)
    return spark.createDataFrame([], HOURLY_SCHEMA) if emitted is None else emitted


def _open_hours(spark: SparkSession, store: ResultStore, query: str, epoch: str = "*") -> DataFrame:
    """What a query had counted but not emitted after a micro-batch, by default its last.

    Before its first one, that is minus everything emitted so far: a query with a new
    checkpoint reads all lines again, and only what exceeds the emitted rows is new.
    """
    runs = _epoch_runs(spark, store.path("hourly_landing_open"), epoch, query)
    if runs:
        return spark.read.schema(OPEN_SCHEMA).parquet(runs[-1])
    return _emitted_hours(spark, store).select("window_start", "file_name", (-F.col("lines")).alias("lines"),
                                               (-F.col("good_lines")).alias("good_lines"),
                                               F.lit(None).cast("timestamp").alias("newest"))


def _sum_hours(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("window_start", "file_name")
            .agg(F.sum("lines").alias("lines"), F.sum("good_lines").alias("good_lines"))
            .where("lines <> 0 or good_lines <> 0"))


def stream_landing_activity(spark: SparkSession, tables_dir: str, store: ResultStore,
                            lateness: str = "1 hour", trigger: str | None = "available_now",
                            max_files_per_trigger: int = 1000):
    """Per hour of arrival and file: lines and good lines, each hour emitted once complete.

    An hour is emitted when the newest arrival is ``lateness`` past its end; lines that still come
    later are emitted as a further row, and the rows of an hour and file add up to its lines. Every
    micro-batch hands the hours that are still open to the next one, which reads nothing older.
    """
    checkpoint = store.path("hourly_landing_checkpoint")
    emitted, still_open = store.path("hourly_landing_by_file"), store.path("hourly_landing_open")

    def each_batch(lines: DataFrame, epoch: int) -> None:
        session = lines.sparkSession
        query = query_id(session, checkpoint)
        if _epoch_committed(session, emitted, epoch, query):
            return
        counts = (classify_lines(lines, "deaths", keep=("file_name", "received_at"))
                  .groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "file_name")
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == STATUS_GOOD).alias("good_lines"),
                       F.max("received_at").alias("newest")))
        hours = counts.unionByName(_open_hours(session, store, query, f"{epoch - 1:012d}")).persist()
        try:
            newest = F.lit(hours.agg(F.max("newest")).first()[0]).cast("timestamp")
            over = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= newest - F.expr(f"INTERVAL {lateness}")
            complete = F.coalesce(over, F.lit(False)) & (F.col("lines") > 0)
            totals = _sum_hours(hours)
            # The emitted rows are written last and commit the micro-batch.
            if not _epoch_committed(session, still_open, epoch, query):
                (totals.where(~complete).withColumn("newest", newest)
                 .write.mode("errorifexists").parquet(_epoch_run(still_open, epoch, query)))
            totals.where(complete).write.mode("errorifexists").parquet(_epoch_run(emitted, epoch, query))
        finally:
            hours.unpersist()

    stream = table_stream(spark, tables_dir, "death_lines", max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def stream_hourly_landing_activity(spark: SparkSession, tables_dir: str,
                                   store: ResultStore | None = None) -> DataFrame:
    """Death-log lines, good lines and files landed per hour of arrival, late ones included."""
    store = _store(spark, tables_dir, store)
    stream_landing_activity(spark, tables_dir, store)
    query = query_id(spark, store.path("hourly_landing_checkpoint"))
    hours = _emitted_hours(spark, store).unionByName(_open_hours(spark, store, query).drop("newest"))
    return (_sum_hours(hours).groupBy("window_start")
            .agg(F.sum("lines").alias("lines"), F.sum("good_lines").alias("good_lines"),
                 F.count(F.lit(1)).alias("files")).orderBy("window_start"))


# --- matches that both feeds have delivered -------------------------------------------

ARRIVAL_SCHEMA = "match_id string, at timestamp"
COMPLETE_SCHEMA = "match_id string, players_at timestamp, deaths_at timestamp, complete_at timestamp"


def _arrivals(spark: SparkSession, store: ResultStore, kind: str) -> DataFrame:
    """First arrival of each match in one feed, over all micro-batches of its current query."""
    checkpoint = store.path(f"{kind}_arrivals_checkpoint")
    fs, folder = _fs(spark, f"{checkpoint}/metadata")
    parts = (read_result(spark, store.path(f"{kind}_arrivals/{query_id(spark, checkpoint)}"), ARRIVAL_SCHEMA)
             if fs.exists(folder) else None)
    if parts is None:
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    return parts.groupBy("match_id").agg(F.min("at").alias("at"))


def _complete_matches(spark: SparkSession, store: ResultStore) -> DataFrame:
    players = _arrivals(spark, store, "players").withColumnRenamed("at", "players_at")
    deaths = _arrivals(spark, store, "deaths").withColumnRenamed("at", "deaths_at")
    return players.join(deaths, "match_id").withColumn("complete_at", F.greatest("players_at", "deaths_at"))


def stream_arrivals(spark: SparkSession, tables_dir: str, kind: str, store: ResultStore,
                    trigger: str | None = "available_now", max_files_per_trigger: int = 1000):
    """Follow one feed; after each micro-batch, report the matches that both feeds now carry.

    ``complete_matches`` gets each match once, as soon as it is complete.
    """
    checkpoint, reported = store.path(f"{kind}_arrivals_checkpoint"), store.path("complete_matches")

    def each_batch(lines: DataFrame, epoch: int) -> None:
        session = lines.sparkSession
        query = query_id(session, checkpoint)
        table = store.path(f"{kind}_arrivals/{query}")
        if not _epoch_committed(session, table, epoch, query):
            good = classify_lines(lines, kind, keep=("received_at",)).where(F.col("status") == STATUS_GOOD)
            (good.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.min("received_at").alias("at"))
             .write.mode("errorifexists").parquet(_epoch_run(table, epoch, query)))
        fresh = _complete_matches(session, store)
        before = read_result(session, reported, COMPLETE_SCHEMA)
        if before is not None:
            fresh = fresh.join(before, "match_id", "left_anti")
        if not fresh.isEmpty():
            append_result(fresh, reported)

    stream = table_stream(spark, tables_dir, {"players": "player_lines", "deaths": "death_lines"}[kind],
                          max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def stream_complete_matches(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Matches that both the player and the death feed have delivered, with their first arrivals."""
    store = _store(spark, tables_dir, store)
    for kind in ("players", "deaths"):
        stream_arrivals(spark, tables_dir, kind, store)
    return _complete_matches(spark, store)


# --- the same results stated in DuckDB SQL, for the tests ---

STREAM_WEAPON_KILL_COUNTS_SQL = """
SELECT killed_by AS weapon, count(*)::BIGINT AS kills FROM deaths
WHERE killed_by IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_LANDING_ACTIVITY_SQL = f"""
WITH {_classified_sql("death_lines", DEATHS, False)}
SELECT date_trunc('hour', received_at) AS window_start, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'good')::BIGINT AS good_lines,
       count(DISTINCT file_name)::BIGINT AS files
FROM cls GROUP BY 1"""
