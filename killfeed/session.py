"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session of this library should carry. Adaptive execution
# re-plans joins and shuffle partition counts at run time and splits skewed
# partitions, which matters because a few keys (the '#unknown' killer, busy
# landing spots) hold a large share of the rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming aggregation state (suspect counters, hourly landing counts) lives in
    # RocksDB off the JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STORE_CONF = "spark.killfeed.store"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "killfeed",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root folder of result tables: ``spark.killfeed.store`` or the warehouse."""
    root = spark.conf.get(STORE_CONF, None)
    return (root or f"{_warehouse(spark)}/killfeed").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder the cluster names, set once if unset.

    ``spark.checkpoint.dir`` (a shared file system on a cluster) wins; only when
    neither it nor the context's own checkpoint folder is set does the library
    fall back to a folder under the warehouse. On a cluster that must be a shared
    folder too; Spark's default warehouse is a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    chosen = spark.conf.get(CHECKPOINT_CONF, None) or f"{_warehouse(spark)}/killfeed_checkpoints"
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count as a number (``default`` if it is not one)."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return default
