"""Result tables: append, replace, read back and export.

A result table is a folder of Parquet runs on a shared file system:

- an *append* write adds ``run=<id>/`` and the table is every committed run;
- a *replace* write adds ``version=<id>/`` and the table is the newest
  committed version, so a failed or half-written replace never hides the
  previous contents (a run is committed once Spark's job commit has written
  its ``_SUCCESS`` marker).

Ids sort by time, so "newest" is a string comparison. Writes run on the
executors; nothing passes through the driver but folder names. A JDBC target
(``jdbc:`` URL plus table) is written with Spark's JDBC writer instead.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.session import store_root

_RUN_RE = re.compile(r"^(run|version)=(.+)$")


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _committed_runs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(kind, id) of every committed run folder under ``path``, oldest first."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _RUN_RE.match(name)
        if m and status.isDirectory() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            runs.append((m.group(1), m.group(2)))
    return sorted(runs, key=lambda r: r[1])


def append_result(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` as a new run of the table at ``path``; return that run's rows."""
    spark = df.sparkSession
    run_path = f"{path.rstrip('/')}/run={new_run_id()}"
    df.write.mode("errorifexists").parquet(run_path)
    return spark.read.schema(df.schema).parquet(run_path)


def replace_result(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the new contents of the table at ``path``; return them.

    The previous version stays readable until this write has committed. With ``partition_by``,
    rows are dealt to folders by these columns; a folder's rows are gathered first, so it
    holds few files, and a crowded folder is written by several tasks.
    """
    spark = df.sparkSession
    version_path = f"{path.rstrip('/')}/version={new_run_id()}"
    if partition_by:
        gathered = df.hint("rebalance", *[F.col(c) for c in partition_by])
        gathered.write.mode("errorifexists").partitionBy(*partition_by).parquet(version_path)
    else:
        df.write.mode("errorifexists").parquet(version_path)
    return spark.read.schema(df.schema).parquet(version_path).select(*df.columns)


def read_result(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Current contents of a result table, or ``None`` if nothing was committed."""
    runs = _committed_runs(spark, path)
    if not runs:
        return None
    base = path.rstrip("/")
    versions = [r for r in runs if r[0] == "version"]
    if versions:
        paths = [f"{base}/version={versions[-1][1]}"]
        paths += [f"{base}/run={rid}" for kind, rid in runs
                  if kind == "run" and rid > versions[-1][1]]
    else:
        paths = [f"{base}/run={rid}" for _, rid in runs]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def _newest_version(spark: SparkSession, path: str) -> str | None:
    versions = [rid for kind, rid in _committed_runs(spark, path) if kind == "version"]
    return f"{path.rstrip('/')}/version={versions[-1]}" if versions else None


def export_result(df: DataFrame, path: str, fmt: str = "json") -> DataFrame:
    """Write ``df`` as JSON records or CSV text as the new version of the export at ``path``.

    Earlier versions are left in place; :func:`latest_export` names the newest.
    """
    spark = df.sparkSession
    version_path = f"{path.rstrip('/')}/version={new_run_id()}"
    if fmt == "json":
        df.write.mode("errorifexists").json(version_path)
        return spark.read.schema(df.schema).json(version_path)
    if fmt == "csv":
        df.write.mode("errorifexists").option("header", "true").csv(version_path)
        return spark.read.schema(df.schema).option("header", "true").csv(version_path)
    raise ValueError(f"unknown export format {fmt!r}")


def latest_export(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of an export or text extract."""
    return _newest_version(spark, path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append to or replace a database table over JDBC (executors write in parallel)."""
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_on: str | None = None, low: int | str | None = None, high: int | str | None = None,
              parts: int = 16) -> DataFrame:
    """Load a table over JDBC; later filters push down.

    One task reads it all unless ``split_on`` names a numeric, date or timestamp column: then ``parts``
    tasks each read a range of it. ``low`` and ``high``, about its smallest and largest value, only
    set how evenly; rows outside them are read too.
    """
    if split_on is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=split_on, lowerBound=low, upperBound=high,
                           numPartitions=parts, properties=properties or {})


class ResultStore:
    """The result tables that belong to one set of input tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, tables_dir: str) -> "ResultStore":
        """Store under the configured root, in a folder named after the input."""
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        leaf = re.sub(r"[^A-Za-z0-9_.-]", "_", tables_dir.rstrip("/").split("/")[-1] or "root")
        return cls(spark, f"{store_root(spark)}/{leaf}-{tag}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def append(self, df: DataFrame, table: str) -> DataFrame:
        return append_result(df, self.path(table))

    def replace(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return replace_result(df, self.path(table), partition_by)

    def read(self, table: str, schema=None) -> DataFrame | None:
        return read_result(self.spark, self.path(table), schema)

    def export(self, df: DataFrame, name: str, fmt: str = "json") -> DataFrame:
        return export_result(df, f"{self.root}/exports/{name}", fmt)
