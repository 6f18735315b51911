"""Typed loading of the stored telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from killfeed.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference).

    A table may be a single file or a folder, partitioned or not; the columns
    always come back in the declared order (Spark lists partition columns
    last otherwise).
    """
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(tables_dir, name))
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


def write_table(df: DataFrame, tables_dir: str, name: str,
                partition_by: tuple[str, ...] = ()) -> None:
    """Store a table where :func:`read_table` finds it, optionally partitioned.

    Partitioning ``deaths`` by ``map_name`` lets every map-specific job (red
    zone, final zone, per-map profiles) read only its map's folder: the filter
    becomes a partition filter and the other maps are never listed or read.
    The target must not exist yet.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(tables_dir, name))
