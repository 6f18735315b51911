"""Readers of comma-text telemetry files and the Ctrl-A placement extract.

The comma-text readers accept a file, a folder or a glob on any Hadoop file
system, drop header lines wherever they appear (not only at the top of a
file), and apply the landing-line rules of :mod:`killfeed.sources.landing`. No other line
is left out: a field that does not parse, or that a short line lacks, is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.sources.landing import LINE_KINDS, STATUS_BAD, STATUS_GOOD, classify_lines
from killfeed.sources.results import new_run_id

# Field separator and null marker of Hive-style text tables.
HIVE_SEPARATOR = "\u0001"
HIVE_NULL = "\\N"


def _read_comma_text(spark: SparkSession, path: str, kind: str) -> DataFrame:
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    classified = classify_lines(lines, kind, keep=())
    return (classified.where(F.col("status").isin(STATUS_GOOD, STATUS_BAD))
            .select(*LINE_KINDS[kind].fieldNames()))


def read_players(spark: SparkSession, path: str) -> DataFrame:
    """Typed player rows from 15-field comma text."""
    return _read_comma_text(spark, path, "players")


def read_deaths(spark: SparkSession, path: str) -> DataFrame:
    """Typed death rows from 12-field comma text (placements may read ``3.0``)."""
    return _read_comma_text(spark, path, "deaths")


def read_placements(spark: SparkSession, path: str) -> DataFrame:
    """The name-and-placement extract from Ctrl-A text, ``\\N`` read as null.

    A line without a second field has no placement; further fields are ignored.
    """
    fields = F.split(F.col("value"), HIVE_SEPARATOR, -1)
    raw_name, raw_place = fields[0], F.try_element_at(fields, F.lit(2))
    return (spark.read.text(path)
            .select(F.when(raw_name != HIVE_NULL, raw_name).alias("player_name"),
                    F.when(raw_place != HIVE_NULL, raw_place.try_cast("int"))
                    .alias("team_placement")))


def write_placements(placements: DataFrame, path: str) -> str:
    """Write the extract as Ctrl-A text, one line per row, null as ``\\N``.

    Each call writes a new version folder under ``path`` and returns it; the
    newest committed version is the current extract, so readers never see a
    half-written one and earlier extracts are not deleted.
    """
    name = F.coalesce(F.col("player_name"), F.lit(HIVE_NULL))
    place = F.coalesce(F.col("team_placement").cast("string"), F.lit(HIVE_NULL))
    version_path = f"{path.rstrip('/')}/version={new_run_id()}"
    (placements.select(F.concat(name, F.lit(HIVE_SEPARATOR), place).alias("value"))
     .write.mode("errorifexists").text(version_path))
    return version_path


def write_comma_text(df: DataFrame, path: str, header: bool = False) -> None:
    """Write rows as unquoted comma text in column order, null as a blank field.

    ``path`` must not exist yet.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    out = df.select(F.concat_ws(",", *fields).alias("value"))
    if header:
        head = df.sparkSession.createDataFrame([(",".join(df.columns),)], "value string")
        out = head.unionByName(out)
    out.write.mode("errorifexists").text(path)


__all__ = ["read_players", "read_deaths", "read_placements", "write_placements",
           "write_comma_text"]
