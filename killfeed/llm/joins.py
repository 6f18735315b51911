"""Joining one row per group to the group's members, and storing what comes of it between rounds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.session import checkpoint_dir

def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], members: str, total: int,
                share: int = 1000) -> DataFrame:
    """Left join of ``groups`` (unique on ``keys``, which are never null) to ``rows``.

    ``groups[members]`` counts a group's rows among the ``total`` rows. Groups that hold at least one
    ``share``-th of all rows are broadcast, of which there can be no more than ``share``, so that no group's
    rows have to meet in one task; the others are shuffled.
    """
    crowded = F.col(members) * share >= total
    large = F.broadcast(groups.where(crowded))
    return (rows.join(large, keys)
            .unionByName(rows.join(large.select(*keys), keys, "left_anti").join(groups.where(~crowded), keys, "left")))


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a new Parquet table in the shared checkpoint folder and read them back.

    Like a checkpoint this ends the lineage, so a lost executor costs no earlier round; it also
    compresses long texts and lets later steps read single columns.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
