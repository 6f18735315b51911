"""Shards of near-equal size from sampled splitters.

Records are keyed by a hash of their text, so equal texts lie side by side. A sample of keys, drawn
in proportion to record size, gives quantiles that cut the key space into many ranges of about
equal bytes. A key that alone overfills ranges is subdivided by document, and these parts stay in one shard
unless the key holds half a shard or more. The exact bytes then decide shards, largest range first to the
lightest shard.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killfeed.session import checkpoint_dir
from killfeed.sources.tables import read_table


def splitters(keys: np.ndarray, draws: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Range boundaries at the quantiles of a weighted sample, and how many quantiles each holds.

    A key that holds several quantiles is heavy: it starts a range, the next key ends it.
    """
    order = np.argsort(keys)
    weight = np.cumsum(draws[order])
    if not len(weight):
        return np.zeros(0, np.int64), np.ones(1, np.int64)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    cuts, held = np.unique(keys[order][at], return_counts=True)
    after = cuts[held > 1] + 1
    bounds = np.union1d(cuts, after)
    pieces = np.ones(len(bounds) + 1, np.int64)
    pieces[np.searchsorted(bounds, cuts[held > 1]) + 1] = held[held > 1] + 1
    return bounds, pieces


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
                    ranges: int = 2048, cell_rows: int = 1_000_000) -> DataFrame:
    """Deal all documents to ``shards`` shards whose bytes are near equal.

    A document's size is its UTF-8 bytes plus one (a null text has no bytes). Equal texts share
    a shard, unless one text holds half of a shard's bytes or more (by the sample). Returns ``doc_id``,
    ``size``, ``text_crc32`` (0 for null), ``shard`` and ``slot``, the record's place in its shard,
    without gaps from 0. Repeated rows are placed one by one; null ids are allowed; other
    columns are ignored. ``ranges`` sets how finely sizes are balanced; a range of more
    than ``cell_rows`` rows is numbered in several tasks.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("key")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    step = max(1.0, total / (16 * ranges))
    chance = F.pmod(F.xxhash64("key", "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = (rows.select("key", F.floor(F.col("size") / step + chance).alias("draws")).where("draws > 0")
              .groupBy("key").agg(F.sum("draws").alias("draws")).toPandas())
    bounds, pieces = splitters(sample["key"].to_numpy(np.int64), sample["draws"].to_numpy(np.int64), ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), "right").astype(np.int32))

    @F.pandas_udf("int")
    def pieces_of(place: pd.Series) -> pd.Series:
        return pd.Series(pieces[place.to_numpy()].astype(np.int32))

    crowd = max(1, rows.count() // (ranges * cell_rows) + 1)
    placed = (rows.withColumn("range", range_of("key")).withColumn("pieces", pieces_of("range"))
              .withColumn("cell", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
                          .otherwise(F.pmod(F.xxhash64("key"), F.lit(crowd))).cast("int")).drop("pieces"))
    cells = (placed.groupBy("range", "cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
             .orderBy(F.desc("size"), "range", "cell").collect())
    # The parts of a range move together, unless its one key is too heavy for that.
    together = defaultdict(list)
    for cell in cells:
        heavy = pieces[cell["range"]] - 1 >= ranges / (2 * shards)
        together[cell["range"], cell["cell"] if heavy else None].append(cell)
    lightest, taken, plan = [(0, s) for s in range(shards)], [0] * shards, []
    for size, group in sorted(((sum(c["size"] for c in g), g) for g in together.values()), key=lambda g: -g[0]):
        load, shard = heapq.heappop(lightest)
        for cell in group:
            plan.append((cell["range"], cell["cell"], shard, taken[shard]))
            taken[shard] += cell["rows"]
        heapq.heappush(lightest, (load + size, shard))
    table = spark.createDataFrame(plan, "range int, cell int, shard int, base long")
    own = Window.partitionBy("range", "cell").orderBy("key", "doc_id", "size")
    return (placed.withColumn("place", F.row_number().over(own) - 1)
            .join(F.broadcast(table), ["range", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
