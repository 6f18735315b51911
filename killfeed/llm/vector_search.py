"""Exact top-k inner products by the threshold algorithm over sorted per-dimension lists.

Queries and candidates meet in a grid of bounded blocks. In a block every dimension has its
candidates sorted by value. A query walks all lists at once, from the end that favours it,
and scores whatever it meets. No unseen candidate can score more than the values at the current
depth would give together; once that bound is below the query's k-th best score, it stops.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killfeed.sources.tables import read_table

HITS = "query_id long, vec_id long, score long"


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; ties go to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     k: int, depth: int = 4) -> list[tuple[int, int, int]]:
    """The k best candidates of every query in one block, as (query id, id, score).

    Walks deepen fourfold. When the lists of a depth name half of the block together,
    the queries still walking score the whole block at once.
    """
    count = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, order, axis=0)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    dimensions = np.arange(vectors.shape[1])
    hits: list[tuple[int, int, int]] = []

    def report(query: int, scores: np.ndarray, seen: np.ndarray) -> None:
        hits.extend((int(query_ids[query]), int(ids[seen[p]]), int(scores[p]))
                    for p in best(scores, ids[seen], k))

    walking = np.arange(len(queries))
    while len(walking) and depth * vectors.shape[1] < count / 2:
        bound = plus[walking] @ values[-1 - depth] + minus[walking] @ values[depth]
        still = []
        for query, limit in zip(walking, bound, strict=True):
            up = queries[query] >= 0
            met = np.unique(np.concatenate([order[-depth:, dimensions[up]].ravel(),
                                            order[:depth, dimensions[~up]].ravel()]))
            met = met[ids[met] != query_ids[query]]
            scores = vectors[met] @ queries[query]
            if len(met) >= k and np.partition(scores, len(met) - k)[len(met) - k] > limit:
                report(query, scores, met)
            else:
                still.append(query)
        walking, depth = np.array(still, np.int64), depth * 4
    for begin in range(0, len(walking), 256):
        chunk = walking[begin:begin + 256]
        for query, scores in zip(chunk, queries[chunk] @ vectors.T, strict=True):
            seen = np.flatnonzero(ids != query_ids[query])
            report(query, scores[seen], seen)
    return hits


def _matrix(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * scale).reshape(len(vectors), -1)
    # Doubles hold these sums exactly; larger values take the slower whole-number product.
    small = np.abs(whole).max(initial=0) ** 2 * whole.shape[1] < 2**53
    return rows.column("vec_id").to_numpy(), whole if small else whole.astype(np.int64)


def _search(k: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        hits: list[tuple[int, int, int]] = []
        if queries.num_rows and candidates.num_rows:
            query_ids, asked = _matrix(queries, scale)
            ids, vectors = _matrix(candidates, scale)
            hits = threshold_search(asked, query_ids, vectors, ids, k)
        columns = list(zip(*hits, strict=True)) or [[]] * 3
        return pa.table({name: pa.array(list(c), pa.int64())
                         for name, c in zip(["query_id", "vec_id", "score"], columns, strict=True)})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       block: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of every query among all vectors but itself.

    Both tables have ``vec_id`` and ``embedding``; components become ``floor(scale * x)``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id and fewer rows
    come back where there are fewer candidates. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do null ids; a repeated id counts once. Vectors
    of different lengths are not compared. Scores must fit a long. Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & good)
                .groupBy("vec_id").agg(F.min("embedding").alias("vector"))
                .withColumn("length", F.size("vector")))

    asked, candidates = usable(queries), usable(vectors)
    across = asked.count() // block + 1
    down = candidates.count() // block + 1

    def cells(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(other_count - 1).cast("long")))))

    key = ["length", "q", "c"]
    hits = (cells(asked, "q", across, "c", down).groupBy(*key)
            .cogroup(cells(candidates, "c", down, "q", across).groupBy(*key))
            .applyInArrow(_search(k, scale), HITS))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (hits.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """Five best matches among all embeddings for each one whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0))
