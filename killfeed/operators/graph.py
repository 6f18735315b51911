"""Kill-graph analyses: a PageRank-style player rank and rival components.

Both are iterative DataFrame jobs: each iteration is a join of the edge list
with the current node values and an aggregation, and only a few scalars per
iteration (a convergence measure, a dangling-mass total) reach the driver.
Node values are persisted between iterations and checkpointed to the reliable
checkpoint folder every few iterations, which keeps the lineage short and lets
a job survive lost executors without recomputing from the start.
"""

from __future__ import annotations

import logging
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.schemas import UNKNOWN_PLAYER
from killfeed.session import checkpoint_dir, shuffle_partitions

CHECKPOINT_EVERY = 3


@contextmanager
def stationary_edges(edges: DataFrame, key: str):
    """The edge list bucketed by ``key``, so iterations never shuffle it again.

    Edges outnumber nodes by far. Written once as a bucketed table (under the
    checkpoint folder), they are read by every iteration already hash
    partitioned on ``key``; each join then shuffles only the node values to
    meet them. The table and its folder, both made here, are dropped on exit.
    They are dealt out by ``key`` first, so each bucket is one file. If the
    catalog refuses the table, the edges are checkpointed instead and the joins
    shuffle them as usual.
    """
    spark = edges.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/edges-{uuid.uuid4().hex}"
    name = f"killfeed_edges_{uuid.uuid4().hex}"
    buckets = shuffle_partitions(spark)
    try:
        (edges.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("errorifexists")
         .option("path", folder).saveAsTable(name))
    except AnalysisException as refused:
        logging.getLogger(__name__).warning("no bucketed edge table: %s", refused)
        yield edges.checkpoint(eager=True)
        return
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _named_kills(deaths: DataFrame) -> DataFrame:
    """Death rows between two different named players (no '#unknown')."""
    return deaths.where(F.col("killer_name").isNotNull() & F.col("victim_name").isNotNull()
                        & (F.col("killer_name") != UNKNOWN_PLAYER)
                        & (F.col("victim_name") != UNKNOWN_PLAYER)
                        & (F.col("killer_name") != F.col("victim_name")))


def _rotate(new: DataFrame, old: DataFrame | None, iteration: int) -> DataFrame:
    """Persist the new node values, checkpointing every few iterations; drop the old ones.

    ``old`` must be the very frame that an earlier call returned: a projection of it has
    no cache to drop.
    """
    if iteration % CHECKPOINT_EVERY == 0:
        checkpoint_dir(new.sparkSession)
        new = new.checkpoint(eager=True)
    else:
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
    if old is not None:
        old.unpersist()
    return new


def _release(result: DataFrame, cached: DataFrame) -> DataFrame:
    """Checkpoint the final node values and drop the last cached iteration."""
    result = result.checkpoint(eager=True)
    cached.unpersist()
    return result


def kill_rank(deaths: DataFrame, damping: float = 0.85, tol: float = 1e-4,
              max_iter: int = 200) -> DataFrame:
    """PageRank over the kill graph: each victim passes its score to its killers.

    Edge weight w(v, k) counts rows with victim v and killer k. A victim passes
    its score to killers in proportion to w(v, k) / W(v); players who were never
    killed (W = 0) spread their score evenly over all N players. Scores sum to
    one. Iterates until no score changes by more than ``tol`` relative to itself, which leaves it
    within ``tol * damping / (1 - damping)`` of its final value.

    Players are numbered first, as every iteration sends a row for almost every edge: a number and a share
    take half the room of a name and a share.
    """
    checkpoint_dir(deaths.sparkSession)
    kills = _named_kills(deaths).select("victim_name", "killer_name")
    nodes = (kills.select(F.inline(F.array(F.struct(F.col("victim_name").alias("player_name"), F.lit(1).alias("killed")),
                                           F.struct(F.col("killer_name").alias("player_name"), F.lit(0).alias("killed")))))
             .groupBy("player_name").agg(F.sum("killed").alias("total"))
             .select("player_name", F.monotonically_increasing_id().alias("node"), "total").checkpoint(eager=True))
    victims = nodes.select(F.col("player_name").alias("victim_name"), F.col("node").alias("src"), "total")
    killers = nodes.select(F.col("player_name").alias("killer_name"), F.col("node").alias("dst"))
    edges = (kills.groupBy("victim_name", "killer_name").agg(F.count(F.lit(1)).alias("w"))
             .join(victims, "victim_name").join(killers, "killer_name")
             .select("src", "dst", (F.col("w") / F.col("total")).alias("p")))
    with stationary_edges(edges, "src") as stationary:
        ranks = _iterate_rank(stationary, nodes.select("node", (F.col("total") == 0).alias("dangling")), damping, tol, max_iter)
        return ranks.join(nodes, "node").select("player_name", "score")


def _iterate_rank(edges: DataFrame, nodes: DataFrame, damping: float, tol: float,
                  max_iter: int) -> DataFrame:
    spark = edges.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, score double")

    ranks = nodes.withColumn("score", F.lit(1.0 / n))
    ranks = cached = _rotate(ranks, None, 1)
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for it in range(1, max_iter + 1):
        # Each node's own row (flag, previous score) and the shares its victims pass
        # it are summed in one aggregation, so an iteration shuffles twice: once
        # to meet the edges and once to add up the shares.
        passed = (edges.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                  .select(F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("c"),
                          F.lit(None).cast("boolean").alias("dangling"),
                          F.lit(None).cast("double").alias("_old")))
        own = ranks.select("node", F.lit(0.0).alias("c"), "dangling",
                           F.col("score").alias("_old"))
        base = (1 - damping) / n + damping * dangling_mass / n
        new = (own.unionByName(passed).groupBy("node")
               .agg(F.sum("c").alias("c"), F.max("dangling").alias("dangling"),
                    F.max("_old").alias("_old"))
               .select("node", "dangling", (F.lit(base) + damping * F.col("c")).alias("score"),
                       "_old"))
        new = cached = _rotate(new, cached, it + 1)
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("d"),
                        F.sum(F.when(F.col("dangling"), F.col("score"))).alias("m")).first()
        ranks = new.drop("_old")
        dangling_mass = stats["m"] or 0.0
        if stats["d"] is not None and stats["d"] < tol:
            break
    else:
        raise RuntimeError(f"player ranks still change after {max_iter} iterations")
    return _release(ranks.select("node", "score"), cached)


def rival_components(deaths: DataFrame, min_links: int = 2, max_iter: int = 100) -> DataFrame:
    """Connected groups of rivals: two players are linked by >= ``min_links`` kills between them.

    Labels start as each player's own name and repeatedly take the smallest
    label among neighbours, followed by a pointer jump (a node adopts its
    label's label), which shortens long chains quickly. Converged labels are
    the smallest name of each component (binary order is code-point order).
    """
    spark = deaths.sparkSession
    a = F.least("killer_name", "victim_name")
    b = F.greatest("killer_name", "victim_name")
    links = (_named_kills(deaths).groupBy(a.alias("a"), b.alias("b"))
             .agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_links).select("a", "b"))
    checkpoint_dir(spark)
    links = links.checkpoint(eager=True)
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    with stationary_edges(both, "b") as stationary:
        return _iterate_components(stationary, max_iter)


def _iterate_components(both: DataFrame, max_iter: int) -> DataFrame:
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = cached = _rotate(labels, None, 1)
    for it in range(1, max_iter + 1):
        # Smallest label among a node and its neighbours, in one aggregation.
        offered = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                   .select(F.col("a").alias("node"), "label", F.lit(None).cast("string").alias("_old")))
        step = (labels.select("node", "label", F.col("label").alias("_old")).unionByName(offered)
                .groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        # Pointer jump: adopt the label of the node named by the label.
        jumped = (step.join(step.select(F.col("node").alias("label"),
                                        F.col("label").alias("ll")), "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label"),
                          "_old"))
        jumped = cached = _rotate(jumped, cached, it + 1)
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"rival groups still change after {max_iter} iterations")
    result = labels.select(F.col("node").alias("player_name"), F.col("label").alias("component"))
    return _release(result, cached)


# --- the same results stated in DuckDB SQL, for the tests ---

RIVALRY_COMPONENTS_SQL = """
WITH RECURSIVE
k AS (SELECT least(killer_name, victim_name) AS a, greatest(killer_name, victim_name) AS b
      FROM deaths
      WHERE killer_name IS NOT NULL AND victim_name IS NOT NULL AND killer_name <> '#unknown'
        AND victim_name <> '#unknown' AND killer_name <> victim_name),
l AS (SELECT a, b FROM k GROUP BY 1, 2 HAVING count(*) >= 2),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r(node, label) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, r.label FROM r JOIN e ON r.node = e.a)
SELECT node AS player_name, min(label) AS component FROM r GROUP BY 1"""
