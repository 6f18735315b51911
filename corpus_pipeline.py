"""A training corpus from raw documents: filtered, de-duplicated, clean of benchmarks and private
data, and packed into training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept and the folder of the other tables, and returns the documents it keeps, with
the same columns; the last returns the packed pieces. :func:`run` writes each result as Parquet
under the shared checkpoint folder and reads it back for the next step, so a lost
executor or a failed step never costs the steps before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm.decontamination import find_leaks
from killfeed.llm.line_quality import score_documents, train
from killfeed.llm.sequence_packing import pack_pieces
from killfeed.llm.shingle_join import jaccard_groups
from killfeed.llm.surrogates import pseudonymise, surrogate_key
from killfeed.llm.token_pieces import token_pieces
from killfeed.session import checkpoint_dir
from killfeed.sources.tables import read_table

#: Up to this many ids are sent to every task to filter documents in place; more are shuffled.
BROADCAST_IDS = 5_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not among ``ids``; documents with a null id stay."""
    ids = ids.select("doc_id").where("doc_id is not null").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def in_place(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Apply a step that adds columns, and return the columns of the documents.

    A column of the documents that is named like an added one steps aside meanwhile and keeps its values.
    """
    aside = {c: f"{c} of documents" for c in docs.columns if c.lower() in added}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, trained on labelled ones, finds more likely bad than good."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return in_place(docs, lambda d: score_documents(d, model).where("score >= 0.5"), "score")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id are told apart by their text, so different texts under one id all stay, and one
    of equal rows does. Rows with a null id all stay.
    """
    checkpoint_dir(spark)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return without(docs, jaccard_groups(docs).where("component_id <> doc_id"))
    number = "number of row"
    rows = (docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).sort("doc_id", "text")
            .withColumn(number, F.monotonically_increasing_id()).checkpoint()
            .unionByName(docs.where("doc_id is null").withColumn(number, F.lit(None).cast("long"))))
    copies = jaccard_groups(rows, number).where("component_id <> doc_id").select(F.col("doc_id").alias(number))
    return rows.join(copies, number, "left_anti").drop(number)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    checkpoint_dir(spark)
    return without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def hide_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace private data by surrogates; character counts follow the new texts."""
    hidden = in_place(docs, lambda d: pseudonymise(d, surrogate_key(spark)), "n_private", "private_kinds")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return hidden


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 1,024 as possible."""
    checkpoint_dir(spark)
    return pack_pieces(token_pieces(docs, with_ids=False).drop("ids").checkpoint())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("private data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"

    def step(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        path = f"{folder}/{name.replace(' ', '_')}"
        function(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(step, STAGES, read_table(spark, sf_dir, "documents"))
