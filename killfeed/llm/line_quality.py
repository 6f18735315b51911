"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad. A line speaks through the make-up of its own bytes and
words and those of the lines before and after it; transitions tie neighbouring
labels together. Forward-backward gives each line's probability of being good, and the mean of
these, weighted by line length, gives the document's score after a two-parameter calibration.

Only documents carry labels, so training starts with each line labelled as its document and
then, a few times, relabels the lines of bad documents that the field itself finds good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from killfeed.llm import texts
from killfeed.sources.tables import read_table

WORD = texts.word_bytes(texts.SPACES)
LINE = texts.word_bytes(b"\n\r")
#: Kinds of bytes that a line's make-up counts; every other printable ASCII sign is a symbol.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", texts.SPACES,
         b".,;:'\"()-?", b"!", b"|", bytes(range(128, 256))]
KIND = np.full(256, len(KINDS), dtype=np.uint8)
for _number, _members in enumerate(KINDS):
    KIND[list(_members)] = _number
OWN = len(KINDS) + 6
FEATURES = 3 * OWN - 2


class LineModel(NamedTuple):
    """Weights of the field and of the calibration; ``switch`` favours equal neighbours."""

    weights: np.ndarray
    switch: np.ndarray
    slope: float
    intercept: float


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every non-empty line, and each text's first line."""
    starts, ends, first = texts.find_words(data, offsets, LINE)
    count, length = len(starts), ends - starts
    own = np.zeros((count, OWN), np.float32)
    if count:
        kinds = len(KINDS) + 1
        covered = np.diff(starts, append=len(data))
        inside = KIND[data[starts[0]:]] + np.repeat(np.arange(count) * kinds, covered)
        made = np.bincount(inside[LINE[data[starts[0]:]]], minlength=count * kinds).reshape(count, kinds)
        own[:, :kinds] = np.sqrt(made / length[:, None])
        word, word_end, _ = texts.find_words(data, offsets, WORD)
        line = np.searchsorted(starts, word, "right") - 1
        words = np.maximum(np.bincount(line, minlength=count), 1)
        hashes = texts.word_hashes(data, word, WORD)
        again = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        own[:, kinds] = np.bincount(line[1:][again], minlength=count) / words
        own[:, kinds + 1] = np.minimum(words / 20, 1)
        own[:, kinds + 2] = np.minimum(np.bincount(line, word_end - word, count) / words / 20, 1)
        own[:, kinds + 3] = np.isin(data[ends - 1], list(b".!?\""))
        own[:, -1] = 1
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1][first[:-1] < count]] = 0
    after[first[1:][first[1:] > 0] - 1] = 0
    return np.hstack([own, before[:, :-1], after[:, :-1]]), length, first


def marginals(good: np.ndarray, switch: np.ndarray,
              first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` is each line's log-odds of being good on its own, ``switch`` the 2x2 log
    potentials between neighbours and ``first`` where each chain starts (one more at the end).
    Returns each line's probability of being good and the expected transitions, summed.
    """
    chains = np.argsort(-np.diff(first), kind="stable")
    begin, length = first[:-1][chains], np.diff(first)[chains]
    own = np.stack([1 / (1 + np.exp(np.clip(good, -60, 60))), 1 / (1 + np.exp(-np.clip(good, -60, 60)))], 1)
    step, forward, backward = np.exp(switch), own.copy(), np.ones_like(own)
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")
    for t in range(1, longest):
        at = begin[:active[t]] + t
        value = (forward[at - 1] @ step) * own[at]
        forward[at] = value / value.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        value = (backward[at] * own[at]) @ step.T
        backward[at - 1] = value / value.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(good), dtype=bool)
    inner[begin[length > 0]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (own[at] * backward[at])[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs.sum(0)


def document_means(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of each document's lines; 0 without lines."""
    total = np.concatenate([[0], np.cumsum(good * length)])
    weight = np.concatenate([[0], np.cumsum(length)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(weight[first[1:]] - weight[first[:-1]], 1)


def _climb(features: np.ndarray, labels: np.ndarray, first: np.ndarray, weights: np.ndarray,
           switch: np.ndarray, steps: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent (Adam) on the penalised conditional likelihood."""
    inner = np.setdiff1d(np.arange(1, len(labels)), first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    value = np.concatenate([weights, switch.ravel()])
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, steps + 1):
        good, pairs = marginals(features @ value[:-4], value[-4:].reshape(2, 2), first)
        slope = np.concatenate([(labels - good) @ features, (seen - pairs).ravel()]) / len(labels)
        slope -= penalty * value
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value = value + 0.15 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return value[:-4], value[-4:].reshape(2, 2)


def fit_lines(features: np.ndarray, length: np.ndarray, first: np.ndarray, quality: np.ndarray,
              steps: int = 80, rounds: int = 3, penalty: float = 1e-4, segment: int = 64) -> LineModel:
    """Fit the field to documents with known quality (0 or 1).

    Chains longer than ``segment`` lines are cut for training only.
    """
    per_line = np.repeat(quality, np.diff(first))
    labels = per_line.copy()
    chains = np.concatenate([np.arange(b, e, segment) for b, e in zip(first[:-1], first[1:], strict=True)]
                            + [[first[-1]]]).astype(np.int64)
    weights, switch = np.zeros(features.shape[1]), np.zeros((2, 2))
    for _ in range(rounds):
        weights, switch = _climb(features, labels, chains, weights, switch, steps, penalty)
        good, _ = marginals(features @ weights, switch, first)
        labels = np.where(per_line == 0, (good > 0.5).astype(np.int64), 1)
    x, line = document_means(good, length, first), np.zeros(2)
    x = np.stack([x, np.ones_like(x)], 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ line))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(curve, x.T @ (quality - p) - 1e-3 * line)
    return LineModel(weights, switch, float(line[0]), float(line[1]))


def score_texts(model: LineModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is good."""
    features, length, first = line_features(data, offsets)
    good, _ = marginals(features @ model.weights, model.switch, first)
    return 1 / (1 + np.exp(-(model.slope * document_means(good, length, first) + model.intercept)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in texts.slices(batch):
            features, length, first = line_features(data, offsets)
            spans = list(zip(first[:-1], first[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([features[b:e].tobytes() for b, e in spans], pa.binary()),
                 pa.array([length[b:e].tobytes() for b, e in spans], pa.binary())],
                ["quality", "features", "length"])


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 2000) -> LineModel:
    """Fit the line field to labelled documents outside the held-out third.

    At most ``max_documents`` documents are used, those with the smallest hashes of their
    ids; executors turn their whole texts into line features, which alone reach the driver.
    Without any such document the model favours no text: it scores each 0.5.
    """
    known = (labels.where(~held_out()).where("quality in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text")
            .mapInArrow(_features, "quality long, features binary, length binary").collect())
    if not rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    count = [len(r.length) // 8 for r in rows]
    return fit_lines(np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, FEATURES),
                     np.frombuffer(b"".join(r.length for r in rows), np.int64),
                     np.concatenate([[0], np.cumsum(count)]).astype(np.int64),
                     np.array([r.quality for r in rows]))


def _score(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts.slices(batch):
                scores = pa.array(score_texts(model, data, offsets), pa.float64())
                yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, "score"])
    return run


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is good, to every row.

    Null and empty texts count as documents without good lines. An existing ``score`` column is
    replaced; other columns pass through.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(_score(model), schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model learnt on the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.mapInArrow(_score_only(model), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _score_only(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _score(model)(batches):
            yield batch.select(["doc_id", "score"])
    return run
