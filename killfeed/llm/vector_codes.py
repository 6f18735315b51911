"""Compression of vectors to one code per part, with codebooks fitted by Lloyd's rounds.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. A round assigns all parts and moves every entry to the mean of its parts.

Each part keeps its entry and exact distance from one round to the next. If that entry did not move,
only entries that moved can have come closer, so only they are compared with the stored
distance; if it moved, the part is compared with the whole codebook. Everything is computed in
whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm.joins import join_groups, stored
from killfeed.sources.tables import read_table

STATE = "codes array<int>, distances array<long>"
CHUNK_CELLS = 1 << 22


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and its squared distance; ties go to the lower index."""
    # Doubles hold these sums exactly and multiply fast; larger values take whole numbers.
    size = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4.0 * float(size) ** 2 * parts.shape[1] < 2**53 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    offsets = (entries * entries).sum(axis=1)
    index, distance = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
    step = max(1, CHUNK_CELLS // len(entries))
    for begin in range(0, len(parts), step):
        rows = parts[begin:begin + step]
        beyond = offsets - 2 * (rows @ entries.T)
        best = beyond.argmin(axis=1)
        index[begin:begin + step] = best
        distance[begin:begin + step] = beyond[np.arange(len(rows)), best] + (rows * rows).sum(axis=1)
    return index, distance


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, index: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after some have ``moved``, given each part's former one and its distance."""
    index, distance = index.copy(), distance.copy()
    stale = moved[index]
    if stale.any():
        index[stale], distance[stale] = nearest(parts[stale], entries)
    active, fresh = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(fresh):
        near, at = nearest(parts[fresh], entries[active])
        near = active[near].astype(np.int32)
        closer = (at < distance[fresh]) | ((at == distance[fresh]) & (near < index[fresh]))
        index[fresh[closer]], distance[fresh[closer]] = near[closer], at[closer]
    return index, distance


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def _assign(books: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add or renew the codes and distances of rows; ``moved`` marks the entries that the last round changed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, _, width = books.shape
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), count * width, np.int64)
            codes = np.empty((len(vectors), count), np.int32)
            distances = np.empty((len(vectors), count), np.int64)
            if moved is not None:
                old = _matrix(batch.column("codes"), count, np.int32)
                known = _matrix(batch.column("distances"), count, np.int64)
            for part in range(count):
                own = vectors[:, part * width:(part + 1) * width]
                codes[:, part], distances[:, part] = (
                    nearest(own, books[part]) if moved is None
                    else reassign(own, books[part], moved[part], old[:, part], known[:, part]))
            kept = [name for name in batch.schema.names if name not in ("codes", "distances")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), _lists(codes, pa.int32()),
                                              _lists(distances, pa.int64())], [*kept, "codes", "distances"])
    return run


def _add_up(shape: tuple[int, int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members and componentwise sums of every entry in one batch of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size, width = shape
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), count * width, np.int64)
            codes = _matrix(batch.column("codes"), count, np.int32)
            members = np.zeros((count, size), np.int64)
            sums = np.zeros(shape, np.int64)
            for part in range(count):
                members[part] = np.bincount(codes[:, part], minlength=size)
                np.add.at(sums[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
            part, entry = np.nonzero(members)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(members[part, entry]),
                 _lists(sums[part, entry], pa.int64())], ["part", "entry", "members", "sums"])
    return run


def _move(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every used entry at the mean of its parts, rounded down; the others stay where they are."""
    width = books.shape[2]
    sums = assigned.select("vector", "codes").mapInArrow(
        _add_up(books.shape), "part int, entry int, members long, sums array<long>")
    means = sums.groupBy("part", "entry").agg(
        F.sum("members"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)])
    moved = books.copy()
    for part, entry, members, *total in means.collect():
        moved[part, entry] = [int(t) // members for t in total]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of part, entry and component.

    ``vectors`` has ``vec_id`` and ``embedding``; components become ``floor(scale * x)``. The codebooks start as
    the vectors with the smallest ids (fewer than ``entries`` if there are fewer vectors). The rows returned
    have ``vec_id``, the columns named in ``keep``, ``codes`` (one entry number a part) and ``error``, the
    squared distance between vector and code.

    Left out are vectors that are null, hold a null or non-finite component, have components so large
    that their error might not fit a long, or differ in length from the first one that can be cut into
    ``parts``. Repeated rows count as often as they occur; a null id comes first. Without any vector the result
    and the codebooks are empty. The codebooks, bounded by ``entries`` vectors, are all that the driver holds.
    """
    largest = F.lit(float(2**30)) / F.sqrt(F.size("embedding"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < largest))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = (vectors.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & good)
              .select("vec_id", *keep, whole.alias("vector")))
    first = usable.select("vec_id", "vector").orderBy("vec_id", "vector").first()
    if first is None:
        empty = usable.select("vec_id", *keep, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    usable = usable.where(F.size("vector") == len(first.vector))
    start = usable.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema)
    state, moved = usable, None
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(books, moved), f"{schema}, {STATE}"))
        before, books = books, _move(state, books)
        moved = (books != before).any(axis=2)
    coded = state.mapInArrow(_assign(books, moved), f"{schema}, {STATE}")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return coded.select("vec_id", *keep, "codes", error.alias("error")), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codes of two hex digits, with its error and that of all vectors of its label."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    label = F.coalesce(F.col("label").cast("string"), F.lit(""))
    coded = stored(coded.withColumns({"name": label, "named": F.col("label").isNotNull()}))
    totals = coded.groupBy("name", "named").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (join_groups(coded, totals, ["name", "named"], "members", coded.count())
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
