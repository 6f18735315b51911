"""Removal of long passages that an earlier document already holds.

Every window of 50 consecutive words gets a Rabin-Karp hash. All windows of all texts meet in
Spark by hash, where the smallest document id of each is found; a window that also starts in a
document with a smaller id is repeated. Overlapping repeated windows merge into maximal
intervals, whose words go.

A slice of input sends each hash once, for its smallest document: that its other documents
repeat the window is known already. On large inputs relays combine slices in the same way. So a
passage that a third of all documents share puts one item a slice, or a relay, into its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm import packed, texts
from killfeed.sources.tables import read_table

WORD = texts.word_bytes(texts.SPACES)
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that starts at each word, and each text's first word."""
    starts, _, first = texts.find_words(data, offsets, WORD)
    return texts.rolling_hashes(texts.word_hashes(data, starts, WORD), length), first


def _pack(owner: np.ndarray, keys: np.ndarray, known: np.ndarray, owners: np.ndarray,
          parts: int, relays: int = 1, sender: int = 0) -> pa.RecordBatch:
    """Pack each window once by hash, for its smallest document.

    That its other documents repeat it is ``known`` from then on; those items go to their document.
    ``owner`` indexes the ascending ``owners``.
    """
    still_open = np.flatnonzero(known == 0)
    by_owner = still_open[np.argsort(owner[still_open], kind="stable")]
    order = by_owner[np.argsort(keys[by_owner], kind="stable")]
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = keys[order][1:] != keys[order][:-1]
    least = owner[order][begins][np.cumsum(begins) - 1]
    sent = order[begins]
    repeats = np.concatenate([order[owner[order] > least], np.flatnonzero(known)])
    part = np.concatenate([packed.part_of(keys[sent], parts), parts + owners[owner[repeats]] % parts])
    items = np.concatenate([sent, repeats])
    return packed.deal(packed.first_stop(part, relays, sender), owner[items], keys[items],
                       np.repeat(np.array([0, 1], np.int8), [len(sent), len(repeats)]),
                       owners, np.zeros(len(owners)), 7 if relays == 1 else 8)


def _send_windows(length: int, parts: int,
                  relays: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the windows of each slice of input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for batch in batches:
            for rows, data, offsets in texts.slices(batch):
                rolled, first = _windows(data, offsets, length)
                count = np.maximum(np.diff(first) - length + 1, 0)
                if not count.any():
                    continue
                ids = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                owners = np.unique(ids)
                text = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(text)) - (np.cumsum(count) - count)[text] + first[:-1][text]
                yield _pack(np.searchsorted(owners, ids)[text], rolled[at], np.zeros(len(at), np.int8),
                            owners, parts, relays, sender)
    return run


def _relay_windows(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Combine the windows of many slices before they go to their parts."""
    def run(rows: pa.Table) -> pa.Table:
        owner, _, keys, known = packed.gather(rows, np.int8)
        owners, index = np.unique(owner, return_inverse=True)
        return pa.Table.from_batches([_pack(index, keys, known, owners, parts)])
    return run


def _find_repeats(parts: int, relays: int) -> Callable[[pa.Table], pa.Table]:
    """Of one part's windows, those that a smaller document holds, packed by document."""
    def run(rows: pa.Table) -> pa.Table:
        owner, size, keys, note = packed.gather(rows, np.int8)
        part = rows.column("part")[0].as_py()
        if len(keys) and part < parts:
            order = np.argsort(keys, kind="stable")
            begins = np.concatenate([[True], np.diff(keys[order]) != 0])
            repeated = order[owner[order] > owner[order][begins][np.cumsum(begins) - 1]]
            owner, size, keys, note = owner[repeated], size[repeated], keys[repeated], note[repeated]
        owners, index = np.unique(owner, return_inverse=True)
        return pa.Table.from_batches([packed.deal(packed.first_stop(owner % parts, relays, part), index,
                                                  keys, note, owners, np.zeros(len(owners)))])
    return run


def kept_words(text: bytes, repeated: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the kept words joined by single spaces.

    ``repeated`` lists the first words of repeated windows.
    """
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + length, -1)
    covered = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]])
    edges = np.flatnonzero(np.diff(covered))
    kept, at = [], 0
    for begin, end in edges.reshape(-1, 2):
        kept += words[at:begin]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def _cut(length: int, with_text: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, removals: pa.Table) -> pa.Table:
        owner, _, keys, _ = packed.gather(removals, np.int8)
        out: list[tuple] = []
        for batch in docs.select(["doc_id", "text"]).combine_chunks().to_batches():
            for rows, data, offsets in texts.slices(batch):
                rolled, first = _windows(data, offsets, length)
                for k, doc_id in enumerate(rows.column(0).to_pylist()):
                    starts = np.zeros(0, np.int64)
                    if doc_id is not None:
                        begin, end = np.searchsorted(owner, [doc_id, doc_id + 1])
                        if end > begin:
                            own = rolled[first[k]:max(first[k], first[k + 1] - length + 1)]
                            starts = np.flatnonzero(np.isin(own & packed.KEY_BITS, keys[begin:end]))
                    total, gone, kept = kept_words(data[offsets[k]:offsets[k + 1]].tobytes(), starts, length)
                    out.append((doc_id, total, gone, kept.decode() if with_text else None,
                                hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             length: int = 50, with_text: bool = True,
                             part_bytes: int = 16 << 20,
                             most_parts: int = packed.MOST_PARTS) -> DataFrame:
    """Remove every word of a ``length``-word window that a document with a smaller id also holds.

    Words are runs of bytes other than ASCII white space, compared unchanged. Windows are judged
    on the input, not on what earlier removals leave, so the smallest document keeps the passage.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by single
    spaces; null unless ``with_text``) and ``kept_sha256``, the digest of that text.

    Null, empty and short texts lose nothing. Rows that repeat an id are judged as parts of one
    document and returned as often as they come. A row with a null id takes no part:
    it loses nothing and removes nothing. Other columns are ignored. Windows are
    compared by 64-bit hash. ``part_bytes`` is the text that one task of the comparison stands for;
    with more than ``most_parts`` such tasks, windows reach them through relays.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = packed.parts_for(size, part_bytes)
    relays = packed.relays_for(parts, most_parts)
    windows = docs.where("doc_id is not null").mapInArrow(_send_windows(length, parts, relays), packed.SCHEMA)
    removals = (packed.relayed(windows, _relay_windows(parts), relays)
                .groupBy("part").applyInArrow(_find_repeats(parts, relays), packed.SCHEMA))
    removals = packed.relayed(removals, packed.relay_to_owners(parts, np.int8), relays)
    home = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(parts)))
    homed = docs.withColumn("part", home.otherwise(F.pmod("doc_id", F.lit(parts))).cast("long"))
    return homed.groupBy("part").cogroup(removals.groupBy("part")).applyInArrow(
        _cut(length, with_text), RESULT)


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)
    return cut.drop("kept_text")
