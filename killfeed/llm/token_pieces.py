"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """Load a byte-level BPE vocabulary file once per process.

    In these vocabularies a token's id is also its merge rank. Added tokens are never merged from bytes;
    where a text holds the string of one, it becomes that token.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): number
             for token, number in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def document_ids(text: str | None, path: str, end_id: int) -> np.ndarray:
    """A document's token ids, then ``end_id``."""
    return np.array([*encoder(path).encode(text or "", allowed_special="all"), end_id], dtype="<u4")


def piece_bounds(length: int, room: int) -> list[tuple[int, int]]:
    """Cut ``length`` tokens into full pieces; what is left over comes first."""
    first = length % room or room
    return [(0, first), *((at, at + room) for at in range(first, length, room))]


def _cut(path: str, room: int, end_id: int, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, out = batch.slice(at, 256), []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                    ids = document_ids(text.as_py(), path, end_id)
                    out += [(doc_id, k, begin, end - begin, zlib.crc32(ids[begin:end].tobytes()),
                             ids[begin:end].astype(np.int32) if with_ids else None)
                            for k, (begin, end) in enumerate(piece_bounds(len(ids), room))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
    return run


def token_pieces(docs: DataFrame, vocabulary: str | None = None, room: int = 1024, end_id: int = 2,
                 with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of at most ``room`` tokens of every document.

    Only documents longer than ``room`` are cut; their first piece may be shorter. A null text is
    empty and still has its end token. ``vocabulary`` is a byte-level BPE file that every
    executor can open (default: ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``
    names). Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` (null
    unless ``with_ids``).
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _cut(path, room, end_id, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
