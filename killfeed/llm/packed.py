"""Shuffling many small (owner, key) items as packed binary rows.

A text yields one key per word. As Spark rows they would cost some forty bytes each; packed
per target part they cost about nine. Spark still partitions and shuffles the
work: one row holds the items that one slice of input sends to one part. Of each 64-bit key
the low 56 bits travel; the part says most of the rest.

The more parts there are, the fewer items a slice has for each. Beyond ``MOST_PARTS`` rows
therefore travel in two steps: a slice packs its items for groups of neighbouring parts, and
relays, each serving one group for some of the input tasks, combine them and pack them again
by part. Groups, and relays of a group, number about the square root of the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "part long, owners binary, counts binary, sizes binary, keys binary, notes binary"
ARROW_SCHEMA = pa.schema([("part", pa.int64()), ("owners", pa.binary()), ("counts", pa.binary()),
                          ("sizes", pa.binary()), ("keys", pa.binary()), ("notes", pa.binary())])

KEY_BITS = np.uint64((1 << 56) - 1)
MOST_PARTS = 4096


def parts_for(size: int, part_bytes: int) -> int:
    """A prime number of parts of about ``part_bytes``: ids with a common step still fill them all."""
    parts = max(8, size // part_bytes + 1)
    while any(parts % k == 0 for k in range(2, isqrt(parts) + 1)):
        parts += 1
    return parts


def relays_for(parts: int, most_parts: int = MOST_PARTS) -> int:
    """How many relays serve each group of parts; 1 when rows go straight to their parts."""
    return 1 if parts <= most_parts else isqrt(parts - 1) + 1


def first_stop(part: np.ndarray, relays: int, sender: int) -> np.ndarray:
    """Where items for these parts go first: to one relay of each group, or to the part itself."""
    return part // relays * relays + sender % relays


def relayed(rows: DataFrame, relay: Callable[[pa.Table], pa.Table], relays: int) -> DataFrame:
    """The rows as they arrive at their parts."""
    return rows if relays == 1 else rows.groupBy("part").applyInArrow(relay, SCHEMA)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part where all items of a key meet."""
    return (keys >> np.uint64(40)).astype(np.int64) % parts


def deal(parts: np.ndarray, item_owner: np.ndarray, keys: np.ndarray, notes: np.ndarray,
         owners: np.ndarray, sizes: np.ndarray, key_bytes: int = 7) -> pa.RecordBatch:
    """Pack items by part. ``item_owner`` indexes ``owners`` and ``sizes``.

    Relays need all 8 ``key_bytes`` to tell the part of a key.
    """
    order = np.argsort(parts, kind="stable")
    parts, item_owner, keys, notes = parts[order], item_owner[order], keys[order], notes[order]
    cuts = np.flatnonzero(np.diff(parts)) + 1
    rows = []
    for begin, end in zip([0, *cuts], [*cuts, len(parts)], strict=True):
        if begin == end:
            continue
        own = item_owner[begin:end]
        runs = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
        rows.append((int(parts[begin]), owners[own[runs]].tobytes(),
                     np.diff(runs, append=end - begin).astype(np.int32).tobytes(),
                     sizes[own[runs]].astype(np.int32).tobytes(),
                     np.ascontiguousarray(keys[begin:end]).view(np.uint8).reshape(-1, 8)[:, :key_bytes].tobytes(),
                     notes[begin:end].tobytes()))
    columns = list(zip(*rows, strict=True)) or [[]] * len(ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, ARROW_SCHEMA, strict=True)],
        schema=ARROW_SCHEMA)


def gather(rows: pa.Table, note_type: type) -> tuple[np.ndarray, ...]:
    """All items of one part: owner, owner's size, key and note of each, ordered by owner."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=kind)

    owners, counts = joined("owners", np.int64), joined("counts", np.int32)
    owner, size = np.repeat(owners, counts), np.repeat(joined("sizes", np.int32), counts)
    keys = np.zeros((len(owner), 8), np.uint8)
    if len(owner):
        sent = joined("keys", np.uint8).reshape(len(owner), -1)
        keys[:, :sent.shape[1]] = sent
    order = np.argsort(owner, kind="stable")
    return (owner[order], size[order], keys.view(np.uint64).ravel()[order],
            joined("notes", note_type)[order])


def relay_to_owners(parts: int, note_type: type) -> Callable[[pa.Table], pa.Table]:
    """Relay for items that go to the part of their owner."""
    def run(rows: pa.Table) -> pa.Table:
        owner, size, keys, notes = gather(rows, note_type)
        owners, first, index = np.unique(owner, return_index=True, return_inverse=True)
        return pa.Table.from_batches([deal(owner % parts, index, keys, notes, owners, size[first])])
    return run


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal neighbours."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts], [*cuts, len(values)], strict=True) if len(values) else iter(())
