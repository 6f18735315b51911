"""Packing of document pieces into few training sequences, by linear grouping and best fit.

Spark counts the pieces of every length; a sequence of 1,024 tokens knows at most 1,024 lengths, so
the plan has a bounded input at any scale. Large lengths are sorted into groups of equal
cardinality and rounded up to the largest of their group. For these few sizes, column generation
finds the mix of configurations that needs the fewest sequences. The actual lengths then
take the places of the rounded ones, and best fit puts the small and leftover pieces into the
gaps. Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from killfeed.llm.token_pieces import token_pieces
from killfeed.session import checkpoint_dir
from killfeed.sources.tables import read_table

#: So many sequences, all filled with pieces of these lengths in this order.
Bundle = tuple[int, tuple[int, ...]]


def equal_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """Lengths from large to small in groups of about equal cardinality, each under its largest."""
    each = max(1, -(-sum(counts.values()) // groups))
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if room == 0:
                if out and out[-1][0] == length:
                    room = left
                else:
                    out.append((length, []))
                    room = each
            taken = min(left, room)
            out[-1][1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """How many of each size to put into one sequence for the highest total worth."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(int(sizes.min()), room + 1):
        fits = sizes <= space
        options = np.where(fits, value[np.where(fits, space - sizes, 0)] + worth, -1.0)
        pick = int(options.argmax())
        value[space], last[space] = value[space - 1], -2
        if options[pick] > value[space - 1] + 1e-12:
            value[space], last[space] = options[pick], pick
    taken, space = np.zeros(len(sizes)), room
    while space > 0 and last[space] != -1:
        if last[space] == -2:
            space -= 1
        else:
            taken[last[space]] += 1
            space -= int(sizes[last[space]])
    return taken


def configurations(sizes: np.ndarray, counts: np.ndarray, room: int,
                   max_columns: int = 2000) -> list[tuple[int, np.ndarray]]:
    """Configurations and how often to use each, rounded down, by column generation."""
    base = np.diag(room // sizes).astype(float)
    for _ in range(max_columns):
        worth = np.linalg.solve(base.T, np.ones(len(sizes)))
        column = best_configuration(sizes, worth, room)
        if column @ worth <= 1 + 1e-7:
            break
        use, change = np.linalg.solve(base, counts), np.linalg.solve(base, column)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        base[:, int(ratio.argmin())] = column
    use = np.linalg.solve(base, counts)
    return [(int(times + 1e-6), base[:, k].astype(int)) for k, times in enumerate(use) if times + 1e-6 >= 1]


def best_fit(bundles: list[Bundle], counts: dict[int, int], room: int) -> list[Bundle]:
    """Put pieces, longest first, into the fullest sequences that still take them."""
    open_by_gap: dict[int, Counter] = defaultdict(Counter)
    for times, content in bundles:
        open_by_gap[room - sum(content)][content] += times
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for gap in sorted(g for g in open_by_gap if g >= length):
            fit = gap // length
            for content, times in sorted(open_by_gap[gap].items()):
                if not left:
                    break
                whole = min(times, left // fit)
                moves = [(whole, fit)] if whole else []
                if whole < times and left % fit and left // fit == whole:
                    moves.append((1, left % fit))
                for number, more in moves:
                    open_by_gap[gap][content] -= number
                    open_by_gap[gap - more * length][content + (length,) * more] += number
                    left -= number * more
                open_by_gap[gap] += Counter()
        fit = room // length
        for number, more in ((left // fit, fit), (int(left % fit > 0), left % fit)):
            if number:
                open_by_gap[room - more * length][(length,) * more] += number
    return [(times, content) for gap in sorted(open_by_gap)
            for content, times in sorted(open_by_gap[gap].items()) if times > 0]


def plan_sequences(counts: dict[int, int], room: int = 1024, groups: int = 96,
                   small: int = 4, slack: int = 8, fill: float = 0.7) -> list[Bundle]:
    """Pack ``counts[length]`` pieces of each length into few sequences of ``room`` tokens.

    Pieces longer than ``room / small`` are large and planned by configuration; full ones need none.
    Configurations may leave gaps of up to ``fill`` of all small pieces' tokens, which then fill them. Beyond that, one that the actual
    lengths leave more than ``slack`` tokens of unused is given up, and its pieces go to best fit.
    """
    done: list[Bundle] = [(counts[room], (room,))] if counts.get(room) else []
    large = {n: c for n, c in counts.items() if room // small < n < room and c}
    rest = Counter({n: c for n, c in counts.items() if n <= room // small and c})
    fillable = fill * sum(n * c for n, c in rest.items())
    grouped = equal_groups(large, groups)
    if grouped:
        sizes = np.array([size for size, _ in grouped])
        number = np.array([sum(c for _, c in members) for _, members in grouped], float)
        for times, taken in configurations(sizes, number, room):
            places = [g for g in np.flatnonzero(taken) for _ in range(taken[g])]
            while times:
                content, step = [], times
                wanted = Counter(places)
                for g in wanted:
                    members = grouped[g][1]
                    while members and not members[0][1]:
                        members.pop(0)
                    if members:
                        step = min(step, max(1, members[0][1] // wanted[g]))
                for g in places:
                    members = grouped[g][1]
                    while members and members[0][1] < step:
                        if not members[0][1]:
                            members.pop(0)
                        else:
                            break
                    if members and members[0][1] >= step:
                        members[0][1] -= step
                        content.append(members[0][0])
                gap = room - sum(content)
                if gap <= slack or gap * step <= fillable:
                    fillable -= gap * step
                    done.append((step, tuple(sorted(content, reverse=True))))
                else:
                    for length in content:
                        rest[length] += step
                times -= step
        for _, members in grouped:
            for length, count in members:
                rest[length] += count
    return best_fit(done, {n: c for n, c in rest.items() if c}, room)


def _places(plan: list[Bundle]) -> tuple[np.ndarray, ...]:
    """For each length, runs of piece numbers with their first sequence and offset, as sorted arrays."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, content in plan:
        offset = 0
        for length in content:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0] << 44 | table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def _place(plan: list[Bundle]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys, begin, sequence, offset = _places(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(batch.schema.get_field_index("number")).to_numpy()
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            at = np.searchsorted(keys, length << 44 | number, "right") - 1
            kept = [k for k, name in enumerate(batch.schema.names) if name != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(sequence[at] + number - begin[at]),
                 pa.array(offset[at])],
                [*(batch.schema.names[k] for k in kept), "sequence_id", "offset"])
    return run


def pack_pieces(pieces: DataFrame, room: int = 1024, bucket_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, any others).

    Pieces fill each sequence without gaps from 0 and never exceed ``room`` tokens. Every row is
    placed, repeated ones too. ``bucket_rows`` is about how many rows one task numbers, so a
    length that many pieces share is numbered in many tasks. The driver receives one count per length.
    """
    checkpoint_dir(pieces.sparkSession)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = F.element_at(F.array(*[F.lit(counts.get(n, 0) // bucket_rows + 1) for n in range(1, room + 1)]),
                           F.col("row.length").cast("int"))
    own = Window.partitionBy("length", "bucket")
    ties = [F.col(f"row.{c}") for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    bucketed = (pieces.select(F.struct(*pieces.columns).alias("row"))
                .withColumns({"length": F.col("row.length"),
                              "bucket": F.pmod(F.xxhash64("row.doc_id", "row.piece"), buckets)}))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier")))
    numbered = (bucketed.withColumn("own", F.row_number().over(own.orderBy(*ties)) - 1).join(starts, ["length", "bucket"])
                .select("row.*", (F.col("earlier") + F.col("own")).alias("number")))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return numbered.mapInArrow(_place(plan_sequences(counts, room)), schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 tokens."""
    checkpoint_dir(spark)
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), with_ids=False).drop("ids")
    return pack_pieces(pieces.checkpoint())
