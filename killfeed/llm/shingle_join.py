"""Exact Jaccard join of documents on word shingles, by skipping along set relations.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more; the result names each document's connected group. Every link between different texts is
honoured, though links are not listed one by one.

1. All shingles of all texts meet in Spark, packed by hash, and are counted. A shingle of one
   set only can link nothing, so what remains of a set is its shared shingles.
2. Each set orders its shingles from rare to frequent. Linked sets share a shingle among their
   first quarter, so sets that do not hang together by such shingles never meet.
3. Sets that hang together meet in blocks of bounded size, where an inverted index answers each
   set: lists are ordered by position and size and whole stretches of them are skipped.
   Once a set is answered, sets much like it derive their overlaps from its overlaps,
   touching only the lists of shingles in which the two differ. A block returns the links that
   span its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm import packed, texts
from killfeed.llm.components import connected_components
from killfeed.session import checkpoint_dir
from killfeed.sources.tables import read_table

WORD = texts.word_bytes(texts.SPACES)
FREQUENT = np.int32(2**31 - 1)
SET_SCHEMA = "node long, size int, tokens binary, first array<long>"


def shingles_of(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``length`` make one."""
    data = texts.LOWER[data]
    starts, _, first = texts.find_words(data, offsets, WORD)
    words = texts.word_hashes(data, starts, WORD)
    rolled = texts.rolling_hashes(words, length)
    out = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= length:
            out.append(np.unique(rolled[begin:end - length + 1]))
        elif end > begin:
            few = texts.rolling_hashes(words[begin:end], int(end - begin))
            out.append(texts.mix(few + np.uint64(end - begin)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    """One number per set, equal for equal sets."""
    total = texts.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(texts.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _describe(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts.slices(batch):
                sets = shingles_of(data, offsets, length)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())],
                    ["doc_id", "n_shingles", "node"])
    return run


def _pack(owner: np.ndarray, keys: np.ndarray, note: np.ndarray, owners: np.ndarray, sizes: np.ndarray,
          parts: int, often: int, relays: int = 1, sender: int = 0) -> pa.RecordBatch:
    """Pack distinct items by shingle.

    A shingle that ``often`` of the sets hold is frequent everywhere: its items go to
    random parts, already marked (note 2), and one item (note 1) tells the shingle's own part. So
    no part receives more than a few items a slice, or a relay, for one shingle.
    """
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    frequent = np.bincount(which[note == 0], minlength=len(first)) >= often
    frequent[which[note == 1]] = True
    marked = (note == 2) | (frequent[which] & (note == 0))
    plain, told, marked = np.flatnonzero((note == 0) & ~marked), first[frequent], np.flatnonzero(marked)
    items = np.concatenate([plain, told, marked])
    part = np.concatenate([packed.part_of(keys[plain], parts), packed.part_of(keys[told], parts),
                           parts + owners[owner[marked]] % parts])
    return packed.deal(packed.first_stop(part, relays, sender), owner[items], keys[items],
                       np.repeat(np.array([0, 1, 2], np.int8), [len(plain), len(told), len(marked)]),
                       owners, sizes, 7 if relays == 1 else 8)


def _send_shingles(length: int, parts: int, often: int, relays: int) -> Callable:
    """Pack the distinct sets of each slice of input by shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for batch in batches:
            for _, data, offsets in texts.slices(batch):
                sets = {set_key(s): s for s in shingles_of(data, offsets, length) if len(s)}
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()])
                keys = np.concatenate([*sets.values()])
                yield _pack(np.repeat(np.arange(len(sizes)), sizes), keys, np.zeros(len(keys), np.int8),
                            np.array(list(sets), np.int64), sizes, parts, often, relays, sender)
    return run


def _relay_shingles(parts: int, often: int) -> Callable[[pa.Table], pa.Table]:
    """Combine the items of many slices, equal sets included, before they go to their parts."""
    def run(rows: pa.Table) -> pa.Table:
        owner, size, keys, note = packed.gather(rows, np.int8)
        order = np.lexsort((note, keys, owner))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = np.any([x[order][1:] != x[order][:-1] for x in (owner, keys, note)], axis=0)
        order = order[fresh]
        owners, first, index = np.unique(owner[order], return_index=True, return_inverse=True)
        return pa.Table.from_batches([_pack(index, keys[order], note[order], owners, size[order][first],
                                            parts, often)])
    return run


def _count_shingles(parts: int, relays: int) -> Callable[[pa.Table], pa.Table]:
    """Keep the items of shared shingles, with the number of sets as note, packed by set."""
    def run(rows: pa.Table) -> pa.Table:
        owner, size, keys, note = packed.gather(rows, np.int8)
        counts = np.full(len(keys), FREQUENT, np.int32)
        if len(keys) and note[0] != 2:
            order = np.argsort(keys, kind="stable")
            fresh = np.ones(len(order), dtype=bool)
            same_key = keys[order][1:] == keys[order][:-1]
            fresh[1:] = ~(same_key & (owner[order][1:] == owner[order][:-1]) & (note[order][1:] == 0))
            order = order[fresh]
            sorted_keys = keys[order]
            begins = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
            length = np.diff(begins, append=len(order))
            told = np.maximum.reduceat(note[order], begins) > 0
            counts[order] = np.repeat(np.where(told, FREQUENT, length), length)
            keep = np.zeros(len(keys), dtype=bool)
            keep[order] = (np.repeat(length, length) > 1) | np.repeat(told, length)
            keep &= note == 0
            owner, size, keys, counts = owner[keep], size[keep], keys[keep], counts[keep]
        owners, first, index = np.unique(owner, return_index=True, return_inverse=True)
        stop = packed.first_stop(owner % parts, relays, rows.column("part")[0].as_py())
        return pa.Table.from_batches([packed.deal(stop, index, keys, counts, owners, size[first])])
    return run


def _order_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Each set's shared shingles from rare to frequent, and those among its first quarter."""
    def run(rows: pa.Table) -> pa.Table:
        owner, size, keys, counts = packed.gather(rows, np.int32)
        out: list[tuple] = []
        for begin, end in packed.runs(owner):
            tokens, at = np.unique(keys[begin:end], return_index=True)
            tokens = tokens[np.argsort(counts[begin:end][at], kind="stable")]
            n = int(size[begin])
            first = n - -(-percent * n // 100) + 1 - (n - len(tokens))
            if first > 0:
                out.append((int(owner[begin]), n, tokens.tobytes(), tokens[:first].view(np.int64)))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        return pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                    ["node", "size", "tokens", "first"])
    return run


def spanning_links(nodes: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray],
                   percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of one block exactly as all their links would.

    ``tokens`` holds each set's shared shingles in the common order from rare to frequent;
    its ``sizes - len(tokens)`` other shingles come before them.
    """
    order = np.argsort(sizes, kind="stable")
    nodes, sizes, tokens = nodes[order], sizes[order].astype(np.int64), [tokens[i] for i in order]
    count = len(nodes)
    lengths = np.array([len(t) for t in tokens])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    names, ids = np.unique(np.concatenate(tokens), return_inverse=True)
    sets = np.repeat(np.arange(count), lengths)
    position = np.arange(len(ids)) - bounds[sets] + (sizes - lengths)[sets]
    lists = np.sort(ids * count + sets)
    # Index of the first shingles: one list for each shingle, ordered by position.
    room = int(sizes.max()) + 1
    early = position <= sizes[sets] - -(-percent * sizes[sets] // 100)
    by_position = np.argsort(ids[early] * room + position[early], kind="stable")
    early_keys = (ids[early] * room + position[early])[by_position]
    early_sets = sets[early][by_position]

    def stretch(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - begin
        return np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())

    def overlaps(ids_of: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of these shingles each set holds; sets outside the size range are skipped."""
        begin = np.searchsorted(lists, ids_of * count + low)
        end = np.searchsorted(lists, ids_of * count + high)
        return np.bincount(lists[stretch(begin, end)] % count, minlength=count)

    parent = np.arange(count)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links: list[tuple[int, int]] = []

    def connect(x: int, shared: np.ndarray) -> np.ndarray:
        linked = np.flatnonzero((100 + percent) * shared >= percent * (sizes + sizes[x]))
        for y in linked:
            a, b = root(x), root(int(y))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(nodes[x]), int(nodes[y])))
        return linked

    done = np.zeros(count, dtype=bool)
    for x in range(count):
        if done[x]:
            continue
        done[x] = True
        own = ids[bounds[x]:bounds[x + 1]]
        first = own[early[bounds[x]:bounds[x + 1]]]
        furthest = min(room - 1, int(sizes[x] * (100 - percent) // percent))
        begin = np.searchsorted(early_keys, first * room)
        end = np.searchsorted(early_keys, first * room + furthest, "right")
        if not (early_sets[stretch(begin, end)] != x).any():
            continue
        shared = overlaps(own, 0, count)
        for y in connect(x, shared):
            if done[y]:
                continue
            done[y] = True
            other = ids[bounds[y]:bounds[y + 1]]
            low = int(np.searchsorted(sizes, -(-percent * sizes[y] // 100)))
            high = int(np.searchsorted(sizes, sizes[y] * 100 // percent, "right"))
            derived = (shared - overlaps(np.setdiff1d(own, other, True), low, high)
                       + overlaps(np.setdiff1d(other, own, True), low, high))
            derived[:low] = 0
            derived[high:] = 0
            connect(int(y), derived)
    return links


def _link_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        links = spanning_links(rows.column("node").to_numpy(), rows.column("size").to_numpy(),
                               [np.frombuffer(t, np.uint64) for t in rows.column("tokens").to_pylist()],
                               percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 5, percent: int = 75, part_bytes: int = 8 << 20,
                   often: int = 64, block_items: int = 1_000_000,
                   most_parts: int = packed.MOST_PARTS) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case; a set holds
    the distinct runs of ``length`` words, or the whole text if it has fewer. Two documents
    link when ``100 * intersection >= percent * union``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id in the group.

    Null, empty and white-space texts have no shingles and stay alone; repeated rows
    are returned as often as they come; other columns are ignored. Rows with a null
    id are kept and take their group's smallest id (null when alone). Sets are told apart by
    64-bit hashes. ``part_bytes`` bounds the text that one part of the shingle count stands for,
    ``often`` the items that one slice sends for one shingle, and ``block_items`` about the
    shingles that meet in one task; larger clusters are compared block by block. With more than
    ``most_parts`` parts, shingles reach them through relays.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = packed.parts_for(size, part_bytes)
    relays = packed.relays_for(parts, most_parts)
    described = (docs.mapInArrow(_describe(length), "doc_id long, n_shingles long, node long")
                 .checkpoint())
    shingles = docs.select("text").mapInArrow(_send_shingles(length, parts, often, relays), packed.SCHEMA)
    shared = (packed.relayed(shingles, _relay_shingles(parts, often), relays)
              .groupBy("part").applyInArrow(_count_shingles(parts, relays), packed.SCHEMA))
    shared = packed.relayed(shared, packed.relay_to_owners(parts, np.int32), relays)
    sets = shared.groupBy("part").applyInArrow(_order_sets(percent), SET_SCHEMA).checkpoint()

    holders = sets.select("node", F.explode("first").alias("token"))
    leaders = holders.groupBy("token").agg(F.min("node").alias("leader"),
                                           F.max("node").alias("last")).where("leader <> last")
    near = connected_components(holders.join(leaders, "token")
                                .select(F.col("node").alias("a"), F.col("leader").alias("b")))
    near = near.join(sets.select("node", "size"), "node")
    blocks = near.groupBy("component").agg(F.ceil(F.sum("size") / block_items).cast("int").alias("blocks"))
    groups = (sets.agg(F.sum("size")).first()[0] or 0) // block_items + 1
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (near.join(blocks, "component").withColumn("mine", mine)
              .select("*", meets.alias("other"))
              .select("node",
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
                      .otherwise(F.col("component")).alias("cluster"), "blocks",
                      F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
              .withColumn("single", F.col("blocks") == 1).drop("blocks"))
    links = (sets.select("node", "size", "tokens").join(placed, "node")
             .groupBy("single", "cluster", "i", "j")
             .applyInArrow(_link_block(percent), "a long, b long"))
    joined = connected_components(links)

    least = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    least = least.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups_least = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(groups_least, "component").select("node", "component_id")
    return (described.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return jaccard_groups(read_table(spark, tables_dir, "documents"))
