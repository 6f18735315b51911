import zlib
from collections import defaultdict

from killfeed.llm import sharding


def check(rows, found, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, load = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return load


def test_shards_are_balanced_and_keep_equal_texts(documents):
    rows = [(i, f"text {i % 700} " * (1 + i % 37)) for i in range(2500)] + [(9000, None), (9001, ""), (9001, "")]
    rows += [(10_000 + i, "a text that holds a third of all rows " * 8) for i in range(1300)]
    found = sharding.shard_documents(documents(rows)).collect()
    load = check(rows, found, 8)
    assert max(load.values()) < 1.03 * min(load.values())
    where = defaultdict(set)
    for r in found:
        where[r.text_crc32].add(r.shard)
    split = [c for c, s in where.items() if len(s) > 1]
    assert split in ([], [zlib.crc32(rows[-1][1].encode())])


def test_copies_below_half_a_shard_stay_together(documents):
    rows = [(i, f"text number {i} " * (1 + i % 9)) for i in range(3000)]
    rows += [(10_000 + 1000 * g + i, f"notice {g} " * 10) for g in range(6) for i in range(20 * (g + 1))]
    found = sharding.shard_documents(documents(rows)).collect()
    load = check(rows, found, 8)
    assert max(load.values()) < 1.03 * min(load.values())
    where = defaultdict(set)
    for r in found:
        where[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in where.values())


def test_small_and_empty_tables(documents):
    assert sharding.shard_documents(documents([])).count() == 0
    check([(1, "x")], sharding.shard_documents(documents([(1, "x")])).collect(), 8)
