import random
import re

import numpy as np
import pyarrow as pa
import pytest

from killfeed.llm import packed, shingle_join


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc_id] = ({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
                        if words else set())
    group = {i: i for i in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), root(i)) for i in ids}


def made_up_corpus(seed, copies=60):
    """Texts made up for the test: edited copies of a few originals, odd ones and strangers."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one TWO"),
            (1005, "one two three four five"), (1006, "É é  x"), (1007, "é é  x")]
    for base in range(3):
        original = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        for copy in range(copies):
            text = list(original)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((base * 100 + copy, " ".join(text)))
    rows += [(2000 + i, " ".join(rng.choice(words) for _ in range(50))) for i in range(20)]
    return rows


@pytest.mark.parametrize("settings", [{}, {"often": 4, "block_items": 900, "part_bytes": 5000},
                                      {"often": 4, "part_bytes": 2000, "most_parts": 8}])
def test_groups_equal_brute_force(documents, settings):
    rows = made_up_corpus(7)
    found = shingle_join.jaccard_groups(documents(rows).repartition(5), **settings).collect()
    assert {tuple(r) for r in found} == brute_force(rows)


def test_random_small_sets(documents):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))) for i in range(150)]
    found = shingle_join.jaccard_groups(documents(rows)).collect()
    assert {tuple(r) for r in found} == brute_force(rows)


def test_empty_table_and_repeated_rows(documents):
    assert shingle_join.jaccard_groups(documents([])).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "z")]
    found = sorted(map(tuple, shingle_join.jaccard_groups(documents(rows)).collect()), key=str)
    assert found == [(5, 2, 5), (5, 2, 5), (9, 1, 9), (None, 2, 5)]


def test_shingle_of_every_slice_keeps_its_part_small():
    parts, often, slices, sets = 10_007, 64, 2000, 63
    relays, common = packed.relays_for(parts), np.uint64(123 << 40)
    sent = {}
    for sender in range(slices):
        owners = np.arange(sender * sets, (sender + 1) * sets)
        rows = shingle_join._pack(np.arange(sets), np.full(sets, common), np.zeros(sets, np.int8), owners,
                                  np.full(sets, 9), parts, often, relays, sender)
        for k in range(rows.num_rows):
            sent.setdefault(rows["part"][k].as_py(), []).append(rows.slice(k, 1))
    relay = shingle_join._relay_shingles(parts, often)
    arrived = pa.concat_tables([relay(pa.Table.from_batches(rows)) for rows in sent.values()])
    items = [len(notes) for notes in arrived["notes"].to_pylist()]
    own = [n for part, n in zip(arrived["part"].to_pylist(), items, strict=True) if part < parts]
    assert sum(own) <= relays
    assert sum(items) - sum(own) == slices * sets
