import hashlib
import random
import re

import pytest

from killfeed.llm import passages


def brute_force(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            least[key] = min(i, least.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - length + 1):
            if least[tuple(w[k:k + length])] < i:
                gone.update(range(k, k + length))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize(("length", "settings"), [(5, {"part_bytes": 20_000}), (50, {"part_bytes": 20_000}),
                                                  (5, {"part_bytes": 1000, "most_parts": 8})])
def test_removals_equal_brute_force(documents, length, settings):
    rng = random.Random(length)
    shared = [[rng.choice("xyzwé") + str(rng.randrange(40)) for _ in range(length + 12)] for _ in range(4)]
    rows = [(-3, None), (1, ""), (2, " \n "), (3, "short text")]
    for i in range(120):
        text = [f"n{rng.randrange(10**6)}" for _ in range(rng.randrange(70))]
        for passage in rng.sample(shared, rng.randrange(3)):
            begin = rng.randrange(13)
            text += passage[begin:begin + length + rng.randrange(-1, 12)]
        rows.append((rng.randrange(10, 90), rng.choice([" ", "\n", "\t "]).join(text)))
    found = passages.remove_repeated_passages(documents(rows).repartition(6), length=length,
                                              **settings).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, length)


def test_empty_table_and_null_id(documents):
    assert passages.remove_repeated_passages(documents([])).count() == 0
    text = " ".join(map(str, range(60)))
    found = passages.remove_repeated_passages(documents([(None, text), (4, text), (7, text)])).collect()
    assert {r.doc_id: r.n_removed for r in found} == {None: 0, 4: 0, 7: 60}
