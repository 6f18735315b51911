"""Codes and codebooks against plain Lloyd's rounds that rescan every entry."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from killfeed.llm.vector_codes import compress_vectors, embedding_codes, nearest, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(own, entry, strict=True)), e)
                        for e, entry in enumerate(books[p])) for p, own in enumerate(v)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                members = [cut[i][p] for i in cut if found[i][p][1] == e]
                if members:
                    books[p][e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in assign().items()}, books


def made_up_vectors(count=300, length=12):
    """Rounded components, so that distances tie; some vectors repeat."""
    rng = random.Random(3)
    vectors = [(i * 13 % 997, [rng.randint(-6, 6) / 16 for _ in range(length)]) for i in range(count)]
    return vectors + [(1000 + i, v) for i, v in vectors[:40]]


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 16, 3), (3, 400, 1), (12, 5, 2)])
def test_codes_equal_full_rescans(spark, parts, entries, rounds):
    vectors = made_up_vectors()
    table = spark.createDataFrame([(i, v, 0, "") for i, v in vectors], SCHEMA)
    coded, books = compress_vectors(table, parts, entries, rounds)
    expected, expected_books = plain_codes(vectors, parts, entries, rounds, 256)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_only_moved_entries_are_compared_when_the_own_one_stayed():
    rng = np.random.default_rng(1)
    parts = rng.integers(-9, 9, (500, 3))
    entries = rng.integers(-9, 9, (20, 3))
    index, distance = nearest(parts, entries)
    later, moved = entries.copy(), np.zeros(20, bool)
    moved[[2, 7, 11]] = True
    later[moved] += rng.integers(-2, 3, (3, 3))
    for found, full in zip(reassign(parts, later, moved, index, distance), nearest(parts, later), strict=True):
        assert (found == full).all()
    # A part whose entry stayed trusts its stored distance, here a made-up one that nothing can beat.
    trusted = reassign(parts, later, moved, index, np.full(500, -1))
    assert (trusted[0][~moved[index]] == index[~moved[index]]).all()


def test_large_values_are_exact():
    parts = np.array([[2**28, -(2**28)], [5, 7]])
    index, distance = nearest(parts, np.array([[-(2**28), 2**28 - 1], [5, 6]]))
    assert index.tolist() == [1, 1]
    assert distance.tolist() == [(2**28 - 5) ** 2 + (2**28 + 6) ** 2, 1]


def test_unusable_vectors_take_no_part(spark, tmp_path):
    good = [(i, [i / 7 - 1] * 16) for i in range(9)]
    bad = [(20, None), (21, [None] + [0.0] * 15), (22, [float("nan")] * 16), (23, [float("inf")] * 16), (24, []),
           (25, [0.5] * 32), (26, [0.5] * 3)]
    labels = [None, 1, 1, 2, None, 2, 2, 3, 1]
    table = spark.createDataFrame([(i, v, labels[i] if i < 9 else 1, "") for i, v in good + bad], SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    expected, books = plain_codes([(i, [float(np.float32(x)) for x in v]) for i, v in good], 16, 64, 2, 256)
    assert set(found) == set(expected)
    digest = sha256(",".join(str(c) for part in books for entry in part for c in entry).encode()).hexdigest()
    for i, (codes, error) in expected.items():
        assert (found[i].code, found[i].error) == ("".join(f"{c:02x}" for c in codes), error)
        assert found[i].label_error == sum(expected[j][1] for j in expected if labels[j] == labels[i])
        assert found[i].codebooks_sha256 == digest


def test_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 0, "")], SCHEMA))
    assert coded.count() == 0
    assert books.size == 0
