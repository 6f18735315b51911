import random
import zlib

import numpy as np
import pytest

from killfeed.llm import line_quality


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    good, switch = rng.normal(size=9), rng.normal(size=(2, 2))
    first = np.array([0, 4, 4, 5, 9])
    found, pairs = line_quality.marginals(good, switch, first)
    expected, transitions = np.zeros(9), np.zeros((2, 2))
    for begin, end in zip(first[:-1], first[1:]):
        weights = {}
        for code in range(2 ** (end - begin)):
            y = [(code >> k) & 1 for k in range(end - begin)]
            weights[tuple(y)] = np.exp(sum(good[begin + k] * v for k, v in enumerate(y))
                                       + sum(switch[a, b] for a, b in zip(y, y[1:])))
        total = sum(weights.values())
        for y, weight in weights.items():
            for k, v in enumerate(y[:end - begin]):
                expected[begin + k] += v * weight / total
            for a, b in zip(y, y[1:]):
                transitions[a, b] += weight / total
    assert found == pytest.approx(expected)
    assert pairs == pytest.approx(transitions)


def test_held_out_accuracy_and_odd_rows(spark, documents):
    """Learns made-up prose against made-up junk, with every kind of odd row in the table."""
    rng = random.Random(1)

    def prose():
        return "\n".join(" ".join(rng.choice(["the", "house", "was", "old", "and", "quiet"])
                                  for _ in range(12)).capitalize() + "." for _ in range(rng.randint(1, 6)))

    def junk():
        return "\n".join("| ".join(rng.choice(["A!!", "$$", "x9", "##"]) for _ in range(9)) for _ in range(4))

    rows = [(i, prose() if i % 3 else junk()) for i in range(300)]
    docs = documents(rows + [(900, None), (901, ""), (902, "\n\n"), (None, "x"), (5, rows[5][1])])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(900, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = line_quality.train(docs, labels)
    scored = line_quality.score_documents(docs, model)
    assert scored.columns == [*docs.columns, "score"] and scored.count() == 305
    held = scored.where(line_quality.held_out() & (scored.doc_id < 300)).collect()
    assert held and all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert line_quality.score_documents(documents([]), model).count() == 0


def test_nothing_to_learn_from(spark, documents):
    """Without labelled documents no text is favoured; labels that all agree still give a model."""
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents([(3, "A quiet house."), (4, None), (5, "")])
    for rows, labels in ((documents([]), none), (docs, none)):
        model = line_quality.train(rows, labels)
        assert {r.score for r in line_quality.score_documents(docs, model).collect()} == {0.5}
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 3 != 1]
    same = spark.createDataFrame([(i, 1, 0) for i in ids], "doc_id long, quality int, toxic int")
    model = line_quality.train(documents([(i, f"The house {i} was quiet.") for i in ids] + [(99, "")]), same)
    assert all(r.score > 0.5 for r in line_quality.score_documents(documents([(1, "The house was old.")]), model).collect())
