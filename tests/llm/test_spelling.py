"""Near words, forms and roots against comparing every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from killfeed.llm.spelling import near_words, spelling_forms, words_of


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes one word of the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = (n, len(near), form, counts.get(form))
    return {w: (*f, root_of(w, found)) for w, f in found.items()}


def root_of(word: str, found: dict[str, tuple]) -> str:
    while found[word][2]:
        word = found[word][2]
    return word


def made_up_words() -> Counter:
    """Few letters and short words, so that most have near ones; runs of equal letters among them."""
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(400)}
    chain = ["lantern", "lanterns", "lanternes", "lanternest", "lanternesty"]
    counts = Counter({w: rng.choice([1, 2, 3, 3, 5, 8, 20, 60]) for w in sorted(words)})
    counts.update({w: 3 * 2 ** i for i, w in enumerate(chain)})
    return counts + Counter({"aaaaa": 9, "aaaaaa": 40, "aaaaaaa": 4, "alone": 7, "rarely": 2})


def test_forms_equal_comparing_all_words(spark):
    counts = made_up_words()
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)]
    occurrences = spark.createDataFrame(rows, "word string, best int")
    expected = plain_forms({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    found = spelling_forms(occurrences).collect()
    assert len(found) == len(expected)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert expected["lantern"][4] == "lanternesty"


def test_near_words_of_a_run_of_equal_letters_count_once(spark):
    words = spark.createDataFrame([("aab", 1), ("ab", 1), ("aaab", 5), ("b", 2)], "word string, n long")
    found = {r.word: (r.n_near, r.best.word) for r in near_words(words).collect()}
    assert found == {"aab": (2, "aaab"), "ab": (2, "b"), "aaab": (1, "aab"), "b": (1, "ab")}


def test_words_of_texts(documents):
    docs = documents([(1, "L'Été, ÉTÉ naïve-Test2go 東京x"), (2, None), (3, ""), (None, "a×b")])
    found = [(r.doc_id, r.word) for r in words_of(docs).collect()]
    assert found == [(1, w) for w in ["l", "Été", "ÉtÉ", "naïve", "test", "go", "x"]] + [(None, "a×b")]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_forms(spark.createDataFrame([("single",)] * 3, "word string")).first().root == "single"
