import random
from collections import Counter

from killfeed.llm import decontamination


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_finds_planted_items_and_leaves_clean_texts(spark, documents):
    """Items and documents are made up; some documents hold an item, whole or with one word changed."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    items = [(k, [rng.choice(words) for _ in range(rng.randint(28, 60))]) for k in range(30)]
    rows, expected = [(900, None), (901, ""), (902, "w1 w2"), (903, " ".join(items[0][1][:12]))], set()
    for i in range(200):
        text = [rng.choice(words) for _ in range(rng.randint(0, 150))]
        if i % 4 == 0:
            item, content = rng.choice(items)
            content = list(content)
            if i % 8 == 0:
                content[rng.choice([2, -3])] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = content
            expected.add((i, item))
        rows.append((i, rng.choice([" ", "\n"]).join(text).upper()))
    rows.append(rows[4])
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(77, None), (78, "w1 w2"), (0, " ".join(items[0][1]))],
                                      "item_id long, text string")
    found = decontamination.find_leaks(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    texts = dict(rows)
    for r in found:
        part = texts[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
        a, b = shingles(part), shingles(dict(items)[r.item_id])
        assert abs(r.similarity - (a & b).total() / (a | b).total()) < 1e-9


def test_finds_every_item_down_to_the_limit(spark, documents):
    """Made-up items are cut at the ends, changed or spread inside documents, so that similarities lie around the limit."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = {k: [rng.choice(words) for _ in range(rng.randint(20, 60))] for k in range(60)}
    texts, expected, near = {}, {}, 0
    for i in range(1500):
        item = rng.choice(list(items))
        part = items[item][rng.randint(0, 4):len(items[item]) - rng.randint(0, 4)]
        if i % 3 == 0:
            at = rng.randrange(len(part))
            part[at:at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1)
        texts[i] = [*rng.choices(words, k=rng.randint(0, 40)), *part, *rng.choices(words, k=rng.randint(0, 40))]
        n, wanted = len(items[item]), shingles(items[item])
        windows = [shingles(texts[i][at:at + n]) for at in range(max(1, len(texts[i]) - n + 1))]
        best = max((w & wanted).total() / (w | wanted).total() for w in windows)
        if best >= 0.75:
            expected[i, item] = round(best, 9)
            near += best < 0.9
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    docs = documents([(i, " ".join(t)) for i, t in texts.items()])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert near > 300 and {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    by_print = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark, aligned=False).collect()}
    missed = expected.keys() - by_print
    assert by_print <= expected.keys() and len(missed) <= 0.05 * len(expected)
    assert sum(expected[pair] < 0.9 for pair in missed) <= 0.1 * near


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(documents([]), none).count() == 0
    assert decontamination.find_leaks(documents([(1, "a b c d e f")]), none).count() == 0
