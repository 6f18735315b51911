import numpy as np

from killfeed.llm import vector_search


def brute_force(rows, every, k):
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in rows}
    out = []
    for q in whole:
        if q % every == 0:
            ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, place, i, -score) for place, (score, i) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 6) / 4).tolist()) for i in range(900)]
    rows += [(2000 + i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.5]) for i in range(60)]
    odd = [(5000, None), (5050, [None, 1.0, 0.0, 0.0, 0.0, 0.0]), (5100, [float("nan")] * 6), (5150, [float("inf")] * 6),
           (5200, []), (None, [1.0] * 6), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    for block in (8192, 200):
        found = vector_search.top_inner_products(df, df.where("vec_id % 50 = 0"), block=block)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, 50, 5)


def test_stops_early_on_steep_lists():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.pareto(0.4, (5000, 3)).clip(0, 1e6))
    ids = np.arange(5000)
    found = vector_search.threshold_search(vectors[:20], ids[:20], vectors, ids, 5)
    for q in range(20):
        scores = vectors @ vectors[q]
        scores[q] = -1
        assert [i for a, i, _ in found if a == q] == np.lexsort((ids, -scores))[:5].tolist()


def test_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_inner_products(df, df.where("vec_id = 0")).collect()] == [
        (0, 1, 3, 256 * 512)]
    assert vector_search.top_inner_products(df.limit(0), df.limit(0)).count() == 0
