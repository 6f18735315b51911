import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    """Documents, labels and the benchmark are made up for the test."""
    rng = random.Random(3)
    words = ["quiet", "house", "river", "stone", "letter", "garden", "winter", "music", "paper", "light"]

    def prose(n):
        return "\n".join(" ".join(rng.choice(words) + str(rng.randrange(30)) * rng.randrange(2) for _ in range(12)) + "."
                         for _ in range(n))

    item = prose(3)
    texts = {i: prose(6) if i % 4 else "\n".join("## || $$ !! ## A!!" for _ in range(6)) for i in range(1, 121)}
    texts[201] = texts[5] + " end."
    texts[202] = prose(2) + "\n" + item + "\n" + prose(2)
    texts[203] = prose(4) + "\nwrite to bo.li@mail.example.com today."
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(1, 121)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    good = {i for i in texts if i > 120 or i % 4}
    assert kept == [good, good - {201}, good - {201, 202}, good - {201, 202}]
    assert "bo.li" not in docs.where("doc_id = 203").first().text
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept[-1]


def test_repeated_ids_and_empty_documents(spark, documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "other words"), (None, "x"), (None, "y")]
    kept = corpus_pipeline.keep_distinct(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 2]
    assert corpus_pipeline.keep_distinct(spark, documents([]), "").count() == 0


def test_one_id_with_different_texts_loses_none(spark, documents):
    a, b, c = "a b c d e f", "some other words stand in here", "a third text that is like no other"
    rows = [(3, a), (7, a), (7, b), (9, b), (7, b), (7, c), (None, a)]
    kept = corpus_pipeline.keep_distinct(spark, documents(rows), "").collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, a), (3, a), (7, c), (7, b)]


def test_odd_tables_pass_every_stage(spark, documents, tmp_path):
    """Null and repeated rows, columns named like those that stages add, and a table without rows."""
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, "write to bo.li@mail.example.com"), (2, None), (2, None), (3, ""), (None, "x"), (4, "a b c d e f")]
    extra = ["7 as score", "8 as N_private", "9 as component_id", "10 as words", "11 as similarity", "12 as piece"]
    odd = documents(rows).selectExpr("*", *extra)
    for docs, ids in ((odd, [None, 1, 2, 3, 4]), (odd.where("false"), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).checkpoint()
            assert docs.columns == odd.columns
        kept = docs.collect()
        assert sorted((r.doc_id for r in kept), key=lambda i: i or 0) == ids
        assert all(tuple(r)[5:] == (7, 8, 9, 10, 11, 12) for r in kept)
        packed = corpus_pipeline.pack(spark, docs, folder).collect()
        assert len(packed) == len(ids)
