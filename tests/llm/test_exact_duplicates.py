"""Groups of equal texts against a plain dictionary of texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from killfeed.llm.exact_duplicates import equal_text_groups

SCHEMA = "doc_id long, text string, members int, digit string"


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, texts that begin alike or end early, and texts that differ in their last byte."""
    rng = random.Random(5)
    long = "".join(rng.choice("abc ") for _ in range(1200))
    texts = [None, "", "", "a", "a\0", "a ", "A", "é", "é", long, long, long + "x", long + "y", long[:-1],
             long[:64], long[:64], long[:65], long[:72], long[:72], long[:584], "z" * 64, "z" * 64, "z" * 63]
    texts += [rng.choice(texts) for _ in range(200)] + ["the same notice"] * 300
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("share", [1000, 5])
def test_groups_equal_a_dictionary_of_texts(spark, share):
    rows = odd_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    expected = {(i, text, max(groups[text or ""]), len(groups[text or ""]), i == max(groups[text or ""]))
                for i, text in rows}
    found = equal_text_groups(docs, keep=("text",), first=8, widest=512, share=share).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "b", 0, ""), (1, "b", 0, ""), (None, "b", 0, ""), (None, "c", 0, ""),
                                  (None, "c", 0, ""), (None, "d", 0, "")], SCHEMA)
    found = equal_text_groups(docs, keep=("text",))
    kept = {(r.text, r.doc_id, r.keep_id, r.group_size) for r in found.where("kept").collect()}
    assert kept == {("b", 1, 1, 3), ("c", None, None, 2), ("d", None, None, 1)}
    assert found.where("kept").count() == 3
    assert found.count() == 6


def test_no_documents(spark):
    assert equal_text_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_is_that_of_the_whole_text(spark, tmp_path):
    from hashlib import sha256

    from killfeed.llm.exact_duplicates import exact_duplicates
    spark.createDataFrame([(3, "é" * 700, 0, ""), (4, None, 0, "")], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.text_sha256 for r in exact_duplicates(spark, str(tmp_path)).collect()}
    assert found == {3: sha256(("é" * 700).encode()).hexdigest(), 4: sha256(b"").hexdigest()}
