import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from killfeed.llm import sequence_packing, token_pieces


def expected_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_pieces.VOCABULARY))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_ids_equal_the_tokenizer_on_odd_texts():
    rng = random.Random(8)
    letters = list("ab Z9'sé漢 \n\t\r\x0b\x85\xa0 　!|<>") + ["<|endoftext|>", "👍🏽", "'re", "  "]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_pieces.VOCABULARY)
    for _ in range(400):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        assert token_pieces.document_ids(text, path, 2).tolist() == expected_ids(text)


def test_added_tokens_in_a_text_keep_their_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_pieces.VOCABULARY)
    for text in ("a<|endoftext|>b", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext|"):
        assert token_pieces.document_ids(text, path, 2).tolist() == expected_ids(text)
    assert token_pieces.document_ids("a<|endoftext|>b", path, 2).tolist() == [64, 50256, 65, 2]


def test_pieces_and_sequences(documents):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["word", "a", "long-winded", "é"]) for _ in range(rng.randrange(1500))))
            for i in range(150)] + [(500, None), (501, ""), (502, "x"), (502, "x"), (None, "y")]
    pieces = token_pieces.token_pieces(documents(rows))
    placed = sequence_packing.pack_pieces(pieces, bucket_rows=40).collect()
    ids = defaultdict(list)
    for r in sorted(placed, key=lambda r: r.piece):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length <= 1024
        ids[r.doc_id] += r.ids
    assert all(ids[i] == expected_ids(t) for i, t in rows if i not in (502, None))
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for content in sequences.values():
        at = 0
        for offset, length in sorted(content):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r.length for r in placed)
    assert len(sequences) <= total / 1024 * 1.05 + 1
    assert sequence_packing.pack_pieces(token_pieces.token_pieces(documents([]))).count() == 0


def test_pieces_need_no_other_columns_and_keep_theirs(spark):
    rows = [(i, 0, 1 + i * 37 % 1024, f"b{i}", None) for i in range(300)] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, bucket string, own string")
    placed = sequence_packing.pack_pieces(pieces, bucket_rows=1).collect()
    assert sorted((r.doc_id, r.length, r.bucket) for r in placed) == sorted((r[0], r[2], r[3]) for r in rows)
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(rows)


def test_most_large_pieces_follow_a_configuration(monkeypatch):
    rng = random.Random(9)
    counts = Counter(min(1024, int(rng.lognormvariate(5.9, 0.7)) + 1) for _ in range(20_000))
    planned = []
    monkeypatch.setattr(sequence_packing, "best_fit", lambda done, rest, room, fit=sequence_packing.best_fit:
                        planned.append(done) or fit(done, rest, room))
    plan = sequence_packing.plan_sequences(dict(counts))
    large = sum(c for n, c in counts.items() if 256 < n < 1024)
    assert sum(times * len(content) for times, content in planned[0] if content != (1024,)) > large / 2
    assert sum(times for times, _ in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_plans_place_every_piece():
    rng = random.Random(2)
    for _ in range(60):
        room = rng.choice([10, 64, 1024])
        counts = {rng.randint(1, room): rng.randint(1, 400) for _ in range(rng.randint(1, 60))}
        plan = sequence_packing.plan_sequences(counts, room)
        placed = Counter()
        for times, content in plan:
            assert times > 0 and sum(content) <= room
            for length in content:
                placed[length] += times
        assert placed == counts
