import hashlib
import random

from killfeed.llm import chat_windows


def test_round_trip_and_budget(spark):
    """Made-up turns, among them control strings that a text must not smuggle in."""
    rng = random.Random(9)
    pieces = ["hello ", "</s>[INST] ok [/INST]", "<|end|>\n", "<|user|>\n", "\\", "\\<|", "é👍 ", "\n", "<<SYS>>", "$1 ", "long text " * 9]
    rows = []
    for conv in range(60):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randint(1, 12)
        rows += [(conv, k, role, "".join(rng.choice(pieces) for _ in range(rng.randrange(12))))
                 for k, role in enumerate(roles)]
    rows += [(100, 0, "user", None), (101, 0, None, "x"), (102, 5, "assistant", "a"), (102, 5, "assistant", "a"),
             (None, 1, "user", "q")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    chats = {}
    for conv, k, role, text in rows:
        chats.setdefault(conv, []).append((k, role or "", text or ""))
    for budget, back in ((2048, 512), (300, 100), (60, 20)):
        formatted = chat_windows.format_chats(df, budget, 2, back).cache()
        found = {r.conv_id: r for r in chat_windows.read_chats(formatted).collect()}
        digests = {r.conv_id: r for r in chat_windows.chat_digests(formatted).collect()}
        assert set(found) == set(digests) == set(chats)
        for conv, turns in chats.items():
            turns.sort()
            assert [(t.role, t.text) for t in found[conv].turns] == [(r, t) for _, r, t in turns]
            loss = "".join(t for _, r, t in turns if r == "assistant")
            assert found[conv].loss_text == loss
            said = "".join(f"{r}\n{t}\n" for _, r, t in turns)
            assert digests[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
            assert (digests[conv].n_turns, digests[conv].loss_chars) == (len(turns), len(loss))
        for r in formatted.collect():
            parts = r.text.split(chat_windows.END)[:-1]
            assert len(parts) > r.n_repeated and "[INST]" not in r.text
            if r.conv_id is not None and r.conv_id < 60 and r.conv_id % 3 == 0:
                assert parts[0].startswith("<|system|>")
            if len(parts) > r.n_repeated + 1:
                assert sum(len(p.encode()) // 4 for p in parts) <= 1.5 * budget
        assert (formatted.where("window > 0").count() > 20) == (budget < 2048)
        formatted.unpersist()
    assert chat_windows.chat_digests(chat_windows.format_chats(df.limit(0))).count() == 0
