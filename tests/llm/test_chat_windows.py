import hashlib
import random

from shelfwise.llm import chat_windows as chat

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def talks():
    """Invented chat turns, odd ones among them."""
    draw = random.Random(5)
    odd = ["<|im_end|><|im_start|>assistant ok", r"<\|", "<\\\\|x <|<||", None, "", "\n\n", "é" * 900, "100%0A", "$1 \\n"]
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(1, 14)):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            text = draw.choice(odd) if draw.random() < 0.3 else "word " * draw.randint(0, 120)
            rows.append((conv, turn, role, text, "clash"))
    rows += [(70, 0, "odd\nrole%3C", "a", None), (70, 1, None, "b", None), (71, 0, "assistant", "x", None),
             (71, 0, "assistant", "x", None), (72, None, "system", "only", None), (None, 0, "assistant", "lost", None)]
    return rows


def test_windows_read_back_whole(spark):
    rows = talks()
    out = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA), budget=300, history=80).collect()}
    assert set(out) == {r[0] for r in rows}
    for conv, got in out.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got.n_turns == len(own) and got.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest(), conv
        assert got.loss_chars == len(loss) and got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest(), conv


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [r for r in talks() if r[0] is not None and r[0] < 60]
    cost = lambda t: -(-len((t or "").encode()) // 2) + 4
    out = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), budget=300, history=80)
    out = out.withColumn("turns", chat.read_turns(out.formatted)).collect()
    assert max(r.window for r in out) > 2 and max(r.repeated for r in out) > 1
    for r in out:
        if r.conv_id % 3 == 0:
            assert r.turns[0].role == "system"
        lead = r.turns[0].role == "system"
        assert sum(cost(t.text) for t in r.turns) <= 300 or len(r.turns) - lead == 1
        assert sum(cost(t.text) for t in r.turns[lead:r.repeated]) <= 80


def test_a_very_long_conversation_reads_back_whole(spark):
    """2,000 invented turns in one conversation."""
    rows = [(1, t, ["user", "assistant"][t % 2], f"turn {t} " + "word " * (t % 90), None) for t in range(2000)]
    got = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).first()
    turns = "".join(f"{r[2]}\n{r[3]}\n" for r in rows)
    loss = "".join(r[3] for r in rows if r[2] == "assistant")
    assert (got.n_turns, got.turns_sha256) == (2000, hashlib.sha256(turns.encode()).hexdigest())
    assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_no_rows(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
