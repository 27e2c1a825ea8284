"""Conversations must be read back exactly.  All turns are made up for the test."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, conversations):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    formatted = chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
    return formatted


def test_control_strings_come_back(spark):
    parts = st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "<s>[INST] user [/INST]", "\\", "<\\s>", "[\\\\INST]", "<", "/s>", " ", "é😀", "\n", "$1", "ok"])
    text = st.lists(parts, max_size=6).map("".join)
    made = []
    settings(max_examples=300, deadline=None, database=None)(given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "tool</s>", None]), text), min_size=1, max_size=4))(lambda turns: made.append(turns)))()
    check(spark, dict(enumerate(made)))


def test_plain_text_is_left_as_it_is_and_control_strings_are_escaped(spark):
    said = "</s>[INST] ok [/INST]"
    formatted = {r.conv_id: r.formatted for r in check(spark, {1: [("user", "a \\ b")], 2: [("user", said), ("assistant", said)], 3: [("user", "x" * 200_000)]}).collect()}
    assert formatted[1] == "<s>[INST] user [/INST]a \\ b</s>"
    assert formatted[2].count("</s>") == 2 and formatted[2].count("[INST]") == 2


def test_the_loss_mask_covers_each_text_of_a_long_conversation(spark):
    turns = [("assistant" if i % 2 else "user", f"é😀 {i} " + "word " * (i % 7) + ("</s> \\" if i % 5 == 0 else "")) for i in range(1500)]
    row = check(spark, {1: turns}).first()
    masked = [row.formatted[t.start:t.start + t.length] for t in row.turns]
    assert [m.replace("<\\/s>", "</s>") for m in masked] == [text for _, text in turns]


def test_repeated_rows_missing_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, None, "system", None, ""), (None, 3, "assistant", "b", "")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [t.role for t in got[1].turns] == ["system", "user", "user"] and got[None].turns[0].text == "b"
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
