"""Formatted chats: an exact round trip of made-up turns, whatever they contain."""

import random

import pytest

from strata.llm import chat_format
from strata.llm.queries import formatted_chats

from brute import sha

PIECES = ["### ", "###", "#", "</turn>", "</turn>\n", "</", "<", "\\", "\\\\", ": ", ":", "assistant", "\n", " ", "é", "日本", "hi"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string, part int"


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(11)
    rows = [
        (chat, turn, rng.choice(["user", "assistant", "system", None, "", "a: b\\", "### x"]),
         rng.choice([None, "".join(rng.choices(PIECES, k=rng.randint(0, 9)))]))
        for chat in range(60) for turn in range(rng.randint(1, 12))
    ]
    rows += [(None, None, "user", "no chat"), (None, 3, "assistant", "none")]
    rows += [(5, 1, "assistant", "a repeated turn number")] * 2
    return rows + [(70, 0, "assistant", "\\### é</turn>" * 50_000), (70, 1, "user", "x" * 300_000)]


def chats(turns):
    """Turns of each chat in order; null numbers first, then by role and text."""
    found = {}
    for chat, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, (t[2] or "").encode(), (t[3] or "").encode())):
        found.setdefault(chat, []).append((role or "", text or ""))
    return found


@pytest.mark.parametrize("part_bytes, block_bytes, batch_rows", [(2**25, 2**22, 10_000), (40, 30, 3), (2**25, 100, 7)])
def test_turns_and_loss_mask_read_back(spark, turns, monkeypatch, part_bytes, block_bytes, batch_rows):
    monkeypatch.setattr(chat_format, "PART_BYTES", part_bytes)
    monkeypatch.setattr(chat_format, "BLOCK_BYTES", block_bytes)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA).repartition(4)
    try:
        rows = chat_format.format_chats(df, into="part").select("conv_id", "part.*").collect()
        digests = {r[0]: tuple(r[1:]) for r in formatted_chats(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = chats(turns)
    found, learned = {}, {}
    for row in sorted(rows, key=lambda r: r.part):
        read = chat_format.read_turns(row.text)
        assert len(read) == row.n_turns
        found.setdefault(row.conv_id, []).extend(read)
        learned[row.conv_id] = learned.get(row.conv_id, "") + chat_format.learned_text(row.text, row.learned)
    assert found == expected
    assert learned == {chat: "".join(text for role, text in said if role == "assistant") for chat, said in expected.items()}
    assert digests == {
        chat: (
            len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)), len(learned[chat]), sha(learned[chat]),
            sum(len(r.text) for r in rows if r.conv_id == chat),
        )
        for chat, said in expected.items()
    }


def test_format_is_readable(spark):
    df = spark.createDataFrame([(1, 1, "assistant", "see ### b"), (1, 0, "user", "hi")], "conv_id int, turn int, role string, text string")
    chat = chat_format.format_chats(df).first().formatted
    assert chat.text == "### user: hi</turn>\n### assistant: see \\### b</turn>\n"
    assert [chat.text[s.start:s.end] for s in chat.learned] == ["see \\### b"]


def test_no_turns_give_no_chats(spark):
    assert formatted_chats(spark.createDataFrame([], SCHEMA)).collect() == []
