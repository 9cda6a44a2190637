r"""Chats as training text: every turn marked, control strings escaped, replies masked for the loss.

A turn reads ``### role: text</turn>`` and a line feed. Inside roles and texts a
backslash precedes every backslash and every ``### ``, ``</turn>`` and, in
roles, colon, so that no text can fake a turn; without these backslashes they
read as they were written.

Many turns are formatted at once: the lengths of their parts give the places of
all markers and escapes in one output buffer, numpy scatters these there, and
the texts are copied between them.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE, ESCAPE = MARKERS = b"### ", b": ", b"</turn>\n", b"\\"
LEARNED_ROLE = "assistant"
#: A chat with more text than this goes on in another row.
PART_BYTES = 32 * 1024 * 1024
#: Bytes of text that a task formats at once, or one part if that is longer.
BLOCK_BYTES = 4 * 1024 * 1024

_SPANS = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _places(data: np.ndarray, text: bytes) -> np.ndarray:
    """Where ``text`` begins in an array of bytes."""
    at = np.flatnonzero(data[: max(0, len(data) - len(text) + 1)] == text[0])
    for i, byte in enumerate(text[1:], 1):
        at = at[data[at + i] == byte]
    return at


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """All turns formatted in one buffer, and where each turn's text begins and ends there."""
    joined = pc.binary_join_element_wise(roles, texts, pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:][: len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    # Part 2k is the role of turn k, part 2k + 1 its text.
    lengths = np.stack([_lengths(roles), _lengths(texts)], axis=1).ravel()
    ends = np.cumsum(lengths)
    starts = ends - lengths

    controls = []
    for control in (ESCAPE, OPEN, CLOSE.strip(), ROLE_END[:1]):
        at = _places(data, control)
        part = np.searchsorted(ends, at, "right")
        whole = at + len(control) <= ends[part]
        controls.append(at[whole & (part % 2 == 0)] if control == ROLE_END[:1] else at[whole])
    escaped = np.unique(np.concatenate(controls))

    # What goes between the bytes of roles and texts: markers open a part, escapes follow by place, CLOSE ends it.
    turns = 2 * np.arange(len(roles))
    inserts = [
        (starts[::2], turns, 0, 0), (starts[1::2], turns + 1, 0, 1), (ends[1::2], turns + 1, 2, 2),
        (escaped, np.searchsorted(ends, escaped, "right"), 1, 3),
    ]
    at, part, order, marker = (
        np.concatenate([np.broadcast_to(insert[i], len(insert[0])) for insert in inserts]) for i in range(4)
    )
    sequence = np.lexsort((at, order, part))
    at, marker = at[sequence], marker[sequence]
    sizes = np.array([len(m) for m in MARKERS])[marker]
    begins = at + np.cumsum(sizes) - sizes

    buffer = pa.allocate_buffer(len(data) + int(sizes.sum()))
    out = np.frombuffer(buffer, np.uint8)
    copied = np.ones(len(out), bool)
    for kind, text in enumerate(MARKERS):
        scattered = begins[marker == kind, None] + np.arange(len(text))
        out[scattered] = np.frombuffer(text, np.uint8)
        copied[scattered] = False
    out[copied] = data
    return buffer, begins[marker == 1] + len(ROLE_END), begins[marker == 2]


def _characters_before(data: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
    """Characters of a UTF-8 array in front of each place."""
    edges = np.unique(np.concatenate([[0], *places]))
    within = edges[edges < len(data)]
    counts = np.add.reduceat((data & 0xC0) != 0x80, within, dtype=np.int64) if len(within) else np.zeros(0, np.int64)
    before = np.concatenate([[0], np.cumsum(counts)])
    return [before[np.searchsorted(edges, p)] for p in places]


def _format(rows: pa.Table) -> pa.RecordBatch:
    """One row per chat part; ``rows`` holds whole parts in order."""
    rows = rows.combine_chunks()
    roles, texts = (pc.cast(rows[c], pa.large_binary()).combine_chunks() for c in ("role", "text"))
    buffer, starts, ends = _assemble(roles, texts)
    first = _part_starts(rows)
    last = np.append(first[1:], len(roles)) - 1
    closes = ends[last] + len(CLOSE)
    opens = np.append(0, closes[:-1])
    from_, to, begin = _characters_before(np.frombuffer(buffer, np.uint8), starts, ends, opens)
    learned = pc.equal(roles, pa.scalar(LEARNED_ROLE.encode(), pa.large_binary())).to_numpy(zero_copy_only=False)
    begin = np.repeat(begin, last - first + 1)
    spans = pa.StructArray.from_arrays([pa.array((p - begin)[learned]) for p in (from_, to)], fields=list(_SPANS))
    seen = np.append(0, np.cumsum(learned))
    columns = {
        "part": rows["part"].take(first).combine_chunks(),
        "n_turns": pa.array(last - first + 1),
        "text": pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(0, closes).astype(np.int32)), buffer),
        "learned": pa.ListArray.from_arrays(np.append(seen[first], seen[-1]).astype(np.int32), spans),
    }
    chat = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
    return pa.RecordBatch.from_arrays([rows["id"].take(first).combine_chunks(), chat], ["id", "chat"])


def _part_starts(rows: pa.Table) -> np.ndarray:
    """First row of every chat part."""
    chat, part = (rows[c].to_numpy() for c in ("number", "part"))
    return np.append(0, np.flatnonzero((chat[1:] != chat[:-1]) | (part[1:] != part[:-1])) + 1)


def _number_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chats of a task, and the parts of each: a part ends with the turn that fills it."""
    last, number, filled = None, -1, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch["id"]).run_ends.to_numpy()
        starts = np.append(0, runs[:-1])
        chat = np.repeat(np.arange(len(runs)), np.diff(runs, prepend=0))
        sizes = _lengths(batch["role"]) + _lengths(batch["text"])
        before = np.cumsum(sizes) - sizes
        before -= before[starts][chat]
        if number >= 0 and batch["id"][0].as_py() == last:
            before[: runs[0]] += filled
        else:
            number += 1
        chat += number
        last, number, filled = batch["id"][-1].as_py(), int(chat[-1]), int(before[-1] + sizes[-1])
        batch = batch.append_column("number", pa.array(chat))
        yield batch.append_column("part", pa.array((before // PART_BYTES).astype(np.int32)))


def _format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format the sorted turns of one task, block by block, holding back the last part until it is whole."""
    held: list[pa.RecordBatch] = []
    for batch in _number_parts(batches):
        rows = pa.Table.from_batches([*held, batch])
        first = _part_starts(rows)
        yield from _blocks(rows, first)
        held = rows.slice(first[-1]).to_batches()
    if held:
        yield _format(pa.Table.from_batches(held))


def _blocks(rows: pa.Table, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Format all parts but the last, about BLOCK_BYTES at a time."""
    size = np.append(0, np.cumsum(sum(pc.binary_length(rows[c]).to_numpy().astype(np.int64) for c in ("role", "text"))))
    block = size[first] // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(first) - 1]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            yield _format(rows.slice(first[a], first[b] - first[a]))


def format_chats(
    turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", into: str = "formatted"
) -> DataFrame:
    """One row per chat: its id, and the struct ``into``.

    The struct holds the part number, the number of turns, the formatted text,
    and ``learned``: start and end, in characters, of every reply of the
    assistant in that text. A chat of more than PART_BYTES goes on in further
    rows, which follow each other in one task. Turns come by number, and by role
    and text where numbers repeat; null numbers come first. Null roles and texts
    count as empty, and turns without a chat id form one chat. Other columns are
    left out; no turns give no rows.
    """
    rows = turns.select(
        F.col(chat).alias("id"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    # A chat is one sequence, read by one task; what the task holds is bounded whatever the chat's length.
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    id_type = turns.schema[chat].dataType.simpleString()
    struct = "struct<part: int, n_turns: bigint, text: string, learned: array<struct<start: bigint, end: bigint>>>"
    formatted = ordered.mapInArrow(_format_sorted, f"id {id_type}, chat {struct}")
    return formatted.select(F.col("id").alias(chat), F.col("chat").alias(into))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted chat."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def learned_text(formatted: str, spans: list[dict]) -> str:
    """The text under the loss mask, as it was written."""
    return "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
