"""Removing passages that an earlier document already holds.

A passage is a window of ``width`` consecutive words. Grouping every window
of a corpus exactly would shuffle one row per word, so a count-min sketch
goes first. Each window is represented by its anchor, the smallest hash among
the runs of half its width that it holds; equal windows have equal anchors, and
neighbouring windows mostly share one, so there is about one anchor per
thirteen words. Every partition counts in how many documents its anchors
occur, the partition sketches are merged, and an estimate can only be too
high. A second pass emits the windows whose anchor is estimated to occur in
two documents or more, and these are grouped exactly by a 96-bit hash. No
repeated window is lost; false candidates only cost shuffle.

The sketch holds "seen" and "seen again" bits and grows with the corpus. One of
up to ``MAX_CELLS`` cells (2 x 128 MB) is broadcast. A larger one, from about
10 GB of text on, is a table of the cells that were hit: the partitions' counts
are merged by cell in a shuffle, and every document gets its own repeated cells
by a join. No task holds the sketch then, so it has as many cells as 64 bits can
name, and estimates don't get worse with more text.

Documents are ordered by id. Rows equal in id and text count as one document.
Rows with a null id neither remove passages nor lose any. Null and empty
texts have no words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import slices, text_function, unused_name
from strata.llm.word_hashes import Words, mix

WIDTH = 50
ROWS = 2
MIN_CELLS, MAX_CELLS = 1 << 20, 1 << 30
BLOCK = 1 << 16  # bytes of a bitmap shuffled as one row
CELLS_PER_ANCHOR = 8
BYTES_PER_ANCHOR = 80

_SKETCH = "block int, seen binary, again binary"


def window_anchors(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """For every window, the smallest hash of the runs of width // 2 words inside it."""
    half = width // 2
    runs = np.arange(max(0, len(words.hashes) - half + 1))
    least = words.window_hashes(runs, half, seed=1)
    span, covered = width - half + 1, 1
    while covered < span:  # least[i] becomes the minimum over `covered` runs from i on
        step = min(covered, span - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return least[starts]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(anchors, row + 2) & np.uint64(cells - 1)).astype(np.int64) + row * cells


class Sketch:
    """Bitmaps of the cells that were hit, and hit again."""

    def __init__(self, cells: int):
        self.cells = cells
        self.seen = np.zeros(ROWS * cells // 8, np.uint8)
        self.again = np.zeros(ROWS * cells // 8, np.uint8)

    def add(self, anchors: np.ndarray) -> None:
        for row in range(ROWS):
            cell, count = np.unique(_cells(anchors, row, self.cells), return_counts=True)
            byte, bit = cell >> 3, (1 << (cell & 7)).astype(np.uint8)
            more = (count > 1) | (self.seen[byte] & bit > 0)
            np.bitwise_or.at(self.again, byte[more], bit[more])
            np.bitwise_or.at(self.seen, byte, bit)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        for block in range(0, len(self.seen), BLOCK):
            seen, again = self.seen[block:block + BLOCK], self.again[block:block + BLOCK]
            if seen.any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block // BLOCK], pa.int32()),
                    "seen": pa.array([seen.tobytes()], pa.binary()),
                    "again": pa.array([again.tobytes()], pa.binary()),
                })


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partition sketches' blocks; a task holds one pair of bitmaps per block."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, *maps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen, again = (np.frombuffer(m, np.uint8) for m in maps)
            if block in merged:
                old_seen, old_again = merged[block]
                merged[block] = old_seen | seen, old_again | again | (old_seen & seen)
            else:
                merged[block] = seen, again
    for block, (_, again) in merged.items():
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block], pa.int32()), "again": pa.array([again.tobytes()], pa.binary())
        })


def sketch_size(texts: DataFrame, text_col: str) -> int:
    """Cells a sketch row needs for these texts."""
    total = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    wanted = max(1, total // BYTES_PER_ANCHOR * CELLS_PER_ANCHOR)
    return max(MIN_CELLS, 1 << math.ceil(math.log2(wanted)))


def repeated_cells(texts: DataFrame, width: int, text_col: str, cells: int) -> np.ndarray:
    """Bitmap of the sketch cells hit by two documents or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Sketch(cells)
        for batch in batches:
            for part in slices(batch.column(0)):
                words = Words(part)
                starts = words.windows(width)
                anchors = window_anchors(words, starts, width)
                text = words.text_of_word()[starts].astype(np.uint64)
                _, one_each = np.unique(mix(anchors, 7) + mix(text, 11), return_index=True)
                own.add(anchors[one_each])
        yield from own.blocks()

    merged = (
        texts.select(text_col).mapInArrow(sketch, _SKETCH)
        .repartition("block").mapInArrow(_merge, "block int, again binary")
    )
    bitmap = np.zeros(ROWS * cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["block"] * BLOCK
        bitmap[start:start + len(row["again"])] = np.frombuffer(row["again"], np.uint8)
    return bitmap


_WINDOWS = "array<struct<high:bigint,low:int,at:int>>"


def _window_lists(words: Words, starts: np.ndarray, width: int) -> pa.Array:
    """Per text, the hashes of its windows at ``starts`` and their first words."""
    types = {"high": pa.int64(), "low": pa.int32(), "at": pa.int32()}
    text_start = words.first[:-1][words.text_of_word()[starts]]
    fields = {
        "high": words.window_hashes(starts, width).view(np.int64),
        "low": words.window_hashes(starts, width, seed=5).astype(np.uint32).view(np.int32),
        "at": (starts - text_start).astype(np.int32),
    }
    offsets = pa.array(np.searchsorted(starts, words.first).astype(np.int32))
    found = pa.StructArray.from_arrays([pa.array(v, types[k]) for k, v in fields.items()], names=list(fields))
    return pa.ListArray.from_arrays(offsets, found)


def _candidates(text: Column, shared, width: int) -> Column:
    """Windows of a text whose anchor is estimated to occur in two documents: array of (high, low, at)."""

    def prepare():
        again = shared.value
        cells = len(again) * 8 // ROWS

        def compute(texts: list[bytes]) -> pa.Array:
            words = Words(texts)
            starts = words.windows(width)
            anchors = window_anchors(words, starts, width)
            for row in range(ROWS):
                cell = _cells(anchors, row, cells)
                hit = again[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 > 0
                starts, anchors = starts[hit], anchors[hit]
            return _window_lists(words, starts, width)

        return compute

    return text_function(prepare, _WINDOWS)(text)


def _cells_hit(text: Column, width: int) -> Column:
    """The cells that a text's anchors hit in a sketch of 2**64 cells, each once."""

    def compute(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts = words.windows(width)
        anchors = window_anchors(words, starts, width).view(np.int64)
        edges = np.searchsorted(starts, words.first)
        each = [np.unique(anchors[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.array(each, pa.list_(pa.int64()))

    return text_function(lambda: compute, "array<bigint>")(text)


def _windows_in_cells(text: Column, cells: Column, width: int) -> Column:
    """Windows of a text whose anchor hits one of its ``cells``: array of (high, low, at)."""

    def run(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = [_window_lists(Words([]), np.zeros(0, np.int64), width)]
        for value, own in zip(texts.cast(pa.large_binary()), wanted, strict=True):
            words = Words([value.as_py() or b""])
            starts = words.windows(width)
            anchors = window_anchors(words, starts, width).view(np.int64)
            found.append(_window_lists(words, starts[np.isin(anchors, own.values.to_numpy())], width))
        return pa.concat_arrays(found)

    return F.arrow_udf(run, _WINDOWS).asNondeterministic()(text, cells)


def candidate_windows(texts: DataFrame, width: int, max_cells: int = MAX_CELLS) -> DataFrame:
    """(id, text_hash, high, low, at): the windows of ``texts`` (id, text) that the sketch takes for repeated."""
    hashed = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    cells = sketch_size(texts, "text")
    if cells <= max_cells:
        shared = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, width, "text", cells))
        return hashed.withColumn("w", _candidates(F.col("text"), shared, width)).select("id", "text_hash", F.inline("w"))
    hits = hashed.select("id", "text_hash", F.explode(_cells_hit(F.col("text"), width)).alias("cell"))
    again = hits.groupBy("cell").agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1")
    own = hits.join(again, "cell", "left_semi").groupBy("id", "text_hash").agg(F.collect_set("cell").alias("cells"))
    return (
        hashed.join(own, ["id", "text_hash"])
        .select("id", "text_hash", F.inline(_windows_in_cells(F.col("text"), F.col("cells"), width)))
    )


def repeated_windows(
    docs: DataFrame, id_col: str, text_col: str, width: int = WIDTH, max_cells: int = MAX_CELLS
) -> DataFrame:
    """(id, text_hash, starts): per document, the windows that an earlier document holds too, by first word."""
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = candidate_windows(texts, width, max_cells)
    first = (
        windows.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last").drop("last")
    )
    return (
        windows.join(first, ["high", "low"]).filter("first < id")
        .groupBy("id", "text_hash").agg(F.collect_set("at").alias("starts"))
    )


def cut_windows(text: Column | str, starts: Column | str, width: int = WIDTH) -> Column:
    """Struct of n_words, n_removed and kept: the words outside the windows at ``starts``, joined by one space."""
    types = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(raw: bytes | None, at: np.ndarray) -> dict:
        words = (raw or b"").split()
        n = len(words)
        if len(at):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + width, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        return {"n_words": n, "n_removed": n - len(words), "kept": b" ".join(words).decode()}

    def run(texts: pa.Array, windows: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), windows, strict=True)
        return pa.array([cut(t.as_py(), np.asarray(w.as_py() or [], np.int64)) for t, w in pairs], types)

    returns = "struct<n_words:bigint,n_removed:bigint,kept:string>"
    return F.arrow_udf(run, returns).asNondeterministic()(text, starts)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, into: str = "deduped",
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Add struct ``into`` (n_words, n_removed, kept text) with repeated passages cut out; every row stays.

    A column already named ``into`` is replaced. ``max_cells`` is the largest
    sketch that is broadcast; results are the same for any.
    """
    key = unused_name(docs, "_text_hash")
    found = repeated_windows(docs, id_col, text_col, width, max_cells)
    rows = docs.withColumn(key, F.xxhash64(text_col))
    same = (rows[id_col] == found["id"]) & (rows[key] == found["text_hash"])
    others = [rows[c] for c in docs.columns if c.lower() != into.lower()]
    joined = rows.join(found, same, "left")
    return joined.select(*others, cut_windows(rows[text_col], found["starts"], width).alias(into))
