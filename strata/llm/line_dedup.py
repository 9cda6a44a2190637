"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines are normalised (A-Z in lower case, digits as one symbol, punctuation
dropped). Lines with equal words are one class. Classes are near-duplicates if
their normalised texts have an edit similarity of ``similarity`` or more; of
every connected group of classes one occurrence stays, the first by document
id and position.

Every class has a SimHash of its words. Similar lines differ in up to a third of
its bits, too many to find them by blocks of equal bits, so the pigeonhole
principle is applied to the text: a few edits leave some part of a line as it
was, and classes are compared if they share a part. The parts of a line are its
beginning and its end, and SAMPLES runs of WINDOW words drawn by hash, so that
similar lines draw the same ones. If two similar lines differ in a single
stretch, the beginning or the end before or behind it is long enough to be
shared, whatever the stretch holds. If edits are scattered, the lines meet in a
drawn run with high probability.

Chance meetings are settled from numbers alone: by where the shared part
stands, as text before and behind it can differ in length by no more than the
edits allowed, and, unless lines are short, by SimHashes more than MAX_BITS
apart. Only the
other classes fetch their text and are verified, nearest SimHashes first, and
skipping pairs that are already connected. A part with many members is split
into sub-blocks whose combinations are verified in separate tasks, so no task
gets an unbounded group and no pair is lost.

Lines without any word are no duplicates and stay. Rows equal in id and text
count as one document; rows with a null id stay as they are and remove
nothing. Null texts stay null.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import struct_array, text_function, unused_name
from strata.llm.word_hashes import mix, run_hashes, word_spans, _BYTE_VALUES
from strata.operators.components import connected_components
from strata.operators.joins import checked_join
from strata.operators.keys import checkpointed

SIMILARITY = 0.8
WINDOW = 4
SAMPLES = 8
MAX_BITS = 22  # between SimHashes of similar lines of SHORT characters or more; the words of shorter lines may all be edited
SHORT = 250
ANCHOR, SEEN_AHEAD = 10, 60  # equal characters by which an alignment goes on after a difference, and how far it looks
LONG = 5_000  # characters from which lines are compared one by one
TOGETHER = 20_000  # characters of shorter lines compared with another at once
PAIRS = 1_000_000  # pairs whose numbers are compared at once
GROUP = 1_000  # members of a part that one task compares at once
PIECE = 64  # most characters of a piece, one for each bit of an integer
LANES = 4_096  # pieces compared at once
SYMBOLS = 47  # characters are told apart by their remainder, which differs for a to z, the digit and the space

_DIGIT, _BREAK = ord("0"), ord("\n")
_NORMAL = bytes(
    i if i >= 128 or i == _BREAK or chr(i).islower() else i + 32 if chr(i).isupper() else _DIGIT if chr(i).isdigit() else 32
    for i in range(256)
)
_DRAWS = np.random.default_rng(20_012).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_PARTS = "array<struct<part:bigint,before:int>>"
_PART = pa.struct([("part", pa.int64()), ("before", pa.int32())])
_MARKS = f"array<struct<line:bigint,at:int,length:int,simhash:bigint,parts:{_PARTS}>>"
_MEMBER = {"line": pa.int64(), "before": pa.int32(), "length": pa.int32(), "simhash": pa.int64()}
# The bits of a byte, spread over the eight bytes of an integer, so that up to 255 of them can be added at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_ADDED = 255


def normal_line(text: bytes) -> bytes:
    return b" ".join(text.translate(_NORMAL).split())


def _ends(values: np.ndarray, chars: np.ndarray, first: np.ndarray, length: np.ndarray, similarity: float) -> tuple:
    """(parts, characters before them), four a line: its beginning and its end, in two sizes.

    Sizes go by levels of length, one level for each factor of 1 / similarity.
    Similar lines are at most one level apart, so with its own level and the one
    below, each line shares a level with the other.
    """
    similarity = min(max(similarity, 0.1), 0.95)
    own = np.floor(np.log(length) / -math.log(similarity))
    salts, before, after = [], [], []
    for level in (own, own - 1):
        least = np.ceil(similarity ** -level - 1e-9)
        size = np.clip(np.ceil(similarity * least / 2 - 1e-9).astype(np.int64), 1, length)
        for side, start in enumerate((np.zeros_like(size), length - size)):
            salts.append(mix((2 * level + side + 2).astype(np.uint64)))
            before.append(start)
            after.append(start + size)
    found = run_hashes(values, chars[first + before].ravel(), chars[first + after].ravel()).reshape(4, -1)
    return mix(found + np.array(salts), seed=1).T, np.array(before).T


def _drawn(windows: np.ndarray, line: np.ndarray, at: np.ndarray, lines: int) -> tuple:
    """(parts, characters before them, whether there are any), SAMPLES a line: the windows of the least hashes."""
    parts, before = np.zeros((lines, SAMPLES), np.uint64), np.zeros((lines, SAMPLES), np.int64)
    held, first, sizes = np.unique(line, return_index=True, return_counts=True)
    for i, factor in enumerate(_DRAWS if len(held) else ()):
        drawn = windows * factor
        least = np.minimum.reduceat(drawn, first)
        where = np.flatnonzero(drawn == np.repeat(least, sizes))[::-1]
        before[line[where], i] = at[where]  # the first of equal windows is written last
        parts[held, i] = mix(least, seed=i + 2)
    return parts, before, np.repeat(np.isin(np.arange(lines), held)[:, None], SAMPLES, axis=1)


def simhashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash of every line from its words' hashes; line k has the words from first[k] to first[k + 1], at least one."""
    sizes = np.diff(first)
    pieces = -(-sizes // _ADDED)
    start = np.cumsum(pieces) - pieces
    cuts = np.repeat(first[:-1], pieces) + _ADDED * (np.arange(pieces.sum()) - np.repeat(start, pieces))
    sums = np.add.reduceat(_SPREAD[words.view(np.uint8).reshape(-1, 8)], cuts, axis=0).view(np.uint8)
    set_ = np.add.reduceat(sums, start, axis=0, dtype=np.int64)
    return np.packbits(2 * set_ > sizes[:, None], axis=1).view(np.uint64).ravel()


def mark_lines(lines: list[bytes], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Hash, length in characters, SimHash and parts of normalised lines that have a word."""
    if not lines:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), pa.array([], pa.list_(_PART))
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    values, chars = _BYTE_VALUES[data], np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ends = np.flatnonzero(data[chars[:-1]] == _BREAK)
    begins = np.append(0, ends[:-1] + 1)
    starts, stops = word_spans(data)
    words = mix(run_hashes(values, starts, stops))
    line = np.searchsorted(chars[ends], starts)
    first = np.searchsorted(line, np.arange(len(lines) + 1))
    whole = np.flatnonzero(line[: max(0, len(line) - WINDOW + 1)] == line[WINDOW - 1:])
    windows, held = mix(run_hashes(words, whole, whole + WINDOW)), line[whole]
    parts, before = _ends(values, chars, begins, ends - begins, similarity)
    more, more_before, there = _drawn(windows, held, np.searchsorted(chars, starts[whole]) - begins[held], len(lines))
    there = np.concatenate([np.ones(parts.shape, bool), there], axis=1)
    fields = {
        "part": np.concatenate([parts, more], axis=1)[there].view(np.int64),
        "before": np.concatenate([before, more_before], axis=1)[there].astype(np.int32),
    }
    offsets = np.append(0, np.cumsum(there.sum(axis=1))).astype(np.int32)
    flat = struct_array(fields, {"part": pa.int64(), "before": pa.int32()})
    whole_line = mix(run_hashes(words, first[:-1], first[1:]))
    return whole_line, ends - begins, simhashes(words, first), pa.ListArray.from_arrays(pa.array(offsets), flat)


def line_marks(text: Column | str, similarity: float = SIMILARITY) -> Column:
    """For every line with a word: the hash of its normalised words, its number from 0, its length, SimHash and parts."""

    def prepare():
        def compute(texts: list[bytes]) -> pa.Array:
            found = [[(at, n) for at, line in enumerate(t.split(b"\n")) if (n := normal_line(line))] for t in texts]
            line, length, simhash, parts = mark_lines([n for lines in found for _, n in lines], similarity)
            at = np.array([at for lines in found for at, _ in lines], np.int32)
            marks = struct_array(
                {"line": line.view(np.int64), "at": at, "length": length.astype(np.int32), "simhash": simhash.view(np.int64), "parts": parts},
                {"line": pa.int64(), "at": pa.int32(), "length": pa.int32(), "simhash": pa.int64()},
            )
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), marks)

        return compute

    return text_function(prepare, _MARKS)(text)


def edit_distance(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance, with a column of the table as the bits of two integers (Myers).

    Stops when it can't stay within ``most`` any more; the result then only exceeds that.
    """
    if not a:
        return len(b)
    where = _places(a)
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    # Every further character lowers the distance by one at most.
    most += len(b)
    for done, char in enumerate(b, 1):
        match = where.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        grows, falls = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(grows & last) - bool(falls & last)
        if distance + done > most:
            return distance + len(b) - done
        grows, falls = grows << 1 | 1, falls << 1
        up, down = (falls | ~(diagonal | grows)) & full, grows & diagonal & full
    return distance


def _shared_start(a: str, b: str, i: int = 0, j: int = 0) -> int:
    """How far a from i on and b from j on are equal."""
    start, size, most = i, 16, min(len(a) - i, len(b) - j)
    while i - start + size <= most and a[i:i + size] == b[j:j + size]:
        i, j, size = i + size, j + size, 2 * size
    while size:
        if i - start + size <= most and a[i:i + size] == b[j:j + size]:
            i, j = i + size, j + size
        size //= 2
    return i - start


def _edits_suffice(a: str, b: str, most: float) -> bool:
    """Whether a simple alignment needs at most ``most`` edits: equal stretches, and the nearest ones after a difference."""
    i = j = edits = 0
    while edits <= most:
        shared = _shared_start(a, b, i, j)
        i, j = i + shared, j + shared
        if i == len(a) or j == len(b):
            return edits + max(len(a) - i, len(b) - j) <= most
        for skipped in range(0, min(SEEN_AHEAD, len(b) - j), 3):
            at = a.find(b[j + skipped:j + skipped + ANCHOR], i, i + skipped + SEEN_AHEAD)
            if at >= 0:
                break
        else:
            return edits + max(len(a) - i, len(b) - j) <= most
        edits += max(at - i, skipped)
        i, j = at, j + skipped
    return False


def _places(text: str) -> dict[str, int]:
    """For each character, the places where it stands, as bits."""
    where: dict[str, int] = {}
    for i, char in enumerate(text):
        where[char] = where.get(char, 0) | 1 << i
    return where


def edit_distances(texts: list[tuple[int, dict[str, int]]], b: str, most: list[float]) -> list[int]:
    """Levenshtein distances of several texts, given as length and ``_places``, to ``b``.

    Stops when none can stay within its ``most``; the results then only exceed these.

    As ``edit_distance``, with the texts side by side in the same integers and a
    free bit behind each, which takes up what would spill into the next.
    """
    where: dict[str, int] = {}
    full, first, offsets = 0, 0, []
    at = 0
    for length, places in texts:
        offsets.append(at)
        full |= ((1 << length) - 1) << at
        first |= 1 << at
        for char, bits in places.items():
            where[char] = where.get(char, 0) | bits << at
        at += length + 1
    up, down = full, 0
    step = max(16, len(b) // 12)
    distances = [length for length, _ in texts]
    for done in range(0, len(b), step):
        for char in b[done:done + step]:
            match = where.get(char, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            grows, falls = (down | ~(diagonal | up) & full) << 1 | first, (up & diagonal) << 1
            up, down = (falls | ~(diagonal | grows)) & full, grows & diagonal & full
        done = min(done + step, len(b))
        # This column of the table climbs from ``done`` by the steps up and down.
        distances = [
            done + (up >> at & (1 << length) - 1).bit_count() - (down >> at & (1 << length) - 1).bit_count()
            for at, (length, _) in zip(offsets, texts, strict=True)
        ]
        # Every further character lowers a distance by one at most.
        if all(distance - (len(b) - done) > limit for distance, limit in zip(distances, most, strict=True)):
            return [distance + len(b) for distance in distances]
    return distances


def _allowed(a: str, b: str, similarity: float) -> float:
    """The edits within which 1 - distance / longer length reaches ``similarity``."""
    return (1 - similarity) * max(len(a), len(b)) + 1e-9


def _bits_apart(simhashes: np.ndarray, other: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((simhashes ^ other).view(np.uint64))


def _may_be_similar(members: dict[str, np.ndarray], a: np.ndarray | slice, b: np.ndarray | int, similarity: float) -> np.ndarray:
    """Whether members a can be similar to members b, by SimHash and by what stands before and behind the part they share."""
    before, length, simhash = (members[name] for name in ("before", "length", "simhash"))
    near = (_bits_apart(simhash[a], simhash[b]) <= MAX_BITS) | (length[a] < SHORT)
    moved, longer = before[a] - before[b], length[a] - length[b]
    return near & (np.abs(moved) + np.abs(longer - moved) <= (1 - similarity) * np.maximum(length[a], length[b]) + 1e-9)


def _near_pairs(members: dict[str, np.ndarray], first: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of members of one list that may be similar; list k has those from first[k] to first[k + 1]."""
    size = np.diff(first)
    start = np.repeat(first[:-1], size)
    earlier = np.arange(len(start)) - start
    pairs = np.append(0, np.cumsum(earlier))
    at = 0
    while at < len(start):
        end = max(at + 1, int(np.searchsorted(pairs, pairs[at] + PAIRS, "right")) - 1)
        b = np.repeat(np.arange(at, end), earlier[at:end])
        a = start[b] + np.arange(len(b)) - (pairs[b] - pairs[at])
        near = _may_be_similar(members, a, b, similarity)
        yield a[near], b[near]
        at = end


def _with_partner(members: dict[str, np.ndarray], first: np.ndarray, similarity: float) -> np.ndarray:
    """Which members may be similar to another one of their list."""
    found = np.zeros(len(members["line"]), bool)
    for a, b in _near_pairs(members, first, similarity):
        found[a] = found[b] = True
    return found


def _least_edits(codes: np.ndarray, piece: np.ndarray, width: np.ndarray, window: np.ndarray, size: int) -> np.ndarray:
    """The fewest edits that turn the ``width`` characters from ``piece`` on into any stretch of the ``size`` from ``window`` on.

    As ``edit_distance``, for many pieces at once, each in an integer of its own.
    """
    row = np.arange(len(piece)) * SYMBOLS
    where = np.zeros(len(piece) * SYMBOLS, np.uint64)
    for i in range(PIECE):
        where[row + codes[piece + i]] |= np.uint64(1 << i)
    # What follows a piece only changes the bits above it.
    one, last = np.uint64(1), (width - 1).astype(np.uint64)
    up, down = np.full(len(piece), 2**64 - 1, np.uint64), np.zeros(len(piece), np.uint64)
    edits = width.astype(np.uint64)
    least = edits.copy()
    for i in range(size):
        match = where[row + codes[window + i]]
        diagonal = (((match & up) + up) ^ up) | match
        grows, falls = down | ~(diagonal | up), up & diagonal
        edits += grows >> last & one
        edits -= falls >> last & one
        np.minimum(least, edits, out=least)
        match |= down
        grows <<= one
        up, down = (falls << one) | ~(match | grows), grows & match
    return least.astype(np.int64)


def surely_apart(texts: list[str], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs (a, b) of texts can't be similar, as pieces of the one are too far from all that the other has near there.

    The edits of disjoint pieces add up, so their least numbers are a bound for
    the whole. Characters that share a code only lower it.
    """
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    length = np.array([len(texts[i]) for i in used.tolist()], np.int64)
    begin = np.cumsum(length) - length
    longer = np.maximum(length[a], length[b])
    most = np.floor((1 - similarity) * longer + 1e-9).astype(np.int64)
    joined = "".join(texts[i] for i in used.tolist()) + " " * (PIECE + int(most.max(initial=0)))
    codes = (np.frombuffer(joined.encode("utf-32-le"), np.uint32) % SYMBOLS).astype(np.int64)
    # Characters left out before a piece, if the rest of the edits has to make up for the difference in length.
    left_out = np.maximum(most - (length[b] - length[a]), 0) // 2
    pieces = np.where(longer <= LONG, -(-length[a] // PIECE), 0)
    width = length[a] // np.maximum(pieces, 1)
    order = np.argsort(most, kind="stable")
    lanes = np.append(0, np.cumsum(pieces[order]))
    apart = np.zeros(len(a), bool)
    at = 0
    while at < len(order):
        end = max(at + 1, int(np.searchsorted(lanes, lanes[at] + LANES, "right")) - 1)
        some = order[at:end]
        pair = np.repeat(np.arange(len(some)), pieces[some])
        wide = width[some][pair]
        start = wide * (np.arange(len(pair)) - (lanes[at:end] - lanes[at])[pair])
        window = np.clip(start - left_out[some][pair], 0, length[b[some]][pair])
        if len(pair):
            size = int(wide.max() + most[some[-1]])
            edits = _least_edits(codes, begin[a[some]][pair] + start, wide, begin[b[some]][pair] + window, size)
            apart[some] = np.bincount(pair, edits, len(some)) > most[some]
        at = end
    return apart


def near_links(members: dict[str, np.ndarray], first: np.ndarray, texts: list[str], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all similar members of each list; pairs that are connected already aren't compared.

    ``line`` numbers the texts, and list k has the members from first[k] to first[k + 1].
    """
    root = list(range(len(texts)))
    links = []
    places = cache(lambda i: (len(texts[i]), _places(texts[i])))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def link(i: int, j: int) -> None:
        links.append((i, j))
        root[top(i)] = top(j)

    for a, b in _near_pairs(members, first, similarity):
        bits = _bits_apart(members["simhash"][a], members["simhash"][b])
        a, b = members["line"][a], members["line"][b]
        _, once = np.unique(np.minimum(a, b) * len(texts) + np.maximum(a, b), return_index=True)
        once = once[np.argsort(bits[once], kind="stable")]
        open_ = []
        for i, j in zip(a[once].tolist(), b[once].tolist(), strict=True):
            if top(i) != top(j):
                if _edits_suffice(texts[i], texts[j], _allowed(texts[i], texts[j], similarity)):
                    link(i, j)
                else:
                    open_.append((i, j))
        pairs = np.array([(i, j) for i, j in open_ if top(i) != top(j)], np.int64).reshape(-1, 2)
        pairs = pairs[~surely_apart(texts, pairs[:, 0], pairs[:, 1], similarity)]
        others: dict[int, list[int]] = {}
        for i, j in pairs.tolist():
            others.setdefault(j, []).append(i)
        for j, open_ in others.items():
            text = texts[j]
            while open_ := [i for i in open_ if top(i) != top(j)]:
                some = [open_.pop()]
                size = len(texts[some[0]])
                if size > LONG:
                    distances = [edit_distance(texts[some[0]], text, _allowed(texts[some[0]], text, similarity))]
                else:
                    while open_ and (size := size + len(texts[open_[-1]])) < TOGETHER:
                        some.append(open_.pop())
                    distances = edit_distances([places(i) for i in some], text, [_allowed(texts[i], text, similarity) for i in some])
                for i, distance in zip(some, distances, strict=True):
                    if top(i) != top(j) and distance <= _allowed(texts[i], text, similarity):
                        link(i, j)
    return links


def _meeting(classes: DataFrame) -> DataFrame:
    """(part, n, line, before, length, simhash) of the classes that share a part with another one."""
    dealt = classes.select("line", "length", "simhash", F.inline("parts"))
    met = dealt.groupBy("part").agg(F.count("*").alias("n"))
    shared = checkpointed(met.filter("n > 1"))
    return checked_join(dealt, shared, ["part"], "inner", right_rows=shared.count())


def _sub_blocks(meeting: DataFrame) -> DataFrame:
    """Deal parts with many members into sub-blocks: every two members meet in exactly one or more (i, j) groups."""
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("line"), parts).cast("int")
    others = F.sequence(F.lit(0), parts - 1)
    return meeting.withColumn("own", own).withColumn("other", F.explode(others)).select(
        "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *_MEMBER
    )


def near_lines(docs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between classes whose lines are near-duplicates."""

    def near(lists: pa.Array) -> pa.Array:
        """The members of each list that may be similar to another, by line; ``before`` counts from the least one."""
        first = lists.offsets.to_numpy()
        members = {name: lists.values.field(name).to_numpy()[first[0]:first[-1]] for name in _MEMBER}
        group = np.repeat(np.arange(len(lists)), np.diff(first))
        kept = np.flatnonzero(_with_partner(members, first - first[0], similarity))
        kept = kept[np.lexsort((members["line"][kept], group[kept]))]
        sizes = np.bincount(group[kept], minlength=len(lists))
        members = {name: values[kept] for name, values in members.items()}
        # Of two members it is known that they may be similar, wherever the part stands.
        held = np.flatnonzero(sizes)
        least = np.minimum.reduceat(members["before"], (np.cumsum(sizes) - sizes)[held]) if len(held) else members["before"]
        members["before"] = np.where(np.repeat(sizes[held] > 2, sizes[held]), members["before"] - np.repeat(least, sizes[held]), 0)
        fields = [pa.array(members[name]).cast(kind) for name, kind in _MEMBER.items()]
        offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names=list(_MEMBER)))

    near_members = F.arrow_udf(near, "array<struct<line:bigint,before:int,length:int,simhash:bigint>>").asNondeterministic()
    groups = _sub_blocks(_meeting(classes)).groupBy("part", "i", "j")
    close = groups.agg(F.collect_list(F.struct(*_MEMBER)).alias("members")).filter(F.size("members") > 1)
    # Similar lines share several parts; the same members in the same places need one look.
    close = close.select(near_members("members").alias("members")).filter(F.size("members") > 1).distinct()
    close = checkpointed(close.select(F.xxhash64("members").alias("group"), F.inline("members")))
    wanted = classes.join(close.select("line").distinct(), "line").select("line", "id", "text_hash", "at")
    raw = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    lines = raw.join(wanted, ["id", "text_hash"]).select("line", F.split("text", "\n")[F.col("at")].alias("raw"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            fields, first = lists.flatten(), lists.offsets.to_numpy()
            members = {name: fields.field(name).to_numpy() for name in _MEMBER}
            lines, held, members["line"] = np.unique(members["line"], return_index=True, return_inverse=True)
            texts = [normal_line(t.encode()).decode() for t in fields.field("raw").take(pa.array(held)).to_pylist()]
            links = np.array(near_links(members, first - first[0], texts, similarity), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(lines[links[:, 0]]), pa.array(lines[links[:, 1]])], names=["a", "b"])

    members = close.join(lines.dropDuplicates(["line"]), "line").groupBy("group").agg(
        F.collect_list(F.struct(*_MEMBER, "raw")).alias("members")
    )
    return members.select("members").mapInArrow(verify, "a bigint, b bigint").distinct()


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float = SIMILARITY) -> DataFrame:
    """(id, text_hash, repeats): per document, the numbers of the lines that an earlier line stands for."""
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = checkpointed(
        texts.select("id", F.xxhash64("text").alias("text_hash"), line_marks("text", similarity).alias("marks"))
        .select("id", "text_hash", F.inline("marks"))
    )
    place = F.struct("id", "text_hash", "at")
    classes = checkpointed(
        lines.groupBy("line").agg(F.min(F.struct("id", "text_hash", "at", "length", "simhash", "parts")).alias("first"), F.count("*").alias("n"))
        .select("line", "n", "first.*")
    )
    group = connected_components(near_lines(texts, classes, similarity))
    grouped = classes.join(group, classes["line"] == group["node"]).select("line", "component", place.alias("place"))
    first = grouped.groupBy("component").agg(F.min("place").alias("first"))
    near = grouped.join(first, "component").select("line", "first")
    exact = classes.filter("n > 1").join(near, "line", "left_anti").select("line", place.alias("first"))
    return (
        lines.join(near.unionByName(exact), "line").filter(place != F.col("first"))
        .groupBy("id", "text_hash").agg(F.collect_set("at").alias("repeats"))
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, removed: str | None = None
) -> DataFrame:
    """Cut repeated lines out of the texts. Rows and other columns stay; ``removed`` names a column for the count."""
    key = unused_name(docs, "_text_hash")
    found = repeated_lines(docs, id_col, text_col, similarity)
    rows = docs.withColumn(key, F.xxhash64(text_col))
    same = (rows[id_col] == found["id"]) & (rows[key] == found["text_hash"])
    repeats = found["repeats"]
    kept = F.filter(F.split(rows[text_col], "\n"), lambda _, i: ~F.array_contains(repeats, i))
    text = F.when(repeats.isNull(), rows[text_col]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else rows[c] for c in docs.columns if c != removed]
    count = [F.coalesce(F.size(repeats), F.lit(0)).cast("bigint").alias(removed)] if removed else []
    return rows.join(found, same, "left").select(*columns, *count)
