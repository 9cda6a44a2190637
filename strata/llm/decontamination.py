"""Removing benchmark passages from training texts.

Every benchmark item is cut into windows of ``n`` words (a shorter item is
one window). The windows form a hash set that is broadcast to the tasks
scanning the documents. A document's words are first marked as known or
unknown to the benchmark; only runs of known words as long as a window are
looked up, and a lookup compares the words themselves, so hits are exact.

The broadcast is bounded: items are dealt into blocks of at most
``block_bytes`` of text, and a larger benchmark is scanned block by block, one
job after another, with the hits joined, so any size of benchmark gives whole
results.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z in lower case. Null and empty texts, on either side, have no words.
Items with a null id still hit but are not listed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import text_function, unused_name
from strata.operators.keys import checkpointed

WINDOW = 13
BLOCK_BYTES = 16 * 1024 * 1024

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])
_HITS_SQL = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_NORMAL = bytes(
    i if i >= 128 or chr(i).isalnum() and not chr(i).isupper() else i + 32 if chr(i).isupper() else 32
    for i in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class Windows:
    """Item ids by window, per window length, and the words that occur in any window."""

    def __init__(self, items: list[tuple[str | None, bytes]], n: int = WINDOW):
        self.by_length: dict[int, dict[bytes, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        self.known: set[bytes] = set()
        for item_id, text in items:
            words = normal_words(text)
            size = min(n, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.by_length[size][b" ".join(words[i:i + size])].add(item_id)
            self.known.update(words)
        self.by_length = {size: dict(found) for size, found in self.by_length.items()}

    def hits(self, text: bytes) -> dict:
        words = normal_words(text)
        marks = bytes(map(self.known.__contains__, words))
        spans, items = [], set()
        for size, windows in self.by_length.items():
            run, start, first = b"\1" * size, marks.find(b"\1" * size), len(spans)
            while start >= 0:
                found = windows.get(b" ".join(words[start:start + size]))
                if found:
                    items |= found
                    if len(spans) > first and start <= spans[-1]["end"]:
                        spans[-1]["end"] = start + size
                    else:
                        spans.append({"start": start, "end": start + size})
                start = marks.find(run, start + 1)
        return {"n_words": len(words), "spans": spans, "items": sorted(items - {None})}


def _blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_bytes``, one at a time on the driver."""
    items = items.select(F.col(id_col).cast("string").alias("id"), F.encode(F.col(text_col), "utf-8").alias("text"))
    items = items.filter(F.length("text") > 0).distinct()
    total = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    count = math.ceil(total / block_bytes) or 1
    for block in range(count):
        rows = items if count == 1 else items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block)
        yield [(row["id"], bytes(row["text"])) for row in rows.collect()]


def covered(spans: Column) -> Column:
    """Number of positions in the union of (start, end) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(span["end"], state["end"]).alias("end"), (state["total"] + fresh).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["total"])


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    n: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    into: str = "contamination",
) -> DataFrame:
    """Add column ``into``: a struct of n_words, spans (hit word ranges), items (ids with a hit) and n_hit.

    A column that already has this name is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]

    def hits(items: list[tuple]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items, n))

        def prepare():
            return lambda texts: pa.array([shared.value.hits(t) for t in texts], _HITS)

        return text_function(prepare, _HITS_SQL)(text_col)

    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    first, second = next(blocks), next(blocks, None)
    found = unused_name(docs, "_hits")
    spans, items = F.col(f"{found}.spans"), F.col(f"{found}.items")
    if second is None:
        out = docs.withColumn(found, hits(first))
    else:
        row = unused_name(docs, "_row")
        rows = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
        # A job for each block, so that a task holds one; only the rows that are hit are kept.
        more = [
            checkpointed(rows.select(row, hits(block).alias(found)).filter(F.size(spans) > 0)) for block in chain([second], blocks)
        ]
        others = reduce(DataFrame.unionByName, more).groupBy(row).agg(
            F.flatten(F.collect_list(spans)).alias("more_spans"), F.flatten(F.collect_list(items)).alias("more_items")
        )
        others = others.select(row, F.struct("more_spans", "more_items").alias(f"{found}_more"))
        out = rows.withColumn(found, hits(first)).join(others, row, "left")
        spans = F.concat(spans, F.coalesce(F.col(f"{found}_more.more_spans"), F.array()))
        items = F.concat(items, F.coalesce(F.col(f"{found}_more.more_items"), F.array()))
    result = F.struct(
        F.col(f"{found}.n_words").alias("n_words"),
        F.array_sort(spans).alias("spans"),
        F.array_sort(F.array_distinct(items)).alias("items"),
        covered(spans).alias("n_hit"),
    )
    return out.select(*columns, result.alias(into))


def is_contaminated(hits: Column, per_hit: int = 20) -> Column:
    """Whether at least one in ``per_hit`` words lies in a benchmark window."""
    return (hits["n_hit"] > 0) & (F.lit(per_hit) * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents without those that hold a benchmark passage; columns and other rows stay as they are."""
    into = unused_name(docs, "_contamination")
    marked = mark_contamination(docs, benchmark, text_col, into=into, **options)
    return marked.filter(~is_contaminated(F.col(into))).drop(into)
