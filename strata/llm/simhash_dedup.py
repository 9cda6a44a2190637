"""Near-duplicate documents by SimHash, found through a byte-position index.

A fingerprint has eight bytes. Two fingerprints that differ in at most
``max_bits`` bits share at least 8 - max_bits bytes at the same positions:
the guaranteed minimum of matches. An index on single positional bytes would
have only 2048 lists, each with a fixed share of all documents, and tallying
pairs in them would cost the square of the corpus. The index is therefore on
every combination of the guaranteed number of positions: a pair reaches the
minimum tally exactly if it meets in one of these lists.

The members of a list differ in ``max_bits`` bytes only, so a list has at most
256 ** max_bits distinct fingerprints whatever the corpus. Each list is
verified by bit distance inside one call and gives one link per member, not
one per pair. Exact copies share a fingerprint and enter the index once.

Words are lower-cased in A-Z. Null and empty texts have fingerprint zero and
are linked like any other.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import text_function, unused_name
from strata.operators.components import connected_components
from strata.operators.keys import checkpointed

SHINGLE = 3
MAX_BITS = 2
SEED = 42
PAIRWISE = 512
_PART = 100_000


def majority(hashes: list[int]) -> int:
    """The bits set in more than half of the 64-bit hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _PART):
        part = np.array(hashes[start:start + _PART], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    if len(words) < size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    shifted = [words[k:] for k in range(size)]
    return [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted, strict=False))]


def fingerprint(text: Column | str, size: int = SHINGLE) -> Column:
    """SimHash of the text's word shingles, as a signed 64-bit integer."""

    def prepare():
        return lambda texts: pa.array([majority(shingle_hashes(t, size)) for t in texts], pa.int64())

    return text_function(prepare, "bigint")(text)


def as_hex(value: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _pair_roots(x: np.ndarray, max_bits: int) -> np.ndarray:
    near = np.bitwise_count(x[:, None] ^ x) <= max_bits
    roots = np.arange(len(x))
    while True:
        least = np.where(near, roots, len(x)).min(axis=1)
        if (least == roots).all():
            return roots
        roots = least


def _flip_roots(x: np.ndarray, max_bits: int) -> np.ndarray:
    """As _pair_roots for long sorted lists: look up each member's neighbours instead of comparing all pairs."""
    free = [1 << i for i in range(64) if int(np.bitwise_or.reduce(x ^ x[0])) >> i & 1]
    flips = [sum(c) for k in range(1, max_bits + 1) for c in combinations(free, k)]
    roots = np.arange(len(x))
    while True:
        least = roots.copy()
        for flip in flips:
            other = x ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(x, other), len(x) - 1)
            least = np.where(x[at] == other, np.minimum(least, roots[at]), least)
        if (least == roots).all():
            return roots
        roots = least[least]


def list_links(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, pairs (member, smallest member reachable over differences of max_bits)."""
    x = np.sort(members.view(np.uint64))
    roots = _pair_roots(x, max_bits) if len(x) <= PAIRWISE else _flip_roots(x, max_bits)
    linked = roots != np.arange(len(x))
    return np.stack([x[linked], x[roots[linked]]]).view(np.int64)


def _verified(members: Column | str, max_bits: int) -> Column:
    def run(lists: pa.Array) -> pa.Array:
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        found = [list_links(values[a:b], max_bits) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends = np.cumsum([0, *(f.shape[1] for f in found)]).astype(np.int32)
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]))

    return F.arrow_udf(run, "array<struct<a:bigint,b:bigint>>").asNondeterministic()(members)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fingerprint``, distinct) at max_bits or less."""
    combos = [sum(255 << 8 * p for p in c) for c in combinations(range(8), 8 - max_bits)]
    signed = [m - 2**64 if m >> 63 else m for m in combos]
    entries = F.array(*[
        F.struct(F.lit(i).cast("tinyint").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)
    ])
    return (
        fingerprints.select("fingerprint", F.inline(entries))
        .groupBy("positions", "bytes").agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.inline(_verified("members", max_bits)))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id, component_fingerprint) per document.

    component_id is the smallest id reachable over links, component_fingerprint the smallest fingerprint it has there.
    """
    prints = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, size).alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = connected_components(fingerprint_links(firsts, max_bits))
    classes = firsts.join(linked, firsts["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min(F.struct("first", "fingerprint")).alias("least"))
    ids = classes.join(smallest, "component").select(
        "fingerprint", F.col("least.first").alias("component_id"), F.col("least.fingerprint").alias("component_fingerprint")
    )
    return prints.join(ids, "fingerprint").select("id", "fingerprint", "component_id", "component_fingerprint")


def keep_one_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, columns unchanged.

    Rows that repeat an id count once if their texts are near-duplicates too. Rows with a null id can't be ranked and stay.
    """
    ranked = docs.filter(F.col(id_col).isNotNull())
    found = near_duplicates(ranked, id_col, text_col, size, max_bits)
    key, kept_print, own = (unused_name(docs, name) for name in ("_kept_id", "_kept_fingerprint", "_fingerprint"))
    kept = found.filter("id = component_id AND fingerprint = component_fingerprint").select(
        F.col("id").alias(key), F.col("fingerprint").alias(kept_print)
    ).distinct()
    rows = ranked.withColumn(own, fingerprint(text_col, size))
    first = rows.join(kept, (rows[id_col] == kept[key]) & (rows[own] == kept[kept_print])).dropDuplicates([id_col, own])
    return first.select(*docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))
