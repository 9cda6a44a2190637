"""How far the sources of each language differ in their use of words.

A term is a run of letters (A-Z in either case, lower-cased, and anything
outside ASCII). Each language keeps the terms found in at least ``min_docs``
of its documents. Every source gives every kept term a share, in parts per
billion, smoothed so that no share is zero:
1 + floor(10**9 * (count + 2) / (all counts + 2 * kept terms)). Two shares p
and q diverge by floor((p - q)**2 / (p + q)); all of it is integer arithmetic.

Comparing every pair of sources over every term would touch mostly zero
counts. Instead the sum over all terms is taken as if both counts were zero,
corrected per source for its own terms, and corrected once more for terms that
both sources use. The last correction comes from a prefix tree: a term's row
lists its sources in order with their shares, equal rows are one path with a
multiplicity, and a pair of sources on a path is computed once per node and
ancestor, however many terms run through it.

Null text, language and source count as empty. Sources without kept terms are
compared too. Other columns are ignored; no documents give no rows.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import slices
from strata.operators.joins import checked_join
from strata.operators.keys import checkpointed

MIN_DOCS = 10
TOP_TERMS = 10
SMOOTHING = 2
PARTS = 1_000_000_000
#: A task hands on its counts when it holds this many terms.
HELD_TERMS = 300_000
#: Pairs of cells that a task compares at once.
PAIR_BLOCK = 2_000_000

_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over a bounded part of the input."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in held.items():
            if counts:
                size = len(counts)
                terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
                numbers = [pa.array(map(c.__getitem__, counts), pa.int64()) for c in (counts, docs)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, size), pa.repeat(source, size), terms, *numbers],
                    ["lang", "source", "term", "count", "docs"],
                )
        held.clear()

    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
        for texts in slices(batch["text"]):
            by_group: dict[tuple[str, str], list[list[bytes]]] = {}
            for text, group in zip(texts, groups, strict=False):
                by_group.setdefault(group, []).append(text.translate(_LETTERS).split())
            for group, words in by_group.items():
                counts, docs = held.setdefault(group, (Counter(), Counter()))
                counts.update(chain.from_iterable(words))
                docs.update(chain.from_iterable(map(set, words)))
            if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
                yield from hand_on()
    yield from hand_on()


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Each language's terms found in ``min_docs`` documents or more, with their count in every source that has them."""
    partial = docs.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    # Dealt by term once; both groupings below keep that layout.
    per_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )
    return (
        per_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("cells"))
        .filter(F.col("docs") >= min_docs)
        .drop("docs")
    )


def share(count: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share in parts per billion. Decimals keep the product exact for any count."""
    count = F.col(count) if isinstance(count, str) else count
    top = F.lit(PARTS).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    below = (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")
    return 1 + F.call_function("div", top, below)


def divergence(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _diverge(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shared_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, from rows of terms in sorted order.

    Sorted rows are the tree in depth-first order: a row shares its nodes with
    the row before it up to the first cell that differs. A path cut between two
    batches only becomes two nodes, whose multiplicities add up.
    """
    for batch in batches:
        cells = batch["row"].flatten()
        lengths = batch["row"].value_lengths().to_numpy()
        langs, sources = (a.dictionary_encode() for a in (batch["lang"], cells.field("source")))
        lang, terms = langs.indices.to_numpy(), batch["terms"].to_numpy()
        flat = [a.to_numpy() for a in (sources.indices, cells.field("share"), cells.field("zero"))]
        first = np.concatenate([[0], np.cumsum(lengths)])
        names = len(sources.dictionary)
        width = int(lengths.max(initial=1))
        step = max(1, PAIR_BLOCK // width**2)
        for at in range(0, len(lengths), step):
            part = slice(at, at + step)
            filled = np.arange(width) < lengths[part, None]
            source, p, zero = (np.full(filled.shape, -1) for _ in flat)
            for grid, values in zip((source, p, zero), flat, strict=True):
                grid[filled] = values[first[at]:first[min(at + step, len(lengths))]]
            shared = np.zeros(filled.shape, bool)
            same = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & (lang[part][1:] == lang[part][:-1])[:, None]
            shared[1:] = np.logical_and.accumulate(same, axis=1)
            keys, values = [], []
            for depth in range(1, width):
                heads = np.flatnonzero(~shared[:, depth])
                through = np.add.reduceat(terms[part], heads)
                through, heads = through[filled[heads, depth]], heads[filled[heads, depth]]
                here, here_zero = p[heads, depth, None], zero[heads, depth, None]
                above, above_zero = p[heads, :depth], zero[heads, :depth]
                both = (
                    _diverge(here, above) - _diverge(here, above_zero)
                    - _diverge(here_zero, above) + _diverge(here_zero, above_zero)
                )
                pair = (lang[part][heads, None].astype(np.int64) * names + source[heads, :depth]) * names
                keys.append((pair + source[heads, depth, None]).ravel())
                values.append((both * through[:, None]).ravel())
            if not keys:
                continue
            keys, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, np.concatenate(values))
            columns = {
                "lang": langs.dictionary.take(pa.array(keys // names**2)),
                "low": sources.dictionary.take(pa.array(keys // names % names)),
                "high": sources.dictionary.take(pa.array(keys % names)),
                "value": pa.array(total),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language; ``docs`` has text, lang and source.

    Rows of part ``pair`` give, for every source, every other source of its
    language with their divergence over all kept terms. Rows of part ``term``
    give the ``top_terms`` terms that a source uses more than its language as a
    whole, by divergence. Ranks start at 1; equal values rank by item.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = checkpointed(kept_terms(docs, min_docs))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_count"))
    counts = terms.select("lang", "term", "total", F.inline("cells"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("source_count")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["source_count", "terms", "lang_count"])
    )
    # One row per source: as small as the result's square root.
    groups = checkpointed(groups.withColumn("zero", F.when(F.col("terms") > 0, share(F.lit(0), "source_count", "terms")).otherwise(1)))
    shares = checked_join(counts, groups, ["lang", "source"], "inner").select(
        "lang", "source", "term", "zero", share("count", "source_count", "terms").alias("share"),
        share("total", "lang_count", "terms").alias("lang_share"),
    )
    shares = checkpointed(shares)

    others = groups.select("lang", F.col("source").alias("other"), F.col("zero").alias("other_zero"))
    ordered = [F.least("source", "other").alias("low"), F.greatest("source", "other").alias("high")]
    unused = checked_join(groups, others, "lang", "inner").filter(F.col("source") < F.col("other")).select(
        "lang", *ordered, (F.col("terms") * divergence("zero", "other_zero")).alias("value")
    )
    used = shares.groupBy("lang", "source", "zero", "share").agg(F.count("*").alias("times"))
    own = checked_join(used, others, "lang", "inner").filter(F.col("source") != F.col("other")).select(
        "lang", *ordered,
        (F.col("times") * (divergence("share", "other_zero") - divergence("zero", "other_zero"))).alias("value"),
    )
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "zero"))).alias("row"))
    paths = checkpointed(rows.groupBy("lang", "row").agg(F.count("*").alias("terms"))).orderBy("lang", "row")
    common = paths.mapInArrow(_shared_paths, "lang string, low string, high string, value long")
    pairs = unused.unionByName(own).unionByName(common).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    ways = [F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("low", "high"), ("high", "low"))]
    pairs = pairs.select("lang", "value", F.inline(F.array(*ways)))

    typical = shares.filter(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.col("term").alias("item"), divergence("share", "lang_share").alias("value")
    )
    return _ranked(pairs, "pair").unionByName(_ranked(typical, "term").filter(F.col("rank") <= top_terms))
