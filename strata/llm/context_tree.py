"""Scoring texts with a context-tree-weighted byte model, and with a word model beside it.

Every byte is coded as eight binary decisions. A decision has a context tree
over the preceding DEPTH bytes; each node of it counts zeros and ones, which
gives the Krichevsky-Trofimov estimate. Weighting mixes, from the leaves to
the root, a node's own estimate with that of its children, in proportion to how
well each explained the learned texts, so every depth contributes. The
code length of a byte is minus the logarithm of its mixed probability. Where a
context was never followed further, its last known node stands for the rest.

The counts of all byte runs of length DEPTH + 1 carry the whole model. Tasks
count them per slice and Spark adds them up. The trees are cut below two context
bytes: the parts are built in separate tasks, which mix the estimates from there
down for every run, and only the sums of the nodes above, at most 256 for each
last byte, are gathered to finish the mixture.

The word model gives each word the frequency (c + 1/2) / (N + (V + 1) / 2).

Either model thus gives every symbol, a byte run or a word, one number to add
up, in a table that grows with the corpus. The COMMON most frequent symbols are
broadcast; the others are joined to the texts they occur in by a shuffle.

A-Z are lower-cased. A text ends with an end symbol in either model, so null
and empty texts have one token and the probability of that symbol. Words are
identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import slices, struct_array, text_function
from strata.llm.word_hashes import Words
from strata.operators.keys import checkpointed

DEPTH = 5  # 2 to 7: a run of depth + 1 bytes is one integer
COMMON = 2_000_000  # symbols of each model that are broadcast, about 20 bytes each
TREE_GROUPS = 1024  # tasks that build the trees, unless there are fewer pairs of context bytes
END = b"\xff"  # never part of UTF-8
END_WORD = 0
_CUT = 2  # context bytes above the parts of the trees
_SLOT_BITS = 21

_BUILT = "key bigint, seen bigint, ones array<float>, zeros_seen double, ones_seen double, weighted double"


def byte_runs(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and the end of each text: it and the ``depth`` bytes before it, newest in the low byte.

    Also returns where each text's runs begin, and the total.
    """
    pad = END * depth
    data = np.frombuffer(pad + b"".join(t.lower() + pad for t in texts), np.uint8).astype(np.uint64)
    size = len(data) - depth
    runs = np.zeros(size, np.uint64)
    for back in range(depth + 1):
        runs |= data[depth - back:depth - back + size] << np.uint64(8 * back)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + depth) - depth
    coded = np.ones(size, bool)
    coded[(ends[:, None] + np.arange(1, depth)).ravel()] = False
    return runs[coded], np.concatenate([[0], np.cumsum(lengths + 1)])


def _low(values: np.ndarray, count: int) -> np.ndarray:
    """The newest ``count`` bytes of runs or nodes."""
    return values & np.uint64((1 << 8 * count) - 1)


def decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(8, n) keys and bits: a key is the run with its newest byte replaced by the bits decided before, after a 1."""
    byte, bit = runs & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    before = np.uint64(1) << bit | byte >> (np.uint64(8) - bit)
    return (runs & ~np.uint64(255)) | before, (byte >> (np.uint64(7) - bit) & np.uint64(1)).astype(bool)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    shift = np.log(np.prod([x + k for k in range(8)], axis=0))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log-probability of a node, and the share of its own estimate in it."""
    weighted = np.logaddexp(own, below) - math.log(2)
    return weighted, np.exp(own - math.log(2) - weighted)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def mix_parts(runs: np.ndarray, counts: np.ndarray, depth: int = DEPTH, top: int = _CUT) -> tuple[np.ndarray, tuple]:
    """The trees' parts from ``top`` context bytes down, built from the runs that have a count.

    Returns the mixed probability of a one for each of the eight decisions of
    every run, NaN where its context isn't known to that depth; and the topmost
    nodes as (keys, zeros, ones, weighted log-probability).
    """
    keys, bits = decisions(runs)
    learned = counts > 0
    weights = np.broadcast_to(counts[learned].astype(float), (len(keys), learned.sum()))
    levels = []
    for d in range(depth, top - 1, -1):
        if d == depth:
            key, at = np.unique(keys[:, learned], return_inverse=True)
            at, one = at.ravel(), bits[:, learned]
            zeros = np.bincount(at, np.where(one, 0, weights).ravel(), len(key))
            ones = np.bincount(at, np.where(one, weights, 0).ravel(), len(key))
            weighted, share = _log_estimate(zeros, ones), np.ones(len(key))
        else:
            below = levels[-1]
            key, parent = np.unique(_low(below["key"], d + 1), return_inverse=True)
            zeros, ones, rest = (np.bincount(parent, below[n], len(key)) for n in ("zeros", "ones", "weighted"))
            weighted, share = _weigh(_log_estimate(zeros, ones), rest)
            below["parent"] = parent
        levels.append({"key": key, "zeros": zeros, "ones": ones, "weighted": weighted, "share": share})
    mixed, left = np.zeros(len(key)), np.ones(len(key))
    for level in reversed(levels):
        if level is not levels[-1]:
            mixed, left = mixed[level["parent"]], left[level["parent"]]
        estimate = _estimate(level["zeros"], level["ones"])
        level["one"] = mixed + left * estimate
        mixed, left = mixed + left * level["share"] * estimate, left * (1 - level["share"])

    found, open_ = np.full(keys.size, np.nan), np.arange(keys.size)
    for d, level in zip(range(depth, top - 1, -1), levels, strict=True):
        if len(level["key"]):
            wanted = _low(keys.ravel()[open_], d + 1)
            at = np.minimum(np.searchsorted(level["key"], wanted), len(level["key"]) - 1)
            known = level["key"][at] == wanted
            found[open_[known]] = level["one"][at[known]]
            open_ = open_[~known]
    return found.reshape(keys.shape), (key, zeros, ones, weighted)


class TreeTops:
    """The root and the nodes of one context byte, from the sums (3, 65536) of the nodes below them: zeros, ones, weighted."""

    def __init__(self, sums: np.ndarray):
        zeros, ones, below = sums
        weighted, share = _weigh(_log_estimate(zeros, ones), below)
        estimate, seen = _estimate(zeros, ones), zeros + ones > 0
        zeros, ones, below = (x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, weighted))
        root, root_share = (np.tile(x, 256) for x in (_estimate(zeros, ones), _weigh(_log_estimate(zeros, ones), below)[1]))
        self.mixed = root_share * root + (1 - root_share) * share * estimate
        self.left = (1 - root_share) * (1 - share)
        self.alone = np.where(seen, root_share * root + (1 - root_share) * estimate, root)

    def log10(self, runs: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Log-probability of each run's newest byte after the others, given what ``mix_parts`` found for it."""
        keys, bits = decisions(runs)
        node = _low(keys, 2).astype(np.int64)
        one = np.where(np.isnan(ones), self.alone[node], self.mixed[node] + self.left[node] * ones)
        return np.log10(np.where(bits, one, 1 - one)).sum(axis=0)


def _lower_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of all texts, and where each text's begin."""
    words = Words([t.lower() for t in texts])
    return np.insert(words.hashes, words.first[1:], END_WORD), words.first + np.arange(len(words.first))


def count_symbols(docs: DataFrame, learn: Column, text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """(word, key, n, seen): how often each word hash and each byte run occurs in the texts to learn from, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learned in (True, False):
                for part in slices(batch.filter(pc.equal(batch["learn"], learned))["text"]):
                    for word, symbols in ((True, _lower_words(part)[0]), (False, byte_runs(part, depth)[0])):
                        key, n = np.unique(symbols, return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"word": np.full(len(key), word), "key": key.view(np.int64), "n": n * learned, "seen": n}
                        )

    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = texts.mapInArrow(count, "word boolean, key bigint, n bigint, seen bigint")
    return counted.groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def run_values(runs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, seen, value): the log10 probability of every run's newest byte. Without learned texts every decision is even."""

    def build(rows: pa.Table) -> pa.Table:
        run = rows["key"].to_numpy().view(np.uint64)
        ones, (key, *sums) = mix_parts(run, rows["n"].to_numpy(), depth)
        flat = pa.array(ones.T.ravel().astype(np.float32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, 8, dtype=np.int32)), flat)
        names = ["key", "seen", "ones", "zeros_seen", "ones_seen", "weighted"]
        none = pa.nulls(len(run), pa.float64())
        values = pa.table([rows["key"], rows["seen"], lists, none, none, none], names)
        nodes = [pa.array(key.view(np.int64)), pa.nulls(len(key), pa.int64()), pa.nulls(len(key), lists.type), *(pa.array(x.astype(float)) for x in sums)]
        return pa.concat_tables([values, pa.table(nodes, names)])

    context = F.shiftright("key", 8).bitwiseAND(F.lit(256**_CUT - 1))
    group = F.pmod(F.xxhash64(context), F.lit(TREE_GROUPS)).alias("group")
    built = checkpointed(runs.select("key", "n", "seen", group).groupBy("group").applyInArrow(build, _BUILT))
    nodes = built.filter("ones IS NULL").groupBy(F.col("key").bitwiseAND(F.lit(65535)).alias("node"))
    sums = np.zeros((3, 65536))
    for node, *found in nodes.agg(F.sum("zeros_seen"), F.sum("ones_seen"), F.sum("weighted")).collect():
        sums[:, node] = found
    tops = TreeTops(sums)

    def finish(keys: pa.Array, ones: pa.Array) -> pa.Array:
        found = ones.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, 8).T
        return pa.array(tops.log10(keys.to_numpy().view(np.uint64), found))

    value = F.arrow_udf(finish, "double")
    return built.filter("ones IS NOT NULL").select("key", "seen", value("key", "ones").alias("value"))


class Values:
    """Numbers by key. Most keys, the most frequent among them, are found in a table of slots, the others by search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, seen: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        often = np.argsort(seen[order], kind="stable")
        self.slots[self._slot(self.keys[often])] = often  # the last one written stays

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key; NaN for those not held."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        out = self.values[at]
        out[other[self.keys[at[other]] != keys[other]]] = np.nan
        return out


def _common(symbols: DataFrame, most: int) -> tuple[int, Values]:
    """The least power of two such that at most ``most`` symbols are seen as often, and the values of those."""
    sizes = symbols.groupBy(F.floor(F.log2("seen")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 2**62
    for power, count in sizes:
        total += count
        if total > most:
            break
        least = 2**power
    rows = symbols.filter(F.col("seen") >= least).select("key", "value", "seen").toArrow()
    key, value, seen = (rows[name].to_numpy() for name in ("key", "value", "seen"))
    return least, Values(key.view(np.uint64), value, seen)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])[first]
    return total[1:] - total[:-1]


def common_part(text: Column | str, shared, depth: int = DEPTH) -> Column:
    """Per text: n_tokens, n_known, the sums of the common words' and runs' values, and the other words and runs."""
    numbers = {"n_tokens": pa.int64(), "n_known": pa.int64(), "words": pa.float64(), "runs": pa.float64()}
    returns = "struct<n_tokens:bigint,n_known:bigint,words:double,runs:double,other_words:array<bigint>,other_runs:array<bigint>>"

    def prepare():
        word_values, values_of_runs = shared.value

        def split(keys: np.ndarray, first: np.ndarray, values: Values) -> tuple:
            value = values(keys)
            other = np.isnan(value)
            offsets = np.concatenate([[0], np.cumsum(other)])[first].astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[other].view(np.int64)))
            return _sums(value > 0, first), _sums(np.where(other, 0.0, value), first), rest

        def compute(texts: list[bytes]) -> pa.Array:
            words, first = _lower_words(texts)
            known, word_sum, other_words = split(words, first, word_values)
            _, run_sum, other_runs = split(*byte_runs(texts, depth), values_of_runs)
            found = {"n_tokens": np.diff(first), "n_known": known, "words": word_sum, "runs": run_sum}
            return struct_array(found | {"other_words": other_words, "other_runs": other_runs}, numbers)

        return compute

    return text_function(prepare, returns)(text)


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", depth: int = DEPTH, common: int = COMMON) -> DataFrame:
    """Score every row of ``docs`` by models learned from the rows for which ``learn`` is true.

    Returns the other columns of ``docs`` with n_tokens, n_known, train_tokens,
    base_score (word model) and score (context trees), both as log10. Columns
    of ``docs`` with one of these names are replaced.
    """
    counts = checkpointed(count_symbols(docs, learn, text_col, depth))
    words = counts.filter("word")
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # Positive exactly for learned words.
    words = words.select("key", "seen", F.log10(F.col("n") + 0.5).alias("value"))
    runs = checkpointed(run_values(counts.filter("NOT word"), depth))
    (least_word, common_words), (least_run, common_runs) = _common(words, common), _common(runs, common)
    shared = docs.sparkSession.sparkContext.broadcast((common_words, common_runs))

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col and c.lower() not in added]
    rows = checkpointed(docs.select(
        F.struct(*others).alias("row"), common_part(text_col, shared, depth).alias("common"), F.monotonically_increasing_id().alias("at")
    ))
    rare = words.filter(F.col("seen") < least_word).withColumn("word", F.lit(True)).unionByName(
        runs.filter(F.col("seen") < least_run).withColumn("word", F.lit(False))
    )
    met = rows.select("at", F.lit(True).alias("word"), F.explode("common.other_words").alias("key")).unionByName(
        rows.select("at", F.lit(False).alias("word"), F.explode("common.other_runs").alias("key"))
    )
    value, word = F.col("value"), F.col("word")
    joined = met.join(rare, ["word", "key"]).groupBy("at").agg(
        F.count_if(word & (value > 0)).alias("n_known"),
        F.sum(F.when(word, value).otherwise(0)).alias("words"),
        F.sum(F.when(word, 0).otherwise(value)).alias("runs"),
    )

    def total(name: str) -> Column:
        return F.col(f"common.{name}") + F.coalesce(joined[name], F.lit(0))

    n_tokens = F.col("common.n_tokens")
    return rows.join(joined, "at", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        total("n_known").alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (total("words") - n_tokens * math.log10(n_train + 0.5 * (n_distinct + 1))).alias("base_score"),
        total("runs").alias("score"),
    )
