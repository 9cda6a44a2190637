"""Toxicity scores from positive and unlabelled texts.

Confirmed toxic texts are the positives; every other text is unlabelled, so it
may be toxic too. The classifier minimises the non-negative estimate of the
risk under the class prior p:

    p * loss(positives, 1) + max(0, loss(unlabelled, 0) - p * loss(positives, 0))

Features are runs of ``GRAM`` bytes of the lower-cased text, chosen for being
more frequent among positives, and valued by log(1 + count), so one insult
counts the same in a short and in a long text. Several classifiers are trained
in parallel tasks, each on its own bounded sample, and their probabilities are
averaged. Scoring reads every text whole. Null and empty texts have no
features and get the score of the bias.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import slices, text_function

GRAM = 5
FEATURES = 256
LEAST = 3  # positive texts that must hold a feature
MODELS = 3
POSITIVES, UNLABELLED = 1_000, 4_000  # texts sampled for each classifier
SAMPLE_BYTES = 32 * 1024 * 1024  # of positives, and of unlabelled texts, for each classifier
STEPS = 300
RIDGE = 1e-3
_SLOTS = 20
_TRAINED = "model int, gram binary, weight binary, bias double"


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of GRAM bytes as an integer, and the number of the text it starts in."""
    data = np.frombuffer((b"\n" * GRAM).join([b"", *(t.lower() for t in texts), b""]), np.uint8).astype(np.uint64)
    runs = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        runs |= data[i:i + len(runs)] << np.uint64(8 * i)
    begins = np.cumsum([0, *(len(t) + GRAM for t in texts)])
    return runs, begins


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)


class Features:
    """Counts of the chosen grams per text. Few runs pass the slot table; those are looked up exactly."""

    def __init__(self, chosen: np.ndarray):
        self.chosen = np.sort(chosen) if len(chosen) else np.zeros(1, np.uint64)
        self.maybe = np.zeros(1 << _SLOTS, bool)
        self.maybe[_slot(self.chosen)] = True

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, log(1 + count)) of the features that occur."""
        runs, begins = grams(texts)
        at = np.flatnonzero(self.maybe[_slot(runs)])
        feature = np.minimum(np.searchsorted(self.chosen, runs[at]), len(self.chosen) - 1)
        found = self.chosen[feature] == runs[at]
        text = np.minimum(np.searchsorted(begins, at[found], side="right") - 1, len(texts) - 1)
        cell, count = np.unique(text * len(self.chosen) + feature[found], return_counts=True)
        return cell // len(self.chosen), cell % len(self.chosen), np.log1p(count)


def _document_frequency(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    seen = [np.unique(grams([t])[0]) for t in texts]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)


def _inside_word(gram: np.ndarray) -> np.ndarray:
    """Whether no white space stands between other bytes, which would tie a feature to a word's neighbours."""
    inner = [(gram >> np.uint64(8 * i)) & np.uint64(255) for i in range(1, GRAM - 1)]
    return np.all([byte > 32 for byte in inner], axis=0)


def choose_features(positive: list[bytes], unlabelled: list[bytes], prior: float, size: int = FEATURES) -> np.ndarray:
    """The grams that are typical of positives: frequency times log-odds against clean texts.

    A gram's frequency among clean texts is what its frequency among the
    unlabelled texts leaves after the share that toxic texts explain.
    """
    gram, n = _document_frequency(positive)
    other, m = _document_frequency(unlabelled)
    at = np.minimum(np.searchsorted(other, gram), max(0, len(other) - 1))
    among = np.where(other[at] == gram, m[at], 0) if len(other) else np.zeros(len(gram))
    share = n / max(1, len(positive))
    clean = (np.maximum(among - prior * share * len(unlabelled), 0) + 2) / max(1, len(unlabelled))
    typical = np.flatnonzero((n >= LEAST) & (share > 5 * clean) & _inside_word(gram))
    gain = share * np.log(share / clean)
    return gram[typical[np.argsort(-gain[typical], kind="stable")[:size]]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dense(features: Features, texts: list[bytes]) -> np.ndarray:
    out = np.zeros((len(texts), len(features.chosen)))
    row, column, value = features.counts(texts)
    out[row, column] = value
    return out


def train(positive: list[bytes], unlabelled: list[bytes], prior: float, steps: int = STEPS) -> tuple:
    """Grams, their weights and the bias of a logistic model under the non-negative risk."""
    features = Features(choose_features(positive, unlabelled, prior))
    x_p, x_u = _dense(features, positive), _dense(features, unlabelled)
    w, bias = np.zeros(x_p.shape[1]), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        s_p, s_u = _sigmoid(x_p @ w + bias), _sigmoid(x_u @ w + bias)
        negative = -np.log(1 - s_u + 1e-12).mean() + prior * np.log(1 - s_p + 1e-12).mean()
        up, down = prior * (s_p - 1) / len(s_p), (s_u / len(s_u), -prior * s_p / len(s_p))
        if negative >= 0:
            g_p, g_u = up + down[1], down[0]
        else:  # the estimate fell below zero: step back instead of fitting the noise
            g_p, g_u = -down[1], -down[0]
        gradient = np.append(x_p.T @ g_p + x_u.T @ g_u + RIDGE * w, g_p.sum() + g_u.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return features.chosen, w, bias


def _sample(rows: DataFrame, size: int) -> DataFrame:
    """(model, id): for each model its own ``size`` rows, by the order of a hash of the id."""
    ids = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(size * MODELS)
    return ids.withColumn("model", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(MODELS)).cast("int"))


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    sample_bytes: int = SAMPLE_BYTES,
) -> list:
    """Train MODELS classifiers on ``docs``, whose rows are all unlabelled but for the toxic ones of ``labels``.

    Both tables hold only rows that may be learned from. At most
    MODELS * (POSITIVES + UNLABELLED) texts are read for training, and of either
    kind no further text once a classifier's sample has ``sample_bytes``. The
    prior is the share of toxic rows among the labels, at most one half, as the
    labels may have been chosen for being suspicious. Without any positive text
    the result is empty.
    """
    toxic = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(toxic_col).alias("toxic"))
    share = toxic.agg(F.avg("toxic")).first()[0]
    if not share:
        return []
    prior = min(share, 0.5)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = _sample(toxic.filter("toxic = 1"), POSITIVES).withColumn("positive", F.lit(True))
    chosen = known.unionByName(_sample(texts, UNLABELLED).withColumn("positive", F.lit(False)))

    def each(rows: pd.DataFrame) -> pd.DataFrame:
        raw = np.array([(t or "").encode() for t in rows["text"]], object)
        positive = rows["positive"].to_numpy(bool)
        if positive.all() or not positive.any():
            return pd.DataFrame({"model": [], "gram": [], "weight": [], "bias": []})
        gram, weight, bias = train(list(raw[positive]), list(raw[~positive]), prior)
        return pd.DataFrame({"model": rows["model"][:1], "gram": [gram.tobytes()], "weight": [weight.tobytes()], "bias": [bias]})

    earlier = Window.partitionBy("model", "positive").orderBy(F.xxhash64("id"), "id", F.xxhash64("text"))
    size = F.coalesce(F.sum(F.octet_length("text")).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sample = texts.join(F.broadcast(chosen), "id").withColumn("size", size).filter(F.col("size") < sample_bytes)
    models = sample.groupBy("model").applyInPandas(each, _TRAINED).collect()
    return [(np.frombuffer(m["gram"], np.uint64), np.frombuffer(m["weight"]), m["bias"]) for m in sorted(models)]


def toxicity(text: Column | str, models: list) -> Column:
    """Probability that the text is toxic: the mean over the classifiers; 0 without any."""

    def prepare():
        features = Features(np.unique(np.concatenate([np.zeros(1, np.uint64), *(gram for gram, _, _ in models)])))
        weights = np.zeros((len(models), len(features.chosen)))
        for own, (gram, weight, _) in zip(weights, models, strict=True):
            own[np.searchsorted(features.chosen, gram)] = weight

        def compute(texts: list[bytes]) -> pa.Array:
            row, column, value = features.counts(texts)
            total = np.zeros(len(texts))
            for own, (_, _, bias) in zip(weights, models, strict=True):
                total += _sigmoid(np.bincount(row, value * own[column], len(texts)) + bias)
            return pa.array(total / max(1, len(models)), pa.float64())

        return compute

    return text_function(prepare, "double")(text)
