"""The byte and word models against plain versions that visit node by node."""

import pytest
from pyspark.sql import functions as F

import brute
from strata.llm import context_tree

TEXTS = [
    "The cat sat on the mat. the cat sat", "a cat is a cat", "", None, "ünï cat 日本", "zzz unknown \n words zzz zzz",
    "The cat sat on the mat. the cat sat", "x" * 300, "\x00 odd\tbytes",
]
LEARNED = [True, True, False, True, True, False, True, None, False]


@pytest.mark.parametrize(("depth", "common"), [(5, 1_000), (2, 1_000), (3, 7), (5, 0)])
def test_scores_equal_the_plain_versions(spark, depth, common):
    rows = [(i, text, learn, 1) for i, (text, learn) in enumerate(zip(TEXTS, LEARNED, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, Score int")
    scored = context_tree.score_texts(docs, F.col("learn"), depth=depth, common=common)
    assert scored.columns == ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    found = {row["doc_id"]: row for row in scored.collect()}
    texts = [t or "" for t in TEXTS]
    words, trees = brute.word_scores(texts, LEARNED), brute.tree_scores(texts, LEARNED, depth)
    for i, ((n_tokens, n_known, base), score) in enumerate(zip(words, trees, strict=True)):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (n_tokens, n_known)
        assert found[i]["train_tokens"] == sum(n for (n, _, _), learn in zip(words, LEARNED, strict=True) if learn)
        assert found[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert found[i]["score"] == pytest.approx(score, rel=1e-5)


def test_without_learned_texts_every_decision_is_even(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id bigint, text string")
    row = context_tree.score_texts(docs, F.lit(False)).first()
    assert row["score"] == pytest.approx(brute.tree_scores(["abc"], [False], 5)[0]) and row["n_known"] == 0
