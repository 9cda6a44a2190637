"""Passage dedup with a sketch that is broadcast, and with one that is too large for it."""

import random

import pytest

from strata.llm import substring_dedup

import brute


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: some share passages of 49 to 120 words, one is repeated whole, some have odd contents."""
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    shared = [words(n) for n in (49, 50, 51, 120)]
    made = [" ".join(words(rng.randrange(200)) + shared[i % 4] + words(rng.randrange(200))) for i in range(24)]
    return dict(enumerate([None, "", "x " * 300, *made, made[3], "x " * 90, " ".join(words(30_000) + shared[3])]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)


@pytest.mark.parametrize("max_cells", [substring_dedup.MAX_CELLS, 1])
def test_both_sketches_find_every_repeated_passage(docs, texts, max_cells):
    rows = docs.union(docs.filter("doc_id = 6"))  # a row that is there twice counts once
    found = substring_dedup.remove_repeats(rows, max_cells=max_cells).select("doc_id", "deduped.*").distinct().collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute.without_repeats({i: t or "" for i, t in texts.items()})
    assert substring_dedup.remove_repeats(docs.limit(0), max_cells=max_cells).count() == 0


@pytest.mark.parametrize("max_cells", [substring_dedup.MAX_CELLS, 1])
def test_few_unrepeated_windows_are_candidates(docs, texts, max_cells):
    found = substring_dedup.candidate_windows(docs.selectExpr("doc_id AS id", "text"), 50, max_cells)
    total = sum(max(0, len((t or "").split()) - 49) for t in texts.values())
    repeated = found.groupBy("high", "low").count().filter("count > 1").count()
    assert 0 < repeated <= found.count() < total / 5
