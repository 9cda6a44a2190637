"""The source audit against a plain version, on documents made up here."""

import random

import pytest

import brute
from strata.llm import source_divergence


def made_up_documents():
    rng = random.Random(5)
    words = ["harbour", "Été", "the", "THE", "a", "naïve", "x1y", "日本", *(f"w{c}" for c in "abcdefghijklmnop")]
    docs = []
    for i in range(240):
        # One source holds a third of all documents.
        source = "big" if i % 3 == 0 else rng.choice(["s1", "s2", "s3", "", None])
        text = " ".join(rng.choices(words, k=rng.randint(0, 30)))
        docs.append((rng.choice(["en", "en", "de", None]), source, text))
    docs += [("en", "silent", None), ("en", "digits", "1 2 3"), ("fr", "only", "seul"), ("fr", "other", "")]
    return docs + [("en", "long", "the " * 100_000 + "Z" * 50_000)] * 2


@pytest.mark.parametrize("min_docs", [3, 10, 1000])
def test_equals_the_plain_version(spark, monkeypatch, min_docs):
    monkeypatch.setattr(source_divergence, "PAIR_BLOCK", 200)
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int").repartition(4)
    found = [tuple(r) for r in source_divergence.audit_sources(df, min_docs, top_terms=4).collect()]
    plain = [tuple(v or "" for v in doc) for doc in docs]
    assert sorted(found) == sorted(brute.source_divergence(plain, min_docs, 4))


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(docs).collect() == []


def test_large_counts_stay_exact(spark):
    count, total = 3 * 10**15 + 1, 7 * 10**15 + 3
    row = spark.createDataFrame([(count, total, 5)], "c long, n long, v long")
    assert row.select(source_divergence.share("c", "n", "v")).first()[0] == 1 + 10**9 * (count + 2) // (total + 10)
