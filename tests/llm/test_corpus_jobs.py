"""What the corpus jobs return for stored tables, against plain versions: digests, limits and verdicts."""

import os

import pytest

from strata.llm import queries

import brute


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_secrets(spark, folder, texts):
    found = rows(queries.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    for i, text in texts.items():
        spans = brute.base_secrets(text)
        counts = [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert found[i] == (*counts, brute.sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))


def test_quality(spark, folder, texts):
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = rows(queries.document_quality(spark, folder), *measures, "base_failed", "kept")
    for i, text in texts.items():
        m = brute.quality(text)
        failed = m["n_words"] < 10 or 100 * m["n_repeat_words"] > 20 * m["n_words"]
        assert found[i][:6] == (*(m[c] for c in measures), failed)
        assert not (failed and found[i][6])


def test_near_duplicates(spark, folder, texts):
    prints = {i: brute.fingerprint(t) for i, t in texts.items()}
    groups = brute.simhash_components(prints)
    found = rows(queries.document_fingerprints(spark, folder), "fingerprint", "component_id")
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_repeated_passages(spark, folder, texts):
    found = rows(queries.documents_without_repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert found == {i: (n, gone, brute.sha(kept)) for i, (n, gone, kept) in brute.without_repeats(texts).items()}


def test_contamination(spark, folder, texts):
    items = [(r.item_id, r.text or "") for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = rows(queries.document_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for i, text in texts.items():
        n, hit, ids = brute.contamination(text, items)
        assert found[i] == (n, hit, len(ids), brute.sha(",".join(ids)), hit > 0 and 20 * hit >= n)
