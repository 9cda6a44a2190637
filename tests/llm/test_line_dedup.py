"""Fuzzy line removal against comparing every pair, on lines made up here."""

import random

import numpy as np

import brute
from strata.llm import line_dedup


def made_up_lines():
    """Lines of random words; copies have one stretch of one to six words replaced, some beyond the similarity."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(400)]
    lines = []
    for _ in range(45):
        line = rng.choices(words, k=rng.randint(6, 25))
        lines.append(line)
        for _ in range(rng.randint(0, 4)):
            at, size = rng.randrange(len(line)), rng.randint(1, 6)
            line = [*line[:at], *rng.choices(words, k=rng.randint(0, size)), *line[at + size:]]
            lines.append(line or ["x"])
    rng.shuffle(lines)
    return [" ".join(line) for line in lines]


def test_groups_equal_comparing_every_pair(spark, monkeypatch):
    lines = made_up_lines()
    first = brute.first_of_similar(lines, 0.8)
    assert len(lines) * 0.2 < len(set(first)) < len(lines) * 0.7
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    for group in (1000, 3):  # many members of a part are dealt over several tasks
        monkeypatch.setattr(line_dedup, "GROUP", group)
        found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
        assert found == {i: line if first[i] == i else "" for i, line in enumerate(lines)}


def test_distances_of_many_texts_at_once():
    lines = [*made_up_lines()[:40], "", "a"]
    texts = [(len(t), line_dedup._places(t)) for t in lines]
    for b in lines[::5]:
        expected = [brute.edit_distance(a, b) for a in lines]
        assert line_dedup.edit_distances(texts, b, [1000] * len(lines)) == expected
        limits = [10] * len(lines)
        assert [d <= 10 for d in line_dedup.edit_distances(texts, b, limits)] == [d <= 10 for d in expected]


def test_simhash_is_the_majority_of_the_words():
    rng = np.random.default_rng(1)
    words, sizes = rng.integers(0, 2**64, 1300, np.uint64), [1, 2, 255, 256, 786]
    first = np.cumsum([0, *sizes])
    for found, a, b in zip(line_dedup.simhashes(words, first), first[:-1], first[1:], strict=True):
        bits = np.unpackbits(words[a:b].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
        assert (np.unpackbits(np.array([found]).view(np.uint8)) == (2 * bits > b - a)).all()


def test_long_lines_and_repeated_rows(spark):
    rng = random.Random(2)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30_000))
    rows = [(1, long), (2, long.replace("a", "b", 500)), (3, long[::-1]), (4, None), (5, "one\ntwo\none"), (5, "one\ntwo\none"), (None, "one")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, line int")
    found = sorted(((r.doc_id or 0, r.text, r.line) for r in line_dedup.remove_repeated_lines(docs).collect()), key=str)
    expected = [(1, long, 7), (2, "", 7), (3, long[::-1], 7), (4, None, 7), (5, "one\ntwo", 7), (5, "one\ntwo", 7), (0, "one", 7)]
    assert found == sorted(expected, key=str)


def test_distances_are_worked_out_only_for_pairs_that_may_be_similar(monkeypatch):
    # Made-up lines of few words: all begin alike and differ behind that; every tenth comes again with an edit.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh é", k=rng.randint(3, 8))).strip() or "a" for _ in range(60)]
    common = " ".join(rng.choices(words, k=12))
    lines = [f"{common} {' '.join(rng.choices(words, k=rng.randint(25, 30)))}" for _ in range(60)]
    lines += [line.replace(line[90:100], "other") for line in lines[::10]] + ["short line", "short lines", "tiny"]
    first = np.array([0, len(lines)])
    members = {
        "line": np.arange(len(lines)), "before": np.zeros(len(lines), np.int32),
        "length": np.array([len(t) for t in lines], np.int32), "simhash": np.zeros(len(lines), np.int64),
    }
    a, b = np.triu_indices(len(lines), 1)
    similar = np.array([line_dedup.edit_distance(lines[i], lines[j]) <= 0.2 * max(len(lines[i]), len(lines[j])) for i, j in zip(a, b, strict=True)])
    apart = line_dedup.surely_apart(lines, a, b, 0.8)
    assert similar.sum() >= 7 and not (apart & similar).any()

    compared = []
    exact = line_dedup.edit_distances
    monkeypatch.setattr(line_dedup, "edit_distances", lambda texts, *rest: compared.extend(texts) or exact(texts, *rest))
    links = line_dedup.near_links(members, first, lines, 0.8)
    assert {tuple(sorted(pair)) for pair in links} == set(zip(a[similar].tolist(), b[similar].tolist(), strict=True))
    assert len(compared) < len(a) / 10
