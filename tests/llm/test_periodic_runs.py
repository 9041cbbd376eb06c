"""Periodic runs against a plain search, on made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest

from content_lake.llm import periodic_runs


def plain_runs(words: list[str], min_length: int = 24) -> list[tuple[int, int, int]]:
    """Runs found by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for end, equal in enumerate(same):
            if not equal:
                length = end - start + period
                stretch = words[start : end + period]
                if length >= max(min_length, 3 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                    found.append((start, length, period))
                start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_words(rng: random.Random) -> list[str]:
    """Made-up words: noise, stretches from a few words, and repeated phrases cut anywhere."""
    words, size = [], rng.choice([0, 20, 60, 200])
    while len(words) < size:
        if rng.randrange(3):
            phrase = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(1, 20))]
            words += (phrase * 8)[: rng.randrange(1, 7 * len(phrase) + 1)]
        else:
            words += [str(rng.randrange(rng.choice([3, 50]))) for _ in range(rng.randrange(12))]
    return words


def test_runs_match_a_plain_search():
    rng, total = random.Random(0), 0
    for _ in range(1500):
        words = made_words(rng)
        expected = plain_runs(words)
        runs, collapsed = periodic_runs.text_runs("\n ".join(words), 24)
        assert runs == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed.split() == [w for i, w in enumerate(words) if i not in gone]
        total += len(expected)
    assert total > 500


def test_texts_of_a_table(spark):
    # made-up texts: nulls, no words, a very long repetition, equal exponents, a blank that is no separator
    rows = [(1, None), (2, ""), (3, " \n"), (4, "tick tock " * 60_000), (5, "x " * 30 + "end " + "a b " * 30), (5, "once only"), (None, "y " * 23), (6, "p\xa0q " * 24)]
    documents = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, runs string").repartition(3)
    got = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs.periodic_runs(documents).collect()}
    assert got == {
        (1, ""): [], (2, ""): [], (3, ""): [], (4, "tick tock"): [(0, 120_000, 2)], (5, "x end a b"): [(0, 30, 1), (31, 60, 2)],
        (5, "once only"): [], (None, " ".join("y" * 23)): [], (6, "p\xa0q"): [(0, 24, 1)],
    }
    report = {(r["doc_id"], r["n_runs"]): r for r in periodic_runs.run_report(documents).collect()}
    assert tuple(report[5, 2])[2:6] == (0, 30, 1, 30_000) and tuple(report[1, 0])[2:6] == (None,) * 4
    assert periodic_runs.run_report(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(documents, 10)
