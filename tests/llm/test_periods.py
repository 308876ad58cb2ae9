"""Periodic runs against a search over every period, on made-up words."""

import random
from hashlib import sha256

from wakeline.llm import periods


def expected(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(pick):
    words = [str(pick.randrange(pick.choice([1, 2, 3, 5, 40]))) for _ in range(pick.choice([0, 1, 5, 12, 13, 30, 60, 100, 200]))]
    for _ in range(pick.randrange(3)):
        if len(words) > 5:
            start, period = pick.randrange(len(words)), 1 + pick.randrange(len(words) // 2)
            for i in range(start + period, min(len(words), start + period * pick.randrange(2, 5))):
                words[i] = words[i - period]
    return words


def test_runs_match_search_over_all_periods():
    pick = random.Random(8)
    for _ in range(1500):
        words = made_up(pick)
        assert periods.periodic_runs(words) == expected(words), words


def test_long_repetitive_texts():
    assert periods.periodic_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    block = [str(i) for i in range(30_000)]
    assert periods.periodic_runs(["x", *block * 3, "y"]) == [(1, 90_000, 30_000)]


def test_collapse_leaves_one_period(spark):
    texts = ["so " + "very " * 14 + "good", "a\tb \n" * 6 + "c", "no run here", "", None, "w " * 11]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periods.collapse_runs(docs).orderBy("doc_id").collect()
    assert [r["collapsed"] for r in found] == ["so very good", "a b c", "no run here", "", "", " ".join("w" * 11)]
    assert [[tuple(run) for run in r["runs"]] for r in found] == [[(1, 14, 1)], [(0, 12, 2)], [], [], [], []]
    first = periods.run_summary(periods.collapse_runs(docs.where("doc_id = 0"))).first()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (1, 1, 14, 1, 14000)
    assert first["runs_sha256"] == sha256(b"1,14,1\n").hexdigest()
    assert periods.collapse_runs(docs.limit(0)).collect() == []
