import random

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm.periodic_runs import lyndon_lengths, runs, runs_column


def longest_lyndon(word, order):
    """A Lyndon word is less than all its proper suffixes."""
    ranks = [order(c) for c in word]
    return [max(k for k in range(1, len(ranks) - i + 1)
                if all(ranks[i:i + k] < ranks[j:i + k] for j in range(i + 1, i + k))) for i in range(len(ranks))]


def all_runs(words, times, least):
    found, n = set(), len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, times * period):
                smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q))
                              for q in range(1, period))
                if not smaller:
                    found.add((start, length, period))
            start = end + 1
    return sorted(found)


def random_words(rng):
    words = []
    while len(words) < rng.randrange(1, 60):
        part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 7))]
        words += part * rng.choice([1, 1, 2, 4, 6])
    return words


def test_lyndon_lengths_under_both_orders():
    rng = random.Random(1)
    for _ in range(300):
        words = random_words(rng)[:40]
        assert lyndon_lengths(words) == longest_lyndon(words, lambda c: c)
        assert lyndon_lengths([-c for c in words]) == longest_lyndon(words, lambda c: -c)
    assert lyndon_lengths([]) == []


def test_runs_match_all_periods():
    rng = random.Random(2)
    for _ in range(400):
        words = random_words(rng)
        for times, least in ((4, 6), (2, 2)):
            got = runs(np.array(words, np.int64), times, least)
            assert [tuple(r) for r in got.tolist()] == all_runs(words, times, least), words


def test_column(make_docs):
    no_break = "a\u00a0b " * 6
    docs = make_docs([(1, "go on " * 5 + "now"), (2, None), (3, ""), (4, " \n\t"), (5, no_break),
                      (6, "ha " * 30_000 + "end"), (7, "x x x x x"), (7, "x x x x x"), (8, "y x " * 4 + "x x x x x z")])
    got = docs.select("doc_id", runs_column("text").alias("r")).select("doc_id", "r.*").collect()
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got}
    assert len(got) == 9
    assert by_id == {
        1: (11, [(0, 10, 2)], "go on now"), 2: (0, [], ""), 3: (0, [], ""), 4: (0, [], ""),
        5: (6, [(0, 6, 1)], "a\u00a0b"), 6: (30_001, [(0, 30_000, 1)], "ha end"), 7: (5, [], "x x x x x"),
        8: (14, [(0, 8, 2), (7, 6, 1)], "y x z")}
    assert docs.limit(0).select(runs_column(F.col("text"))).collect() == []
