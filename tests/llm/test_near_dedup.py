import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeshore.llm import bag_minhash, near_dedup
from lakeshore.llm.bag_minhash import shingles, signatures
from lakeshore.llm.components import connected_components
from lakeshore.llm.near_dedup import drop_near_duplicates, near_duplicate_classes, similarities


def bag(text, size=5):
    words = text.lower().split()
    return Counter(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else Counter()


def similarity(left, right):
    left, right = bag(left), bag(right)
    return sum((left & right).values()) / max(1, sum((left | right).values()))


def classes_of(rows):
    found = defaultdict(set)
    for r in rows:
        found[r["class"]].add(r.id)
    return {frozenset(ids) for ids in found.values()}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_agreement_estimates_weighted_similarity():
    rng = random.Random(1)
    text = " ".join(f"w{i % 90}" for i in range(300))
    texts = [text, edited(rng, text, 6), text + " " + text[:400], "short one"]
    found = shingles(texts)
    times = signatures(*found, len(texts), 4096)
    for i in range(len(texts)):
        for j in range(i):
            expected = similarity(texts[i], texts[j])
            assert abs((times[i] == times[j]).mean() - expected) < 0.03
            assert np.isclose(similarities([texts[i]], [texts[j]])[0], expected)


def test_short_texts_draw_their_points_together(monkeypatch):
    texts = ["one", "two words", "again and " * 300, " ".join(f"w{i}" for i in range(400))]
    found, calls, mix = shingles(texts), [], bag_minhash.mix
    monkeypatch.setattr(bag_minhash, "mix", lambda values: calls.append(1) or mix(values))
    times = signatures(*found, len(texts), 180)
    assert len(calls) < 1000
    monkeypatch.setattr(bag_minhash, "DRAWS", 1)  # one point at a time
    assert (signatures(*found, len(texts), 180) == times).all()


def test_components_match_a_search(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for pair in pairs for n in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a INT, b INT")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


def test_classes_match_all_pairs(make_docs):
    rng = random.Random(3)
    rows = []
    for family in range(12):
        text = " ".join(f"f{family}w{rng.randrange(60)}" for _ in range(120))
        for _ in range(8):
            rows.append((len(rows), edited(rng, text, rng.choice([0, 1, 1, 2, 12]))))
    parent = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similarity(rows[i][1], rows[j][1]) >= 0.8:
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    expected = defaultdict(set)
    for i, p in enumerate(parent):
        expected[p].add(i)
    docs = make_docs(rows)
    assert classes_of(near_duplicate_classes(docs).collect()) == {frozenset(v) for v in expected.values()}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {min(v) for v in expected.values()}


def test_exact_search_finds_pairs_hidden_in_a_family(make_docs):
    rng = random.Random(4)
    template = " ".join(f"t{i}" for i in range(200))
    rows = []
    for pair in range(20):
        text = edited(rng, template, 4)
        rows += [(2 * pair, text), (2 * pair + 1, edited(rng, text, 2))]
    expected = {frozenset((i, j)) for i, left in rows for j, right in rows[:i] if similarity(left, right) >= 0.8}
    assert expected == {frozenset((i, i + 1)) for i in range(0, 40, 2)}
    assert classes_of(near_duplicate_classes(make_docs(rows), exact=True).collect()) == expected


def test_similar_texts_are_linked_without_a_shared_band(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BANDS", 1)  # most pairs share none
    rng = random.Random(6)
    rows = []
    for pair in range(40):
        text = " ".join(f"p{pair}w{i}" for i in range(120))
        rows += [(2 * pair, text), (2 * pair + 1, edited(rng, text, 2))]
    docs = make_docs(rows)
    assert all(similarity(rows[i][1], rows[i + 1][1]) >= 0.8 for i in range(0, 80, 2))
    assert classes_of(near_duplicate_classes(docs).collect()) == {frozenset((i, i + 1)) for i in range(0, 80, 2)}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(range(0, 80, 2))


@pytest.mark.parametrize("edits", [(0, 3), (1, 12)], ids=["tight", "loose"])
def test_large_family(make_docs, edits):
    rng = random.Random(5)
    template = " ".join(f"t{i}" for i in range(150))
    texts = sorted({edited(rng, template, rng.randint(*edits)) for _ in range(600)})
    bags = [bag(text) for text in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, left in enumerate(bags):
        for j in range(i):
            if find(i) != find(j):
                shared = sum((left & bags[j]).values())
                if shared >= 0.8 * (left.total() + bags[j].total() - shared):
                    root[find(i)] = find(j)
    classes = {find(i) for i in range(len(texts))}
    found = classes_of(near_duplicate_classes(make_docs(list(enumerate(texts)))).collect())
    assert all(len({find(i) for i in members}) == 1 for members in found)
    assert len(texts) - len(found) >= 0.95 * (len(texts) - len(classes))


def test_odd_rows(spark):
    long = "one two three four five six " * 20_000
    docs = spark.createDataFrame(
        [(1, None, "x", 1), (2, "", "x", 1), (3, "?!", "x", 1), (4, "Two words", None, 2), (5, "two WORDS.", "x", 2),
         (None, "alone here", "x", 3), (6, long, "x", 4), (7, long + "seven", "x", 4), (4, "Two words", None, 2),
         (4, "the same id with another text", "x", 5)], "doc_id BIGINT, text STRING, content STRING, class INT")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert {(r.doc_id, r["class"]) for r in got.collect()} == {(1, 1), (4, 2), (None, 3), (6, 4), (4, 5)}
    assert drop_near_duplicates(docs.limit(0)).collect() == []
