import itertools

import numpy as np
import pandas as pd

from lakeshore.llm.language_id import label_probabilities, language_column, train
from lakeshore.llm.queries import word_languages

EMPTY = pd.DataFrame({"text": pd.Series(dtype=str), "label": pd.Series(dtype=str)})


def test_chain_matches_enumeration_of_all_labelings():
    random = np.random.default_rng(1)
    evidence, transitions = random.normal(size=(7, 3)), random.normal(size=(3, 3))
    first = np.array([True, False, False, True, False, False, False])
    expected = np.zeros((7, 3))
    for part in (range(0, 3), range(3, 7)):
        total = np.zeros((len(part), 3))
        for labels in itertools.product(range(3), repeat=len(part)):
            weight = np.exp(sum(evidence[i, y] for i, y in zip(part, labels))
                            + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            total[range(len(part)), labels] += weight
        expected[list(part)] = total / total.sum(axis=1, keepdims=True)
    assert np.allclose(label_probabilities(evidence, transitions, first), expected)


def test_long_chain_is_cut_without_a_trace():
    random = np.random.default_rng(2)
    evidence, transitions = random.normal(size=(1000, 2)), np.array([[2.0, -2.0], [-2.0, 2.0]])
    whole = label_probabilities(evidence, transitions, np.arange(1000) == 0)
    shifted = label_probabilities(np.vstack([evidence[:50], evidence]), transitions,
                                  np.isin(np.arange(1050), [0, 50]))[50:]
    assert np.allclose(whole, shifted)


def test_odd_texts(spark, make_docs):
    sample = pd.DataFrame({"text": ["the cat and the dog", "der hund und die katze"] * 20,
                           "label": ["en", "de"] * 20})
    docs = make_docs([(1, None), (2, ""), (3, "123 !?"), (4, "the dog"), (5, "die katze " * 50_000)])
    got = {r.doc_id: tuple(r.l) for r in docs.select("doc_id", language_column(spark, train(sample)).alias("l")).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert got[1][1] == 0 and all(0 <= score <= 1 for _, score in got.values())
    untrained = docs.select(language_column(spark, train(EMPTY)).alias("l")).collect()
    assert {r.l.language for r in untrained} == {"und"}
    assert make_docs([]).select(language_column(spark, train(sample))).collect() == []


def test_held_out_accuracy(spark, sf_mid):
    langs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    held = word_languages(spark, sf_mid).filter("held_out").join(langs, "doc_id").collect()
    assert len(held) > 250
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97
