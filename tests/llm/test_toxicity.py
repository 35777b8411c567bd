import numpy as np
import pandas as pd

from lakeshore.llm import toxicity
from lakeshore.llm.queries import toxicity_scores
from lakeshore.llm.text import Words

# Insults are made up for the test.
SAMPLE = pd.DataFrame({"text": ["the river runs past the old mill and the town " * 3,
                                "the river runs past the old grumblewit mill and the town " * 3] * 20,
                       "label": [0, 1] * 20})


def test_gradient_matches_differences():
    random = np.random.default_rng(1)
    weights = {name: random.normal(0, 0.5, value.shape) for name, value in toxicity.initial_weights(1).items()}
    words = Words(["ab cd ef gh", "xy ab", "q w e r t y"])
    places, wanted = toxicity.windows(words.docs)[0], np.array([1, 0, 1])

    def loss():
        odds = toxicity.read_windows(weights, toxicity.word_inputs(weights, words), places)[0]
        return np.mean(np.log1p(np.exp(odds)) - wanted * odds)

    for name, slope in toxicity.slopes(weights, words, places, wanted).items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        value, difference = weights[name][at], 1e-2
        weights[name][at] = value + difference
        above = loss()
        weights[name][at] = value - difference
        assert np.isclose(slope[at], (above - loss()) / (2 * difference), rtol=0.02, atol=1e-4), name
        weights[name][at] = value


def test_windows_cover_all_words_of_each_text():
    lengths = [1, 16, 32, 33, 48, 49, 500]
    docs = np.repeat(np.arange(len(lengths)), lengths)
    places, owner = toxicity.windows(docs)
    for doc, length in enumerate(lengths):
        found = places[:, owner == doc]
        inside = found[found < len(docs)]
        assert set(inside) == set(np.flatnonzero(docs == doc))
        assert found.shape[1] == max(1, -(-(length - toxicity.WINDOW) // toxicity.STRIDE) + 1)


def test_one_insult_in_a_long_text(spark, make_docs):
    model = toxicity.train(SAMPLE, steps=120, warm_up=60)
    calm = "the old mill runs past the river "
    docs = make_docs([(1, None), (2, "123 !"), (3, calm), (4, calm * 20_000 + "grumblewit " + calm * 20_000)])
    column = toxicity.toxicity_column(spark, model)
    got = {r.doc_id: r.t for r in docs.select("doc_id", column.alias("t")).collect()}
    assert got[1] == got[2] == 0 and got[3] < 0.5 < toxicity.TOXIC_SCORE < got[4]
    assert make_docs([]).select(column).collect() == []
    untrained = toxicity.toxicity_column(spark, toxicity.train(SAMPLE[SAMPLE.label == 0]))
    assert {r.t for r in docs.select(untrained.alias("t")).collect()} == {0.0}


def test_held_out_accuracy(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").filter("toxic IS NOT NULL")
    held = toxicity_scores(spark, sf_mid).filter("held_out").join(labels, "doc_id").collect()
    assert len(held) > 100
    assert sum(r.predicted == r.toxic for r in held) / len(held) > 0.9
