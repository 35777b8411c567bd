import pandas as pd

from lakeshore.llm.quality import quality_column, train
from lakeshore.llm.queries import quality_scores


def test_odd_texts(spark, make_docs):
    sample = pd.DataFrame({"text": ["a calm sentence about rivers", "BUY!! NOW!! BUY!!"] * 10,
                           "label": [1, 0] * 10})
    docs = make_docs([(1, None), (2, ""), (3, "BUY!! " * 100_000), (4, "a sentence about rivers")])
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality_column(spark, train(sample, steps=60)).alias("q")).collect()}
    assert got[1] == got[2] and all(0 <= score <= 1 for score in got.values())
    assert got[3] < 0.3 < got[4]
    one_label = quality_column(spark, train(sample[sample.label == 1]))
    assert {r.q for r in docs.select(one_label.alias("q")).collect()} == {0.5}
    assert make_docs([]).select(one_label).collect() == []


def test_held_out_accuracy(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").filter("quality IS NOT NULL")
    held = quality_scores(spark, sf_mid).filter("held_out").join(labels, "doc_id").collect()
    assert len(held) > 50
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.95
