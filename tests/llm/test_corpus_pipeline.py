import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def stages(spark, sf_mid):
    """The ids that enter the pipeline and those that each stage returns."""
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    columns, ids = docs.columns, {"documents": {r.doc_id for r in docs.select("doc_id").collect()}}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_mid).checkpoint()
        assert name == "batches" or docs.columns == columns
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    return ids


def test_each_filter_drops_documents_and_packing_none(stages):
    sizes = [len(ids) for ids in stages.values()]
    assert sizes == sorted(sizes, reverse=True)
    assert stages["quality"] < stages["documents"] and stages["near_copies"] < stages["exact_copies"]
    assert stages["batches"] == stages["benchmark_texts"] < stages["near_copies"]


def test_clean_documents_stay(spark, sf_mid, stages):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").filter("quality = 1").collect()
    good = {r.doc_id for r in labels} & stages["documents"]
    assert len(good & stages["quality"]) >= 0.98 * len(good)


def test_run_returns_the_last_stage(spark, sf_small):
    assert {"doc_id", "batch", "slot"} <= set(corpus_pipeline.run(spark, sf_small).columns)


def test_odd_rows_pass_through(spark, sf_small):
    docs = spark.createDataFrame(
        [(-1, None, 1, "a"), (-2, "", 2, None), (-3, "word " * 40_000, 3, "b"), (-3, "word " * 40_000, 3, "b")],
        "doc_id BIGINT, text STRING, overlap INT, node STRING")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, sf_small).columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf_small).collect() == [], name
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, sf_small)
    assert sorted(r.overlap for r in kept.collect()) == [1, 2, 3, 3]
