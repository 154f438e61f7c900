"""The pipeline's stages keep the documents' columns, and their decisions take effect."""

from collections import Counter

import corpus_pipeline


def test_stages_run_on_each_others_results(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert docs.columns == columns or name == "pack"
    assert set(counts["shared_lines"]) == set(counts["language"])
    assert set(counts["near_duplicates"]) < set(counts["shared_lines"])
    assert max(counts["mix"].values()) == 2
    assert set(counts["pack"]) == set(counts["mix"])


def test_empty_documents_pass_through(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
