import corpus_pipeline
from quotaflow.llm.texts import read_documents


def test_stages_keep_columns_and_good_documents(spark, folders):
    docs = read_documents(spark, folders["medium"])
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet")
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folders["medium"])
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= 2 * before.count()
        if name == "quality":
            kept = {r.doc_id for r in after.collect()}
            assert len(good & kept) >= 0.97 * len(good)
        before = after


def test_run(spark, folders, odd, no_rows):
    rows = corpus_pipeline.run(spark, folders["small"]).collect()
    assert rows and all(r.decodes_back and r.n_tokens == len(r.ids) for r in rows)
    for docs in (odd, no_rows):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folders["small"])
        docs.collect()
