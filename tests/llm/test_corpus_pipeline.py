from corpus_pipeline import STAGES, encoded, run


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.dtypes == docs.dtypes
        assert docs.count() * 0.8 < kept.count() <= docs.count()
    assert run(spark, sf001).where("n_tokens > 0 AND octet_length(ids) = 4 * n_tokens").count() > 700


def test_encoding_runs_one_python_step_per_task(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = encoded(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
