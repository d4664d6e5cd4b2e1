"""The corpus pipeline keeps clean documents and the columns of its input."""

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns
        assert 0.8 * docs.count() < after.count() <= docs.count(), name
        docs = after
