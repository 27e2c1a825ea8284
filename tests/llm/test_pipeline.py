"""The whole pipeline on the small documents table."""

from cohortflow.llm.common import read

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_documents(spark, sf001):
    docs = read(spark, sf001, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.dtypes == docs.dtypes
        n = after.count()
        assert 0.9 * before * 0.9 < n <= before
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("sequence_id").distinct().count() <= 1.02 * packed.agg({"length": "sum"}).first()[0] / 2048 + 1
