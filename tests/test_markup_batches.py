import pytest

from corpusflow.plans import markup, stores

KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "job",
    [markup.unescape_entities, markup.normalize_pages_markup, stores.decode_documents_ignore],
)
def test_whole_texts_reach_python_in_short_batches(spark, sf001, job):
    before = spark.conf.get(KEY)
    spark.conf.set(KEY, 10_000)
    try:
        assert job(spark, sf001).count() > 0
        assert int(spark.conf.get(KEY)) <= 1_000
    finally:
        spark.conf.set(KEY, before)
