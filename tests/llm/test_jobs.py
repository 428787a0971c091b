import pytest

from corpusflow.llm import jobs
from tests.conftest import duck_for
from tests.helpers import assert_matches_sql


def duck_with_documents(folder):
    con = duck_for(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duck_with_documents(folder)
    assert_matches_sql(jobs.exact_duplicate_groups(spark, folder), con, jobs.EXACT_DUPLICATE_GROUPS_SQL)
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    assert_matches_sql(
        jobs.line_quality_verdicts(spark, folder).select(*measures), con, jobs.LINE_MEASURES_SQL
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores, jobs.toxicity_scores, jobs.source_mix, jobs.near_duplicate_groups,
        jobs.url_verdicts, jobs.licence_scan, jobs.packed_sequences, jobs.rendered_chats,
    ],
)
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
