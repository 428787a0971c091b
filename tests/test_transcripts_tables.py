import pytest

from corpusflow.plans import transcripts as Q
from tests.helpers import assert_matches_sql

CASES = [
    (Q.extract_pre_blocks, Q.EXTRACT_PRE_BLOCKS_SQL),
    (Q.split_lines, Q.SPLIT_LINES_SQL),
    (Q.drop_bracket_lines, Q.DROP_BRACKET_LINES_SQL),
    (Q.drop_separator_lines, Q.DROP_SEPARATOR_LINES_SQL),
    (Q.drop_boilerplate_lines, Q.DROP_BOILERPLATE_LINES_SQL),
    (Q.drop_date_lines, Q.DROP_DATE_LINES_SQL),
    (Q.drop_heading_runs, Q.DROP_HEADING_RUNS_SQL),
    (Q.drop_isolated_lines, Q.DROP_ISOLATED_LINES_SQL),
    (Q.delete_apostrophe_entities, Q.DELETE_APOSTROPHE_ENTITIES_SQL),
    (Q.strip_speaker_prefix, Q.STRIP_SPEAKER_PREFIX_SQL),
    (Q.strip_honorific_clause, Q.STRIP_HONORIFIC_CLAUSE_SQL),
    (Q.tidy_block, Q.TIDY_BLOCK_SQL),
    (Q.assemble_documents, Q.ASSEMBLE_DOCUMENTS_SQL),
    (Q.cleaning_report, Q.CLEANING_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)
