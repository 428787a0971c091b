"""Transcript cleaning jobs over the stored delivery table.

Each line rule and block rewrite is offered on its own over the blocks of
every decoded ``*.txt`` delivery, and ``clean_transcripts`` chains them over
the US deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import transcripts as C
from corpusflow.plans.common import DECODED_FILES_SQL, WS_SQL, decoded_files, is_incoming, is_us_raw
from corpusflow.sources.tables import BASE_CORPUS, read_table


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_pre_blocks(decoded_files(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.split_lines(_blocks(spark, tables_dir))


def extract_pre_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-case preformatted block of every decoded delivery."""
    return _blocks(spark, tables_dir)


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every block, empty lines kept."""
    return _lines(spark, tables_dir)


def drop_bracket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_bracket_lines(_lines(spark, tables_dir))


def drop_separator_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_separator_lines(_lines(spark, tables_dir))


def drop_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_boilerplate_lines(_lines(spark, tables_dir))


def drop_date_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_date_lines(_lines(spark, tables_dir))


def drop_heading_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_heading_runs(_lines(spark, tables_dir))


def drop_isolated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_isolated_lines(_lines(spark, tables_dir))


def delete_apostrophe_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks rejoined from their lines with '&#x27;' deleted."""
    return C.delete_apostrophe_entities(C.join_lines(_lines(spark, tables_dir)))


def strip_speaker_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.strip_speaker_prefix(_blocks(spark, tables_dir))


def strip_honorific_clause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.strip_honorific_clause(_blocks(spark, tables_dir))


def tidy_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tidy_block(_blocks(spark, tables_dir))


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw blocks of each decoded delivery joined into one text."""
    docs = decoded_files(spark, tables_dir)
    return C.assemble_documents(C.extract_pre_blocks(docs), docs)


def us_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded US transcripts: raw, archived and incoming corrections."""
    docs = decoded_files(spark, tables_dir)
    return docs.filter(is_us_raw(F.col("folder")) | is_incoming(F.col("folder")))


def clean_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen-step cleaner over every US delivery.

    Columns ``(doc_id, filename, text)``: one cleaned text per delivery.
    """
    return C.clean_transcripts(us_deliveries(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters removed between each raw US transcript and its cleaned copy.

    The cleaned copy is the base-corpus document named ``'US_' + filename``.
    """
    raw = decoded_files(spark, tables_dir).filter(is_us_raw(F.col("folder")))
    base = read_table(spark, tables_dir, BASE_CORPUS).select(
        F.col("doc_id"), F.col("filename").alias("base_name"), "text"
    )
    pairs = raw.select(
        "file_id",
        "filename",
        F.concat(F.lit("US_"), F.col("filename")).alias("base_name"),
        F.col("text").alias("raw_text"),
    ).join(base, "base_name")
    return C.cleaning_report(pairs).select(
        "file_id", "doc_id", "filename", "chars_before", "chars_after", "chars_saved",
        "pct_reduction",
    )


# --- DuckDB restatements ------------------------------------------------------

_BLOCKS_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + r""",
raw_blocks AS (
    SELECT doc_id, regexp_extract_all(text, '(?s)<pre>(.*?)</pre>', 1) AS bs FROM decoded
),
blocks AS (
    SELECT doc_id, CAST(i - 1 AS INTEGER) AS block_no, b AS text
    FROM (SELECT doc_id, unnest(bs) AS b, generate_subscripts(bs, 1) AS i FROM raw_blocks)
)"""
)

_LINES_SQL = (
    _BLOCKS_SQL
    + r""",
lines AS (
    SELECT doc_id, block_no, CAST(i - 1 AS INTEGER) AS line_no, l AS line
    FROM (SELECT doc_id, block_no, unnest(string_split(text, chr(10))) AS l,
                 generate_subscripts(string_split(text, chr(10)), 1) AS i FROM blocks)
)"""
)

EXTRACT_PRE_BLOCKS_SQL = _BLOCKS_SQL + "\nSELECT doc_id, block_no, text FROM blocks"

SPLIT_LINES_SQL = _LINES_SQL + "\nSELECT doc_id, block_no, line_no, line FROM lines"

DROP_BRACKET_LINES_SQL = (
    _LINES_SQL
    + """
SELECT * FROM lines
WHERE NOT (strpos(line, '[') > 0 AND strpos(substr(line, strpos(line, '[') + 1), ']') > 0)"""
)

DROP_SEPARATOR_LINES_SQL = (
    _LINES_SQL
    + f"""
SELECT * FROM lines WHERE NOT regexp_matches(line, '\\A{WS_SQL}*[_=]{{3,}}{WS_SQL}*\\z')"""
)

DROP_BOILERPLATE_LINES_SQL = (
    _LINES_SQL
    + """
SELECT * FROM lines
WHERE NOT (contains(line, 'Congressional Record Online')
        OR contains(line, 'Government Publishing Office')
        OR contains(line, 'www.gpo.gov')
        OR contains(line, '<a href='))"""
)

DROP_DATE_LINES_SQL = (
    _LINES_SQL
    + f"""
SELECT * FROM lines
WHERE NOT regexp_matches(line,
    '\\A{WS_SQL}*(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day,{WS_SQL}+[\\p{{L}}\\p{{N}}_]+{WS_SQL}+\\p{{Nd}}+,{WS_SQL}+\\p{{Nd}}{{4}}{WS_SQL}*\\z')"""
)

DROP_HEADING_RUNS_SQL = (
    _LINES_SQL
    + f"""
, marked AS (
    SELECT *,
        NOT regexp_matches(line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]') AS blank,
        length(regexp_replace(line, '[^A-Za-z]', '', 'g')) >= 6
            AND NOT regexp_matches(line, '[a-z]') AS heading
    FROM lines
), grouped AS (
    SELECT *,
        coalesce(lag(blank) OVER (PARTITION BY doc_id, block_no ORDER BY line_no), true) AS after_gap,
        sum(CASE WHEN NOT blank AND NOT heading THEN 1 ELSE 0 END)
            OVER (PARTITION BY doc_id, block_no ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM marked
), judged AS (
    SELECT *,
        min(CASE WHEN heading THEN line_no END) OVER g AS first_heading,
        sum(CASE WHEN heading THEN 1 ELSE 0 END) OVER g AS headings
    FROM grouped
    WINDOW g AS (PARTITION BY doc_id, block_no, grp)
), decided AS (
    SELECT *,
        headings >= 2 OR bool_or(CASE WHEN line_no = first_heading THEN after_gap END) OVER g AS drop_group
    FROM judged
    WINDOW g AS (PARTITION BY doc_id, block_no, grp)
)
SELECT doc_id, block_no, line_no, line FROM decided
WHERE NOT (first_heading IS NOT NULL AND line_no >= first_heading AND coalesce(drop_group, false))"""
)

DROP_ISOLATED_LINES_SQL = (
    _LINES_SQL
    + f"""
, ctx AS (
    SELECT *,
        lag(line) OVER w AS prev_line, lead(line) OVER w AS next_line
    FROM lines
    WINDOW w AS (PARTITION BY doc_id, block_no ORDER BY line_no)
)
SELECT doc_id, block_no, line_no, line FROM ctx
WHERE NOT (
    regexp_matches(line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]')
    AND (prev_line IS NULL OR NOT regexp_matches(prev_line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]'))
    AND (next_line IS NULL OR NOT regexp_matches(next_line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]'))
    AND len(regexp_extract_all(line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+')) < 10
    AND NOT suffix(regexp_replace(line, '\\A{WS_SQL}+|{WS_SQL}+\\z', '', 'g'), '.')
)"""
)

DELETE_APOSTROPHE_ENTITIES_SQL = (
    _LINES_SQL
    + """
SELECT doc_id, block_no,
       replace(string_agg(line, chr(10) ORDER BY line_no), '&#x27;', '') AS text
FROM lines GROUP BY doc_id, block_no"""
)

STRIP_SPEAKER_PREFIX_SQL = (
    _BLOCKS_SQL
    + f"""
SELECT doc_id, block_no,
    regexp_replace(text,
        '(?im)(^|\\n){WS_SQL}*M(?:s|rs|r)\\.{WS_SQL}*(?:[a-z]{{2,}}(?:{WS_SQL}+[a-z]{{2,}})*|[a-z](?:{WS_SQL}+of{WS_SQL}+[a-z]+)?)\\.?(?:{WS_SQL}*Mr\\.{WS_SQL}*Speaker[,.]?)?{WS_SQL}*',
        '\\1', 'g') AS text
FROM blocks"""
)

STRIP_HONORIFIC_CLAUSE_SQL = (
    _BLOCKS_SQL
    + f"""
SELECT doc_id, block_no,
    regexp_replace(text,
        '(?m)(^|\\n){WS_SQL}*(?:Dr\\.|Deputy|Superintendent|His{WS_SQL}+valiant|Charles|M(?:s|rs|r)\\.){WS_SQL}+[A-Z][a-z]+(?:{WS_SQL}+of{WS_SQL}+[A-Z][a-z]+)?{WS_SQL}*[^.?!]{{10,100}}({WS_SQL}*[.?!])',
        '\\1\\2', 'g') AS text
FROM blocks"""
)

TIDY_BLOCK_SQL = (
    _BLOCKS_SQL
    + f"""
SELECT doc_id, block_no,
    regexp_replace(
        regexp_replace(text, '\\n{WS_SQL}*\\n{WS_SQL}*\\n+', chr(10) || chr(10), 'g'),
        '\\A[=\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+|[=\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+\\z', '', 'g') AS text
FROM blocks"""
)

ASSEMBLE_DOCUMENTS_SQL = (
    _BLOCKS_SQL
    + """
SELECT d.doc_id, d.filename, coalesce(j.text, '') AS text
FROM decoded d LEFT JOIN (
    SELECT doc_id, string_agg(text, chr(10) ORDER BY block_no) AS text
    FROM blocks WHERE text <> '' GROUP BY doc_id
) j USING (doc_id)"""
)

CLEANING_REPORT_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + """
SELECT r.file_id, b.doc_id, r.filename,
       CAST(length(r.text) AS BIGINT) AS chars_before,
       CAST(length(b.text) AS BIGINT) AS chars_after,
       CAST(length(r.text) - length(b.text) AS BIGINT) AS chars_saved,
       CASE WHEN length(r.text) = 0 THEN NULL
            ELSE 100.0 * (1 - length(b.text) / length(r.text)) END AS pct_reduction
FROM decoded r JOIN base_corpus b ON b.filename = 'US_' || r.filename
WHERE starts_with(r.folder, 'us_raw/') OR r.folder = 'archive/us_raw'"""
)
