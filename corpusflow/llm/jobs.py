"""Training-data jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, applies one operator with its production
settings to a whole table and returns a narrow result. SQL constants restate
jobs whose result is exactly defined.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import (
    chat,
    exact_dedup,
    fill_middle,
    licences,
    line_frequency,
    mixing,
    near_dedup,
    packing,
    phrases,
    quality,
    token_files,
    toxicity,
    url_reputation,
)
from corpusflow.llm.common import CONVERSATIONS, DOCUMENTS, LABELS
from corpusflow.session import work_dir
from corpusflow.sources.tables import PAGES, read_table

# Labels of one document in three are kept for measuring the toxicity model.
HELD_OUT_FOLDS = 3
HELD_OUT_FOLD = 1

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Host, path prefix and action of the fixed URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, by two co-trained views."""
    return quality.score_quality(
        documents(spark, tables_dir), read_table(spark, tables_dir, LABELS)
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM digests WINDOW best AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether enough of it is left without
    the lines that its source repeats over many documents."""
    return line_frequency.quality_rules(documents(spark, tables_dir))


# Measures of a text that need no window over its words.
LINE_MEASURES_SQL = r"""
SELECT doc_id,
       len(regexp_extract_all(t, '[^\x20\x09-\x0D]+')) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(t, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(list_filter(string_split(t, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')))
       - len(list_distinct(list_filter(string_split(t, chr(10)),
                                       lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')))) AS n_dup_lines
FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
"""


def _held_out():
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from two thirds of the
    labels; ``held_out`` marks the documents of the rest."""
    docs = documents(spark, tables_dir)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, tables_dir, LABELS).filter(~_held_out())
    )
    return docs.select(
        "doc_id",
        _held_out().alias("held_out"),
        toxicity.toxicity_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's target."""
    return mixing.mix_plan(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_dedup.near_duplicates(documents(spark, tables_dir), min_percent=85)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the fixed rules or by its host's
    record of pages with broken text."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, action string")
    return url_reputation.filter_urls(
        read_table(spark, tables_dir, PAGES), rules, url_reputation.has_broken_text(F.col("html"))
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licences.scan_licences(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the training sequences, with a checksum of their token ids."""
    pieces = packing.pack_sequences(documents(spark, tables_dir), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rendered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one begins with, in chat markup."""
    return chat.format_chats(read_table(spark, tables_dir, CONVERSATIONS))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests
    of the example and of the text restored from it."""
    made = fill_middle.fill_in_middle(documents(spark, tables_dir))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


FILL_IN_MIDDLE_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n,
           list_transform([1, 9, 17, 25], lambda i:
               ('0x' || substring(sha256('1:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents
),
cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
),
parts AS (
    SELECT *, substring(t, 1, a) AS p, substring(t, a + 1, b - a) AS m, substring(t, b + 1) AS s FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        WHEN 'spm' THEN '<S>' || s || '<P>' || p || '<M>' || m ELSE t END) AS output_sha256,
       sha256(t) AS restored_sha256
FROM parts
"""


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: the place of each in the
    whole stream of tokens, and a checksum of its ids."""
    docs, folder = documents(spark, tables_dir), work_dir(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_file(BYTE_TOKENIZER), folder)
    back = token_files.read_token_files(spark, folder)
    return back.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = phrases.mine_phrases(documents(spark, tables_dir))
    return found.drop("before", "after")
