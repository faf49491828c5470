"""Queries for line deduplication and near-duplicate document detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from epilake.llm import line_dedup
from epilake.llm.columns import text_or_empty
from epilake.llm.jaccard_join import group_by_jaccard_similarity
from epilake.llm.queries.inputs import WORDS_SQL, documents

REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_TEXTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a.doc_id AS start, b.doc_id AS finish
    FROM shingles a JOIN shingles b USING (shingle)
        JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, finish FROM reached JOIN links ON start = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of its deduplicated text."""
    docs = documents(spark, data_dir)
    text, keep_bitmap = text_or_empty(), col("keep")
    return line_dedup.with_bitmaps(docs, line_dedup.build_keep_bitmaps(docs)).select(
        "doc_id",
        size(line_dedup.lines(text)).cast("long").alias("n_lines"),
        line_dedup.count_dropped_lines(keep_bitmap).alias("n_dropped"),
        sha2(line_dedup.apply_keep_bitmap(text, keep_bitmap), 256).alias("kept_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with a Jaccard similarity >= 0.75 on five-word shingles."""
    return group_by_jaccard_similarity(
        documents(spark, data_dir), threshold=0.75, width=5
    )
