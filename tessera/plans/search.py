"""Title search over current postings: a positional word index and ranked structured queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import DEFAULT_STOPWORDS
from tessera.operators.search import text_index, text_rank
from tessera.plans.common import current_postings
from tessera.session import fresh_path
from tessera.sources.tables import Tables


def title_search_index(spark: SparkSession, root: str, stopwords: Sequence[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """(term, job_id, tf, positions) for the words of current job titles, written as a table."""
    cur = current_postings(Tables(spark, root).job_postings).where("job_title IS NOT NULL")
    idx = text_index(cur, "job_id", "job_title", stopwords)
    path = fresh_path(spark, "title_search_index", "index")
    idx.write.parquet(path)
    return spark.read.parquet(path)


TITLE_SEARCH_INDEX_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
t AS (SELECT job_id, regexp_extract_all(lower(job_title), '[\\p{L}\\p{N}]+') AS toks FROM cur WHERE job_title IS NOT NULL),
u AS (SELECT job_id, toks[i] AS term, CAST(i - 1 AS INTEGER) AS pos FROM t, range(1, CAST(len(toks) + 1 AS BIGINT)) r(i))
SELECT term, job_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(pos)) AS positions
FROM u WHERE term NOT IN ('a', 'an', 'and', 'of', 'the', 'to') GROUP BY term, job_id"""


def title_search_rank(
    spark: SparkSession, root: str, all_of: Sequence[str] = ("data", "engineer"), any_of: Sequence[str] = (),
    phrase: Sequence[str] = ("machine", "learning"), none_of: Sequence[str] = (), k: int = 10,
) -> DataFrame:
    """Top ``k`` current postings whose titles match the structured query, by term frequency."""
    cur = current_postings(Tables(spark, root).job_postings).where("job_title IS NOT NULL")
    return text_rank(cur, "job_id", "job_title", all_of, any_of, phrase, none_of, k).select("job_id", "job_title", "score")


TITLE_SEARCH_RANK_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
t AS (SELECT job_id, job_title, regexp_extract_all(lower(job_title), '[\\p{L}\\p{N}]+') AS toks FROM cur WHERE job_title IS NOT NULL)
SELECT job_id, job_title, CAST(len(list_filter(toks, lambda x: x IN ('data', 'engineer', 'machine', 'learning'))) AS INTEGER) AS score
FROM t WHERE list_contains(toks, 'data') AND list_contains(toks, 'engineer')
  AND contains(' ' || array_to_string(toks, ' ') || ' ', ' machine learning ')
ORDER BY score DESC, job_id LIMIT 10"""
