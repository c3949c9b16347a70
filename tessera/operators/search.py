"""Word search over a text column as Spark jobs: a positional postings index
and structured all-of / any-of / phrase / none-of queries ranked by term frequency.

Queries are structured arguments, not a query language.  Tokens are
lower-cased runs of Unicode letters or digits, without stemming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def text_index(df: DataFrame, id_col: str, text_col: str, stopwords: Sequence[str] = ()) -> DataFrame:
    """(term, id, tf, positions): one row per term and document; stopwords drop out but keep their positions."""
    exploded = df.select(id_col, F.posexplode(tokens(F.col(text_col))).alias("pos", "term"))
    if stopwords:
        exploded = exploded.where(~F.col("term").isin(list(stopwords)))
    return exploded.groupBy("term", id_col).agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )


def _contains(toks: Column, term: str) -> Column:
    return F.array_contains(toks, F.lit(term))


def phrase_match(toks: Column, words: Sequence[str]) -> Column:
    """Words at adjacent positions in order; tokens hold no spaces, so joining them with
    spaces makes the phrase test a substring test on word boundaries."""
    joined = F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" "))
    return F.instr(joined, " " + " ".join(words) + " ") > 0


def text_match(
    toks: Column, all_of: Sequence[str] = (), any_of: Sequence[str] = (), phrase: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    cond = F.lit(True)
    for t in all_of:
        cond = cond & _contains(toks, t)
    if any_of:
        cond = cond & F.arrays_overlap(toks, F.array(*[F.lit(t) for t in any_of]))
    if phrase:
        cond = cond & phrase_match(toks, phrase)
    for t in none_of:
        cond = cond & ~_contains(toks, t)
    return F.coalesce(cond, F.lit(False))


def term_score(toks: Column, terms: Sequence[str]) -> Column:
    """Total occurrences of the scoring terms."""
    wanted = F.array(*[F.lit(t) for t in dict.fromkeys(terms)]) if terms else F.array().cast("array<string>")
    return F.size(F.filter(toks, lambda x: F.array_contains(wanted, x))).cast("int")


def text_rank(
    df: DataFrame, id_col: str, text_col: str, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
    phrase: Sequence[str] = (), none_of: Sequence[str] = (), k: int = 10,
) -> DataFrame:
    """Top ``k`` matching rows by score, ties by smaller id (a distributed top-k)."""
    norm = [[w.lower() for w in ws] for ws in (all_of, any_of, phrase, none_of)]
    a, o, p, n = norm
    toks = tokens(F.col(text_col))
    scored = df.select(id_col, text_col, toks.alias("_t")).where(text_match(F.col("_t"), a, o, p, n))
    scored = scored.withColumn("score", term_score(F.col("_t"), [*a, *o, *p]))
    return scored.orderBy(F.col("score").desc(), F.col(id_col)).limit(k).drop("_t")
