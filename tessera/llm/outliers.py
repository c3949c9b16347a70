"""Documents whose text statistics lie far from those of their language and source.

Fixed rules drop plain failures first. The others get a vector of logarithmic rates, and each language and source
a robust centre and covariance by the minimum covariance determinant: starting from medians and absolute
deviations, the three quarters of the rows that lie nearest are estimated from again and again. The fewer rows a
source has, the more its estimate is mixed with that of its language, and a language's with that of all rows. Rows
whose Mahalanobis distance is beyond a chi-square quantile are rejected.

Only DataFrame functions are used. Vectors are whole numbers of small steps, so sums are exact and do not depend on
how rows are spread, and each pass first sums rows by group and distance, which keeps a large source cheap.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import fresh_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Steps per unit of a logarithmic rate.
SCALE = 256
#: The rates, each with the standard deviation in steps that is added to every estimate: differences of word length,
#: symbols, repeated lines and repeated words that are ordinary even where most documents have none at all.
RATES = {"r0": 13, "r1": 64, "r2": 64, "r3": 192}
_PAIRS = [(i, j) for i in range(len(RATES)) for j in range(i + 1)]
#: Share of rows an estimate rests on, how often it is renewed, and the share of ordinary rows within reach.
CORE_SHARE, STEPS, REACH = 0.75, 5, 0.9999
#: An estimate from this many rows or fewer says nothing of its own; from there on its weight rises towards one.
FEW_ROWS = 24


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    gaps = F.transform(positions, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur at least twice; hashes stand for windows."""

    def positions(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
            lambda i: i.isNotNull(),
        )
        return F.sort_array(_bound(placed, twice))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    counted = _bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _bound(positions(h), _covered)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts: words, characters in words, symbols, repeated lines, words in repeated windows.

    Words are runs without white space. A null text counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    return _bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(statistics: Column) -> Column:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return (statistics["n_words"] < 10) | (100 * statistics["n_repeat_words"] > 20 * statistics["n_words"])


def log_rates(statistics: Column) -> list[Column]:
    """Logarithms of word length and of symbols, repeated lines and repeated words per hundred words, in steps.

    A hundred further ordinary words temper the rates of short texts.
    """
    words = statistics["n_words"] + 100
    rates = [
        (statistics["word_chars"] + 500) / words,
        1 + 100 * statistics["n_symbols"] / words,
        1 + 100 * statistics["n_dup_lines"] / words,
        1 + 100 * statistics["n_repeat_words"] / words,
    ]
    return [F.round(SCALE * F.log(rate)).cast("long").alias(name) for rate, name in zip(rates, RATES)]


def _chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def _chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, degrees) < share else (low, middle)
    return low


#: The nearest rows spread less than all; this factor corrects their covariance for normal data.
_CONSISTENCY = CORE_SHARE / _chi_square(_chi_square_quantile(CORE_SHARE, len(RATES)), len(RATES) + 2)


def _with_root(moments: DataFrame, *keys: str) -> DataFrame:
    """Adds the lower triangular root ``l_ij`` of the covariance in the columns ``v_ij``."""
    for i, j in sorted(_PAIRS, key=lambda p: (p[1], p[0])):
        rest = F.col(f"v{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.select(*keys, *[f"m{i}" for i in range(len(RATES))], *[f"l{i}{j}" for i, j in _PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance of the rates from a centre ``m`` and root ``l``, by forward substitution."""
    solved: list[Column] = []
    for i, rate in enumerate(RATES):
        rest = F.col(rate) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in solved), F.lit(0.0))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _levels() -> list[Column]:
    """Names of the pools that a row belongs to: all rows, its language, its language and source."""
    return [F.lit(""), F.to_json(F.struct("lang")), F.to_json(F.struct("lang", F.struct("source").alias("of")))]


def _start(vectors: DataFrame) -> DataFrame:
    """Medians, and independent spreads from the quartiles."""
    quartiles = [F.percentile(rate, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias(rate) for rate in RATES]
    found = vectors.groupBy("pool").agg(*quartiles)
    spread = lambda rate: (F.col(rate)[2] - F.col(rate)[0]) / 1.349
    least = list(RATES.values())
    values = [(spread(rate) * spread(rate) + least[i] ** 2 if i == j else F.lit(0.0)).alias(f"v{i}{j}") for i, j in _PAIRS for rate in [f"r{i}"]]
    return _with_root(found.select("pool", *[F.col(rate)[1].alias(f"m{i}") for i, rate in enumerate(RATES)], *values), "pool")


def _renewed(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """Centre and covariance of the nearest rows under the estimate so far."""
    level = F.ceil(64 * F.log1p(_distance())).alias("level")
    rates = list(RATES)
    sums = [F.sum(F.col("n") * F.col(rate)).alias(f"s{i}") for i, rate in enumerate(rates)]
    products = [F.sum((F.col("n") * F.col(rates[i]) * F.col(rates[j])).cast("decimal(38,0)")).alias(f"p{i}{j}") for i, j in _PAIRS]
    levels = vectors.join(estimate, "pool").groupBy("pool", level).agg(F.sum("n").alias("n"), *sums, *products)
    whole = Window.partitionBy("pool")
    before = F.sum("n").over(whole.orderBy("level")) - F.col("n")
    core = levels.withColumn("near", before < CORE_SHARE * F.sum("n").over(whole)).filter("near")
    core = core.groupBy("pool").agg(*[F.sum(c).cast("double").alias(c) for c in ["n", *[f"s{i}" for i in range(len(rates))], *[f"p{i}{j}" for i, j in _PAIRS]]])
    mean = [F.col(f"s{i}") / F.col("n") for i in range(len(rates))]
    least = list(RATES.values())
    values = [(_CONSISTENCY * (F.col(f"p{i}{j}") / F.col("n") - mean[i] * mean[j]) + (least[i] ** 2 if i == j else 0)).alias(f"v{i}{j}") for i, j in _PAIRS]
    return _with_root(core.select("pool", *[m.alias(f"m{i}") for i, m in enumerate(mean)], *values), "pool")


def _mixed(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per language and source the moments of a mixture of its pools, each weighted by its number of rows."""
    size = range(len(RATES))
    # few rows spread less than what they come from
    wider = 1 + FEW_ROWS / F.col("rows")
    square = lambda i, j: wider * sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j + 1)), F.lit(0.0))
    moments = estimates.select("pool", "rows", *[f"m{i}" for i in size], *[square(i, j).alias(f"v{i}{j}") for i, j in _PAIRS])
    mixed = groups.withColumn("pool", _levels()[0]).join(F.broadcast(moments), "pool").drop("pool", "rows")
    for level in _levels()[1:]:
        own = moments.select([F.col(c).alias(f"own_{c}") for c in moments.columns])
        mixed = mixed.withColumn("pool", level).join(own, F.col("pool") == F.col("own_pool"), "left")
        weight = F.coalesce((F.col("own_rows") - FEW_ROWS) / (F.col("own_rows") + FEW_ROWS), F.lit(0.0))
        apart = [F.coalesce(F.col(f"own_m{i}") - F.col(f"m{i}"), F.lit(0.0)) for i in size]
        means = [(F.col(f"m{i}") + weight * apart[i]).alias(f"m{i}") for i in size]
        spread = lambda v: F.col(v) + weight * (F.coalesce(f"own_{v}", v) - F.col(v))
        values = [(spread(f"v{i}{j}") + weight * (1 - weight) * apart[i] * apart[j]).alias(f"v{i}{j}") for i, j in _PAIRS]
        mixed = _stored(mixed.select("lang", "source", *means, *values), "rate_estimates")
    return mixed


def robust_estimates(measured: DataFrame) -> DataFrame:
    """Centre and root of the covariance per ``lang`` and ``source``, from rows with a struct ``statistics``.

    Equal vectors are counted first, so all further passes read a small table. Every language and source with a row
    that passes the fixed rules has an estimate.
    """
    passed = measured.filter(~base_failed(F.col("statistics"))).select("lang", "source", *log_rates(F.col("statistics")))
    found = _stored(passed.groupBy("lang", "source", *RATES).agg(F.count("*").alias("n")), "rate_vectors")
    vectors = found.select(F.explode(F.array(*_levels())).alias("pool"), *RATES, "n").groupBy("pool", *RATES).agg(F.sum("n").alias("n"))
    rows = _stored(vectors.groupBy("pool").agg(F.sum("n").alias("rows")).filter((F.col("rows") > FEW_ROWS) | (F.col("pool") == "")), "rate_pools")
    vectors = _stored(vectors.join(rows, "pool", "left_semi"), "rate_vectors")
    estimate = _stored(_start(vectors), "rate_estimates")
    for _ in range(STEPS):
        estimate = _stored(_renewed(vectors, estimate), "rate_estimates")
    mixed = _mixed(found.select("lang", "source").distinct(), estimate.join(rows, "pool"))
    return _stored(_with_root(mixed, "lang", "source"), "rate_estimates")


def judge_documents(measured: DataFrame) -> DataFrame:
    """``row, base_failed, distance, kept`` for rows ``lang, source, statistics, row``.

    ``distance`` is the squared Mahalanobis distance, null for rows that fail the fixed rules.
    """
    estimates = robust_estimates(measured)
    estimates = estimates.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = base_failed(F.col("statistics"))
    found = measured.select("*", failed.alias("base_failed"), *log_rates(F.col("statistics"))).join(estimates, same, "left")
    found = found.withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    near = F.col("distance") <= _chi_square_quantile(REACH, len(RATES))
    return found.select("row", "statistics", "base_failed", "distance", (~F.col("base_failed") & near).alias("kept"))


def _measured(docs: DataFrame, row: Column) -> DataFrame:
    """Statistics of all texts, computed once and stored with what the caller needs of each row."""
    wanted = docs.select(F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text_statistics(F.col("text")).alias("statistics"), row.alias("row"))
    return _stored(wanted, "text_statistics")


def document_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics, base_failed, distance, kept`` per document of ``doc_id, text, lang, source``.

    A null or empty text has no words and fails. A null language or source is a value of its own. Repeated rows
    are judged alike, other columns are ignored, and an empty table gives no rows.
    """
    return judge_documents(_measured(docs, F.struct("doc_id"))).select("row.doc_id", "statistics", "base_failed", "distance", "kept")


def drop_outliers(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, that pass the fixed rules and lie within reach of their kind."""
    return judge_documents(_measured(docs, F.struct(*[docs[c] for c in docs.columns]))).filter("kept").select("row.*")
