"""Quality rules from robust outliers of text statistics.

Statistics of each text are compared with those of its language and source, or
of a wider group where these have few texts.
Their centre and spread come from the minimum-covariance-determinant estimate:
the part of the group whose covariance is tightest, found by concentration
steps, so that bad documents don't widen the range of good ones.  Documents
far from the centre by Mahalanobis distance are rejected.

Everything here builds Spark expressions and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.operators.joins import null_safe_join
from quotegrid.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]+"
WINDOW = 3

# Transformed statistics, and the least spread that each is taken to have, so
# that one symbol in a group without any isn't an outlier.
FEATURES = {"word_length": 0.15, "symbols": 0.5, "repeats": 0.5, "same_lines": 0.5}

# Where the search for the tightest part begins.
QUARTILES = [0.25, 0.5, 0.75]
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
LEAST_ROWS = 50
# Share of normal documents beyond the limit.  With the least spreads above,
# a text whose words each carry a few symbols lies clearly outside it.
REJECTED_SHARE = 1e-3


def _chi_square_below(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    terms = (math.exp(-x / 2) * (x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
    return 1 - sum(terms)


def _chi_square_limit(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_below(middle, degrees) < share else (low, middle)
    return high


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, symbols and repetition; a null text has none.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with
    a word that equal an earlier line, and ``n_repeat_words`` the words in
    three-word windows that the text has more than once, the first included.
    Words and windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    docs = docs.select(
        "*",
        F.transform(words, lambda word: F.xxhash64(word)).alias("_words"),
        F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOL, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    word = F.col("_words")
    windows = F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - (WINDOW - 1), F.lit(0))),
        lambda first, at: F.xxhash64(first, *(F.get(word, at + k) for k in range(1, WINDOW))),
    )
    docs = docs.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    ).drop("_words", "_lines")
    # Only texts that repeat a window are sorted to find where.
    placed = F.sort_array(F.transform("_windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, placed)).drop("_windows")
    ordered = F.col("_sorted")
    again = F.filter(
        ordered,
        lambda w, k: (w["hash"] == F.get(ordered, k - 1)["hash"]) | (w["hash"] == F.get(ordered, k + 1)["hash"]),
    )
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda w: w["at"])),
        start,
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def with_features(docs: DataFrame) -> DataFrame:
    """Add the transformed statistics that are compared within a group."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return docs.withColumns({
        "word_length": F.log(chars / words),
        "symbols": F.log(0.05 + F.col("n_symbols") / chars),
        "repeats": F.log(0.1 + F.col("n_repeat_words") / words),
        "same_lines": F.log(0.2 + F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    })


def _with_distance(rows: DataFrame, groups: Sequence[str], estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, by the covariance's triangular root."""
    rows = null_safe_join(rows, estimate, groups, "left")
    for i, name in enumerate(FEATURES):
        off = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            off = off - F.col(f"root_{i}_{j}") * F.col(f"off_{j}")
        rows = rows.withColumn(f"off_{i}", off / F.col(f"root_{i}_{i}"))
    return rows.withColumn("distance", sum(F.col(f"off_{i}") ** 2 for i in range(len(FEATURES))))


def _triangular_root(estimate: DataFrame) -> DataFrame:
    """Cholesky factors ``root_i_j`` of the covariances ``cov_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            value: Column = F.sqrt(rest) if i == j else rest / F.col(f"root_{j}_{j}")
            estimate = estimate.withColumn(f"root_{i}_{j}", value)
    return estimate


def robust_estimates(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Centre and triangular root of the tightest part of each group.

    Starts from the lower quartiles, the medians and the upper quartiles.  Each
    step keeps the rows nearest to the centre and takes their mean and
    covariance, which never widens the estimate.  Of the three results of a
    group, the one whose covariance has the smallest determinant is returned.
    Groups are only ever seen through partial aggregates.
    """
    names, size = list(FEATURES), len(FEATURES)
    quartiles = [F.percentile_approx(name, QUARTILES, 1000).alias(f"q_{i}") for i, name in enumerate(names)]
    starts = F.explode(F.array(*map(F.lit, range(len(QUARTILES))))).alias("start")
    estimate = rows.groupBy(*groups).agg(F.count("*").alias("rows"), *quartiles).select("*", starts)
    estimate = estimate.select(*groups, "start", "rows", *(F.get(f"q_{i}", "start").alias(f"mean_{i}") for i in range(size)), *(
        (F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(FEATURES[names[i]])) if i == j else F.lit(0.0))
        .alias(f"root_{i}_{j}") for i in range(size) for j in range(i + 1)
    )).checkpoint()
    # The tightest part of a normal distribution looks narrower than the whole.
    limit = _chi_square_limit(CORE_SHARE, size)
    widen = CORE_SHARE / _chi_square_below(limit, size + 2)
    moments = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)]
    for j, i in combinations_with_replacement(range(size), 2):
        spread = F.coalesce(F.covar_pop(names[i], names[j]), F.lit(0.0)) * widen
        moments.append((spread + (FEATURES[names[i]] ** 2 if i == j else 0)).alias(f"cov_{i}_{j}"))
    rows, tries = rows.select(*groups, *names, starts), [*groups, "start"]
    for _ in range(CONCENTRATION_STEPS):
        near = _with_distance(rows, tries, estimate).select(*tries, *names, "rows", "distance")
        cut = near.groupBy(*tries).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut")).checkpoint()
        core = null_safe_join(near, cut, tries).filter("distance <= cut")
        estimate = core.groupBy(*tries).agg(F.max("rows").alias("rows"), *moments)
        estimate = _triangular_root(estimate.checkpoint())
    # The determinant is the square of this product.
    determinant = reduce(Column.__mul__, (F.col(f"root_{i}_{i}") for i in range(size)))
    found = F.struct(determinant.alias("determinant"), "start", *estimate.drop(*tries).columns)
    return estimate.groupBy(*groups).agg(F.min(found).alias("found")).select(*groups, "found.*").drop("determinant", "start")


def estimates_for_all(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One robust estimate for every group in ``rows``, also for small ones.

    A group of under 50 documents past the basic rules takes the estimate of
    all that share its ``groups`` but the last, and so on up to all documents.
    """
    good = rows.filter("not base_failed")
    missing = rows.select(*groups).distinct().checkpoint()
    found = []
    for n in range(len(groups), -1, -1):
        shared = groups[:n]
        estimate = robust_estimates(good, shared)
        if shared:
            estimate = estimate.filter(F.col("rows") >= LEAST_ROWS)
        estimate = estimate.checkpoint()
        found.append(null_safe_join(missing, estimate, shared).select(*groups, *estimate.drop(*shared).columns))
        missing = null_safe_join(missing, estimate, shared, "left_anti").checkpoint()
        if missing.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).checkpoint()


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Statistics, basic rules and the outlier verdict for every row.

    ``base_failed`` marks texts with under 50 words or with more than half of
    their words repeated.  Of the rest, ``kept`` is false where ``distance``
    (squared) is beyond what one in a thousand normal documents reaches.
    Groups of under 50 documents are compared with all of the same ``groups``
    but the last, or with all documents if those are few too.  Null groups are
    groups; null texts count as empty; repeated rows are judged alike.
    """
    named = {f"group_{n}": F.col(name) for n, name in enumerate(groups)}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(c.alias(n) for n, c in named.items()))
    rows = with_text_statistics(rows).drop("text")
    short, repetitive = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    rows = with_features(rows.withColumn("base_failed", short | repetitive)).checkpoint()
    judged = _with_distance(rows, list(named), estimates_for_all(rows, list(named)))
    near = F.col("distance") <= _chi_square_limit(1 - REJECTED_SHARE, len(FEATURES))
    kept = ~F.col("base_failed") & F.coalesce(near, F.lit(True))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"), "distance",
    )


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents, by language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))
