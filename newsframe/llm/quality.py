"""Quality rules: text statistics and their robust multivariate outliers per language and source.

Only Spark column functions are used, so the work stays in the JVM.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.arrays import bind
from newsframe.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Share of a group's documents that its estimates rest on; up to the rest may be junk.
CORE_SHARE = 0.5
#: Groups with fewer documents are judged together with the others of their language.
LEAST_GROUP = 50
#: Squared Mahalanobis distance beyond which a document is an outlier: eight standard
#: deviations, since the statistics of clean but short or repetitive texts have heavy tails.
CUTOFF = 64.0
#: Median squared distance of four independent normal statistics.
MEDIAN_DISTANCE = 3.357

#: Groups whose estimates (under 200 bytes each) are sent to every task, so that the documents of a large group
#: needn't meet in one. Those of more groups are joined as Spark sees fit.
BROADCAST_GROUPS = 50_000

#: Statistic vector and the least spread that each statistic is taken to have, so that a
#: group whose documents nearly all agree doesn't reject slight differences.
FEATURES = {"log_word_length": 0.08, "symbol_rate": 0.06, "duplicate_line_rate": 0.1, "repeated_word_rate": 0.1}
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, symbols and repetitions in each whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside runs of three words that occur at least
    twice). NULL text has no words. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WHITE_SPACE + "+"), "")
    counted = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("r")))
    return (
        docs.withColumn("__words", counted)
        .withColumns({
            "word_chars": F.char_length(F.regexp_replace(text, WHITE_SPACE + "+", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        })
        .withColumns({"n_words": F.col("__words.n"), "n_repeat_words": F.col("__words.r")})
        .drop("__words", text_col)
    )


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur more than once, from the windows sorted by hash."""
    last = F.size(words) - 3
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    windows = F.when(last > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), window)))
    same = lambda s, x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
    starts = bind(windows, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: same(s, x, i)), lambda x: x["i"])))
    covered = bind(starts, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x)), F.lit(0), lambda a, x: a + x))
    return F.coalesce(covered, F.lit(0)).cast("long")


def judge_quality(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """``docs`` without its text, with ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words repeated.
    The other documents of each group give a mean and covariance of minimum
    determinant: starting at medians, the half of the documents nearest to the
    estimate gives the next one until the determinant stops falling. A document
    is kept if its squared Mahalanobis distance is at most ``cutoff``.
    NULLs in the group columns form groups of their own. Groups of fewer than 50
    documents are pooled per first group column. Repeated rows are judged alike.
    """
    n = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(docs, text_col).withColumns({
        "base_failed": failed,
        "log_word_length": F.log(F.greatest(F.col("word_chars") / n, F.lit(1.0))),
        "symbol_rate": F.sqrt(F.col("n_symbols") / n),
        "duplicate_line_rate": F.sqrt(F.col("n_dup_lines") / n * 10),
        "repeated_word_rate": F.sqrt(F.col("n_repeat_words") / n),
        "__own": F.to_json(F.struct(*group_cols)), "__wide": F.to_json(F.struct(group_cols[0])),
    })
    stats = materialize(stats)
    sizes = materialize(stats.where("not base_failed").groupBy("__own").agg(F.count("*").alias("__size")))
    few = sizes.count() <= BROADCAST_GROUPS
    stats = stats.join(_sent(sizes, few), "__own", "left").withColumn("__group", F.when(F.col("__size") >= LEAST_GROUP, F.col("__own")).otherwise(F.col("__wide")))
    estimates = minimum_determinant(stats.where("not base_failed").select("__group", *FEATURES))
    judged = stats.join(_sent(estimates, few), "__group", "left").withColumn("distance", _distance() / F.col("__scale"))
    return (
        judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
        .drop("__own", "__wide", "__size", "__group", "__scale", *_estimate_columns())
    )


def keep_good(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns unchanged."""
    key = F.xxhash64(*group_cols, text_col, "doc_id")
    judged = judge_quality(docs.select(*group_cols, text_col, key.alias("__row")), text_col, group_cols)
    return docs.withColumn("__row", key).join(judged.where("kept").select("__row"), "__row", "left_semi").drop("__row")


def minimum_determinant(vectors: DataFrame, most_steps: int = 15) -> DataFrame:
    """Per ``__group``: mean, Cholesky factor of the covariance, and ``scale`` of the squared distances."""
    names = list(FEATURES)
    middle = materialize(vectors.groupBy("__group").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"__mean{i}") for i, c in enumerate(names)]))
    few = middle.count() <= BROADCAST_GROUPS
    spread = vectors.join(_sent(middle, few), "__group").groupBy("__group").agg(
        *[F.first(f"__mean{i}").alias(f"__mean{i}") for i in range(len(names))],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col(f"__mean{i}")), 0.5, 10_000)).alias(f"mad{i}") for i, c in enumerate(names)],
    )
    start = {f"cov{i}{j}": F.col(f"mad{i}") ** 2 if i == j else F.lit(0.0) for i, j in PAIRS}
    estimate = materialize(_factor(spread.withColumns(start)))
    volume = math.inf
    for _ in range(most_steps):
        near = vectors.join(_sent(estimate, few), "__group").withColumn("__d", _distance())
        limits = materialize(near.groupBy("__group").agg(F.percentile_approx("__d", CORE_SHARE, 10_000).alias("__limit")))
        core = near.join(_sent(limits, few), "__group").where("__d <= __limit")
        moments = core.groupBy("__group").agg(
            *[F.avg(c).alias(f"__mean{i}") for i, c in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"cov{i}{j}") for i, j in PAIRS],
        )
        estimate = materialize(_factor(moments))
        now = estimate.agg(F.sum(sum(F.log(f"__low{i}{i}") for i in range(len(names))))).first()[0]
        if now is None or now > volume - 1e-3:
            break
        volume = now
    scale = vectors.join(_sent(estimate, few), "__group").withColumn("__d", _distance()).groupBy("__group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("__d", 0.5, 10_000) / MEDIAN_DISTANCE).alias("__scale"))
    return materialize(estimate.join(scale, "__group").select("__group", "__scale", *_estimate_columns()))


def _sent(groups: DataFrame, few: bool) -> DataFrame:
    """A table of one row per group, sent to every task if there are ``few``."""
    return F.broadcast(groups) if few else groups


def _estimate_columns() -> list[str]:
    return [f"__mean{i}" for i in range(len(FEATURES))] + [f"__low{j}{i}" for i, j in PAIRS]


def _factor(moments: DataFrame) -> DataFrame:
    """Lower Cholesky factor of each covariance, with the least spreads added to its diagonal."""
    floors = list(FEATURES.values())
    for i, j in PAIRS:
        rest = F.col(f"cov{i}{j}") - sum((F.col(f"__low{i}{k}") * F.col(f"__low{j}{k}") for k in range(i)), F.lit(0.0))
        moments = moments.withColumn(f"__low{j}{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"__low{i}{i}"))
    return moments.select("__group", *_estimate_columns())


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its group's estimate."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = sum((z * F.col(f"__low{i}{k}") for k, z in enumerate(solved)), F.lit(0.0))
        solved.append((F.col(name) - F.col(f"__mean{i}") - rest) / F.col(f"__low{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))
