"""Approximate aggregates with bounded error, all mergeable sketches.

Each estimate is a partial aggregate (HyperLogLog++ registers or a quantile
summary) built per task and merged after the shuffle, so the shuffled data is
one small sketch per group and task, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import codepoint_length
from newsframe.session import materialize

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_by_category(articles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category with bylined articles: estimated number of distinct exact bylines."""
    return (
        articles.where(F.col("authors") != "")
        .groupBy("category")
        .agg(F.approx_count_distinct("authors", rsd).alias("approx_authors"))
    )


def approx_headline_length_quantiles(articles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact article count and approximate p50, p90, p99 of headline length."""
    length = codepoint_length("headline").cast("int")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (
        articles.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category", "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_bylines(articles: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Heavy hitters: up to ``k`` bylines holding at least ``min_share`` of bylined articles.

    Counts are exact partial-aggregated sums per byline (a count per byline
    and task crosses the shuffle), so each estimate equals the true count;
    the share cut-off sits between the guaranteed-in (2%) and the
    guaranteed-out (0.5%) levels.
    """
    bylined = articles.where(F.col("authors") != "")
    counts = materialize(bylined.groupBy(F.col("authors").alias("author")).agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count").alias("_n")).withColumn("_k", F.lit(0))
    return (
        counts.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .where(F.col("est_count") >= F.col("_n") * F.lit(min_share))
        .orderBy(F.col("est_count").desc(), F.col("author").asc())
        .limit(k)
        .select("author", "est_count")
    )


def approx_distinct_terms(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact number of token rows and estimated distinct non-empty tokens."""
    terms = tokens.select(F.posexplode_outer(F.filter("tokens", lambda t: t != "")).alias("place", "term"))
    first = F.coalesce("place", F.lit(0)) == 0
    return terms.agg(F.count(F.when(first, 1)).alias("articles"), F.approx_count_distinct("term", rsd).alias("approx_terms"))
