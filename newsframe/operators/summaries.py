"""Category, year and headline summaries over cleaned articles.

All aggregations are ``groupBy().agg()`` so Spark runs a partial aggregation
before the shuffle; a hot category only adds one partial row per task.
Scores keep a fixed order of floating-point operations (count times mean,
then divided by 100), so results agree to the last digit across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.text import codepoint_length, year_prefix


def raw_category_counts(parsed: DataFrame) -> DataFrame:
    """Records per category text before cleaning; only the category key is needed."""
    return (
        parsed.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def category_counts(articles: DataFrame) -> DataFrame:
    """Cleaned articles per exact category text."""
    return articles.groupBy("category").agg(F.count(F.lit(1)).alias("article_count"))


def with_year(articles: DataFrame) -> DataFrame:
    """Add ``year``: the first four code points of the date text, not parsed."""
    return articles.withColumn("year", year_prefix("date"))


def yearly_counts(articles: DataFrame) -> DataFrame:
    """Cleaned articles per year prefix of the date."""
    return with_year(articles).groupBy("year").agg(F.count(F.lit(1)).alias("news_count"))


def avg_headline_len(articles: DataFrame) -> DataFrame:
    """One row: mean headline length in code points over all cleaned articles."""
    return articles.agg(F.avg(codepoint_length("headline")).alias("avg_headline_len"))


def category_stats(articles: DataFrame) -> DataFrame:
    """Per category: article count and mean headline length in code points."""
    return articles.groupBy("category").agg(
        F.count("category").alias("article_count"),
        F.avg(codepoint_length("headline")).alias("avg_headline_len"),
    )


def add_hot_score(stats: DataFrame) -> DataFrame:
    """hot_score = (article_count * avg_headline_len) / 100, in that order."""
    return stats.withColumn(
        "hot_score", (F.col("article_count").cast("double") * F.col("avg_headline_len")) / F.lit(100.0)
    )


def order_hot(stats: DataFrame) -> DataFrame:
    """Hottest first, NULL scores last, ties by category in code-point order."""
    return stats.orderBy(F.col("hot_score").desc_nulls_last(), F.col("category").asc_nulls_first())


def hot_categories(articles: DataFrame) -> DataFrame:
    """Hot score per category, hottest first, no limit."""
    return order_hot(add_hot_score(category_stats(articles))).select(
        "category", "article_count", "avg_headline_len", "hot_score"
    )


def headline_length_histogram(articles: DataFrame) -> DataFrame:
    """Number of cleaned articles per headline length in code points."""
    return (
        articles.groupBy(codepoint_length("headline").cast("int").alias("headline_len"))
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def category_year_counts(articles: DataFrame) -> DataFrame:
    """Cleaned articles per (category, year)."""
    return (
        with_year(articles)
        .groupBy("category", "year")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def category_share_by_year(articles: DataFrame) -> DataFrame:
    """Each category's share of its year's cleaned articles.

    The per-year total is a window over the already aggregated (category, year)
    counts, which hold at most categories x years rows, so the window shuffle is tiny.
    """
    counts = category_year_counts(articles)
    per_year = Window.partitionBy("year")
    return counts.select(
        "year",
        "category",
        "article_count",
        (F.col("article_count") / F.sum("article_count").over(per_year)).alias("share"),
    )


def category_rank_by_year(articles: DataFrame) -> DataFrame:
    """Rank categories within each year by article count; ties share a rank, gaps follow."""
    counts = category_year_counts(articles)
    per_year = Window.partitionBy("year").orderBy(F.col("article_count").desc())
    return counts.select(
        "year", "category", "article_count", F.rank().over(per_year).cast("int").alias("rank")
    )


def hot_categories_by_year(articles: DataFrame) -> DataFrame:
    """Hot score per (year, category), each year computed on its own."""
    stats = (
        with_year(articles)
        .groupBy("year", "category")
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            F.avg(codepoint_length("headline")).alias("avg_headline_len"),
        )
    )
    return add_hot_score(stats).select("year", "category", "article_count", "avg_headline_len", "hot_score")


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Groups of at least two cleaned articles whose five fields are all equal."""
    return (
        articles.groupBy("category", "date", "authors", "headline", "short_description")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )
