"""Byline statistics: influence, rankings, activity, and variant detection.

Bylines are opaque strings: joint bylines are not split and case, spacing,
line breaks and Unicode form are all significant, except in
:func:`byline_variants`, whose job is to expose bylines that differ only there.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.operators.ranking import global_row_number
from newsframe.functions.text import iso_date_prefix, utf16_length, utf16_sort_key, year_prefix


def attributed(articles: DataFrame, require_description: bool = True) -> DataFrame:
    """Articles with a byline and a headline and, by default, a description.

    The legacy tab-separated line format loses a row whose last field is
    empty, so influence counts only articles that have a description.
    """
    cond = (F.col("authors") != "") & (F.col("headline") != "")
    if require_description:
        cond = cond & (F.col("short_description") != "")
    return articles.where(cond)


def author_stats(articles: DataFrame, require_description: bool = True) -> DataFrame:
    """Per byline: attributed article count and total headline length in UTF-16 units."""
    return (
        attributed(articles, require_description)
        .groupBy(F.col("authors").alias("author"))
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            F.sum(utf16_length("headline")).cast("bigint").alias("total_headline_len"),
        )
    )


def influence_from_stats(stats: DataFrame) -> DataFrame:
    """influence_score = count * ((total / count) / 100), evaluated in that order."""
    n = F.col("article_count").cast("double")
    mean = F.col("total_headline_len").cast("double") / n
    return stats.select("author", (n * (mean / F.lit(100.0))).alias("influence_score"))


def order_by_author_desc(scores: DataFrame) -> DataFrame:
    """Descending byline order by UTF-16 code units (JVM string order)."""
    return scores.orderBy(utf16_sort_key("author").desc())


def author_influence(articles: DataFrame) -> DataFrame:
    """Influence score per byline, in descending byline order."""
    return order_by_author_desc(influence_from_stats(author_stats(articles)))


def rank_by_influence(scores: DataFrame) -> DataFrame:
    """Every byline ranked by score descending, ties by byline ascending; ranks 1..n."""
    order = [F.col("influence_score").desc_nulls_last(), F.col("author").asc()]
    return global_row_number(scores, order).select("rank", "author", "influence_score")


def top_authors(articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bylines with the most cleaned articles, ties by byline ascending."""
    counts = (
        articles.where(F.col("authors") != "")
        .groupBy(F.col("authors").alias("author"))
        .agg(F.count(F.lit(1)).alias("article_count"))
    )
    return rank_by_articles(counts, k)


def rank_by_articles(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of a table of articles per byline."""
    top = counts.orderBy(F.col("article_count").desc(), F.col("author").asc()).limit(k)
    order = Window.orderBy(F.col("article_count").desc(), F.col("author").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "author", "article_count")


def author_yearly_activity(articles: DataFrame) -> DataFrame:
    """Articles per (byline, year prefix)."""
    return (
        articles.where(F.col("authors") != "")
        .groupBy(F.col("authors").alias("author"), year_prefix("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def author_influence_history(articles: DataFrame) -> DataFrame:
    """Influence score per byline and year, and its change from the byline's score in the calendar year before.

    The change is NULL without a score for that year, or if the year isn't four digits.
    """
    stats = attributed(articles).withColumn("year", year_prefix("date")).groupBy(F.col("authors").alias("author"), "year").agg(
        F.count(F.lit(1)).alias("article_count"), F.sum(utf16_length("headline")).cast("double").alias("total"))
    n = F.col("article_count").cast("double")
    number = F.when(F.col("year").rlike("^[0-9]{4}$"), F.col("year").try_cast("int"))
    scored = stats.withColumns({"influence_score": n * (F.col("total") / n / F.lit(100.0)), "number": number})
    years = Window.partitionBy("author", F.col("number").isNull()).orderBy("number", "year")
    change = F.when(F.lag("number").over(years) == F.col("number") - 1, F.col("influence_score") - F.lag("influence_score").over(years))
    return scored.select("author", "year", "article_count", "influence_score", change.alias("score_change"))


def author_category_counts(articles: DataFrame) -> DataFrame:
    """Articles per (byline, category) and the category's share of the byline's articles."""
    counts = (
        articles.where(F.col("authors") != "")
        .groupBy(F.col("authors").alias("author"), "category")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )
    per_author = Window.partitionBy("author")
    return counts.select(
        "author",
        "category",
        "article_count",
        (F.col("article_count") / F.sum("article_count").over(per_author)).alias("share"),
    )


def author_first_last_dates(articles: DataFrame) -> DataFrame:
    """Per byline: all articles, those with a valid yyyy-MM-dd date, and their date range."""
    dated = articles.where(F.col("authors") != "").select(
        F.col("authors").alias("author"), iso_date_prefix("date").alias("d")
    )
    return dated.groupBy("author").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count("d").alias("dated_count"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form; Spark SQL has no built-in normaliser."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


# Whitespace folded by byline normalisation: ASCII and Unicode space characters.
UNICODE_SPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def normalize_byline(c) -> F.Column:
    """NFC, lower case, whitespace runs folded to one space, trimmed."""
    folded = F.regexp_replace(F.lower(nfc(c)), UNICODE_SPACE_CLASS, " ")
    return F.regexp_replace(folded, r"^ | \z", "")


def byline_variants(articles: DataFrame) -> DataFrame:
    """Normalised bylines reached by at least two distinct raw bylines.

    Articles are first reduced to one row per raw byline (partial aggregation),
    so the Python normaliser runs once per distinct byline, not per article.
    """
    per_byline = (
        articles.where(F.col("authors") != "")
        .groupBy("authors")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_byline.withColumn("normalized_byline", normalize_byline(F.col("authors")))
        .groupBy("normalized_byline")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.sum("n").cast("bigint").alias("article_count"))
        .where(F.col("variant_count") >= 2)
    )
