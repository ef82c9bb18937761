"""Arrival-time analysis: articles that reached the feed well after their publication date.

Day arithmetic uses epoch days and microseconds, so results are in UTC
whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import iso_date_prefix

LATE_AFTER_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day(ts))


def is_late(article_date: Column, received_at: Column) -> Column:
    """Received more than 7 days (strictly) after midnight UTC of the article date."""
    deadline = (F.unix_date(article_date).cast("bigint") + LATE_AFTER_DAYS) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(received_at) > deadline


def lag_days(article_date: Column, received_at: Column) -> Column:
    """Whole days from the article date to the UTC date of arrival."""
    return (utc_day(received_at) - F.unix_date(article_date)).cast("int")


def with_article_date(articles: DataFrame) -> DataFrame:
    return articles.withColumn("article_date", iso_date_prefix("date"))


def late_arrivals(articles: DataFrame) -> DataFrame:
    """Cleaned articles with a valid yyyy-MM-dd date that arrived more than a week after it."""
    dated = with_article_date(articles).where(F.col("article_date").isNotNull())
    return dated.where(is_late(F.col("article_date"), F.col("received_at"))).select(
        "line_id", "category", "article_date", "received_at",
        lag_days(F.col("article_date"), F.col("received_at")).alias("lag_days"),
    )
