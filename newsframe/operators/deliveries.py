"""Current article table: one row per article link, whatever was sent again or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.operators.cleaning import clean_parsed
from newsframe.sources.feed import ARTICLE_FIELDS, parse_feed


def current_articles(feed: DataFrame) -> DataFrame:
    """Per link, the latest cleaned delivery, the number of deliveries and of different versions.

    Links are compared exactly. Lines without a usable link (absent, ``''`` or
    ``null``) can't be matched, so each is an article of its own with a NULL link.
    Versions are compared by digest, so that only one text per link and task
    crosses the shuffle.
    """
    parsed = parse_feed(feed.select("line_id", "received_at", "value"), (*ARTICLE_FIELDS, "link"))
    cleaned = clean_parsed(parsed).withColumn("link", F.when(~F.col("link").isin("", "null"), F.col("link")))
    version = F.sha2(F.to_json(F.struct(*ARTICLE_FIELDS)), 256)
    latest = F.max_by(F.struct("line_id", "received_at", *ARTICLE_FIELDS), F.struct("received_at", "line_id"))
    unmatched = F.when(F.col("link").isNull(), F.col("line_id")).alias("_own")
    return (
        cleaned.withColumn("_version", version)
        .groupBy("link", unmatched, "_version").agg(latest.alias("_last"), F.count(F.lit(1)).alias("_n"))
        .groupBy("link", "_own").agg(
            F.max_by("_last", F.struct("_last.received_at", "_last.line_id")).alias("_last"),
            F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("versions"))
        .select("_last.line_id", "link", "_last.received_at", *[f"_last.{k}" for k in ARTICLE_FIELDS], "deliveries", "versions")
    )
