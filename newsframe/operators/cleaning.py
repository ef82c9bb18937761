"""Cleaning of parsed feed lines into the article table, and line outcomes.

Cleaning is a map-only stage: no shuffle, no deduplication, no trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.sources.feed import ARTICLE_FIELDS, OUTCOME_OK, outcome, parse_feed

ARTICLE_COLUMNS = ("line_id", *ARTICLE_FIELDS)


def with_outcome(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and outcome (invalid, missing_field, empty_field, ok)."""
    parsed = parse_feed(feed)
    return parsed.withColumn("outcome", outcome(parsed))


def clean_parsed(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows with all five fields and non-empty category, date and headline."""
    cond = F.col("json_ok") if "json_ok" in parsed.columns else F.lit(True)
    for k in ARTICLE_FIELDS:
        cond = cond & F.col(k).isNotNull()
    cond = cond & (F.col("category") != "") & (F.col("date") != "") & (F.col("headline") != "")
    return parsed.where(cond)


def clean_articles(feed: DataFrame, *extra: str) -> DataFrame:
    """The cleaned article table: line_id, the five fields, and any ``extra`` feed columns.

    Repeated text and replayed deliveries stay separate rows, one per line_id.
    """
    feed_extra = [c for c in extra if c not in ARTICLE_COLUMNS]
    return clean_parsed(parse_feed(feed.select("line_id", "value", *feed_extra))).select(*ARTICLE_COLUMNS, *feed_extra)


def quarantine(feed: DataFrame) -> DataFrame:
    """Every line that did not become a cleaned article, verbatim, with its outcome."""
    return (
        with_outcome(feed.select("line_id", "feed_file", "line_no", "value"))
        .where(F.col("outcome") != OUTCOME_OK)
        .select("line_id", "feed_file", "line_no", "outcome", "value")
    )


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per feed file and outcome, the number of lines; per file the counts sum to its lines."""
    return (
        with_outcome(feed.select("line_id", "feed_file", "value"))
        .groupBy("feed_file", "outcome")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
