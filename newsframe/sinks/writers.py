"""Sinks: headerless text lines and Parquet, with an explicit save mode.

Every writer takes a ``mode``: ``"overwrite"`` replaces earlier output and
``"error"`` refuses to write over an existing location. Ordered outputs are
written after a global sort, so part files follow the order of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import NULL_MARKER, flatten_line_breaks, format_double
from newsframe.sources.feed import ARTICLE_FIELDS


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row, no header or quoting."""
    lines.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def tsv_article_line(sanitize: bool = True) -> Column:
    """The five article fields joined by tabs; with ``sanitize``, tabs and line breaks inside become spaces."""
    fields = [F.coalesce(F.col(k), F.lit("")) for k in ARTICLE_FIELDS]
    if sanitize:
        fields = [flatten_line_breaks(f) for f in fields]
    return F.concat_ws("\t", *fields)


def key_value_line(key: str, value: str) -> Column:
    """``key<TAB>value``, tabs and line breaks in the key replaced by spaces; a NULL key is the two characters ``\\N``."""
    return F.concat(F.coalesce(flatten_line_breaks(key), F.lit(NULL_MARKER)), F.lit("\t"), F.col(value).cast("string"))


def author_score_line(author: str = "author", score: str = "influence_score") -> Column:
    """``(author,score)`` with tabs and line breaks in the byline replaced by spaces."""
    return F.concat(F.lit("("), flatten_line_breaks(author), F.lit(","), format_double(score), F.lit(")"))


def category_stats_line() -> Column:
    """category, count, mean and score joined by tabs; NULL written as ''."""
    parts = [
        flatten_line_breaks("category"),
        F.col("article_count").cast("string"),
        format_double("avg_headline_len"),
        format_double("hot_score"),
    ]
    return F.concat_ws("\t", *[F.coalesce(p, F.lit("")) for p in parts])
