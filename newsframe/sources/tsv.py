"""Readers for the legacy tab-separated export of cleaned articles.

The export has no header, quoting or escaping, so an article whose byline
held a line break arrives as several lines with shifted fields. Two dialects
read it:

- strict: split on every tab after dropping trailing tabs; only lines with
  exactly five fields are articles (an empty description drops the line);
- lenient: a quote-aware CSV parse per line; empty fields are NULL, short rows
  are padded with NULL and extra fields dropped.

Both run as per-line column expressions over a table of lines: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.sources.feed import ARTICLE_FIELDS

ARTICLE_DDL = ", ".join(f"{k} string" for k in ARTICLE_FIELDS)


def _strip_trailing_tabs(c: Column) -> Column:
    return F.regexp_replace(c, r"\t+\z", "")


def field_count(value: Column) -> Column:
    """Fields after splitting on every tab and dropping trailing empty fields; blank gives 0."""
    stripped = _strip_trailing_tabs(value)
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, "\t"))).cast("int")


def read_strict(lines: DataFrame) -> DataFrame:
    """Lines with exactly five tab-separated fields, as (line_id, five fields)."""
    parts = F.split(_strip_trailing_tabs(F.col("value")), "\t")
    return (
        lines.select("line_id", parts.alias("_f"))
        .where(F.size("_f") == 5)
        .select("line_id", *[F.col("_f")[i].alias(k) for i, k in enumerate(ARTICLE_FIELDS)])
    )


def read_lenient(lines: DataFrame, quote: str = '"') -> DataFrame:
    """Every line parsed as quote-aware TSV: empty fields NULL, short rows padded, extras dropped."""
    options = {"sep": "\t", "mode": "PERMISSIVE", "quote": quote if quote else "\u0000"}
    parsed = F.from_csv(F.col("value"), ARTICLE_DDL, options)
    return lines.select("line_id", *[parsed[k].alias(k) for k in ARTICLE_FIELDS])


def read_split_padded(lines: DataFrame) -> DataFrame:
    """Every line split on every tab without quote handling; missing or empty fields are NULL."""
    parts = F.split(F.col("value"), "\t")
    return lines.select(
        "line_id", *[F.nullif(F.get(parts, i), F.lit("")).alias(k) for i, k in enumerate(ARTICLE_FIELDS)]
    )


def read_split(lines: DataFrame) -> DataFrame:
    """Lines of a clean export, split at every tab; quotes are ordinary and empty fields stay ''."""
    parts = F.split(F.col("value"), "\t")
    return lines.select(*[F.get(parts, i).alias(k) for i, k in enumerate(ARTICLE_FIELDS)])


def audit_export(lines: DataFrame) -> DataFrame:
    """Per export file and field count, the number of lines."""
    return (
        lines.groupBy("export_file", field_count(F.col("value")).alias("field_count"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
