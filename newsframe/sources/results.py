"""Scanning and validating lines of result files before they load into the keyed store.

Each parser is a set of column expressions over one trimmed line, so the four
result sets validate in a single map-only pass and every rejected line keeps
a reason instead of being skipped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import control_trim, parse_decimal, parse_int32

AUTHOR_INFLUENCE = "author_influence"
HOT_CATEGORIES = "hot_categories"
YEARLY_COUNT = "yearly_count"
HEADLINE_AVGLEN = "headline_avglen"

ACCEPTED = "accepted"
BLANK = "blank"
IGNORED = "ignored"
NOT_TUPLE = "not_tuple"
FIELD_COUNT = "field_count"
EMPTY_FIELD = "empty_field"
BAD_NUMBER = "bad_number"

SCAN_COLUMNS = ("line_id", "result_set", "load_no", "file_name", "line_no", "line")


def with_trimmed_line(result_lines: DataFrame) -> DataFrame:
    """All result lines with ``line``: the value trimmed of characters up to U+0020 at both ends."""
    return result_lines.withColumn("line", control_trim("value"))


def scan_result_lines(result_lines: DataFrame) -> DataFrame:
    """Trimmed, non-blank result lines."""
    return with_trimmed_line(result_lines).where(F.col("line") != "").select(*SCAN_COLUMNS)


def author_score_fields(line: Column) -> dict[str, Column]:
    """Parse '(author,score)', split at the last comma; returns author, influence_score, reject_reason."""
    is_tuple = line.startswith("(") & line.endswith(")")
    inner = F.substring(line, F.lit(2), F.length(line) - 2)
    has_comma = inner.contains(",")
    left = control_trim(F.regexp_extract(inner, r"(?s)^(.*),[^,]*\z", 1))
    right = control_trim(F.regexp_extract(inner, r"(?s)^.*,([^,]*)\z", 1))
    score = parse_decimal(right)
    reason = (
        F.when(~is_tuple, F.lit(NOT_TUPLE))
        .when(~has_comma, F.lit(FIELD_COUNT))
        .when((left == "") | (right == ""), F.lit(EMPTY_FIELD))
        .when(score.isNull(), F.lit(BAD_NUMBER))
    )
    ok = reason.isNull()
    return {
        "author": F.when(ok, left),
        "influence_score": F.when(ok, score),
        "reject_reason": reason,
    }


def _split_fields(line: Column, sep: Column | str) -> Column:
    """Split on ``sep``, drop trailing empty fields, then trim every field."""
    if isinstance(sep, str):
        stripped = F.regexp_replace(line, sep + r"+\z", "")
        parts = F.split(stripped, sep)
    else:
        stripped = F.when(sep == "\t", F.regexp_replace(line, r"\t+\z", "")).otherwise(
            F.regexp_replace(line, r",+\z", "")
        )
        parts = F.when(sep == "\t", F.split(stripped, "\t")).otherwise(F.split(stripped, ","))
    parts = F.when(stripped == "", F.array().cast("array<string>")).otherwise(parts)
    return F.transform(parts, control_trim)


def category_stat_fields(line: Column) -> dict[str, Column]:
    """Parse 'category<TAB>count<TAB>mean<TAB>score' into typed values and a reject reason."""
    f = _split_fields(line, "\t")
    count = parse_int32(F.get(f, 1))
    mean = parse_decimal(F.get(f, 2))
    score = parse_decimal(F.get(f, 3))
    reason = (
        F.when(F.size(f) != 4, F.lit(FIELD_COUNT))
        .when(count.isNull() | mean.isNull() | score.isNull(), F.lit(BAD_NUMBER))
    )
    ok = reason.isNull()
    return {
        "category": F.when(ok, F.get(f, 0)),
        "article_count": F.when(ok, count),
        "avg_headline_len": F.when(ok, mean),
        "hot_score": F.when(ok, score),
        "reject_reason": reason,
    }


def yearly_count_fields(line: Column) -> dict[str, Column]:
    """Parse 'year<TAB>count' or 'year,count'; the tab wins when both are present."""
    sep = F.when(line.contains("\t"), F.lit("\t")).otherwise(F.lit(","))
    f = _split_fields(line, sep)
    count = parse_int32(F.get(f, 1))
    reason = F.when(F.size(f) != 2, F.lit(FIELD_COUNT)).when(count.isNull(), F.lit(BAD_NUMBER))
    ok = reason.isNull()
    return {
        "year": F.when(ok, F.get(f, 0)),
        "news_count": F.when(ok, count),
        "reject_reason": reason,
    }


def _parse_set(result_lines: DataFrame, result_set: str, fields) -> DataFrame:
    scanned = scan_result_lines(result_lines).where(F.col("result_set") == result_set)
    cols = fields(F.col("line"))
    return scanned.select("line_id", "load_no", "file_name", "line_no", *[v.alias(k) for k, v in cols.items()])


def parse_author_score_lines(result_lines: DataFrame) -> DataFrame:
    return _parse_set(result_lines, AUTHOR_INFLUENCE, author_score_fields)


def parse_category_stat_lines(result_lines: DataFrame) -> DataFrame:
    return _parse_set(result_lines, HOT_CATEGORIES, category_stat_fields)


def parse_yearly_count_lines(result_lines: DataFrame) -> DataFrame:
    return _parse_set(result_lines, YEARLY_COUNT, yearly_count_fields)


def load_headline_avglen_scalar(result_lines: DataFrame) -> DataFrame:
    """Per load: the first line of the least-named file, read as a double.

    ``min_by`` keeps one candidate per load in each task before the shuffle,
    so the reduction ships one row per load and task.
    """
    scanned = scan_result_lines(result_lines).where(F.col("result_set") == HEADLINE_AVGLEN)
    first = scanned.groupBy("load_no").agg(
        F.min_by(
            F.struct("file_name", "line_id", "line"), F.struct("file_name", "line_no")
        ).alias("first")
    )
    value = parse_decimal(F.col("first.line"))
    return first.select(
        "load_no",
        F.col("first.file_name").alias("file_name"),
        F.col("first.line_id").alias("line_id"),
        value.alias("avg_headline_len"),
        F.when(value.isNull(), F.lit(BAD_NUMBER)).alias("reject_reason"),
    )


def parse_result_lines(result_lines: DataFrame) -> DataFrame:
    """Every line of all result sets, parsed once: its ``outcome``, row ``key`` and numeric ``values``.

    A line of ``headline_avglen`` is the value of its load if it is the first one in the
    least-named file, see :func:`settle_scalars`.
    """
    line, kind = F.col("line"), F.col("result_set")
    author, category, year = author_score_fields(line), category_stat_fields(line), yearly_count_fields(line)
    scalar = parse_decimal(line)
    doubles = lambda *values: F.array(*[v.cast("double") for v in values])
    parsed = {
        AUTHOR_INFLUENCE: (author["reject_reason"], author["author"], doubles(author["influence_score"])),
        HOT_CATEGORIES: (category["reject_reason"], category["category"], doubles(category["article_count"], category["avg_headline_len"], category["hot_score"])),
        YEARLY_COUNT: (year["reject_reason"], year["year"], doubles(year["news_count"])),
        HEADLINE_AVGLEN: (F.when(scalar.isNull(), F.lit(BAD_NUMBER)), F.lit("total"), doubles(scalar)),
    }
    chosen = F.coalesce(*[
        F.when(kind == name, F.struct(F.coalesce(reason, F.lit(ACCEPTED)).alias("outcome"), key.alias("key"), values.alias("values"))) for name, (reason, key, values) in parsed.items()])
    rows = with_trimmed_line(result_lines).withColumn("_parsed", F.when(line != "", chosen))
    outcome = F.when(line == "", F.lit(BLANK)).otherwise(F.coalesce("_parsed.outcome", F.lit(IGNORED)))
    return rows.select("line_id", "result_set", "load_no", "file_name", "line_no", outcome.alias("outcome"), "_parsed.key", "_parsed.values")


def settle_scalars(parsed: DataFrame) -> DataFrame:
    """Mark all lines of ``headline_avglen`` but the one that counts for its load as ignored."""
    scalars = parsed.where((F.col("result_set") == HEADLINE_AVGLEN) & (F.col("outcome") != BLANK))
    used = scalars.groupBy("load_no").agg(F.min_by("line_id", F.struct("file_name", "line_no")).alias("line_id")).select("line_id", F.lit(True).alias("_used"))
    other = (F.col("result_set") == HEADLINE_AVGLEN) & (F.col("outcome") != BLANK) & F.col("_used").isNull()
    return parsed.join(used, "line_id", "left").withColumn("outcome", F.when(other, IGNORED).otherwise(F.col("outcome"))).drop("_used")


def count_outcomes(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("result_set", "load_no", "file_name", "outcome").agg(F.count(F.lit(1)).alias("line_count"))


def publish_load_audit(result_lines: DataFrame) -> DataFrame:
    """Per result file and outcome, the number of lines; per file the counts sum to its lines."""
    return count_outcomes(settle_scalars(parse_result_lines(result_lines)))
