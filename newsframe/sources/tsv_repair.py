"""Rejoin records of the legacy tab-separated export that line breaks inside fields split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.session import materialize
from newsframe.sources.feed import ARTICLE_FIELDS

#: Lines of a file whose records are found by one task.
LINES_PER_PART = 100_000


def repair_export(lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Mended articles, and the lines that can't be mended, of a table of export lines.

    A line starts a record if it has at least four tabs or a date-like second
    field; other lines continue the record before them in their file. A record
    becomes an article if it has exactly five fields, not counting empty ones at
    its end. Blank lines are dropped; every other line is in exactly one result.

    Files are searched in parts of ``lines_per_part`` line numbers. Each part is
    told in which record the parts before it ended, so a large file doesn't
    pass through one task.
    """
    fields = F.split("value", "\t")
    starts = (F.size(fields) >= 5) | F.coalesce(F.get(fields, F.lit(1)).rlike("^[0-9]{4}"), F.lit(False))
    part = Window.partitionBy("export_file", "part").orderBy("line_no", "line_id")
    start = F.last(F.when(starts, F.struct("line_no", "line_id")), ignorenulls=True).over(part)
    rows = lines.where("value <> ''").select("export_file", "line_no", "line_id", "value", F.floor(F.col("line_no") / lines_per_part).alias("part"))
    rows = materialize(rows.withColumn("start", start))

    earlier = Window.partitionBy("export_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("export_file", "part").agg(F.max("start").alias("start"))
    carried = materialize(ends.select("export_file", "part", F.max("start").over(earlier).alias("carried")))
    rows = rows.join(carried, ["export_file", "part"]).withColumn("start", F.coalesce("start", "carried"))

    records = rows.where("start is not null").groupBy("export_file", "start").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line_id", "value"))).alias("lines"))
    joined = F.split(F.array_join("lines.value", "\n"), "\t")
    records = materialize(records.withColumn("fields", joined))
    whole = (F.size("fields") >= 5) & F.forall(F.slice("fields", 6, F.greatest(F.size("fields"), F.lit(1))), lambda x: x == "")
    articles = records.where(whole).select(
        F.col("start.line_id").alias("line_id"), F.size("lines").cast("bigint").alias("line_count"),
        *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(ARTICLE_FIELDS)])
    broken = records.where(~whole).select("export_file", F.inline("lines")).unionByName(
        rows.where("start is null").select("export_file", "line_no", "line_id", "value"))
    return articles, broken
