"""Readers of raw text files: JSON-lines feeds, tab-separated exports and folders of result lines.

Each returns the columns of the prepared table of the same content, so every
operator takes either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.session import materialize


def split_lines(spark: SparkSession, folder: str, name_col: str | None = None) -> DataFrame:
    """Every line of the text files in ``folder`` with where it was read: ``path``, ``split`` and ``at``, which grows within a split.

    ``file`` names the file: its path or, in a folder partitioned by
    ``name_col``, that column's value. Lines end at LF, CR or CRLF.
    """
    reader = spark.read.schema(f"value string, {name_col} string") if name_col else spark.read
    path = F.col("_metadata.file_path")
    return reader.text(folder).select(
        path.alias("path"), (F.col(name_col) if name_col else path).alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace the place columns of ``split_lines`` by ``line_no``, the line's position in its file, from 1.

    ``lines`` must have been written since they were read, with all their rows.
    Lines are numbered within their split, and the splits before it in the file
    add their number of lines, so no file has to pass through one task.
    """
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    number = F.col("at") - F.col("first") + F.col("before") + 1
    return lines.join(splits, ["path", "split"]).withColumn("line_no", number).drop("path", "split", "at", "first", "before")


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder``: ``file``, ``line_no`` (from 1) and ``value``."""
    return number_lines(materialize(split_lines(spark, folder))).select("file", "line_no", "value")


def _line_id():
    return F.xxhash64("file", "line_no").alias("line_id")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines files as a feed table; ``received_at`` is when the file was last written."""
    written = spark.read.text(folder).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("received_at")).distinct()
    return numbered_lines(spark, folder).join(written, "file").select(_line_id(), F.col("file").alias("feed_file"), "line_no", "received_at", "value")


def read_tsv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated files as a table of export lines."""
    return numbered_lines(spark, folder).select(_line_id(), F.col("file").alias("export_file"), "line_no", "value")


def read_result_files(spark: SparkSession, folder: str, result_set: str, load_no: int = 1) -> DataFrame:
    """The result files of one set (such as ``author_influence``) as lines of load ``load_no``."""
    return numbered_lines(spark, folder).select(
        _line_id(), F.lit(result_set).alias("result_set"), F.lit(load_no).alias("load_no"), F.col("file").alias("file_name"), "line_no", "value")
