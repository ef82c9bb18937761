"""Schemas of the input tables and a reader that applies them.

Every table is read with an explicit schema (never inferred), so a scan reads
only the columns a plan needs and filters push down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RESULT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("result_set", T.StringType()),
        T.StructField("load_no", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

STORE_CELLS = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("lookup_key", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "tsv_lines": TSV_LINES,
    "result_lines": RESULT_LINES,
    "store_cells": STORE_CELLS,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

