"""Keyed tables: latest cell versions, set-based merges and key scans.

A keyed table is a set of cells (table_name, row_key, column_name) with
versioned text values. Loading result lines into it is a merge in which the
last write wins per key *and* column, and keys or cells that are not written
survive. The merge is one ``groupBy`` over the union of stored cells and new
writes with ``max_by`` on a write-order struct, so it is a single shuffle on the
cell key with partial aggregation, whatever the number of versions per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.text import as_double, as_long, control_trim, parse_decimal

AUTHOR_TABLE = "news_author_influence"
CATEGORY_TABLE = "news_category_hot"
YEARLY_TABLE = "news_yearly_stats"

INFLUENCE = "profile:influence_score"
ARTICLE_COUNT = "stats:article_count"
AVG_LEN = "stats:avg_headline_len"
HOT_SCORE = "stats:hot_score"
NEWS_COUNT = "metrics:news_count"
YEAR_AVG_LEN = "metrics:avg_headline_len"
TOTAL_KEY = "total"

CELL_KEY = ("table_name", "row_key", "column_name")


def latest_store_cells(store_cells: DataFrame) -> DataFrame:
    """The latest version of every cell (greatest written_at, then greatest cell_id)."""
    order = F.struct("written_at", "cell_id")
    return store_cells.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "written_at"), order).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.written_at").alias("written_at"), "versions")


def stored_numbers(store_cells: DataFrame, table_name: str | None = None) -> DataFrame:
    """Latest stored cells with their value read as a number (NULL when not a number)."""
    latest = latest_store_cells(store_cells)
    if table_name is not None:
        latest = latest.where(F.col("table_name") == table_name)
    return latest.select(*CELL_KEY, parse_decimal(control_trim("value")).alias("value"))


def cell_writes(df: DataFrame, table_name: str, key: Column, columns: dict[str, Column], order: list[Column]) -> DataFrame:
    """Turn rows into cell writes: one (table, key, column, value, write order) per column."""
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), value.cast("double").alias("value")) for name, value in columns.items()]
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        key.alias("row_key"),
        F.explode(cells).alias("_c"),
        F.struct(F.lit(1).alias("phase"), *[o for o in order]).alias("_order"),
    ).select("table_name", "row_key", F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value"), "_order")


def merge_cells(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Last write wins per cell; stored cells order before every write.

    ``stored`` holds (table_name, row_key, column_name, value) with one row per cell;
    ``writes`` holds the same columns plus ``_order``, a struct whose first field
    ``phase`` is 1 and whose remaining fields give the write order.
    """
    write_order_type = writes.schema["_order"].dataType
    null_fields = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in write_order_type.fields if f.name != "phase"
    ]
    stored_ordered = stored.select(*CELL_KEY, "value", F.struct(F.lit(0).alias("phase"), *null_fields).alias("_order"))
    return (
        stored_ordered.unionByName(writes.select(*CELL_KEY, "value", "_order"))
        .groupBy(*CELL_KEY)
        .agg(F.max_by("value", "_order").alias("value"))
    )


def pivot_cells(cells: DataFrame, columns: dict[str, str], types: dict[str, str] | None = None) -> DataFrame:
    """One row per row_key with one column per stored cell name, NULL when absent or not a number.

    Cells are read as lookups read them: a ``bigint`` column takes whole numbers only.
    """
    types = types or {}
    read = {"bigint": as_long, "double": as_double}
    aggs = [
        read[types.get(out, "double")](F.max(F.when(F.col("column_name") == cell, F.col("value")))).alias(out)
        for out, cell in columns.items()
    ]
    return cells.groupBy("row_key").agg(*aggs)


def scan_first_keys(store_cells: DataFrame, limit: int = 5) -> DataFrame:
    """Per keyed table, the first ``limit`` distinct row keys in UTF-8 byte order.

    The ranking filter lets Spark keep only ``limit`` keys per table in each
    task before the shuffle (window group limit), so no table's keys meet in one task.
    """
    keys = store_cells.select("table_name", "row_key").distinct()
    order = Window.partitionBy("table_name").orderBy(F.col("row_key").cast("binary"))
    return (
        keys.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= limit)
        .select("table_name", "rank", "row_key")
    )


def trimmed_key(c: str | Column) -> Column:
    """Row key as result-file loading writes it: trimmed of characters up to U+0020."""
    return control_trim(c)
