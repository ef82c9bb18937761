"""Publish result lines (or freshly computed analyses) into the keyed store.

The store is a set of numeric cells (table_name, row_key, column_name, value).
A publish merges new writes over the current cells (last write wins per key
and column), keeps every key and cell it does not write, and saves the merged
cells as a new snapshot (see ``sinks.store``); the plan never overwrites the
snapshot it is reading. Publishing the same lines twice gives the same cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.functions.text import utf16_sort_key
from newsframe.operators import authors as A
from newsframe.operators import keyed as K
from newsframe.operators import summaries as S
from newsframe.operators import tallies as T
from newsframe.session import materialize
from newsframe.sinks import store
from newsframe.sources import results as R

#: Table and cells that the values of each result set are written to.
WRITERS = {
    R.AUTHOR_INFLUENCE: (K.AUTHOR_TABLE, [K.INFLUENCE]),
    R.HOT_CATEGORIES: (K.CATEGORY_TABLE, [K.ARTICLE_COUNT, K.AVG_LEN, K.HOT_SCORE]),
    R.YEARLY_COUNT: (K.YEARLY_TABLE, [K.NEWS_COUNT]),
    R.HEADLINE_AVGLEN: (K.YEARLY_TABLE, [K.YEAR_AVG_LEN]),
}


def line_writes(parsed: DataFrame) -> DataFrame:
    """Cell writes of the accepted result lines, in the order of loads, files and lines."""
    by_set = lambda i: F.create_map(*[x for name, target in WRITERS.items() for x in (F.lit(name), F.lit(target[i]))])[F.col("result_set")]
    cells = F.arrays_zip(by_set(1).alias("column_name"), F.col("values").alias("value"))
    order = F.struct(F.lit(1).alias("phase"), "load_no", "file_name", "line_no")
    rows = parsed.where(F.col("outcome") == R.ACCEPTED).select(by_set(0).alias("table_name"), F.col("key").alias("row_key"), F.explode(cells).alias("_c"), order.alias("_order"))
    return rows.select("table_name", "row_key", F.col("_c")["column_name"].alias("column_name"), F.col("_c")["value"].alias("value"), "_order")


def latest_snapshot_path(spark: SparkSession, store_root: str) -> str | None:
    """The latest snapshot that finished writing, or None."""
    snapshot = store.latest_snapshot(store.commits(spark, store_root))
    return snapshot and snapshot.path


def run_publish(spark: SparkSession, result_lines: DataFrame, store_cells: DataFrame, store_root: str,
                sets=tuple(WRITERS)) -> DataFrame:
    """Merge accepted result lines into the store and write a new snapshot; returns the merged cells.

    The outcomes of all lines are saved beside it as ``<snapshot>-audit`` first, so a
    finished snapshot always has its audit.
    """
    path = store.next_snapshot_path(spark, store_root)
    stored = store.current_cells(spark, store_root, store_cells)
    parsed = materialize(R.parse_result_lines(result_lines.where(F.col("result_set").isin(*sets))))
    settled = R.settle_scalars(parsed)
    R.count_outcomes(settled).write.mode("overwrite").parquet(f"{path}-audit")
    return store.write_snapshot(K.merge_cells(stored, line_writes(settled)), path)


def feed_writes(articles: DataFrame) -> DataFrame:
    """Cell writes computed straight from cleaned articles, keyed as result-file loading keys them.

    Keys are trimmed and empty keys skipped. Where several source rows share a
    trimmed key, the row that result-file order writes last wins: the smallest
    byline in UTF-16 order, the later row of the hot-category order, the later
    year in ascending order.
    """
    return tally_writes(T.tally(articles))


def tally_writes(tallies: DataFrame) -> DataFrame:
    """The cell writes of ``feed_writes`` from the sums that ``tally`` gives."""
    order = [F.lit(0).alias("load_no"), F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no")]

    scores = A.influence_from_stats(T.author_stats(tallies)).withColumn("_key", K.trimmed_key("author"))
    scores = scores.where(F.col("_key") != "").groupBy("_key").agg(
        F.min_by("influence_score", utf16_sort_key("author")).alias("influence_score")
    )
    authors = K.cell_writes(scores, K.AUTHOR_TABLE, F.col("_key"), {K.INFLUENCE: F.col("influence_score")}, order)

    hot = S.add_hot_score(T.category_stats(tallies)).withColumn("_key", K.trimmed_key("category"))
    position = F.struct(F.col("hot_score").isNull(), -F.col("hot_score"), F.col("category"))
    hot = hot.where(F.col("_key") != "").groupBy("_key").agg(
        F.max_by(F.struct("article_count", "avg_headline_len", "hot_score"), position).alias("_s")
    )
    categories = K.cell_writes(
        hot, K.CATEGORY_TABLE, F.col("_key"),
        {K.ARTICLE_COUNT: F.col("_s.article_count"), K.AVG_LEN: F.col("_s.avg_headline_len"), K.HOT_SCORE: F.col("_s.hot_score")},
        order,
    )

    years = T.yearly_counts(tallies).withColumn("_key", K.trimmed_key("year"))
    years = years.where(F.col("_key").isNotNull() & (F.col("_key") != "")).groupBy("_key").agg(
        F.max_by("news_count", "year").alias("news_count")
    )
    yearly = K.cell_writes(years, K.YEARLY_TABLE, F.col("_key"), {K.NEWS_COUNT: F.col("news_count")}, order)

    avg = T.avg_headline_len(tallies).where("avg_headline_len is not null")
    total = K.cell_writes(avg, K.YEARLY_TABLE, F.lit(K.TOTAL_KEY), {K.YEAR_AVG_LEN: F.col("avg_headline_len")}, order)
    return authors.unionByName(categories).unionByName(yearly).unionByName(total)


def reconcile(articles: DataFrame, store_cells: DataFrame) -> DataFrame:
    """Every cell that the articles give or the store holds, with both values and how they compare.

    ``status`` is the first that applies: ``missing`` from the store, ``stale``
    (no longer given by the articles), ``unreadable`` (not a number), ``match``
    (equal but for rounding), ``differs``.
    """
    given = feed_writes(articles).select(*K.CELL_KEY, F.col("value").alias("feed_value"))
    stored = K.stored_numbers(store_cells).select(*K.CELL_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("_stored"))
    status = (
        F.when(F.col("_stored").isNull(), "missing").when(F.col("feed_value").isNull(), "stale").when(F.col("stored_value").isNull(), "unreadable")
        .when(F.abs(F.col("feed_value") - F.col("stored_value")) <= F.col("feed_value") * 1e-9, "match").otherwise("differs")
    )
    return given.join(stored, list(K.CELL_KEY), "full").select(*K.CELL_KEY, "feed_value", "stored_value", status.alias("status"))


def run_rebuild(spark: SparkSession, articles: DataFrame, store_cells: DataFrame, store_root: str) -> DataFrame:
    """Compute the four result sets from cleaned articles and merge them straight into the store."""
    path = store.next_snapshot_path(spark, store_root)
    stored = store.current_cells(spark, store_root, store_cells)
    return store.write_snapshot(K.merge_cells(stored, tally_writes(materialize(T.tally(articles)))), path)


def compact_store(spark: SparkSession, store_root: str, store_cells: DataFrame | None = None) -> DataFrame:
    """Write the store with its streamed changes as a new snapshot, so that readers needn't merge them."""
    path = store.next_snapshot_path(spark, store_root)
    return store.write_snapshot(store.current_cells(spark, store_root, store_cells), path)
