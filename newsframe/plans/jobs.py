"""Batch jobs: ingest the feed, run the analyses, publish results into the keyed store.

Each job reads its inputs, writes every output with an explicit save mode and
returns a small DataFrame describing what it wrote. Failures raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsframe.operators import authors as A
from newsframe.operators import summaries as S
from newsframe.operators import tallies as T
from newsframe.operators import tfidf as TF
from newsframe.operators.cleaning import ARTICLE_COLUMNS, with_outcome
from newsframe.session import materialize
from newsframe.sinks.writers import (
    author_score_line,
    category_stats_line,
    key_value_line,
    write_lines,
    write_parquet,
)
from newsframe.sources.feed import ARTICLE_FIELDS, OUTCOME_OK
from newsframe.sources.text_files import number_lines, split_lines


def run_ingest(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Parse and clean the feed once, writing three outputs under ``out_dir``:

    - ``lines``: every line's fields, partitioned by ``outcome``; the partition ``ok`` is the cleaned article table
    - ``raw_category_counts``: records per category text before cleaning (``key<TAB>count`` text)
    - ``skipped_lines``: lines per non-ok outcome (Parquet)

    The last two are counted from the table, reading one column and none. A rerun
    replaces all outputs. Returns the cleaned article table as written.
    """
    path = f"{out_dir}/lines"
    with_outcome(feed.select("line_id", "value")).drop("value").write.mode("overwrite").partitionBy("outcome").parquet(path)
    lines = spark.read.parquet(path)
    counts = S.raw_category_counts(lines.where("json_ok"))
    write_lines(counts.orderBy(F.col("category").asc_nulls_first()).select(key_value_line("category", "article_count").alias("line")),
                f"{out_dir}/raw_category_counts")
    write_parquet(
        lines.where(F.col("outcome") != OUTCOME_OK).groupBy("outcome").agg(F.count(F.lit(1)).alias("line_count")),
        f"{out_dir}/skipped_lines",
    )
    return lines.where(F.col("outcome") == OUTCOME_OK).select(*ARTICLE_COLUMNS)


def ingest_text_files(spark: SparkSession, folder: str, out_dir: str, name_col: str | None = None) -> DataFrame:
    """Clean a folder of JSON-lines files, keeping each article's file and line number.

    Writes ``articles`` (``feed_file``, ``line_no`` and the five fields) and
    ``quarantine`` (every other line with its ``outcome`` and text) under
    ``out_dir``; a rerun replaces both. ``feed_file`` is the file's path or, in a
    folder partitioned by ``name_col``, that column's value. Returns the articles.
    """
    parsed = with_outcome(split_lines(spark, folder, name_col))
    failed = F.col("outcome") != OUTCOME_OK
    # the text of good lines isn't needed any more
    parsed = number_lines(materialize(parsed.withColumn("value", F.when(failed, F.col("value"))))).withColumnRenamed("file", "feed_file")
    write_parquet(parsed.where(~failed).select("feed_file", "line_no", *ARTICLE_FIELDS), f"{out_dir}/articles")
    write_parquet(parsed.where(failed).select("feed_file", "line_no", "outcome", "value"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/articles")


ANALYSIS_OUTPUTS = (
    "author_influence",
    "hot_categories",
    "headline_tfidf",
    "category_counts",
    "yearly_counts",
    "top_authors",
    "avg_headline_len",
)


def export_author_scores(articles: DataFrame) -> DataFrame:
    return A.author_influence(articles).select("author", author_score_line().alias("line"))


def export_hot_categories(articles: DataFrame) -> DataFrame:
    return S.hot_categories(articles).select("category", category_stats_line().alias("line"))


def export_yearly_counts(articles: DataFrame) -> DataFrame:
    return (
        S.yearly_counts(articles)
        .orderBy(F.col("year").asc_nulls_first())
        .select("year", key_value_line("year", "news_count").alias("line"))
    )


def export_tfidf(articles: DataFrame) -> DataFrame:
    """One row per article: line_id, headline and its sparse TF-IDF weights."""
    tokens = TF.headline_tokens(articles, "headline")
    return TF.tfidf_vectors(tokens, TF.NUM_FEATURES, "headline").select(
        "line_id", "headline", "size", "indices", "weights"
    )


# Physical layout of the TF-IDF Parquet files: the vector column is stored as its SQL struct.
TFIDF_FILE_SCHEMA = (
    "line_id bigint, headline string, "
    "tfidf_features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)


def write_tfidf(vectors: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet with ``headline`` and a sparse ML vector column ``tfidf_features``."""
    out = vectors.select(
        "line_id", "headline", TF.vector_struct(F.col("size"), F.col("indices"), F.col("weights")).alias("tfidf_features")
    )
    write_parquet(TF.as_ml_vectors(out, "tfidf_features"), path, mode)


def run_analyses(spark: SparkSession, articles: DataFrame, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the three analyses and four summaries under ``out_dir``; one row per output with its row count.

    All but the headline features come from one table of sums, and rows are counted while
    they are written, so no output is read again.
    """
    tallies = materialize(T.tally(articles))
    lines = {
        "author_influence": A.order_by_author_desc(A.influence_from_stats(T.author_stats(tallies))).select(author_score_line().alias("line")),
        "hot_categories": S.order_hot(S.add_hot_score(T.category_stats(tallies))).select(category_stats_line().alias("line")),
        "category_counts": T.category_stats(tallies).orderBy(F.col("category").asc_nulls_first()).select(key_value_line("category", "article_count").alias("line")),
        "yearly_counts": T.yearly_counts(tallies).orderBy(F.col("year").asc_nulls_first()).select(key_value_line("year", "news_count").alias("line")),
        "top_authors": A.rank_by_articles(T.author_articles(tallies)).orderBy("rank").select(key_value_line("author", "article_count").alias("line")),
        "avg_headline_len": T.avg_headline_len(tallies).select(F.col("avg_headline_len").cast("string").alias("line")),
    }
    counts = {name: Observation(name) for name in ANALYSIS_OUTPUTS}
    counted = lambda df, name: df.observe(counts[name], F.count(F.lit(1)).alias("row_count"))
    for name, df in lines.items():
        write_lines(counted(df, name), f"{out_dir}/{name}", mode=mode)
    write_tfidf(counted(export_tfidf(articles), "headline_tfidf"), f"{out_dir}/headline_tfidf", mode)
    return spark.createDataFrame([(name, counts[name].get["row_count"]) for name in ANALYSIS_OUTPUTS], "output string, row_count bigint")
