"""The whole workflow as separate programs run it, each reading the text files that the one before wrote."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators import summaries as S
from newsframe.operators.cleaning import clean_articles
from newsframe.plans import jobs, publish
from newsframe.session import materialize
from newsframe.sinks.writers import tsv_article_line, write_lines
from newsframe.sources.text_files import read_result_files
from newsframe.sources.tsv import read_split


def clean_to_tsv(spark: SparkSession, feed_folder: str, tsv_folder: str) -> None:
    """JSON-lines files in, cleaned articles as tab-separated lines out."""
    feed = spark.read.text(feed_folder).select(F.monotonically_increasing_id().alias("line_id"), "value")
    write_lines(clean_articles(feed).select(tsv_article_line().alias("line")), tsv_folder)


def analyse_tsv(spark: SparkSession, tsv_folder: str, results_folder: str) -> None:
    """Tab-separated articles in, a folder of text per result set out."""
    articles = materialize(read_split(spark.read.text(tsv_folder)))
    results = {
        "author_influence": jobs.export_author_scores(articles),
        "hot_categories": jobs.export_hot_categories(articles),
        "yearly_count": jobs.export_yearly_counts(articles),
        "headline_avglen": S.avg_headline_len(articles).where("avg_headline_len is not null").select(F.col("avg_headline_len").cast("string").alias("line")),
    }
    for name, lines in results.items():
        write_lines(lines, f"{results_folder}/{name}")


def load_results(spark: SparkSession, results_folder: str, store_cells: DataFrame, store_root: str) -> DataFrame:
    """Result folders in, a new snapshot of the keyed store out; returns its cells."""
    sets = [read_result_files(spark, f"{results_folder}/{name}", name) for name in publish.WRITERS]
    return publish.run_publish(spark, materialize(reduce(DataFrame.unionByName, sets)), store_cells, store_root)


def run_through_files(spark: SparkSession, feed_folder: str, store_cells: DataFrame, out_dir: str) -> DataFrame:
    """From raw JSON text to the keyed store; intermediate files and the store lie under ``out_dir``."""
    clean_to_tsv(spark, feed_folder, f"{out_dir}/cleaned")
    analyse_tsv(spark, f"{out_dir}/cleaned", f"{out_dir}/results")
    return load_results(spark, f"{out_dir}/results", store_cells, f"{out_dir}/store")
