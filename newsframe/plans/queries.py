"""One function per named query: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Queries that
write outputs put them in a fresh folder under the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators import authors as A
from newsframe.operators import cleaning as C
from newsframe.operators import keyed as K
from newsframe.operators import summaries as S
from newsframe.operators.deliveries import current_articles as latest_deliveries
from newsframe.operators.trends import trending_terms_by_month as rising_terms
from newsframe.plans import jobs, publish
from newsframe.session import materialize, run_dir
from newsframe.sinks.daily import day_summary, land_by_day, read_days
from newsframe.sinks.writers import tsv_article_line, write_lines, write_parquet
from newsframe.sources import feed as FEED
from newsframe.sources import results as R
from newsframe.sources import tsv as TSV
from newsframe.sources.tables import read_table
from newsframe.sources.tsv_repair import repair_export


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def articles(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Cleaned articles of the feed in ``tables_dir``."""
    return C.clean_articles(_feed(spark, tables_dir), *extra)


# ---- feed parsing and cleaning -------------------------------------------------

def _articles_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the cleaned articles, written first: for jobs that read them more than once."""
    return materialize(articles(spark, tables_dir).select(*columns))


def parse_feed_lines(spark, tables_dir):
    return FEED.parse_feed_lines(_feed(spark, tables_dir))


def clean_articles(spark, tables_dir):
    return articles(spark, tables_dir)


def raw_category_counts(spark, tables_dir):
    return S.raw_category_counts(FEED.parse_feed_lines(_feed(spark, tables_dir)))


def feed_quality_report(spark, tables_dir):
    return C.feed_quality_report(_feed(spark, tables_dir))


def quarantine_feed_lines(spark, tables_dir):
    path = run_dir(spark, "quarantine")
    write_parquet(C.quarantine(_feed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def ingest_news_feed(spark, tables_dir):
    return jobs.run_ingest(spark, _feed(spark, tables_dir), run_dir(spark, "ingest"))


def current_articles(spark, tables_dir):
    path = run_dir(spark, "current_articles")
    write_parquet(latest_deliveries(_feed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def partition_feed_by_arrival_day(spark, tables_dir):
    path = run_dir(spark, "daily_feed")
    land_by_day(_feed(spark, tables_dir), path)
    return day_summary(read_days(spark, path))


# ---- summaries -----------------------------------------------------------------

def category_counts(spark, tables_dir):
    return S.category_counts(articles(spark, tables_dir))


def yearly_counts(spark, tables_dir):
    return S.yearly_counts(articles(spark, tables_dir))


def avg_headline_len(spark, tables_dir):
    return S.avg_headline_len(articles(spark, tables_dir))


def category_stats(spark, tables_dir):
    return S.category_stats(articles(spark, tables_dir))


def hot_categories(spark, tables_dir):
    return S.hot_categories(articles(spark, tables_dir))


def headline_length_histogram(spark, tables_dir):
    return S.headline_length_histogram(articles(spark, tables_dir))


def category_year_counts(spark, tables_dir):
    return S.category_year_counts(articles(spark, tables_dir))


def category_share_by_year(spark, tables_dir):
    return S.category_share_by_year(articles(spark, tables_dir))


def category_rank_by_year(spark, tables_dir):
    return S.category_rank_by_year(articles(spark, tables_dir))


def hot_categories_by_year(spark, tables_dir):
    return S.hot_categories_by_year(articles(spark, tables_dir))


def duplicate_articles(spark, tables_dir):
    return S.duplicate_articles(articles(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    from newsframe.operators.arrivals import late_arrivals as late

    return late(articles(spark, tables_dir, "received_at"))


# ---- bylines -------------------------------------------------------------------

def author_stats(spark, tables_dir):
    return A.author_stats(articles(spark, tables_dir))


def author_influence(spark, tables_dir):
    return A.author_influence(articles(spark, tables_dir))


def top_authors_by_influence(spark, tables_dir):
    return A.rank_by_influence(A.influence_from_stats(A.author_stats(articles(spark, tables_dir))))


def top_authors(spark, tables_dir):
    return A.top_authors(articles(spark, tables_dir))


def author_yearly_activity(spark, tables_dir):
    return A.author_yearly_activity(articles(spark, tables_dir))


def author_influence_history(spark, tables_dir):
    return A.author_influence_history(articles(spark, tables_dir))


def author_category_counts(spark, tables_dir):
    return A.author_category_counts(articles(spark, tables_dir))


def author_first_last_dates(spark, tables_dir):
    return A.author_first_last_dates(articles(spark, tables_dir))


def byline_variants(spark, tables_dir):
    return A.byline_variants(articles(spark, tables_dir))


# ---- legacy TSV export -----------------------------------------------------------

def _tsv(spark, tables_dir):
    return read_table(spark, tables_dir, "tsv_lines")


def read_tsv_export_strict(spark, tables_dir):
    return TSV.read_strict(_tsv(spark, tables_dir))


def read_tsv_export_lenient(spark, tables_dir):
    return TSV.read_lenient(_tsv(spark, tables_dir))


def audit_tsv_export(spark, tables_dir):
    return TSV.audit_export(_tsv(spark, tables_dir))


def repair_tsv_export(spark, tables_dir):
    path = run_dir(spark, "repaired_export")
    mended, broken = repair_export(_tsv(spark, tables_dir))
    write_parquet(mended, f"{path}/articles")
    write_parquet(broken, f"{path}/quarantine")
    return spark.read.parquet(f"{path}/articles")


def legacy_tsv_author_influence(spark, tables_dir):
    strict = TSV.read_strict(_tsv(spark, tables_dir))
    return A.order_by_author_desc(A.influence_from_stats(A.author_stats(strict, require_description=False)))


def legacy_tsv_hot_categories(spark, tables_dir):
    lines = TSV.read_split_padded(_tsv(spark, tables_dir))
    return S.order_hot(S.add_hot_score(S.category_stats(lines)))


# ---- exports ---------------------------------------------------------------------

def export_cleaned_tsv(spark, tables_dir):
    out = articles(spark, tables_dir).select("line_id", tsv_article_line(sanitize=True).alias("line"))
    path = run_dir(spark, "cleaned_tsv")
    write_parquet(out, f"{path}/keyed")
    keyed = spark.read.parquet(f"{path}/keyed")
    write_lines(keyed, f"{path}/text")
    return keyed


def export_yearly_counts_text(spark, tables_dir):
    out = jobs.export_yearly_counts(_articles_once(spark, tables_dir, "date"))
    write_lines(out, run_dir(spark, "yearly_counts"))
    return out


def export_author_scores_text(spark, tables_dir):
    out = jobs.export_author_scores(_articles_once(spark, tables_dir, "authors", "headline", "short_description"))
    write_lines(out, run_dir(spark, "author_scores"), mode="error")
    return out


def export_hot_categories_tsv(spark, tables_dir):
    out = jobs.export_hot_categories(_articles_once(spark, tables_dir, "category", "headline"))
    write_lines(out, run_dir(spark, "hot_categories"), mode="overwrite")
    return out


def export_headline_tfidf(spark, tables_dir):
    path = run_dir(spark, "headline_tfidf")
    vectors = jobs.export_tfidf(_articles_once(spark, tables_dir, "line_id", "headline"))
    jobs.write_tfidf(vectors, path)
    back = spark.read.schema(jobs.TFIDF_FILE_SCHEMA).parquet(path)
    return back.select(
        "line_id", "headline",
        F.col("tfidf_features.size").alias("size"),
        F.coalesce(F.col("tfidf_features.indices"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("tfidf_features.values"), F.array().cast("array<double>")).alias("weights"),
    )


def run_news_analyses(spark, tables_dir):
    out = run_dir(spark, "analyses")
    cleaned = jobs.run_ingest(spark, _feed(spark, tables_dir), f"{out}/ingest")
    return jobs.run_analyses(spark, cleaned, f"{out}/results")


# ---- headline features -------------------------------------------------------------


# ---- result files and the keyed store ----------------------------------------------------

def _results(spark, tables_dir):
    return read_table(spark, tables_dir, "result_lines")


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, "store_cells")


def scan_result_lines(spark, tables_dir):
    return R.scan_result_lines(_results(spark, tables_dir))


def parse_author_score_lines(spark, tables_dir):
    return R.parse_author_score_lines(_results(spark, tables_dir)).select(
        "line_id", "author", "influence_score", "reject_reason")


def parse_category_stat_lines(spark, tables_dir):
    return R.parse_category_stat_lines(_results(spark, tables_dir)).select(
        "line_id", "category", "article_count", "avg_headline_len", "hot_score", "reject_reason")


def parse_yearly_count_lines(spark, tables_dir):
    return R.parse_yearly_count_lines(_results(spark, tables_dir)).select(
        "line_id", "year", "news_count", "reject_reason")


def load_headline_avglen_scalar(spark, tables_dir):
    return R.load_headline_avglen_scalar(_results(spark, tables_dir))


def publish_load_audit(spark, tables_dir):
    return R.publish_load_audit(_results(spark, tables_dir))


def latest_store_cells(spark, tables_dir):
    return K.latest_store_cells(_store(spark, tables_dir))


def scan_first_keys(spark, tables_dir):
    return K.scan_first_keys(_store(spark, tables_dir))


def _publish(spark, tables_dir, sets):
    return publish.run_publish(spark, _results(spark, tables_dir), _store(spark, tables_dir),
                               run_dir(spark, "store"), sets)


def publish_keyed_tables(spark, tables_dir):
    return _publish(spark, tables_dir, tuple(publish.WRITERS))


def publish_author_influence(spark, tables_dir):
    cells = _publish(spark, tables_dir, ("author_influence",)).where(F.col("table_name") == K.AUTHOR_TABLE)
    return K.pivot_cells(cells, {"influence_score": K.INFLUENCE})


def publish_hot_categories(spark, tables_dir):
    cells = _publish(spark, tables_dir, ("hot_categories",)).where(F.col("table_name") == K.CATEGORY_TABLE)
    return K.pivot_cells(
        cells,
        {"article_count": K.ARTICLE_COUNT, "avg_headline_len": K.AVG_LEN, "hot_score": K.HOT_SCORE},
        {"article_count": "bigint"},
    )


def _yearly_view(cells):
    return K.pivot_cells(
        cells.where(F.col("table_name") == K.YEARLY_TABLE),
        {"news_count": K.NEWS_COUNT, "avg_headline_len": K.YEAR_AVG_LEN},
        {"news_count": "bigint"},
    )


def publish_yearly_counts(spark, tables_dir):
    return _yearly_view(_publish(spark, tables_dir, ("yearly_count",)))


def publish_avg_headline_len(spark, tables_dir):
    return _yearly_view(_publish(spark, tables_dir, ("headline_avglen",)))


def rebuild_keyed_tables_from_feed(spark, tables_dir):
    return publish.run_rebuild(spark, _articles_once(spark, tables_dir, *FEED.ARTICLE_FIELDS), _store(spark, tables_dir), run_dir(spark, "store"))


def reconcile_keyed_store(spark, tables_dir):
    return publish.reconcile(_articles_once(spark, tables_dir, *FEED.ARTICLE_FIELDS), _store(spark, tables_dir))


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "lookup_requests")


# ---- approximate aggregates -------------------------------------------------------------

def approx_distinct_authors_by_category(spark, tables_dir):
    from newsframe.operators.approx import approx_distinct_authors_by_category as run

    return run(articles(spark, tables_dir))


def approx_headline_length_quantiles(spark, tables_dir):
    from newsframe.operators.approx import approx_headline_length_quantiles as run

    return run(articles(spark, tables_dir))


def approx_top_bylines(spark, tables_dir):
    from newsframe.operators.approx import approx_top_bylines as run

    return run(articles(spark, tables_dir))


# ---- models over headline features ----------------------------------------------------------


# ---- streaming ---------------------------------------------------------------------------------

def feed_stream_path(tables_dir: str) -> str:
    """Stream source naming the feed table file (a file stream source needs a folder or a glob)."""
    return f"{tables_dir.rstrip('/')}/feed_lines.parque[t]"
