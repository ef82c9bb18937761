"""Article deliveries, daily landing, export repair, store audit and term trends, on small hand-written rows."""

import datetime
import json

from newsframe.operators.deliveries import current_articles
from newsframe.operators.trends import trending_terms_by_month
from newsframe.plans import publish
from newsframe.sinks.daily import day_summary, land_by_day, read_days
from newsframe.sources.tables import FEED_LINES
from newsframe.sources.tsv_repair import repair_export

UTC = datetime.timezone.utc


def line(line_id, hour, headline="h", day=1, file="f", **more):
    """A made-up feed line."""
    value = {"category": "A", "date": "2020-01-02", "authors": "x", "headline": headline, "short_description": "s"} | more
    row = {"line_id": line_id, "feed_file": file, "line_no": line_id, "received_at": datetime.datetime(2020, 1, day, hour, tzinfo=UTC), "value": json.dumps(value)}
    return tuple(row[name] for name in FEED_LINES.fieldNames())


def test_latest_delivery_of_each_link(spark):
    rows = [line(1, 5, "new", link="u"), line(2, 3, "old", link="u"), line(3, 5, "", link="u"), line(4, 2, "old", link="u"), line(5, 1, link="null"),
            line(6, 1), line(7, 1, link=""), line(8, 1, link="U"), line(9, 1, link=["u"])]
    found = {r.line_id: (r.link, r.headline, r.deliveries, r.versions) for r in current_articles(spark.createDataFrame(rows, FEED_LINES)).collect()}
    alone = (None, "h", 1, 1)
    assert found == {1: ("u", "new", 3, 2), 5: alone, 6: alone, 7: alone, 8: ("U", "h", 1, 1), 9: alone}


def test_days_are_replaced_one_by_one(spark, tmp_path):
    path = str(tmp_path / "daily")
    feed = spark.createDataFrame([line(1, 0), line(2, 23, file="g"), line(3, 0, day=2)], FEED_LINES)
    land_by_day(feed, path)
    land_by_day(feed, path)
    land_by_day(spark.createDataFrame([line(4, 7, day=2), line(5, 8, day=2)], FEED_LINES), path)
    first, second = datetime.date(2020, 1, 1), datetime.date(2020, 1, 2)
    assert {r.arrival_day: (r.line_count, r.file_count) for r in day_summary(read_days(spark, path)).collect()} == {first: (2, 2), second: (2, 1)}
    only = read_days(spark, path, first=second)
    assert sorted(r.line_id for r in only.collect()) == [4, 5]
    assert "PartitionFilters: [isnotnull(arrival_day" in only._jdf.queryExecution().toString()


def test_split_records_are_joined_across_parts(spark):
    texts = ["lost", "A\t2020-01-01\tx\th\ts", "", "B\t2020-01-02\tfirst", "second\th2\ts2", "C\t2020-01-03\tx\th\ts\t\t", "D\t2020-01-04\tx\th\ts\tmore", "tail", "E\tno date\tx"]
    rows = [(10 + i, "f", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, export_file string, line_no bigint, value string")
    for size in (2, 100):
        mended, broken = repair_export(lines, size)
        assert sorted(map(tuple, mended.collect())) == [
            (11, 1, "A", "2020-01-01", "x", "h", "s"), (13, 2, "B", "2020-01-02", "first\nsecond", "h2", "s2"), (15, 1, "C", "2020-01-03", "x", "h", "s")]
        assert sorted((r.line_id, r.value) for r in broken.collect()) == [(10, "lost"), (16, texts[6]), (17, "tail"), (18, texts[8])]


def test_store_audit_tells_why_cells_differ(spark):
    articles = spark.createDataFrame([("A", "2020-01-01", "x", "h" * 50, "s")], "category string, date string, authors string, headline string, short_description string")
    at = datetime.datetime(2020, 1, 1)
    cells = [("news_author_influence", "x", "profile:influence_score", "0.5"), ("news_category_hot", "A", "stats:article_count", "n/a"),
             ("news_category_hot", "A", "stats:avg_headline_len", "NaN"), ("news_category_hot", "Z", "stats:article_count", "?")]
    store = spark.createDataFrame([(i, *c[:3], at, c[3]) for i, c in enumerate(cells)], "cell_id bigint, table_name string, row_key string, column_name string, written_at timestamp, value string")
    found = {(r.row_key, r.column_name.split(":")[1]): r.status for r in publish.reconcile(articles, store).collect()}
    assert found == {("x", "influence_score"): "match", ("A", "article_count"): "unreadable", ("A", "avg_headline_len"): "differs", ("Z", "article_count"): "stale",
                     ("A", "hot_score"): "missing", ("2020", "news_count"): "missing", ("total", "avg_headline_len"): "missing"}


def test_terms_that_rise(spark):
    rows = [("2020-01-05", ["a", "b"]), ("2020-01-06", ["a", ""]), ("2020-02-01", ["b", "b", "a"]), ("2020-02-02", ["b", "c"]), ("2020-04-01", ["z"]), ("soon", ["q"])]
    found = trending_terms_by_month(spark.createDataFrame(rows, "date string, tokens array<string>"), k=2).collect()
    # b: 2 of 2 after 1 of 2, pooled 3/4; c: 1 of 2 after none, pooled 1/4
    assert [(str(r.month), r["rank"], r.term, r.article_count, r.previous_count, r.z_score) for r in sorted(found)] == [
        ("2020-02-01", 1, "b", 2, 1, 1.154700538), ("2020-02-01", 2, "c", 1, 0, 1.154700538)]
