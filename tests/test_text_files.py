"""Raw text files in, and results that hostile values can't break."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsframe.operators import authors as A
from newsframe.operators import keyed as K
from newsframe.operators.cleaning import clean_articles
from newsframe.operators.ranking import global_row_number
from newsframe.plans import jobs
from newsframe.plans.file_workflow import run_through_files
from newsframe.sources import results as R
from newsframe.sources.feed import parse_feed_lines
from newsframe.sources.tables import STORE_CELLS
from newsframe.sources.text_files import numbered_lines, read_feed_files, read_result_files
from tests.conftest import feed_frame

LINE = '{"category":"%s","date":"%s","authors":"%s","headline":"%s","short_description":"d"}'


def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    (tmp_path / "b.txt").write_text("only\n\nthird")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2003
    assert all(r.value == f"line {r.line_no}" for r in rows if r.file.endswith("a.txt"))
    assert {(r.line_no, r.value) for r in rows if r.file.endswith("b.txt")} == {(1, "only"), (2, ""), (3, "third")}


def test_feed_files_to_exported_scores_and_back(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "x.jsonl").write_text(LINE % ("A", "2020-01-01", "Ann", "four") + "\nbad\n" + LINE % ("A", "2020-01-02", "Ann", "sixsix") + "\n")
    articles = clean_articles(read_feed_files(spark, str(tmp_path / "feed")))
    jobs.export_author_scores(articles).select("line").write.text(str(tmp_path / "scores"))
    lines = read_result_files(spark, str(tmp_path / "scores"), "author_influence")
    parsed = R.parse_author_score_lines(lines).collect()
    assert [(r.author, r.influence_score) for r in parsed] == [("Ann", 0.1)]


def test_containers_are_blank_even_beside_repeated_nested_keys(spark):
    line = '{"category":["A"],"x":{"k":1,"k":2},"date":"[x]","authors":"{x}","headline":{"a":1},"short_description":"s"}'
    row = parse_feed_lines(feed_frame(spark, [line])).first()
    assert (row.category, row.date, row.authors, row.headline) == ("", "[x]", "{x}", "")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_have_no_gaps_or_repeats(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = global_row_number(spark.range(200_000).withColumn("v", F.xxhash64("id")), [F.col("v"), F.col("id")])
        assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 1, 200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_stored_counts_are_read_as_whole_numbers_or_null(spark):
    cells = [(v, "n", v) for v in ("5", "5.0", "5.7", "NaN", "text", " 7 ")]
    found = K.pivot_cells(spark.createDataFrame(cells, "row_key string, column_name string, value string"), {"n": "n"}, {"n": "bigint"})
    assert {r.row_key: r.n for r in found.collect()} == {"5": 5, "5.0": 5, "5.7": None, "NaN": None, "text": None, " 7 ": 7}


def test_line_breaks_in_keys_dont_add_rows_to_analyses(spark, tmp_path):
    feed = feed_frame(spark, [LINE % ("A\\nB", "2020-01-01", "Ann\\r\\nBob", "h"), LINE % ("C", "2020-01-01", "Cy", "h")])
    counts = {r.output: r.row_count for r in jobs.run_analyses(spark, clean_articles(feed), str(tmp_path / "out")).collect()}
    assert counts["category_counts"] == 2 and counts["top_authors"] == 2


def test_influence_changes_only_from_the_year_before(spark):
    feed = feed_frame(spark, [LINE % ("A", d, "Ann", h) for d, h in (("2019-01-01", "ab"), ("2020-01-01", "abcd"), ("2022-05-05", "a"), ("May 1", "abc"))])
    rows = {r.year: (r.article_count, r.influence_score, r.score_change) for r in A.author_influence_history(clean_articles(feed)).collect()}
    assert rows == {"2019": (1, 0.02, None), "2020": (1, 0.04, 0.02), "2022": (1, 0.01, None), "May ": (1, 0.03, None)}


def test_the_workflow_through_files_ends_in_the_store(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    lines = [LINE % ("A", "2020-01-01", "Ann", "fo\\\"ur"), "bad", LINE % ("B\\tC", "2021-01-02", "Bob\\nCy", "sixsix"), LINE % ("A", "x", "", "")]
    (tmp_path / "feed" / "x.jsonl").write_text("\n".join(lines))
    stored = [(1, "news_category_hot", "Z", "stats:hot_score", dt.datetime(2020, 1, 1), "1.5")]
    for out in ("once", "again"):
        cells = run_through_files(spark, str(tmp_path / "feed"), spark.createDataFrame(stored, STORE_CELLS), str(tmp_path / out)).collect()
        assert {(c.row_key, c.column_name): c.value for c in cells} == {
            ("Ann", "profile:influence_score"): 0.05, ("Bob Cy", "profile:influence_score"): 0.06,
            ("A", "stats:article_count"): 1, ("A", "stats:avg_headline_len"): 5, ("A", "stats:hot_score"): 0.05,
            ("B C", "stats:article_count"): 1, ("B C", "stats:avg_headline_len"): 6, ("B C", "stats:hot_score"): 0.06,
            ("2020", "metrics:news_count"): 1, ("2021", "metrics:news_count"): 1, ("total", "metrics:avg_headline_len"): 5.5,
            ("Z", "stats:hot_score"): 1.5}


def test_failed_lines_of_files_go_to_quarantine(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "x.jsonl").write_text("\nbad\n" + LINE % ("A", "2020-01-01", "Ann", "four"))
    for _ in range(2):
        rows = jobs.ingest_text_files(spark, str(tmp_path / "feed"), str(tmp_path / "out")).collect()
        assert [(r.line_no, r.headline) for r in rows] == [(3, "four")] and rows[0].feed_file.endswith("feed/x.jsonl")
        failed = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
        assert {(r.line_no, r.outcome, r.value) for r in failed} == {(1, "invalid", ""), (2, "invalid", "bad")}
