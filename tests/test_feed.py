"""Parsing, cleaning and the summaries on hand-written feed lines with known answers."""

import pytest
from pyspark.sql import functions as F

from newsframe.operators import authors as A
from newsframe.operators import cleaning as C
from newsframe.operators import summaries as S
from newsframe.sources import feed as FD
from tests.conftest import feed_frame

# Made-up feed lines covering the edge cases of the cleaning rules.
LINES = [
    '{"category":"TECH","date":"2021-03-01","authors":"Ann Vale","headline":"Big news big","short_description":"d1","extra":1}',
    '{"category":"TECH","date":"2022-05-02","authors":"Ann Vale","headline":"Vote news","short_description":""}',
    '{"category":"TECH","date":"2022-06-03","authors":"","headline":"News  today","short_description":"d3"}',
    '{"category":"ARTS","date":"2021-07-04","authors":"Wire, Wire","headline":"Hi \U0001F600","short_description":"d4"}',
    '{"category":"ARTS","date":"2021-07-04","authors":"Wire, Wire","headline":"Hi \U0001F600","short_description":"d4"}',
    '{"category":"TRAVEL","date":"2012-08-05","authors":"Bo Reed\\nWriter","headline":"The long way","short_description":"d6"}',
    '{"category":"TRAVEL","date":"2012-09-06","authors":null,"headline":"\\"Quoted\\"","short_description":"d7"}',
    '{"category":"TECH","date":"2022-01-01","authors":"Ann Vale","headline":"","short_description":"d8"}',
    '{"category":"","date":"2022-01-01","authors":"Ann Vale","headline":"Empty category","short_description":"d9"}',
    '{"category":"TECH","date":"2022-01-01","headline":"No authors key","short_description":"d10"}',
    '{"category":"TECH","date":"","authors":"Ann Vale","headline":"Empty date","short_description":"d11"}',
    '{"category":["TECH"],"date":"2022-01-01","authors":"Ann Vale","headline":"Array","short_description":"d12"}',
    '{"date":"2022-01-01","authors":"Ann Vale","headline":"No category key","short_description":"d13"}',
    "{'category':'TECH'}",
    '{"category":"TECH","date":',
]


@pytest.fixture(scope="module")
def feed(spark):
    return feed_frame(spark, LINES)


@pytest.fixture(scope="module")
def articles(feed):
    return C.clean_articles(feed).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_raw_category_counts(feed):
    got = as_dict(S.raw_category_counts(FD.parse_feed_lines(feed)), "category", "article_count")
    assert got == {"": 2, "ARTS": 2, "TECH": 6, "TRAVEL": 2}


def test_clean_keeps_seven_rows_unchanged(articles):
    rows = {r.line_id: r for r in articles.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[6].authors == "Bo Reed\nWriter"
    assert rows[7].authors == "null"
    assert rows[7].headline == '"Quoted"'
    assert rows[3].headline == "News  today"


def test_category_and_year_counts(articles):
    assert as_dict(S.category_counts(articles), "category", "article_count") == {"ARTS": 2, "TECH": 3, "TRAVEL": 2}
    assert as_dict(S.yearly_counts(articles), "year", "news_count") == {"2012": 2, "2021": 3, "2022": 2}


def test_avg_headline_len_counts_code_points(articles):
    assert S.avg_headline_len(articles).first()[0] == pytest.approx(8.571428571428571, abs=0)


def test_author_influence_in_descending_name_order(articles):
    rows = [(r.author, r.influence_score) for r in A.author_influence(articles).collect()]
    assert rows == [("null", 0.08), ("Wire, Wire", 0.1), ("Bo Reed\nWriter", 0.12), ("Ann Vale", 0.12)]


def test_hot_categories(articles):
    rows = [tuple(r) for r in S.hot_categories(articles).collect()]
    assert rows == [
        ("TECH", 3, 10.666666666666666, 0.32),
        ("TRAVEL", 2, 10.0, 0.2),
        ("ARTS", 2, 4.0, 0.08),
    ]


def test_top_authors(articles):
    rows = [(r.rank, r.author, r.article_count) for r in A.top_authors(articles).collect()]
    assert rows == [(1, "Ann Vale", 2), (2, "Wire, Wire", 2), (3, "Bo Reed\nWriter", 1), (4, "null", 1)]


def test_outcomes_cover_every_line(feed):
    report = {(r.outcome): r.line_count for r in C.feed_quality_report(feed).collect()}
    assert report == {"ok": 7, "empty_field": 4, "missing_field": 2, "invalid": 2}
    q = C.quarantine(feed).select("line_id").collect()
    assert sorted(r.line_id for r in q) == list(range(8, 16))


def test_parse_rules_for_values(spark):
    # Made-up lines: duplicate keys, numbers, booleans, nested values, trailing text, leading space.
    lines = [
        '  {"category":"A","category":"B","date":20190304,"authors":true,"headline":{"x":1},"short_description":"[x]"} tail',
        '[{"category":"A"}]',
        '{"category":"A","date":"d","authors":"a","headline":"h","short_description":NaN}',
        '',
    ]
    rows = FD.parse_feed_lines(feed_frame(spark, lines)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.category, r.date, r.authors, r.headline, r.short_description) == ("B", "20190304", "true", "", "[x]")


def test_byline_variants_fold_case_space_and_unicode_form(spark):
    # Made-up bylines: composed and decomposed accents, case and spacing variants.
    bylines = ["José Ruiz", "José Ruiz", "JOSÉ  RUIZ", " José\tRuiz ", "Ann Vale"]
    lines = [
        f'{{"category":"C","date":"2020-01-01","authors":"{b}","headline":"h","short_description":"d"}}'.replace("\t", "\\t")
        for b in bylines
    ]
    rows = A.byline_variants(C.clean_articles(feed_frame(spark, lines))).collect()
    assert [(r.normalized_byline, r.variant_count, r.article_count) for r in rows] == [("josé ruiz", 4, 4)]


def test_late_arrivals_use_utc_day_arithmetic(spark):
    import datetime as dt

    from newsframe.operators.arrivals import late_arrivals

    line = '{"category":"C","date":"2020-01-01T10:00","authors":"a","headline":"h","short_description":"d"}'
    on_time = feed_frame(spark, [line], dt.datetime(2020, 1, 8, 0, 0, 0))
    late = feed_frame(spark, [line], dt.datetime(2020, 1, 8, 0, 0, 1))
    assert late_arrivals(C.clean_articles(on_time, "received_at")).count() == 0
    rows = late_arrivals(C.clean_articles(late, "received_at")).collect()
    assert [(r.article_date.isoformat(), r.lag_days) for r in rows] == [("2020-01-01", 7)]


def test_results_do_not_depend_on_partitioning(articles):
    a = sorted(tuple(r) for r in S.category_stats(articles).collect())
    b = sorted(tuple(r) for r in S.category_stats(articles.repartition(5, F.col("line_id"))).collect())
    assert a == b
