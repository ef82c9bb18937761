"""Result-line loaders, keyed-table merges, lookups and the report."""

import datetime as dt

import pytest

from newsframe.operators import keyed as K
from newsframe.plans import publish
from newsframe.sources import results as R
from newsframe.sources.tables import RESULT_LINES, STORE_CELLS


def result_lines(spark, rows):
    """rows: (result_set, load_no, file_name, value); line ids and numbers follow list order per file."""
    out, per_file = [], {}
    for i, (rs, load, name, value) in enumerate(rows):
        per_file[name] = per_file.get(name, 0) + 1
        out.append((i + 1, rs, load, name, per_file[name], value))
    return spark.createDataFrame(out, RESULT_LINES)


@pytest.mark.parametrize(
    "line, expected",
    [
        ("(Wire, Wire,1.5)", ("Wire, Wire", 1.5, None)),
        ("(A (B),2)", ("A (B)", 2.0, None)),
        ("( Ann ,0.5)", ("Ann", 0.5, None)),
        ("Ann,0.5", (None, None, "not_tuple")),
        ("(x)", (None, None, "field_count")),
        ("(,1.0)", (None, None, "empty_field")),
        ("(Ann,abc)", (None, None, "bad_number")),
        ("(Ann,1,5)", ("Ann,1", 5.0, None)),
        ("(Ann,1.0E7)", ("Ann", 1.0e7, None)),
    ],
)
def test_author_score_lines(spark, line, expected):
    df = R.parse_author_score_lines(result_lines(spark, [("author_influence", 1, "f", line)]))
    r = df.first()
    assert (r.author, r.influence_score, r.reject_reason) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("TECH\t3\t10.5\t0.315", ("TECH", 3, 10.5, 0.315, None)),
        ("Writer\t1\t\t", (None, None, None, None, "field_count")),
        ("TECH\t3.0\t1\t1", (None, None, None, None, "bad_number")),
        ("TECH\t99999999999\t1\t1", (None, None, None, None, "bad_number")),
    ],
)
def test_category_stat_lines(spark, line, expected):
    r = R.parse_category_stat_lines(result_lines(spark, [("hot_categories", 1, "f", line)])).first()
    assert (r.category, r.article_count, r.avg_headline_len, r.hot_score, r.reject_reason) == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("2022\t5", ("2022", 5, None)),
        ("2021,7", ("2021", 7, None)),
        ("You,\t1", ("You,", 1, None)),
        ("\\N\t2", ("\\N", 2, None)),
        ("2020\t1\t2", (None, None, "field_count")),
        ("2020,x", (None, None, "bad_number")),
    ],
)
def test_yearly_count_lines(spark, line, expected):
    r = R.parse_yearly_count_lines(result_lines(spark, [("yearly_count", 1, "f", line)])).first()
    assert (r.year, r.news_count, r.reject_reason) == expected


def test_scan_trims_controls_and_drops_blank_lines(spark):
    df = R.scan_result_lines(result_lines(spark, [("yearly_count", 1, "f", " \t2020\t1\x01 "), ("yearly_count", 1, "f", " \t ")]))
    assert [r.line for r in df.collect()] == ["2020\t1"]


def test_scalar_uses_first_line_of_first_file(spark):
    lines = result_lines(spark, [
        ("headline_avglen", 1, "b/part-1", "70"),
        ("headline_avglen", 1, "a/part-0", "  "),
        ("headline_avglen", 1, "a/part-0", "61.5"),
        ("headline_avglen", 1, "a/part-0", "99"),
        ("headline_avglen", 2, "a/part-0", "n/a"),
    ])
    rows = {r.load_no: (r.file_name, r.avg_headline_len, r.reject_reason) for r in R.load_headline_avglen_scalar(lines).collect()}
    assert rows == {1: ("a/part-0", 61.5, None), 2: ("a/part-0", None, "bad_number")}
    audit = {(r.load_no, r.file_name, r.outcome): r.line_count for r in R.publish_load_audit(lines).collect()}
    assert audit == {(1, "b/part-1", "ignored"): 1, (1, "a/part-0", "blank"): 1, (1, "a/part-0", "accepted"): 1,
                     (1, "a/part-0", "ignored"): 1, (2, "a/part-0", "bad_number"): 1}


def empty_store(spark):
    return spark.createDataFrame([], STORE_CELLS)


def test_last_write_wins_per_key_and_column(spark, tmp_path):
    lines = result_lines(spark, [
        ("yearly_count", 1, "y/part-0", "2021\t3"),
        ("yearly_count", 1, "y/part-0", "2022\t2"),
        ("headline_avglen", 1, "h/part-0", "8.5"),
        ("yearly_count", 2, "y/part-0", "2022\t9"),
    ])
    root = str(tmp_path / "store")
    cells = publish.run_publish(spark, lines, empty_store(spark), root)
    table = {r.row_key: (r.news_count, r.avg_headline_len) for r in K.pivot_cells(
        cells.where("table_name = 'news_yearly_stats'"),
        {"news_count": K.NEWS_COUNT, "avg_headline_len": K.YEAR_AVG_LEN}, {"news_count": "bigint"}).collect()}
    assert table == {"2021": (3, None), "2022": (9, None), "total": (None, 8.5)}

    # Publishing the same lines again changes nothing, and writes a second snapshot.
    again = publish.run_publish(spark, lines, empty_store(spark), root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cells.collect()))
    latest = publish.latest_snapshot_path(spark, root)
    assert latest.endswith("snapshot-000002")
    audit = {}
    for r in spark.read.parquet(f"{latest}-audit").collect():
        audit[(r.result_set, r.outcome)] = audit.get((r.result_set, r.outcome), 0) + r.line_count
    assert audit == {("yearly_count", "accepted"): 3, ("headline_avglen", "accepted"): 1}


def test_stored_cells_survive_and_versions_resolve(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    store = spark.createDataFrame([
        (1, "news_category_hot", "ARTS", "stats:article_count", t0, "5"),
        (2, "news_category_hot", "ARTS", "stats:article_count", t0, "6"),
        (3, "news_category_hot", "ARTS", "stats:hot_score", t0, "n/a"),
        (4, "news_author_influence", "Old Byline", "profile:influence_score", t0, "1.25"),
    ], STORE_CELLS)
    latest = {(r.row_key, r.column_name): (r.value, r.versions) for r in K.latest_store_cells(store).collect()}
    assert latest[("ARTS", "stats:article_count")] == ("6", 2)
    lines = result_lines(spark, [("hot_categories", 1, "c/part-0", "ARTS\t7\t4.0\t0.28")])
    cells = publish.run_publish(spark, lines, store, str(tmp_path / "s"), ("hot_categories",))
    got = {(r.table_name, r.row_key, r.column_name): r.value for r in cells.collect()}
    assert got[("news_category_hot", "ARTS", "stats:article_count")] == 7.0
    assert got[("news_author_influence", "Old Byline", "profile:influence_score")] == 1.25
