"""Plan shapes: pruning and pushdown reach the scan, cleaning has no shuffle, no Python in hot paths."""

import os

import pytest

from newsframe.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_store_lookup_prunes_columns(spark, sf):
    p = plan(Q.scan_first_keys(spark, sf))
    assert "ReadSchema: struct<table_name:string,row_key:string>" in p


def test_result_set_filter_reaches_the_scan(spark, sf):
    p = plan(Q.parse_yearly_count_lines(spark, sf))
    assert "PushedFilters: [" in p and "EqualTo(result_set,yearly_count)]" in p


def test_cleaning_is_map_only_and_udf_free(spark, sf):
    p = plan(Q.clean_articles(spark, sf))
    # The only exchange is the optional spreading of a scan that has too few splits.
    exchanges = p.count("Exchange")
    assert exchanges == 0 or (exchanges == 1 and "RoundRobinPartitioning" in p)
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_summaries_aggregate_partially_before_the_shuffle(spark, sf):
    p = plan(Q.hot_categories(spark, sf))
    assert p.count("HashAggregate") >= 2 or "partial" in p.lower()
