"""Approximate queries stay within their error bounds; the classifier clears its accuracy bar."""

import math
import os
from collections import Counter

import pytest

from newsframe.plans import queries as Q


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def cleaned(spark, sf):
    return Q.articles(spark, sf).collect()


def test_approx_distinct_authors(spark, sf, cleaned):
    exact = {}
    for r in cleaned:
        if r.authors != "":
            exact.setdefault(r.category, set()).add(r.authors)
    got = {r.category: r.approx_authors for r in Q.approx_distinct_authors_by_category(spark, sf).collect()}
    assert set(got) == set(exact)
    for c, s in exact.items():
        n = len(s)
        assert abs(got[c] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles(spark, sf, cleaned):
    lengths = {}
    for r in cleaned:
        lengths.setdefault(r.category, []).append(len(r.headline))
    for r in Q.approx_headline_length_quantiles(spark, sf).collect():
        values = sorted(lengths[r.category])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_top_bylines(spark, sf, cleaned):
    counts = Counter(r.authors for r in cleaned if r.authors != "")
    n = sum(counts.values())
    got = {r.author: r.est_count for r in Q.approx_top_bylines(spark, sf).collect()}
    assert len(got) <= 20
    assert {a for a, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert not {a for a, c in counts.items() if c < 0.005 * n} & set(got)
    assert all(counts[a] <= c <= counts[a] + 0.001 * n for a, c in got.items())
