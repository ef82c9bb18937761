"""Toxicity, dataset manifest and whitening: held-out accuracy and direct computations on rows made for the tests."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe.llm import manifest, toxicity, whitening

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, label int, sentences string"


def made_up_documents(seed, n):
    """Texts of harmless words; toxic ones hold an insult, or any compound of one, in some sentences."""
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        toxic = i % 4 == 0
        sentences = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 12))] for _ in range(rng.randrange(2, 15))]
        places = rng.sample(range(len(sentences)), 1 + toxic) if toxic else []
        for place in places:
            sentences[place][1] = rng.choice(["blockhead", "Nitwit", "dunder" + rng.choice("abcdefghij") + "pate"])
        text = "".join(" ".join(s) + rng.choice([". ", "!\n", "\n"]) for s in sentences)
        rows.append((i, text, places))
        labels.append((i, int(toxic)))
    return rows, labels


def test_toxic_documents_and_their_sentences_are_found(spark):
    rows, labels = made_up_documents(1, 600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, known.where("doc_id % 5 <> 0"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in range(600) if i % 5 == 0]
    assert sum((found[i].score >= 0.5) == bool(labels[i][1]) for i in held_out) >= 0.97 * len(held_out)
    insults = ("blockhead", "Nitwit", "dunder")
    for i in held_out:
        parts = [rows[i][1][s.start : s.end] for s in found[i].sentences]
        assert all("\n" not in p and p == p.strip() for p in parts)
        if labels[i][1] and found[i].score >= 0.5:
            assert any(word in part for part in parts for word in insults)


def test_gradient_of_the_noisy_or(spark):
    import pyarrow as pa

    bags = pa.RecordBatch.from_arrays([pa.array([1, 0, 1], pa.int32()), pa.array([2, 0, 1]), pa.array([[0, 1, 1], [0], []], pa.list_(pa.int32())), pa.array([[2, 3], [1], []], pa.list_(pa.int32()))], ["toxic", "plain", "features", "ends"])
    value = lambda x: np.array(next(toxicity._loss(iter([bags]), x)).column("part")[0].as_py())
    x = np.array([0.3, -0.2, -1.0, -2.0])
    p = lambda z: 1 / (1 + np.exp(-z))
    harmless = [(1 - p(-2.0)) * (1 - p(-1.0)) ** 2 * (1 - p(-0.9)) * (1 - p(-1.2)), (1 - p(-2.0)) * (1 - p(-0.7)), (1 - p(-2.0)) * (1 - p(-1.0))]
    assert value(x)[0] == pytest.approx(-np.log(1 - harmless[0]) - np.log(harmless[1]) - np.log(1 - harmless[2]))
    for i in range(4):
        step = np.eye(4)[i] * 1e-6
        assert value(x)[1 + i] == pytest.approx((value(x + step)[0] - value(x - step)[0]) / 2e-6, rel=1e-5)


@pytest.mark.parametrize("rows", [[(1, None, None, None, None, "x", 1, "y"), (2, "", "en", "a", 0, None, None, None), (3, " \n\t", "en", "a", 3, "x", 1, "y"),
                                   (4, "same", "en", None, 4, "x", 2, "y"), (4, "same", "en", None, 4, "x", 2, "y"), (None, "word " * 30_000, "en", "a", 3, "x", 3, "y")], []], ids=["odd", "empty"])
def test_any_rows_are_scored_and_listed(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (4, 0), (4, 1), (3, 0)], "doc_id bigint, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    listed = manifest.merkle_manifest(docs.withColumn("leaf", manifest.leaf_digest("doc_id", "text"))).collect()
    assert len(listed) == len(rows) and all(r.root == r.folded_root for r in listed)


def direct_tree(digests):
    """Top of a tree of pairs, and what stands before and after each leaf on its way up."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(places):
            pair = digests[place // 2 * 2 : place // 2 * 2 + 2]
            paths[i].append(("".join(pair[: place % 2]), "".join(pair[place % 2 + 1 :])))
            places[i] = place // 2
        digests = [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    return digests[0], paths


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_a_directly_built_tree(spark, levels):
    rows = [(i, group, f"é{i}") for group, n in ((None, 1), ("a", 2), ("b", 37), ("é", 5)) for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text"))
    leaves = leaves.withColumn("seen", F.when(F.col("doc_id") == 3, manifest.leaf_digest("doc_id", "lang", F.lit("forged"))))
    found = {(r.lang, r.doc_id): r for r in manifest.merkle_manifest(leaves, seen_col="seen", with_proofs=True, levels=levels).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, g, t: sha256((field(i) + field(g) + field(t)).encode()).hexdigest()
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [direct_tree([leaf(i, g, t) for i, g, t in group]) for group in groups]
    root, above = direct_tree([top for top, _ in trees])
    for group, (subroot, paths), rest in zip(groups, trees, above):
        for (i, g, t), path in zip(group, paths):
            row, path = found[g, i], path + rest
            assert (row.leaf, row.subroot, row.root) == (leaf(i, g, t), subroot, root)
            assert list(zip(row.befores, row.afters)) == path
            assert row.proof_digest == sha256("".join(a + b for a, b in path).encode()).hexdigest()
            assert (row.folded_root == root) == (i != 3)
            assert manifest.fold(row.leaf, row.befores, row.afters) == root


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 24)) * np.linspace(1.5, 0.5, 24)).astype(np.float32).tolist()
    odd = [None, [], [1.0], [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    rows = list(enumerate([*vectors, *odd, *vectors[:50], vectors[0]]))
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).orderBy("vec_id", "component").toPandas()
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 24 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in kept]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vecs = np.linalg.eigh(np.cov(fit.T, ddof=0))
    direct = (x - fit.mean(axis=0)) @ vecs[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert found["vec_id"].tolist() == [i for i, _ in kept for _ in range(4)]
    np.testing.assert_allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)), np.abs(direct), atol=1e-9)
    np.testing.assert_allclose(found["explained"][:4], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert found["deviation"][::4].tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9


def test_few_or_equal_vectors_have_fewer_components(spark):
    whiten = lambda vectors: whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>"))
    assert whiten([]).count() == 0
    assert whiten([[1.0, 2.0], [1.0, 2.0]]).count() == 0
    assert {r.component for r in whiten([[1.0, 2.0, 0.0], [3.0, 1.0, 0.0], [1.0, 2.0, 0.0]]).collect()} == {1}


@pytest.mark.parametrize("deviations", [[5, 5, 5, 5, 5, 1], [9, 9, 1, 1], [3, 2, 1e-3, 1e-4, 1e-5]])
def test_components_that_tie_or_hardly_vary_are_found(deviations):
    matrix = np.diag(np.array(deviations, float))
    found = whitening.leading_components(lambda d: matrix.T @ (matrix @ d), len(matrix), 4)
    np.testing.assert_allclose(found.T @ found, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(np.linalg.svd(matrix @ found)[1], sorted(deviations, reverse=True)[:4], rtol=1e-8)
