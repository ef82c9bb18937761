"""Models over headline features: topic clusters, latent topics, category prediction.

Features are the hashed headline vectors of :mod:`newsframe.operators.tfidf`
(width 2000), so no vocabulary is collected to the driver. Every estimator
here is distributed: k-means and topics iterate over the partitions,
naive Bayes is one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.operators import tfidf as TF

SEED = 42
#: Occurrences that every topic has of every term beforehand.
TERM_PRIOR = 0.1


def with_feature_vectors(tokens: DataFrame, kind: str = "tfidf", num_features: int = TF.NUM_FEATURES,
                         *extra: str) -> DataFrame:
    """line_id, ``extra`` columns and ``features``: a sparse ML vector of TF-IDF weights or raw term counts.

    ``is_zero`` tells whether all weights are 0. The rows are written once, so
    that iterative fits don't compute them again.
    """
    if kind == "tfidf":
        v = TF.tfidf_vectors(tokens, num_features, *extra)
    else:
        v = tokens.select("line_id", *extra, TF.bucket_counts(F.col("tokens"), num_features).alias("_bc")).select(
            "line_id", *extra, F.lit(num_features).alias("size"),
            F.transform("_bc", lambda e: e["bucket"]).alias("indices"),
            F.transform("_bc", lambda e: e["tf"].cast("double")).alias("weights"),
        )
    features = TF.vector_struct(F.col("size"), F.col("indices"), F.col("weights")).alias("features")
    return TF.as_ml_vectors(v.select("line_id", *extra, F.forall("weights", lambda w: w == 0).alias("is_zero"), features), "features")


def topic_clusters(features: DataFrame, k: int = 12, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """k-means with cosine distance over TF-IDF vectors; line_id and its cluster.

    Articles whose vector is all zeros (every bucket in every article) carry
    no direction and are left out of the fit; they are assigned cluster -1.
    """
    fit_rows = features.where("not is_zero").persist(StorageLevel.MEMORY_AND_DISK)  # read once per iteration
    model = KMeans(k=k, maxIter=max_iter, seed=seed, distanceMeasure="cosine", initMode="random",
                   featuresCol="features").fit(fit_rows)
    fit_rows.unpersist()
    assigned = model.transform(features.where("not is_zero")).select(
        "line_id", F.col("prediction").cast("int").alias("cluster"))
    empty = features.where("is_zero").select("line_id", F.lit(-1).alias("cluster"))
    return assigned.unionByName(empty)


def headline_topics(counts: DataFrame, k: int = 8, max_iter: int = 10, seed: int = SEED, num_features: int = TF.NUM_FEATURES) -> DataFrame:
    """LDA over hashed term counts: each article's topic mixture and its main topic.

    Expectation maximization, which uses every article in every iteration. Only
    the topics' term counts are exchanged. An article's own topic counts follow
    from the topics of all earlier iterations, so they are computed again and not stored.
    """
    topics = [np.random.default_rng(seed).random((num_features, k))]
    names = [f"topic_{i}" for i in range(k)]

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features, k))
        for batch in batches:
            _, terms, shares = _article_topics(batch.column("features"), shared.value)
            for i in range(k):
                total[:, i] += np.bincount(terms, shares[:, i], num_features)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(num_features)), *map(pa.array, total.T.copy())], ["term", *names])

    def mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, terms, _ = _article_topics(batch.column("features"), shared.value)
            filled = held.sum(axis=1, keepdims=True) > 0
            weights = np.where(filled, held + 50 / k, 0.0)
            weights /= np.where(filled, weights.sum(axis=1, keepdims=True), 1.0)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, weights.size + 1, k, dtype=np.int32)), pa.array(weights.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), lists], ["line_id", "topic_weights"])

    rows = counts.select("line_id", "features")
    for _ in range(max_iter):
        shared = counts.sparkSession.sparkContext.broadcast(topics)
        parts = rows.mapInArrow(term_counts, ", ".join(["term bigint", *(f"{n} double" for n in names)]))
        table = parts.groupBy("term").agg(*(F.sum(n).alias(n) for n in names)).toPandas().set_index("term")
        smooth = table.reindex(range(num_features), fill_value=0.0).to_numpy() + TERM_PRIOR
        topics = [*topics, smooth / smooth.sum(axis=0)]
    shared = counts.sparkSession.sparkContext.broadcast(topics)
    mixed = rows.mapInArrow(mixtures, "line_id bigint, topic_weights array<double>")
    top = F.array_position(mixed["topic_weights"], F.array_max("topic_weights")) - 1
    return mixed.select("line_id", top.cast("int").alias("topic"), "topic_weights")


def _article_topics(features: pa.StructArray, topics: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Topic counts of each article after one step per table of ``topics``, its terms, and their counts by topic."""
    lists = features.field("indices")
    row, terms = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
    n = features.field("values").flatten().to_numpy()
    k = topics[0].shape[1]
    held = np.repeat(np.bincount(row, n, len(features))[:, None] / k, k, axis=1)
    filled, starts = np.unique(row, return_index=True)
    for table in topics:
        shares = table[terms] * (held + 50 / k)[row]
        shares *= (n / shares.sum(axis=1))[:, None]
        if len(starts):
            held[filled] = np.add.reduceat(shares, starts)
    return held, terms, shares


def train_category_classifier(train: DataFrame, smoothing: float = 0.1):
    """Multinomial naive Bayes from hashed headline term counts to the exact category text."""
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="error").fit(train)
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label").fit(
        indexer.transform(train)
    )
    return indexer, model


def predict_categories(indexer, model, rows: DataFrame) -> DataFrame:
    """line_id and predicted_category (always a category seen in training)."""
    pred = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return back.transform(pred).select("line_id", "predicted_category")
