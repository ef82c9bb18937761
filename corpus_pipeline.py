"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before kept and returns documents
with the same columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsframe.llm.mixing import take_copies
from newsframe.llm.near_duplicates import drop_near_duplicates
from newsframe.llm.packing import pack_documents
from newsframe.llm.quality import keep_good
from newsframe.llm.queries import ranks_path, table
from newsframe.llm.secrets import redact_secrets
from newsframe.session import materialize


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text statistics are outliers for their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return take_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into token pieces, with their ids, and place them in training sequences."""
    return pack_documents(docs, ranks_path(), keep_ids=True)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("secrets", secrets), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
