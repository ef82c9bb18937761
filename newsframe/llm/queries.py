"""The operators applied to whole tables of a corpus folder, one function per query.

Each takes ``(spark, tables_dir)`` and reads ``documents``, ``pages`` or
``embeddings`` from ``<tables_dir>/<name>.parquet``. Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.manifest import leaf_digest, merkle_manifest
from newsframe.llm.mixing import mix_sources
from newsframe.llm.near_duplicates import near_duplicate_classes
from newsframe.llm.neighbours import nearest
from newsframe.llm.packing import pack_documents
from newsframe.llm.quality import judge_quality
from newsframe.llm.secrets import KINDS, scan_secrets
from newsframe.llm.toxicity import fit_toxicity, score_toxicity
from newsframe.llm.warc import read_archives, write_archives
from newsframe.llm.whitening import whiten
from newsframe.llm.wrappers import extract_articles
from newsframe.session import run_dir

RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """Rank file of the tokenizer, in ``tokenizer_dir`` or else in TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_articles(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector, among all others."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    packed = pack_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks_path())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all pages, read back from the archives that they were written to."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    archives = write_archives(pages, run_dir(spark, "archives"))
    records = read_archives(spark, archives, with_payload=False)
    page = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labels of four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    likely = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", likely, "sentences")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document, tried on copies of which every seventh has a changed length."""
    docs = table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    seen = F.when(changed, leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
    leaves = docs.select("doc_id", "lang", leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), seen.alias("seen"))
    manifest = merkle_manifest(leaves, seen_col="seen")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.col("proof_digest").alias("proof_sha256"), "folded_root", verified)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors along their four leading components."""
    return whiten(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
