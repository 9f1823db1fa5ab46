"""The operators applied to whole stored tables: one ``(spark, source_dir) -> DataFrame`` function each.

``source_dir`` holds ``documents.parquet`` and, where a job needs them,
``labels.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmart.llm.decontamination import contaminated_documents
from erpmart.llm.exact_dedup import document_copies
from erpmart.llm.hard_negatives import embedding_negatives
from erpmart.llm.language_id import document_languages
from erpmart.llm.language_model import document_scores
from erpmart.llm.lexical_search import rank_documents
from erpmart.llm.line_dedup import documents_without_common_lines
from erpmart.llm.main_text import page_texts
from erpmart.llm.near_copies import group_near_copies
from erpmart.llm.quality import document_quality
from erpmart.llm.shards import document_shards
from erpmart.llm.tokens import default_vocabulary, round_trip_digests
from erpmart.llm.toxicity import document_toxicity


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by code length under context trees."""
    return document_languages(table(spark, source_dir, "documents"))


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, without the parts that belong to its site's template."""
    return page_texts(table(spark, source_dir, "pages"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a factorization machine."""
    return document_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    return documents_without_common_lines(table(spark, source_dir, "documents"))


def score_with_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a maximum-entropy language model."""
    return document_scores(table(spark, source_dir, "documents"))


def score_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from good and bad lines."""
    return document_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def tokenize_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes they decode to."""
    return round_trip_digests(table(spark, source_dir, "documents"), default_vocabulary())


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contaminated_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stays among its exact copies."""
    return document_copies(table(spark, source_dir, "documents"))


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return group_near_copies(table(spark, source_dir, "documents"), "doc_id", "text", shingle=3, distance=2)


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by its terms."""
    return rank_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def place_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document and its place there."""
    return document_shards(table(spark, source_dir, "documents"))


def mine_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of other labels that are almost as close to an anchor as its positives."""
    return embedding_negatives(table(spark, source_dir, "embeddings"))
