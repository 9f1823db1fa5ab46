"""Prepares a collection of documents for training: filter, deduplicate, decontaminate, tokenize.

Each stage is a function of the session, the documents that the stage before
kept, and the folder that holds the other tables (``labels``, ``benchmark``).
``run`` applies all of them to ``documents.parquet`` and stores what each
returns, so that a stage reads a finished table.

Stages that drop documents return the others with all their columns as they
were. A null text counts as empty everywhere. Empty texts are scored by the
quality stage like any other, are copies of each other for the two after it and
hold no benchmark passage. Documents without an id are never dropped by their id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.llm.decontamination import find_passages
from erpmart.llm.exact_dedup import mark_copies
from erpmart.llm.jobs import table
from erpmart.llm.near_copies import group_near_copies
from erpmart.llm.quality import fit_on_labels, score_quality
from erpmart.llm.texts import stored
from erpmart.llm.tokens import default_vocabulary, encode_texts


def _chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps of ``docs``.

    It gets ``doc_id`` and ``text`` under their names and all other columns under
    neutral ones, so the columns it adds can't replace a column of the documents.
    """
    neutral = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    kept = choose(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in neutral.items()]))
    return kept.select(*[F.col(n).alias(c) for c, n in neutral.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    field = fit_on_labels(docs, table(spark, sf_dir, "labels"))
    return _chosen(docs, lambda rows: score_quality(rows, field, "text").where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return _chosen(docs, lambda rows: mark_copies(rows, "doc_id", "text").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = group_near_copies(docs, "doc_id", "text", shingle=3, distance=2)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Items under five words are left out: they are common phrases that clean texts use too.
    """
    found = find_passages(docs, "doc_id", "text", table(spark, sf_dir, "benchmark"), least_words=5)
    return _without(docs, found.select(F.col("id").alias("doc_id")).distinct())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_texts(docs, "text", default_vocabulary(), offsets=False)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; one without an id stays."""
    return docs.join(stored(dropped, "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's stored result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
