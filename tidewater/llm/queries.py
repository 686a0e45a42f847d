"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (
    contamination, importance, licenses, mixing, packing, quality, repeats, search, sharding, shingle_join, url_filter,
    vector_groups,
)
from tidewater.sources.tables import read_table


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return shingle_join.shingle_components(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary())


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of the sources by weight takes every document."""
    return mixing.mix_plan(read_table(spark, folder, "documents")).drop("times")


def shard_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 equal shards by key."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), [1.0] * 40)


def judge_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Which web addresses to crawl, by rules and by likeness to ruled ones."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_groups.link_vectors(read_table(spark, folder, "embeddings"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in every document."""
    return contamination.contaminated_documents(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to the benchmark items."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
