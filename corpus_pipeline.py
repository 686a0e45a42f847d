"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns the packed pieces. ``run`` writes every
stage to the shared folder and reads it again, so that a stage starts from
files and a lost executor costs a re-read.

Documents need doc_id and text; lang and source may be null and then form groups
of their own. A null or empty text has too few words for the quality rules, so
the first stage drops it. Documents without doc_id can't be compared: the first
three stages pass them on. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import mixing, packing, quality, repeats, shingle_join
from tidewater.llm.queries import vocabulary
from tidewater.sources.stages import StageStore
from tidewater.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; repeated rows are judged alike."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    return shingle_join.keep_one_per_group(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that a document with a smaller doc_id already holds; no document goes."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources reach their weights; a null source is one too."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences; each row is packed, repeated ones too."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    store = StageStore(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.put(f"stage{number}", stage(spark, docs, sf_dir))
    return docs
