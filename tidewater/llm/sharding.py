"""Sharding of records by rendezvous hashing.

Every shard draws a number for each record from a hash of the record's key and
its own number, scaled by its weight; the record goes to the shard with the
best draw. A further shard changes no other shard's draws, so it only takes
records into itself and moves no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tidewater.sources.stages import StageStore

RECORD_BYTES = 16
BLOCK_ROWS = 100_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, of a record with this key among shards of these weights."""
    draws = []
    for shard, weight in enumerate(weights):
        # A uniform number in (0, 1) from 52 bits of the hash; the least waiting time wins.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.xxhash64(key), F.lit(shard)), 12) + 0.5) / float(2**52)
        draws.append(F.struct((-F.log(uniform) / weight).alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its shard, its slot there and its next shard.

    size: UTF-8 bytes of the text plus 16 for the record; text_crc32: of the
    text's UTF-8 bytes; a null text is empty. law is ``key``: doc_id and the
    shards alone decide. slot numbers a shard's rows without gaps from 0.
    grown_shard: the shard once one more of average weight is added. Rows
    without doc_id share a key. Other columns are ignored.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    store = StageStore(docs.sparkSession, "sharding")
    placed = store.put("placed", docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, sum(weights) / len(weights)]).alias("grown_shard")))

    # Slots count on from block to block, so that no task numbers a whole shard.
    blocks = max(1, placed.count() // (BLOCK_ROWS * len(weights)))
    blocked = placed.withColumn("block", F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(blocks)))
    starts = (blocked.groupBy("shard", "block").agg(F.count("*").alias("rows"))
              .withColumn("start", F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows"))
              .drop("rows"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return (blocked.withColumn("place", place).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))
