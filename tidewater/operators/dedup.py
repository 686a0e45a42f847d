"""Duplicate handling: repeated log lines and repeated transactions.

Both work by aggregation first, so a key shared by a large share of the data
is collapsed map-side before any shuffle, and the results are joined back on
a unique id rather than on the (possibly hot) key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.stages import StageStore

DEFAULT_BLOCK_SIZE = 1 << 16


def with_shared_keys(rows: DataFrame, keys: Sequence[str], store: StageStore) -> DataFrame:
    """The rows whose key occurs more than once, and perhaps a few others, written to ``store``.

    Nulls in the key compare equal. Most keys occur once, and a count by their
    hashes tells so; only rows that share a hash need to be compared key by key.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    shared = store.put("shared_hashes", hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    return store.put("alike", hashed.join(shared, "_hash", "left_semi").drop("_hash"))


def flag_duplicate_rows(rows: DataFrame, keys: Sequence[str], store: StageStore, id_col: str = "row_id") -> DataFrame:
    """Add ``is_duplicate``: 0 on the row with the smallest id of each key, 1 on the others.

    Nulls in the key compare equal. ``rows`` is read three times, so it should be
    a written table. The ids of the repeats are written to ``store``: as Spark
    knows that table's size, it joins a small one without moving ``rows``. A hot
    key never lands in one task, as the first ids are found by a partial
    aggregation and matched on the unique id.
    """
    alike = with_shared_keys(rows.select(id_col, *keys), keys, store)
    firsts = alike.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col)
    repeats = store.put("repeats", alike.select(id_col).join(firsts, id_col, "left_anti"))
    return (rows.join(repeats.withColumn("_repeat", F.lit(1)), id_col, "left")
            .withColumn("is_duplicate", F.coalesce("_repeat", F.lit(0))).drop("_repeat"))


def best_per_group(df: DataFrame, keys: Sequence[str], score: str, id_col: str) -> DataFrame:
    """Per key group the winning id: the highest ``score``, ties going to the lowest id.

    A partial aggregate, so skewed groups are combined map-side.
    """
    return df.groupBy(*keys).agg(
        F.max(F.struct(F.col(score), (-F.col(id_col)).alias("_neg"))).alias("_best"),
    ).select(*keys, (-F.col("_best._neg")).alias("winner_id"))


def rank_in_groups(df: DataFrame, keys: Sequence[str], score: str, id_col: str,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``dup_rank``, ``group_size`` and ``n_scored``.

    ``dup_rank`` is the position in the key group by ``score`` descending, then
    id ascending; ``n_scored`` counts the members with a ``score`` above 0.

    A two-level count keeps every task bounded even when one group holds a
    large share of all rows: members are cut into blocks of
    (score, id div block_size); a window over the block table gives each
    block's offset within its group and the group's size, and a window inside
    each block ranks its members.
    """
    data = df.withColumn("_blk", F.floor(F.col(id_col) / F.lit(block_size)).cast("bigint"))
    part = [*keys, score, "_blk"]
    blocks = data.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col("_blk"))
              .rowsBetween(Window.unboundedPreceding, -1))
    group = Window.partitionBy(*keys)
    scored = F.when(F.col(score) > 0, F.col("_n")).otherwise(0)
    offsets = blocks.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(group).alias("group_size"),
                            F.sum(scored).over(group).alias("n_scored"))
    in_block = Window.partitionBy(*part).orderBy(id_col)
    ranked = data.withColumn("_rn", F.row_number().over(in_block))
    cond = [ranked[c].eqNullSafe(offsets[c]) for c in part]
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(
        *[ranked[c] for c in df.columns],
        (offsets["_off"] + ranked["_rn"]).cast("int").alias("dup_rank"),
        offsets["group_size"], offsets["n_scored"],
    )
