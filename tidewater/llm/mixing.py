"""Mixing of sources to target weights by capped water-filling.

The budget is shared among sources by weight. No source is repeated more than
``max_epochs`` times; what it cannot take is shared again by weight among the
others. A source's target then becomes whole repetitions of all its documents
plus one repetition of a seeded random part of them.

The random part needs a running total in seeded order over a source of any
size. Totals per block of that order find the one block in which the part
ends, and only that block is summed row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tidewater.llm.words import slices, words_of
from tidewater.sources.stages import StageStore

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
BLOCK_BITS = 12
FILLERS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                   budget_share: float = 1.0) -> DataFrame:
    """source, source_size, target for a table of source, source_size.

    Sources in code point order, null last, have the given weights in turn.
    Together the targets are ``budget_share`` of all sizes, unless every
    source reaches its limit of ``max_epochs`` times its size.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(max_epochs))
              .withColumn("ratio", F.col("most") / F.col("weight")))
    # With sources in the order in which they fill up, the water level is that
    # of the first source which stays open; counting it as full lowers the rest.
    filling = Window.orderBy("ratio", "source")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (budget_share * F.sum("source_size").over(everything) - before) / open_weight
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
             seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target, taken, times.

    size: words of the text, none if null. source_size and target: of the
    row's source. times: how often the mix holds the document; taken: times *
    size. Rows that share a doc_id are repeated equally often. The same rows
    and seed give the same plan. Other columns are ignored.
    """
    store = StageStore(docs.sparkSession, "mixing")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = store.put("sizes", _sizes(docs.select("doc_id", "text", "source"))
                      .select("doc_id", "source", "size", order.alias("place"),
                              F.shiftright(order, 64 - BLOCK_BITS).alias("block")))
    blocks = store.put("blocks", sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")),
                             weights, max_epochs)
    whole = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(max_epochs))
    shares = store.put("shares", targets.withColumn("whole", whole)
                       .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
                       .withColumnRenamed("source", "named"))
    of_source = F.col("source").eqNullSafe(F.col("named"))

    # The last block that the part reaches, and what the blocks before it hold.
    until = F.sum("block_size").over(Window.partitionBy("source").orderBy("block"))
    last = (blocks.withColumn("until", until).join(shares, of_source)
            .withColumn("before", F.col("until") - F.col("block_size")).where("before <= part")
            .groupBy("named").agg(F.max(F.struct("block", "before")).alias("last"), F.max("part").alias("part"))
            .select("named", "part", F.col("last.block").alias("last_block"), "last.before"))
    inside = Window.partitionBy("source").orderBy("place")
    reached = (sized.join(last, of_source & (F.col("block") == F.col("last_block")))
               .withColumn("until", F.col("before") + F.sum("size").over(inside)).where("until <= part")
               .groupBy("named").agg(F.max("place").alias("until_place"), F.max("until").alias("filled"))
               .select(F.col("named").alias("reached"), "until_place", "filled"))
    start = F.shiftleft(F.col("last_block"), 64 - BLOCK_BITS)
    ends = store.put("ends", last.join(reached, F.col("named").eqNullSafe(F.col("reached")), "left").select(
        "named", F.coalesce("until_place", start - F.when(F.col("last_block") > -2**(BLOCK_BITS - 1), 1)
                            .otherwise(0)).alias("until_place"),
        (F.col("part") - F.coalesce("filled", "before")).alias("gap"),
        F.array().cast("array<bigint>").alias("fillers")))
    # Single documents close most of what is left: the largest that fit, then
    # the one whose size comes nearest.
    for number in range(FILLERS):
        fits = "size <= gap" if number < FILLERS - 1 else "size < 2 * gap"
        free = F.expr(f"place > until_place and not array_contains(fillers, place) and size > 0 and {fits}")
        best = (sized.join(ends, of_source).where(free).groupBy("named")
                .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "place", "size")).alias("best"))
                .select(F.col("named").alias("found"), "best"))
        ends = store.put(f"ends{number}", ends.join(best, F.col("named").eqNullSafe(F.col("found")), "left").select(
            "named", "until_place", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.when(F.col("best").isNull(), F.col("fillers"))
            .otherwise(F.concat("fillers", F.array("best.place"))).alias("fillers")))
    plan = store.put("plan", shares.alias("s")
                     .join(ends.alias("e"), F.col("s.named").eqNullSafe(F.col("e.named")), "left")
                     .select("s.named", "source_size", "target", "whole", "part", "until_place", "fillers"))
    extra = (F.col("part") > 0) & F.coalesce(
        (F.col("place") <= F.col("until_place")) | F.expr("array_contains(fillers, place)"), F.lit(False))
    times = F.col("whole") + extra.cast("long")
    return sized.join(plan, of_source).select("doc_id", "size", "source_size", "target",
                                              (times * F.col("size")).alias("taken"), times.alias("times"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix_plan`` says, same columns."""
    plan = (mix_plan(docs, weights, max_epochs, seed).groupBy("doc_id").agg(F.max("times").alias("times"))
            .select(F.col("doc_id").alias("planned"), "times"))
    names = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("planned"))).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select(*names))


def _sizes(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("source"),
                     pa.array(np.diff(words_of(part.column("text")).rows), pa.int64())],
                    ["doc_id", "source", "size"])

    return docs.mapInArrow(run, "doc_id long, source string, size long")
