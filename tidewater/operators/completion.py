"""Vessels known by their code: find codes in unread texts and fill gaps from the same vessel's other visits.

One vessel can hold a large share of all transactions. Its values are therefore
carried along in two levels: blocks of transaction ids first pass on one value
each, and only then does every block fill its own rows. No task holds all
transactions of a vessel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.transactions import TX

BLOCK_IDS = 1 << 16


def find_codes(tx: DataFrame, code: str = "vessel_code", text: str = "vessel_text") -> DataFrame:
    """``tx`` with missing codes read from the text, and ``code_source``.

    A text names a vessel if exactly one code that other transactions hold
    stands in it as a whole run of digits. ``code_source`` is ``own``, ``text`` or,
    where the code stays null, ``none``.
    """
    known = tx.select(F.col(code).alias("found")).where("found is not null").distinct()
    runs = tx.where(F.col(code).isNull()).select(
        TX, F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit("([0-9]+)"), F.lit(1)))).alias("found"))
    named = (runs.join(known, "found").groupBy(TX).agg(F.min("found").alias("found"), F.max("found").alias("other"))
             .where("found = other").drop("other"))
    source = F.when(F.col(code).isNotNull(), "own").when(F.col("found").isNotNull(), "text").otherwise("none")
    return (tx.join(named, TX, "left").withColumn("code_source", source)
            .withColumn(code, F.coalesce(code, "found")).drop("found"))


def fill_from_nearest(rows: DataFrame, key: str, order: str, values: Sequence[str],
                      block_ids: int = BLOCK_IDS) -> DataFrame:
    """Fill null ``values`` from the nearest earlier row of the same ``key``, else from the nearest later one.

    ``order`` is a unique whole number per row. Only values that the input holds are passed on, each
    column by itself. Rows without a key stay as they are. Adds ``n_completed``, how many values were filled.
    """
    blocked = rows.withColumn("block", F.floor(F.col(order) / block_ids))

    def known(value: str):
        return F.when(F.col(value).isNotNull(), F.col(order))

    ends = blocked.where(F.col(key).isNotNull()).groupBy(key, "block").agg(
        *[F.max_by(v, known(v)).alias(f"{v}_last") for v in values],
        *[F.min_by(v, known(v)).alias(f"{v}_first") for v in values])
    blocks = Window.partitionBy(key).orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    after = blocks.rowsBetween(1, Window.unboundedFollowing)
    passed = ends.select(key, "block",
                         *[F.last(f"{v}_last", True).over(before).alias(f"{v}_before") for v in values],
                         *[F.first(f"{v}_first", True).over(after).alias(f"{v}_after") for v in values])

    inside = Window.partitionBy(key, "block").orderBy(order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = inside.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    near = blocked.where(F.col(key).isNotNull()).withColumns(
        {f"{v}_{side}": pick(v, True).over(span) for v in values
         for side, pick, span in (("earlier", F.last, earlier), ("later", F.first, later))})
    filled = {v: F.coalesce(v, f"{v}_earlier", f"{v}_before", f"{v}_later", f"{v}_after") for v in values}
    completed = sum((F.col(v).isNull() & filled[v].isNotNull()).cast("int") for v in values)
    others = [c for c in rows.columns if c not in values]
    keyed = near.join(passed, [key, "block"]).select(
        *others, *[c.alias(v) for v, c in filled.items()], completed.alias("n_completed"))
    return keyed.unionByName(rows.where(F.col(key).isNull()).withColumn("n_completed", F.lit(0)))
