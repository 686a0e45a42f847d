"""The deduplicated transactions kept current while the log arrives in deliveries.

A new line can extend the transaction that was still open, and so move it to another
group of duplicates; and a new transaction can displace the one that its group kept.
So a transaction can be withdrawn, and come back. Only groups that gain or lose a
member are looked at again. Whether a line repeats an earlier one never changes with
later lines, so lines of closed transactions are not read again.

Parts of the store, see ``batches``::

    standing  every transaction with its values and whether it is kept, as of the batch
    changes   what the deliveries of the batch added, changed or dropped
    versions  the transactions with new lines, as of each delivery that brought them
    alike     the transactions that share their group, and perhaps a few others
    course    the transactions of the groups looked at again, and whether each was kept
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dedup import with_shared_keys
from tidewater.operators.transactions import TX
from tidewater.plans.preprocess import clean_rows
from tidewater.plans.transactions import DUPLICATE_KEY, summarize_transactions
from tidewater.sources.stages import StageStore
from tidewater.streaming.batches import BatchStore

VALUES = (*DUPLICATE_KEY, "supplier_n", "duration_STS")


def in_deliveries(rows: DataFrame, n: int) -> DataFrame:
    """The row table with the ``delivery`` (1 to n) of each line, all of about equal size."""
    return rows.withColumn("delivery", (F.floor(n * F.col("row_id") / F.lit(max(rows.count(), 1))) + 1).cast("int"))


def take_deliveries(store: BatchStore, rows: DataFrame, through: int | None = None) -> int | None:
    """Take in the deliveries of ``rows`` after the last batch, up to and with number ``through``.

    ``rows`` is the row table with a ``delivery`` that never falls from line to
    line. Returns the batch, or None if no delivery is new.
    """
    last = store.last() or {"batch": -1, "delivery": 0, "open_transaction": 0}
    if through is not None:
        rows = rows.where(F.col("delivery") <= through)
    # Transactions before the one that was open have no new lines.
    rows = rows.where(F.col(TX) >= last["open_transaction"])
    is_new = F.col("delivery") > last["delivery"]
    ends = rows.where(is_new).groupBy("delivery").agg(F.min(TX).alias("first"), F.max(TX).alias("last")).collect()
    if not ends:
        return None
    newest, open_transaction = max(e["delivery"] for e in ends), max(e["last"] for e in ends)
    batch = last["batch"] + 1

    # Only the first transaction of a delivery can have lines in others too, and so several versions.
    continued = F.col(TX).isin(sorted({e["first"] for e in ends}))
    versions = store.write("versions", batch, _versions(clean_rows(rows), is_new, continued, newest))
    until = F.lead("since").over(Window.partitionBy(TX).orderBy("since"))
    members = versions.where(~continued).withColumn("until", F.lit(None).cast("int")).unionByName(
        versions.where(continued).withColumn("until", until))
    if batch:
        standing = store.snapshot("standing", last["batch"])
        replaced = versions.where(continued).groupBy(TX).agg(F.min("since").alias("until"))
        members = members.unionByName(standing.drop("kept").withColumn("since", F.lit(0)).join(replaced, TX, "left"))
    # Most transactions are new, complete and alone in their group. They are added, and that is all.
    alike = with_shared_keys(members, ["group"], StageStore(store.spark, folder=store.folder("alike", batch)))
    alone = versions.where(~continued).join(alike.select(TX), TX, "left_anti")
    members = alike.where(~continued).unionByName(members.where(continued))
    # A group can only change its choice when a member joins or leaves.
    events = (members.where("since > 0").select("group", F.col("since").alias("delivery"))
              .union(members.where("until is not null").select("group", "until")).distinct())
    present = members.join(events, "group").where("since <= delivery and (until is null or delivery < until)")
    best = present.groupBy("group", "delivery").agg(
        F.max(F.struct("supplier_n", (-F.col(TX)).alias("last"))).alias("best"))
    course = present.join(best, ["group", "delivery"]).select(
        TX, "delivery", "group", *VALUES, (F.col(TX) == -F.col("best.last")).alias("kept"))
    course = store.write("course", batch, course)

    history = course
    if batch:
        history = course.unionByName(standing.withColumn("delivery", F.lit(0)).join(
            course.select(TX).distinct(), TX, "left_semi"))
    before = F.lag(F.struct("kept", F.struct(*VALUES).alias("values"))).over(Window.partitionBy(TX).orderBy("delivery"))
    steps = history.select(TX, "delivery", "kept", F.struct(*VALUES).alias("values"), before.alias("before"))
    was_kept = F.coalesce("before.kept", F.lit(False))
    change = (F.when(F.col("kept") & ~was_kept, "added").when(~F.col("kept") & was_kept, "dropped")
              .when(F.col("kept") & ~F.col("values").eqNullSafe(F.col("before.values")), "changed"))
    shown = F.when(change == "dropped", F.col("before.values")).otherwise(F.col("values"))
    changes = (steps.where("delivery > 0").select("delivery", TX, change.alias("change"), shown.alias("v"))
               .where("change is not null").select("delivery", TX, "change", "v.*"))
    store.write("changes", batch, changes.unionByName(
        alone.select(F.col("since").alias("delivery"), TX, F.lit("added").alias("change"), *VALUES)))

    now = course.groupBy(TX).agg(F.max_by(F.struct("group", *VALUES, "kept"), "delivery").alias("v")).select(TX, "v.*")
    if batch:
        now = now.unionByName(standing.join(now, TX, "left_anti"))
    store.write("standing", batch, now.unionByName(alone.drop("since").withColumn("kept", F.lit(True))))
    store.commit(batch, {"delivery": newest, "open_transaction": open_transaction},
                 "delivery int, open_transaction bigint")
    return batch


def _versions(clean: DataFrame, is_new: Column, continued: Column, newest: int) -> DataFrame:
    """Each transaction as of every delivery that brought it new lines, with its group of duplicates.

    Only where ``continued`` holds can that be several deliveries. All other lines count once, and are not moved.
    """
    steps = clean.where(is_new & continued).groupBy(TX).agg(F.collect_set("delivery").alias("steps"))
    since = (F.when(continued, F.filter("steps", lambda step: step >= F.col("delivery")))
             .when(is_new, F.array("delivery")))
    # A version is worked out like a transaction of its own, under a number made of both.
    lines = clean.join(F.broadcast(steps), TX, "left").withColumn("since", F.explode(since)).withColumn(
        TX, F.col(TX) * (newest + 1) + F.col("since"))
    found = summarize_transactions(lines).select(
        F.expr(f"{TX} div {newest + 1}").alias(TX), (F.col(TX) % (newest + 1)).cast("int").alias("since"), *VALUES)
    alone = F.concat(F.lit("alone "), F.col(TX).cast("string"))
    known = F.col("startdate").isNotNull() & F.col("enddate").isNotNull()
    return found.withColumn("group", F.when(known, F.to_json(F.struct(*DUPLICATE_KEY))).otherwise(alone))


def changes_of(store: BatchStore) -> DataFrame:
    """Every change so far: delivery, transaction_id, change and the values after it (or before, if dropped)."""
    last = store.last()
    if last is None:
        raise ValueError("no deliveries have been taken in yet")
    return store.history("changes", last["batch"])


def current_transactions(store: BatchStore) -> DataFrame:
    """The transactions that are kept as of the last delivery."""
    return store.snapshot("standing", store.last()["batch"]).where("kept").select(TX, *VALUES)
