"""Observed open hours kept current as status reports arrive, with every revision recorded.

Reports arrive by the day. A report can only add to what is known of an hour of an
anchorage: that it was reported at all, and that it was open. So each hour changes at
most twice, and each change touches only the starts within the widest radius around
it. Transactions that start in the same hour at the same anchorage share their values;
the store keeps them by anchorage and hour, and transactions pick them up when read.

Parts of the store, see ``batches``::

    hours      what is known of every reported hour, as of the batch
    current    the values of every start, as of the batch
    revisions  the revisions that the batch added
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.series import clean_status, on_hour_index, usable_rows
from tidewater.operators.transactions import TX
from tidewater.operators.windows import DEFAULT_RADII
from tidewater.streaming.batches import BatchStore

START = ["port", "probe_idx"]


def _sums(radii: Sequence[int]) -> list[str]:
    return [f"{kind}_{w}" for kind in ("covered", "open") for w in radii]


def take_reports(store: BatchStore, starts: DataFrame, reports: DataFrame, through: dt.date | None = None,
                 radii: Sequence[int] = DEFAULT_RADII) -> int | None:
    """Take in the reports received after the last batch, up to and with the day ``through``.

    ``starts`` (port, probe_idx) must be the same for every batch of a store.
    Without ``through`` all reports are taken; the last day must be over, as a
    day is never taken in twice. Returns the batch, or None if no report is new.
    """
    last = store.last()
    received = usable_rows(clean_status(reports, ["received_at"])).withColumn("day", F.to_date("received_at"))
    if last:
        received = received.where(F.col("day") > F.lit(last["through"]))
    if through:
        received = received.where(F.col("day") <= F.lit(through))
    days = received.agg(F.max("day").alias("last")).first()["last"]
    if days is None:
        return None
    batch = last["batch"] + 1 if last else 0

    reported = on_hour_index(received).groupBy("port", "hour_idx").agg(
        F.min("day").alias("covered_on"), F.min(F.when(F.col("is_open") == 1, F.col("day"))).alias("open_on"))
    if last:
        known = store.snapshot("hours", last["batch"]).select(
            "port", "hour_idx", F.col("covered_on").alias("covered_before"), F.col("open_on").alias("open_before"))
        reported = reported.join(known, ["port", "hour_idx"], "full")
    else:
        reported = reported.withColumns({"covered_before": F.lit(None).cast("date"),
                                         "open_before": F.lit(None).cast("date")})
    store.write("hours", batch, reported.select(
        "port", "hour_idx", F.coalesce("covered_before", "covered_on").alias("covered_on"),
        F.coalesce("open_before", "open_on").alias("open_on")))

    news = reported.select("port", "hour_idx", F.inline(F.array(*[
        F.struct(F.when(F.col(f"{kind}_before").isNull(), F.col(f"{kind}_on")).alias("day"),
                 *[F.lit(int(kind == k)).alias(k) for k in ("covered", "open")])
        for kind in ("covered", "open")]))).where("day is not null")
    r = max(radii)
    touched = (news.withColumn("offset", F.explode(F.sequence(F.lit(-r), F.lit(r))))
               .withColumn("probe_idx", F.col("hour_idx") + F.col("offset"))
               .join(starts.where("port is not null and probe_idx is not null").select(*START).distinct(), START))
    daily = touched.groupBy(*START, "day").agg(*[
        F.sum(F.when(F.abs("offset") <= w, F.col(kind)).otherwise(0)).alias(f"{kind}_{w}")
        for kind in ("covered", "open") for w in radii])

    # A start has at most two changes for each hour around it, so its days fit in a task.
    so_far = Window.partitionBy(*START).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = _sums(radii)
    added = daily.select(*START, F.col("day").alias("revised_on"), F.row_number().over(
        Window.partitionBy(*START).orderBy("day")).alias("revision"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    if last:
        before = store.snapshot("current", last["batch"])
        old = before.select(*START, *[F.col(c).alias(f"old_{c}") for c in ("revision", *sums)])
        added = added.join(old, START, "left").select(*START, "revised_on", *[
            (F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("revision", *sums)])
    added = store.write("revisions", batch, added)
    newest = added.groupBy(*START).agg(F.max(F.struct("revision", *sums)).alias("v")).select(*START, "v.*")
    if last:
        newest = newest.union(before.join(newest, START, "left_anti"))
    store.write("current", batch, newest)
    store.commit(batch, {"through": days}, "through date")
    return batch


def revisions_of(store: BatchStore, transactions: DataFrame, radii: Sequence[int] = DEFAULT_RADII) -> DataFrame:
    """Every revision of ``transactions`` (transaction_id, port, probe_idx), numbered by day from 1.

    Returns the open and covered hours as of ``revised_on``, the first null
    while no hour is covered; ``is_current`` is 1 on a transaction's last
    revision. Transactions without a covered hour have no rows.
    """
    last = store.last()
    if last is None:
        raise ValueError("no reports have been taken in yet")
    newest = store.snapshot("current", last["batch"]).select(*START, F.col("revision").alias("newest"))
    found = store.history("revisions", last["batch"]).join(newest, START)
    opened = [F.when(F.col(f"covered_{w}") > 0, F.col(f"open_{w}")).cast("bigint").alias(f"openhour_{w}") for w in radii]
    return transactions.join(found, START).select(
        TX, "revised_on", F.col("revision").cast("int").alias("revision"),
        (F.col("revision") == F.col("newest")).cast("int").alias("is_current"), *opened,
        *[F.col(f"covered_{w}").cast("bigint").alias(f"anchor_window_coverage_{w}") for w in radii])
