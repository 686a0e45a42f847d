"""Vessels at anchor: how long they waited for a transfer, and who was held by closures.

Which hours, spells or other vessels fall into a span of time is never found by
comparing spans with each other. Everything that begins or ends at an anchorage
is counted per moment, the counts are summed up over time, and a span looks up
the sums at its two ends. Work grows with the lines and the hours, whatever the
length of a span and however busy an anchorage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import hour_timestamp
from tidewater.operators.periods import running_sums
from tidewater.operators.transactions import TX
from tidewater.sources.stages import StageStore


def _per_moment(parts: list[tuple[DataFrame, str, dict]], values: list[str]) -> DataFrame:
    """One row per port and moment from tables of (port, moment column, counts to add there)."""
    found = None
    for table, at, counts in parts:
        part = table.select("port", F.col(at).alias("at"),
                            *[F.expr(counts.get(v, "0")).cast("bigint").alias(v) for v in values])
        found = part if found is None else found.union(part)
    return found.where("port is not null and at is not null").groupBy("port", "at").agg(
        *[F.sum(v).alias(v) for v in values])


def anchorage_waits(clean: DataFrame, tx: DataFrame, hours: DataFrame, store: StageStore) -> DataFrame:
    """The wait of each transaction from its arrival at its port to its first transfer.

    ``tx`` has (transaction_id, port), ``hours`` the reported hours (port,
    hour_idx, is_open). Transactions without an arrival or a transfer, or whose
    first transfer lies before the arrival, are left out. ``hours_reported`` and
    ``hours_closed`` count the full hours of the wait, ``n_waiting`` the other
    vessels that waited at the moment of arrival.
    """
    arrivals = (clean.where("is_anchorage = 1").groupBy(TX, F.col("port_matched").alias("port"))
                .agg(F.min("start_dt").alias("arrived")))
    transfers = clean.where("is_sts = 1").groupBy(TX).agg(F.min("start_dt").alias("first_transfer"))
    waits = store.put("waits", tx.select(TX, "port").join(arrivals, [TX, "port"]).join(transfers, TX)
                      .where("arrived <= first_transfer"))

    known = hours.withColumn("hour", hour_timestamp(F.col("hour_idx")))
    values = ["waiting", "came", "at_once", "reported", "closed"]
    moments = _per_moment([
        (waits, "arrived", {"waiting": "1", "came": "1", "at_once": "int(arrived = first_transfer)"}),
        (waits, "first_transfer", {"waiting": "-1"}),
        (known, "hour", {"reported": "1", "closed": "1 - is_open"})], values)
    sums = store.put("moments", running_sums(moments, "port", ["waiting", "reported", "closed"]))
    # An hour counts from the moment it begins: those before an end of the wait leave out that moment's own.
    before = {c: F.col(f"{c}_by") - F.col(c) for c in ("reported", "closed")}
    # Vessels that come at the same moment don't wait yet; one served at once has left the sum already.
    waiting = F.col("waiting_by") - F.col("came") + F.col("at_once")
    start = sums.select("port", F.col("at").alias("arrived"), waiting.alias("n_waiting"),
                        *[c.alias(f"{n}_start") for n, c in before.items()])
    end = sums.select("port", F.col("at").alias("first_transfer"), *[c.alias(f"{n}_end") for n, c in before.items()])
    return waits.join(start, ["port", "arrived"]).join(end, ["port", "first_transfer"]).select(
        TX, "port", "arrived", "first_transfer",
        (F.expr("timestampdiff(SECOND, arrived, first_transfer)") / 3600.0).cast("double").alias("wait_hours"),
        (F.col("reported_end") - F.col("reported_start")).alias("hours_reported"),
        (F.col("closed_end") - F.col("closed_start")).alias("hours_closed"), "n_waiting")


def closure_spells(clean: DataFrame, tx: DataFrame, hours: DataFrame, store: StageStore) -> DataFrame:
    """Longest runs of closed hours per port, with vessels held and transfers started in them.

    Inputs are as in ``anchorage_waits``. An hour without a report ends a
    spell. ``n_held`` counts the transactions with an anchorage line at the port
    that overlaps the spell, ``n_transfers`` the transfers that transactions of
    the port began during it.
    """
    in_order = Window.partitionBy("port").orderBy("hour_idx")
    runs = (hours.where("is_open = 0").withColumn("run", F.col("hour_idx") - F.row_number().over(in_order))
            .groupBy("port", "run").agg(F.min("hour_idx").alias("first"), F.max("hour_idx").alias("last")))
    spells = store.put("spells", runs.select(
        "port", F.row_number().over(Window.partitionBy("port").orderBy("first")).alias("spell"),
        hour_timestamp(F.col("first")).alias("closed_from"), hour_timestamp(F.col("last") + 1).alias("closed_until"),
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("n_hours")))

    kept = clean.join(tx.select(TX, "port"), TX)
    held = kept.where("is_anchorage = 1 and start_dt is not null and end_dt is not null").select(
        TX, F.col("port_matched").alias("port"), "start_dt", "end_dt")
    begun = kept.where("is_sts = 1").select("port", "start_dt")
    moments = _per_moment([(spells, "closed_from", {"begun": "1"}), (spells, "closed_until", {"ended": "1"}),
                           (held, "start_dt", {}), (held, "end_dt", {}), (begun, "start_dt", {})], ["begun", "ended"])
    sums = store.put("moments", running_sums(moments, "port", ["begun", "ended"]))

    # A span meets the spells from the first that ends after its start to the last that begins before its end.
    start = sums.select("port", F.col("at").alias("start_dt"), (F.col("ended_by") + 1).alias("low"), "begun_by")
    end = sums.select("port", F.col("at").alias("end_dt"), (F.col("begun_by") - F.col("begun")).alias("high"))
    met = held.join(start.drop("begun_by"), ["port", "start_dt"]).join(end, ["port", "end_dt"]).where("low <= high")
    n_held = (met.select(TX, "port", F.explode(F.sequence("low", "high")).alias("spell")).distinct()
              .groupBy("port", "spell").agg(F.count(F.lit(1)).alias("n_held")))
    n_transfers = (begun.join(start, ["port", "start_dt"]).where("low = begun_by")
                   .groupBy("port", F.col("low").alias("spell")).agg(F.count(F.lit(1)).alias("n_transfers")))
    return (spells.join(n_held, ["port", "spell"], "left").join(n_transfers, ["port", "spell"], "left")
            .select("port", "closed_from", "closed_until", "n_hours",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_held", "n_transfers")]))
