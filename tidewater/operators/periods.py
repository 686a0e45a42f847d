"""Continuous periods from overlapping spans of time, however many spans one key has.

Spans are first reduced to the moments at which some begin or end, so a key has
at most as many rows as its log has moments. How many spans run at a moment is a
running total over all earlier moments. It is computed in two levels, days and the
moments inside each day, so that no task holds all moments of a busy key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, key: str, start: str, end: str, member: str) -> DataFrame:
    """One row per key and period: spans that overlap or touch, directly or through others.

    Returns ``key``, ``period_start``, ``period_end``, ``n_spans``,
    ``n_members`` (distinct values of ``member``) and ``max_parallel`` (most
    spans running at one moment; a span no longer runs at its end). Spans
    without a key, without a start or end, or that don't end after their start
    are left out.
    """
    spans = spans.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    edges = spans.select(key, F.inline(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col(end).alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))))
    moments = (edges.groupBy(key, "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
               .withColumn("change", F.col("begun") - F.col("ended")))
    moments = _running(moments, key, "change", F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b, "running")
    # A period opens where spans begin and none ran just before.
    opens = F.when(F.col("running") == F.col("change"), F.col("at"))
    moments = _running(moments.withColumn("opens", opens), key, "opens", F.max, F.greatest, "period_start")

    periods = moments.groupBy(key, "period_start").agg(
        F.max("at").alias("period_end"), F.sum("begun").cast("bigint").alias("n_spans"),
        F.max("running").cast("bigint").alias("max_parallel"))
    places = moments.where("begun > 0").select(key, F.col("at").alias(start), "period_start")
    members = (spans.join(places, [key, start]).groupBy(key, "period_start")
               .agg(F.count_distinct(member).cast("bigint").alias("n_members")))
    return periods.join(members, [key, "period_start"]).select(
        key, "period_start", "period_end", "n_spans", "n_members", "max_parallel")


def _running(moments: DataFrame, key: str, value: str, total: Callable[[str], Column],
             merge: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Add ``name``: the ``total`` of ``value`` over the key's moments up to this one."""
    dated = moments.withColumn("day", F.to_date("at"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy(key, "day").agg(total(value).alias("in_day"))
            .select(key, "day", total("in_day").over(before).alias("earlier")))
    inside = Window.partitionBy(key, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dated.withColumn("so_far", total(value).over(inside)).join(days, [key, "day"])
            .withColumn(name, merge(F.col("earlier"), F.col("so_far"))).drop("day", "earlier", "so_far"))


def running_sums(moments: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add ``<value>_by``, the sum of each value over the key's moments up to and with ``at``.

    ``moments`` has one row per key and ``at``. Days are summed first, as above.
    """
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = moments.withColumn("day", F.to_date("at"))
    days = (dated.groupBy(key, "day").agg(*[F.sum(v).alias(v) for v in values])
            .select(key, "day", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_earlier") for v in values]))
    return dated.join(days, [key, "day"]).select(
        *moments.columns, *[(F.col(f"{v}_earlier") + F.sum(v).over(inside)).alias(f"{v}_by") for v in values])
