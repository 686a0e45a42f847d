"""Stretches of hours for which transactions needed an hourly series and it had no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import hour_timestamp
from tidewater.sources.stages import StageStore

GAP_COLUMNS = ("source", "port", "gap_start", "gap_end", "n_hours", "n_transactions", "n_unmatched")


def series_gaps(probes: DataFrame, series: DataFrame, radius: int, store: StageStore) -> DataFrame:
    """The longest runs of hours that are needed but missing, per source and port.

    ``probes`` has one row per transaction (port, probe_idx); each needs the
    hours within ``radius`` of its probe. ``series`` lists the hours that exist
    (source, port, hour_idx); a source without any hour is judged too if its
    name occurs with null port and hour. An hour that no transaction needs
    ends a run. ``n_transactions`` counts those that need an hour of the gap,
    ``n_unmatched`` those of them for which all hours are missing.

    Transactions with the same port and hour are counted together first, so
    the work is bounded by ports and hours, not by transactions.
    """
    starts = probes.where("port is not null and probe_idx is not null").groupBy("port", "probe_idx").agg(
        F.count(F.lit(1)).alias("n"))
    sources = series.select("source").distinct()
    needed = starts.withColumn("hour_idx", F.explode(F.sequence(F.col("probe_idx") - radius,
                                                               F.col("probe_idx") + radius)))
    # There are only a few sources; each needs every hour.
    needed = needed.join(F.broadcast(sources.groupBy().agg(F.collect_set("source").alias("sources"))))
    needed = needed.select("*", F.explode("sources").alias("source")).drop("sources")
    missing = store.put("missing_hours", needed.join(series, ["source", "port", "hour_idx"], "left_anti"))

    # Hours of one run differ from their position among the missing hours by the same number.
    in_order = Window.partitionBy("source", "port").orderBy("hour_idx")
    runs = (missing.select("source", "port", "hour_idx").distinct()
            .withColumn("run", F.col("hour_idx") - F.row_number().over(in_order)))
    touched = (missing.join(runs, ["source", "port", "hour_idx"]).groupBy("source", "port", "run", "probe_idx")
               .agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("hours"),
                    F.min("hour_idx").alias("first"), F.max("hour_idx").alias("last")))
    gaps = touched.groupBy("source", "port", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_transactions"),
        F.sum(F.when(F.col("hours") == 2 * radius + 1, F.col("n")).otherwise(0)).alias("n_unmatched"))
    return gaps.select("source", "port", hour_timestamp(F.col("first")).alias("gap_start"),
                       hour_timestamp(F.col("last")).alias("gap_end"),
                       (F.col("last") - F.col("first") + 1).alias("n_hours"), "n_transactions", "n_unmatched")
