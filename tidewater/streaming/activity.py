"""Distinct vessels, suppliers and locations of any span of days or sheets, from stored sketches.

Every sheet is read once. Its summary holds, for each day on which its lines start,
sketches of the distinct values. Sketches merge, so counts over any days or sheets need
the summaries only. Repeated lines change nothing in a sketch, and a line that is
entered late counts on its own day.

The summaries lie in a ``BatchStore``, one batch for the sheets that arrive together. New
sheets sort after all earlier ones, so lines before the first vessel cell of a batch
belong to the vessel with which the batch before it ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.measures import extract_supplier, recode_operation
from tidewater.functions.times import parse_timestamp, round_to_hour
from tidewater.functions.vessels import add_vessel
from tidewater.operators.ordering import sequence_log
from tidewater.sources.log_sheets import data_lines
from tidewater.streaming.batches import BatchStore

SPANS = (1, 7, 30)
COUNTED = {"n_vessel_codes": "vessel_code", "n_suppliers": "supplier_raw", "n_locations": "location_details"}
# Sketches of 2 ** 14 registers are off by 0.8 percent on average.
_LOG_REGISTERS = 14


def add_sheets(store: BatchStore, log: DataFrame) -> int | None:
    """Summarise the sheets of ``log`` that sort after those in the store; return their batch.

    Returns None if there are none. Lines without a readable start are left out.
    """
    last = store.last()
    lines = data_lines(log)
    if last:
        lines = lines.where(F.col("sheet") > last["sheet"])
    newest = lines.agg(F.max("sheet")).first()[0]
    if newest is None:
        return None
    batch = last["batch"] + 1 if last else 0

    def vessel(df: DataFrame, text: str, name: str) -> DataFrame:
        parsed = add_vessel(df, text, name)
        return parsed.withColumn(name, F.when(F.col(text).isNotNull(), F.struct(F.col(f"{name}.vessel_code").alias("code"))))

    # The code is null both where a vessel has none and before the first vessel cell;
    # only then the vessel of the batch before goes on.
    numbered = sequence_log(lines, marker="vessel_raw", carry=vessel)
    open_code = F.lit(last["vessel_code"] if last else None).cast("string")
    code = F.when(F.col("carried").isNull(), open_code).otherwise(F.col("carried.code"))
    rows = numbered.select("sheet", "row_id", F.to_date(round_to_hour(parse_timestamp(F.col("start_raw")))).alias("day"),
                           code.alias("vessel_code"), "location_details", extract_supplier(
                               F.col("location_details"), recode_operation(F.col("operation"))).alias("supplier_raw"))
    # Lines of all days count here, as the last of them may lack a start.
    summaries = store.write("summaries", batch, rows.groupBy("sheet", "day").agg(
        F.max(F.struct("row_id", "vessel_code")).alias("end"),
        *[F.hll_sketch_agg(column, F.lit(_LOG_REGISTERS)).alias(name) for name, column in COUNTED.items()]))
    end = summaries.where(F.col("sheet") == newest).agg(F.max("end")).first()[0]
    store.commit(batch, {"sheet": newest, "vessel_code": end["vessel_code"]}, "sheet string, vessel_code string")
    return batch


def summaries_of(store: BatchStore) -> DataFrame:
    """One row per sheet and day with a sketch for each counter."""
    last = store.last()
    if last is None:
        raise ValueError("no sheets have been summarised yet")
    return store.history("summaries", last["batch"]).where("day is not null").drop("end")


def distinct_counts(summaries: DataFrame, *by: str) -> DataFrame:
    """Distinct vessels, suppliers and locations over ``summaries``, whichever days or sheets they cover."""
    return summaries.groupBy(*by).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(name)).cast("bigint").alias(name) for name in COUNTED])


def rolling_counts(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Per day with any line and span: distinct values on that day and the ``span_days - 1`` before it."""
    days = summaries.groupBy("day").agg(*[F.hll_union_agg(name).alias(name) for name in COUNTED])
    # A day counts for itself and for the days after it, up to the end of each span.
    ahead = F.explode(F.array(*[F.struct(F.lit(span).alias("span_days"), F.lit(later).alias("later"))
                                for span in spans for later in range(span)])).alias("to")
    covered = days.select(ahead, F.col("day").alias("own"), *COUNTED).select(
        F.expr("date_add(own, to.later)").alias("day"), "to.span_days", *COUNTED)
    return distinct_counts(covered.join(days.select("day"), "day", "left_semi"), "day", "span_days")
