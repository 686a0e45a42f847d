"""Transaction aggregates over clean rows: span, attributes, ports and transfer slots.

Everything that can be computed as a partial aggregate is computed in one
``groupBy(transaction_id)``, totals over all transfers included. The wide
table takes the first nine transfers of a transaction, which each task picks
before the shuffle; all of them are rows of the long table of ``number_slots``.
No task or row gathers the transfers of a transaction, and location lists are
reduced to distinct values first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import elapsed_whole_hours

TX = "transaction_id"
ATTRIBUTE_COLUMNS = ("vessel_raw", "vessel_name", "vessel_code", "vessel_type",
                     "in_service_commission", "dwt", "gt", "draught")
SLOT_FIELDS = ("supplier", "start_STS", "starthour_STS", "end_STS", "endhour_STS", "duration_STS")
LIST_SEPARATOR = "; "
# Slots of the wide transaction table, which audits list too.
N_SLOTS = 9
# Transfers without any time that are numbered together, at most.
UNTIMED_BLOCK = 1 << 16


def first_known(col: str, order: str = "row_id") -> Column:
    """The value on the row with the smallest ``order`` where the value is non-null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order))).alias(col)


def slot_struct() -> Column:
    """One transfer line as a slot; the leading fields give its order.

    Slots order by unrounded start, then end, then row id, nulls last.
    """
    return F.struct(
        F.col("start_dt").isNull().alias("_s_null"), F.col("start_dt").alias("_s"),
        F.col("end_dt").isNull().alias("_e_null"), F.col("end_dt").alias("_e"),
        F.col("row_id").alias("row_id"),
        F.col("supplier_raw").alias("supplier"),
        F.col("startdate_round").alias("start_STS"),
        F.col("starthour_round").alias("starthour_STS"),
        F.col("enddate_round").alias("end_STS"),
        F.col("endhour_round").alias("endhour_STS"),
        elapsed_whole_hours(F.col("start_dt"), F.col("end_dt")).alias("duration_STS"),
    )


def transfers(clean: DataFrame) -> DataFrame:
    """The transfer lines as (transaction_id, slot)."""
    return clean.where(F.col("is_sts") == 1).select(TX, slot_struct().alias("slot"))


def transaction_rollup(clean: DataFrame) -> DataFrame:
    """One row per transaction with clean rows: span, first attributes, first
    matched port, number, total hours and last end of its transfers.

    ``duration_STS`` adds up the rounded hours of the transfers; it and the
    end of the last one are null without transfers.
    """
    sts = F.col("is_sts") == 1
    hours = elapsed_whole_hours(F.col("start_dt"), F.col("end_dt"))
    agg = clean.groupBy(TX).agg(
        F.min("start_dt").alias("_start_raw"),
        F.max("end_dt").alias("_end_raw"),
        F.min("start_dt_round").alias("_start_round"),
        F.max("end_dt_round").alias("_end_round"),
        *[first_known(c) for c in ATTRIBUTE_COLUMNS],
        F.min_by("port_matched", F.when((F.col("is_anchorage") == 1) & F.col("port_matched").isNotNull(),
                                        F.col("row_id"))).alias("port"),
        F.count_if(sts).alias("supplier_n"),
        F.sum(F.when(sts, F.coalesce(hours, F.lit(0)))).alias("duration_STS"),
        F.max(F.when(sts, slot_struct())).alias("_last"),
    )
    return agg.select(
        TX, *ATTRIBUTE_COLUMNS, "port",
        F.to_date("_start_round").alias("startdate"),
        F.hour("_start_round").alias("starthour"),
        F.to_date("_end_round").alias("enddate"),
        F.hour("_end_round").alias("endhour"),
        elapsed_whole_hours(F.col("_start_raw"), F.col("_end_raw")).alias("duration"),
        F.col("supplier_n").cast("bigint").alias("supplier_n"),
        F.col("duration_STS").cast("bigint").alias("duration_STS"),
        F.col("_last.end_STS").alias("end_STS_final"),
        F.col("_last.endhour_STS").alias("endhour_STS_final"),
    )


def number_slots(clean: DataFrame, untimed_block: int = UNTIMED_BLOCK) -> DataFrame:
    """Every transfer line with ``sts_seq``, its number in its transaction from 1.

    Transfers are counted per day first, then inside each day, so that a
    transaction with very many is spread over tasks. Those without a start
    follow by the day of their end, those without any time in blocks of lines.
    """
    timed = F.when(~F.col("slot._s_null"), 0).when(~F.col("slot._e_null"), 1).otherwise(2)
    part = [TX, "_timed", "_day", "_block"]
    lines = transfers(clean).withColumns({
        "_timed": timed,
        "_day": F.coalesce(F.to_date("slot._s"), F.to_date("slot._e"), F.lit("1970-01-01").cast("date")),
        "_block": F.when(timed == 2, F.floor(F.col("slot.row_id") / F.lit(untimed_block))).otherwise(0)})
    before = Window.partitionBy(TX).orderBy(*part[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (lines.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
               .select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")))
    inside = Window.partitionBy(*part).orderBy("slot")
    return (lines.withColumn("_place", F.row_number().over(inside)).join(offsets, part)
            .select(TX, (F.col("_earlier") + F.col("_place")).cast("int").alias("sts_seq"), "slot.row_id",
                    *[f"slot.{f}" for f in SLOT_FIELDS]))


def first_slots(clean: DataFrame) -> DataFrame:
    """The first nine transfers of each transaction side by side, in columns numbered from 1.

    Spark applies the limit on the row number before the shuffle as well, so a
    task sends at most nine transfers per transaction. Those nine are gathered
    once and then laid out, which is faster than an aggregate for every column.
    """
    in_order = Window.partitionBy(TX).orderBy("slot")
    first = transfers(clean).withColumn("_seq", F.row_number().over(in_order)).where(F.col("_seq") <= N_SLOTS)
    slots = first.groupBy(TX).agg(F.sort_array(F.collect_list(
        F.struct("_seq", *[F.col(f"slot.{f}").alias(f) for f in SLOT_FIELDS]))).alias("_slots"))
    return slots.select(TX, *[F.get("_slots", k - 1)[f].alias(f"{f}{k}") for k in range(1, N_SLOTS + 1) for f in SLOT_FIELDS])


def resolve_ports(clean: DataFrame) -> DataFrame:
    """Per transaction with anchorage lines: chosen port and location lists.

    ``port`` is the first matched port in row order; ``port_all_matched`` and
    ``unmatched_port`` list distinct values in first-seen order. The lines are
    first reduced to (transaction, kind, value) with its first row id, so a
    transaction's list holds distinct values only.
    """
    anch = clean.where((F.col("is_anchorage") == 1)
                       & (F.col("port_matched").isNotNull() | F.col("port_raw").isNotNull()))
    located = anch.select(
        TX, "row_id",
        F.col("port_matched").isNull().cast("int").alias("_kind"),
        F.coalesce("port_matched", "port_raw").alias("_value"),
    )
    firsts = located.groupBy(TX, "_kind", "_value").agg(F.min("row_id").alias("_first"))
    lists = firsts.groupBy(TX).agg(
        F.sort_array(F.collect_list(F.struct("_kind", "_first", "_value"))).alias("_seen"))

    def values(kind: int) -> Column:
        return F.transform(F.filter("_seen", lambda x: x["_kind"] == kind), lambda x: x["_value"])

    matched, unmatched = values(0), values(1)
    return lists.select(
        TX,
        F.get(matched, 0).alias("port"),
        (F.size(matched) >= 2).cast("int").alias("port_multi_flag"),
        F.nullif(F.array_join(matched, LIST_SEPARATOR), F.lit("")).alias("port_all_matched"),
        F.nullif(F.array_join(unmatched, LIST_SEPARATOR), F.lit("")).alias("unmatched_port"),
    )


def attach_ports(tx: DataFrame, ports: DataFrame) -> DataFrame:
    """Left join of the location lists; transactions without anchorage lines get flag 0.

    ``tx`` has the port already, so Spark leaves the join out where nobody asks for the lists.
    """
    return (tx.join(ports.drop("port"), TX, "left")
            .withColumn("port_multi_flag", F.coalesce("port_multi_flag", F.lit(0)).cast("int")))


def slot_columns() -> list[str]:
    return [f"{f}{k}" for k in range(1, N_SLOTS + 1) for f in SLOT_FIELDS]


def supplier_columns() -> list[str]:
    return [f"supplier{k}" for k in range(1, N_SLOTS + 1)]
