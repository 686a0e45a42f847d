"""Data-quality checks: reconciliations and profiles of the final table.

A failed check is reported as a row, never raised: the export goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.transactions import N_SLOTS, TX, number_slots
from tidewater.operators.windows import DEFAULT_RADII


def _verdict(ok: Column) -> Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct column names into one row.

    The frames are stacked (each fills only its own columns) and folded by
    one more aggregate, so no join is needed.
    """
    stacked = one_row[0]
    for df in one_row[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    cols = [c for df in one_row for c in df.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def transaction_counts(rows: DataFrame, tx: DataFrame) -> DataFrame:
    """Raw against final transactions, duplicate and clean rows."""
    r = rows.agg(F.count_distinct(TX).alias("raw_transactions"),
                 F.count_if(F.col("is_duplicate") == 1).alias("duplicate_rows"),
                 F.count_if(F.col("is_duplicate") == 0).alias("clean_rows"))
    f = tx.agg(F.count(F.lit(1)).alias("final_transactions"))
    return side_by_side(r, f).select(
        F.col("raw_transactions").cast("bigint"), F.col("final_transactions").cast("bigint"),
        (F.col("raw_transactions") - F.col("final_transactions")).cast("bigint").alias("lost_transactions"),
        F.col("duplicate_rows").cast("bigint"), F.col("clean_rows").cast("bigint"))


def sts_conservation(rows: DataFrame, tx: DataFrame) -> DataFrame:
    """Clean transfer lines must equal the slots of the final table."""
    r = rows.agg(F.count_if((F.col("is_duplicate") == 0) & (F.col("is_sts") == 1))
                 .cast("bigint").alias("clean_sts_rows"))
    f = tx.agg(F.coalesce(F.sum("supplier_n"), F.lit(0)).cast("bigint").alias("final_slots"))
    return side_by_side(r, f).withColumn(
        "status", _verdict(F.col("clean_sts_rows") == F.col("final_slots")))


def supplier_count_mismatches(rows: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions whose clean transfer-line count differs from ``supplier_n``."""
    raw = (rows.where((F.col("is_duplicate") == 0) & (F.col("is_sts") == 1))
           .groupBy(TX).agg(F.count(F.lit(1)).cast("bigint").alias("raw_sts_count")))
    return (raw.join(tx.select(TX, F.col("supplier_n").alias("final_supplier_n")), TX, "inner")
            .where(F.col("raw_sts_count") != F.col("final_supplier_n"))
            .select(TX, "raw_sts_count", F.col("final_supplier_n").cast("bigint")))


def duration_total_mismatches(tx: DataFrame) -> DataFrame:
    """Total transfer hours that differ from the hours of the first nine slots by more than 0.01."""
    slot_sum = sum(F.coalesce(F.col(f"duration_STS{k}"), F.lit(0)) for k in range(1, N_SLOTS + 1))
    return (tx.withColumn("slot_sum", slot_sum.cast("bigint"))
            .where(F.col("duration_STS").isNotNull()
                   & (F.abs(F.col("duration_STS") - F.col("slot_sum")) > 0.01))
            .select(TX, "duration_STS", "slot_sum"))


def last_sts_mismatches(rows: DataFrame, tx: DataFrame) -> DataFrame:
    """Final transfer end that differs from the end of slot ``supplier_n`` (nulls equal)."""
    slots = number_slots(rows.where(F.col("is_duplicate") == 0)).select(
        TX, F.col("sts_seq").cast("bigint").alias("supplier_n"),
        F.col("end_STS").alias("expected_end_STS_final"), F.col("endhour_STS").alias("expected_endhour_STS_final"))
    out = tx.where(F.col("supplier_n") > 0).join(slots, [TX, "supplier_n"], "left").select(
        TX, "supplier_n", "expected_end_STS_final", F.col("end_STS_final").alias("actual_end_STS_final"),
        "expected_endhour_STS_final", F.col("endhour_STS_final").alias("actual_endhour_STS_final"))
    same = (F.col("expected_end_STS_final").eqNullSafe(F.col("actual_end_STS_final"))
            & F.col("expected_endhour_STS_final").eqNullSafe(F.col("actual_endhour_STS_final")))
    return out.where(~same)


def port_coverage(tx: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Port coverage and whether only dictionary anchorages occur."""
    counts = tx.agg(
        F.count_if(F.col("port").isNotNull()).cast("bigint").alias("with_port"),
        F.count_if(F.col("port").isNull()).cast("bigint").alias("without_port"),
        F.count_if(F.col("port_multi_flag") == 1).cast("bigint").alias("multi_port"),
        F.count(F.lit(1)).alias("_n"))
    seen = tx.where(F.col("port").isNotNull()).select("port").distinct()
    unexpected = seen.join(dictionary.select("port").distinct(), "port", "left_anti")
    n_unexpected = unexpected.agg(F.count(F.lit(1)).cast("bigint").alias("n_unexpected"))
    return side_by_side(counts, n_unexpected).select(
        "with_port", "without_port", "multi_port",
        F.when(F.col("_n") > 0, F.col("with_port") / F.col("_n")).alias("match_rate"),
        "n_unexpected", _verdict(F.col("n_unexpected") == 0).alias("status"))


def _mean_when(flag: str, cond: Column | None = None) -> Column:
    v = F.col(flag).cast("double")
    return F.avg(v if cond is None else F.when(cond, v))


def anchor_matching(final: DataFrame, radii: Sequence[int] = DEFAULT_RADII) -> DataFrame:
    aggs = [_mean_when("anchor_match_flag").alias("match_rate"),
            _mean_when("anchor_match_flag", F.col("port").isNotNull()).alias("match_rate_with_port")]
    for w in radii:
        c = F.col(f"openhour_{w}").cast("double")
        aggs += [F.min(c).alias(f"min_{w}"), F.max(c).alias(f"max_{w}"), F.avg(c).alias(f"mean_{w}")]
    return final.agg(*aggs)


def weather_matching(final: DataFrame, radii: Sequence[int] = DEFAULT_RADII) -> DataFrame:
    aggs = [_mean_when("weather_match_flag").alias("match_rate"),
            _mean_when("weather_match_flag", F.col("port").isNotNull()).alias("match_rate_with_port")]
    for w in radii:
        c = F.col(f"openhourf_{w}_v1").cast("double")
        v2 = F.col(f"openhourf_{w}_v2").cast("decimal(30,10)")
        aggs += [F.min(c).alias(f"min_{w}_v1"), F.max(c).alias(f"max_{w}_v1"),
                 F.avg(c).alias(f"mean_{w}_v1"), F.avg(v2).cast("double").alias(f"mean_{w}_v2")]
    return final.agg(*aggs)


def window_coverage(final: DataFrame, radii: Sequence[int] = DEFAULT_RADII) -> DataFrame:
    """Full, partial, none and missing coverage counts per source and radius."""
    pieces = []
    for source, prefix in (("anchor", "anchor_window_coverage"), ("weather", "weather_window_coverage")):
        for w in radii:
            c = F.col(f"{prefix}_{w}")
            full = 2 * w + 1
            pieces += [F.lit(source), F.lit(w),
                       F.count_if(c == full), F.count_if((c > 0) & (c < full)),
                       F.count_if(c == 0), F.count_if(c.isNull())]
    n = len(pieces) // 6
    aggs = []
    for i in range(n):
        src, rad, full_c, part_c, none_c, miss_c = pieces[6 * i:6 * i + 6]
        aggs.append(F.struct(src.alias("source"), rad.alias("radius"),
                             full_c.cast("bigint").alias("full"), part_c.cast("bigint").alias("partial"),
                             none_c.cast("bigint").alias("none"), miss_c.cast("bigint").alias("missing")))
    return final.agg(F.array(*aggs).alias("_c")).select(F.inline("_c"))


def summarize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min and max of each column, one row per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("variable"), F.count(v).cast("bigint").alias("n"),
                             F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                             F.min(v).alias("min"), F.max(v).alias("max")))
    return df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
