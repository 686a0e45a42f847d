"""Transaction stage: clean rows to one deduplicated row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.dedup import best_per_group, rank_in_groups, with_shared_keys
from tidewater.operators.transactions import (TX, attach_ports, first_slots, resolve_ports, slot_columns,
                                              transaction_rollup)
from tidewater.plans.preprocess import clean_rows
from tidewater.sources.stages import StageStore

BASE_COLUMNS = (
    "transaction_id", "vessel_name", "vessel_code", "vessel_type",
    "in_service_commission", "dwt", "gt", "draught",
    "startdate", "starthour", "enddate", "endhour", "duration",
    "port", "port_multi_flag", "port_all_matched", "unmatched_port",
)
SUMMARY_COLUMNS = ("supplier_n", "duration_STS", "end_STS_final", "endhour_STS_final")

# Two transactions with equal values here (nulls equal) describe the same visit.
DUPLICATE_KEY = ("vessel_code", "startdate", "starthour", "enddate", "endhour", "port")


TRANSACTION_COLUMNS = (*BASE_COLUMNS, *slot_columns(), *SUMMARY_COLUMNS)


def summarize_transactions(rows: DataFrame) -> DataFrame:
    """Transactions before duplicate removal, without their single transfers."""
    clean = clean_rows(rows)
    return attach_ports(transaction_rollup(clean), resolve_ports(clean))


def transactions_before_dedup(rows: DataFrame) -> DataFrame:
    """The wide transaction table before duplicate transactions are removed.

    It shows the first nine transfers of each transaction; number, total hours
    and last end cover all of them, and ``number_slots`` lists them all.
    """
    wide = summarize_transactions(rows).join(first_slots(clean_rows(rows)), TX, "left")
    return wide.select(*TRANSACTION_COLUMNS)


def duplicate_candidates(tx: DataFrame) -> DataFrame:
    """Id, transfers and duplicate key of the transactions whose span is known.

    Only these take part in deduplication.
    """
    return (tx.where(F.col("startdate").isNotNull() & F.col("enddate").isNotNull())
            .select(TX, "supplier_n", *DUPLICATE_KEY))


def keep_best(tx: DataFrame) -> DataFrame:
    """Drop every candidate that is not the best of its duplicate group.

    The best has the most transfers, ties going to the lowest id. Winners are
    found by a partial aggregate and matched back on the unique transaction id.
    """
    winners = (best_per_group(duplicate_candidates(tx), DUPLICATE_KEY, "supplier_n", TX)
               .select(F.col("winner_id").alias(TX), F.lit(1).alias("_winner")))
    candidate = F.col("startdate").isNotNull() & F.col("enddate").isNotNull()
    return (tx.join(winners, TX, "left")
            .where(~candidate | F.col("_winner").isNotNull())
            .drop("_winner"))


def likely_duplicates(before: DataFrame, store: StageStore) -> DataFrame:
    """The candidates of the written table ``before`` that share their duplicate key, and perhaps a few others."""
    return with_shared_keys(duplicate_candidates(before), DUPLICATE_KEY, store)


def drop_duplicates(before: DataFrame, alike: DataFrame, store: StageStore) -> DataFrame:
    """What ``keep_best`` keeps of the written table ``before``, given its ``likely_duplicates``.

    Few transactions are dropped. Their ids are written, so that Spark sends
    them to every task and leaves the wide table where it is.
    """
    winners = best_per_group(alike, DUPLICATE_KEY, "supplier_n", TX).select(F.col("winner_id").alias(TX))
    dropped = store.put("dropped", alike.select(TX).join(winners, TX, "left_anti"))
    return before.join(dropped, TX, "left_anti")


def build_transactions(rows: DataFrame) -> DataFrame:
    """One row per surviving transaction: 17 base, 54 slot and 4 summary columns."""
    return keep_best(transactions_before_dedup(rows))


def rank_duplicate_transactions(candidates: DataFrame) -> DataFrame:
    """Every candidate with its rank in its duplicate group and the group size."""
    ranked = rank_in_groups(candidates, DUPLICATE_KEY, "supplier_n", TX)
    return ranked.select(TX, "dup_rank", "group_size")


def classify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Members of groups of two or more: 'real' if two or more carry transfers, else 'shell'."""
    ranked = rank_in_groups(candidates, DUPLICATE_KEY, "supplier_n", TX)
    return ranked.where(F.col("group_size") >= 2).select(
        TX,
        F.when(F.col("n_scored") >= 2, "real").otherwise("shell").alias("dup_class"),
        (F.col("dup_rank") == 1).cast("int").alias("kept"),
    )


def compare_transactions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Transactions that ``new`` adds, removes or changes against ``old``, both without duplicates.

    Ids differ between versions of a log, so a transaction is known by its
    duplicate key (nulls equal); those without a known span are left out. It has
    changed if number or total hours of its transfers differ. Both versions
    are grouped by that key together, which takes one shuffle and no join.
    """
    figures = ("supplier_n", "duration_STS")
    versions = [tx.where("startdate is not null and enddate is not null")
                .select(*DUPLICATE_KEY, F.lit(name).alias("version"), *figures)
                for name, tx in (("old", old), ("new", new))]
    both = versions[0].union(versions[1]).groupBy(*DUPLICATE_KEY).agg(*[
        F.max(F.when(F.col("version") == name, F.col(c))).alias(f"{name}_{c}") for c in figures for name in ("old", "new")])
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in figures]
    status = (F.when(F.col("old_supplier_n").isNull(), "added").when(F.col("new_supplier_n").isNull(), "removed")
              .otherwise("changed"))
    return both.where(~(same[0] & same[1])).select(
        *DUPLICATE_KEY, status.alias("status"), *[f"{name}_{c}" for c in figures for name in ("old", "new")])
