"""Two-level counts against plain sequential versions, with tiny blocks.

Small block sizes make transactions, sheets and duplicate groups straddle
block edges, which is where a prefix-sum mistake would show. The logs and
groups below are random rows made up for the test, with null markers,
repeated keys and ties.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.dedup import rank_in_groups
from tidewater.operators.ordering import BYTES_PER_PARTITION, estimated_bytes, sequence_log, shuffle_width
from tidewater.operators.transactions import number_slots


def _random_log(seed: int, n_sheets: int, n_lines: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for s in range(n_sheets):
        for i in range(1, rnd.randint(0, n_lines) + 1):
            marker = f"V{rnd.randint(0, 5)}" if rnd.random() < 0.3 else None
            rows.append((f"sheet_{s:02d}", i, marker, f"x{s}-{i}"))
    rnd.shuffle(rows)
    return rows


def _sequential(rows: list[tuple]) -> dict:
    out, tx, current = {}, 0, None
    for pos, (sheet, line, marker, payload) in enumerate(sorted(rows, key=lambda r: (r[0], r[1]))):
        if marker is not None:
            tx, current = tx + 1, marker
        out[(sheet, line)] = (pos, tx, int(marker is not None), current)
    return out


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("block_size", [1, 2, 3, 7, 1000])
def test_sequence_log_matches_sequential(spark, seed, block_size):
    rows = _random_log(seed, n_sheets=3, n_lines=40)
    df = spark.createDataFrame(rows, "sheet string, line_no bigint, vessel string, payload string")
    got = sequence_log(df, marker="vessel", block_size=block_size).collect()
    expected = _sequential(rows)
    assert len(got) == len(expected)
    for r in got:
        assert (r["row_id"], r["transaction_id"], r["is_first"], r["carried"]) == expected[(r["sheet"], r["line_no"])]


def _sequential_ranks(rows: list[tuple]) -> dict:
    groups = {}
    for key, score, ident in rows:
        groups.setdefault(key, []).append((score, ident))
    out = {}
    for members in groups.values():
        for rank, (score, ident) in enumerate(sorted(members, key=lambda m: (-m[0], m[1])), 1):
            out[ident] = rank
    return out


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("block_size", [1, 2, 5, 1000])
def test_rank_in_groups_matches_sequential(spark, seed, block_size):
    rnd = random.Random(seed)
    keys = ["a", "b", None, "c"]
    # One key holds most rows, as a hot group would.
    rows = [(rnd.choice(keys) if rnd.random() < 0.4 else "hot", rnd.randint(0, 3), i) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, score int, id bigint")
    ranked = rank_in_groups(df, ["k"], "score", "id", block_size).collect()
    assert {r["id"]: r["dup_rank"] for r in ranked} == _sequential_ranks(rows)
    for r in ranked:
        group = [score for key, score, _ in rows if key == r["k"]]
        assert (r["group_size"], r["n_scored"]) == (len(group), sum(s > 0 for s in group))


def test_shuffle_width_follows_the_input():
    assert shuffle_width(45 << 20, 8) == 8
    assert shuffle_width(100 << 40, 200) == (100 << 40) // BYTES_PER_PARTITION
    assert shuffle_width((1 << 63) - 1, 200) == 200


def test_a_task_of_the_block_shuffle_gets_few_megabytes():
    """Half a gigabyte of log, which takes some ten gigabytes in memory."""
    assert shuffle_width(512 << 20, 16) >= 64


def test_size_estimate_adds_up_over_joins(spark, tmp_path):
    spark.range(20000).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    joined = table.join(table.withColumnRenamed("id", "other"), F.col("id") == F.col("other"))
    assert 0 < estimated_bytes(table) <= estimated_bytes(joined) <= 2 * estimated_bytes(table)


@pytest.mark.parametrize("untimed_block", [1, 3, 1000])
def test_transfers_are_numbered_as_in_one_sorted_list(spark, untimed_block):
    """Made-up transfers, most of them in one transaction, with equal and missing times."""
    rnd = random.Random(5)
    zero = dt.datetime(2031, 1, 1)

    def moment():
        return None if rnd.random() < 0.3 else zero + dt.timedelta(hours=12 * rnd.randint(0, 8))

    rows = [(1 if rnd.random() < 0.8 else 2, i, moment(), moment()) for i in range(200)]
    lines = spark.createDataFrame(rows, "transaction_id bigint, row_id bigint, start_dt timestamp_ntz, end_dt timestamp_ntz")
    lines = lines.withColumns({
        "is_sts": F.lit(1), "supplier_raw": F.lit("B"), "startdate_round": F.to_date("start_dt"),
        "starthour_round": F.hour("start_dt"), "enddate_round": F.to_date("end_dt"), "endhour_round": F.hour("end_dt")})
    got = {r["row_id"]: (r["transaction_id"], r["sts_seq"]) for r in number_slots(lines, untimed_block).collect()}
    expected = {}
    for tx in (1, 2):
        own = sorted((r for r in rows if r[0] == tx),
                     key=lambda r: (r[2] is None, r[2] or zero, r[3] is None, r[3] or zero, r[1]))
        expected |= {r[1]: (tx, k) for k, r in enumerate(own, 1)}
    assert got == expected
