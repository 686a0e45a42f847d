"""Vessel codes and details against plain loops, on made-up transactions."""

import random

import pytest

from tidewater.operators.completion import fill_from_nearest, find_codes

SCHEMA = "transaction_id bigint, vessel_code string, vessel_text string, vessel_type string, dwt double"


def test_codes_in_texts(spark):
    rows = [(1, "123", "A (123)"), (2, "0123", "B"), (3, None, "C (123) - Tanker"), (4, None, "D 1234"),
            (5, None, "E 123/0123"), (6, None, "F 123 123"), (7, None, None), (8, None, "x0123y"), (9, None, "٣123")]
    tx = spark.createDataFrame(rows, "transaction_id bigint, vessel_code string, vessel_text string")
    got = {r["transaction_id"]: (r["vessel_code"], r["code_source"]) for r in find_codes(tx).collect()}
    assert got == {1: ("123", "own"), 2: ("0123", "own"), 3: ("123", "text"), 4: (None, "none"), 5: (None, "none"),
                   6: ("123", "text"), 7: (None, "none"), 8: ("0123", "text"), 9: ("123", "text")}


@pytest.mark.parametrize("block_ids", [1, 7, 1 << 16])
def test_details_equal_a_loop(spark, block_ids):
    rnd = random.Random(block_ids)
    rows = [(i, rnd.choice(["1", "1", "2", None]), None, rnd.choice([None, None, None, "Tanker", "Bulk"]),
             rnd.choice([None, None, float(i)])) for i in rnd.sample(range(200), 90)]
    expected = []
    for i, code, _, *own in rows:
        new = list(own)
        for k, value in enumerate(own):
            others = [(r[0] > i, abs(r[0] - i), r[3 + k]) for r in rows if code and r[1] == code and r[3 + k] is not None]
            if value is None and others:
                new[k] = min(others)[2]
        expected.append((i, code, *new, sum(a is None and b is not None for a, b in zip(own, new))))
    table = spark.createDataFrame(rows, SCHEMA).drop("vessel_text")
    got = fill_from_nearest(table, "vessel_code", "transaction_id", ["vessel_type", "dwt"], block_ids)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert fill_from_nearest(table.limit(0), "vessel_code", "transaction_id", ["dwt"]).isEmpty()
