"""Waits and closure spells against plain loops, on made-up rows with ties, gaps and missing times."""

import datetime as dt
import random

import pytest

from tidewater.operators.stays import anchorage_waits, closure_spells
from tidewater.sources.stages import StageStore

ZERO = dt.datetime(1970, 1, 3)
HOUR = dt.timedelta(hours=1)


def frames(spark, seed):
    """Lines, ports and reported hours over four days; times fall on half hours, so many are equal."""
    rnd = random.Random(seed)

    def moment():
        return None if rnd.random() < 0.1 else ZERO + rnd.randint(0, 180) * HOUR / 2

    ports = {t: rnd.choice(["A", "A", "B", None]) for t in range(30)}
    lines = []
    for _ in range(160):
        anchored = rnd.random() < 0.6
        lines.append((rnd.randrange(30), int(anchored), int(not anchored),
                      rnd.choice(["A", "B"]) if anchored else None, moment(), moment()))
    hours = [(p, 48 + h, int(rnd.random() < 0.4)) for p in "AB" for h in range(96) if rnd.random() < 0.8]
    clean = spark.createDataFrame(lines, "transaction_id bigint, is_anchorage int, is_sts int, port_matched string, "
                                         "start_dt timestamp_ntz, end_dt timestamp_ntz")
    return (lines, ports, hours, clean, spark.createDataFrame(list(ports.items()), "transaction_id bigint, port string"),
            spark.createDataFrame(hours, "port string, hour_idx bigint, is_open int"))


@pytest.mark.parametrize("seed", range(2))
def test_waits_equal_a_loop(spark, seed):
    lines, ports, hours, *tables = frames(spark, seed)
    waits = {}
    for t, port in ports.items():
        came = [s for x, a, _, p, s, _ in lines if x == t and a and s and port and p == port]
        served = [s for x, _, b, _, s, _ in lines if x == t and b and s]
        if came and served and min(came) <= min(served):
            waits[t] = (port, min(came), min(served))
    expected = []
    for t, (port, a, b) in waits.items():
        states = [o for p, h, o in hours if p == port and a <= ZERO + (h - 48) * HOUR < b]
        others = sum(p == port and x < a < y for p, x, y in waits.values())
        expected.append((t, port, a, b, (b - a) / HOUR, len(states), states.count(0), others))
    got = anchorage_waits(*tables, StageStore(spark)).collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("seed", range(2))
def test_spells_equal_a_loop(spark, seed):
    lines, ports, hours, *tables = frames(spark, seed)
    spells = []
    for port, hour, is_open in hours:
        begin = ZERO + (hour - 48) * HOUR
        if not is_open and spells and spells[-1][0] == port and spells[-1][2] == begin:
            spells[-1][2] = begin + HOUR
        elif not is_open:
            spells.append([port, begin, begin + HOUR])
    expected = []
    for port, a, b in spells:
        held = {t for t, anchored, _, p, s, e in lines if anchored and p == port and s and e and s < b and e > a}
        begun = sum(bool(sts and ports[t] == port and s and a <= s < b) for t, _, sts, _, s, _ in lines)
        expected.append((port, a, b, (b - a) // HOUR, len(held), begun))
    got = closure_spells(*tables, StageStore(spark)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_no_reports_and_no_lines(spark):
    *_, clean, tx, hours = frames(spark, 0)
    store = StageStore(spark)
    assert closure_spells(clean, tx, hours.limit(0), store).isEmpty()
    assert anchorage_waits(clean.limit(0), tx, hours, store).isEmpty()
