"""Merged spans against a plain loop, and hours that series lack on a small made-up frame."""

import datetime as dt

import numpy as np

from tidewater.operators.gaps import series_gaps
from tidewater.operators.periods import merge_spans
from tidewater.sources.stages import StageStore

ZERO = dt.datetime(2031, 1, 1)


def at(minutes):
    return ZERO + dt.timedelta(minutes=int(minutes))


def merged(spans):
    """Periods of one key by one pass over its sorted spans."""
    periods = []
    for start, end, member in sorted(spans):
        if periods and start <= periods[-1][1]:
            periods[-1][1] = max(periods[-1][1], end)
            periods[-1][2].append((start, end, member))
        else:
            periods.append([start, end, [(start, end, member)]])
    return [(at(a), at(b), len(own), len({m for *_, m in own}),
             max(sum(s <= x < e for s, e, _ in own) for x, *_ in own)) for a, b, own in periods]


def test_spans_merge_as_in_a_loop(spark):
    draw = np.random.default_rng(2)
    spans = {
        "touching": [(0, 60, 1), (60, 120, 2), (121, 130, 2)],
        "nested": [(0, 5000, 1), (10, 20, 1), (30, 4000, 3)],
        "equal": [(7, 9, 1), (7, 9, 1), (7, 9, 2)],
        "over midnights": [(k * 1000, k * 1000 + 1000, k) for k in range(10)],
        "busy": [(a, a + b, c) for a, b, c in zip(draw.integers(0, 60_000, 800).tolist(), draw.integers(1, 90, 800).tolist(),
                                                  draw.integers(0, 50, 800).tolist())],
    }
    rows = [(key, at(a), at(b), m) for key, own in spans.items() for a, b, m in own]
    rows += [(None, at(0), at(9), 1), ("left out", at(5), at(5), 1), ("left out", at(9), at(5), 1),
             ("left out", None, at(5), 1), ("left out", at(5), None, 1)]
    table = spark.createDataFrame(rows, "who string, a timestamp_ntz, b timestamp_ntz, tx long").repartition(5)
    got = {}
    for r in merge_spans(table, "who", "a", "b", "tx").orderBy("who", "period_start").collect():
        got.setdefault(r["who"], []).append(tuple(r)[1:])
    assert got == {key: merged(own) for key, own in spans.items()}
    assert merge_spans(table.limit(0), "who", "a", "b", "tx").count() == 0


def test_gaps_end_where_no_transaction_needs_the_hour(spark):
    probes = spark.createDataFrame([("p", 10), ("p", 10), ("p", 13), ("p", 30), (None, 10), ("p", None)],
                                   "port string, probe_idx long")
    # With a radius of 2 the needed hours are 8 to 15 and 28 to 32.
    series = spark.createDataFrame([("a", "p", h) for h in (9, 10, 28, 29, 30, 31, 32)] + [("b", None, None)],
                                   "source string, port string, hour_idx long")
    got = {(r["source"], r["gap_start"].hour + 24 * (r["gap_start"].day - 1)): tuple(r)[4:]
           for r in series_gaps(probes, series, 2, StageStore(spark)).collect()}
    assert got == {("a", 8): (1, 2, 0), ("a", 11): (5, 3, 1), ("b", 8): (8, 3, 3), ("b", 28): (5, 1, 1)}
