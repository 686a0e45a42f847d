"""The row stage leaves log lines where they are, and transactions work out only what is asked for."""

from tidewater.operators.transactions import TX
from tidewater.plans.preprocess import LOG_COLUMNS, preprocess
from tidewater.plans.transactions import summarize_transactions

# Log lines made up for the test: two visits of one vessel, the first with a repeated line.
VESSEL = "MADE UP (123) - Tanker, In Service/Commission"
LINES = [(VESSEL, "Anchorage", "01:00", "At North Bay"), (None, "STS - Bunkering", None, "With BARGE"),
         (None, "STS - Bunkering", None, "With BARGE"), (VESSEL, "Anchorage", "02:00", "At Nowhere"),
         (None, "STS - Bunkering", None, "With BARGE"), (None, "Anchorage", "03:00", "at northbay 2")]


def _rows(spark):
    cells = [{"vessel_raw": v, "operation": op, "start_raw": at and f"2031-03-01 {at}:00", "location_details": d}
             for v, op, at, d in LINES]
    lines = [("a", n, *[c.get(name) for name in LOG_COLUMNS]) for n, c in enumerate(cells, 3)]
    log = spark.createDataFrame(lines, ", ".join(["sheet string", "line_no bigint", *[f"{c} string" for c in LOG_COLUMNS]]))
    return preprocess(log, spark.createDataFrame([("northbay", "N", 1)], "prefix string, port string, priority int"))


def test_lines_take_up_repeats_and_ports_without_a_shuffle(spark):
    rows = _rows(spark)
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    got = [tuple(r) for r in rows.orderBy("row_id").select("is_duplicate", "port_matched").collect()]
    assert got == [(0, "N"), (0, None), (1, None), (0, None), (1, None), (0, "N")]


def test_the_port_of_a_transaction_needs_no_location_lists(spark):
    ports = summarize_transactions(_rows(spark)).select(TX, "port")
    assert "collect_list" not in ports._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, ports.collect())) == [(1, "N"), (2, "N")]
