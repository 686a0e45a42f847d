"""Two small made-up versions of the transactions compared."""

import datetime as dt

from tidewater import jobs
from tidewater.plans.transactions import DUPLICATE_KEY, compare_transactions
from tidewater.sources.log_sheets import LOG_COLUMNS
from tidewater.sources.stages import StageStore

DAY = dt.date(2031, 1, 1)
SCHEMA = ("vessel_code string, startdate date, starthour int, enddate date, endhour int, port string, "
          "supplier_n bigint, duration_STS bigint")


def test_added_removed_and_changed(spark):
    old = spark.createDataFrame([
        ("1", DAY, 1, DAY, 2, "A", 1, 5), (None, DAY, 1, DAY, 2, None, 0, None), ("2", DAY, 1, DAY, 2, "A", 1, 5),
        ("3", DAY, 1, DAY, 2, "A", 0, None), ("4", None, None, DAY, 2, "A", 1, 5)], SCHEMA)
    new = spark.createDataFrame([
        ("1", DAY, 1, DAY, 2, "A", 1, 6), (None, DAY, 1, DAY, 2, None, 0, None), ("2", DAY, 1, DAY, 3, "A", 1, 5)], SCHEMA)
    got = {(r["vessel_code"], r["endhour"]): tuple(r)[6:] for r in compare_transactions(old, new).collect()}
    assert got == {("1", 2): ("changed", 1, 1, 5, 6), ("2", 2): ("removed", 1, None, 5, None),
                   ("2", 3): ("added", None, 1, None, 5), ("3", 2): ("removed", 0, None, None, None)}
    assert compare_transactions(old, old).isEmpty()


def test_only_compared_columns_are_written(spark, monkeypatch):
    """Two small exports of a log made up for the test; the corrected one has one more transfer."""
    written = {}
    put = StageStore.put
    monkeypatch.setattr(StageStore, "put", lambda self, name, df: written.update({name: df.columns}) or put(self, name, df))
    cell = "SEA STAR (1) - Tanker, Laid-Up"
    lines = [("s", 3, cell, "Anchorage", "2031-03-01 04:00:00", "2031-03-01 09:00:00", "At East"),
             ("s", 4, None, "STS - Bunkering", "2031-03-01 05:00:00", "2031-03-01 06:00:00", "With A"),
             ("s", 5, None, "STS - Bunkering", "2031-03-01 07:00:00", "2031-03-01 08:00:00", "With B")]
    new = spark.createDataFrame([(*line[:3], None, line[3], None, None, *line[4:6], None, None, line[6]) for line in lines],
                                ", ".join(["sheet string", "line_no bigint", *[f"{c} string" for c in LOG_COLUMNS]]))
    ports = spark.createDataFrame([("east", "E", 1)], "prefix string, port string, priority int")
    changed = jobs.compare_log_versions(new.where("line_no < 5"), new, ports).collect()
    assert [(r["status"], r["old_supplier_n"], r["new_supplier_n"]) for r in changed] == [("changed", 1, 2)]
    assert written["old"] == written["new"] == ["transaction_id", *DUPLICATE_KEY, "supplier_n", "duration_STS"]
    assert not [name for name in written if name.endswith("rows")]
