"""Changes of the deduplicated transactions against building them anew after every delivery."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidewater import jobs
from tidewater.plans.transactions import build_transactions
from tidewater.sources.log_sheets import LOG_COLUMNS
from tidewater.sources.stages import StageStore
from tidewater.streaming import batches
from tidewater.streaming.standing import VALUES, current_transactions, in_deliveries

N = 5


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected_changes(rows):
    before, found = {}, []
    for delivery in range(1, N + 1):
        kept = build_transactions(rows.where(f"delivery <= {delivery}")).select("transaction_id", *VALUES).collect()
        now = {r[0]: tuple(r)[1:] for r in kept}
        found += [(delivery, tx, "added" if tx not in before else "changed", *v)
                  for tx, v in now.items() if before.get(tx) != v]
        found += [(delivery, tx, "dropped", *v) for tx, v in before.items() if tx not in now]
        before = now
    return sorted(found, key=str), before


def log_with_late_transfers(spark, source, target):
    """A made-up log whose second half enters every visit again, now with all of its transfers."""
    os.symlink(os.path.join(source, "port_prefixes.parquet"), target / "port_prefixes.parquet")
    log = spark.read.parquet(os.path.join(source, "bunker_log.parquet"))
    first = log.where("operation is null or operation <> 'STS - Bunkering' or line_no % 3 = 0")
    again = log.withColumn("location_details", F.concat("location_details", F.lit(" ")))
    (first.withColumn("sheet", F.lit("a")).union(again.withColumn("sheet", F.lit("b")))
     .write.parquet(str(target / "bunker_log.parquet")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_building_anew(spark, tmp_path, monkeypatch, scale):
    folder, store = data_dir(scale), str(tmp_path / "store")
    if scale == "sf0.001":
        log_with_late_transfers(spark, folder, tmp_path)
        folder = str(tmp_path)
    rows = in_deliveries(jobs.preprocess_log(spark, folder), N).cache()
    expected, final = expected_changes(rows)
    assert {"added", "changed" if scale == "odd" else "dropped"} <= {e[2] for e in expected}
    assert rows_of(jobs.transaction_changes(spark, folder, n_deliveries=N)) == expected

    jobs.transaction_changes(spark, folder, store, 1, N)
    with monkeypatch.context() as stopped:
        stopped.setattr(batches.BatchStore, "commit", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            jobs.transaction_changes(spark, folder, store, 4, N)
    half = rows_of(jobs.transaction_changes(spark, folder, store, 3, N))
    assert half == [e for e in expected if e[0] <= 3]
    assert rows_of(jobs.transaction_changes(spark, folder, store, None, N)) == expected
    current = current_transactions(batches.BatchStore(spark, store)).collect()
    assert {r[0]: tuple(r)[1:] for r in current} == final


def test_new_visits_without_duplicates_are_not_looked_at_again(spark, tmp_path, monkeypatch):
    """A log made up for the test: the second delivery enters the second visit again, with a transfer."""
    written = []
    put = StageStore.put
    monkeypatch.setattr(StageStore, "put", lambda self, name, df: written.append(name) or put(self, name, df))
    lines = [(f"STAR {v} ({v}) - Tanker, Laid-Up", "Anchorage", f"2031-03-0{v} 04:00:00", f"2031-03-0{v} 09:00:00", at)
             for v, at in ((1, "At East"), (2, "At East"), (3, "At East"), (2, "At East Side"), (5, "At East"))]
    lines.insert(4, (None, "STS - Bunkering", "2031-03-02 05:00:00", "2031-03-02 06:00:00", "With A"))
    spark.createDataFrame([("s", n, line[0], None, line[1], None, None, *line[2:4], None, None, line[4])
                           for n, line in enumerate(lines, 3)],
                          ", ".join(["sheet string", "line_no bigint", *[f"{c} string" for c in LOG_COLUMNS]])
                          ).write.parquet(str(tmp_path / "bunker_log.parquet"))
    spark.createDataFrame([("east", "E", 1)], "prefix string, port string, priority int").write.parquet(
        str(tmp_path / "port_prefixes.parquet"))
    found = jobs.transaction_changes(spark, str(tmp_path), str(tmp_path / "store"), n_deliveries=2).collect()
    assert sorted(tuple(r)[:3] for r in found) == [
        (1, 1, "added"), (1, 2, "added"), (1, 3, "added"), (2, 2, "dropped"), (2, 4, "added"), (2, 5, "added")]
    looked_at = spark.read.parquet(str(tmp_path / "store" / "course")).select("transaction_id").distinct().collect()
    assert not {3, 5} & {r[0] for r in looked_at}
    assert "rows" not in written
