"""Distinct counts from stored sketches against exact ones, for sheets that arrive one by one."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidewater import jobs
from tidewater.streaming import activity
from tidewater.streaming.batches import BatchStore

COLUMNS = ("vessel_code", "supplier_raw", "location_details")


def near(got, exact):
    return abs(got - exact) <= 0.05 * exact


def test_counts_of_days_and_sheets(spark, tmp_path):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/bunker_log.parquet")
    # The log's sheet is cut into three, whose transactions go on from one to the next.
    third = F.floor(F.col("line_no") * 3 / (log.count() + 3)).cast("int")
    banner = log.where("line_no <= 2").withColumn("part", F.explode(F.array(*map(F.lit, range(3)))))
    log = log.where("line_no > 2").withColumn("part", third).unionByName(banner)
    log = log.withColumn("sheet", F.concat("sheet", F.lit("-"), "part")).drop("part").cache()
    store = BatchStore(spark, str(tmp_path / "store"))
    sheets = [r[0] for r in log.select("sheet").distinct().orderBy("sheet").collect()]
    for k in range(3):
        assert activity.add_sheets(store, log.where(F.col("sheet") <= sheets[k])) == k
    assert activity.add_sheets(store, log) is None

    rows = jobs.preprocess_log(spark, folder).where("startdate_round is not null").select(
        "startdate_round", *COLUMNS).collect()
    days = sorted({r[0] for r in rows})
    for source in (activity.rolling_counts(activity.summaries_of(store)), jobs.rolling_distinct_counters(spark, folder)):
        got = {(r["day"], r["span_days"]): tuple(r)[2:] for r in source.collect()}
        assert set(got) == {(day, span) for day in days for span in (1, 7, 30)}
        for (day, span), counts in got.items():
            own = [r for r in rows if day - dt.timedelta(span) < r[0] <= day]
            for k, count in enumerate(counts, 1):
                assert near(count, len({r[k] for r in own} - {None}))

    two = activity.summaries_of(store).where(F.col("sheet").isin(sheets[:2]))
    total = activity.distinct_counts(two).first()
    assert 0 < total["n_vessel_codes"] < len({r[1] for r in rows})
