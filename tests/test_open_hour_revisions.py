"""Revisions of open hours: the same after any batching, stops included, and equal to the window measures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir
from tidewater import jobs
from tidewater.sql import read_sql
from tidewater.streaming import batches

FOLDER = "sf0.001"


def same(got, expected):
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_any_batching_and_stops_give_the_same_revisions(spark, tmp_path, monkeypatch):
    folder = data_dir(FOLDER)
    whole = jobs.open_hour_revisions(spark, folder).cache()
    received = spark.read.parquet(f"{folder}/anchorage_status.parquet").select(F.to_date("received_at").alias("d"))
    first, last = received.agg(F.min("d"), F.max("d")).first()
    store = str(tmp_path / "store")
    cuts = [first + (last - first) * k / 3 for k in (1, 2)]
    jobs.open_hour_revisions(spark, folder, store, cuts[0])

    # The job is stopped after its tables are written and before they are committed.
    with monkeypatch.context() as stopped:
        stopped.setattr(batches.BatchStore, "commit", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            jobs.open_hour_revisions(spark, folder, store, last)
    half = jobs.open_hour_revisions(spark, folder, store, cuts[1])
    assert half.agg(F.max("revised_on")).first()[0] <= cuts[1]
    same(jobs.open_hour_revisions(spark, folder, store), whole)
    same(jobs.open_hour_revisions(spark, folder, store), whole)

    final = jobs.anchor_open_hours(spark, folder).where("anchor_match_flag = 1").drop("anchor_match_flag")
    same(whole.where("is_current = 1").drop("revised_on", "revision", "is_current"), final)
    assert whole.where("revision > 1").count() > 0 and isinstance(whole.first()["revised_on"], dt.date)


def test_revisions_on_odd_rows(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.open_hour_revisions(spark, folder), folder, read_sql("open_hour_revisions"))
