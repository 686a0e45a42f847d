"""Tables written beside a job's result, wide transactions and approximate counters."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidewater import jobs


@pytest.mark.parametrize("job", [jobs.clean_status_series, jobs.clean_forecast_series])
def test_unusable_reports_are_set_aside(spark, tmp_path, job):
    out = job(spark, data_dir("odd"), quarantine=str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    expected = [r for r in out.collect() if None in (r["port"], r["obs_date"], r["obs_hour"])]
    assert expected
    assert sorted(map(str, aside.collect())) == sorted(map(str, expected))


def test_row_stage_writes_its_audits(spark, tmp_path):
    jobs.preprocess_log(spark, data_dir("odd"), audit_dir=str(tmp_path))
    for name in ("audit_cross_day", "audit_unmatched_ports", "audit_duplicate_rows"):
        written = spark.read.parquet(str(tmp_path / name))
        expected = getattr(jobs, name)(spark, data_dir("odd"))
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))


def test_all_transfers_of_a_large_transaction_are_kept(spark, tmp_path):
    """One made-up transaction with twelve transfers."""
    source = data_dir("sf0.001")
    for name in ("port_prefixes", "anchorage_status", "weather_forecast"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    log = spark.read.parquet(os.path.join(source, "bunker_log.parquet"))
    first = log.where("line_no > 2 AND vessel_raw IS NOT NULL").orderBy("sheet", "line_no").limit(1)
    lines = first.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumns({
        "line_no": (F.col("k") + 2).cast(log.schema["line_no"].dataType),
        "vessel_raw": F.when(F.col("k") == 1, F.col("vessel_raw")),
        "operation": F.lit("STS - Bunkering"),
        "location_details": F.concat(F.lit("With Barge "), F.col("k")),
    }).select(*log.columns)
    lines.write.parquet(str(tmp_path / "bunker_log.parquet"))
    for job in (jobs.build_transactions, jobs.run_all_stages):
        row = job(spark, str(tmp_path)).collect()
        assert len(row) == 1 and row[0]["supplier_n"] == 12
        assert [row[0][f"supplier{k}"] for k in range(1, 10)] == [f"Barge {k}" for k in range(1, 10)]
        slots = jobs.transaction_sts_slots(spark, str(tmp_path)).orderBy("sts_seq").collect()
        assert [(s["sts_seq"], s["supplier"]) for s in slots] == [(k, f"Barge {k}") for k in range(1, 13)]
        assert row[0]["duration_STS"] == sum(s["duration_STS"] for s in slots)
        assert (row[0]["end_STS_final"], row[0]["endhour_STS_final"]) == (slots[-1]["end_STS"], slots[-1]["endhour_STS"])
    assert jobs.check_last_sts(spark, str(tmp_path)).count() == 0


def test_approximate_counters_are_within_five_percent(spark):
    folder = data_dir("sf0.01")
    rows = jobs.preprocess_log(spark, folder)
    exact = rows.agg(*[F.count_distinct(c) for c in (
        "vessel_code", "supplier_raw", "location_details", "transaction_id")]).first()
    for got, true in zip(jobs.approx_distinct_counters(spark, folder).first(), exact):
        assert abs(got - true) <= 0.05 * true
