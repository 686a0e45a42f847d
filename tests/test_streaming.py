"""Hourly series kept by streams: arrival in several files, restarts, late rows.

The test cuts a series table into files in arrival order, lets the stream
take some of them, adds the rest and restarts from the same checkpoint. The
upserted table must equal the batch aggregate over the whole table: a
restart neither loses nor counts a row twice.
"""

import os

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, data_dir
from tidewater import jobs
from tidewater.sql import read_sql
from tidewater.streaming.hourly import (HourlyTable, forecast_hour_updates, read_file_stream,
                                        run_hourly_stream, status_hour_updates)

CASES = {
    "stream_status_hours": ("anchorage_status", "received_at", status_hour_updates),
    "stream_forecast_hours": ("weather_forecast", "issued_at", forecast_hour_updates),
}


def _write_arrivals(table_file: str, order_col: str, folder: str, n_files: int) -> list[str]:
    """Cut the table into ``n_files`` files in arrival order; return their paths."""
    data = pq.read_table(table_file).to_pandas().sort_values(order_col, kind="stable")
    paths = []
    step = -(-len(data) // n_files)
    for i in range(n_files):
        part = data.iloc[i * step:(i + 1) * step]
        path = os.path.join(folder, f"arrival-{i:03d}.parquet")
        part.to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_restart_matches_batch(spark, tmp_path, name, scale):
    table_name, order_col, build = CASES[name]
    src = data_dir(scale)
    staging = tmp_path / "staging"
    incoming = tmp_path / "incoming"
    staging.mkdir()
    incoming.mkdir()
    files = _write_arrivals(os.path.join(src, f"{table_name}.parquet"), order_col, str(staging), 4)
    schema = spark.read.parquet(files[0]).schema
    table = HourlyTable(str(tmp_path / "table"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = read_file_stream(spark, str(incoming), schema, files_per_trigger=1)
        run_hourly_stream(build(stream), table, checkpoint)

    for f in files[:2]:
        os.link(f, incoming / os.path.basename(f))
    run()
    batches_first = len(os.listdir(tmp_path / "table" / "changes"))
    before = sorted(table.current(spark).collect())
    assert table.compact(spark) == 1
    assert sorted(table.current(spark).collect()) == before
    for f in files[2:]:
        os.link(f, incoming / os.path.basename(f))
    run()
    run()  # nothing new: a restart must not add or recount anything
    batches = sorted(d for d in os.listdir(tmp_path / "table" / "changes") if d.startswith("batch_id="))
    assert batches_first == 2 and len(batches) == 4
    assert_same_rows(table.current(spark), src, read_sql(name))


@pytest.mark.parametrize("name", sorted(CASES))
def test_retried_batch_replaces_its_output(spark, tmp_path, name):
    table_name, _, build = CASES[name]
    src = data_dir("sf0.001")
    batch = build(spark.read.parquet(os.path.join(src, f"{table_name}.parquet")))
    table = HourlyTable(str(tmp_path / "table"))
    table.upsert(batch, 0)
    table.upsert(batch, 0)
    assert table.current(spark).count() == batch.count()


def test_job_reads_table_folder(spark, tmp_path):
    out = jobs.stream_status_hours(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "s"))
    again = jobs.stream_status_hours(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "s"))
    assert sorted(out.collect()) == sorted(again.collect())


def test_job_reads_a_table_of_part_files(spark, tmp_path):
    for name, job in (("anchorage_status", jobs.stream_status_hours),
                      ("weather_forecast", jobs.stream_forecast_hours)):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        assert_same_rows(job(spark, str(tmp_path)), data_dir("sf0.001"), read_sql(job.__name__))
