"""CSV sheet exports read back with their line positions, also when files are split."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidewater.plans.preprocess import ROW_COLUMNS, preprocess
from tidewater.sources.log_sheets import LOG_COLUMNS, read_csv_sheets


def _write_sheets(folder: str, out: str, n_sheets: int) -> pd.DataFrame:
    """The log's lines cut into ``n_sheets`` headerless CSV files, banner lines kept.

    The file names and cut points are made up for the test.
    """
    log = pd.read_parquet(os.path.join(folder, "bunker_log.parquet"))
    log = log.sort_values(["sheet", "line_no"], kind="stable").reset_index(drop=True)
    banner, data = log[log["line_no"] <= 2], log[log["line_no"] > 2].reset_index(drop=True)
    step = -(-len(data) // n_sheets)
    parts = []
    for i in range(n_sheets):
        name = f"sheet_{i:03d}.csv"
        part = pd.concat([banner.iloc[:2], data.iloc[i * step:(i + 1) * step]], ignore_index=True)
        part[list(LOG_COLUMNS)].to_csv(os.path.join(out, name), header=False, index=False)
        part = part.assign(sheet=name, line_no=range(1, len(part) + 1))
        parts.append(part)
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("split_bytes", ["64k", "128m"])
def test_positions_survive_file_splits(spark, tmp_path, split_bytes):
    folder = data_dir("sf0.001")
    expected = _write_sheets(folder, str(tmp_path), 3)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_csv_sheets(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = got.sort_values(["sheet", "line_no"]).reset_index(drop=True)
    want = expected.sort_values(["sheet", "line_no"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["line_no"].to_numpy() == want["line_no"].to_numpy()).all()
    for c in LOG_COLUMNS:
        a = got[c].where(got[c].notna(), None).tolist()
        b = want[c].where(want[c].notna() & (want[c] != ""), None).tolist()
        assert a == b, c


def test_row_stage_from_csv_equals_row_stage_from_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    expected = _write_sheets(folder, str(tmp_path), 2)
    dictionary = spark.read.parquet(os.path.join(folder, "port_prefixes.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        from_csv = preprocess(read_csv_sheets(spark, str(tmp_path)), dictionary).select(*ROW_COLUMNS)
        from_csv = spark.createDataFrame(from_csv.toPandas(), from_csv.schema)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    table = spark.createDataFrame(
        expected[["sheet", "line_no", *LOG_COLUMNS]].astype(object)
        .where(expected[["sheet", "line_no", *LOG_COLUMNS]].notna()
               & (expected[["sheet", "line_no", *LOG_COLUMNS]] != ""), None),
        "sheet string, line_no bigint, " + ", ".join(f"{c} string" for c in LOG_COLUMNS))
    from_table = preprocess(table, dictionary).select(*ROW_COLUMNS)
    assert from_csv.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_csv).count() == 0
    assert from_csv.where(F.col("row_id").isNull()).count() == 0
