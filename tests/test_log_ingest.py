"""Incremental ingest of log sheets against the whole-log row table.

The test cuts the log into several sheets at arbitrary lines, so that
transactions run across sheet ends, and ingests them in batches, offering
old sheets again and leaving a half-written batch behind as a stopped run
would. The row table must equal the row stage over all sheets at once.
"""

import os

import pandas as pd
import pytest

from tests.helpers import data_dir
from tidewater.plans.preprocess import ROW_COLUMNS, preprocess
from tidewater.streaming.log_ingest import RowTableStore, ingest_sheets


def _cut_into_sheets(folder: str, n_sheets: int) -> pd.DataFrame:
    """The log's data lines cut into ``n_sheets`` sheets, each with two banner lines.

    The sheet names and cut points are made up for the test.
    """
    log = pd.read_parquet(os.path.join(folder, "bunker_log.parquet"))
    log = log.sort_values(["sheet", "line_no"], kind="stable")
    banner = log[log["line_no"] <= 2]
    data = log[log["line_no"] > 2].reset_index(drop=True)
    bounds = [0, len(data) // 7, len(data) // 2 + 3, (3 * len(data)) // 4 + 1, len(data)][:n_sheets + 1]
    bounds[-1] = len(data)
    parts = []
    for i in range(n_sheets):
        name = f"cut_{i:03d}.xlsx"
        head = banner.iloc[:2].copy()
        head["sheet"], head["line_no"] = name, [1, 2]
        body = data.iloc[bounds[i]:bounds[i + 1]].copy()
        body["sheet"], body["line_no"] = name, range(3, 3 + len(body))
        parts += [head, body]
    return pd.concat(parts, ignore_index=True)


def _frame(spark, pdf):
    return spark.createDataFrame(pdf.astype({"line_no": "int64"}).astype(object).where(pdf.notna(), None),
                                 schema=spark.read.parquet(
                                     os.path.join(data_dir("sf0.001"), "bunker_log.parquet")).schema)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_equal_whole_log(spark, tmp_path, scale):
    folder = data_dir(scale)
    dictionary = spark.read.parquet(os.path.join(folder, "port_prefixes.parquet"))
    pdf = _cut_into_sheets(folder, 4)
    names = sorted(pdf["sheet"].unique())
    whole = _frame(spark, pdf)
    store = RowTableStore(spark, str(tmp_path / "store"))

    assert ingest_sheets(spark, whole.where(whole.sheet.isin(names[:1])), dictionary, store) == 0
    # Old sheet offered again with a new one.
    assert ingest_sheets(spark, whole.where(whole.sheet.isin(names[:2])), dictionary, store) == 1
    # A stopped run: rows of batch 2 written, no summary. They must not count.
    store.row_table().write.parquet(store.part("rows", 2))
    assert ingest_sheets(spark, whole, dictionary, store) == 2
    assert ingest_sheets(spark, whole, dictionary, store) is None

    expected = preprocess(whole, dictionary).select(*ROW_COLUMNS)
    got = store.row_table()
    assert got.columns == list(ROW_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_one_batch_is_the_row_stage(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "bunker_log.parquet"))
    dictionary = spark.read.parquet(os.path.join(folder, "port_prefixes.parquet"))
    store = RowTableStore(spark, str(tmp_path / "store"))
    ingest_sheets(spark, raw, dictionary, store)
    expected = preprocess(raw, dictionary).select(*ROW_COLUMNS)
    assert store.row_table().exceptAll(expected).count() == 0
    assert expected.exceptAll(store.row_table()).count() == 0
