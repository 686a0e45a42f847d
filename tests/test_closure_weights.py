"""Forecast weights derived from the published closure table."""

import os

import pandas as pd
import pytest

from tests.helpers import data_dir
from tidewater import jobs
from tidewater.sources.closure import weights_from_closure


def _expected(folder: str) -> dict[int, float]:
    """Open probability per whole-number index: one minus the published average share."""
    table = pd.read_parquet(os.path.join(folder, "closure_rates.parquet"))
    out = {}
    for mio, avg in zip(table["mio"], table["average"]):
        text = str(mio).strip()
        if text.isdigit() and avg is not None:
            out[int(text)] = 1.0 - float(str(avg).strip().rstrip("%")) / 100.0
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weights_from_the_table(spark, scale):
    folder = data_dir(scale)
    weights = weights_from_closure(jobs.read_closure_table(spark, folder))
    expected = _expected(folder)
    assert sorted(weights) == sorted(expected)
    for k, v in expected.items():
        assert weights[k] == pytest.approx(v, abs=1e-12)


def test_oversized_table_is_refused(spark):
    table = spark.range(5).selectExpr("cast(id as int) as mio", "0.5 as open_prob")
    with pytest.raises(ValueError):
        weights_from_closure(table, max_indexes=3)
