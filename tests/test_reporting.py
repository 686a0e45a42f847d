"""Audit output and the quality report."""

import pytest

from tests.helpers import data_dir
from tidewater import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_agrees_with_the_checks(spark, scale):
    folder = data_dir(scale)
    report = {(r["section"], r["metric"]): (r["value"], r["status"])
              for r in jobs.quality_report(spark, folder).collect()}
    counts = jobs.check_transaction_counts(spark, folder).first()
    assert report[("volumes", "final_transactions")][0] == counts["final_transactions"]
    assert report[("volumes", "duplicate_rows")][0] == counts["duplicate_rows"]
    sts = jobs.check_sts_conservation(spark, folder).first()
    assert report[("checks", "clean_sts_rows")] == (sts["clean_sts_rows"], sts["status"])
    anchor = jobs.check_anchor_matching(spark, folder).first()
    assert report[("anchor", "match_rate")][0] == pytest.approx(anchor["match_rate"])
    weather = jobs.check_weather_matching(spark, folder).first()
    assert report[("weather", "mean_24_v2")][0] == pytest.approx(weather["mean_24_v2"])
    n_last = jobs.check_last_sts(spark, folder).count()
    assert report[("checks", "last_sts_mismatches")] == (n_last, "PASS" if n_last == 0 else "FAIL")
    coverage = {(r["source"], r["radius"]): r for r in jobs.check_window_coverage(spark, folder).collect()}
    assert report[("coverage", "anchor_24_full")][0] == coverage[("anchor", 24)]["full"]
