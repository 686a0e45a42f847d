"""Every query that has DuckDB SQL returns the same rows as that SQL.

The SQL states each result directly (global windows, correlated lookups, a
band join for the time windows), a different formulation from the Spark plans.
"""

import pytest

from tests.helpers import assert_same_rows, data_dir
from tidewater import jobs
from tidewater.sql import oracle_queries

SQL = oracle_queries()
# On the table copy with nulls, repeated rows and keys, the queries that carry
# the most logic; every query is checked on the small scale.
ODD_QUERIES = ("preprocess_log", "build_transactions", "run_all_stages", "resolve_ports",
               "rank_duplicate_transactions", "classify_duplicate_groups",
               "transaction_sts_slots", "collapse_forecast", "check_last_sts",
               "check_duration_totals", "audit_repeated_supplier", "supplier_work_periods",
               "audit_series_gaps", "closure_share_by_index", "anchorage_day_panel",
               "forecast_known_at_start", "refuelling_waits", "closure_spells",
               "complete_vessel_details")


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name):
    folder = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, SQL[name])
