"""Duplicate transactions removed from a written table, on rows made up for the test."""

import datetime as dt

from tidewater.plans.transactions import DUPLICATE_KEY, classify_duplicate_groups, drop_duplicates, keep_best, likely_duplicates
from tidewater.sources.stages import StageStore

DAY = dt.date(2031, 1, 1)


def test_the_wide_table_stays_where_it_is(spark):
    store = StageStore(spark)
    visits = [("1", DAY, 1, DAY, 2, "A"), (None, DAY, 1, DAY, 2, None), ("2", DAY, 1, DAY, 2, "A"), ("3", None, None, DAY, 2, "A")]
    made = [(i, n, *visits[v]) for i, (n, v) in enumerate([(0, 0), (2, 0), (2, 0), (1, 1), (1, 1), (0, 2), (1, 3), (1, 3)])]
    before = store.put("before", spark.createDataFrame(
        made, "transaction_id bigint, supplier_n bigint, vessel_code string, startdate date, starthour int, "
              "enddate date, endhour int, port string"))
    alike = likely_duplicates(before, store)
    assert alike.columns == ["transaction_id", "supplier_n", *DUPLICATE_KEY]
    kept = drop_duplicates(before, alike, store)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in keep_best(before).collect()) == [1, 3, 5, 6, 7]
    assert sorted(map(tuple, classify_duplicate_groups(alike).collect())) == [
        (0, "real", 0), (1, "real", 1), (2, "real", 0), (3, "real", 1), (4, "real", 0)]
