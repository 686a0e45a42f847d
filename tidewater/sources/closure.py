"""The published closure table: closure share by weather index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import read_decimal, strip


def read_closure_table(closure: DataFrame) -> DataFrame:
    """One row per weather index: closure share and open probability.

    Title and footnote rows drop out because their index is not a whole
    number. Only the published average is used, not the per-anchorage columns.
    """
    mio = read_decimal(strip(F.col("mio")))
    share = read_decimal(strip(F.regexp_replace(F.col("average"), "%", "")))
    rows = closure.select(mio.alias("_mio"), (share / 100.0).alias("closure"))
    return (rows.where(F.col("_mio").isNotNull() & (F.col("_mio") == F.floor("_mio")))
            .select(F.col("_mio").cast("int").alias("mio"), "closure",
                    (F.lit(1.0) - F.col("closure")).alias("open_prob")))


# Most weather indexes a closure table may hold before it is refused.
MAX_INDEXES = 100


def weights_from_closure(table: DataFrame, max_indexes: int = MAX_INDEXES) -> dict[int, float]:
    """Forecast weights (open probability by index) from a read closure table.

    The table has one row per weather index; its size is checked before it
    is brought to the driver, and a larger table is refused rather than cut.
    """
    rows = table.where(F.col("open_prob").isNotNull()).limit(max_indexes + 1).collect()
    if len(rows) > max_indexes:
        raise ValueError(f"a closure table has at most {max_indexes} weather indexes")
    return {int(r["mio"]): float(r["open_prob"]) for r in rows}
