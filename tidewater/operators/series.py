"""Hourly series: validate, score and collapse anchorage status and weather forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import blank_to_null, read_decimal, strip
from tidewater.functions.times import date_hour_timestamp, hour_index

SERIES_KEY = ("port", "obs_date", "obs_hour")
# Day numbers of the series count from this date (day 0).
DAY_ZERO = "1960-01-01"
# Open probability by weather index 1 (worst) to 4 (best): one minus the
# published average closure share per index.
FORECAST_WEIGHTS = {1: 0.28, 2: 0.73, 3: 0.87, 4: 0.88}
# Weather indexes under which an anchorage counts as open in the binary score.
OPEN_INDEXES = (2, 3, 4)
# Scale of the exact decimal used for probability sums.
PROB_TYPE = "decimal(20,10)"


def clean_port(col: Column) -> Column:
    """Port text stripped of white space; blank or '.' is null."""
    s = blank_to_null(strip(col))
    return F.when(s != ".", s)


def day_number_to_date(col: Column) -> Column:
    return F.date_add(F.lit(DAY_ZERO).cast("date"), col.cast("int"))


def clean_hour(col: Column) -> Column:
    """Hour text read as a number, kept only when a whole number 0 to 23."""
    h = read_decimal(strip(col))
    return F.when((h == F.floor(h)) & (h >= 0) & (h <= 23), h.cast("int"))


def _common(df: DataFrame, id_col: str) -> dict:
    return {
        id_col: F.col(id_col),
        "port": clean_port(F.col("port")),
        "obs_date": day_number_to_date(F.col("date_numeric")),
        "obs_hour": clean_hour(F.col("hour")),
    }


def _usable() -> Column:
    return (F.col("port").isNotNull() & F.col("obs_date").isNotNull()
            & F.col("obs_hour").isNotNull()).cast("int")


def clean_status(status: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per status report; ``usable`` marks rows with port, date and hour.

    Columns named in ``keep`` are passed on as they are.
    """
    cols = _common(status, "report_id")
    is_open = F.upper(strip(F.col("status"))).eqNullSafe(F.lit("OPEN")).cast("int")
    out = status.select(*[c.alias(n) for n, c in cols.items()], is_open.alias("is_open"), *keep)
    return out.select(
        "report_id", "port", "obs_date", "obs_hour",
        date_hour_timestamp(F.col("obs_date"), F.col("obs_hour")).alias("obs_ts"),
        "is_open", _usable().alias("usable"), *keep)


def forecast_probability(index: Column, weights: dict[int, float] | None = None) -> Column:
    """Open probability of a weather index; other values give null."""
    weights = FORECAST_WEIGHTS if weights is None else weights
    expr = None
    for k in sorted(weights):
        cond = index == F.lit(float(k))
        value = F.lit(weights[k]).cast("double")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def clean_forecast(forecast: DataFrame, weights: dict[int, float] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per forecast with binary and probability openness, and the columns in ``keep``."""
    cols = _common(forecast, "forecast_id")
    windex = read_decimal(strip(F.col("windex")))
    out = forecast.select(*[c.alias(n) for n, c in cols.items()], windex.alias("windex_num"), *keep)
    return out.select(
        "forecast_id", "port", "obs_date", "obs_hour", "windex_num",
        F.coalesce(F.col("windex_num").isin(*[float(i) for i in OPEN_INDEXES]), F.lit(False))
        .cast("int").alias("open_v1"),
        forecast_probability(F.col("windex_num"), weights).alias("open_v2"),
        _usable().alias("usable"), *keep)


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows that can be placed on the hourly grid."""
    return df.where(F.col("usable") == 1)


def unusable_rows(df: DataFrame) -> DataFrame:
    """Rows set aside: no port, date or hour."""
    return df.where(F.col("usable") == 0)


def collapse_status(clean: DataFrame) -> DataFrame:
    """One row per port-hour; open if any usable report says so."""
    return (usable_rows(clean).groupBy(*SERIES_KEY)
            .agg(F.max("is_open").cast("int").alias("is_open")))


def collapse_forecast_exact(clean: DataFrame) -> DataFrame:
    """One row per port-hour: maximum binary score and the exact mean probability.

    The mean is kept as a decimal so that later window sums do not depend on
    the order in which a cluster adds them.
    """
    v2 = F.col("open_v2").cast(PROB_TYPE)
    mean = (F.sum(v2) / F.count(v2)).cast(PROB_TYPE)
    return (usable_rows(clean).groupBy(*SERIES_KEY)
            .agg(F.max("open_v1").cast("int").alias("open_v1"), mean.alias("open_v2")))


def collapse_forecast(clean: DataFrame) -> DataFrame:
    """One row per port-hour: maximum binary score, mean of non-null probabilities."""
    return collapse_forecast_exact(clean).withColumn("open_v2", F.col("open_v2").cast("double"))


def on_hour_index(df: DataFrame) -> DataFrame:
    """Replace date and hour by a whole-hour index for window arithmetic."""
    return (df.withColumn("hour_idx", hour_index(F.col("obs_date"), F.col("obs_hour")))
            .drop("obs_date", "obs_hour"))
