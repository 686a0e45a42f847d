"""Window stage: observed and forecast open hours around each transaction's start.

Both hourly sources are put on one port-hour spine, so the hour grid is
expanded and joined once for anchorage status and forecasts together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import hour_index, hour_timestamp
from tidewater.operators.series import (PROB_TYPE, clean_forecast, clean_status, collapse_forecast_exact,
                                        collapse_status, on_hour_index, usable_rows)
from tidewater.operators.transactions import TX
from tidewater.operators.windows import DEFAULT_RADII, window_metrics


def anchor_columns(radii: Sequence[int] = DEFAULT_RADII) -> list[str]:
    return ([f"openhour_{w}" for w in radii] + [f"anchor_window_coverage_{w}" for w in radii]
            + ["anchor_match_flag"])


def weather_columns(radii: Sequence[int] = DEFAULT_RADII) -> list[str]:
    return ([f"openhourf_{w}_v1" for w in radii] + [f"openhourf_{w}_v2" for w in radii]
            + [f"weather_window_coverage_{w}" for w in radii] + ["weather_match_flag"])


def status_hours(status: DataFrame) -> DataFrame:
    """Collapsed status on the hour index: (port, hour_idx, a_cov, is_open)."""
    return on_hour_index(collapse_status(clean_status(status))).withColumn("a_cov", F.lit(1))


def forecast_hours(forecast: DataFrame, weights: dict | None = None) -> DataFrame:
    """Collapsed forecasts on the hour index: (port, hour_idx, f_cov, open_v1, open_v2)."""
    return (on_hour_index(collapse_forecast_exact(clean_forecast(forecast, weights)))
            .withColumn("f_cov", F.lit(1)))


def with_probe(tx: DataFrame) -> DataFrame:
    """The probe hour index of transactions with a port and a start, else null."""
    ok = F.col("port").isNotNull() & F.col("startdate").isNotNull()
    return tx.withColumn("probe_idx", F.when(ok, hour_index(F.col("startdate"), F.col("starthour"))))


_ANCHOR_COV = [("a_cov", "anchor_window_coverage_{w}")]
_ANCHOR_VAL = [("is_open", "a_cov", "openhour_{w}")]
_WEATHER_COV = [("f_cov", "weather_window_coverage_{w}")]
_WEATHER_VAL = [("open_v1", "f_cov", "openhourf_{w}_v1"), ("open_v2", "f_cov", "openhourf_{w}_v2")]


def _finish(df: DataFrame, radii, anchor: bool, weather: bool) -> DataFrame:
    r = max(radii)
    cols = {}
    if anchor:
        for w in radii:
            cols[f"anchor_window_coverage_{w}"] = F.coalesce(f"anchor_window_coverage_{w}", F.lit(0)).cast("bigint")
            cols[f"openhour_{w}"] = F.col(f"openhour_{w}").cast("bigint")
        cols["anchor_match_flag"] = (F.coalesce(f"anchor_window_coverage_{r}", F.lit(0)) > 0).cast("int")
    if weather:
        for w in radii:
            cols[f"weather_window_coverage_{w}"] = F.coalesce(f"weather_window_coverage_{w}", F.lit(0)).cast("bigint")
            cols[f"openhourf_{w}_v1"] = F.col(f"openhourf_{w}_v1").cast("bigint")
            cols[f"openhourf_{w}_v2"] = F.col(f"openhourf_{w}_v2").cast("double")
        cols["weather_match_flag"] = (F.coalesce(f"weather_window_coverage_{r}", F.lit(0)) > 0).cast("int")
    return df.withColumns(cols)


def attach_window_metrics(tx: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join on (port, probe hour); transactions without a probe keep nulls.

    Those match nothing, so their ids stand in for the port to spread them over tasks.
    """
    place = F.when(F.col("probe_idx").isNotNull(), F.col("port")).otherwise(F.col(TX).cast("string"))
    return (with_probe(tx).withColumn("_place", place)
            .join(metrics.withColumnRenamed("port", "_place"), ["_place", "probe_idx"], "left")
            .drop("_place", "probe_idx"))


def anchor_open_hours(tx: DataFrame, status: DataFrame, radii=DEFAULT_RADII) -> DataFrame:
    """Per transaction: open hours and covered hours of its anchorage within each radius."""
    metrics = window_metrics(with_probe(tx).where(F.col("probe_idx").isNotNull()),
                             status_hours(status), _ANCHOR_COV, _ANCHOR_VAL, radii)
    return _finish(attach_window_metrics(tx, metrics), radii, True, False)


def forecast_open_hours(tx: DataFrame, forecast: DataFrame, weights: dict | None = None,
                        radii=DEFAULT_RADII) -> DataFrame:
    """Per transaction: forecast openness sums (binary and probability) within each radius."""
    metrics = window_metrics(with_probe(tx).where(F.col("probe_idx").isNotNull()),
                             forecast_hours(forecast, weights), _WEATHER_COV, _WEATHER_VAL, radii)
    return _finish(attach_window_metrics(tx, metrics), radii, False, True)


def hourly_spine(status: DataFrame, forecast: DataFrame, weights: dict | None = None) -> DataFrame:
    """Both collapsed sources on one (port, hour_idx) table; absent sources have flag 0."""
    spine = status_hours(status).join(forecast_hours(forecast, weights), ["port", "hour_idx"], "full")
    return spine.withColumns({"a_cov": F.coalesce("a_cov", F.lit(0)),
                              "f_cov": F.coalesce("f_cov", F.lit(0))})


def enrich(tx: DataFrame, status: DataFrame, forecast: DataFrame,
           weights: dict | None = None, radii=DEFAULT_RADII) -> DataFrame:
    """The final table: transactions plus anchorage and forecast window measures."""
    metrics = window_metrics(with_probe(tx).where(F.col("probe_idx").isNotNull()),
                             hourly_spine(status, forecast, weights),
                             _ANCHOR_COV + _WEATHER_COV, _ANCHOR_VAL + _WEATHER_VAL, radii)
    out = _finish(attach_window_metrics(tx, metrics), radii, True, True)
    return out.select(*tx.columns, *anchor_columns(radii), *weather_columns(radii))


def known_forecasts(tx: DataFrame, status: DataFrame, forecast: DataFrame, hours: int = 24) -> DataFrame:
    """Per transaction with a port and a start: what forecasts promised for the hours ahead, and what came.

    Of each hour from the start to ``hours`` later, the forecast issued last at
    or before the start counts, if the hour's status was reported too. Sums are
    null where no hour can be compared. Starts with the same port and hour are
    worked out once.
    """
    starts = with_probe(tx).where(F.col("probe_idx").isNotNull())
    ahead = (starts.select("port", "probe_idx").distinct()
             .withColumn("hour_idx", F.explode(F.sequence(F.col("probe_idx"), F.col("probe_idx") + hours))))
    issued = on_hour_index(usable_rows(clean_forecast(forecast, keep=["issued_at"])).where("open_v2 is not null"))
    latest = F.max(F.struct("issued_at", "forecast_id", "open_v1", F.col("open_v2").cast(PROB_TYPE).alias("open_v2")))
    known = (ahead.join(issued, ["port", "hour_idx"])
             .where(F.col("issued_at").cast("timestamp_ntz") <= hour_timestamp(F.col("probe_idx")))
             .groupBy("port", "probe_idx", "hour_idx").agg(latest.alias("known")))
    compared = known.join(status_hours(status), ["port", "hour_idx"]).groupBy("port", "probe_idx").agg(
        F.count(F.lit(1)).alias("hours_compared"), F.sum("known.open_v1").alias("expected_open_v1"),
        F.sum("known.open_v2").cast("double").alias("expected_open_v2"), F.sum("is_open").alias("observed_open"))
    return starts.join(compared, ["port", "probe_idx"], "left").select(
        TX, F.coalesce("hours_compared", F.lit(0)).cast("bigint").alias("hours_compared"),
        "expected_open_v1", "expected_open_v2", "observed_open")


__all__ = ["anchor_open_hours", "forecast_open_hours", "enrich", "anchor_columns",
           "weather_columns", "hourly_spine", "known_forecasts", "with_probe", "TX"]
