"""Hourly anchorage status and forecast openness, kept current from streams.

Reports and forecasts arrive as files in a folder. A Structured Streaming
aggregation keeps, per anchorage and hour, the figures that the batch jobs
collapse to (maximum open flag, counts, probability sums) in the state store;
no watermark is set, because a late report still changes its hour. Every
micro-batch emits only the port-hours it changed (update mode), and
``HourlyTable`` upserts them.

``HourlyTable`` is a log-structured upsert: each micro-batch writes its
changed rows to ``changes/batch_id=<n>`` with mode overwrite, so a batch
retried after a failure replaces its own output instead of adding to it, and
the current table is the latest version of every key. ``compact`` writes the
current table as a snapshot, after which reads skip the older change
folders. Restarting from the same checkpoint resumes after the last committed batch; the state store
holds the running counts, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.series import (PROB_TYPE, SERIES_KEY, clean_forecast, clean_status,
                                        usable_rows)

STATUS_HOUR_COLUMNS = ("port", "obs_date", "obs_hour", "is_open", "n_reports", "n_open")
FORECAST_HOUR_COLUMNS = ("port", "obs_date", "obs_hour", "open_v1", "open_v2", "n_rows")


def status_hour_updates(reports: DataFrame) -> DataFrame:
    """Per usable port-hour: open if any report says so, reports and open reports.

    Works on a batch or a streaming DataFrame of raw status reports.
    """
    clean = usable_rows(clean_status(reports))
    return (clean.groupBy(*SERIES_KEY)
            .agg(F.max("is_open").cast("int").alias("is_open"),
                 F.count(F.lit(1)).cast("bigint").alias("n_reports"),
                 F.sum("is_open").cast("bigint").alias("n_open"))
            .select(*STATUS_HOUR_COLUMNS))


def forecast_hour_updates(forecasts: DataFrame, weights: dict[int, float] | None = None) -> DataFrame:
    """Per usable port-hour: maximum binary score, mean of non-null probabilities, rows.

    The probability sum is kept as an exact decimal, so the mean does not
    depend on the order in which micro-batches arrive.
    """
    clean = usable_rows(clean_forecast(forecasts, weights))
    v2 = F.col("open_v2").cast(PROB_TYPE)
    agg = clean.groupBy(*SERIES_KEY).agg(
        F.max("open_v1").cast("int").alias("open_v1"),
        F.sum(v2).alias("_sum_v2"), F.count(v2).alias("_n_v2"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    mean = F.when(F.col("_n_v2") > 0, (F.col("_sum_v2") / F.col("_n_v2")).cast(PROB_TYPE).cast("double"))
    return agg.select("port", "obs_date", "obs_hour", "open_v1", mean.alias("open_v2"), "n_rows")


class HourlyTable:
    """A keyed table under ``path`` that micro-batches upsert into."""

    def __init__(self, path: str, key: Sequence[str] = SERIES_KEY):
        self.path = path.rstrip("/")
        self.key = tuple(key)

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows; a retried batch overwrites its own folder."""
        changed.write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={int(batch_id)}")

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def _read_or_none(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except Exception as err:
            # Nothing written yet under this path.
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest version of every key.

        Reads the newest snapshot (if any) and only the change folders after
        it; partition pruning on ``batch_id`` skips the older ones.
        """
        versions = spark.read.parquet(self.changes_path)
        snaps = self._read_or_none(spark, self.snapshots_path)
        if snaps is not None:
            upto = snaps.agg(F.max("upto")).first()[0]
            base = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
            versions = versions.where(F.col("batch_id") > upto).unionByName(base)
        cols = [c for c in versions.columns if c != "batch_id"]
        values = [c for c in cols if c not in self.key]
        latest = versions.groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*[F.col(c) if c in self.key else F.col(f"_v.{c}") for c in cols])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as a snapshot up to the last batch; return that batch.

        Later reads start from the snapshot. Older folders are left in place.
        """
        changes = self._read_or_none(spark, self.changes_path)
        if changes is None:
            return None
        upto = changes.agg(F.max("batch_id")).first()[0]
        self.current(spark).write.mode("overwrite").parquet(f"{self.snapshots_path}/upto={int(upto)}")
        return int(upto)


def run_hourly_stream(updates: DataFrame, table: HourlyTable, checkpoint: str,
                      query_name: str | None = None) -> StreamingQuery:
    """Run the streaming aggregate over all files present now, upserting into ``table``.

    ``availableNow`` processes what has arrived (in several micro-batches
    when the source limits files per trigger) and stops; run it again, with
    the same checkpoint, when more files have arrived.
    """
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.upsert)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_file_stream(spark: SparkSession, folder: str, schema,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (a folder or a path pattern) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)
