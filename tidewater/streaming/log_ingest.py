"""The row table kept current as log sheets arrive, without reprocessing old sheets.

Sheets arrive in batches and every new sheet name sorts after all earlier
ones, so a new batch continues the log where the last one ended: its lines
are numbered after the last ``row_id``, its transactions after the last
``transaction_id``, and lines before its first vessel cell belong to the
transaction still open at the end of the previous batch. A line repeats an
earlier one when the same key was seen in any earlier batch or earlier in
this one.

Layout under the store folder, one sub-folder per batch in each part::

    rows/batch=<n>      the typed rows of the batch (the row table's columns)
    keys/batch=<n>      repeat keys first seen in the batch, with their row id
    sheets/batch=<n>    names of the sheets the batch ingested
    batches/batch=<n>   one summary row: lines, vessel cells, vessel text at the end

The summary is written last and is the commit: readers and later batches
only see batches that have one. A run stopped half-way leaves a batch
without a summary; the next run takes the same batch number, overwrites its
folders and so neither loses nor repeats a line. One ingest runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.preprocess import DUPLICATE_LINE_KEY, ROW_COLUMNS, number_lines, ports_of_lines, type_lines
from tidewater.sources.log_sheets import data_lines


class RowTableStore:
    """Batches of the row table under one folder; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def part(self, name: str, batch: int | None = None) -> str:
        base = f"{self.path}/{name}"
        return base if batch is None else f"{base}/batch={int(batch)}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.part(name))
        except Exception as err:
            # Nothing written yet under this part.
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def committed(self) -> DataFrame | None:
        """Summary rows of the committed batches."""
        return self._read("batches")

    def _committed_part(self, name: str) -> DataFrame | None:
        part, done = self._read(name), self.committed()
        if part is None or done is None:
            return None
        return part.join(done.select("batch"), "batch", "left_semi")

    def row_table(self) -> DataFrame | None:
        """The row table over all committed batches."""
        rows = self._committed_part("rows")
        return None if rows is None else rows.select(*ROW_COLUMNS)

    def ingested_sheets(self) -> DataFrame | None:
        return self._committed_part("sheets")

    def seen_keys(self) -> DataFrame | None:
        return self._committed_part("keys")

    def state(self) -> dict:
        """Next batch number, lines and vessel cells so far, and the vessel text still open."""
        done = self.committed()
        if done is None:
            return {"batch": 0, "n_lines": 0, "n_markers": 0, "end_vessel": None}
        row = done.agg(
            F.max("batch").alias("batch"), F.sum("n_lines").alias("n_lines"),
            F.sum("n_markers").alias("n_markers"),
            F.max_by("end_vessel", "batch").alias("end_vessel")).first()
        return {"batch": int(row["batch"]) + 1, "n_lines": int(row["n_lines"]),
                "n_markers": int(row["n_markers"]), "end_vessel": row["end_vessel"]}


def _continue_log(lines: DataFrame, state: dict) -> DataFrame:
    """Number a batch's data lines as the continuation of the log so far."""
    return number_lines(lines, open_vessel=state["end_vessel"]).withColumns({
        "row_id": F.col("row_id") + F.lit(state["n_lines"]),
        "transaction_id": F.col("transaction_id") + F.lit(state["n_markers"])})


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def ingest_sheets(spark: SparkSession, raw: DataFrame, dictionary: DataFrame,
                  store: RowTableStore) -> int | None:
    """Append the sheets of ``raw`` that are not yet in ``store`` as one batch.

    ``raw`` holds sheet lines as exported (sheet, line_no, ten text columns,
    banner lines included) and may also contain sheets ingested before; they
    are skipped. Returns the batch number, or None when nothing was new.
    """
    state = store.state()
    batch = state["batch"]
    done = store.ingested_sheets()
    new = raw if done is None else raw.join(done.select("sheet").distinct(), "sheet", "left_anti")
    lines = data_lines(new)
    sheets = new.select(F.col(new.columns[0]).cast("string").alias("sheet")).distinct()
    if new.isEmpty():
        return None

    # Numbered lines, written once: the tests for repeats and ports and the rows read them.
    staging = store.part("staging", batch)
    _continue_log(lines, state).write.mode("overwrite").parquet(staging)
    numbered = spark.read.parquet(staging)

    keys = list(DUPLICATE_LINE_KEY)
    firsts = numbered.groupBy(*keys).agg(F.min("row_id").alias("row_id"))
    seen = store.seen_keys()
    if seen is not None:
        firsts = firsts.join(seen.select(*keys), _null_safe_on(firsts, seen, keys), "left_anti")
    # Written before the rows, which read them back, so that the search for repeats runs once.
    firsts.write.mode("overwrite").parquet(store.part("keys", batch))
    kept = spark.read.parquet(store.part("keys", batch)).select("row_id", F.lit(0).alias("_kept"))
    flagged = (numbered.join(kept, "row_id", "left").join(ports_of_lines(numbered, dictionary), "row_id", "left")
               .withColumn("is_duplicate", F.coalesce("_kept", F.lit(1)).cast("int")))
    rows = type_lines(flagged).select(*ROW_COLUMNS)

    rows.write.mode("overwrite").parquet(store.part("rows", batch))
    sheets.write.mode("overwrite").parquet(store.part("sheets", batch))
    written = spark.read.parquet(store.part("rows", batch))
    # The last line carries the running vessel-cell count and the vessel text still open.
    summary = written.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        (F.coalesce(F.max("transaction_id"), F.lit(state["n_markers"])) - F.lit(state["n_markers"]))
        .cast("bigint").alias("n_markers"),
        F.coalesce(F.max_by("vessel_raw", "row_id"), F.lit(state["end_vessel"]).cast("string"))
        .alias("end_vessel"))
    summary.write.mode("overwrite").parquet(store.part("batches", batch))
    return batch
