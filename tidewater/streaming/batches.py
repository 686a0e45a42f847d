"""Tables that grow or change batch by batch, and are never seen half-way.

Every part of the store has one sub-folder per batch. A batch is committed by a
row that is written last. Readers see only committed batches, and a batch that was
stopped before its commit is written again over its own folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import path_exists

COMMITS = "commits"


class BatchStore:
    """Parts of one state under one folder; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, part: str, batch: int) -> str:
        return f"{self.path}/{part}/batch={int(batch)}"

    def last(self) -> dict | None:
        """The commit row of the latest batch, or None before the first."""
        if not path_exists(self.spark, f"{self.path}/{COMMITS}"):
            return None
        try:
            commits = self.spark.read.parquet(f"{self.path}/{COMMITS}")
        except Exception as err:
            # The first commit was stopped while it was written.
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        row = commits.orderBy(F.desc("batch")).first()
        return None if row is None else row.asDict()

    def write(self, part: str, batch: int, rows: DataFrame) -> DataFrame:
        """Write a part of a batch, over what a stopped run left, and return it read back."""
        path = self.folder(part, batch)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, batch: int, facts: Mapping[str, object], schema: str) -> None:
        """Make a batch visible; ``facts`` are what the next batch must know of it."""
        row = self.spark.createDataFrame([tuple(facts.values())], schema).coalesce(1)
        row.write.mode("overwrite").parquet(self.folder(COMMITS, batch))

    def snapshot(self, part: str, batch: int) -> DataFrame:
        """A part that each batch writes anew, as of ``batch``."""
        return self.spark.read.parquet(self.folder(part, batch))

    def history(self, part: str, batch: int) -> DataFrame:
        """A part to which each batch adds, up to and with ``batch``."""
        return self.spark.read.parquet(f"{self.path}/{part}").where(F.col("batch") <= batch).drop("batch")
