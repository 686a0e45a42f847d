"""Stage tables: write a stage once to the shared checkpoint folder and read it back.

A stage that several later steps read (the row table, the transaction table)
is written as Parquet under the session's checkpoint folder. Reading it back
cuts the lineage, so a lost executor costs a re-read instead of a recompute,
and every consumer prunes columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_folder


def checkpoint_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing older output) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class StageStore:
    """Stage tables of one run, in a fresh folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, purpose: str = "stages", folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_folder(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        return checkpoint_stage(df, self.path(name))

    def saver(self, name: str):
        """A one-argument function that stores a DataFrame under ``name``."""
        return lambda df: self.put(name, df)
