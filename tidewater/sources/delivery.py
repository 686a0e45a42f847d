"""Tables delivered to one folder, each done once for the same input and parameters.

Beside the tables lies a record for each of them: what it was made from, and how many
rows it has. What it was made from is a digest over the files of the input, the
parameters and the tables before it, so a change in any of them shows in every table
that depends on it. The record is withdrawn before a table is written and made anew
after it, so a table that was stopped half-way has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.stages import checkpoint_stage
from tidewater.sources.tables import path_exists

_RECORDS = "_records"
_RECORD = "digest string, n_rows bigint"


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest over names, sizes and times of the files of a table; it reads none of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    n, mixed = files.select(F.xxhash64(name, "length", "modificationTime").alias("h")).agg(
        F.count("*"), F.expr("bit_xor(h)")).first()
    return f"{n} {mixed}"


class Delivery:
    """Tables under ``folder``; one run writes there at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.digests: dict[str, str] = {}
        self.sizes: dict[str, int] = {}

    def table(self, name: str, build: Callable[[], DataFrame], after: tuple[str, ...] = (), *given: object) -> DataFrame:
        """The table ``name``, built unless it is there already.

        It depends on the tables ``after``, named in this run before it, and
        on ``given``: digests of input files, and parameters.
        """
        parts = [name, *[self.digests[t] for t in after], *map(repr, given)]
        digest = hashlib.sha256("\n".join(parts).encode()).hexdigest()
        path = f"{self.folder}/{name}"
        size = self._recorded(name, digest)
        if size is None:
            self._record(name, None, None)
            size = checkpoint_stage(build(), path).count()
            self._record(name, digest, size)
        self.digests[name], self.sizes[name] = digest, size
        return self.spark.read.parquet(path)

    def _recorded(self, name: str, digest: str) -> int | None:
        """Rows of the finished table with this digest, else None."""
        path = f"{self.folder}/{_RECORDS}/{name}"
        if not path_exists(self.spark, path):
            return None
        # A record whose writing was stopped has no rows.
        record = self.spark.read.schema(_RECORD).parquet(path).first()
        return record["n_rows"] if record and record["digest"] == digest else None

    def _record(self, name: str, digest: str | None, n_rows: int | None) -> None:
        row = self.spark.createDataFrame([(digest, n_rows)], _RECORD)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{_RECORDS}/{name}")
