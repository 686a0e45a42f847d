"""The raw activity log: ordered sheets with two banner lines each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import blank_to_null
from tidewater.operators.ordering import DEFAULT_BLOCK_SIZE, sequence_log

# The ten data columns of a sheet, by position.
LOG_COLUMNS = ("vessel_raw", "col_1", "operation", "location", "country",
               "start_raw", "end_raw", "duration_raw", "draught_raw", "location_details")
BANNER_LINES = 2


def declare_log_columns(raw: DataFrame) -> DataFrame:
    """Name the sheet columns by position: ``sheet``, ``line_no``, then ten text columns.

    Export headers vary, so the data columns are taken by position and typed
    as text.
    """
    cols = raw.columns
    if len(cols) < 2 + len(LOG_COLUMNS):
        raise ValueError(f"a log sheet needs {2 + len(LOG_COLUMNS)} columns, got {len(cols)}")
    return raw.select(
        F.col(cols[0]).cast("string").alias("sheet"),
        F.col(cols[1]).cast("bigint").alias("line_no"),
        *[F.col(c).cast("string").alias(name) for c, name in zip(cols[2:], LOG_COLUMNS)],
    )


def data_lines(raw: DataFrame, banner_lines: int = BANNER_LINES) -> DataFrame:
    """Drop each sheet's banner lines (line numbers 1 and 2)."""
    return declare_log_columns(raw).where(F.col("line_no") > banner_lines)


def read_csv_sheets(spark: SparkSession, path: str, sheet_from: str = "file_name",
                    cells_span_lines: bool = True) -> DataFrame:
    """Headerless CSV sheet exports (one file per sheet) as log lines with positions.

    Returns ``sheet`` (the file name, or ``sheet_from`` of ``_metadata``),
    ``line_no`` (1-based position in the file, banner lines included) and the
    ten text columns; empty cells are null. Only ``*.csv`` files are read.

    Cells in quotes may hold line breaks. Such records can only be told apart
    from the start of a file, so a file is read by one task. Where no cell has
    line breaks, ``cells_span_lines=False`` lets large files be split over
    several tasks: every split is a block ordered by its start offset, and rows
    inside a split keep the order of an id taken at the scan. Line numbers are
    then a two-level count (block sizes, offsets by a window over the small
    block table, a row number inside each block), so no task holds a whole
    sheet.
    """
    schema = ", ".join(f"{c} string" for c in LOG_COLUMNS)
    scanned = (spark.read.schema(schema).option("header", "false").option("escape", '"')
               .option("mode", "PERMISSIVE").option("multiLine", str(cells_span_lines).lower())
               .option("pathGlobFilter", "*.csv").csv(path)
               .select(F.col(f"_metadata.{sheet_from}").alias("sheet"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_pos"),
                       *[blank_to_null(F.col(c)).alias(c) for c in LOG_COLUMNS]))
    blocks = scanned.groupBy("sheet", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("sheet").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("sheet", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("sheet", "_block").orderBy("_pos")
    numbered = scanned.withColumn("_rn", F.row_number().over(inside))
    # The block table grows with files x splits, so the join strategy is left to the
    # optimizer (AQE broadcasts it at run time when it is small).
    return (numbered.join(offsets, ["sheet", "_block"], "inner")
            .select("sheet", (F.col("_off") + F.col("_rn")).cast("bigint").alias("line_no"), *LOG_COLUMNS))


def read_parquet_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Parquet sheet exports as log lines with positions, like ``read_csv_sheets``.

    The files hold the ten text columns by position, banner lines included;
    empty cells are null. Only ``*.parquet`` files are read.
    """
    scanned = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    if len(scanned.columns) != len(LOG_COLUMNS):
        raise ValueError(f"a sheet export has {len(LOG_COLUMNS)} columns, got {len(scanned.columns)}")
    return scanned.select(
        F.col("_metadata.file_name").alias("sheet"), (F.col("_metadata.row_index") + 1).alias("line_no"),
        *[blank_to_null(F.col(f"`{c}`").cast("string")).alias(name) for c, name in zip(scanned.columns, LOG_COLUMNS)])
