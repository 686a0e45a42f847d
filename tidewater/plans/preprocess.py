"""Row stage: the raw ordered log to one typed row per data line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.measures import (ANCHORAGE, TRANSFER, draught_number, duration_from_units, duration_units,
                                          extract_supplier, is_operation, recode_operation)
from tidewater.functions.text import read_decimal, strip_cells
from tidewater.functions.times import parse_timestamp, round_to_hour
from tidewater.functions.vessels import VESSEL_FIELDS, add_vessel
from tidewater.operators.dedup import flag_duplicate_rows
from tidewater.operators.ordering import DEFAULT_BLOCK_SIZE, sequence_log
from tidewater.operators.ports import anchorage_text, find_ports, ports_of_texts
from tidewater.sources.log_sheets import LOG_COLUMNS, data_lines
from tidewater.sources.stages import StageStore

ROW_COLUMNS = (
    "row_id", "transaction_id", "is_duplicate",
    "vessel_raw", "vessel_name", "vessel_code", "vessel_type",
    "in_service_commission", "dwt", "gt", "draught",
    "operation", "is_anchorage", "is_sts",
    "start_raw", "end_raw", "duration_raw", "duration_hours",
    "start_dt", "end_dt", "start_dt_round", "end_dt_round",
    "startdate_round", "starthour_round", "enddate_round", "endhour_round",
    "location_details", "supplier_raw", "port_matched", "port_raw",
)

# A repeated line: same filled vessel text, recoded operation, raw times and details.
DUPLICATE_LINE_KEY = ("vessel_raw", "operation", "start_raw", "end_raw", "location_details")


def _rounded(start: Column, end: Column) -> dict[str, Column]:
    return {"start_dt_round": round_to_hour(start), "end_dt_round": round_to_hour(end)}


def _hour_parts(start: Column, end: Column) -> dict[str, Column]:
    return {"startdate_round": F.to_date(start), "starthour_round": F.hour(start),
            "enddate_round": F.to_date(end), "endhour_round": F.hour(end)}


def add_time_columns(df: DataFrame) -> DataFrame:
    """Parsed and rounded start and end times with their date and hour parts.

    Built in stages (stripped text, timestamp, rounded), so that each is
    computed once per value.
    """
    df = df.withColumns({"_start_s": strip_cells(F.col("start_raw")), "_end_s": strip_cells(F.col("end_raw"))})
    df = df.withColumns({f"{side}_dt": parse_timestamp(F.col(f"_{side}_s"), stripped=True) for side in ("start", "end")})
    df = df.drop("_start_s", "_end_s").withColumns(_rounded(F.col("start_dt"), F.col("end_dt")))
    return df.withColumns(_hour_parts(F.col("start_dt_round"), F.col("end_dt_round")))


def type_lines(lines: DataFrame) -> DataFrame:
    """Add every field that the line alone decides, except the vessel.

    Each step computes its values once for the next. The columns of ``lines``
    pass through the steps as one, which is copied in one go.
    """
    def cell(name: str) -> Column:
        return F.col(f"_line.{name}")

    kept = lines.columns
    df = lines.select(
        F.struct(*kept).alias("_line"), strip_cells(F.col("start_raw")).alias("_start"), strip_cells(F.col("end_raw")).alias("_end"),
        strip_cells(F.col("duration_raw")).alias("_duration"), draught_number(strip_cells(F.col("draught_raw"))).alias("_draught"),
        strip_cells(F.col("location_details")).alias("_details"))
    operation = cell("operation")
    df = df.select(
        "_line", "_duration", *[c.alias(f"_{unit}") for unit, c in duration_units(F.col("_duration")).items()],
        parse_timestamp(F.col("_start"), stripped=True).alias("start_dt"),
        parse_timestamp(F.col("_end"), stripped=True).alias("end_dt"),
        read_decimal(F.col("_draught")).alias("draught"),
        is_operation(operation, ANCHORAGE).alias("is_anchorage"), is_operation(operation, TRANSFER).alias("is_sts"),
        extract_supplier(F.col("_details"), operation, stripped=True).alias("supplier_raw"),
        anchorage_text(F.col("_details"), stripped=True).alias("port_raw"))
    own = ["start_dt", "end_dt", "draught", "is_anchorage", "is_sts", "supplier_raw", "port_raw"]
    hours = duration_from_units(*[F.col(f"_{part}") for part in ("duration", "days", "hours", "minutes")])
    df = df.select("_line", *own, hours.alias("duration_hours"),
                   *[c.alias(name) for name, c in _rounded(F.col("start_dt"), F.col("end_dt")).items()])
    return df.select(*[cell(c) for c in kept], *own, "duration_hours", "start_dt_round", "end_dt_round",
                     *[c.alias(name) for name, c in _hour_parts(F.col("start_dt_round"), F.col("end_dt_round")).items()])


def segment(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Data lines with row_id, transaction_id, is_first and the vessel text filled down."""
    seq = sequence_log(data_lines(lines), marker="vessel_raw", block_size=block_size)
    return seq.withColumn("vessel_filled", F.col("carried"))


def add_vessel_record(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the vessel cell with its parsed fields, as carried down a transaction."""
    return add_vessel(df, text, "_parsed").withColumn(
        name, F.when(F.col(text).isNotNull(), F.struct(F.col(text).alias("text"), F.col("_parsed").alias("parsed")))
    ).drop("_parsed")


def number_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, open_vessel: str | None = None) -> DataFrame:
    """The data lines numbered, with the parsed vessel filled down each transaction.

    The vessel cell is parsed only on the lines that carry it. Lines before the
    first one belong to ``open_vessel``, if any. All other cells stay text.
    """
    seq = sequence_log(lines, marker="vessel_raw", carry=add_vessel_record, block_size=block_size, open_marker=open_vessel)
    return seq.select("row_id", "transaction_id", F.col("carried.text").alias("vessel_raw"),
                      *[F.col(f"carried.parsed.{f}").alias(f) for f in VESSEL_FIELDS],
                      recode_operation(F.col("operation")).alias("operation"),
                      "start_raw", "end_raw", "duration_raw", "draught_raw", "location_details")


def ports_of_lines(numbered: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Row id and anchorage of the numbered lines that name a known one."""
    return find_ports(numbered.select("row_id", anchorage_text(F.col("location_details")).alias("port_raw")), dictionary)


def preprocess(lines: DataFrame, dictionary: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The 30-column row table: segmented, typed, port-matched, repeats flagged.

    The numbered lines are written once. The search for repeats and that for
    ports read only their columns of them, and write their small results: the
    ids of repeats and the port of each text. While these are small enough to send
    to every task, the lines stay where they are, those of a transaction together.
    """
    store = StageStore(lines.sparkSession, "numbered")
    numbered = store.put("lines", number_lines(data_lines(lines), block_size))
    ports = store.put("ports", ports_of_texts(numbered, dictionary))
    flagged = flag_duplicate_rows(numbered, DUPLICATE_LINE_KEY, store)
    return type_lines(flagged.join(ports, "location_details", "left")).select(*ROW_COLUMNS)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Rows that are not repeats; every transaction aggregate starts here."""
    return rows.where(F.col("is_duplicate") == 0)


__all__ = ["ROW_COLUMNS", "LOG_COLUMNS", "segment", "type_lines", "number_lines", "ports_of_lines", "preprocess",
           "clean_rows", "add_time_columns"]
