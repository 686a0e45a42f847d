"""Ready-made jobs: each reads the pipeline's tables from a folder and returns a DataFrame.

Every function takes a SparkSession and the folder that holds the tables
``bunker_log``, ``port_prefixes``, ``anchorage_status``, ``weather_forecast``
and ``closure_rates`` (one Parquet file or folder each, named after the
table). The returned DataFrames are lazy unless a job's purpose is to write
output, in which case the output goes under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.measures import (ANCHORAGE, TRANSFER, extract_supplier, is_operation,
                                          parse_draught, parse_duration, recode_operation)
from tidewater.functions.text import normalize_location
from tidewater.functions.vessels import VESSEL_FIELDS, add_vessel
from tidewater.operators import audits, quality
from tidewater.operators.completion import fill_from_nearest, find_codes
from tidewater.operators.gaps import series_gaps
from tidewater.operators.periods import merge_spans
from tidewater.operators.dedup import flag_duplicate_rows as _flag_duplicate_rows
from tidewater.operators.ports import match_ports as _match_ports
from tidewater.operators.series import (clean_forecast, clean_status, collapse_forecast as _collapse_forecast,
                                        collapse_status as _collapse_status, unusable_rows)
from tidewater.operators.transactions import N_SLOTS, TX, number_slots, supplier_columns, transaction_rollup
from tidewater.operators.transactions import resolve_ports as _resolve_ports
from tidewater.operators.stays import anchorage_waits, closure_spells as _closure_spells
from tidewater.operators.windows import DEFAULT_RADII, hour_grid, probe_timestamp
from tidewater.plans import enrich as enrich_plan
from tidewater.plans import panels, reporting
from tidewater.plans import transactions as tx_plan
from tidewater.plans.preprocess import (DUPLICATE_LINE_KEY, add_time_columns, clean_rows,
                                        preprocess, segment)
from tidewater.sources import closure as closure_source
from tidewater.sources.delivery import Delivery, files_digest
from tidewater.sources.log_sheets import LOG_COLUMNS, data_lines, read_csv_sheets, read_parquet_sheets
from tidewater.session import new_run_folder
from tidewater.sources.stages import StageStore, checkpoint_stage
from tidewater.sources.stata import export_stata_files, format_dates, read_stata_files
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming.activity import add_sheets, rolling_counts, summaries_of
from tidewater.streaming.batches import BatchStore
from tidewater.streaming.log_ingest import RowTableStore, ingest_sheets
from tidewater.streaming.hourly import (HourlyTable, forecast_hour_updates, read_file_stream,
                                        run_hourly_stream, status_hour_updates)
from tidewater.streaming.revisions import revisions_of, take_reports
from tidewater.streaming.standing import changes_of, in_deliveries, take_deliveries

# Constraint propagation makes planning slow on the many parsed columns; it only
# infers extra not-null filters. The Java machine never compiles methods over 8,000
# bytes, so a step with many columns would run interpreted unless Spark splits it.
_SQL_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false", "spark.sql.codegen.hugeMethodLimit": "8000"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs' plans need."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# -- inputs ---------------------------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "bunker_log")


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "port_prefixes")


def _status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anchorage_status")


def _forecast(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_forecast")


def _segmented(spark: SparkSession, folder: str) -> DataFrame:
    return segment(_log(spark, folder))


def _rows(spark: SparkSession, folder: str, store: StageStore | None = None) -> DataFrame:
    """The row table, written once to the run's stage folder and read back."""
    store = store or StageStore(spark)
    return store.put("rows", preprocess(_log(spark, folder), _dictionary(spark, folder)))


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions before duplicate removal, for jobs that take a few of their columns.

    The row table is not written for them, so Spark types only the cells that count.
    """
    return tx_plan.summarize_transactions(preprocess(_log(spark, folder), _dictionary(spark, folder)))


def _duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of the transactions that take part in deduplication, written once."""
    return StageStore(spark).put("candidates", tx_plan.duplicate_candidates(_summaries(spark, folder)))


def _starts(spark: SparkSession, folder: str, store: StageStore | None = None,
            rows: DataFrame | None = None) -> DataFrame:
    """Port and rounded start of each surviving transaction, written once."""
    return _kept(store or StageStore(spark), _summaries(spark, folder) if rows is None
                 else tx_plan.summarize_transactions(rows), "port", "startdate", "starthour")


def _kept(store: StageStore, summaries: DataFrame, *columns: str) -> DataFrame:
    """These columns of the transactions that duplicate removal keeps, written once."""
    needed = dict.fromkeys((TX, "supplier_n", *tx_plan.DUPLICATE_KEY, *columns))
    before = store.put("summaries", summaries.select(*needed))
    return store.put("kept", tx_plan.keep_best(before).select(TX, *columns))


def _transactions(spark: SparkSession, folder: str, store: StageStore | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
    store = store or StageStore(spark)
    tx = tx_plan.build_transactions(_rows(spark, folder, store) if rows is None else rows)
    return store.put("transactions", tx)


def _final(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_plan.enrich(_transactions(spark, folder), _status(spark, folder),
                              _forecast(spark, folder))


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    """The window measures of the final table with the port and start they belong to."""
    return enrich_plan.enrich(_starts(spark, folder), _status(spark, folder), _forecast(spark, folder))


# -- row stage ------------------------------------------------------------

def read_log_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the log (banner lines dropped) with their 0-based position."""
    seq = _segmented(spark, folder)
    return seq.select("row_id", "sheet", "line_no", *LOG_COLUMNS)


def segment_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction id of every data line and the vessel text copied down its transaction."""
    seq = _segmented(spark, folder)
    return seq.select("row_id", "transaction_id", "vessel_filled", "is_first")


def extract_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel cells parsed into name, code, type, status and tonnages."""
    seq = _segmented(spark, folder).where(F.col("vessel_raw").isNotNull())
    parsed = add_vessel(seq.select("row_id", "vessel_raw"), "vessel_raw", "v")
    return parsed.select("row_id", *[F.col(f"v.{f}").alias(f) for f in VESSEL_FIELDS])


def extract_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end read as timestamps, rounded to the hour, with date and hour parts."""
    df = add_time_columns(_segmented(spark, folder))
    return df.select("row_id", "start_dt", "end_dt", "start_dt_round", "end_dt_round",
                     "startdate_round", "starthour_round", "enddate_round", "endhour_round")


def extract_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text durations in hours."""
    return _segmented(spark, folder).select(
        "row_id", parse_duration(F.col("duration_raw")).alias("duration_hours"))


def extract_draught(spark: SparkSession, folder: str) -> DataFrame:
    """Draught text in metres."""
    return _segmented(spark, folder).select("row_id", parse_draught(F.col("draught_raw")).alias("draught"))


def flag_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Operation with the typo recoded, and anchorage and transfer flags."""
    op = recode_operation(F.col("operation"))
    return _segmented(spark, folder).select(
        "row_id", op.alias("operation"), is_operation(op, ANCHORAGE).alias("is_anchorage"),
        is_operation(op, TRANSFER).alias("is_sts"))


def extract_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplying barge of transfer lines, from 'With <barge>' details."""
    op = recode_operation(F.col("operation"))
    return _segmented(spark, folder).select(
        "row_id", extract_supplier(F.col("location_details"), op).alias("supplier_raw"))


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Details text without spaces and no-break spaces, lower-cased."""
    return _segmented(spark, folder).select(
        "row_id", normalize_location(F.col("location_details")).alias("location_norm"))


def match_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Anchorage of every line by ordered prefix lookup in the dictionary."""
    lines = StageStore(spark).put("lines", _segmented(spark, folder).select("row_id", "location_details"))
    df = _match_ports(lines, "location_details", _dictionary(spark, folder))
    return df.select("row_id", "port_matched", "port_raw")


def flag_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines across the whole log, the first of each kept."""
    seq = _segmented(spark, folder).withColumns({
        "vessel_raw": F.col("vessel_filled"), "operation": recode_operation(F.col("operation"))})
    store = StageStore(spark)
    lines = store.put("lines", seq.select("row_id", *DUPLICATE_LINE_KEY))
    return _flag_duplicate_rows(lines, DUPLICATE_LINE_KEY, store).select("row_id", "is_duplicate")


def preprocess_log(spark: SparkSession, folder: str, audit_dir: str | None = None) -> DataFrame:
    """The typed row table, one row per data line.

    Also writes the audits of lines moved into the next day by rounding, of
    anchorage texts without a match and of repeated lines, each to its own
    folder under ``audit_dir`` (default: a fresh run folder).
    """
    rows = _rows(spark, folder)
    reporting.write_audit_tables(reporting.row_audits(rows), audit_dir or new_run_folder(spark, "audits"))
    return rows


def row_table_from_files(spark: SparkSession, dictionary: DataFrame, csv_dir: str | None = None,
                         parquet_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The row table of a folder of sheet exports, ordered by file name and place in the file.

    Exports may be CSV files, Parquet files or both; together they are one
    log. Each opens with two banner lines. The row table is written to
    ``out_dir`` (default: a fresh run folder) and returned from there.
    """
    found = [read(spark, path) for read, path in ((read_csv_sheets, csv_dir), (read_parquet_sheets, parquet_dir)) if path]
    if not found:
        raise ValueError("name a folder of CSV or of Parquet exports")
    lines = found[0] if len(found) == 1 else found[0].union(found[1])
    prepare_session(spark)
    return checkpoint_stage(preprocess(lines, dictionary), out_dir or new_run_folder(spark, "row_table"))


# -- transaction stage ----------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(_rows(spark, folder))


def transaction_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest rounded start, latest rounded end and elapsed whole hours per transaction."""
    return transaction_rollup(_clean(spark, folder)).select(
        TX, "startdate", "starthour", "enddate", "endhour", "duration")


def first_known_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """First non-null vessel fields and draught per transaction, in log order."""
    return transaction_rollup(_clean(spark, folder)).select(
        TX, "vessel_name", "vessel_code", "vessel_type", "in_service_commission", "dwt", "gt", "draught")


def resolve_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen anchorage and location lists per transaction."""
    clean = _clean(spark, folder)
    ids = clean.select(TX).distinct()
    ports = _resolve_ports(clean)
    return (ids.join(ports, TX, "left")
            .select(TX, "port", F.coalesce("port_multi_flag", F.lit(0)).cast("int").alias("port_multi_flag"),
                    "port_all_matched", "unmatched_port"))


def transaction_sts_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer lines as numbered slots per transaction."""
    return number_slots(_clean(spark, folder))


def count_sts(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer records per transaction."""
    return transaction_rollup(_clean(spark, folder)).select(TX, "supplier_n")


def max_sts_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of transfer slots of any transaction."""
    counts = transaction_rollup(_clean(spark, folder))
    return counts.agg(F.coalesce(F.max("supplier_n"), F.lit(0)).cast("bigint").alias("n_slots"))


def total_sts_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of rounded slot hours per transaction."""
    return transaction_rollup(_clean(spark, folder)).select(TX, "duration_STS")


def last_sts_end(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded end of each transaction's last transfer slot."""
    return transaction_rollup(_clean(spark, folder)).select(
        TX, "end_STS_final", "endhour_STS_final")


def build_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per surviving transaction, with its first nine transfers in numbered slots."""
    return _transactions(spark, folder)


def compare_log_versions(old_log: DataFrame, new_log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Which transactions a corrected export of the log adds, removes or changes against the one before."""
    store = StageStore(prepare_session(new_log.sparkSession), "versions")
    # The rows are not written, as only a few of their columns count here.
    kept = [tx_plan.keep_best(store.put(name, tx_plan.summarize_transactions(preprocess(log, dictionary)).select(
        TX, *tx_plan.DUPLICATE_KEY, "supplier_n", "duration_STS"))) for name, log in (("old", old_log), ("new", new_log))]
    return tx_plan.compare_transactions(*kept)


def rank_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every candidate within its duplicate group; 1 is kept."""
    return tx_plan.rank_duplicate_transactions(_duplicate_candidates(spark, folder))


def classify_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups labelled real or shell, with the kept member marked."""
    return tx_plan.classify_duplicate_groups(_duplicate_candidates(spark, folder))


# -- audits ---------------------------------------------------------------

def count_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose start or end time could not be read."""
    return audits.parse_failure_counts(add_time_columns(data_lines(_log(spark, folder))))


def sample_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten distinct unreadable start texts in log order."""
    return audits.parse_failure_sample(add_time_columns(_segmented(spark, folder)))


def audit_cross_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose start or end rounding crosses midnight."""
    df = add_time_columns(_segmented(spark, folder)).withColumn(
        "operation", recode_operation(F.col("operation")))
    return audits.audit_cross_day(df)


def audit_unmatched_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct anchorage texts matching no dictionary prefix."""
    lines = data_lines(_log(spark, folder)).withColumn("operation", recode_operation(F.col("operation")))
    lines = lines.withColumn("is_anchorage", is_operation(F.col("operation"), ANCHORAGE))
    texts = lines.where("is_anchorage = 1").select("location_details", "is_anchorage").distinct()
    return audits.audit_unmatched_ports(
        _match_ports(texts, "location_details", _dictionary(spark, folder), "location_details"))


def audit_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines flagged as repeats."""
    return audits.audit_duplicate_rows(_rows(spark, folder))


def audit_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Members of duplicate transaction groups with their class."""
    store = StageStore(spark)
    before = store.put("transactions_before_dedup",
                       tx_plan.transactions_before_dedup(_rows(spark, folder, store)))
    classes = tx_plan.classify_duplicate_groups(tx_plan.duplicate_candidates(before))
    return audits.audit_duplicate_transactions(before, classes)


def audit_multi_port(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose anchorage lines matched several anchorages."""
    return audits.audit_multi_port(_transactions(spark, folder))


def audit_multi_sts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with more than one transfer."""
    return audits.audit_multi_sts(_transactions(spark, folder))


def audit_repeated_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions where one supplier fills several slots."""
    return audits.audit_repeated_supplier(_transactions(spark, folder))


# -- hourly series and windows --------------------------------------------

def read_closure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Closure share and open probability per weather index."""
    return closure_source.read_closure_table(read_table(spark, folder, "closure_rates"))


def _set_unusable_aside(spark: SparkSession, clean: DataFrame, path: str | None) -> DataFrame:
    unusable_rows(clean).write.mode("overwrite").parquet(path or new_run_folder(spark, "quarantine"))
    return clean


def clean_status_series(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed and scored status reports.

    Reports without a port, date or hour are also written to the folder
    ``quarantine`` (default: a fresh run folder), for someone to look at.
    """
    return _set_unusable_aside(spark, clean_status(_status(spark, folder)), quarantine)


def clean_forecast_series(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed and scored forecasts; unusable ones are also written to ``quarantine``."""
    return _set_unusable_aside(spark, clean_forecast(_forecast(spark, folder)), quarantine)


def collapse_status(spark: SparkSession, folder: str) -> DataFrame:
    """One open/closed value per anchorage and hour."""
    return _collapse_status(clean_status(_status(spark, folder)))


def collapse_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast openness per anchorage and hour."""
    return _collapse_forecast(clean_forecast(_forecast(spark, folder)))


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    tx = _starts(spark, folder).where(F.col("port").isNotNull() & F.col("startdate").isNotNull())
    return hour_grid(tx.select(TX, "port", probe_timestamp().alias("probe_ts")))


def expand_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 49 hours around each matchable transaction's start."""
    return _grid(spark, folder).select(TX, F.col("offset").cast("int"), "port", "match_ts",
                                       "match_date", "match_hour", "in_6", "in_12", "in_24")


def lookup_hourly_status(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed status attached to every hour of every window."""
    status = _collapse_status(clean_status(_status(spark, folder))).select(
        "port", F.col("obs_date").alias("match_date"), F.col("obs_hour").alias("match_hour"),
        "is_open", F.lit(1).alias("matched"))
    grid = _grid(spark, folder).join(status, ["port", "match_date", "match_hour"], "left")
    return grid.select(TX, F.col("offset").cast("int"),
                       F.coalesce("matched", F.lit(0)).cast("int").alias("matched"), "is_open")


def anchor_open_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Observed open hours of each transaction's anchorage within 6, 12 and 24 hours."""
    out = enrich_plan.anchor_open_hours(_starts(spark, folder), _status(spark, folder))
    return out.select(TX, *enrich_plan.anchor_columns())


def forecast_open_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast openness sums of each transaction's anchorage within 6, 12 and 24 hours."""
    out = enrich_plan.forecast_open_hours(_starts(spark, folder), _forecast(spark, folder))
    return out.select(TX, *enrich_plan.weather_columns())


def anchor_open_hours_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log and status straight to open hours, without removing duplicate transactions."""
    tx = StageStore(spark).put("starts", _summaries(spark, folder).select(TX, "port", "startdate", "starthour"))
    out = enrich_plan.anchor_open_hours(tx, _status(spark, folder))
    return out.select(TX, "port", "startdate", "starthour", *enrich_plan.anchor_columns())


def forecast_known_at_start(spark: SparkSession, folder: str) -> DataFrame:
    """Open hours of the next day as forecasts known at each transaction's start promised them, and as observed."""
    return enrich_plan.known_forecasts(_starts(spark, folder), _status(spark, folder), _forecast(spark, folder))


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The final table: transactions with anchorage and forecast window measures."""
    return _final(spark, folder)


# -- activity and series coverage -----------------------------------------

def supplier_work_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous work periods of each supplying barge, with the most transfers it had at once.

    Covers the transfers of all transactions that are kept as no duplicates.
    """
    store = StageStore(spark)
    rows = _rows(spark, folder, store)
    kept = _kept(store, tx_plan.summarize_transactions(rows))
    transfers = clean_rows(rows).where((F.col("is_sts") == 1) & (F.col("start_dt") < F.col("end_dt")))
    transfers = store.put("transfers", transfers.join(kept, TX, "left_semi").select(
        TX, F.col("supplier_raw").alias("supplier"), "start_dt", "end_dt"))
    return merge_spans(transfers, "supplier", "start_dt", "end_dt", TX).withColumnsRenamed(
        {"n_spans": "n_transfers", "n_members": "n_transactions"})


def audit_series_gaps(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Hours that transactions needed and the anchorage or weather series lacked, as gaps.

    The gaps are written to the table ``log_dir`` (default: a fresh run
    folder), also when there are none, and returned from there.
    """
    store = StageStore(spark)
    probes = enrich_plan.with_probe(_starts(spark, folder, store))
    known = [hours.select(F.lit(source).alias("source"), "port", "hour_idx") for source, hours in (
        ("anchorage", enrich_plan.status_hours(_status(spark, folder))),
        ("weather", enrich_plan.forecast_hours(_forecast(spark, folder))))]
    names = spark.range(1).select(F.explode(F.array(F.lit("anchorage"), F.lit("weather"))),
                                  F.lit(None).cast("string"), F.lit(None).cast("bigint"))
    gaps = series_gaps(probes, known[0].union(known[1]).union(names), max(DEFAULT_RADII), store)
    return checkpoint_stage(gaps, log_dir or new_run_folder(spark, "series_gaps"))


def closure_share_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """The closure table rebuilt from reports and forecasts: closure share per index and anchorage."""
    return panels.closure_share_by_index(_status(spark, folder), _forecast(spark, folder), _dictionary(spark, folder))


def anchorage_day_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Refuelling activity, observed and forecast open hours per anchorage and day."""
    return panels.anchorage_day_panel(_transactions(spark, folder), _status(spark, folder),
                                      _forecast(spark, folder), _dictionary(spark, folder))


def _stays(spark: SparkSession, folder: str, build) -> DataFrame:
    store = StageStore(spark)
    rows = _rows(spark, folder, store)
    return build(clean_rows(rows), _starts(spark, folder, store, rows),
                 enrich_plan.status_hours(_status(spark, folder)), store)


def refuelling_waits(spark: SparkSession, folder: str) -> DataFrame:
    """How long each vessel lay at anchor before its first transfer, closed hours and others waiting included."""
    return _stays(spark, folder, anchorage_waits)


def closure_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of closed hours per anchorage, with vessels held and transfers started in it."""
    return _stays(spark, folder, _closure_spells)


def complete_vessel_details(spark: SparkSession, folder: str) -> DataFrame:
    """Code, type and tonnages of each transaction's vessel, gaps filled from its other transactions."""
    store = StageStore(spark)
    details = ["vessel_type", "dwt", "gt"]
    own = _kept(store, _summaries(spark, folder), "vessel_code", *details, "vessel_raw").withColumnRenamed(
        "vessel_raw", "vessel_text")
    coded = store.put("coded", find_codes(own).drop("vessel_text"))
    return fill_from_nearest(coded, "vessel_code", TX, details).select(
        TX, "vessel_code", "code_source", *details, "n_completed")


# -- quality checks -------------------------------------------------------

def check_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return quality.transaction_counts(rows, tx_plan.build_transactions(rows))


def check_sts_conservation(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return quality.sts_conservation(rows, tx_plan.build_transactions(rows))


def check_supplier_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return quality.supplier_count_mismatches(rows, tx_plan.build_transactions(rows))


def check_duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duration_total_mismatches(_transactions(spark, folder))


def check_last_sts(spark: SparkSession, folder: str) -> DataFrame:
    store = StageStore(spark)
    rows = _rows(spark, folder, store)
    tx = _kept(store, tx_plan.summarize_transactions(rows), "supplier_n", "end_STS_final", "endhour_STS_final")
    return quality.last_sts_mismatches(rows, tx)


def check_ports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.port_coverage(_transactions(spark, folder), _dictionary(spark, folder))


def check_anchor_matching(spark: SparkSession, folder: str) -> DataFrame:
    return quality.anchor_matching(_measured(spark, folder))


def check_weather_matching(spark: SparkSession, folder: str) -> DataFrame:
    return quality.weather_matching(_measured(spark, folder))


def check_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.window_coverage(_measured(spark, folder))


def check_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the cross-day and unmatched-anchorage audits."""
    cross = audit_cross_day(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = audit_unmatched_ports(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"))
    return (cross.select(F.lit("cross_day").alias("audit"), F.col("n_rows").cast("bigint"))
            .unionByName(unmatched.select(F.lit("unmatched_ports").alias("audit"),
                                          F.col("n_rows").cast("bigint"))))


WINDOW_MEASURES = ("openhour_6", "openhour_12", "openhour_24",
                   "openhourf_6_v1", "openhourf_12_v1", "openhourf_24_v1",
                   "openhourf_6_v2", "openhourf_12_v2", "openhourf_24_v2")


def summarize_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.summarize_columns(_measured(spark, folder), WINDOW_MEASURES)


def stage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact volume counters of the row and transaction stages."""
    store = StageStore(spark)
    rows = _rows(spark, folder, store)
    tx = _kept(store, tx_plan.transactions_before_dedup(rows), "port", "port_multi_flag", *supplier_columns())
    r = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(TX).cast("bigint").alias("n_transactions"),
        F.count_if(F.col("is_duplicate") == 1).cast("bigint").alias("n_duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("is_duplicate") == 0, F.col("is_anchorage"))), F.lit(0))
        .cast("bigint").alias("n_anchorage"),
        F.coalesce(F.sum(F.when(F.col("is_duplicate") == 0, F.col("is_sts"))), F.lit(0))
        .cast("bigint").alias("n_sts"))
    t = tx.agg(F.count(F.lit(1)).cast("bigint").alias("n_final"),
               F.count_distinct("port").cast("bigint").alias("n_ports"),
               F.count_if(F.col("port_multi_flag") == 1).cast("bigint").alias("n_multi_port"))
    suppliers = (tx.select(F.explode(F.array(*supplier_columns())).alias("s"))
                 .agg(F.count_distinct("s").cast("bigint").alias("n_suppliers")))
    return quality.side_by_side(r, t, suppliers).select(
        "n_rows", "n_transactions", "n_duplicate_rows", "n_anchorage", "n_sts", "n_final",
        "n_suppliers", "n_ports", "n_multi_port")


def approx_distinct_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vessels, suppliers, locations and transactions (HyperLogLog++)."""
    rows = _rows(spark, folder)
    rsd = 0.01  # an error of 5 percent is five standard deviations away
    return rows.agg(
        F.approx_count_distinct("vessel_code", rsd).cast("bigint").alias("n_vessel_codes"),
        F.approx_count_distinct("supplier_raw", rsd).cast("bigint").alias("n_suppliers"),
        F.approx_count_distinct("location_details", rsd).cast("bigint").alias("n_locations"),
        F.approx_count_distinct(TX, rsd).cast("bigint").alias("n_transactions"))


# -- audit output and report ----------------------------------------------

def _run_stages(spark: SparkSession, folder: str, store: StageStore) -> dict[str, DataFrame]:
    """Row table, transactions before and after duplicate removal, each written once."""
    rows = _rows(spark, folder, store)
    before = store.put("transactions_before_dedup", tx_plan.transactions_before_dedup(rows))
    alike = tx_plan.likely_duplicates(before, store)
    final_tx = store.put("transactions", tx_plan.drop_duplicates(before, alike, store))
    return {"rows": rows, "before": before, "transactions": final_tx, "alike": alike}


def write_audits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every audit table to its own folder and return (audit, n_rows).

    ``out_dir`` defaults to a fresh run folder under the session's checkpoint
    folder. Each audit replaces older output, empty ones included.
    """
    store = StageStore(spark)
    st = _run_stages(spark, folder, store)
    tables = reporting.audit_tables(st["rows"], st["before"], st["transactions"], st["alike"])
    return reporting.write_audit_tables(tables, out_dir or new_run_folder(spark, "audits"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes, check verdicts, match rates, means and coverage of one run."""
    store = StageStore(spark)
    rows = _rows(spark, folder, store)
    starts = ["port", "startdate", "starthour"]
    tx = _kept(store, tx_plan.transactions_before_dedup(rows), *starts, "port_multi_flag", *tx_plan.SUMMARY_COLUMNS,
               *[f"duration_STS{k}" for k in range(1, N_SLOTS + 1)])
    final = store.put("final", enrich_plan.enrich(tx.select(TX, *starts), _status(spark, folder), _forecast(spark, folder)))
    return reporting.quality_report(rows, tx, final, _dictionary(spark, folder))


def deliver_dataset(spark: SparkSession, folder: str, out_dir: str | None = None,
                    weights: dict[int, float] | None = None) -> DataFrame:
    """Deliver the row, transaction and final tables, every audit and the quality report to ``out_dir``.

    Returns (table_name, n_rows) for all but the report. Called again after a
    stop, it goes on from the last finished table. Tables whose input files or
    parameters (``weights``: open probability by weather index) have changed are
    made anew, the others are left as they are.
    """
    prepare_session(spark)
    names = ("bunker_log", "port_prefixes", "anchorage_status", "weather_forecast")
    log, ports, status, forecast = [files_digest(spark, table_path(folder, name)) for name in names]
    out = Delivery(spark, out_dir or new_run_folder(spark, "delivery"))
    rows = out.table("row_table", lambda: preprocess(_log(spark, folder), _dictionary(spark, folder)), (), log, ports)
    before = out.table("transactions_before_dedup", lambda: tx_plan.transactions_before_dedup(rows), ("row_table",))
    # Made when the first unfinished table asks for them.
    store = StageStore(spark, "duplicates")
    alike = functools.cache(lambda: tx_plan.likely_duplicates(before, store))
    tx = out.table("transactions", lambda: tx_plan.drop_duplicates(before, alike(), store), ("transactions_before_dedup",))
    final = out.table("final_table", lambda: enrich_plan.enrich(
        tx, _status(spark, folder), _forecast(spark, folder), weights), ("transactions",), status, forecast, weights)
    audit = functools.cache(lambda: reporting.audit_tables(rows, before, tx, alike()))
    written = {name: out.table(name, lambda name=name: audit()[name], ("row_table", "transactions"))
               for name in reporting.AUDIT_NAMES}
    out.table("quality_report", lambda: reporting.quality_report(rows, tx, final, _dictionary(spark, folder), written),
              ("row_table", "final_table"), ports)
    delivered = ("row_table", "transactions", "final_table", *reporting.AUDIT_NAMES)
    return spark.createDataFrame([(name, out.sizes[name]) for name in delivered], "table_name string, n_rows bigint")


# -- streams --------------------------------------------------------------

def _stream_table(spark: SparkSession, folder: str, name: str, build, out_dir: str | None,
                  files_per_trigger: int | None) -> DataFrame:
    base = out_dir or new_run_folder(spark, f"stream_{name}")
    schema = read_table(spark, folder, name).schema
    # The braces make the path a pattern, which a stream may read whether the
    # table is one file or a folder of part files.
    source = read_file_stream(spark, table_path(folder, f"{{{name}}}"), schema, files_per_trigger)
    table = HourlyTable(f"{base}/table")
    run_hourly_stream(build(source), table, f"{base}/checkpoint")
    return table.current(spark)


def stream_status_hours(spark: SparkSession, folder: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Hourly open/closed state per anchorage, kept by a stream over the status reports.

    Runs the stream over the reports present now and returns the upserted
    table. With the same ``out_dir`` a later call resumes from the checkpoint
    and takes only reports that arrived since.
    """
    return _stream_table(spark, folder, "anchorage_status", status_hour_updates, out_dir,
                         files_per_trigger)


def stream_forecast_hours(spark: SparkSession, folder: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Hourly forecast openness per anchorage, kept by a stream over the forecasts."""
    return _stream_table(spark, folder, "weather_forecast", forecast_hour_updates, out_dir,
                         files_per_trigger)


def open_hour_revisions(spark: SparkSession, folder: str, store_dir: str | None = None,
                        through: dt.date | None = None) -> DataFrame:
    """Observed open hours of every transaction as status reports arrived, one row per revision.

    Takes in the reports received up to the day ``through`` (default: all)
    that the store in ``store_dir`` doesn't have yet. Calling it again as
    reports arrive, or after a stop, goes on from the last finished batch.
    """
    starts = enrich_plan.with_probe(_starts(spark, folder)).where(F.col("probe_idx").isNotNull()).select(TX, "port", "probe_idx")
    store = BatchStore(spark, store_dir or new_run_folder(spark, "open_hours"))
    take_reports(store, starts, _status(spark, folder), through)
    return revisions_of(store, starts)


def rolling_distinct_counters(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Distinct vessels, suppliers and locations of the last 1, 7 and 30 days, for every day with activity.

    Sheets that the store in ``store_dir`` has no summary of are read once;
    all counts come from the summaries and are off by a few percent at most.
    """
    store = BatchStore(spark, store_dir or new_run_folder(spark, "activity"))
    add_sheets(store, _log(spark, folder))
    return rolling_counts(summaries_of(store))


def transaction_changes(spark: SparkSession, folder: str, store_dir: str | None = None,
                        through: int | None = None, n_deliveries: int = 24) -> DataFrame:
    """What each delivery of the log added to, changed in or dropped from the deduplicated transactions.

    The log arrives in ``n_deliveries`` equal parts. Takes in those up to
    ``through`` (default: all) that the store in ``store_dir`` doesn't have yet;
    called again, it goes on from the last finished batch.
    """
    store = BatchStore(spark, store_dir or new_run_folder(spark, "standing"))
    # The row table is not written, so Spark types only the cells that count.
    rows = preprocess(_log(spark, folder), _dictionary(spark, folder))
    take_deliveries(store, in_deliveries(rows, n_deliveries), through)
    return changes_of(store)


def incremental_log_ingest(spark: SparkSession, folder: str, store_dir: str | None = None,
                           sheets: DataFrame | None = None) -> DataFrame:
    """Append the log sheets not yet ingested to the row table in ``store_dir``; return the table.

    ``sheets`` are the lines that have arrived (default: the whole
    ``bunker_log`` table of ``folder``); sheets already in the store are
    skipped, so calling this again as sheets arrive keeps the row table
    current without reprocessing old sheets.
    """
    prepare_session(spark)
    store = RowTableStore(spark, store_dir or new_run_folder(spark, "row_table"))
    raw = _log(spark, folder) if sheets is None else sheets
    ingest_sheets(spark, raw, _dictionary(spark, folder), store)
    return store.row_table()


# -- files from statistical software --------------------------------------

SERIES_TABLES = ("anchorage_status", "weather_forecast")


def read_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series read in parallel from ``.dta`` files, collapsed onto one hourly table.

    ``folder`` holds one sub-folder of ``.dta`` files per series
    (``anchorage_status``, ``weather_forecast``), with the columns of the
    series tables. Returns per anchorage and hour the observed status
    (``a_cov`` 1 when reported, ``is_open``) and the forecast (``f_cov``,
    ``open_v1``, ``open_v2``), the input of the window measures.
    """
    schemas = {
        "anchorage_status": "report_id bigint, port string, date_numeric int, hour string, "
                            "status string, received_at timestamp_ntz",
        "weather_forecast": "forecast_id bigint, port string, date_numeric int, hour string, "
                            "windex string, issued_at timestamp_ntz",
    }
    series = {name: read_stata_files(spark, f"{folder.rstrip('/')}/{name}", schemas[name])
              for name in SERIES_TABLES}
    return enrich_plan.hourly_spine(series["anchorage_status"], series["weather_forecast"])


def export_final_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                       rows_per_file: int = 100_000) -> DataFrame:
    """The final table written as ``.dta`` files, dates as ``YYYY-MM-DD`` text.

    The final table is written once to the run's stage folder, then every
    partition writes its own files of at most ``rows_per_file`` rows.
    Returns the manifest (file, n_rows); the files are written when it is
    evaluated.
    """
    store = StageStore(spark)
    final = store.put("final", _final(spark, folder))
    target = out_dir or new_run_folder(spark, "final_dta")
    return export_stata_files(format_dates(final), target, rows_per_file)
