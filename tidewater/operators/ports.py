"""Anchorage resolution: ordered prefix lookup in a port dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_location, strip_cells


def anchorage_text(details: Column, stripped: bool = False) -> Column:
    """The stripped details text when it starts with 'at ' in any case, else null."""
    r = details if stripped else strip_cells(details)
    return F.when(r.rlike("^(?i)at "), r)


def matching_key(port_raw: Column) -> Column:
    """Normalised text with the leading 'at' removed, as compared to prefixes."""
    n = normalize_location(port_raw)
    return F.when(n.startswith("at"), F.substring(n, 3, 1 << 30)).otherwise(n)


def ports_of_keys(keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The port of each distinct matching key in column ``_key`` that a dictionary prefix starts.

    The prefix with the smallest priority counts; an empty one starts every key.
    All prefixes of a key are joined to the dictionary, so the work grows with
    the texts, not with the lines or with the dictionary.
    """
    prefixes = keys.select("_key").distinct().select(
        "_key", F.explode(F.sequence(F.lit(0), F.length("_key"))).alias("_length"))
    return (prefixes.withColumn("prefix", F.expr("substring(_key, 1, _length)"))
            .join(dictionary.select("prefix", "port", "priority"), "prefix")
            .groupBy("_key").agg(F.min_by("port", "priority").alias("port_matched")))


def ports_of_texts(lines: DataFrame, dictionary: DataFrame, details_col: str = "location_details") -> DataFrame:
    """``port_matched`` of each distinct text in ``details_col`` that names a known anchorage."""
    texts = lines.select(details_col).distinct().withColumn("_raw", anchorage_text(F.col(details_col)))
    keyed = texts.where("_raw is not null").select(details_col, matching_key(F.col("_raw")).alias("_key"))
    return keyed.join(ports_of_keys(keyed, dictionary), "_key").select(details_col, "port_matched")


def find_ports(lines: DataFrame, dictionary: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Per line with a match: ``id_col`` and ``port_matched``.

    ``lines`` needs a unique ``id_col`` and ``port_raw``. Each distinct text is
    resolved once. Only ids and texts are shuffled, those of a frequent text in
    as many shares as there are shuffle partitions.
    """
    shares = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lines.where("port_raw is not null").select(
        id_col, F.pmod(F.xxhash64(id_col), F.lit(shares)).alias("_share"), matching_key(F.col("port_raw")).alias("_key"))
    texts = keyed.select("_share", "_key").distinct()
    return keyed.join(texts.join(ports_of_keys(texts, dictionary), "_key"), ["_share", "_key"]).select(id_col, "port_matched")


def match_ports(df: DataFrame, details_col: str, dictionary: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add ``port_raw`` and ``port_matched`` for every row; ``id_col`` must be unique.

    ``port_raw`` is the stripped details text if it starts with 'at ', else
    null. ``port_matched`` is null where no prefix of the dictionary fits.
    """
    out = df.withColumn("port_raw", anchorage_text(F.col(details_col)))
    return out.join(find_ports(out, dictionary, id_col), id_col, "left")
