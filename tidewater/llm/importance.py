"""Resampling of documents towards a target distribution, by importance weights.

Documents and target texts are described by runs of one to three words, hashed into a
fixed number of buckets. A bucket's gain says how much more usual it is in the target
than among all documents. A document's weight is the sum of the gains of its runs. With
a random number from the Gumbel distribution added to each weight, the highest scores
are a sample without replacement in proportion to the weights' exponentials.

Scores are put in order by a radix sort over all tasks. Each pass takes one digit of the
key, from the last to the first, and counts how often each digit occurs in each block
of rows. From these counts follows where every row goes, so rows with equal digits
keep their order and no task holds more than a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tidewater.llm.terms import terms_of
from tidewater.llm.words import slices
from tidewater.sources.stages import StageStore

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 5
SEED = 42
DIGIT_BITS = 10
BLOCK_BITS = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def resample(docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its weight towards the texts of ``target`` and its rank if drawn.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. n_features: runs of one to three words. weight: sum of their gains, 0
    without any. score: weight plus a random number that follows from ``seed``
    and doc_id. rank: 1 for the highest score and so on among the drawn
    documents, else null. ``percent`` percent of the documents with 20 words or
    more are drawn; of equal scores the smaller doc_id comes first. A null text
    is empty. Rows without doc_id share a random number and come last among
    equal scores. Repeated rows take part each. Other columns are ignored.
    """
    store = StageStore(docs.sparkSession, "importance")
    gains = bucket_gains(_bucket_counts(docs), _bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, runs = _runs(part.column("text"))
                sums = np.zeros(rows[-1] + 1, np.int64)
                for at, buckets in runs:
                    sums[at + 1] += gains[buckets]
                words = np.diff(rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(words),
                     pa.array(sum(np.maximum(words - k, 0) for k in range(3))),
                     pa.array(np.diff(np.cumsum(sums)[rows]))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = store.put("scored", weighed.withColumn("score", (F.col("weight") + noise).cast("long")))

    long_enough = F.col("n_words") >= MIN_WORDS
    n, top, first, last = scored.where(long_enough).agg(
        F.count("*"), F.max("score"), F.min("doc_id"), F.max("doc_id")).first()
    by_id = F.coalesce(F.col("doc_id") - F.lit(first or 0), F.lit((last or 0) - (first or 0) + 1))
    ordered = radix_sort(scored.where(long_enough), [F.lit(top or 0) - F.col("score"), by_id], store)
    rank = F.when(F.col("place") < percent * n // 100, F.col("place") + 1)
    return (ordered.withColumn("rank", rank).drop("place")
            .union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def bucket_gains(of_docs: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    s, t = of_docs.astype(float), of_target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def radix_sort(rows: DataFrame, keys: list[Column], store: StageStore, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` with ``place``, their position from 0 by ``keys``, whole numbers of 0 and above.

    The first key counts most. Rows that agree in all keys are in any order.
    """
    names = [f"_key{k}" for k in range(len(keys))]
    placed = rows.select("*", *[key.cast("long").alias(name) for name, key in zip(names, keys)],
                         F.monotonically_increasing_id().alias("place"))
    placed = store.put("unsorted", placed)
    highest = placed.agg(F.count("*"), *[F.coalesce(F.max(name), F.lit(0)) for name in names]).first()
    # Small tables get smaller blocks, so that all tasks have some.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = max(1, min(block_bits, (highest[0] // tasks).bit_length()))
    digits = [(name, shift) for name, most in reversed(list(zip(names, highest[1:])))
              for shift in range(0, max(most.bit_length(), 1), DIGIT_BITS)]
    for turn, (name, shift) in enumerate(digits):
        dealt = placed.withColumns({
            "_digit": F.shiftright(name, shift).bitwiseAND((1 << DIGIT_BITS) - 1),
            "_block": F.shiftright("place", block_bits)})
        counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
        before = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        # There are at most 2 ** DIGIT_BITS digits.
        starts = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select("_digit", F.coalesce(F.sum("n").over(
            Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
        counts = counts.select("_digit", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
        inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
        placed = store.put(f"pass{turn}", dealt.withColumn("_inside", inside)
                           .join(counts, ["_digit", "_block"]).join(F.broadcast(starts), "_digit")
                           .withColumn("place", F.col("_start") + F.col("_before") + F.col("_inside"))
                           .drop("_digit", "_block", "_start", "_before", "_inside"))
    return placed.drop(*names)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, buckets in _runs(part.column("text"))[1]:
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    # At most one row for each bucket, however many texts there are.
    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def _runs(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where the words of each text begin and, for runs of one, two and three words, the
    first word and the bucket of each run. A bucket is the CRC-32 of the run's words
    joined by spaces, modulo the number of buckets."""
    words = terms_of(texts)
    data = _LOWER[words.data].tobytes()
    # Each distinct word is read once; checksums of longer runs follow from those of words.
    _, first, kind = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
    spans = list(zip(words.starts[first].tolist(), words.ends[first].tolist()))
    alone = np.array([zlib.crc32(data[a:b]) for a, b in spans], np.uint32)[kind]
    space = zlib.crc32(b" ")
    spaced = np.array([zlib.crc32(data[a:b], space) for a, b in spans], np.uint32)[kind]
    sizes = words.ends - words.starts + 1
    text = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    at, sums = np.arange(len(kind)), alone
    found = [(at, sums % BUCKETS)]
    for k in (1, 2):
        at, sums = at[at + k < len(text)], sums[at + k < len(text)]
        same = text[at] == text[at + k]
        at, sums = at[same], sums[same]
        sums = join_checksums(sums, spaced[at + k], sizes[at + k])
        found.append((at, sums % BUCKETS))
    return words.rows, found


def _advance_tables() -> list[np.ndarray]:
    """For each power of two, what so many zero bytes make of each byte of a CRC-32."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1)
    one = np.stack([byte, *[np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)]])
    tables = [one]
    while len(tables) < 40:
        tables.append(_advance(_advance(np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
                                                  for k in range(4)]), tables[-1]), tables[-1]))
    return tables


def _advance(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_TABLES = _advance_tables()


def join_checksums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings from their own ones and the sizes of the second."""
    first = first.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes >> bit & 1)
        first[longer] = _advance(first[longer], _TABLES[bit])
    return first ^ second
