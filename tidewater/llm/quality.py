"""Quality rules whose limits follow each language and source.

Every document is measured once. The measures of all documents go into
quantile sketches per language and source. Sketches merge, which gives those
of each language and of the whole corpus. An upper limit for each measure is
its median plus a multiple of the distance to a higher quantile, and documents
beyond a limit are rejected. A group's limit is the geometric mean of its own and its
language's, weighed by the number of its documents, so that small groups follow
their language; a language leans on the whole corpus in the same way. So a
source in which, say, symbols are usual is not held to the norm of prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.words import SPACE, slices, windows, words_of
from tidewater.sources.stages import StageStore

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The limit of the wider group counts as much as this many documents.
BORROWED_DOCUMENTS = 100

# Each measure with the quantile that gives its spread above the median, how many
# spreads lie below the limit, and the least spread, for measures that are the same in
# nearly all documents. Repetition is absent from most documents and common in a few,
# so only a quantile near the end shows how much of it is usual.
MEASURES = {
    "word_length": (0.75, 8, 0.05),
    "symbol_share": (0.75, 8, 0.004),
    "capital_share": (0.75, 12, 0.001),
    "duplicate_line_share": (0.99, 2.5, 0.02),
    "repeated_word_share": (0.99, 3, 0.02),
}


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang, source): its counts and whether it is kept.

    Words are runs of characters other than space and 0x09-0x0D. word_chars:
    code points in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words inside
    three-word windows that occur at least twice in the text. base_failed:
    fewer than 50 words, or more than half of them repeated. kept is false if
    base_failed or if a measure exceeds its group's limit. A null text has no
    words; null language and source form groups of their own. Other columns
    are ignored.
    """
    store = StageStore(docs.sparkSession, "quality")
    counted = store.put("counts", _counts(docs.select("doc_id", "text", "lang", "source")))
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = counted.select(
        "*", failed.alias("base_failed"),
        (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("n_capitals") / chars).alias("capital_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"))
    within = F.lit(True)
    for name in MEASURES:
        within = within & (F.col(name) <= F.col(f"{name}_limit"))
    limits = measure_limits(measured)
    same = measured["lang"].eqNullSafe(limits["lang"]) & measured["source"].eqNullSafe(limits["source"])
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with the same columns.

    Rows without doc_id are kept if no verdict concerns them, that is always.
    """
    verdicts = quality_verdicts(docs).where("not kept").select("doc_id").distinct()
    return docs.join(verdicts, docs["doc_id"] == verdicts["doc_id"], "left_anti")


def measure_limits(measured: DataFrame) -> DataFrame:
    """lang, source and an upper limit for each measure, from merged quantile sketches."""
    usable = measured.where("not base_failed")
    sketches = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def limits(groups: DataFrame, wider: str | None) -> list[Column]:
        """Limits of a group from its sketches, mixed with those of the wider group."""
        found = []
        for measure, (quantile, times, least) in MEASURES.items():
            middle = F.kll_sketch_get_quantile_double(groups[measure], F.lit(0.5))
            spread = F.kll_sketch_get_quantile_double(groups[measure], F.lit(quantile)) - middle
            own = middle + times * F.greatest(spread, F.lit(least))
            if wider:
                weight = groups["n"] / (groups["n"] + BORROWED_DOCUMENTS)
                own = F.pow(own, weight) * F.pow(F.col(f"{wider}_{measure}"), 1 - weight)
            found.append(own)
        return found

    def named(columns: list[Column], prefix: str) -> list[Column]:
        return [c.alias(f"{prefix}_{m}") for m, c in zip(MEASURES, columns)]

    # Without usable documents there are no sketches to read, and no limits.
    corpus = sketches.groupBy().agg(*merged).where("n is not null")
    corpus = corpus.select(*named(limits(corpus, None), "corpus"))
    langs = sketches.groupBy("lang").agg(*merged)
    langs = langs.join(F.broadcast(corpus)).select(F.col("lang").alias("of"), *named(limits(langs, "corpus"), "lang"))
    found = sketches.join(langs, F.col("lang").eqNullSafe(F.col("of")))
    return found.select("lang", "source", *[c.alias(f"{m}_limit") for m, c in zip(MEASURES, limits(sketches, "lang"))])


def _counts(docs: DataFrame) -> DataFrame:
    letters = ~SPACE & (np.arange(256) & 0xC0 != 0x80)
    symbols, capitals = np.zeros(256, bool), np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    capitals[ord("A"):ord("Z") + 1] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                hashes = words.hashes()
                repeated = [_repeated_words(hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
                lines = [[x for x in (t or "").encode().split(b"\n") if x.strip()]
                         for t in part.column("text").to_pylist()]
                counts = (np.diff(words.rows), words.count(letters), words.count(symbols),
                          words.count(capitals), [len(x) for x in lines],
                          [len(x) - len(set(x)) for x in lines], repeated)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("lang"), part.column("source"),
                     *[pa.array(c, pa.int64()) for c in counts]],
                    ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_capitals",
                     "n_lines", "n_dup_lines", "n_repeat_words"])

    return docs.mapInArrow(run, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                "n_symbols long, n_capitals long, n_lines long, n_dup_lines long, "
                                "n_repeat_words long")


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice."""
    _, kind, times = np.unique(windows(hashes, 3), return_inverse=True, return_counts=True)
    twice = times[kind] > 1
    held = np.zeros(len(hashes), bool)
    for k in range(3):
        held[k:k + len(twice)] |= twice
    return int(held.sum())
