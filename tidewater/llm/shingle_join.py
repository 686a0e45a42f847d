"""Similarity join of documents on word n-grams by vertical partitioning.

A document's set holds the hashes of its distinct n-grams. All n-grams have
one global order, and its ranges cut every set into fragments:

1. The first fragment takes a fixed share of the hash range, ordered there by
   rising document frequency. Two sets that are similar enough must share one
   of the first few n-grams of each (their prefixes), so prefixes alone find
   the candidates, and frequent passages seldom reach a prefix.
2. For candidates, the overlap of each pair of fragments is counted on its
   own and summed per pair, which gives the exact similarity.

Equal sets are joined as one. A large group of near copies is never expanded
into its pairs: every member is first compared with a few central sets that
share a prefix n-gram with it, and only pairs that this leaves in different
components are compared afterwards. So all documents that belong together are
found, though not every link is listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tidewater.llm.graph import components
from tidewater.llm.prefilter import possible_matches
from tidewater.llm.words import lists, mix, slices, windows, words_of
from tidewater.sources.stages import StageStore

N_WORDS = 5
PERCENT = 80
ORDERED_SHARE = 0.2
_BORDER = int(ORDERED_SHARE * 2**64) - 2**63
FRAGMENTS = 4
PIVOTS = 4


def shingle_components(docs: DataFrame, n_words: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when 100 * intersection >= percent * union of their
    n-gram sets; component_id is the smallest doc_id reachable by links. Words
    are compared with A-Z in lower case. A text with fewer than ``n_words``
    words counts as one n-gram; null and wordless texts have an empty set and
    link with nothing, as do rows without doc_id. Repeated rows stay repeated.
    Other columns are ignored.
    """
    store = StageStore(docs.sparkSession, "shingle-join")
    sets = store.put("sets", shingle_sets(docs.select("doc_id", "text"), n_words, percent))
    named = sets.where("doc_id is not null and set_id is not null").drop("doc_id")
    prefixes = store.put("prefixes", _prefixes(named, percent))
    named_by = (sets.where("doc_id is not null and set_id is not null")
                .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))

    def fragments(ids: DataFrame, name: str) -> DataFrame:
        """The whole sets with these ids, made again from one text each."""
        wanted = named_by.join(ids.distinct(), "set_id", "left_semi")
        texts = possible_matches(docs.select("doc_id", "text"), wanted, "doc_id").join(wanted, "doc_id")
        return store.put(name, set_fragments(texts, n_words))

    groups = components(_links(prefixes, fragments, percent, store))

    owners = (sets.where("doc_id is not null and set_id is not null")
              .groupBy("set_id").agg(F.min("doc_id").alias("owner"))
              .join(groups, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "owner", F.coalesce("component", "set_id").alias("component")))
    named = owners.groupBy("component").agg(F.min("owner").alias("component_id"))
    label = owners.join(named, "component").select("set_id", "component_id")
    return (sets.join(label, "set_id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one_per_group(docs: DataFrame, n_words: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the document of smallest doc_id from each component; same columns."""
    found = shingle_components(docs, n_words, percent)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def _prefix_length(n: int, percent: int) -> int:
    """How many first n-grams of a set of n must hold one that a similar set shares."""
    return n - -(-percent * n // 100) + 1


def shingle_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: set_id (hash of the set, null if empty), n, ordered, late.

    ``ordered`` holds the n-grams of the first fragment; ``late`` the next ones
    by hash, where the first fragment is shorter than the prefix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part, n_words)
                cuts = [int(np.searchsorted(s, _BORDER)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int32()),
                     lists([s[:cut] for s, cut in zip(sets, cuts)], pa.int64()),
                     lists([s[cut:_prefix_length(len(s), percent)] for s, cut in zip(sets, cuts)], pa.int64())],
                    ["doc_id", "set_id", "n", "ordered", "late"])

    return docs.mapInArrow(run, "doc_id long, set_id long, n int, ordered array<long>, late array<long>")


def set_fragments(texts: DataFrame, n_words: int) -> DataFrame:
    """set_id, n, fragments for texts (text, set_id) whose set has that id.

    The fragments cut the set by ranges of the global order. They hold whole
    hashes, so that overlaps are as exact as the sizes of the sets.
    """
    borders = np.array([_BORDER, *np.linspace(_BORDER, 2**63, FRAGMENTS)[1:-1]]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [(i, s) for i, s in zip(part.column("set_id").to_pylist(), _sets(part, n_words))
                         if _set_id(s) == i]
                pieces = [p for _, s in found for p in np.split(s, np.searchsorted(s, borders))]
                ends = pa.array(np.arange(0, len(pieces) + 1, FRAGMENTS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()), pa.array([len(s) for _, s in found], pa.int32()),
                     pa.ListArray.from_arrays(ends, lists(pieces, pa.int64()))], ["set_id", "n", "fragments"])

    return texts.mapInArrow(run, "set_id long, n int, fragments array<array<long>>")


def _sets(part: pa.RecordBatch, n_words: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text of a batch."""
    words = words_of(part.column("text"))
    hashes = words.hashes(lower=True)
    grams, sets = windows(hashes, n_words).view(np.int64), []
    for first, stop in zip(words.rows[:-1], words.rows[1:]):
        if stop - first >= n_words:
            sets.append(np.unique(grams[first:stop - n_words + 1]))
        elif stop > first:
            whole = windows(hashes[first:stop], int(stop - first))
            sets.append(mix(whole + np.uint64(stop - first)).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def _set_id(own: np.ndarray) -> int | None:
    digest = hashlib.blake2b(own.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) if len(own) else None


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """token, set_id, n, at, own: the prefix n-grams that several sets hold.

    ``at`` is the n-gram's place in its set by the global order, from 1; the
    n-grams in ``ordered`` come by document frequency, then those in ``late``
    by hash: they were chosen by it, so every set must number them by it too.
    ``own`` is the share of a set's n-grams that are ordered and in no other
    set; it is small for sets in the middle of a group of near copies.
    """
    # These rows are the bulk of what is shuffled, so they hold two numbers only.
    rows = (sets.select("set_id", F.explode("ordered").alias("token"))
            .union(sets.where("size(late) > 0").select("set_id", F.explode("late").alias("token"))))
    shared = rows.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    sizes = sets.select("set_id", "n", F.size("ordered").alias("n_ordered"),
                        F.coalesce(F.array_min("late"), F.lit(2**63 - 1)).alias("first_late")).dropDuplicates(["set_id"])
    late = F.expr("token >= first_late")
    own_set = Window.partitionBy("set_id")
    alone = F.col("n_ordered") - F.sum(F.when(late, 0).otherwise(1)).over(own_set)
    place = F.row_number().over(own_set.orderBy(late, F.when(~late, F.col("df")), "token"))
    length = F.expr(f"n - (n * {percent}L + 99) div 100 + 1")
    return (rows.join(shared, "token").groupBy("set_id", "token").agg(F.first("df").alias("df"))
            .join(sizes, "set_id")
            .withColumn("alone", alone).withColumn("place", place)
            .where(late | (F.col("alone") + F.col("place") <= length))
            .select("token", "set_id", "n", (F.col("alone") + F.col("place")).cast("int").alias("at"),
                    (F.col("alone") / F.col("n")).alias("own")))


def _links(prefixes: DataFrame, fragments: Callable[[DataFrame, str], DataFrame], percent: int,
           store: StageStore) -> DataFrame:
    """Links a, b between set ids that connect all sets which belong together."""
    spread = F.pmod(F.xxhash64("set_id"), F.lit(PIVOTS))
    pivots = (prefixes.groupBy("token", spread.alias("part"))
              .agg(F.min(F.struct("own", "set_id", "n", "at")).alias("pivot"))
              .select("token", F.col("pivot.set_id").alias("other"), F.col("pivot.n").alias("other_n"),
                      F.col("pivot.at").alias("other_at")))
    near = store.put("near", _pairs(prefixes.join(pivots, "token").where(_feasible(percent)), percent))
    first = store.put("links", _similar(near, fragments(_ends(near), "near_sets"), percent))

    # Sets that still have candidates in another component are few. For them
    # all n-grams are ordered by frequency, which leaves hardly a pair to count.
    group = store.put("groups", components(first))
    outside, others = _across(prefixes, group)
    apart = _feasible(percent) & F.expr("component <> other_component")
    meet = (outside["token"] == others["token"]) & apart
    open_ids = (outside.join(others, meet, "left_semi").select("set_id")
                .union(others.join(outside, meet, "left_semi").select("other")))
    whole = fragments(open_ids, "open_sets")
    open_sets = whole.select(
        "set_id", "n", F.flatten("fragments").alias("ordered"),
        F.array().cast("array<bigint>").alias("late"))
    open_prefixes = store.put("open_prefixes", _prefixes(open_sets, percent))
    outside, others = _across(open_prefixes, group)
    # First again with central sets alone, from the components next to each set.
    central = (others.groupBy("token", F.pmod(F.xxhash64("other"), F.lit(PIVOTS)).alias("part"))
               .agg(F.min(F.struct("other_own", "other", "other_n", "other_at", "other_component")).alias("pivot"))
               .select("token", "pivot.*"))
    second = store.put("more_links", first.union(
        _similar(_pairs(outside.join(central, "token").where(apart), percent), whole, percent)))
    outside, others = _across(open_prefixes, store.put("more_groups", components(second)))
    rest = _pairs(outside.join(others, "token").where(apart), percent)
    return second.union(_similar(rest, whole, percent))


def _across(prefixes: DataFrame, group: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prefix rows outside their n-gram's largest component, and all rows to meet them."""
    placed = (prefixes.join(group, F.col("set_id") == F.col("node"), "left")
              .select("token", "set_id", "n", "at", "own", F.coalesce("component", "set_id").alias("component")))
    main = (placed.groupBy("token", "component").agg(F.count("*").alias("members"))
            .groupBy("token").agg(F.count("*").alias("parts"),
                                  F.max_by("component", F.struct("members", "component")).alias("main"))
            .where("parts > 1").select("token", "main"))
    others = placed.select("token", F.col("set_id").alias("other"), F.col("n").alias("other_n"),
                           F.col("at").alias("other_at"), F.col("own").alias("other_own"),
                           F.col("component").alias("other_component"))
    return placed.join(main, "token").where("component <> main").drop("main"), others


def _feasible(percent: int) -> Column:
    """Whether two sets can be similar if this is their first common n-gram.

    Before it they have none in common, so what follows must suffice. Every
    similar pair passes at its first common n-gram.
    """
    follows = 1 + F.least(F.expr("n - at"), F.expr("other_n - other_at"))
    return follows * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b with their sizes, where the sizes allow the similarity."""
    fits = (F.col("set_id") != F.col("other")) \
        & (100 * F.least("n", "other_n").cast("long") >= percent * F.greatest("n", "other_n").cast("long"))
    return rows.where(fits).select(F.least("set_id", "other").alias("a"),
                                   F.greatest("set_id", "other").alias("b"),
                                   (F.col("n") + F.col("other_n")).cast("long").alias("sizes")).distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over fragments, reaches the similarity."""
    pieces = sets.select("set_id", F.posexplode("fragments").alias("fragment", "tokens")).where("size(tokens) > 0")
    left = pieces.select(F.col("set_id").alias("a"), "fragment", F.col("tokens").alias("x"))
    right = pieces.select(F.col("set_id").alias("b"), "fragment", F.col("tokens").alias("y"))
    # A set can occur twice where rows repeat, so each fragment counts once.
    counted = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "sizes", "fragment", F.size(F.array_intersect("x", "y")).alias("common"))
               .groupBy("a", "b", "sizes", "fragment").agg(F.max("common").alias("common"))
               .groupBy("a", "b", "sizes").agg(F.sum("common").alias("common")))
    return counted.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")
