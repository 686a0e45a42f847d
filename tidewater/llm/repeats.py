"""Removal of long passages that repeat across documents, by prefix-partitioned suffix trees.

1. Suffixes start at anchors: in each run of ``n_words`` words (a window) the
   short n-gram with the smallest hash. It depends on the window alone, so equal
   windows have the same anchor at the same place. Anchors that only one text
   has are dropped; a suffix takes along the words around its anchor that its
   windows cover.
2. Suffixes are split by prefixes of variable length. The short prefix is the
   anchor's n-gram. Where too many suffixes share it, a longer one is used, that
   begins at the anchor for some windows and before it for the others. What is still
   crowded is dealt to several trees. Prefixes are packed into groups of a size
   that fits in a task's memory.
3. Each group sorts its suffixes word by word and takes the common-prefix length of
   neighbours, which is its tree in array form; a second tree holds the words
   before the anchors, read backwards. Suffixes below a common node in both trees
   whose depths add up to ``n_words`` or more share a repeat, as long as both sides
   allow. All are marked but those of the earliest document.
4. Trees that share a prefix compare the first document of each of their windows.

Texts with equal words are treated once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.words import lists, mix, slices, windows, words_of
from tidewater.sources.stages import StageStore

WINDOW_WORDS = 50
# Suffixes that one tree holds, with about 90 words each.
GROUP_SUFFIXES = 20_000
_EMPTY = hashlib.sha256(b"").hexdigest()
_FACTORS = np.random.default_rng(50).integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SUFFIX = ("text_id long, doc_id long, place long, least int, most int, prefix long, from_anchor long, "
           "before_anchor long, words binary")


def repeat_digests(docs: DataFrame, n_words: int = WINDOW_WORDS,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_sha256.

    A word is removed if it lies in a window of ``n_words`` words that also
    starts in a document with a smaller doc_id. The digest covers the kept
    words joined by one space. A null text has no words. Rows without doc_id
    keep all their words and cause no removal. Other columns are ignored.
    """
    texts, owners, found = _marked(docs.select("doc_id", "text"), n_words, group_suffixes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                removed, digests = [], []
                for text, gone in zip(part.column("text").to_pylist(), _removed(part)):
                    words = text.encode().split()
                    removed.append(int(gone.sum()))
                    kept = b" ".join(w for w, out in zip(words, gone.tolist()) if not out)
                    digests.append(hashlib.sha256(kept).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                    ["text_id", "removed", "digest"])

    cut = found.mapInArrow(run, "text_id long, removed long, digest string").dropDuplicates(["text_id"])
    copy = F.col("doc_id") > F.col("owner")
    return (texts.join(owners, "text_id", "left").join(cut, "text_id", "left")
            .select("doc_id", "n_words",
                    F.when(F.col("doc_id").isNull(), 0).when(copy, F.col("n_words"))
                    .otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(F.col("doc_id").isNull(), F.col("sha256")).when(copy, _EMPTY)
                    .otherwise(F.coalesce("digest", "sha256")).alias("kept_sha256")))


def remove_repeats(docs: DataFrame, n_words: int = WINDOW_WORDS,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``docs`` without the words that ``repeat_digests`` counts as removed.

    Kept words keep the white space after them. ``n_chars``, if present,
    follows the new text. All other columns and all rows stay.
    """
    texts, owners, found = _marked(docs.select("doc_id", "text"), n_words, group_suffixes)
    copies = (texts.join(owners, "text_id").where("doc_id > owner")
              .select("doc_id", "text_id", F.lit(None).cast("array<array<long>>").alias("spans")))
    changes = found.select("doc_id", "text_id", "spans").union(copies).distinct()
    changes = changes.groupBy("doc_id").agg(
        F.collect_list(F.struct("text_id", "spans")).alias("changes"))

    names = [f.name for f in docs.schema]
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    joined = held.join(changes, F.col("row.doc_id") == F.col("doc_id"), "left")
    same = joined.where("changes is null").select("row", F.col("row.text").alias("now"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("row"), _without(part)], ["row", "now"])

    schema = f"row {held.schema['row'].dataType.simpleString()}, now string"
    changed = (joined.where("changes is not null")
               .select("row", F.col("row.text").alias("text"), "changes").mapInArrow(cut, schema))
    new = {"text": F.col("now"), "n_chars": F.length("now").cast("long")}
    return same.union(changed).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in names])


def _marked(docs: DataFrame, n_words: int, group_suffixes: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The summary of every text, the first document of each text, and the texts
    that hold repeats with the spans of words that repeats cover."""
    store = StageStore(docs.sparkSession, "repeats")
    texts = store.put("texts", _summaries(docs, n_words))
    long_texts = texts.where(f"doc_id is not null and n_words >= {n_words}")
    owners = long_texts.groupBy("text_id").agg(F.min("doc_id").alias("owner"))
    first = (long_texts.join(owners, "text_id").where("doc_id = owner")
             .select("doc_id", "text_id", F.explode("minima").alias("value")))
    shared = (first.groupBy("value").agg(F.min("text_id").alias("x"), F.max("text_id").alias("y"))
              .where("x <> y").select("value"))
    hints = (first.join(shared, "value").groupBy("doc_id", "text_id")
             .agg(F.collect_set("value").alias("values")))
    suspects = store.put("suspects", docs.where("text is not null").join(hints, "doc_id"))
    suffixes = store.put("suffixes", _suffixes(suspects, n_words))
    spans = (_repeated(suffixes, n_words, group_suffixes, store)
             .groupBy("text_id").agg(F.sort_array(F.collect_set(F.array("start", "stop"))).alias("spans")))
    found = suspects.select("doc_id", "text_id", "text").join(spans, "text_id")
    return texts.drop("minima"), owners, found


def _text_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _over_windows(items: np.ndarray, n_words: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each window, what ``pick`` leaves of the items of its n-grams; earlier ones come first."""
    width, size = n_words - _gram(n_words) + 1, 1
    while size * 2 <= width:
        items = pick(items[:-size], items[size:])
        size *= 2
    return pick(items[:len(items) - width + size], items[width - size:])


def _anchor_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """For each window, the hash of its anchor."""
    return _over_windows(windows(hashes, _gram(n_words)), n_words, np.minimum).view(np.int64)


def _anchors(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its anchor begins (the first of equal ones) and the anchor's hash."""
    grams = windows(hashes, _gram(n_words))
    at = _over_windows(np.arange(len(grams)), n_words, lambda a, b: np.where(grams[b] < grams[a], b, a))
    return at, grams[at].view(np.int64)


def _gram(n_words: int) -> int:
    return max(1, n_words // 4)


def _fold(words: np.ndarray) -> np.ndarray:
    """One hash per row of words."""
    return mix((words * np.resize(_FACTORS, words.shape[1])).sum(1, dtype=np.uint64)).view(np.int64)


def _summaries(docs: DataFrame, n_words: int) -> DataFrame:
    """Per document: n_words, text_id (hash of its words), sha256 of all words, minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                hashes = words.hashes()
                own = [hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
                digests = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest()
                           for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in own], pa.int64()),
                     pa.array([_text_id(x) for x in own], pa.int64()), pa.array(digests, pa.string()),
                     lists([np.unique(_anchor_hashes(x, n_words)) if len(x) >= n_words else x[:0].view(np.int64)
                            for x in own], pa.int64())],
                    ["doc_id", "n_words", "text_id", "sha256", "minima"])

    return docs.mapInArrow(run, "doc_id long, n_words long, text_id long, sha256 string, minima array<long>")


def _suffixes(suspects: DataFrame, n_words: int) -> DataFrame:
    """The suffixes at anchors that several texts have.

    ``place`` is where the anchor begins; its windows begin ``least`` to ``most``
    words before it. ``words`` has the hashes of the words of these windows,
    with zeros around them, and the anchor at the same column in every row.
    """
    gram = _gram(n_words)
    before = n_words - gram
    longer = (before + 1) // 2

    def rows(hashes: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        text_id, doc_id, place, least, most, prefix, at = np.ascontiguousarray(table.T)
        around = np.lib.stride_tricks.sliding_window_view(hashes, before + n_words)[at]
        column = np.arange(before + n_words)
        own = (column >= (before - most)[:, None]) & (column < (before - least + n_words)[:, None])
        words = np.where(own, around, np.uint64(0))
        offsets = np.arange(len(at) + 1, dtype=np.int32) * np.int32(8 * (before + n_words))
        return pa.RecordBatch.from_arrays(
            [pa.array(text_id), pa.array(doc_id), pa.array(place), pa.array(least.astype(np.int32)),
             pa.array(most.astype(np.int32)), pa.array(prefix),
             pa.array(_fold(words[:, before:before + gram + longer])),
             pa.array(_fold(words[:, before - longer:before + gram])),
             pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(words)])],
            [f.split()[0] for f in _SUFFIX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                hashes, found = words.hashes(), []
                texts = zip(words.rows[:-1], words.rows[1:], part.column("doc_id").to_pylist(),
                            part.column("text_id").to_pylist(), part.column("values"))
                for a, b, doc_id, text_id, values in texts:
                    own = hashes[a:b]
                    if len(own) < n_words or _text_id(own) != text_id:
                        continue
                    at, value = _anchors(own, n_words)
                    # Windows with the same anchor follow each other.
                    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                    last = np.r_[first[1:], len(at)] - 1
                    shared = np.isin(value[first], values.values.to_numpy())
                    first, last = first[shared], last[shared]
                    place = at[first]
                    found.append(np.column_stack([
                        np.full(len(place), text_id), np.full(len(place), doc_id), place, place - last, place - first,
                        value[first], place + a]))
                table = np.concatenate(found) if found else np.zeros((0, 7), np.int64)
                padded = np.concatenate([np.zeros(before, np.uint64), hashes, np.zeros(n_words, np.uint64)])
                for k in range(0, len(table), GROUP_SUFFIXES):
                    yield rows(padded, table[k:k + GROUP_SUFFIXES])

    return suspects.mapInArrow(run, _SUFFIX)


def _repeated(suffixes: DataFrame, n_words: int, limit: int, store: StageStore) -> DataFrame:
    """text_id, start and stop of the spans whose windows all start in an earlier document too."""
    middle = (n_words - _gram(n_words)) // 2
    crowded = store.put("crowded", suffixes.groupBy("prefix").count().where(F.col("count") > limit)
                        .select("prefix", F.lit(True).alias("crowded")))
    anchored = F.struct(F.col("from_anchor").alias("prefix"), "least", F.least("most", F.lit(middle)).alias("most"))
    earlier = F.struct(F.col("before_anchor").alias("prefix"), F.greatest("least", F.lit(middle + 1)).alias("least"), "most")
    short = F.struct("prefix", "least", "most")
    split = suffixes.join(crowded, "prefix", "left").select(
        "text_id", "doc_id", "place", "words",
        F.inline(F.when(F.col("crowded"), F.array(anchored, earlier)).otherwise(F.array(short)))).where("least <= most")
    trees = store.put("trees", split.groupBy("prefix").count().select(
        "prefix", F.ceil(F.col("count") / limit).alias("trees")).where("trees > 1"))
    groups = max(1, -(-split.count() // limit))
    tree = F.coalesce(F.pmod(F.xxhash64("text_id", "place"), "trees"), F.lit(0))
    dealt = split.join(trees, "prefix", "left").select(
        *split.columns, F.col("trees").isNotNull().alias("shared"),
        F.pmod(F.xxhash64("prefix", tree), F.lit(groups)).alias("group"))
    found = store.put("found", dealt.groupBy("group").applyInArrow(
        lambda table: _repeats_in(table, n_words), "text_id long, doc_id long, start long, stop long, window long"))
    first = found.where("window is not null").groupBy("window").agg(F.min("doc_id").alias("first"))
    return (found.where("window is null").select("text_id", "start", "stop")
            .union(found.join(first, "window").where("doc_id > first").select("text_id", "start", "stop")))


def _tree(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows word by word, and how many first words each shares with the row before."""
    order = np.lexsort(words.T[::-1]) if words.shape[1] else np.arange(len(words))
    ordered = words[order]
    differs = np.ones((len(words), words.shape[1] + 1), bool)
    differs[1:, :-1] = ordered[1:] != ordered[:-1]
    return order, differs.argmax(1)


def _nodes(tree: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """For each row, the number of its node at a depth: rows with equal first words have the same."""
    order, common = tree
    nodes = np.empty(len(order), np.int64)
    nodes[order] = np.cumsum(common < depth)
    return nodes


def _repeats_in(table: pa.Table, n_words: int) -> pa.Table:
    """The repeats of a group of suffixes, as long as each anchor's windows reach.

    Where other trees share the prefix, also every window that is not known to
    repeat, with its hash.
    """
    text_id, doc_id, place, least, most, shared = (
        table.column(c).to_numpy() for c in ["text_id", "doc_id", "place", "least", "most", "shared"])
    before = n_words - _gram(n_words)
    words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64).reshape(len(place), -1)
    after, ahead = _tree(words[:, before:]), _tree(words[:, :before][:, ::-1])
    repeated = np.zeros((len(place), before + 3), np.int8)
    found = []
    for back in range(before + 1):
        rows = np.flatnonzero((least <= back) & (back <= most))
        node = (_nodes(after, n_words - back) * (len(place) + 1) + _nodes(ahead, back))[rows]
        order = np.lexsort((doc_id[rows], node))
        opens = np.r_[True, node[order][1:] != node[order][:-1]][:len(rows)]
        first = doc_id[rows][order][np.flatnonzero(opens)][np.cumsum(opens) - 1]
        again = doc_id[rows][order] > first
        repeated[rows[order][again], back + 1] = 1
        single = rows[order][~again]
        single = single[shared[single]]
        start = place[single] - back
        found.append((text_id[single], doc_id[single], start, start + n_words,
                      _fold(words[single, before - back:before - back + n_words])))
    # Windows that follow each other make one span; it begins at the one farthest before the anchor.
    edges = np.diff(repeated, axis=1)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    spans = (text_id[row], doc_id[row], place[row] - farthest, place[row] - nearest + n_words)
    columns = [np.concatenate(c) for c in zip(spans, *[f[:4] for f in found])]
    hashes = np.concatenate([np.zeros(len(row), np.int64), *[f[4] for f in found]])
    settled = np.arange(len(hashes)) < len(row)
    return pa.table([*map(pa.array, columns), pa.array(hashes, mask=settled)],
                    names=["text_id", "doc_id", "start", "stop", "window"])


def _covered(spans: np.ndarray, total: int) -> np.ndarray:
    """For each word, whether one of the spans (start, stop) holds it."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    return np.cumsum(edges)[:total] > 0


def _removed(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    words = words_of(part.column("text"))
    for total, spans in zip(np.diff(words.rows), part.column("spans")):
        yield _covered(spans.values.flatten().to_numpy().reshape(-1, 2), total)


def _without(part: pa.RecordBatch) -> pa.Array:
    """The texts of a batch without their removed words."""
    words = words_of(part.column("text"))
    hashes, out = words.hashes(), []
    for k, (text, changes) in enumerate(zip(part.column("text").to_pylist(), part.column("changes").to_pylist())):
        a, b = words.rows[k], words.rows[k + 1]
        change = next((c for c in changes if text is not None and c["text_id"] == _text_id(hashes[a:b])), None)
        if change is None:
            out.append(text)
        elif change["spans"] is None:
            out.append("")
        else:
            gone = _covered(np.array(change["spans"], np.int64), b - a)
            raw = np.frombuffer(text.encode(), np.uint8)
            starts = words.starts[a:b] - words.starts[a] + len(raw) - len(text.encode().lstrip())
            keep = np.repeat(np.r_[True, ~gone], np.diff(np.r_[0, starts, len(raw)]))
            out.append(raw[keep].tobytes().decode())
    return pa.array(out, pa.string())
