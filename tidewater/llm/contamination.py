"""Passages of benchmark items in documents, by a prefix-filtered set join.

An item is cut into windows of ten words. A window is a set of shingles of three
words, each with its place, and a document holds the window if it holds all of them in
place. A document that lacks the rarest shingle of a window can't hold it. So shingles
are ordered by how often the documents hold them, and only each window's first one, its
necessary prefix, is joined. What it finds must leave room for the whole window in the
document, and is then compared word by word.

Only DataFrame functions are used, so everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.prefilter import possible_matches
from tidewater.llm.terms import term_array
from tidewater.sources.stages import StageStore

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Rows of window data, up to some 200 bytes each, that may be sent to every executor.
MOST_BROADCAST_ROWS = 200_000


def contaminated_documents(docs: DataFrame, items: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what it shares with ``items`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A window is ``n_words`` consecutive words of an item, or all words of
    a shorter one. n_words: words of the document; n_hit: those inside an
    occurrence of a window; n_items: items with occurring windows;
    items_sha256: digest of their item_ids, sorted as text and joined by
    commas; contaminated: whether n_hit is above 0. A null or empty text has no
    words and no windows. Items with equal item_id count as one; a null item_id
    isn't counted, but its words are hit. Repeated rows stay repeated. Other
    columns are ignored.
    """
    store = StageStore(docs.sparkSession, "contamination")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", term_array(F.col("text")).alias("words"))
    texts = store.put("texts", texts.withColumn("n_words", F.size("words").cast("long")))
    owners = store.put("owners", _windows(items, n_words))
    windows = store.put("windows", owners.select("window").distinct().select(
        F.monotonically_increasing_id().alias("id"), "window", F.size("window").alias("length")))

    found = store.put("found", _occurrences(texts, windows, store, n_words))
    spots = found.select("row", "start", "length").distinct()
    hits = (spots.select("row", F.explode(F.expr("sequence(start, start + length - 1)")).alias("place"))
            .groupBy("row").agg(F.count_distinct("place").alias("n_hit")))
    names = _small(windows.join(owners, "window").select("id", F.col("item_id").cast("string").alias("item")).distinct())
    held = (found.select("row", "id").distinct().join(names, "id").groupBy("row")
            .agg(F.array_sort(F.collect_set("item")).alias("held")))
    return texts.select("row", "doc_id", "n_words").join(hits, "row", "left").join(held, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("held"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("held", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def _windows(items: DataFrame, n_words: int) -> DataFrame:
    """item_id and window (its words) for each window of each item."""
    words = items.select("item_id", term_array(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n_words + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(n_words)).alias("window")).distinct())


def _shingles(words: str, size: int) -> Column:
    """An array of the place and the hash of each run of ``size`` words."""
    def shingle(at: Column) -> Column:
        return F.struct(at.alias("place"), F.xxhash64(*[F.get(words, at + k) for k in range(size)]).alias("shingle"))

    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), shingle))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table about windows if it is small enough; otherwise its join shuffles."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def _occurrences(texts: DataFrame, windows: DataFrame, store: StageStore, n_words: int) -> DataFrame:
    """row, start, length and id of every window that stands in a text."""
    # Windows too short for a whole shingle have one of their own size.
    sized = F.least("length", F.lit(SHINGLE_WORDS)).alias("size")
    sizes = [r["size"] for r in windows.select(sized).distinct().collect()]
    parts, hits = [], []
    for size in sizes:
        own = windows.where(sized == size).select("id", "length", F.inline(_shingles("window", size)))
        parts.append(own.withColumnRenamed("place", "at"))
    if not parts:
        return texts.select("row", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(0).alias("id")).limit(0)
    shingles = parts[0]
    for part in parts[1:]:
        shingles = shingles.union(part)
    shingles = store.put("shingles", shingles)
    known = _small(shingles.select("shingle").distinct())
    for size in sizes:
        hits.append(texts.select("row", F.inline(_shingles("words", size))).join(known, "shingle"))
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)
    found = store.put("hits", found)

    # A shingle that no text holds comes first, and then its window has no candidates.
    frequency = found.groupBy("shingle").agg(F.count("*").alias("times"))
    order = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "at")
    prefixes = (shingles.join(frequency, "shingle", "left").groupBy("id", "length").agg(F.min(order).alias("first"))
                .where("first.times > 0").select("id", "length", "first.shingle", "first.at"))
    begins = (found.join(_small(prefixes), "shingle").select("row", (F.col("place") - F.col("at")).alias("start"),
                                                             "length", "id").where("start >= 0"))
    begins = store.put("candidates", begins.join(_small(windows.select("id", "window")), "id"))

    suspects = possible_matches(texts, begins.select("row").distinct(), "row").select("row", "words", "n_words")
    same = F.col("start") + F.col("length") <= F.col("n_words")
    for k in range(n_words):
        same = same & ((F.col("length") <= k) | (F.get("words", F.col("start") + k) == F.get("window", F.lit(k))))
    return begins.join(suspects, "row").where(same).select("row", "start", "length", "id")
