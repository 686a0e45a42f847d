"""The best documents for each of many queries, without scoring every document in full.

Documents are indexed by the terms of the queries and searched in blocks. In a block
each query term has a list of documents. Short lists are added up at once, term by term,
into one list of partial scores. That list and the long ones are then gone through
together, document by document: once enough good documents are known, a document is
only looked at if the lists that hold it could lift it above the worst of them, and long
lists are skipped to the documents still in question.

Scores are whole numbers, so they don't depend on how the documents are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.window import Window

from tidewater.llm.terms import terms_of
from tidewater.llm.words import lists, slices
from tidewater.sources.stages import StageStore

TOP = 20
# Queries searched at once; their terms are held by every task. More queries take more passes.
BLOCK_QUERIES = 1000
# A list is short if it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 16
# Documents between two looks at what is worth looking at.
RUN_DOCUMENTS = 2048
# Parts in which the best documents of a query are first compared.
PARTS = 64


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. With N documents that have terms, L terms in all, n in the document,
    df documents that hold a term and tf times that this one does, a term adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 12m)), where
    m is 75 + 25nN div L; a term that the query repeats adds it again. Returns
    item_id, rank from 1, doc_id and score, for scores above 0. Equal scores
    rank by doc_id. Null and empty texts have no terms. Documents without
    doc_id count in N, L and df and are not ranked; repeated ones are ranked
    each. Repeated queries count once; queries with equal item_id and other
    texts are ranked each. Other columns are ignored.
    """
    store = StageStore(docs.sparkSession, "search")
    items = queries.select("item_id", "text").distinct().select(F.monotonically_increasing_id().alias("query"), "*")
    schema = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>, times array<long>"
    items = store.put("queries", items.mapInArrow(_query_terms, schema))
    blocks = -(-items.count() // block_queries)
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block) if blocks > 1 else items
        found.append(_search(docs, chosen.drop("item_id").collect(), store.saver(f"postings{block}"), top))
    nothing = items.select("query", F.lit(0).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")])
    scores = found[0] if found else nothing
    for more in found[1:]:
        scores = scores.union(more)
    return scores.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            counted = _counted(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("query"), part.column("item_id"), lists([t for _, t, _ in counted], pa.int64()),
                 lists([n for _, _, n in counted], pa.int64())], ["query", "item_id", "terms", "times"])


def _counted(texts: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: number of terms, hashes of the distinct ones in order, and how often each occurs."""
    terms = terms_of(texts)
    hashes = terms.hashes(lower=True).view(np.int64)
    return [(b - a, *np.unique(hashes[a:b], return_counts=True)) for a, b in zip(terms.rows[:-1], terms.rows[1:])]


def _search(docs: DataFrame, queries: list[Row], save, top: int) -> DataFrame:
    """query, rank, doc_id, score for a block of queries."""
    known = np.unique(np.array([t for q in queries for t in q["terms"]], np.int64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, terms, times = [], [], []
                for size, own, counts in _counted(part.column("text")):
                    at = np.searchsorted(known, own)
                    hit = np.flatnonzero(np.append(known, 0)[at] == own) if len(known) else []
                    sizes.append(size)
                    terms.append(at[hit])
                    times.append(counts[hit])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), lists(terms, pa.int32()),
                     lists(times, pa.int64())], ["doc_id", "n_terms", "terms", "times"])

    postings = save(docs.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n_terms long, terms array<int>, times array<long>"))
    n, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(known), np.int64)
    # One row for each term of this block of queries, however many documents there are.
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    wanted = [(q["query"], np.searchsorted(known, np.array(q["terms"], np.int64)), np.array(q["times"], np.int64))
              for q in queries if q["terms"]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query, *_ in wanted}
        for batch in batches:
            block = _Block(batch, n, total, len(known))
            for query, terms, times in wanted:
                best[query] = block.improve(best[query], terms, times * weights[terms], top)
        rows = [(np.full(len(ids), query), ids, scores) for query, (ids, scores) in best.items()]
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    scores = postings.where("doc_id is not null and size(terms) > 0").select("doc_id", "n_terms", "terms", "times")
    return _ranked(scores.mapInArrow(search, "query long, doc_id long, score long"), top)


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    """The best rows of each query; first within parts of it, so that no task compares all tasks' finds."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = scores.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order)))
    best = parts.where(F.col("rank") <= top).drop("part", "rank")
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("rank") <= top).select("query", "rank", "doc_id", "score"))


class _Block:
    """Some documents by ascending doc_id, with a list of them for each term."""

    def __init__(self, batch: pa.RecordBatch, n: int, total: int, n_terms: int):
        ids = batch.column("doc_id").to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        place = np.empty(len(ids), np.int64)
        place[self.order] = np.arange(len(ids))
        terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
        sizes = np.diff(terms.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        m = 75 + 25 * batch.column("n_terms").to_numpy() * n // total
        by_term = np.lexsort((place[owner], terms.flatten().to_numpy()))
        self.docs = place[owner][by_term]
        self.gains = (1_000_000_000 * times // (1000 * times + 12 * m[owner]))[by_term]
        self.bounds = np.searchsorted(terms.flatten().to_numpy()[by_term], np.arange(n_terms + 1))

    def improve(self, best: tuple[np.ndarray, np.ndarray], terms: np.ndarray, weights: np.ndarray,
                top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents, as ids and scores, of those in ``best`` and in this block."""
        found, short = [], []
        for term, weight in zip(terms, weights):
            span = slice(self.bounds[term], self.bounds[term + 1])
            docs = self.docs[span]
            if len(docs) and weight:
                (short if len(docs) <= SHORT_SHARE * len(self.ids) else found).append((docs, self.gains[span] * weight))
        if short:
            docs, at = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, at, np.concatenate([g for _, g in short]))
            found.append((docs, sums))
        found.sort(key=lambda x: x[1].max())
        # What the first k lists could add to a document together.
        reach = np.cumsum([0] + [gains.max() for _, gains in found])
        for begin in range(0, len(self.ids), RUN_DOCUMENTS):
            least = best[1][-1] if len(best[1]) == top else 1
            # Documents that only the first lists hold can't be among the best.
            skipped = int(np.searchsorted(reach, least, "left")) - 1
            if skipped == len(found):
                break
            docs, scores = self._run(found, reach, skipped, least, begin)
            ids = np.concatenate([best[0], self.ids[docs]])
            scores = np.concatenate([best[1], scores])
            first = np.lexsort((ids, -scores))[:top]
            best = ids[first], scores[first]
        return best

    def _run(self, found: list, reach: np.ndarray, skipped: int, least: int,
             begin: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of one run that score ``least`` or more, with their scores."""
        scores = np.zeros(RUN_DOCUMENTS, np.int64)
        for docs, gains in found[skipped:]:
            a, b = np.searchsorted(docs, (begin, begin + RUN_DOCUMENTS))
            scores[docs[a:b] - begin] += gains[a:b]
        docs = np.flatnonzero(scores)
        scores, docs = scores[docs], docs + begin
        for k in range(skipped - 1, -1, -1):
            likely = scores + reach[k + 1] >= least
            docs, scores = docs[likely], scores[likely]
            held, gains = found[k]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[at] == docs, gains[at], 0)
        good = scores >= least
        return docs[good], scores[good]
