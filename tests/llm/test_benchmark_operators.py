"""Search, decontamination and resampling against brute force on small made-up rows, odd ones included."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import contamination, importance, search
from tidewater.sources.stages import StageStore

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Extra columns have the names that the operators use inside.
DOCS = "doc_id long, text string, row string, words string, score string, place string"
ITEMS = "item_id int, text string, id string, window string, query string"


def terms(text):
    return TERMS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    draw = np.random.default_rng(4)

    def prose(n):
        return " ".join(f"w{k}" for k in np.minimum(draw.zipf(1.3, n), 400))

    # Made-up items: long, short, empty, null, repeated, with rare words and with ids that repeat.
    items = [(k, prose(12 + k)) for k in range(12)]
    items += [(20, "Only-THREE words"), (21, "one"), (22, ""), (23, None), (24, "É ü w1! w1? W1"), (3, prose(15)),
              (None, "w7 w8 w9 w7 w8 w9 w7 w8 w9 w7 w8"), items[2], (25, "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1"), (26, "never there")]
    texts = [None, "", " \n", "one", "ONE two", "only three Words", "É-ü;w1 w1 w1 " + "w1 " * 30, prose(20_000)]
    texts += [prose(draw.integers(1, 60)) for _ in range(300)]
    texts += [f"{prose(5)} {items[k % 12][1]}, {prose(5)}" for k in range(24)]
    texts += [" ".join(items[k][1].split()[1:11]) for k in range(6)] + [" ".join(items[k][1].split()[:9]) for k in range(6)]
    texts += texts[310:330]
    docs = list(enumerate(texts)) + [(None, texts[12]), (9, texts[9])]
    return (docs, items, spark.createDataFrame([(*d, "a", "b", "c", "d") for d in docs], DOCS).repartition(3).cache(),
            spark.createDataFrame([(*i, "a", "b", "c") for i in items], ITEMS).cache())


def test_search_equals_scoring_every_document(tables):
    docs, items, doc_table, item_table = tables
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    expected = []
    for item, text in set(items):
        scores = []
        for (doc, own), size in zip(counts, sizes):
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if t in own)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        expected += [(item, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:20], 1)]
    by = lambda r: tuple((x is None, x) for x in r)
    got = [tuple(r) for r in search.best_documents(doc_table, item_table).collect()]
    assert sorted(got, key=by) == sorted(expected, key=by)
    blocks = [tuple(r) for r in search.best_documents(doc_table, item_table, block_queries=5).collect()]
    assert sorted(blocks, key=by) == sorted(expected, key=by)


def test_long_lists_are_skipped_without_losing_documents(spark, monkeypatch):
    draw = np.random.default_rng(8)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 12, draw.integers(3, 30))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "w1 w2 w3"), (2, "w4 w5 w5")], "item_id int, text string")
    # A single run looks at everything; short ones skip.
    monkeypatch.setattr(search, "RUN_DOCUMENTS", 4096)
    whole = sorted(map(tuple, search.best_documents(docs, items).collect()))
    monkeypatch.setattr(search, "RUN_DOCUMENTS", 64)
    assert sorted(map(tuple, search.best_documents(docs, items).collect())) == whole


def test_contamination_equals_looking_at_every_window(tables):
    docs, items, doc_table, item_table = tables
    windows = {}
    for item, text in items:
        own = terms(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    expected = []
    for doc, text in docs:
        own, hit, held = terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    held |= windows[tuple(own[k:k + size])] - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest()
        expected.append((doc, len(own), len(hit), len(held), digest, bool(hit)))
    got = contamination.contaminated_documents(doc_table, item_table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(e[-1] for e in expected) > 30


def test_resampling_equals_sorting_all_scores(tables):
    docs, items, doc_table, item_table = tables

    def buckets(text):
        own = terms(text)
        return [zlib.crc32(" ".join(own[k:k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(own) - n + 1)]

    s, t = (Counter(b for _, text in rows for b in buckets(text)) for rows in (docs, items))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc, text in docs:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(terms(text))))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = order[:5 * len(order) // 100]
    expected = [(*r[:4], drawn.index(r) + 1 if r in drawn else None) for r in rows]
    got = importance.resample(doc_table, item_table)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert len(drawn) > 5


def test_radix_sort(spark):
    draw = np.random.default_rng(6)
    rows = [(int(a), int(b), k) for k, (a, b) in enumerate(zip(draw.integers(0, 5, 3000), draw.integers(0, 2**40, 3000)))]
    table = spark.createDataFrame(rows, "a long, b long, name int").repartition(7)
    store = StageStore(spark)
    got = importance.radix_sort(table, [table["a"], table["b"]], store, block_bits=6).collect()
    assert [r["name"] for r in sorted(got, key=lambda r: r["place"])] == [r[2] for r in sorted(rows)]
    assert sorted(r["place"] for r in got) == list(range(3000))


@pytest.mark.parametrize("apply", [search.best_documents, contamination.contaminated_documents, importance.resample])
def test_empty_tables(tables, apply):
    _, _, docs, items = tables
    assert apply(docs.limit(0), items).count() == 0
    assert apply(docs, items.limit(0)).count() == (0 if apply is search.best_documents else docs.count())
