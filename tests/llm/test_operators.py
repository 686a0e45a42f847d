"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import gzip
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import (
    licenses, mixing, packing, quality, queries, repeats, sharding, shingle_join, url_filter, vector_groups, warc,
)
from tidewater.llm.graph import components
from tidewater.llm.words import windows, words_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n string, component string, row string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, shared passages, short, empty, null and long ones."""
    draw = np.random.default_rng(3)
    base = [f"w{k}" for k in draw.integers(0, 5000, 400)]
    texts = [None, "", "  \n ", "one", "one two three", "One two THREE", "a b c d e", "x " * 300]
    texts += ["\n".join(["same line here"] * 30), "é ü " * 40, "long " + " ".join(f"q{k}" for k in range(40_000))]
    for k in range(40):
        own = base[:]
        for at in draw.integers(0, 400, k // 3):
            own[at] = f"own{k}x{at}"
        texts.append(" ".join(own))
    texts += [" ".join([f"p{k}x{j}" for j in range(30)] + base[100:170]) for k in range(10)]
    texts += texts[20:24]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "x", "y", "z")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def roots(ids, links):
    above = {i: i for i in ids}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in links:
        x, y = top(a), top(b)
        above[max(x, y)] = min(x, y)
    return {i: top(i) for i in ids}


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 60), (7, 7), (60, 50)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = roots({i for link in links for i in link}, links)
    assert got == {i: r for i, r in expected.items() if i != r}


def test_near_duplicates(rows, docs):
    sets = {}
    for i, text, *_ in rows:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(sets, links)
    got = {r[0]: tuple(r)[1:] for r in shingle_join.shingle_components(docs).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}
    kept = shingle_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in expected.items() if i == r}


def without_repeats(texts, n):
    """Words, removed words and digest of the rest for each (id, text), by comparing all windows of n words."""
    first, words = {}, {i: (t or "").encode().split() for i, t in texts}
    for i, own in words.items():
        for k in range(len(own) - n + 1):
            first.setdefault(tuple(own[k:k + n]), i)
    expected = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - n + 1):
            if first[tuple(own[k:k + n])] < i:
                gone[k:k + n] = [True] * n
        kept = b" ".join(w for w, out in zip(own, gone) if not out)
        expected[i] = (len(own), sum(gone), hashlib.sha256(kept).hexdigest())
    return expected


@pytest.mark.parametrize("n_words, group", [(1, 2), (2, 3), (5, 1), (8, 4), (13, 7), (13, 1000)])
def test_repeats_among_few_words(spark, n_words, group):
    """Few different words, so that prefixes are crowded and trees overlap."""
    draw = np.random.default_rng(n_words)
    texts = [(i, " ".join(draw.choice(["a", "b", "c"], draw.integers(0, 40), p=[0.8, 0.15, 0.05]))) for i in range(60)]
    found = repeats.repeat_digests(spark.createDataFrame(texts, "doc_id long, text string"), n_words, group)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == without_repeats(texts, n_words)


@pytest.mark.parametrize("group", [30, 200_000])
def test_repeated_passages(rows, docs, group):
    expected = without_repeats([r[:2] for r in rows], 50)
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_digests(docs, group_suffixes=group).collect()}
    assert got == expected
    if group > 30:
        cut = repeats.remove_repeats(docs)
        assert cut.columns == docs.columns
        left = {r["doc_id"]: b" ".join((r["text"] or "").encode().split()) for r in cut.collect()}
        assert {i: hashlib.sha256(t).hexdigest() for i, t in left.items()} == {i: e[2] for i, e in expected.items()}


def test_quality_counts(rows, docs):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for i, text, *_ in rows:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} \
            if len(words) < 2000 else set()
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])


def test_packing(rows, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.vocabulary())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    pieces = packing.pack_documents(docs, queries.vocabulary(), group_pieces=40).collect()
    for p in pieces:
        part = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p["ids_crc32"]
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 2048


def test_best_fit_takes_the_tightest_sequence():
    lengths = sorted(np.random.default_rng(1).integers(1, 65, 300).tolist(), reverse=True)
    rooms, expected = [], []
    for length in lengths:
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=64)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
        expected.append(64 - room)
    assert packing.best_fit(lengths, 64)[1] == expected


def test_mixing(docs):
    plan = mixing.mix_plan(docs)
    assert plan.exceptAll(mixing.mix_plan(docs)).count() == 0
    for r in plan.collect():
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"])
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert mixing.mix_documents(docs).columns == docs.columns


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(3000).selectExpr("id as doc_id", "if(id % 7 = 0, null, string(id)) as text", "1 as slot")
    rows = sharding.shard_documents(keys, [1.0] * 9).collect()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {9}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licenses(spark):
    texts = ["Licensed under the MIT License.", None, "x Apache License, Version 2.0 CC-BY-NC", "all rights",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r[0]: (r["n_base"], r["first_word"], r["base_labels"], r["labels"])
           for r in licenses.find_licenses(docs).collect()}
    assert got == {0: (1, 1, "mit", "mit"), 1: (0, None, "", ""), 3: (0, None, "", ""),
                   2: (2, 1, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 4: (0, None, "", "gpl-3")}


def test_addresses(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1", "http://example.net/de/1", "https://x.org/fr/?q",
            "http://example.com/de/x#y", "http://badorg/fr/", "http://x.net?a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: tuple(r)[1:4] for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None),
                   3: ("a.example.net", "/en/1", "example.net/en/"), 4: ("example.net", "/de/1", "net/"),
                   5: ("x.org", "/fr/", "org/fr/"), 6: ("example.com", "/de/x", "example.com/de/"),
                   7: ("badorg", "/fr/", None), 8: ("x.net", "", None)}


def test_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 8))
    vectors = [(centres[k % 20] + draw.normal(size=8) * 0.1).tolist() for k in range(400)]
    vectors += [vectors[0], None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [1.0, 2.0]]
    rows = [(k, v, None if k % 50 == 49 else k % 3) for k, v in enumerate(vectors)]
    links = []
    for a, x, p in rows:
        for b, y, q in rows:
            if a < b and p == q and p is not None and all(
                    v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v) for v in (x, y)) \
                    and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links.append((a, b))
    tops = roots(range(len(rows)), links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r)[1:] for r in vector_groups.link_vectors(table, block_vectors=20, cell_vectors=40).collect()}
    assert links and got == {i: (sum(i in x for x in links), tops[i], tops[i] == i) for i in tops}


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages.
    page = "HTTP/1.1 200 OK\r\nX-A: b\r\n\r\n<title>T</title><p>One &amp; two</p><script>no</script><a href='/l'>x</a>"
    sources = spark.createDataFrame([("<urn:a>", "http://a", "d", "sha1:X", page), (None,) * 5],
                                    "record_id string, target_uri string, date string, payload_digest string, content string")
    records = warc.derive_records(sources).cache()
    text = records.where("record_type = 'conversion' and refers_to is not null").first()
    assert text["block"] == "T\nOne & two\nx" and text["source_headers"] == "X-A: b"
    warc.write_archive(records, str(tmp_path / "archive"))
    found = {}
    for file in (tmp_path / "archive").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            found[fields[b"WARC-Record-ID"].decode()] = rest[:size].decode()
            if b"WARC-Refers-To" in fields:
                assert (fields[b"WARC-Source-Header"], fields[b"WARC-Source-Digest"]) == (b"X-A: b", b"sha1:X")
            assert rest[size:size + 4] == b"\r\n\r\n"
            data = rest[size + 4:]
    assert found == {r["record_id"]: r["block"] for r in records.collect()}


def test_short_copies_link_with_a_slightly_longer_text(spark):
    texts = []
    for k in range(200):
        words = [f"t{k}x{j}" for j in range(13)]
        texts += [" ".join(words[:12])] * 3 + [" ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.shingle_components(docs).collect()}
    assert got == {i: i - i % 4 for i in range(len(texts))}


def test_overlaps_do_not_count_words_whose_hashes_agree_in_part(spark):
    made = [f"w{k}" for k in range(600_000)]
    hashes = windows(words_of(pa.array([" ".join(made)])).hashes(lower=True), 1)
    order = np.argsort(hashes & np.uint64(0xFFFFFFFF))
    low = (hashes & np.uint64(0xFFFFFFFF))[order]
    alike = [(made[order[k]], made[order[k + 1]]) for k in np.flatnonzero(low[1:] == low[:-1])]
    texts = []
    for k, pair in enumerate(alike):
        for j in range(10):
            # 15 of 19 words in common, which is just too few.
            texts += [" ".join([f"c{k}x{j}x{i}" for i in range(15)] + [word, f"{side}{k}x{j}"])
                      for side, word in zip("ab", pair)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.shingle_components(docs, n_words=1).collect()}
    assert alike and got == {i: i for i in range(len(texts))}


def test_each_licence_notice_is_found_beside_others(spark):
    notices = {label: text for label, text, _ in licenses.NOTICES}
    groups = [["mit", other] for other in notices if other != "mit"] + [["all-rights-reserved", "bsd"], list(notices)]
    # Texts with one notice make their words common in the whole table.
    groups += [[label] for label in notices for _ in range(3)]
    docs = spark.createDataFrame([(i, " and so on ".join(notices[label] for label in group))
                                  for i, group in enumerate(groups)], "doc_id int, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs).collect()}
    assert got == {i: ",".join(sorted(group)) for i, group in enumerate(groups)}


def test_packing_keeps_added_tokens_whole(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.vocabulary())
    # Made-up texts that hold the tokenizer's own end marker.
    mark = "<|endoftext|>"
    texts = [f"one {mark} two", mark, f"{mark}{mark} ", f"a  {mark}\n\n b", "<|endoftext", f"x{mark}y " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, queries.vocabulary()).collect()
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert len(ids[0]) == 5
    assert {(p["doc_id"], p["start"]): (p["doc_tokens"], p["ids_crc32"]) for p in pieces} == {
        (i, at): (len(own), zlib.crc32(np.array(own[at:at + 2048], "<u4").tobytes()))
        for i, own in ids.items() for at in range(0, len(own), 2048)}


@pytest.mark.parametrize("apply", [
    shingle_join.shingle_components, repeats.repeat_digests, repeats.remove_repeats, quality.quality_verdicts,
    mixing.mix_plan, licenses.find_licenses, lambda d: sharding.shard_documents(d, [1.0] * 3),
    lambda d: packing.pack_documents(d, queries.vocabulary())])
def test_empty_table(docs, apply):
    assert apply(docs.limit(0)).count() == 0
