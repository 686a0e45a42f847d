"""Address verdicts, quality limits and page links against plain versions, odd rows included."""

import math
import time
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import quality, url_filter, warc


def expected_scores(urls, ruled, held_out):
    """Each address's score by models that look up the longest known context, character by character."""
    def grams(url):
        plain = "".join(c if c in "abcdefghijklmnopqrstuvwxyz/:._?=&#%+-" else "0" if c in "0123456789" else "~"
                        for c in url.lower())
        return [("^^^^" + plain)[k:k + 5] for k in range(len(plain))]

    counts, totals = Counter(), Counter()
    for url in urls:
        if ruled[url] and not held_out[url]:
            for gram in grams(url):
                for n in range(5):
                    counts[ruled[url], gram[4 - n:]] += 1
                    totals[ruled[url], gram[4 - n:4]] += 1
    everything = totals["allow", ""] + totals["block", ""]

    def chance(kind, gram, n):
        less = chance(kind, gram, n - 1) if n else 1 / 40
        return (counts[kind, gram[4 - n:]] + 4 * less) / (totals[kind, gram[4 - n:4]] + 4)

    def gain(gram):
        known = [n for n in range(1, 5)
                 if totals["allow", gram[4 - n:4]] + totals["block", gram[4 - n:4]] > 0.001 * everything]
        n = max(known, default=0)
        return math.log(chance("allow", gram, n)) - math.log(chance("block", gram, n))

    return {url: sum(map(gain, grams(url))) / len(url) for url in urls}


def test_addresses_are_scored_by_the_longest_known_context(spark):
    draw = np.random.default_rng(7)
    hosts = ["shop.net", "example.net", "example.com", "sites.org", "other.io"]
    paths = ["en/garden", "de/casino-bonus", "fr/recettes", "x"]
    urls = [f"http://{hosts[a]}/{paths[b]}/{c}" for a, b, c in zip(
        draw.integers(0, 5, 400), draw.integers(0, 4, 400), draw.integers(0, 10_000, 400))]
    urls += urls[:5] + ["HTTP://É.io/ü?", "no scheme", "x" * 200_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == len(urls)
    ruled = {urls[r["page_id"]]: r["verdict"] if r["rule"] else None for r in got}
    held_out = {r["url"]: r["out"] for r in pages.select(
        "url", (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("out")).collect()}
    expected = expected_scores(list(ruled), ruled, held_out)
    assert {r["verdict"] for r in got if not r["rule"]} == {"allow", "block"}
    for r in got:
        assert math.isclose(r["score"], expected[urls[r["page_id"]]], abs_tol=1e-9)
    free = [(r["score"], r["verdict"]) for r in got if not r["rule"]]
    assert min(s for s, v in free if v == "allow") > max(s for s, v in free if v == "block")


def test_addresses_under_one_kind_of_rule_only(spark):
    urls = [f"http://site{k}.net/page/{k}" for k in range(60)] + ["http://free.io/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert got == {k: "block" for k in range(60)} | {60: "allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_short_texts_only(spark):
    texts = ["one", "two words", None]
    docs = spark.createDataFrame([(k, t, None, "s") for k, t in enumerate(texts)],
                                 "doc_id int, text string, lang string, source string")
    assert [r["kept"] for r in quality.quality_verdicts(docs).collect()] == [False] * 3
    assert quality.keep_good(docs).count() == 0


def test_every_measure_rejects_texts_unlike_their_group(spark):
    draw = np.random.default_rng(11)

    def prose(n=200, pick=lambda w: w):
        words = ["".join(draw.choice(list("abcdefghij"), 3 + draw.integers(0, 5))) for _ in range(n)]
        return [pick(w) for w in words]

    # Made-up texts: prose of two sources, the smaller of which is full of symbols.
    rows = [(k, " ".join(prose()), "en", "web") for k in range(600)]
    rows += [(1000 + k, " ".join(prose(pick=lambda w: w + "|#|")), "en", "tables") for k in range(500)]
    line = " ".join(prose(6))
    bad = {
        "word_length": " ".join(prose(pick=lambda w: w * 5)),
        "symbol_share": " ".join(prose(pick=lambda w: w + "#")),
        "capital_share": " ".join(prose(pick=str.upper)),
        "duplicate_line_share": "\n".join([" ".join(prose(30)) for _ in range(8)] + [line] * 8),
        "repeated_word_share": " ".join(prose(120) + line.split() * 15),
    }
    rows += [(2000 + k, text, "en", "web") for k, text in enumerate(bad.values())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.quality_verdicts(docs).collect()}
    assert [got[2000 + k] for k in range(len(bad))] == [(False, False)] * len(bad)
    assert all(got[k][1] for k in got if k < 2000)


class Links(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.found = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href"):
            self.found.append(dict(attrs)["href"])


def links_of(page):
    record = warc._derived(None, None, None, None, "HTTP/1.1 200 OK\r\n\r\n" + page)[0]
    return [x.removeprefix("outlink: ") for x in record[-1].split("\r\n") if x.startswith("outlink: ")]


def test_links_are_those_that_a_parser_finds():
    # A made-up page.
    page = ("<p><a href='/one'>1</a> <A class=x HREF=/two>2</A><a name=n>no</a><abbr href='/not'>no</abbr>"
            "<a\nhref = \"/three?a=1&amp;b=2\">3</a><a data-href='/no'>no</a>")
    assert links_of(page) == Links(page).found == ["/one", "/two", "/three?a=1&b=2"]


def test_pages_of_unclosed_tags_are_read_once():
    began = time.process_time()
    for tag in ("<a ", "<a href", "<title ", "<div ", "<script ", "<!-- ", "< "):
        warc._derived(None, None, None, None, "HTTP/1.1 200 OK\r\n\r\n" + tag * 100_000)
    assert time.process_time() - began < 7
