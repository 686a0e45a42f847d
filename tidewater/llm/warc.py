"""Derived web archive records: metadata and plain text for every response.

Each response yields two records that refer to it: a ``metadata`` record with
the fields of its headers, its digest and its links, and a ``conversion``
record with the text of its page. Their identifiers follow from the
response's, so a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.words import slices

BREAK = "\r\n"
_SOURCE_HEADER = "WARC-Source-Header: "
_COLUMNS = ["record_id", "record_type", "refers_to", "concurrent_to", "target_uri", "date",
            "source_digest", "source_headers", "content_type", "block_digest", "content_length", "block"]
_SCHEMA = ("record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, "
           "date string, source_digest string, source_headers string, content_type string, "
           "block_digest string, content_length long, block string")

# A tag without an end reaches to the end of the page. So every pattern that finds the
# start of a tag also finds its end, and no part of a page is searched twice.
_REST = r"[^>]*(?:>|\Z)"
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BLOCKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav"
                     r"|ol|p|pre|section|table|td|th|tr|ul)\b" + _REST, re.I)
_TAGS = re.compile(r"<[/!?a-zA-Z]" + _REST)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")
_TITLE = re.compile(r"<title\b" + _REST + r"(.*?)(?:</title|\Z)", re.S | re.I)
_ANCHOR = re.compile(r"<a\b(" + _REST + ")", re.I)
_LINK = re.compile(r"(?<![\w-])href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of every row of ``responses``.

    ``responses`` has record_id, target_uri, date, payload_digest and content
    (an HTTP message: status line, headers, blank line, body), all strings.
    Both records carry the response's identifier in refers_to, its address,
    date, digest and headers; the metadata record names the conversion in
    concurrent_to. block is the record's content and block_digest its SHA-1
    in base 32. A null content is empty and still gives both records; a null
    identifier gives records of their own content's identifier that refer to
    nothing. Repeated rows give repeated records. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "content"):
                rows = [r for source in part.to_pylist() for r in _derived(**source)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n == "content_length" else pa.string())
                     for n, c in zip(_COLUMNS, zip(*rows))], _COLUMNS)

    fields = ["record_id", "target_uri", "date", "payload_digest", "content"]
    return responses.select(*fields).mapInArrow(run, _SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as archive files (version 1.1), one for each partition.

    A record ends with two line breaks, which is what separates the rows of a
    text file here. Null headers are left out. The digest and the headers of
    the source go into fields of their own, one field for each header.
    """
    def line(name: str, column: str):
        value = F.regexp_replace(F.col(column).cast("string"), "[\r\n]+", " ")
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))).otherwise("")

    head = [line("WARC-Type", "record_type"), line("WARC-Record-ID", "record_id"),
            line("WARC-Refers-To", "refers_to"), line("WARC-Concurrent-To", "concurrent_to"),
            line("WARC-Target-URI", "target_uri"), line("WARC-Date", "date"),
            line("WARC-Block-Digest", "block_digest"), line("Content-Type", "content_type"),
            line("WARC-Source-Digest", "source_digest"),
            F.when(F.col("source_headers") != "", F.concat(F.lit(_SOURCE_HEADER), F.replace(
                "source_headers", F.lit(BREAK), F.lit(BREAK + _SOURCE_HEADER)), F.lit(BREAK))).otherwise(""),
            line("Content-Length", "content_length")]
    (records.select(F.concat(F.lit(f"WARC/1.1{BREAK}"), *head, F.lit(BREAK), "block"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path))


def page_text(page: str) -> str:
    """The readable text of an HTML page, one line for each block."""
    text = _TAGS.sub("", _BLOCKS.sub("\n", _UNSEEN.sub(" ", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def _derived(record_id: str | None, target_uri: str | None, date: str | None,
             payload_digest: str | None, content: str | None) -> list[tuple]:
    head, _, body = (content or "").partition(BREAK * 2)
    lines = head.split(BREAK)
    title = _TITLE.search(body)
    found = filter(None, (_LINK.search(anchor) for anchor in _ANCHOR.findall(body)))
    links = dict.fromkeys(html.unescape(link[1] or link[2] or link[3] or "").strip() for link in found)
    fields = [("http-status", lines[0]), *(("http-header", x) for x in lines[1:] if x),
              ("payload-digest", payload_digest or ""), ("title", html.unescape(title[1]) if title else ""),
              *(("outlink", x) for x in links)]
    metadata = "".join(f"{name}: {' '.join(value.split())}{BREAK}" for name, value in fields if value)
    text = page_text(body)
    base = record_id or digest(f"{target_uri} {date} {content}")
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{base} {kind}')}>"
             for kind in ("metadata", "conversion")}
    return [(names[kind], kind, record_id, other, target_uri, date, payload_digest, BREAK.join(lines[1:]),
             content_type, digest(block), len(block.encode()), block)
            for kind, other, content_type, block in (
                ("metadata", names["conversion"], "application/warc-fields", metadata),
                ("conversion", None, "text/plain; charset=utf-8", text))]
