"""Packing of tokenised documents into training sequences with little padding.

A document's tokens are cut into full windows; the remainder is packed by best
fit in order of decreasing length: a segment tree indexed by remaining
capacity finds the tightest open sequence that still has room. Pieces are
packed in groups of bounded size, each in one task, so a group leaves at most
a few sequences partly filled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.words import slices
from tidewater.sources.stages import StageStore

WINDOW = 2048
END_TOKEN = 1
GROUP_PIECES = 50_000
LONG_TEXT = 100_000
_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")

# The split pattern that belongs to the byte-level vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, readable by
    the driver. A document is its token ids, then the end token; a null text
    has only the end token. Where a text holds one of the file's added tokens
    literally, that is one token. One row per piece: doc_id, start (its document's
    tokens before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id, offset (tokens before it in its
    sequence). Repeated rows are packed as often as they occur. Other columns
    are ignored.
    """
    store = StageStore(docs.sparkSession, "packing")
    pieces = store.put("pieces", _pieces(docs.select("doc_id", "text"), tokenizer, window))
    groups = max(1, -(-pieces.count() // group_pieces))
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        order = np.lexsort((table.column("start").to_numpy(),
                            table.column("doc_id").fill_null(-1).to_numpy(), -lengths))
        sequences, offsets = best_fit(lengths[order].tolist(), window)
        first = table.column("group")[0].as_py() << 32
        return (table.drop_columns(["group"]).take(pa.array(order))
                .append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return (pieces.withColumn("group", group).groupBy("group")
            .applyInArrow(pack, f"{_COLUMNS}, sequence_id long, offset long"))


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """For lengths in falling order, the sequence of each piece and its offset there."""
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)  # open sequences below each node, by remaining capacity
    open_by_room: list[list[int]] = [[] for _ in range(window + 1)]
    sequences, offsets, made = [], [], 0
    for length in lengths:
        node = leaves + length
        while node > 1 and not tree[node]:  # up to the next subtree of more room that has a sequence
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            sequence = open_by_room[room].pop()
            _count(tree, node, -1)
        else:
            room, sequence = window, made
            made += 1
        sequences.append(sequence)
        offsets.append(window - room)
        if room > length:
            open_by_room[room - length].append(sequence)
            _count(tree, leaves + room - length, 1)
    return sequences, offsets


def _count(tree: list[int], node: int, change: int) -> None:
    while node:
        tree[node] += change
        node >>= 1


def read_tokens(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the tokens of a byte-level BPE file, as bytes, and of its added tokens.

    The file writes each byte as a printable character: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    added = {}
    for token in content.get("added_tokens", []):
        if token.get("single_word") or token.get("lstrip") or token.get("rstrip"):
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
        added[token["content"]] = token["id"]
    return {bytes(byte[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in added}, added


def stretches(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text where a single space separates two words, which no token crosses."""
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 == len(text):
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def _pieces(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    ranks, added = read_tokens(tokenizer)
    # The longest comes first where one added token begins another.
    marks = "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        split = re.compile(f"({marks})").split

        def encode(text: str) -> Iterator[int]:
            for k, part in enumerate(split(text)):
                if k % 2:
                    yield added[part]
                else:
                    for stretch in stretches(part):
                        yield from encoding.encode_ordinary(stretch)

        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    raw = np.array([*encode(text or ""), END_TOKEN], "<u4")
                    rows += [(doc_id, at, len(raw[at:at + window]), zlib.crc32(raw[at:at + window].tobytes()),
                              len(raw)) for at in range(0, len(raw), window)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.mapInArrow(run, _COLUMNS)
