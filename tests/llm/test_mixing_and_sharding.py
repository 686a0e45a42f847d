"""Targets, taken words and shards against plain versions on small made-up rows."""

import zlib

import numpy as np
import pytest

from tidewater.llm import mixing, sharding


def filled(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing what is left among open sources until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, left, still = {}, float(sum(sizes.values())), set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weight[s] for s in still}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        still -= full
    return targets


@pytest.mark.parametrize("counts", [(300, 5, 40, 2, 90, 30), (50, 50, 50, 50, 50, 50), (400, 1, 1, 1, 1, 1)])
def test_sources_come_near_their_targets(spark, counts):
    draw = np.random.default_rng(sum(counts))
    sources = ["b", "a", "Z", "é", "c", None]
    rows = [(source, "w " * int(draw.integers(0, 60))) for source, n in zip(sources, counts) for _ in range(n)]
    docs = spark.createDataFrame([(k, t, s) for k, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    sizes = {s: sum(len(t.split()) for x, t in rows if x == s) for s in sources}
    expected, taken = filled(sizes), dict.fromkeys(sources, 0)
    for r in mixing.mix_plan(docs).collect():
        source, text = rows[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (len(text.split()), sizes[source])
        assert r["target"] == pytest.approx(expected[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source in sources:
        assert abs(taken[source] - expected[source]) <= 60


def test_shards_follow_their_weights(spark):
    texts = [None, "", "é ü", "same", "same"] + [f"text {k}" * (k % 9) for k in range(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = [1.0, 2.0, 4.0, 1.0]
    rows = sharding.shard_documents(docs, weights).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 16, zlib.crc32(data), "key")
    shares = np.bincount([r["shard"] for r in rows]) / len(rows)
    assert np.allclose(shares, np.array(weights) / sum(weights), atol=0.015)
    again = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(docs.repartition(5), weights).collect()}
    assert again == {r["doc_id"]: r["shard"] for r in rows}
