"""The whole way from documents to packed sequences on small made-up rows."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(9)

    def prose(n):
        return " ".join("".join(draw.choice(list("abcdefgh"), 3 + draw.integers(0, 5))) for _ in range(n))

    good = [prose(120) for _ in range(60)]
    passage = prose(70)
    return {
        **{k: text for k, text in enumerate(good)},
        **{100 + k: text for k, text in enumerate(good[:10])},
        **{200 + k: f"{prose(80)} {passage} {prose(20)}" for k in range(5)},
        300: "too short", 301: "", 302: None, 303: "same words again " * 60, 304: prose(30_000),
    }


def run_stages(spark, docs, count):
    for _, stage in corpus_pipeline.STAGES[:count]:
        docs = stage(spark, docs, "")
    return docs


def test_each_stage_does_its_part(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA).cache()
    good = run_stages(spark, docs, 1)
    assert good.columns == docs.columns
    assert {r[0] for r in good.collect()} == set(texts) - {300, 301, 302, 303}
    single = run_stages(spark, docs, 2)
    assert {r[0] for r in single.collect()} == set(texts) - {300, 301, 302, 303} - set(range(100, 110))
    cut = {r["doc_id"]: len(r["text"].split()) for r in run_stages(spark, docs, 3).collect()}
    assert [cut[k] for k in range(200, 205)] == [170, 100, 100, 100, 100]
    mixed = run_stages(spark, docs, 4)
    assert mixed.columns == docs.columns and 0 < mixed.count()


def test_run_packs_the_documents_of_a_folder(spark, texts, tmp_path):
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {p["doc_id"] for p in pieces} <= set(texts) - {300, 301, 302, 303, *range(100, 110)}
    filled = {}
    for p in pieces:
        filled[p["sequence_id"]] = filled.get(p["sequence_id"], 0) + p["length"]
    assert max(filled.values()) <= 2048
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
