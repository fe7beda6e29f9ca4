"""The whole pipeline over the odd tables, and what each stage must keep."""

from __future__ import annotations

import pytest

from basketcast.llm.tokens import encoding, read_ranks

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_returns_documents_and_the_last_packs_them(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd_dir).toArrow())
        assert docs.columns == columns, name
        counts.append(docs.count())
    before, clean, unique, hidden, mixed = counts
    assert 0.8 * before < clean < before
    assert 0.8 * clean < unique < clean
    assert hidden == unique
    assert unique <= mixed <= 2 * unique
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_pieces_decode_to_the_text_of_every_draw(spark):
    texts = {1: "One text. " * 1500, 2: "ß 🙂", 3: None}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(2, texts[2])], "doc_id long, text string")
    found = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r["draw"], r["piece"])):
        assert len(r["ids"]) == r["length"]
        found[r["doc_id"], r["draw"]] = found.get((r["doc_id"], r["draw"]), []) + r["ids"]
    decode = encoding(read_ranks()).decode
    assert sorted((doc_id, decode(ids[:-1])) for (doc_id, _), ids in found.items()) == [(1, texts[1]), (2, texts[2]), (2, texts[2]), (3, "")]


def test_run_packs_into_nearly_full_sequences(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    fill = packed.selectExpr("sum(length) / 2048 / count(DISTINCT sequence_id)").first()[0]
    assert 0.9 < fill <= 1
