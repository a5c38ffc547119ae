"""The pipeline from documents to packed sequences, on small texts made up for this test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, probability string, spans int"


def _documents() -> list[tuple]:
    """The insult here is a made-up word."""
    draw = random.Random(3)
    words = ["".join(draw.choices("eitnaorslm", k=6)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(240)]
    texts[:60] = [t + " zwurgel" for t in texts[:60]]
    texts[100] = texts[101] = texts[102] + " end"
    texts[110] = "write to someone@example.com " + texts[110]
    texts += [None, ""]
    return [(i, t, "en", f"s{i % 3}", len(t or ""), "x", i) for i, t in enumerate(texts)]


def test_each_stage_takes_effect(spark, scratch_dir):
    rows = _documents()
    docs = spark.createDataFrame(rows + rows[150:151], SCHEMA)  # one row is repeated
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 240, 2)], "doc_id long, toxic int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    calm = stages["toxicity"](spark, docs, scratch_dir)
    assert calm.columns == docs.columns
    ids = {r.doc_id for r in calm.collect()}
    assert not ids & set(range(60)) and len(ids) >= 180
    single = stages["near_copies"](spark, docs, scratch_dir)
    assert {r.doc_id for r in single.collect()} == {r[0] for r in rows} - {101, 102}
    clean = {r.doc_id: r for r in stages["personal_data"](spark, docs, scratch_dir).collect()}
    assert clean[110].text.startswith("write to [email] ") and clean[110].n_chars == len(clean[110].text)
    assert clean[111] == (*rows[111],) and clean[240].text is None
    assert set(map(tuple, stages["mixing"](spark, docs, scratch_dir).collect())) < set(rows)

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {p.doc_id for p in pieces}
    assert kept and not kept & {*range(60), 101, 102}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id in sorted(kept - {150})[:40]:
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc_id])
        assert ids.tolist() == [*tokenizer.encode(clean[doc_id].text or "", add_special_tokens=False).ids, 0]
