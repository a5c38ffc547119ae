"""The corpus jobs over a folder of small tables made up for these tests, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from panelyze.llm import jobs
from tests.llm import brute

_WORDS = "river stone cloud Table lamp QUICK brown fox jumps lazy dog señal | 42 ## over".split()


def _documents() -> dict[int, str | None]:
    draw = random.Random(11)
    texts = [" ".join(draw.choices(_WORDS, k=draw.choice([5, 60, 200]))) for _ in range(40)]
    texts[7] = texts[3]
    texts[9] = texts[2] + " tail"
    texts[12] = "mail someone@example.com or call +44 20 7946 0018, from 10.0.0.1. " + texts[12]
    texts[13] = "same line here\n" * 40
    return dict(enumerate([*texts, None, "", " \n "]))


@pytest.fixture(scope="module")
def documents() -> dict[int, str | None]:
    return _documents()


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    # The last columns are named like some that the jobs make.
    rows = [(i, t, "en", f"s{i % 3}", i, "x") for i, t in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, failures long, weight string"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_quality_ledger(spark, tables, documents):
    got = jobs.quality_ledger(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents)
    alone = Counter(r.sole_rule for r in got if r.sole_rule)
    for r in got:
        n_words, *rest, n_repeat_words = brute.quality(documents[r.doc_id])
        assert tuple(r)[1:6] == (n_words, *rest, n_repeat_words)
        assert r.base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert r.kept == (r.failures == 0) and not (r.kept and r.base_failed)
        assert (r.sole_rule is not None) == (bin(r.failures).count("1") == 1)
        assert r.sole_rule_documents == (alone[r.sole_rule] if r.sole_rule else None)


def test_repeats_and_near_copies(spark, tables, documents):
    assert {r.doc_id: tuple(r)[1:] for r in jobs.remove_repeats(spark, tables).collect()} == brute.removed_bytes(documents, 50)
    assert {r.doc_id: tuple(r)[1:] for r in jobs.link_near_copies(spark, tables).collect()} == brute.components(documents, 3, 90)


def test_personal_data(spark, tables, documents):
    kinds = ("email", "ip", "card", "phone")
    for r in jobs.find_personal_data(spark, tables).collect():
        spans = sorted(brute.personal_data(documents[r.doc_id]), key=lambda s: (s[1], kinds.index(s[0])))
        assert tuple(r)[1:5] == tuple(sum(s[0] == k for s in spans) for k in kinds)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_language_base_score(spark, tables, documents):
    tokens = {i: [*brute.words(brute.lower(t)), None] for i, t in documents.items()}
    held = {i for i in documents if zlib.crc32(str(i).encode()) % 10 == 0}
    seen = Counter(t for i, ts in tokens.items() if i not in held for t in ts)
    total = sum(seen.values())
    for r in jobs.score_language(spark, tables).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(seen[t] > 0 for t in own)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_vectors_and_archives(spark, tables):
    draw = random.Random(2)
    vectors = {i: [draw.uniform(-2, 2) for _ in range(6)] for i in range(90)}
    rows = [*vectors.items(), (100, None), (120, [1.0, None, 0, 0, 0, 0]), (140, [math.nan] * 6)]
    spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v]) for i, v in rows],
                          "vec_id long, embedding array<double>").write.parquet(f"{tables}/embeddings.parquet")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 90, 20):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:20], start=1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, tables).collect())) == want

    pages = [(1, "<p>a</p>"), (2, None), (3, "<p>a</p>"), (4, ""), (5, "é")]
    spark.createDataFrame([(i, "http://example.com/", h) for i, h in pages], "page_id long, url string, html string"
                          ).write.parquet(f"{tables}/pages.parquet")
    assert {r.page_id: tuple(r)[1:5] for r in jobs.warc_archive(spark, tables).collect()} == brute.warc_rows(pages)
