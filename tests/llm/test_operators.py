"""Corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelyze.llm import context_mixing, jaccard, mixing, packing, pii, quality, repeats, topk, toxicity, warc
from panelyze.llm.components import connect
from tests.llm import brute

SCHEMA = "doc_id long, text string"
_WORDS = "the of and river stone cloud Ärger über señal table lamp quick brown fox jumps lazy dog again | 42".split()


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(_WORDS) + draw.choice(["", "", ".", ",\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, periodic, empty, missing and long texts."""
    base, passage = _text(1, 300), _text(2, 40)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), passage + " " + _text(3, 60), _text(4, 50) + passage, None, "", " \t\n", "one two",
             "One  TWO", "abab" * 100, "abab" * 90, _text(5, 9000), "x" * 3000, "ü" * 40, passage[:49], passage[:50]]
    return [(10 + 3 * i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "a\r\n\r\nb"), (2, None), (3, "é" * 50), (9, "a\r\n\r\nb"), (5, ""), (7, "a\r\n\r\nb")]
    df = spark.createDataFrame([(i, None if i == 1 else "http://x/ y", h, 0) for i, h in pages],
                               "page_id long, url string, html string, payload_digest int")
    warc.write_archives(df, f"{scratch_dir}/w")
    got = warc.read_archives(spark, f"{scratch_dir}/w").collect()
    want = brute.warc_rows(pages)
    assert {r.page_id: tuple(r[1:5]) for r in got} == want and len(got) == len(pages)
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.record_type == "response"} == {
        i: h or "" for i, h in pages if want[i][2] == "response"}


@pytest.mark.parametrize("widest", [10_000, 1])
def test_repeated_passages(documents, rows, widest):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeats.remove_repeats(documents, widest=widest).collect()}
    assert got == brute.removed_bytes(dict(rows), 50)


def test_longest_previous_factors():
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab\0") for _ in range(draw.randint(6, 40))).encode() for _ in range(30)]
    owners = np.array([draw.randint(0, 9) for _ in texts])
    want = []
    for text, owner in zip(texts, owners, strict=True):
        earlier = {t[i:i + n] for t, o in zip(texts, owners, strict=True) if o < owner
                   for i in range(len(t) - 5) for n in range(1, 7)}
        want += [max((n for n in range(1, 7) if text[i:i + n] in earlier), default=0) for i in range(len(text) - 5)]
    assert repeats.previous_factors(texts, owners, 6).tolist() == want


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies(documents, rows, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(documents, width, percent).collect()}
    assert got == brute.components(dict(rows), width, percent)


def test_language_scores(documents, rows):
    got = context_mixing.score_documents(documents, F.col("doc_id") % 2 == 0, group=None, mixer_words=500).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict(rows)[r.doc_id]
        assert r.n_tokens == len(brute.words(text)) + 1
        assert r.held_out == (r.doc_id % 2 == 0) and r.score < 0


def test_word_order_counts(spark):
    draw = random.Random(4)
    phrases = ["the quick brown fox jumps", "over a lazy dog again", "river stone cloud and lamp"]
    texts = [" ".join(draw.choices(phrases, k=40)) for _ in range(60)]
    shuffled = texts[0].split()
    draw.shuffle(shuffled)
    texts = [*texts, " ".join(shuffled)]
    got = {r.doc_id: r for r in context_mixing.score_documents(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA), F.col("doc_id").isin(0, 60), group=None).collect()}
    assert got[0].base_score == pytest.approx(got[60].base_score)
    assert got[0].score > got[60].score / 2
    assert got[0].bits_per_byte == pytest.approx(-got[0].score * np.log2(10) / (len(texts[0]) + 2))


def test_every_part_of_a_long_word_counts(spark, rows):
    """The long words are random letters made up for this test."""
    draw = random.Random(8)
    long = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=1600))
    texts = spark.createDataFrame([*rows, (1000, long[:800]), (1002, long)], SCHEMA)
    got = {r.doc_id: r.score for r in context_mixing.score_documents(
        texts, F.col("doc_id") >= 1000, group=None, mixer_words=500).collect()}
    assert got[1002] < 1.5 * got[1000] < -800


def test_spelling_probabilities_sum_to_at_most_one():
    counts = context_mixing.count_bits([b"ab", b"abc", b"b"])
    model = context_mixing.Mixer.fresh(counts).frozen()
    every = [b"", *(bytes([i]) for i in range(256) if i != 0x20)]
    assert 0 < (10 ** model.score(every)).sum() <= 1.0001


def test_personal_data(spark):
    texts = [None, "", "mail a_b@c.de_d@e.fr or x@y", "ip 1.2.3.4.5.6.7.8 and 999.1.1.1", "card 4111 1111 1111 1111!",
             "call +1 (555) 123-4567 ", "192.168.1.1@mail.example.com 10.0.0.1", "a@b.cd " * 1500, "é + 4111-1111-1111-1112 " + "9" * 3000, 'token = "abcdef123456ghij"']
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    base = pii.span_list(F.filter("spans", lambda s: s["base"]))
    for r in found.select("doc_id", base.alias("b"), pii.redact(F.col("text"), F.col("spans")).alias("t")).collect():
        assert r.b == ",".join(f"{k}:{a}:{b}" for k, a, b in brute.personal_data(texts[r.doc_id]))
        if r.doc_id == 4:
            assert r.t == "card [card]!"
        if r.doc_id == 7:
            assert r.t == "[email] " * 1500


def test_clashing_columns(spark):
    """Columns named like the operators' own are kept or replaced, and never break them."""
    docs = spark.createDataFrame([(1, "write to a@b.cd", "s", "en", 0.5, "x", 7)], SCHEMA +
                                 ", source string, lang string, probability double, candidates string, _source int")
    assert pii.find_spans(docs).select("candidates", F.size("spans")).first() == ("x", 1)
    assert mixing.mix(docs, keep_share=1.0).first()["probability"] == pytest.approx(1.0)


def test_very_large_components(spark):
    data = [(i, [float(i * 2 ** 28 + 1), 3.0]) for i in range(1, 9)]
    got = topk.top_k(spark.createDataFrame(data, "vec_id long, vector array<double>"), F.col("vec_id") == 5, k=2).collect()
    want = sorted(((int(x) * int(data[4][1][0]) + 9, i) for i, (x, _) in data if i != 5), reverse=True)[:2]
    assert [(r["score"], r["vec_id"]) for r in got] == want


def test_quality(documents, rows):
    entries = quality.ledger(documents)
    for r in entries.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.quality(dict(rows)[r.doc_id])
    alone = {(r.policy, r.rule): r.rejected_alone for r in quality.ablation(entries).collect()}
    mask = quality.policy_mask(quality.POLICIES["v2"])
    assert alone["v2", "few_words"] == sum((r.failures & mask) == 1 for r in entries.collect())


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    points = np.floor(draw.normal(size=(700, 8)) * 20)
    points[600:] = points[:100]  # ties
    data = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None)]
    got = topk.top_k(spark.createDataFrame(data, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0, 5, 300)
    found: dict[int, list] = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert found[q] == [(i, int(scores[i])) for i in order]


def test_packing(documents, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(documents, packing.read_ranks(), window=256).orderBy("doc_id", "start").collect()
    for doc_id, text in rows:
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == doc_id])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256


def test_mixing_meets_targets():
    tokens, codes = np.array([50.0, 10, 30, 10]), np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    factors = mixing.rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.6, 0.4])])
    held = tokens * factors / (tokens * factors).sum()
    assert np.allclose([held[:2].sum(), held[[0, 2]].sum()], [0.5, 0.6], atol=1e-6)
    assert np.isclose((tokens * mixing.calibrate(tokens, factors, 0.7)).sum(), 70)


def test_related_documents_share_windows_across_partitions(spark):
    draw = random.Random(6)
    topics = [["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(12)] for _ in range(30)]
    texts = [(i, " ".join(draw.choices(topics[i % 30], k=40))) for i in range(60)]
    docs = spark.createDataFrame(texts, SCHEMA).repartitionByRange(2, "doc_id")
    windows: dict[int, set[int]] = {}
    for p in packing.pack(docs, packing.read_ranks(), window=512).collect():
        windows.setdefault(p.sequence_id, set()).add(p.doc_id)
    assert sum(any({i, i + 30} <= w for w in windows.values()) for i in range(30)) >= 25


def test_every_shared_term_finds_neighbours():
    shard = packing.Bm25Shard([np.arange(50), np.array([49, 100, 101]), np.array([200, 201])])
    assert shard.neighbours(0, np.array([False, True, True])).tolist() == [1]


@pytest.mark.parametrize("local_cells", [150_000, 0], ids=["driver", "table"])
def test_every_source_meets_its_own_target(spark, local_cells):
    """Of 260 sources, the smallest ones have a target too."""
    texts = [(i, "word " * (300 - i), f"s{i}", "en", "t") for i in range(260)]
    docs = spark.createDataFrame(texts, SCHEMA + ", source string, lang string, topic string")
    targets = {"source": {"s0": 0.5, "s258": 0.3, "s259": 0.2}}
    got = {r.source: r for r in mixing.mix(docs, targets, keep_share=0.002, local_cells=local_cells).collect()}
    held = {s: r.n_tokens * r.probability for s, r in got.items()}
    budget = 0.002 * sum(r.n_tokens for r in got.values())
    assert {s: round(n / budget, 6) for s, n in held.items() if n} == {"s0": 0.5, "s258": 0.3, "s259": 0.2}


def test_toxicity_tolerates_inserted_characters(spark):
    """The insults here are made-up words."""
    draw = random.Random(3)
    plain = [[draw.choice("abcdefgh") + "".join(draw.choices("eitnaor", k=5)) for _ in range(30)] for _ in range(400)]
    bad = [[*words, draw.choice(["zwurgel", "krombatz"])] for words in plain[:150]]
    model = toxicity.train(bad, plain[150:], odds=0.5)
    scores = model.score([["hello", "zwurgel"], ["hello", "krom-batz"], ["hello", "there"], []])
    assert scores[0] > 0.5 and scores[1] > 0.3 and max(scores[2:]) < 0.3


def test_toxicity_reads_long_words_to_their_end():
    """The insults here are made-up words."""
    draw = random.Random(3)
    plain = [[draw.choice("abcdefgh") + "".join(draw.choices("eitnaor", k=5)) for _ in range(30)] for _ in range(400)]
    bad = [[*words, draw.choice(["zwurgel", "krombatz"])] for words in plain[:150]]
    model = toxicity.train(bad, plain[150:], odds=0.5)
    friendly = "anotherniceordinarytreat"
    texts = [" ".join(friendly + "zwurgel"), "#" + friendly[:20] + "krombatz" + friendly, " ".join(friendly), friendly * 2]
    scores = model.score([toxicity.words_of(t) for t in texts])
    assert min(scores[:2]) > 0.3 > max(scores[2:])


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA + ", source string, lang string")
    assert repeats.remove_repeats(none).count() == 0
    assert jaccard.link_documents(none).count() == 0
    assert context_mixing.score_documents(none, F.lit(False)).count() == 0
    assert packing.pack(none, packing.read_ranks()).count() == 0
    assert pii.find_spans(none).count() == quality.ledger(none).count() == mixing.mix(none).count() == 0
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(none, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert topk.top_k(vectors, F.lit(True)).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/e")
    assert warc.read_archives(spark, f"{scratch_dir}/e").count() == 0


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)],
    [(7, i) for i in range(20)],
    [(i * 7919 % 300, i * i * 31 % 300) for i in range(160)],
    [(1, 2), (1, 2), (2, 1), (3, 3)],
], ids=["path", "star", "mixed", "repeated"])
def test_components_are_named_by_their_smallest_node(spark, edges):
    edges = [e for e in edges if e[0] != e[1]] + [(3, 3)]
    expected = {n: n for a, b in edges[:-1] for n in (a, b)}
    for _ in edges:
        for a, b in edges[:-1]:
            expected[a] = expected[b] = min(expected[a], expected[b])
    found = connect(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
