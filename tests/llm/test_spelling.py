"""Spelling variants against a plain version, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from panelyze.llm import jobs, spelling
from tests.llm import brute

SCHEMA = "doc_id long, text string"


def _mutate(draw: random.Random, word: str) -> str:
    i, letter = draw.randrange(len(word)), draw.choice("abnéÉß")
    return draw.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


def _counts() -> dict[str, int]:
    draw = random.Random(2)
    words = {"".join(draw.choices(["an", "na", "ba", "é", "tion", "s"], k=draw.randint(3, 6))) for _ in range(60)}
    for _ in range(3):
        words |= {_mutate(draw, w) for w in sorted(words)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "stream", "master"}
    return {w: draw.choice([5, 6, 30, 31, 170, 900]) for w in sorted(words) if len(w) >= 6}


def test_forms_and_roots(spark):
    counts = _counts()
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarely",)] * 4 + [("short",)] * 9
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()}
    want = brute.variants(counts)
    assert got == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_running_words(spark):
    texts = [(1, "Don't STOP Été-été 42x×y\nß"), (2, None), (3, ""), (None, "a a"), (4, "—")]
    words = spelling.running_words(spark.createDataFrame(texts, SCHEMA)).collect()
    assert Counter((r.doc_id, r.word) for r in words) == Counter(
        [(1, w) for w in ["don", "t", "stop", "Été", "été", "x×y", "ß"]] + [(None, "a")] * 2)


def test_stored_tables(spark, scratch_dir):
    spark.createDataFrame([(1, "letter " * 25 + "leter letterr " * 5, 1)], SCHEMA + ", n int").write.parquet(
        f"{scratch_dir}/documents.parquet")
    assert {tuple(r) for r in jobs.spelling_variants(spark, scratch_dir).collect()} == {
        ("letter", None, "letter", 25, 1, None), ("letterr", "letter", "letter", 5, 1, 25)}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_signatures_never_pass_through_the_driver(spark, monkeypatch):
    """A small table of words has many signatures, which a broadcast would gather on the driver."""
    plans = []

    def note(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(spelling, "materialize", note)
    spelling.near_words(spark.range(9).selectExpr("concat('letter', id) AS word", "id AS n"))
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
