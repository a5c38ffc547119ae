"""The conversation trie against a plain version, on small conversations made up for these tests."""

from __future__ import annotations

import random

import pytest

from panelyze.llm import jobs, prefix_trie
from tests.llm import brute

SCHEMA = "conv_id long, turn long, role string, text string"


def _rows() -> list[tuple]:
    """Alike openings, copies, long and near-equal conversations, missing cells, tied and repeated rows."""
    draw = random.Random(5)
    rows = [(c, t, "user", draw.choice(["hi", "héllo", "what?"])) for c in range(60) for t in range(draw.randint(1, 6))]
    rows += [(c, t, "user", "again") for c in range(100, 130) for t in range(4)]
    rows += [(c, t, "bot", f"{t}" if t < 150 or c % 2 else f"{t + c}") for c in range(200, 207) for t in range(140 + 10 * (c % 5))]
    return rows + [(300, None, None, None), (300, 0, "user", None), (301, 1, "a", "x"), (301, 1, "a", "x"), (301, 1, "a", "b"),
                   (309, 2, "a", "only"), (304, 1, "", "x" * 5000)]


@pytest.mark.parametrize("capacity", [2_000, 3], ids=["one container", "burst"])
def test_nodes(spark, capacity):
    turns = prefix_trie.number_turns(spark.createDataFrame(_rows(), SCHEMA).repartition(3))
    silent = spark.createDataFrame([(5000, 0, None, 0, 0)], turns.schema)
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns.unionAll(silent), capacity).collect()]
    want = brute.trie({**brute.ordered_turns(_rows()), 5000: []})
    assert len(got) == len(want) and set(got) == want


def test_stored_tables(spark, scratch_dir):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", None)]
    spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", depth int").write.parquet(f"{scratch_dir}/conversations.parquet")
    assert {tuple(r) for r in jobs.conversation_prefixes(spark, scratch_dir).collect()} == brute.trie(brute.ordered_turns(rows))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(spark.createDataFrame([], SCHEMA))).count() == 0
