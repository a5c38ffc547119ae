"""Intermediate tables go below the session's checkpoint folder."""

from __future__ import annotations

import os

from panelyze.session import checkpoint_root, fresh_path, materialize


def test_materialize_writes_below_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert fresh_path(spark, "x").startswith(root + "/panelyze/x-")
    assert fresh_path(spark, "x") != fresh_path(spark, "x")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    stored = materialize(df, "unit")
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, None)]
    assert stored.schema == df.schema
    location = stored.inputFiles()[0]
    assert os.path.basename(root.rstrip("/")) in location
