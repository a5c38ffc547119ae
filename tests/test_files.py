"""Folder-tree CSV sources, table helpers and the multi-metric unpivot."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelyze.operators import frames
from panelyze.operators.panel import wide_to_panel
from panelyze.plans.bucket import profile_files
from panelyze.sources.files import csv_scan, discover_csv_files, file_lines


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def tree(scratch_dir):
    root = os.path.join(scratch_dir, "bucket")
    _write(os.path.join(root, "a.csv"), ',x,y\n0,1,"p, q"\n1,3,NA\n')
    _write(os.path.join(root, "sub", "deep", "b.csv.bak"), "y,x\nb,2\nb,4\na,\n")
    _write(os.path.join(root, "U.CSV"), "x\n1\n")
    _write(os.path.join(root, "e.csv"), "")
    _write(os.path.join(root, "notes.txt"), "hello\n")
    return root


def test_discovery_in_a_folder_tree(spark, tree):
    got = {r["object_key"]: (r["file_name"], r["folder"]) for r in discover_csv_files(spark, tree).collect()}
    assert got == {"a.csv": ("a.csv", ""), "sub/deep/b.csv.bak": ("b.csv.bak", "sub/deep")}


def test_profile_files_per_own_header(spark, tree, scratch_dir):
    out = os.path.join(scratch_dir, "profiles")
    prof = {(r["object_key"], r["column_name"]): r for r in profile_files(spark, tree, out).collect()}
    assert prof[("a.csv", "x")]["mean"] == 2.0 and prof[("a.csv", "_c0")]["is_numeric"]
    assert prof[("a.csv", "y")]["missing"] == 1 and prof[("a.csv", "y")]["top"] == "p, q"
    assert prof[("sub/deep/b.csv.bak", "y")]["top"] == "b" and prof[("sub/deep/b.csv.bak", "y")]["freq"] == 2
    assert prof[("sub/deep/b.csv.bak", "x")]["count"] == 2
    assert os.path.isdir(os.path.join(out, "overview"))
    with pytest.raises(ValueError):
        profile_files(spark, tree, os.path.join(tree, "stats"))


def test_lines_are_numbered_over_splits(spark, scratch_dir):
    """Small splits cut the files within lines, and within quoted fields that hold line breaks."""
    quoted = 'k,text\n' + "".join(f'{i},"first {i}\nsecond, ""{i}""\n\nlast"\r\n{i},plain\n' for i in range(40))
    files = {"a b+c.csv": quoted, "x/q.csv": 'a\n' + "1\n" * 50 + 'stray " quote\n' + "2\n" * 90, "n.csv": "no end", "o.txt": "other\n"}
    for name, text in files.items():
        _write(os.path.join(scratch_dir, "tree", name), text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = {(r["object_key"], r["line_no"]): r["line"] for r in file_lines(spark, os.path.join(scratch_dir, "tree")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("a b+c.csv", 1): "k,text", ("n.csv", 1): "no end"}
    for i in range(40):
        want["a b+c.csv", 2 * i + 2] = f'{i},"first {i}\nsecond, ""{i}""\n\nlast"'
        want["a b+c.csv", 2 * i + 3] = f"{i},plain"
    want |= {("x/q.csv", i + 1): line for i, line in enumerate(files["x/q.csv"].split("\n")[:-1])}
    assert got == want


def test_csv_scan_infers_types(spark, tree):
    df = csv_scan(spark, os.path.join(tree, "a.csv"))
    assert dict(df.dtypes)["x"] == "int" and df.where(F.col("y") == "p, q").count() == 1


def test_wide_to_panel_matches_pandas(spark):
    wide = pd.DataFrame({"place_id": ["a", "b"], "pop_2011": [1.0, 2.0], "pop_2012": [3.0, None],
                         "inc_2011": [10.0, 20.0], "inc_2012": [30.0, 40.0], "pop_2010": [0.0, 0.0]})
    got = wide_to_panel(spark.createDataFrame(wide), ["place_id"], {"pop": "population", "inc": "income"},
                        [2011, 2012]).toPandas()
    expected = pd.DataFrame([(p, y, wide.loc[i, f"pop_{y}"], wide.loc[i, f"inc_{y}"])
                             for i, p in enumerate(wide.place_id) for y in (2011, 2012)],
                            columns=["place_id", "period", "population", "income"])
    pd.testing.assert_frame_equal(got.sort_values(["place_id", "period"]).reset_index(drop=True),
                                  expected, check_dtype=False)
    with pytest.raises(ValueError):
        wide_to_panel(spark.createDataFrame(wide), ["place_id"], {"pop": "population"}, [2013])


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, "2011", float("nan"), "x"), (2, "bad", 1.0, None)],
                               "id int, `2011` string, v double, t string")
    assert frames.prefix_periods(df, "pop", [2011, 2012]).columns == ["id", "pop_2011", "v", "t"]
    assert frames.move_first(df, ["t"]).columns == ["t", "id", "2011", "v"]
    assert frames.drop_incomplete(df).count() == 0
    assert frames.drop_incomplete(df, ["id", "v"]).count() == 1
    assert [r[0] for r in frames.cast_double(df, ["2011"]).orderBy("id").select("2011").collect()] == [2011.0, None]
    filled = frames.fill_missing(df).orderBy("id").collect()
    assert filled[0]["v"] == 0.0 and filled[1]["t"] is None
    assert [r["id"] for r in frames.preview(df, ["id"], 1).collect()] == [1]


def test_more_frame_helpers(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "k string, p int")
    b = spark.createDataFrame([("x", 10.0), ("x", 11.0), (None, 12.0)], "k string, v double")
    merged = frames.merge_metrics([a, b], "k").collect()
    assert sorted(r["v"] for r in merged) == [10.0, 11.0]          # NULL keys never match
    assert frames.select_columns(a, ["p", "k"]).columns == ["p", "k"]
    assert frames.rename_columns(a, {"k": "key"}).columns == ["key", "p"]
    assert [r["p"] for r in frames.period_slice(a, [1, 3], "p").collect()] == [1, 3]
    df = spark.createDataFrame([(2012,), (None,), (2011,)], "period int")
    assert [r[0] for r in frames.sort_by_period(df).collect()] == [2011, 2012, None]
