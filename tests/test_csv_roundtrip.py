"""CSV files written by the sink read back unchanged."""

from __future__ import annotations

import os

from panelyze.sources.csvfiles import read_csv, write_csv
from panelyze.sources.tables import PANEL


def test_round_trip_keeps_text_numbers_and_nulls(spark, scratch_dir):
    rows = [
        ("p1", "  spaced  ", 2011, 10, 1.0000000000000002, 33.3, 5, "AB"),
        ("p2", 'quote "inside", comma', 2012, None, None, 0.1, 7, None),
        ("p3", "line\nbreak", 2013, 2 ** 62, 1e-300, -0.0, None, ""),
        ("p4", "Ñandú " + "x" * 5000, 2014, 0, 12345.678901234567, None, 0, "CD"),
        ("p5", None, 2015, -1, float("inf"), 1.5, -1, "EF"),
    ]
    df = spark.createDataFrame(rows, PANEL)
    out = os.path.join(scratch_dir, "panel_csv")
    write_csv(df, out)
    back = read_csv(spark, out, PANEL).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    first = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    with open(os.path.join(out, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(PANEL.fieldNames())
