"""Discovery and parsing of CSV objects given as listing and line tables."""

from __future__ import annotations

import datetime as dt
import random

from panelyze.operators import bucket
from panelyze.plans.bucket import import_bucket_tables
from panelyze.sources.tables import BUCKET_OBJECTS, OBJECT_LINES

T0 = dt.datetime(2020, 1, 1)


def _store(spark, objects: dict[str, list[str]]):
    listing = spark.createDataFrame(
        [(k, sum(len(x.encode()) + 1 for x in v), T0) for k, v in objects.items()], BUCKET_OBJECTS)
    lines = spark.createDataFrame(
        [(k, i + 1, x) for k, v in objects.items() for i, x in enumerate(v)], OBJECT_LINES)
    return listing, lines


def test_discovery_rules(spark):
    listing, _ = _store(spark, {"a.csv": ["x"], "sub/b.csv.bak": ["x"], "U.CSV": ["x"],
                                "_h.csv": ["x"], "e.csv": [], "d/.hidden.csv": ["x"]})
    got = {r["object_key"]: (r["file_name"], r["folder"]) for r in bucket.csv_objects(listing).collect()}
    assert got == {"a.csv": ("a.csv", ""), "sub/b.csv.bak": ("b.csv.bak", "sub")}


def test_unlike_headers_are_profiled_separately(spark):
    listing, lines = _store(spark, {"one.csv": ["x,y", "1,a", "3,b"], "two.csv": ["y,x", "a,1", "NA,2"]})
    objects = bucket.csv_objects(listing)
    prof = {(r["object_key"], r["column_name"]): r
            for r in bucket.profile_objects(bucket.object_overview(objects, lines), lines).collect()}
    assert prof[("one.csv", "x")]["is_numeric"] and prof[("one.csv", "x")]["mean"] == 2.0
    assert not prof[("one.csv", "y")]["is_numeric"] and prof[("one.csv", "y")]["unique"] == 2
    assert prof[("two.csv", "y")]["missing"] == 1 and prof[("two.csv", "y")]["top"] == "a"
    assert prof[("two.csv", "x")]["q50"] == 1.5


def test_unnamed_index_column_missing_tokens_and_quotes(spark):
    listing, lines = _store(spark, {"p.csv": [",name,v", '0,"x""y",NA', "1,z", "2,w,5,extra"]})
    objects = bucket.csv_objects(listing)
    over = bucket.object_overview(objects, lines).first()
    assert list(over["columns"]) == ["_c0", "name", "v"] and over["n_rows"] == 3
    bad = {r["line_no"]: (r["expected"], r["actual"]) for r in bucket.malformed_lines(objects, lines).collect()}
    assert bad == {3: (3, 2), 4: (3, 4)}
    prof = {r["column_name"]: r for r in bucket.profile_objects(bucket.object_overview(objects, lines), lines).collect()}
    assert prof["name"]["top"] == 'x"y' or prof["name"]["unique"] == 3
    assert prof["v"]["count"] == 1 and prof["v"]["missing"] == 2


def test_panel_export_scan_reads_only_matching_headers(spark):
    header = bucket.PANEL_EXPORT_HEADER
    listing, lines = _store(spark, {
        "x/panel.csv": [header, '0,2011,"Alpha, North",100,5.5,40.1,7,AN', "1,2012,Beta,n/a,NA,x,3"],
        "x/other.csv": ["a,b", "1,2"],
    })
    rows = sorted(bucket.scan_panel_exports(lines, bucket.csv_objects(listing)).collect(),
                  key=lambda r: r["line_no"])
    assert [r["object_key"] for r in rows] == ["x/panel.csv", "x/panel.csv"]
    assert rows[0]["state"] == "Alpha, North" and rows[0]["income"] == 5.5 and rows[0]["crime"] == 7
    assert rows[1]["population"] is None and rows[1]["age"] is None and rows[1]["state_abbreviation"] is None


TYPED = {
    "a.csv": ["id,v,note", "1,2,x", " 7 ,NA,", "3,,y,extra"],
    "b.csv": ["id,v,note", "+4,2.5,12"],
    "c.csv": ["id,v,note"],
    "d.csv": ["ID,v,note", "9223372036854775808,1e3,"],
    "e.csv": [",x,X", '1,"p, q",3', "2"],
}


def test_column_types_settle_over_all_objects(spark):
    """The order of objects and lines changes nothing."""
    want = {("id,v,note", 0, "id", "bigint", 3, 4, 0), ("id,v,note", 1, "v", "double", 3, 4, 2),
            ("id,v,note", 2, "note", "string", 3, 4, 1), ("ID,v,note", 0, "ID", "double", 1, 1, 0),
            ("ID,v,note", 1, "v", "double", 1, 1, 0), ("ID,v,note", 2, "note", "string", 1, 1, 1),
            (",x,X", 0, "_c0", "bigint", 1, 2, 0), (",x,X", 1, "x", "string", 1, 2, 1), (",x,X", 2, "X", "bigint", 1, 2, 1)}
    for seed in range(2):
        keys = list(TYPED)
        random.Random(seed).shuffle(keys)
        listing, lines = _store(spark, {k: TYPED[k] for k in keys})
        heads = bucket.headers(bucket.csv_objects(listing), lines.repartition(3 + seed))
        assert {tuple(r) for r in bucket.settle_columns(heads, lines).collect()} == want


def test_one_typed_table_per_header(spark, scratch_dir):
    listing, lines = _store(spark, TYPED)
    listing.write.parquet(f"{scratch_dir}/bucket_objects.parquet")
    lines.write.parquet(f"{scratch_dir}/object_lines.parquet")
    assert import_bucket_tables(spark, scratch_dir, f"{scratch_dir}/out").count() == 9
    folders = {r["header"]: r["table"] for r in spark.read.parquet(f"{scratch_dir}/out/columns").collect()}
    tables = {h: spark.read.parquet(f"{scratch_dir}/out/tables/{t}") for h, t in folders.items()}
    assert tables["id,v,note"].dtypes == [("id", "bigint"), ("v", "double"), ("note", "string")]
    assert {tuple(r) for r in tables["id,v,note"].collect()} == {(1, 2.0, "x"), (7, None, None), (3, None, "y"), (4, 2.5, "12")}
    assert tables[",x,X"].dtypes == [("_c0", "bigint"), ("x", "string"), ("X_2", "bigint")]
    assert {tuple(r) for r in tables[",x,X"].collect()} == {(1, "p, q", 3), (2, None, None)}
