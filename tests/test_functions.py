"""Column expressions on small hand-made rows, checked against plain Python."""

from __future__ import annotations

import csv
import hashlib
import io

from pyspark.sql import functions as F

from panelyze import functions as PF


def test_csv_fields_match_python_csv(spark):
    # Made-up lines covering quoting edge cases.
    lines = [",Year,State", "a,,b", '"x""y",2', '32,"Niñelven, East",5', "a,", '"x"""', "plain",
             '"",""', "  padded  ,x"]
    rows = spark.createDataFrame([(line,) for line in lines], "line string") \
        .select("line", PF.csv_fields("line").alias("f")).collect()
    for r in rows:
        assert r["f"] == next(csv.reader(io.StringIO(r["line"]))), r["line"]


def test_csv_fields_unclosed_quote_runs_to_line_end(spark):
    row = spark.createDataFrame([('1,"ab, c',)], "line string").select(PF.csv_fields("line")).first()
    assert row[0] == ["1", "ab, c"]


def test_hash_bucket_matches_md5(spark):
    keys = [("Kelrisu", 2011), ("Søgatha", 2013), ("x y", 2019)]
    got = spark.createDataFrame(keys, "e string, y int") \
        .select("e", "y", PF.hash_bucket(3456, "e", "y").alias("b")).collect()
    for r in got:
        digest = hashlib.md5(f"3456|{r['e']}|{r['y']}".encode("utf-8")).hexdigest()
        assert r["b"] == int(digest[:8], 16) % 100


def test_rate_divides_first_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 100000), (3, 100000), (5, 0), (None, 10), (1, None), (-3, 1000)],
                               "c long, p long")
    got = [r[0] for r in df.select(PF.rate_per("c", "p")).collect()]
    assert got == [6, 3, None, None, None, -300]


def test_annual_period(spark):
    df = spark.createDataFrame([(" 2011",), ("2011-03",), ("FY2015",), ("2011 ",), ("201",), (None,)], "d string")
    assert [r[0] for r in df.select(PF.annual_period("d")).collect()] == [2011, None, None, 2011, None, None]


def test_first_name(spark):
    df = spark.createDataFrame([(["x", "y"],), ([],), (None,)], "n array<string>")
    assert [r[0] for r in df.select(PF.first_name("n")).collect()] == ["x", None, None]


def test_decimal_text(spark):
    texts = [" 12.5 ", "1,234", "NaN", "", None, "1e3", "-.5", "n/a", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(PF.decimal_text_to_double("t")).collect()]
    assert got == [12.5, None, None, None, None, 1000.0, -0.5, None, 7.0]


def test_label_above_is_strict(spark):
    df = spark.createDataFrame([(6, 5.0), (5, 5.0), (None, 5.0), (4, 5.0)], "r long, b double")
    assert [r[0] for r in df.select(PF.label_above("r", "b")).collect()] == [1.0, 0.0, 0.0, 0.0]


def test_utc_year_ignores_session_zone(spark):
    df = spark.createDataFrame([("2019-12-31 23:30:00",)], "s string") \
        .select(F.to_timestamp("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.first()["ts"]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.createDataFrame([(ts,)], "ts timestamp").select(PF.utc_year("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 2019
