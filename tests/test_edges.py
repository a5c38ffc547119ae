"""Small hand-made inputs for cases that the reference tables do not hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelyze.functions import annual_period, csv_fields
from panelyze.operators import bucket, hierarchy, modeling, panel, profiling
from panelyze.plans import uploads
from panelyze.sources.tables import OBSERVATIONS, PLACES
from panelyze.streaming import jobs


def test_deep_hierarchy_and_cycle(spark):
    edges = spark.createDataFrame([(f"p{i}", f"p{i - 1}" if i else None, "City", None) for i in range(12)], PLACES)
    assert hierarchy.descendants(edges).agg(F.max("depth")).first()[0] == 11
    loop = spark.createDataFrame([("a", "b", "City", None), ("b", "a", "City", None)], PLACES)
    with pytest.raises(ValueError, match="cycle"):
        hierarchy.descendants(loop)


def test_dates_lose_any_white_space_and_reject_line_ends_inside(spark):
    df = spark.createDataFrame([("\t2011\n",), ("20\n11",)], "d string")
    assert [r[0] for r in df.select(annual_period("d")).collect()] == [2011, None]


def test_text_after_a_closing_quote_is_kept(spark):
    df = spark.createDataFrame([('"b"c,"x,y",z',)], "line string")
    assert df.select(csv_fields("line")).first()[0] == ["bc", "x,y", "z"]


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(None, None)], "n double, t string")
    assert profiling.describe_numeric(df, {"n": F.col("n")}).first()[:3] == ("n", 0, None)
    assert profiling.describe_categorical(df, ["t"]).first()[:3] == ("t", 0, 0)


def test_object_with_only_a_header_is_profiled(spark):
    lines = spark.createDataFrame([("a.csv", 1, "x,y")], "object_key string, line_no bigint, line string")
    overview = bucket.object_overview(lines.selectExpr("object_key", "4L AS size_bytes"), lines)
    assert [(r.column_name, r["count"], r.missing)
            for r in bucket.profile_objects(overview, lines).orderBy("column_pos").collect()] \
        == [("x", 0, 0), ("y", 0, 0)]


def test_panel_of_places_without_observations_fails(spark):
    none = spark.createDataFrame([], OBSERVATIONS)
    places = spark.createDataFrame([("a", None, "State", ["A"])], PLACES)
    with pytest.raises(Exception, match="without any value"):
        panel.build_panel(none, places, spark.createDataFrame([], "entity string, code string"), places).collect()


def test_empty_category_name_is_indexed(spark):
    rows = spark.createDataFrame([(c, y, 1.0 * (y % 2), 1.0 * y, 2.0, 3.0) for c in ("", "b") for y in range(30)],
                                 "entity string, year int, label double, population double, income double, age double")
    prep = modeling.prepare(rows, "entity", ("entity", "year"))
    assert set(prep.categories) == {"", "b"}
    assert modeling.fit(prep.train).numFeatures == 5


def test_stream_over_an_empty_folder_gives_an_empty_table(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/landing")
    assert jobs.stream_latest_values(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state").count() == 0


def test_corrections_replace_rows_of_their_file_only(spark, scratch_dir):
    # Uploaded rows made up for this test.
    rows = [(0, 2011, "A", 5, "a.csv"), (0, 2011, "A", 5, "a.csv"), (1, 2011, None, 6, "a.csv"), (2, 2012, "A", 7, "a.csv"),
            (0, 2011, "A", 8, "a_rev2.csv"), (0, 2011, "A", 9, "a_rev10.csv"), (1, 2011, None, 4, "a_rev1.csv"),
            (0, 2011, "A", 3, "b.csv"), (0, 2013, "C", 2, "b_rev1.csv")]
    (spark.createDataFrame(rows, "row_index long, year int, entity string, incidents long, source_file string")
     .selectExpr("row_index", "year", "entity", "10L AS population", "'1' AS income", "double('NaN') AS age", "incidents",
                 "string(NULL) AS code", "source_file").write.parquet(f"{scratch_dir}/panel_uploads.parquet"))
    kept = uploads.apply_panel_corrections(spark, scratch_dir).collect()
    assert sorted(r.incidents for r in kept) == [2, 3, 4, 7, 9]
