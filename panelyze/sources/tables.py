"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema skips inference, fails fast when a delivery
changes shape, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
])

OBSERVATIONS = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("measurement_method", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CODES = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("code", T.StringType()),
])

PANEL_UPLOADS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("entity", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("income", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

BUCKET_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

OBJECT_LINES = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The built panel: one row per place and period.
PANEL = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("population", T.LongType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("code", T.StringType()),
])

SCHEMAS = {
    "places": PLACES,
    "observations": OBSERVATIONS,
    "codes": CODES,
    "panel_uploads": PANEL_UPLOADS,
    "bucket_objects": BUCKET_OBJECTS,
    "object_lines": OBJECT_LINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
