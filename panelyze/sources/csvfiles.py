"""CSV sink and source with an exact round trip.

Written files have a header line and no index column; NULL is an empty field,
an empty string is a quoted empty field, and a field holding a comma, quote or
line break is quoted with inner quotes doubled.  Leading and trailing spaces
are kept (Spark trims them on write unless told otherwise).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as CSV files below ``path``."""
    writer = (df.write.mode(mode).options(**_COMMON)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("nullValue", "")
              .option("emptyValue", '""')
              .option("quoteAll", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a declared schema.

    A quoted empty field is first read as a random marker, which no file holds,
    so that it stays apart from an unquoted one (NULL), then as an empty string.
    """
    mark = uuid.uuid4().hex
    df = (spark.read.options(**_COMMON)
          .option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "")
          .option("emptyValue", mark)
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
