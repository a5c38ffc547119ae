"""CSV files in a folder tree: scanning, discovery and numbered lines.

Files are found below a root at any depth.  A file is a CSV candidate when its
path below the root contains '.csv' (case-sensitive, so 'x.csv.bak' matches and
'X.CSV' does not).  Names starting with '_' or '.' are skipped, as are empty files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.session import materialize


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; types are inferred unless a schema is given.

    Quotes inside quoted fields are doubled.  Pass a schema for known tables:
    inference costs an extra pass over the data.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def _csv_files(spark: SparkSession, root: str, file_format: str, **options: str) -> DataFrame:
    """Read the CSV candidates below ``root``, with their ``path`` and ``object_key`` (the path below the root).

    The conditions are on file metadata, so other files are left out when the
    scan is planned.
    """
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    key = F.regexp_extract(path, re.escape(root_path) + "/(.*)$", 1)
    name = F.col("_metadata.file_name")
    return (spark.read.format(file_format).options(recursiveFileLookup="true", **options).load(root)
            .where(key.contains(".csv") & (F.col("_metadata.file_size") > 0) & ~name.startswith("_") & ~name.startswith("."))
            .withColumns({"path": path, "object_key": key}))


def discover_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV candidate below ``root``: path, key (path below the root), file
    name, folder and size in bytes.  No file's content is read."""
    return _csv_files(spark, root, "binaryFile").select(
        "path", "object_key", F.regexp_extract("object_key", r"([^/]*)$", 1).alias("file_name"),
        F.regexp_extract("object_key", r"^(.*)/[^/]*$", 1).alias("folder"), F.col("length").alias("size_bytes"))


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    """The numbered CSV lines of all candidates below ``root``: object_key, line_no from 1, line.

    A line break inside a quoted field belongs to the line.  A quoted field is
    open after a line with an odd number of quotes, until the next such line; a
    quote that a file never closes opens nothing.

    Large files are read in splits, by many tasks.  Each split counts its lines
    and its odd ones; running sums over a file's splits then tell at which
    number each split begins, and whether it begins inside a quoted field.
    """
    text = _csv_files(spark, root, "text", lineSep="\n")
    raw = materialize(text.select(
        "object_key", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("seq"),
        F.regexp_replace("value", "\r$", "").alias("line")), "file_text")
    earlier = Window.partitionBy("object_key", "split").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    odd = (F.regexp_count("line", F.lit('"')) % 2).alias("odd")
    lines = raw.select("*", odd).withColumns({
        "odd_before": F.coalesce(F.sum("odd").over(earlier), F.lit(0)),
        "odds": F.sum("odd").over(Window.partitionBy("object_key", "split"))})

    # A split's lines that begin outside quotes if it begins outside (even) or inside (uneven) of them,
    # and those after its last odd line.
    counts = materialize(lines.groupBy("object_key", "split").agg(
        F.first("odds").alias("odds"), F.count_if(F.col("odd_before") % 2 == 0).alias("even"),
        F.count_if(F.col("odd_before") % 2 == 1).alias("uneven"), F.count_if(F.col("odd_before") == F.col("odds")).alias("tail")),
        "split_counts")
    file = Window.partitionBy("object_key")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("*", F.coalesce(F.sum("odds").over(before), F.lit(0)).alias("opened"), F.sum("odds").over(file).alias("total"))
    unclosed = (F.col("total") % 2 == 1) & (F.col("opened") + F.col("odds") == F.col("total"))
    begun = F.when(F.col("opened") % 2 == 0, F.col("even")).otherwise(F.col("uneven")) + F.when(unclosed, F.col("tail")).otherwise(0)
    starts = (counts.withColumn("begun", begun)
              .select("object_key", "split", "opened", "total", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("first")))

    quotes = F.col("opened") + F.col("odd_before")
    outside = (quotes % 2 == 0) | (quotes == F.col("total"))
    upto = Window.partitionBy("object_key", "split").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (lines.join(starts, ["object_key", "split"]).withColumn("begins", outside)
                .withColumn("line_no", F.col("first") + F.count_if("begins").over(upto)))
    # A line without an open quote before or after it is whole; only the others are put together.
    whole = F.col("begins") & ((F.col("odd") == 0) | (quotes + 1 == F.col("total")) & (F.col("total") % 2 == 1))
    numbered = materialize(numbered.select("object_key", "line_no", "split", "seq", "line", whole.alias("whole")), "file_lines")
    parts = F.sort_array(F.collect_list(F.struct("split", "seq", "line")))
    broken = numbered.where(~F.col("whole")).groupBy("object_key", "line_no").agg(F.array_join(parts["line"], "\n").alias("line"))
    return numbered.where("whole").select("object_key", "line_no", "line").unionAll(broken)
