"""CSV objects in an object store, read as tables of lines.

The store is given as two tables: a listing (``bucket_objects``: key, size,
modification time) and the objects' lines (``object_lines``: key, line
number, text).  Objects are parsed with Spark expressions, one line per row,
so a very large object is spread over many tasks instead of being loaded by
one process.  Objects with different headers are never read through one
schema: every cell is addressed by (object, header position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.functions import csv_fields, is_decimal_text, is_missing_cell
from panelyze.operators.profiling import describe_counted, most_frequent
from panelyze.session import materialize


def csv_objects(listing: DataFrame) -> DataFrame:
    """Objects a profiling run reads: the key contains '.csv' (case-sensitive
    substring), the file name starts with neither '_' nor '.', and the object
    is not empty.  Returns object_key, file_name, folder, size_bytes."""
    file_name = F.regexp_extract("object_key", r"([^/]*)$", 1)
    folder = F.regexp_extract("object_key", r"^(.*)/[^/]*$", 1)
    return (listing
            .where(F.col("object_key").contains(".csv") & (F.col("size_bytes") > 0))
            .select("object_key", file_name.alias("file_name"), folder.alias("folder"), "size_bytes")
            .where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")))


def column_names(header: str | Column) -> Column:
    """The names in a header's fields; an empty one becomes ``_c`` and its position."""
    return F.transform(header, lambda f, i: F.when(f == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(f))


def headers(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per chosen object: its first line (``header``) and the names in it (``columns``).

    The listing meets one line per object here, so that all other lines need a single join.
    """
    return (lines.where(F.col("line_no") == 1).join(objects.select("object_key"), "object_key")
            .select("object_key", F.col("line").alias("header"), column_names(csv_fields("line")).alias("columns")))


def object_overview(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per object: data rows, header fields, header names and size.

    Lines are counted inside each task before they meet the listing, so a very
    large object is one row per task by then; only line 1 is parsed.
    """
    header = F.when(F.col("line_no") == 1, csv_fields("line"))
    per_object = lines.groupBy("object_key").agg(
        F.count_if(F.col("line_no") > 1).alias("n_rows"), F.max(header).alias("_fields"))
    return (objects.join(per_object.where(F.col("_fields").isNotNull()), "object_key")
            .select("object_key", "n_rows", F.size("_fields").alias("n_columns"),
                    column_names("_fields").alias("columns"), "size_bytes"))


def _data_lines(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Fields of every later line of the chosen objects, with their header's names."""
    return (lines.where(F.col("line_no") > 1).join(headers(objects, lines).drop("header"), "object_key")
            .select("object_key", "line_no", "columns", csv_fields("line").alias("fields")))


def malformed_lines(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return (_data_lines(objects, lines)
            .select("object_key", "line_no", F.size("columns").alias("expected"), F.size("fields").alias("actual"))
            .where(F.col("expected") != F.col("actual")))


def rows_with_missing(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with at least one missing cell: object_key, line_no, n_missing
    and ``cells``, one per header position, NULL where missing.  Extra fields
    are left out."""
    def cell(_, i: Column) -> Column:
        field = F.get("fields", i)
        return F.when(~is_missing_cell(field), field)

    return (_data_lines(objects, lines)
            .select("object_key", "line_no", F.transform("columns", cell).alias("cells"))
            .select("object_key", "line_no", F.size(F.filter("cells", lambda c: c.isNull())).alias("n_missing"), "cells")
            .where("n_missing > 0"))


# The types a column can settle on, each able to hold the values of those before it.
COLUMN_TYPES = ("bigint", "double", "string")


def _type_level(cell: Column) -> Column:
    """The position in ``COLUMN_TYPES`` of the narrowest type that holds a cell."""
    whole = cell.rlike(r"^[+-]?[0-9]+\z") & cell.try_cast("bigint").isNotNull()
    return F.when(whole, 0).when(is_decimal_text(cell), 1).otherwise(2)


def settle_columns(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """The columns of every table that objects with an equal header line form.

    A column's type is the narrowest that holds all its values in all objects;
    a column without values is a string.  The level of a type only ever rises,
    so each task reduces the lines it has to one level per object and position,
    in any order, and levels meet their headers afterwards.  Returns header,
    column_pos, column_name, data_type, n_objects, n_rows and missing.
    """
    later = lines.where(F.col("line_no") > 1)
    levels = (later.select("object_key", F.posexplode(csv_fields("line")).alias("column_pos", "cell"))
              .where(~is_missing_cell("cell")).groupBy("object_key", "column_pos")
              .agg(F.max(_type_level(F.trim("cell"))).alias("level"), F.count(F.lit(1)).alias("present")))
    settled = (levels.join(heads.select("object_key", "header"), "object_key").groupBy("header", "column_pos")
               .agg(F.max("level").alias("level"), F.sum("present").alias("present")))
    sizes = later.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_rows"))
    tables = (heads.join(sizes, "object_key", "left").groupBy("header")
              .agg(F.count(F.lit(1)).alias("n_objects"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")))
    columns = tables.select("*", F.posexplode(column_names(csv_fields("header"))).alias("column_pos", "column_name"))
    return columns.join(settled, ["header", "column_pos"], "left").select(
        "header", "column_pos", "column_name",
        F.get(F.array(*map(F.lit, COLUMN_TYPES)), F.coalesce("level", F.lit(len(COLUMN_TYPES) - 1))).alias("data_type"),
        "n_objects", "n_rows", (F.col("n_rows") - F.coalesce("present", F.lit(0))).alias("missing"))


def typed_columns(columns: list[tuple[str, str]]) -> list[Column]:
    """Cells of ``fields`` by position as columns of the given (name, type) pairs.

    Missing and absent cells are NULL.  Names that differ in case only would
    clash, so a repeated one gets its position as a suffix.
    """
    taken = {name.lower() for name, _ in columns}
    seen: set[str] = set()
    out = []
    for i, (name, dtype) in enumerate(columns):
        if name.lower() in seen:
            name = f"{name}_{i}"
            while name.lower() in taken:
                name += "_"
        seen.add(name.lower())
        taken.add(name.lower())
        cell = F.get("fields", F.lit(i))
        cell = F.when(~is_missing_cell(cell), cell)
        out.append((cell if dtype == "string" else F.trim(cell).try_cast(dtype)).alias(name))
    return out


def profile_objects(overview: DataFrame, lines: DataFrame) -> DataFrame:
    """describe() of every column of every object in ``overview``, one row per (object, column).

    A column is numeric when every non-missing cell is a decimal number.
    Numeric columns get mean, std, min, quartiles and max; others unique, top
    and freq; inapplicable statistics are NULL.

    Lines are parsed once, into counts per (object, position, cell) that each
    task combines first, so a very large object is spread over many tasks.
    """
    keys = ["object_key", "column_pos"]
    cells = (lines.where(F.col("line_no") > 1)
             .select("object_key", F.posexplode(csv_fields("line")).alias("column_pos", "cell"))
             .where(~is_missing_cell("cell")))
    counted = materialize(cells.groupBy(*keys, "cell").agg(F.count(F.lit(1)).alias("_n"))
                          .join(overview.select("object_key"), "object_key", "left_semi"), "cell_counts")
    columns = counted.groupBy(*keys).agg(
        F.sum("_n").alias("count"), F.bool_and(is_decimal_text("cell")).alias("is_numeric"),
        F.count(F.lit(1)).alias("unique"), most_frequent("cell").alias("_top"))
    numbers = describe_counted(
        counted.where(is_decimal_text("cell")).groupBy(*keys, F.col("cell").cast("double").alias("value"))
        .agg(F.sum("_n").alias("_n")), keys).drop("count")
    # Start from the headers: a column without any value keeps its row, and extra fields have none.
    named = overview.select("object_key", "n_rows", F.posexplode("columns").alias("column_pos", "column_name"))
    out = (named.join(columns, keys, "left").join(numbers, keys, "left")
           .withColumn("count", F.coalesce("count", F.lit(0)))
           .withColumn("is_numeric", F.coalesce("is_numeric", F.lit(True))))
    num, txt = F.col("is_numeric"), ~F.col("is_numeric")
    return out.select(
        "object_key", "column_pos", "column_name", "is_numeric", "count",
        (F.col("n_rows") - F.col("count")).alias("missing"),
        F.when(txt, F.col("unique")).alias("unique"), F.when(txt, F.col("_top.value")).alias("top"),
        F.when(txt, F.col("_top.n")).alias("freq"),
        *[F.when(num, F.col(s)).alias(s) for s in ("mean", "std", "min", "q25", "q50", "q75", "max")])


# Header of the panel exports the model job reads, and the types of its columns.
PANEL_EXPORT_HEADER = ",Year,State,Population,Income,Age,Crime,State_Abbreviation"
PANEL_EXPORT_COLUMNS = (
    ("_c0", "bigint"), ("year", "int"), ("state", "string"), ("population", "bigint"),
    ("income", "double"), ("age", "double"), ("crime", "bigint"), ("state_abbreviation", "string"),
)


def scan_panel_exports(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Typed rows of every object whose header is exactly the panel export header.

    Fields are taken by position and cast to the declared types; a missing
    token or an invalid value gives NULL.
    """
    head = (lines.where((F.col("line_no") == 1) & (F.col("line") == PANEL_EXPORT_HEADER))
            .select("object_key")
            .join(objects.select("object_key"), "object_key", "left_semi"))
    rows = (lines.where(F.col("line_no") > 1).join(head, "object_key", "left_semi")
            .select("object_key", "line_no", csv_fields("line").alias("fields")))
    cols = []
    for i, (name, dtype) in enumerate(PANEL_EXPORT_COLUMNS):
        cell = F.get("fields", i)
        cell = F.when(~is_missing_cell(cell), cell)
        number = F.when(is_decimal_text(cell), cell.try_cast(dtype))
        cols.append((cell if dtype == "string" else number).alias(name))
    return rows.select("object_key", "line_no", *cols)
