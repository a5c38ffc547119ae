"""Jobs over a bucket of CSV objects: discovery, overview, malformed lines,
typed tables, the scan of panel exports and the per-object profile."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.functions import csv_fields
from panelyze.operators import bucket
from panelyze.session import fresh_path, materialize
from panelyze.sources.files import discover_csv_files, file_lines
from panelyze.sources.tables import read_table

PROFILE_COLUMNS = ("object_key", "column_pos", "column_name", "is_numeric", "count", "missing",
                   "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max")


def _bucket(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    listing = read_table(spark, tables, "bucket_objects")
    lines = read_table(spark, tables, "object_lines")
    return bucket.csv_objects(listing), lines


def csv_discover(spark: SparkSession, tables: str) -> DataFrame:
    """Every CSV object below the bucket root that profiling reads, at any depth."""
    return _bucket(spark, tables)[0]


def object_overview(spark: SparkSession, tables: str) -> DataFrame:
    objects, lines = _bucket(spark, tables)
    return bucket.object_overview(objects, lines)


def malformed_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    objects, lines = _bucket(spark, tables)
    return bucket.malformed_lines(objects, lines)


def object_rows_with_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of every CSV object that lack a cell, to see what a cleaning step would lose."""
    objects, lines = _bucket(spark, tables)
    return bucket.rows_with_missing(objects, lines)


def scan_panel_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the panel exports in the bucket."""
    objects, lines = _bucket(spark, tables)
    return bucket.scan_panel_exports(lines, objects)


def import_bucket_tables(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Turn the bucket's CSV objects into typed tables, one per header line.

    Below ``output``, ``columns`` lists every table's columns with their settled
    types and its folder (``table``); the tables themselves are in ``tables``.
    Returns the list of columns, read back.
    """
    objects, lines = _bucket(spark, tables)
    output = output or fresh_path(spark, "bucket_tables")
    heads = materialize(bucket.headers(objects, lines), "object_headers")
    folder = F.substring(F.sha2("header", 256), 1, 32)
    bucket.settle_columns(heads, lines).withColumn("table", folder).write.parquet(f"{output}/columns")
    columns = spark.read.parquet(f"{output}/columns")
    _write_typed_tables(spark, heads.withColumn("table", folder), lines, columns, f"{output}/tables")
    return columns.drop("table")


def _write_typed_tables(spark: SparkSession, heads: DataFrame, lines: DataFrame, columns: DataFrame, output: str,
                        rows_per_file: int = 1_000_000, parallel: int = 4) -> None:
    """Write each table's rows below ``output``/<table>.

    Lines are first brought together by table, in as many files as each one's
    rows ask for.  Every table is then typed from its own files, some at a time.
    """
    sizes = columns.groupBy("table").agg(F.max("n_rows").alias("n_rows"))
    files = heads.join(sizes, "table").select("object_key", "table", (F.col("n_rows") / rows_per_file).cast("long").alias("more"))
    staged = fresh_path(spark, "bucket_lines")
    (lines.where(F.col("line_no") > 1).join(files, "object_key")
     .withColumn("file", F.pmod(F.xxhash64("object_key", "line_no"), F.col("more") + 1))
     .repartition("table", "file").select("table", csv_fields("line").alias("fields"))
     .write.partitionBy("table").parquet(staged))
    # One entry per distinct header: the size of the catalogue, not of the data.
    catalogue: dict[str, list] = {}
    for r in columns.orderBy("table", "column_pos").select("table", "column_name", "data_type", "n_rows").collect():
        catalogue.setdefault(r["table"], []).append(r)

    def write(table: str) -> None:
        entries = catalogue[table]
        rows = (spark.read.schema("fields array<string>").parquet(f"{staged}/table={table}") if entries[0]["n_rows"]
                else spark.createDataFrame([], "fields array<string>"))
        typed = rows.select(*bucket.typed_columns([(r["column_name"], r["data_type"]) for r in entries]))
        typed.write.parquet(f"{output}/{table}")

    with ThreadPool(parallel) as pool:
        pool.map(inheritable_thread_target(spark)(write), catalogue)


def profile_bucket(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Profile every CSV object, save each object's statistics in its own folder
    (``object_key=<key>`` below ``output``, outside the scanned bucket) together
    with the per-object row and column counts, and return the statistics read
    back from the saved files."""
    objects, lines = _bucket(spark, tables)
    return _profile_and_save(spark, objects, lines, output or fresh_path(spark, "bucket_profile"))


def profile_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The same profile for CSV files in a folder tree below ``root``.  The
    output folder must lie outside ``root`` so a later run does not profile it."""
    output = output or fresh_path(spark, "file_profile")
    if output.rstrip("/").startswith(root.rstrip("/") + "/"):
        raise ValueError("the profile output must not lie inside the scanned folder")
    objects = discover_csv_files(spark, root).drop("path")
    return _profile_and_save(spark, objects, file_lines(spark, root), output)


def _profile_and_save(spark: SparkSession, objects: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    bucket.object_overview(objects, lines).write.parquet(f"{output}/overview")
    overview = spark.read.parquet(f"{output}/overview")
    # The saved overview reports each object's shape; only its totals are printed.
    total = overview.agg(F.count("*"), F.sum("n_rows"), F.sum("n_columns")).first()
    print(f"{total[0]} objects with {total[1] or 0} rows and {total[2] or 0} columns; each one's in {output}/overview")
    # One task holds all of an object's columns, so each object's folder gets a single file.
    (bucket.profile_objects(overview, lines).repartition("object_key")
     .write.partitionBy("object_key").parquet(f"{output}/statistics"))
    saved = spark.read.parquet(f"{output}/statistics")
    return saved.select(*PROFILE_COLUMNS)


# --- reference SQL (DuckDB, tables registered as views) --------------------------

_CHOSEN = """
chosen AS (
  SELECT object_key, regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
         regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder, size_bytes
  FROM bucket_objects WHERE contains(object_key, '.csv') AND size_bytes > 0
),
objs AS (SELECT * FROM chosen WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')),
parsed AS (
  SELECT l.object_key, l.line_no,
         list_transform(regexp_extract_all(',' || l.line, ',("[^"]*(?:""[^"]*)*"?|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_extract(f, '^"([^"]*(?:""[^"]*)*)"?$', 1), '""', '"')
                     ELSE f END) AS fields
  FROM object_lines l JOIN objs USING (object_key)
),
head AS (SELECT object_key, list_transform(fields, lambda f, i: CASE WHEN f = '' THEN '_c' || (i - 1) ELSE f END) AS columns
         FROM parsed WHERE line_no = 1)"""

CSV_DISCOVER_SQL = "WITH " + _CHOSEN + """
SELECT object_key, file_name, folder, size_bytes FROM objs
"""

OBJECT_OVERVIEW_SQL = "WITH " + _CHOSEN + """
SELECT o.object_key, coalesce(r.n, 0) AS n_rows, CAST(len(h.columns) AS INTEGER) AS n_columns,
       h.columns, o.size_bytes
FROM objs o JOIN head h USING (object_key)
LEFT JOIN (SELECT object_key, count(*) AS n FROM parsed WHERE line_no > 1 GROUP BY 1) r USING (object_key)
"""

MALFORMED_CSV_LINES_SQL = "WITH " + _CHOSEN + """
SELECT p.object_key, p.line_no, CAST(len(h.columns) AS INTEGER) AS expected,
       CAST(len(p.fields) AS INTEGER) AS actual
FROM parsed p JOIN head h USING (object_key)
WHERE p.line_no > 1 AND len(p.fields) <> len(h.columns)
"""

OBJECT_ROWS_WITH_MISSING_SQL = "WITH " + _CHOSEN + """,
r AS (
  SELECT p.object_key, p.line_no,
         list_transform(h.columns, lambda c, i: CASE WHEN p.fields[i] IN ('', 'NA', 'N/A', 'NaN', 'null')
                                                THEN NULL ELSE p.fields[i] END) AS cells
  FROM parsed p JOIN head h USING (object_key) WHERE p.line_no > 1
)
SELECT object_key, line_no, CAST(len(list_filter(cells, lambda c: c IS NULL)) AS INTEGER) AS n_missing, cells
FROM r WHERE n_missing > 0
"""

SCAN_PANEL_CSV_SQL = "WITH " + _CHOSEN + """,
pe AS (SELECT object_key FROM object_lines
       WHERE line_no = 1 AND line = ',Year,State,Population,Income,Age,Crime,State_Abbreviation'),
rows AS (
  SELECT object_key, line_no,
         list_transform(fields, lambda f: CASE WHEN f IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE f END) AS c
  FROM parsed WHERE line_no > 1 AND object_key IN (SELECT object_key FROM pe)
)
SELECT object_key, line_no, TRY_CAST(c[1] AS BIGINT) AS _c0, TRY_CAST(c[2] AS INTEGER) AS year,
       c[3] AS state, TRY_CAST(c[4] AS BIGINT) AS population, TRY_CAST(c[5] AS DOUBLE) AS income,
       TRY_CAST(c[6] AS DOUBLE) AS age, TRY_CAST(c[7] AS BIGINT) AS crime, c[8] AS state_abbreviation
FROM rows
"""

IMPORT_BUCKET_TABLES_SQL = "WITH " + _CHOSEN + """,
heads AS (SELECT object_key, line AS header, columns FROM head JOIN object_lines USING (object_key) WHERE line_no = 1),
tables AS (
  SELECT header, any_value(columns) AS columns, count(DISTINCT h.object_key) AS n_objects, count(p.line_no) AS n_rows
  FROM heads h LEFT JOIN (SELECT * FROM parsed WHERE line_no > 1) p USING (object_key) GROUP BY header
),
cells AS (
  SELECT h.header, u.pos - 1 AS column_pos, trim(p.fields[u.pos]) AS cell
  FROM parsed p JOIN heads h USING (object_key),
       LATERAL (SELECT unnest(range(1, len(h.columns) + 1)) AS pos) u
  WHERE p.line_no > 1 AND p.fields[u.pos] NOT IN ('', 'NA', 'N/A', 'NaN', 'null')
),
types AS (
  SELECT header, column_pos, count(*) AS present,
         bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) AS whole,
         bool_and(regexp_full_match(cell, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS dec
  FROM cells GROUP BY ALL
)
SELECT t.header, CAST(u.pos - 1 AS INTEGER) AS column_pos, t.columns[u.pos] AS column_name,
       CASE WHEN y.whole THEN 'bigint' WHEN y.dec THEN 'double' ELSE 'string' END AS data_type,
       t.n_objects, t.n_rows, t.n_rows - coalesce(y.present, 0) AS missing
FROM tables t, LATERAL (SELECT unnest(range(1, len(t.columns) + 1)) AS pos) u
LEFT JOIN types y ON y.header = t.header AND y.column_pos = u.pos - 1
"""

PROFILE_BUCKET_SQL = "WITH " + _CHOSEN + """,
cells AS (
  SELECT p.object_key, CAST(u.pos - 1 AS INTEGER) AS column_pos, h.columns[u.pos] AS column_name,
         p.fields[u.pos] AS cell
  FROM parsed p JOIN head h USING (object_key),
       LATERAL (SELECT unnest(range(1, len(h.columns) + 1)) AS pos) u
  WHERE p.line_no > 1
),
c2 AS (SELECT *, (cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NaN', 'null')) AS miss,
              regexp_full_match(cell, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS dec
       FROM cells),
base AS (
  SELECT object_key, column_pos, any_value(column_name) AS column_name,
         bool_and(miss OR coalesce(dec, false)) AS is_numeric,
         count(*) FILTER (WHERE NOT miss) AS count, count(*) FILTER (WHERE miss) AS missing,
         avg(TRY_CAST(cell AS DOUBLE)) FILTER (WHERE NOT miss AND dec) AS mean,
         stddev_samp(TRY_CAST(cell AS DOUBLE)) FILTER (WHERE NOT miss AND dec) AS std,
         min(TRY_CAST(cell AS DOUBLE)) FILTER (WHERE NOT miss AND dec) AS min,
         quantile_cont(TRY_CAST(cell AS DOUBLE), 0.25) FILTER (WHERE NOT miss AND dec) AS q25,
         quantile_cont(TRY_CAST(cell AS DOUBLE), 0.5) FILTER (WHERE NOT miss AND dec) AS q50,
         quantile_cont(TRY_CAST(cell AS DOUBLE), 0.75) FILTER (WHERE NOT miss AND dec) AS q75,
         max(TRY_CAST(cell AS DOUBLE)) FILTER (WHERE NOT miss AND dec) AS max,
         count(DISTINCT cell) FILTER (WHERE NOT miss) AS unique
  FROM c2 GROUP BY object_key, column_pos
),
freq AS (SELECT object_key, column_pos, cell, count(*) AS n FROM c2 WHERE NOT miss GROUP BY ALL),
top AS (SELECT object_key, column_pos, cell AS top, n AS freq FROM freq
        QUALIFY row_number() OVER (PARTITION BY object_key, column_pos ORDER BY n DESC, cell COLLATE "C") = 1)
SELECT b.object_key, b.column_pos, b.column_name, b.is_numeric, b.count, b.missing,
       CASE WHEN NOT b.is_numeric THEN b.unique END AS unique,
       CASE WHEN NOT b.is_numeric THEN t.top END AS top,
       CASE WHEN NOT b.is_numeric THEN t.freq END AS freq,
       CASE WHEN b.is_numeric THEN b.mean END AS mean, CASE WHEN b.is_numeric THEN b.std END AS std,
       CASE WHEN b.is_numeric THEN b.min END AS min, CASE WHEN b.is_numeric THEN b.q25 END AS q25,
       CASE WHEN b.is_numeric THEN b.q50 END AS q50, CASE WHEN b.is_numeric THEN b.q75 END AS q75,
       CASE WHEN b.is_numeric THEN b.max END AS max
FROM base b LEFT JOIN top t USING (object_key, column_pos)
"""
