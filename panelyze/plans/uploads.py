"""Jobs over uploaded yearly panel files (``panel_uploads``): labelling, the
data behind the trend and map charts, profiling and upload checks.

Rows of the uploaded panel name a district (``entity``) and a ``year``.  The
crime rate is incidents per 100,000 residents, and each year's baseline is the
rounded mean rate of all rows of that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.functions import decimal_text_to_double, is_decimal_text, is_missing_number
from panelyze.operators import profiling
from panelyze.operators.rates import label_rows, pct_change, period_baselines, with_rate
from panelyze.session import fresh_path, materialize
from panelyze.sources.tables import read_table

MAP_YEARS = (2011, 2019)


def uploads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "panel_uploads")


def labelled_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Every uploaded row with rate, baseline, label and gap."""
    return label_rows(uploads(spark, tables), "incidents", "population", "year")


def label_panel(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_uploads(spark, tables).select(
        "source_file", "row_index", "entity", "year", "population", "incidents",
        F.col("rate").cast("bigint").alias("rate"), "baseline", "label")


def yearly_baselines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per year with its baseline: a single aggregation, no join back."""
    return period_baselines(with_rate(uploads(spark, tables), "incidents", "population"), "year")


def report_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline by year, ordered by year: the data of the trend chart."""
    return yearly_baselines(spark, tables).orderBy("year")


def report_trend_change(spark: SparkSession, tables: str) -> DataFrame:
    """Year-on-year change of the baseline as a fraction; years without one are dropped."""
    trend = yearly_baselines(spark, tables)
    # One row per year, so the un-partitioned window is over a handful of rows.
    return (pct_change(trend, "baseline", "year")
            .where(F.col("pct_change").isNotNull())
            .orderBy("year"))


def report_label_map(spark: SparkSession, tables: str) -> DataFrame:
    """Above-average flag per district code for the map years."""
    return (labelled_uploads(spark, tables)
            .where(F.col("year").isin(*MAP_YEARS))
            .select("year", "code", "entity", "label"))


def report_gap_map(spark: SparkSession, tables: str) -> DataFrame:
    """Rate minus baseline per district code for the map years."""
    return (labelled_uploads(spark, tables)
            .where(F.col("year").isin(*MAP_YEARS))
            .select("year", "code", "entity", F.col("gap").cast("double").alias("gap")))


def label_balance_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Class balance of the label per year."""
    return (labelled_uploads(spark, tables)
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label") == 1.0).alias("n_above"),
                 F.count_if(F.col("rate").isNull()).alias("n_null_rate"))
            .withColumn("share", F.col("n_above") / F.col("n_rows")))


def label_share_by_entity(spark: SparkSession, tables: str) -> DataFrame:
    """How often each district is above its year's average."""
    return (labelled_uploads(spark, tables)
            .where(F.col("entity").isNotNull())
            .groupBy("entity")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label") == 1.0).alias("n_above"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"))
            .select("entity", "n_rows", "n_above",
                    (F.col("n_above") / F.col("n_rows")).alias("share"),
                    "first_year", "last_year"))


def label_stability_by_entity(spark: SparkSession, tables: str) -> DataFrame:
    """In how many years each district's label flips, to find districts that the
    label cannot separate.

    A year whose rows hold both labels is mixed; a flip is a clear year that
    differs from the nearest earlier clear one.
    """
    years = (labelled_uploads(spark, tables).where(F.col("entity").isNotNull())
             .groupBy("entity", "year").agg(F.min("label").alias("low"), F.max("label").alias("high")))
    dated, mixed = F.col("year").isNotNull(), F.col("low") != F.col("high")
    earlier = Window.partitionBy("entity").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (years.withColumn("clear", F.when(dated & ~mixed, F.col("low")))
            .withColumn("previous", F.last("clear", ignorenulls=True).over(earlier))
            .groupBy("entity")
            .agg(F.count("year").alias("n_years"), F.count_if(dated & mixed).alias("n_mixed"),
                 F.count_if(F.col("clear") != F.col("previous")).alias("n_flips")))


_REVISION = r"_rev([0-9]{1,9})\.csv\z"


def apply_panel_corrections(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the corrected panel: rows of ``..._rev<n>.csv`` files replace those of
    the file they correct with the same district and year, and rows that were
    uploaded twice count once."""
    output = output or fresh_path(spark, "corrected_panel")
    rows = uploads(spark, tables)
    group = ["original", "entity", "code", "year"]
    original = F.regexp_replace("source_file", _REVISION, ".csv")
    revision = F.coalesce(F.regexp_extract("source_file", _REVISION, 1).try_cast("int"), F.lit(0))
    once = (rows.groupBy(*[c for c in rows.columns if c != "row_index"]).agg(F.min("row_index").alias("row_index"))
            .withColumn("original", original).withColumn("revision", revision))
    # Only corrections can replace a row, and they are few.
    newest = (rows.withColumn("original", original).withColumn("revision", revision).where("revision > 0")
              .groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.max("revision").alias("_revision")))
    replaced = F.col("revision") < F.col("_revision")
    for c in group:
        replaced = replaced & F.col(c).eqNullSafe(F.col(f"_{c}"))
    once.join(newest, replaced, "left_anti").select(*rows.columns).write.parquet(output)
    return spark.read.parquet(output)


VALUE_COLUMNS = ("year", "entity", "population", "income", "age", "incidents", "code")


def panel_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Districts and years delivered more than once with differing values.

    Grouping treats NULLs as equal and NaN as equal, which is the comparison
    wanted here; versions are first collapsed with a map-side combine.
    """
    versions = (uploads(spark, tables)
                .where(F.col("entity").isNotNull())
                .groupBy(*VALUE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.collect_set("source_file").alias("_files")))
    return (versions.groupBy("entity", "year")
            .agg(F.sum("_n").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("_files")))).alias("files"))
            .where(F.col("n_versions") >= 2)
            .select("entity", "year", "n_rows", "n_versions",
                    F.size("files").cast("bigint").alias("n_files"), "files"))


# --- profiling ----------------------------------------------------------------

NUMERIC_COLUMNS = ("row_index", "year", "population", "age", "incidents")
TEXT_COLUMNS = ("entity", "income", "code", "source_file")


def panel_overview(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.table_overview(uploads(spark, tables))


def panel_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.null_counts(uploads(spark, tables))


def panel_rows_with_missing(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.rows_with_missing(uploads(spark, tables))


def panel_describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """describe() of the numeric columns, income read from its text."""
    cols = {c: F.col(c) for c in NUMERIC_COLUMNS}
    cols["income"] = decimal_text_to_double("income")
    return profiling.describe_numeric(uploads(spark, tables), cols)


def panel_describe_categorical(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.describe_categorical(uploads(spark, tables), TEXT_COLUMNS)


def panel_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.approx_quantiles(uploads(spark, tables), ("population", "age", "incidents"))


def distinct_entities_approx(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.approx_distinct_by(uploads(spark, tables), "year", "entity")


# --- upload checks --------------------------------------------------------------

def upload_reason() -> F.Column:
    """The first rule an uploaded row breaks, or NULL."""
    return (F.when(F.col("entity").isNull() | F.col("entity").rlike(r"^\s*$"), "missing_entity")
            .when(F.col("population").isNull() | (F.col("population") <= 0), "bad_population")
            .when(F.col("incidents").isNull() | (F.col("incidents") < 0), "missing_incidents")
            .when(~F.coalesce(is_decimal_text(F.trim("income")), F.lit(False)), "bad_income")
            .when(is_missing_number("age"), "missing_age"))


def check_uploads(df: DataFrame) -> DataFrame:
    """Every uploaded row with ``reason``: the first of the row rules it breaks,
    or NULL.  Judged row by row; the repeated-row rule is applied separately."""
    return df.withColumn("reason", upload_reason())


def good_groups(checked: DataFrame) -> DataFrame:
    """Distinct rows that pass every row rule, with their number of copies ``_n``."""
    cols = [c for c in checked.columns if c != "reason"]
    return (checked.where(F.col("reason").isNull()).drop("reason")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))


def quarantined_uploads(checked: DataFrame, good: DataFrame) -> DataFrame:
    """One row per failing input row: every row that breaks a row rule, and all
    but one copy of each repeated passing row (``good``, see :func:`good_groups`)."""
    broken = checked.where(F.col("reason").isNotNull()) \
        .select("source_file", "row_index", "entity", "year", "reason")
    repeated = expand_copies(good.withColumn("_n", F.col("_n") - 1), "_n") \
        .select("source_file", "row_index", "entity", "year", F.lit("repeated_row").alias("reason"))
    return broken.unionByName(repeated)


def expand_copies(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count`` times.

    A row standing for a huge group of copies is first cut into chunks of at
    most ``chunk`` copies; the chunks are spread over tasks by a shuffle of one
    row per chunk, and each task then writes out its chunks.  No task builds an
    array longer than ``chunk`` or emits a whole hot group alone.
    """
    n = F.col(count).cast("long")
    with_chunks = (df.where(n > 0)
                   .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.floor((n - 1) / chunk).cast("long")))))
    sized = with_chunks.withColumn(
        "_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = sized.repartition(*[F.col(c) for c in df.columns if c != count], "_chunk")
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
            .drop("_chunk", "_size", "_copy", count))


def validate_panel_uploads(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write failing rows to a quarantine table and passing rows, once each, to
    a clean table; return the quarantine table."""
    output = output or fresh_path(spark, "upload_validation")
    checked = check_uploads(uploads(spark, tables))
    good = materialize(good_groups(checked), "good_uploads")
    quarantined_uploads(checked, good).write.parquet(f"{output}/quarantine")
    good.drop("_n").write.parquet(f"{output}/clean")
    return spark.read.parquet(f"{output}/quarantine")


# --- reference SQL (DuckDB, tables registered as views) --------------------------

_LABELLED = """
WITH rated AS (
  SELECT *, CAST(floor(CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END
                       * 100000.0) AS BIGINT) AS rate
  FROM panel_uploads
),
base AS (SELECT year, round(avg(rate)) AS baseline FROM rated GROUP BY year),
lab AS (
  SELECT r.*, b.baseline, CAST(CASE WHEN r.rate > b.baseline THEN 1 ELSE 0 END AS DOUBLE) AS label,
         r.rate - b.baseline AS gap
  FROM rated r JOIN base b USING (year)
)"""

LABEL_STABILITY_BY_ENTITY_SQL = _LABELLED + """,
years AS (SELECT entity, year, min(label) AS low, max(label) AS high FROM lab WHERE entity IS NOT NULL GROUP BY ALL),
clear AS (SELECT entity, low <> lag(low) OVER (PARTITION BY entity ORDER BY year) AS flip FROM years WHERE low = high),
flips AS (SELECT entity, count(*) FILTER (WHERE flip) AS n FROM clear GROUP BY entity)
SELECT y.entity, count(*) AS n_years, count(*) FILTER (WHERE low <> high) AS n_mixed,
       coalesce(any_value(f.n), 0) AS n_flips
FROM years y LEFT JOIN flips f USING (entity) GROUP BY y.entity
"""

APPLY_PANEL_CORRECTIONS_SQL = """
WITH r AS (
  SELECT *, regexp_replace(source_file, '_rev[0-9]{1,9}\\.csv$', '.csv') AS original,
         coalesce(TRY_CAST(regexp_extract(source_file, '_rev([0-9]{1,9})\\.csv$', 1) AS BIGINT), 0) AS revision
  FROM panel_uploads
),
newest AS (SELECT * FROM r QUALIFY revision = max(revision) OVER (PARTITION BY original, entity, code, year))
SELECT min(row_index) AS row_index, year, entity, population, income, age, incidents, code, source_file
FROM newest GROUP BY year, entity, population, income, age, incidents, code, source_file
"""

LABEL_PANEL_SQL = _LABELLED + """
SELECT source_file, row_index, entity, year, population, incidents, rate, baseline, label FROM lab
"""

REPORT_TREND_SQL = _LABELLED + """
SELECT year, baseline FROM base ORDER BY year
"""

REPORT_TREND_CHANGE_SQL = _LABELLED + """,
ch AS (SELECT year, baseline,
              CASE WHEN lag(baseline) OVER (ORDER BY year) <> 0
                   THEN baseline / lag(baseline) OVER (ORDER BY year) - 1 END AS pct_change
       FROM base)
SELECT * FROM ch WHERE pct_change IS NOT NULL ORDER BY year
"""

REPORT_LABEL_MAP_SQL = _LABELLED + """
SELECT year, code, entity, label FROM lab WHERE year IN (2011, 2019)
"""

REPORT_GAP_MAP_SQL = _LABELLED + """
SELECT year, code, entity, CAST(gap AS DOUBLE) AS gap FROM lab WHERE year IN (2011, 2019)
"""

LABEL_BALANCE_BY_PERIOD_SQL = _LABELLED + """
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_above,
       count(*) FILTER (WHERE rate IS NULL) AS n_null_rate,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS share
FROM lab GROUP BY year
"""

LABEL_SHARE_BY_ENTITY_SQL = _LABELLED + """
SELECT entity, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_above,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS share,
       min(year) AS first_year, max(year) AS last_year
FROM lab WHERE entity IS NOT NULL GROUP BY entity
"""

PANEL_KEY_CONFLICTS_SQL = """
WITH v AS (
  SELECT entity, year, count(*) AS n_rows,
         count(DISTINCT (population, income, CASE WHEN isnan(age) THEN 'nan' ELSE CAST(age AS VARCHAR) END,
                         incidents, code)) AS n_versions,
         count(DISTINCT source_file) AS n_files, list_sort(list(DISTINCT source_file)) AS files
  FROM panel_uploads WHERE entity IS NOT NULL GROUP BY entity, year
)
SELECT entity, year, n_rows, n_versions, n_files, files FROM v WHERE n_versions >= 2
"""

PANEL_OVERVIEW_SQL = """
SELECT * FROM (VALUES (1, 'row_index', 'bigint'), (2, 'year', 'int'), (3, 'entity', 'string'),
  (4, 'population', 'bigint'), (5, 'income', 'string'), (6, 'age', 'double'),
  (7, 'incidents', 'bigint'), (8, 'code', 'string'), (9, 'source_file', 'string'))
  t(position, column_name, data_type),
  (SELECT count(*) AS n_rows FROM panel_uploads)
"""

PANEL_NULL_COUNTS_SQL = """
SELECT 'row_index' AS column_name, count(*) FILTER (WHERE row_index IS NULL) AS n_missing FROM panel_uploads
UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM panel_uploads
UNION ALL SELECT 'entity', count(*) FILTER (WHERE entity IS NULL) FROM panel_uploads
UNION ALL SELECT 'population', count(*) FILTER (WHERE population IS NULL) FROM panel_uploads
UNION ALL SELECT 'income', count(*) FILTER (WHERE income IS NULL) FROM panel_uploads
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM panel_uploads
UNION ALL SELECT 'incidents', count(*) FILTER (WHERE incidents IS NULL) FROM panel_uploads
UNION ALL SELECT 'code', count(*) FILTER (WHERE code IS NULL) FROM panel_uploads
UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL) FROM panel_uploads
"""

PANEL_ROWS_WITH_MISSING_SQL = """
SELECT * FROM panel_uploads
WHERE row_index IS NULL OR year IS NULL OR entity IS NULL OR population IS NULL
   OR income IS NULL OR age IS NULL OR isnan(age) OR incidents IS NULL OR code IS NULL
   OR source_file IS NULL
"""

_INCOME_NUMBER = """CASE WHEN regexp_full_match(trim(income),
  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(income) AS DOUBLE) END"""

PANEL_DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  SELECT 'row_index' AS column_name, CAST(row_index AS DOUBLE) AS v FROM panel_uploads
  UNION ALL SELECT 'year', year FROM panel_uploads
  UNION ALL SELECT 'population', population FROM panel_uploads
  UNION ALL SELECT 'age', age FROM panel_uploads
  UNION ALL SELECT 'incidents', incidents FROM panel_uploads
  UNION ALL SELECT 'income', """ + _INCOME_NUMBER + """ FROM panel_uploads
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY column_name
"""

PANEL_DESCRIBE_CATEGORICAL_SQL = """
WITH long AS (
  SELECT 'entity' AS column_name, entity AS v FROM panel_uploads
  UNION ALL SELECT 'income', income FROM panel_uploads
  UNION ALL SELECT 'code', code FROM panel_uploads
  UNION ALL SELECT 'source_file', source_file FROM panel_uploads
),
freq AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY 1, 2),
top AS (SELECT column_name, v AS top, n AS freq FROM freq
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v COLLATE "C") = 1)
SELECT f.column_name, CAST(sum(f.n) AS BIGINT) AS count, count(*) AS unique, t.top, t.freq
FROM freq f JOIN top t USING (column_name) GROUP BY f.column_name, t.top, t.freq
"""

VALIDATE_PANEL_UPLOADS_SQL = """
WITH g AS (
  SELECT source_file, row_index, entity, year, population, income, age, incidents, code,
         count(*) AS n,
         CASE WHEN entity IS NULL OR regexp_full_match(entity, '\\s*') THEN 'missing_entity'
              WHEN population IS NULL OR population <= 0 THEN 'bad_population'
              WHEN incidents IS NULL OR incidents < 0 THEN 'missing_incidents'
              WHEN income IS NULL OR NOT regexp_full_match(trim(income),
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_income'
              WHEN age IS NULL OR isnan(age) THEN 'missing_age' END AS reason
  FROM panel_uploads
  GROUP BY ALL
)
SELECT source_file, row_index, entity, year, coalesce(reason, 'repeated_row') AS reason
FROM g, range(CAST(CASE WHEN reason IS NOT NULL THEN n ELSE n - 1 END AS BIGINT)) t(i)
"""
