"""Quarantine jobs: check raw observations and the place hierarchy, write
failing rows (with the first rule they break) to a quarantine table and
passing rows to a clean table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.operators import hierarchy, validation
from panelyze.session import fresh_path
from panelyze.sources.tables import read_table


def validate_observations(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Route observations to a quarantine and a clean table, print the number of
    rows per reason, and return the quarantine table.

    Both tables come from one scan and one write: the checked rows are written
    partitioned by ``status`` (``status=quarantine`` and ``status=clean`` below
    ``output``; clean rows have a NULL reason), so the largest table is read
    once and nothing is cached.
    """
    output = output or fresh_path(spark, "observation_validation")
    checked = validation.check_observations(read_table(spark, tables, "observations"),
                                            read_table(spark, tables, "places"))
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("status", status).write.partitionBy("status").parquet(output)
    try:
        quarantine = spark.read.parquet(f"{output}/status=quarantine")
    except AnalysisException:
        # Every row passed: the write made no quarantine partition.
        quarantine = spark.createDataFrame([], checked.schema)
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    counts.write.parquet(f"{output}/_reason_counts")
    for row in spark.read.parquet(f"{output}/_reason_counts").orderBy("reason").collect():
        print(f"{row['reason']}: {row['n_rows']}")
    return quarantine


def validate_places(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write places that break a hierarchy rule to a quarantine table and return it."""
    output = output or fresh_path(spark, "place_validation")
    hierarchy.validate_places(read_table(spark, tables, "places")).write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


# --- reference SQL (DuckDB, tables registered as views) --------------------------

VALIDATE_OBSERVATIONS_SQL = """
SELECT o.place_id, o.variable, o.obs_date, o.value, o.batch_id, o.ingested_at,
  CASE WHEN p.place_id IS NULL THEN 'unknown_place'
       WHEN o.variable IS NULL OR o.variable NOT IN ('persons_count', 'income_median', 'age_median',
            'incident_count', 'household_count', 'unemployment_rate') THEN 'unknown_variable'
       WHEN o.obs_date IS NULL OR NOT regexp_full_match(trim(o.obs_date), '[0-9]{4}(-(0[1-9]|1[0-2]))?')
            THEN 'bad_date'
       WHEN o.value IS NULL OR isnan(o.value) THEN 'missing_value'
       WHEN o.value < 0 THEN 'negative_value' END AS reason
FROM observations o LEFT JOIN (SELECT DISTINCT place_id FROM places) p USING (place_id)
WHERE reason IS NOT NULL
"""

VALIDATE_PLACES_SQL = """
SELECT c.place_id, c.place_type, c.parent_id,
  CASE WHEN c.parent_id IS NULL AND c.place_type IS DISTINCT FROM 'Country' THEN 'missing_parent'
       WHEN c.parent_id IS NOT NULL AND p.place_id IS NULL THEN 'unknown_parent'
       WHEN c.parent_id IS NOT NULL AND (p.place_type IS DISTINCT FROM (CASE c.place_type
            WHEN 'State' THEN 'Country' WHEN 'Territory' THEN 'Country'
            WHEN 'County' THEN 'State' WHEN 'City' THEN 'County' END)) THEN 'wrong_nesting'
       WHEN c.names IS NULL OR len(c.names) = 0 THEN 'no_name'
       WHEN c.names[1] <> trim(c.names[1]) THEN 'padded_name' END AS reason
FROM places c LEFT JOIN places p ON c.parent_id = p.place_id
WHERE reason IS NOT NULL
"""
