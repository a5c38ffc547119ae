"""Jobs over raw observations and the place hierarchy: panel builds, series
resolution, coverage and delivery reports.

Each job takes (spark, tables) where ``tables`` is the folder holding the
input Parquet tables.  Jobs that must write (the panel builds) write below the
session's checkpoint folder unless given an output path, and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.functions import is_missing_number
from panelyze.operators import hierarchy, observations as obs_ops, panel as panel_ops
from panelyze.operators.gaps import complete_rows, fill_gaps
from panelyze.operators.history import value_history as history_of
from panelyze.operators.profiling import approx_quantiles_long, describe_values, null_counts
from panelyze.session import fresh_path
from panelyze.sources.csvfiles import read_csv, write_csv
from panelyze.sources.tables import PANEL, read_table

COUNTRY_ID = "cty/ALD"
PANEL_PERIODS = tuple(range(2011, 2020))


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, n) for n in names]


def states_of(places: DataFrame, country: str = COUNTRY_ID) -> DataFrame:
    return places.where((F.col("place_type") == "State") & (F.col("parent_id") == country))


def counties_of(places: DataFrame) -> DataFrame:
    return hierarchy.places_of_type_under(places, "County", "State")


# --- panel builds -----------------------------------------------------------

def state_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The state-by-year panel 2011-2019.  Missing years are found at once, before the result is used."""
    places, observations, codes = _tables(spark, tables, "places", "observations", "codes")
    return panel_ops.build_panel(observations, places, codes, states_of(places), PANEL_PERIODS)


def county_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The county-by-year panel 2011-2019 for all counties of all states, checked like the states'."""
    places, observations, codes = _tables(spark, tables, "places", "observations", "codes")
    return panel_ops.build_panel(observations, places, codes, counties_of(places), PANEL_PERIODS)


def build_state_panel(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the state panel, save it as CSV (header, no index column) and
    return the saved rows read back with the panel's declared schema."""
    output = output or fresh_path(spark, "state_panel_csv")
    # One row per state and year (the states do not grow with the data), so a
    # single CSV file is written; only the finished rows come together for it.
    write_csv(state_panel(spark, tables).repartition(1), output)
    return read_csv(spark, output, PANEL)


def build_county_panel(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the county panel, save it as Parquet partitioned by period and
    return the saved table (later jobs read this instead of rebuilding)."""
    output = output or fresh_path(spark, "county_panel")
    # Range-partitioning on (period, place_id) gives every period several
    # writer tasks of similar size, and each task writes few files.
    (county_panel(spark, tables)
     .repartitionByRange("period", "place_id")
     .write.mode("errorifexists").partitionBy("period").parquet(output))
    return read_panel_table(spark, output)


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel written by :func:`build_county_panel`."""
    return spark.read.schema(PANEL).parquet(path).select(*PANEL.fieldNames())


def write_panel_csv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Round-trip the county panel through CSV files in a fresh folder."""
    output = output or fresh_path(spark, "county_panel_csv")
    write_csv(county_panel(spark, tables), output)
    return read_csv(spark, output, PANEL)


def fill_panel_gaps(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The county panel with single missing years filled from their neighbours,
    saved as Parquet partitioned by period.

    The panel build drops a county for one missing year; here it keeps every
    year that has all four values, delivered or filled (``n_filled`` counts the
    latter).  Suppressed (negative) values count as missing.
    """
    output = output or fresh_path(spark, "filled_county_panel")
    places, observations, codes = _tables(spark, tables, "places", "observations", "codes")
    points = panel_ops.resolved_for(observations, counties_of(places), list(obs_ops.PANEL_VARIABLES), materialize=False)
    rows = complete_rows(fill_gaps(points.where("value >= 0"), PANEL_PERIODS), obs_ops.PANEL_VARIABLES)
    panel = panel_ops.attach_codes(panel_ops.attach_names(rows, places), codes)
    columns = ["place_id", "entity", "period", *obs_ops.PANEL_VARIABLES.values(), "code", "n_filled"]
    panel = panel.select(*columns)
    panel.repartitionByRange("period", "place_id").write.partitionBy("period").parquet(output)
    return spark.read.schema(panel.schema).parquet(output).select(*columns)


def merge_metrics_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """The four state series merged on display name; shared names multiply rows."""
    places, observations = _tables(spark, tables, "places", "observations")
    return panel_ops.merge_by_name(observations, places, states_of(places), PANEL_PERIODS)


def series_wide(spark: SparkSession, tables: str) -> DataFrame:
    """State population laid out as one row per state and one column per year."""
    places, observations = _tables(spark, tables, "places", "observations")
    return panel_ops.series_wide(observations, places, states_of(places), "persons_count",
                                 PANEL_PERIODS, "pop")


def incomplete_places(spark: SparkSession, tables: str) -> DataFrame:
    """Counties the panel build drops, with the variables and years they miss."""
    places, observations = _tables(spark, tables, "places", "observations")
    return panel_ops.incomplete_places(observations, counties_of(places),
                                       list(obs_ops.PANEL_VARIABLES))


def rollup_children_vs_parent(spark: SparkSession, tables: str) -> DataFrame:
    """Each state's population against the sum of its counties', year by year."""
    places, observations = _tables(spark, tables, "places", "observations")
    return panel_ops.rollup_children(observations, places, "persons_count", "State", "County")


# --- series and deliveries --------------------------------------------------

def resolve_observations(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return obs_ops.resolve_observations(observations)


def value_history(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every value each series point has had and when it held, saved as Parquet.

    ``panelyze.operators.history.values_as_of`` reads a past date from the saved table.
    """
    output = output or fresh_path(spark, "value_history")
    (observations,) = _tables(spark, tables, "observations")
    history = history_of(observations)
    history.write.parquet(output)
    return spark.read.schema(history.schema).parquet(output)


def revised_observations(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return obs_ops.revised_observations(observations)


def series_coverage(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return obs_ops.series_coverage(observations)


def series_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Annual income observations of all states, every delivered row."""
    observations, places = _tables(spark, tables, "observations", "places")
    return obs_ops.series_scan(observations, places, "income_median", "State")


def batch_summary(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return obs_ops.batch_summary(observations)


def observation_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return null_counts(observations)


def _annual_values(spark: SparkSession, tables: str) -> DataFrame:
    (observations,) = _tables(spark, tables, "observations")
    return (obs_ops.annual_rows(observations.select("variable", "obs_date", "value"))
            .where(~is_missing_number(F.col("value"))))


def variable_value_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distribution of usable annual values per variable."""
    return describe_values(_annual_values(spark, tables), ["variable"])


def variable_value_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of usable annual values per variable, in one pass."""
    return approx_quantiles_long(_annual_values(spark, tables), ["variable"])


# --- places -----------------------------------------------------------------

def places_in(spark: SparkSession, tables: str) -> DataFrame:
    """Counties directly inside two given states."""
    (places,) = _tables(spark, tables, "places")
    return hierarchy.places_in(places, ["geo/ALD17", "geo/ALD07"], "County")


def places_in_any_depth(spark: SparkSession, tables: str) -> DataFrame:
    (places,) = _tables(spark, tables, "places")
    return hierarchy.descendants(places)


def observed_place_names(spark: SparkSession, tables: str) -> DataFrame:
    observations, places = _tables(spark, tables, "observations", "places")
    return hierarchy.observed_place_names(observations, places)


def shared_place_names(spark: SparkSession, tables: str) -> DataFrame:
    (places,) = _tables(spark, tables, "places")
    return hierarchy.shared_place_names(places)


def unmatched_codes(spark: SparkSession, tables: str) -> DataFrame:
    places, codes = _tables(spark, tables, "places", "codes")
    return hierarchy.unmatched_codes(places, codes)


# --- reference SQL (DuckDB, tables registered as views) ----------------------

RESOLVED_SQL = """
annual AS (
  SELECT place_id, variable, CAST(trim(obs_date) AS INTEGER) AS period, value,
         batch_id, ingested_at
  FROM observations WHERE regexp_full_match(trim(obs_date), '[0-9]{4}')
),
usable AS (SELECT * FROM annual WHERE value IS NOT NULL AND NOT isnan(value)),
resolved AS (
  SELECT place_id, variable, period, value, ingested_at FROM usable
  QUALIFY row_number() OVER (PARTITION BY place_id, variable, period
                             ORDER BY ingested_at DESC, batch_id DESC, value DESC) = 1
)"""

_PANEL_TAIL = """
r AS (SELECT * FROM resolved
      WHERE variable IN ('persons_count', 'income_median', 'age_median', 'incident_count')
        AND place_id IN (SELECT place_id FROM sel)),
expected AS (SELECT variable, count(DISTINCT period) AS n FROM r GROUP BY variable),
coverage AS (SELECT place_id, variable, count(*) AS n FROM r GROUP BY place_id, variable),
kept AS (SELECT c.place_id FROM coverage c JOIN expected e USING (variable)
         WHERE c.n = e.n GROUP BY c.place_id HAVING count(*) = 4),
pan AS (
  SELECT place_id, period,
    CAST(max(value) FILTER (WHERE variable = 'persons_count') AS BIGINT) AS population,
    max(value) FILTER (WHERE variable = 'income_median') AS income,
    max(value) FILTER (WHERE variable = 'age_median') AS age,
    CAST(max(value) FILTER (WHERE variable = 'incident_count') AS BIGINT) AS incidents
  FROM r WHERE period BETWEEN 2011 AND 2019 AND place_id IN (SELECT place_id FROM kept)
  GROUP BY place_id, period
)
SELECT pan.place_id, pl.names[1] AS entity, pan.period, pan.population, pan.income,
       pan.age, pan.incidents, c.code
FROM pan LEFT JOIN places pl ON pl.place_id = pan.place_id
LEFT JOIN codes c ON c.entity = pl.names[1]
"""

BUILD_STATE_PANEL_SQL = "WITH " + RESOLVED_SQL + """,
sel AS (SELECT place_id FROM places WHERE place_type = 'State' AND parent_id = 'cty/ALD'),
""" + _PANEL_TAIL

BUILD_COUNTY_PANEL_SQL = "WITH " + RESOLVED_SQL + """,
sel AS (SELECT c.place_id FROM places c JOIN places s ON c.parent_id = s.place_id
        WHERE c.place_type = 'County' AND s.place_type = 'State'),
""" + _PANEL_TAIL

RESOLVE_OBSERVATIONS_SQL = "WITH " + RESOLVED_SQL + """,
stats AS (SELECT place_id, variable, period, count(*) AS n_rows,
                 count(DISTINCT value) AS n_values
          FROM usable GROUP BY place_id, variable, period)
SELECT r.place_id, r.variable, r.period, r.value, r.ingested_at, s.n_rows, s.n_values
FROM resolved r JOIN stats s USING (place_id, variable, period)
"""

FILL_PANEL_GAPS_SQL = "WITH " + RESOLVED_SQL + """,
sel AS (SELECT c.place_id, c.names[1] AS entity FROM places c JOIN places s ON c.parent_id = s.place_id
        WHERE c.place_type = 'County' AND s.place_type = 'State'),
r AS (SELECT place_id, variable, period, value FROM resolved JOIN sel USING (place_id)
      WHERE value >= 0 AND variable IN ('persons_count', 'income_median', 'age_median', 'incident_count')),
series AS (SELECT DISTINCT place_id, variable FROM r),
cells AS (SELECT place_id, variable, CAST(y.period AS INTEGER) AS period FROM series CROSS JOIN range(2011, 2020) y(period)),
around AS (
  SELECT c.*, b.period AS p0, b.value AS v0, a.period AS p1, a.value AS v1
  FROM cells c
  ASOF JOIN r b ON b.place_id = c.place_id AND b.variable = c.variable AND b.period <= c.period
  ASOF JOIN r a ON a.place_id = c.place_id AND a.variable = c.variable AND a.period >= c.period
),
v AS (SELECT place_id, variable, period, p0 <> period AS filled,
             CASE WHEN p0 = period THEN v0 ELSE v0 + (v1 - v0) * (period - p0) / (p1 - p0) END AS value FROM around)
SELECT v.place_id, sel.entity, period,
       max(value) FILTER (WHERE variable = 'persons_count') AS population,
       max(value) FILTER (WHERE variable = 'income_median') AS income,
       max(value) FILTER (WHERE variable = 'age_median') AS age,
       max(value) FILTER (WHERE variable = 'incident_count') AS incidents,
       any_value(c.code) AS code, CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS n_filled
FROM v JOIN sel USING (place_id) LEFT JOIN codes c ON c.entity = sel.entity
GROUP BY v.place_id, sel.entity, period HAVING count(*) = 4
"""

VALUE_HISTORY_SQL = "WITH " + RESOLVED_SQL + """,
arrivals AS (
  SELECT place_id, variable, period, ingested_at, value FROM usable
  QUALIFY row_number() OVER (PARTITION BY place_id, variable, period, ingested_at
                             ORDER BY batch_id DESC, value DESC) = 1
),
changes AS (
  SELECT * FROM arrivals
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY place_id, variable, period ORDER BY ingested_at)
)
SELECT place_id, variable, period, row_number() OVER w AS version, value,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY place_id, variable, period ORDER BY ingested_at)
"""

REVISED_OBSERVATIONS_SQL = "WITH " + RESOLVED_SQL + """
SELECT place_id, variable, period, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT batch_id) AS n_batches,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM usable GROUP BY place_id, variable, period HAVING count(DISTINCT value) >= 2
"""

SERIES_COVERAGE_SQL = "WITH " + RESOLVED_SQL + """
SELECT variable, period,
       count(DISTINCT place_id) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_places,
       count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing
FROM annual GROUP BY variable, period
"""

SERIES_SCAN_SQL = """
SELECT place_id, CAST(trim(obs_date) AS INTEGER) AS period, value, measurement_method,
       batch_id, ingested_at
FROM observations
WHERE variable = 'income_median' AND regexp_full_match(trim(obs_date), '[0-9]{4}')
  AND place_id IN (SELECT place_id FROM places WHERE place_type = 'State')
"""

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT place_id) AS n_places,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) FILTER (WHERE regexp_full_match(trim(obs_date), '[0-9]{4}')) AS n_annual,
       count(*) FILTER (WHERE regexp_full_match(trim(obs_date), '[0-9]{4}')
                        AND year(ingested_at AT TIME ZONE 'UTC')
                            - TRY_CAST(trim(obs_date) AS INTEGER) > 2) AS n_late
FROM observations GROUP BY batch_id
"""

OBSERVATION_NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'place_id' AS column_name, count(*) FILTER (WHERE place_id IS NULL) AS n_missing FROM observations
  UNION ALL SELECT 'variable', count(*) FILTER (WHERE variable IS NULL) FROM observations
  UNION ALL SELECT 'obs_date', count(*) FILTER (WHERE obs_date IS NULL) FROM observations
  UNION ALL SELECT 'value', count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM observations
  UNION ALL SELECT 'unit', count(*) FILTER (WHERE unit IS NULL) FROM observations
  UNION ALL SELECT 'measurement_method', count(*) FILTER (WHERE measurement_method IS NULL) FROM observations
  UNION ALL SELECT 'batch_id', count(*) FILTER (WHERE batch_id IS NULL) FROM observations
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM observations
)
"""

VARIABLE_VALUE_SUMMARY_SQL = "WITH " + RESOLVED_SQL + """
SELECT variable, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM usable GROUP BY variable
"""

SERIES_WIDE_SQL = "WITH " + RESOLVED_SQL + """,
st AS (SELECT place_id, names[1] AS entity FROM places
       WHERE place_type = 'State' AND parent_id = 'cty/ALD'),
present AS (SELECT DISTINCT place_id FROM annual WHERE variable = 'persons_count'),
pop AS (SELECT * FROM resolved WHERE variable = 'persons_count')
SELECT st.place_id, st.entity,
  max(value) FILTER (WHERE period = 2011) AS pop_2011, max(value) FILTER (WHERE period = 2012) AS pop_2012,
  max(value) FILTER (WHERE period = 2013) AS pop_2013, max(value) FILTER (WHERE period = 2014) AS pop_2014,
  max(value) FILTER (WHERE period = 2015) AS pop_2015, max(value) FILTER (WHERE period = 2016) AS pop_2016,
  max(value) FILTER (WHERE period = 2017) AS pop_2017, max(value) FILTER (WHERE period = 2018) AS pop_2018,
  max(value) FILTER (WHERE period = 2019) AS pop_2019
FROM st JOIN present USING (place_id) LEFT JOIN pop USING (place_id)
GROUP BY st.place_id, st.entity
"""

ROLLUP_CHILDREN_VS_PARENT_SQL = "WITH " + RESOLVED_SQL + """,
states AS (SELECT place_id FROM places WHERE place_type = 'State'),
counties AS (SELECT place_id, parent_id FROM places
             WHERE place_type = 'County' AND parent_id IN (SELECT place_id FROM states)),
pop AS (SELECT * FROM resolved WHERE variable = 'persons_count'),
own AS (SELECT place_id, period, value AS state_value FROM pop
        WHERE place_id IN (SELECT place_id FROM states)),
kids AS (SELECT c.parent_id AS place_id, p.period, sum(p.value) AS children_sum,
                count(*) AS n_children
         FROM pop p JOIN counties c USING (place_id) GROUP BY c.parent_id, p.period)
SELECT coalesce(own.place_id, kids.place_id) AS place_id,
       coalesce(own.period, kids.period) AS period,
       own.state_value, kids.children_sum, coalesce(kids.n_children, 0) AS n_children,
       CASE WHEN own.state_value <> 0 THEN kids.children_sum / own.state_value END AS ratio
FROM own FULL JOIN kids ON own.place_id = kids.place_id AND own.period = kids.period
"""

PLACES_IN_SQL = """
SELECT place_id, parent_id FROM places
WHERE parent_id IN ('geo/ALD17', 'geo/ALD07') AND place_type = 'County'
"""

PLACES_IN_ANY_DEPTH_SQL = """
WITH RECURSIVE walk(ancestor_id, descendant_id, depth) AS (
  SELECT c.parent_id, c.place_id, 1 FROM places c
  WHERE c.parent_id IN (SELECT place_id FROM places)
  UNION ALL
  SELECT w.ancestor_id, c.place_id, w.depth + 1
  FROM walk w JOIN places c ON c.parent_id = w.descendant_id
)
SELECT ancestor_id, descendant_id, depth FROM walk
"""

OBSERVED_PLACE_NAMES_SQL = """
SELECT o.place_id, p.names[1] AS entity, CAST(len(p.names) AS INTEGER) AS n_names, p.place_type
FROM (SELECT DISTINCT place_id FROM observations) o LEFT JOIN places p USING (place_id)
"""

SHARED_PLACE_NAMES_SQL = """
SELECT names[1] AS entity, count(*) AS n_places, list_sort(list(place_id)) AS place_ids
FROM places WHERE names[1] IS NOT NULL GROUP BY names[1] HAVING count(*) >= 2
"""

UNMATCHED_CODES_SQL = """
WITH regions AS (SELECT place_id, names[1] AS entity FROM places
                 WHERE place_type IN ('State', 'Territory'))
SELECT 'no_code' AS reason, place_id, entity, CAST(NULL AS VARCHAR) AS code FROM regions r
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.entity = r.entity)
UNION ALL
SELECT 'no_place', CAST(NULL AS VARCHAR), entity, code FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.entity = c.entity)
"""

INCOMPLETE_PLACES_SQL = "WITH " + RESOLVED_SQL + """,
sel AS (SELECT c.place_id FROM places c JOIN places s ON c.parent_id = s.place_id
        WHERE c.place_type = 'County' AND s.place_type = 'State'),
vars AS (SELECT unnest(['persons_count', 'income_median', 'age_median', 'incident_count']) AS variable),
r AS (SELECT * FROM resolved WHERE place_id IN (SELECT place_id FROM sel)
      AND variable IN (SELECT variable FROM vars)),
expected AS (SELECT DISTINCT variable, period FROM r),
gaps AS (
  SELECT s.place_id, e.variable, e.period FROM sel s, expected e
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.place_id = s.place_id
                    AND r.variable = e.variable AND r.period = e.period)
)
SELECT place_id, variable, CAST(count(*) AS INTEGER) AS n_missing,
       list_sort(list(period)) AS missing_periods
FROM gaps GROUP BY place_id, variable
"""

MERGE_METRICS_BY_NAME_SQL = "WITH " + RESOLVED_SQL + """,
st AS (SELECT place_id, names[1] AS entity FROM places
       WHERE place_type = 'State' AND parent_id = 'cty/ALD'),
r AS (SELECT * FROM resolved WHERE place_id IN (SELECT place_id FROM st)
      AND variable IN ('persons_count', 'income_median', 'age_median', 'incident_count')),
expected AS (SELECT variable, count(DISTINCT period) AS n FROM r GROUP BY variable),
coverage AS (SELECT place_id, variable, count(*) AS n FROM r GROUP BY place_id, variable),
kept AS (SELECT c.place_id, c.variable, st.entity FROM coverage c JOIN expected e USING (variable)
         JOIN st USING (place_id) WHERE c.n = e.n AND st.entity IS NOT NULL),
combos AS (
  SELECT p.entity, p.place_id AS pid_pop, i.place_id AS pid_inc, a.place_id AS pid_age,
         c.place_id AS pid_crime
  FROM kept p
  JOIN kept i ON i.entity = p.entity AND i.variable = 'income_median'
  JOIN kept a ON a.entity = p.entity AND a.variable = 'age_median'
  JOIN kept c ON c.entity = p.entity AND c.variable = 'incident_count'
  WHERE p.variable = 'persons_count'
),
years AS (SELECT CAST(unnest(range(2011, 2020)) AS INTEGER) AS period)
SELECT combos.entity, years.period, rp.value AS population, ri.value AS income,
       ra.value AS age, rc.value AS incidents
FROM combos CROSS JOIN years
LEFT JOIN r rp ON rp.place_id = pid_pop AND rp.variable = 'persons_count' AND rp.period = years.period
LEFT JOIN r ri ON ri.place_id = pid_inc AND ri.variable = 'income_median' AND ri.period = years.period
LEFT JOIN r ra ON ra.place_id = pid_age AND ra.variable = 'age_median' AND ra.period = years.period
LEFT JOIN r rc ON rc.place_id = pid_crime AND rc.variable = 'incident_count' AND rc.period = years.period
"""
