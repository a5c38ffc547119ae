"""Jobs over the built county and state panels: labels, rate changes, top
counties, state maps, and the evaluation of a naive forecast.

The forecast scores each county-year by the county's previous year (its rate
and its label).  It needs no model, so the confusion matrix, metrics, ROC
curve and AUC computed from it can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.functions import first_name, label_above, rate_per
from panelyze.operators import metrics
from panelyze.operators.observations import resolve_points
from panelyze.operators.panel import wide_to_panel
from panelyze.operators.peers import nearest_peers
from panelyze.operators.rates import (
    label_rows, pct_change, period_baselines, score_from_previous, top_per_period, with_rate,
)
from panelyze.plans import series
from panelyze.plans.series import BUILD_COUNTY_PANEL_SQL, BUILD_STATE_PANEL_SQL, RESOLVED_SQL
from panelyze.session import fresh_path, materialize
from panelyze.sources.tables import read_table


def labelled_county_panel(spark: SparkSession, tables: str, panel_path: str | None = None) -> DataFrame:
    """The county panel with rate, baseline, label and gap.

    Reads a stored panel when ``panel_path`` is given, else builds it lazily.
    """
    panel = (series.read_panel_table(spark, panel_path) if panel_path
             else series.county_panel(spark, tables))
    return label_rows(panel, "incidents", "population", "period")


def label_county_panel(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_county_panel(spark, tables).select(
        "place_id", "period", "entity", "code", "rate", "baseline", "label",
        F.col("gap").cast("double").alias("gap"))


def entity_rate_change(spark: SparkSession, tables: str) -> DataFrame:
    """Year-on-year change of each county's rate (per-county windows: a few rows each)."""
    rates = labelled_county_panel(spark, tables).select("place_id", "period", "rate")
    return pct_change(rates, "rate", "period", ["place_id"])


def top_rate_entities(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` counties with the highest rate in each year."""
    top = top_per_period(labelled_county_panel(spark, tables), k)
    return top.select("period", F.col("rank").cast("int").alias("rank"), "place_id", "entity",
                      "rate", "baseline")


def state_label_map(spark: SparkSession, tables: str) -> DataFrame:
    """Above-average flag and gap per state for the map years."""
    labelled = label_rows(series.state_panel(spark, tables), "incidents", "population", "period")
    return (labelled.where(F.col("period").isin(2011, 2019))
            .select("period", "place_id", "code", "label", F.col("gap").cast("double").alias("gap")))


def state_baseline_trend(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly baseline (rounded mean rate) of the built state panel, ordered
    by year: the trend chart drawn from the state-by-year table itself."""
    rated = with_rate(series.state_panel(spark, tables), "incidents", "population")
    return period_baselines(rated, "period").orderBy("period")


def scored_county_rows(spark: SparkSession, tables: str) -> DataFrame:
    """County-years scored by the previous year: label, score, prediction."""
    return score_from_previous(labelled_county_panel(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_matrix(scored_county_rows(spark, tables))


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.classification_metrics(scored_county_rows(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_auc(scored_county_rows(spark, tables))


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_curve(scored_county_rows(spark, tables))


def roc_auc_binned(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_auc_binned(scored_county_rows(spark, tables))


def label_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Per year, how many counties kept or changed their above-average label
    from their previous year: how persistent high crime rates are."""
    return metrics.label_transitions(scored_county_rows(spark, tables))


def national_rate_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per year, the average county rate beside the country's own crime rate, and
    how many counties' labels would change if the latter were the threshold."""
    observations = read_table(spark, tables, "observations").where(F.col("place_id") == series.COUNTRY_ID)
    incidents, persons = (F.max(F.when(F.col("variable") == v, F.col("value")))
                          for v in ("incident_count", "persons_count"))
    country = (resolve_points(observations, ["incident_count", "persons_count"]).groupBy("period")
               .agg(rate_per(incidents, persons).cast("bigint").alias("national_rate")))
    above = F.coalesce(F.col("rate") > F.col("baseline"), F.lit(False))
    above_national = F.coalesce(F.col("rate") > F.col("national_rate"), F.lit(False))
    known = F.col("national_rate").isNotNull()
    return (labelled_county_panel(spark, tables)
            .join(F.broadcast(country), "period", "left")  # one row per year
            .groupBy("period", "baseline", "national_rate")
            .agg(F.count(F.lit(1)).alias("n_counties"), F.count_if(F.col("label") == 1.0).alias("n_above"),
                 F.count_if(above_national).alias("_national"), F.count_if(above != above_national).alias("_changed"))
            .select("period", "baseline", "national_rate", "n_counties", "n_above",
                    F.when(known, F.col("_national")).alias("n_above_national"),
                    F.when(known, F.col("_changed")).alias("n_changed")))


def rate_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Per year, how strongly each observed series goes with the counties' crime
    rate, to choose features for the model.  Suppressed (negative) values are left out."""
    counties = read_table(spark, tables, "places").where(F.col("place_type") == "County")
    points = (resolve_points(read_table(spark, tables, "observations")).where("value >= 0")
              .join(counties.select("place_id"), "place_id", "left_semi"))
    own = Window.partitionBy("place_id", "period")  # one row per variable
    incidents, persons = (F.max(F.when(F.col("variable") == v, F.col("value"))).over(own)
                          for v in ("incident_count", "persons_count"))
    pairs = (points.withColumn("incidents", incidents).withColumn("persons", persons)
             .withColumn("rate", rate_per("incidents", "persons").cast("double"))
             .where(F.col("rate").isNotNull() & (F.col("variable") != "incident_count")))
    varied = (F.min("rate") < F.max("rate")) & (F.min("value") < F.max("value"))
    return pairs.groupBy("variable", "period").agg(
        F.count(F.lit(1)).alias("n_counties"), F.when(varied, F.corr("rate", "value")).alias("correlation"))


_WIDE_METRICS = {"persons_count": ("pop", "population"), "income_median": ("inc", "income"),
                 "age_median": ("age", "age"), "incident_count": ("crime", "incidents")}


def label_counties_with_gaps(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Label every county and year, also counties with gaps, which the panel build drops.

    Writes the wide metric table, one row per county, and labels the rows per
    year made from it.  Suppressed (negative) values are NULL.
    """
    output = output or fresh_path(spark, "wide_counties")
    years = series.PANEL_PERIODS
    counties = (series.counties_of(read_table(spark, tables, "places"))
                .groupBy("place_id").agg(F.min(first_name("names")).alias("entity")))
    points = resolve_points(read_table(spark, tables, "observations"), list(_WIDE_METRICS)).where("value >= 0")
    cells = [F.max(F.when((F.col("variable") == v) & (F.col("period") == y), F.col("value"))).alias(f"{prefix}_{y}")
             for v, (prefix, _) in _WIDE_METRICS.items() for y in years]
    counties.join(points.groupBy("place_id").agg(*cells), "place_id", "left").write.parquet(output)
    rows = wide_to_panel(spark.read.parquet(output), ["place_id", "entity"], dict(_WIDE_METRICS.values()), years)
    return label_rows(rows, "incidents", "population", "period").select(
        "place_id", "entity", "period", "population", "income", "age", "incidents",
        F.col("rate").cast("bigint").alias("rate"), "baseline", "label")


COUNTY_FEATURES = ("population", "income", "age")


def comparable_counties(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled county rows that have a rate, an income and an age, counties with gaps included."""
    return label_counties_with_gaps(spark, tables).dropna(subset=["rate", "income", "age"])


def compare_with_peers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Each county's crime rate against the mean of the ``k`` counties most like
    it in the same year, instead of the mean of all."""
    rows = materialize(comparable_counties(spark, tables).select(
        "place_id", "period", "rate", "label", *COUNTY_FEATURES), "comparable_counties")
    peers = (nearest_peers(rows, "period", "place_id", COUNTY_FEATURES, "rate", k)
             .groupBy("place_id", "period").agg(F.count("peer").cast("int").alias("n_peers"), F.avg("rate").alias("peer_rate")))
    return rows.join(peers, ["place_id", "period"], "left").select(
        "place_id", "period", "rate", "label", F.coalesce("n_peers", F.lit(0)).alias("n_peers"), "peer_rate",
        label_above("rate", "peer_rate").alias("peer_label"))


# --- reference SQL (DuckDB, tables registered as views) --------------------------

_LABELLED_COUNTY = "WITH cp AS (" + BUILD_COUNTY_PANEL_SQL + """),
rated AS (
  SELECT *, CAST(floor(CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END
                       * 100000.0) AS BIGINT) AS rate
  FROM cp
),
base AS (SELECT period, round(avg(rate)) AS baseline FROM rated GROUP BY period),
lab AS (
  SELECT r.*, b.baseline, CAST(CASE WHEN r.rate > b.baseline THEN 1 ELSE 0 END AS DOUBLE) AS label,
         CAST(r.rate - b.baseline AS DOUBLE) AS gap
  FROM rated r JOIN base b USING (period)
),
scored AS (
  SELECT place_id, period, label,
         lag(rate) OVER w / 100000.0 AS score, lag(label) OVER w AS prediction,
         row_number() OVER w AS pos
  FROM lab WINDOW w AS (PARTITION BY place_id ORDER BY period)
),
s AS (SELECT * FROM scored WHERE pos > 1)"""

NATIONAL_RATE_CHECK_SQL = _LABELLED_COUNTY + ", " + RESOLVED_SQL + """,
country AS (
  SELECT period, max(value) FILTER (WHERE variable = 'incident_count') AS i,
         max(value) FILTER (WHERE variable = 'persons_count') AS p
  FROM resolved WHERE place_id = 'cty/ALD' GROUP BY period
),
n AS (SELECT period, CAST(floor(CASE WHEN p <> 0 THEN i / p END * 100000.0) AS BIGINT) AS national_rate FROM country)
SELECT period, baseline, national_rate, count(*) AS n_counties, count(*) FILTER (WHERE label = 1) AS n_above,
       CASE WHEN national_rate IS NOT NULL THEN count(*) FILTER (WHERE rate > national_rate) END AS n_above_national,
       CASE WHEN national_rate IS NOT NULL THEN count(*) FILTER (WHERE (rate > baseline) <> (rate > national_rate)) END
         AS n_changed
FROM lab LEFT JOIN n USING (period) GROUP BY period, baseline, national_rate
"""

RATE_CORRELATIONS_SQL = "WITH " + RESOLVED_SQL + """,
v AS (SELECT * FROM resolved WHERE value >= 0 AND place_id IN (SELECT place_id FROM places WHERE place_type = 'County')),
rates AS (
  SELECT i.place_id, i.period, floor(i.value / p.value * 100000.0) AS rate
  FROM v i JOIN v p USING (place_id, period)
  WHERE i.variable = 'incident_count' AND p.variable = 'persons_count' AND p.value <> 0
)
SELECT variable, period, count(*) AS n_counties,
       CASE WHEN min(rate) < max(rate) AND min(value) < max(value) THEN corr(rate, value) END AS correlation
FROM v JOIN rates USING (place_id, period) WHERE variable <> 'incident_count' GROUP BY variable, period
"""

LABEL_COUNTIES_WITH_GAPS_SQL = "WITH " + RESOLVED_SQL + """,
counties AS (
  SELECT place_id, min(names[1]) AS entity FROM places
  WHERE place_type = 'County' AND parent_id IN (SELECT place_id FROM places WHERE place_type = 'State')
  GROUP BY place_id
),
rows AS (
  SELECT c.place_id, c.entity, CAST(y.period AS INTEGER) AS period,
         max(value) FILTER (WHERE variable = 'persons_count') AS population,
         max(value) FILTER (WHERE variable = 'income_median') AS income,
         max(value) FILTER (WHERE variable = 'age_median') AS age,
         max(value) FILTER (WHERE variable = 'incident_count') AS incidents
  FROM counties c CROSS JOIN range(2011, 2020) y(period)
  LEFT JOIN resolved r ON r.place_id = c.place_id AND r.period = y.period AND r.value >= 0
  GROUP BY ALL
),
rated AS (SELECT *, CAST(floor(CASE WHEN population <> 0 THEN incidents / population END * 100000.0) AS BIGINT) AS rate
          FROM rows),
base AS (SELECT period, round(avg(rate)) AS baseline FROM rated GROUP BY period)
SELECT r.*, baseline, CAST(CASE WHEN rate > baseline THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM rated r JOIN base USING (period)
"""

COMPARE_WITH_PEERS_SQL = "WITH lab AS (" + LABEL_COUNTIES_WITH_GAPS_SQL + """),
x AS (SELECT * FROM lab WHERE rate IS NOT NULL AND income IS NOT NULL AND age IS NOT NULL),
unit AS (
  SELECT period, CASE WHEN min(population) < max(population) THEN stddev_samp(population) END AS up,
         CASE WHEN min(income) < max(income) THEN stddev_samp(income) END AS ui,
         CASE WHEN min(age) < max(age) THEN stddev_samp(age) END AS ua
  FROM x GROUP BY period
),
pairs AS (
  SELECT a.place_id, a.period, b.rate FROM x a JOIN x b ON a.period = b.period AND a.place_id <> b.place_id
  JOIN unit u ON u.period = a.period
  QUALIFY row_number() OVER (PARTITION BY a.place_id, a.period ORDER BY
    coalesce(((a.population - b.population) / up) ** 2, 0) + coalesce(((a.income - b.income) / ui) ** 2, 0)
    + coalesce(((a.age - b.age) / ua) ** 2, 0), b.place_id) <= 10
),
peers AS (SELECT place_id, period, CAST(count(*) AS INTEGER) AS n_peers, avg(rate) AS peer_rate FROM pairs GROUP BY ALL)
SELECT place_id, period, rate, label, coalesce(n_peers, 0) AS n_peers, peer_rate,
       CAST(CASE WHEN rate > peer_rate THEN 1 ELSE 0 END AS DOUBLE) AS peer_label
FROM x LEFT JOIN peers USING (place_id, period)
"""

LABEL_COUNTY_PANEL_SQL = _LABELLED_COUNTY + """
SELECT place_id, period, entity, code, rate, baseline, label, gap FROM lab
"""

ENTITY_RATE_CHANGE_SQL = _LABELLED_COUNTY + """
SELECT place_id, period, rate,
       CASE WHEN lag(rate) OVER w <> 0 THEN rate / lag(rate) OVER w - 1 END AS pct_change
FROM lab WINDOW w AS (PARTITION BY place_id ORDER BY period)
"""

TOP_RATE_ENTITIES_SQL = _LABELLED_COUNTY + """
SELECT period, CAST(rank AS INTEGER) AS rank, place_id, entity, rate, baseline FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY rate DESC, place_id) AS rank
  FROM lab WHERE rate IS NOT NULL) WHERE rank <= 10
"""

STATE_LABEL_MAP_SQL = "WITH sp AS (" + BUILD_STATE_PANEL_SQL + """),
rated AS (
  SELECT *, CAST(floor(CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END
                       * 100000.0) AS BIGINT) AS rate
  FROM sp
),
base AS (SELECT period, round(avg(rate)) AS baseline FROM rated GROUP BY period)
SELECT period, place_id, code, CAST(CASE WHEN rate > baseline THEN 1 ELSE 0 END AS DOUBLE) AS label,
       CAST(rate - baseline AS DOUBLE) AS gap
FROM rated JOIN base USING (period) WHERE period IN (2011, 2019)
"""

CONFUSION_MATRIX_SQL = _LABELLED_COUNTY + """
SELECT l.label, count(*) FILTER (WHERE s.prediction = 0.0) AS pred_0,
       count(*) FILTER (WHERE s.prediction = 1.0) AS pred_1
FROM (SELECT CAST(v AS DOUBLE) AS label FROM (VALUES (0), (1)) t(v)) l
LEFT JOIN s ON s.label = l.label GROUP BY l.label
"""

CLASSIFICATION_METRICS_SQL = _LABELLED_COUNTY + """,
c AS (SELECT count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS tp,
             count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS fp,
             count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS fn,
             count(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS tn FROM s),
m AS (SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ROC_AUC_SQL = _LABELLED_COUNTY + """,
x AS (SELECT * FROM s WHERE score IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM (SELECT score FROM x WHERE label = 1.0) p, (SELECT score FROM x WHERE label = 0.0) n
),
cnt AS (SELECT count(*) FILTER (WHERE label = 1.0) AS n_pos,
               count(*) FILTER (WHERE label = 0.0) AS n_neg FROM x)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc, n_pos, n_neg
FROM pairs, cnt
"""

ROC_CURVE_SQL = _LABELLED_COUNTY + """,
x AS (SELECT * FROM s WHERE score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1.0) AS P, count(*) FILTER (WHERE label = 0.0) AS N FROM x),
th AS (SELECT DISTINCT score FROM x)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT th.score, CASE WHEN N > 0 THEN (SELECT count(*) FROM x WHERE label = 0.0 AND score >= th.score) / N END,
       CASE WHEN P > 0 THEN (SELECT count(*) FROM x WHERE label = 1.0 AND score >= th.score) / P END
FROM th, tot
"""

LABEL_TRANSITIONS_SQL = _LABELLED_COUNTY + """,
periods AS (SELECT DISTINCT period FROM s),
combos AS (SELECT CAST(a AS DOUBLE) AS from_label, CAST(b AS DOUBLE) AS to_label
           FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(a, b))
SELECT p.period, c.from_label, c.to_label, count(s.place_id) AS n_rows
FROM periods p CROSS JOIN combos c
LEFT JOIN s ON s.period = p.period AND s.prediction = c.from_label AND s.label = c.to_label
GROUP BY p.period, c.from_label, c.to_label
"""

STATE_BASELINE_TREND_SQL = "WITH sp AS (" + BUILD_STATE_PANEL_SQL + """),
rated AS (
  SELECT *, CAST(floor(CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END
                       * 100000.0) AS BIGINT) AS rate
  FROM sp
)
SELECT period, round(avg(rate)) AS baseline FROM rated GROUP BY period ORDER BY period
"""
