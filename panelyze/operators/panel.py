"""Building entity-by-period panels from raw series.

A panel has one row per place and period with one column per variable.  The
build keeps only places that are *complete*: per variable, a place must have a
resolved value in every period in which any selected place has one.  That is
judged over all periods seen, before the requested periods are selected, so a
gap outside the requested range still removes the place.

Instead of fetching one wide table per variable and joining them, the build
resolves all variables in one aggregation and pivots them with conditional
aggregates over one shuffle on (place_id, period).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.functions import first_name
from panelyze.operators.observations import PANEL_VARIABLES, annual_rows, resolve_points
from panelyze.session import materialize as store

DEFAULT_PERIODS = tuple(range(2011, 2020))

# Counts are whole numbers in the panel; medians stay fractional.
COUNT_COLUMNS = ("population", "incidents")


def _variables_frame(spark, variables: Sequence[str]) -> DataFrame:
    """A one-column frame of variable names, built inside the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))


# A list of at most so many place ids is sent to every task (under a megabyte).
FEW_PLACES = 10_000


def points_of(observations: DataFrame, selected: DataFrame, resolve: Callable[[DataFrame], DataFrame],
              few: int = FEW_PLACES) -> DataFrame:
    """``resolve(observations)`` for the places in ``selected`` only.

    If these are few, they are counted and sent to every task, which drops all
    other places' rows before anything is shuffled.  Otherwise the rows are
    resolved first: that combines a much-observed place inside each task, and
    only its points meet the selection.
    """
    ids = selected.select("place_id")
    if ids.limit(few + 1).count() <= few:
        return resolve(observations.join(F.broadcast(ids), "place_id", "left_semi"))
    return resolve(observations).join(ids, "place_id", "left_semi")


def resolved_for(observations: DataFrame, selected: DataFrame, variables: Sequence[str],
                 materialize: bool = True, few: int = FEW_PLACES) -> DataFrame:
    """Resolved points of ``variables`` for the places in ``selected`` (place_id).

    The builds read the resolved points several times (expected periods,
    completeness, the pivot).  With ``materialize`` they are written once as a
    table in the cluster's checkpoint folder, so the observations (the largest
    table) are scanned and shuffled a single time and the lineage is cut.
    """
    resolved = points_of(observations.where(F.col("variable").isin(*variables)), selected, resolve_points, few)
    return store(resolved, "resolved_points") if materialize else resolved


def expected_periods(resolved: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per variable: the sorted periods in which any place has a value.

    One row per requested variable (an unseen variable gets an empty list), so
    the result is bounded by the number of variables.
    """
    seen = resolved.groupBy("variable").agg(F.array_sort(F.collect_set("period")).alias("periods"))
    spark = resolved.sparkSession
    return (_variables_frame(spark, variables).join(seen, "variable", "left")
            .select("variable", F.coalesce("periods", F.array().cast("array<int>")).alias("periods")))


def complete_places(resolved: DataFrame, variables: Sequence[str],
                    required_periods: Sequence[int] | None = None,
                    expected: DataFrame | None = None) -> DataFrame:
    """place_id of every place with a value in each expected period of each variable.

    The expected periods come from ``resolved`` itself unless given (a frame
    of variable and periods, judged over a larger set of places).  With
    ``required_periods``, the plan fails with an error when a required period
    is not among a variable's expected periods, i.e. when no place could
    supply it.  The check is a step of its own over one row per variable, so it
    also runs when no place has any value.
    """
    if expected is None:
        expected = expected_periods(resolved, variables)
    expected = expected.withColumn("n_expected", F.size("periods"))
    if required_periods is not None:
        required = F.array(*[F.lit(int(p)) for p in required_periods])
        gaps = F.array_except(required, F.col("periods"))
        check = F.when(
            F.size(gaps) > 0,
            F.raise_error(F.concat(
                F.lit("requested periods without any value for variable "),
                F.col("variable"), F.lit(": "), F.array_join(gaps, ", "))),
        ).otherwise(F.lit(True))
        expected.where(check).collect()
    # ``expected`` has one row per variable, so broadcasting it is always safe.
    coverage = resolved.groupBy("place_id", "variable").agg(F.count(F.lit(1)).alias("n_have"))
    return (coverage.join(F.broadcast(expected), "variable")
            .where(F.col("n_have") == F.col("n_expected"))
            .groupBy("place_id").agg(F.count(F.lit(1)).alias("_n_complete"))
            .where(F.col("_n_complete") == len(variables))
            .select("place_id"))


def pivot_variables(resolved: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """One row per (place_id, period) with one column per variable."""
    cols = []
    for variable, name in names.items():
        value = F.max(F.when(F.col("variable") == variable, F.col("value")))
        if name in COUNT_COLUMNS:
            value = value.cast("bigint")
        cols.append(value.alias(name))
    return resolved.groupBy("place_id", "period").agg(*cols)


def attach_names(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``entity``, the display name of ``place_id`` (NULL when unknown)."""
    names = places.select("place_id", first_name("names").alias("entity"))
    return df.join(names, "place_id", "left")


def attach_codes(df: DataFrame, codes: DataFrame, on: str = "entity") -> DataFrame:
    """Add ``code`` by exact match of the display name; unknown names get NULL."""
    return df.join(codes.select(F.col("entity").alias(on), "code"), on, "left")


def build_panel(observations: DataFrame, places: DataFrame, codes: DataFrame,
                selected: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS,
                variables: Mapping[str, str] = PANEL_VARIABLES) -> DataFrame:
    """The panel of the ``selected`` places (a DataFrame with ``place_id``).

    Columns: place_id, entity, period, one column per variable, code.
    Fails when a requested period has no value for some variable.
    """
    resolved = resolved_for(observations, selected, list(variables))
    kept = complete_places(resolved, list(variables), required_periods=periods)
    panel = pivot_variables(
        resolved.where(F.col("period").isin(*periods)).join(kept, "place_id", "left_semi"),
        variables)
    panel = attach_codes(attach_names(panel, places), codes)
    return panel.select("place_id", "entity", "period", *variables.values(), "code")


def series_wide(observations: DataFrame, places: DataFrame, selected: DataFrame,
                variable: str, periods: Sequence[int], prefix: str) -> DataFrame:
    """One row per selected place with any annual row of ``variable``; one column
    ``<prefix>_<period>`` per requested period holding its resolved value.

    Per place and period the best usable row counts (latest arrival, then
    batch, then value).
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value")

    def resolve(rows: DataFrame) -> DataFrame:
        return (annual_rows(rows).groupBy("place_id", "period")
                .agg(F.max(F.when(usable, F.struct("ingested_at", "batch_id", "value")))["value"].alias("value")))

    points = points_of(observations.where(F.col("variable") == variable), selected, resolve)
    best = [F.max(F.when(F.col("period") == p, F.col("value"))).alias(f"{prefix}_{p}") for p in periods]
    wide = attach_names(points.groupBy("place_id").agg(*best), places)
    return wide.select("place_id", "entity", *[f"{prefix}_{p}" for p in periods])


def merge_by_name(observations: DataFrame, places: DataFrame, selected: DataFrame,
                  periods: Sequence[int] = DEFAULT_PERIODS,
                  variables: Mapping[str, str] = PANEL_VARIABLES) -> DataFrame:
    """Merge per-variable series on the display name, the way a name-keyed build does.

    Completeness is judged for each variable on its own.  The kept places of
    the variables are then inner-joined on the display name: NULL never
    matches, and a name held by several kept places multiplies rows.  Each
    combination gets one row per requested period with the variables' values
    (NULL where a place has none).
    """
    names = list(variables)
    resolved = resolved_for(observations, selected, names)
    keyed = None
    for variable, column in variables.items():
        one = resolved.where(F.col("variable") == variable)
        kept = complete_places(one, [variable])
        side = attach_names(kept, places).where(F.col("entity").isNotNull()) \
            .select("entity", F.col("place_id").alias(f"_id_{column}"))
        keyed = side if keyed is None else keyed.join(side, "entity")
    rows = keyed.withColumn("period", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
    in_range = resolved.where(F.col("period").isin(*periods))
    for variable, column in variables.items():
        values = in_range.where(F.col("variable") == variable).select(
            F.col("place_id").alias(f"_id_{column}"), "period",
            F.col("value").cast("double").alias(column))
        rows = rows.join(values, [f"_id_{column}", "period"], "left")
    return rows.select("entity", "period", *variables.values())


def incomplete_places(observations: DataFrame, selected: DataFrame,
                      variables: Sequence[str]) -> DataFrame:
    """Why places drop out of the panel: per place and variable, the expected
    periods it has no value for (any year, not only the requested ones)."""
    resolved = resolved_for(observations, selected, variables)
    expected = expected_periods(resolved, variables)
    have = resolved.groupBy("place_id", "variable").agg(F.collect_set("period").alias("_have"))
    pairs = selected.select("place_id").withColumn(
        "variable", F.explode(F.array(*[F.lit(v) for v in variables])))
    missing = F.array_sort(F.array_except(F.col("periods"),
                                          F.coalesce(F.col("_have"), F.array().cast("array<int>"))))
    return (pairs.join(have, ["place_id", "variable"], "left")
            .join(F.broadcast(expected), "variable")
            .select("place_id", "variable", missing.alias("missing_periods"))
            .where(F.size("missing_periods") > 0)
            .select("place_id", "variable", F.size("missing_periods").alias("n_missing"),
                    "missing_periods"))


def rollup_children(observations: DataFrame, places: DataFrame, variable: str,
                    parent_type: str, child_type: str) -> DataFrame:
    """Compare each parent's value with the sum of its direct children's values.

    One row per parent and period in which the parent or a child has a
    resolved value: state_value, children_sum, n_children and their ratio.
    Each resolved value is tagged once as a parent's own value or as a
    child's contribution to its parent, and one aggregation per (parent,
    period) takes both, so the observations are scanned once.
    """
    parents = places.where(F.col("place_type") == parent_type).select(F.col("place_id").alias("_pid"))
    roles = (places.where(F.col("place_type").isin(parent_type, child_type))
             .select("place_id", "place_type", "parent_id"))
    roles = (roles.join(parents, roles["parent_id"] == parents["_pid"], "left")
             .select("place_id",
                     F.when(F.col("place_type") == parent_type, F.col("place_id"))
                      .when(F.col("_pid").isNotNull(), F.col("_pid")).alias("_target"),
                     (F.col("place_type") == parent_type).alias("_own"))
             .where(F.col("_target").isNotNull()))
    resolved = resolve_points(observations.where(F.col("variable") == variable))
    tagged = resolved.join(roles, "place_id")
    own, child = F.col("_own"), ~F.col("_own")
    per_parent = (tagged.groupBy(F.col("_target").alias("place_id"), "period")
                  .agg(F.max(F.when(own, F.col("value"))).alias("state_value"),
                       F.sum(F.when(child, F.col("value"))).alias("children_sum"),
                       F.count_if(child).alias("n_children")))
    ratio = F.when(F.col("state_value") != 0, F.col("children_sum") / F.col("state_value"))
    return per_parent.select("place_id", "period", "state_value", "children_sum", "n_children",
                             ratio.alias("ratio"))


def wide_to_panel(df: DataFrame, keys: Sequence[str], metrics: Mapping[str, str],
                  periods: Sequence[int], period: str = "period") -> DataFrame:
    """Unpivot several metrics at once: from one row per key with columns
    ``<prefix>_<period>`` to one row per key and period with one column per metric.

    ``metrics`` maps column prefixes to output names, e.g. {"pop": "population"}.
    A requested period without a column for some metric is an error.  Columns
    of other periods are ignored.  The unpivot is a generator over a literal
    array, so it stays inside one stage.
    """
    missing = [f"{p}_{y}" for p in metrics for y in periods if f"{p}_{y}" not in df.columns]
    if missing:
        raise ValueError(f"no column for requested periods: {', '.join(missing)}")
    rows = F.array(*[
        F.struct(F.lit(int(y)).alias(period),
                 *[F.col(f"{prefix}_{y}").alias(name) for prefix, name in metrics.items()])
        for y in periods])
    return df.select(*keys, F.inline(rows))
