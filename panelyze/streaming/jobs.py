"""Structured Streaming jobs over delivery folders.

Deliveries land as Parquet files in a folder; each job reads that folder as
a file stream (oldest files first), so files that arrive later are picked up
by the next run.  Every job:

* keeps its progress in a checkpoint folder below ``state``: a restart after a
  stop resumes at the first uncommitted micro-batch and never reads a file twice;
* writes each micro-batch's output to a folder named by the micro-batch id
  with overwrite semantics, so a micro-batch replayed after a failure replaces
  its own earlier output instead of adding to it;
* never drops late rows (no watermark): corrections can arrive years late.

``run`` processes everything available and returns; the read functions give
the current result from the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.operators import observations as obs_ops, panel as panel_ops, validation
from panelyze.operators.rates import with_rate
from panelyze.session import materialize, shuffle_partitions
from panelyze.sources.tables import OBSERVATIONS, PANEL, PANEL_UPLOADS


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType,
                    files_per_trigger: int = 1) -> DataFrame:
    """The delivery folder as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def run(stream: DataFrame, state: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process every available delivery with ``handle(micro_batch, batch_id)``."""
    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{state}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that micro-batches write; empty while there has been none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


_ROWS_PER_TASK = 1_000_000


def _gathered(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` brought together by ``keys``, in more partitions the more ``rows`` there are.

    With a fixed number of partitions, each task would sort a share that grows with the table.
    """
    few = min(shuffle_partitions(df.sparkSession), -(-20 * rows // _ROWS_PER_TASK))
    return df.repartition(max(1, few, -(-rows // _ROWS_PER_TASK)), *keys)


def _epoch_path(state: str, table: str, epoch: int) -> str:
    return f"{state}/{table}/epoch={epoch}"


# --- delivery monitor -----------------------------------------------------------

def stream_batch_summary(spark: SparkSession, landing: str, state: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Per micro-batch, add (batch_id, place_id) partial counts to the stored
    partials; return the per-batch summary of everything read so far."""
    def handle(df: DataFrame, epoch: int) -> None:
        obs_ops.batch_place_partials(df).write.mode("overwrite").parquet(
            _epoch_path(state, "partials", epoch))

    run(delivery_stream(spark, landing, OBSERVATIONS, files_per_trigger), state, handle)
    partials = _stored(spark, f"{state}/partials",
                       obs_ops.batch_place_partials(spark.createDataFrame([], OBSERVATIONS)).schema)
    return obs_ops.summarise_batches(partials, pairs_unique=False)


# --- latest value of every series point -------------------------------------------

def stream_latest_values(spark: SparkSession, landing: str, state: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Keep the current value of every (place, variable, year).

    Each micro-batch stores what it brought: per point and value, the last
    arrival and the number of rows, so no stored row grows with a point's
    revisions.  After each run these rows are merged by key with the last
    snapshot into a new one, tagged with the last micro-batch id.  A read merges
    the newest snapshot with the micro-batches after it, if a run was stopped.
    """
    def handle(df: DataFrame, epoch: int) -> None:
        (_gathered(obs_ops.usable_annual_rows(df).select(*_VALUE_KEY, "ingested_at", "batch_id"), df.count(), *_VALUE_KEY)
         .groupBy(*_VALUE_KEY)
         .agg(F.max(F.struct("ingested_at", "batch_id")).alias("last"), F.count(F.lit(1)).alias("n_rows"))
         .write.mode("overwrite").parquet(_epoch_path(state, "values", epoch)))

    run(delivery_stream(spark, landing, OBSERVATIONS, files_per_trigger), state, handle)
    last = _stored(spark, f"{state}/values", "epoch int").agg(F.max("epoch")).first()[0]
    if last is not None and last != _last_snapshot(spark, state):
        _current_values(spark, state).write.mode("overwrite").parquet(f"{state}/snapshots/upto={last}")
    return read_latest_values(spark, state)


_VALUE_KEY = (*obs_ops.POINT_KEY, "value")
_VALUE_STATE = ("place_id string, variable string, period int, value double, "
                "last struct<ingested_at: timestamp, batch_id: bigint>, n_rows bigint")


def _last_snapshot(spark: SparkSession, state: str) -> int | None:
    return _stored(spark, f"{state}/snapshots", "upto int").agg(F.max("upto")).first()[0]


def _current_values(spark: SparkSession, state: str) -> DataFrame:
    """Every value that a point has had: the newest snapshot merged with the micro-batches after it.

    All values of a point are in one partition.
    """
    parts = _stored(spark, f"{state}/values", f"{_VALUE_STATE}, epoch int")
    snapshot = _last_snapshot(spark, state)
    if snapshot is not None:
        base = spark.read.parquet(f"{state}/snapshots/upto={snapshot}")
        parts = base.unionByName(parts.where(F.col("epoch") > snapshot).drop("epoch"))
    return (_gathered(parts, parts.count(), *obs_ops.POINT_KEY).groupBy(*_VALUE_KEY)
            .agg(F.max("last").alias("last"), F.sum("n_rows").alias("n_rows")))


def read_latest_values(spark: SparkSession, state: str) -> DataFrame:
    """The stored point table: per point the value that arrived last, with its number of rows and values."""
    best = F.max(F.struct("last.ingested_at", "last.batch_id", "value")).alias("best")
    return (_current_values(spark, state).groupBy(*obs_ops.POINT_KEY)
            .agg(best, F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
            .select(*obs_ops.POINT_KEY, "best.value", "best.ingested_at", "n_rows", "n_values"))


# --- continuous validation -------------------------------------------------------------

def stream_validate_observations(spark: SparkSession, landing: str, places: DataFrame, state: str,
                                 files_per_trigger: int = 1) -> DataFrame:
    """Check each delivery against the place table (read whole) and append
    failing rows with their reason to a quarantine table and passing rows to a
    clean table.  Returns the quarantine table."""
    checked = validation.check_observations(
        delivery_stream(spark, landing, OBSERVATIONS, files_per_trigger), places)

    def handle(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        try:
            validation.quarantined(df).write.mode("overwrite").parquet(_epoch_path(state, "quarantine", epoch))
            validation.passing(df).write.mode("overwrite").parquet(_epoch_path(state, "clean", epoch))
        finally:
            df.unpersist()

    run(checked, state, handle)
    return _stored(spark, f"{state}/quarantine", "place_id string, variable string, obs_date string, value double, "
                   "batch_id bigint, ingested_at timestamp, reason string, epoch int").drop("epoch")


# --- labels that follow the yearly average ----------------------------------------------

_LABEL_COLUMNS = ("source_file", "row_index", "entity", "year", "population", "incidents",
                  "rate", "baseline", "label")
_RATED = "source_file string, row_index bigint, entity string, population bigint, incidents bigint, rate bigint"
_FOLDERS = "epoch int, year int, band int"


def _band(rate: Column) -> Column:
    """Bands of rates that grow by about 40 % each; negative rates share one."""
    return F.when(rate < 0, -1).otherwise(F.floor(2 * F.log2(rate + 1.0))).cast("int")


def _baselines(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """Each year's rounded average rate, after micro-batch ``upto`` or after all."""
    sums = _stored(spark, f"{state}/year_sums", "year int, rate_sum bigint, rate_n bigint, epoch int")
    if upto is not None:
        sums = sums.where(F.col("epoch") <= upto)
    return (sums.groupBy("year").agg(F.sum("rate_sum").alias("s"), F.sum("rate_n").alias("n"))
            .select("year", F.when(F.col("n") > 0, F.round(F.col("s") / F.col("n"))).alias("baseline")))


def stream_label_panel(spark: SparkSession, landing: str, state: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Label uploaded rows as files arrive, and revise labels when a year's average moves.

    Per-year sums and counts of rates are kept as one small partial per
    micro-batch.  Labels are stored in folders by micro-batch, year and band of
    rates.  When a year's baseline moves, only rows with a rate between the old
    and the new one change their label, so only the bands between these two are
    written again.  A baseline that rounds to the same number rewrites nothing.
    """
    def handle(df: DataFrame, epoch: int) -> None:
        rated = with_rate(df, "incidents", "population").withColumn("rate", F.col("rate").cast("bigint"))
        (rated.select("source_file", "row_index", "entity", "population", "incidents", "rate", "year",
                      _band(F.col("rate")).alias("band"))
         .hint("rebalance", F.col("year"), F.col("band"))
         .write.mode("overwrite").partitionBy("year", "band").parquet(_epoch_path(state, "rows", epoch)))
        rows = spark.read.schema(f"{_RATED}, {_FOLDERS}").parquet(f"{state}/rows")
        (rows.where(F.col("epoch") == epoch).groupBy("year")
         .agg(F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_n"))
         .write.mode("overwrite").parquet(_epoch_path(state, "year_sums", epoch)))

        current = _baselines(spark, state, epoch)
        before = _baselines(spark, state, epoch - 1).withColumnRenamed("baseline", "old")
        low, high = F.least("baseline", "old"), F.greatest("baseline", "old")
        # At most one row per year.
        moved = (current.join(before, "year").where("baseline <> old")
                 .select("year", _band(low).alias("low"), _band(high).alias("high")).collect())
        stale = F.lit(False)
        for r in moved:
            stale = stale | ((F.col("year") == r["year"]) & F.col("band").between(r["low"], r["high"]))
        (rows.where((F.col("epoch") == epoch) | ((F.col("epoch") < epoch) & stale))
         .join(F.broadcast(current), "year", "left")
         .withColumn("label", F.when(F.col("rate") > F.col("baseline"), 1.0).otherwise(0.0)).drop("baseline")
         .hint("rebalance", F.col("epoch"), F.col("year"), F.col("band"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", "year", "band").parquet(f"{state}/labels"))

    run(delivery_stream(spark, landing, PANEL_UPLOADS, files_per_trigger), state, handle)
    try:
        labels = spark.read.schema(f"{_RATED}, label double, {_FOLDERS}").parquet(f"{state}/labels")
    except AnalysisException:  # nothing has been delivered yet
        labels = spark.createDataFrame([], f"{_RATED}, label double, {_FOLDERS}")
    return labels.join(F.broadcast(_baselines(spark, state)), "year", "left").select(*_LABEL_COLUMNS)


# --- a stored county panel kept current --------------------------------------------------

_PANEL_KEY = ["place_id", "period"]
_BUCKETS = 64


def upsert_panel(spark: SparkSession, landing: str, places: DataFrame, codes: DataFrame,
                 selected: DataFrame, state: str, files_per_trigger: int = 1, compact_every: int = 20) -> DataFrame:
    """Keep a stored panel of the ``selected`` places current as deliveries arrive.

    Each micro-batch stores the points it brought, each with the row that
    arrived last; a point's value is that of its last row in any micro-batch.
    Only the places of these points are judged again and have their panel rows
    written:

    * Values are only ever added, so a complete place stays complete while the
      years seen for all places stay the same.
    * When a delivery brings a new year, every complete place that it does not
      touch lacks that year.  All rows written before are then void, which one
      stored number tells (``since``, the last micro-batch with a new year).

    Every ``compact_every`` micro-batches, the points and the panel are written
    as snapshots.  The points' snapshot is partitioned by a hash of the place,
    so a micro-batch reads only the partitions of its places, and what was
    stored after the snapshot.

    Everything is stored under the micro-batch id, which also records which
    deliveries were applied: replaying a micro-batch rewrites the same rows, and
    applying a delivery twice changes nothing.
    """
    variables = dict(obs_ops.PANEL_VARIABLES)
    names = list(variables)

    def handle(df: DataFrame, epoch: int) -> None:
        best = F.struct("ingested_at", "batch_id", "value").alias("best")
        points = (_gathered(obs_ops.usable_annual_rows(df, names).select(*obs_ops.POINT_KEY, best), df.count(), *obs_ops.POINT_KEY)
                  .groupBy(*obs_ops.POINT_KEY).agg(F.max("best").alias("best")))
        # Places are selected after rows were combined to points, so a much-observed place is no burden.
        (points.join(selected.select("place_id"), "place_id", "left_semi")
         .write.mode("overwrite").parquet(_epoch_path(state, "points", epoch)))
        changed = spark.read.schema(_POINT).parquet(_epoch_path(state, "points", epoch))
        _note_periods(spark, state, epoch, panel_ops.expected_periods(changed, names))
        expected = spark.read.parquet(_epoch_path(state, "expected", epoch)).drop("since")

        touched = changed.select("place_id", _bucket()).distinct()
        resolved = materialize(_read_points(spark, state, epoch, touched).select(
            *obs_ops.POINT_KEY, F.col("best.value").alias("value")), "stream_resolved_points")
        kept = panel_ops.complete_places(resolved, names, expected=expected)
        new = panel_ops.pivot_variables(
            resolved.where(F.col("period").isin(*panel_ops.DEFAULT_PERIODS)).join(kept, "place_id", "left_semi"),
            variables)
        (panel_ops.attach_codes(panel_ops.attach_names(new, places), codes).select(*PANEL.fieldNames())
         .write.mode("overwrite").parquet(_epoch_path(state, "panel", epoch)))
        if (epoch + 1) % compact_every == 0:
            (_read_points(spark, state, epoch).withColumn("bucket", _bucket()).repartition("bucket")
             .sortWithinPartitions("place_id").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{state}/point_snapshots/upto={epoch}"))
            _read_panel(spark, state, before=epoch).write.mode("overwrite").parquet(f"{state}/panel_snapshots/upto={epoch}")

    run(delivery_stream(spark, landing, OBSERVATIONS, files_per_trigger), state, handle)
    return _read_panel(spark, state)


_POINT = ("place_id string, variable string, period int, "
          "best struct<ingested_at: timestamp, batch_id: bigint, value: double>")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("place_id"), F.lit(_BUCKETS)).cast("int").alias("bucket")


def _newest(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The number of the newest snapshot below ``path``, or -1."""
    found = _stored(spark, path, "upto int")
    if before is not None:
        found = found.where(F.col("upto") < before)
    newest = found.agg(F.max("upto")).first()[0]
    return -1 if newest is None else newest


def _read_points(spark: SparkSession, state: str, epoch: int, touched: DataFrame | None = None) -> DataFrame:
    """The last row of every point after micro-batch ``epoch``, of all places or only of those in ``touched``."""
    snapshot = _newest(spark, f"{state}/point_snapshots", before=epoch)
    later = spark.read.schema(f"{_POINT}, epoch int").parquet(f"{state}/points").where(
        (F.col("epoch") > snapshot) & (F.col("epoch") <= epoch)).drop("epoch")
    rows = later.count()
    if touched is not None:
        later = later.join(touched, "place_id", "left_semi")
    if snapshot >= 0:
        base = spark.read.schema(f"{_POINT}, bucket int").parquet(f"{state}/point_snapshots/upto={snapshot}")
        rows += base.count()
        if touched is not None:
            # At most one number per bucket; it prunes the folders that are read.
            buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
            base = base.where(F.col("bucket").isin(buckets)).join(touched.select("place_id"), "place_id", "left_semi")
        later = later.unionByName(base.drop("bucket"))
    return _gathered(later, rows, *obs_ops.POINT_KEY).groupBy(*obs_ops.POINT_KEY).agg(F.max("best").alias("best"))


def _note_periods(spark: SparkSession, state: str, epoch: int, seen: DataFrame) -> None:
    """Store the years seen so far per variable, and the last micro-batch that brought a new one.

    These tables have one row per variable.
    """
    stored = _stored(spark, f"{state}/expected", "variable string, periods array<int>, since int, epoch int")
    earlier = {r["variable"]: r for r in stored.where(F.col("epoch") == _last_before(stored, epoch)).collect()}
    rows, since = [], max((r["since"] for r in earlier.values()), default=0)
    for r in seen.collect():
        before = set(earlier[r["variable"]]["periods"]) if earlier else set()
        if not set(r["periods"]) <= before:
            since = epoch
        rows.append((r["variable"], sorted(before | set(r["periods"]))))
    (spark.createDataFrame([(*r, since) for r in rows], "variable string, periods array<int>, since int")
     .coalesce(1).write.mode("overwrite").parquet(_epoch_path(state, "expected", epoch)))


def _last_before(stored: DataFrame, epoch: int) -> int:
    last = stored.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
    return -1 if last is None else last


def _read_panel(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The stored panel: the newest version of every row written since the last new year.

    ``before`` limits the choice of snapshots, so that one can be written anew.
    """
    expected = _stored(spark, f"{state}/expected", "since int, epoch int")
    since = expected.agg(F.max("since")).first()[0]
    if since is None:
        return spark.createDataFrame([], PANEL)
    epoch = T.StructField("epoch", T.IntegerType())
    rows = spark.read.schema(T.StructType([*PANEL.fields, epoch])).parquet(f"{state}/panel")
    snapshot = _newest(spark, f"{state}/panel_snapshots", before)
    if snapshot >= since:
        base = spark.read.schema(PANEL).parquet(f"{state}/panel_snapshots/upto={snapshot}").withColumn("epoch", F.lit(snapshot))
        rows = rows.where(F.col("epoch") > snapshot).unionByName(base)
    else:
        rows = rows.where(F.col("epoch") >= since)
    rest = [c for c in PANEL.fieldNames() if c not in _PANEL_KEY]
    return (rows.groupBy(*_PANEL_KEY).agg(F.max_by(F.struct(*rest), "epoch").alias("row"))
            .select(*_PANEL_KEY, "row.*").select(*PANEL.fieldNames()))
