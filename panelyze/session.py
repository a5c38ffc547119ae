"""Session helpers: building a session with sensible defaults and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the library relies on; each can be overridden by the caller's session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The state of a caller's own streaming queries can hold millions of keys
    # per partition; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "panelyze", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that must write (round trips, quarantine tables, stream state) place
    their output below this folder so that every executor can reach it, and
    ``DataFrame.checkpoint()`` writes there too.  The folder comes from the
    session (``spark.checkpoint.dir``).  Only a session with a local master
    (one machine, as in tests) gets a fresh temporary folder when none is set;
    on a cluster a missing setting is an error, since a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="panelyze-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/panelyze/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table when the session's JVM ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def materialize(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint folder and
    return the table read back.

    This cuts the lineage (a lost executor recomputes from the stored table,
    not from the raw inputs) and, unlike an eager ``checkpoint()`` of an
    uncached plan, computes the plan a single time.  The table lives as long
    as the session.  ``schema`` names other types with the same stored form.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    _delete_on_exit(spark, path)
    return spark.read.schema(schema or df.schema).parquet(path)
