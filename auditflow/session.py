"""Session helpers: sensible defaults for the audit jobs and a shared work location.

Jobs never invent storage locations on a cluster. Intermediate tables and streaming checkpoints go under
the folder named by ``spark.checkpoint.dir``; only when that setting is absent (a laptop or a test run)
is a private temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every audit job relies on: UTC session time (all audit text is RFC 3339 UTC or offset), and
#: adaptive execution so shuffles coalesce, skewed joins split and small sides broadcast at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (position deduplication, the allowlist fold) lives in RocksDB, off the JVM heap,
    # so it can grow past executor memory and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", app_name: str = "auditflow", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; used by the command line and the tests.
    With ``master=None`` the master comes from ``spark-submit`` or the environment."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Snapshot files in the checkpoint folder are removed by Spark once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    })
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job defaults to an existing session (runtime-settable SQL options only)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; if the session has none, a fresh private folder is created and
    registered for a local master, and any other master is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="auditflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def snapshot(df):
    """``df`` computed once and written to the shared checkpoint folder (``DataFrame.checkpoint``), so
    that several branches of a plan read it instead of recomputing it, a static side stays fixed while
    a stream runs, and the loss of an executor does not lose it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet to the shared checkpoint folder, and read from there.

    For tables that several steps read and that are too large for an uncompressed :func:`snapshot`.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
