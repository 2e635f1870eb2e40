"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution, and
# no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (totals per key, seen seqs) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Rows that Spark hands to a Python worker at once. Whole texts are long: 10,000, its default, take tens of
# megabytes, several times over in the JVM and the worker.
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1_000


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory) and
    makes sure the context checkpoints there. A local session without either
    gets a fresh folder. On a cluster that is an error, as executors would each
    write to their own disk.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    folder = context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        context.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, inside the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``TEXT_ROWS`` rows at once to Python workers. A lower setting stays."""
    if not 0 < int(spark.conf.get(ROWS_SETTING)) <= TEXT_ROWS:
        spark.conf.set(ROWS_SETTING, str(TEXT_ROWS))


def materialize(frame):
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Cuts the lineage where several branches of one job read the same costly
    input (a decode and a de-duplication), so it is computed once; the files
    survive the loss of an executor.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)
