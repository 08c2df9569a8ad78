"""Session settings the warehouse jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects.  Adaptive execution re-plans joins from measured
# shuffle sizes (broadcasting only a side that proves small at run time) and
# splits skewed partitions, which matters because one customer account and the
# unmatched-line key (-1) hold a large share of all sales lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


# Sizes that keep the rows of one task, and so its memory, the same however large the input is.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_A_PARTITION = 2_000_000
MOST_PARTITIONS = 10_000


def fit_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Have shuffles begin with as many partitions as ``input_bytes`` of Parquet or CSV need, and bound what a task reads.

    With a fixed number of partitions, each of them grows with the input.
    Adaptive execution joins partitions that prove small but cannot divide
    those of an aggregation, so it has to start from enough of them. Sizes
    that the session sets itself stay, and so does a larger number of
    partitions.
    """
    given = spark.conf.getAll
    for key, value in TASK_SIZES.items():
        if key not in given:
            spark.conf.set(key, value)
    needed = min(MOST_PARTITIONS, input_bytes // BYTES_A_PARTITION)
    if needed > int(given.get(INITIAL_PARTITIONS) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, needed)


def build_session(master: str | None = None, app_name: str = "goldvein", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the warehouse layers: the session's SQL warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream progress.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    ``_checkpoints`` folder inside the warehouse, which is shared storage too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's directory, else use :func:`checkpoint_root`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = checkpoint_root(spark) + "/rdd"
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return a DataFrame reading it.

    Used before iterative algorithms so that each iteration reads the stored
    rows instead of recomputing the whole plan; unlike a cache, the stored
    rows survive the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
