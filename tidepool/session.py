"""Session helpers: a shared folder for checkpoints and job outputs.

Lineage is cut with reliable ``checkpoint()`` or with tables written under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage so a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidepool", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    * UTC session time (the jobs compute days and windows zone-free anyway);
    * adaptive execution: shuffle partitions coalesced towards 256 MB, skewed
      join partitions split, joins switched to broadcast from runtime sizes;
    * 256 MB input splits, so a task reads a few row groups of a large table;
    * RocksDB state for streams, whose de-duplication state can outgrow memory;
    * checkpoint files removed by Spark once nothing refers to them;
    * Arrow batches of 2 000 rows for the XML item parser, whose lines can be
      tens of kilobytes long.

    ``shuffle_partitions`` sets the initial shuffle width (AQE coalesces it);
    size it so one partition of the largest shuffle fits an executor's memory."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024 * 1024))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the session already has (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). Only a local-mode session without one gets
    a fresh folder of its own; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage before running tidepool jobs"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared folder and read it back.

    This cuts the lineage like a checkpoint, and later readers still prune
    columns, push filters down and know the table's size."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once with ``checkpoint()``: for the small tables of iterated
    algorithms, whose files Spark removes once nothing refers to them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
