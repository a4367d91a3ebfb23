"""Session-level settings the library reads: where to put work files.

Jobs that write a store, a sample or a model bundle without being given a
location put it under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can reach it and it survives
the loss of any one of them.  The library never picks a machine-local folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises a clear error when the session has none: work files must live on
    storage that all executors share.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write stores, samples or models"
        )
    return path.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one output."""
    return f"{shared_dir(spark)}/reviewrec/{name}-{uuid.uuid4().hex}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``; none if it doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, on any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


# Target bytes per task for scans and shuffles on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


MAX_SHUFFLE_PARTITIONS = 65_536


def cluster_settings(shuffle_bytes: int | None = None) -> dict[str, str]:
    """Session settings suited to these jobs on a large cluster.

    ``shuffle_bytes`` is the expected size of the largest shuffle (the jobs
    shuffle narrow projections: ids, ratings and draws, not review text).
    Adaptive execution re-plans joins at run time, splits skewed shuffle
    partitions and merges small ones; the initial shuffle partition count
    gives about 256 MB per partition before adaptive merging (between 200 and
    65,536); scans read about 256 MB per task; streaming state lives in
    RocksDB so de-duplication state can exceed executor memory; Kryo
    serialises MLlib's ALS blocks; checkpoints are deleted once nothing refers
    to them, so that a service that runs for months doesn't pile them up.  Apply with
    ``SparkSession.builder.config(map=cluster_settings(...))``.
    """
    wanted = math.ceil(shuffle_bytes / PARTITION_BYTES) if shuffle_bytes else 200
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    }
