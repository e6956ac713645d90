"""Spark session settings and shared working folders.

Large intermediate results are cut from their lineage by checkpointing into
the cluster's shared ``spark.checkpoint.dir``; outputs of a run go under a
folder given by the caller or, failing that, under that same shared folder.
A session without a checkpoint folder gets one only in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs rely on: UTC timestamps, adaptive execution (partition
# coalescing and skew-join splitting at run time), per-key streaming state kept
# in RocksDB rather than on the JVM heap, and checkpoint files removed once no
# DataFrame refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


# Folders written by ``materialize``, for ``discard``.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cellarsync") -> SparkSession:
    """A local session with the recommended settings (tests and single-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellarsync-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under ``cellarsync.output.dir`` or the checkpoint folder."""
    base = spark.conf.get("cellarsync.output.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    path = f"{base}/cellarsync-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Cuts the lineage: later uses read files that survive a lost executor, Spark knows
    their size when it plans joins, and the rows no longer carry a partitioning that
    would keep adaptive execution from splitting a skewed join.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        if path := _folders.pop(table, None):
            sc = table.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path).getParent()
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that are no longer used, which waits for the JVM's garbage collection."""
    spark.sparkContext._jvm.System.gc()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per session).

    Operators that run Python on executors (pandas UDFs, ``mapInArrow``) call
    this; it zips the installed package and distributes it with ``addPyFile``.
    """
    if spark.conf.get("cellarsync.package.shipped", "false") == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cellarsync-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "cellarsync"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("cellarsync.package.shipped", "true")
