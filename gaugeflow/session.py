"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
DROP_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(8 << 20)


def ship_by_value(module_name: str) -> None:
    """Pickle the classes and functions of a module by value, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def local_session(
    app: str = "gaugeflow", cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session set up the way the library expects (UTC, adaptive execution, no UI).

    The package's folder is put on ``PYTHONPATH`` so local Python workers can import it.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_KEY, checkpoint_dir or tempfile.mkdtemp(prefix="gaugeflow-"))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    invisible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="gaugeflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.removeprefix("file:")


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the shared checkpoint folder."""
    root = shared_folder(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path


def new_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which all executors share; nothing is created yet."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or shared_folder(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once below the shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on any one executor.  Nothing needs the shuffles behind it any
    more, so Spark removes their files at once.

    Python workers get their rows in batches of 8 MB unless the session sets a size, because an executor holds a
    batch of each of its tasks twice: in its own memory and in the worker's.
    """
    spark = df.sparkSession
    path = new_path(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLES_KEY, "false")
    batch_bytes = spark.conf.get(BATCH_BYTES_KEY, None)
    spark.conf.set(DROP_SHUFFLES_KEY, "true")
    spark.conf.set(BATCH_BYTES_KEY, batch_bytes or BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES_KEY, before)
        if batch_bytes is None:
            spark.conf.unset(BATCH_BYTES_KEY)
    return spark.read.schema(df.schema).parquet(path)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder of any file system that Spark reads; empty where there is no folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(path)] if system.exists(path) else []
