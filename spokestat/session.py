"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "spokestat", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session clock is UTC so that any zone-aware function
    a user adds on top behaves like the zone-free expressions used here.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. On a local master with no
    such setting, a fresh temporary folder is created and registered as the
    checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    on_cluster = not re.match(r"local(\[|$)", spark.sparkContext.master)
    # PySpark's own default is a folder of each machine.
    if on_cluster and (not root or root.removeprefix("file:").rstrip("/") == "/tmp/checkpoints"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if root:
        return root.rstrip("/")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokestat-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def session(app_name: str = "spokestat") -> SparkSession:
    """The submitted cluster session when a master is configured
    (``spark-submit --master ...``), else a tuned local session."""
    from pyspark import SparkConf

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName(app_name).getOrCreate()
    return local_session(app_name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    This cuts the lineage like a checkpoint, but the plan runs exactly once and
    later readers get a columnar table with column pruning. Each call writes a
    new folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/spokestat/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, name: str, compression: str = "snappy") -> Iterator[DataFrame]:
    """``df`` as a table in the shared work folder for the length of a ``with`` block.

    For intermediate results that several jobs read before a final table is
    written. The folder is new and is deleted when the block ends, so nothing
    lazy may still refer to it then.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/spokestat/temporary/{name}-{uuid.uuid4().hex}")
    try:
        df.write.option("compression", compression).parquet(path.toString())
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def path_fingerprint(path: str) -> str:
    """Short stable name of an input location, so each input gets its own
    output and progress folders under the work folder."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
