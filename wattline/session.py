"""Session settings and shared work folders.

Everything the library computes is zone-free (``timestamp_ntz`` and wall-clock
arithmetic), but a session time zone of UTC keeps printed values and any
zoned conversions honest, so builders use it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wattline") -> SparkSession:
    """A session with the settings the library is tuned for (tests, local runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach, so it is read
    from the session.  Only when nothing is configured in a local session does
    the library pick a fresh local folder of its own; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        # A folder set earlier in this session holds per-context subfolders; use its parent.
        if not current and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = current.rsplit("/", 1)[0] if current else tempfile.mkdtemp(prefix="wattline-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    path = f"{root}/wattline/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return it read back.

    Later steps then read a file that every executor reaches: a lost executor costs its
    running tasks only, and costly steps before this point never run twice.  Unlike a
    checkpoint, the file is compressed and a later step reads only the columns it needs.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; wall-clock times in the data are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
