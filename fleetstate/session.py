"""Where jobs keep intermediate tables: the shared folder named by ``spark.checkpoint.dir``.

Jobs that persist state between runs (restartable registries, stream outputs) write under that
folder, which on a cluster must be reachable by every executor (HDFS, S3, ...). A local session
without the setting gets a fresh temporary folder, which is safe only because driver and
executors share one machine there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="fleetstate-")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared folder unless the context already has a folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/fleetstate/checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared folder."""
    return f"{shared_dir(spark)}/fleetstate/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
