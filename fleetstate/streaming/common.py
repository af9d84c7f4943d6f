"""Shared pieces of the streaming jobs: file stream sources and batch-keyed outputs.

Every micro-batch writes its outputs under ``<root>/<kind>/batch=<id>``, overwriting that folder.
Structured Streaming re-runs an unfinished batch with the same id and the same rows after a
restart from its checkpoint, so a replayed batch replaces its own earlier attempt instead of
adding to it: outputs are exactly once. State carried between batches is read back from the
previous batch's folders, so nothing but files connects batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_glob(base: str, name: str) -> str:
    """A stream source path matching exactly the stored table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in as many batches as the source makes, then stop.

    State such as the numbers of all commands seen is kept in RocksDB, on the executors' disks, and
    saved to the checkpoint as changes; the default store would hold all of it in memory.
    """
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in ROCKSDB}
    for name, value in ROCKSDB.items():
        conf.set(name, value)
    try:
        q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


class BatchStore:
    """Outputs of a streaming job, one folder per kind and batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, batch_id: int | None = None) -> str:
        if batch_id is None:
            return f"{self.root}/{kind}"
        return f"{self.root}/{kind}/batch={batch_id}"

    def write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(kind, batch_id))

    def read_batch(self, kind: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What a batch wrote; fails if it is gone, as later batches build on it."""
        return self.spark.read.schema(schema).parquet(self.path(kind, batch_id))

    def read_all(self, kind: str, schema: T.StructType) -> DataFrame:
        """What all batches wrote; no rows before the first."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(kind))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def mark_done(self, batch_id: int) -> None:
        """Record that ``batch_id`` wrote all its outputs (the handler's last step)."""
        done = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        self.write("progress", batch_id, done)

    def last_batch(self) -> int | None:
        """The greatest batch id whose outputs are complete, or None before the first."""
        done = self.read_all("progress", T.StructType([T.StructField("batch_id", T.LongType())]))
        top = done.agg({"batch_id": "max"}).first()[0]
        return None if top is None else int(top)
