"""Commands per hour and type, kept current from both command streams.

Each stream drops replays with a streaming ``dropDuplicates`` on ``seq`` and keeps valid
commands; the union is counted per (hour, source, op). No watermark is set, so a late row still
counts in its own hour: the per-hour counts are small and stay in the aggregation state, and
every batch writes the complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.sources.ingest import topology_command_failure, worker_command_failure
from fleetstate.sources.schemas import TOPOLOGY_COMMANDS, WORKER_COMMANDS
from fleetstate.streaming.common import BatchStore, read_stream, run_until_done

COUNTS = "window_start timestamp, source string, op string, commands long"


def _valid(stream: DataFrame, failure, source: str) -> DataFrame:
    d = stream.dropDuplicates(["seq"])
    return (d.withColumn("_reason", failure(d)).filter(F.col("_reason").isNull())
            .select("ts", F.lit(source).alias("source"), "op"))


def command_count_stream(spark: SparkSession, worker_source: str, topology_source: str,
                         out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store = BatchStore(spark, out)
    w = _valid(read_stream(spark, worker_source, WORKER_COMMANDS, max_files_per_trigger),
               worker_command_failure, "worker")
    t = _valid(read_stream(spark, topology_source, TOPOLOGY_COMMANDS, max_files_per_trigger),
               topology_command_failure, "topology")
    counts = (w.unionByName(t)
              .groupBy(F.window("ts", "1 hour").start.alias("window_start"), "source", "op")
              .agg(F.count(F.lit(1)).alias("commands")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("counts", batch_id, batch)
        store.mark_done(batch_id)

    run_until_done(counts, handle, f"{out}/_checkpoint", output_mode="complete")
    last = store.last_batch()
    if last is None:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(store.path("counts", last))
