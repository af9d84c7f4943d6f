"""Continuous ingestion of raw worker command files.

Replays may arrive in a later batch than their original, so duplicates are dropped across batches
with a streaming ``dropDuplicates`` on ``seq`` (its state lives in the checkpoint). Each batch then
splits its new commands into clean rows and a quarantine with the reason, written once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstate.sources.ingest import split_valid, worker_command_failure
from fleetstate.sources.schemas import WORKER_COMMANDS
from fleetstate.streaming.common import BatchStore, read_stream, run_until_done

QUARANTINE = T.StructType([*WORKER_COMMANDS.fields, T.StructField("reason", T.StringType())])


def ingest_worker_command_stream(spark: SparkSession, source: str, out: str,
                                 max_files_per_trigger: int | None = None) -> BatchStore:
    """Run the ingestion over everything ``source`` holds now; outputs go under ``out``."""
    store = BatchStore(spark, out)
    stream = read_stream(spark, source, WORKER_COMMANDS, max_files_per_trigger)
    deduped = stream.dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = split_valid(batch, worker_command_failure(batch))
        store.write("clean", batch_id, clean)
        store.write("quarantine", batch_id, quarantine)
        store.mark_done(batch_id)

    run_until_done(deduped, handle, f"{out}/_checkpoint")
    return store


def clean_commands(store: BatchStore) -> DataFrame:
    return store.read_all("clean", WORKER_COMMANDS).drop("batch")


def quarantined_commands(store: BatchStore) -> DataFrame:
    return store.read_all("quarantine", QUARANTINE).drop("batch")
