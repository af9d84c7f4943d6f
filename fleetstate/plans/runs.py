"""Jobs that write their results: new registry tables, outcomes, appended history and queues.

Every output goes to a new folder under ``out``; inputs are never overwritten (overwriting a
Parquet folder that is being read destroys it). History and messages are appended to existing
tables when ``history_table`` or ``queue_table`` name them.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstate.constants import WORKER_DEAD
from fleetstate.operators import liveness, messages
from fleetstate.plans.registry import NOW, topology_fold, worker_fold
from fleetstate.sources import ingest
from fleetstate.sources.schemas import MESSAGE_QUEUE, TOPOLOGY_AUDIT, WORKER_AUDIT
from fleetstate.sources.tables import read_table


def _append(df: DataFrame, table: str | None, schema: T.StructType) -> None:
    """Append to a stored table in the types that it is declared with."""
    if table:
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("append") \
            .parquet(table)


def apply_worker_log(spark: SparkSession, base: str, out: str, history_table: str | None = None,
                     ops: tuple[str, ...] | None = None) -> DataFrame:
    """Replay the worker log, or only its commands ``ops``: write registry, outcomes and history
    under ``out``.

    The per-command rows are persisted once and projected three ways.
    """
    fold = worker_fold(spark, base, ops)
    applied = fold.applied.persist(StorageLevel.MEMORY_AND_DISK)
    fold.applied = applied
    fold.state().write.parquet(f"{out}/registry")
    fold.outcomes().write.parquet(f"{out}/outcomes")
    history = fold.history()
    history.write.parquet(f"{out}/history")
    _append(history, history_table, WORKER_AUDIT)
    applied.unpersist()
    return spark.read.parquet(f"{out}/registry")


def apply_topology_log(spark: SparkSession, base: str, out: str,
                       history_table: str | None = None,
                       queue_table: str | None = None,
                       ops: tuple[str, ...] | None = None) -> DataFrame:
    """Replay the topology log, or only its commands ``ops``: write registry, outcomes, history and
    stop messages."""
    fold = topology_fold(spark, base, ops)
    applied = fold.applied.persist(StorageLevel.MEMORY_AND_DISK)
    fold.applied = applied
    fold.state().write.parquet(f"{out}/registry")
    fold.outcomes().write.parquet(f"{out}/outcomes")
    history = fold.history()
    history.write.parquet(f"{out}/history")
    _append(history, history_table, TOPOLOGY_AUDIT)
    msgs = fold.messages()
    msgs.write.parquet(f"{out}/messages")
    _append(msgs, queue_table, MESSAGE_QUEUE)
    applied.unpersist()
    return spark.read.parquet(f"{out}/registry")


def mark_silent_workers(spark: SparkSession, base: str, out: str,
                        now: dt.datetime = NOW, timeout_s: int = 30) -> DataFrame:
    """Build the registry from the log, write it, and write it again with silent workers
    marked 'dead'. Returns the silent workers."""
    registry = apply_worker_log(spark, base, f"{out}/replayed")
    hit = liveness.silent(registry, now, timeout_s)
    registry.withColumn("status", F.when(hit, F.lit(WORKER_DEAD)).otherwise(F.col("status"))) \
        .write.parquet(f"{out}/registry")
    return registry.filter(hit)


def refresh(spark: SparkSession, base: str, out: str, now: dt.datetime) -> None:
    """Run the liveness rules and write both refreshed registries."""
    w = read_table(spark, base, "worker_snapshot")
    t = read_table(spark, base, "topology_snapshot")
    w2, t2 = liveness.refresh_statuses(w, t, now)
    w2.write.parquet(f"{out}/workers")
    t2.write.parquet(f"{out}/topologies")


def drain_all(spark: SparkSession, base: str, out: str, now: dt.datetime) -> DataFrame:
    """Every registered worker polls at ``now``: write delivered messages, the remaining queue
    and the worker registry with last_ping set to ``now`` for the polling workers."""
    q = read_table(spark, base, "message_queue")
    w = read_table(spark, base, "worker_snapshot")
    received, remaining = messages.drain(q, w, now)
    received.write.parquet(f"{out}/received")
    remaining.write.parquet(f"{out}/queue")
    w.withColumn("last_ping", F.lit(now).cast("timestamp")).write.parquet(f"{out}/workers")
    return spark.read.parquet(f"{out}/received")


def ingest_commands(spark: SparkSession, base: str, out: str) -> None:
    """Write the clean worker and topology command tables and their quarantines."""
    for name, fn in (("worker_commands", ingest.ingest_worker_commands),
                     ("topology_commands", ingest.ingest_topology_commands)):
        clean, quarantine = fn(read_table(spark, base, name))
        ingest.write_ingested(clean, quarantine, f"{out}/{name}")
