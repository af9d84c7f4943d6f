"""Jobs that keep what they change.

Each writes its outputs under a new run folder in the shared folder and returns its main table as
read back from there; stored input tables are never overwritten. Queue jobs also write the queue
as it stands afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.constants import TOPOLOGY_RUNNING, WORKER_ALIVE, WORKER_DEAD
from fleetstate.functions.json import payload_fields
from fleetstate.functions.times import to_seconds
from fleetstate.operators import liveness, messages
from fleetstate.plans import fleet, registry, runs, tables
from fleetstate.plans.registry import NOW
from fleetstate.session import new_run_dir, written
from fleetstate.sources import archive, ingest
from fleetstate.sources.tables import read_table


def _kept(rows: DataFrame, table: str) -> DataFrame:
    return written(rows, f"{new_run_dir(rows.sparkSession, 'tables')}/{table}")


# Registries ------------------------------------------------------------------------------

def worker_state(spark: SparkSession, base: str) -> DataFrame:
    """Write registry, outcomes and history of the replayed worker log; the registry returns."""
    return runs.apply_worker_log(spark, base, new_run_dir(spark, "workers"))


def worker_history(spark: SparkSession, base: str) -> DataFrame:
    return _kept(registry.worker_history(spark, base), "worker_audit")


def topology_state(spark: SparkSession, base: str) -> DataFrame:
    """Write registry, outcomes, history and stop messages; the registry returns."""
    return runs.apply_topology_log(spark, base, new_run_dir(spark, "topologies"))


def topology_history(spark: SparkSession, base: str) -> DataFrame:
    return _kept(registry.topology_history(spark, base), "topology_audit")


def topology_stop_messages(spark: SparkSession, base: str) -> DataFrame:
    return _kept(registry.topology_stop_messages(spark, base), "message_queue")


def silent_workers(spark: SparkSession, base: str, now: dt.datetime = NOW,
                   timeout_s: int = 30) -> DataFrame:
    """Build and write the registry, mark silent workers 'dead' there, and list them."""
    silent = runs.mark_silent_workers(spark, base, new_run_dir(spark, "silent"), now, timeout_s)
    age = F.lit(int(now.timestamp())) - F.unix_seconds("last_ping")
    return silent.select("name", "status", "last_ping", age.alias("silent_seconds"))


def refresh_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Write both registries after the liveness rules; the topologies return."""
    out = new_run_dir(spark, "refreshed")
    runs.refresh(spark, base, out, fleet.SNAPSHOT_TIME)
    return spark.read.parquet(f"{out}/topologies").select("id", "uuid", "status", "worker")


def daily_worker_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _kept(registry.daily_worker_snapshots(spark, base), "daily_workers")


# One kind of command: its registry returns; outcomes, history and messages are written beside it.

def _worker_commands(spark: SparkSession, base: str, *ops: str) -> DataFrame:
    return runs.apply_worker_log(spark, base, new_run_dir(spark, "workers"), ops=ops)


def _topology_commands(spark: SparkSession, base: str, *ops: str) -> DataFrame:
    return runs.apply_topology_log(spark, base, new_run_dir(spark, "topologies"), ops=ops)


def register_workers(spark: SparkSession, base: str) -> DataFrame:
    """Registers alone, with a history row for each."""
    return _worker_commands(spark, base, "register")


def set_worker_status(spark: SparkSession, base: str) -> DataFrame:
    """Status and leadership changes alone, with a history row for each that applies."""
    return _worker_commands(spark, base, "set_status", "set_lstatus")


def delete_workers(spark: SparkSession, base: str) -> DataFrame:
    """Deletes alone, with an outcome for each: applied, not_unloaded or not_found."""
    return _worker_commands(spark, base, "delete")


def register_topologies(spark: SparkSession, base: str) -> DataFrame:
    """Registers alone, with a history row for each."""
    return _topology_commands(spark, base, "register")


def assign_topologies(spark: SparkSession, base: str) -> DataFrame:
    """Assignments alone, with a history row for each that applies."""
    return _topology_commands(spark, base, "assign")


def set_topology_status(spark: SparkSession, base: str) -> DataFrame:
    """Guarded status changes alone, with a history row for each on a known topology."""
    return _topology_commands(spark, base, "set_status")


def set_topology_pid(spark: SparkSession, base: str) -> DataFrame:
    """Process ids alone, with a history row for each on a known topology."""
    return _topology_commands(spark, base, "set_pid")


def toggle_topologies(spark: SparkSession, base: str) -> DataFrame:
    """Enabling and disabling alone, with a history row for each on a known topology."""
    return _topology_commands(spark, base, "enable", "disable")


def clear_topology_errors(spark: SparkSession, base: str) -> DataFrame:
    """Error resets alone, with a history row for each that applies and an outcome for all."""
    return _topology_commands(spark, base, "clear_error")


def stop_topologies(spark: SparkSession, base: str) -> DataFrame:
    """Stops and kills alone, with a history row and a message to the worker for each that applies."""
    return _topology_commands(spark, base, "stop", "kill")


# Incidents -------------------------------------------------------------------------------

def revived_workers(spark: SparkSession, base: str) -> DataFrame:
    """Dead workers that pinged after they were marked; the registry is written with them 'alive'.

    A worker's mark is its last set_status. Only marks and the pings of dead workers are
    aggregated, so no worker's log is ordered.
    """
    out = new_run_dir(spark, "revived")
    state = runs.apply_worker_log(spark, base, f"{out}/replayed")
    seq = F.col("seq")
    marks = registry.worker_commands(spark, base, ("set_status",), replays=True) \
        .groupBy("name").agg(F.max("seq").alias("mark"), to_seconds(F.max_by("ts", seq)).alias("marked_at"))
    dead = state.filter(F.col("status") == WORKER_DEAD).select("name").join(marks, "name", "left")
    pings = registry.worker_commands(spark, base, ("ping",), replays=True).select("name", "seq", "ts")
    later = pings.join(dead, "name").filter(F.col("mark").isNull() | (seq > F.col("mark"))) \
        .groupBy("name", "marked_at", "seq").agg(F.first("ts").alias("ts"))
    revived = written(later.groupBy("name", "marked_at").agg(
        to_seconds(F.min_by("ts", seq)).alias("revived_at"), F.count("*").alias("pings"))
        .select("name", "marked_at", "revived_at", "pings"), f"{out}/revived")
    names = revived.select("name", F.lit(WORKER_ALIVE).alias("_status"))
    state.join(names, "name", "left").withColumn("status", F.coalesce("_status", "status")) \
        .select(*state.columns).write.parquet(f"{out}/registry")
    return revived


def runaway_topologies(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Topologies that were stopped but still run, as their worker never got the message in time.

    Only the last stop or kill message of topologies in question is matched with polls.
    """
    out = new_run_dir(spark, "runaway")
    state = runs.apply_topology_log(spark, base, out)
    sent = spark.read.parquet(f"{out}/messages").withColumn("uuid", payload_fields(F.col("content"))["uuid"])
    last = sent.groupBy("uuid").agg(F.max_by(F.struct(*sent.drop("uuid").columns), "id").alias("m"))
    suspects = state.filter(~F.col("enabled") & (F.col("status") == TOPOLOGY_RUNNING)) \
        .select("uuid", F.col("worker").alias("present")).join(last, "uuid") \
        .filter(F.col("present") == F.col("m.worker")).select("uuid", "m.*")
    return messages.delivery(suspects, fleet.polls(spark, base), now) \
        .filter(F.col("status") == messages.EXPIRED) \
        .select("uuid", "worker", F.col("id").alias("message_id"), "cmd", F.col("created").alias("stopped_at"))


def down_topologies(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Enabled topologies that don't run after both logs and the liveness rules; writes both
    registries as the rules leave them."""
    out = new_run_dir(spark, "down")
    workers, topologies = liveness.refresh_statuses(
        runs.apply_worker_log(spark, base, f"{out}/replayed-workers"),
        runs.apply_topology_log(spark, base, f"{out}/replayed-topologies")
        .withColumn("old_status", F.col("status")), now)
    workers.write.parquet(f"{out}/workers")
    refreshed = written(topologies, f"{out}/topologies")
    return refreshed.filter(F.col("enabled") & ~F.col("status").eqNullSafe(TOPOLOGY_RUNNING)) \
        .select("uuid", "old_status", "status", "worker", "error")


def archive_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive the stored history of workers and topologies and what the logs add to it.

    The archive lies in ``folder``, or in a new one; rows that it has already are not added again.
    """
    folder = folder or new_run_dir(spark, "archive")
    listed = []
    for kind, key, added in (("worker", "name", registry.worker_history), ("topology", "uuid", registry.topology_history)):
        kept = read_table(spark, base, f"{kind}_audit")
        new = added(spark, base).select(*(F.col(f.name).cast(f.dataType) for f in kept.schema))
        rows = kept.withColumn("source", F.lit("stored")).union(new.withColumn("source", F.lit("log")))
        archive.add_to_archive(rows, f"{folder}/{kind}", key)
        listed.append(spark.read.parquet(f"{folder}/{kind}").select(
            F.lit(kind).alias("kind"), "source", "id", "day", "ts", F.col(key).alias("entity"), "status"))
    return listed[0].union(listed[1])


# Tables ----------------------------------------------------------------------------------

def update_where(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.update_where(spark, base), "topology_snapshot")


def delete_where(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.delete_where(spark, base), "message_queue")


def upsert(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.upsert(spark, base), "worker_snapshot")


def insert_rows(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.insert_rows(spark, base), "topology_snapshot")


def upgrade_rows(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.upgrade_rows(spark, base), "topology_snapshot")


def _ingested(spark: SparkSession, split: tuple[DataFrame, DataFrame]) -> DataFrame:
    out = new_run_dir(spark, "ingested")
    ingest.write_ingested(*split, out)
    return spark.read.schema(split[0].schema).parquet(f"{out}/clean")


def ingest_worker_commands(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean commands and the quarantine; the clean table returns."""
    return _ingested(spark, ingest.ingest_worker_commands(read_table(spark, base, "worker_commands")))


def ingest_topology_commands(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean commands and the quarantine; the clean table returns."""
    return _ingested(spark, ingest.ingest_topology_commands(
        read_table(spark, base, "topology_commands")))


def ingest_message_queue(spark: SparkSession, base: str) -> DataFrame:
    return _kept(tables.ingest_message_queue(spark, base), "message_queue")


# Messages --------------------------------------------------------------------------------

def _sent(spark: SparkSession, base: str, new: DataFrame) -> DataFrame:
    """Write new messages, and the queue with them appended; the new messages return."""
    out = new_run_dir(spark, "queue")
    sent = written(new, f"{out}/sent")
    messages.enqueue(read_table(spark, base, "message_queue"), sent).write.parquet(f"{out}/queue")
    return sent


def enqueue_messages(spark: SparkSession, base: str) -> DataFrame:
    return _sent(spark, base, fleet.enqueue_messages(spark, base))


def shutdown_messages(spark: SparkSession, base: str) -> DataFrame:
    return _sent(spark, base, fleet.shutdown_messages(spark, base))


def expire_messages(spark: SparkSession, base: str) -> DataFrame:
    return _kept(fleet.expire_messages(spark, base), "message_queue")


def drain_messages(spark: SparkSession, base: str) -> DataFrame:
    """Write received messages, the queue left over and the polling workers' registry."""
    return runs.drain_all(spark, base, new_run_dir(spark, "drained"), fleet.MID_POLL)


def next_message(spark: SparkSession, base: str) -> DataFrame:
    """Write the messages handed out and the queue without them; the messages return."""
    out = new_run_dir(spark, "taken")
    taken = written(fleet.next_message(spark, base), f"{out}/taken")
    read_table(spark, base, "message_queue").join(taken.select("id"), "id", "left_anti") \
        .write.parquet(f"{out}/queue")
    return taken
