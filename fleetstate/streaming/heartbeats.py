"""Worker silences detected continuously from the command stream.

Heartbeats are valid worker commands other than delete. Each batch merges its heartbeats into
the sessions still open after the previous batch (same rule as the batch job: a gap longer than
the timeout splits). Heartbeats may be late by any time, so by default a batch only stores its
partial sessions, and all are merged once when the input ends. With a bound on lateness, a session
is emitted, once, as soon as the stream's event time has moved past its end by more than the timeout
plus that bound; heartbeats later than that are stored as ``late`` and not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.constants import WORKER_TIMEOUT_S
from fleetstate.functions.times import plus_seconds
from fleetstate.operators.liveness import chain_sessions, partial_sessions
from fleetstate.sources.ingest import worker_command_failure
from fleetstate.sources.schemas import WORKER_COMMANDS
from fleetstate.streaming.common import BatchStore, read_stream, run_until_done

OPEN = "name string, s timestamp, e timestamp, n long"
SESSIONS = "name string, session_start timestamp, session_end timestamp, heartbeats long"
CLOCK = "max_ts timestamp"


def heartbeat_timeout_stream(spark: SparkSession, source: str, out: str,
                             timeout_s: int = WORKER_TIMEOUT_S, lateness_s: int | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over everything ``source`` holds now; returns every emitted session."""
    store = BatchStore(spark, out)
    stream = read_stream(spark, source, WORKER_COMMANDS, max_files_per_trigger)
    deduped = stream.dropDuplicates(["seq"])
    empty_open = spark.createDataFrame([], OPEN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        beats = (batch.withColumn("_r", worker_command_failure(batch))
                 .filter(F.col("_r").isNull() & (F.col("op") != "delete")))
        if lateness_s is None:
            store.write("partial", batch_id, partial_sessions(beats, "name", "ts", timeout_s))
            store.mark_done(batch_id)
            return
        prev_open = store.read_batch("open", batch_id - 1, spark.createDataFrame(
            [], OPEN).schema) if batch_id > 0 else None
        prev_clock = store.read_batch("clock", batch_id - 1, spark.createDataFrame(
            [], CLOCK).schema) if batch_id > 0 else None
        opened = prev_open if prev_open is not None else empty_open
        passed = None if prev_clock is None else prev_clock.first()["max_ts"]
        if passed is not None:
            late = F.col("ts") < plus_seconds(F.lit(passed).cast("timestamp"), -lateness_s)
            store.write("late", batch_id, beats.filter(late).select("seq", "ts", "name"))
            beats = beats.filter(~late)
        clock = beats.agg(F.max("ts").alias("max_ts"))
        if prev_clock is not None:
            clock = clock.unionByName(prev_clock).agg(F.max("max_ts").alias("max_ts"))
        max_ts = clock.first()["max_ts"]
        fresh = partial_sessions(beats, "name", "ts", timeout_s)
        merged = chain_sessions(fresh.unionByName(opened), "name", timeout_s).cache()
        if max_ts is None:
            closed = F.lit(False)
        else:
            horizon = plus_seconds(F.lit(max_ts).cast("timestamp"), -(timeout_s + lateness_s))
            closed = F.coalesce(F.col("session_end") < horizon, F.lit(False))
        tagged = merged.withColumn("_closed", closed)
        store.write("sessions", batch_id, tagged.filter("_closed").select(
            "name", "session_start", "session_end", "heartbeats"))
        store.write("open", batch_id, tagged.filter(~F.col("_closed")).select(
            "name", F.col("session_start").alias("s"), F.col("session_end").alias("e"),
            F.col("heartbeats").alias("n")))
        store.write("clock", batch_id, spark.createDataFrame([(max_ts,)], CLOCK))
        store.mark_done(batch_id)
        merged.unpersist()

    run_until_done(deduped, handle, f"{out}/_checkpoint")
    if lateness_s is None:
        partial = store.read_all("partial", spark.createDataFrame([], OPEN).schema).drop("batch")
        return chain_sessions(partial, "name", timeout_s)
    last = store.last_batch()
    emitted = store.read_all("sessions", spark.createDataFrame([], SESSIONS).schema).drop("batch")
    if last is None:
        return emitted
    still_open = spark.read.schema(OPEN).parquet(store.path("open", last))
    flushed = still_open.select("name", F.col("s").alias("session_start"),
                                F.col("e").alias("session_end"), F.col("n").alias("heartbeats"))
    return emitted.unionByName(flushed)
