"""Message delivery decided continuously from the message and command streams.

Messages and polls arrive as one tagged stream (replays dropped by key). Polls may be late by any
time, so by default batches only store them and the messages, and every message is decided once
when both streams end.

With a bound on lateness, decisions come early: each batch adds its polls to the stored poll log
(those later than the bound are stored as ``late`` instead) and its messages to the messages still undecided, then applies
the batch rule (:func:`fleetstate.operators.messages.delivery`) at the stream's event-time
horizon: the greatest time seen minus the allowed lateness. A message is emitted once its fate
can no longer change: its reply poll or its expiry lies before the horizon, so no poll still to
come can precede them. When both streams end, the remaining messages are decided at ``now`` and
those delivered or expired are emitted; pending ones are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.operators.messages import DELIVERED, EXPIRED, delivery
from fleetstate.sources.schemas import MESSAGE_QUEUE, WORKER_COMMANDS
from fleetstate.streaming.common import BatchStore, read_stream, run_until_done

POLLS = "seq long, ts timestamp, name string"
DECIDED = ("id long, worker string, cmd string, status string, delivered_at timestamp, "
           "poll_seq long")


def _tagged(spark: SparkSession, message_source: str, command_source: str,
            max_files: int | None) -> DataFrame:
    m = read_stream(spark, message_source, MESSAGE_QUEUE, max_files).select(
        F.lit("m").alias("kind"), F.col("id").alias("key"),
        F.struct(*[F.col(c) for c in MESSAGE_QUEUE.fieldNames()]).alias("msg"),
        F.lit(None).cast("struct<seq:bigint,ts:timestamp,name:string>").alias("poll"),
        F.col("created").alias("event_ts"))
    c = read_stream(spark, command_source, WORKER_COMMANDS, max_files)
    p = c.filter((F.col("op") == "poll") & F.col("name").isNotNull()).select(
        F.lit("p").alias("kind"), F.col("seq").alias("key"),
        F.lit(None).cast(m.schema["msg"].dataType).alias("msg"),
        F.struct("seq", "ts", "name").alias("poll"), F.col("ts").alias("event_ts"))
    return m.unionByName(p).dropDuplicates(["kind", "key"])


def delivery_stream(spark: SparkSession, message_source: str, command_source: str, out: str,
                    now: dt.datetime, lateness_s: int | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over everything the sources hold now; returns every emitted decision."""
    store = BatchStore(spark, out)
    msg_schema = spark.createDataFrame([], MESSAGE_QUEUE).schema
    poll_schema = spark.createDataFrame([], POLLS).schema
    clock_schema = spark.createDataFrame([], "max_ts timestamp").schema

    def decide(pending: DataFrame, at: dt.datetime, horizon_only: bool) -> DataFrame:
        polls = store.read_all("polls", poll_schema).drop("batch")
        d = delivery(pending, polls, at, keep_reply=True)
        if horizon_only:
            # Final only when the deciding time (reply poll, or expiry) is before the horizon.
            sure = F.coalesce(F.col("reply_ts") < F.lit(at), F.lit(False)) | (
                F.col("reply_seq").isNull() & (F.col("valid_until") < F.lit(at)))
            d = d.withColumn("_final", (F.col("status") != "pending") & sure)
        else:
            d = d.withColumn("_final", F.col("status").isin(DELIVERED, EXPIRED))
        return d

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_polls = batch.filter(F.col("kind") == "p").select("poll.*")
        new_msgs = batch.filter(F.col("kind") == "m").select("msg.*")
        if lateness_s is None:
            store.write("polls", batch_id, new_polls)
            store.write("messages", batch_id, new_msgs)
            store.mark_done(batch_id)
            return
        prev = store.read_batch("pending", batch_id - 1, msg_schema) if batch_id > 0 else None
        pending = new_msgs if prev is None else prev.unionByName(new_msgs)
        prev_clock = (store.read_batch("clock", batch_id - 1, clock_schema)
                      if batch_id > 0 else None)
        passed = None if prev_clock is None else prev_clock.first()["max_ts"]
        if passed is not None:
            late = F.col("ts") < F.lit(passed - dt.timedelta(seconds=lateness_s))
            store.write("late", batch_id, new_polls.filter(late))
            new_polls = new_polls.filter(~late)
        store.write("polls", batch_id, new_polls)
        clock = batch.agg(F.max("event_ts").alias("max_ts"))
        if prev_clock is not None:
            clock = clock.unionByName(prev_clock).agg(F.max("max_ts").alias("max_ts"))
        max_ts = clock.first()["max_ts"]
        if max_ts is None:
            store.write("pending", batch_id, pending)
            store.write("decided", batch_id, spark.createDataFrame([], DECIDED))
        else:
            horizon = max_ts - dt.timedelta(seconds=lateness_s)
            d = decide(pending, horizon, True).cache()
            store.write("decided", batch_id, d.filter("_final").select(
                "id", "worker", "cmd", "status", "delivered_at", "poll_seq"))
            store.write("pending", batch_id, d.filter(~F.col("_final")).select(
                *MESSAGE_QUEUE.fieldNames()))
            d.unpersist()
        store.write("clock", batch_id, spark.createDataFrame([(max_ts,)], clock_schema))
        store.mark_done(batch_id)

    stream = _tagged(spark, message_source, command_source, max_files_per_trigger)
    run_until_done(stream, handle, f"{out}/_checkpoint")
    if lateness_s is None:
        held = store.read_all("messages", msg_schema).drop("batch")
        return decide(held, now, False).filter("_final").select(
            "id", "worker", "cmd", "status", "delivered_at", "poll_seq")
    decided = store.read_all("decided", spark.createDataFrame([], DECIDED).schema).drop("batch")
    last = store.last_batch()
    if last is None:
        return decided
    rest = spark.read.schema(msg_schema).parquet(store.path("pending", last))
    final = decide(rest, now, False).filter("_final").select(
        "id", "worker", "cmd", "status", "delivered_at", "poll_seq")
    return decided.unionByName(final)
