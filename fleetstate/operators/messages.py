"""The message queue: enqueueing, expiry, polling and delivery decisions.

Messages carry ``id``, ``worker``, ``cmd``, JSON ``content``, ``created`` and ``valid_until``.
Ids and command ``seq`` values come from one increasing sequence, so comparing them orders
messages and commands in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import (
    MSG_SHUTDOWN, MSG_STOP_TOPOLOGY, SHUTDOWN_MESSAGE_TTL_S, STOP_MESSAGE_TTL_S,
    TOPOLOGY_ERROR, WORKER_CLOSING,
)
from fleetstate.functions.json import json_valid
from fleetstate.functions.times import plus_seconds, to_seconds, ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan

DELIVERED = "delivered"
EXPIRED = "expired"
PENDING = "pending"


def polls_from_commands(worker_commands: DataFrame) -> DataFrame:
    """Polls: commands whose op is exactly 'poll' with a name, one per seq (registered or not)."""
    return (worker_commands
            .filter((F.col("op") == "poll") & F.col("name").isNotNull())
            .select("seq", "ts", "name")
            .dropDuplicates(["seq"]))


def reply_polls(messages: DataFrame, polls: DataFrame,
                chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Attach to each message its reply poll: the poll of its worker (exact name) with the
    smallest seq greater than the message id. Adds ``poll_seq`` and ``poll_ts`` (truncated).

    A forward as-of join written as one scan: messages and polls are unioned per worker and
    scanned in descending sequence order, so the "last poll seen" is the next poll in time.
    """
    msg = messages.select(
        F.col("worker").alias("_key"), (-F.col("id")).alias("_ord"),
        F.lit(None).cast("struct<seq:bigint,ts:timestamp>").alias("_poll"),
        F.struct(*[F.col(c) for c in messages.columns]).alias("_msg"))
    pl = polls.select(
        F.col("name").alias("_key"), (-F.col("seq")).alias("_ord"),
        F.struct(F.col("seq").alias("seq"), to_seconds(F.col("ts")).alias("ts")).alias("_poll"),
        F.lit(None).cast(msg.schema["_msg"].dataType).alias("_msg"))
    scan = KeyedScan("_key", "_ord", chunk_rows)
    both = scan.prepare(msg.unionByName(pl))
    scanned = scan.finish(scan.last(both, through={"_next": F.col("_poll")}))
    return (scanned.filter(F.col("_msg").isNotNull())
            .select("_msg.*", F.col("_next.seq").alias("poll_seq"),
                    F.col("_next.ts").alias("poll_ts")))


def delivery(messages: DataFrame, polls: DataFrame, now: dt.datetime,
             chunk_rows: int = ROWS_PER_CHUNK, keep_reply: bool = False) -> DataFrame:
    """Decide each message's fate at ``now``: 'delivered' when its reply poll (truncated to
    seconds) is at or before valid_until; 'expired' when that poll is later, or there is none
    and valid_until is before now; else 'pending'. When a message was created plays no part.
    ``keep_reply`` also returns the reply poll as ``reply_seq`` and ``reply_ts``.
    """
    r = reply_polls(messages, polls, chunk_rows)
    has_poll = F.col("poll_seq").isNotNull()
    in_time = F.col("poll_ts") <= F.col("valid_until")
    status = (F.when(has_poll & in_time, F.lit(DELIVERED))
              .when(has_poll, F.lit(EXPIRED))
              .when(F.col("valid_until") < ts_lit(now), F.lit(EXPIRED))
              .otherwise(F.lit(PENDING)))
    delivered = F.col("status") == DELIVERED
    reply = [F.col("poll_seq").alias("reply_seq"), F.col("poll_ts").alias("reply_ts")]
    return r.withColumn("status", status).select(
        *messages.columns, "status",
        F.when(delivered, F.col("poll_ts")).alias("delivered_at"),
        F.when(delivered, F.col("poll_seq")).alias("poll_seq"),
        *(reply if keep_reply else []))


def expire(queue: DataFrame, now: dt.datetime) -> DataFrame:
    """Purge messages of every worker whose valid_until is before now; equality survives."""
    return queue.filter(F.col("valid_until") >= ts_lit(now))


def queued_at(queue: DataFrame, now: dt.datetime) -> DataFrame:
    """The queue as it stood at ``now``: messages created at or before it, not yet expired."""
    return expire(queue.filter(F.col("created") <= ts_lit(now)), now)


def drain(queue: DataFrame, worker_names: DataFrame, now: dt.datetime,
          chunk_rows: int = ROWS_PER_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Every named worker polls once at ``now``: returns (received, remaining).

    received holds worker, id, cmd, content, created and a 1-based ``position`` in id order;
    remaining is the queue without received and purged messages.
    """
    live = queued_at(queue, now)
    names = worker_names.select(F.col("name")).distinct()
    got = live.join(names, live["worker"] == names["name"], "left_semi")
    scan = KeyedScan("worker", "id", chunk_rows)
    received = scan.finish(scan.position(scan.prepare(got))).select(
        "worker", "id", "cmd", "content", "created", "position")
    remaining = (expire(queue, now)
                 .join(received.select("id"), on="id", how="left_anti"))
    return received, remaining


def next_message(queue: DataFrame, worker_names: DataFrame, now: dt.datetime) -> DataFrame:
    """For every distinct name, its waiting message with the lowest id, or nulls."""
    live = queued_at(queue, now)
    first = (live.groupBy("worker")
             .agg(F.min_by(F.struct("id", "cmd", "content", "created"), F.col("id"))
                  .alias("m")))
    names = worker_names.select(F.col("name").alias("worker")).distinct()
    return (names.join(first, on="worker", how="left")
            .select("worker", "m.id", "m.cmd", "m.content", "m.created"))


def backlog(messages: DataFrame, polls: DataFrame, now: dt.datetime,
            chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per stored worker text: messages waiting uncollected at ``now`` and the oldest created."""
    waiting = queued_at(messages, now)
    r = reply_polls(waiting, polls, chunk_rows)
    collected = F.coalesce(F.col("poll_ts") <= ts_lit(now), F.lit(False))
    return (r.filter(~collected).groupBy("worker")
            .agg(F.count(F.lit(1)).alias("waiting"), F.min("created").alias("oldest")))


def latency_quantiles(delivered: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cmd: delivered count and approximate p50, p90, p99 of delivered_at - created (s).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks;
    ``accuracy`` 10000 bounds the rank error by 0.01% of the count.
    """
    lat = (F.unix_seconds(F.col("delivered_at")) - F.unix_seconds(F.col("created")))
    q = F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy)
    return (delivered.groupBy("cmd")
            .agg(F.count(F.lit(1)).alias("delivered"), q.alias("_q"))
            .select("cmd", "delivered", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def stop_messages_for_errors(topologies: DataFrame, now: dt.datetime) -> DataFrame:
    """A 'stop_topology' message, valid 30 s, to the worker of every topology in 'error'."""
    created = ts_lit(now)
    hit = ((F.col("status") == TOPOLOGY_ERROR) & F.col("worker").isNotNull()
           & (F.col("worker") != ""))
    return topologies.filter(hit).select(
        "worker", F.lit(MSG_STOP_TOPOLOGY).alias("cmd"),
        F.to_json(F.struct("uuid")).alias("content"),
        created.alias("created"), plus_seconds(created, STOP_MESSAGE_TTL_S).alias("valid_until"))


def shutdown_messages(workers: DataFrame, now: dt.datetime) -> DataFrame:
    """A 'shutdown' message, valid 60 s, to every distinct worker that is 'closing'."""
    created = ts_lit(now)
    return (workers.filter(F.col("status") == WORKER_CLOSING).select("name").distinct()
            .select(F.col("name").alias("worker"), F.lit(MSG_SHUTDOWN).alias("cmd"),
                    F.lit("{}").alias("content"), created.alias("created"),
                    plus_seconds(created, SHUTDOWN_MESSAGE_TTL_S).alias("valid_until")))


def with_new_ids(messages: DataFrame, queue: DataFrame) -> DataFrame:
    """Give new messages unique ids greater than every id already in ``queue``.

    Only the queue's greatest id travels to the driver; ids are then made inside each task
    from the partition index, so they increase with the row order and need no global sort.
    """
    top = queue.agg(F.max("id").alias("top")).first()["top"] or 0
    return messages.withColumn("id", F.lit(int(top) + 1) + F.monotonically_increasing_id())


def enqueue(queue: DataFrame, new_messages: DataFrame) -> DataFrame:
    """The queue with ``new_messages`` appended under fresh ids above the queue's greatest id."""
    return queue.unionByName(with_new_ids(new_messages, queue).select(*queue.columns))


def queue_listing(queue: DataFrame) -> DataFrame:
    """The queue as listed to operators: name, cmd, parsed data and its validity, times."""
    valid = json_valid(F.col("content"))
    return queue.select("id", F.col("worker").alias("name"), "cmd",
                        F.when(valid, F.col("content")).alias("data"),
                        valid.alias("data_valid"), "created", "valid_until")


def delivery_by_worker(decided: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per worker: delivered, expired and pending counts and the approximate median delay in
    seconds between queuing and collection of delivered messages."""
    lat = F.unix_seconds(F.col("delivered_at")) - F.unix_seconds(F.col("created"))
    return (decided.groupBy("worker").agg(
        F.count_if(F.col("status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("status") == EXPIRED).alias("expired"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
        F.percentile_approx(F.when(F.col("status") == DELIVERED, lat), 0.5, accuracy)
        .cast("long").alias("median_delay")))
