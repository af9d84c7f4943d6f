"""Liveness and leadership rules over the registries.

Timeouts default to the store's values; every comparison with a cut-off is strict, so a last
ping exactly at the cut-off is still live. None of these rules writes history or last_ping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstate.constants import (
    LEADER_TIMEOUT_S, LSTATUS_CANDIDATE, LSTATUS_LEADER, LSTATUS_NONE, TOPOLOGY_RUNNING,
    TOPOLOGY_UNASSIGNED, TOPOLOGY_WAITING, WAITING_TIMEOUT_S, WORKER_ALIVE, WORKER_DEAD,
    WORKER_TIMEOUT_S,
)
from fleetstate.functions.times import plus_seconds, ts_lit


def _cutoff(now: dt.datetime, timeout_s: int):
    return plus_seconds(ts_lit(now), -timeout_s)


def silent(df: DataFrame, now: dt.datetime, timeout_s: int = WORKER_TIMEOUT_S):
    """True for workers 'alive' or 'closing' whose last ping is strictly before now - timeout."""
    return F.coalesce(F.col("status").isin("alive", "closing")
                      & (F.col("last_ping") < _cutoff(now, timeout_s)), F.lit(False))


def stale_workers(df: DataFrame, now: dt.datetime,
                  timeout_s: int = WORKER_TIMEOUT_S) -> DataFrame:
    """Mark silent live workers 'dead'; adds ``changed``."""
    mark = silent(df, now, timeout_s)
    return (df.withColumn("changed", mark)
              .withColumn("status", F.when(F.col("changed"), F.lit(WORKER_DEAD))
                          .otherwise(F.col("status"))))


def stale_leaders(df: DataFrame, now: dt.datetime,
                  timeout_s: int = LEADER_TIMEOUT_S) -> DataFrame:
    """Clear a non-empty lstatus when the worker is not 'alive' or its ping is too old."""
    old = F.col("last_ping") < _cutoff(now, timeout_s)
    not_alive = ~F.coalesce(F.col("status") == WORKER_ALIVE, F.lit(False))
    mark = F.coalesce((F.col("lstatus") != LSTATUS_NONE)
                      & (F.coalesce(old, F.lit(False)) | not_alive), F.lit(False))
    return (df.withColumn("changed", mark)
              .withColumn("lstatus", F.when(F.col("changed"), F.lit(LSTATUS_NONE))
                          .otherwise(F.col("lstatus"))))


def stale_assignments(df: DataFrame, now: dt.datetime,
                      timeout_s: int = WAITING_TIMEOUT_S) -> DataFrame:
    """Return topologies 'waiting' since before now - timeout to 'unassigned', keeping worker."""
    mark = F.coalesce((F.col("status") == TOPOLOGY_WAITING)
                      & (F.col("last_ping") < _cutoff(now, timeout_s)), F.lit(False))
    return (df.withColumn("changed", mark)
              .withColumn("status", F.when(F.col("changed"), F.lit(TOPOLOGY_UNASSIGNED))
                          .otherwise(F.col("status"))))


def dead_worker_names(workers: DataFrame) -> DataFrame:
    return workers.filter(F.col("status") == WORKER_DEAD).select(F.col("name")).distinct()


def orphaned(topologies: DataFrame, workers: DataFrame) -> DataFrame:
    """Topologies 'running' on a worker the registry marks 'dead' (a missing worker is not)."""
    dead = dead_worker_names(workers)
    running = topologies.filter(F.col("status") == TOPOLOGY_RUNNING)
    return running.join(dead, running["worker"] == dead["name"], "left_semi")


def unassign_orphans(topologies: DataFrame, workers: DataFrame) -> DataFrame:
    """Set orphaned topologies to 'unassigned', keeping their worker."""
    dead = dead_worker_names(workers).withColumn("_dead", F.lit(True))
    j = topologies.join(dead, topologies["worker"] == dead["name"], "left")
    hit = F.coalesce((F.col("status") == TOPOLOGY_RUNNING) & F.col("_dead"), F.lit(False))
    return (j.withColumn("status", F.when(hit, F.lit(TOPOLOGY_UNASSIGNED))
                         .otherwise(F.col("status")))
             .select(*topologies.columns))


def refresh_statuses(workers: DataFrame, topologies: DataFrame,
                     now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Dead workers, stale leaders, stale waiting topologies, then orphans, in that order."""
    w = stale_workers(workers, now).drop("changed")
    w = stale_leaders(w, now).drop("changed")
    t = stale_assignments(topologies, now).drop("changed")
    t = unassign_orphans(t, w)
    return w, t


def leadership_counts(workers: DataFrame) -> DataFrame:
    return workers.groupBy("lstatus").agg(F.count(F.lit(1)).alias("workers"))


def leader_report(members: DataFrame) -> DataFrame:
    """Per cluster: the sitting leader (greatest name), else the greatest candidate, else null.

    Names compare by code point, so 'w9' beats 'w10'. Worker status is ignored.
    """
    is_leader = F.col("lstatus") == LSTATUS_LEADER
    is_candidate = F.col("lstatus") == LSTATUS_CANDIDATE
    agg = members.groupBy("cluster").agg(
        F.max(F.when(is_leader, F.col("name"))).alias("_leader"),
        F.max(F.when(is_candidate, F.col("name"))).alias("_candidate"),
        F.count_if(is_leader).alias("leaders"),
        F.count_if(is_candidate).alias("candidates"),
    )
    return agg.select(
        "cluster",
        F.coalesce("_leader", "_candidate").alias("leader"),
        "leaders", "candidates",
        (F.col("leaders") > 1).alias("several_leaders"),
    )


def partial_sessions(events: DataFrame, key: str, ts: str, timeout_s: int = WORKER_TIMEOUT_S,
                     bucket_s: int = 3600) -> DataFrame:
    """Sessions within (key, time bucket): key, s (first), e (last), n (events).

    ``session_window`` groups the events of one key and bucket; a gap exactly equal to the
    timeout does not split, matching the rule of :func:`chain_sessions`.
    """
    gap = f"{timeout_s} seconds"
    return (events
            .withColumn("_bucket", F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_s)))
            .groupBy(key, "_bucket", F.session_window(F.col(ts), gap))
            .agg(F.min(ts).alias("s"), F.max(ts).alias("e"), F.count(F.lit(1)).alias("n"))
            .select(key, "s", "e", "n"))


def chain_sessions(partial: DataFrame, key: str, timeout_s: int = WORKER_TIMEOUT_S,
                   apart: Column | None = None) -> DataFrame:
    """Merge partial sessions (key, s, e, n) of a key whose gap is at most ``timeout_s``.

    Returns key, session_start, session_end and heartbeats. Partial sessions of a key with
    different values of ``apart`` are known not to touch and needn't meet in one task.
    """
    partial = partial.withColumn("_apart", F.lit(None) if apart is None else apart)
    w = Window.partitionBy(key, "_apart").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = partial.withColumn(
        "_new", F.coalesce(F.col("s") > plus_seconds(prev_end, timeout_s), F.lit(True)))
    grouped = starts.withColumn(
        "_sid", F.sum(F.col("_new").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy(key, "_apart", "_sid")
            .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                 F.sum("n").alias("heartbeats"))
            .drop("_apart", "_sid"))


def sessions(heartbeats: DataFrame, key: str, ts: str, timeout_s: int = WORKER_TIMEOUT_S,
             bucket_s: int = 3600) -> DataFrame:
    """Split each key's events into sessions separated by gaps longer than ``timeout_s``.

    Events are first grouped within (key, bucket). Only sessions within ``timeout_s`` of a
    bucket's edge can go on in the next bucket, so only those, at most a few per bucket, are
    chained per key; a busy key's other sessions are spread over all tasks.
    """
    partial = partial_sessions(heartbeats, key, ts, timeout_s, bucket_s)
    second = 1_000_000
    into = F.pmod(F.unix_micros("s"), F.lit(bucket_s * second))
    ends = into + F.unix_micros("e") - F.unix_micros("s")
    inside = (into >= timeout_s * second) & (ends < (bucket_s - timeout_s) * second)
    return chain_sessions(partial, key, timeout_s, F.when(inside, F.col("s")))


def daily_uptime(sessions_df: DataFrame, key: str = "name") -> DataFrame:
    """Per key and UTC day: seconds covered by sessions (clipped at midnight) and sessions seen.

    A session covers [session_start, session_end]; one spanning midnight counts on both days.
    """
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    per_day = sessions_df.select(key, "session_start", "session_end",
                                 F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp")
    lo = F.greatest(F.col("session_start"), day_start)
    hi = F.least(F.col("session_end"), day_end)
    covered = F.unix_micros(hi) - F.unix_micros(lo)
    return (per_day.groupBy(key, "day")
            .agg((F.sum(covered) / F.lit(1_000_000)).alias("covered_seconds"),
                 F.count(F.lit(1)).alias("sessions")))
