"""Audit history: newest rows per key, change compaction, durations, flapping, leader changes.

History rows are after-images ordered per key by ``ts`` and then ``id`` (ids break ties of
``ts``). Looking at the previous or next row of a key goes through :class:`KeyedScan` with a
time-based chunking, so a key with a huge history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstate.constants import HISTORY_ROWS_PER_KEY, LSTATUS_LEADER
from fleetstate.functions.times import ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan


def recent(history: DataFrame, key: str, n: int = HISTORY_ROWS_PER_KEY) -> DataFrame:
    """The newest ``n`` rows of every key, by ts then id descending, with a 1-based ``rank``.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the shuffle, so
    a key with many rows ships at most ``n`` of them per task.
    """
    w = Window.partitionBy(key).orderBy(F.col("ts").desc(), F.col("id").desc())
    return (history.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def time_scan(key: str, descending: bool, chunk_rows: int | None) -> KeyedScan:
    micros = F.unix_micros(F.col("ts"))
    if descending:
        return KeyedScan(key, [-micros, -F.col("id")], chunk_rows, chunk_basis=-micros)
    return KeyedScan(key, [micros, F.col("id")], chunk_rows, chunk_basis=micros)


def with_neighbour(history: DataFrame, key: str, value: Column, name: str,
                   following: bool = False, chunk_rows: int = ROWS_PER_CHUNK,
                   log: DataFrame | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row (or next row with ``following``),
    wrapped as struct<v>; null for the first (last) row. ``log`` may give the log that ``history``
    comes from: it tells which keys are busy without computing ``history`` for it."""
    scan = time_scan(key, following, chunk_rows)
    df = scan.prepare(history, log)
    df = scan.last(df, before={name: F.struct(value.alias("v"))})
    return scan.finish(df)


def changes_only(history: DataFrame, key: str, fields: list[str],
                 chunk_rows: int = ROWS_PER_CHUNK, log: DataFrame | None = None) -> DataFrame:
    """Keep a key's first row and every row whose ``fields`` differ exactly from the previous."""
    df = with_neighbour(history, key, F.struct(*[F.col(f) for f in fields]), "_prev",
                        chunk_rows=chunk_rows, log=log)
    prev = F.col("_prev.v")
    changed = F.col("_prev").isNull()
    for f in fields:
        changed = changed | ~F.col(f).eqNullSafe(prev[f])
    return df.filter(changed).select(*history.columns)


def status_durations(history: DataFrame, key: str, until: dt.datetime,
                     chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Seconds each key spent in each status: a row holds until the next row's ts, the last
    until ``until``. Rows in the same second give 0. Returns key, status, seconds, entries.
    """
    df = with_neighbour(history, key, F.col("ts"), "_next", following=True,
                        chunk_rows=chunk_rows)
    nxt = F.coalesce(F.col("_next.v"), ts_lit(until))
    secs = F.unix_seconds(nxt) - F.unix_seconds(F.col("ts"))
    return (df.withColumn("_s", secs).groupBy(key, "status")
            .agg(F.sum("_s").alias("seconds"), F.count(F.lit(1)).alias("entries")))


def flapping(history: DataFrame, key: str, min_changes: int = 5,
             chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Keys whose status changed at least ``min_changes`` times in one UTC day."""
    df = with_neighbour(history, key, F.col("status"), "_prev", chunk_rows=chunk_rows)
    change = F.col("_prev").isNotNull() & ~F.col("status").eqNullSafe(F.col("_prev.v"))
    return (df.filter(change)
            .groupBy(key, F.to_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"))
            .filter(F.col("changes") >= min_changes))


def became_leader(history: DataFrame, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Audit rows where a worker's lstatus turns 'leader' from anything else or from nothing."""
    df = with_neighbour(history, "name", F.col("lstatus"), "_prev", chunk_rows=chunk_rows)
    prev = F.col("_prev.v")
    hit = (F.col("lstatus") == LSTATUS_LEADER) & (F.col("_prev").isNull()
                                                   | ~prev.eqNullSafe(F.lit(LSTATUS_LEADER)))
    return df.filter(F.coalesce(hit, F.lit(False))).select(*history.columns)
