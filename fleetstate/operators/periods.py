"""Periods during which a value held, from rows that each hold until their key's next row.

Rows are first reduced to those where the value changes; a period then lasts until the key's next
change. Both steps look at one neighbour only and go through :class:`KeyedScan`, so a key with a
large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import (
    LSTATUS_LEADER, TOPOLOGY_ERROR, TOPOLOGY_RUNNING, TOPOLOGY_UNASSIGNED, TOPOLOGY_WAITING,
)
from fleetstate.functions.times import ts_lit
from fleetstate.operators.history import changes_only, time_scan, with_neighbour
from fleetstate.operators.scan import ROWS_PER_CHUNK

DAY_S = 86_400


def periods(rows: DataFrame, key: str, value: Column, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The first row of every run of rows with an equal ``value``, ordered by ts and id.

    Adds ``value`` and ``until``, the ts of the key's first row after the run, null for the last run.
    """
    runs = changes_only(rows.withColumn("value", value), key, ["value"], chunk_rows)
    return with_neighbour(runs, key, F.col("ts"), "_next", following=True, chunk_rows=chunk_rows) \
        .withColumn("until", F.col("_next.v")).drop("_next")


def placements(history: DataFrame, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The intervals that each topology spent on a worker: id, uuid, worker, placed_at, left_at.

    Unassigning leaves the worker's name in the row, so rows 'unassigned' place a topology nowhere.
    """
    placed = F.when((F.col("worker") != "") & ~F.col("status").eqNullSafe(TOPOLOGY_UNASSIGNED), F.col("worker"))
    return periods(history, "uuid", placed, chunk_rows).filter(F.col("value").isNotNull()).select(
        "id", "uuid", F.col("value").alias("worker"), F.col("ts").alias("placed_at"),
        F.col("until").alias("left_at"))


def leadership_gaps(history: DataFrame, clusters: DataFrame, until: dt.datetime,
                    chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The periods in which a cluster had no leader ('none') or more than one ('several').

    Every change of a worker's lead counts one up or down at its time. The sum over a cluster's
    changes of one moment hides leads of 0 seconds, and the running total over moments is the number
    of leaders. A cluster is observed from its members' first row, which may count 0.
    """
    leads = F.coalesce(F.col("lstatus") == LSTATUS_LEADER, F.lit(False))
    changes = with_neighbour(
        changes_only(history.withColumn("_leads", leads), "name", ["_leads"], chunk_rows)
        .select("id", "ts", "name", "_leads"), "name", F.lit(1), "_earlier", chunk_rows=chunk_rows)
    step = F.when(F.col("_leads"), 1).when(F.col("_earlier").isNull(), 0).otherwise(-1)
    moments = changes.join(clusters.dropDuplicates(["name"]), "name") \
        .groupBy("cluster", "ts").agg(F.sum(step).alias("step")).withColumn("id", F.lit(0))
    scan = time_scan("cluster", False, chunk_rows)
    counted = scan.finish(scan.total(scan.prepare(moments), "leaders", F.col("step")))
    kind = F.when(F.col("leaders") == 0, "none").when(F.col("leaders") > 1, "several")
    ended = F.coalesce("until", ts_lit(until))
    return periods(counted, "cluster", kind, chunk_rows).filter(F.col("value").isNotNull()).select(
        "cluster", F.col("ts").alias("started"), ended.alias("ended"), F.col("value").alias("kind")) \
        .filter(F.col("started") < F.col("ended"))


def seconds_per_day(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """How many seconds of each UTC day a key's spans cover: key, day, seconds. Spans don't overlap."""
    last = F.to_date(F.timestamp_seconds(F.unix_seconds(end) - 1))
    days = spans.filter(F.unix_seconds(start) < F.unix_seconds(end)) \
        .withColumn("day", F.explode(F.sequence(F.to_date(start), last)))
    midnight = F.unix_seconds(F.col("day").cast("timestamp"))
    covered = F.least(F.unix_seconds(end), midnight + DAY_S) - F.greatest(F.unix_seconds(start), midnight)
    return days.groupBy(key, "day").agg(F.sum(covered).alias("seconds"))


#: Weights are summed as whole multiples of 1 / WEIGHT_UNIT, so adding and taking away leaves no remainder.
WEIGHT_UNIT = 1 << 40


def worker_load(history: DataFrame, start: dt.datetime, until: dt.datetime,
                chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The greatest and the average load of every worker: worker, peak_weight, peak_at, topologies,
    average_weight.

    A topology loads its worker with its weight while it is enabled and 'running' or 'waiting'. Each
    such period adds its weight at its start and takes it away at its end; the running total over a
    worker's moments is its load.
    """
    loads = F.coalesce(F.col("status").isin(TOPOLOGY_RUNNING, TOPOLOGY_WAITING)
                       & (F.col("enabled").cast("int") != 0) & (F.col("worker") != ""), F.lit(False))
    weight = F.round(F.col("weight").cast("double") * WEIGHT_UNIT).cast("decimal(38,0)")
    held = periods(history, "uuid", F.when(loads, F.struct("worker", weight.alias("weight"))), chunk_rows) \
        .filter(F.col("value").isNotNull()).select(
            "value.*", F.col("ts").alias("since"), F.coalesce("until", ts_lit(until)).alias("until")) \
        .filter(F.col("since") < F.col("until"))
    ends = F.explode(F.array(F.struct(F.col("since").alias("ts"), F.lit(1).alias("n")),
                             F.struct(F.col("until").alias("ts"), F.lit(-1).alias("n"))))
    moments = held.select("worker", "weight", ends.alias("e")).groupBy("worker", F.col("e.ts").alias("ts")) \
        .agg(F.sum("e.n").alias("n"), F.sum(F.col("weight") * F.col("e.n")).alias("weight")) \
        .withColumn("id", F.lit(0))
    scan = time_scan("worker", False, chunk_rows)
    counted = scan.total(scan.prepare(moments), "topologies", F.col("n"))
    counted = scan.finish(scan.total(counted, "load", F.col("weight")))
    best = F.max_by(F.struct("load", "ts", "topologies"), F.struct("load", -F.unix_micros("ts")))
    seconds = F.unix_seconds("until") - F.unix_seconds("since")
    average = held.groupBy("worker").agg(
        (F.sum(F.col("weight").cast("double") * seconds) / WEIGHT_UNIT
         / (until - start).total_seconds()).alias("average_weight"))
    return counted.filter(F.col("topologies") > 0).groupBy("worker").agg(best.alias("p")) \
        .join(average, "worker").select(
            "worker", (F.col("p.load").cast("double") / WEIGHT_UNIT).alias("peak_weight"),
            F.col("p.ts").alias("peak_at"), "p.topologies", "average_weight")


def failures_by_worker(history: DataFrame, until: dt.datetime, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Failures on every worker, and how many its topologies' usual rates would give there: worker,
    running_seconds, failures, expected_failures.

    A topology runs on a worker from a 'running' row until its next row; an 'error' there is a failure.
    """
    following = with_neighbour(history, "uuid", F.struct("ts", "status"), "_next", following=True,
                               chunk_rows=chunk_rows).filter((F.col("status") == TOPOLOGY_RUNNING)
                                                             & (F.col("worker") != ""))
    seconds = F.unix_seconds(F.coalesce("_next.v.ts", ts_lit(until))) - F.unix_seconds("ts")
    each = following.groupBy("uuid", "worker").agg(
        F.sum(seconds).alias("seconds"), F.count_if(F.col("_next.v.status") == TOPOLOGY_ERROR).alias("failures"))
    rates = each.groupBy("uuid").agg(F.sum("seconds").alias("all_seconds"), F.sum("failures").alias("all_failures")) \
        .filter("all_seconds > 0")
    expected = F.col("all_failures") * F.col("seconds") / F.col("all_seconds")
    return each.join(rates, "uuid").groupBy("worker").agg(
        F.sum("seconds").alias("running_seconds"), F.sum("failures").alias("failures"),
        F.sum(expected).alias("expected_failures")).filter("running_seconds > 0")
