"""Reports that follow the fleet through time: leadership, placement, availability, programs.

Each job takes the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.constants import LSTATUS_LEADER, WORKER_ALIVE, utc
from fleetstate.functions.json import config_components
from fleetstate.functions.times import to_seconds, ts_lit
from fleetstate.operators import dataflows, failover, messages, periods, rollouts
from fleetstate.operators.scan import ROWS_PER_CHUNK
from fleetstate.operators.workers import SNAPSHOT_OP
from fleetstate.plans.fleet import SNAPSHOT_TIME, polls
from fleetstate.plans.registry import NOW, daily_worker_snapshots, topology_fold, worker_fold
from fleetstate.sources.tables import read_table, topology_registry

FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 14)


def clusters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "worker_clusters").dropDuplicates(["name"])


def with_days(keys: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Every row of ``keys`` once for each day."""
    return keys.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))


def leadership_gaps(spark: SparkSession, base: str, until: dt.datetime = SNAPSHOT_TIME,
                    chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """When clusters had no leader or several."""
    return periods.leadership_gaps(read_table(spark, base, "worker_audit"), clusters(spark, base),
                                   until, chunk_rows)


def topology_placement_history(spark: SparkSession, base: str,
                               chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Which worker each topology was on, and when."""
    return periods.placements(read_table(spark, base, "topology_audit"), chunk_rows)


def worker_availability(spark: SparkSession, base: str, start: dt.datetime = SNAPSHOT_TIME,
                        end: dt.datetime = NOW, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Seconds and share of every day that each worker was registered and 'alive'.

    Heartbeats can't change a status, so they are left out of the replay. Workers that are never
    alive on a day have a row with 0.
    """
    applied = worker_fold(spark, base, ("register", "set_status", "delete"), chunk_rows=chunk_rows).applied
    since = F.when(F.col("op") == SNAPSHOT_OP, ts_lit(start)).otherwise(to_seconds(F.col("ts")))
    alive = F.coalesce(F.col("exists_after") & (F.col("status") == WORKER_ALIVE), F.lit(False))
    states = applied.select("name", F.col("seq").alias("id"), since.alias("ts"), alive.alias("alive"))
    spans = periods.periods(states, "name", F.col("alive"), chunk_rows).filter("value").select(
        "name", "ts", F.coalesce("until", ts_lit(end)).alias("until"))
    known = applied.filter(F.col("op").isin(SNAPSHOT_OP, "register")).select("name").distinct()
    seconds = F.coalesce("seconds", F.lit(0)).cast("bigint")
    return with_days(known, start.date(), (end - dt.timedelta(seconds=1)).date()) \
        .join(periods.seconds_per_day(spans, "name", "ts", "until"), ["name", "day"], "left") \
        .select("day", "name", seconds.alias("alive_seconds"), (seconds / periods.DAY_S).alias("availability"))


def module_usage(spark: SparkSession, base: str) -> DataFrame:
    """Which programs run in the topologies' components, and how many topologies use each.

    Components are first counted per topology, so no distinct count is needed.
    """
    program = ["type", "working_dir", "cmd"]
    return topology_registry(spark, base) \
        .select("uuid", "enabled", F.explode(config_components(F.col("config"))).alias("c")) \
        .select("uuid", "enabled", *(F.coalesce(f"c.{p}", F.lit("")).alias(p) for p in program)) \
        .groupBy("uuid", "enabled", *program).agg(F.count("*").alias("n")) \
        .groupBy(*program).agg(F.sum("n").alias("components"), F.count("*").alias("topologies"),
                               F.count_if("enabled").alias("enabled_topologies"))


def check_dataflows(spark: SparkSession, base: str) -> DataFrame:
    """Which components get no data, form loops, or feed many others."""
    return dataflows.dataflows(topology_registry(spark, base))


def cluster_daily_report(spark: SparkSession, base: str, now: dt.datetime = NOW,
                         chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Workers, leaders and messages of every cluster on every day, zeros included."""
    members = clusters(spark, base)
    keys = ["cluster", "day"]
    workers = daily_worker_snapshots(spark, base, FIRST_DAY, LAST_DAY, chunk_rows).join(members, "name") \
        .groupBy(*keys).agg(F.count("*").alias("workers"),
                            F.count_if(F.col("status") == WORKER_ALIVE).alias("alive"),
                            F.count_if(F.col("lstatus") == LSTATUS_LEADER).alias("leaders"))
    sent = messages.delivery(read_table(spark, base, "message_queue"), polls(spark, base), now, chunk_rows) \
        .join(members.withColumnRenamed("name", "worker"), "worker") \
        .groupBy("cluster", F.to_date("created").alias("day")).agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("status") == messages.DELIVERED).alias("delivered"),
            F.count_if(F.col("status") == messages.EXPIRED).alias("expired"))
    grid = with_days(members.select("cluster").distinct())
    counts = ["workers", "alive", "leaders", "messages", "delivered", "expired"]
    return grid.join(workers, keys, "left").join(sent, keys, "left") \
        .select("day", "cluster", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))


def peak_worker_load(spark: SparkSession, base: str, start: dt.datetime = utc(2024, 2, 1),
                     until: dt.datetime = SNAPSHOT_TIME, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each worker's busiest moment and its average load."""
    return periods.worker_load(read_table(spark, base, "topology_audit"), start, until, chunk_rows)


def faulty_workers(spark: SparkSession, base: str, until: dt.datetime = SNAPSHOT_TIME,
                   chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Failures on each worker beside those that its topologies would have anywhere."""
    return periods.failures_by_worker(read_table(spark, base, "topology_audit"), until, chunk_rows)


def assignment_results(spark: SparkSession, base: str, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """How every assignment of a topology to a worker ended, and how long that took."""
    fold = topology_fold(spark, base, chunk_rows=chunk_rows)
    return rollouts.assignment_results(fold.applied, chunk_rows, fold.log)


def deploy_impact(spark: SparkSession, base: str, start: dt.datetime = SNAPSHOT_TIME,
                  end: dt.datetime = NOW, chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Whether topologies failed more or less often in the day after a new config."""
    fold = topology_fold(spark, base, chunk_rows=chunk_rows)
    return rollouts.deploy_impact(fold.applied, start, end, chunk_rows, fold.log)


def failover_report(spark: SparkSession, base: str, start: dt.datetime = SNAPSHOT_TIME,
                    chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """When topologies were caught on a dead worker, and when and where they ran again.

    Heartbeats change no status and are left out of the workers' replay.
    """
    workers = worker_fold(spark, base, ("register", "set_status", "delete"), chunk_rows=chunk_rows)
    topologies = topology_fold(spark, base, chunk_rows=chunk_rows)
    return failover.failovers(topologies.applied, workers.applied, start, chunk_rows, topologies.log, workers.log)
