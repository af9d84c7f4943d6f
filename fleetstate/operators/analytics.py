"""Fleet reports over registries and command logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import TOPOLOGY_RUNNING, TOPOLOGY_WAITING


def command_counts(commands: DataFrame, source: str, window: str = "1 hour") -> DataFrame:
    """Commands per time window and op, tagged with their source log."""
    return (commands.groupBy(F.window("ts", window).start.alias("window_start"), "op")
            .agg(F.count(F.lit(1)).alias("commands"))
            .select("window_start", F.lit(source).alias("source"), "op", "commands"))


def daily_activity(commands: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact command count and an HyperLogLog++ estimate of distinct names.

    ``rsd`` is the estimate's relative standard deviation; sketches merge across tasks, so a day
    with billions of commands never gathers its names in one place.
    """
    return (commands.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("commands"),
                 F.approx_count_distinct("name", rsd).alias("workers")))


def duplicate_keys(df: DataFrame, key: str, kind: str) -> DataFrame:
    """Keys stored on more than one row: kind, key, copies and the ids in ascending order."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("copies") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("key"), "copies", "ids"))


def dangling(rows: DataFrame, id_col: str, worker_col: str, known: DataFrame,
             source: str) -> DataFrame:
    """Rows naming a worker not in ``known`` (exact text)."""
    names = known.select(F.col("name")).distinct()
    return (rows.join(names, rows[worker_col] == names["name"], "left_anti")
            .select(F.lit(source).alias("source"), F.col(id_col).alias("row_id"),
                    F.col(worker_col).alias("worker")))


def placed(topologies: DataFrame) -> DataFrame:
    """Topologies 'running' or 'waiting', enabled, on a non-empty worker."""
    return topologies.filter(F.col("status").isin(TOPOLOGY_RUNNING, TOPOLOGY_WAITING)
                             & F.col("enabled") & F.col("worker").isNotNull()
                             & (F.col("worker") != ""))


def worker_load(topologies: DataFrame) -> DataFrame:
    """Per worker: placed topologies, how many are running, and their total weight."""
    return (placed(topologies).groupBy("worker")
            .agg(F.count(F.lit(1)).alias("topologies"),
                 F.count_if(F.col("status") == TOPOLOGY_RUNNING).alias("running"),
                 F.sum(F.col("weight").cast("double")).alias("weight")))


def affinity_violations(topologies: DataFrame) -> DataFrame:
    """Topologies on a worker outside their non-empty affinity list (exact text)."""
    aff = F.col("worker_affinity")
    hit = (F.col("worker").isNotNull() & (F.col("worker") != "") & (F.size(aff) > 0)
           & ~F.array_contains(aff, F.col("worker")))
    return topologies.filter(hit).select("uuid", "status", "worker", "worker_affinity")


def registry_diff(before: DataFrame, after: DataFrame, key: str = "name") -> DataFrame:
    """Keys added, removed, or changed in status or lstatus (last_ping alone is no change)."""
    b = before.select(F.col(key), F.col("status").alias("old_status"),
                      F.col("lstatus").alias("old_lstatus"), F.lit(True).alias("_b"))
    a = after.select(F.col(key), F.col("status").alias("new_status"),
                     F.col("lstatus").alias("new_lstatus"), F.lit(True).alias("_a"))
    j = b.join(a, on=key, how="full")
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_a").isNull(), F.lit("removed"))
              .when(~F.col("old_status").eqNullSafe(F.col("new_status"))
                    | ~F.col("old_lstatus").eqNullSafe(F.col("new_lstatus")), F.lit("changed")))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(key, "change", "old_status", "new_status"))


def error_summary(commands: DataFrame) -> DataFrame:
    """Reported errors grouped by their first line, trimmed of surrounding white space."""
    first_line = F.regexp_extract(F.col("error"), r"^([^\r\n]*)", 1)
    msg = F.regexp_replace(first_line, r"(?U)^\s+|\s+$", "")
    return (commands.filter((F.col("op") == "set_status") & F.col("error").isNotNull())
            .groupBy(msg.alias("message"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("uuid").alias("topologies"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
