"""Registry jobs: replay the command logs over the registry snapshots.

Each job takes the folder that holds the stored tables and returns a DataFrame. Parameters such
as ``now`` or a cut-off time default to the values the data set is built around and can be
overridden. ``chunk_rows`` sets how finely a key's log is split (see ``KeyedScan``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from fleetstate.constants import WORKER_ALIVE, utc
from fleetstate.functions.json import parse_config
from fleetstate.functions.times import to_seconds, ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK
from fleetstate.operators.topologies import TopologyFold
from fleetstate.operators.workers import SNAPSHOT_OP, WorkerFold
from fleetstate.sources.ingest import (
    drop_replays, valid_topology_commands_with_replays, valid_worker_commands_with_replays)
from fleetstate.sources.schemas import TOPOLOGY_STATE
from fleetstate.sources.tables import read_table, topology_registry, worker_registry

NOW = utc(2024, 3, 15)
MIDPOINT = utc(2024, 3, 8)


def _narrowed(commands: DataFrame, ops: tuple[str, ...] | None, as_of: dt.datetime | None) -> DataFrame:
    """Filter a raw log before replays are removed: copies are equal, so both orders agree, and
    this one reaches the scan."""
    if ops is not None:
        commands = commands.filter(F.col("op").isin(*ops))
    return commands if as_of is None else commands.filter(F.col("ts") <= ts_lit(as_of))


def worker_commands(spark: SparkSession, base: str, ops: tuple[str, ...] | None = None,
                    as_of: dt.datetime | None = None, replays: bool = False) -> DataFrame:
    """Valid worker commands, one per seq. ``replays`` keeps copies, for jobs that only take a
    first, last or distinct value and so needn't shuffle the log to remove them."""
    valid = valid_worker_commands_with_replays(
        _narrowed(read_table(spark, base, "worker_commands"), ops, as_of))
    return valid if replays else drop_replays(valid)


def topology_commands(spark: SparkSession, base: str, ops: tuple[str, ...] | None = None,
                      as_of: dt.datetime | None = None, replays: bool = False) -> DataFrame:
    """Valid topology commands, one per seq; see :func:`worker_commands`."""
    valid = valid_topology_commands_with_replays(
        _narrowed(read_table(spark, base, "topology_commands"), ops, as_of))
    return valid if replays else drop_replays(valid)


def worker_fold(spark: SparkSession, base: str, ops: tuple[str, ...] | None = None,
                as_of: dt.datetime | None = None,
                chunk_rows: int = ROWS_PER_CHUNK) -> WorkerFold:
    cmds = worker_commands(spark, base, ops, as_of, replays=True)
    log = read_table(spark, base, "worker_commands")
    return WorkerFold(worker_registry(spark, base), cmds, chunk_rows, as_of, log)


def topology_fold(spark: SparkSession, base: str, ops: tuple[str, ...] | None = None,
                  as_of: dt.datetime | None = None,
                  chunk_rows: int = ROWS_PER_CHUNK) -> TopologyFold:
    cmds = topology_commands(spark, base, ops, as_of, replays=True)
    log = read_table(spark, base, "topology_commands")
    return TopologyFold(topology_registry(spark, base), cmds, chunk_rows, as_of, log)


# Worker registry -------------------------------------------------------------------------

def worker_state(spark: SparkSession, base: str,
                 chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The worker registry after the whole command log."""
    return worker_fold(spark, base, chunk_rows=chunk_rows).state()


def worker_command_outcomes(spark: SparkSession, base: str,
                            chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The outcome of every valid worker command."""
    return worker_fold(spark, base, chunk_rows=chunk_rows).outcomes()


def worker_history(spark: SparkSession, base: str,
                   chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Audit rows the worker log adds: one after-image per registration or status change."""
    return worker_fold(spark, base, chunk_rows=chunk_rows).history()


def worker_state_as_of(spark: SparkSession, base: str, as_of: dt.datetime = MIDPOINT,
                       chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The worker registry as it stood at ``as_of`` (commands with ts at or before it)."""
    return worker_fold(spark, base, as_of=as_of, chunk_rows=chunk_rows).state()


# Topology registry -----------------------------------------------------------------------

def topology_state(spark: SparkSession, base: str,
                   chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The topology registry after the whole command log."""
    return topology_fold(spark, base, chunk_rows=chunk_rows).state()


def topology_command_outcomes(spark: SparkSession, base: str,
                              chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    return topology_fold(spark, base, chunk_rows=chunk_rows).outcomes()


def topology_history(spark: SparkSession, base: str,
                     chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    return topology_fold(spark, base, chunk_rows=chunk_rows).history()


def topology_stop_messages(spark: SparkSession, base: str,
                           chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    return topology_fold(spark, base, chunk_rows=chunk_rows).messages()


def topology_state_as_of(spark: SparkSession, base: str, as_of: dt.datetime = MIDPOINT,
                         chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    return topology_fold(spark, base, as_of=as_of, chunk_rows=chunk_rows).state()


# Single-operation jobs -------------------------------------------------------------------
#
# Each equals the full fold restricted to one kind of command, but needs no replay: with one
# kind of command the result per key depends only on an aggregate of that key's commands
# (the last write, the first insert), which Spark combines partially before the shuffle.

def _last_by_seq(df: DataFrame, key: str, *cols: str) -> DataFrame:
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_last"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in cols]))


def register_workers(spark: SparkSession, base: str) -> DataFrame:
    """Registers alone: each sets 'alive', '' and last_ping, inserting absent workers."""
    regs = worker_commands(spark, base, ("register",), replays=True)
    last = _last_by_seq(regs, "name", "ts").select(
        "name", F.lit("alive").alias("status"), F.lit("").alias("lstatus"),
        to_seconds(F.col("ts")).alias("last_ping"))
    reg = worker_registry(spark, base)
    kept = reg.join(last.select("name"), on="name", how="left_anti")
    return kept.unionByName(last)


def apply_heartbeats(spark: SparkSession, base: str, revive: bool = False) -> DataFrame:
    """Pings and polls alone: last_ping of known workers. With ``revive`` a heartbeat also makes
    its worker 'alive'; otherwise status never changes."""
    beats = worker_commands(spark, base, ("ping", "poll"), replays=True)
    last = _last_by_seq(beats, "name", "ts").withColumnRenamed("ts", "_ts")
    reg = worker_registry(spark, base)
    revived = F.lit(revive) & F.col("_ts").isNotNull()
    return (reg.join(last, on="name", how="left")
            .select("name", F.when(revived, F.lit(WORKER_ALIVE)).otherwise(F.col("status"))
                    .alias("status"), "lstatus",
                    F.coalesce(to_seconds(F.col("_ts")), F.col("last_ping")).alias("last_ping")))


def set_worker_status(spark: SparkSession, base: str) -> DataFrame:
    """Status and leadership changes alone, applied to known workers."""
    cmds = worker_commands(spark, base, ("set_status", "set_lstatus"), replays=True)
    seq = F.col("seq")
    agg = cmds.groupBy("name").agg(
        F.max_by(F.col("status"), F.when(F.col("op") == "set_status", seq)).alias("_status"),
        F.max_by(F.col("lstatus"), F.when(F.col("op") == "set_lstatus", seq)).alias("_lstatus"),
        F.max_by(F.col("ts"), seq).alias("_ts"),
        F.count_if(F.col("op") == "set_status").alias("_ns"),
        F.count_if(F.col("op") == "set_lstatus").alias("_nl"))
    reg = worker_registry(spark, base)
    j = reg.join(agg, on="name", how="left")
    return j.select(
        "name",
        F.when(F.col("_ns") > 0, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_nl") > 0, F.col("_lstatus")).otherwise(F.col("lstatus")).alias("lstatus"),
        F.coalesce(to_seconds(F.col("_ts")), F.col("last_ping")).alias("last_ping"))


def delete_workers(spark: SparkSession, base: str) -> DataFrame:
    """Deletes alone: a worker named by a delete goes only if its status is 'unloaded'."""
    named = (worker_commands(spark, base, ("delete",), replays=True)
             .select("name").distinct())
    reg = worker_registry(spark, base)
    gone = reg.filter(F.col("status") == "unloaded").join(named, on="name", how="left_semi")
    return reg.join(gone.select("name"), on="name", how="left_anti")


def _typed_state_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPOLOGY_STATE])


def register_topologies(spark: SparkSession, base: str) -> DataFrame:
    """Registers alone: new uuids inserted unassigned and disabled; known ones get the config."""
    regs = topology_commands(spark, base, ("register",), replays=True)
    agg = regs.groupBy("uuid").agg(
        F.max_by(F.col("config"), F.col("seq")).alias("_config"),
        F.min_by(F.col("ts"), F.col("seq")).alias("_first_ts"))
    agg = agg.withColumn("_p", parse_config(F.col("_config")))
    reg = topology_registry(spark, base)
    updated = (reg.join(agg, on="uuid", how="left")
               .withColumn("config", F.coalesce(F.col("_config"), F.col("config")))
               .withColumn("weight", F.when(F.col("_config").isNotNull(), F.col("_p.weight"))
                           .otherwise(F.col("weight")))
               .withColumn("worker_affinity", F.when(F.col("_config").isNotNull(),
                                                     F.col("_p.worker_affinity"))
                           .otherwise(F.col("worker_affinity"))))
    new = agg.join(reg.select("uuid"), on="uuid", how="left_anti").select(
        "uuid", F.col("_config").alias("config"), F.lit("unassigned").alias("status"),
        F.lit(None).cast("string").alias("worker"), F.col("_p.weight").alias("weight"),
        F.col("_p.worker_affinity").alias("worker_affinity"),
        to_seconds(F.col("_first_ts")).alias("last_ping"),
        F.lit(None).cast("string").alias("error"), F.lit(False).alias("enabled"),
        F.lit(None).cast("int").alias("pid"))
    return _typed_state_columns(updated).unionByName(_typed_state_columns(new))


def _apply_last(spark: SparkSession, base: str, ops: tuple[str, ...], filt=None,
                **sets) -> DataFrame:
    """Join each known topology to its last command among ``ops`` and set columns from it."""
    cmds = topology_commands(spark, base, ops, replays=True)
    reg = topology_registry(spark, base)
    if filt is not None:
        cmds = cmds.join(reg.select("uuid", F.col("worker").alias("_cur")), on="uuid")
        cmds = cmds.filter(filt)
    cols = ["ts", "op", "worker", "status", "error", "pid"]
    last = (cmds.groupBy("uuid").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_c")))
    j = reg.join(last, on="uuid", how="left")
    hit = F.col("_c").isNotNull()
    out = j.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in sets.items()})
    return _typed_state_columns(out)


def assign_topologies(spark: SparkSession, base: str) -> DataFrame:
    return _apply_last(spark, base, ("assign",), worker=F.col("_c.worker"),
                       status=F.lit("waiting"), last_ping=to_seconds(F.col("_c.ts")))


def set_topology_status(spark: SparkSession, base: str) -> DataFrame:
    """Guarded status changes alone; the guard compares with the registry's worker."""
    arg = F.col("worker")
    guard = F.coalesce(arg.isNull() | (arg == "") | (arg == F.col("_cur")), F.lit(False))
    return _apply_last(spark, base, ("set_status",), filt=guard, status=F.col("_c.status"),
                       error=F.col("_c.error"), last_ping=to_seconds(F.col("_c.ts")))


def set_topology_pid(spark: SparkSession, base: str) -> DataFrame:
    return _apply_last(spark, base, ("set_pid",), pid=F.col("_c.pid"),
                       last_ping=to_seconds(F.col("_c.ts")))


def toggle_topologies(spark: SparkSession, base: str) -> DataFrame:
    return _apply_last(spark, base, ("enable", "disable"), enabled=F.col("_c.op") == "enable")


def clear_topology_errors(spark: SparkSession, base: str) -> DataFrame:
    """clear_error alone: the first one on a topology in 'error' resets it; later ones find
    'unassigned' and change nothing."""
    cmds = topology_commands(spark, base, ("clear_error",), replays=True)
    first = cmds.groupBy("uuid").agg(F.min_by(F.col("ts"), F.col("seq")).alias("_ts"))
    reg = topology_registry(spark, base)
    j = reg.join(first, on="uuid", how="left")
    hit = F.col("_ts").isNotNull() & F.coalesce(F.col("status") == "error", F.lit(False))
    return _typed_state_columns(j.withColumns({
        "status": F.when(hit, F.lit("unassigned")).otherwise(F.col("status")),
        "error": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("error")),
        "last_ping": F.when(hit, to_seconds(F.col("_ts"))).otherwise(F.col("last_ping")),
    }))


def stop_topologies(spark: SparkSession, base: str) -> DataFrame:
    """stop and kill alone: a topology with a worker is disabled; others stay as they are."""
    named = (topology_commands(spark, base, ("stop", "kill"), replays=True)
             .select("uuid").distinct().withColumn("_hit", F.lit(True)))
    reg = topology_registry(spark, base)
    j = reg.join(named, on="uuid", how="left")
    has_worker = F.col("worker").isNotNull() & (F.col("worker") != "")
    hit = F.coalesce(F.col("_hit") & has_worker, F.lit(False))
    return _typed_state_columns(j.withColumn(
        "enabled", F.when(hit, F.lit(False)).otherwise(F.col("enabled"))))


def delete_topologies(spark: SparkSession, base: str) -> DataFrame:
    named = (topology_commands(spark, base, ("delete",), replays=True)
             .select("uuid").distinct())
    reg = topology_registry(spark, base)
    return _typed_state_columns(reg.join(named, on="uuid", how="left_anti"))


# Day-by-day registries ---------------------------------------------------------------------

def daily_worker_snapshots(spark: SparkSession, base: str,
                           first_day: dt.date = dt.date(2024, 3, 1),
                           last_day: dt.date = dt.date(2024, 3, 14),
                           chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """The registry at the end of every day from ``first_day`` to ``last_day``.

    Only commands of these days are applied.

    One replay of the log gives every command's after-image; the last after-image of each
    (worker, day) is that day's end state, and it holds on the following days until the
    worker's next active day. Each day therefore equals the registry as of just before the
    next midnight, without replaying the log once per day.
    """
    first, last = F.lit(first_day), F.lit(last_day)
    log = read_table(spark, base, "worker_commands")
    asked = worker_commands(spark, base, replays=True).filter(F.to_date("ts").between(first, last))
    fold = WorkerFold(worker_registry(spark, base), asked, chunk_rows, log=log)
    # Snapshot rows come before every command and count from the first day, whatever their ping.
    day = F.when(F.col("op") == SNAPSHOT_OP, first).otherwise(F.to_date("ts"))
    per_day = (fold.applied.withColumn("day", day)
               .groupBy("name", "day")
               .agg(F.max_by(F.struct("exists_after", "status", "lstatus", "last_ping"),
                             F.col("seq")).alias("r")))
    nxt = F.lead("day").over(Window.partitionBy("name").orderBy("day"))
    until = F.coalesce(F.date_sub(nxt, 1), last)
    return (per_day.withColumn("_until", until)
            .filter(F.col("r.exists_after"))
            .select(F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("day"), "name",
                    "r.status", "r.lstatus", "r.last_ping"))


# Restartable runs ------------------------------------------------------------------------

def resume_worker_state(spark: SparkSession, base: str, cut: dt.datetime = MIDPOINT,
                        chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Run 1 applies commands before ``cut`` and saves the registry and the applied commands;
    run 2 restarts from what run 1 saved and applies the commands not yet applied."""
    from fleetstate.plans.resume import resume_workers
    return resume_workers(spark, base, cut, chunk_rows)


def resume_topology_state(spark: SparkSession, base: str, cut: dt.datetime = MIDPOINT,
                          chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    from fleetstate.plans.resume import resume_topologies
    return resume_topologies(spark, base, cut, chunk_rows)[0]
