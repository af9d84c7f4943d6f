"""Registries built in two runs: the first stops at a cut-off and saves its state, the second
restarts from what the first saved.

Each run writes under a fresh folder of the shared checkpoint location: the registry after the
run, the seqs it applied (the checkpoint), and for topologies the history and messages it
produced. Run 2 reads run 1's registry back from storage, so nothing but files connects the
runs, and applies only commands whose seq is not in run 1's checkpoint. The replay itself drops
copies of a command, and runs once for all that a run writes.

Most of what is left lies above every seq of the checkpoint and needn't be looked up there. Of the
commands below, only the seqs are shuffled to find those that run 1 lacked, such as late ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.functions.times import ts_lit
from fleetstate.operators.topologies import TopologyFold
from fleetstate.operators.workers import WorkerFold
from fleetstate.plans.registry import topology_commands, worker_commands
from fleetstate.session import new_run_dir, written
from fleetstate.sources.tables import read_table, topology_registry, worker_registry


def not_applied(commands: DataFrame, run: str) -> DataFrame:
    """The commands that the checkpoint of the earlier ``run`` lacks."""
    applied = commands.sparkSession.read.parquet(f"{run}/applied")
    top = applied.agg(F.max("seq")).first()[0]
    if top is None:
        return commands
    seq = F.col("seq")
    below = commands.filter(seq <= top)
    missed = written(below.select("seq").join(applied, "seq", "left_anti"), f"{run}/missed")
    return commands.filter((seq > top) | seq.isNull()).unionByName(below.join(missed, "seq", "left_semi"))


def _run(spark: SparkSession, fold_cls, state: DataFrame, pending: DataFrame, log: DataFrame, out: str,
         chunk_rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    fold = fold_cls(state, pending, chunk_rows, log=log)
    fold.applied = fold.applied.persist(StorageLevel.MEMORY_AND_DISK)
    fold.state().write.parquet(f"{out}/registry")
    fold.outcomes().select("seq").write.parquet(f"{out}/applied")
    for name in extra:
        getattr(fold, name)().write.parquet(f"{out}/{name}")
    fold.applied.unpersist()
    return spark.read.parquet(f"{out}/registry")


def resume_workers(spark: SparkSession, base: str, cut: dt.datetime,
                   chunk_rows: int) -> DataFrame:
    work = new_run_dir(spark, "resume-workers")
    log = read_table(spark, base, "worker_commands")
    cmds = worker_commands(spark, base, replays=True)
    first = cmds.filter(F.col("ts") < ts_lit(cut))
    _run(spark, WorkerFold, worker_registry(spark, base), first, log, f"{work}/run1", chunk_rows)
    # Run 2: restart from the saved registry and checkpoint only.
    saved = spark.read.parquet(f"{work}/run1/registry")
    return _run(spark, WorkerFold, saved, not_applied(cmds, f"{work}/run1"), log, f"{work}/run2", chunk_rows)


def resume_topologies(spark: SparkSession, base: str, cut: dt.datetime,
                      chunk_rows: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (registry after run 2, history of both runs, messages of both runs)."""
    work = new_run_dir(spark, "resume-topologies")
    log = read_table(spark, base, "topology_commands")
    cmds = topology_commands(spark, base, replays=True)
    first = cmds.filter(F.col("ts") < ts_lit(cut))
    extra = ("history", "messages")
    _run(spark, TopologyFold, topology_registry(spark, base), first, log, f"{work}/run1",
         chunk_rows, extra)
    saved = spark.read.parquet(f"{work}/run1/registry")
    rest = not_applied(cmds, f"{work}/run1")
    final = _run(spark, TopologyFold, saved, rest, log, f"{work}/run2", chunk_rows, extra)
    hist = spark.read.parquet(f"{work}/run1/history", f"{work}/run2/history")
    msgs = spark.read.parquet(f"{work}/run1/messages", f"{work}/run2/messages")
    return final, hist, msgs
