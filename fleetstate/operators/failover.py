"""Topologies caught running on a dead worker, and where they ran again.

Both registries are given as the per-command rows of their folds (``applied``), whose ``seq`` orders
the commands of both logs together. A topology's time on a worker is cut where it is enabled or
disabled. For each enabled part, one scan over the worker's changes tells whether it was dead when
the part began, and one backwards tells when it died next; so no part is paired with all changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import TOPOLOGY_RUNNING, WORKER_DEAD
from fleetstate.functions.times import to_seconds, ts_lit
from fleetstate.operators.history import changes_only, time_scan, with_neighbour
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan
from fleetstate.session import new_run_dir, written


def _states(applied: DataFrame, start: dt.datetime) -> DataFrame:
    """The rows with ``id`` and ``ts`` in whole seconds; those of the snapshot get 0 and ``start``."""
    at = F.when(F.col("seq") < 0, ts_lit(start)).otherwise(to_seconds(F.col("ts")))
    return applied.withColumns({"id": F.greatest("seq", F.lit(0)), "ts": at})


def _parts(topologies: DataFrame, chunk_rows: int, log: DataFrame | None) -> DataFrame:
    """Stretches with the same worker and ``enabled``: uuid, id, ts, worker, enabled, next (the id that
    ends it) and run, the id at which the topology came to that worker."""
    on = F.when(F.col("exists_after") & (F.col("status") == TOPOLOGY_RUNNING) & (F.col("worker") != ""), F.col("worker"))
    rows = topologies.select("uuid", "id", "ts", on.alias("worker"), "enabled")
    parts = changes_only(rows, "uuid", ["worker", "enabled"], chunk_rows, log)
    parts = with_neighbour(parts, "uuid", F.col("id"), "next", following=True, chunk_rows=chunk_rows, log=log)
    parts = with_neighbour(parts, "uuid", F.col("worker"), "earlier", chunk_rows=chunk_rows, log=log)
    came = F.when(F.col("earlier").isNull() | ~F.col("worker").eqNullSafe(F.col("earlier.v")), F.col("id"))
    scan = time_scan("uuid", False, chunk_rows)
    return scan.finish(scan.last(scan.prepare(parts, log), through={"run": came})) \
        .withColumn("next", F.col("next.v")).drop("earlier")


def failovers(topologies: DataFrame, workers: DataFrame, start: dt.datetime,
              chunk_rows: int = ROWS_PER_CHUNK, topology_log: DataFrame | None = None,
              worker_log: DataFrame | None = None) -> DataFrame:
    """One row per run that was hit: uuid, hit_seq, worker, hit_at, restarted_at, new_worker.

    Parts and deaths are read several times, so both are written to a new folder first, and no log is
    replayed again for them. The logs may be given to tell which keys are busy.
    """
    out = new_run_dir(topologies.sparkSession, "failovers")
    parts = written(_parts(_states(topologies, start), chunk_rows, topology_log)
                    .filter(F.col("worker").isNotNull()).select("uuid", "id", "ts", "worker", "enabled", "next", "run"),
                    f"{out}/parts")
    is_dead = F.coalesce(F.col("exists_after") & (F.col("status") == WORKER_DEAD), F.lit(False))
    deaths = written(changes_only(_states(workers, start).select("name", "id", "ts", is_dead.alias("dead")),
                                  "name", ["dead"], chunk_rows, worker_log), f"{out}/deaths")
    asked = parts.filter("enabled").select("worker", "id", "ts", F.struct("uuid", "run", "next").alias("part"))
    both = asked.unionByName(deaths.withColumnRenamed("name", "worker"), allowMissingColumns=True)

    # A worker's change comes before a part that begins with the same id: both are from the snapshots.
    is_part = F.col("part").isNotNull().cast("int")
    onward = KeyedScan("worker", [F.col("id"), is_part], chunk_rows, chunk_basis=F.col("id"))
    both = onward.finish(onward.last(onward.prepare(both), through={"dead_then": F.col("dead")}))
    back = KeyedScan("worker", [-F.col("id"), -is_part], chunk_rows, chunk_basis=-F.col("id"))
    dies = F.when(F.col("dead"), F.struct("id", "ts"))
    both = back.finish(back.last(back.prepare(both), before={"death": dies}))
    in_time = F.col("part.next").isNull() | (F.col("death.id") < F.col("part.next"))
    hit = F.when(F.col("dead_then"), F.struct("id", "ts")).when(in_time, F.col("death"))
    hits = both.filter(F.col("part").isNotNull()).groupBy("part.uuid", "part.run") \
        .agg(F.min(hit).alias("hit")).filter(F.col("hit").isNotNull())

    runs = with_neighbour(parts.filter("id = run"), "uuid", F.struct("ts", "worker"), "again", following=True,
                          chunk_rows=chunk_rows)
    return hits.join(runs, ["uuid", "run"]).select(
        "uuid", F.col("hit.id").alias("hit_seq"), "worker", F.col("hit.ts").alias("hit_at"),
        F.col("again.v.ts").alias("restarted_at"), F.col("again.v.worker").alias("new_worker"))
