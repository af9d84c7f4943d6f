"""The worker registry as a fold of its command log.

Commands of one worker apply in ``seq`` order to the registry snapshot:

* ``register``: status 'alive', lstatus '' and last_ping, inserting the worker if absent;
* ``ping``, ``poll``: last_ping only (a dead worker stays dead);
* ``set_status``, ``set_lstatus``: that column and last_ping;
* ``delete``: removes the worker only if its status is exactly 'unloaded'.

Any command but ``register`` on an absent worker changes nothing. Times written are the
command's ``ts`` truncated to whole seconds.

The fold is expressed as two rounds of running "last write" scans (:class:`KeyedScan`):
``register`` rewrites all three columns, so the last write of each column is correct whenever the
worker exists, whatever happened while it was absent; existence is then the last of
``register`` (true) and ``delete`` of an 'unloaded' worker (false).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import LSTATUS_NONE, WORKER_ALIVE, WORKER_UNLOADED
from fleetstate.functions.times import to_seconds, ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan

# Order position of the snapshot's pseudo-command: before every real command.
SNAPSHOT_SEQ = -(1 << 62)
SNAPSHOT_OP = "_snapshot"


def _events(state: DataFrame, commands: DataFrame) -> DataFrame:
    snap = state.select(
        F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"),
        F.col("last_ping").alias("ts"),
        "name",
        F.lit(SNAPSHOT_OP).alias("op"),
        F.col("status").alias("a_status"),
        F.col("lstatus").alias("a_lstatus"),
        F.col("last_ping").alias("a_ping"),
    )
    cmds = commands.select(
        "seq", "ts", "name", "op",
        F.col("status").alias("a_status"),
        F.col("lstatus").alias("a_lstatus"),
        to_seconds(F.col("ts")).alias("a_ping"),
    )
    return snap.unionByName(cmds)


def written_rows(commands: DataFrame, can: Column, did: Column, columns: list[str | Column],
                 versions: bool) -> DataFrame:
    """The rows that commands wrote. With ``versions``, all commands that ``can`` write one have a row,
    and ``holds`` tells whether they ``did``."""
    rows = commands.filter(can)
    return rows.select(*columns, did.alias("holds")) if versions else rows.filter(did).select(*columns)


class WorkerFold:
    """Apply valid worker commands to a worker registry (name, status, lstatus, last_ping).

    ``applied`` holds one row per command with the worker's values right after it, whether it
    existed before and after, and its outcome: 'inserted', 'updated', 'applied', 'not_unloaded'
    or 'not_found'. ``state()``, ``outcomes()`` and ``history()`` are projections of it.
    """

    def __init__(self, state: DataFrame, commands: DataFrame,
                 chunk_rows: int = ROWS_PER_CHUNK,
                 as_of: dt.datetime | None = None, log: DataFrame | None = None):
        """Replayed copies of a command count once. ``log`` may give the stored log, to find
        busy keys without checking every command twice."""
        if as_of is not None:
            commands = commands.filter(F.col("ts") <= ts_lit(as_of))
        self.log = commands if log is None else log
        self.applied = self._apply(_events(state, commands), chunk_rows, self.log)

    @staticmethod
    def _apply(ev: DataFrame, chunk_rows: int, sized_by: DataFrame) -> DataFrame:
        op = F.col("op")
        snap = op == SNAPSHOT_OP
        scan = KeyedScan("name", "seq", chunk_rows)
        df = scan.prepare(ev, sized_by, replays=True)
        df = scan.last(df, through={
            "status": F.when(op == "register", F.lit(WORKER_ALIVE))
                       .when((op == "set_status") | snap, F.col("a_status")),
            "lstatus": F.when(op == "register", F.lit(LSTATUS_NONE))
                        .when((op == "set_lstatus") | snap, F.col("a_lstatus")),
            "last_ping": F.when(op.isin("register", "ping", "poll", "set_status", "set_lstatus")
                                | snap, F.col("a_ping")),
        })
        exists_write = (F.when((op == "register") | snap, F.lit(True))
                        .when((op == "delete") & (F.col("status") == WORKER_UNLOADED),
                              F.lit(False)))
        df = scan.last(df, through={"exists_after": exists_write},
                       before={"exists_before": exists_write})
        df = scan.finish(df)
        before = F.coalesce(F.col("exists_before"), F.lit(False))
        outcome = (F.when(op == "register",
                          F.when(before, F.lit("updated")).otherwise(F.lit("inserted")))
                   .when(~before, F.lit("not_found"))
                   .when(op == "delete",
                         F.when(F.col("status") == WORKER_UNLOADED, F.lit("applied"))
                         .otherwise(F.lit("not_unloaded")))
                   .otherwise(F.lit("applied")))
        return df.select(
            "seq", "ts", "name", "op", "status", "lstatus", "last_ping",
            before.alias("exists_before"),
            F.coalesce(F.col("exists_after"), F.lit(False)).alias("exists_after"),
            F.when(~snap, outcome).alias("outcome"),
        )

    def commands(self) -> DataFrame:
        return self.applied.filter(F.col("op") != SNAPSHOT_OP)

    def state(self) -> DataFrame:
        """The registry after all commands: one row per existing worker."""
        last = F.max_by(F.struct("exists_after", "status", "lstatus", "last_ping"), F.col("seq"))
        return (self.applied.groupBy("name").agg(last.alias("r"))
                .filter(F.col("r.exists_after"))
                .select("name", "r.status", "r.lstatus", "r.last_ping"))

    def outcomes(self) -> DataFrame:
        return self.commands().select("seq", "name", "op", "outcome")

    def history(self, versions: bool = False) -> DataFrame:
        """After-images of registrations and status changes of existing workers."""
        return written_rows(
            self.commands(), F.col("op").isin("register", "set_status", "set_lstatus"), F.col("exists_after"),
            [F.col("seq").alias("id"), to_seconds(F.col("ts")).alias("ts"), "name", "status", "lstatus"], versions)
