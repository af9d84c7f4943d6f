"""The topology registry as a fold of its command log.

Commands of one uuid apply in ``seq`` order to the typed registry snapshot:

* ``register``: if absent, insert ('unassigned', disabled, null worker, error and pid); if
  present, replace only config, weight and affinity, read from the config;
* ``assign``: worker and status 'waiting';
* ``set_status``: when its worker argument is null, '' or equal to the current worker, set
  status and error (even null); otherwise nothing (``guard_failed``);
* ``set_pid``: pid, even null; ``enable``, ``disable``: the flag;
* ``clear_error``: only from status exactly 'error', gives 'unassigned' and a null error;
* ``stop``, ``kill``: only with a non-empty worker, disable and message that worker;
* ``delete``: removes the topology.

Insert, assign, applied set_status, set_pid and applied clear_error set last_ping to the
command's ``ts`` truncated to seconds. Other commands on an absent uuid get ``not_found``.

The guards read earlier state, but the dependencies layer into four rounds of running "last
write" scans (:class:`KeyedScan`): existence; then worker and pid (reset by an insert); then the
status written by insert, assign and applied set_status, with enabled, error and last_ping; then
the position of an applied clear_error (only the first clear_error after an 'error' status
applies), which clears the error and writes last_ping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import (
    MSG_KILL_TOPOLOGY, MSG_STOP_TOPOLOGY, STOP_MESSAGE_TTL_S, TOPOLOGY_ERROR,
    TOPOLOGY_UNASSIGNED, TOPOLOGY_WAITING,
)
from fleetstate.functions.affinity import affinity_text
from fleetstate.functions.json import parse_config
from fleetstate.functions.times import plus_seconds, to_seconds, ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan
from fleetstate.operators.workers import SNAPSHOT_SEQ, written_rows

_SNAP_OP = "_snapshot"


def _events(state: DataFrame, commands: DataFrame) -> DataFrame:
    snap = state.select(
        F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"),
        F.col("last_ping").alias("ts"),
        "uuid",
        F.lit(_SNAP_OP).alias("op"),
        F.col("config").alias("a_config"),
        F.col("weight").cast("double").alias("a_weight"),
        F.col("worker_affinity").alias("a_affinity"),
        F.col("worker").alias("a_worker"),
        F.col("status").alias("a_status"),
        F.col("error").alias("a_error"),
        F.col("pid").alias("a_pid"),
        F.col("enabled").alias("a_enabled"),
        F.col("last_ping").alias("a_ping"),
    )
    # Register commands reaching the fold are valid, so their configs are known to parse.
    parsed = parse_config(F.col("config"), known_valid=True)
    is_register = F.col("op") == "register"
    cmds = commands.select(
        "seq", "ts", "uuid", "op",
        F.when(is_register, F.col("config")).alias("a_config"),
        F.when(is_register, parsed["weight"]).alias("a_weight"),
        F.when(is_register, parsed["worker_affinity"]).alias("a_affinity"),
        F.col("worker").alias("a_worker"),
        F.col("status").alias("a_status"),
        F.col("error").alias("a_error"),
        F.col("pid").alias("a_pid"),
        F.lit(None).cast("boolean").alias("a_enabled"),
        to_seconds(F.col("ts")).alias("a_ping"),
    )
    return snap.unionByName(cmds)


def _v(c):
    return F.struct(c.alias("v"))


class TopologyFold:
    """Apply valid topology commands to a typed topology registry.

    ``applied`` holds one row per command with the topology's values right after it and its
    outcome: 'inserted', 'updated', 'applied', 'not_found', 'guard_failed', 'not_in_error' or
    'no_worker'. ``state()``, ``outcomes()``, ``history()`` and ``messages()`` project it.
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
        snap = op == _SNAP_OP
        seq = F.col("seq")
        scan = KeyedScan("uuid", "seq", chunk_rows)
        df = scan.prepare(ev, sized_by, replays=True)

        # Round 1: existence, config, clear_error positions.
        exists_write = F.when((op == "register") | snap, F.lit(True)).when(op == "delete",
                                                                           F.lit(False))
        clear_pos = F.when(op == "clear_error", seq)
        df = scan.last(
            df,
            through={
                "exists_after": exists_write,
                "cfg": F.when((op == "register") | snap, F.struct(
                    F.col("a_weight").alias("weight"),
                    F.col("a_affinity").alias("worker_affinity"))),
                "clear_through": clear_pos,
            },
            before={"exists_before": exists_write, "clear_before": clear_pos},
        )
        present = F.coalesce(F.col("exists_before"), F.lit(False))
        df = df.withColumn("present", present).withColumn(
            "is_insert", (op == "register") & ~F.col("present"))
        present = F.col("present")
        insert = F.col("is_insert")

        # Round 2: worker and pid; an insert resets both.
        df = scan.last(df, through={
            "wk": F.when(insert, _v(F.lit(None).cast("string")))
                   .when(((op == "assign") & present) | snap, _v(F.col("a_worker"))),
            "pd": F.when(insert, _v(F.lit(None).cast("int")))
                   .when(((op == "set_pid") & present) | snap, _v(F.col("a_pid"))),
        })
        worker = F.col("wk.v")
        arg = F.col("a_worker")
        guard_ok = F.coalesce(arg.isNull() | (arg == "") | (arg == worker), F.lit(False))
        has_worker = F.coalesce(worker.isNotNull() & (worker != ""), F.lit(False))
        df = (df.withColumn("guard_ok", guard_ok)
                .withColumn("has_worker", has_worker)
                .withColumn("applied_set", (op == "set_status") & present & F.col("guard_ok"))
                .withColumn("applied_stop", op.isin("stop", "kill") & present
                            & F.col("has_worker")))
        applied_set = F.col("applied_set")

        # Round 3: base status, enabled, error and last_ping writes.
        df = scan.last(df, through={
            "base": F.when(insert, F.struct(F.lit(TOPOLOGY_UNASSIGNED).alias("s"), seq.alias("at")))
                     .when((op == "assign") & present,
                           F.struct(F.lit(TOPOLOGY_WAITING).alias("s"), seq.alias("at")))
                     .when(applied_set | snap, F.struct(F.col("a_status").alias("s"),
                                                        seq.alias("at"))),
            "en": F.when(insert, F.lit(False))
                   .when((op == "enable") & present, F.lit(True))
                   .when(((op == "disable") & present) | F.col("applied_stop"), F.lit(False))
                   .when(snap, F.col("a_enabled")),
            "ew": F.when(insert, F.struct(F.lit(None).cast("string").alias("v"), seq.alias("at")))
                   .when(applied_set | snap, F.struct(F.col("a_error").alias("v"),
                                                      seq.alias("at"))),
            "lp": F.when(insert | snap | applied_set
                         | (op.isin("assign", "set_pid") & present),
                         F.struct(F.col("a_ping").alias("ts"), seq.alias("at"))),
        })
        base_error = F.coalesce(F.col("base.s") == TOPOLOGY_ERROR, F.lit(False))
        first_clear = F.col("clear_before").isNull() | (F.col("clear_before") < F.col("base.at"))
        df = (df.withColumn("applied_clear", (op == "clear_error") & present & base_error
                            & F.coalesce(first_clear, F.lit(False)))
                .withColumn("cleared", base_error
                            & F.coalesce(F.col("clear_through") > F.col("base.at"),
                                         F.lit(False))))

        # Round 4: time written by an applied clear_error.
        df = scan.last(df, through={"lpc": F.when(F.col("applied_clear"), F.struct(
            F.col("a_ping").alias("ts"), seq.alias("at")))})
        df = scan.finish(df)

        cleared = F.col("cleared")
        later_clear = F.coalesce(F.col("lpc.at") > F.col("lp.at"), F.lit(False))
        outcome = (F.when(op == "register",
                          F.when(present, F.lit("updated")).otherwise(F.lit("inserted")))
                   .when(~present, F.lit("not_found"))
                   .when(op == "set_status",
                         F.when(F.col("guard_ok"), F.lit("applied"))
                         .otherwise(F.lit("guard_failed")))
                   .when(op == "clear_error",
                         F.when(F.col("applied_clear"), F.lit("applied"))
                         .otherwise(F.lit("not_in_error")))
                   .when(op.isin("stop", "kill"),
                         F.when(F.col("has_worker"), F.lit("applied"))
                         .otherwise(F.lit("no_worker")))
                   .otherwise(F.lit("applied")))
        return df.select(
            "seq", "ts", "uuid", "op",
            F.col("a_config").alias("config_text"),
            F.when(cleared, F.lit(TOPOLOGY_UNASSIGNED)).otherwise(F.col("base.s")).alias("status"),
            worker.alias("worker"),
            F.col("cfg.weight").alias("weight"),
            F.col("cfg.worker_affinity").alias("worker_affinity"),
            F.when(later_clear, F.col("lpc.ts")).otherwise(F.col("lp.ts")).alias("last_ping"),
            F.when(F.coalesce(F.col("lpc.at") > F.col("ew.at"), F.lit(False)),
                   F.lit(None).cast("string")).otherwise(F.col("ew.v")).alias("error"),
            F.col("en").alias("enabled"),
            F.col("pd.v").alias("pid"),
            present.alias("exists_before"),
            F.coalesce(F.col("exists_after"), F.lit(False)).alias("exists_after"),
            F.when(~snap, outcome).alias("outcome"),
        )

    def commands(self) -> DataFrame:
        return self.applied.filter(F.col("op") != _SNAP_OP)

    def state(self) -> DataFrame:
        """The registry after all commands: one row per existing topology.

        One aggregation per uuid: the last row's values, and the last config text written
        (the config of the last register, or of the snapshot), which is the row's config.
        """
        cols = ["status", "worker", "weight", "worker_affinity", "last_ping", "error",
                "enabled", "pid"]
        last = F.max_by(F.struct("exists_after", *cols), F.col("seq"))
        text = F.col("config_text")
        config = F.max_by(text, F.when(text.isNotNull(), F.col("seq")))
        return (self.applied.groupBy("uuid").agg(last.alias("r"), config.alias("config"))
                .filter(F.col("r.exists_after"))
                .select("uuid", "config", *[F.col(f"r.{c}").alias(c) for c in cols]))

    def outcomes(self) -> DataFrame:
        return self.commands().select("seq", "uuid", "op", "outcome")

    def history(self, versions: bool = False) -> DataFrame:
        """After-images of every command that writes history on an existing topology."""
        return written_rows(
            self.commands(), F.col("op") != "delete",
            F.col("outcome").isin("inserted", "updated", "applied", "guard_failed"),
            [F.col("seq").alias("id"), to_seconds(F.col("ts")).alias("ts"), "uuid", "status", "worker", "weight",
             affinity_text(F.col("worker_affinity")).alias("worker_affinity"), "error", "enabled", "pid"], versions)

    def messages(self, versions: bool = False) -> DataFrame:
        """Stop and kill messages sent to the topology's worker by applied stop/kill commands."""
        created = to_seconds(F.col("ts"))
        return written_rows(
            self.commands(), F.col("op").isin("stop", "kill"), F.col("outcome") == "applied",
            [F.col("seq").alias("id"), "worker",
             F.when(F.col("op") == "stop", F.lit(MSG_STOP_TOPOLOGY)).otherwise(F.lit(MSG_KILL_TOPOLOGY)).alias("cmd"),
             F.to_json(F.struct("uuid")).alias("content"), created.alias("created"),
             plus_seconds(created, STOP_MESSAGE_TTL_S).alias("valid_until")], versions)
