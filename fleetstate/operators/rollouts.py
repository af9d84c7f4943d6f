"""What became of assignments and new configs, from the replayed topology log.

Both take the per-command rows of :class:`TopologyFold` (``applied``) and look along a uuid's
commands with :class:`KeyedScan`, so a busy topology is spread over many tasks. ``log`` may give the
log that was replayed: it tells which topologies are busy without another replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import TOPOLOGY_ERROR, TOPOLOGY_RUNNING, TOPOLOGY_WAITING
from fleetstate.functions.times import plus_seconds, to_seconds, ts_lit
from fleetstate.operators.scan import ROWS_PER_CHUNK, KeyedScan

APPLIED = "outcome = 'applied'"
DAY_S = 86_400


def assignment_results(applied: DataFrame, chunk_rows: int = ROWS_PER_CHUNK,
                       log: DataFrame | None = None) -> DataFrame:
    """How each applied assignment ended: seq, uuid, worker, assigned_at, result, seconds.

    It is settled by the next command that assigns again, deletes the topology or leaves it with
    another status than 'waiting'. Read backwards, that is the last such command seen.
    """
    op, status = F.col("op"), F.col("status")
    result = (F.when((op == "assign") & F.expr(APPLIED), "reassigned").when((op == "delete") & F.expr(APPLIED), "deleted")
              .when(~F.col("exists_after") | (status == TOPOLOGY_WAITING), None)
              .when(status == TOPOLOGY_RUNNING, "started").when(status == TOPOLOGY_ERROR, "failed")
              .otherwise("dropped"))
    at = to_seconds(F.col("ts"))
    rows = applied.select("uuid", "seq", at.alias("assigned_at"), "worker", result.alias("_result"),
                          ((op == "assign") & F.expr(APPLIED)).alias("_asked"))
    scan = KeyedScan("uuid", [-F.col("seq")], chunk_rows, chunk_basis=-F.col("seq"))
    settled = F.when(F.col("_result").isNotNull(), F.struct(F.col("_result").alias("result"), "assigned_at"))
    found = scan.finish(scan.last(scan.prepare(rows, log), before={"_end": settled}))
    return found.filter("_asked").select(
        "seq", "uuid", "worker", "assigned_at", F.coalesce("_end.result", F.lit("open")).alias("result"),
        (F.unix_seconds("_end.assigned_at") - F.unix_seconds("assigned_at")).alias("seconds"))


def deploy_impact(applied: DataFrame, start: dt.datetime, end: dt.datetime,
                  chunk_rows: int = ROWS_PER_CHUNK, log: DataFrame | None = None) -> DataFrame:
    """Failures in the day before and after each new config: seq, uuid, deployed_at, errors_before,
    errors_after, complete.

    Failures are counted once along the log. Each deployment reads that count at three places: its
    own, a day earlier and a day later. So no deployment is paired with its failures.
    """
    configs = KeyedScan("uuid", "seq", chunk_rows)
    seen = configs.finish(configs.last(
        configs.prepare(applied, log), before={"_config": F.col("config_text")}))
    new = (F.col("op") == "register") & F.col("exists_before") & ~F.col("config_text").eqNullSafe(F.col("_config"))
    failed = (F.col("op") == "set_status") & F.expr(APPLIED) & (F.col("status") == TOPOLOGY_ERROR)

    def place(name: str, shift_s: int, tie: int) -> Column:
        """At equal times, a day earlier comes before all failures and a day later after them."""
        return F.struct(F.lit(name).alias("at"), plus_seconds(F.col("ts"), shift_s).alias("ts"),
                        F.lit(tie).alias("tie"))

    reads = F.array(place("before", -DAY_S, -1), place("own", 0, 0), place("after", DAY_S, 1))
    marks = F.when(new, reads).when(failed, F.array(place("failure", 0, 0)))
    places = seen.select("uuid", "seq", F.col("ts").alias("deployed_at"), F.explode(marks).alias("m")) \
        .select("uuid", "seq", "deployed_at", "m.*")
    micros = F.unix_micros("ts")
    scan = KeyedScan("uuid", [micros, F.col("tie"), F.col("seq")], chunk_rows, chunk_basis=micros)
    counted = scan.total(scan.prepare(places, log), "n", (F.col("at") == "failure").cast("int"))

    def count(name: str) -> Column:
        return F.max(F.when(F.col("at") == name, F.col("n")))

    whole = (plus_seconds(F.col("deployed_at"), -DAY_S) >= ts_lit(start)) \
        & (plus_seconds(F.col("deployed_at"), DAY_S) <= ts_lit(end))
    return counted.filter(F.col("at") != "failure").groupBy("uuid", "seq", "deployed_at").agg(
        (count("own") - count("before")).alias("errors_before"),
        (count("after") - count("own")).alias("errors_after")) \
        .select("seq", "uuid", "deployed_at", "errors_before", "errors_after", whole.alias("complete"))
