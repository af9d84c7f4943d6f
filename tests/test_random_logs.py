"""Registry folds on random command logs: many short adversarial sequences in one run.

Each key gets a random sequence of commands with arguments drawn from small pools, so guards,
repeated clear_error, delete-then-register and null writes occur often. Keys start in the
snapshot or not. Sequence numbers are spread over a wide range and chunk widths are tiny, so a
key's log crosses many chunks.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from fleetstate.operators.topologies import TopologyFold
from fleetstate.operators.workers import WorkerFold
from fleetstate.sources.schemas import TOPOLOGY_COMMANDS, WORKER_COMMANDS
from tests import models

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _seqs(rng, n):
    return sorted(rng.sample(range(1, 10**9), n))


def _worker_log(rng, keys=150):
    snap, cmds = [], []
    for k in range(keys):
        name = f"w{k}"
        if rng.random() < 0.5:
            snap.append((k, name, rng.choice(["alive", "dead", "unloaded", "closing"]),
                         T0, rng.choice(["", "leader"])))
        n = rng.randint(1, 9)
        for seq in _seqs(rng, n):
            op = rng.choice(["register", "ping", "poll", "set_status", "set_lstatus", "delete",
                             "delete", "set_status"])
            st = rng.choice(["alive", "unloaded", "dead", "Unloaded"]) if op == "set_status" else None
            ls = rng.choice(["", "leader", "candidate"]) if op == "set_lstatus" else None
            cmds.append((seq * 1000 + k, T0 + dt.timedelta(seconds=seq / 1000), name, op, st, ls))
    return snap, cmds


def _topology_log(rng, keys=150):
    snap, cmds = [], []
    for k in range(keys):
        uuid = f"t{k}"
        if rng.random() < 0.5:
            snap.append((k, uuid, '{"general": {"weight": 2}}',
                         rng.choice(["error", "running", "waiting", "unassigned"]),
                         rng.choice([None, "", "w1", "w2"]), 2.0, "w1,,w2", T0,
                         rng.choice([None, "boom"]), rng.choice([0, 1]),
                         rng.choice([None, 7])))
        n = rng.randint(1, 9)
        for seq in _seqs(rng, n):
            op = rng.choice(["register", "assign", "set_status", "set_status", "set_pid", "enable",
                             "disable", "clear_error", "clear_error", "stop", "kill", "delete"])
            cfg = (rng.choice(['{"general": {"weight": 0}}',
                               '// c\n{"general": {"weight": 3, "worker_affinity": ["w2"]}}'])
                   if op == "register" else None)
            worker = (rng.choice(["w1", "w2"]) if op == "assign"
                      else rng.choice([None, "", "w1", "w2"]) if op == "set_status" else None)
            status = rng.choice(["error", "running", "waiting"]) if op == "set_status" else None
            error = rng.choice([None, "bad"]) if op == "set_status" else None
            pid = rng.choice([None, 11, 12]) if op == "set_pid" else None
            cmds.append((seq * 1000 + k, T0 + dt.timedelta(seconds=seq / 1000), uuid, op, cfg,
                         worker, status, error, pid))
    return snap, cmds


@pytest.mark.parametrize("seed,width", [(1, 50_000_000), (2, 7_000_000_000)])
def test_random_worker_logs(spark, seed, width):
    rng = random.Random(seed)
    snap, cmds = _worker_log(rng)
    snap_df = spark.createDataFrame(snap, "id long, name string, status string, "
                                          "last_ping timestamp, lstatus string")
    cmd_df = spark.createDataFrame(cmds, WORKER_COMMANDS)
    fold = WorkerFold(snap_df.drop("id"), cmd_df, chunk_rows=width)
    spdf = pd.DataFrame(snap, columns=["id", "name", "status", "last_ping", "lstatus"])
    spdf["last_ping"] = pd.to_datetime(spdf["last_ping"], utc=True)
    cpdf = pd.DataFrame(cmds, columns=[f.name for f in WORKER_COMMANDS.fields])
    cpdf["ts"] = pd.to_datetime(cpdf["ts"], utc=True)
    state, outcomes, history = models.worker_model(spdf, cpdf.sort_values("seq"))
    got = {r.name: (r.status, r.lstatus, pd.Timestamp(r.last_ping)) for r in fold.state().collect()}
    want = {k: (v[0], v[1], pd.Timestamp(v[2]).tz_convert(None)) for k, v in state.items()}
    assert got == want
    assert {r.seq: r.outcome for r in fold.outcomes().collect()} == outcomes
    assert len(fold.history().collect()) == len(history)


@pytest.mark.parametrize("seed,width", [(3, 50_000_000), (4, 7_000_000_000)])
def test_random_topology_logs(spark, seed, width):
    rng = random.Random(seed)
    snap, cmds = _topology_log(rng)
    cols = ["id", "uuid", "config", "status", "worker", "weight", "worker_affinity", "last_ping",
            "error", "enabled", "pid"]
    snap_df = spark.createDataFrame(
        snap, "id long, uuid string, config string, status string, worker string, weight double, "
              "worker_affinity string, last_ping timestamp, error string, enabled int, pid int")
    from fleetstate.sources.tables import typed_topologies
    typed = typed_topologies(snap_df).drop("id")
    cmd_df = spark.createDataFrame(cmds, TOPOLOGY_COMMANDS)
    fold = TopologyFold(typed, cmd_df, chunk_rows=width)
    spdf = pd.DataFrame(snap, columns=cols)
    spdf["last_ping"] = pd.to_datetime(spdf["last_ping"], utc=True)
    cpdf = pd.DataFrame(cmds, columns=[f.name for f in TOPOLOGY_COMMANDS.fields])
    cpdf["ts"] = pd.to_datetime(cpdf["ts"], utc=True)
    state, outcomes, history, messages = models.topology_model(spdf, cpdf.sort_values("seq"))

    def norm(v):
        if isinstance(v, pd.Timestamp) or isinstance(v, dt.datetime):
            t = pd.Timestamp(v)
            return t.tz_convert(None) if t.tzinfo else t
        if isinstance(v, float) and pd.isna(v):
            return None
        return v

    got = {r.uuid: {c: norm(r[c]) for c in models.TOPO_COLS} for r in fold.state().collect()}
    want = {k: {c: norm(v[c]) for c in models.TOPO_COLS} for k, v in state.items()}
    assert got == want
    assert {r.seq: r.outcome for r in fold.outcomes().collect()} == outcomes
    got_hist = sorted((r.id, r.status, r.worker, r.error, r.enabled, r.pid)
                      for r in fold.history().collect())
    want_hist = sorted((h[0], h[3], h[4], h[7], h[8], h[9]) for h in history)
    assert got_hist == want_hist
    assert sorted(r.id for r in fold.messages().collect()) == sorted(m[0] for m in messages)


def test_hot_key_is_split_into_bounded_chunks(spark):
    """One worker holds two thirds of a made-up log; its rows spread over many chunks, no chunk
    of one key holds more rows than the chunk width allows, and the fold stays exact."""
    from pyspark.sql import functions as F

    from fleetstate.operators.scan import KeyedScan

    rng = random.Random(7)
    cmds = []
    for seq in range(1, 3001):
        name = "hot" if seq % 3 else f"w{rng.randint(0, 50)}"
        op = rng.choice(["register", "ping", "set_status", "delete", "set_lstatus"])
        st = rng.choice(["alive", "unloaded"]) if op == "set_status" else None
        ls = "leader" if op == "set_lstatus" else None
        cmds.append((seq, T0 + dt.timedelta(seconds=seq), name, op, st, ls))
    df = spark.createDataFrame(cmds, WORKER_COMMANDS)
    width = 100
    scan = KeyedScan("name", "seq", width)
    sizes = scan.prepare(df).groupBy("name", "_chunk").count()
    hot = sizes.filter(F.col("name") == "hot")
    assert hot.count() >= 20
    assert sizes.agg(F.max("count")).first()[0] <= width

    empty = spark.createDataFrame([], "name string, status string, lstatus string, "
                                      "last_ping timestamp")
    fold = WorkerFold(empty, df, chunk_rows=width)
    cpdf = pd.DataFrame(cmds, columns=[f.name for f in WORKER_COMMANDS.fields])
    cpdf["ts"] = pd.to_datetime(cpdf["ts"], utc=True)
    spdf = pd.DataFrame(columns=["id", "name", "status", "last_ping", "lstatus"])
    state, outcomes, _ = models.worker_model(spdf, cpdf)
    got = {r.name: (r.status, r.lstatus) for r in fold.state().collect()}
    assert got == {k: (v[0], v[1]) for k, v in state.items()}
    assert {r.seq: r.outcome for r in fold.outcomes().collect()} == outcomes


def test_outlying_seq_leaves_chunks_even(spark):
    """One far-off value doesn't squeeze the rest of a busy key's log into a single chunk."""
    from pyspark.sql import functions as F

    from fleetstate.operators.scan import KeyedScan

    rows = [("hot", seq, 1) for seq in range(3000)] + [("hot", 1 << 60, 1), ("cold", -(1 << 60), 1)]
    scan = KeyedScan("name", "seq", 100)
    df = scan.prepare(spark.createDataFrame(rows, "name string, seq bigint, n int").repartition(7))
    sizes = [r["count"] for r in df.groupBy("name", "_chunk").count().collect()]
    assert len(sizes) >= 30 and max(sizes) <= 200
    totals = scan.total(df, "total", F.col("n")).filter("name = 'hot'").orderBy("seq").collect()
    assert [r["total"] for r in totals] == list(range(1, 3002))


def test_only_busy_keys_are_cut_and_carried(spark):
    """A log of many rows is one chunk for each ordinary key, so its rows are shuffled once and never
    stored; values are carried for the busy key alone."""
    from pyspark.sql import functions as F

    from fleetstate.operators.scan import KeyedScan

    rows = [(f"w{seq % 40}", seq) for seq in range(2000)]
    scan = KeyedScan("name", "seq", 100)
    even = scan.prepare(spark.createDataFrame(rows, "name string, seq bigint"))
    assert scan.single_chunk
    plan = scan.last(even, through={"seen": F.col("seq")})._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1

    scan = KeyedScan("name", "seq", 100)
    df = scan.prepare(spark.createDataFrame(rows + [("hot", seq) for seq in range(2000)], "name string, seq bigint"))
    chunks = {r["name"]: r["n"] for r in df.groupBy("name").agg(F.count_distinct("_chunk").alias("n")).collect()}
    assert chunks.pop("hot") >= 20 and set(chunks.values()) == {1}
    firsts = scan.last(df, through={"first": F.when(F.col("seq") < 40, F.col("seq"))})
    assert {r["first"] for r in firsts.filter("name = 'hot' AND seq >= 40").collect()} == {39}
