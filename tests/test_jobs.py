"""Jobs over the stored tables against brute-force versions and against the general folds."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from fleetstate.constants import utc
from fleetstate.plans import fleet, registry, tables
from tests import models


def _pd(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    t = pd.Timestamp(ts)
    return t.tz_convert(None) if t.tzinfo is not None else t


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("now", ["2024-03-15", "2024-03-08"])
def test_message_delivery_brute_force(spark, tables_dir, now):
    now = pd.Timestamp(now)
    q = _pd(tables_dir, "message_queue")
    c = _pd(tables_dir, "worker_commands")
    polls = c[(c.op == "poll") & c.name.notna()].drop_duplicates("seq")
    want = {}
    for m in q.itertuples():
        mine = polls[(polls.name == m.worker) & (polls.seq > m.id)]
        until = _naive(m.valid_until)
        if len(mine):
            p = mine.loc[mine.seq.idxmin()]
            pts = _naive(p.ts).floor("s")
            ok = pts <= until
            want[m.id] = ("delivered", pts, int(p.seq)) if ok else ("expired", None, None)
        elif until < now:
            want[m.id] = ("expired", None, None)
        else:
            want[m.id] = ("pending", None, None)
    got = {r.id: (r.status, _naive(r.delivered_at), r.poll_seq)
           for r in fleet.message_delivery(spark, tables_dir, utc(now.year, now.month, now.day), chunk_rows=3).collect()}
    assert got == want


def test_worker_sessions_brute_force(spark, tables_dir):
    cmds = models.valid_worker_commands(_pd(tables_dir, "worker_commands"))
    beats = cmds[cmds.op != "delete"].sort_values(["name", "ts"])
    want = set()
    for name, g in beats.groupby("name"):
        ts = [_naive(t) for t in g.ts]
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 30:
                want.add((name, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        want.add((name, start, last, n))
    got = {(r.name, _naive(r.session_start), _naive(r.session_end), r.heartbeats)
           for r in fleet.worker_sessions(spark, tables_dir).collect()}
    assert got == want


def _state(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


@pytest.mark.parametrize("job,ops", [
    ("register_workers", ("register",)), ("apply_heartbeats", ("ping", "poll")),
    ("set_worker_status", ("set_status", "set_lstatus")), ("delete_workers", ("delete",)),
])
def test_single_worker_ops_equal_the_fold(spark, tables_dir, job, ops):
    got = getattr(registry, job)(spark, tables_dir).select(
        "name", "status", "lstatus", "last_ping")
    want = registry.worker_fold(spark, tables_dir, ops=ops).state()
    assert _state(got, "name") == _state(want, "name")


@pytest.mark.parametrize("job,ops", [
    ("register_topologies", ("register",)), ("assign_topologies", ("assign",)),
    ("set_topology_status", ("set_status",)), ("set_topology_pid", ("set_pid",)),
    ("toggle_topologies", ("enable", "disable")), ("clear_topology_errors", ("clear_error",)),
    ("stop_topologies", ("stop", "kill")), ("delete_topologies", ("delete",)),
])
def test_single_topology_ops_equal_the_fold(spark, tables_dir, job, ops):
    got = getattr(registry, job)(spark, tables_dir)
    want = registry.topology_fold(spark, tables_dir, ops=ops).state().select(*got.columns)
    assert _state(got, "uuid") == _state(want, "uuid")


def test_as_of_and_daily_laws(spark, small):
    full = _state(registry.worker_state(spark, small), "name")
    late = _state(registry.worker_state_as_of(spark, small, utc(2030, 1, 1)), "name")
    assert full == late
    daily = registry.daily_worker_snapshots(spark, small)
    for day in (dt.date(2024, 3, 3), dt.date(2024, 3, 14)):
        end = dt.datetime.combine(day, dt.time(23, 59, 59, 999999), dt.timezone.utc)
        want = _state(registry.worker_state_as_of(spark, small, end), "name")
        got = {r.name: (r.name, r.status, r.lstatus, r.last_ping)
               for r in daily.filter(daily.day == day).collect()}
        assert got == want


def test_resumed_runs_equal_one_run(spark, small):
    assert (_state(registry.resume_worker_state(spark, small), "name")
            == _state(registry.worker_state(spark, small), "name"))
    from fleetstate.plans.resume import resume_topologies
    final, hist, msgs = resume_topologies(spark, small, registry.MIDPOINT, 1 << 20)
    assert _state(final, "uuid") == _state(registry.topology_state(spark, small), "uuid")
    assert sorted(tuple(r) for r in hist.drop("batch").collect()) == sorted(
        tuple(r) for r in registry.topology_history(spark, small).collect())
    assert sorted(tuple(r) for r in msgs.collect()) == sorted(
        tuple(r) for r in registry.topology_stop_messages(spark, small).collect())


def test_jdbc_roundtrip_is_exact(spark, odd):
    back = sorted(tuple(r) for r in tables.jdbc_roundtrip(spark, odd).collect())
    orig = sorted(tuple(r) for r in spark.read.parquet(
        os.path.join(odd, "worker_snapshot.parquet")).collect())
    assert back == orig


def test_ingest_partitions_every_seq(spark, tables_dir):
    from fleetstate.sources import ingest
    from fleetstate.sources.tables import read_table
    raw = read_table(spark, tables_dir, "topology_commands")
    clean, quarantine = ingest.ingest_topology_commands(raw)
    seqs = {r.seq for r in raw.select("seq").distinct().collect()}
    a = {r.seq for r in clean.select("seq").collect()}
    b = {r.seq for r in quarantine.select("seq").collect()}
    assert not (a & b) and a | b == seqs
    want = set(models.valid_topology_commands(_pd(tables_dir, "topology_commands")).seq)
    assert a == want


def test_enqueue_appends_with_fresh_ids(spark, small):
    from fleetstate.operators.messages import enqueue
    from fleetstate.sources.tables import read_table
    q = read_table(spark, small, "message_queue")
    new = fleet.shutdown_messages(spark, small, utc(2024, 3, 20))
    out = enqueue(q, new)
    top = q.agg({"id": "max"}).first()[0]
    added = out.filter(out.id > top)
    assert added.count() == new.count()
    assert out.select("id").distinct().count() == out.count()


def test_written_outputs(spark, small, scratch_dir):
    from fleetstate.plans import runs
    reg = runs.apply_topology_log(spark, small, f"{scratch_dir}/t",
                                  history_table=f"{scratch_dir}/history")
    assert _state(reg, "uuid") == _state(registry.topology_state(spark, small), "uuid")
    hist = spark.read.parquet(f"{scratch_dir}/history")
    assert hist.count() == registry.topology_history(spark, small).count()
    silent = runs.mark_silent_workers(spark, small, f"{scratch_dir}/w")
    marked = spark.read.parquet(f"{scratch_dir}/w/registry")
    dead = {r.name for r in marked.filter("status = 'dead'").collect()}
    assert {r.name for r in silent.collect()} <= dead
    runs.ingest_commands(spark, small, f"{scratch_dir}/i")
    assert spark.read.parquet(f"{scratch_dir}/i/worker_commands/clean").count() == \
        registry.worker_commands(spark, small).count()


def test_restart_looks_up_only_numbers_below_the_checkpoint(spark, scratch_dir):
    """Commands above the checkpoint reach run 2 unshuffled; late ones below it are still found."""
    from fleetstate.plans.resume import not_applied
    spark.createDataFrame([(n,) for n in (1, 2, 4, 6)], "seq long").write.parquet(f"{scratch_dir}/applied")
    log = [(1, "a"), (2, "a"), (3, "late"), (3, "late"), (4, "b"), (5, "late"), (6, "b"), (7, "new"), (8, "new"), (8, "new")]
    rest = not_applied(spark.createDataFrame(log, "seq long, name string"), scratch_dir)
    assert sorted(map(tuple, rest.collect())) == [r for r in log if r[1] in ("late", "new")]
    # What run 2 joins is the short list of missed numbers, not the checkpoint.
    assert sorted(r["seq"] for r in spark.read.parquet(f"{scratch_dir}/missed").collect()) == [3, 3, 5]
    assert not any("applied" in f for f in rest.inputFiles())
