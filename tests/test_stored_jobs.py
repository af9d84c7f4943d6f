"""Jobs that keep their results: what they write can be read back with the declared types."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from fleetstate.plans import fleet, registry, runs, stored, tables
from fleetstate.sources.schemas import TOPOLOGY_AUDIT
from fleetstate.sources.tables import read_table
from tests import models


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name,source", [
    ("update_where", tables), ("delete_where", tables), ("upsert", tables), ("insert_rows", tables),
    ("upgrade_rows", tables), ("ingest_worker_commands", tables), ("ingest_message_queue", tables),
    ("silent_workers", fleet), ("expire_messages", fleet), ("drain_messages", fleet),
    ("next_message", fleet), ("enqueue_messages", fleet), ("topology_history", registry)])
def test_stored_table_equals_the_computed_one(spark, small, name, source):
    kept, computed = getattr(stored, name)(spark, small), getattr(source, name)(spark, small)
    assert kept.columns == computed.columns and kept.inputFiles()
    assert _rows(kept) == _rows(computed)


def test_history_is_appended_in_stored_types(spark, small, scratch_dir):
    audit = f"{scratch_dir}/audit"
    before = read_table(spark, small, "topology_audit")
    before.write.parquet(audit)
    runs.apply_topology_log(spark, small, f"{scratch_dir}/run", history_table=audit)
    after = spark.read.schema(TOPOLOGY_AUDIT).parquet(audit)
    assert len(after.collect()) == before.count() + registry.topology_history(spark, small).count()


@pytest.mark.parametrize("ops", [("register",), ("set_status", "set_lstatus"), ("delete",)])
def test_worker_commands_of_one_kind_are_written(spark, odd, scratch_dir, ops):
    """Registry, outcomes and history equal a replay of these commands one at a time."""
    commands = models.valid_worker_commands(pd.read_parquet(f"{odd}/worker_commands.parquet"))
    state, outcomes, history = models.worker_model(
        pd.read_parquet(f"{odd}/worker_snapshot.parquet"), commands[commands.op.isin(ops)])
    reg = runs.apply_worker_log(spark, odd, scratch_dir, ops=ops)
    assert {r["name"]: (r["status"], r["lstatus"]) for r in reg.collect()} \
        == {n: (v[0], v[1]) for n, v in state.items()}
    written = spark.read.parquet(f"{scratch_dir}/outcomes").collect()
    assert {r["seq"]: r["outcome"] for r in written} == outcomes
    kept = spark.read.parquet(f"{scratch_dir}/history").collect()
    assert sorted((r["id"], r["name"], r["status"], r["lstatus"]) for r in kept) \
        == sorted((h[0], *h[2:]) for h in history)


@pytest.mark.parametrize("ops", [("register",), ("assign",), ("set_status",), ("set_pid",), ("enable", "disable"),
                                 ("clear_error",), ("stop", "kill")])
def test_topology_commands_of_one_kind_are_written(spark, odd, scratch_dir, ops):
    """Outcomes, history and messages equal a replay of these commands one at a time."""
    commands = models.valid_topology_commands(pd.read_parquet(f"{odd}/topology_commands.parquet"))
    state, outcomes, history, sent = models.topology_model(
        pd.read_parquet(f"{odd}/topology_snapshot.parquet"), commands[commands.op.isin(ops)])
    reg = runs.apply_topology_log(spark, odd, scratch_dir, ops=ops)
    assert {r["uuid"]: (r["status"], r["worker"], r["enabled"], r["pid"], r["error"]) for r in reg.collect()} \
        == {u: (t["status"], t["worker"], t["enabled"], t["pid"], t["error"]) for u, t in state.items()}
    written = spark.read.parquet(f"{scratch_dir}/outcomes").collect()
    assert {r["seq"]: r["outcome"] for r in written} == outcomes
    kept = spark.read.parquet(f"{scratch_dir}/history").collect()
    assert sorted((r["id"], r["uuid"], r["status"], r["enabled"]) for r in kept) \
        == sorted((h[0], h[2], h[3], h[8]) for h in history)
    messages = spark.read.parquet(f"{scratch_dir}/messages").collect()
    assert sorted((m["id"], m["worker"], m["cmd"]) for m in messages) == sorted(m[:3] for m in sent)


@pytest.mark.parametrize("job", [
    registry.register_workers, registry.apply_heartbeats, registry.assign_topologies,
    registry.delete_workers, registry.worker_state_as_of])
def test_log_filters_reach_the_scan(spark, small, job, capsys):
    job(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(op, " in plan or "EqualTo(op," in plan or "LessThanOrEqual(ts," in plan


def test_snapshot_rows_count_from_the_first_day(spark, small):
    """Workers whose last ping lies after the first day are there from that day on."""
    day = dt.date(2024, 2, 1)
    got = registry.daily_worker_snapshots(spark, small, first_day=day, last_day=day)
    assert got.count() == registry.worker_registry(spark, small).count()
