"""Plan shape: filters reach the Parquet scan, batch plans run no Python, windows are keyed."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetstate.constants import utc
from fleetstate.operators.topologies import TopologyFold
from fleetstate.operators.workers import WorkerFold
from fleetstate.plans import fleet, registry, tables
from fleetstate.sources.schemas import TOPOLOGY_COMMANDS, TOPOLOGY_STATE, WORKER_COMMANDS, WORKER_STATE

PUSHED = {
    "filter_equal": (tables.filter_equal, ["EqualTo(status,running)", "IsNull(error)"]),
    "filter_compare": (tables.filter_compare, ["GreaterThanOrEqual(ts", "LessThan(ts"]),
    "filter_in": (tables.filter_in, ["In(cmd"]),
    "filter_between": (tables.filter_between, ["GreaterThanOrEqual(ts", "LessThanOrEqual(ts"]),
    "filter_is": (tables.filter_is, ["IsNull(pid)", "IsNotNull(worker)"]),
}


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PUSHED))
def test_filters_are_pushed_to_the_scan(spark, small, name):
    job, fragments = PUSHED[name]
    plan = _plan(job(spark, small))
    for f in fragments:
        assert f in plan, (f, plan)


def test_projection_is_pruned(spark, small):
    plan = _plan(tables.filter_in(spark, small))
    assert "ReadSchema: struct<id:bigint,worker:string,cmd:string>" in plan


BATCH_JOBS = [
    tables.table_scan, tables.parse_configs, tables.json_payloads, tables.select_where,
    tables.ingest_topology_commands, fleet.message_delivery, fleet.worker_sessions,
    fleet.leader_report, fleet.history_changes_only, fleet.topology_status_durations,
    fleet.command_counts_per_hour, registry.register_topologies, registry.set_worker_status,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_keyed_windows(spark, small, job):
    plan = _plan(job(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(" in line and "], [" in line
            assert "], []," not in line, line


def test_versions_of_history_and_messages_need_no_join(spark):
    """A stream stores for every command whether it wrote a row; that takes no more shuffles than the replay."""
    ts = utc(2024, 3, 2)
    workers = WorkerFold(
        spark.createDataFrame([("a", "alive", "", ts)], WORKER_STATE),
        spark.createDataFrame([(1, ts, "a", "set_status", "dead", None), (2, ts, "b", "set_status", "dead", None),
                               (3, ts, "a", "ping", None, None)], WORKER_COMMANDS))
    topologies = TopologyFold(
        spark.createDataFrame([("t", "{}", "running", "a", 1.0, [], ts, None, True, 1)], TOPOLOGY_STATE),
        spark.createDataFrame([(n, ts, uuid, op, None, None, None, None, None) for n, uuid, op in
                               ((1, "t", "stop"), (2, "u", "kill"), (3, "t", "enable"), (4, "t", "delete"))],
                              TOPOLOGY_COMMANDS))
    for fold, name, want in ((workers, "history", {1: True, 2: False}),
                             (topologies, "history", {1: True, 2: False, 3: True}),
                             (topologies, "messages", {1: True, 2: False})):
        versions = getattr(fold, name)(versions=True)
        assert "Join" not in _plan(versions)
        assert _plan(versions).count("Exchange") == _plan(fold.applied).count("Exchange")
        assert {r["id"]: r["holds"] for r in versions.collect()} == want
        assert versions.filter("holds").drop("holds").collect() == getattr(fold, name)().collect()
