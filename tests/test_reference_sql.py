"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from fleetstate.plans import fleet, tables

TABLE_NAMES = ["worker_snapshot", "topology_snapshot", "worker_commands", "message_queue",
               "worker_audit", "topology_audit", "worker_clusters"]

PAIRS = {
    "select_where": (tables.select_where, tables.SELECT_WHERE_SQL),
    "order_limit": (tables.order_limit, tables.ORDER_LIMIT_SQL),
    "filter_equal": (tables.filter_equal, tables.FILTER_EQUAL_SQL),
    "filter_compare": (tables.filter_compare, tables.FILTER_COMPARE_SQL),
    "filter_in": (tables.filter_in, tables.FILTER_IN_SQL),
    "filter_like": (tables.filter_like, tables.FILTER_LIKE_SQL),
    "filter_is": (tables.filter_is, tables.FILTER_IS_SQL),
    "filter_between": (tables.filter_between, tables.FILTER_BETWEEN_SQL),
    "filter_boolean": (tables.filter_boolean, tables.FILTER_BOOLEAN_SQL),
    "filter_expression": (tables.filter_expression, tables.FILTER_EXPRESSION_SQL),
    "update_where": (tables.update_where, tables.UPDATE_WHERE_SQL),
    "delete_where": (tables.delete_where, tables.DELETE_WHERE_SQL),
    "epoch_times": (tables.epoch_times, tables.EPOCH_TIMES_SQL),
    "worker_status": (tables.worker_status, tables.WORKER_STATUS_SQL),
    "dangling_references": (tables.dangling_references, tables.DANGLING_REFERENCES_SQL),
    "worker_load": (tables.worker_load, tables.WORKER_LOAD_SQL),
    "stale_workers": (fleet.stale_workers, fleet.STALE_WORKERS_SQL),
    "stale_leaders": (fleet.stale_leaders, fleet.STALE_LEADERS_SQL),
    "stale_assignments": (fleet.stale_assignments, fleet.STALE_ASSIGNMENTS_SQL),
    "orphaned_topologies": (fleet.orphaned_topologies, fleet.ORPHANED_TOPOLOGIES_SQL),
    "leadership_counts": (fleet.leadership_counts, fleet.LEADERSHIP_COUNTS_SQL),
    "expire_messages": (fleet.expire_messages, fleet.EXPIRE_MESSAGES_SQL),
    "recent_worker_history": (fleet.recent_worker_history, fleet.RECENT_WORKER_HISTORY_SQL),
    "history_changes_only": (fleet.history_changes_only, fleet.HISTORY_CHANGES_ONLY_SQL),
    "topology_status_durations": (fleet.topology_status_durations,
                                  fleet.TOPOLOGY_STATUS_DURATIONS_SQL),
    "flapping_topologies": (fleet.flapping_topologies, fleet.FLAPPING_TOPOLOGIES_SQL),
    "leader_changes": (fleet.leader_changes, fleet.LEADER_CHANGES_SQL),
    "refresh_statuses": (fleet.refresh_statuses, fleet.REFRESH_STATUSES_SQL),
    "refreshed_workers": (fleet.refreshed_workers, fleet.REFRESHED_WORKERS_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def con(request):
    base = request.getfixturevalue(request.param)
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return base, c


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, con, name):
    base, c = con
    job, sql = PAIRS[name]
    got = job(spark, base)
    want = c.execute(sql).fetchall()
    cols = [d[0] for d in c.description]
    assert cols == got.columns
    assert _rows(tuple(r) for r in got.collect()) == _rows(want)


CHUNKED = {
    "history_changes_only": (lambda s, b: fleet.history.changes_only(
        fleet.read_table(s, b, "worker_audit"), "name", ["status", "lstatus"], 60_000_000),
        fleet.HISTORY_CHANGES_ONLY_SQL),
    "topology_status_durations": (lambda s, b: fleet.history.status_durations(
        fleet.read_table(s, b, "topology_audit"), "uuid", fleet.SNAPSHOT_TIME, 60_000_000),
        fleet.TOPOLOGY_STATUS_DURATIONS_SQL),
    "flapping_topologies": (lambda s, b: fleet.history.flapping(
        fleet.read_table(s, b, "topology_audit"), "uuid", 5, 60_000_000),
        fleet.FLAPPING_TOPOLOGIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CHUNKED))
def test_history_jobs_with_minute_chunks(spark, con, name):
    base, c = con
    job, sql = CHUNKED[name]
    assert _rows(tuple(r) for r in job(spark, base).collect()) == _rows(c.execute(sql).fetchall())
