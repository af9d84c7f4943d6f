"""Jobs over the fleet: liveness, leadership, the message queue, audit history and reports.

Each takes the folder of stored tables and returns a DataFrame. ``now`` and timeouts default to
the values the data set is built around.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.constants import WORKER_TIMEOUT_S, utc
from fleetstate.functions.json import parse_config
from fleetstate.functions.times import ts_lit
from fleetstate.operators import analytics, history, liveness, messages
from fleetstate.operators.scan import ROWS_PER_CHUNK
from fleetstate.plans.registry import (
    NOW, topology_commands, worker_commands, worker_fold,
)
from fleetstate.sources.tables import (
    latest_per_key, read_table, topology_registry, typed_topologies, worker_registry,
)

SNAPSHOT_TIME = utc(2024, 3, 1)
MID_POLL = utc(2024, 3, 8, 12)


# Liveness ---------------------------------------------------------------------------------

def silent_workers(spark: SparkSession, base: str, now: dt.datetime = NOW,
                   timeout_s: int = WORKER_TIMEOUT_S,
                   chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Workers of the replayed registry that are live but silent longer than the timeout."""
    state = worker_fold(spark, base, chunk_rows=chunk_rows).state()
    return (state.filter(liveness.silent(state, now, timeout_s))
            .select("name", "status", "last_ping",
                    (F.unix_seconds(ts_lit(now)) - F.unix_seconds(F.col("last_ping")))
                    .alias("silent_seconds")))


def stale_workers(spark: SparkSession, base: str, now: dt.datetime = SNAPSHOT_TIME,
                  timeout_s: int = WORKER_TIMEOUT_S) -> DataFrame:
    w = read_table(spark, base, "worker_snapshot")
    return liveness.stale_workers(w, now, timeout_s).select("id", "name", "status", "changed")


def stale_leaders(spark: SparkSession, base: str, now: dt.datetime = SNAPSHOT_TIME,
                  timeout_s: int = 10) -> DataFrame:
    w = read_table(spark, base, "worker_snapshot")
    return liveness.stale_leaders(w, now, timeout_s).select("id", "name", "lstatus", "changed")


def stale_assignments(spark: SparkSession, base: str, now: dt.datetime = SNAPSHOT_TIME,
                      timeout_s: int = 30) -> DataFrame:
    t = read_table(spark, base, "topology_snapshot")
    return liveness.stale_assignments(t, now, timeout_s).select(
        "id", "uuid", "status", "worker", "changed")


def orphaned_topologies(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "topology_snapshot")
    w = read_table(spark, base, "worker_snapshot")
    return liveness.orphaned(t, w).select("id", "uuid", "worker")


def refresh_statuses(spark: SparkSession, base: str,
                     now: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Topology rows after the four liveness rules run in order."""
    w = read_table(spark, base, "worker_snapshot")
    t = read_table(spark, base, "topology_snapshot")
    _, t2 = liveness.refresh_statuses(w, t, now)
    return t2.select("id", "uuid", "status", "worker")


def refreshed_workers(spark: SparkSession, base: str,
                      now: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Worker rows after the liveness rules (the other output of ``refresh_statuses``)."""
    w = read_table(spark, base, "worker_snapshot")
    t = read_table(spark, base, "topology_snapshot")
    return liveness.refresh_statuses(w, t, now)[0]


def leadership_counts(spark: SparkSession, base: str) -> DataFrame:
    return liveness.leadership_counts(read_table(spark, base, "worker_snapshot"))


def cluster_members(spark: SparkSession, base: str) -> DataFrame:
    """Registry workers (newest row per name) joined to their cluster; unclustered left out."""
    w = worker_registry(spark, base)
    c = read_table(spark, base, "worker_clusters").dropDuplicates(["name"])
    return w.join(c, on="name", how="inner")


def leader_report(spark: SparkSession, base: str) -> DataFrame:
    return liveness.leader_report(cluster_members(spark, base))


def heartbeats(spark: SparkSession, base: str) -> DataFrame:
    """Valid worker commands other than delete, for any name."""
    return worker_commands(spark, base).filter(F.col("op") != "delete")


def worker_sessions(spark: SparkSession, base: str,
                    timeout_s: int = WORKER_TIMEOUT_S) -> DataFrame:
    return liveness.sessions(heartbeats(spark, base), "name", "ts", timeout_s)


# Messages ---------------------------------------------------------------------------------

def polls(spark: SparkSession, base: str) -> DataFrame:
    return messages.polls_from_commands(read_table(spark, base, "worker_commands"))


def message_delivery(spark: SparkSession, base: str, now: dt.datetime = NOW,
                     chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    d = messages.delivery(q, polls(spark, base), now, chunk_rows)
    return d.select("id", "worker", "cmd", "status", "delivered_at", "poll_seq")


def delivery_counts(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Messages per delivery status."""
    return message_delivery(spark, base, now).groupBy("status").count()


def enqueue_messages(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return messages.stop_messages_for_errors(topology_registry(spark, base), now)


def shutdown_messages(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return messages.shutdown_messages(read_table(spark, base, "worker_snapshot"), now)


def expire_messages(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return messages.expire(read_table(spark, base, "message_queue"), now)


def drain_messages(spark: SparkSession, base: str, now: dt.datetime = MID_POLL,
                   chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    names = read_table(spark, base, "worker_snapshot")
    return messages.drain(q, names, now, chunk_rows)[0]


def next_message(spark: SparkSession, base: str, now: dt.datetime = MID_POLL) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    return messages.next_message(q, read_table(spark, base, "worker_snapshot"), now)


def queue_content(spark: SparkSession, base: str) -> DataFrame:
    return messages.queue_listing(read_table(spark, base, "message_queue"))


def queue_backlog(spark: SparkSession, base: str, now: dt.datetime = MID_POLL,
                  chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    return messages.backlog(q, polls(spark, base), now, chunk_rows)


def message_latency_quantiles(spark: SparkSession, base: str,
                              now: dt.datetime = NOW) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    d = messages.delivery(q, polls(spark, base), now).filter(F.col("status") == "delivered")
    return messages.latency_quantiles(d)


# Audit history ----------------------------------------------------------------------------

def recent_worker_history(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return history.recent(read_table(spark, base, "worker_audit"), "name", n)


def recent_topology_history(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return history.recent(read_table(spark, base, "topology_audit"), "uuid", n)


def history_changes_only(spark: SparkSession, base: str) -> DataFrame:
    return history.changes_only(read_table(spark, base, "worker_audit"), "name",
                                ["status", "lstatus"])


def topology_status_durations(spark: SparkSession, base: str,
                              until: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    return history.status_durations(read_table(spark, base, "topology_audit"), "uuid", until)


def flapping_topologies(spark: SparkSession, base: str, min_changes: int = 5) -> DataFrame:
    return history.flapping(read_table(spark, base, "topology_audit"), "uuid", min_changes)


def leader_changes(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "worker_audit")
    c = read_table(spark, base, "worker_clusters").dropDuplicates(["name"])
    return (history.became_leader(a).join(c, on="name", how="left")
            .select("id", "ts", "name", "cluster"))


# Reports over the command logs -------------------------------------------------------------

def command_counts_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return (analytics.command_counts(worker_commands(spark, base), "worker")
            .unionByName(analytics.command_counts(topology_commands(spark, base), "topology")))


def active_workers_approx(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_activity(worker_commands(spark, base))


def error_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.error_summary(topology_commands(spark, base))


def registry_diff(spark: SparkSession, base: str,
                  chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    before = worker_registry(spark, base)
    after = worker_fold(spark, base, chunk_rows=chunk_rows).state()
    return analytics.registry_diff(before, after)


def topology_info(spark: SparkSession, base: str) -> DataFrame:
    """Full details for every uuid the command log mentions; unknown ones flagged."""
    requests = (read_table(spark, base, "topology_commands")
                .filter(F.col("uuid").isNotNull()).select("uuid").distinct())
    snap = latest_per_key(typed_topologies(read_table(spark, base, "topology_snapshot")), "uuid")
    snap = snap.select("uuid", "status", "worker", "enabled", "error", "pid",
                       parse_config(F.col("config")).alias("p"), F.lit(True).alias("found"))
    return (requests.join(snap, on="uuid", how="left")
            .select("uuid", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "status", "worker", "enabled", "error", "pid",
                    F.col("p.config_valid").alias("config_valid"),
                    F.col("p.weight").alias("weight"),
                    F.col("p.spouts").alias("spouts"), F.col("p.bolts").alias("bolts")))


# Reference SQL: the same results stated in plain SQL over the stored tables as views.

STALE_WORKERS_SQL = """
SELECT id, name,
       CASE WHEN status IN ('alive', 'closing')
                 AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND
            THEN 'dead' ELSE status END AS status,
       coalesce(status IN ('alive', 'closing')
                AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND,
                false) AS changed
FROM worker_snapshot
"""

STALE_LEADERS_SQL = """
SELECT id, name,
       CASE WHEN lstatus <> '' AND (last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00'
                 - INTERVAL 10 SECOND OR status IS DISTINCT FROM 'alive')
            THEN '' ELSE lstatus END AS lstatus,
       coalesce(lstatus <> '' AND (last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00'
                 - INTERVAL 10 SECOND OR status IS DISTINCT FROM 'alive'), false) AS changed
FROM worker_snapshot
"""

STALE_ASSIGNMENTS_SQL = """
SELECT id, uuid,
       CASE WHEN status = 'waiting'
                 AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND
            THEN 'unassigned' ELSE status END AS status,
       worker,
       coalesce(status = 'waiting'
                AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND,
                false) AS changed
FROM topology_snapshot
"""

ORPHANED_TOPOLOGIES_SQL = """
SELECT id, uuid, worker FROM topology_snapshot t
WHERE status = 'running'
  AND EXISTS (SELECT 1 FROM worker_snapshot w WHERE w.status = 'dead' AND w.name = t.worker)
"""

LEADERSHIP_COUNTS_SQL = """
SELECT lstatus, count(*) AS workers FROM worker_snapshot GROUP BY lstatus
"""

EXPIRE_MESSAGES_SQL = """
SELECT * FROM message_queue WHERE valid_until >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""

RECENT_WORKER_HISTORY_SQL = """
SELECT * FROM (
  SELECT id, ts, name, status, lstatus,
         CAST(row_number() OVER (PARTITION BY name ORDER BY ts DESC, id DESC) AS INTEGER) AS rank
  FROM worker_audit) WHERE rank <= 100
"""

HISTORY_CHANGES_ONLY_SQL = """
SELECT id, ts, name, status, lstatus FROM (
  SELECT *, lag(status) OVER w AS ps, lag(lstatus) OVER w AS pl,
         row_number() OVER w AS rn
  FROM worker_audit WINDOW w AS (PARTITION BY name ORDER BY ts, id))
WHERE rn = 1 OR status IS DISTINCT FROM ps OR lstatus IS DISTINCT FROM pl
"""

TOPOLOGY_STATUS_DURATIONS_SQL = """
SELECT uuid, status, sum(secs) AS seconds, count(*) AS entries FROM (
  SELECT uuid, status,
         epoch(coalesce(lead(ts) OVER (PARTITION BY uuid ORDER BY ts, id),
                        TIMESTAMPTZ '2024-03-01 00:00:00+00'))::BIGINT - epoch(ts)::BIGINT AS secs
  FROM topology_audit)
GROUP BY uuid, status
"""

FLAPPING_TOPOLOGIES_SQL = """
SELECT uuid, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes FROM (
  SELECT *, lag(status) OVER (PARTITION BY uuid ORDER BY ts, id) AS prev FROM topology_audit)
WHERE prev IS NOT NULL AND status IS DISTINCT FROM prev
GROUP BY 1, 2 HAVING count(*) >= 5
"""

LEADER_CHANGES_SQL = """
SELECT a.id, a.ts, a.name, c.cluster FROM (
  SELECT *, lag(lstatus) OVER (PARTITION BY name ORDER BY ts, id) AS prev FROM worker_audit) a
LEFT JOIN (SELECT DISTINCT name, cluster FROM worker_clusters) c ON a.name = c.name
WHERE a.lstatus = 'leader' AND (a.prev IS NULL OR a.prev <> 'leader')
"""

REFRESH_STATUSES_SQL = """
WITH w AS (
  SELECT name,
         CASE WHEN status IN ('alive', 'closing')
                   AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND
              THEN 'dead' ELSE status END AS status
  FROM worker_snapshot),
t AS (
  SELECT id, uuid, worker,
         CASE WHEN status = 'waiting'
                   AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND
              THEN 'unassigned' ELSE status END AS status
  FROM topology_snapshot)
SELECT id, uuid,
       CASE WHEN status = 'running'
                 AND EXISTS (SELECT 1 FROM w WHERE w.status = 'dead' AND w.name = t.worker)
            THEN 'unassigned' ELSE status END AS status,
       worker
FROM t
"""


def worker_uptime(spark: SparkSession, base: str,
                  timeout_s: int = WORKER_TIMEOUT_S) -> DataFrame:
    """Per worker and day: seconds covered by heartbeat sessions, and how many sessions."""
    return liveness.daily_uptime(worker_sessions(spark, base, timeout_s))


def message_delivery_by_worker(spark: SparkSession, base: str,
                               now: dt.datetime = NOW) -> DataFrame:
    """Per addressed worker: delivered, expired and pending messages, and the median delay."""
    q = read_table(spark, base, "message_queue")
    return messages.delivery_by_worker(messages.delivery(q, polls(spark, base), now))

REFRESHED_WORKERS_SQL = """
WITH w AS (
  SELECT id, name, last_ping, lstatus,
         CASE WHEN status IN ('alive', 'closing')
                   AND last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 SECOND
              THEN 'dead' ELSE status END AS status
  FROM worker_snapshot)
SELECT id, name, status, last_ping,
       CASE WHEN lstatus <> '' AND (last_ping < TIMESTAMPTZ '2024-03-01 00:00:00+00'
                 - INTERVAL 10 SECOND OR status IS DISTINCT FROM 'alive')
            THEN '' ELSE lstatus END AS lstatus
FROM w
"""
