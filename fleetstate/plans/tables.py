"""Jobs over single stored tables: typed scans, filters, table changes, JSON and time columns.

Each takes the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.constants import MSG_START_RETIRED, utc
from fleetstate.functions.affinity import affinity_list, affinity_text
from fleetstate.functions.json import parse_config, payload_fields
from fleetstate.functions.times import epoch_ms, from_epoch_ms, ts_lit
from fleetstate.operators import analytics, filters, mutations
from fleetstate.sources import ingest, jdbc, legacy
from fleetstate.sources.tables import read_table, topology_registry, typed_topologies


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The whole topology registry with typed columns, repeated uuids included."""
    return typed_topologies(read_table(spark, base, "topology_snapshot"))


def topology_status(spark: SparkSession, base: str) -> DataFrame:
    """Every stored topology row with typed status fields (no config)."""
    t = table_scan(spark, base)
    return t.select("id", "uuid", "status", "worker", "weight", "worker_affinity", "enabled",
                    "last_ping", "pid", "error")


def topologies_for_workers(spark: SparkSession, base: str) -> DataFrame:
    """Topologies assigned to the workers the registry marks dead, whatever their status."""
    workers = read_table(spark, base, "worker_snapshot")
    dead = workers.filter(F.col("status") == "dead").select("name").distinct()
    t = topology_status(spark, base)
    return t.join(dead, t["worker"] == dead["name"], "left_semi")


def worker_status(spark: SparkSession, base: str, now: dt.datetime = utc(2024, 3, 15)) -> DataFrame:
    """Workers with last ping in epoch ms (a null ping reads as now) and as a timestamp."""
    w = read_table(spark, base, "worker_snapshot")
    ping = F.coalesce(F.col("last_ping"), ts_lit(now))
    return w.select("id", "name", "status", "lstatus", epoch_ms(ping).alias("last_ping"),
                    F.col("last_ping").alias("last_ping_d"))


def insert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Legacy topology rows appended to the current registry, columns matched by name."""
    return mutations.append_rows(read_table(spark, base, "topology_snapshot"),
                                 read_table(spark, base, "legacy_topologies"))


def upgrade_rows(spark: SparkSession, base: str) -> DataFrame:
    """Legacy topology rows brought to the current schema."""
    return legacy.upgrade_topologies(read_table(spark, base, "legacy_topologies"))


def ingest_worker_commands(spark: SparkSession, base: str) -> DataFrame:
    """The clean worker command table (the quarantine is the second output of the ingest)."""
    return ingest.ingest_worker_commands(read_table(spark, base, "worker_commands"))[0]


def ingest_topology_commands(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_topology_commands(read_table(spark, base, "topology_commands"))[0]


def ingest_message_queue(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_message_queue(read_table(spark, base, "message_queue"))


def parse_configs(spark: SparkSession, base: str) -> DataFrame:
    """Weight, affinity, heartbeat and component counts read from each stored config."""
    t = read_table(spark, base, "topology_snapshot")
    return t.select("id", "uuid", parse_config(F.col("config")).alias("p")).select(
        "id", "uuid", "p.config_valid", "p.weight", "p.worker_affinity", "p.heartbeat",
        "p.spouts", "p.bolts")


def json_payloads(spark: SparkSession, base: str) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    return q.select("id", payload_fields(F.col("content")).alias("p")).select(
        "id", "p.content_valid", "p.uuid", "p.fields")


def affinity_lists(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "topology_snapshot")
    lst = affinity_list(F.col("worker_affinity"))
    return t.select("id", lst.alias("worker_affinity"),
                    affinity_text(lst).alias("affinity_text"))


def epoch_times(spark: SparkSession, base: str) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    c, v = epoch_ms(F.col("created")), epoch_ms(F.col("valid_until"))
    return q.select("id", c.alias("created_ms"), v.alias("valid_until_ms"),
                    (v - c).alias("ttl_ms"), from_epoch_ms(c).alias("created_back"))


# Filters ---------------------------------------------------------------------------------

def select_where(spark: SparkSession, base: str) -> DataFrame:
    """Computed fields of enabled, non-error topologies."""
    t = read_table(spark, base, "topology_snapshot")
    return filters.select_where(
        t, ["id", "uuid", "upper(status) AS status_uc", "CAST(weight AS DOUBLE) * 2 AS weight2"],
        {"enabled": 1, "status": {"$ne": "error"}})


def order_limit(spark: SparkSession, base: str) -> DataFrame:
    """The first 12 audit rows by weight ascending, then id descending."""
    a = read_table(spark, base, "topology_audit")
    return filters.select_where(a, ["id", "uuid", "weight"], None,
                                order_by=["weight", "id desc"], limit=12)


def filter_equal(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "topology_snapshot")
    return filters.where(t, {"status": "running", "error": None}).select("id", "uuid", "worker")


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "worker_commands")
    spec = {"ts": {"$gte": utc(2024, 3, 7), "$lt": utc(2024, 3, 8)}, "name": {"$ne": "hub-0"}}
    return filters.where(c, spec).select("seq", "ts", "name", "op")


def filter_in(spark: SparkSession, base: str) -> DataFrame:
    q = read_table(spark, base, "message_queue")
    return (filters.where(q, {"cmd": {"$in": ["stop_topology", "kill_topology"]}})
            .select("id", "worker", "cmd"))


def filter_like(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "topology_audit")
    spec = {"error": {"$like": "%timed out%"}, "worker": {"$notLike": "hub%"}}
    return filters.where(a, spec).select("id", "uuid", "worker")


def filter_is(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "topology_audit")
    return filters.where(a, {"pid": {"$is": None}, "worker": {"$not": None}}).select(
        "id", "uuid", "worker")


def filter_between(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "worker_audit")
    spec = {"ts": {"$between": [utc(2024, 2, 10), utc(2024, 2, 11)]}}
    return filters.where(a, spec).select("id", "ts", "name")


def filter_boolean(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "topology_audit")
    spec = {"$or": [{"status": "error"}, {"$and": [{"status": "running"}, {"worker": None}]}, {}],
            "$not": {"enabled": 1}}
    return filters.where(a, spec).select("id", "uuid", "status", "worker", "enabled")


def filter_expression(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "topology_audit")
    spec = {"status": "error", "$plain": "char_length(error) > 500 OR pid > 3000000"}
    return filters.where(a, spec).select("id", "uuid", "pid")


# Table changes ---------------------------------------------------------------------------

def update_where(spark: SparkSession, base: str) -> DataFrame:
    """Running topologies without a worker become unassigned with no pid."""
    t = read_table(spark, base, "topology_snapshot")
    out = mutations.update_where(t, {"status": "unassigned", "pid": None},
                                 {"status": "running", "worker": None})
    return out.select("id", "uuid", "status", "worker", "pid")


def delete_where(spark: SparkSession, base: str) -> DataFrame:
    """The queue without retired 'start' commands and rows that expire before creation."""
    q = read_table(spark, base, "message_queue")
    return mutations.delete_where(
        q, {"$or": [{"cmd": MSG_START_RETIRED}, {"$plain": "valid_until < created"}]})


def upsert(spark: SparkSession, base: str) -> DataFrame:
    """Each worker's latest audited state upserted into the worker registry by name."""
    target = read_table(spark, base, "worker_snapshot")
    audit = read_table(spark, base, "worker_audit")
    last = (audit.groupBy("name")
            .agg(F.max_by(F.struct("status", "lstatus", "ts"), F.struct("ts", "id")).alias("r"))
            .select("name", "r.status", "r.lstatus", F.col("r.ts").alias("last_ping")))
    return mutations.upsert(target, last, "name", ["status", "lstatus", "last_ping"])


# Fleet reports over stored tables -------------------------------------------------------

def duplicate_registry_keys(spark: SparkSession, base: str) -> DataFrame:
    w = analytics.duplicate_keys(read_table(spark, base, "worker_snapshot"), "name", "worker")
    t = analytics.duplicate_keys(read_table(spark, base, "topology_snapshot"), "uuid", "topology")
    return w.unionByName(t)


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    known = read_table(spark, base, "worker_snapshot")
    t = read_table(spark, base, "topology_snapshot").filter(
        F.col("worker").isNotNull() & (F.col("worker") != ""))
    q = read_table(spark, base, "message_queue")
    return (analytics.dangling(t, "id", "worker", known, "topology")
            .unionByName(analytics.dangling(q, "id", "worker", known, "message")))


def worker_load(spark: SparkSession, base: str) -> DataFrame:
    return analytics.worker_load(topology_registry(spark, base))


def affinity_violations(spark: SparkSession, base: str) -> DataFrame:
    return analytics.affinity_violations(topology_registry(spark, base))


def jdbc_roundtrip(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """The worker registry written to a relational table and read back in parallel."""
    w = read_table(spark, base, "worker_snapshot")
    return jdbc.roundtrip(w, "id", 4, url, "worker_registry")


# Reference SQL: the same results stated in plain SQL over the stored tables as views.

SELECT_WHERE_SQL = """
SELECT id, uuid, upper(status) AS status_uc, CAST(weight AS DOUBLE) * 2 AS weight2
FROM topology_snapshot WHERE enabled = 1 AND status <> 'error'
"""

ORDER_LIMIT_SQL = """
SELECT id, uuid, weight FROM topology_audit ORDER BY weight ASC NULLS FIRST, id DESC LIMIT 12
"""

FILTER_EQUAL_SQL = """
SELECT id, uuid, worker FROM topology_snapshot WHERE status = 'running' AND error IS NULL
"""

FILTER_COMPARE_SQL = """
SELECT seq, ts, name, op FROM worker_commands
WHERE ts >= TIMESTAMPTZ '2024-03-07 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-08 00:00:00+00'
  AND name <> 'hub-0'
"""

FILTER_IN_SQL = """
SELECT id, worker, cmd FROM message_queue WHERE cmd IN ('stop_topology', 'kill_topology')
"""

FILTER_LIKE_SQL = """
SELECT id, uuid, worker FROM topology_audit
WHERE error LIKE '%timed out%' AND worker NOT LIKE 'hub%'
"""

FILTER_IS_SQL = """
SELECT id, uuid, worker FROM topology_audit WHERE pid IS NULL AND worker IS NOT NULL
"""

FILTER_BETWEEN_SQL = """
SELECT id, ts, name FROM worker_audit
WHERE ts BETWEEN TIMESTAMPTZ '2024-02-10 00:00:00+00' AND TIMESTAMPTZ '2024-02-11 00:00:00+00'
"""

FILTER_BOOLEAN_SQL = """
SELECT id, uuid, status, worker, enabled FROM topology_audit
WHERE (status = 'error' OR (status = 'running' AND worker IS NULL)) AND NOT (enabled = 1)
"""

FILTER_EXPRESSION_SQL = """
SELECT id, uuid, pid FROM topology_audit
WHERE status = 'error' AND (length(error) > 500 OR pid > 3000000)
"""

UPDATE_WHERE_SQL = """
SELECT id, uuid,
       CASE WHEN status = 'running' AND worker IS NULL THEN 'unassigned' ELSE status END AS status,
       worker,
       CASE WHEN status = 'running' AND worker IS NULL THEN NULL ELSE pid END AS pid
FROM topology_snapshot
"""

DELETE_WHERE_SQL = """
SELECT * FROM message_queue
WHERE NOT coalesce(cmd = 'start' OR valid_until < created, false)
"""

EPOCH_TIMES_SQL = """
SELECT id, epoch_ms(created) AS created_ms, epoch_ms(valid_until) AS valid_until_ms,
       epoch_ms(valid_until) - epoch_ms(created) AS ttl_ms, created AS created_back
FROM message_queue
"""

WORKER_STATUS_SQL = """
SELECT id, name, status, lstatus, epoch_ms(last_ping) AS last_ping, last_ping AS last_ping_d
FROM worker_snapshot
"""

DANGLING_REFERENCES_SQL = """
SELECT 'topology' AS source, id AS row_id, worker FROM topology_snapshot t
WHERE worker IS NOT NULL AND worker <> ''
  AND NOT EXISTS (SELECT 1 FROM worker_snapshot w WHERE w.name = t.worker)
UNION ALL
SELECT 'message' AS source, id AS row_id, worker FROM message_queue m
WHERE NOT EXISTS (SELECT 1 FROM worker_snapshot w WHERE w.name = m.worker)
"""

WORKER_LOAD_SQL = """
WITH latest AS (
  SELECT * FROM topology_snapshot
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY id DESC) = 1)
SELECT worker, count(*) AS topologies, count(*) FILTER (WHERE status = 'running') AS running,
       sum(CAST(weight AS DOUBLE)) AS weight
FROM latest
WHERE status IN ('running', 'waiting') AND enabled <> 0 AND worker IS NOT NULL AND worker <> ''
GROUP BY worker
"""
