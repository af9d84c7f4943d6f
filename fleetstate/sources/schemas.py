"""Declared Spark schemas of the stored tables and of the typed forms the operators use."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WORKER_SNAPSHOT = _struct(
    ("id", _L), ("name", _S), ("status", _S), ("last_ping", _TS), ("lstatus", _S),
)

_TOPOLOGY_COLUMNS = (
    ("id", _L), ("uuid", _S), ("config", _S), ("status", _S), ("worker", _S),
    ("weight", T.FloatType()), ("worker_affinity", _S), ("last_ping", _TS), ("error", _S),
    ("enabled", T.ByteType()), ("pid", _I),
)
TOPOLOGY_SNAPSHOT = _struct(*_TOPOLOGY_COLUMNS)
LEGACY_TOPOLOGIES = _struct(*_TOPOLOGY_COLUMNS, ("schema_version", _I))

WORKER_COMMANDS = _struct(
    ("seq", _L), ("ts", _TS), ("name", _S), ("op", _S), ("status", _S), ("lstatus", _S),
)
TOPOLOGY_COMMANDS = _struct(
    ("seq", _L), ("ts", _TS), ("uuid", _S), ("op", _S), ("config", _S), ("worker", _S),
    ("status", _S), ("error", _S), ("pid", _I),
)
MESSAGE_QUEUE = _struct(
    ("id", _L), ("worker", _S), ("cmd", _S), ("content", _S), ("created", _TS),
    ("valid_until", _TS),
)
WORKER_AUDIT = _struct(
    ("id", _L), ("ts", _TS), ("name", _S), ("status", _S), ("lstatus", _S),
)
TOPOLOGY_AUDIT = _struct(
    ("id", _L), ("ts", _TS), ("uuid", _S), ("status", _S), ("worker", _S),
    ("weight", T.FloatType()), ("worker_affinity", _S), ("error", _S),
    ("enabled", T.ByteType()), ("pid", _I),
)
WORKER_CLUSTERS = _struct(("name", _S), ("cluster", _S))
STORE_SETTINGS = _struct(("name", _S), ("value", _S))

TABLES: dict[str, T.StructType] = {
    "worker_snapshot": WORKER_SNAPSHOT,
    "topology_snapshot": TOPOLOGY_SNAPSHOT,
    "legacy_topologies": LEGACY_TOPOLOGIES,
    "worker_commands": WORKER_COMMANDS,
    "topology_commands": TOPOLOGY_COMMANDS,
    "message_queue": MESSAGE_QUEUE,
    "worker_audit": WORKER_AUDIT,
    "topology_audit": TOPOLOGY_AUDIT,
    "worker_clusters": WORKER_CLUSTERS,
    "store_settings": STORE_SETTINGS,
}

# A worker registry as the operators see it: one row per name.
WORKER_STATE = _struct(("name", _S), ("status", _S), ("lstatus", _S), ("last_ping", _TS))

# A topology registry with typed columns: one row per uuid.
TOPOLOGY_STATE = _struct(
    ("uuid", _S), ("config", _S), ("status", _S), ("worker", _S), ("weight", T.DoubleType()),
    ("worker_affinity", T.ArrayType(_S)), ("last_ping", _TS), ("error", _S),
    ("enabled", T.BooleanType()), ("pid", _I),
)
TOPOLOGY_STATE_COLUMNS = [f.name for f in TOPOLOGY_STATE.fields]
WORKER_STATE_COLUMNS = [f.name for f in WORKER_STATE.fields]
