"""Fixed values of the coordination store: status names, command names and default timings.

The status and command strings below are the values the store writes and compares exactly.
"""

from __future__ import annotations

import datetime as _dt

# Worker status values.
WORKER_ALIVE = "alive"
WORKER_CLOSING = "closing"
WORKER_DEAD = "dead"
WORKER_UNLOADED = "unloaded"

# Worker leadership values ('' means no role).
LSTATUS_NONE = ""
LSTATUS_CANDIDATE = "candidate"
LSTATUS_LEADER = "leader"

# Topology status values.
TOPOLOGY_UNASSIGNED = "unassigned"
TOPOLOGY_WAITING = "waiting"
TOPOLOGY_RUNNING = "running"
TOPOLOGY_ERROR = "error"

# Message commands sent to workers.
MSG_STOP_TOPOLOGY = "stop_topology"
MSG_KILL_TOPOLOGY = "kill_topology"
MSG_SHUTDOWN = "shutdown"
MSG_START_RETIRED = "start"

# Operations of the worker command log.
WORKER_OPS = ("register", "ping", "poll", "set_status", "set_lstatus", "delete")
# Operations of the topology command log.
TOPOLOGY_OPS = (
    "register", "assign", "set_status", "set_pid", "enable", "disable",
    "clear_error", "stop", "kill", "delete",
)

# Message lifetimes, in seconds.
STOP_MESSAGE_TTL_S = 30
SHUTDOWN_MESSAGE_TTL_S = 60

# Liveness timeouts, in seconds.
WORKER_TIMEOUT_S = 30
LEADER_TIMEOUT_S = 10
WAITING_TIMEOUT_S = 30

# Newest audit rows returned per key by the history listings.
HISTORY_ROWS_PER_KEY = 100


def utc(*args: int) -> _dt.datetime:
    """A timezone-aware UTC datetime, for parameters such as ``now``."""
    return _dt.datetime(*args, tzinfo=_dt.timezone.utc)
