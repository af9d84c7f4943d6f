"""Rows written by older schema versions, brought to the current schema.

Version 4 made ``enabled`` a non-null flag; version 15 added ``pid``. Older rows keep every
other column as stored, including off-list statuses and malformed configs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.sources.schemas import TOPOLOGY_SNAPSHOT

PID_SINCE_VERSION = 15


def upgrade_topologies(legacy: DataFrame) -> DataFrame:
    """Current topology columns: a null ``enabled`` becomes 0; ``pid`` is null before v15."""
    cols = []
    for f in TOPOLOGY_SNAPSHOT.fields:
        if f.name == "enabled":
            c = F.coalesce(F.col("enabled"), F.lit(0).cast("tinyint"))
        elif f.name == "pid":
            c = F.when(F.col("schema_version") >= PID_SINCE_VERSION, F.col("pid"))
        else:
            c = F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return legacy.select(*cols)
