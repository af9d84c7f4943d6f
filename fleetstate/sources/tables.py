"""Typed reads of the stored tables.

A table ``name`` lives at ``<base>/<name>.parquet`` and is read with its declared schema, so a
file that drifts from the schema fails loudly instead of changing the plan's types. Filters and
projections applied later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.functions.affinity import affinity_list
from fleetstate.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def enabled_flag(c: Column) -> Column:
    """A stored tinyint flag as a boolean: non-zero is true."""
    return c != 0


def typed_topologies(df: DataFrame) -> DataFrame:
    """Stored topology rows with typed columns: weight double, affinity list, enabled boolean."""
    return df.select(
        "id", "uuid", "config", "status", "worker",
        F.col("weight").cast("double").alias("weight"),
        affinity_list(F.col("worker_affinity")).alias("worker_affinity"),
        "last_ping", "error",
        enabled_flag(F.col("enabled")).alias("enabled"),
        "pid",
    )


def latest_per_key(df: DataFrame, key: str, order: str = "id") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``.

    The stored registries have no unique index, so a key may repeat; the newest row counts.
    Expressed as ``max_by`` over a struct, which aggregates partially before the shuffle and so
    stays balanced even when one key holds a large share of the rows.
    """
    cols = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def worker_registry(spark: SparkSession, base: str) -> DataFrame:
    """The worker registry as a keyed state: newest row per name, without the surrogate id."""
    snap = read_table(spark, base, "worker_snapshot")
    return latest_per_key(snap, "name").select("name", "status", "lstatus", "last_ping")


def topology_registry(spark: SparkSession, base: str) -> DataFrame:
    """The topology registry as a keyed, typed state: newest row per uuid."""
    snap = typed_topologies(read_table(spark, base, "topology_snapshot"))
    return latest_per_key(snap, "uuid").drop("id")
