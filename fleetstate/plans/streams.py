"""Streaming jobs run over the stored tables as file streams until the input is consumed.

Each job keeps its checkpoint and outputs in a fresh folder under the shared checkpoint
location and returns the final result as a batch DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetstate.plans.registry import NOW
from fleetstate.session import new_run_dir
from fleetstate.sources.tables import topology_registry, worker_registry
from fleetstate.streaming import counts, delivery, heartbeats, ingest, registry
from fleetstate.streaming.common import table_glob


def stream_ingest_worker_commands(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "stream-ingest")
    store = ingest.ingest_worker_command_stream(spark, table_glob(base, "worker_commands"), out)
    return ingest.clean_commands(store)


def stream_worker_registry(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "stream-workers")
    return registry.worker_registry_stream(spark, worker_registry(spark, base),
                                           table_glob(base, "worker_commands"), out)


def stream_topology_registry(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "stream-topologies")
    return registry.topology_registry_stream(spark, topology_registry(spark, base),
                                             table_glob(base, "topology_commands"), out)


def stream_heartbeat_timeouts(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "stream-heartbeats")
    return heartbeats.heartbeat_timeout_stream(spark, table_glob(base, "worker_commands"), out)


def stream_message_delivery(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    out = new_run_dir(spark, "stream-delivery")
    return delivery.delivery_stream(spark, table_glob(base, "message_queue"),
                                    table_glob(base, "worker_commands"), out, now)


def stream_command_counts(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "stream-counts")
    return counts.command_count_stream(spark, table_glob(base, "worker_commands"),
                                       table_glob(base, "topology_commands"), out)
