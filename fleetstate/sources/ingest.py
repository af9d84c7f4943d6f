"""Ingestion of raw command logs and the message queue.

Raw logs arrive with replays (rows sharing a ``seq`` are copies of one command), late rows and
junk. Ingestion reads them with a declared schema, keeps one row per ``seq``, and splits the
commands into a clean table and a quarantine whose ``reason`` names the first rule a command
breaks. Every distinct ``seq`` lands in exactly one of the two. Nothing is trimmed or case-folded:
'PING', 'ping ' and 'Leader' are other values than 'ping' and 'leader'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.constants import TOPOLOGY_OPS, WORKER_OPS
from fleetstate.functions.json import json_object_valid, json_valid, strip_json_comments


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else null."""
    expr = None
    for reason, broken in rules:
        cond = F.coalesce(broken, F.lit(True))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def worker_command_failure(df: DataFrame) -> Column:
    """Why a worker command is invalid, or null when it is valid."""
    op = F.col("op")
    return _first_failure([
        ("null_name", F.col("name").isNull()),
        ("unknown_op", ~F.coalesce(op.isin(*WORKER_OPS), F.lit(False))),
        ("missing_status", (op == "set_status") & F.col("status").isNull()),
        ("missing_lstatus", (op == "set_lstatus") & F.col("lstatus").isNull()),
    ])


def topology_command_failure(df: DataFrame) -> Column:
    """Why a topology command is invalid, or null when it is valid."""
    op = F.col("op")
    return _first_failure([
        ("null_uuid", F.col("uuid").isNull()),
        ("unknown_op", ~F.coalesce(op.isin(*TOPOLOGY_OPS), F.lit(False))),
        ("bad_config", (op == "register")
         & ~json_object_valid(strip_json_comments(F.col("config")))),
        ("missing_worker", (op == "assign")
         & (F.col("worker").isNull() | (F.col("worker") == ""))),
        ("missing_status", (op == "set_status") & F.col("status").isNull()),
    ])


def drop_replays(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``; replayed rows are exact copies, so any one of them will do."""
    return df.dropDuplicates([key])


def split_valid(df: DataFrame, failure: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantine); the quarantine carries a ``reason`` column."""
    tagged = df.withColumn("reason", failure)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_worker_commands(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean worker commands and their quarantine, one row per distinct seq."""
    deduped = drop_replays(raw)
    return split_valid(deduped, worker_command_failure(deduped))


def ingest_topology_commands(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean topology commands and their quarantine, one row per distinct seq."""
    deduped = drop_replays(raw)
    return split_valid(deduped, topology_command_failure(deduped))


def valid_worker_commands_with_replays(raw: DataFrame) -> DataFrame:
    """Valid worker commands, copies included."""
    return split_valid(raw, worker_command_failure(raw))[0]


def valid_topology_commands_with_replays(raw: DataFrame) -> DataFrame:
    """Valid topology commands, copies included."""
    return split_valid(raw, topology_command_failure(raw))[0]


def ingest_message_queue(raw: DataFrame) -> DataFrame:
    """Every stored message, unchanged, plus ``content_valid``; malformed content never fails."""
    return raw.withColumn("content_valid", json_valid(F.col("content")))


def write_ingested(clean: DataFrame, quarantine: DataFrame, out_dir: str,
                   mode: str = "errorifexists") -> None:
    """Write the clean table and the quarantine side by side under ``out_dir``."""
    clean.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/clean")
    quarantine.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/quarantine")
