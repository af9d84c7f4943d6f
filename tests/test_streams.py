"""Streaming jobs equal their batch forms, over several files and across a restart.

The stored rows are cut into files in receipt order (the input order of the stored table),
so replays and late rows land in other batches than their originals. The first run sees only
the first files and stops; the second run restarts from the same checkpoint with all files.
"""

from __future__ import annotations

import os

import pytest

from fleetstate.plans import fleet, registry
from fleetstate.sources.tables import read_table, topology_registry, worker_registry
from fleetstate.streaming import counts, delivery, heartbeats, ingest
from fleetstate.streaming import registry as stream_registry

PARTS = 4


def _split(spark, base, name, folder):
    """Write table ``name`` as PARTS files in stored row order; return a function that links
    the first k files into a source folder."""
    from pyspark.sql import functions as F
    df = read_table(spark, base, name).coalesce(1).withColumn(
        "_pos", F.monotonically_increasing_id())
    step = -(-df.count() // PARTS)
    files = []
    for i in range(PARTS):
        path = os.path.join(folder, "all", f"{name}-{i}.parquet")
        part = df.filter((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step))
        part.drop("_pos").coalesce(1).write.parquet(path)
        files.append(path)
    source = os.path.join(folder, name)
    os.makedirs(source, exist_ok=True)

    def expose(k):
        for i in range(k):
            link = os.path.join(source, f"part-{i}")
            if not os.path.exists(link):
                os.symlink(files[i], link)
    return source, expose


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("streams"))
    return {n: _split(spark, small, n, folder)
            for n in ("worker_commands", "topology_commands", "message_queue")}


def _glob(source):
    return f"{source}/*/*.parquet"


def test_ingest_stream_restart(spark, small, split, scratch_dir):
    source, expose = split["worker_commands"]
    expose(2)
    ingest.ingest_worker_command_stream(spark, _glob(source), scratch_dir, 1)
    expose(PARTS)
    store = ingest.ingest_worker_command_stream(spark, _glob(source), scratch_dir, 1)
    from fleetstate.sources.ingest import ingest_worker_commands
    clean, quarantine = ingest_worker_commands(read_table(spark, small, "worker_commands"))
    assert _rows(ingest.clean_commands(store)) == _rows(clean)
    assert _rows(ingest.quarantined_commands(store)) == _rows(quarantine)


def test_worker_registry_stream_restart(spark, small, split, scratch_dir):
    source, expose = split["worker_commands"]
    expose(2)
    snap = worker_registry(spark, small)
    stream_registry.worker_registry_stream(spark, snap, _glob(source), scratch_dir, 1)
    expose(PARTS)
    final = stream_registry.worker_registry_stream(spark, snap, _glob(source), scratch_dir, 1)
    assert _rows(final) == _rows(registry.worker_state(spark, small))
    from fleetstate.sources.schemas import WORKER_AUDIT
    hist = stream_registry.stream_outputs(spark, scratch_dir, "history", WORKER_AUDIT)
    assert _rows(hist) == _rows(registry.worker_history(spark, small))


def test_topology_registry_stream(spark, small, split, scratch_dir):
    source, expose = split["topology_commands"]
    expose(PARTS)
    snap = topology_registry(spark, small)
    final = stream_registry.topology_registry_stream(spark, snap, _glob(source), scratch_dir, 1)
    want = registry.topology_state(spark, small)
    assert _rows(final.select(*want.columns)) == _rows(want)


def test_heartbeat_stream(spark, small, split, scratch_dir):
    source, expose = split["worker_commands"]
    expose(2)
    heartbeats.heartbeat_timeout_stream(spark, _glob(source), scratch_dir,
                                        max_files_per_trigger=1)
    expose(PARTS)
    got = heartbeats.heartbeat_timeout_stream(spark, _glob(source), scratch_dir,
                                              max_files_per_trigger=1)
    assert _rows(got) == _rows(fleet.worker_sessions(spark, small))


def test_delivery_stream(spark, small, split, scratch_dir):
    msource, mexpose = split["message_queue"]
    csource, cexpose = split["worker_commands"]
    mexpose(PARTS)
    cexpose(PARTS)
    got = delivery.delivery_stream(spark, _glob(msource), _glob(csource), scratch_dir,
                                   registry.NOW, max_files_per_trigger=1)
    want = fleet.message_delivery(spark, small).filter("status != 'pending'")
    assert _rows(got) == _rows(want)


@pytest.fixture(scope="module")
def odd_split(spark, odd, tmp_path_factory):
    """Rows of the odd tables are up to two weeks late."""
    folder = str(tmp_path_factory.mktemp("odd-streams"))
    sources = {n: _split(spark, odd, n, folder)
               for n in ("worker_commands", "topology_commands", "message_queue")}
    for _, expose in sources.values():
        expose(PARTS)
    return {n: _glob(source) for n, (source, _) in sources.items()}


def test_worker_history_after_late_commands(spark, odd, odd_split, scratch_dir):
    final = stream_registry.worker_registry_stream(
        spark, worker_registry(spark, odd), odd_split["worker_commands"], scratch_dir, 1)
    assert _rows(final) == _rows(registry.worker_state(spark, odd))
    want = registry.worker_history(spark, odd)
    got = stream_registry.stream_outputs(spark, scratch_dir, "history", want.schema)
    assert _rows(got) == _rows(want)


def test_topology_history_and_messages_after_late_commands(spark, odd, odd_split, scratch_dir):
    stream_registry.topology_registry_stream(
        spark, topology_registry(spark, odd), odd_split["topology_commands"], scratch_dir, 1)
    for name, want in (("history", registry.topology_history(spark, odd)),
                       ("messages", registry.topology_stop_messages(spark, odd))):
        got = stream_registry.stream_outputs(spark, scratch_dir, name, want.schema)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_heartbeat_stream_with_very_late_rows(spark, odd, odd_split, scratch_dir):
    got = heartbeats.heartbeat_timeout_stream(spark, odd_split["worker_commands"], scratch_dir,
                                              max_files_per_trigger=1)
    assert _rows(got) == _rows(fleet.worker_sessions(spark, odd))


def test_delivery_stream_with_very_late_rows(spark, odd, odd_split, scratch_dir):
    got = delivery.delivery_stream(spark, odd_split["message_queue"], odd_split["worker_commands"],
                                   scratch_dir, registry.NOW, max_files_per_trigger=1)
    assert _rows(got) == _rows(fleet.message_delivery(spark, odd).filter("status != 'pending'"))


def test_streams_with_a_lateness_bound(spark, small, split, scratch_dir):
    """Early results plus rows beyond the bound account for every heartbeat."""
    source, expose = split["worker_commands"]
    expose(PARTS)
    got = heartbeats.heartbeat_timeout_stream(spark, _glob(source), scratch_dir, lateness_s=3600,
                                              max_files_per_trigger=1)
    late = spark.read.parquet(f"{scratch_dir}/late").count()
    beats = fleet.worker_sessions(spark, small).agg({"heartbeats": "sum"}).first()[0]
    assert got.agg({"heartbeats": "sum"}).first()[0] + late == beats


def test_count_stream(spark, small, split, scratch_dir):
    wsource, wexpose = split["worker_commands"]
    tsource, texpose = split["topology_commands"]
    wexpose(2)
    texpose(2)
    counts.command_count_stream(spark, _glob(wsource), _glob(tsource), scratch_dir, 1)
    wexpose(PARTS)
    texpose(PARTS)
    got = counts.command_count_stream(spark, _glob(wsource), _glob(tsource), scratch_dir, 1)
    assert _rows(got) == _rows(fleet.command_counts_per_hour(spark, small))


def test_late_commands_replay_from_a_safe_change(spark, scratch_dir):
    """Batches of one worker's commands arriving out of seq order (made-up commands)."""
    import datetime as dt

    from fleetstate.operators.workers import WorkerFold
    from fleetstate.sources.schemas import WORKER_COMMANDS

    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def cmd(seq, op, status=None):
        return (seq, t0 + dt.timedelta(seconds=seq), "w1", op, status, None)

    batches = [[cmd(10, "register")], [cmd(30, "set_status", "closing")],
               [cmd(20, "set_status", "unloaded")], [cmd(5, "set_status", "dead")],
               [cmd(25, "delete"), cmd(40, "ping")], [cmd(27, "register")]]
    source = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    snap = spark.createDataFrame([("w2", "alive", "", t0)],
                                 "name string, status string, lstatus string, last_ping timestamp")
    everything = []
    for i, rows in enumerate(batches):
        everything += rows
        spark.createDataFrame(rows, WORKER_COMMANDS).coalesce(1).write.parquet(
            os.path.join(source, f"part-{i}"))
        got = stream_registry.worker_registry_stream(spark, snap, f"{source}/*/*.parquet", out, 1)
        want = WorkerFold(snap, spark.createDataFrame(everything, WORKER_COMMANDS), 1000).state()
        assert _rows(got) == _rows(want), i
