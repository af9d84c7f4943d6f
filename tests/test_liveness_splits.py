"""Heartbeats: sessions don't depend on how time is cut, and may revive workers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetstate.operators.liveness import sessions
from fleetstate.plans import registry


def test_sessions_are_the_same_for_every_bucket(spark):
    rng = random.Random(5)
    times = sorted(rng.choices(range(20_000), k=1500)) + [100, 130, 160, 191, 3570, 3600, 7199, 7230]
    beats = spark.createDataFrame([("w1", t) for t in times], "name string, t long") \
        .withColumn("ts", F.timestamp_seconds("t"))
    want = []
    for t in sorted(times):
        if want and t - want[-1][1] <= 30:
            want[-1] = (want[-1][0], t, want[-1][2] + 1)
        else:
            want.append((t, t, 1))
    for bucket in (20, 100, 3600):
        got = sessions(beats, "name", "ts", 30, bucket).select(
            F.unix_seconds("session_start"), F.unix_seconds("session_end"), "heartbeats")
        assert sorted(map(tuple, got.collect())) == want, bucket


def test_heartbeats_can_revive(spark, small):
    plain = {r["name"]: r for r in registry.apply_heartbeats(spark, small).collect()}
    before = {r["name"]: r["last_ping"] for r in registry.worker_registry(spark, small).collect()}
    revived = registry.apply_heartbeats(spark, small, revive=True).collect()
    assert {r["name"] for r in revived} == set(plain)
    for r in revived:
        pinged = r["last_ping"] != before[r["name"]]
        assert r["status"] == ("alive" if pinged else plain[r["name"]]["status"])
