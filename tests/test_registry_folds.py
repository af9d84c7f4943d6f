"""The Spark registry folds agree with a sequential replay, also when keys span many chunks."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from fleetstate.plans import registry
from tests import models


def _pd(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).tz_localize(None) \
        if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert(None)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("width", [1 << 20, 7])
def test_worker_fold_matches_model(spark, tables, width):
    cmds = models.valid_worker_commands(_pd(tables, "worker_commands"))
    state, outcomes, history = models.worker_model(_pd(tables, "worker_snapshot"), cmds)
    fold = registry.worker_fold(spark, tables, chunk_rows=width)

    got = {r.name: (r.status, r.lstatus, _ts(r.last_ping)) for r in fold.state().collect()}
    want = {k: (v[0], v[1], _ts(v[2])) for k, v in state.items()}
    assert got == want

    got_out = {r.seq: r.outcome for r in fold.outcomes().collect()}
    assert got_out == outcomes

    got_hist = sorted((r.id, _ts(r.ts), r.name, r.status, r.lstatus)
                      for r in fold.history().collect())
    want_hist = sorted((h[0], _ts(h[1]), h[2], h[3], h[4]) for h in history)
    assert got_hist == want_hist


@pytest.mark.parametrize("width", [1 << 20, 5])
def test_topology_fold_matches_model(spark, tables, width):
    cmds = models.valid_topology_commands(_pd(tables, "topology_commands"))
    state, outcomes, history, messages = models.topology_model(
        _pd(tables, "topology_snapshot"), cmds)
    fold = registry.topology_fold(spark, tables, chunk_rows=width)

    got = {}
    for r in fold.state().collect():
        d = r.asDict()
        d["last_ping"] = _ts(d["last_ping"])
        got[d.pop("uuid")] = d
    want = {}
    for k, v in state.items():
        v = {c: _none(v[c]) for c in models.TOPO_COLS}
        v["last_ping"] = _ts(v["last_ping"])
        want[k] = v
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k

    assert {r.seq: r.outcome for r in fold.outcomes().collect()} == outcomes

    got_hist = sorted((r.id, _ts(r.ts), r.uuid, r.status, r.worker, r.weight,
                       r.worker_affinity, r.error, r.enabled, r.pid)
                      for r in fold.history().collect())
    want_hist = sorted((h[0], _ts(h[1]), *h[2:]) for h in history)
    assert got_hist == want_hist

    got_msg = sorted((r.id, r.worker, r.cmd, r.content, _ts(r.created), _ts(r.valid_until))
                     for r in fold.messages().collect())
    want_msg = sorted((m[0], m[1], m[2], '{"uuid":"%s"}' % m[3], _ts(m[4]), _ts(m[5]))
                      for m in messages)
    assert got_msg == want_msg
