"""Sequential reference models of the registry rules, applied one command at a time.

They read the stored tables with pandas and replay commands in a plain Python loop, so they
are only fit for small inputs; the Spark folds are compared against them.
"""

from __future__ import annotations

import json
import re

import pandas as pd

WORKER_OPS = {"register", "ping", "poll", "set_status", "set_lstatus", "delete"}
TOPOLOGY_OPS = {"register", "assign", "set_status", "set_pid", "enable", "disable",
                "clear_error", "stop", "kill", "delete"}

_COMMENT = re.compile(r'("(?:[^"\\]|\\.)*")|//[^\n\r]*|/\*[\s\S]*?\*/')


def _const(_):
    raise ValueError("not JSON")


def load_json(text):
    """Strict JSON: one value, repeated keys allowed (last wins), no NaN; None if invalid."""
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_const), True
    except ValueError:
        return None, False


def strip_comments(text):
    return _COMMENT.sub(lambda m: (m.group(1) or "") + " ", text)


def parse_config(text):
    """(valid, weight, affinity, heartbeat, spouts, bolts) of a config with comments."""
    if text is None:
        return (False, None, None, None, None, None)
    doc, ok = load_json(strip_comments(text))
    if not ok or not isinstance(doc, dict):
        return (False, None, None, None, None, None)
    general = doc.get("general")
    general = general if isinstance(general, dict) else {}
    w = general.get("weight")
    weight = 1.0 if (w is None or w == 0) else float(w)
    aff = general.get("worker_affinity")
    aff = [str(a) for a in aff] if isinstance(aff, list) else []
    hb = general.get("heartbeat")
    spouts = doc.get("spouts")
    bolts = doc.get("bolts")
    return (True, weight, aff, hb, len(spouts) if isinstance(spouts, list) else 0,
            len(bolts) if isinstance(bolts, list) else 0)


def split_affinity(text):
    if text is None:
        return []
    return [p for p in text.split(",") if p != ""]


def _sec(ts):
    return ts.floor("s")


def valid_worker_commands(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.drop_duplicates("seq")
    ok = df["name"].notna() & df["op"].isin(WORKER_OPS)
    ok &= ~((df["op"] == "set_status") & df["status"].isna())
    ok &= ~((df["op"] == "set_lstatus") & df["lstatus"].isna())
    return df[ok].sort_values("seq")


def valid_topology_commands(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.drop_duplicates("seq")
    ok = df["uuid"].notna() & df["op"].isin(TOPOLOGY_OPS)
    reg_ok = df["config"].map(lambda c: parse_config(c)[0])
    ok &= ~((df["op"] == "register") & ~reg_ok)
    ok &= ~((df["op"] == "assign") & (df["worker"].isna() | (df["worker"] == "")))
    ok &= ~((df["op"] == "set_status") & df["status"].isna())
    return df[ok].sort_values("seq")


def worker_model(snapshot: pd.DataFrame, commands: pd.DataFrame):
    """Returns (state dict name -> (status, lstatus, last_ping), outcomes, history rows)."""
    snap = snapshot.sort_values("id").groupby("name", sort=False).tail(1)
    state = {r.name: [r.status, r.lstatus, r.last_ping] for r in snap.itertuples()}
    outcomes, history = {}, []
    for c in commands.itertuples():
        cur = state.get(c.name)
        t = _sec(c.ts)
        if c.op == "register":
            outcomes[c.seq] = "updated" if cur else "inserted"
            state[c.name] = ["alive", "", t]
        elif cur is None:
            outcomes[c.seq] = "not_found"
        elif c.op in ("ping", "poll"):
            cur[2] = t
            outcomes[c.seq] = "applied"
        elif c.op == "set_status":
            cur[0] = c.status
            cur[2] = t
            outcomes[c.seq] = "applied"
        elif c.op == "set_lstatus":
            cur[1] = c.lstatus
            cur[2] = t
            outcomes[c.seq] = "applied"
        elif c.op == "delete":
            if cur[0] == "unloaded":
                del state[c.name]
                outcomes[c.seq] = "applied"
            else:
                outcomes[c.seq] = "not_unloaded"
        if c.op in ("register", "set_status", "set_lstatus") and c.name in state:
            s = state[c.name]
            history.append((c.seq, t, c.name, s[0], s[1]))
    return state, outcomes, history


TOPO_COLS = ["config", "status", "worker", "weight", "worker_affinity", "last_ping", "error",
             "enabled", "pid"]


def topology_model(snapshot: pd.DataFrame, commands: pd.DataFrame):
    """Returns (state dict uuid -> dict, outcomes, history rows, messages)."""
    snap = snapshot.sort_values("id").groupby("uuid", sort=False).tail(1)
    state = {}
    for r in snap.itertuples():
        state[r.uuid] = dict(
            config=r.config, status=r.status, worker=None if pd.isna(r.worker) else r.worker,
            weight=float(r.weight), worker_affinity=split_affinity(
                None if pd.isna(r.worker_affinity) else r.worker_affinity),
            last_ping=r.last_ping, error=None if pd.isna(r.error) else r.error,
            enabled=bool(r.enabled != 0), pid=None if pd.isna(r.pid) else int(r.pid))
    outcomes, history, messages = {}, [], []
    for c in commands.itertuples():
        cur = state.get(c.uuid)
        t = _sec(c.ts)
        arg_worker = None if pd.isna(c.worker) else c.worker
        out = "applied"
        if c.op == "register":
            _, w, aff, *_ = parse_config(c.config)
            if cur is None:
                out = "inserted"
                state[c.uuid] = dict(config=c.config, status="unassigned", worker=None, weight=w,
                                     worker_affinity=aff, last_ping=t, error=None,
                                     enabled=False, pid=None)
            else:
                out = "updated"
                cur.update(config=c.config, weight=w, worker_affinity=aff)
        elif cur is None:
            out = "not_found"
        elif c.op == "assign":
            cur.update(worker=arg_worker, status="waiting", last_ping=t)
        elif c.op == "set_status":
            if arg_worker in (None, "") or arg_worker == cur["worker"]:
                cur.update(status=c.status, error=None if pd.isna(c.error) else c.error,
                           last_ping=t)
            else:
                out = "guard_failed"
        elif c.op == "set_pid":
            cur.update(pid=None if pd.isna(c.pid) else int(c.pid), last_ping=t)
        elif c.op == "enable":
            cur["enabled"] = True
        elif c.op == "disable":
            cur["enabled"] = False
        elif c.op == "clear_error":
            if cur["status"] == "error":
                cur.update(status="unassigned", error=None, last_ping=t)
            else:
                out = "not_in_error"
        elif c.op in ("stop", "kill"):
            if cur["worker"] not in (None, ""):
                cur["enabled"] = False
                messages.append((c.seq, cur["worker"],
                                 "stop_topology" if c.op == "stop" else "kill_topology",
                                 c.uuid, t, t + pd.Timedelta(seconds=30)))
            else:
                out = "no_worker"
        elif c.op == "delete":
            del state[c.uuid]
        outcomes[c.seq] = out
        if c.op != "delete" and out in ("inserted", "updated", "applied", "guard_failed"):
            s = state[c.uuid]
            history.append((c.seq, t, c.uuid, s["status"], s["worker"], s["weight"],
                            ",".join(s["worker_affinity"]), s["error"], s["enabled"], s["pid"]))
    return state, outcomes, history, messages
