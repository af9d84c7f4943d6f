"""Reports through time and the jobs that list revived, runaway and down members of the fleet,
against plain loops over the stored tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetstate.functions.json import config_components
from fleetstate.operators.dataflows import dataflows
from fleetstate.operators import rollouts
from fleetstate.plans import registry, reports, stored
from tests import models

START, END = pd.Timestamp("2024-03-01"), pd.Timestamp("2024-03-15")
DAY = pd.Timedelta(days=1)


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def table(base, name):
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_localize(None)
    return df.astype(object).where(df.notna(), None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def by_key(df, key):
    groups = defaultdict(list)
    for r in df.sort_values(["ts", "id"]).itertuples():
        groups[getattr(r, key)].append(r)
    return groups


def cluster_of(base):
    return {r.name_: r.cluster for r in table(base, "worker_clusters").rename(columns={"name": "name_"}).itertuples()}


@pytest.mark.parametrize("chunk_rows", [1 << 22, 9])
def test_leadership_gaps(spark, base, chunk_rows):
    own = cluster_of(base)
    changes = defaultdict(lambda: defaultdict(int))
    for name, held in by_key(table(base, "worker_audit").rename(columns={"name": "name_"}), "name_").items():
        leads = False
        for r in held if name in own else ():
            now = r.lstatus == "leader"
            changes[own[name]][r.ts] += now - leads
            leads = now
    want = []
    for cluster, steps in changes.items():
        leaders, spans = 0, []
        times = sorted(steps)
        for t, end in zip(times, times[1:] + [START]):
            leaders += steps[t]
            kind = "none" if leaders == 0 else "several" if leaders > 1 else None
            if spans and spans[-1][3] == kind:
                spans[-1][2] = end
            else:
                spans.append([cluster, t, end, kind])
        want += [tuple(s) for s in spans if s[3] and s[1] < s[2]]
    assert rows(reports.leadership_gaps(spark, base, chunk_rows=chunk_rows)) \
        == sorted(((c, a.to_pydatetime(), b.to_pydatetime(), k) for c, a, b, k in want), key=str)


@pytest.mark.parametrize("chunk_rows", [1 << 22, 9])
def test_topology_placement_history(spark, base, chunk_rows):
    want = []
    for uuid, held in by_key(table(base, "topology_audit"), "uuid").items():
        current = None
        for r in held:
            place = r.worker if r.worker and r.status != "unassigned" else None
            if current and current[2] != place:
                want.append((*current[:4], r.ts.to_pydatetime()))
                current = None
            if place and not current:
                current = [r.id, uuid, place, r.ts.to_pydatetime()]
        if current:
            want.append((*current, None))
    assert rows(reports.topology_placement_history(spark, base, chunk_rows=chunk_rows)) == sorted(want, key=str)


def worker_commands(base):
    return models.valid_worker_commands(table(base, "worker_commands"))


@pytest.mark.parametrize("chunk_rows", [1 << 22, 50])
def test_worker_availability(spark, base, chunk_rows):
    snapshot = table(base, "worker_snapshot").sort_values("id")
    status = dict(zip(snapshot["name"], snapshot["status"]))
    alive_from = {n: START for n, s in status.items() if s == "alive"}
    seconds, names = Counter(), set(status)

    def stop(name, at):
        t = alive_from.pop(name, at)
        while t < at:
            end = min(at, t.floor("D") + DAY)
            seconds[t.date(), name] += int((end - t).total_seconds())
            t = end

    for c in worker_commands(base).rename(columns={"name": "name_"}).itertuples():
        name, at = c.name_, c.ts.floor("s")
        if c.op == "register":
            names.add(name)
            status[name] = "alive"
        elif name in status and c.op == "set_status":
            status[name] = c.status
        elif name in status and c.op == "delete" and status[name] == "unloaded":
            del status[name]
        if status.get(name) == "alive":
            alive_from.setdefault(name, at)
        else:
            stop(name, at)
    for name in list(alive_from):
        stop(name, END)
    days = [dt.date(2024, 3, d) for d in range(1, 15)]
    want = [(d, n, seconds[d, n], seconds[d, n] / 86400) for d in days for n in names]
    assert rows(reports.worker_availability(spark, base, chunk_rows=chunk_rows)) == sorted(want, key=str)


def test_module_usage(spark, base):
    latest = {r.uuid: r for r in table(base, "topology_snapshot").sort_values("id").itertuples()}
    components, topologies, enabled = Counter(), Counter(), Counter()
    for r in latest.values():
        doc, ok = models.load_json(models.strip_comments(r.config)) if r.config else (None, False)
        if not ok or not isinstance(doc, dict):
            continue
        used = Counter(tuple(c.get(k) or "" for k in ("type", "working_dir", "cmd"))
                       for part in ("spouts", "bolts") for c in doc.get(part) or [] if isinstance(c, dict))
        components.update(used)
        topologies.update(used.keys())
        enabled.update(used.keys() if r.enabled else ())
    want = [(*p, components[p], topologies[p], enabled[p]) for p in components]
    assert rows(reports.module_usage(spark, base)) == sorted(want, key=str)


def test_components_of_odd_configs(spark):
    """Made-up configs: comments, items that are no objects, null and missing fields, no config."""
    texts = ['{"spouts": [{"cmd": "a // b", "type": null}, 7, null, "{"], /* x */ "bolts": []}',
             '{"bolts": [ {"working_dir": ".", "type": "sys"} ]} // end', '{}', '[]', None, '{"bolts": [']
    got = [r["c"] for r in spark.createDataFrame(list(enumerate(texts)), "i int, config string").orderBy("i")
           .select(config_components(F.col("config")).alias("c")).collect()]
    assert got == [[(None, None, "a // b")], [("sys", ".", None)], [], None, None, None]


def walk(links, starts):
    """Places found from ``starts`` over one or more links, with the fewest links to each."""
    found, layer, steps = {}, set(starts), 0
    while layer:
        steps += 1
        layer = {b for a, b in links if a in layer} - found.keys()
        found.update(dict.fromkeys(layer, steps))
    return found


def wiring_model(uuid, config):
    doc, ok = models.load_json(models.strip_comments(config)) if config else (None, False)
    if not ok or not isinstance(doc, dict):
        return []
    kinds, asks = {}, set()
    for part, kind in (("spouts", "spout"), ("bolts", "bolt")):
        for c in doc.get(part) or []:
            if isinstance(c, dict) and c.get("name") is not None:
                kinds.setdefault(c["name"], kind)
                if kind == "bolt":
                    asks |= {(i["source"], c["name"]) for i in c.get("inputs") or []
                             if isinstance(i, dict) and i.get("source") is not None}
    links = {(a, b) for a, b in asks if a in kinds}
    from_spouts = walk(links, [n for n in kinds if kinds[n] == "spout"])
    out = []
    for name, kind in kinds.items():
        found = walk(links, [name])
        out.append((uuid, name, kind, 0 if kind == "spout" else from_spouts.get(name),
                    len(found.keys() - {name}), name in found, len({a for a, b in asks - links if b == name})))
    return out


def test_check_dataflows(spark, base):
    latest = {r.uuid: r for r in table(base, "topology_snapshot").sort_values("id").itertuples()}
    want = [row for r in latest.values() for row in wiring_model(r.uuid, r.config)]
    assert want and rows(reports.check_dataflows(spark, base)) == sorted(want, key=str)


def test_dataflows_of_odd_configs(spark):
    """Made-up wirings: loops, names used twice, unknown sources, odd items, and random links."""
    rng = random.Random(5)
    texts = [None, "{", "[]", "{}", '{"spouts": null, "bolts": {}}',
             '{"bolts": [{"name": "a", "inputs": [{"source": "a"}]}, {"name": "b", "inputs": null}, {"name": null}, 3]}',
             """{"spouts": [{"name": "x", "inputs": [{"source": "y"}]}], // one name twice
                 "bolts": [{"name": "x", "inputs": [{"source": "y"}, {"source": "Y"}, {"source": "Y"}, {}, 7, null]},
                           {"name": "y", "inputs": [{"source": "x"}, {"source": null}]}, {"name": "", "inputs": []}]}"""]
    for n in (3, 5, 8, 12, 30):
        for _ in range(8):
            bolts = [{"name": f"b{i}", "inputs": [{"source": rng.choice("bbbs") + str(rng.randrange(n + 1))}
                                                  for _ in range(rng.randrange(3))]} for i in range(n)]
            texts.append(json.dumps({"spouts": [{"name": "s0"}, {"name": "s1"}], "bolts": bolts}))
    want = [row for i, text in enumerate(texts) for row in wiring_model(str(i), text)]
    topologies = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "uuid string, config string")
    assert rows(dataflows(topologies)) == sorted(want, key=str)


def test_long_chain_of_components(spark):
    n = 3000
    bolts = [{"name": str(i), "inputs": [{"source": str(i - 1)}]} for i in range(1, n)]
    config = json.dumps({"spouts": [{"name": "0"}], "bolts": bolts[::-1]})
    got = dataflows(spark.createDataFrame([("u", config)], "uuid string, config string")).collect()
    assert {(int(r["name"]), r["hops"], r["dependents"]) for r in got} == {(i, i, n - 1 - i) for i in range(n)}


def polls_of(base):
    out = defaultdict(list)
    c = table(base, "worker_commands").drop_duplicates("seq").sort_values("seq")
    for r in c[(c.op == "poll") & c["name"].notna()].rename(columns={"name": "name_"}).itertuples():
        out[r.name_].append((r.seq, r.ts.floor("s")))
    return out


def fate(polls, worker, number, until):
    reply = next((t for seq, t in polls[worker] if seq > number), None)
    if reply is not None:
        return "delivered" if reply <= until else "expired"
    return "expired" if until < END else "pending"


def test_cluster_daily_report(spark, base):
    own, counts = cluster_of(base), defaultdict(Counter)
    snapshot, commands = table(base, "worker_snapshot"), worker_commands(base)
    days = [dt.date(2024, 3, d) for d in range(1, 15)]
    for day in days:
        state, _, _ = models.worker_model(snapshot, commands[commands.ts < pd.Timestamp(day) + DAY])
        for name, (status, lstatus, _) in state.items():
            if name in own:
                counts[day, own[name]].update(workers=1, alive=status == "alive", leaders=lstatus == "leader")
    polls = polls_of(base)
    for m in table(base, "message_queue").itertuples():
        if m.worker in own:
            counts[m.created.date(), own[m.worker]].update(
                {"messages": 1, fate(polls, m.worker, m.id, m.valid_until): 1})
    names = ("workers", "alive", "leaders", "messages", "delivered", "expired")
    want = [(d, c, *(counts[d, c][n] for n in names)) for d in days for c in set(own.values())]
    assert rows(reports.cluster_daily_report(spark, base)) == sorted(want, key=str)


def revived(snapshot, commands):
    state, _, _ = models.worker_model(snapshot, commands)
    want = []
    for name, (status, _, _) in state.items():
        own = commands[commands["name"] == name]
        marks = own[own.op == "set_status"]
        pings = own[(own.op == "ping") & (own.seq > (marks.seq.max() if len(marks) else -1))]
        if status == "dead" and len(pings):
            sec = lambda t: t.floor("s").to_pydatetime()
            want.append((name, sec(marks.ts.iloc[-1]) if len(marks) else None, sec(pings.ts.iloc[0]), len(pings)))
    return sorted(want, key=str)


def runaways(base, snapshot, commands):
    state, _, _, sent = models.topology_model(snapshot, commands)
    polls, last = polls_of(base), {m[3]: m for m in sent}
    return sorted(((u, t["worker"], m[0], m[2], m[4].to_pydatetime()) for u, t in state.items()
                   if not t["enabled"] and t["status"] == "running" and (m := last.get(u))
                   and m[1] == t["worker"] and fate(polls, m[1], m[0], m[5]) == "expired"), key=str)


def down(workers, topologies):
    late = END - pd.Timedelta(seconds=30)
    dead = {n for n, (status, _, ping) in workers.items()
            if status == "dead" or status in ("alive", "closing") and ping < late}
    want = []
    for uuid, t in topologies.items():
        status = t["status"]
        if status == "waiting" and t["last_ping"] < late or status == "running" and t["worker"] in dead:
            status = "unassigned"
        if t["enabled"] and status != "running":
            want.append((uuid, t["status"], status, t["worker"], t["error"]))
    return sorted(want, key=str)


def test_revived_runaway_and_down(spark, base, tmp_path):
    """On the stored tables, and on the same with made-up commands that leave some of each behind."""
    for extra in (False, True):
        folder = base
        if extra:
            folder = str(tmp_path)
            with_incidents(base, folder)
        workers, topologies = table(folder, "worker_snapshot"), table(folder, "topology_snapshot")
        wc = worker_commands(folder)
        tc = models.valid_topology_commands(table(folder, "topology_commands"))
        want = [revived(workers, wc), runaways(folder, topologies, tc),
                down(models.worker_model(workers, wc)[0], models.topology_model(topologies, tc)[0])]
        got = [rows(job(spark, folder)) for job in
               (stored.revived_workers, stored.runaway_topologies, stored.down_topologies)]
        assert got == want
        if extra:
            assert all(len(w) >= 3 for w in want)


def with_incidents(base, folder):
    """Copies the tables and appends made-up commands: workers marked dead that ping twice, and
    topologies that are stopped, report 'running' and whose worker polls too late or never."""
    for name in ("worker_snapshot", "topology_snapshot", "worker_commands", "topology_commands"):
        pq.write_table(pq.read_table(os.path.join(base, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    held = {n: pq.read_table(os.path.join(folder, f"{n}.parquet")) for n in ("worker_commands", "topology_commands")}
    top = max(max(t["seq"].to_pylist()) for t in held.values())
    at = dt.datetime(2024, 3, 14, 23, 0, tzinfo=dt.timezone.utc)
    new = {"worker_commands": [], "topology_commands": []}

    def add(log, **values):
        nonlocal top, at
        top, at = top + 5, at + dt.timedelta(seconds=20)
        new[log] += [{"seq": top, "ts": at, **values}]

    for i in range(4):
        worker = f"made-up-{i}"
        add("worker_commands", name=worker, op="register")
        for op in ("register", "assign", "enable", "stop"):
            add("topology_commands", uuid=f"made-up-{i}", op=op, worker=worker, config="{}")
        add("topology_commands", uuid=f"made-up-{i}", op="set_status", status="running")
        for op in ("register", "assign", "enable"):
            add("topology_commands", uuid=f"caught-{i}", op=op, worker=worker, config="{}")
        add("topology_commands", uuid=f"caught-{i}", op="set_status", status="running")
        add("topology_commands", uuid=f"waiting-{i}", op="register", config="{}")
        add("topology_commands", uuid=f"waiting-{i}", op="enable")
        if i % 2:
            add("worker_commands", name=worker, op="poll")
        add("worker_commands", name=worker, op="set_status", status="dead")
        add("worker_commands", name=worker, op="ping")
        add("worker_commands", name=worker, op="ping")
        new["worker_commands"].append(new["worker_commands"][-1])
    for name, old in held.items():
        added = pa.Table.from_pylist(new[name], old.schema)
        pq.write_table(pa.concat_tables([old, added]), os.path.join(folder, f"{name}.parquet"))


def close(rows):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("chunk_rows", [1 << 22, 9])
def test_peak_worker_load(spark, base, chunk_rows):
    spans = defaultdict(list)
    for held in by_key(table(base, "topology_audit"), "uuid").values():
        for r, end in zip(held, [r.ts for r in held[1:]] + [START]):
            if r.status in ("running", "waiting") and r.enabled and r.worker and r.ts < end:
                spans[r.worker].append((r.ts, end, float(r.weight)))
    month, want = 29 * 86400, []
    for worker, own in spans.items():
        loads = [(sum(w for a, b, w in own if a <= t < b), sum(a <= t < b for a, b, _ in own), t)
                 for t in sorted({a for a, _, _ in own})]
        peak = max(load for load, _, _ in loads)
        _, n, at = next(x for x in loads if x[0] > peak - 1e-9)
        total = sum((b - a).total_seconds() * w for a, b, w in own)
        want.append((worker, peak, at.to_pydatetime(), n, total / month))
    assert rows(reports.peak_worker_load(spark, base, chunk_rows=chunk_rows)) == close(sorted(want, key=str))


def test_faulty_workers(spark, base):
    seconds, failures = Counter(), Counter()
    for uuid, held in by_key(table(base, "topology_audit"), "uuid").items():
        for r, after in zip(held, held[1:] + [None]):
            if r.status == "running" and r.worker:
                seconds[uuid, r.worker] += int(((after.ts if after else START) - r.ts).total_seconds())
                failures[uuid, r.worker] += bool(after) and after.status == "error"
    all_seconds, all_failures, want = Counter(), Counter(), defaultdict(lambda: [0, 0, 0.0])
    for (uuid, _), n in seconds.items():
        all_seconds[uuid] += n
    for (uuid, _), n in failures.items():
        all_failures[uuid] += n
    for (uuid, worker), n in seconds.items():
        if all_seconds[uuid]:
            own = want[worker]
            own[0] += n
            own[1] += failures[uuid, worker]
            own[2] += all_failures[uuid] / all_seconds[uuid] * n
    assert rows(reports.faulty_workers(spark, base)) \
        == close(sorted(((w, *v) for w, v in want.items() if v[0]), key=str))


def replayed(base):
    """Every valid topology command with its outcome and the topology's status after it."""
    commands = models.valid_topology_commands(table(base, "topology_commands"))
    _, outcomes, history, _ = models.topology_model(table(base, "topology_snapshot"), commands)
    status = {h[0]: h[3] for h in history}
    return [(c, outcomes[c.seq], status.get(c.seq)) for c in commands.itertuples()]


@pytest.mark.parametrize("chunk_rows", [1 << 22, 40])
def test_assignment_results(spark, base, chunk_rows):
    waiting, want = {}, []
    for c, outcome, status in replayed(base):
        at = c.ts.floor("s")
        ended = ("reassigned" if c.op == "assign" else "deleted" if c.op == "delete"
                 else {"running": "started", "error": "failed", "waiting": None, None: None}.get(status, "dropped"))
        if outcome in ("applied", "updated") and ended and c.uuid in waiting:
            asked = waiting.pop(c.uuid)
            want.append((*asked, ended, int((at - asked[3]).total_seconds())))
        if c.op == "assign" and outcome == "applied":
            waiting[c.uuid] = (c.seq, c.uuid, c.worker, at.to_pydatetime())
    want += [(*asked, "open", None) for asked in waiting.values()]
    assert rows(reports.assignment_results(spark, base, chunk_rows=chunk_rows)) == sorted(want, key=str)


@pytest.mark.parametrize("chunk_rows", [1 << 22, 40])
def test_deploy_impact(spark, base, chunk_rows):
    config = {r.uuid: r.config for r in table(base, "topology_snapshot").sort_values("id").itertuples()}
    failures, deployed = defaultdict(list), []
    for c, outcome, status in replayed(base):
        if c.op == "register":
            if outcome == "updated" and config[c.uuid] != c.config:
                deployed.append(c)
            config[c.uuid] = c.config
        elif c.op == "set_status" and outcome == "applied" and c.status == "error":
            failures[c.uuid].append(c)
    want = [(c.seq, c.uuid, c.ts.to_pydatetime(),
             sum(f.seq < c.seq and f.ts >= c.ts - DAY for f in failures[c.uuid]),
             sum(f.seq > c.seq and f.ts <= c.ts + DAY for f in failures[c.uuid]),
             START <= c.ts - DAY and c.ts + DAY <= END) for c in deployed]
    assert rows(reports.deploy_impact(spark, base, chunk_rows=chunk_rows)) == sorted(want, key=str)


@pytest.mark.parametrize("chunk_rows", [1 << 22, 200])
def test_failover_report(spark, base, tmp_path, chunk_rows):
    """Both logs are replayed together; every command may catch topologies on a dead worker. The
    made-up commands of ``with_incidents`` are added."""
    folder = str(tmp_path)
    with_incidents(base, folder)
    workers = table(folder, "worker_snapshot").sort_values("id")
    status = dict(zip(workers["name"], workers["status"]))
    topologies = {r.uuid: [r.status, r.worker, bool(r.enabled)]
                  for r in table(folder, "topology_snapshot").sort_values("id").itertuples()}
    after = {h[0]: (h[3], h[4], h[8]) for h in models.topology_model(
        table(folder, "topology_snapshot"), models.valid_topology_commands(table(folder, "topology_commands")))[2]}
    open_run, last_hit, want = {}, {}, []

    def look(uuid, seq, at):
        state, worker, enabled = topologies.get(uuid, (None, None, None))
        place = worker if state == "running" and worker else None
        if open_run.get(uuid, [None])[0] != place:
            open_run[uuid] = [place, False]
            if place and uuid in last_hit:
                last_hit.pop(uuid)[4:] = [at, place]
        if place and enabled and status.get(place) == "dead" and not open_run[uuid][1]:
            open_run[uuid][1] = True
            want.append([uuid, seq, place, at, None, None])
            last_hit[uuid] = want[-1]

    for uuid in topologies:
        look(uuid, 0, START.to_pydatetime())
    wc = worker_commands(folder).rename(columns={"name": "uuid"}).assign(log="worker")
    tc = models.valid_topology_commands(table(folder, "topology_commands")).assign(log="topology")
    for c in pd.concat([wc, tc]).sort_values("seq").itertuples():
        at = c.ts.floor("s").to_pydatetime()
        if c.log == "topology":
            if c.op == "delete":
                topologies.pop(c.uuid, None)
            elif c.seq in after:
                topologies[c.uuid] = list(after[c.seq])
            look(c.uuid, c.seq, at)
            continue
        if c.op == "register":
            status[c.uuid] = "alive"
        elif c.op == "set_status" and c.uuid in status:
            status[c.uuid] = c.status
        elif c.op == "delete" and status.get(c.uuid) == "unloaded":
            del status[c.uuid]
        if c.op == "set_status":
            for uuid, t in topologies.items():
                if t[1] == c.uuid:
                    look(uuid, c.seq, at)
    got = rows(reports.failover_report(spark, folder, chunk_rows=chunk_rows))
    assert got == sorted(map(tuple, want), key=str) and got


def test_archive_history(spark, base, scratch_dir):
    """Both archives hold all rows, divided by day, also after the job has run twice."""
    want = []
    for kind, key, model in (("worker", "name", models.worker_model), ("topology", "uuid", models.topology_model)):
        valid = getattr(models, f"valid_{kind}_commands")(table(base, f"{kind}_commands"))
        added = model(table(base, f"{kind}_snapshot"), valid)[2]
        held = [(r["id"], r["ts"], r[key], r["status"]) for r in table(base, f"{kind}_audit").to_dict("records")]
        want += [(kind, source, i, t.date(), t.to_pydatetime(), entity, status) for source, own in
                 (("stored", held), ("log", [h[:4] for h in added])) for i, t, entity, status in own]
    for _ in range(2):
        got = stored.archive_history(spark, base, scratch_dir)
        assert rows(got) == sorted(want, key=str)
    assert "PartitionFilters: [isnotnull(day" in plan(spark.read.parquet(f"{scratch_dir}/worker")
                                                      .filter("day = date'2024-02-03' and name = 'hub-0'"))


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rollouts_replay_no_log_to_find_busy_topologies(spark, base):
    """The stored log tells which topologies are busy, so building a report computes no replayed row."""
    fold = registry.topology_fold(spark, base)
    unread = fold.applied.withColumn("uuid", F.raise_error(F.lit("replayed")).cast("string"))
    rollouts.assignment_results(unread, log=fold.log)
    rollouts.deploy_impact(unread, registry.MIDPOINT, registry.NOW, log=fold.log)


def test_failover_report_replays_each_log_once(spark, base):
    """What the report reads several times was written once; the logs are not read again."""
    files = reports.failover_report(spark, base).inputFiles()
    assert files and not [f for f in files if "_commands" in f]
