"""Operators that compare or combine many rows, against brute force on made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetstate.llm import jobs, line_runs, mixing, neighbours, packing, simhash, warc
from fleetstate.llm.components import connected_components
from fleetstate.llm.storage import stored
from fleetstate.session import new_run_dir


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    chance = random.Random(1)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 600)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in got} == groups_of(nodes, links)


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    codes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_simhash_groups(spark, small):
    texts = [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    texts += [None, "", "one", "One", "one two"] + [texts[0] + f" end{i}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [brute_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = groups_of(range(len(texts)), links)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} \
        == {i: (f"{prints[i]:016x}", want[i]) for i in want}


@pytest.mark.parametrize("members", [5, 4096])
def test_fingerprint_links_connect_all(spark, monkeypatch, members):
    """Also where meeting points are too crowded and are dealt out again."""
    monkeypatch.setattr(simhash, "MAX_MEMBERS", members)
    chance = random.Random(2)
    values = {chance.getrandbits(64) for _ in range(200)}
    for base in list(values)[:5]:
        values |= {base ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) for _ in range(40)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed.values()], "fp bigint"))
    found = [(r["a"], r["b"]) for r in links.collect()]
    near = [(signed[a], signed[b]) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert groups_of(signed.values(), found) == groups_of(signed.values(), near)


def test_one_row_of_each_group_of_copies_stays(spark):
    chance = random.Random(8)
    a, b, c, d = (" ".join(str(chance.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (2, b), (3, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(1, a), (2, b), (3, c), (None, d)}
    assert left.count() == 4


def brute_line_dedup(texts, least):
    lines = {d: [x for x in (t or "").split("\n") if x.strip()] for d, t in texts}
    seen, gone = {}, defaultdict(set)
    for d in sorted(lines):
        own = lines[d]
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(x.strip() for x in own[i:j])
                if sum(len(x.split()) for x in run) >= least:
                    if seen.setdefault(run, (d, i)) != (d, i):
                        gone[d].update(range(i, j))
    return {d: [x for i, x in enumerate(lines[d]) if i not in gone[d]] for d in lines}


def test_line_runs(spark):
    chance = random.Random(4)
    pool = [" ".join(f"w{chance.randrange(50)}" for _ in range(chance.randrange(1, 7))) for _ in range(12)]
    texts = [(d, "\n".join(chance.choice(pool + ["", f"own {d} {k}"]) for k in range(chance.randrange(25))))
             for d in range(60)] + [(60, None), (61, "a\n" * 30), (62, "x " * 40), (63, "x " * 40)]
    docs = spark.createDataFrame([(d, t, 7) for d, t in texts], "doc_id bigint, text string, pos int")
    got = line_runs.remove_repeated_runs(docs, min_words=8)
    assert got.columns == ["doc_id", "text", "pos", "removed_lines"]
    want = brute_line_dedup(texts, 8)
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(texts) and rows[60]["text"] is None and rows[63]["text"] == ""
    for d, text in texts:
        assert [x for x in (rows[d]["text"] or "").split("\n") if x.strip()] == want[d]
        if not rows[d]["removed_lines"]:
            assert rows[d]["text"] == text


def test_nearest(spark):
    chance = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(chance.normal(size=(400, 16)))]
    rows += [(400 + i, rows[7][1]) for i in range(60)]
    rows += [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0, None]), (504, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors["vec_id"] % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], round(r["score"], 9)))
    points = np.array([v for _, v in rows[:460]], np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, 460, 20):
        cosines = (points * points[q]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(460), -np.round(cosines, 12))) if i != q][:5]
        assert all(abs(cosines[i] - s) < 1e-8 for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(order))
    assert hits >= 0.9 * 5 * 23
    assert [i for i, _ in got[400]] == [7, 401, 402, 403, 404]
    few = neighbours.nearest(vectors.filter("vec_id < 3"), vectors["vec_id"] == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]


def test_more_hashes_look_at_fewer_vectors():
    """Made-up vectors, each with a copy at a cosine of about 0.9, found among ever fewer others."""
    chance = np.random.default_rng(2)
    points = chance.normal(size=(2000, 32))
    near = points[:100] + 0.45 * chance.normal(size=(100, 32))
    shares = []
    for hashes in (1, 2, 3):
        seen = np.zeros((100, 2000), bool)
        for table in range(8):
            own = neighbours.nearest_keys(points, table, hashes, 1)[:, 0]
            seen |= (neighbours.nearest_keys(near, table, hashes, 40)[:, :, None] == own).any(axis=1)
        assert seen[np.arange(100), np.arange(100)].mean() >= 0.9
        shares.append(seen.mean())
    assert shares[0] > 2 * shares[1] > 4 * shares[2]


def test_nearest_keys_are_the_best_of_all():
    rows = np.random.default_rng(3).normal(size=(20, 8))
    one, two = neighbours.axis_heights(rows, 10), neighbours.axis_heights(rows, 11)
    every = (one[:, :, None] + two[:, None, :]).reshape(20, -1)
    keys = neighbours.nearest_keys(rows, 5, 2, 50) - 5 * 16 * 16
    assert all(len(set(own)) == 50 for own in keys.tolist())
    np.testing.assert_allclose(np.take_along_axis(every, keys, axis=1), -np.sort(-every, axis=1)[:, :50])


def test_packing_round_trip(spark, small, monkeypatch):
    """Also with a very long run of white space, and with few pieces ranked together."""
    monkeypatch.setattr(packing.pack, "__defaults__", (packing.CAPACITY, 20))
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, "a   b \n <|endoftext|> é")], "doc_id bigint, text string"))
    docs = docs.unionByName(docs.limit(1).select(F.lit(-3).cast("bigint").alias("doc_id"), F.expr(
        "concat('a', repeat(' \\n', 600000), 'b')").alias("text")))
    file = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, file).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.collect():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    filled = sum(length for places in sequences.values() for _, length in places)
    assert filled >= 0.97 * packing.CAPACITY * len(sequences)


def test_mix_meets_targets(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [r["mix"] for r in mixing.mix(docs, keep=0.3).collect()]
    assert len(rows) == docs.count() and all(0 <= r["rate"] <= 1 for r in rows)
    drawn, all_tokens = defaultdict(float), defaultdict(float)
    for r in rows:
        drawn[r["lang"]] += r["tokens"] * r["rate"]
        all_tokens[r["lang"]] += r["tokens"]
    whole = sum(n ** 0.7 for n in all_tokens.values())
    for language, tokens in all_tokens.items():
        assert drawn[language] / sum(drawn.values()) == pytest.approx(tokens ** 0.7 / whole, abs=0.03)


def test_raking_matches_numpy(spark):
    """With null sources, languages and texts, a column called ``mix``, and scarce documents repeated."""
    chance = random.Random(8)
    kinds = [(s, lang) for s in ("a", "b", "c", None) for lang in ("en", "de", None)]
    rows = [(i, "x" * chance.randrange(40), *chance.choices(kinds, range(1, 13))[0], f"t{i % 3}", 0) for i in range(900)]
    rows += [(900, None, None, None, None, 0), (None, "some text", "a", "en", "t1", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, cell string, mix int")
    got = mixing.mix(docs, keep=1.0, copies=5, topic_column="cell").collect()
    cells = defaultdict(int)
    for _, text, *cell, _ in rows:
        cells[tuple(x or "" for x in cell)] += -(-len(text or "") // 4)
    names = [c for c in cells if cells[c]]
    tokens, rate = np.array([cells[c] for c in names], float), np.ones(len(names))
    for _ in range(300):
        for m in range(3):
            own = np.array([[c[m] == k for c in names] for k in sorted({c[m] for c in names})], float)
            aims = (own @ tokens) ** 0.7
            rate *= own.T @ (aims / aims.sum() * tokens.sum() / (own @ (tokens * rate)))
    want = dict(zip(names, rate))
    for r in got:
        mix = r["mix"]
        cell = (mix["source"], mix["lang"], mix["topic"])
        assert cell not in want or mix["rate"] == pytest.approx(want[cell], rel=0.03)
        assert mix["gap"] <= mixing.TOLERANCE and mix["copies"] - mix["rate"] < 1 > mix["rate"] - mix["copies"]
    assert len(got) == len(rows) and max(r["mix"]["copies"] for r in got) > 1
    assert sum(r["mix"]["copies"] * r["mix"]["tokens"] for r in got) == pytest.approx(tokens.sum(), rel=0.1)


def test_line_runs_keep_columns_of_any_name(spark):
    text = "\n".join(f"line {i} of a passage that repeats" for i in range(20))
    docs = spark.createDataFrame([(1, text, "a", 1, 9), (2, text, "b", 2, 9)],
                                 "doc_id bigint, text string, doc string, _runs int, removed_lines int")
    got = {r["doc_id"]: tuple(r) for r in line_runs.remove_repeated_runs(docs).collect()}
    assert got == {1: (1, text, "a", 1, 0), 2: (2, "", "b", 2, 20)}


def test_pipeline_keeps_columns_and_clean_documents(spark, small):
    """Also columns named like those that the stages use inside, repeated rows and null ids."""
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    docs = docs.union(docs.limit(5)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("bigint"))) \
        .withColumns({c: F.lit(7) for c in ("_row", "row", "doc", "copies", "place", "tokens")})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small).withColumn("row", F.lit(7)), name.replace(" ", "-"))
        assert docs.columns == [*spark.read.parquet(f"{small}/documents.parquet").columns,
                                "_row", "row", "doc", "copies", "place", "tokens"]
        if name == "near-duplicates":
            assert before - 20 <= docs.count() <= before - 8
    assert docs.filter("row <> 7 or doc <> 7 or _row <> 7").isEmpty() and not docs.isEmpty()


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 5)
    monkeypatch.setattr(warc, "READ_BYTES", 2000)
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", str(i)) for i in range(100)],
                                  "page_id bigint, url string, html string")
    folder = new_run_dir(spark, "warc")
    read = warc.read_captures(warc.write_archives(pages, folder, partitions=2), folder)
    tasks = read.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 100


def test_warc_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rows = [(i, f"https://www.{'ab'[i % 2]}.example.org:80/p{i % 9}?q= {i % 4}", f"<p>{i % 25}é</p>\r\n\r\n")
            for i in range(60)] + [(60, None, None), (61, "http://[bad", ""), (62, "", "x" * 300_000)]
    folder = new_run_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    directory = warc.write_archives(pages, folder, partitions=3)
    got = {r["page_id"]: r for r in warc.read_captures(directory, folder).collect()}
    last = {html or "": i for i, _, html in rows}
    assert len(got) == len(rows)
    for i, _, html in rows:
        payload, kept = (html or "").encode(), last[html or ""]
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert (got[i]["record_type"], got[i]["refers_to"]) == (
            ("response", None) if kept == i else ("revisit", kept))
    index = warc.CaptureIndex(spark, folder)
    for url in {url for _, url, _ in rows if url}:
        same = {i for i, other, _ in rows if other is not None and warc.url_key(other) == warc.url_key(url)}
        assert {r["page_id"] for r in index.lookup(url)} >= same
    assert index.lookup("https://nowhere.example") == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert simhash.near_duplicates(docs).count() == 0
    assert line_runs.remove_repeated_runs(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert packing.pack_documents(docs, os.path.join(jobs.tokenizer_file())).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest(vectors, vectors["vec_id"] == 0).count() == 0
    folder = new_run_dir(spark, "warc-empty")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_captures(warc.write_archives(pages, folder), folder).count() == 0
