"""Near-duplicates by SimHash, joined with pivot distance tables.

A fingerprint holds 64 majority bits over the XXH64 codes of a text's word shingles. Two texts are
linked if their fingerprints differ in at most ``max_bits`` bits.

The pivot table holds, for every fingerprint, its Hamming distances to fixed reference
fingerprints. Distances obey the triangle inequality, so two fingerprints whose distances to any
one reference differ by more than ``max_bits`` can't be linked. One such test keeps about a third
of random pairs, so comparing whole tables would still grow with the square of the corpus. The
table is therefore kept per segment of the fingerprint: with ``max_bits + 2`` segments, linked
fingerprints agree in at least two of them, and so have equal distances to all references there.
Fingerprints meet only under the segment pairs where their distances agree. There the maximum
coordinate difference discards pairs, and the survivors' bits are compared.

Equal fingerprints are one node from the start, and a meeting point returns a spanning forest of
its links, never all pairs. A point with over ``MAX_MEMBERS`` members is dealt out again by finer
segments, which leave so few free bits that the members are bounded by their number of values.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fleetstate.llm.batches import small_batches
from fleetstate.llm.components import connected_components
from fleetstate.llm.storage import stored
from fleetstate.llm.words import utf8

SEED = 42
REFERENCES = np.random.default_rng(20240301).integers(0, 2**64, 32, np.uint64)
MAX_MEMBERS = 4096
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(raw: bytes, shingle_words: int = 3) -> int:
    """Majority bits of the codes of all shingles, repeats included; 0 for a text without words."""
    words = raw.translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    codes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(codes), 1 << 16):
        part = codes[start:start + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(codes), bitorder="little").view("<u8")[0])


def fingerprints(text_column: str, shingle_words: int) -> Column:
    @F.arrow_udf(LongType())
    def simhash(raw: pa.Array) -> pa.Array:
        values = [fingerprint(x.as_py(), shingle_words) for x in raw]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return simhash(utf8(text_column))


def segments(parts: int) -> list[np.uint64]:
    """Masks that cut 64 bits into so many runs of nearly equal length."""
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    return [np.uint64(((1 << (b - a)) - 1) << a) for a, b in zip(edges, edges[1:])]


def meeting_points(values: np.ndarray, parts: int, agree: int) -> np.ndarray:
    """A code per fingerprint and choice of ``agree`` segments, from the pivot distances there."""
    tables = []
    for i, mask in enumerate(segments(parts)):
        code = np.full(len(values), i, np.uint64)
        for pivot in REFERENCES:
            distance = np.bitwise_count((values ^ pivot) & mask)
            code = code * np.uint64(0x9E3779B97F4A7C15) + distance + np.uint64(1)
        tables.append(code ^ (code >> np.uint64(29)))
    keys = []
    for chosen in combinations(range(parts), agree):
        key = np.full(len(values), len(keys), np.uint64)
        for i in chosen:
            key = (key ^ tables[i]) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(31)
        keys.append(key)
    return np.stack(keys, axis=1)


def links_within(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints, as index pairs."""
    table = np.stack([np.bitwise_count(values ^ p) for p in REFERENCES[:8]], 1).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found = []
    for i, end in enumerate(ends.tolist()):
        near = np.arange(i + 1, end)
        for k in range(1, table.shape[1]):
            near = near[np.abs(table[near, k] - table[i, k]) <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[i]) <= max_bits]
        for j in near.tolist():
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((int(order[i]), int(order[j])))
    return found


def _deal(nodes: DataFrame, parts: int, agree: int) -> DataFrame:
    @F.arrow_udf(ArrayType(LongType()))
    def points(fp: pa.Array) -> pa.Array:
        keys = meeting_points(fp.to_numpy(zero_copy_only=False).view(np.uint64), parts, agree)
        return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))

    return nodes.select("fp", F.explode(points("fp")).alias("point"))


def _links(dealt: DataFrame, max_bits: int) -> DataFrame:
    """Links at every meeting point; ``dealt`` has only points with a bounded number of members."""
    @F.arrow_udf(ArrayType(ArrayType(LongType())))
    def link(members: pa.Array) -> pa.Array:
        out = []
        for row in members:
            values = np.sort(row.values.to_numpy(zero_copy_only=False)).view(np.uint64)
            signed = values.view(np.int64).tolist()
            out.append([[signed[i], signed[j]] for i, j in links_within(values, max_bits)])
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    return dealt.groupBy("point").agg(F.collect_list("fp").alias("members")) \
        .select(F.explode(link("members")).alias("e")) \
        .select(F.col("e")[0].alias("a"), F.col("e")[1].alias("b"))


def fingerprint_links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    dealt = _deal(nodes, max_bits + 2, 2)
    sizes = dealt.groupBy("point").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(dealt.join(sizes, "point"), "meeting-points")
    few = _links(shared.filter(F.col("n") <= MAX_MEMBERS), max_bits)
    crowded = shared.filter(F.col("n") > MAX_MEMBERS).select("fp").distinct()
    finer = _deal(crowded, max_bits + 6, 6)
    return few.union(_links(finer, max_bits))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``, the component named by its least id.

    Texts without words, null ones included, have fingerprint zero and are linked like others.
    Rows with a null id get their component too, but never name one. Repeated rows stay.
    """
    small_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_column), fingerprints(text_column, shingle_words)
                                .alias("fp")), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min(id_column).alias("least"))
    groups = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(names, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        id_column, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
