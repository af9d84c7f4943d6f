"""Approximate nearest neighbours by cross-polytope hashing.

A hash turns every unit vector by a pseudo-rotation (three rounds of random signs and a fast
Hadamard transform) and assigns it to the nearest signed axis. A table joins the axes of several
hashes into one bucket key, if asked to; near vectors tend to share one. A query looks at
its nearest keys in several tables, and the vectors found there are ranked by their exact cosine.

Equal vectors are one candidate that carries its smallest ids, which is all a result can need, so a
vector that fills a third of the table costs no more than any other. Large buckets are split into
chunks of bounded size, and queries are sent to each. Buckets are dealt to tasks, and a query goes
once to a task, with all keys that it looks at there; the task returns only its best few. Queries
that find too few vectors are compared with every chunk of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fleetstate.llm.storage import stored

#: Enough to find neighbours at a cosine of only 0.3, for which a query has to look at most vectors. Closer
#: ones are still found with more hashes to a key, which leave far fewer vectors to look at.
TABLES, HASHES, PROBES = 6, 1, 24
CHUNK_ROWS = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = rows.shape[1], 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2) \
            .reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


def axis_heights(vectors: np.ndarray, seed: int) -> np.ndarray:
    """How far every vector reaches along each signed axis after the pseudo-rotation of ``seed``."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    rows = np.zeros((len(vectors), width))
    rows[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, width)):
        rows = hadamard(rows * signs)
    return np.concatenate([rows, -rows], axis=1)


def nearest_keys(vectors: np.ndarray, table: int, hashes: int, count: int) -> np.ndarray:
    """The ``count`` bucket keys of a table that are nearest to every vector, by the sum of its heights.

    A pair of the i-th best key so far and the j-th best axis has i * j - 1 better ones, so only
    pairs with i * j up to ``count`` are compared.
    """
    keys, reach = np.full((len(vectors), 1), table, np.int64), np.zeros((len(vectors), 1))
    for seed in range(table * hashes, (table + 1) * hashes):
        heights = axis_heights(vectors, seed)
        axes = heights.argmax(axis=1)[:, None] if count == 1 \
            else np.argsort(-heights, axis=1, kind="stable")[:, :count]
        key, axis = np.nonzero(np.outer(1 + np.arange(keys.shape[1]), 1 + np.arange(axes.shape[1])) <= count)
        reach = reach[:, key] + np.take_along_axis(heights, axes, axis=1)[:, axis]
        keys = keys[:, key] * heights.shape[1] + axes[:, axis]
        best = np.argsort(-reach, axis=1, kind="stable")[:, :count]
        keys, reach = np.take_along_axis(keys, best, axis=1), np.take_along_axis(reach, best, axis=1)
    return keys


def bucket_column(vector: str, tables: int, hashes: int, probes: int) -> Column:
    """The nearest ``probes`` bucket keys of a vector in every table."""
    @F.arrow_udf(ArrayType(LongType()))
    def buckets(column: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(column), 256):
            rows = matrix(column.slice(start, 256))
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            found += list(np.concatenate([nearest_keys(rows, t, hashes, probes) for t in range(tables)], axis=1))
        return pa.array(found, pa.list_(pa.int64()))

    return buckets(vector)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of numbers."""
    return np.array(pc.list_flatten(column), np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, v)`` of vectors with the most common width, finite components and a length over zero."""
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("v"),
                          F.col("_asked").alias("asked")).filter(
        F.col("id").isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    width = rows.groupBy(F.size("v").alias("width")).count() \
        .agg(F.max_by("width", F.struct("count", "width")).alias("width"))
    return rows.join(F.broadcast(width), F.size("v") == F.col("width")).drop("width")


FOUND = pa.schema([("query_id", pa.int64()), ("least", pa.int64()), ("ids", pa.list_(pa.int64())),
                   ("score", pa.float64())])


def best_of(query: np.ndarray, points: np.ndarray, least: np.ndarray, best: int):
    """The places and cosines of the query's ``best`` points, ties to the smaller id."""
    sizes = np.linalg.norm(points, axis=1)
    row, near = points @ query / sizes, np.arange(len(points))
    if len(row) > best:
        cut = np.partition(row, -best)[-best]
        near = np.flatnonzero(row >= cut - 1e-9 * (1 + abs(cut)))
    score = (points[near] * query).sum(axis=1) / (sizes[near] * np.linalg.norm(query))
    order = np.lexsort((least[near], -score))[:best]
    return near[order], score[order]


def _best(queries: DataFrame, looks: DataFrame, data: DataFrame, best: int, parts: int) -> DataFrame:
    """The best candidates of every query (id, v) within the buckets and chunks that both sides share.

    ``looks`` has a row (id, bucket, chunk) for each that a query looks at. They are dealt to so many
    parts, each searched by one call.
    """
    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query, taken, score = [], [], []
        if len(asked) and len(held):
            points, least = matrix(held["v"]), held["least"].to_numpy()
            place = np.argsort(held["code"].to_numpy(), kind="stable")
            codes = held["code"].to_numpy()[place]
            for asked_id, vector, wanted in zip(asked["id"].to_pylist(), matrix(asked["v"]),
                                                asked["codes"].to_numpy()):
                first = np.searchsorted(codes, wanted)
                sizes = np.searchsorted(codes, wanted, "right") - first
                within = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
                rows = place[np.repeat(first, sizes) + within]
                rows = rows[np.unique(least[rows], return_index=True)[1]]
                near, cosines = best_of(vector, points[rows], least[rows], best)
                query += [asked_id] * len(near)
                taken.append(rows[near])
                score.append(cosines)
        taken = pa.array(np.concatenate([np.array([], np.int64), *taken]))
        return pa.table([pa.array(query, pa.int64()), held["least"].take(taken), held["ids"].take(taken),
                         np.concatenate([np.array([]), *score])], schema=FOUND)

    code = F.xxhash64("bucket", "chunk")
    part = F.pmod("code", F.lit(parts)).alias("part")
    queries = looks.select("id", code.alias("code")).groupBy(part, "id") \
        .agg(F.collect_set("code").alias("codes")).join(queries.select("id", "v"), "id") \
        .select("part", "id", "v", "codes")
    data = data.select("least", "ids", "v", code.alias("code")).select(part, "*")
    return queries.groupBy("part").cogroup(data.groupBy("part")).applyInArrow(
        search, "query_id bigint, least bigint, ids array<bigint>, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "least").agg(F.max("score").alias("score"), F.first("ids").alias("ids")) \
        .select("query_id", F.explode("ids").alias("vec_id"), "score") \
        .filter("vec_id <> query_id").withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding", tables: int = TABLES, hashes: int = HASHES,
            probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every query row.

    Nearness is the cosine in double precision, ties go to the smaller id. Null, zero, non-finite
    and odd-width vectors take no part, and neither do rows without an id. Rows with the same id
    and vector count once.
    """
    rows = stored(usable(vectors.withColumn("_asked", is_query), id_column, vector_column)
                  .distinct(), "vectors")
    asked = rows.filter("asked").drop("asked")
    rows = rows.drop("asked")
    order = Window.partitionBy("v").orderBy("id")
    points = stored(
        rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumns({"least": F.col("ids")[0], "buckets": bucket_column("v", tables, hashes, 1)}), "points")

    dealt = points.withColumn("bucket", F.explode("buckets"))
    chunks = dealt.groupBy("bucket").agg(
        F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    chunk_of = F.pmod(F.xxhash64("least"), F.col("chunks")).cast("int")
    data = dealt.join(chunks, "bucket").withColumn("chunk", chunk_of)
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    looks = asked.select("id", F.explode(bucket_column("v", tables, hashes, probes)).alias("bucket")) \
        .join(chunks, "bucket").withColumn("chunk", every_chunk)
    total = rows.select("id").distinct().count()
    parts = max(1, -(-total // CHUNK_ROWS))
    found = stored(_ranked(_best(asked, looks, data, k + 1, tables * parts), k), "neighbours")

    short = stored(asked.join(found.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1)),
                       asked["id"] == F.col("query_id"), "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    every = F.lit(parts).alias("chunks")
    whole = points.select("*", F.lit(0).alias("bucket"), every).withColumn("chunk", chunk_of)
    rest = _ranked(_best(short, short.select("id", F.lit(0).alias("bucket"), every)
                         .withColumn("chunk", every_chunk), whole, k + 1, parts), k)
    return found.join(short, found["query_id"] == short["id"], "left_anti").union(rest)
