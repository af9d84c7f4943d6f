"""Draws documents that resemble a target text collection (importance resampling).

Documents and target texts are bags of hashed features: runs of consecutive words, each in one of a
fixed number of buckets. A bucket's gain is the logarithm of how much more common it is among the
target texts. A document's weight is the sum of its features' gains, looked up in an array, and its
score adds Gumbel noise from its id, so taking the highest scores draws without replacement.

The score of the last drawn document is found without sorting the corpus: each block of the
remaining keys gives its median, and the median of these, weighted by the blocks' sizes, splits the
keys so that at least a quarter of them can be set aside. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstate.llm.batches import small_batches
from fleetstate.llm.storage import stored
from fleetstate.llm.words import utf8

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
#: Bytes of a text whose words are held at once.
PIECE = 1 << 20
#: Keys that give one median, and remaining keys that the driver sorts itself.
BLOCK_KEYS, LAST_KEYS = 1 << 20, 1 << 12
#: Orders documents: highest score, then smallest id, then first row.
KEY = ("down", "named", "row")


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lists of bounded size."""
    start = 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            while end < len(text) and PLAIN[text[end]] != 32:
                end += 1
        yield text[start:end].translate(PLAIN).split()
        start = end


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of the text: its number of words, and the buckets of its features."""
    before: list[bytes] = []
    for words in word_pieces(text):
        joined = before + words
        features = list(map(zlib.crc32, words))
        for size in range(2, longest + 1):
            for end in range(max(size, len(before) + 1), len(joined) + 1):
                features.append(zlib.crc32(b" ".join(joined[end - size:end])))
        yield len(words), np.array(features, np.int64) % buckets
        before = joined[len(joined) - longest + 1:] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text.as_py(), longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "n": pa.array(counts[used])})

    small_batches(texts.sparkSession)
    out = np.zeros(buckets, np.int64)
    for r in texts.select(utf8(text_column).alias("text")).mapInArrow(count, "bucket int, n bigint") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: str, name: str) -> int:
    """Gumbel noise in thousandths, from the hash of a document's id."""
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, longest: int, seed: str, id_column: str,
           text_column: str) -> DataFrame:
    """``(id, n_words, n_features, weight, score)`` of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["id"].to_pylist(), batch["text"]):
                words = features = weight = 0
                for n, found in feature_buckets(text.as_py(), longest, len(gains)):
                    words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
                rows.append((name, words, features, weight, weight + noise(seed, "" if name is None else name)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  ["id", "n_words", "n_features", "weight", "score"])

    small_batches(docs.sparkSession)
    return docs.select(F.col(id_column).cast("bigint").alias("id"), utf8(text_column).alias("text")) \
        .mapInArrow(score, "id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def block_medians(keys: DataFrame) -> list[tuple[tuple[int, ...], int]]:
    """The median key of every block of rows, with the block's size."""
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def median() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            middle = np.lexsort(columns[::-1])[(size - 1) // 2]
            return pa.record_batch([*(pa.array([int(c[middle])]) for c in columns), pa.array([size])],
                                   [*KEY, "n"])

        for batch in batches:
            if batch.num_rows:
                held.append([batch[c].to_numpy() for c in KEY])
                size += batch.num_rows
            if size >= BLOCK_KEYS:
                yield median()
                held, size = [], 0
        if size:
            yield median()

    found = keys.mapInArrow(medians, "down bigint, named bigint, row bigint, n bigint").collect()
    return [(tuple(r[c] for c in KEY), r["n"]) for r in found]


def up_to(key: tuple[int, ...]) -> Column:
    return F.struct(*KEY) <= F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in zip(key, KEY)))


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, ...]:
    """The ``wanted``-th smallest key; keys are distinct, and there are at least that many."""
    kept = None
    while True:
        medians = sorted(block_medians(keys))
        left = sum(n for _, n in medians)
        if left <= LAST_KEYS:
            return tuple(keys.orderBy(*KEY).limit(wanted).select(*KEY).collect()[-1])
        passed = 0
        for pivot, n in medians:
            passed += n
            if 2 * passed >= left:
                break
        below = keys.filter(up_to(pivot))
        size = below.count()
        if wanted <= size:
            keys, left = below, size
        else:
            keys, left, wanted = keys.filter(~up_to(pivot)), left - size, wanted - size
        if kept is None or 4 * left < kept:  # later rounds read only what is left
            keys, kept = stored(keys, "keys"), left


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: str = "2024", id_column: str = "doc_id",
             text_column: str = "text", target_column: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document; ``rank`` is null unless drawn.

    Draws ``percent`` of the documents that have at least ``least_words`` words, those with the
    highest scores; equal scores go to the smaller id, and rows without an id come last. Features are
    runs of up to ``longest`` words. Null and empty texts have none and weigh 0. Repeated rows are
    rows of their own. An empty target gives gains that favour features rare in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, longest, buckets),
                         bucket_counts(target, target_column, longest, buckets))
    rows = stored(scored(docs, gains, longest, seed, id_column, text_column).withColumns({
        "down": -F.col("score"), "named": F.coalesce("id", F.lit((1 << 63) - 1)),
        "row": F.monotonically_increasing_id()}), "scores")
    eligible = rows.filter(F.col("n_words") >= least_words)
    wanted = percent * eligible.count() // 100
    out = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return rows.select(*out, unranked)
    drawn = (F.col("n_words") >= least_words) & up_to(cutoff(eligible.select(*KEY), wanted))
    return rows.filter(~drawn).select(*out, unranked).union(
        ranked(rows.filter(drawn)).select(*out, "rank"))


def ranked(winners: DataFrame) -> DataFrame:
    """Adds ``rank``, counted from 1 over all rows in the order of their keys.

    Rows are sorted in parts. Their numbers within a part are raised by the sizes of earlier parts.
    """
    placed = stored(winners.orderBy(*KEY).withColumn("place", F.monotonically_increasing_id()), "winners") \
        .withColumns({"part": F.shiftright("place", 33), "nth": F.col("place").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").withColumn("rank", F.expr("offset + nth + 1"))
