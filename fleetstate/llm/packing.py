"""Packs tokenized documents into training sequences: shortest-pack-first over the length histogram.

Documents are cut every ``capacity`` tokens, so all pieces but a document's last are full. Packing
then needs only the number of pieces of each length, never the pieces: lengths are placed longest
first into the pack with the fewest tokens that still has room, and a pack is a pattern of lengths
with a count. The histogram and the patterns are bounded by ``capacity``, whatever the corpus, and
are handled on one machine. Pieces find their place by rank: the k-th piece of a length takes the
k-th place that the patterns hold for it. Ranks come from counts per length and shard, so a length
that most pieces share is numbered by many tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetstate.llm.batches import small_batches
from fleetstate.llm.storage import stored
from fleetstate.llm.tokens import fast_tokenizer

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Pieces of a length that are ranked by one task.
SHARD_PIECES = 1 << 16
PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64())])
PLACE = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])


def pieces_of(ids: np.ndarray, capacity: int) -> list[dict]:
    """A document's pieces, given all its ids."""
    return [{"start": start, "length": len(part := ids[start:start + capacity]),
             "ids_crc32": zlib.crc32(part.tobytes()), "doc_tokens": len(ids)}
            for start in range(0, len(ids), capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; a document ends with ``END_OF_DOCUMENT``."""
    @F.arrow_udf(from_arrow_type(pa.list_(PIECE)))
    def cut(texts: pa.Array) -> pa.Array:
        ids = fast_tokenizer(tokenizer_file).ids
        end = np.array([END_OF_DOCUMENT], "<u4")
        return pa.array([pieces_of(np.concatenate([ids(x.as_py()), end]), capacity)
                         for x in texts], pa.list_(PIECE))

    small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column), F.explode(cut(text)).alias("p")).select(id_column, "p.*")


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` of every packing pattern.

    ``room`` lists open patterns by free space. The pack with the most free space is the shortest;
    if even that has too little, new packs are opened.
    """
    room: list[tuple[int, int, int, tuple[int, ...]]] = []  # free space, order, count, lengths
    made = 0

    def put(count: int, lengths: tuple[int, ...]) -> None:
        nonlocal made
        insort(room, (capacity - sum(lengths), made, count, lengths))
        made += 1

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if room and room[-1][0] >= length:
                _, _, count, lengths = room.pop()
            else:
                count, lengths = left, ()
            used = min(left, count)
            if count > used:
                put(count - used, lengths)
            left -= used
            put(used, (*lengths, length))
    return [(count, list(lengths)) for _, _, count, lengths in room]


def places(patterns: list[tuple[int, list[int]]]) -> list[dict]:
    """Ranges of ranks for each length: where its pieces of those ranks go.

    A range covers ``count`` packs of a pattern; its first rank belongs to the pack
    ``first_sequence``, the next rank to the next pack.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append({"length": length, "first_rank": rank, "first_sequence": sequence,
                         "offset": offset})
            taken[length] = rank + count
            offset += length
        sequence += count
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Further columns are kept. Sequences are numbered from 0 without gaps.
    """
    spark = pieces.sparkSession
    held = stored(pieces, "pieces")
    sizes = spark.createDataFrame([(r["length"], -(-r["count"] // shard_pieces)) for r in
                                   held.groupBy("length").count().collect()], "length bigint, _shards bigint")
    dealt = held.join(F.broadcast(sizes), "length") \
        .withColumn("_shard", F.pmod(F.xxhash64(*pieces.columns), F.col("_shards"))).drop("_shards")
    counts = dealt.groupBy("length", "_shard").count()
    histogram: dict[int, int] = {}
    shard_rows = []
    for row in counts.orderBy("length", "_shard").collect():  # at most capacity + pieces / shard_pieces rows
        before = histogram.get(row["length"], 0)
        shard_rows.append((row["length"], row["_shard"], before))
        histogram[row["length"]] = before + row["count"]
    starts: dict[int, list[tuple[int, int, int]]] = {}
    for place in places(shortest_pack_first(histogram, capacity)):
        starts.setdefault(place["length"], []).append(
            (place["first_rank"], place["first_sequence"], place["offset"]))

    @F.arrow_udf(from_arrow_type(PLACE))
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequences, offsets = [], []
        for n, k in zip(length.to_pylist(), rank.to_pylist()):
            ranges = starts[n]
            first, sequence, offset = ranges[bisect_right(ranges, (k, float("inf"))) - 1]
            sequences.append(sequence + k - first)
            offsets.append(offset)
        return pa.StructArray.from_arrays(
            [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())], fields=list(PLACE))

    before = spark.createDataFrame(
        shard_rows, "length bigint, _shard bigint, _before bigint")
    order = [c for c in pieces.columns if c != "length"]
    rank = F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*order)) - 1
    return dealt.withColumn("_rank", rank).join(F.broadcast(before), ["length", "_shard"]) \
        .withColumn("_p", placed("length", F.col("_before") + F.col("_rank"))) \
        .select(*pieces.columns, "_p.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and offset there.

    Null texts count as empty: one piece with only the end id. Repeated rows are packed each.
    Columns besides the two named aren't read.
    """
    return pack(tokenized_pieces(docs, tokenizer_file, id_column, text_column, capacity), capacity)
