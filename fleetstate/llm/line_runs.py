"""Removes runs of lines that repeat earlier text, found with a suffix array built by prefix doubling.

The corpus is one sequence of line ids for each document (blank lines left out). A suffix starts at
every line. Round by round, suffixes are ranked by their first 1, 2, 4, ... lines: the rank of
twice as many lines is the place of the pair (rank here, rank that many lines on) in the sorted
order of all pairs, found by a range-partitioned sort of the distinct pairs. Suffixes whose prefix
occurs only once share no more lines with any other and leave the array.

Suffixes that share a prefix of m lines are an interval of the array with that common prefix. Two
ranks tell it: that of the first 2^k lines and that of the last 2^k of the m, for the largest such
k. A run counts if it has at least ``min_words`` words, so the intervals looked at are those of the
shortest such prefix of every suffix, and of the shortest such run that ends at every line; longer
runs are unions of these. In each interval the earliest run stays and later copies are deleted.
The shortest runs have at most ``min_words`` lines, which bounds the number of rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from fleetstate.llm.batches import small_batches
from fleetstate.llm.storage import stored
from fleetstate.llm.words import utf8

MIN_WORDS = 50
LINE = pa.struct([("line", pa.int64()), ("runs", pa.list_(pa.int32()))])


def shortest_runs(words: list[int], min_words: int) -> list[list[int]]:
    """For every line, the lengths of the runs from there that have just enough words.

    They are the shortest run that starts at the line and those that are shortest for their end.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    found: list[list[int]] = [[] for _ in words]
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    for i, end in enumerate(ends.tolist()):
        if end <= len(words):
            found[i].append(end - i)
    for end, start in enumerate(starts.tolist(), 1):
        if start >= 0 and end - start not in found[start]:
            found[start].append(end - start)
    return found


def _lines(docs: DataFrame, text_column: str, min_words: int) -> DataFrame:
    @F.arrow_udf(from_arrow_type(pa.list_(LINE)))
    def cut(raw: pa.Array) -> pa.Array:
        out = []
        for text in raw:
            lines = [x for x in text.as_py().split(b"\n") if x.strip()]
            runs = shortest_runs([len(x.split()) for x in lines], min_words)
            # the top bit is dropped and the sign unused: ids only need an order
            out.append([{"line": xxhash.xxh64_intdigest(x.strip()) >> 1, "runs": r}
                        for x, r in zip(lines, runs)])
        return pa.array(out, pa.list_(LINE))

    return docs.select("doc", F.posexplode(cut(utf8(text_column))).alias("pos", "l")) \
        .select("doc", "pos", F.col("l.line").alias("rank"), "l.runs").distinct()


def double(ranks: DataFrame, lines: int) -> DataFrame:
    """Ranks by the first ``2 * lines`` lines, from those by the first ``lines``.

    Only suffixes whose longer prefix occurs more than once remain.
    """
    onward = ranks.select("doc", (F.col("pos") - lines).alias("pos"), F.col("rank").alias("next"))
    pairs = ranks.join(onward, ["doc", "pos"])
    order = pairs.groupBy("rank", "next").count().filter("count > 1") \
        .repartitionByRange("rank", "next").sortWithinPartitions("rank", "next") \
        .select("rank", "next", F.monotonically_increasing_id().alias("place"))
    return pairs.join(order, ["rank", "next"]).select("doc", "pos", F.col("place").alias("rank"))


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``(doc, pos, size)`` of every run in ``runs`` that also stands earlier in the corpus."""
    often = lines.groupBy("rank").count().filter("count > 1").select("rank")
    shared = stored(lines.join(often, "rank"), "repeated-lines")
    runs = shared.select("doc", "pos", F.explode("runs").alias("size"))
    longest = runs.agg(F.max("size")).first()[0] or 0
    ranks, size, found = shared.select("doc", "pos", "rank"), 1, None
    while size <= longest:
        tails = ranks.select("doc", F.col("pos").alias("tail"), F.col("rank").alias("last"))
        inside = runs.filter(F.col("size").between(size, 2 * size - 1)) \
            .join(ranks, ["doc", "pos"]).withColumn("tail", F.col("pos") + F.col("size") - size) \
            .join(tails, ["doc", "tail"])
        earliest = inside.groupBy("rank", "last", "size").agg(
            F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n")).filter("n > 1")
        later = inside.join(earliest, ["rank", "last", "size"]) \
            .filter(F.struct("doc", "pos") > F.col("first")).select("doc", "pos", "size")
        later = stored(later, "later-runs")  # one round at a time: a plan of all would fill the driver
        found = later if found is None else found.union(later)
        if 2 * size <= longest:
            ranks = stored(double(ranks, size), "line-ranks")
        size *= 2
    return runs.limit(0) if found is None else found


def without_runs(text: str, runs: list[dict]) -> str:
    """The text without the lines of the runs, which count lines that aren't blank."""
    gone = set()
    for run in runs:
        gone.update(range(run["pos"], run["pos"] + run["size"]))
    kept, at = [], 0
    for line in text.split("\n"):
        shown = bool(line.encode().strip())
        if not shown or at not in gone:
            kept.append(line)
        at += shown
    return "\n".join(kept) if any(line.encode().strip() for line in kept) else ""


def remove_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs deleted, and ``removed_lines``, how many went.

    Earlier means a smaller id, then a smaller line number. A text that loses all its lines is "".
    Texts without repeated runs stay as they are, null ones included. Rows with equal id and text
    are one document: they lose the same lines. Further columns are kept, whatever their names; only
    one called ``removed_lines`` is replaced.
    """
    small_batches(docs.sparkSession)
    named = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")).alias("doc"),
                        F.col(text_column).alias("text"), F.struct(*docs.columns).alias("row"))
    runs = repeated_runs(_lines(named, "text", min_words)).groupBy("doc").agg(
        F.collect_set(F.struct("pos", "size")).alias("runs"))

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([t.as_py() if not r.is_valid else without_runs(t.as_py(), r.as_py())
                         for t, r in zip(texts, runs)], pa.string())

    marked = F.flatten(F.transform("runs", lambda r: F.sequence(r["pos"], r["pos"] + r["size"] - 1)))
    removed = F.coalesce(F.size(F.array_distinct(marked)), F.lit(0)).alias("removed_lines")
    return named.join(runs, "doc", "left").select("row", cut("text", "runs").alias("left"), removed).select(
        *(F.col("left").alias(c) if c == text_column else F.col("row")[c].alias(c)
          for c in docs.columns if c != "removed_lines"), "removed_lines")
