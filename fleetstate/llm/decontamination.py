"""Finds passages of benchmark items in documents, by an exact prefix-filtered set join.

An item's passages are all its runs of ``window`` words; a shorter item is one passage. A passage
occurs in a document only if each of its shingles does, so one shingle is enough to find it: the
passage's rarest, which is the necessary prefix when shingles are ordered by how often documents
hold them. The join works in three steps:

1. one scan of the documents keeps the places of shingles that any passage holds, each with the few
   words around it, and counts them;
2. passages with a shingle that no document holds are dropped, and the others are joined with the
   places of their rarest shingle. The shingle's position tells where the passage would begin; it
   must not begin before the text or end after it;
3. the words there must equal those of the passage.

Only DataFrame functions are used. Documents are never shuffled by their words. Passages are
broadcast in blocks of ``BLOCK_PASSAGES``; a larger benchmark takes several scans.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.llm.storage import stored

WINDOW, SHINGLE = 10, 5
#: Passages broadcast at once: about 50 MB for passages of ten words.
BLOCK_PASSAGES = 200_000
#: ASCII characters other than letters and digits separate words; all others belong to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """The text's words with A-Z in lower case; none for null."""
    column = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(column.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def runs(words: Column, size: int | Column) -> Column:
    """All runs of so many consecutive words, in order; none if there are fewer words."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.slice(words, i, size)))


def shingle_code(words: Column, start: Column, size: int) -> Column:
    """A number for the run of ``size`` words from ``start``, counted from 0; null past the end."""
    own = F.xxhash64(F.lit(size), *(F.get(words, start + i) for i in range(size)))
    return F.when(start + size <= F.size(words), own)


def passages_of(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """``(passage, items)``: every distinct passage with the ids of the items that hold it."""
    named = items.select(F.col(id_column).cast("string").alias("item"), words_of(text_column).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    return named.filter(F.size("words") > 0) \
        .select("item", F.explode(runs(F.col("words"), size)).alias("passage")) \
        .groupBy("passage").agg(F.collect_set("item").alias("items"))


def occurrences(docs: DataFrame, passages: DataFrame, window: int, shingle: int) -> DataFrame:
    """``(key, first, end, items)``: where passages stand in the documents ``(key, words)``."""
    size = F.least(F.size("passage"), F.lit(shingle))
    sizes = [r[0] for r in passages.select(size).distinct().collect()]
    start = F.explode(F.sequence(F.lit(0), F.size("passage") - size)).alias("at")
    code = reduce(lambda column, n: column.when(size == n, shingle_code(F.col("passage"), F.col("at"), n)), sizes, F)
    shingles = passages.select("passage", "items", start).withColumn("code", code)

    n_words = F.size("words")
    from_word = F.greatest(F.col("place") - window, F.lit(0))
    own_codes = F.array(*(shingle_code(F.col("words"), F.col("place"), n) for n in sizes))
    places = stored(
        docs.select("key", "words", F.posexplode("words").alias("place", "word"))
        .select("key", "words", "place", F.explode(own_codes).alias("code"))
        .join(F.broadcast(shingles.select("code").distinct()), "code")
        .select("key", "code", "place", n_words.alias("n_words"), from_word.alias("from_word"),
                F.slice("words", from_word + 1, 2 * window).alias("around")), "shingle-places")

    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "code")
    rarest = shingles.join(places.groupBy("code").count(), "code", "left") \
        .groupBy("passage").agg(F.min_by(F.struct("code", "at", "count", "items"), rarity).alias("s")) \
        .select("passage", "s.*").filter("count > 0").drop("count")
    first, length = F.col("place") - F.col("at"), F.size("passage")
    return places.join(F.broadcast(rarest), "code") \
        .filter((first >= 0) & (first + length <= F.col("n_words"))) \
        .filter(F.slice("around", first - F.col("from_word") + 1, length) == F.col("passage")) \
        .select("key", first.alias("first"), (first + length).alias("end"), "items")


def covered(spans: Column) -> Column:
    """How many words lie in any of the spans ``(first, end)``."""
    zero = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("reached"))
    return F.aggregate(F.array_sort(spans), zero, lambda done, span: F.struct(
        (done["words"] + F.greatest(span["end"] - F.greatest(span["first"], done["reached"]), F.lit(0)))
        .alias("words"), F.greatest(done["reached"], span["end"]).alias("reached")),
        lambda done: done["words"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                  id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, items)`` of every document.

    ``n_hit`` counts words within any passage of an item, ``items`` lists the ids of those items as
    sorted texts. Null and empty texts have no words. Repeated documents each get their row, and a
    repeated item counts once. Items without an id mark words, but can't be listed. Other columns
    are not read.
    """
    passages = stored(passages_of(items, window, item_column, item_text_column), "passages")
    blocks = -(-passages.count() // BLOCK_PASSAGES)
    # Rows with the same id and text have the same result, so they can share a key.
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    read = docs.select(key.alias("key"), words_of(text_column).alias("words"))
    counted = read.select("key", F.size("words").cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    if not blocks:
        return counted.select(F.col("key.id").alias(id_column), "n_words",
                              F.lit(0).cast("bigint").alias("n_hit"), none.alias("items"))
    block = F.pmod(F.xxhash64("passage"), F.lit(blocks))
    found = reduce(DataFrame.union, (occurrences(read, passages.filter(block == n), window, shingle)
                                     for n in range(blocks)))
    hit = found.groupBy("key").agg(covered(F.collect_set(F.struct("first", "end"))).alias("n_hit"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return counted.join(hit.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own")), "left") \
        .select(F.col("key.id").alias(id_column), "n_words",
                F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                F.coalesce("items", none).alias("items"))
