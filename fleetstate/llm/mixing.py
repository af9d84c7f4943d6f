"""Mixes sources to target weights by iterative proportional fitting.

Every document belongs to a cell: its source, language and topic. Each margin has a target share of
the tokens. Raking multiplies the cells' sampling rates by target over current share, one margin
after the other, until all margins fit. A rate of 2.3 means two copies of each document and a third
of three in ten, told by a hash of its id. No rate exceeds a stated number of copies; where that
keeps a margin from its target, the result says how far off it is.

Everything is a DataFrame operation. The corpus is read once to count tokens per cell and once to
draw; raking touches only the table of cells. Its sums are aggregates, so a margin with millions of
categories, or one that holds most cells, is summed by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstate.llm.storage import stored
from fleetstate.session import ensure_checkpoint_dir

MARGINS = ("source", "lang", "topic")
BYTES_PER_TOKEN = 4
#: Largest difference between a category's share of the tokens and its target that counts as a fit.
TOLERANCE = 0.001
#: Topics by text that tells them, tried in this order; other documents are "general".
TOPICS = {
    "legal": ("icense", "icence", "opyright", "ights reserved"),
    "contact": ("@", "://"),
}
GENERAL = "general"


def topic_of(text: Column) -> Column:
    topic = F.lit(GENERAL)
    for name, signs in reversed(TOPICS.items()):
        told = reduce(Column.__or__, (F.contains(text, F.lit(sign)) for sign in signs))
        topic = F.when(told, F.lit(name)).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Tokens, estimated from the text's size in bytes; null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def with_targets(cells: DataFrame, power: float) -> DataFrame:
    """Adds ``target_<margin>``: each category's share of the tokens, flattened by the power."""
    for margin in MARGINS:
        sizes = cells.groupBy(margin).agg(
            F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias(f"target_{margin}"))
        whole = sizes.agg(F.sum(f"target_{margin}")).first()[0]
        cells = cells.join(sizes.withColumn(
            f"target_{margin}", F.try_divide(f"target_{margin}", F.lit(whole))), margin)
    return cells


def with_given_targets(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``target_<margin>`` from rows ``(margin, category, share)``, null where there is none."""
    for margin in MARGINS:
        own = targets.filter(F.col("margin") == margin).select(
            F.col("category").alias(margin), F.col("share").alias(f"target_{margin}"))
        cells = cells.join(own, margin, "left")
    return cells


def share_gap(cells: DataFrame, wanted: float) -> float:
    """The largest difference between a category's share of the drawn tokens and its target."""
    sides = F.explode(F.array(*(F.struct(F.lit(m).alias("margin"), F.col(m).alias("category"),
                                         F.col(f"target_{m}").alias("target")) for m in MARGINS)))
    shares = cells.select(sides.alias("s"), (F.col("tokens") * F.col("rate")).alias("drawn")) \
        .groupBy("s.margin", "s.category", "s.target").agg(F.sum("drawn").alias("drawn"))
    return shares.agg(F.max(F.abs(F.try_divide("drawn", F.lit(wanted)) - F.col("target")))).first()[0] or 0.0


def rake(cells: DataFrame, keep: float = 0.5, copies: float = 1.0, tolerance: float = TOLERANCE) -> DataFrame:
    """Adds the sampling ``rate`` of every cell with ``tokens``, and ``gap``, how far the worst
    category stays from its target share.

    ``keep`` is the number of tokens to draw as a share of all, ``copies`` the greatest rate. Rounds go
    on until every margin fits or a round no longer brings them nearer.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    wanted = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rated = cells.withColumn("rate", F.lit(float(keep))).checkpoint()
    gap = share_gap(rated, wanted)
    while gap > tolerance:
        for margin in MARGINS:
            now = rated.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("rate")).alias("now"))
            factor = F.coalesce(F.try_divide(F.col(f"target_{margin}") * wanted, "now"), F.lit(1.0))
            rated = rated.join(now, margin).withColumn(
                "rate", F.least(F.lit(float(copies)), F.col("rate") * factor)).drop("now")
        rated = rated.checkpoint()
        before, gap = gap, share_gap(rated, wanted)
        if gap > 0.99 * before:
            break
    return rated.withColumn("gap", F.lit(gap))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", language_column: str = "lang", power: float = 0.7,
        keep: float = 0.5, targets: DataFrame | None = None, copies: float = 1.0,
        topic_column: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``mix``: source, lang, topic, tokens, rate, gap, ``copies`` and
    ``drawn``.

    ``copies`` says how often to take the document, ``drawn`` whether at all. ``targets`` may give
    target shares ``(margin, category, share)``; without them each margin is flattened by ``power``.
    Categories without a target keep their part. Topics come from ``topic_column``, or else are told by
    ``TOPICS``. A null source, language or topic is the category "", and null texts have no tokens.
    Rows with the same id are drawn together. Further columns are kept, whatever their names; only one
    called ``mix`` is replaced.
    """
    text = F.col(text_column).cast("string")
    topic = topic_of(text) if topic_column is None else F.coalesce(F.col(topic_column).cast("string"), F.lit(""))
    cell = F.struct(F.coalesce(F.col(source_column), F.lit("")).alias("source"),
                    F.coalesce(F.col(language_column), F.lit("")).alias("lang"), topic.alias("topic"))
    rows = docs.select(cell.alias("cell"), token_count(text).alias("tokens"), F.struct(*docs.columns).alias("row"),
                       (F.pmod(F.xxhash64(F.col(id_column), F.lit("mix")), F.lit(1 << 52)) / float(1 << 52))
                       .alias("chance"))
    ensure_checkpoint_dir(docs.sparkSession)
    cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens").checkpoint()
    aimed = with_targets(cells, power) if targets is None else with_given_targets(cells, targets)
    rates = stored(rake(aimed, keep, copies).select(F.struct(*MARGINS).alias("cell"), "rate", "gap"), "rates")
    taken = (F.floor("rate") + (F.col("chance") < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    return rows.join(rates, "cell").select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != "mix"),
        F.struct("cell.*", "tokens", "rate", "gap", taken.alias("copies"), (taken > 0).alias("drawn")).alias("mix"))
