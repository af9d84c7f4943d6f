"""Running values per key along a log, split so that no busy key lands in one task.

Replaying a command log means, for every command, knowing the latest value each column was
given by earlier commands of the same key. A plain window partitioned by key sorts a key's whole
log in one task, which suits nearly all keys; a key holding a third of the log would stall the
job. ``KeyedScan`` therefore cuts the logs of busy keys, those with more than ``chunk_rows`` rows,
into chunks of the order column (a global sequence such as ``seq``, or a time), and computes the
scan in two exact levels:

1. inside each (key, chunk), a window gives the local running value;
2. each chunk's last value or sum is aggregated per (key, chunk), and a small window over a
   key's chunk summaries gives the value carried into each chunk.

The final value is the local one, or the carried one where the chunk has not written yet; running
totals are the sum of both. All other keys are one chunk each, with nothing to carry.

Chunks are bounded by quantiles of the busy keys' order column, taken from a mergeable sketch, so
each holds about half of ``chunk_rows`` rows of all busy keys together wherever the values lie.

The rows themselves are shuffled once and never stored between rounds. Only the carried values
are, a row for each chunk of a busy key, in the session's checkpoint folder; they are computed
from the busy keys' rows alone and broadcast, so chained rounds keep the rows' order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetstate.session import ensure_checkpoint_dir

#: Rows of a key from which its log is cut into chunks.
ROWS_PER_CHUNK = 1 << 22
_CHUNK = "_chunk"


def _busy(rows: DataFrame, key: Column, most: int) -> tuple[list[int], list[int]]:
    """Values of ``key`` with over ``most`` rows, and what cuts the column ``basis`` of their rows into
    parts of about half as many.

    The sketch's rank error is a hundredth of a part.
    """
    rows = rows.select(key.alias("key"), "basis").filter("key IS NOT NULL")
    busy = {r["key"]: r["n"] for r in rows.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > most).collect()}
    if not busy:
        return [], []
    chunks = -(-2 * sum(busy.values()) // most)
    shares = [i / chunks for i in range(1, chunks)]
    found = rows.filter(F.col("key").isin(*busy)) \
        .agg(F.percentile_approx("basis", shares, max(10_000, 100 * chunks))).first()[0]
    return list(busy), sorted(set(found or ()))


def _places(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    held = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda place, step: place + F.when(
        F.get(held, place + step - 1) <= value, step).otherwise(0))


def _kept(carried: DataFrame) -> DataFrame:
    """Checkpoint carried values into the shared checkpoint folder, computing them once.

    They are persisted while the checkpoint is written, since writing a reliable checkpoint
    otherwise computes the data a second time.
    """
    ensure_checkpoint_dir(carried.sparkSession)
    held = carried.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out


class KeyedScan:
    """Running last-non-null values, totals and positions per key in the order of a long column.

    A value expression yields null on rows that do not write. To let a row write null, wrap
    the value in a struct (``F.struct(v.alias("v"))``) so that "wrote null" differs from "did
    not write".
    """

    def __init__(self, key: str | Sequence[str], order: str | Sequence[Column],
                 chunk_rows: int = ROWS_PER_CHUNK, chunk_basis: Column | None = None):
        """``order`` is a long column name, or several columns ordering each key's rows (use
        negated columns for a descending order). ``chunk_basis`` is the long expression cut into
        chunks; it must not decrease along ``order`` and defaults to the single order column.
        """
        self.key = [key] if isinstance(key, str) else list(key)
        if isinstance(order, str):
            self._order_exprs = [F.col(order)]
            self._basis = F.col(order) if chunk_basis is None else chunk_basis
        else:
            self._order_exprs = list(order)
            if chunk_basis is None:
                raise ValueError("a chunk_basis is needed with several order columns")
            self._basis = chunk_basis
        # A single column is ordered by as it is; expressions get columns of their own.
        self._own = [] if isinstance(order, str) else [f"_o{i}" for i in range(len(self._order_exprs))]
        self._order_names = self._own or [order]
        if chunk_rows < 1:
            raise ValueError("chunk_rows must be positive")
        self.chunk_rows = chunk_rows
        self.single_chunk = False

    @property
    def _ordering(self) -> list[Column]:
        return [F.col(n) for n in self._order_names]

    def _order_value(self) -> Column:
        cols = self._ordering
        return cols[0] if len(cols) == 1 else F.struct(*cols)

    @property
    def _part(self) -> list[str]:
        return self.key if self.single_chunk else [*self.key, _CHUNK]

    def _window(self, start: int, end: int) -> WindowSpec:
        return Window.partitionBy(*self._part).orderBy(*self._ordering).rowsBetween(start, end)

    def prepare(self, df: DataFrame, sized_by: DataFrame | None = None,
                replays: bool = False) -> DataFrame:
        """Add the order and chunk columns; call once.

        ``sized_by`` may give the rows that tell which keys are busy and where their logs are cut,
        such as the stored log, where computing ``df`` for it would cost more. It needs the columns of
        key and order. With ``replays``, only one of several rows of a key with equal order is kept,
        without another shuffle.
        """
        # Keys are told apart by hash: one that shares a busy key's hash is cut too, which does no harm.
        known = reduce(and_, (F.col(k).isNotNull() for k in self.key))
        key = F.when(known, F.xxhash64(*self.key))
        rows = (df if sized_by is None else sized_by).select(*self.key, self._basis.alias("basis"))
        busy, bounds = _busy(rows, key, self.chunk_rows)
        self.single_chunk = not bounds
        out = df.withColumns(dict(zip(self._own, self._order_exprs))) if self._own else df
        if bounds:
            out = out.withColumn(_CHUNK, F.when(key.isin(*busy), _places(self._basis, bounds) + 1).otherwise(0)) \
                .repartition(*self._part)
        if replays:
            before = F.lag(self._order_value()).over(Window.partitionBy(*self._part).orderBy(*self._ordering))
            out = out.withColumn("_before", before) \
                .filter(~F.col("_before").eqNullSafe(self._order_value())).drop("_before")
        return out

    def finish(self, df: DataFrame) -> DataFrame:
        return df.drop(_CHUNK, *self._own)

    def _with_carried(self, local: DataFrame, rows: DataFrame, summaries: Mapping[str, Column],
                      carry: Callable[[str], Column]) -> DataFrame:
        """Join to ``local`` what each chunk of a busy key gets from the key's earlier chunks:
        ``carry`` over the ``summaries`` of their ``rows``."""
        earlier = Window.partitionBy(*self.key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        chunks = rows.filter(F.col(_CHUNK) > 0).groupBy(*self._part).agg(*(e.alias(n) for n, e in summaries.items()))
        carried = _kept(chunks.select(*self._part, *(carry(n).over(earlier).alias(n) for n in summaries)))
        return local.join(F.broadcast(carried), on=self._part, how="left")

    def last(self, df: DataFrame, through: Mapping[str, Column] | None = None,
             before: Mapping[str, Column] | None = None) -> DataFrame:
        """Add one round of scanned columns.

        ``through[name]`` becomes the last non-null value of the expression over the key's rows
        up to and including the current row; ``before[name]`` over the rows strictly before it.
        """
        through, before = dict(through or {}), dict(before or {})
        written = {**through, **before}
        if not written:
            return df
        rows = df.withColumns({f"_v_{n}": e for n, e in written.items()})
        out = rows.withColumns({n: F.last(f"_v_{n}", ignorenulls=True).over(
            self._window(Window.unboundedPreceding, 0 if n in through else -1)) for n in written})
        if not self.single_chunk:
            # Last value written inside each chunk.
            last = {f"_c_{n}": F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), self._order_value()))
                    for n in written}
            out = self._with_carried(out, rows, last, lambda c: F.last(c, ignorenulls=True))
            out = out.withColumns({n: F.coalesce(n, f"_c_{n}") for n in written}).drop(*last)
        return out.drop(*(f"_v_{n}" for n in written))

    def total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` over the key's rows up to and including each row."""
        rows = df.withColumn("_value", value)
        out = rows.withColumn(name, F.sum("_value").over(self._window(Window.unboundedPreceding, 0)))
        if not self.single_chunk:
            out = self._with_carried(out, rows, {"_carried": F.sum("_value")}, F.sum)
            out = out.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0))).drop("_carried")
        return out.drop("_value")

    def position(self, df: DataFrame, name: str = "position") -> DataFrame:
        """Add the 1-based place of each row in its key's order, split like ``last``."""
        return self.total(df, name, F.lit(1)).withColumn(name, F.col(name).cast("int"))
