"""Filter documents: nested dicts of fields and ``$`` operators turned into Spark ``Column``s.

A document is a dict or a list. A list, and the sibling keys of a dict, are ANDed. Keys:

* ``field: value``: equality; ``field: None`` means IS NULL;
* ``field: {op: arg, ...}``: operators on one field, ANDed: ``$eq $ne $gt $gte $lt $lte``,
  ``$in`` (an empty list matches nothing), ``$like $notLike`` (``%`` and ``_``), ``$is $not``
  (IS and IS NOT against null, true or false; never unknown), ``$between $notBetween``
  (inclusive);
* ``$and``, ``$or``: members as a list or a dict; ``$not``: negates the AND of its members;
* ``$plain``: a raw Spark SQL predicate, kept as one operand (trusted input only).

Empty members are dropped: ``{$or: []}`` matches every row and ``{$or: [{}, A]}`` equals A.
Literals are typed, so comparisons follow Spark's ANSI rules. The result works on batch and
streaming DataFrames alike and reaches Parquet scans as pushed filters where Spark can.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPARE = {
    "$eq": lambda c, v: c == F.lit(v),
    "$ne": lambda c, v: c != F.lit(v),
    "$gt": lambda c, v: c > F.lit(v),
    "$gte": lambda c, v: c >= F.lit(v),
    "$lt": lambda c, v: c < F.lit(v),
    "$lte": lambda c, v: c <= F.lit(v),
}


def _and(parts: list[Column | None]) -> Column | None:
    out = None
    for p in parts:
        if p is not None:
            out = p if out is None else (out & p)
    return out


def _or(parts: list[Column | None]) -> Column | None:
    kept = [p for p in parts if p is not None]
    out = None
    for p in kept:
        out = p if out is None else (out | p)
    return out


def _members(x: Any) -> list[Any]:
    if isinstance(x, list):
        return x
    if isinstance(x, dict):
        return [{k: v} for k, v in x.items()]
    raise ValueError(f"expected a list or an object, got {type(x).__name__}")


def _field(name: str, value: Any, ignore_case: bool) -> Column | None:
    col = F.col(name)
    if ignore_case:
        col = F.collate(col, "UTF8_LCASE")
    if value is None:
        return F.col(name).isNull()
    if not isinstance(value, dict):
        return col == F.lit(value)
    parts = []
    for op, arg in value.items():
        if op in _COMPARE:
            parts.append(_COMPARE[op](col, arg))
        elif op == "$in":
            if not isinstance(arg, (list, tuple)):
                raise ValueError("$in takes a list")
            parts.append(col.isin(list(arg)) if arg else F.lit(False))
        elif op == "$like":
            parts.append(col.like(arg))
        elif op == "$notLike":
            parts.append(~col.like(arg))
        elif op == "$is":
            parts.append(F.col(name).eqNullSafe(F.lit(arg)))
        elif op == "$not":
            parts.append(~F.col(name).eqNullSafe(F.lit(arg)))
        elif op in ("$between", "$notBetween"):
            lo, hi = arg
            rng = col.between(F.lit(lo), F.lit(hi))
            parts.append(rng if op == "$between" else ~rng)
        else:
            raise ValueError(f"unknown operator {op!r} on field {name!r}")
    return _and(parts)


def condition(spec: Any, ignore_case: bool = False) -> Column | None:
    """The ``Column`` a filter document describes, or None when it constrains nothing."""
    if spec is None:
        return None
    if isinstance(spec, list):
        return _and([condition(m, ignore_case) for m in spec])
    if not isinstance(spec, dict):
        raise ValueError(f"a filter is a list or an object, got {type(spec).__name__}")
    parts = []
    for key, value in spec.items():
        if key == "$and":
            parts.append(_and([condition(m, ignore_case) for m in _members(value)]))
        elif key == "$or":
            parts.append(_or([condition(m, ignore_case) for m in _members(value)]))
        elif key == "$not":
            inner = _and([condition(m, ignore_case) for m in _members(value)])
            parts.append(None if inner is None else ~inner)
        elif key == "$plain":
            parts.append(F.expr(f"({value})"))
        elif key.startswith("$"):
            raise ValueError(f"unknown operator {key!r}")
        else:
            parts.append(_field(key, value, ignore_case))
    return _and(parts)


def where(df: DataFrame, spec: Any, ignore_case: bool = False) -> DataFrame:
    """Rows of ``df`` for which the document is true; unknown (null) counts as false."""
    cond = condition(spec, ignore_case)
    return df if cond is None else df.filter(cond)


def matches(spec: Any, ignore_case: bool = False) -> Column:
    """True where the document holds, false where it fails or is unknown."""
    cond = condition(spec, ignore_case)
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def is_everything(spec: Any) -> bool:
    """A literal ``{}``: the one document that table changes accept as "all rows"."""
    return isinstance(spec, dict) and not spec


def select_where(df: DataFrame, fields: list[str], spec: Any = None,
                 order_by: list[str] | None = None, limit: int = 0) -> DataFrame:
    """Filter, optionally sort on several keys (such as ``"b desc"``) and limit, then project.

    ``fields`` are Spark SQL expressions, so ``*`` and computed columns work. A limit of 0 means
    no limit. Ascending keys put nulls first.
    """
    out = where(df, spec)
    if order_by:
        out = out.orderBy(*[_sort_key(k) for k in order_by])
    if limit:
        out = out.limit(limit)
    return out.selectExpr(*fields)


def _sort_key(text: str) -> Column:
    parts = text.split()
    col = F.col(parts[0])
    desc = len(parts) > 1 and parts[1].lower() == "desc"
    return col.desc_nulls_last() if desc else col.asc_nulls_first()
