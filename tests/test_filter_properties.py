"""Random filter documents agree with a plain Python evaluation under SQL's three-valued logic."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetstate.operators import filters

ROWS = [
    (1, 10, "x", "y"), (2, 20, "aaab", "z"), (3, None, "x1", None), (4, 40, None, "y"),
    (5, 50, "b", "y"), (6, 20, "", None), (7, None, None, None), (8, 10, "x%", "z"),
]
INTS = st.sampled_from([None, 10, 20, 40, 50, 15])
STRS = st.sampled_from([None, "x", "y", "z", "aaab", "", "b"])
PATTERNS = st.sampled_from(["x%", "%a%", "_", "%", "b", "x\\%"])


def _field_ops():
    a = st.one_of(
        st.tuples(st.just("a"), st.sampled_from(["$eq", "$ne", "$gt", "$gte", "$lt", "$lte"]),
                  INTS.filter(lambda v: v is not None)),
        st.tuples(st.just("a"), st.just("$in"), st.lists(INTS, max_size=3)),
        st.tuples(st.just("a"), st.sampled_from(["$between", "$notBetween"]),
                  st.tuples(st.sampled_from([10, 20]), st.sampled_from([20, 50]))),
        st.tuples(st.just("a"), st.sampled_from(["$is", "$not"]), st.just(None)),
    )
    b = st.one_of(
        st.tuples(st.sampled_from(["b", "c"]), st.sampled_from(["$eq", "$ne", "$gt"]),
                  STRS.filter(lambda v: v is not None)),
        st.tuples(st.sampled_from(["b", "c"]), st.sampled_from(["$like", "$notLike"]), PATTERNS),
        st.tuples(st.sampled_from(["b", "c"]), st.sampled_from(["$is", "$not"]), st.just(None)),
    )
    return st.one_of(a, b)


LEAF = st.one_of(
    _field_ops().map(lambda t: {t[0]: {t[1]: t[2]}}),
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(INTS, STRS)).map(
        lambda t: {t[0]: t[1]} if (t[1] is None or isinstance(t[1], int) == (t[0] == "a"))
        else {t[0]: None}),
    st.just({}),
)

DOCS = st.recursive(
    LEAF,
    lambda inner: st.one_of(
        st.lists(inner, max_size=3).map(lambda xs: {"$or": xs}),
        st.lists(inner, max_size=3).map(lambda xs: {"$and": xs}),
        inner.map(lambda x: {"$not": x}),
        st.lists(inner, min_size=1, max_size=2),
    ),
    max_leaves=6,
)


def _like(v, p):
    rx = ""
    i = 0
    while i < len(p):
        ch = p[i]
        if ch == "\\" and i + 1 < len(p):
            rx += re.escape(p[i + 1])
            i += 2
            continue
        rx += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
        i += 1
    return re.fullmatch(rx, v, re.S) is not None


def _and(vals):
    vals = [v for v in vals if v is not _EMPTY]
    if not vals:
        return _EMPTY
    if any(v is False for v in vals):
        return False
    return None if any(v is None for v in vals) else True


def _or(vals):
    vals = [v for v in vals if v is not _EMPTY]
    if not vals:
        return _EMPTY
    if any(v is True for v in vals):
        return True
    return None if any(v is None for v in vals) else False


def _not(v):
    return v if v is None or v is _EMPTY else not v


_EMPTY = object()


def _op(v, op, arg):
    if op in ("$is", "$not"):
        return (v is arg) if op == "$is" else (v is not arg)
    if op == "$in" and not arg:
        return False  # an empty list matches nothing, whatever the value
    if v is None:
        return None
    if op == "$eq":
        return v == arg
    if op == "$ne":
        return v != arg
    if op == "$gt":
        return v > arg
    if op == "$gte":
        return v >= arg
    if op == "$lt":
        return v < arg
    if op == "$lte":
        return v <= arg
    if op == "$in":
        if not arg:
            return False
        if v in [x for x in arg if x is not None]:
            return True
        return None if any(x is None for x in arg) else False
    if op in ("$between", "$notBetween"):
        r = arg[0] <= v <= arg[1]
        return r if op == "$between" else not r
    if op == "$like":
        return _like(v, arg)
    if op == "$notLike":
        return not _like(v, arg)
    raise ValueError(op)


def evaluate(doc, row):
    if isinstance(doc, list):
        return _and([evaluate(m, row) for m in doc])
    parts = []
    for k, v in doc.items():
        if k == "$and":
            parts.append(_and([evaluate(m, row) for m in (v if isinstance(v, list) else [v])]))
        elif k == "$or":
            parts.append(_or([evaluate(m, row) for m in (v if isinstance(v, list) else [v])]))
        elif k == "$not":
            parts.append(_not(_and([evaluate(m, row) for m in (v if isinstance(v, list)
                                                              else [v])])))
        elif v is None:
            parts.append(row[k] is None)
        elif isinstance(v, dict):
            parts.append(_and([_op(row[k], op, arg) for op, arg in v.items()]))
        else:
            parts.append(None if row[k] is None else row[k] == v)
    return _and(parts)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "id int, a int, b string, c string").cache()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(doc=DOCS)
def test_random_documents(table, doc):
    rows = [dict(zip(["id", "a", "b", "c"], r)) for r in ROWS]
    want = sorted(r["id"] for r in rows if evaluate(doc, r) in (True, _EMPTY))
    got = sorted(r.id for r in filters.where(table, doc).collect())
    assert got == want, doc
