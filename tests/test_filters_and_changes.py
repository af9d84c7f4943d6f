"""Filter documents and table changes, restated as rows in and rows out."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetstate.operators import filters, mutations


@pytest.fixture(scope="module")
def tab1(spark):
    rows = [
        (1, 10, "x", "y", 45),
        (2, 20, "aaab", "z", 45),
        (3, None, "x1", None, 7),
        (4, 40, None, "y", None),
        (5, 50, "b", "y", 45),
    ]
    return spark.createDataFrame(rows, "id int, a int, b string, c string, d int")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


CASES = [
    ({}, [1, 2, 3, 4, 5]),
    ({"b": "x"}, [1]),
    ({"b": {"$like": "%aaa%"}}, [2]),
    ({"b": {"$in": ["x1", "x2", "x3"]}}, [3]),
    ({"b": {"$gt": "aaa"}}, [1, 2, 3, 5]),
    ({"b": "x", "c": "y"}, [1]),
    ({"$or": [{"b": "x"}, {"c": "y"}]}, [1, 4, 5]),
    ({"b": None}, [4]),
    ({"b": {"$ne": "x"}}, [2, 3, 5]),
    ({"b": {"$eq": None}}, []),
    ({"b": {"$ne": None}}, []),
    ({"$not": {"b": "x"}}, [2, 3, 5]),
    ({"b": {"$in": []}}, []),
    ({"$or": []}, [1, 2, 3, 4, 5]),
    ({"$or": [{}, {"b": "x"}]}, [1]),
    ({"c": {"$is": None}}, [3]),
    ({"c": {"$not": None}}, [1, 2, 4, 5]),
    ({"a": {"$between": [20, 40]}}, [2, 4]),
    ({"a": {"$notBetween": [20, 40]}}, [1, 5]),
    ({"a": {"$gte": 20, "$lt": 50}}, [2, 4]),
    ({"b": {"$notLike": "x%"}}, [2, 5]),
    ({"$plain": "a > 30 or d = 7", "c": "y"}, [4, 5]),
    ([{"d": 45}, {"c": "y"}], [1, 5]),
    ({"$and": {"d": 45, "c": "y"}}, [1, 5]),
]


@pytest.mark.parametrize("spec,expected", CASES)
def test_where(tab1, spec, expected):
    assert ids(filters.where(tab1, spec)) == sorted(expected)


def test_unknown_operator_is_rejected(tab1):
    with pytest.raises(ValueError):
        filters.where(tab1, {"b": {"$regex": "x"}})


def test_ignore_case(tab1):
    assert ids(filters.where(tab1, {"b": "X"}, ignore_case=True)) == [1]


def test_select_where_order_and_limit(tab1):
    out = filters.select_where(tab1, ["id", "a", "b"], {"d": 45}, ["c", "b desc"], 2)
    assert [r.id for r in out.collect()] == [1, 5]
    out0 = filters.select_where(tab1, ["id"], None, ["a"], 0)
    assert [r.id for r in out0.collect()] == [3, 1, 2, 4, 5]


def test_timestamp_literals(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2016, 8, 5, 12, 34, 56, tzinfo=dt.timezone.utc))], "id int, t timestamp")
    got = filters.where(df, {"t": {"$gte": dt.datetime(2016, 8, 5, tzinfo=dt.timezone.utc)}})
    assert got.selectExpr("unix_millis(t) AS ms").first().ms == 1470400496000


def test_update_where_sees_old_values(tab1):
    out = mutations.update_where(tab1, {"id": 9, "b": "x"}, {"d": 45})
    assert sorted((r.id, r.b) for r in out.collect()) == [
        (3, "x1"), (4, None), (9, "x"), (9, "x"), (9, "x")]
    # The filter column itself updated: a later row does not see the new value.
    out2 = mutations.update_where(tab1, {"b": "q"}, {"b": "x"})
    assert sorted((r.id, r.b) for r in out2.filter("b = 'q'").collect()) == [(1, "q")]


def test_update_writes_null_and_skips_unknown(tab1):
    out = mutations.update_where(tab1, {"c": None}, {"a": {"$gt": 15}})
    got = {r.id: r.c for r in out.collect()}
    assert got == {1: "y", 2: None, 3: None, 4: None, 5: None}


def test_delete_where(tab1):
    assert ids(mutations.delete_where(tab1, {"id": 1})) == [2, 3, 4, 5]
    assert ids(mutations.delete_where(tab1, {})) == []
    # Unknown condition keeps the row.
    assert ids(mutations.delete_where(tab1, {"a": {"$gt": 15}})) == [1, 3]
    with pytest.raises(ValueError):
        mutations.delete_where(tab1, {"$or": []})


def test_update_by_id_writes_null(spark, tab1):
    patches = spark.createDataFrame(
        [(1, ("new",), None), (3, (None,), (99,)), (42, ("zz",), None)],
        "id int, b struct<v:string>, d struct<v:int>")
    out = {r.id: (r.b, r.d) for r in mutations.update_by_id(tab1, patches).collect()}
    assert out[1] == ("new", 45)
    assert out[3] == (None, 99)
    assert out[2] == ("aaab", 45)
    assert 42 not in out


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a", "s1"), (2, "a", "s2"), (3, "b", "s3")],
                                   "id long, name string, status string")
    source = spark.createDataFrame([("a", "new"), ("c", "ins")], "name string, status string")
    out = mutations.upsert(target, source, "name", ["status"])
    got = sorted(((r.id if r.id is not None else -1), r.name, r.status) for r in out.collect())
    assert got == [(-1, "c", "ins"), (1, "a", "new"), (2, "a", "new"), (3, "b", "s3")]
    rows = spark.createDataFrame([("k", "1", 1), ("k", "2", 2), ("b", "x", 3)],
                                 "name string, value string, pos int")
    settings = spark.createDataFrame([("b", "old")], "name string, value string")
    got = sorted(tuple(r) for r in mutations.insert_if_absent(settings, rows, "name", "pos")
                 .collect())
    assert got == [("b", "old"), ("k", "1")]


def test_append_rows_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id long, b string")
    b = spark.createDataFrame([(2, 7)], "id long, v int")
    got = sorted(tuple(r) for r in mutations.append_rows(a, b).collect())
    assert got == [(1, "x", None), (2, None, 7)]
