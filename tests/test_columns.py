"""Column functions: JSON validity, config parsing, affinity lists and epoch times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetstate.functions.affinity import affinity_list, affinity_text
from fleetstate.functions.json import json_valid, parse_config, payload_fields

VALIDITY = [
    ('{"a": 1}', True), ('{"a":1} x', False), ("null", True), (" 1 ", True),
    ('{"a":1,"a":2}', True), ("", False), ("[1,2]", True), ('"s"', True), ("{a:1}", False),
    ("{'a':1}", False), ("01", False), ("NaN", False), ('{"a":1}{"b":2}', False),
    ("1,0] junk", False), ('{"a":"x\ty"}', False), ('{"a":"\\q"}', False),
    ('{"a":"\\u00e9\\n"}', True), ('{"uuid": "ab', False), (None, False), ("[1,]", False),
    ('{"a": [1, {"b": null}], "c": true}\n', True),
]


@pytest.mark.parametrize("text,ok", VALIDITY)
def test_json_valid(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(json_valid(F.col("s")).alias("v")).first().v is ok


CONFIGS = [
    ('{"general": {"weight": 0, "heartbeat": 5}, "spouts": [{"a": 1}, {}]}',
     (True, 1.0, [], 5, 2, 0)),
    ('// head\n{"general": {"weight": 2.5, "worker_affinity": ["w1", "w2"]}, '
     '/* c */ "bolts": [1]}', (True, 2.5, ["w1", "w2"], None, 0, 1)),
    ('{"general": {"weight": 3, "url": "http://x//y"}}', (True, 3.0, [], None, 0, 0)),
    ('{"general": {"weight": 1,}}', (False, None, None, None, None, None)),
    ("[1]", (False, None, None, None, None, None)),
    ('{"variables": {"k": "1", "k": "2"}, "general": {"weight": 4}}',
     (True, 4.0, [], None, 0, 0)),
    ("{} /* open", (False, None, None, None, None, None)),
]


@pytest.mark.parametrize("text,expected", CONFIGS)
def test_parse_config(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(parse_config(F.col("s")).alias("p")).select("p.*").first()
    assert tuple(r) == expected


def test_payload_fields(spark):
    rows = [('{"uuid": "t1", "x": 2}',), ('{"uuid": 5}',), ("{}",), ('{"uuid": "a',),
            ('{"uuid":"a","uuid":"b"}',)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(payload_fields(F.col("s")).alias("p"))
           .select("p.*").collect()]
    assert got == [(True, "t1", 2), (True, None, 1), (True, None, 0), (False, None, None),
                   (True, "b", 1)]


def test_affinity_round_trip(spark):
    rows = [("a,,b",), ("",), (None,), (" a,b ",), ("x",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r.l, r.t) for r in df.select(affinity_list(F.col("s")).alias("l"))
           .select("l", affinity_text(F.col("l")).alias("t")).collect()]
    assert got == [(["a", "b"], "a,b"), ([], ""), ([], ""), ([" a", "b "], " a,b "),
                   (["x"], "x")]
