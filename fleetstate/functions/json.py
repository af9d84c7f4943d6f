"""JSON columns: comment stripping, strict validity and topology config extraction.

Everything here is built from JVM-side Spark functions so it stays inside whole-stage codegen.
Strict validity cannot come from ``try_parse_json`` alone, which accepts trailing text and
rejects repeated keys; ``json_valid`` combines a string-literal check with two sentinel parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written with possessive loops so long strings do not recurse.
_ANY_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A strict JSON string literal: no raw control characters and only the JSON escapes.
_STRICT_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_LINE_COMMENT = r"//[^\n\r]*+"
_BLOCK_COMMENT = r"/\*[^*]*+\*++(?:[^/*][^*]*+\*++)*+/"
_COMMENTS = f"({_ANY_STRING})|{_LINE_COMMENT}|{_BLOCK_COMMENT}"

CONFIG_SCHEMA = (
    "general struct<heartbeat bigint, weight double, worker_affinity array<string>>, "
    "spouts array<string>, bolts array<string>"
)


def strip_json_comments(text: Column) -> Column:
    """Replace // and /* */ comments outside string literals with a blank.

    String literals are matched first and written back unchanged, so '//' inside a string stays.
    """
    return F.regexp_replace(text, F.lit(_COMMENTS), F.lit("$1 "))


def json_valid(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value with only white space around it.

    Null or malformed text gives false, never an error. Repeated keys are allowed, as JSON
    permits them.
    """
    outside_strings = F.regexp_replace(text, F.lit(_STRICT_STRING), F.lit(""))
    strings_ok = ~outside_strings.rlike(r"[\"'\\]")
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("\n,0]"))) == 2
    exactly_one = F.json_array_length(F.concat(F.lit("["), text, F.lit("\n,0,0]"))) == 3
    return F.coalesce(strings_ok & one & exactly_one, F.lit(False))


def json_object_valid(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object."""
    return json_valid(text) & F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def parse_config(config: Column, known_valid: bool = False) -> Column:
    """Parse a topology config that may hold comments.

    Returns struct<config_valid, weight, worker_affinity, heartbeat, spouts, bolts>. When the
    config is not one JSON object, all fields but config_valid are null. An absent, null or zero
    weight reads as 1; an absent affinity as an empty list; absent spouts or bolts as 0.
    ``known_valid`` skips the validity test for configs already checked (valid commands).
    """
    plain = strip_json_comments(config)
    valid = F.lit(True) if known_valid else json_object_valid(plain)
    doc = F.from_json(plain, CONFIG_SCHEMA)
    w = doc["general"]["weight"]

    def count(arr: Column) -> Column:
        return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    return F.struct(
        valid.alias("config_valid"),
        when_valid(F.coalesce(F.nullif(w, F.lit(0.0)), F.lit(1.0))).alias("weight"),
        when_valid(F.coalesce(doc["general"]["worker_affinity"], F.array().cast("array<string>")))
        .alias("worker_affinity"),
        when_valid(doc["general"]["heartbeat"]).alias("heartbeat"),
        when_valid(count(doc["spouts"])).alias("spouts"),
        when_valid(count(doc["bolts"])).alias("bolts"),
    )


def config_components(config: Column) -> Column:
    """The objects in a valid config's top-level arrays ``spouts`` and ``bolts``, as an array of
    struct<type, working_dir, cmd>; null for a config that is not valid."""
    plain = strip_json_comments(config)
    doc = F.from_json(plain, CONFIG_SCHEMA)
    none = F.array().cast("array<string>")
    items = F.concat(F.coalesce(doc["spouts"], none), F.coalesce(doc["bolts"], none))
    objects = F.filter(items, json_object_valid)
    return F.when(json_object_valid(plain), F.transform(
        objects, lambda item: F.from_json(item, "type string, working_dir string, cmd string")))


def config_links(config: Column) -> Column:
    """The named components of a valid config, as an array of struct<name, spout, sources>.

    sources are the components that a bolt's inputs name; inputs without a source are left out.
    Null for a config that is not valid.
    """
    plain = strip_json_comments(config)
    doc = F.from_json(plain, CONFIG_SCHEMA)
    none = F.array().cast("array<string>")

    def sources(inputs: Column) -> Column:
        named = F.transform(F.filter(inputs, json_object_valid),
                            lambda item: F.from_json(item, "source string")["source"])
        return F.coalesce(F.filter(named, lambda source: source.isNotNull()), none)

    def named(part: str, spout: bool) -> Column:
        items = F.transform(F.filter(F.coalesce(doc[part], none), json_object_valid),
                            lambda item: F.from_json(item, "name string, inputs array<string>"))
        return F.transform(F.filter(items, lambda c: c["name"].isNotNull()), lambda c: F.struct(
            c["name"].alias("name"), F.lit(spout).alias("spout"),
            (none if spout else sources(c["inputs"])).alias("sources")))

    return F.when(json_object_valid(plain), F.concat(named("spouts", True), named("bolts", False)))


def payload_fields(content: Column) -> Column:
    """Read a message payload: struct<content_valid, uuid, fields>.

    uuid is the top-level field ``uuid`` of a valid object when it holds a string (the last one
    wins if the key repeats); fields counts the distinct top-level keys of a valid object ('{}'
    gives 0). Anything else gives nulls.
    """
    valid = json_valid(content)
    is_object = valid & content.rlike(r"^[ \t\n\r]*\{")
    uuid_v = F.from_json(content, "uuid variant")["uuid"]
    uuid_str = F.when(F.schema_of_variant(uuid_v) == "STRING", uuid_v.cast("string"))
    return F.struct(
        valid.alias("content_valid"),
        F.when(is_object, uuid_str).alias("uuid"),
        F.when(is_object, F.size(F.array_distinct(F.json_object_keys(content)))).alias("fields"),
    )
