"""How the components of topologies are wired: what feeds them, what depends on them, loops.

A topology's links all stand in its own config, so each is followed where its row lies: nothing is
shuffled, and no task holds more links than those of one batch of configs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetstate.functions.json import config_links

COMPONENT = pa.struct([("name", pa.string()), ("kind", pa.string()), ("hops", pa.int32()),
                       ("dependents", pa.int64()), ("in_loop", pa.bool_()), ("unknown_inputs", pa.int64())])


def _inputs_last(links: list[list[int]]) -> list[int]:
    """All places, each after those it links to, but for links that close a loop."""
    order, seen = [], set()
    for start in range(len(links)):
        path = [] if start in seen else [(start, iter(links[start]))]
        seen.add(start)
        while path:
            place, rest = path[-1]
            onward = next((n for n in rest if n not in seen), None)
            if onward is None:
                order.append(path.pop()[0])
            else:
                seen.add(onward)
                path.append((onward, iter(links[onward])))
    return order


def _reached(links: list[list[int]]) -> list[int]:
    """For each place the set of places that its links lead to, as the bits of a number."""
    reached, order, changed = [0] * len(links), _inputs_last(links), True
    while changed:
        changed = False
        for place in order:
            bits = reached[place]
            for onward in links[place]:
                bits |= 1 << onward | reached[onward]
            changed |= bits != reached[place]
            reached[place] = bits
    return reached


def _hops(links: list[list[int]], spouts: list[int]) -> dict[int, int]:
    """The fewest links from any spout to each place that one leads to."""
    hops, layer = dict.fromkeys(spouts, 0), spouts
    while layer:
        following = {n for place in layer for n in links[place]} - hops.keys()
        hops.update(dict.fromkeys(following, hops[layer[0]] + 1))
        layer = list(following)
    return hops


def _wiring(components: list[dict]) -> list[dict]:
    sources: dict[str, set[str]] = {}
    for c in components:
        sources.setdefault(c["name"], set()).update(c["sources"])
    places = {name: place for place, name in enumerate(sources)}
    links: list[list[int]] = [[] for _ in places]
    for name, known in sources.items():
        for source in known & places.keys():
            links[places[source]].append(places[name])
    spouts = {places[c["name"]] for c in components if c["spout"]}
    hops, reached = _hops(links, list(spouts)), _reached(links)
    return [{"name": name, "kind": "spout" if place in spouts else "bolt", "hops": hops.get(place),
             "dependents": (reached[place] & ~(1 << place)).bit_count(),
             "in_loop": bool(reached[place] >> place & 1),
             "unknown_inputs": len(sources[name] - places.keys())} for name, place in places.items()]


@F.arrow_udf(from_arrow_type(pa.list_(COMPONENT)))
def wiring(components: pa.Array) -> pa.Array:
    """The components of ``config_links`` by name, with what their links amount to."""
    return pa.array([row and _wiring(row) for row in components.to_pylist()], pa.list_(COMPONENT))


def dataflows(topologies: DataFrame) -> DataFrame:
    """One row per topology and component name, from columns uuid and config.

    Components that share a name count as one, a spout if any of them is. ``hops`` is null where no
    spout leads to the component; ``dependents`` counts the others that get data through it;
    ``unknown_inputs`` counts the names it asks for that no component has. Topologies whose config is
    null, malformed or without named components have no row.
    """
    links = topologies.select("uuid", config_links(F.col("config")).alias("links")).filter(F.size("links") > 0)
    return links.select("uuid", F.inline(wiring("links")))
