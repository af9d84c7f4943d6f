"""Main text of HTML pages by minimum-cut labelling.

A page is read as a sequence of text blocks. A small linear classifier gives each block a cost for
being called content and one for being called boilerplate: they are the capacities to the two
terminals of a graph. Blocks next to each other, and blocks near each other in the element tree
(through a node for each of their elements), are joined by edges whose capacity is the price of
labelling them apart. The minimum cut is the cheapest labelling as a whole, so a short line in the
middle of an article stays and a long one in a menu goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetstate.llm.batches import small_batches

#: Elements whose text is never shown as prose.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object",
          "select", "textarea", "button", "math", "canvas", "audio", "video"}
#: Elements that can stand in a head; any other start tag, and any text, ends an open head.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noscript", "script",
           "style", "template", "title"}
#: Elements inside a line of text; any other element starts and ends a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
          "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
#: Open elements that a new one of the same kind closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre",
                  "section", "table", "ul"}

#: Classifier weights: positive for content, negative for boilerplate.
PLACES = {"article": 3.0, "main": 2.5, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0,
          "menu": -9.0, "dialog": -9.0, "header": -3.0}
ROLES = {"main": 2.5, "article": 3.0, "navigation": -9.0, "banner": -9.0, "contentinfo": -9.0,
         "complementary": -9.0, "search": -9.0, "dialog": -9.0, "alert": -9.0, "form": -9.0}
#: Names of boilerplate. They count only if they stand for the element as a whole: either only words
#: of layout stand next to them, as in "share-buttons", or they name a part of the page and come last,
#: as in "shop-menu". "tag-cookies", "ad-free" and "has-sidebar" tell something else.
UNWANTED = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|"
    r"sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widgets?")
LAYOUT = set("""area articles aside bar block bottom box buttons center column container div end fixed float
    form global group header icons inner item items js left link links list main message middle outer page
    panel posts primary right secondary section site slot small sticky to top unit wrap wrapper""".split())
PARTS = re.compile(r"banner|breadcrumbs?|footer|masthead|menu|nav|navbar|navigation|sidebar|toolbar")
ABOUT = {"category", "free", "has", "have", "no", "non", "not", "tag", "topic", "type", "with", "without"}
#: Names that make even an article boilerplate, such as a reader's comment.
UNWANTED_ARTICLE = re.compile(r"ads?|advert\w*|comments?|promo\w*|related|replies|sponsor\w*")
WANTED_NAME = re.compile(
    r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
UNWANTED_WEIGHT, WANTED_WEIGHT = -9.0, 1.5
HEADING_WEIGHT, PROSE_WEIGHT, LINK_WEIGHT, BIAS = 0.5, 0.03, -3.0, 0.1
NEIGHBOUR_PRICE, ELEMENT_PRICE = 0.6, 1.5
SPACE = re.compile(r"\s+")
#: Texts of at least so many characters count as prose.
PROSE = 80

#: The rest of a start tag: quotes matter only after an equals sign, and only if they are closed.
REST_OF_TAG = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*+")
ATTRIBUTE = re.compile(r"""([^\s=>"'/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "iframe"}


def unwanted_name(names: str, unwanted: re.Pattern = UNWANTED) -> bool:
    """Whether one of the names in a class or id stands for boilerplate as a whole."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[\W\d_]+", name) if w]
        others = [w for w in words if not unwanted.fullmatch(w)]
        if len(others) < len(words) and ABOUT.isdisjoint(words) and (
                LAYOUT.issuperset(others) or unwanted is UNWANTED and PARTS.fullmatch(words[-1])):
            return True
    return False


def _weight(tag: str, attrs: list[tuple[str, str]], in_article: bool) -> float:
    weight = PLACES.get(tag, 0.0)
    if tag == "header" and in_article:
        weight = 0.0  # an article's own header holds its title
    roles = {value.lower() for name, value in attrs if name == "role"}
    unwanted = UNWANTED_ARTICLE if tag == "article" or "article" in roles else UNWANTED
    for name, value in attrs:
        if name == "role":
            weight += ROLES.get(value.lower(), 0.0)
        elif name in ("class", "id") and tag not in ("html", "body"):
            if tag != "main" and "main" not in roles and unwanted_name(value, unwanted):
                weight += UNWANTED_WEIGHT
            elif WANTED_NAME.search(value):
                weight += WANTED_WEIGHT
        elif name == "hidden":
            weight += UNWANTED_WEIGHT
    return weight


class Element(NamedTuple):
    tag: str
    weight: float  # summed over the element and those around it
    number: int
    block: int     # place of the innermost open element that isn't inline
    form: int      # number of the outermost form around it, or 0


class BlockReader:
    """Collects ``(text, score, element, form)`` for each text block of a page, in page order.

    Any text can be read, in time that grows with its length: everything about open elements is
    counted or kept with them. Unfinished comments and tags run to the end, as in browsers.
    """

    def __init__(self):
        self.blocks: list[tuple[str, float, int, int]] = []
        self.open = [Element("", 0.0, 0, 0, 0)]
        self.count: Counter[str] = Counter()
        self.elements = 1
        self.parts: list[str] = []
        self.linked = self.hidden = 0

    def read(self, html: str) -> None:
        at = 0
        while (tag := html.find("<", at)) >= 0:
            self.text(html[at:tag])
            if html.startswith("<!--", tag):
                end = html.find("-->", tag + 2)
                at = end + 3 if end > 0 else 0
            elif html.startswith(("<!", "<?"), tag) or \
                    html.startswith("</", tag) and not TAG_NAME.match(html, tag + 2):
                at = html.find(">", tag) + 1
            elif html.startswith("</", tag):
                self.end(TAG_NAME.match(html, tag + 2)[0].lower())
                at = html.find(">", tag) + 1
            elif name := TAG_NAME.match(html, tag + 1):
                if not (rest := REST_OF_TAG.match(html, name.end())):
                    return self.flush()
                at = self.tag(html, name[0].lower(), rest)
            else:
                self.text("<")
                at = tag + 1
            if at <= tag:  # it has no end
                return self.flush()
        self.text(html[at:])
        self.flush()

    def tag(self, html: str, name: str, rest: re.Match) -> int:
        """Reads a start tag, and the content of elements that hold no markup; gives the place after it."""
        written = rest[0][:-1]
        attrs = [(key.lower(), unescape(a or b or c)) for key, a, b, c in ATTRIBUTE.findall(written)] \
            if written.strip() else []
        self.start(name, attrs)
        if name in RAW:
            end = re.compile(rf"</{name}(?![^\s/>])", re.I).search(html, rest.end())
            return end.start() if end else 0
        if written.endswith("/") and name not in VOID:
            self.end(name)
        return rest.end()

    def start(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD or tag == "body":
            self.end("head")
        if tag not in INLINE:
            self.flush()
            closes = CLOSES.get(tag, {"p"} if tag in ENDS_PARAGRAPH else set())
            while (block := self.open[-1].block) and self.open[block].tag in closes:
                self._close(block)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        weight = around.weight
        if attrs or tag in PLACES:
            weight += _weight(tag, attrs, self.count["article"] > 0)
        self.open.append(Element(tag, weight, self.elements, around.block if tag in INLINE else len(self.open),
                                 around.form or self.elements * (tag == "form")))
        self.elements += 1
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def _close(self, place: int) -> None:
        """Closes the open element at this place and all within it."""
        for element in self.open[place:]:
            self.hidden -= element.tag in HIDDEN
            self.count[element.tag] -= 1
        del self.open[place:]

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.count[tag]:
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self._close(place)

    def text(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.end("head")
        if data and not self.hidden:
            data = unescape(data)
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            element = self.open[self.open[-1].block]
            score = BIAS + self.open[-1].weight + min(len(text), 200) * PROSE_WEIGHT \
                + LINK_WEIGHT * min(1.0, self.linked / len(text)) \
                + HEADING_WEIGHT * (element.tag in ("h1", "h2", "h3"))
            around = self.open[self.open[max(0, self.open[-1].block - 1)].block]
            self.blocks.append((text, score, around.number, self.open[-1].form))
        self.parts, self.linked = [], 0


def scored_blocks(html: str) -> list[tuple[str, float, int]]:
    """``(text, score, element)`` of each block. A form around most of the prose is the page itself."""
    reader = BlockReader()
    reader.read(html)
    prose = Counter()
    for text, _, _, form in reader.blocks:
        prose[form] += len(text) * (len(text) >= PROSE)
    whole = {form for form, size in prose.items() if form and 2 * size > prose.total()}
    return [(text, score - PLACES["form"] * (form in whole), element)
            for text, score, element, form in reader.blocks]


def minimum_cut(size: int, gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive gain is a node's capacity from the source, a negative one its capacity to the sink.
    Flow is pushed along shortest paths until the sink is out of reach.
    """
    source, sink = size, size + 1
    to, room, out = [], [], [[] for _ in range(size + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        to.append(b)
        room.append(there)
        out[b].append(len(to))
        to.append(a)
        room.append(back)

    for i, gain in enumerate(gains):
        if gain > 0:
            join(source, i, gain, 0.0)
        elif gain < 0:
            join(i, sink, -gain, 0.0)
    for a, b, price in edges:
        join(a, b, price, price)
    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(size)]
        tried, path, at = [0] * (size + 2), [], source
        while True:
            if at == sink:
                push = min(room[e] for e in path)
                for e in path:
                    room[e] -= push
                    room[e ^ 1] += push
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[cut] ^ 1]
                del path[cut:]
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str) -> str:
    """The page's content blocks, joined by line breaks."""
    blocks = scored_blocks(html)
    if not blocks:
        return ""
    node = {element: len(blocks) + i
            for i, element in enumerate(dict.fromkeys(e for _, _, e in blocks))}
    edges = [(i, i + 1, NEIGHBOUR_PRICE) for i in range(len(blocks) - 1)]
    edges += [(i, node[e], ELEMENT_PRICE) for i, (_, _, e) in enumerate(blocks)]
    gains = [score for _, score, _ in blocks] + [0.0] * len(node)
    kept = minimum_cut(len(gains), gains, edges)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
            html_column: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``.

    Null or empty pages, and pages without content, give an empty text. Markup may be broken in
    any way; repeated rows are extracted each. Columns besides the three named aren't read.
    """
    @F.arrow_udf(StringType())
    def content(html: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in html], pa.string())

    small_batches(pages.sparkSession)
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    return pages.select(F.col(id_column), F.col(url_column), content(html).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
