"""Operators that judge single texts, against plain Python on made-up texts."""

from __future__ import annotations

import random
import time
import re
import string

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from fleetstate.llm import compression, extraction, language, licenses

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix odd potions by night"
#: Made up for the test: nulls, blanks, repeats, symbols and very long texts.
TEXTS = [
    None, "", " \t\n", "one", PROSE, PROSE, "same line\nsame line\n\n \nother", "a b c d e f g h " * 40,
    "x# y* $5 <b>&amp;</b> 100% a|b", "\x0b\x0c\x1f \xa0é", (PROSE + "\n") * 3000,
    " ".join(f"w{i}" for i in range(30)) + " " + " ".join(f"w{i}" for i in range(9)),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 1.0, True) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double, kept boolean")


def test_quality_counts(texts):
    got = {r["doc_id"]: r for r in compression.judge(texts).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == want
        assert row["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_compression_rejects_repetition_and_noise():
    packer = zstandard.ZstdCompressor(level=compression.LEVEL)
    noise = " ".join(f"{(i * 2654435761) % 2**32:08x}{(i * 40503) % 65537:x}" for i in range(2000))
    repeated = " ".join(f"{i} and so on and on" for i in range(2000))
    assert not compression.measure(repeated.encode(), packer)["kept"]
    assert compression.measure(noise.encode(), packer)["ratio"] < 2.6


def random_words(size, seed):
    """Made up for the test: words of random letters and digits, so many bytes in all."""
    chance = random.Random(seed)
    signs = string.ascii_letters + string.digits
    words = ("".join(chance.choices(signs, k=chance.randrange(2, 10))) for _ in range(size))
    return " ".join(words).encode()[:size]


def good_prose(small, size):
    """Texts labelled as good, cut to so many bytes."""
    good = pq.read_table(f"{small}/labels.parquet", filters=[("quality", "=", 1)])["doc_id"]
    docs = pq.read_table(f"{small}/documents.parquet", filters=[("doc_id", "in", good.to_pylist())])
    return [t.encode()[:size] for t in docs["text"].to_pylist() if len(t.encode()) >= size]


@pytest.mark.parametrize("prose, noise", [(600, 500), (2000, 1900), (4096, 3000)])
def test_noise_after_prose_is_rejected(small, prose, noise):
    packer = zstandard.ZstdCompressor(level=compression.LEVEL)
    texts = good_prose(small, prose)
    assert texts
    for seed, text in enumerate(texts):
        assert compression.measure(text, packer)["kept"]
        assert not compression.measure(text + random_words(noise, seed), packer)["kept"]


def test_short_noise_is_rejected_and_short_prose_kept(small):
    packer = zstandard.ZstdCompressor(level=compression.LEVEL)
    for size in (150, 200, 250, 256, 300, 500, 700, 1000, 1024, 2000):
        for seed in range(50):
            assert not compression.measure(random_words(size, seed), packer)["kept"]
        for text in good_prose(small, size):
            row = compression.measure(text, packer)
            assert row["kept"] or row["base_failed"]


def test_license_phrases_and_templates(spark):
    rows = [(0, None), (1, "All rights\nreserved. CC-BY and cc by, not ccc by"),
            (2, "intro\nReleased under the MIT license.\nend"), (3, "the license of mit"),
            (4, "Licensed under the Apache License, Version 2.0"),
            (5, "GNU General Public License " * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    assert (got[0]["n_words"], got[0]["n_base"], got[0]["labels"], got[0]["score"]) == (0, 0, "", 0.0)
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (3, 0, 6)
    assert got[1]["base_labels"] == "cc-by,reserved"
    assert got[2]["labels"] == "mit" and got[2]["base_labels"] == "" and got[2]["n_blocks"] == 1
    assert got[3]["labels"] == ""
    assert "apache-2.0" in got[4]["labels"]
    assert (got[5]["n_base"], got[5]["first_word"], got[5]["last_word"]) == (3, 1, 9)


def test_template_filters_lose_no_match():
    """Against a comparison of every block with every template."""
    chance = random.Random(5)
    templates = licenses.template_words()
    vocabulary = sorted(set().union(*(w for _, w in templates)))
    for threshold in (0.5, 0.8, 1.0):
        index = licenses.TemplateIndex({w: chance.randrange(9) for w in vocabulary}, threshold)
        for _ in range(2000):
            block = set(chance.sample(vocabulary, chance.randrange(1, 25)))
            want: dict[str, float] = {}
            for label, words in templates:
                share = len(words & block) / len(words)
                if share >= threshold - 1e-9:
                    want[label] = max(share, want.get(label, 0))
            assert index.matches(block) == want


#: Made up for the test: notices and the licenses that they name.
NOTICES = [
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("Licensed under CC BY 4.0.", {"cc-by-4.0"}),
    ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa-4.0"}),
    ("Licensed under CC BY-SA 3.0", set()),
    ("Licensed under CC BY 4.0 or CC BY-SA 4.0", {"cc-by-4.0", "cc-by-sa-4.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
    ("licensed under the GNU General Public License, version 3. 2 files", {"gpl-3.0"}),
    ("licensed under the GNU General Public License, version 2 or 3", {"gpl-2.0", "gpl-3.0"}),
    ("licensed under the General Public License, version 3", {"gpl-3.0"}),
    ("licensed under the GNU Lesser General Public License, version 3", {"lgpl"}),
    ("Released under the Foo License", set()), ("Released under the MIT License", {"mit"}),
    ("Licensed under the Apache License, Version 2.0, or licensed under the GNU General Public "
     "License, version 3", {"apache-2.0", "gpl-3.0"}),
    ("Licensed under the Apache License, Version 2.0\nlicensed under the GNU General Public License, "
     "version 3", {"apache-2.0", "gpl-3.0"}),
    ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a "
     "copy of the MPL was not distributed with this\n# file, You can obtain one", {"mpl-2.0"}),
    (" * it under the terms of the GNU General Public License as published by\n * the Free Software "
     "Foundation, either version 3 of the License, or\n * (at your option) any later version.",
     {"gpl-3.0"}),
    ("under the terms of the GNU Lesser General Public\nLicense as published by the Free Software "
     "Foundation; either\nversion 2.1 of the License", {"lgpl"}),
    ("Released\n" + "under a tree, the cat sat and looked at birds.\n" * 9 + "MIT License", set()),
]


def test_license_notices_name_one_license():
    index = licenses.TemplateIndex({})
    for text, labels in NOTICES:
        row = licenses.scan_text(text.encode(), index)
        assert set(row["labels"].split(",")) - set(licenses.PHRASES.values()) - {""} == labels, text


def test_many_phrases_are_counted_in_linear_time():
    began = time.process_time()
    places = licenses.phrase_places(b"cc by " * 200_000)
    assert [p for p, _ in places[-2:]] == [399_996, 399_998] and time.process_time() - began < 5


def test_language_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    got = docs.filter(held_out).select("lang", model.column("text").alias("p")).select("lang", "p.*")
    rows = got.filter("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert model.predict(None)[0] == model.predict("12 %$ 3")[0] == language.UNKNOWN


def test_language_without_labels(spark):
    none = spark.createDataFrame([(None, "some text")], "lang string, text string")
    assert language.train(none).predict("some text")[0] == language.UNKNOWN
    one = spark.createDataFrame([("en", "some text")], "lang string, text string")
    assert language.train(one).predict("other words")[0] == "en"


#: Made up for the test: a page with every kind of boilerplate, and broken markup.
PAGE = """<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body>
<header class="site-header"><a href="/">Home</a></header><div id="cookie-notice">We use cookies to make
this site work and to learn how it is used by our many readers.</div><div class="content"><h1>Title &amp;
more</h1><p><b>A first paragraph with <a href=x>a link</a> in it.<br><p>Short.</p><ul><li>One<li>Two</ul>
<form><label>Your name</label><input></form><p>Last&nbsp;one.</div><div class="sidebar"><p>Popular now</p>
</div><div class="comments"><p>Great article, I really enjoyed reading this one!</p></div>
<footer>(c) 2024</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain text"), (4, "u", "<p>" * 3000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extraction.extract(pages).collect())
    text = "Title & more\nA first paragraph with a link in it.\nShort.\nOne\nTwo\nLast one."
    assert got == [(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0), (4, "plain text", 10)]


#: Made up for the test.
ARTICLE = "".join(f"<p>{PROSE}, and {PROSE}, {n} times.</p>" for n in ("two", "three", "four"))
ARTICLE_TEXT = ARTICLE.replace("<p>", "").replace("</p>", "\n").strip()


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title><link href=x>",
    "<head><title>T</title></head><body>", "<head><noscript><style>p {}</style><body>",
    "<head><script>var a</script><div>"])
def test_head_without_end_tag(start):
    assert extraction.main_text(start + ARTICLE) == ARTICLE_TEXT
    assert extraction.main_text("<head><title>T</title>" + PROSE) == PROSE


@pytest.mark.parametrize("names, kept", [
    ("content has-sidebar", True), ("content no-sidebar", True), ("page with-left-sidebar", True),
    ("layout--without_comments", True), ("has-sidebar sidebar", False), ("piano-sidebar", False)])
def test_layout_names_are_not_boilerplate(names, kept):
    page = f'<body><div class="{names}">{ARTICLE}</div>'
    assert extraction.main_text(page) == (ARTICLE_TEXT if kept else "")


@pytest.mark.parametrize("page", [
    f"<p>x</p><![foo[bar]]>{ARTICLE}", f"{ARTICLE}<![ x", f"{ARTICLE}<!-- x", f"{ARTICLE}<a href='", f"{ARTICLE}</",
    f'<article class="post type-post category-social tag-cookies">{ARTICLE}</article>',
    f'<form id="aspnetForm" method="post"><div>{ARTICLE}</div></form>', f'<div class="ad-free">{ARTICLE}</div>',
    f'<section id="related-work">{ARTICLE}</section>', f"<p title=don't>x</p>{ARTICLE}",
    f'<main class="content sidebar-left">{ARTICLE}</main>', f"<!-- a -> b --><!-->{ARTICLE}"])
def test_no_article_vanishes(page):
    """Broken markup, names that only mention boilerplate, and a form around the whole page."""
    assert extraction.main_text(page).removeprefix("x\n") == ARTICLE_TEXT


@pytest.mark.parametrize("names", [
    "cookie-notice", "share-buttons", "site-footer", "shop-menu", "comment-list", "related-posts", "widget-area"])
def test_boilerplate_names(names):
    assert extraction.main_text(f'<div class="{names}">{ARTICLE}</div>') == ""
    assert extraction.main_text(f'<article class="comment">{ARTICLE}</article>') == ""


@pytest.mark.parametrize("part", ["<a ", '<div class="x">', "<b><p>", "</p>", '<p a="', "<!--", "<![", "<", "&", "<a '>"])
def test_time_grows_with_the_page(part):
    began = time.process_time()
    extraction.main_text(part * (500_000 // len(part)))
    assert time.process_time() - began < 5


def test_minimum_cut_is_cheapest():
    chance = random.Random(3)
    for _ in range(200):
        size = chance.randrange(1, 7)
        gains = [chance.uniform(-3, 3) for _ in range(size)]
        edges = [(i, j, chance.uniform(0, 2)) for i in range(size) for j in range(i)
                 if chance.random() < 0.5]

        def price(labels):
            return sum(max(g, 0) if not keep else max(-g, 0) for g, keep in zip(gains, labels)) \
                + sum(p for a, b, p in edges if labels[a] != labels[b])

        best = min(price([bool(m >> i & 1) for i in range(size)]) for m in range(1 << size))
        assert price(extraction.minimum_cut(size, gains, edges)) == pytest.approx(best)
