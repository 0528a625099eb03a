"""Page text, licences, benchmark leaks, languages and toxicity on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from lakeshift.llm.decontamination import contained_items
from lakeshift.llm.languages import identify_languages
from lakeshift.llm.licenses import BASE_PHRASES, license_notices
from lakeshift.llm.page_text import _text, extract_main_text
from lakeshift.llm.toxicity import fit_on, score_toxicity


def test_page_text_follows_the_host_and_leaves_out_what_lies_beside(spark):
    page = (
        "<html><head><title>no</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a>menu</a></nav>"
        '<div class="wrap{0}"><div class="story{0}"><h2>T &amp; t</h2>one<br>two <i>th</i>ree<ul><li>a<li>b</ul>'
        '<p title="x>y">c  d<form>no</form><div class="user-comments"><p>no</div>1 < 2</div>{1}</div><footer>no'
    )
    expected = "T & t\n\none two three\n\na\n\nb\n\nc d\n\n1 < 2"
    rows = [(i, f"http://a.example/{i}", page.format(i, ""), 1) for i in range(5)]
    # This page holds more text in another container; its host's other pages outvote it.
    rows += [(5, "http://A.example:80/5", page.format(5, f'<div class="teaser">{"word " * 50}</div>'), 1)]
    rows += [(6, None, page.format(6, ""), 1), (7, "http://a.example/", None, 1), (8, "x", "", 1), (9, "x", "plain &lt; text", 1), (9, "x", "<script>", 1)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, path int")).collect()
    texts = sorted((r.page_id, r.text) for r in found)
    assert texts == [(i, expected) for i in range(7)] + [(7, ""), (8, ""), (9, ""), (9, "plain < text")]
    assert all(r.n_chars == len(r.text) for r in found)


def test_page_text_keeps_headline_lead_and_end_around_longer_parts():
    part = f"<section><p>{'long ' * 60}</section>"
    page = f"<body><nav>no</nav><article><h1>Head</h1><p>Lead.</p>{part}{part}<p>End.</p></article><div>Imprint</div>"
    whole = ["Head", "Lead.", ("long " * 60).strip(), ("long " * 60).strip(), "End."]
    assert _text(page, None).split("\n\n") == whole
    split = f'<body><div class="lead">Lead.</div><div class="body">{"long " * 60}</div><div><a href="/">Other pages</a></div>'
    assert _text(split, None).startswith("Lead.\n\nlong")
    # Pages of another make hold the usual container of their host only as a small part.
    assert _text(f'<body><div class="box">Short</div><p>{"long " * 60}', ["body/div.box"]).startswith("Short\n\nlong")


def test_page_text_is_kept_under_names_of_the_layout():
    widget = '<div class="elementor-widget-container">{}</div>'
    page = f'<body>{widget.format("<h1>Head</h1>")}{widget.format("<p>" + "long " * 60)}<div class="social">Follow us</div>'
    assert _text(page, None) == "Head\n\n" + ("long " * 60).strip()


def test_page_text_is_kept_in_a_form_around_the_page_and_under_telling_ids():
    story = "<h1>Head</h1>" + "<p>" + "long " * 60
    whole = "Head\n\n" + ("long " * 60).strip()
    assert _text(f'<body><form id="aspnet"><nav>menu</nav><div class="text">{story}</div></form>', None) == whole
    assert _text(f'<body><div class="text">{story}<form><p>Your name</form></div>', None) == whole
    named = f'<body><div class="text">{story}<h2 id="related-work">Others</h2><p class="share-price">Rose.<p class="advert">Buy'
    assert _text(named, None) == whole + "\n\nOthers\n\nRose."
    headed = f'<body><header><h1>Site</h1></header><div class="post"><header><h1>Head</h1></header><p>{"long " * 60}</div>'
    assert _text(headed, None) == whole


def test_license_places_and_labels(spark):
    rows = [
        (1, "Released UNDER the MIT-license. under the mit license"),
        (2, "...Apache License, Version 2.0!"),
        (3, "CC BY-NC 4.0; all rights reserved"),
        (4, "under the mit licenses, apache license version"),
        (5, None), (6, ""), (7, "--"), (8, "by cc by nc"), (8, "by cc by nc"),
        (9, "under the mİt license, under the mit license"),
        (10, "GNU General Public License, version 3"),
    ]
    found = license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found), key=str) == sorted([
        (1, 9, 2, 1, 5, "mit", "mit"), (2, 5, 1, 0, 0, "apache-2", "apache-2"), (3, 8, 1, 0, 0, "cc-by-nc", "all-rights-reserved,cc-by-nc"),
        (4, 7, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""), (6, 0, 0, None, None, "", ""), (7, 0, 0, None, None, "", ""),
        (8, 4, 1, 1, 1, "cc-by-nc", "cc-by-nc"), (8, 4, 1, 1, 1, "cc-by-nc", "cc-by-nc"), (9, 8, 1, 4, 4, "mit", "mit"),
        (10, 6, 0, None, None, "", "gpl-3"),
    ], key=str)
    assert all((r.score > 0) == bool(r.labels) and 0 <= r.score <= 1 for r in found)


def test_headers_of_source_files_are_labelled(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as "
        "published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version."
    )
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
    rows = [
        (1, gnu.format("", 3), "gpl-3"), (2, "/* x\n" + gnu.format("Affero ", 3), "agpl-3"), (3, gnu.format("Lesser ", "2.1"), "lgpl"),
        (4, gnu.format("", 2), "gpl-2"), (5, mozilla + " with this file, You can obtain one at", "mpl-2"),
        (6, "The GNU General Public License is long. " + "word " * 8 + "version 3 of the License", ""),
        (7, "Licensed under the Apache License, Version 2.0 (the License)", "apache-2"), (8, "Mozilla Public License, v. 2.0", ""),
    ]
    found = license_notices(spark.createDataFrame(rows, "doc_id bigint, text string, expected string").drop("expected"))
    assert sorted((r.doc_id, r.labels) for r in found.collect()) == [(i, label) for i, _, label in rows]


def _phrase_places(text: str | None) -> tuple:
    """Word count, number, first and last place of the base phrases, found by comparing at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [i for _, phrase in BASE_PHRASES for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split()]
    return len(words), len(places), min(places, default=None), max(places, default=None)


def test_license_phrases_equal_those_found_word_by_word(spark):
    rng = random.Random(3)
    pieces = "under the mit license apache License version 2 cc by nc CC-BY-NC the,the ümit K é".split() + [phrase for _, phrase in BASE_PHRASES]
    rows = [(i, rng.choice(["", " ", "--"]) + " ".join(rng.choices(pieces, k=rng.randrange(60)))) for i in range(300)]
    found = license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word) for r in found} == {i: _phrase_places(text) for i, text in rows}


def test_benchmark_items_of_few_words_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "a b C d e f g"), (2, "b c"), (3, "c b a"), (4, "x a b c d x"), (5, "a b c d")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b c"), (2, "A b c d"), (3, "a b c d e"), (4, "q")], "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id) for r in contained_items(docs, items).collect())
    assert found == [(1, 1), (1, 2), (1, 3), (2, 1), (4, 1), (4, 2), (5, 1), (5, 2)]


def test_leaks_are_items_with_most_shingles_in_a_document(spark):
    rng = random.Random(2)
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    items = [words(n) for n in (5, 9, 17, 40, 40, 200)]
    docs = {i: words(300) + item + words(300) for i, item in enumerate(items)}
    docs[10] = words(50) + items[3][:33] + words(50)  # 29 of 36 shingles
    docs[11] = words(50) + items[3][:28] + words(50)  # 24 of 36
    docs[12] = items[0] * 3 + items[1]
    rows = [(i, " ".join(d).replace(" ", "\n", 3), "x") for i, d in docs.items()] + [(20, None, ""), (21, "", ""), (None, " ".join(items[0]), "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string").drop("item_id")
    listed = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, " ")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contained_items(table, listed).collect()}
    assert found == {(i, i) for i in range(6)} | {(10, 3), (12, 0), (12, 1)}
    assert contained_items(table, listed.where("false")).count() == contained_items(table.where("false"), listed).count() == 0


LETTERS = {"aa": "abcdefgh", "bb": "stuvwxyz"}  # two invented languages


def invented(language: str, rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(LETTERS[language]) for _ in range(5)) for _ in range(n))


def test_language_follows_the_text_and_leans_on_its_surroundings(spark):
    rng = random.Random(1)
    rows = [(i, invented(lang, rng, 60), lang, f"http://{lang}{i % 3}.example.{lang}/x") for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [
        (100, invented("bb", rng, 60), "aa", "http://aa0.example.aa/"), (101, "ha", None, "http://aa1.example.aa/"), (102, None, "bb", None),
        (103, "", None, None), (104, "12 34", "aa", ""), (105, invented("aa", rng, 3000), None, None), (105, "sux", None, "http://bb2.example.bb/"),
    ]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, source string")
    found = sorted((r.doc_id, r.language, r.accepted) for r in identify_languages(table).where("doc_id < 100 OR doc_id NOT IN (103)").collect())
    assert found[:80] == [(i, ["aa", "bb"][i % 2], True) for i in range(80)]
    assert found[80:] == [(100, "bb", True), (101, "aa", True), (102, "bb", False), (104, "aa", False), (105, "aa", True), (105, "bb", True)]
    assert identify_languages(table.where("false")).count() == 0
    assert identify_languages(table.where("lang IS NULL")).where("accepted").count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of invented words; three made-up insults mark the toxic ones."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = invented("aa", rng, rng.choice([20, 80, 300])).split()
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgul", "Plixo", "wumpel!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").cache()


def test_toxic_documents_and_spans_are_found_in_held_out_rows(spark, labelled):
    tagger = fit_on(labelled.drop("toxic"), labelled.where("doc_id < 250").select("doc_id", "toxic"))
    found = score_toxicity(labelled, tagger).join(labelled, "doc_id").where("doc_id >= 250").collect()
    assert all(r.predicted == r.toxic and 0 <= r.score <= 1 for r in found)
    insults = {r.text[s.start: s.end] for r in found for s in r.spans}
    assert {"zorgul", "Plixo", "wumpel"} <= insults
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "é 日 zorgul plixo zorgul"), (2, "a" * 200_000)], "doc_id bigint, text string")
    scored = score_toxicity(odd, tagger).collect()
    assert [r.predicted for r in scored] == [0, 0, 1, 0] and scored[2].spans[0].start == 4
    assert fit_on(labelled, labelled.where("toxic = 0")).document[0] < 0


def _invented(language: int, n: int, seed: int) -> list[str]:
    """Made-up texts of a language with its own syllables."""
    rng = random.Random(language)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ren", "st", "ou", "ze", "th", "ü", "wy", "pf", "ja"], k=3)) + rng.choice("aeiouxq") for _ in range(80)]
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=80)) for _ in range(n)]


@pytest.mark.parametrize("common", [400, 2000])
def test_rare_languages_are_recognised_and_unseen_ones_not_accepted(spark, common):
    rows = [(text, "aa") for text in _invented(1, common, 1)] + [(text, "bb") for text in _invented(2, 8, 2)]
    other_letters = str.maketrans("abcdefghijklmnopqrstuvwxyzü", "nopqrstuvwxyzabcdefghijklmö")
    rows += [(text.translate(other_letters), None) for text in _invented(3, 6, 3)] + [(text, "aa") for text in _invented(2, 3, 4)]
    docs = spark.createDataFrame([(i, *row, "src") for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = [(r.language, r.accepted) for r in identify_languages(docs).orderBy("doc_id").collect()]
    assert found[:common] == [("aa", True)] * common
    assert found[common:common + 8] == [("bb", True)] * 8
    assert not any(accepted for _, accepted in found[common + 8:common + 14])
    assert found[common + 14:] == [("bb", True)] * 3
