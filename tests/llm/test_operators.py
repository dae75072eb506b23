"""Each corpus operator against a plain version, on rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starboard.llm import (byte_bpe, decontamination, licenses, line_dedup, line_quality, near_dedup, page_text,
                            personal_data, repeats, shards)
from tests.llm import plain
from tests.llm.conftest import ODD_TEXTS


def in_order(rows):
    return sorted(rows, key=repr)


def rows_of(df, *columns):
    return in_order(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*columns).collect())


# --- lines ---------------------------------------------------------------------

@pytest.mark.parametrize("min_docs, min_chars", [(3, 20), (2, 1)])
def test_repeated_lines_go_except_in_the_last_document(spark, odd_docs, min_docs, min_chars):
    extra = [(i, f"  Shared LINE of many documents {i % 2}\t\nown {i}\nshared line") for i in range(10, 30)]
    docs = odd_docs.unionByName(spark.createDataFrame([(*r, "", "") for r in extra], odd_docs.schema))
    got = line_dedup.drop_repeated_lines(docs, min_docs, min_chars)
    expected = [(i, None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept))
                for (i, t), (_, lines, kept) in zip(
                    ODD_TEXTS + extra, plain.without_repeated_lines(ODD_TEXTS + extra, min_docs, min_chars))]
    assert rows_of(got, "doc_id", "text", "n_lines", "n_dropped") == in_order(expected)
    assert got.columns == ["doc_id", "text", "digest", "n_lines", "n_dropped"]


# --- repeated strings ------------------------------------------------------------

def mixed_texts(n, seed):
    """Short texts over two letters that share pieces of different lengths."""
    draw = random.Random(seed)
    letters = lambda k: "".join(draw.choices("ab", k=k))
    shared = [letters(90) for _ in range(4)]
    out = []
    for i in range(n):
        at = draw.randrange(60)
        out.append((i, letters(draw.randrange(30)) + draw.choice(shared)[at:at + draw.randrange(20, 60)]
                    + letters(draw.randrange(30))))
    return out


@pytest.mark.parametrize("max_group", [8_000, 4])
def test_repeated_strings_are_removed_exactly(spark, monkeypatch, max_group):
    monkeypatch.setattr(repeats, "_MAX_GROUP", max_group)  # a small one has crowded groups cut again
    rows = mixed_texts(200, 3) + [(500, None), (501, ""), (None, "c" * 80), (7, "c" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeats.remove_repeats(docs, 25)
    assert rows_of(got, "*") == in_order(plain.without_repeats(rows, 25))


def test_repeated_rows_have_one_span(spark):
    """The spans of equal rows must not grow with their number, as each row gets them all."""
    docs = spark.createDataFrame([(1, "abc" * 20)] * 500 + [(2, "x" + "abc" * 20)], "doc_id long, text string")
    assert repeats.repeated_spans(docs, 25).where("doc_id = 1").count() < 50
    assert rows_of(repeats.remove_repeats(docs, 25), "doc_id", "n_removed") == [(1, 60)] * 500 + [(2, 60)]


def test_prefix_intervals_form_the_tree():
    # suffixes of "banana": a, ana, anana, banana, na, nana
    assert sorted(repeats.prefix_intervals([0, 1, 3, 0, 0, 2])) == [(1, 0, 2), (2, 4, 5), (3, 1, 2)]


def test_maximal_repeats_reach_left_and_right():
    texts = [b"xxhello|world1", b"yyhello|world2", b"zzhello|wind"]
    before = [t[:7][::-1] for t in texts]
    after = [t[7:] for t in texts]
    found = {(right, tuple(sorted(group))) for right, group in repeats.maximal_repeats(before, after, 7)}
    assert found == {(6, ((0, 5), (1, 5))), (2, ((0, 5), (1, 5), (2, 5)))}


# --- near-duplicates ---------------------------------------------------------------

@pytest.mark.parametrize("max_group", [4_000, 20])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, max_group):
    monkeypatch.setattr(near_dedup, "_MAX_GROUP", max_group)  # a small one cuts buckets into blocks
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]
    originals = [draw.choices(vocabulary, k=60) for _ in range(3)]
    rows = []
    for i in range(200):
        words = list(draw.choice(originals))
        for _ in range(draw.randrange(8)):
            words[draw.randrange(60)] = draw.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(300, "one"), (301, "ONE "), (302, None), (303, ""), (304, " \n"), (305, "two words"), (306, "two  Words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_dedup.find_near_duplicates(docs)
    assert rows_of(got.drop("digest"), "*") == in_order(plain.near_duplicate_groups(rows, 2, 80))


def test_one_document_of_each_group_stays(odd_docs):
    kept = near_dedup.drop_near_duplicates(odd_docs, size=2)
    assert kept.columns == odd_docs.columns
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert ids == {None, 1, 2, 3, 4, 5, 6, 7, 8}  # 9 is a copy of 1 with one more word


def test_repeated_rows_and_ids_leave_one_row(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, a)] * 5 + [(1, a + " end"), (2, a), (1, b), (3, b), (None, b), (4, None), (4, None), (5, ""), (None, "c d"),
                           (None, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert in_order((i, t and t[0]) for i, t in kept) == in_order([(1, "a"), (1, "b"), (4, None), (5, ""), (None, "c")])


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "y"), (2, "a b c", "x", "z")], "doc_id long, text string, _row string, doc string")
    assert [tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()] == [(1, "a b c", "x", "y")]


# --- quality ----------------------------------------------------------------------

def test_statistics_match_a_plain_count(odd_docs):
    got = line_quality.score_documents(odd_docs, None)
    expected = []
    for i, text in ODD_TEXTS:
        n = plain.text_statistics(text)
        failed = n[0] < 20 or 100 * n[4] > 30 * n[0]
        expected.append((i, *n, failed, not failed))
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                   "base_failed", "kept") == in_order(expected)


def test_repeated_ids_do_not_enlarge_the_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(line_quality, "train_crf", lambda chains: sizes.append(len(chains)))
    docs = spark.createDataFrame([(1, "one line")] * 300 + [(2, "another line")], "doc_id long, text string")
    line_quality.fit_line_model(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert sizes == [2]


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(2)
    for _ in range(20):
        scores, moves = draw.normal(size=6), draw.normal(size=(2, 2))
        worth = {}
        for code in range(64):
            labels = [bool(code >> k & 1) for k in range(6)]
            worth[tuple(labels)] = (sum(s for s, x in zip(scores, labels) if x)
                                    + sum(moves[int(a), int(b)] for a, b in zip(labels, labels[1:])))
        assert tuple(line_quality.viterbi(scores.tolist(), moves)) == max(worth, key=worth.get)


def test_unseen_documents_are_judged_as_labelled(spark, data_root):
    """Trained on the documents of one table folder, tested on those of another."""
    read = lambda scale, name: spark.read.parquet(os.path.join(data_root, scale, f"{name}.parquet"))
    model = line_quality.fit_line_model(read("sf0.1", "documents").where("doc_id >= 2000"), read("sf0.1", "labels"), 500)
    held_out = read("sf0.1", "documents").where("doc_id < 2000")
    judged = (line_quality.score_documents(held_out, model).where("not base_failed")
              .join(read("sf0.1", "labels"), "doc_id"))
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.97


# --- benchmark ---------------------------------------------------------------------

QUESTION = "Today Anna buys 3 kg of apples and 5 kg of pears then she sends Anna home with 3 bags full of fruit"


@pytest.mark.parametrize("sent", [decontamination.MAX_SENT_WINDOWS, 0])
def test_questions_are_found_with_other_values(spark, monkeypatch, sent):
    monkeypatch.setattr(decontamination, "MAX_SENT_WINDOWS", sent)
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    other = QUESTION.replace("Anna", "Otto").replace("3", "7").replace("5", "2")
    docs = spark.createDataFrame([
        (1, "They say " + QUESTION), (2, f"so {other} today"), (None, QUESTION), (3, QUESTION[:40]), (4, None), (5, ""),
        # every slot filled anew, so nothing stands for "Anna" or 3 throughout
        (6, "today Otto buys 7 kg of apples and 2 kg of pears then she sends Karl home with 9 bags full of fruit"),
    ], "doc_id long, text string")
    got = decontamination.find_questions(docs, benchmark, min_share=0.9)
    assert rows_of(got, "doc_id", "item_id", "exact") == in_order([(1, 1, True), (2, 1, False), (None, 1, True)])
    clean = decontamination.drop_contaminated(docs, benchmark, min_share=0.9)
    assert rows_of(clean, "doc_id") == in_order([(3,), (4,), (5,), (6,)])


def test_long_parts_of_questions_are_found(spark):
    """A made-up question of 60 words, of which documents hold 20 or 10."""
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(56)]
    item = " ".join([*words[:30], "Anna", "has", "4", "cats", *words[30:]])
    part = item.split()[20:40]
    numbers = " ".join(map(str, range(100, 120)))
    benchmark = spark.createDataFrame([(1, item), (2, f"{item[::-1]} {numbers}")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"before it {' '.join(part)} after it"),
        (2, " ".join(part).replace("Anna", "Otto").replace("4", "9")),
        (3, " ".join(part[:10])), (4, " ".join(map(str, range(20)))), (5, numbers)], "doc_id long, text string")
    got = decontamination.find_questions(docs, benchmark)
    assert rows_of(got, "doc_id", "item_id", "exact") == in_order([(1, 1, True), (2, 1, False), (5, 2, True)])
    assert rows_of(decontamination.drop_contaminated(docs, benchmark), "doc_id") == in_order([(3,), (4,)])


def test_short_questions_are_found_in_running_text(spark):
    """Made-up questions; the first word of some is a name, and one is all number."""
    items = ["What is the capital of France?", "Name three noble gases", "Anna has how many red hats", "12"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "They ask What is the capital of France? Nobody knows"), (2, "now Name three noble gases please"),
        (3, "name three noble gases"), (4, "so Otto has how many red hats"), (5, "name three gases of 13"),
        (6, "Berlin is the capital of Germany"), (7, "at 12 sharp")], "doc_id long, text string")
    got = decontamination.find_questions(docs, benchmark)
    assert rows_of(got, "doc_id", "item_id", "exact") == in_order(
        [(1, 0, True), (2, 1, True), (3, 1, True), (4, 2, False), (7, 3, True)])


def test_items_of_a_word_or_two_drop_no_documents(spark):
    """Made-up answers; many documents hold such words by chance."""
    benchmark = spark.createDataFrame(enumerate(["Paris", "1999", "New York", "Who painted the Mona Lisa"]), "item_id long, text string")
    docs = spark.createDataFrame([(1, "We saw Paris in 1999"), (2, "from New York"), (3, "in 2001 Anna saw Rome"),
                                  (4, "quiz: Who painted the Mona Lisa")], "doc_id long, text string")
    got = decontamination.find_questions(docs, benchmark)
    assert rows_of(got, "doc_id", "item_id", "n_words") == in_order([(1, 0, 1), (1, 1, 1), (2, 2, 2), (4, 3, 5)])
    assert rows_of(decontamination.drop_contaminated(docs, benchmark), "doc_id") == [(1,), (2,), (3,)]


def test_literal_questions_equal_a_plain_search(spark):
    """Made-up items of lower-case words, so that no word is a placeholder."""
    rng = random.Random(21)
    prose = lambda n: " ".join(rng.choice("ab") + rng.choice("cdefg") for _ in range(n))
    items = [prose(rng.choice([5, 8, 12, 30])) for _ in range(30)]
    docs = []
    for i in range(120):
        words = rng.choice(items).split()
        first = rng.randrange(len(words))
        docs.append((i, f"{prose(20)} {' '.join(words[first:first + rng.randrange(5, 31)])} {prose(20)}"))
    runs = lambda text, n: {tuple(text.split()[i:i + n]) for i in range(len(text.split()) - n + 1)}
    expected = [(i, j) for i, doc in docs for j, item in enumerate(items)
                if len(runs(item, 5) & runs(doc, 5)) >= 0.8 * len(runs(item, 5)) or runs(item, 13) & runs(doc, 13)]
    got = decontamination.find_questions(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(enumerate(items), "item_id long, text string"))
    assert rows_of(got, "doc_id", "item_id") == in_order(expected)


# --- tokens -----------------------------------------------------------------------

def test_ids_equal_those_of_a_rank_based_encoder(odd_docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(odd_docs, ranks)
    expected = [(i, np.array(coder.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in ODD_TEXTS]
    assert rows_of(encoded, "*") == in_order(expected)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    assert rows_of(decoded, "doc_id", "decoded") == in_order([(i, (t or "").encode()) for i, t in ODD_TEXTS])


# --- pages ------------------------------------------------------------------------

def page(n, article=True, extra=""):
    """An invented page of a site with a menu, a notice, comments and a form."""
    body = f"<h1>Title {n}</h1><p>Body {'more ' * n}<b>bo</b>ld &amp;  plain<p>Same closing words"
    body = f"<article>{body}{extra}</article>" if article else f"<div class=text>{body}{extra}</div>"
    return (f"<html><head><title>Site {n}</title><script>var a = '<p>no</p>';</script></head><body>"
            f"<ul class='main-menu'><li><a href=/>Home {n}</a></ul><div>Welcome to the site</div>{body}"
            f"<div class=comments><p>Nice {n}</div><form>Name <input></form><div>Legal text</div>")


@pytest.mark.parametrize("article", [True, False])
def test_template_regions_are_left_out(spark, article):
    pages = spark.createDataFrame(
        [(n, "https://www.example.com/p", page(n, article)) for n in range(5)]
        + [(8, None, "<p>No host &lt;here"), (9, "https://a.example.com", None), (10, "https://a.example.com", "")],
        "page_id long, url string, html string").repartition(2)
    got = dict(page_text.extract_text(pages).select("page_id", "text").collect())
    assert got == {n: " ".join(f"Title {n} Body {'more ' * n}bold & plain Same closing words".split()) for n in range(5)
                   } | {8: "No host <here", 9: "", 10: ""}


def test_copies_of_an_article_keep_their_text(spark):
    """An invented article under four addresses, once with and once without a mark."""
    pages = spark.createDataFrame(
        [(n, f"https://{tag}.example.com/{n}", f"<p id=n{n}><nav>{n}</nav><{tag}><div id=post-1><p>Same body</div></{tag}>")
         for tag in ("article", "div") for n in range(4)], "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_text(pages).collect()} == {"Same body"}


@pytest.mark.parametrize("html, text", [
    ("<div class='page with-sidebar'><article><div class=post-header><h1>T</h1></div><p>A<div class=ad>B</div>C</article></div>", "T A C"),
    ("<main><h1>T</h1><aside>x</aside><p>A<p class=notice>x<p>B<section id=comments><article class=comment>x</article></section></main>", "T A B"),
    ("<header>x</header><article><header><h1>T</h1></header>A<br>B<i>C</i><!-- x --><style>x</style></article><footer>x", "T A BC"),
    ("<article>A<section id='related-work'><h2 id='search'>B</h2>C</section><section class=related>x</section></article>", "A B C"),
    ("<form id=page><div>x</div><article>A<form>x</form></article></form>", "A"),
    ("<article><div>See <a href=/>a long list of links</a></div></article>", "See a long list of links"),
    ("<article>A <textarea>x</textarea><p title='a > b'>B &eacute;&nbsp;C<p>D", "A B é C D"),
])
def test_boilerplate_inside_and_around_articles(html, text):
    assert page_text.main_text(html, None) == text


def test_trees_are_matched_in_order():
    leaf = lambda label: [label, "", [], []]
    a = ["body", "", [], [leaf("nav"), leaf("div"), leaf("footer")]]
    b = ["body", "", [], [leaf("div"), leaf("aside"), leaf("footer")]]
    assert page_text.match_regions(a, b) == (3, [(1, 0), (2, 2)])


# --- personal data -----------------------------------------------------------------

def test_entities_are_placed_by_characters(spark):
    """All names and numbers are made up."""
    text = "é\U0001f600 a.b@mail.example.com_x@y.org 10.0.0.255 300.1.1.1; 4111 1111 1111 1111 +1 (555) 010-9999 +12"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1 " * 9000)], "doc_id long, text string")
    found = {r[0]: [(e["kind"], e["start"], e["end"]) for e in r[1]]
             for r in personal_data.find_personal_data(docs).select("doc_id", "entities").collect()}
    spot = lambda kind, value: (kind, text.index(value), text.index(value) + len(value))
    assert found == {1: [spot("email", "a.b@mail.example.com"), spot("email", "_x@y.org"), spot("ip", "10.0.0.255"),
                         spot("card", "4111 1111 1111 1111"), spot("phone", "+1 (555) 010-9999")], 2: [], 3: [], 4: []}


def test_contexts_of_known_entities_reveal_others(spark):
    """Made-up members: most are named by an address, some by a number of their own."""
    rows = [(i, f"contact member{i}@example.com now") for i in range(20)] + [(50, "contact ID-4471-XY now"),
                                                                            (51, "about ID-9982-XY now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("doc_id >= 50").select("doc_id", "entities.kind").collect()
    assert in_order(tuple(r) for r in found) == [(50, ["id"]), (51, [])]


# --- licenses -----------------------------------------------------------------------

def test_notices_are_found_where_they_stand(spark):
    header = licenses.NOTICES["Apache-2.0-header"].replace("in writing", "")
    text = f"Intro. {header} Then: released under\nthe  MIT license."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "the license of the work")], "doc_id long, text string")
    got = licenses.find_licenses(docs).collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "Apache-2.0-header"), (1, "MIT")]
    assert text[got[1]["start"]:got[1]["end"]] == "released under\nthe  MIT license"


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
       "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
       "later version.")


@pytest.mark.parametrize("text, name", [
    (GNU.format("General", 2), "GPL-2.0-header"), (GNU.format("General", 3), "GPL-3.0-header"),
    (GNU.format("Lesser General", "2.1"), "LGPL-2.1-header"), (GNU.format("Affero General", 3), "AGPL-3.0-header"),
    (GNU.format("General", 2).replace("either ", "").split(", or (")[0], "GPL-2.0-only-header"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("Licensed under CC BY 3.0", "CC-BY-3.0"), ("a Creative Commons Attribution-ShareAlike 4.0 license", "CC-BY-SA-4.0-title"),
    ("Released under CC0", "CC0-1.0"), (licenses.NOTICES["ISC"][0].replace("and/or", "and"), "ISC"),
    *[(licenses.NOTICES[n][0].replace("Redistributions", "* Redistributions").replace("the copyright holder", "Example Inc."), n)
      for n in ("BSD", "BSD-2-Clause", "BSD-3-Clause")],
    (licenses.NOTICES["BSD-4-Clause"].replace("the copyright holder", "Example Inc."), "BSD-4-Clause"),
    ("Licensed under the MIT License", "MIT"), ("distributed under the Apache License, Version 2.0", "Apache-2.0"),
    ("Apache License 2.0", "Apache-2.0"), ("Licensed under GPLv3", "GPL-3.0"), ("# SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"), ("available under the 3-clause BSD license", "BSD-3-Clause"),
])
def test_licenses_and_versions_are_told_apart(text, name):
    found = licenses.Scanner(licenses.NOTICES, 0.9).scan(f"Some words before. {text} And some after.")
    assert [f[0] for f in found] == [name]


@pytest.mark.parametrize("text", [
    "The MIT license is shorter than the GPL.", "We studied licenses at MIT.", "Apache released a new server under pressure",
    "a license to drive, version 2.0", "GPL, version unknown", "SPDX-License-Identifier", "licensed under",
])
def test_mentions_are_no_notices(text):
    assert licenses.Scanner(licenses.NOTICES, 0.9).scan(text) == []


def best_coverage(notice, text):
    """The largest share of the notice's words found in order in a stretch of text as long as the notice."""
    most = 0
    for first in range(max(1, len(text) - len(notice) + 1)):
        common = [0] * (len(notice) + 1)
        for word in text[first:first + len(notice)]:
            before = common[:]
            for j, other in enumerate(notice):
                common[j + 1] = before[j] + 1 if word == other else max(before[j + 1], common[j])
        most = max(most, common[-1])
    return most / len(notice)


def test_scan_equals_trying_every_stretch():
    """Made-up notices with words replaced."""
    rng = random.Random(12)
    notices = {"a": "you may copy this work for any purpose if this notice stays in all copies of it",
               "b": "nobody may sell or lend that work without a written permit from its owner"}
    scanner = licenses.Scanner(notices, 0.8)
    for _ in range(300):
        words = notices[rng.choice("ab")].split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
        text = ["before"] * rng.randrange(20) + words + ["after"] * rng.randrange(20)
        expected = {n for n, notice in notices.items() if best_coverage(notice.split(), text) >= 0.8}
        assert {hit[0] for hit in scanner.scan(" ".join(text))} == expected


def test_alignment_keeps_the_order():
    a, b = "a x b c y d".split(), "c a b x d".split()
    pairs = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(pairs) == 3


# --- shards -------------------------------------------------------------------------

def test_shards_fit_and_cover(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(1000, "same row " * 3)] * 200 + [(2000, "y" * 900), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shards.assign_shards(docs, max_bytes=400).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((sizes["sum"] <= 400) | (sizes["count"] == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # only prefixes over the limit were cut
    parents = {n[:-1] for n in names if n}
    assert all(got[got.shard.str.startswith(p)].n_bytes.sum() > 400 for p in parents)


# --- empty tables and odd rows ----------------------------------------------------------

def every_operator(docs, benchmark):
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return {
        "lines": line_dedup.drop_repeated_lines(docs),
        "repeats": repeats.remove_repeats(docs),
        "near": near_dedup.find_near_duplicates(docs),
        "quality": line_quality.keep_content(docs, None),
        "scores": line_quality.score_documents(docs, None),
        "questions": decontamination.find_questions(docs, benchmark),
        "clean": decontamination.drop_contaminated(docs, benchmark),
        "tokens": byte_bpe.encode_documents(docs, ranks),
        "personal": personal_data.find_personal_data(docs),
        "licenses": licenses.find_licenses(docs),
        "shards": shards.assign_shards(docs),
    }


def test_empty_tables_give_no_rows(spark, no_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {name: df.count() for name, df in every_operator(no_docs, empty).items() if df.count()} == {}
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(pages).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_quality.fit_line_model(no_docs, labels) is None


def test_odd_rows_pass_every_operator(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, QUESTION), (None, None)], "item_id long, text string")
    counts = {name: df.count() for name, df in every_operator(odd_docs, benchmark).items()}
    assert counts == dict.fromkeys(counts, len(ODD_TEXTS)) | {"questions": 0, "licenses": 0, "quality": counts["quality"]}
