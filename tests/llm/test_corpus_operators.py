"""Corpus operators against brute force, exact round trips and made-up rows with nulls, repeats and empty texts."""

from __future__ import annotations

import hashlib
import os
import random
from functools import reduce

import pytest

from reelframe.llm import bpe, chat, decontamination, html, language_id, licenses, personal_data, quality, sharding, simhash

ODD = [(1, None, None, None), (2, "", "en", None), (3, " \n\t", None, "a"), (4, "word " * 30_000, "en", "a"), (5, "same", "en", "a"), (6, "same", "en", "a")]
COLUMNS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with a column for every name that an operator could want for itself."""
    docs = spark.createDataFrame(ODD, COLUMNS)
    extra = ["ids", "decoded", "fp", "node", "cell", "score", "kind", "start", "end", "value", "shard", "kept", "n", "a", "b"]
    return reduce(lambda d, c: d.selectExpr("*", f"'x' AS `{c}`"), extra, docs)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  a test,\n\n  naïve 漢字 🎬 12½!", "end<|endoftext|>  start ", None, "", "a b  c\r\n", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(bpe.decode(bpe.encode(docs, path), path))
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        assert got[i].ids == tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i].decoded == (t or "")


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    rng, prints = random.Random(5), [0, 3, (1 << 64) - 1]
    for _ in range(150):
        prints.append(rng.choice(prints) ^ reduce(lambda x, _: x ^ (1 << rng.randrange(64)), range(rng.randrange(5)), 0))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, n: docs)
    got = by_id(simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, fp bigint")))
    group = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].component_id for i in range(len(prints))] == group


def test_odd_documents_have_a_defined_result(spark, odd):
    near = by_id(simhash.near_duplicates(odd))
    assert near[1].component_id == near[2].component_id == near[3].component_id == 1 and near[6].component_id == 5
    verdicts = by_id(quality.quality_verdicts(odd))
    assert verdicts[1].n_words == 0 and verdicts[4].n_repeat_words == 30_000 and not any(r.kept for r in verdicts.values())
    languages = by_id(language_id.identify(odd, odd))
    assert [languages[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "en", "en"]
    assert all(r.licenses == [] for r in licenses.scan_licenses(odd).collect())
    assert personal_data.find_personal_data(odd).count() == 0 and personal_data.redact(odd).columns == odd.columns
    assert len(by_id(sharding.sharded(odd, 3))) == 6


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for df in (simhash.near_duplicates(docs), quality.quality_verdicts(docs), language_id.identify(docs, docs), licenses.scan_licenses(docs),
               personal_data.redact(docs), sharding.sharded(docs), decontamination.contamination(docs, items)):
        assert df.count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # A run of digits with single spaces is one number, so the made-up numbers stand between commas; 4111111111111111 is a well-known test number with a valid check digit.
    text = "é a.b@mail.example.org, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, "clean 2020-01-02, 3.5 and 17")], "doc_id bigint, text string")
    found = {(r.kind, text[r.start:r.end]) for r in personal_data.strict_spans(docs).collect()}
    assert found == {("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}
    assert by_id(personal_data.redact(docs)) == {
        1: (1, "é <email>, 10.0.0.256, <ip>, <card>, 4111111111111112, <phone>."), 2: (2, "clean 2020-01-02, 3.5 and 17")}


def test_redaction_leaves_the_texts_where_they_are_if_spans_are_few(spark):
    docs = spark.createDataFrame([(1, "to a.b@example.org"), (2, "clean")], "doc_id bigint, text string")
    plan = personal_data.redact(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("among_others", [False, True])
def test_personal_data_in_other_forms_is_redacted(spark, sf001, among_others):
    # Made-up phones and addresses, in reserved ranges; only the first text has the strict forms.
    texts = {"ring +1 (555) 010-1234 or a.b@example.org": "ring <phone> or <email>", "ring (555) 010-9999, please": "ring <phone>, please",
             "or 555-010-9999.": "or <phone>.", "or 1 555 010 9999": "or <phone>", "from 020 7946 0958": "from <phone>", "write to jane[at]example.org.": "write to <email>.",
             "or jane (at) example.org": "or <email>"}
    plain = ["on 2021-03-04 at noon", "1990-1995", "10.0.0.256", "card 4111111111111112", "see you[at]noon", "version 1.22.333"]
    docs = spark.createDataFrame([(i - 100, t) for i, t in enumerate([*texts, *plain])], "doc_id bigint, text string")
    if among_others:
        docs = docs.union(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text"))
    assert [r.text for r in personal_data.redact(docs).where("doc_id < 0").orderBy("doc_id").collect()] == [*texts.values(), *plain]


def test_benchmark_items_are_found_in_long_texts_only_where_they_are(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)] + ["the", "of"] * 300
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(50)]
    filler = lambda: " ".join(rng.choices(words, k=700))
    docs = [(i, f"{filler()}\n{items[i][1]} {filler()}") for i in range(50)] + [(i, filler()) for i in range(50, 90)]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                        spark.createDataFrame([*items, (99, None)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in range(50)}


def test_items_searched_in_parts_are_found_alike(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 30)))) for i in range(60)] + [(7, "a b c d e f"), (None, "x y z x y")]
    docs = [(i, f"{items[i][1]} and {items[(7 * i) % 60][1]} then") for i in range(60)]
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    one, many = ([sorted(map(repr, decontamination.contamination(*tables, **o).collect()))] for o in ({}, {"words_per_index": 200}))
    assert one == many and len(one[0]) >= 60


def test_limits_change_little_with_one_more_document(spark):
    rng = random.Random(6)
    text = lambda symbols: " ".join(rng.choice(["river", "stone", "cloud", "tree"]) + str(rng.randrange(900)) for _ in range(80)) + "".join(f" #{k}" for k in range(symbols))
    rows = [(i, text(i % 4), "en", "plain") for i in range(600)] + [(1000 + i, text(60 + i % 30), "en", "tables") for i in range(201)]
    verdict = lambda n: by_id(quality.quality_verdicts(spark.createDataFrame(rows[:600 + n], COLUMNS)).select("doc_id", "kept"))
    before, after = verdict(199), verdict(201)
    assert all(before[i] == after[i] for i in before) and any(not r.kept for r in verdict(3).values()) and all(r.kept for r in after.values())


def test_chat_reads_back_any_role(spark):
    # Made-up roles that look like the template's marks.
    roles = ["end", "&end", "assistant", None, "a|>b", "&amp;end", ""]
    df = spark.createDataFrame([(1, n, r, f"t{n}") for n, r in enumerate(roles)], "conv_id bigint, turn int, role string, text string")
    want = hashlib.sha256("".join(f"{r or ''}\nt{n}\n" for n, r in enumerate(roles)).encode()).hexdigest()
    digest = chat.conversation_digests(df).first()
    assert (digest.n_turns, digest.turns_sha256) == (len(roles), want)


def test_chat_examples_train_on_each_reply_once(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "hi <|end|> &lt;| &amp;"), (1, 1, "assistant", "<|assistant|>"), (1, 2, "user", None), (1, 3, "assistant", "b&"), (1, 4, "user", "bye")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    texts = chat.example_texts(chat.format_examples(df)).orderBy("example").collect()
    assert [r.text[r.loss_start:r.loss_end] for r in texts] == ["&lt;|assistant|>", "b&amp;"]
    assert texts[1].text.startswith(texts[0].text)
    digest = chat.conversation_digests(df).first()
    assert (digest.n_turns, digest.loss_chars) == (5, len("<|assistant|>b&"))


def test_chat_examples_hold_the_conversation_up_to_their_reply(spark):
    # Made-up turns; the second conversation has no reply.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "user", "f")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    first = "<|user|>a<|end|><|assistant|>b<|end|>"
    second = first + "<|user|>c<|end|><|assistant|>d<|end|>"
    texts = {(r.conv_id, r.example): (r.text, r.whole) for r in chat.format_examples(df).collect()}
    assert texts == {(1, 0): (first, False), (1, 1): (second, False), (1, 2): (second + "<|user|>e<|end|>", True), (2, 0): ("<|user|>f<|end|>", True)}
    chars = {r.conv_id: r.formatted_chars for r in chat.conversation_digests(df).collect()}
    assert chars == {c: sum(len(t) for (i, _), (t, _) in texts.items() if i == c) for c in (1, 2)}


def test_licence_texts_and_notices(spark):
    mit = ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files.\n"
           "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.")
    docs = spark.createDataFrame([(1, mit), (2, "x\nLicensed under CC BY-NC 4.0.\ny"), (3, "a driving license")], "doc_id bigint, text string")
    got = by_id(licenses.scan_licenses(docs))
    assert (got[1].licenses, got[2].licenses, got[3].licenses) == (["MIT"], ["CC-BY-NC-4.0"], [])
    assert got[1].sentences[-2:] == ["mit-grant", "mit-notice"]


GPL_HEADER = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""


def test_standard_licence_headers(spark):
    gpl2, gpl3 = GPL_HEADER.format(";", ";", 2), GPL_HEADER.format(":", ",", 3)
    lgpl = gpl2.replace("General", "Lesser General").replace("version 2", "version 2.1")
    commented = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    cases = [(gpl2, ["GPL-2.0"]), (gpl3, ["GPL-3.0"]), (lgpl, ["LGPL"]), *((commented(t, m), [k]) for m in ("#", "//", " *", "--", ";;")
                                                                         for t, k in ((gpl2, "GPL-2.0"), (gpl3, "GPL-3.0"))),
             ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file.", ["MIT"]),
             ("This project is licensed under the [MIT\nLicense](LICENSE).", ["MIT"]), ("A library.\nLicense: MIT\n", ["MIT"]),
             ("# This file is licensed under the Apache License,\n# Version 2.0 (the \"License\");\n# you may not use it otherwise.", ["Apache-2.0"]),
             ("Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.", ["Apache-2.0", "MIT"]),
             ("// SPDX-License-Identifier: MIT\n// Copyright ISC", ["MIT"]), ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0"]),
             ("# SPDX-License-Identifier: (Apache-2.0 OR MIT)\nx = 1", ["Apache-2.0", "MIT"]), ("# SPDX-License-Identifier: Zlib", ["SPDX"]),
             ("# SPDX-License-Identifier: MIT-0", ["SPDX"]), ("He was given a license to work with the MIT Press.", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string")
    got = by_id(licenses.scan_licenses(docs))
    assert [(t, got[i].licenses) for i, (t, _) in enumerate(cases)] == cases


def test_main_text_leaves_the_frame_of_the_page():
    page = ("<body><nav><a>Home</a></nav><div class='sidebar'>Links, links.</div><article><h1>A &amp; B</h1><p>First,\n  line.<br>More."
            "<p>Second.</article><div id=comments><p>I disagree, strongly.</p></div><footer>c</footer>")
    assert html.main_text(page) == "A & B\nFirst, line. More.\nSecond."
    assert html.main_text(None) == html.main_text("") == ""


STORY = "<p>First, a long line of the story, which goes on.</p><p>Second, another line of it, which ends here.</p>"
STORY_TEXT = "First, a long line of the story, which goes on.\nSecond, another line of it, which ends here."


@pytest.mark.parametrize("page", [
    f"<body><div class='content-sidebar-wrap'><main>{STORY}</main><div class=sidebar><p>Links, links.</div></div>",
    f"<body><form><div>{STORY}</div><div class=sidebar><p>Links, links.</p></div></form>",
    f"<body><form><article>{STORY}</article><div class=related><article><p>Other, short.</article></div></form>",
    f"<body><article>{STORY}</article><div id=comments>{'<article><p>I disagree, strongly.</p></article>' * 9}</div>",
    f"<body><div>{STORY}</div><div id=comments>{'<p>I disagree, strongly.</p>' * 9}</div>"])
def test_main_text_in_a_doubtful_wrapper(page):
    assert html.main_text(page) == STORY_TEXT


@pytest.mark.parametrize("page", [
    f"<body><div>Home</div><div>News</div><div>{STORY}</div><div>Copyright 2020</div>",
    f"<body><div><p>Home</p></div><div>{STORY}</div><div><p>Copyright 2020</p></div>",
    f"<body><div id=page><div><p>Home</p><p>News</p></div><div>{STORY}</div><div><ul><li>Terms<li>Imprint</ul></div></div>",
    f"<body><div><div>Home, News</div>{STORY}<ul><li>Terms<li>Imprint</ul></div>"])
def test_main_text_without_unmarked_menus(page):
    assert html.main_text(page) == STORY_TEXT


def test_main_text_keeps_short_parts_of_the_story():
    page = f"<body><div>Home</div><div><h2>Head</h2>{STORY}<p>Yes.</p><blockquote>No</blockquote></div><div>Copyright 2020</div>"
    assert html.main_text(page) == f"Head\n{STORY_TEXT}\nYes.\nNo"


def test_main_text_outside_of_short_articles():
    page = f"<body><div>{STORY}</div><section><article class=card><p>Read on</p></article><article class=card><p>And more</p></article></section>"
    assert html.main_text(page).startswith(STORY_TEXT)


@pytest.mark.parametrize("icon", ["<svg-icon></svg-icon>", "<svg class='a' />", "<svg/>", "<svg><title>x</title></svg>"])
def test_main_text_goes_on_after_icons(icon):
    assert html.main_text(f"<body><article>{icon}{STORY}</article>") == STORY_TEXT


def test_rebalancing_moves_few_slots():
    sizes = {i: 100 + i % 7 for i in range(400)}
    old = sharding.assign(sizes, 8)
    new = sharding.rebalance(sizes, old, 9)
    totals = [sum(sizes[s] for s in sizes if new[s] == k) for k in range(9)]
    assert max(totals) - min(totals) <= 106 and sum(old[s] != new[s] for s in sizes) < 60


def test_a_stored_slot_map_grows_and_shrinks(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', cast(id % 50 AS int)) AS text")
    first = sharding.sharded(docs, 8)
    grown = sharding.sharded(docs, 9, earlier=first)
    shrunk = sharding.sharded(docs, 6, earlier=grown)
    steps = [by_id(x) for x in (first, grown, shrunk)]
    total = sum(r.size for r in steps[0].values())
    moved = [sum(r.size for i, r in a.items() if r.shard != b[i].shard) / total for a, b in zip(steps, steps[1:], strict=False)]
    assert moved[0] < 0.13 and moved[1] < 0.4
    for rows, shards in zip(steps, (8, 9, 6), strict=True):
        sizes = [sum(r.size for r in rows.values() if r.shard == k) for k in range(shards)]
        assert max(sizes) - min(sizes) < 150 and len({(r.shard, r.slot) for r in rows.values()}) == 4000
    assert [rows[0].map_version for rows in steps] == [1, 2, 3]


def test_language_of_held_out_documents(spark, sf001):
    rows = language_id.document_languages(spark, sf001).where("held_out").select("doc_id", "lang_pred")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in rows.join(truth, "doc_id").collect()]
    assert sum(right) > 0.97 * len(right)


def test_language_search_leaves_other_columns_as_they_are(spark):
    rows = [(1, "ein Satz mit Wörtern", "de", 1152921504606846977, [1.5]), (2, None, None, None, None), (3, "a line of words", "en", None, [])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, big bigint, list array<double>")
    assert sorted(tuple(r) for r in language_id.identify(docs, docs).select(docs.columns).collect()) == rows


def test_spans_beside_strict_ones_match_all_pairs(spark):
    rng = random.Random(4)
    def some(count):
        return [(rng.randint(0, 3), a, a + rng.randint(1, 9)) for a in (rng.randint(0, 120) for _ in range(count))]
    loose, strict = sorted(set(some(150))), some(25)
    got = personal_data.beside_strict(*(spark.createDataFrame(x, "doc_id bigint, start int, end int") for x in (loose, strict)))
    assert sorted(tuple(r) for r in got.collect()) == [
        (d, a, b, any(d == e and a < y and x < b for e, x, y in strict)) for d, a, b in loose]


def test_more_licences_and_denials(spark):
    cases = [("Licensed under the ISC license.", ["ISC"]), ("Licensed under the BSD 3-Clause License", ["BSD-3-Clause"]),
             ("It is licensed under the GNU General Public License.", ["GPL"]), ("Licensed under the GNU General Public License,\nversion 2.", ["GPL-2.0"]),
             ("This text is licensed under the Creative Commons Attribution-NonCommercial 4.0 license.", ["CC-BY-NC-4.0"]),
             ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it.", ["Zlib"]),
             ("// Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
             ("This program is made available under the terms of the Eclipse Public License v. 2.0", ["EPL"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
             ("To the extent possible under law, the author has waived all copyright and related or\nneighboring rights to this work.", ["CC0-1.0"]),
             ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
             ("This file is not licensed under the GPL version 2.", []), ("It is no longer released under the MIT license.", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string")
    got = by_id(licenses.scan_licenses(docs))
    assert [(t, got[i].licenses) for i, (t, _) in enumerate(cases)] == cases
