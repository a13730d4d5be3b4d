"""Training-data operators on small tables built here, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import (decontamination, html_text, jaccard, language_model, licenses, packing, pseudonyms, quality,
                          secrets, warc)
from shoplake.llm.common import shingle_set
from shoplake.session import work_dir

DOCS = "doc_id bigint, text string, kept string, n_words string, row string"  # the last three clash with working columns


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    stems = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(rng.choice(["the", "of", "and", "in"]) if i % 3 == 0 else w for i, w in enumerate(stems)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = [prose(120, i) for i in range(30)]
    near = [b.replace(" the ", f" w{i} ", 1) for i, b in enumerate(base[:12])]
    return [*enumerate(base + near), (100, base[3]), (100, base[3]), (101, None), (102, ""), (103, " \n\t "),
            (None, prose(80, 99)), (104, "one two"), (105, "one two"), (106, "é" * 9000 + " " + prose(6000, 7)), (7, prose(90, 70))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_every_operator_takes_an_empty_table(spark, empty):
    benchmark = spark.createDataFrame([(1, prose(20, 5))], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (quality.judge_quality(empty), quality.keep_good(empty), jaccard.duplicate_groups(empty),
                   jaccard.keep_one_of_each(empty), language_model.score_documents(empty), licenses.scan_licences(empty),
                   pseudonyms.protect(empty), secrets.scan_secrets(empty), decontamination.find_leaks(empty, benchmark),
                   packing.pack(empty, packing.tokenizer_file()), html_text.extract_text(pages)):
        assert result.count() == 0
    archive = f"{work_dir(spark, 'empty')}/archive"
    warc.write_warc(pages, archive)
    assert warc.read_warc(spark, archive).count() == 0


def test_quality_statistics_and_verdicts(spark, docs, texts):
    shouted = [(200 + i, "BUY!! " + prose(80, i).upper().replace(" ", " ## ")) for i in range(10)]
    judged = quality.judge_quality(docs.union(spark.createDataFrame([(i, t, "", "", "") for i, t in shouted], DOCS))).collect()
    assert len(judged) == len(texts) + 10
    by_id = {r.doc_id: r for r in judged}
    assert all(by_id[i].kept for i in range(30)) and not any(by_id[i].kept for i, _ in shouted)
    assert by_id[101].n_words == 0 and by_id[101].base_failed
    words = b"a b c d a b c x".split()
    assert quality.repeated_words(words) == 6
    assert quality.text_statistics("é b\n\n é b\né b\n#".encode())[:4] == (7, 7, 1, 1)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in judged if (r.doc_id or 0) < 200)


def test_jaccard_groups_equal_brute_force(docs, texts):
    sets = [frozenset(shingle_set((t or "").encode()).tolist()) for _, t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    low = defaultdict(list)
    for (i, _), g in zip(texts, group):
        low[g] += [] if i is None else [i]
    expected = Counter((i, len(s), min(low[g], default=None)) for (i, _), s, g in zip(texts, sets, group))
    found = jaccard.duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_prefix_tree_links_equal_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sets = [np.sort(rng.choice(14, rng.integers(1, 12), replace=False)) for _ in range(rng.integers(1, 12))]
        group = list(range(len(sets)))
        for _ in sets:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
                        group[i] = group[j] = min(group[i], group[j])
        found = jaccard.link_sets(sets)
        assert [found.index(f) for f in found] == [group.index(g) for g in group]


def test_jaccard_blocks_of_a_large_group_meet(docs, monkeypatch):
    whole = Counter(jaccard.duplicate_groups(docs).drop("root").collect())
    monkeypatch.setattr(jaccard, "BLOCK", 1)
    assert Counter(jaccard.duplicate_groups(docs).drop("root").collect()) == whole


def test_packing_holds_every_token_once(spark, docs, texts):
    marked = (108, f"{prose(30, 8)}<|endoftext|>{prose(30, 9)} <|endoftext|>\n")
    docs, texts = docs.union(spark.createDataFrame([(*marked, "", "", "")], DOCS)), [*texts, marked]
    json = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.tokenizer_file()).collect()
    wanted = Counter()
    for i, t in texts:
        ids = np.array([*json.encode(t or "", add_special_tokens=False).ids, packing.END], "<u4")
        wanted[i] += len(ids)
        own = sorted((p for p in pieces if p.doc_id == i and p.doc_tokens == len(ids)), key=lambda p: p.start)
        if sum(t == x for _, x in texts) == 1 and sum(i == x for x, _ in texts) == 1:
            assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
            assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in own)
    held, sequences = Counter(), defaultdict(list)
    for p in pieces:
        held[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert held == wanted
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size <= packing.LENGTH and (size & (size - 1) == 0 or size > 0.95 * packing.LENGTH)


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    rng = random.Random(5)
    for _ in range(50):
        sizes, free, expected = [rng.randint(1, 100) for _ in range(rng.randint(1, 40))], [], []
        for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            place = next((k for k, f in enumerate(free) if f >= sizes[item]), len(free))
            if place == len(free):
                free.append(100)
                expected.append([])
            free[place] -= sizes[item]
            expected[place].append(item)
        assert packing.first_fit_decreasing(sizes, 100) == expected


def test_language_model_counts_and_beats_single_words_on_held_out(spark):
    other = str.maketrans("aeioubcdfg", "uoiexvwkjz")
    rows = [(i, prose(200, i % 40) if i % 2 else prose(200, i % 40).translate(other)) for i in range(400)] + [(None, None)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    counts = Counter()
    for i, t in rows:
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update(language_model.tokens(t.encode()))
    by_id, total = {r.doc_id: r for r in scored}, sum(counts.values())
    for i, t in rows[:50]:
        words = language_model.tokens(t.encode())
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (by_id[i].n_tokens, by_id[i].n_known, by_id[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert by_id[i].base_score == pytest.approx(base)
    held = [r for r in scored if r.held_out and r.doc_id is not None]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert by_id[None].n_tokens == 1


def test_scaled_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = language_model.StateModel.fitted(rng.uniform(0, 5, (1 + language_model.STATES + 5120, language_model.STATES)))
    texts = [np.array([5, 9]), np.array([3]), np.array([7, 7, 4096])]
    for text, found in zip(texts, model.log_likelihoods(texts)):
        state = model.start.astype(float) * model.emits[text[0]]
        for word in text[1:]:
            state = (state @ model.moves) * model.emits[word]
        assert found == pytest.approx(np.log10(state.sum()), rel=1e-4)


def test_licences_are_named_and_prose_is_not(spark, docs):
    lines = {300: ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
             301: ("MIT", "Released under the MIT License."), 302: ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
             303: ("unknown", "Licensed under the Quux Community Licence of the village fair."), 304: ("", "He lost his licence.")}
    extra = spark.createDataFrame([(i, f"{prose(60, i)}\n{t}\n{prose(60, -i)}", "", "", "") for i, (_, t) in lines.items()], DOCS)
    found = {r.doc_id: r.families for r in licenses.scan_licences(docs.union(extra)).collect()}
    assert {i: found[i] for i in (300, 301, 302, 303)} == {i: lines[i][0] for i in (300, 301, 302, 303)}
    assert found[304] in ("", "unknown") and not any(f for i, f in found.items() if (i or 0) < 300)


def test_most_frequent_words_are_those_of_a_full_sort(spark):
    counts = spark.range(5000).selectExpr("xxhash64(id) AS word", "1 + 20000 DIV (1 + id * id) + id % 3 AS n", "0L AS ending")
    for size in (1, 7, 150, 2500, 4999, 5000, 9000):
        assert language_model.most_frequent(counts, size) == counts.orderBy(counts.n.desc(), "word").limit(size).collect()
    assert language_model.most_frequent(counts.where("n < 0"), 10) == []


def test_titles_and_identifiers_of_licences_are_named_and_loose_words_are_not():
    model = licenses.LicenceModel([prose(20, i) for i in range(200)])
    notices = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "License: MIT": "MIT",
        "MIT License\n\nCopyright (c) 2020 Ann": "MIT", "The code is licensed under GPLv3.": "GPL-3.0",
        "The text is available under CC-BY-SA 3.0.": "CC-BY-SA", "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0",
        "   Apache License\n  Version 2.0, January 2004": "Apache-2.0", "License: BSD-3-Clause": "BSD"}
    assert {text: {f for _, _, f, _ in licenses.find_notices(text, model)} for text in notices} == {
        text: {family} for text, family in notices.items()}
    for text in ("The MIT professor lost his driving license.", "She studied at MIT. A license to drive is needed.",
                 "They licensed the song for a film.", "The Apache helicopter is made under license in Japan.",
                 "Copyright law protects authors in version 2 of the act.", "The general public has no license to enter."):
        assert licenses.find_notices(text, model) == [], text


def test_licence_notices_that_run_over_several_lines_are_named():
    model = licenses.LicenceModel([prose(20, i) for i in range(200)])
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = {"GPL-3.0": gnu.format("General Public License", 3), "GPL-2.0": gnu.format("General Public License", 2),
               "LGPL": gnu.format("Lesser General Public License", 2.1), "AGPL-3.0": gnu.format("Affero General Public License", 3),
               "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                          "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."}
    for family, notice in notices.items():
        for width in (60, 70, 75, 80):
            text = f"{prose(60, 1)}\n\n{textwrap.fill(notice, width)}\n\n{prose(60, 2)}"
            assert {f for _, _, f, _ in licenses.find_notices(text, model)} - {"unknown"} == {family}, (family, width)
    both = "Released under the MIT License\nLicensed under the Apache License, Version 2.0\n"
    assert [f for _, _, f, _ in licenses.find_notices(both, model)] == ["MIT", "Apache-2.0"]


def test_pseudonyms_keep_format_and_links():
    key = b"k" * 32
    # Invented personal data: the numbers only have right check digits.
    card, other = (pseudonyms.replace_personal_data(t, key)[0] for t in ("pay 4111 1111 1111 1111", "4111111111111111"))
    assert card != "pay 4111 1111 1111 1111" and card[4:].replace(" ", "") == other and pseudonyms.luhn(other) == 0
    iban = pseudonyms.replace_personal_data("DE89370400440532013000", key)[0]
    assert iban[:2] == "DE" and iban != "DE89370400440532013000" and pseudonyms.iban_rest(iban) == 1
    for clean in ("version 2.0.1", "4111 1111 1111 1112", "2023-02-30", "999.1.2.3", "call 12 or 13"):
        assert pseudonyms.replace_personal_data(clean, key) == (clean, dict.fromkeys(pseudonyms.KINDS, 0))
    for size in (1, 2, 7, 1000):
        values = [pseudonyms.pseudonym(v, size, key, "x") for v in range(size)]
        assert sorted(values) == list(range(size)) and (size == 1 or all(v != i for i, v in enumerate(values)))


def test_personal_data_next_to_other_numbers_is_replaced_alike():
    def safe(text: str) -> str:
        return pseudonyms.replace_personal_data(text, b"k" * 32)[0]

    # Invented personal data: the numbers only have right check digits.
    card, iban, phone = "4111 1111 1111 1111", "BE68 5390 0754 7034", "+1 555 123 4567"
    for value, before, after in ((card, "", " 12/27"), (card, "", " 123"), (card, "12 ", ""), (card, "1234 ", " 99"),
                                 (iban, "", " EUR"), (iban, "AB12 ", " EUR 100"), (phone, "", " 10 am"), (phone, "7 ", " 12 34")):
        assert safe(value) != value and safe(before + value + after) == before + safe(value) + after
    assert safe("555-123-4567 1234") == safe("555-123-4567") + " 1234"


def test_phone_numbers_keep_their_link_in_every_spelling():
    # Invented numbers.
    for spellings in (("+15551234567", "+1 555 123 4567", "+1 (555) 123-4567", "+1.555.123.4567"),
                      ("+442079460958", "+44 20 7946 0958", "+44 (0)20 7946 0958"), ("+35312345678", "+353 1 234 5678")):
        found = {re.sub(r"\(0\)|[^\d+]", "", pseudonyms.replace_personal_data(s, b"k" * 32)[0]) for s in spellings}
        assert len(found) == 1 and found != {spellings[0]}


def test_protect_keeps_rows_and_columns(docs):
    safe = pseudonyms.protect(docs, b"key")
    assert safe.columns == docs.columns and Counter(map(tuple, safe.collect())) == Counter(map(tuple, docs.collect()))


def test_leaks_verbatim_and_reworded_are_found_and_prose_is_not(spark, docs):
    items = [(i, prose(30, 500 + i)) for i in range(20)] + [(50, None), (51, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = items[4][1].split()
    reworded = " ".join(w if i % 5 else "changed" for i, w in enumerate(words))
    planted = spark.createDataFrame([(400, f"{prose(300, 1)} {items[3][1]} {prose(50, 2)}", "", "", ""),
                                     (401, f"{prose(90, 3)} {reworded} {prose(90, 4)}", "", "", "")], DOCS)
    found = decontamination.find_leaks(docs.union(planted), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(400, 3), (401, 4)}
    kept = decontamination.drop_leaks(docs.union(planted), benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_every_verbatim_leak_is_found_among_many_passages(spark):
    rng = random.Random(11)
    common = prose(300, 12).split()
    # Related pairs outweigh the passages that share no word with any other.
    pairs = [" ".join([*(f"p{i // 2}x{k}" for k in range(20)), *(f"q{i}x{k}" for k in range(10))]) for i in range(700)]
    alone = [" ".join(f"a{i}x{k}" for k in range(30)) for i in range(400)]
    items = [*enumerate(rng.sample(pairs + alone, 1100)), (0, prose(30, 13))]  # two passages share an id
    rows = [(n, " ".join([*rng.choices(common, k=70), t, *rng.choices(common, k=70)])) for n, (_, t) in enumerate(items)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(n, i) for n, (i, _) in enumerate(items)} <= {(r.doc_id, r.item_id) for r in found}


def test_warc_round_trip_with_records_inside_payloads(spark):
    inner = "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.0\r\n"
    rows = [(i, f"http://h/{i}", f"<p>{i}</p>" + inner * (i % 3) + "x" * (400 * (i % 5))) for i in range(60)]
    rows += [(100 + i, None, "s" * 1500) for i in range(5)] + [(90, "u", None), (91, "u", ""), (92, "u", "é" * 600)]
    archive = f"{work_dir(spark, 'warc')}/archive"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        warc.write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2), archive)
        found = list(map(tuple, warc.read_warc(spark, archive).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = 100 <= i < 104
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 104 if revisit else None))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_secrets_equal_a_full_scan(spark, docs):
    # Invented credentials.
    lines = ["Password = 'abcdef1'", "token: ab", "api-key=zzzzzzz apikey=\"q1w2e3r4\"", "AKIA" + "Z9" * 9, "AKIAshort",
             "x" + "0af3" * 7, "-----BEGIN RSA PRIVATE KEY-----", "secret=token:abcdef", "paſſword=abcdefgh", "ghp_" + "a1" * 20]
    extra = spark.createDataFrame([(500 + i, f"é {t} end", "", "", "") for i, t in enumerate(lines)], DOCS)
    found = {r.doc_id: r for r in secrets.scan_secrets(docs.union(extra)).collect()}
    for i, line in enumerate(lines):
        spans = sorted((m.start(), list(secrets.RULES).index(k), f"{k}:{m.start()}:{m.end()}")
                       for k, (p, g, n) in secrets.RULES.items()
                       for m in re.finditer(p, f"é {line} end", re.ASCII) if len(m[g]) >= n)
        assert found[500 + i].spans == ",".join(s for *_, s in spans)
        basic = ",".join(s for *_, s in spans if s.split(":")[0] in secrets.BASE_KINDS)
        assert found[500 + i].base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
    assert found[101].spans == "" and found[506].spans.startswith("private_key")
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_page_text_without_clutter(spark):
    story = [prose(40, i) for i in range(4)]
    page = (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header><a href=/>Home</a></header>"
            f"<nav>Menu</nav><div class='cookie-notice'>We use cookies</div><div id=main-7><h1>Head &amp; line</h1>"
            f"<div class=body><p>{story[0]}<p><b>{story[1]}</b><br>more<div class='ad'>Buy</div><ul><li>{story[2]}</li></ul>"
            f"</div></div><aside>Side</aside><section class=comments><p>{story[3] * 5}</p></section>"
            f"<form><input>Send</form><footer>Foot</footer></body></html>")
    rows = [(1, "http://a/1", page), (2, "http://a/2", page.replace("main-7", "main-8")), (3, "http://a/3", None), (4, None, "<p>plain")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    wanted = "\n\n".join(["Head & line", story[0], f"{story[1]} more", story[2]])
    assert found[1].text == found[2].text == wanted and found[1].n_chars == len(wanted)
    assert found[3].text == "" and found[4].text == "plain"
