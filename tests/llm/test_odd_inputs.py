"""Very long and unusual texts, pages and passages.  All personal data here is made up."""

from __future__ import annotations

import time

import pytest
from tokenizers import Tokenizer

from shoplake.llm import decontamination, html_text, packing, pseudonyms, warc
from shoplake.session import work_dir

KEY = b"k" * 16
PROSE = "<p>" + "Some prose of the article that is long enough to count. " * 5 + "</p>"


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" * 1_000_000, "!" * 200_000])
def test_long_runs_of_one_character_have_the_tokenizer_s_ids(text):
    path = packing.tokenizer_file()
    reference = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    assert packing.token_ids(path, text) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 1_000_000 + " 12345", "a." * 300_000 + " 12345", "é" * 500_000 + "@ 123 45",
                                  "a@" * 200_000 + "123", "a" * 1_000_000 + "@example.com", "word " * 200_000 + "+1 555 123 4567"])
def test_personal_data_search_takes_time_in_proportion(text):
    start = time.perf_counter()
    pseudonyms.replace_personal_data(text, KEY)
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("value, kind", [("2023-01-05T10:00:00Z", "date"), ("25/12/1980", "date"), ("5 March 1980", "date"),
                                         ("555 123 4567", "phone"), ("020 7946 0958", "phone"), ("jörg@example.com", "email")])
def test_common_spellings_are_found(value, kind):
    text, counts = pseudonyms.replace_personal_data(f"He wrote {value} there.", KEY)
    assert counts[kind] == 1 and value not in text
    assert [c for c in text if not c.isalnum()] == [c for c in f"He wrote {value} there." if not c.isalnum()]


def test_spellings_of_one_date_stay_linked():
    days = [pseudonyms.replace_personal_data(t, KEY)[0] for t in ("1980-12-25", "25/12/1980", "25.12.1980", "25 December 1980")]
    year, month, day = days[0].split("-")
    assert days[2] == f"{day}.{month}.{year}" and days[3] == f"{int(day)} {pseudonyms.MONTHS[int(month) - 1]} {year}"
    assert set(days[1].split("/")) == {year, month, day}


@pytest.mark.parametrize("text", ["Chapter 5 Marching 1980 men", "version 2023-01-05-rc1", "call 555 123 45678", "pages 12 34 56"])
def test_ordinary_numbers_stay(text):
    assert pseudonyms.replace_personal_data(text, KEY)[0] == text


def test_short_and_unnamed_benchmark_passages(spark):
    passage = "the quick brown fox jumps over the lazy dog near the old river bank while seven sleepy cats watch"
    benchmark = spark.createDataFrame([(1, "yes"), (2, "Paris, France"), (None, passage), (3, None), (4, "..")],
                                      "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "yes"), (2, "She said yes and went home."), (3, "Paris France."), (4, "In Paris, France, it rains."),
                                  (5, f"Before it. {passage} And after."), (6, None)], "doc_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(1, 1), (3, 2), (5, 0)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [2, 4, 6]


def test_pages_with_negative_numbers_come_back(spark):
    body = "<p>" + "same " * 400
    pages = spark.createDataFrame([(-5, "http://a/1", body), (-7, "http://a/2", body), (3, "http://a/3", "x")],
                                  "page_id bigint, url string, html string")
    archive = f"{work_dir(spark, 'negative')}/archive"
    warc.write_warc(pages, archive)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_warc(spark, archive).collect()) == [
        (-7, "revisit", -5), (-5, "response", None), (3, "response", None)]


def _text(html: str) -> str:
    page = html_text.Page(html)
    return page.text(page.best()) or ""


@pytest.mark.parametrize("start, end", [
    ('<div class="post"><div class="post-header"><h1>Title</h1></div>', "</div>"),
    ('<div class="x"><div class="entry-header"><h1>Title</h1></div>', "</div>"),
    ('<form action="/"><nav>Menu</nav><div><h1>Title</h1>', "</div></form>"),
    ('<div class="search-article"><h1>Title</h1>', "</div>")])
def test_articles_in_doubtful_elements_keep_their_heading_and_text(start, end):
    text = _text(f'<body><div class="header">Site</div>{start}{PROSE}{end}<div class="comments">{PROSE * 3}</div>'
                 f'<form><p>Write to us</p></form></body>')
    assert text.split("\n\n") == ["Title", PROSE[3:-4].strip()]


@pytest.mark.parametrize("html", ["<a " * 100_000, "<div>x" * 20_000, "<div>" * 20_000 + "</section>" * 20_000, "<script " * 50_000,
                                  '<a "' * 100_000, "<!--" * 100_000])
def test_broken_and_deep_pages_take_time_in_proportion(html):
    start = time.perf_counter()
    _text(html)
    assert time.perf_counter() - start < 5
