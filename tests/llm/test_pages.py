"""Main text of pages built by the test, and archive round trips."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from parcelwise.llm.main_text import extract_main_text, main_blocks
from parcelwise.llm.warc import read_records, write_archives

PROSE = "This is a long enough sentence of an article, with &amp; and &eacute; in it. " * 3
CLEAN = "This is a long enough sentence of an article, with & and é in it. " * 3
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(9)) + "</ul>"


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div id=c1>{}</div>", "<main><div class='x'>{}</div></main>"])
def test_article_is_found_among_other_parts(article):
    inner = f"<h1>A title</h1><p>{PROSE}<br>after   a break<p>{PROSE}</p><p>Short.</p>"
    inner += f"<div class='ad-slot'>Buy {PROSE}</div><p><b>{PROSE}</b></p><div id='comments'><p>{PROSE}</p></div>"
    page = (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='<p>no</p>';</script></head><body>"
            f"<header><p>{PROSE}</p></header><nav>{MENU}</nav><!-- no --><div class='cookieNotice'>We use {PROSE}</div>"
            f"{article.format(inner)}<aside>{PROSE}</aside><form><p>{PROSE}</p></form><footer>&copy; {PROSE}</footer></body></html>")
    text = CLEAN.strip()
    assert main_blocks(page) == ["A title", f"{text} after a break", text, "Short.", text]


TEXT = CLEAN.strip()
TEN = f"<div>{f'<p>{PROSE}</p>' * 10}</div>"
MENUS = f"<nav>{MENU}</nav><div id=c0>{MENU}</div>"


@pytest.mark.parametrize("page", ["<body>{}<article>{}</article></body>", "<body>{}<main>{}</main></body>",
                                  "<body>{}<div><div>{}</div></div></body>", "{}<div>{}</div>", "<body>{}{}</body>"])
def test_parts_beside_the_longest_one_stay(page):
    top = "<h1>A title</h1><p>A lead.</p>"
    assert main_blocks(page.format(MENUS, f"{top}{TEN}<p>End.</p>")) == ["A title", "A lead.", *[TEXT] * 10, "End."]
    for many in (f"<ul>{f'<li>{PROSE}</li>' * 10}</ul>", f"<table>{f'<tr><td>{PROSE}</td></tr>' * 10}</table>"):
        assert main_blocks(page.format(MENUS, f"{top}{many}<p>End.</p>")) == ["A title", "A lead.", *[TEXT] * 10, "End."]


def test_header_of_an_article_stays():
    page = f"<body>{MENUS}<article><header><h1>A title</h1></header><p>A lead.</p>{TEN}</article><p>{PROSE}</p></body>"
    assert main_blocks(page) == ["A title", "A lead.", *[TEXT] * 10]


@pytest.mark.parametrize("wrapper", ["class='content has-sidebar'", "id=page class=header-fixed", "class='sidebar-right'",
                                     "class='withComments'", "class='related-content'"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_names_do_not_hide_the_article(wrapper, article):
    inner = f"<h1>A title</h1>{TEN}<section class='social-history'><p>{PROSE}</p></section><div class='social'>{MENU}</div>"
    comments = f"<div id=comments><article>{TEN}{TEN}</article></div>" if article == "article" else ""
    page = f"<body>{MENUS}<div {wrapper}><{article}>{inner}</{article}></div>{comments}<div class=sidebar>{PROSE}</div></body>"
    if "related" in wrapper and comments:
        page = page.replace(comments, "")
    assert main_blocks(page) == ["A title", *[TEXT] * 11]


def test_odd_pages(spark):
    assert main_blocks("just &lt;text&gt;\n here") == ["just <text> here"]
    assert main_blocks("<p>one</p><p>two") == ["one", "two"]
    assert main_blocks("<article><h1>T</h1><p>x</p></article><div>y</div>") in (["T", "x"], ["T", "x", "y"])
    for page in (None, "", "<html>", "<script>x</script>", "</p></div>", "<!-- <p>x</p> -->"):
        assert main_blocks(page) == []
    rows = [(1, None, "old"), (1, "<p>a</p>", "old"), (None, "<p>b" * 3000, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r.page_id, len(r.text)) for r in got] == [(1, 0), (1, 1), (None, 8998)]


def test_records_come_back_from_the_archives(spark):
    big, other = "é<p>" * 400, "y" * 1000
    rows = [(1, "http://a/ b\n", big), (2, None, big), (3, "u", big), (4, "u", None), (5, "u", ""), (6, "u", "s" * 999),
            (7, "u", "s" * 999), (8, "u", other), (8, "u", other), (None, "u", big), (9, "u", "\r\n\r\n WARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = write_archives(pages)
    entry = index.where("page_id = 3").first()
    with open(entry.file, "rb") as file:
        file.seek(entry.record_offset)
        assert gzip.decompress(file.read(entry.record_length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    got = read_records(index).collect()
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers = 3 if html == big and page_id != 3 else None
        want.append((page_id, "revisit" if refers else "response", refers, hashlib.sha1(payload).hexdigest(), len(payload),
                     None if refers else payload))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
                    r.payload if r.payload is None else bytes(r.payload)) for r in got], key=key) == sorted(want, key=key)
    assert read_records(index.where("page_id = 8")).count() == 2
    assert read_records(write_archives(pages.limit(0))).count() == 0


def test_notices_and_pages_without_an_article():
    prose = "A long sentence of the article that goes on about one thing, and then about another one, for a while. " * 2
    notice = "This shop is closed on all public holidays, and orders that arrive on such days are sent on the next one."
    for name in ("notice", "alert", "share", "promotion", "notice-box"):
        page = f'<body><div><p>{prose}</p><div class="{name}"><p>{notice}</p></div><p>{prose}</p></div></body>'
        assert main_blocks(page) == [prose.strip()] * 2
    assert len(main_blocks(f'<body><div><p>{prose}</p><div class="share-of-land"><p>{notice}</p></div><p>{prose}</p></div></body>')) == 3
    assert main_blocks(f'<div class="newsletter"><p>Write to us.</p></div><div class="comments"><p>{notice}</p></div>') == []


def test_deeply_nested_and_unclosed_elements_take_linear_time():
    for page in ("<div>word " * 20_000, "<div>" * 20_000 + "word</b> " * 20_000, "<div>word " * 20_000 + "</div>" * 20_000):
        assert " ".join(main_blocks(page)).count("word") == 20_000
