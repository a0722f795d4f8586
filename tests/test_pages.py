"""Page checks, heading scan and image choice on small pages made up for the tests."""

import pytest

from cardledger.operators import pages as P
from cardledger.operators.html_scan import scan_page

PAGE_SCHEMA = "page_id long, url string, status int, html string"


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_classify(spark):
    rows = [
        (1, "HTTP://x", 200, ""),
        (2, "ftp://x", 200, ""),
        (3, "/products/1", 200, ""),
        (4, "https://x", 404, ""),
        (5, "https://x", None, None),
        (6, "https://x", 301, ""),
        (7, "http://x", 200, ""),
        (8, "https://x", 503, ""),
    ]
    got = {r["page_id"]: r["error"] for r in P.classify_pages(_pages(spark, rows)).collect()}
    assert got == {1: "bad_url", 2: "bad_url", 3: "bad_url", 4: "fetch_error", 5: "fetch_error", 6: None,
                   7: None, 8: "fetch_error"}


@pytest.mark.parametrize(
    "html,heading",
    [
        ("<h1>A</h1>", None),
        ('<h1 class="title"> </h1><h2 class="title">A</h2>', None),
        ('<h2 class="SubTitle">A <b>B</b></h2><h1 class="title">C</h1>', "AB"),
        ('<!-- <h1 class="title">X</h1> --><h1 class="product-title">Y &amp; Z</h1>', "Y & Z"),
        ('<script>var s = "<h1 class=title>X</h1>";</script><h2 class="x Item-Heading"> <span>K</span> </h2>', "K"),
        ('<h1 class="logo">L</h1><div><h1 class="page_title">T<br>U', "TU"),
        ('<h1 class="TITLE">A<p>B</h1><h2 class="title">C</h2>', "AB"),
        ('<h1 class="t">A</h1>', None),
    ],
)
def test_heading(html, heading):
    found, text, *_ = scan_page(html)
    assert (text if found and text else None) == heading


def test_extract_cards_and_images(spark):
    # Made-up shop pages: addresses, titles and image paths are invented for the test.
    head = '<html><head>{meta}</head><body><h1 class="title">Kai【SR】《赤》[KX01-001]</h1>{imgs}</body></html>'
    rows = [
        (1, "https://s/1", 200, head.format(
            meta='<meta property="og:image" content="https://img/og.jpg">',
            imgs='<img alt="メイン画像" data-src="/lazy.jpg" src="/blank.gif">')),
        (2, "https://s/2", 200, head.format(
            meta='<meta content="" property="og:image">',
            imgs='<img alt="メイン画像" data-src="" src="/s.jpg">')),
        (3, "https://s/3", 200, head.format(
            meta="", imgs='<img alt="メイン画像"><img alt="photo Kai" src="/named.jpg">')),
        (4, "https://s/4", 200, head.format(meta="", imgs='<img alt="photo Kai" src="/named.jpg">')),
        (5, "https://s/5", 200, head.format(meta='<meta content="" property="og:image">', imgs="")),
        (6, "https://s/6", 200, "<html><body><h1>no class</h1></body></html>"),
        (7, "ftp://s/7", 200, head.format(meta="", imgs="")),
        (8, "https://s/8", 500, None),
    ]
    got = {r["page_id"]: r for r in P.extract_cards(_pages(spark, rows)).collect()}
    assert got[1]["image_url"] == "https://img/og.jpg"
    assert got[2]["image_url"] == "/s.jpg"
    assert got[3]["image_url"] is None
    assert got[4]["image_url"] == "/named.jpg"
    assert got[5]["image_url"] == ""
    assert (got[1]["card_name"], got[1]["card_rarity"], got[1]["card_color"], got[1]["card_number"]) == (
        "Kai", "SR", "赤", "KX01-001")
    assert got[6]["error"] == "no_title" and got[6]["card_name"] is None
    assert got[7]["error"] == "bad_url" and got[8]["error"] == "fetch_error"
    drafts = {r["entry_seq"]: r for r in P.prefill_entries(P.extract_cards(_pages(spark, rows)), "2024-01-01").collect()}
    assert drafts[6]["card_name"] == "" and drafts[1]["quantity"] == 1 and drafts[1]["price"] is None


def test_one_row_per_page_even_when_scanning_fails(spark):
    # Made-up broken markup: unclosed attribute quotes and stray end tags.
    rows = [(1, "https://s/1", 200, '<h1 class="title>A</h1></div></div><img alt="x'), (2, "https://s/2", 200, "")]
    got = P.extract_cards(_pages(spark, rows)).collect()
    assert sorted(r["page_id"] for r in got) == [1, 2]


def test_cdata_counts_as_heading_text():
    found, text, *_ = scan_page('<h1 class="title">A<![CDATA[ B ]]>C</h1>')
    assert found and text == "ABC"


def test_a_slash_does_not_close_a_heading():
    found, text, *_ = scan_page('<h1 class="title"/><p>X</p><p>Z</p>')
    assert found and text == "XZ"
