"""Main text of made-up pages."""

import random

from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm import article

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-menu"><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy
 <div>now</div></div><article><header><h1>A&nbsp;&lt;title&gt;</h1></header><p><b>Bold</b>  text
 goes<br>on.<br><p>Second &amp; <a href="x>y">last</a>.</p><form>Vote</form><section id="comments"><p>First!</p></section>
 <aside>Note</aside></article><footer>&copy; us</footer></body></html>"""


def test_marked_article():
    lines = [line.text for line in article.page_lines(PAGE) if line.content]
    assert lines == ["A <title>", "Bold text goes on.", "Second & last."]


def test_class_words_never_drop_the_article():
    text = '<article class="post category-social"><p>Text</p><div id="comments"><article>First!</article></div></article>'
    for page in (text, f'<main class="no-sidebar">{text}</main>', f'<div class="has-sidebar"><div class="promo">Buy</div>{text}</div>'):
        assert [line.text for line in article.page_lines(page)] == ["Text"]


def test_names_inside_an_article_drop_only_comments_adverts_and_share_bars():
    body = (
        '<div class="entry-header"><h1>Title</h1></div><h2 id="related-work">Related</h2><section id="search"><p>Found</p></section>'
        '<h2 class="comments">On comments</h2><div class="share-buttons">Tweet</div><div class="ad slot-3">Buy</div>'
        '<div class="social">Like</div><div id="comment-list"><p>First!</p></div><form>Vote</form>'
    )
    wanted = ["Title", "Related", "Found", "On comments"]
    for page in (f"<article>{body}</article>", f'<form id="aspnetForm"><div class="menu">Menu</div><main>{body}</main></form>'):
        assert [line.text for line in article.page_lines(page) if line.content] == wanted


def test_names_on_unmarked_pages():
    page = (
        '<form id="aspnetForm"><div id="top-nav">Menu</div><h1>Title</h1><div class="social-science"><p>Text</p></div>'
        '<form class="x">Vote</form><div class="related-posts">More</div><ul class="main-menu"><li>Home</ul><div role="search">Find</div></form>'
    )
    assert [line.text for line in article.page_lines(page)] == ["Title", "Text"]


def extracted(spark, pages, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        return {r.page_id: r.text for r in article.extract_articles(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_neighbours_decide_unmarked_lines_whatever_the_partitions(spark, monkeypatch):
    page = "<body><div>Site name</div><p>{}</p><p>Shared end</p></body>"
    rows = [(i, f"http://h.org/a/{i}", page.format(f"Text {i}"), "x") for i in range(6)]
    rows += [(6, "http://h.org/a/5", page.format("Text 5"), "x"), (7, "http://other.org/", page.format("Alone"), "x")]
    rows += [(8, None, None, "x"), (9, "", "", "x"), (10, "http://h.org/b", "Just < text > here & there", "x"), (None, None, PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    wanted = {
        **{i: f"Text {i}" for i in range(6)}, 6: "Text 5", 7: "Site name\nAlone\nShared end",
        8: "", 9: "", 10: "Just < text > here & there", None: "A <title>\nBold text goes on.\nSecond & last.",
    }
    for partitions in (1, 3, 8):
        assert extracted(spark, pages, partitions) == wanted
    monkeypatch.setattr(article, "BLOCK_PAGES", 2)
    monkeypatch.setattr(article, "REACH", 1)
    assert extracted(spark, pages, 3) == wanted
    assert article.extract_articles(pages.limit(0)).count() == 0


def test_a_marked_article_keeps_lines_that_a_neighbour_quotes(spark):
    page = "<div>Site name</div><article><p>{}</p><p>To be or not to be</p></article>"
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", page.format(i)) for i in range(3)], "page_id long, url string, html string")
    assert extracted(spark, pages, 2) == {i: f"{i}\nTo be or not to be" for i in range(3)}


def test_lines_beside_a_marked_article_are_compared(spark):
    page = "<div>Site name</div><h1>Title {0}</h1><article><p>The text of number {0}, told at some length.</p></article><div>All rights</div>"
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", page.format(i)) for i in range(3)], "page_id long, url string, html string")
    assert extracted(spark, pages, 2) == {i: f"Title {i}\nThe text of number {i}, told at some length." for i in range(3)}


def test_copies_are_compared_with_a_different_page(spark):
    """Long runs of near copies, such as pages that were not found, still lose their menu."""
    missing = "<p>Menu</p><p>Nothing was found at this address, try the search.</p><p>/{}</p><p>End</p>"
    text = "<p>Menu</p><p>A story about the number {}, told at some length.</p><p>End</p>"
    rows = [(i, f"http://a.org/x{i:03}", missing.format(i)) for i in range(60)]
    rows += [(100 + i, f"http://a.org/y{i}", text.format(i)) for i in range(3)]
    rows += [(200 + i, f"http://b.org/{i}", missing.format(i)) for i in range(3)]
    found = extracted(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), 3)
    for i in range(60):
        assert found[i].split("\n") == ["Nothing was found at this address, try the search.", f"/{i}"]
    assert found[101] == "A story about the number 1, told at some length."
    # All pages of the second host are copies, so nothing tells its template.
    assert found[200].split("\n")[0] == "Menu"


@given(st.lists(st.sampled_from("abcd"), max_size=12), st.lists(st.sampled_from("abcd"), max_size=12))
def test_longest_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    found = sorted(article.shared_lines(a, b))
    assert len(found) == table[-1][-1]
    rest = iter(b)
    assert all(a[i] in rest for i in found)


def test_broken_markup_ends(spark):
    rng = random.Random(6)
    for _ in range(300):
        html = "".join(rng.choice(["<p>", "</p>", "<div class='ad", "'", '"', ">", "<", "x ", "<!--", "-->", "<script>", "</article>", "<article>"]) for _ in range(60))
        article.page_lines(html)
