"""Main text of web pages, by markup and by comparison with the nearest page of the site.

Pages are numbered in path order within their host, so a page meets the same neighbours however the work is split. Each one's
text lines are aligned with those of the nearest different page by longest common subsequence: lines that both have are template,
the others are the page's own.

Markup then settles what a comparison cannot know: lines inside an ``article`` or ``main`` element are content even when
another page quotes them, and lines of menus, notices, forms and the like are dropped even when they are unique.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator
from html import unescape
from itertools import chain, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.urls import url_host, url_path
from cardledger.operators.broadcast import broadcast_if_small
from cardledger.operators.ranking import number_rows
from cardledger.session import shuffle_partitions

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.S,
)
_LABEL = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is not markup, or not shown.
RAW = set("script style title textarea noscript template iframe svg math object".split())
# Elements that hold something other than the article.
CHROME = set("nav header footer aside form menu dialog select button".split()) | RAW
# Names in class, id or role that say the same of an element, unless it is or holds an article. Inside an article only the first count.
INNER_WORDS = set("ad ads advert advertisement sponsored promo share sharing social comment comments disqus replies".split())
CHROME_WORDS = INNER_WORDS | set(
    "banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended "
    "cookie cookies consent notice popup modal newsletter subscribe login search complementary contentinfo".split()
)
# What such a name may have beside it: "main-menu" is a menu, "social-science" is not a share bar.
NEUTRAL_WORDS = set(
    "main site page global top bottom left right primary secondary sticky box bar block area wrap wrapper container "
    "inner outer section list item items link links icons button buttons form slot unit posts articles thread".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CONTENT = {"article", "main"}
# A page is compared with the nearest of so many pages on either side, or else of its host's sample.
REACH = 8
HOST_SAMPLE = 8
# Pages that are compared in one go.
BLOCK_PAGES = 200
# Pages are copies when the lines they share hold this much of the longer one's text.
COPY_SHARE = 0.8


class Line(NamedTuple):
    text: str
    content: bool


def page_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order, without those that markup shows to be no article."""
    lines: list[Line] = []
    parts: list[str] = []
    skipping, depth, inside, articles, done = "", 0, 0, 0, 0
    html = html or ""
    holders: dict[int, set[str]] | None = None

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, inside > 0))

    for token in _TOKEN.finditer(html):
        if token.start() < done:
            continue
        if not skipping:
            parts.append(html[done : token.start()])
        done = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        opens = not token["close"]
        if skipping:
            if name == skipping:
                depth += 1 if opens else -1
                skipping = skipping if depth else ""
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if opens and name in RAW:
            end = re.compile(f"</{re.escape(name)}[\\s/>]", re.I).search(html, done)
            done = end.start() if end else len(html)
            continue
        chrome = opens and name not in VOID and _is_chrome(name, token["attributes"], inside)
        # Articles within an article are comments on it, so there the words hold for any element. A form may
        # enclose the whole page.
        if chrome and (name == "form" or name not in CHROME) and not articles:
            holders = _holders(html) if holders is None else holders
            chrome = holders.get(token.start(), set()).isdisjoint(CONTENT | {"h1"} if name == "form" else CONTENT)
        if chrome:
            end_block()
            skipping, depth = name, 1
        elif name in CONTENT:
            inside = max(0, inside + (1 if opens else -1))
            if name == "article":
                articles = max(0, articles + (1 if opens else -1))
    if not skipping:
        parts.append(html[done:])
    end_block()
    return lines


def _holders(html: str) -> dict[int, set[str]]:
    """Where the elements start that are or hold an article or a main heading, and which of these they hold."""
    holders: dict[int, set[str]] = {}
    unclosed = defaultdict(list)
    seen = dict.fromkeys([*sorted(CONTENT), "h1"], 0)
    done = 0

    def close(start: int, before: tuple[int, ...]) -> None:
        held = {name for name, count in zip(seen, before) if seen[name] > count}
        if held:
            holders[start] = held

    for token in _TOKEN.finditer(html):
        name = (token["name"] or "").lower()
        if token.start() < done or not name or name in VOID:
            continue
        if token["close"]:
            if unclosed[name]:
                close(*unclosed[name].pop())
        elif name in RAW:
            end = re.compile(f"</{re.escape(name)}[\\s/>]", re.I).search(html, token.end())
            done = end.start() if end else len(html)
        else:
            unclosed[name].append((token.start(), tuple(seen.values())))
            if name in seen:
                seen[name] += 1
    for places in unclosed.values():
        for place in places:
            close(*place)
    return holders


def _is_chrome(name: str, attributes: str, inside: int) -> bool:
    if name in CHROME:
        # An article's own header holds its title.
        return not (name == "header" and inside)
    if not attributes or name in HEADINGS or name in ("html", "body"):
        return False
    labels = " ".join("".join(found) for found in _LABEL.findall(attributes)).lower()
    told = INNER_WORDS if inside else CHROME_WORDS
    for label in labels.split():
        words = set(re.split(r"[^a-z]+", label)) - {""}
        if not words.isdisjoint(told) and words <= CHROME_WORDS | NEUTRAL_WORDS:
            return True
    return False


def shared_lines(a: list, b: list) -> set[int]:
    """Indexes into ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


class Page(NamedTuple):
    """A page's lines as hashes with their lengths.

    ``open`` tells whether any lie outside a marked article; ``own`` is false where the page only serves its neighbours.
    """

    page: str | None
    host: str
    path: str
    lines: list[int]
    sizes: list[int]
    open: bool | None
    own: bool = True


def is_copy(a: Page, b: Page) -> bool:
    """Whether two pages have the same lines, or nearly so."""
    if a.lines == b.lines:
        return True
    sizes = dict(zip(a.lines, a.sizes))
    shared = sum(sizes[line] * n for line, n in (Counter(a.lines) & Counter(b.lines)).items())
    return shared >= COPY_SHARE * max(sum(a.sizes), sum(b.sizes))


def template_lines(page: Page, others: list[Page]) -> list[int] | None:
    """Which of the page's lines the nearest of ``others`` has, too; None if all of these are copies, which say nothing of the template."""
    nearest = sorted(others, key=lambda o: -len(commonprefix([o.path, page.path])))
    other = next((o for o in nearest if not is_copy(page, o)), None)
    return None if other is None else sorted(shared_lines(page.lines, other.lines))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. White
    space inside a block becomes one space, character references are decoded, and
    blocks are joined by line breaks. A null or empty page has an empty text. Pages
    without an address are compared with each other; repeated rows give repeated results. A page
    whose host has no different page keeps the lines of its marked article, or all if it marks none.
    """

    def parse(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [page_lines(html.as_py()) for html in part.column(5)]
                lines = pa.array([[line.text for line in page] for page in found], pa.list_(pa.string()))
                marked = pa.array([[line.content for line in page] for page in found], pa.list_(pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns[:5], lines, marked], [*part.schema.names[:5], "lines", "marked"])

    url = F.col("url")
    page = F.md5(F.concat_ws(" ", "page_id", "url", "html")).alias("page")
    keyed = pages.select(page, "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"), "html")
    parsed = keyed.mapInArrow(parse, "page string, page_id long, url string, host string, path string, lines array<string>, marked array<boolean>")
    # Hashes are enough to compare lines; the texts stay where they are.
    outlines = parsed.where(F.size("lines") > 0).select(
        "page", "page_id", "host", "path", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"),
        F.transform("lines", F.length).alias("sizes"), F.array_contains("marked", False).alias("open"),
    )
    # The comparison decides the lines outside marked articles; where there are none, its result changes nothing.
    templates = _compare_pages(outlines).where("open").groupBy("page").agg(F.min("template").alias("template"))
    unmarked = ~F.array_contains("marked", True)
    kept = F.filter("lines", lambda line, i: F.get("marked", i) | F.coalesce(~F.array_contains("template", i), unmarked))
    return parsed.join(broadcast_if_small(templates), "page", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))


_COMPARED = "block long, page string, host string, path string, lines array<long>, sizes array<int>, open boolean, template array<int>"


def _compare_pages(pages: DataFrame) -> DataFrame:
    """``page, open, template``: which lines of a page are also in a neighbouring page of its host. Pages with nothing but copies are left out."""
    order = [F.col("host"), F.col("path"), F.col("page_id"), F.col("page")]
    numbered = number_rows(pages, order, name="position").withColumn("position", F.col("position") - 1)
    # A block also gets the pages around it, as neighbours only.
    near = F.array(*(F.floor((F.col("position") + step) / BLOCK_PAGES) for step in (-REACH, 0, REACH)))
    dealt = numbered.select("*", F.explode(F.array_distinct(near)).alias("block"))
    dealt = dealt.withColumn("own", F.col("block") == F.floor(F.col("position") / BLOCK_PAGES))
    compared = _in_blocks(dealt, _beside_neighbours).checkpoint()
    clear = compared.where("template IS NOT NULL").select("page", "open", "template")
    copies = compared.where("template IS NULL")
    if copies.isEmpty():
        return clear
    # Pages with only copies around them are compared with pages from all over their host. Copies mostly share
    # their longest line, so few of the sampled pages are copies of each other.
    longest = F.array_max(F.arrays_zip("sizes", "lines"))
    sample = F.min_by(F.struct("path", "lines", "sizes"), F.struct("path", "page_id", "page")).alias("sample")
    kinds = pages.groupBy("host", F.xxhash64(longest).alias("kind")).agg(sample)
    rank = F.row_number().over(Window.partitionBy("host").orderBy("kind"))
    samples = kinds.withColumn("rank", rank).where(F.col("rank") <= HOST_SAMPLE).select("host", "sample.*")
    samples = copies.select("host", "block").distinct().join(samples, "host").withColumn("own", F.lit(False))
    both = copies.drop("template").withColumn("own", F.lit(True)).unionByName(samples, allowMissingColumns=True)
    beside = _in_blocks(both.withColumn("position", F.col("own").cast("long")), _beside_samples)
    return clear.union(beside.where("template IS NOT NULL").select("page", "open", "template"))


def _in_blocks(pages: DataFrame, compare: Callable[[Iterator], Iterator[tuple]]) -> DataFrame:
    """Runs ``compare`` over the pages of each block, in order of position."""

    def run(batches):
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        types = [pa.int64(), *[pa.string()] * 3, pa.list_(pa.int64()), pa.list_(pa.int32()), pa.bool_(), pa.list_(pa.int32())]
        names = ["block", "page", "host", "path", "lines", "sizes", "open", "template"]
        compared = compare((block, position, Page(*fields)) for block, position, *fields in rows)
        while found := list(islice(compared, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    blocks = pages.repartition(shuffle_partitions(pages.sparkSession), "block").sortWithinPartitions("block", "position")
    return blocks.select("block", "position", *Page._fields).mapInArrow(run, _COMPARED)


def _beside_neighbours(pages: Iterator[tuple[int, int, Page]]) -> Iterator[tuple]:
    """Each page's template lines beside the pages around it, or the page itself if these are all copies."""
    window: deque[tuple[int, int, Page]] = deque()
    waiting: deque[tuple[int, int, Page]] = deque()
    # Every page waits for those behind it; a new block ends the one before.
    for block, position, page in chain(pages, [(None, 0, None)]):
        while waiting and (waiting[0][0] != block or waiting[0][1] + REACH < position):
            at_block, at, own = waiting.popleft()
            others = [p for _, q, p in window if q != at and abs(q - at) <= REACH and p.host == own.host]
            template = template_lines(own, others)
            outline = own[3:5] if template is None else (None, None)
            yield at_block, *own[:3], *outline, own.open, template
        while window and (window[0][0] != block or window[0][1] + 2 * REACH < position):
            window.popleft()
        if page:
            window.append((block, position, page))
            if page.own:
                waiting.append(window[-1])


def _beside_samples(pages: Iterator[tuple[int, int, Page]]) -> Iterator[tuple]:
    """Each page's template lines beside the samples that its block begins with; None if these are copies, too."""
    samples: list[Page] = []
    current = None
    for block, _, page in pages:
        if block != current:
            samples, current = [], block
        if not page.own:
            samples.append(page)
            continue
        template = template_lines(page, [s for s in samples if s.host == page.host])
        yield block, *page[:3], None, None, page.open, template
