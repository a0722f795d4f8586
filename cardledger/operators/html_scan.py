"""One-pass scan of a shop page's HTML for what card extraction needs.

Runs inside Spark tasks (see ``cardledger.operators.pages``). The scan is
lenient like a browser-grade tree builder: unclosed tags stay open until an
ancestor closes, stray end tags are ignored, entities are decoded, and comment
and script or style contents are not elements. It collects:

* the text of the first ``h1``/``h2`` whose class contains 'heading' or
  'title' in any case: every text piece inside it, stripped, joined with nothing;
* the ``content`` of the first ``<meta property="og:image">`` (None when absent);
* every ``img`` with a non-empty ``alt``, in document order, with its
  ``data-src`` and ``src``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

HEADING_CLASS = re.compile(r"heading|title", re.IGNORECASE)

# Elements that never have content, so they are never left open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Script and style contents are raw text; template contents are elements but their
# text is not page text.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style", "template"])


class PageScan(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.heading_found = False
        self.heading_depth: int | None = None
        self.heading_pieces: list[str] = []
        self.current_piece: list[str] = []
        self.heading_done = False
        self.og_found = False
        self.og_content: str | None = None
        self.images: list[tuple[str, str | None, str | None]] = []
        self.raw_depth = 0
        self.hidden_depth = 0

    # Text pieces end at every tag or comment boundary.
    def _flush(self) -> None:
        if self.current_piece:
            piece = "".join(self.current_piece).strip()
            if piece:
                self.heading_pieces.append(piece)
            self.current_piece = []

    def _collecting(self) -> bool:
        return self.heading_depth is not None and not self.heading_done and self.hidden_depth == 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        a = {k: (v if v is not None else "") for k, v in attrs}
        if self.raw_depth == 0:
            self._element(tag, a)
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden_depth += 1
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in RAW_TEXT_ELEMENTS | HIDDEN_TEXT_ELEMENTS:
            # As in a browser, the slash does not close an element that can have content.
            self.handle_starttag(tag, attrs)
            return
        self._flush()
        a = {k: (v if v is not None else "") for k, v in attrs}
        if self.raw_depth == 0:
            self._element(tag, a)

    def _element(self, tag: str, a: dict[str, str]) -> None:
        if tag in ("h1", "h2") and not self.heading_found:
            cls = a.get("class")
            if cls is not None and HEADING_CLASS.search(cls):
                self.heading_found = True
                self.heading_depth = len(self.stack) + 1
        elif tag == "meta" and not self.og_found and a.get("property") == "og:image":
            self.og_found = True
            self.og_content = a.get("content")
        elif tag == "img":
            alt = a.get("alt")
            if alt:
                self.images.append((alt, a.get("data-src"), a.get("src")))

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag not in self.stack:
            return
        # Close the innermost open element of this name and everything inside it.
        while self.stack:
            top = self.stack.pop()
            if top in RAW_TEXT_ELEMENTS:
                self.raw_depth = max(0, self.raw_depth - 1)
            if top in HIDDEN_TEXT_ELEMENTS:
                self.hidden_depth = max(0, self.hidden_depth - 1)
            if self.heading_depth is not None and len(self.stack) < self.heading_depth:
                self.heading_done = True
            if top == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._collecting():
            self.current_piece.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        # A CDATA section is a text piece of its own; other declarations are not text.
        self._flush()
        if data.upper().startswith("CDATA[") and self._collecting():
            piece = data[len("CDATA["):].strip()
            if piece:
                self.heading_pieces.append(piece)

    def finish(self) -> None:
        self.close()
        self._flush()
        if self.heading_depth is not None:
            self.heading_done = True


def scan_page(html: str) -> tuple[bool, str, bool, str | None, list[tuple[str, str | None, str | None]]]:
    """(heading found, heading text, og:image found, og:image content, images with alt)."""
    scan = PageScan()
    scan.feed(html)
    scan.finish()
    return (
        scan.heading_found,
        "".join(scan.heading_pieces),
        scan.og_found,
        scan.og_content,
        scan.images,
    )
