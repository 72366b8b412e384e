"""One-pass reading of rental pages with the standard library's HTML parser.

Spark has no HTML reader (``xpath`` rejects ordinary HTML), so each page is
scanned once in Python, inside an Arrow-batched pandas UDF, and only these
facts come back to Spark:

* the pager (first ``ul`` whose class is exactly ``list-unstyled``): how many
  ``li`` it holds and the ``href`` of the first anchor of its second-last ``li``;
* the text of the first ``p`` whose classes include ``text-lead``;
* the ``href`` of every anchor whose class is exactly the listing class,
  resolved against the page URL;
* the ``content`` of the first listing-data ``meta`` tag.

Attribute values are HTML-unescaped once by the parser.  Broken markup never
raises: whatever was read up to the break is returned.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

PAGER_CLASS = "list-unstyled"
LEAD_CLASS = "text-lead"
LISTING_ANCHOR_CLASS = "media-photo media-cover"
ROOM_OPTIONS_META_ID = "_bootstrap-room_options"


class _PageScanner(HTMLParser):
    def __init__(self, anchor_class: str | None):
        super().__init__(convert_charrefs=True)
        self.anchor_class = anchor_class
        self.pager_state = "before"  # before -> inside -> done
        self.pager_depth = 0
        self.pager_items: list[str | None] = []
        self.in_item_without_href = False
        self.lead_state = "before"
        self.lead_depth = 0
        self.lead_text: list[str] = []
        self.anchors: list[str] = []
        self.meta_found = False
        self.meta_content: str | None = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "ul":
            if self.pager_state == "before" and a.get("class") == PAGER_CLASS:
                self.pager_state, self.pager_depth = "inside", 1
            elif self.pager_state == "inside":
                self.pager_depth += 1
        elif tag == "li" and self.pager_state == "inside":
            self.pager_items.append(None)
            self.in_item_without_href = True
        elif tag == "a":
            if self.pager_state == "inside" and self.pager_items and self.in_item_without_href:
                self.pager_items[-1] = a.get("href")
                self.in_item_without_href = False
            if self.anchor_class is not None and a.get("class") == self.anchor_class and "href" in a:
                self.anchors.append(a.get("href") or "")
        elif tag == "p":
            if self.lead_state == "before" and LEAD_CLASS in (a.get("class") or "").split():
                self.lead_state, self.lead_depth = "inside", 1
            elif self.lead_state == "inside":
                self.lead_depth += 1
        elif tag == "meta" and not self.meta_found and a.get("id") == ROOM_OPTIONS_META_ID:
            self.meta_found = True
            self.meta_content = a.get("content")

    def handle_endtag(self, tag):
        if tag == "ul" and self.pager_state == "inside":
            self.pager_depth -= 1
            if self.pager_depth == 0:
                self.pager_state = "done"
        elif tag == "li" and self.pager_state == "inside":
            self.in_item_without_href = False
        elif tag == "p" and self.lead_state == "inside":
            self.lead_depth -= 1
            if self.lead_depth == 0:
                self.lead_state = "done"

    def handle_data(self, data):
        if self.lead_state == "inside":
            self.lead_text.append(data)


def scan_page(html: str | None, base_url: str | None, anchor_class: str | None = LISTING_ANCHOR_CLASS) -> dict:
    """Facts of one page; see the module docstring."""
    scanner = _PageScanner(anchor_class)
    try:
        scanner.feed(html or "")
        scanner.close()
    except Exception:  # malformed markup: keep what was read
        pass
    items = scanner.pager_items
    links = []
    for href in scanner.anchors:
        try:
            links.append(urljoin(base_url or "", href))
        except Exception:
            links.append(href)
    return {
        "pager_items": len(items),
        "pager_href": items[-2] if len(items) >= 2 else None,
        "lead_text": "".join(scanner.lead_text) if scanner.lead_state != "before" else None,
        "links": links,
        "meta_found": scanner.meta_found,
        "meta_content": scanner.meta_content,
    }


PAGE_FACTS_SCHEMA = (
    "pager_items int, pager_href string, lead_text string, links array<string>, "
    "meta_found boolean, meta_content string"
)
