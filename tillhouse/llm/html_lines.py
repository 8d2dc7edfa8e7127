"""Extract a web page's visible text as one line per block, and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Line roles, from least to most likely to be main content. FURNITURE marks boilerplate.
HIDDEN, FURNITURE, PLAIN, IN_ARTICLE, ARTICLE_PROSE = range(5)

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
CLOSED_BY_SIBLING = set("dd dt li td th tr".split())
BLOCK_TAGS = BOILERPLATE_TAGS.union(
    PROSE_TAGS,
    "address article body br caption center details div dl fieldset figure header hr".split(),
    "html main ol section summary table tr ul".split(),
)

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z]) (?<!has-) (?<!no-) (?<!with-) (?<!tag-) (?<!category-)
        (ads? | advert\w* | banner | breadcrumbs? | comments? | complementary | consent
        | contentinfo | cookies? | footer | menu | nav | navbar | navigation | newsletter | notice
        | pagination | promo | related | replies | share | sidebar | social | sponsor\w*)
        (?![a-z0-9])""",
    re.VERBOSE,
)


class PageLineParser(HTMLParser):
    """Parse a page into its `title`, its `lines` and their `roles`, tolerating malformed HTML."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.title = ""
        self.lines: list[str] = []
        self.roles: list[int] = []
        # Stack of open elements as (tag, text role, enclosing block tag).
        self._open = [("", PLAIN, "")]
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._unlinked = False
        # Outside XML, "<![" opens a comment, but HTMLParser treats it as a marked section.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._open[-1][1] != HIDDEN:
            self._end_line()
            block = self._open[-1][2]
            if (block == "p" and tag != "br") or (
                block == tag and tag in CLOSED_BY_SIBLING
            ):
                self.handle_endtag(block)
        if tag not in VOID_TAGS:
            _, role, block = self._open[-1]
            role = _classify_element(tag, dict(attrs), role)
            self._open.append((tag, role, tag if tag in BLOCK_TAGS else block))
            self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._open[-1][1] != HIDDEN:
            self._end_line()
        closed_tag = None
        while self._depth[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._depth[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        tag, role, block = self._open[-1]
        if role == HIDDEN:
            if tag == "title" and not self.title:
                self.title = data
        elif data.isspace():
            self._parts.append(data)
        else:
            if block == "h1" and role == PLAIN:
                role = IN_ARTICLE
            # A line takes the highest role of its parts; boilerplate in a content line is dropped.
            if len(self.roles) == len(self.lines):
                self.roles.append(role)
            elif role == FURNITURE != self.roles[-1]:
                return
            elif self.roles[-1] == FURNITURE != role:
                self._parts.clear()
            self.roles[-1] = max(self.roles[-1], role)
            self._unlinked |= not self._depth["a"]
            self._parts.append(data)

    def _end_line(self) -> None:
        if len(self.roles) > len(self.lines):
            self.lines.append(" ".join("".join(self._parts).split()))
            if self.roles[-1] == PLAIN and not self._unlinked:
                self.roles[-1] = FURNITURE
        self._parts.clear()
        self._unlinked = False


def _classify_element(tag: str, attrs: dict[str, str | None], parent_role: int) -> int:
    """Return the role of an element's text, given its parent's role."""
    if parent_role == HIDDEN or tag in HIDDEN_TAGS:
        return HIDDEN
    if "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    ):
        return HIDDEN
    if tag == "main" or attrs.get("role") == "main":
        return IN_ARTICLE
    if (
        parent_role == FURNITURE
        or tag in BOILERPLATE_TAGS
        or (tag == "header" and parent_role == PLAIN)
    ):
        return FURNITURE
    if attrs and tag not in ("html", "body"):
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        if BOILERPLATE_NAME_PATTERN.search(attr_text.lower()):
            return FURNITURE
    if tag == "article":
        return IN_ARTICLE
    return (
        ARTICLE_PROSE
        if parent_role == IN_ARTICLE and tag in PROSE_TAGS
        else parent_role
    )
