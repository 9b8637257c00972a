"""Extract the visible lines of an HTML page and classify each one from its markup.

This is a tolerant tag scanner, not a full HTML parser: it runs in linear time on any input and
keeps only the stack of open elements.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import digits

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_PAGE_END = "", "", "/", "html", ""
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "address body center details div dl fieldset figure header hgroup hr html main ol section "
    "summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that indicate boilerplate, and prefixes that only describe a state.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "sponsor sponsored subscribe".split()
)
_STATE_PREFIXES = {"category", "has", "no", "tag", "with", "without"}

# Page regions that a line can belong to. Descendants inherit an element's region.
_NAMED_HEADER, _PAGE, _MAIN, _ARTICLE, _ARTICLE_HEADER, _ASIDE = range(6)


@dataclass(frozen=True)
class Outline:
    """A page's title and lines. `rulings` holds True (keep), False (drop) or None (undecided)."""

    title: str
    lines: list[str]
    rulings: list[bool | None]


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to 8 digits (already beyond Unicode)."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Split an element's classes, id and role into words, e.g. 'mainNav2' into 'main' and 'nav'."""
    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = [part.lower().rstrip(digits) for part in _NAME_PART.findall(name)]
        if _STATE_PREFIXES.isdisjoint(parts[:1]):
            words.update(parts)
    return words


def _classify_region(tag: str, attribute_text: str, parent_region: int) -> int:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    if tag == "main" or attributes.get("role") == "main":
        return _ARTICLE if parent_region == _ARTICLE or tag == "article" else _MAIN
    if parent_region == _ASIDE or tag in ("html", "body"):
        return parent_region
    words = _extract_attribute_words(attributes) if attributes else set()
    is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
        attributes.get("style", "")
    )
    if (
        tag in _BOILERPLATE_TAGS
        or tag in _NON_TEXT_TAGS
        or words & _BOILERPLATE_NAMES
        or is_hidden
    ):
        return _ASIDE
    if tag == "article":
        return _ARTICLE
    if tag == "header" or "header" in words:
        return (
            _ARTICLE_HEADER
            if parent_region > _PAGE
            else _ASIDE if tag == "header" else _NAMED_HEADER
        )
    return parent_region


class _OpenElementStack:
    """The stack of open elements, each with its region and innermost block tag."""

    def __init__(self):
        self._stack = [("", _PAGE, "")]
        self._has_headline = False
        self.counts = Counter()

    def place(self) -> tuple[int, str]:
        """Return the current region and innermost block tag."""
        return self._stack[-1][1:]

    def open(self, tag: str, attribute_text: str) -> None:
        """Handle a start tag, first popping any elements that it implicitly closes."""
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][2], ()):
            self.close(self._stack[-1][2])
        if tag == "h1" and self.counts["article"] and not self._has_headline:
            self._take_as_main_article()
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            parent_region, block_tag = self.place()
            region = _classify_region(tag, attribute_text, parent_region)
            self._stack.append((tag, region, tag if tag in _BLOCK_TAGS else block_tag))
            self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. Unmatched end tags are ignored."""
        target_count = max(0, self.counts[tag] - 1)
        while self.counts[tag] > target_count:
            self.counts[self._stack.pop()[0]] -= 1

    def _take_as_main_article(self) -> None:
        """Treat the first article with an h1 as content, whatever its ancestors' attributes."""
        if any(
            self.counts[tag] for tag in _BOILERPLATE_TAGS - {"form"} | _NON_TEXT_TAGS
        ):
            return
        self._has_headline, region = True, _PAGE
        if self.place()[0] == _ASIDE:
            for depth, (tag, _, block_tag) in enumerate(self._stack):
                region = region if tag == "form" else _classify_region(tag, "", region)
                self._stack[depth] = tag, region, block_tag


def _classify_block(
    region: int, tag: str, only_links: bool, content_region: int, has_h1: bool
) -> bool | None:
    """Return True to keep a block, False to drop it, or None if the markup is inconclusive.

    `content_region` is the narrowest of the page, main and article regions that contains text.
    """
    if region == _ARTICLE_HEADER:
        return tag in _HEADING_TAGS
    if region < content_region:
        return None if tag == "h1" and not (has_h1 or only_links) else False
    if region == _ARTICLE and tag in _PROSE_TAGS:
        return True
    return False if only_links and tag not in _HEADING_TAGS else None


def _extract_blocks(page: str) -> Iterator[tuple[str, int, str, bool]]:
    """Yield `(text, region, tag, only_links)` for the title and each non-boilerplate block."""
    stack = _OpenElementStack()
    parts = []
    context = None
    only_links = True
    position = 0
    for match in chain(_MARKUP.finditer(page), [None]):
        start, end = match.span() if match else (len(page), len(page))
        if start > position and stack.place()[0] != _ASIDE:
            parts.append(_unescape_html(page[position:start]))
            only_links &= stack.counts["a"] > 0 or not any(map(str.isalnum, parts[-1]))
            context = stack.place()
        raw_tag, raw_text, slash, tag, attributes = (
            match.groups("") if match else _PAGE_END
        )
        tag, position = tag.lower(), end
        if tag in _BLOCK_TAGS and context:
            text = "".join(parts)
            yield text, *context, only_links and any(map(str.isalnum, text))
            parts, context, only_links = [], None, True
        if raw_tag.lower() == "title" and not stack.counts["svg"]:
            yield raw_text, _ASIDE, "title", False
        elif tag == "br":
            parts.append(" ")
        elif slash:
            stack.close(tag)
        elif tag:
            stack.open(tag, attributes)


def parse_outline(page: str) -> Outline:
    """Parse HTML into one line per text block, decoding entities and collapsing whitespace."""
    title, lines, contexts = "", [], []
    for text, region, tag, only_links in _extract_blocks(page):
        if tag == "title":
            title = text
        elif line := " ".join(text.split()):
            lines.append(line)
            contexts.append((region, tag, only_links))
    content_region = max(
        [_PAGE, *(region for region, *_ in contexts if region <= _ARTICLE)]
    )
    has_h1 = any(
        tag == "h1" and region >= content_region for region, tag, _ in contexts
    )
    return Outline(
        title,
        lines,
        [_classify_block(*ctx, content_region, has_h1) for ctx in contexts],
    )
