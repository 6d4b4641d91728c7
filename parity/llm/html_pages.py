"""A small HTML reader for text extraction: elements with their style, and text in blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape

#: Comments, and elements whose content is no markup; without an end they reach to that of the page.
_OPAQUE = r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
OPAQUE = re.compile(_OPAQUE, re.I | re.S)
#: The same, declarations and tags. The loops never give back what they took, so a tag without an end is read once.
TOKEN = re.compile(_OPAQUE + r"""|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.I | re.S)
#: The same with quotes as ordinary characters.
PLAIN_TOKEN = re.compile(_OPAQUE + r"|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var".split())
#: Elements that hold running text; all other blocks are containers.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre table thead tbody tfoot tr td th caption figcaption".split())
#: An opening tag ends an open element of its family, unless a boundary lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
BOUNDARY = frozenset("ul ol dl table article section main body div aside nav form".split())


@dataclass
class Element:
    """An element: its tag, the names in its class, id and role, and a hash of the styles from the root down to it."""

    tag: str
    names: str
    parent: int
    path: int


@dataclass
class Page:
    """Elements in page order (0 is the root), and runs of text with the element and block each belongs to."""

    elements: list[Element]
    texts: list[tuple[int, int, str]]


def code(*parts: object) -> int:
    """A hash of 64 bits that is the same in every process."""
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1 << 16)
def _path(parent: int, tag: str, names: str) -> int:
    return code(parent, tag, names)


def markup(html: str) -> Iterator[re.Match]:
    """Comments, declarations and tags in page order; the latter have a slash, name and attributes as groups 2 to 4.

    Takes time in proportion to the page's length. Once a quote is found open
    at the end of the page, later quotes no longer hide the end of a tag.
    """
    at, end, token = html.find("<"), html.rfind(">"), TOKEN
    while at >= 0:
        found = (token if at < end else OPAQUE).match(html, at)
        if not found and at < end and token is TOKEN and PLAIN_TOKEN.match(html, at):
            token = PLAIN_TOKEN
            continue
        if found:
            yield found
        at = html.find("<", found.end() if found else at + 1)


def read_page(html: str) -> Page:
    """Reads any string; tags left open or closed twice are mended as browsers do in the common cases."""
    elements, texts, stack, block, last = [Element("", "", -1, 0)], [], [0], 0, 0
    opened: Counter[str] = Counter()

    def text(run: str) -> None:
        if run:
            texts.append((stack[-1], block, unescape(run)))

    def close(tags: tuple[str, ...], boundary: frozenset[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for at in range(len(stack) - 1, 0, -1):
            tag = elements[stack[at]].tag
            if tag in tags:
                opened.subtract(elements[i].tag for i in stack[at:])
                del stack[at:]
                return
            if tag in boundary:
                return

    for token in markup(html):
        text(html[last:token.start()])
        last = token.end()
        tag = (token[3] or "").lower() if token.re is not OPAQUE else ""
        if not tag:
            continue
        if tag not in INLINE:
            block += tag != "br"
        if token[2]:
            close((tag,), frozenset())
            continue
        if tag in VOID:
            texts.append((stack[-1], block, " "))
            continue
        if tag not in INLINE:
            close(("p",), BOUNDARY)
            if tag in ENDS:
                close(ENDS[tag], BOUNDARY)
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])).lower() if token[4] else ""
        parent = stack[-1]
        elements.append(Element(tag, names, parent, elements[parent].path if tag in INLINE else _path(elements[parent].path, tag, names)))
        stack.append(len(elements) - 1)
        opened[tag] += 1
    text(html[last:])
    return Page(elements, texts)
