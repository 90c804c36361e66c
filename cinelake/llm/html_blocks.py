"""HTML pages as sequences of text blocks, each with its place in the page's structure."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that stand inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Elements that may lack an end tag: which others end where they begin, and what those must lie in.
ENDS_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
}

#: Elements that hold one piece of a longer text.
PIECES = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th figcaption".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:\s*/|\s+(?:"[^"]*"|'[^']*'|[^>"'])*)?)(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block(NamedTuple):
    text: str
    #: Names of the elements around it, and the words of their classes and ids.
    path: tuple[str, ...]
    #: Share of its characters inside links.
    linked: float
    #: Number of the element whose pieces belong together; blocks with equal ones are siblings.
    group: int = 0


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page in order, white space in each made one space; scripts, styles and comments are left out."""
    html, found, stack, parts, linked, at = html or "", [], [], [], 0, 0  # the stack holds names, words and numbers of open elements

    def close_block():
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            around = [(name, number) for name, _, number in stack if name not in INLINE]
            group = around[-2 if len(around) > 1 and around[-1][0] in PIECES else -1][1] if around else 0
            found.append(Block(text, tuple(word for _, words, _ in stack for word in words), min(1.0, linked / len(text)), group))
        parts.clear()
        linked = 0

    def close(name: str):
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == name:
                del stack[depth:]
                return

    def close_siblings(names: set[str], around: set[str]):
        outermost = len(stack)
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in around:
                break
            if stack[depth][0] in names:
                outermost = depth
        del stack[outermost:]

    for tag in MARKUP.finditer(html):
        if text := html[at : tag.start()]:
            parts.append(text)
            linked += len(text) * any(name == "a" for name, _, _ in stack)
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name not in INLINE:
            if name == "br":
                parts.append(" ")
                continue
            close_block()
        if tag[2]:
            close(name)
        elif name not in VOID:
            if name in ENDS_PARAGRAPH:
                close("p")
            elif name in ENDS_SIBLINGS:
                close_siblings(*ENDS_SIBLINGS[name])
            names = " ".join("".join(x) for x in NAMES.findall(tag[4])) if tag[4] else ""
            stack.append((name, (name, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())), tag.start()))
    parts.append(html[at:])
    close_block()
    return found
