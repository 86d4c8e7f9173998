"""Text blocks of an HTML page in page order, each with the elements around it.

A block is the text between two boundaries of block-level elements; elements
inside a line (links, bold text, line breaks) do not end it.  Elements that a
page leaves open are closed where HTML closes them.  Scripts, styles, comments
and other parts that a reader never sees have no blocks.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Attribute values in quotes may hold ``>``; a tag, quote or comment left open runs to the end.
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")

UNSEEN = frozenset("script style template noscript iframe textarea title noembed noframes xmp svg math object select".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: An element that ends the open element of its kind, and what it does not reach beyond.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


class Block(NamedTuple):
    text: str
    #: Names of all elements around the text, their classes, ids and roles.
    path: frozenset[str]
    #: The innermost element.
    tag: str
    #: Characters of the text that are links.
    linked: int


def _described(tag: str, attributes: str) -> set[str]:
    found = {tag}
    for value in _NAMES.finditer(attributes):
        for word in _WORDS.findall(value[1] or value[2] or value[3] or ""):
            word = word.lower()
            found |= {"." + word, "." + word[:5] + "*"}
    return found


def blocks(page: str) -> list[Block]:
    """All blocks with text, their white space turned into single spaces."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, stack[-1][1], stack[-1][0], min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) * in_link

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in UNSEEN and not closing:
            end = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I).search(page, at)
            at = end.start() if end else at if name == "title" else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append("\n")
        elif name in INLINE or name in UNSEEN:
            continue
        elif closing:
            end_block()
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            del stack[open_at or len(stack) :]
        else:
            end_block()
            if stack[-1][0] == "p":
                stack.pop()
            kind, limit = _ENDS.get(name, ((), ()))
            for k in range(len(stack) - 1, 0, -1) if kind else ():
                if stack[k][0] in limit:
                    break
                if stack[k][0] in kind:
                    del stack[k:]
                    break
            if name not in VOID:
                own, above = _described(name, tag[3]), stack[-1][1]
                stack.append((name, above if own <= above else above | own))
    add(page[at:])
    end_block()
    return found
