"""The text blocks of a web page, with the elements around each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements that end one block of text and begin another.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)

# Elements that hold no text for readers.
_HIDDEN = "script|style|noscript|template|svg|textarea|iframe|object"

# Elements that close on their own when one of the same kind begins.
_SINGLE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
           "tr": {"tr", "td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str  # character references decoded, white space single
    path: tuple[str, ...]  # elements around it, outermost first
    names: frozenset[str]  # words of their class, id and role attributes
    linked: int  # characters inside links


def page_blocks(page: str) -> list[Block]:
    """Every non-empty run of text between block elements, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset]] = [("", frozenset())]
    parts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, tuple(tag for tag, _ in stack[1:]), stack[-1][1], min(linked, len(text))))
            parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at: token.start()])
            linked += in_link and token.start() - at
        at = token.end()
        tag = token[3] and token[3].lower()
        if tag == "a":
            in_link = 0 if token[2] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            if token[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                del stack[depth or len(stack):]
            else:
                if stack[-1][0] == "p" or stack[-1][0] in _SINGLE.get(tag, ()):
                    stack.pop()
                found = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])).lower() if token[4] else ""
                stack.append((tag, stack[-1][1].union(_NAME_PARTS.findall(found)) if found else stack[-1][1]))
    parts.append(page[at:])
    close()
    return blocks
