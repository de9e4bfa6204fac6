"""A tolerant HTML reader that keeps what telling content from boilerplate needs."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements whose content is never text of the page.
_RAW = r"script|style|noscript|template|svg|iframe|textarea|title|select|button|canvas|object"
#: A quote opens a value only after an equals sign; elsewhere it is a stray character.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_PART = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<[!?][^>]*>"""
    rf"""|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|([^<]+|<)""",
    re.S | re.I,
)
#: Elements within a line of text; they neither end a block nor make a node.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br input link meta".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends when one of these begins inside its parent.
_ENDED_BY = {
    "p": None,  # any block
    **dict.fromkeys(("li",), {"li"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
    "head": {"body"},
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+")
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|data-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    tokens: frozenset[str] = frozenset()
    label: str = ""
    link_chars: int = 0
    own_chars: int = 0
    texts: list[tuple[int, str]] = field(default_factory=list)  # place in the page, text


def parse(html: str) -> list[Node]:
    """Nodes in page order, the root first; texts are decoded, with single spaces."""
    nodes = [Node("", -1, 0)]
    open_, links, place = [0], 0, 0
    pieces: list[str] = []

    def flush() -> None:
        nonlocal place
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                nodes[open_[-1]].texts.append((place, text))
                nodes[open_[-1]].own_chars += len(text)
                place += 1

    for m in _PART.finditer(html):
        text, name = m[5], m[3]
        if text is not None:
            pieces.append(text)
            if links:
                nodes[open_[-1]].link_chars += len(text)
            continue
        if name is None:
            continue
        tag = name.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        links = 0
        if m[2]:
            at = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag), 0)
            if at:
                del open_[at:]
            continue
        top = nodes[open_[-1]].tag
        if top in _ENDED_BY and (_ENDED_BY[top] is None or tag in _ENDED_BY[top]):
            open_.pop()
            if tag == "tr" and nodes[open_[-1]].tag == "tr":
                open_.pop()
        if tag in VOID:
            continue
        named = {k.lower(): v.strip("\"'") for k, v in _NAMED.findall(m[4])}
        tokens = frozenset(t.lower() for k in ("class", "id", "role") if k in named for t in _TOKEN.findall(named[k]))
        nodes.append(Node(tag, open_[-1], len(open_), tokens, named.get("data-label", "")))
        if not m[4].rstrip().endswith("/"):
            open_.append(len(nodes) - 1)
    flush()
    return nodes
