"""Main text of web pages: boosted trees score DOM nodes, a tree-wide decision picks them.

Every node gets features of itself (kind, attribute words, text and link density),
of its subtree, its depth, its siblings and the roles that its ancestors' names
suggest.  The trees are trained here on page layouts that put articles between
menus, notices, adverts, forms, sidebars, comments and footers under common names.
Decoding maximises the summed log-odds under one rule: a node can be kept only if
its parent is.  So no choice contradicts that of an ancestor or descendant.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm import boosting
from progression.llm.blocks import map_arrow
from progression.llm.dom import Node, parse

#: Words in tags, classes, ids and roles by what they usually hold.
ARTICLE_WORDS = frozenset("article main content post entry story body text page hentry blog prose".split())
FURNITURE_WORDS = frozenset(
    "nav navigation menu navbar breadcrumb breadcrumbs header masthead banner footer sidebar aside complementary related "
    "recommended widget ad ads advert advertisement sponsor sponsored promo cookie consent notice alert popup modal "
    "comment comments reply replies discussion disqus respond form search login subscribe newsletter signup share social "
    "tags pagination pager copyright toolbar skip".split()
)
_KINDS = ({"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tr", "td", "th", "tbody"}, {"article", "main"}, {"form", "fieldset"})


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per node."""
    n = len(nodes)
    chars, link, count = ([x.own_chars for x in nodes], [x.link_chars for x in nodes], [1] * n)
    for i in range(n - 1, 0, -1):
        for of in (chars, link, count):
            of[nodes[i].parent] += of[i]
    siblings: dict[tuple[int, str], int] = {}
    good, bad, out = [0] * n, [0] * n, []
    for x in nodes:
        siblings[x.parent, x.tag] = siblings.get((x.parent, x.tag), 0) + 1
    total = max(chars[0], 1)
    for i, x in enumerate(nodes):
        words = x.tokens | {x.tag}
        own_good, own_bad = len(words & ARTICLE_WORDS), len(words & FURNITURE_WORDS)
        up = x.parent if i else 0
        good[i], bad[i] = good[up] + (own_good > 0), bad[up] + (own_bad > 0)
        stops = sum(t.count(".") + t.count(",") for _, t in x.texts)
        out.append((
            *[x.tag in kind for kind in _KINDS], own_good, own_bad, good[i], bad[i], x.depth,
            np.log1p(x.own_chars), np.log1p(chars[i]), chars[i] / total, link[i] / max(chars[i], 1),
            chars[i] / count[i], siblings[x.parent, x.tag], stops / (x.own_chars + 10), i / n,
        ))
    return np.array(out, np.float32)


def layouts(pages: int = 400, seed: int = 3):
    """Training pages with a ``data-label`` (keep or drop) on their sections."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: str(rng.choice(options))
    word = lambda: "".join(rng.choice(list("aeioulnrstdmk"), rng.integers(2, 9)))
    line = lambda a, b: " ".join(word() for _ in range(rng.integers(a, b))).capitalize() + pick(".", ".", "")
    links = lambda a, b: "".join(f"<li><a href='/x'>{line(1, 4)}</a></li>" for _ in range(rng.integers(a, b)))

    def section(names: dict[str, str], inner: str, label: str) -> str:
        tag = pick(*names)
        name = names[tag] and pick(*names[tag].split())
        return f"<{tag} {f'{pick('class', 'id')}={name!r}' if name else ''} data-label={label}>{inner}</{tag}>"

    def furniture() -> str:
        kind = rng.integers(9)
        if kind == 0:
            return section({"nav": "", "div": "menu nav navbar navigation breadcrumbs"}, f"<ul>{links(2, 9)}</ul>", "drop")
        if kind == 1:
            return section({"div": "ad advert sponsored promo banner"}, line(3, 40), "drop")
        if kind == 2:
            return section({"aside": "", "div": "sidebar related widget"}, f"<h3>{line(1, 4)}</h3><ul>{links(2, 7)}</ul><p>{line(3, 30)}</p>", "drop")
        if kind == 3:
            return section({"div": "cookie-notice consent notice alert popup"}, f"<p>{line(5, 30)}</p>", "drop")
        if kind == 4:
            said = "".join(f"<{t} class=comment><p>{line(3, 50)}</p></{t}>" for t in ["div", "li"][: rng.integers(1, 3)] * 3)
            return section({"section": "comments discussion replies", "div": "comments comment-list disqus replies"}, f"<h3>{line(1, 3)}</h3>{said}", "drop")
        if kind == 5:
            return section({"form": "", "div": "search login newsletter subscribe"}, f"<p>{line(2, 9)}</p><label>{line(1, 3)}</label><input>", "drop")
        if kind == 6:
            return section({"header": "", "div": "header masthead site-header"}, f"<h1>{line(1, 5)}</h1><p>{line(2, 9)}</p>", "drop")
        if kind == 7:
            return section({"div": "share social tags pagination"}, links(2, 6), "drop")
        return section({"footer": "", "div": "footer site-footer copyright"}, f"<p>&copy; {line(2, 30)}</p>", "drop")

    for _ in range(pages):
        parts = [f"<h1>{line(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.choice([0, 1, 2, 4, 8, 16]))):
            kind = rng.random()
            text = line(1, int(rng.choice([3, 12, 60, 200])))
            parts.append(
                f"<p>{text}</p>" if kind < 0.75 else f"<h2>{line(1, 8)}</h2>" if kind < 0.82
                else f"<ul>{''.join(f'<li>{line(2, 20)}</li>' for _ in range(3))}</ul>" if kind < 0.88
                else f"<blockquote><p>{text}</p></blockquote>" if kind < 0.92
                else f"<table><tr><td>{line(1, 6)}</td><td>{line(1, 6)}</td></tr></table>" if kind < 0.95
                else f"<div>{text}</div>"
            )
        for _ in range(int(rng.choice([0, 0, 1]))):
            parts.insert(int(rng.integers(len(parts) + 1)), furniture())
        names = {"article": "", "main": "", "div": "content article post entry-content post-body story main-text article-body", "section": "content article-body post"}
        article = section(names, "".join(parts), "keep")
        if rng.random() < 0.3:
            article = f"<{pick('div', 'main')} class={pick('wrapper', 'container', 'content', 'row')}>{article}{furniture() if rng.random() < 0.5 else ''}</div>"
        before, after = ("".join(furniture() for _ in range(rng.integers(0, 5))) for _ in range(2))
        yield f"<html><body>{before}{article}{after}</body></html>"


@functools.lru_cache(maxsize=1)
def trained():
    """The node model; the same on every call."""
    x, y = [], []
    for page in layouts():
        nodes = parse(page)
        label: list[str] = []
        for n in nodes:
            label.append(n.label or (label[n.parent] if label else ""))
        known = [i for i, v in enumerate(label) if v]
        x.append(features(nodes)[known])
        y += [label[i] == "keep" for i in known]
    return boosting.fit(np.concatenate(x), np.array(y, float))


def decode(nodes: list[Node], score: np.ndarray) -> list[bool]:
    """Best choice in which every kept node's parent is kept; outer shells are free."""
    worth = [float(s) if x.own_chars or x.tokens or x.tag not in ("", "html", "body", "div") else 0.0 for s, x in zip(score, nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i].parent] += max(worth[i], 0.0)
    keep = [True] * len(nodes)
    for i in range(1, len(nodes)):
        keep[i] = keep[nodes[i].parent] and worth[i] > 0
    return keep


def extract(model, pages: list[str]) -> list[str]:
    """Main text of each page, one line per block."""
    parsed = [parse(p) for p in pages]
    score = boosting.log_odds(model, np.concatenate([features(n) for n in parsed])) if parsed else np.zeros(0)
    out, at = [], 0
    for nodes in parsed:
        keep = decode(nodes, score[at : at + len(nodes)])
        at += len(nodes)
        out.append("\n".join(t for _, t in sorted(t for n, k in zip(nodes, keep) if k for t in n.texts)))
    return out


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the page's article, one line per block, from the whole HTML.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, or one without an article, has an empty text.  An
    input column named ``text`` is replaced and the HTML left out.
    """
    model = trained()
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*rest, F.col(html_col).alias("text"))

    def run(batches):
        for batch in batches:
            pages = [p or "" for p in batch["text"].to_pylist()]
            texts = [t for lo in range(0, len(pages), 64) for t in extract(model, pages[lo : lo + 64])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return map_arrow(rows, run, rows.schema)
