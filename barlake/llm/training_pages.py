"""Labelled web pages to learn text extraction from.

The pages are composed at random from the parts that sites are made of, under
the element and class names in common use, so labels come for free.  Their
words are made up.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Marks a block of main text in a composed page.
MARK = "\ue000"

# Class and id names that sites give to the parts of a page.
MAIN_NAMES = "content article post entry story text body main page"
ASIDE_NAMES = {
    "nav": "nav menu navigation navbar breadcrumb breadcrumbs links tabs",
    "header": "header masthead banner top branding logo",
    "footer": "footer bottom copyright legal imprint",
    "aside": "sidebar aside widget related recommended popular trending more share social tags",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies notice consent gdpr banner alert popup modal overlay message",
    "form": "form search newsletter subscribe signup login contact",
    "comments": "comments comment replies reply discussion responses respond disqus",
}
_TAGS = {"nav": ("nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "div"),
         "aside": ("aside", "div", "section"), "ad": ("div", "aside", "section"), "notice": ("div", "section", "dialog"),
         "form": ("form", "div"), "comments": ("section", "div", "ol")}


def training_pages(count: int, seed: int = 5) -> Iterator[str]:
    """Composed pages; every block of main text begins with :data:`MARK`."""
    rng = random.Random(seed)
    for _ in range(count):
        yield _page(rng)


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 10))) for _ in range(rng.randint(least, most))]
    marks = rng.choices(["", ",", "."], [12, 1, 1], k=len(words))
    return " ".join(w + m for w, m in zip(words, marks, strict=True)).capitalize()


def _prose(rng: random.Random) -> str:
    return _words(rng, *rng.choice([(1, 4), (5, 30), (20, 120), (20, 120)])) + rng.choice([".", ".", ".", "", "!"])


def _page(rng: random.Random) -> str:
    before = rng.sample(["nav", "header", "ad", "notice", "form", "aside"], rng.randint(1, 4))
    after = rng.sample(["aside", "ad", "comments", "footer", "form", "notice", "nav"], rng.randint(1, 5))
    inside = rng.sample(["ad", "comments", "aside", "form", "notice"], rng.choice([0, 0, 1, 2]))
    parts = "".join(_part(rng, kind) for kind in before) + _main(rng, inside) + "".join(_part(rng, k) for k in after)
    return f"<html><head><title>{_words(rng, 3, 9)}</title></head><body>{parts}</body></html>"


def _main(rng: random.Random, inside: list[str]) -> str:
    tag = rng.choice(["article", "article", "main", "div", "section"])
    name = "" if tag in ("article", "main") and rng.random() < 0.6 else f' class="{rng.choice(MAIN_NAMES.split())}"'
    blocks = [f"<h1>{MARK}{_words(rng, 2, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [30, 3, 2, 1, 1, 1, 2])[0]
        text = MARK + (_words(rng, 1, 8) if kind == "h2" else _prose(rng))
        if rng.random() < 0.1:
            text += f' <a href="/x">{_words(rng, 1, 4)}</a>'
        wrap = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}.get(kind, "{}")
        blocks.append(wrap.format(f"<{kind}>{text}</{kind}>"))
    for kind in inside:
        blocks.insert(rng.randint(1, len(blocks)), _part(rng, kind))
    return f"<{tag}{name}>{''.join(blocks)}</{tag}>"


def _part(rng: random.Random, kind: str) -> str:
    tag = rng.choice(_TAGS[kind])
    plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
    name = "" if plain else f' {rng.choice(["class", "class", "id"])}="{rng.choice(ASIDE_NAMES[kind].split())}"'
    if kind == "nav":
        items = "".join(f'<li><a href="/{i}">{_words(rng, 1, 3)}</a></li>' for i in range(rng.randint(2, 9)))
        body = items if tag == "ul" else f"<ul>{items}</ul>"
    elif kind == "comments":
        body = "".join(f"<div><p>{_prose(rng)}</p></div>" for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        body = f"<label>{_words(rng, 1, 5)}</label><input><button>{_words(rng, 1, 2)}</button>"
    elif kind == "footer":
        body = rng.choice(["&copy; ", ""]) + _words(rng, 2, 30)
    else:
        body = rng.choice(["{}", "<p>{}</p>", '<a href="/y">{}</a>']).format(_words(rng, 1, 30))
    return f"<{tag}{name}>{body}</{tag}>"
