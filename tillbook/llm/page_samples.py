"""Made-up labelled web pages from which the text extractor learns.

An element with ``data-main="1"`` is part of the main text and one with ``data-main="0"``
is not; elements without the mark take it from the closest element above that has one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

WORDS = "the of and to in is that for was with on as by at from report city water music market river school team light paper".split()


def _text(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(least, most))).capitalize() + rng.choice([".", ".", "!", "", "?"])


def _links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/{rng.randrange(99)}">{_text(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
    return f"<ul>{items}</ul>"


def _main_block(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.62:
        text = _text(rng, 1, rng.choice([4, 12, 60, 150]))
        if rng.random() < 0.25:
            text += f' <a href="/a">{_text(rng, 1, 4)}</a> <b>{_text(rng, 1, 4)}</b>'
        return f"<p>{text}</p>"
    if kind < 0.75:
        tag = rng.choice(["h2", "h3", "h4"])
        return f"<{tag}>{_text(rng, 1, 8)}</{tag}>"
    if kind < 0.85:
        items = "".join(f"<li>{_text(rng, 1, 20)}</li>" for _ in range(rng.randint(1, 6)))
        return f"<{(tag := rng.choice(['ul', 'ol']))}>{items}</{tag}>"
    if kind < 0.9:
        return f"<blockquote><p>{_text(rng, 5, 40)}</p></blockquote>"
    if kind < 0.94:
        return f"<pre><code>{_text(rng, 3, 30)}</code></pre>"
    if kind < 0.97:
        rows = "".join(f"<tr><td>{_text(rng, 1, 3)}</td><td>{_text(rng, 1, 6)}</td></tr>" for _ in range(3))
        return f"<table>{rows}</table>"
    return f"<figure><img src='/i.png'><figcaption>{_text(rng, 2, 12)}</figcaption></figure>"


# Parts of a page that are not its main text: element, class or id, content.
OTHER: list[tuple[list[str], list[str], Callable[[random.Random], str]]] = [
    (["nav", "div", "ul"], ["nav", "menu", "main-menu", "navigation", "navbar", "breadcrumb", "toc", "pagination", ""], _links),
    (["header", "div"], ["header", "site-header", "masthead", "topbar", "logo", ""], lambda r: f"<h1>{_text(r, 1, 4)}</h1>" * r.randint(0, 1) + f"<p>{_text(r, 1, 9)}</p>"),
    (["footer", "div"], ["footer", "site-footer", "copyright", "legal", ""], lambda r: f"&copy; {_text(r, 2, 25)}"),
    (["aside", "div", "section"], ["sidebar", "side-bar", "widget", "related", "related-posts", "recommended", "popular", "rail"],
     lambda r: f"<h3>{_text(r, 1, 4)}</h3>" + (_links(r) if r.random() < 0.6 else f"<p>{_text(r, 5, 60)}</p>")),
    (["div", "section", "aside", "ins"], ["ad", "ads", "advert", "advertisement", "banner-ad", "sponsored", "sponsor", "promo", "promotion"],
     lambda r: r.choice([f"<p>{_text(r, 3, 40)}</p>", _text(r, 3, 40)])),
    (["div", "section", "dialog"], ["cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "paywall"],
     lambda r: f"<p>{_text(r, 5, 40)}</p><button>{_text(r, 1, 2)}</button>"),
    (["form", "div"], ["newsletter", "subscribe", "signup", "search", "login", "contact-form", ""],
     lambda r: f"<form><label>{_text(r, 1, 4)}</label><input><button>{_text(r, 1, 2)}</button></form>"),
    (["div", "section", "ol"], ["comments", "comment-list", "comment", "disqus", "replies", "responses", "discussion"],
     lambda r: f"<h3>{_text(r, 1, 3)}</h3>" + "".join(f"<div class='comment'><p>{_text(r, 3, 60)}</p></div>" for _ in range(r.randint(1, 5)))),
    (["div", "ul", "p"], ["share", "social", "share-buttons", "tags", "meta", "byline", "author-box"], _links),
]


def _other_block(rng: random.Random) -> str:
    tags, names, content = rng.choice(OTHER)
    tag, name = rng.choice(tags), rng.choice(names)
    if tag in ("div", "ul", "section", "p", "ol") and not name:
        tag = tags[0]
    mark = f' {rng.choice(["class", "class", "id"])}="{name}"' if name and (tag not in ("nav", "footer", "aside") or rng.random() < 0.5) else ""
    return f'<{tag}{mark} data-main="0">{content(rng)}</{tag}>'


def sample_page(rng: random.Random) -> str:
    """One page: a main text with other parts around and sometimes inside it."""
    blocks = [f"<h1>{_text(rng, 2, 12)}</h1>"] * (rng.random() < 0.8) + [_main_block(rng) for _ in range(rng.randint(1, 14))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(1, len(blocks)), _other_block(rng))
    tag, name = rng.choice([("article", ""), ("article", "post"), ("article", "article"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"),
                            ("div", "post-content"), ("div", "entry-content"), ("section", "story"), ("div", "main"), ("div", "text")])
    mark = f' class="{name}"' if name else ""
    main = f'<{tag}{mark} data-main="1">{"".join(blocks)}</{tag}>'
    for _ in range(rng.choice([0, 0, 1, 2])):
        main = f'<div class="{rng.choice(["wrapper", "container", "row", "page", "layout"])}">{main}{_other_block(rng) if rng.random() < 0.4 else ""}</div>'
    before = "".join(_other_block(rng) for _ in range(rng.randint(0, 4)))
    after = "".join(_other_block(rng) for _ in range(rng.randint(0, 4)))
    return f'<html><head><title>{_text(rng, 1, 8)}</title></head><body data-main="0">{before}{main}{after}</body></html>'


def sample_pages(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [sample_page(rng) for _ in range(count)]


def _name(rng: random.Random, known: list[str], unknown: float = 0.4) -> str:
    """A class or id: one of the known names, or one that says nothing."""
    if rng.random() < unknown:
        return rng.choice(["", "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8)))])
    return rng.choice(known)


def _sources(rng: random.Random) -> str:
    """A list of linked sources, as it stands in or below a text."""
    items = "".join(f'<li><a href="/{rng.randrange(99)}">{_text(rng, 3, 14)}</a></li>' for _ in range(rng.randint(1, 6)))
    return f"<{(tag := rng.choice(['ul', 'ol']))}>{items}</{tag}>"


def _opening(rng: random.Random) -> str:
    """The head of an article with its title and perhaps an introduction."""
    mark = f' class="{name}"' if (name := _name(rng, ["entry-header", "post-header", "article-header", "headline", "title"])) else ""
    return f"<header{mark}><h1>{_text(rng, 2, 12)}</h1>" + f"<p>{_text(rng, 6, 40)}</p>" * (rng.random() < 0.6) + "</header>"


def _comments(rng: random.Random) -> str:
    """What readers wrote: a heading and a block for each of them."""
    tag, name, who = rng.choice(["div", "div", "li", "article"]), _name(rng, ["comment", "reply", "item", "feedback"]), rng.random() < 0.5
    items = "".join(f'<{tag} class="{name}">' + f"<b>{_text(rng, 1, 2)}</b>" * who + f"<p>{_text(rng, 3, 60)}</p></{tag}>" for _ in range(rng.randint(1, 6)))
    return f"<h3>{_text(rng, 1, 4)}</h3>" + (f"<ol>{items}</ol>" if tag == "li" else items)


COMMENTS = (["div", "section"], ["comments", "comment-list", "replies", "responses", "discussion", "feedback", "kommentare", "comentarios", "commentaires"], _comments)


def _varied_other_block(rng: random.Random, unknown: float = 0.3) -> str:
    tags, names, content = rng.choice([*OTHER, COMMENTS])
    # Links and comments show what they are; an advert with running text does so by its name only.
    tag, name = rng.choice(tags), _name(rng, names, unknown if content in (_links, _comments) else 0)
    mark = f' {rng.choice(["class", "class", "id"])}="{name}"' if name and (tag not in ("nav", "footer", "aside") or rng.random() < 0.5) else ""
    return f'<{tag}{mark} data-main="0">{content(rng)}</{tag}>'


MAIN_NAMES = ["post", "article", "content", "article-body", "post-content", "entry-content", "story", "main", "text", "inhalt", "beitrag", "artikel",
              "contenido", "articulo", "contenu", "texte"]


def varied_page(rng: random.Random) -> str:
    """A page whose names often say nothing and whose text may have a head of its own, sources, or no element to itself."""
    title = [f"<h1>{_text(rng, 2, 12)}</h1>"] * (rng.random() < 0.8)
    blocks = title + [_sources(rng) if rng.random() < 0.12 else _main_block(rng) for _ in range(rng.randint(1, 14))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(1, len(blocks)), _varied_other_block(rng, unknown=0))
    if rng.random() < 0.2:
        blocks[:len(title)] = [_opening(rng)]
    tag = rng.choice(["article", "article", "article", "main", "div", "div", "div", "section", "td", ""])
    name = _name(rng, MAIN_NAMES, 0.6 if tag in ("article", "main") else 0.4)
    mark = f' class="{name}"' if name else ""
    if tag:
        main = f'<{tag}{mark} data-main="1">{"".join(blocks)}</{tag}>'
    else:  # the text stands directly among the other parts
        main = "".join(re.sub(r"^<(\w+)(?![^>]*data-main)", r'<\1 data-main="1"', block) for block in blocks)
    if tag == "td":
        main = f"<table><tr><td>{_links(rng)}</td>{main}</tr></table>"
    for _ in range(rng.choice([0, 0, 1, 2])):
        main = f'<div class="{_name(rng, ["wrapper", "container", "row", "page", "layout"])}">{main}{_varied_other_block(rng) if rng.random() < 0.4 else ""}</div>'
    before = "".join(_varied_other_block(rng) for _ in range(rng.randint(0, 4)))
    after = "".join(_varied_other_block(rng) for _ in range(rng.randint(0, 4)))
    return f'<html><head><title>{_text(rng, 1, 8)}</title></head><body data-main="0">{before}{main}{after}</body></html>'


def varied_pages(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [varied_page(rng) for _ in range(count)]
