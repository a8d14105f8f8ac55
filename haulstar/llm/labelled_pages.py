"""Labelled web pages to train the content model on, laid out like common sites.

The pages are made up: filler words in layouts drawn at random, with menus,
notices, adverts, forms, sidebars and comments before, beside, inside and after
the article. Some have their text directly in the body. The draw is seeded, so every training gives the same model.
"""

from __future__ import annotations

from random import Random

#: Names that sites give to the element around an article.
CONTENT_NAMES = ["article", "article-body", "post", "post-content", "entry-content", "story", "main-content", "content", "text", "page-body"]
#: Elements beside the article: tags, and the names sites give them.
OTHER_PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "breadcrumbs", "toc", "pagination", "tabs", "links"]),
    "header": (["header", "div"], ["header", "masthead", "banner", "topbar", "site-header", "logo"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "colophon", "bottom"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "related", "widget", "recommended", "popular", "trending", "more-stories"]),
    "notice": (["div", "section", "dialog", "aside"], ["cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "message"]),
    "advert": (["div", "aside", "ins", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad", "sponsor"]),
    "form": (["form", "div"], ["newsletter", "subscribe", "signup", "search", "login", "contact-form"]),
    "comments": (["section", "div", "ol", "aside"], ["comments", "comment-list", "comment", "replies", "discussion", "disqus", "respond", "reviews"]),
    "share": (["div", "ul"], ["share", "social", "sharing", "follow", "tags", "author-bio"]),
}


def _words(rng: Random, low: int, high: int) -> str:
    return " ".join("lorem"[: rng.randint(2, 5)] for _ in range(rng.randint(low, high)))


def _prose(rng: Random, low: int, high: int) -> str:
    """Words of an article, some of them links; now and then all of them."""
    share = rng.choice([0, 0, 0, 0.1, 0.3]) if rng.random() < 0.9 else 1
    text = _words(rng, low, high)
    return " ".join(f'<a href="#">{part}</a>' if rng.random() < share else part for part in text.split(" ")) if share < 1 else f'<a href="#">{text}</a>'


def _part(rng: Random, kind: str) -> str:
    tags, names = OTHER_PARTS[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    named = f' {rng.choice(["class", "id"])}="{name}"' if tag in ("div", "section", "ul", "ol") or rng.random() < 0.5 else ""
    if kind in ("menu", "share"):
        inner = "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
    elif kind == "comments":
        item = "li" if tag == "ol" else rng.choice(["div", "article"])
        inner = "<h3>Comments</h3>" * (tag != "ol") + "".join(
            f'<{item} class="comment"><p>{_words(rng, 3, 60)}</p></{item}>' for _ in range(rng.randint(1, 6)))
    elif kind == "sidebar":
        inner = f"<h3>{_words(rng, 1, 4)}</h3><ul>" + "".join(
            f'<li><a href="#">{_words(rng, 3, 9)}</a></li>' for _ in range(rng.randint(2, 8))) + f"</ul><p>{_words(rng, 3, 30)}</p>"
    elif kind == "form":
        inner = f"<p>{_words(rng, 2, 15)}</p><input><div>{_words(rng, 1, 3)}</div>"
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<h2>{}</h2>", "<div>{}</div>"]).format(_words(rng, 2, 40))
    return f'<{tag}{named} data-content="false">{inner}</{tag}>'


def _blocks(rng: Random) -> list[str]:
    """The blocks of an article, with other parts among them."""
    longest, n_blocks = rng.choice([(150, 14)] * 7 + [(150, 3), (40, 3), (3, 2)])
    blocks = [f"<h1>{_words(rng, 1, 12)}</h1>"]
    if rng.random() < 0.3:
        blocks = [f"<header>{blocks[0]}<p>{_words(rng, 2, 8)}</p></header>"]
    for _ in range(rng.randint(1, n_blocks)):
        kind = rng.random()
        blocks.append(
            f"<p>{_prose(rng, 1, longest)}</p>" if kind < 0.75
            else f"<h2>{_words(rng, 1, 8)}</h2>" if kind < 0.83
            else "<ul>" + "".join(f"<li>{_prose(rng, 2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>" if kind < 0.89
            else f"<blockquote><p>{_prose(rng, 5, 60)}</p></blockquote>" if kind < 0.93
            else f"<table><tr><th>{_words(rng, 1, 3)}</th><td>{_words(rng, 1, 6)}</td></tr></table>" if kind < 0.95
            else f"<figure><figcaption>{_words(rng, 3, 15)}</figcaption></figure>" if kind < 0.97
            else f"<div>{_prose(rng, 5, 90)}</div>" if kind < 0.98
            else f"<pre>{_words(rng, 5, 40)}</pre>")
    for kind in ("advert", "share", "sidebar", "comments", "form", "notice", "menu"):
        if rng.random() < 0.12:
            blocks.insert(rng.randint(1, len(blocks)), _part(rng, kind))
    return blocks


def _article(rng: Random) -> str:
    blocks = _blocks(rng)
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    named = f' {rng.choice(["class", "id"])}="{rng.choice(CONTENT_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    return f'<{tag}{named} data-content="true">{"".join(blocks)}</{tag}>'


def _bare_body(rng: Random) -> str:
    """A page whose text lies directly in the body, as in old and hand-written pages; at times nothing else is there."""
    blocks = [_prose(rng, 1, rng.choice([5, 200])) + rng.choice(["", "<br><br>", "<hr>"]) for _ in range(rng.randint(1, 8))]
    kind = rng.random()
    if kind < 0.4:
        blocks = _blocks(rng)[rng.randint(0, 1):]
    elif kind < 0.7:
        blocks = [b for pair in zip(blocks, _blocks(rng)) for b in pair]
    before, after = ([_part(rng, k) for k in kinds if rng.random() < 0.3] for kinds in (("header", "menu"), ("comments", "menu", "footer")))
    return f'<body data-content="true">{"".join([*before, *blocks, *after])}</body>'


def labelled_pages(n: int = 1500, seed: int = 11) -> list[str]:
    """``n`` pages whose article has ``data-content="true"`` and whose other parts ``"false"``."""
    rng, pages = Random(seed), []
    for _ in range(n):
        if rng.random() < 0.15:
            pages.append(_bare_body(rng))
            continue
        before = [_part(rng, k) for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
        after = [_part(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "menu", "notice", "footer") if rng.random() < 0.5]
        body = "".join(before) + _article(rng) + "".join(after)
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "site", "row", "layout"])}">{body}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body>{body}</body></html>")
    return pages
