"""Generated web pages whose main text is known, to train the extraction on.

Pages are put together from the usual parts: an article under one of many
wrappers, and menus, banners, notices, adverts, forms, link lists and
reader comments around and inside it.  Words are random syllables, so a
model can learn nothing but structure.  Elements of the main text carry the
attribute ``data-main``, which is no feature.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co de er fa ga hi in jo ka le mo ne on pa qui re so ti un ve wa za".split()
MARK = "data-main"

# Names that sites give the parts of their pages; the article's come first.
ARTICLE = ["article-body", "post", "entry-content", "content", "main-content", "story", "text", "page", ""]
PARTS = {
    "menu": ["nav", "menu", "navbar", "main-menu", "breadcrumb", "navigation", "topnav", ""],
    "header": ["header", "site-header", "masthead", "top", "banner", ""],
    "footer": ["footer", "site-footer", "bottom", "legal", "copyright", ""],
    "side": ["sidebar", "aside", "widget", "side-column", "related", "recommended", ""],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner-ad", "advertisement"],
    "notice": ["cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "newsletter"],
    "comments": ["comments", "comment-list", "discussion", "replies", "disqus", "responses"],
    "share": ["share", "social", "tools", "tags", "meta", "byline"],
}
TAGS = {"menu": ["nav", "nav", "div", "ul"], "header": ["header", "header", "div"], "footer": ["footer", "footer", "div"],
        "side": ["aside", "aside", "div", "section"], "advert": ["div", "div", "aside", "ins"],
        "notice": ["div", "div", "section", "dialog"], "comments": ["section", "div", "ol"], "share": ["div", "ul"]}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    for i in range(rng.randint(3, 12), len(words), rng.randint(6, 15)):
        words[i] += rng.choice(".,.;")
    return " ".join(words).capitalize()


def _named(rng: random.Random, names: list[str]) -> str:
    name = rng.choice(names)
    return f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""


def _links(rng: random.Random, count: int) -> str:
    items = [f'<a href="/{i}">{_words(rng, 1, 3)}</a>' for i in range(count)]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)


def _part(rng: random.Random, kind: str) -> str:
    tag = rng.choice(TAGS[kind])
    prose = lambda low, high: f"<p>{_words(rng, low, high)}</p>" if rng.random() < 0.6 else _words(rng, low, high)
    inside = {
        "menu": lambda: _links(rng, rng.randint(3, 10)),
        "header": lambda: f"<h1>{_words(rng, 1, 4)}</h1>" * (rng.random() < 0.4) + _links(rng, rng.randint(0, 6)),
        "footer": lambda: f"&copy; {_words(rng, 3, 25)}" + _links(rng, rng.randint(0, 6)) * (rng.random() < 0.5),
        "side": lambda: f"<h3>{_words(rng, 1, 4)}</h3>" + (_links(rng, rng.randint(2, 8)) if rng.random() < 0.7 else prose(5, 40)),
        "advert": lambda: prose(3, 30) + f'<a href="/x">{_words(rng, 1, 3)}</a>' * (rng.random() < 0.5),
        "notice": lambda: prose(5, 40) + "<button>Ok</button>" * (rng.random() < 0.6),
        "comments": lambda: f"<h3>{_words(rng, 1, 2)}</h3>" + "".join(
            f'<div class="{rng.choice(["comment", "reply", ""])}"><p>{_words(rng, 3, 80)}</p></div>' for _ in range(rng.randint(1, 6))),
        "share": lambda: _links(rng, rng.randint(2, 5)) if rng.random() < 0.6 else _words(rng, 2, 6),
    }[kind]()
    names = PARTS[kind] if tag in ("div", "ul", "section", "ol", "ins") else [*PARTS[kind], "", ""]
    if tag in ("div", "ul", "section", "ol"):
        names = [n for n in names if n]
    return f"<{tag}{_named(rng, names)}>{inside}</{tag}>"


def _article(rng: random.Random) -> str:
    blocks = [f"<h1 {MARK}>{_words(rng, 2, 30)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 15])):
        kind = rng.random()
        if kind < 0.75:
            link = f' <a href="/y">{_words(rng, 1, 4)}</a> {_words(rng, 1, 9)}' if rng.random() < 0.3 else ""
            start = rng.choice(["", "", "", "<b>", "<i>"])
            blocks.append(f"<p {MARK}>{start}{_words(rng, 1, 120)}{link}" + rng.choice(["</p>", "</p>", "<br>"]))
        elif kind < 0.85:
            blocks.append(f"<h2 {MARK}>{_words(rng, 1, 8)}</h2>")
        elif kind < 0.93:
            blocks.append(f"<ul {MARK}>" + "".join(f"<li {MARK}>{_words(rng, 1, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        else:
            blocks.append(f"<blockquote {MARK}><p {MARK}>{_words(rng, 5, 50)}</p></blockquote>")
    for kind in ("advert", "share", "side", "notice", "comments"):
        if rng.random() < 0.12:
            blocks.insert(rng.randint(min(1, len(blocks)), len(blocks)), _part(rng, kind))
    body = "".join(blocks) or f"<p {MARK}>{_words(rng, 1, 30)}</p>"
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    names = ARTICLE if tag in ("article", "main") or rng.random() < 0.3 else ARTICLE[:-1]
    return f"<{tag}{_named(rng, names)} {MARK}>{body}</{tag}>"


def sample_page(rng: random.Random) -> str:
    """One page as HTML."""
    some = lambda kind, share: _part(rng, kind) if rng.random() < share else ""
    before = [some("notice", 0.3), some("header", 0.5), some("menu", 0.7), some("advert", 0.4), some("side", 0.2)]
    after = [some("share", 0.2), some("comments", 0.3), some("side", 0.4), some("advert", 0.2), some("notice", 0.1), some("footer", 0.85)]
    if rng.random() < 0.3:
        rng.shuffle(before)
    middle = _article(rng)
    bare = rng.random() < 0.06
    if bare:  # an article without any element around it
        middle = "<br><br>".join(f"<span {MARK}>{_words(rng, 15, 120)}</span>" for _ in range(rng.randint(1, 5)))
    else:  # or a word or a line that stands outside of all parts
        for around in (before, after):
            if rng.random() < 0.2:
                stray = _words(rng, 1, 8)
                around.insert(rng.randint(0, len(around)), rng.choice([stray, f'<a href="#z">{stray}</a>', f"&copy; {stray}"]))
    if rng.random() < 0.08:
        return f"<html><body>{middle}</body></html>"
    if not bare and rng.random() < 0.3:
        cut = rng.randint(0, len(before))
        middle, before = f'<div class="{rng.choice(["wrapper", "container", "row", "page"])}">' + "".join(before[cut:]) + middle + after[0] + after[1] + "</div>", before[:cut]
        after = after[2:]
    return "<html><head><title>x</title></head><body>" + "".join([*before, middle, *after]) + "</body></html>"
