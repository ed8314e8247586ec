"""Labelled web pages in many layouts, for the main-text model to learn from.

Pages in the wild don't say which of their blocks is the article. These do, because they are composed
here: an article among menus, notices, adverts, forms, sidebars and comments, in the elements and under
the class names that are usual on the web, and sometimes under none. Their words mean nothing; the
model looks only at lengths, links, punctuation, names and places.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Class names and ids by the part of the page that they usually mark.
NAMES = {
    "main": "content main article post entry story text body post-content entry-content article-body main-content page-content single",
    "menu": "nav menu navbar navigation topnav main-menu breadcrumb breadcrumbs pagination pager tabs toolbar links skip-link",
    "head": "header masthead banner top site-header page-header logo branding topbar",
    "foot": "footer site-footer bottom copyright colophon legal page-footer credits",
    "side": "sidebar aside widget rail secondary related recommended popular trending more-stories tags categories archive toc",
    "note": "notice cookie cookie-banner alert consent gdpr message warning popup modal overlay announcement disclaimer privacy paywall",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense banner-ad ad-slot teaser affiliate",
    "form": "form search newsletter subscribe signup login contact-form search-form subscription",
    "talk": "comment comments comment-list discussion replies reply respond responses disqus reader-comments thread feedback reviews",
    "share": "share social sharing social-links share-buttons meta byline author-box actions tools",
}
ELEMENTS = {"main": ["article", "main", "section", "div", "div"], "menu": ["nav", "nav", "div", "ul"], "head": ["header", "div"],
            "foot": ["footer", "footer", "div"], "side": ["aside", "aside", "div", "section"], "note": ["div", "div", "section", "aside"],
            "advert": ["div", "div", "aside", "section", "p"], "form": ["form", "form", "div"], "talk": ["section", "div", "div", "ol"],
            "share": ["div", "ul", "p"]}


class Layout:
    """One page under construction; ``main`` collects the article's blocks."""

    def __init__(self, rnd: random.Random):
        self.rnd, self.main = rnd, []
        self.named = rnd.random() < 0.9

    def words(self, low: int, high: int) -> str:
        """Sentences of invented words; short ones are as common as long ones."""
        rnd, out = self.rnd, []
        for _ in range(int(low * (high / low) ** rnd.random() + 0.5)):
            out.append("".join(rnd.choices("aeinorstlu", k=rnd.randint(1, 11))) + (rnd.choice(".,.?!") if rnd.random() < 0.12 else ""))
        return " ".join(out).capitalize() + ("." if rnd.random() < 0.8 and len(out) > 3 else "")

    def wrap(self, part: str, inner: str, element: str | None = None) -> str:
        element = element or self.rnd.choice(ELEMENTS[part])
        if not self.named or (element not in ("div", "section", "ul", "ol", "p") and self.rnd.random() < 0.6):
            return f"<{element}>{inner}</{element}>"
        name = self.rnd.choice(NAMES[part].split())
        return f'<{element} {self.rnd.choice(["class", "class", "id"])}="{name}">{inner}</{element}>'

    def links(self, low: int, high: int) -> str:
        found = [f'<a href="#">{self.words(1, 5)}</a>' for _ in range(self.rnd.randint(low, high))]
        return f"<ul><li>{'</li><li>'.join(found)}</li></ul>" if self.rnd.random() < 0.7 else " | ".join(found)

    def prose(self, low: int, high: int, most: int) -> str:
        return "".join(f"<p>{self.words(low, high)}</p>" for _ in range(self.rnd.randint(1, most)))

    def keep(self, element: str, text: str) -> str:
        """A block of the article, sometimes with a link or bold words in it."""
        self.main.append(text)
        first, _, rest = text.partition(" ")
        shown = self.rnd.choice([text, text, text, f'<a href="#">{first}</a> {rest}', f"<b>{first}</b> {rest}"]) if rest else text
        return f"<{element}>{shown}</{element}>"

    def article(self) -> str:
        rnd = self.rnd
        title = self.keep(rnd.choice(["h1", "h1", "h2"]), self.words(2, 14))
        blocks = [f"<header>{title}</header>" if rnd.random() < 0.15 else title]
        for _ in range(int(30 ** rnd.random())):
            kind = rnd.random()
            if kind < 0.8:
                blocks.append(self.keep("p", self.words(1, 300)))
            elif kind < 0.86:
                blocks.append(self.keep(rnd.choice(["h2", "h3"]), self.words(1, 9)))
            elif kind < 0.92:
                blocks.append(f"<ul>{''.join(self.keep('li', self.words(1, 25)) for _ in range(rnd.randint(2, 6)))}</ul>")
            elif kind < 0.95:
                blocks.append(f"<blockquote>{self.keep('p', self.words(5, 40))}</blockquote>")
            elif kind < 0.97:
                cells = ["".join(self.keep("td", self.words(1, 4)) for _ in range(3)) for _ in range(3)]
                blocks.append(f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>")
            else:
                blocks.append(self.keep("pre", self.words(3, 30)))
        for part in ("advert", "form", "share", "side", "note"):
            if rnd.random() < 0.12:
                blocks.insert(rnd.randint(1, len(blocks)), self.other(part))
        return self.wrap("main", "".join(blocks))

    def other(self, part: str) -> str:
        """A part that isn't the article."""
        rnd = self.rnd
        if part == "menu":
            inner = self.links(2, 12)
        elif part == "form":
            inner = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>" + (self.prose(3, 15, 1) if rnd.random() < 0.4 else "")
        elif part == "talk":
            each = [f"<{rnd.choice(['h4', 'cite', 'p'])}>{self.words(1, 3)}</p>{self.prose(2, 80, 2)}" for _ in range(int(12 ** rnd.random()))]
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(self.wrap("talk", e, rnd.choice(["div", "li"])) for e in each)
        elif part == "side":
            inner = f"<h3>{self.words(1, 4)}</h3>" + (self.links(3, 10) if rnd.random() < 0.7 else self.prose(4, 40, 2))
        elif part == "foot":
            inner = f"&copy; {self.words(1, 20)}" + (self.links(2, 8) if rnd.random() < 0.5 else "")
        elif part == "head":
            inner = self.words(1, 6) + (self.other("menu") if rnd.random() < 0.6 else "") + (self.other("form") if rnd.random() < 0.3 else "")
        elif part == "share":
            inner = self.links(2, 5) if rnd.random() < 0.6 else self.words(2, 8)
        else:
            inner = self.words(2, 50) if rnd.random() < 0.6 else self.prose(3, 40, 3)
        return self.wrap(part, inner)

    def page(self) -> str:
        rnd = self.rnd

        def some(*parts: str) -> list[str]:
            return [self.other(p) for p in parts if rnd.random() < 0.45]

        core = [*some("advert", "note"), self.article(), *some("share", "advert", "talk", "side")]
        if rnd.random() < 0.5:
            core = [*some("side"), f'<div class="{rnd.choice(["wrap", "container", "row", "column", "page", "inner"])}">{"".join(core)}</div>', *some("side")]
        body = [*some("note", "head", "menu", "advert"), *core, *some("advert", "form", "note", "foot", "foot")]
        return f"<html><head><title>{self.words(2, 12)}</title></head><body>{''.join(body)}</body></html>"


def labelled_pages(count: int, seed: int = 11) -> Iterator[tuple[str, set[str]]]:
    """Pages, each with the blocks of its main text."""
    rnd = random.Random(seed)
    for _ in range(count):
        layout = Layout(rnd)
        page = layout.page()
        yield page, set(layout.main)
