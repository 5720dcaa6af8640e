"""Made-up web pages with known main text, to fit and to test the extraction of main text.

Every page is a random arrangement of the parts that sites have: menus, banners,
notices, adverts, an article with things put between its paragraphs, reader
comments, side columns and footers, marked up by element names, by class names or by
neither. Main text starts with ``MAIN``, a character from the private-use area.
"""

from __future__ import annotations

import random

MAIN = ""
LETTERS = "eeeeaaaiioouunnrrssttlldcmpbhgfvykéüñ"

#: Ways to mark up each kind of part: element name and class or id words.
MARKUP = {
    "menu": [("nav", ""), ("nav", "main-nav"), ("div", "menu"), ("div", "navbar"), ("ul", "nav"), ("div", "breadcrumbs"), ("div", "toolbar")],
    "header": [("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"), ("div", "top-banner")],
    "footer": [("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"), ("section", "bottom")],
    "side": [("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related-posts"), ("section", "widget"), ("div", "recommended")],
    "advert": [("div", "ad"), ("div", "ads"), ("aside", "advert"), ("div", "sponsored"), ("div", "promo"), ("section", "advertisement")],
    "notice": [("div", "cookie-notice"), ("div", "consent"), ("div", "notice"), ("section", "alert"), ("div", "popup"), ("p", "warning"), ("div", "disclaimer")],
    "form": [("form", ""), ("form", "search"), ("div", "newsletter"), ("form", "login"), ("div", "subscribe"), ("form", "contact")],
    "share": [("div", "share"), ("ul", "social"), ("div", "share-buttons"), ("div", "tags")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "comments"), ("section", "discussion"), ("div", "replies")],
    "article": [("article", ""), ("article", "post"), ("main", ""), ("div", "article"), ("div", "entry-content"), ("div", "content"), ("div", "story"), ("section", "text"), ("div", "")],
    "wrapper": [("div", "wrapper"), ("div", "container"), ("div", "row"), ("main", ""), ("div", "page"), ("section", ""), ("div", "")],
}


class Page:
    """One random page; ``html`` is the whole of it."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.named = self.rng.random() < 0.9  # whether parts have telling names
        self.stops = self.rng.random() < 0.8  # whether sentences end in full stops
        self.html = self._page()

    def words(self, least: int, most: int) -> str:
        pick = self.rng
        words = ["".join(pick.choices(LETTERS, k=pick.randint(1, 9))) for _ in range(pick.randint(least, most))]
        for i in range(0, len(words), pick.randint(6, 15)):
            words[i] = words[i].capitalize()
            if self.stops and i:
                words[i - 1] += pick.choice([".", ".", ".", ",", "?", "!"])
        return " ".join(words) + ("." if self.stops and len(words) > 5 else "")

    def part(self, kind: str, content: str) -> str:
        tag, name = self.rng.choice(MARKUP[kind])
        if not self.named:
            tag, name = ("div" if tag in ("nav", "header", "footer", "aside", "main", "article") else tag), f"x{self.rng.randrange(999)}"
        label = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{label}>{content}</{tag}>"

    def links(self, least: int, most: int) -> str:
        one = lambda: f'<a href="/{self.rng.randrange(999)}">{self.words(1, 5)}{self.rng.choice(["", "", ",", "."])}</a>'
        style = self.rng.choice(["<li>{}</li>", "{} ", "<div>{}</div>", "{} | "])
        found = "".join(style.format(one()) for _ in range(self.rng.randint(least, most)))
        return f"<ul>{found}</ul>" if style.startswith("<li") else found

    def plain(self, least: int = 2, most: int = 40) -> str:
        return "".join(self.rng.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<span>{}</span>"]).format(self.words(least, most))
                       for _ in range(self.rng.randint(1, 2)))

    def aside(self, kind: str) -> str:
        """A part that is not main text."""
        pick = self.rng
        if kind == "comments":
            one = lambda: pick.choice(["<li>{}</li>", '<div class="comment">{}</div>', "<article>{}</article>", "<p>{}</p>"]).format(
                f"<b>{self.words(1, 2)}</b> <p>{self.words(3, 60)}</p>")
            return self.part(kind, f"<h3>{self.words(1, 3)}</h3>" * pick.randint(0, 1) + "".join(one() for _ in range(pick.randint(1, 8))))
        if kind == "form":
            return self.part(kind, f"<label>{self.words(1, 4)}</label><input>{self.plain(1, 20)}<button>{self.words(1, 2)}</button>")
        heading = f"<h{pick.randint(2, 4)}>{self.words(1, 4)}</h3>" * (pick.random() < 0.3)
        content = self.links(2, 12) if kind in ("menu", "share") or pick.random() < 0.4 else self.plain()
        return self.part(kind, heading + content)

    def main(self) -> str:
        pick, parts = self.rng, []
        text = lambda least, most: MAIN + self.words(least, most)
        title = f"<h1>{text(2, 12)}</h1>"
        parts.append(f"<header>{title}</header>" if pick.random() < 0.2 else title if pick.random() < 0.85 else "")
        longest = pick.choice([12, 60, 150])
        for _ in range(pick.choice([1, 2, 4, 8, 16, 30])):
            style = pick.random()
            if style < 0.75:
                inner = text(3, longest)
                if pick.random() < 0.3:
                    inner += f' <a href="/x">{self.words(1, 4)}</a> <b>{self.words(1, 3)}</b> {self.words(1, 9)}'
                parts.append(f"<p>{inner}</p>" if pick.random() < 0.9 else f"<div>{inner}</div>")
            elif style < 0.83:
                parts.append(f"<h2>{text(1, 7)}</h2>")
            elif style < 0.9:
                parts.append("<ul>" + "".join(f"<li>{text(1, 15)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
            elif style < 0.94:
                parts.append(f"<blockquote>{text(5, 40)}</blockquote>")
            elif style < 0.97:
                parts.append("<table>" + f"<tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr>" * pick.randint(1, 4) + "</table>")
            else:
                parts.append(f"<pre>{text(3, 30)}</pre>")
            if pick.random() < 0.07:
                parts.append(self.aside(pick.choice(["advert", "notice", "form", "share", "side"])))
        if pick.random() < 0.2:
            parts.append(self.aside(pick.choice(["comments", "share", "footer"])))
        return self.part("article", "".join(parts))

    def _page(self) -> str:
        pick = self.rng
        some = lambda kinds, most: [self.aside(pick.choice(kinds)) for _ in range(pick.randint(0, most))]
        before = some(["menu", "header", "notice", "advert", "form"], 5)
        after = some(["comments", "side", "advert", "share", "footer", "notice", "form", "menu"], 5)
        if pick.random() < 0.7:
            after.append(self.aside("footer"))
        middle = [self.main()]
        if pick.random() < 0.6:
            middle = some(["menu", "side", "advert"], 1) + middle + some(["comments", "side", "advert"], 2)
            for _ in range(pick.randint(1, 3)):
                middle = [self.part("wrapper", "".join(middle))]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before + middle + after)}</body></html>"
