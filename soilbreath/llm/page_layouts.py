"""Synthetic labelled pages for training the block labeller when no annotated data is available.

Words from a crawl are placed in random layouts: an article surrounded by boilerplate such as menus,
adverts and comments, marked up with semantic tags, descriptive class names or neither. The labels
are known by construction. Content and boilerplate are sampled from the same words, so the labeller
has to learn from structure and context rather than from the topics of a particular crawl.
"""

from collections.abc import Sequence
from random import Random

# Private-use character that labels the enclosing block of a training page as main text.
MAIN_MARK = "\ue000"

# Semantic HTML tag for each page section.
_TAGS = {
    "article": "article",
    "wrapper": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
    "notice": "dialog",
    "advert": "aside",
    "form": "form",
    "comments": "section",
}
# Typical CSS class names for each section, with the most common one first.
_NAMES = {
    "article": "article content post entry story text body prose main-content post-body blog-post",
    "wrapper": "main page wrapper wrap container layout site row col inner app root content grid",
    "menu": "nav navbar navigation menu main-menu breadcrumb breadcrumbs crumbs pagination links",
    "header": "header site-header masthead topbar top-bar top banner logo brand head hdr",
    "footer": "footer site-footer page-footer foot bottom copyright legal colophon contentinfo ftr",
    "sidebar": "sidebar side aside widget rail complementary secondary popular trending side-col",
    "related": "related related-posts recommended teaser more share social sharing tags read-more",
    "notice": "notice cookie cookies cookie-banner consent gdpr alert popup modal overlay dialog",
    "advert": "ad ads advert adverts advertisement advertising adv ad-slot sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search contact",
    "comments": "comments comment comment-list discussion replies reply responses thread feedback",
}
# Page-level wrappers that resemble boilerplate sections.
_MISLEADING_WRAPPERS = (
    "<form>",
    '<div class="layout has-sidebar">',
    '<div class="page with-ads comments-on">',
)
# Stock phrases for each boilerplate section.
_PHRASES = {
    "header": ("Skip to content", "Sign in", "Welcome to our site"),
    "footer": (
        "&copy; All rights reserved.",
        "&copy;",
        "Privacy policy &middot; Terms of use",
    ),
    "sidebar": ("About us", "Most read", "Archives"),
    "related": ("Related articles", "Share this", "Read more"),
    "notice": ("We use cookies to improve your experience.", "Accept all cookies"),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Your email", "Search"),
    "comments": ("Comments", "Leave a reply", "wrote:"),
}
_BOILERPLATE_ABOVE = ("header", "menu", "menu", "notice", "advert", "form", "sidebar")
_BOILERPLATE_INSIDE = (
    "advert",
    "advert",
    "related",
    "form",
    "notice",
    "menu",
    "sidebar",
)
_BOILERPLATE_BELOW = (
    "comments",
    "comments",
    "sidebar",
    "related",
    "advert",
    "form",
    "notice",
    "menu",
)


def generate_synthetic_pages(words: Sequence[str], n_pages: int) -> list[str]:
    """Generate pages with `MAIN_MARK` in each main block. `words` is HTML-escaped running text."""
    return [_PageGenerator(words, Random(seed)).page() for seed in range(n_pages)]


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._tag_rate, self._name_rate = rng.choice(
            [
                (0.9, 0.3),
                (0.9, 0.3),
                (0.5, 1),
                (0, 1),
                (0, 1),
                (0.3, 0.5),
                (0, 0),
                (0, 0),
            ]
        )
        self._paragraph = rng.choice(["<p>{}</p>"] * 4 + ["<div>{}</div>"])

    def page(self) -> str:
        choice = self._random.choice
        sample_parts = self._some_parts
        article = self._article() if self._chance(0.95) else ""
        middle = (
            sample_parts(_BOILERPLATE_ABOVE, choice([0, 0, 1]))
            + article
            + sample_parts(_BOILERPLATE_BELOW, choice([0, 0, 1, 2]))
        )
        for _ in range(choice([0, 0, 1, 2])):
            middle = self._box("wrapper", middle)
        footer = self._part("footer") if self._chance(0.8) else ""
        columns = [
            sample_parts(_BOILERPLATE_ABOVE, choice([0, 1, 2, 3])),
            middle,
            sample_parts(_BOILERPLATE_BELOW, choice([0, 0, 1])) + footer,
        ]
        body = "".join(columns) + sample_parts(["notice"], self._chance(0.1))
        if self._chance(0.12):
            top_row = f"<td>{self._text(2, 20)}<tr>" if self._chance(0.5) else ""
            cells = "".join(
                choice(["<td>", "<tr><td>"]) + self._unboxed(cell) for cell in columns
            )
            body = f"<table><tr>{top_row}{cells}" + choice(
                ["", f"<tr><td>{self._text(2, 20)}"]
            )
        wrapper_tag = (
            choice(_MISLEADING_WRAPPERS)
            if self._chance(0.1)
            else choice(["", "", "<div>"])
        )
        return (
            choice(["<html><body>", "<html><body>", "<body>", ""]) + wrapper_tag + body
        )

    def _unboxed(self, markup: str) -> str:
        return markup.removeprefix('<div class="">') if self._chance(0.7) else markup

    def _article(self) -> str:
        text = self._main(1, 12)
        title_variants = [
            "",
            f"<h2>{text}</h2>",
            f"<h1><a>{text}</a></h1>",
            f"<div>{text}</div>",
        ]
        title = (
            f"<h1>{text}</h1>"
            if self._chance(0.65)
            else self._random.choice(title_variants)
        )
        blocks = [
            (
                self._part(self._random.choice(_BOILERPLATE_INSIDE), always_marked=True)
                if self._chance(0.08)
                else self._content()
            )
            for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12, 25]))
        ]
        body = "".join(blocks)
        if self._chance(0.15):
            halves = blocks[: len(blocks) // 2], blocks[len(blocks) // 2 :]
            body = "".join(
                f"<section><h2>{self._main(1, 8)}</h2>{''.join(half)}</section>"
                for half in halves
            )
        if self._chance(0.25):
            body = f'<div class="{self._name("article")}">{body}</div>'
        if self._chance(0.2):
            trailing_kind = self._random.choice(["comments", "footer", "related"])
            body += self._part(trailing_kind, always_marked=True)
        if self._chance(0.15 * self._tag_rate):
            return f"<article><header>{title}</header>{body}</article>"
        if self._chance(0.25 * self._tag_rate):
            return f"<main>{title}{body}</main>"
        return self._box("article", title + body)

    def _content(self) -> str:
        main_text = self._main
        count = self._random.randint(2, 4)
        block_builders = [
            lambda: f"<p>{main_text(1, 6)}</p>",
            lambda: f"<p><b>{main_text(1, 60)}</b></p>",
            lambda: f"<p><em>{main_text(1, 30)}</em></p>",
            lambda: f"<p>{main_text(4, 50)} {self._link(4)} <span>{main_text(1, 30)}</span></p>",
            lambda: f"<p>{main_text(1, 6)} {self._link(9)}</p>",
            lambda: f"<p><a>{main_text(2, 9)}</a></p>",
            lambda: f"<h{count}>{main_text(1, 8)}</h{count}>",
            lambda: f"<section><h2>{main_text(1, 8)}</h2><p>{main_text(5, 90)}</p></section>",
            lambda: f"<div>{main_text(10, 90)}<br>{main_text(1, 60)}</div>",
            lambda: f"<blockquote><p>{main_text(3, 50)}</p></blockquote>",
            lambda: f"<blockquote>{main_text(3, 50)}</blockquote>",
            lambda: f"<pre><code>{main_text(2, 40)}</code></pre>",
            lambda: f"<figure><img><figcaption>{main_text(2, 15)}</figcaption></figure>",
            lambda: "<ul>"
            + "".join(f"<li>{main_text(1, 25)}" for _ in range(count))
            + "</ul>",
            lambda: "<ol>"
            + "".join(f"<li>{main_text(1, 25)}" for _ in range(count))
            + "</ol>",
            lambda: f"<dl><dt>{main_text(1, 3)}<dd>{main_text(2, 25)}</dl>",
            lambda: f"<table><tbody><tr><th>{main_text(1, 3)}<tr><td>{main_text(1, 20)}</table>",
            lambda: main_text(10, 120),
        ]
        paragraph = self._paragraph.format(main_text(2, 300))
        return (
            self._random.choice(block_builders)() if self._chance(0.35) else paragraph
        )

    def _some_parts(self, kinds: Sequence[str], count: int) -> str:
        return "".join(self._part(kind) for kind in self._random.sample(kinds, count))

    def _part(self, kind: str, always_marked: bool = False) -> str:
        def make_line(max_words: int) -> str:
            phrase = self._random.choice(_PHRASES[kind]) if self._chance(0.3) else ""
            return f"{phrase} {self._text(2, max_words)}"

        if kind == "menu":
            return self._box(kind, self._links(2), always_marked)
        heading = self._random.choice(
            ["", f"<h2>{make_line(3)}</h2>", f"<h3>{make_line(3)}</h3>"]
        )
        prose = f"<p>{make_line(60)}</p>"
        button = f"<button>{self._text(1, 2)}</button>"
        brand = self._random.choice(
            ["", f"<h1>{self._link(3)}</h1>", f"<h1>{make_line(3)}</h1>"]
        )
        variants = {
            "header": [
                brand,
                make_line(20),
                brand + self._links(2),
                f"{brand}<p>{make_line(20)}</p>",
            ],
            "footer": [make_line(30), prose, self._links(2) + prose],
            "sidebar": [
                heading + self._links(9),
                heading + prose,
                prose + self._links(6),
            ],
            "related": [heading + self._links(9)],
            "notice": [make_line(40), prose, prose + button, make_line(30) + button],
            "advert": [
                make_line(30),
                make_line(30),
                prose,
                self._link(14),
                heading + prose + self._link(3),
            ],
            "form": [
                f"<label>{make_line(9)}</label><input>{button}",
                f"{heading}{prose}{button}",
            ],
            "comments": [heading + self._comments()] if kind == "comments" else [],
        }
        return self._box(kind, self._random.choice(variants[kind]), always_marked)

    def _comments(self) -> str:
        class_attr = ' class="comment"' if self._chance(self._name_rate * 0.7) else ""
        template = self._random.choice(
            [
                "<div{name}><b>{author}</b><p>{text}</p></div>",
                "<div{name}><p>{text}</p></div>",
                "<div{name}>{text}</div>",
                '<div{name}><i class="author">{author}</i><div class="text">{text}</div></div>',
                "<article{name}><footer>{author}</footer><p>{text}</p></article>",
                "<article{name}><p>{text}</p></article>",
                "<ol><li{name}><p>{text}</p></li></ol>",
                "<p{name}>{text}</p>",
            ]
        )
        return "".join(
            template.format(
                name=class_attr, author=self._text(1, 3), text=self._text(4, 120)
            )
            for _ in range(self._random.randint(1, 6))
        )

    def _box(self, kind: str, inner_html: str, always_marked: bool = False) -> str:
        tag = _TAGS[kind] if self._chance(self._tag_rate) else "div"
        if kind in ("advert", "notice", "related") and self._chance(0.8):
            tag = "div"
        is_marked = always_marked or self._chance(self._tag_rate**3)
        needs_class = is_marked and tag in ("div", "section")
        css_class = (
            self._name(kind) if needs_class or self._chance(self._name_rate) else ""
        )
        if css_class and self._chance(0.2):
            css_class += self._random.choice(
                [" container", " inner", " wrapper", " box", " content"]
            )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _name(self, kind: str) -> str:
        class_names = _NAMES[kind].split()
        return class_names[0] if self._chance(0.2) else self._random.choice(class_names)

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 7))]
        if self._chance(0.6):
            return "<ul><li>" + "<li>".join(links) + "</ul>"
        return self._random.choice([" ", " | ", " &gt; "]).join(links)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _main(self, min_words: int, max_words: int) -> str:
        return MAIN_MARK + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        length = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(max(1, len(self._words) - length))
        return " ".join(self._words[start : start + length])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
