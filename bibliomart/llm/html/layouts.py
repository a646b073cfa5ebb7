"""Generate synthetic training pages with known main text.

Crawled pages only provide labels when they mark up their article, and those are the easy cases. Synthetic pages
cover other layouts: ``div`` elements with or without classes, tables, comments longer than the article, and
inline adverts. The text is filler, since no feature depends on vocabulary.
"""

import random
from collections.abc import Callable

from bibliomart.llm.html.dom import CONTENT_TOKENS

# Every block of main text starts with this prefix, and no other block does.
MAIN_TEXT_MARKER = "M"


def compose_page(seed: int) -> str:
    return _PageGenerator(random.Random(seed)).page()


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.semantic_rate = rng.choice([0, 0, 0.5, 1])
        self.naming_rate = rng.choice([0, 0.6, 1, 1])

    def page(self) -> str:
        header = self.some(0.35, self.notice, self.advert, self.form) + self.some(
            0.8, self.masthead, self.menu
        )
        after_article = self.some(
            0.35, self.advert, self.teasers, self.form
        ) + self.some(0.5, self.comments)
        main = self.some(0.25, self.link_line) + self.article()
        sidebar = self.some(0.6, self.sidebar)
        if self.flip(0.6):
            main = self.box("main", "main", main + after_article)
            after_article = ""
        columns = self.chance.sample([main + after_article, sidebar], 2)
        if self.flip(0.12):
            content = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        else:
            content = self.wrapped("".join(columns))
        body = (
            header
            + content
            + self.some(0.9, self.footer)
            + self.some(0.15, self.notice)
        )
        wrapper = self.chance.choice(
            ["{}"] * 7
            + ["<div>{}</div>", "<form>{}</form>", "<div id=has-sidebar>{}</div>"]
        )
        return ("<body>{}</body>" if self.flip(0.9) else "{}").format(
            wrapper.format(self.bare() or body)
        )

    def bare(self) -> str:
        """Occasionally return a page body with only main text or with no article, otherwise an empty string."""
        if self.flip(0.08):
            return self.some(0.3, self.title) + self.prose()
        return (
            self.menu() + self.some(0.5, self.advert, self.footer, self.form)
            if self.flip(0.05)
            else ""
        )

    def article(self) -> str:
        title = self.some(0.85, self.title)
        body = self.prose()
        if self.flip(0.3):
            title += f"<p class=byline>{self.words(2, 6)}</p>"
        if title and self.flip(0.25):
            title = self.box("header", "header", title)
        if self.flip(0.35):
            body = self.box("div", "content", body)
        extras = self.some(0.15, self.link_line) + self.some(
            0.1, *map(self.declared, (self.comments, self.footer))
        )
        html = title + body + extras
        return (
            html
            if self.flip(0.08)
            else self.box("article", self.chance.choice(CONTENT_TOKENS.split()), html)
        )

    def prose(self) -> str:
        max_words = self.chance.choice([12, 40, 80, 200])
        if self.flip(0.25):
            tag = self.chance.choice(["section", "div"])
            limit = self.chance.choice([1, 4, 4])
            return self.several(
                2,
                5,
                lambda: f"<{tag}>{self.several(1, limit, lambda: self.block(max_words))}</{tag}>",
            )
        if self.flip(0.1):
            return self.several(1, 8, lambda: f"{self.main(3, max_words)}<br><br>")
        return self.several(
            1, self.chance.choice([2, 8, 14]), lambda: self.block(max_words)
        )

    def block(self, max_words: int) -> str:
        link = (
            f" <a>{self.words(1, 3)}</a> {self.words(4, max_words)}"
            if self.flip(0.25)
            else ""
        )
        tag = "div" if self.flip(0.08) else "p"
        boilerplate = self.some(
            0.03,
            *map(self.declared, (self.advert, self.teasers, self.notice)),
            self.form,
        )
        return f"<{tag}>{self.main(1, max_words)}{link}</{tag}>{boilerplate}" + self.some(
            0.06,
            lambda: f"<h2>{self.main(1, 7)[:-1]}</h2><p>{self.main(3, max_words)}</p>",
            lambda: f"<ul>{self.several(2, 5, lambda: f'<li>{self.main(1, 12)[:-1]}</li>')}</ul>",
            lambda: f"<blockquote><p>{self.main(5, 40)}</p></blockquote>",
            lambda: self.chance.choice(
                ["<pre>{}</pre>", "<figure><figcaption>{}</figure>"]
            ).format(self.main(3, 20)),
            lambda: f"<table>{self.several(2, 3, self.table_row)}</table>",
        )

    def table_row(self) -> str:
        return f"<tr><td>{self.main(1, 3)[:-1]}<td>{self.main(1, 3)}"

    def title(self) -> str:
        text = self.main(1, 12)[: self.chance.choice([-1, None])]
        return f"<h1><a>{text}</a></h1>" if self.flip(0.05) else f"<h1>{text}</h1>"

    def masthead(self) -> str:
        name = self.chance.choice(["<h1>{}</h1>", "<div><a>{}</a></div>", "{}"]).format(
            self.words(1, 3)[:-1]
        )
        return self.box(
            "header",
            "masthead",
            name + self.some(0.4, lambda: f"<p>{self.words(3, 10)}</p>", self.menu),
        )

    def menu(self) -> str:
        items = self.several(3, 7, lambda: f"<li><a>{self.words(1, 2)[:-1]}</a></li>")
        return (
            self.box("nav", "menu", f"<ul>{items}</ul>")
            if self.flip(0.7)
            else self.link_line()
        )

    def link_line(self) -> str:
        return self.box(
            "nav",
            "share",
            self.several(2, 6, lambda: f"<a>{self.words(1, 2)[:-1]}</a> | "),
        )

    def advert(self) -> str:
        text = self.words(2, 40)
        if self.flip(0.15):
            return f"<div><span class=ad>{text}</span></div>"
        return self.box(
            "aside",
            "ad",
            self.chance.choice(["{}", "<p>{}</p>", "<a>{}</a>"]).format(text),
        )

    def notice(self) -> str:
        action = self.chance.choice(["<button>x</button>", "<a>xxxx xxxx</a>", ""])
        return self.box("dialog", "notice", f"<p>{self.words(8, 45)}</p>{action}")

    def form(self) -> str:
        labels = self.several(
            1, 2, lambda: f"<div><label>{self.words(1, 3)}</label><input></div>"
        )
        return f"<form>{self.some(0.5, lambda: f'<p>{self.words(4, 30)}</p>')}{labels}<button>x</button></form>"

    def teasers(self) -> str:
        make_summary = self.chance.choice(
            [lambda: "", lambda: f"<p>{self.words(6, 25)}</p>"]
        )
        items = self.several(
            2, 4, lambda: f"<li><a>{self.words(3, 10)[:-1]}</a>{make_summary()}</li>"
        )
        return self.box(
            "aside", "related", f"<h3>{self.words(1, 3)[:-1]}</h3><ul>{items}</ul>"
        )

    def sidebar(self) -> str:
        about = self.some(
            0.5, lambda: f"<h3>{self.words(1, 3)[:-1]}</h3><p>{self.words(8, 70)}</p>"
        )
        widgets = self.some(0.8, self.teasers) + self.some(0.3, self.advert, self.form)
        return self.box("aside", "sidebar", about + widgets)

    def comments(self) -> str:
        template = self.chance.choice(
            [
                "<div><a>{}</a> {}</div><p>{}</p>",
                "<h4>{} {}</h4><p>{}</p><a>xxxxx</a>",
                "<b>{}</b> {}<p>{}</p>",
                "<p><b>{}</b> {}: {}</p>",
                "<p>{} {} {}</p>",
            ]
        )

        def make_comment() -> str:
            content = template.format(
                self.words(1, 2)[:-1], self.words(1, 3)[:-1], self.words(3, 70)
            )
            return (
                f"<li>{content}</li>"
                if is_list
                else self.box("article", "comment", content)
            )

        is_list = self.flip(0.25)
        thread = ("<ol>{}</ol>" if is_list else "{}").format(
            self.several(1, 5, make_comment)
        )
        heading = self.some(0.7, lambda: f"<h2>{self.words(1, 2)[:-1]}</h2>")
        return self.box(
            "section", "comments", heading + thread + self.some(0.3, self.form)
        )

    def footer(self) -> str:
        legal_text = self.chance.choice(["{}", "<p>{}</p>"]).format(self.words(3, 35))
        return self.box("footer", "footer", self.some(0.5, self.menu) + legal_text)

    def box(self, tag: str, css_class: str, content: str) -> str:
        """Wrap ``content`` in an element, using the semantic tag and the CSS class at this page's rates."""
        tag = tag if self.flip(self.semantic_rate) else "div"
        return f"<{tag}{f' class={css_class}' if self.flip(self.naming_rate) else ''}>{self.wrapped(content)}</{tag}>"

    def declared(self, factory: Callable[[], str]) -> Callable[[], str]:
        """Wrap a factory's output in boilerplate markup, the only way to tell it from the surrounding article."""
        return lambda: self.chance.choice(
            ["<aside>{}</aside>", "<div class=promo>{}</div>"]
        ).format(factory())

    def wrapped(self, content: str) -> str:
        return f"<div>{content}</div>" if self.flip(0.2) else content

    def some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self.flip(probability))

    def several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self.chance.randint(min_count, max_count))
        )

    def main(self, min_words: int, max_words: int) -> str:
        return MAIN_TEXT_MARKER + self.words(min_words, max_words)

    def words(self, min_words: int, max_words: int) -> str:
        filler = [
            "xx",
            "xxx",
            "xxxx",
            "xxxxx",
            "xxxxxx",
            "xxxxxxx",
            "xxxxxxxxx",
            "xxxxx,",
        ]
        return (
            " ".join(
                self.chance.choices(filler, k=self.chance.randint(min_words, max_words))
            )
            + "."
        )

    def flip(self, probability: float) -> bool:
        return self.chance.random() < probability
