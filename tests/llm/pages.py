"""Synthetic web pages with random layouts and known article text."""

import random

from tests.llm.texts import prose

# Markup styles for page regions: semantic elements, descriptive class names, no hints, or generated class names.
STYLES = ("elements", "classes", "anonymous", "generated")
ELEMENTS = {
    "menu": "nav",
    "masthead": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


class _PageGenerator:
    def __init__(self, seed, style):
        self.draw = random.Random(seed)
        self.style = style
        self.article = []

    def words(self, min_words, max_words):
        return " ".join(
            prose(self.draw.random(), self.draw.randint(min_words, max_words)).split()
        )

    def part(self, role, inner_html):
        if self.style == "elements" and role in ELEMENTS:
            return f"<{ELEMENTS[role]}>{inner_html}</{ELEMENTS[role]}>"
        class_name = {
            "anonymous": "",
            "generated": f"c{random.Random(role).getrandbits(16)}ad3",
        }.get(self.style, role)
        return f'<div class="{class_name}">{inner_html}</div>'

    def links(self):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{self.words(1, 4)}</a></li>' for n in range(5)
            )
            + "</ul>"
        )

    def kept(self, tag, min_words, max_words):
        self.article.append(self.words(min_words, max_words))
        return f"<{tag}>{self.article[-1]}</{tag}>"

    def paragraphs(self):
        builders = [
            lambda: self.kept("p", 1, 90),
            lambda: self.kept("blockquote", 10, 40),
            lambda: "<ul>" + "".join(self.kept("li", 2, 9) for _ in range(3)) + "</ul>",
            lambda: f"<table><tr>{self.kept('th', 1, 2)}<tr>{self.kept('td', 1, 2)}{self.kept('td', 1, 5)}</table>",
        ]
        return self.kept("p", 30, 90) + "".join(
            build() for build in self.draw.choices(builders, (5, 1, 1, 1), k=2)
        )

    def sections(self, tag):
        return "".join(
            f"<{tag}>{self.kept('h2', 2, 5)}{self.paragraphs()}</{tag}>"
            for _ in range(2)
        )

    def body(self):
        builders = [
            self.paragraphs,
            lambda: self.paragraphs() + self.sections("section"),
            lambda: self.paragraphs() + self.sections("div"),
            lambda: self.kept("p", 15, 30)
            + self.part("text no-ads", self.paragraphs()),
            lambda: self.paragraphs()
            + self.part("related", f"<h3>See also</h3>{self.links()}")
            + self.paragraphs(),
            lambda: self.paragraphs()
            + self.part("ad", f"<p>Advertisement<p>{self.words(8, 20)}")
            + self.paragraphs(),
        ]
        return self.kept("h1", 3, 9) + self.draw.choice(builders)()

    def comments(self):
        template = self.draw.choice(
            [
                "<b>{}</b><p>{}</p><a href='#'>Reply</a>",
                "<p><b>{}</b> 3 May</p><p>{}</p>",
            ]
        )
        posts = [
            template.format(f"reader{n}", self.words(10, 120))
            for n in range(self.draw.choice((0, 2, 12)))
        ]
        heading = self.draw.choice(["", f"<h2>{len(posts)} comments</h2>"])
        return self.part(
            "comments", heading + "".join(self.part("comment", post) for post in posts)
        )

    def page(self):
        header = self.part(
            "masthead",
            f'<a href="/">{self.words(1, 2)}</a>' + self.part("menu", self.links()),
        )
        notice = self.part("notice", f"<p>{self.words(15, 40)}</p><button>OK</button>")
        sidebar = self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3><p>{self.words(20, 80)}</p>{self.links()}",
        )
        body, comments = self.body(), self.comments()
        post = self.draw.choice(
            [self.part("post", body + comments), self.part("post", body) + comments]
        )
        columns = self.part(
            "page has-sidebar", "".join(self.draw.sample([post, sidebar], 2))
        )
        return f"<html><body>{header}{notice}{columns}{self.part('footer', f'<p>{self.words(5, 30)}')}</body></html>"


def random_page(seed, style):
    """Return the HTML of a random page and its expected article text."""
    generator = _PageGenerator(seed, style)
    return generator.page(), " ".join(generator.article)
