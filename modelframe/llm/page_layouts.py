"""Generate synthetic labelled pages in common web layouts, filled with random words.

A small labelled dataset covers few layouts. These pages augment the content model's training data
with layouts that use semantic elements, descriptive class names, or neither.
"""

import random
import string

from modelframe.llm.page_features import CONTENT_NAMES, BOILERPLATE_NAMES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_ALT_PARAGRAPH_TEMPLATES = (
    "{}<br><br>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    '<div class="{name}"><p>{}</p></div>',
    "<section><p>{}</p></section>",
    '<p><span class="{name}">{}</span></p>',
)


def generate_layout_examples(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` synthetic ``(html, main_text)`` pairs."""
    return [_PageGenerator(f"{seed}/{index}").page() for index in range(count)]


class _PageGenerator:
    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._semantic, self._named = self._chance(0.5), self._chance(0.7)
        self._main_text = []

    def page(self) -> tuple[str, str]:
        content = self._article() + self._some(
            0.4, "social", "advert", "sidebar", "comments", "form"
        )
        content = self._some(0.25, "menu", "advert", "notice") + content
        if self._chance(0.5):
            content = self._content_box(content, "main")
        content = self._some(0.3, "sidebar") + content + self._some(0.4, "sidebar")
        body = self._some(0.6, "notice", "header", "menu", "advert") + content
        body += self._some(0.8, "footer") + self._some(0.2, "notice", "hidden")
        if self._chance(0.4):
            tag = "form" if self._chance(0.15) else "div"
            class_name = self._pick(
                "page", "wrapper", "has-sidebar", "nav-closed", "site-content"
            )
            body = f'<{tag} class="{class_name}">{body}</{tag}>'
        return f"<html><body>{body}</body></html>", " ".join(self._main_text)

    def _article(self) -> str:
        heading_tag = self._pick("h1", "h1", "h1", "h1", "h2", None)
        title = (
            f"<{heading_tag}>{self._main(self._words(1, 10))}</{heading_tag}>"
            if heading_tag
            else ""
        )
        if title and self._chance(0.25):
            tag = "header" if self._semantic else "div"
            title = f'<{tag} class="{self._pick("entry-header", "title", "")}">{title}</{tag}>'
        template = (
            "<p>{}</p>" if self._chance(0.4) else self._pick(*_ALT_PARAGRAPH_TEMPLATES)
        )
        template = template.replace("{name}", self._word())
        blocks = template.format(self._paragraph())
        ad_probability = self._pick(0.03, 0.03, 0.03, 0.3, 1)
        for _ in range(self._pick(0, 0, 1, 2, 4, 6, 9, 16)):
            if self._named:
                blocks += self._some(ad_probability, "advert")
                blocks += self._some(
                    0.05, "sidebar", "form", "notice", "social", "hidden"
                )
            blocks += (
                template.format(self._paragraph())
                if self._chance(0.7)
                else self._other_block()
            )
        if self._chance(0.3):
            blocks = self._content_box(blocks, "div")
        footer = self._some(0.15, "social", "footer", "comments") if self._named else ""
        if self._named and self._chance(0.12):
            return title + blocks + footer
        if not self._semantic and self._chance(0.25):
            title = f'<div class="{self._any_name()}">{title}</div>'
            return title + self._content_box(blocks + footer, "article")
        return self._content_box(title + blocks + footer, "article")

    def _paragraph(self) -> str:
        html = self._main(self._prose())
        if self._chance(0.3):
            inline_template = self._pick(
                '<a href="#">{}</a>', '<a class="{1}">{0}</a>', '<i id="{1}">{0}</i>'
            )
            html += f" {inline_template.format(self._main(self._words(1, 6)), self._word())} "
            html += self._main(self._prose())
        return html

    def _other_block(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            count = self._random.randint(2, 4)
            texts = (self._main(self._words(1, max_words)) for _ in range(count))
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        match tag := self._pick(
            *"h2 h2 ul ol dl table blockquote pre section div figure".split()
        ):
            case "h2" | "pre":
                inner = self._main(self._words(1, 9))
            case "ul" | "ol":
                inner = render_items("li", 14)
            case "dl":
                inner = render_items("dt", 3) + render_items("dd", 12)
            case "table":
                inner = f"<tr>{render_items('th', 2)}</tr><tbody><tr>{render_items('td', 4)}</tr></tbody>"
            case "figure":
                inner = f"<figcaption>{self._main(self._words(3, 12))}</figcaption>"
            case "blockquote":
                inner = self._pick("{}", "<p>{}</p>").format(self._paragraph())
            case _:
                inner = f"<h2>{self._main(self._words(1, 6))}</h2>"
                inner += "".join(
                    f"<p>{self._paragraph()}</p>" for _ in range(self._pick(1, 2, 4))
                )
        return f"<{tag}>{inner}</{tag}>"

    def _content_box(self, inner: str, semantic_tag: str) -> str:
        tag = (
            semantic_tag
            if self._semantic
            else self._pick("div", "div", "div", "section", "td")
        )
        class_name = (
            self._pick(*CONTENT_NAMES)
            if self._named and self._chance(0.8)
            else self._any_name()
        )
        container = f'<{tag} class="{class_name}">{inner}</{tag}>'
        if tag != "td":
            return container
        top_row, bottom_row = (
            self._pick("", f"<tr><td>{self._prose()}</td></tr>") for _ in range(2)
        )
        return f"<table>{top_row}<tr><td>{self._links(2)}</td>{container}</tr>{bottom_row}</table>"

    def _some(self, probability: float, *categories: str) -> str:
        return "".join(
            self._furniture(category)
            for category in categories
            if self._chance(probability)
        )

    def _furniture(self, category: str) -> str:
        text = self._pick("{}", "<p>{}</p>").format(
            self._words(2, 30) + self._pick(".", "")
        )
        heading = self._pick("", f"<h3>{self._words(1, 3)}</h3>")
        link = f' <a href="#">{self._words(1, 3)}</a>'
        button = f"<button>{self._word()}</button>"
        match category:
            case "hidden":
                return (
                    f'<{(tag := self._pick("div", "p"))} hidden>{self._prose()}</{tag}>'
                )
            case "menu" | "social":
                inner = self._links(2)
            case "header":
                inner = self._pick(
                    link, f"<h1>{link}</h1>", f"<h1>{self._words(1, 3)}</h1>", text
                )
                inner += self._some(0.5, "menu", "form")
            case "sidebar":
                inner = heading + self._pick(
                    self._links(9), f"<p>{self._prose()}</p>{self._links(6)}"
                )
            case "form":
                inner = (
                    self._pick("", text)
                    + f"<label>{self._word()}</label><input>{button}"
                )
            case "comments":
                inner = heading + "".join(
                    self._comment() for _ in range(self._pick(1, 2, 3, 6))
                )
            case _:
                inner = text + self._pick(
                    "", "", link, button if category == "notice" else self._links(2)
                )
        tag = (
            _SEMANTIC_TAGS.get(category)
            if self._semantic or category == "form"
            else None
        )
        has_descriptive_class = (
            self._chance(0.4)
            if tag
            else self._named or self._semantic and self._chance(0.7)
        )
        class_name = (
            self._pick(*BOILERPLATE_NAMES[category].split())
            if has_descriptive_class
            else self._any_name()
        )
        if has_descriptive_class and not tag and "<" not in inner:
            tag = self._pick("div", "div", "p", "span")
        tag = tag or self._pick("div", "div", "section")
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _comment(self) -> str:
        tag = self._pick("div", "li", "article" if self._semantic else "div")
        class_name = (
            "comment" if self._named and self._chance(0.7) else self._any_name()
        )
        author = self._pick("", "<b>{}</b>", '<div><a href="#">{}</a></div>').format(
            self._word()
        )
        return f'<{tag} class="{class_name}">{author}<p>{self._prose()}</p></{tag}>'

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 6)
        links = [f'<a href="#">{self._words(1, max_words)}</a>' for _ in range(count)]
        return self._pick(" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")

    def _main(self, text: str) -> str:
        self._main_text.append(text)
        return text

    def _prose(self) -> str:
        return self._words(1, self._pick(4, 20, 50, 90)) + self._pick(".", ".", ".", "")

    def _words(self, least: int, most: int) -> str:
        return " ".join(self._word() for _ in range(self._random.randint(least, most)))

    def _word(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=5))

    def _any_name(self) -> str:
        return self._pick("", self._word())

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
