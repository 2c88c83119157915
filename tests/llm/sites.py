"""Generate synthetic web pages in varied layouts, each with its ground-truth main text."""

from random import Random

from tests.llm.inventing import generate_text

STYLES = ("semantic", "named", "anonymous")

# Section name -> (HTML tag for the semantic style, candidate CSS classes for the non-anonymous styles).
PAGE_SECTIONS = {
    "top": ("header", "masthead site-header"),
    "menu": ("nav", "menu navbar"),
    "notice": ("div", "cookie-notice consent"),
    "advert": ("div", "ad sponsored"),
    "side": ("aside", "sidebar widget"),
    "comments": ("section", "comments discussion"),
    "comment": ("div", "comment reply"),
    "teasers": ("aside", "related recommended"),
    "bottom": ("footer", "footer site-footer"),
    "story": ("article", "post entry-content story"),
    "box": ("div", "inner box row"),
}


class SyntheticPage:
    """A randomly generated page, exposing its `html` and expected `main_text`."""

    def __init__(self, random: Random, style: str):
        self.random = random
        self.style = style
        self.lines = []
        self.classes = {
            section: (
                f"c{random.randrange(999)}"
                if style == "anonymous"
                else random.choice(class_names.split())
            )
            for section, (_, class_names) in PAGE_SECTIONS.items()
        }
        site_name = self.words(1, 2)
        article = self.story()
        logo = random.choice(["<h1>{}</h1>", "{}"]).format(
            f'<a href="/">{site_name}</a>'
        )
        blocks_above = [
            self.part("notice", f"<p>{self.words(10, 40)}.</p><button>Ok</button>"),
            self.advert(),
        ]
        blocks_below = [
            self.comments(),
            self.teasers(),
            f"<form><p>{self.words(5, 25)}.</p><input></form>",
            self.advert(),
        ]
        main_column = article + self.some(blocks_below)
        columns = [
            self.part("box", main_column) if random.random() < 0.6 else main_column,
            self.some([self.sidebar()]),
        ]
        random.shuffle(columns)
        layout = random.choice(
            ["{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>"]
        ).format(*columns)
        header = self.part("top", logo + self.part("menu", self.links()))
        footer = self.part("bottom", f"<p>{self.words(5, 50)}.</p>{self.links()}")
        title = random.choice(
            [self.lines[0], f"{self.lines[0]} | {site_name}", site_name]
        )
        self.html = f"<html><head><title>{title}</title></head><body>{header}{self.some(blocks_above)}{layout}{footer}"
        self.main_text = "\n".join(self.lines)

    def words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self.random, self.random.randint(min_words, max_words)
        ).rstrip(".")

    def some(self, blocks: list[str]) -> str:
        return "".join(self.random.sample(blocks, self.random.randint(0, len(blocks))))

    def part(self, name: str, inner_html: str) -> str:
        tag = PAGE_SECTIONS[name][0] if self.style == "semantic" else "div"
        return f'<{tag} class="{self.classes[name]}">{inner_html}</{tag}>'

    def content(self, tag: str, text: str) -> str:
        self.lines.append(text)
        if len(text) > 80 and self.random.random() < 0.3:
            text = '<a href="/x">{} {}</a> {}'.format(*text.split(" ", 2))
        return f"<{tag}>{text}</{tag}>"

    def story(self) -> str:
        headline = self.content(
            self.random.choice(["h1", "h1", "h2"]), self.words(3, 10)
        )
        layout = self.random.choice(["flat", "flat", "wrapped", "sections"])
        tag = self.random.choice(["p", "p", "div"])
        if layout == "sections":
            sections = (
                self.content("h2", self.words(2, 5)) + self.paragraphs(tag)
                for _ in range(3)
            )
            return self.part(
                "story",
                headline
                + "".join(
                    f"<section>{inner_html}</section>" for inner_html in sections
                ),
            )
        body = self.paragraphs(tag)
        return self.part(
            "story", headline + (f"<div>{body}</div>" if layout == "wrapped" else body)
        )

    def paragraphs(self, tag: str) -> str:
        block_factories = [
            self.advert,
            lambda: self.content("h3", self.words(2, 5)),
            lambda: f"<blockquote>{self.content('p', self.words(8, 30))}</blockquote>",
            lambda: "<ul>"
            + "".join(self.content("li", self.words(2, 12)) for _ in range(3))
            + "</ul>",
            *[str] * 8,
        ]
        return "".join(
            (self.random.choice(block_factories)() if index else "")
            + self.content(tag, f"{self.words(3, 90)}.")
            for index in range(self.random.randint(1, 7))
        )

    def links(self) -> str:
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{self.words(1, 3)}</a>' for _ in range(5))
            + "</ul>"
        )

    def advert(self) -> str:
        return self.part(
            "advert", f'{self.words(4, 25)}. <a href="/buy">{self.words(1, 4)}</a>'
        )

    def sidebar(self) -> str:
        return self.part(
            "side",
            f"<h3>{self.words(1, 3)}</h3><p>{self.words(10, 70)}.</p>{self.links()}",
        )

    def teasers(self) -> str:
        template = '<div><h3><a href="/">{}</a></h3><p>{}.</p></div>'
        return self.part(
            "teasers",
            "".join(
                template.format(self.words(3, 8), self.words(10, 30)) for _ in range(3)
            ),
        )

    def comments(self) -> str:
        count = self.random.randint(1, 8)
        blocks = (
            self.part(
                "comment", f"<b>{self.words(1, 2)}</b><p>{self.words(5, 80)}.</p>"
            )
            for _ in range(count)
        )
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>" + "".join(blocks))
