"""Synthetic pages with known main text, used to train the default extractor.

Each page surrounds an article of random words with typical web boilerplate. Pages vary in the hints
that their markup provides: semantic elements, descriptive class names, or neither.
"""

from collections.abc import Callable, Sequence
from random import Random
from string import ascii_lowercase

from rotunda.llm.dom import BOILERPLATE_HINTS, HINT_KEYWORDS, NODE_KINDS

# Per-page probabilities of using (a semantic element where one exists, a descriptive class name).
_STYLES = ((1, 0), (1, 0.5), (0.6, 0.9), (0, 1), (0, 0.2))
_NEUTRAL_NAMES = ("container", "wrapper", "row", "col-8", "inner", "box", "c17", "page")
# Class names that suggest boilerplate but wrap the whole page.
_MISLEADING_NAMES = (
    "has-sidebar",
    "with-comments",
    "no-ads",
    "nav-open",
    "under-header",
)
_SITE_NAMES = ("<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<div>{}</div>")

Part = Callable[[], str]


def generate_training_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs."""
    pages = [_PageGenerator(Random(f"{seed} {index}")) for index in range(count)]
    return [(page.html(), "\n\n".join(page.main_blocks)) for page in pages]


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.main_blocks = []
        self.in_article = False
        self.semantic, self.named = rng.choice(_STYLES)
        # Without markup hints, an article can only be identified by its length.
        has_markup_hints = max(self.semantic, self.named) > 0.5
        self.paragraph_words = (
            rng.choice([3, 12, 60, 60, 200]) if has_markup_hints else 90
        )

    def html(self) -> str:
        if self.chance(0.08):
            content = self.some(0.5, self.headline) + self.prose(8)
            return self.grid(content) if self.chance(0.5) else content
        boilerplate = self.menu, self.advert, self.notice, self.form, self.sidebar
        column = (
            self.some(0.15, *boilerplate)
            + self.article()
            + self.some(0.25, self.comments, *boilerplate)
        )
        if self.chance(0.5):
            column = self.region("main", column)
        if self.chance(0.5):
            column = self.wrapped(
                "".join(self.shuffled([column, self.some(0.8, self.sidebar)]))
            )
        elif self.chance(0.15):
            column = self.grid(column)
        top = self.some(0.6, self.header, self.menu) + self.some(0.15, *boilerplate)
        bottom = self.some(0.85, self.footer) + self.some(0.2, self.notice)
        body = top + column + self.some(0.1, *boilerplate) + bottom
        for _ in range(self.random.choice([0, 0, 0, 1, 3])):
            body = self.wrapped(
                body, _NEUTRAL_NAMES + _MISLEADING_NAMES, ["div"] * 9 + ["form"]
            )
        return body

    def grid(self, column: str) -> str:
        cells = "<td>".join(self.shuffled([column, self.links()]))
        bottom = self.random.choice(["", self.links(), f"<a>{self.words(3)}</a>"])
        return f"<table><tr><td>{cells}<tr><td>{bottom}</table>"

    def article(self) -> str:
        self.in_article = True
        head = self.some(0.85, self.headline) + self.some(0.3, self.byline)
        if self.chance(0.25):
            head = self.region("header", head + self.some(0.2, self.menu))
        body = self.repeated(5, self.section)
        if self.chance(0.3):
            body = self.wrapped(body, HINT_KEYWORDS["article"].split())
        body += self.some(0.15, self.menu, self.footer, self.comments)
        self.in_article = False
        if self.chance(0.1):
            return self.region("main", head + self.region("article", body))
        return self.region(self.random.choice(["article"] * 3 + ["main"]), head + body)

    def section(self) -> str:
        prose = self.prose(10)
        boilerplate = self.some(
            0.05, self.advert, self.sidebar, self.form, self.notice, self.menu
        )
        return (self.wrapped(prose) if self.chance(0.15) else prose) + boilerplate

    def headline(self) -> str:
        return f"<h1>{self.main_text(14)}</h1>"

    def byline(self) -> str:
        return self.wrapped(self.main_text(8), tags=["p", "div"])

    def prose(self, max_blocks: int) -> str:
        def render_cells() -> str:
            return self.repeated(4, lambda: f"<td>{self.main_text(5)}</td>")

        anchor = self.name(self.random.choice(BOILERPLATE_HINTS))
        part_weights = {
            lambda: f"<p>{self.main_text(self.paragraph_words)}</p>": 30,
            lambda: f"<div>{self.main_text(self.paragraph_words)}</div>": 2,
            lambda: f"<hr>{self.main_text(self.paragraph_words)}<hr>": 1,
            lambda: f"<h2>{self.main_text(8)}</h2>": 3,
            lambda: f'<h2 id="{anchor}">{self.main_text(8)}</h2>': 0.5,
            lambda: f"<pre>{self.main_text(40)}</pre>": 1,
            lambda: f"<blockquote><p>{self.main_text(40)}</p></blockquote>": 1,
            lambda: f"<figure><img><figcaption>{self.main_text(12)}</figcaption></figure>": 1,
            lambda: f"<ul>{self.repeated(7, lambda: f'<li>{self.main_text(15)}</li>')}</ul>": 2,
            lambda: f"<table>{self.repeated(4, lambda: f'<tr>{render_cells()}</tr>')}</table>": 1,
        }
        parts = self.random.choices(
            list(part_weights), part_weights.values(), k=self.count(max_blocks)
        )
        return "".join(part() for part in parts)

    def main_text(self, max_words: int) -> str:
        words = self.words(max_words).split()
        self.main_blocks.append(" ".join(words))
        for tag in ("a", "a", "b", "em"):
            if self.chance(0.12 if len(words) > 2 or tag != "a" else 0.03):
                start = self.random.randrange(len(words))
                words[start : start + 3] = [
                    f"<{tag}>{' '.join(words[start : start + 3])}</{tag}>"
                ]
        return " ".join(words)

    def menu(self) -> str:
        return self.region("menu", self.links() + self.some(0.1, self.remark))

    def header(self) -> str:
        site_name = self.random.choice(_SITE_NAMES).format(self.words(4))
        return self.region(
            "header", site_name + self.some(0.4, self.remark, self.menu, self.form)
        )

    def footer(self) -> str:
        return self.region(
            "footer", self.remark() + self.some(0.3, self.links, self.remark)
        )

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.region(
                "article", f"<h3><a>{self.words(8)}</a></h3>{self.remark()}"
            )

        parts = self.random.choices(
            (self.links, self.remark, render_teaser), k=self.count(4)
        )
        return self.region(
            "sidebar", self.some(0.6, self.caption) + self.some(1, *parts)
        )

    def advert(self) -> str:
        if self.chance(0.15):
            return self.snippet("advert")
        return self.region(
            "advert", self.remark() + self.some(0.2, self.links), surely=True
        )

    def notice(self) -> str:
        if self.chance(0.15):
            return self.snippet("notice")
        button = "<button>OK</button>" * self.chance(0.5)
        return self.region("notice", self.remark() + button, surely=True)

    def snippet(self, role: str) -> str:
        return f"<hr>{self.wrapped(self.words(20), [self.name(role)], ['p', 'span', 'a'])}<hr>"

    def form(self) -> str:
        fields = self.repeated(
            3, lambda: f"<p><label>{self.words(3)}</label><input></p>"
        )
        return self.region("form", self.some(0.6, self.remark) + fields, surely=True)

    def comments(self) -> str:
        has_comment_class = self.chance(0.6)
        has_author = self.chance(0.6)
        class_names = [self.name("comments")] if has_comment_class else _NEUTRAL_NAMES
        tags = [self.random.choice(["div", "div", "li", "article"])]

        def render_comment() -> str:
            body = self.repeated(3, lambda: f"<p>{self.words(90)}</p>")
            return self.wrapped(
                f"<b>{self.words(3)}</b>" * has_author + body, class_names, tags
            )

        thread = self.repeated(9, render_comment)
        if has_comment_class and self.chance(0.25):
            return thread
        inner_html = self.some(0.7, self.caption) + thread + self.some(0.4, self.form)
        return self.region(
            "comments", inner_html, surely=self.semantic < 1 or tags == ["article"]
        )

    def links(self) -> str:
        max_words = self.random.choice([2, 2, 7])
        links = [f"<a>{self.words(max_words)}</a>" for _ in range(self.count(9))]
        if self.chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def remark(self) -> str:
        return self.random.choice(["<p>{}</p>", "<hr>{}<hr>"]).format(self.words(40))

    def caption(self) -> str:
        return f"<h3>{self.words(3)}</h3>"

    def region(self, role: str, inner_html: str, surely: bool = False) -> str:
        """Wrap ``inner_html`` in an element that hints at ``role`` with the page's style probabilities.

        ``surely`` forces a hint. Boilerplate inside the article always gets one, since nothing else
        would distinguish it from the main text.
        """
        is_semantic = role in NODE_KINDS and self.chance(self.semantic)
        tag = NODE_KINDS[role].split()[0] if is_semantic else "div"
        if (surely or self.in_article) and not is_semantic or self.chance(self.named):
            return self.wrapped(inner_html, [self.name(role)], [tag])
        return f"<{tag}>{inner_html}</{tag}>"

    def name(self, role: str) -> str:
        roles = [self.random.choice(["article", "main"])] * self.chance(0.2) + [role]
        return "-".join(
            self.random.choice(HINT_KEYWORDS[hint].split()) for hint in roles
        )

    def wrapped(
        self,
        inner_html: str,
        class_names: Sequence[str] = _NEUTRAL_NAMES,
        tags: Sequence[str] = ("div",),
    ) -> str:
        tag = self.random.choice(tags)
        return f'<{tag} class="{self.random.choice(class_names)}">{inner_html}</{tag}>'

    def some(self, probability: float, *parts: Part) -> str:
        return "".join(
            part() for part in self.shuffled(parts) if self.chance(probability)
        )

    def repeated(self, max_count: int, part: Part) -> str:
        return "".join(part() for _ in range(self.count(max_count)))

    def words(self, max_words: int) -> str:
        lengths = self.random.choices(range(4, 8), k=self.random.randint(1, max_words))
        return " ".join(
            "".join(self.random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def count(self, max_count: int) -> int:
        """Return a log-uniform random integer from 1 to ``max_count``, favouring small values."""
        return int((max_count + 1) ** self.random.random())

    def shuffled(self, values: Sequence) -> list:
        return self.random.sample(values, len(values))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
