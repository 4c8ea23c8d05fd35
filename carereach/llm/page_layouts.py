"""Generate synthetic training pages for the block labeller by placing known main text in random HTML layouts.

Crawl data is unlabelled and often covers few site templates. These layouts expose the labeller to the common ways
of marking up an article and its boilerplate: with semantic tags, with descriptive class names, or with neither.
"""

import random
from collections.abc import Sequence
from html import escape

from carereach.llm.html_blocks import ROLE_WORDS

# Words that are typical of each kind of boilerplate.
_BOILERPLATE_WORDS = {
    "menu": "Home News About Contact Blog Shop Help Next Previous Skip to content",
    "header": "Welcome Sign in Log Register Daily Magazine",
    "footer": "© Copyright All rights reserved. Privacy Policy Terms Imprint Sitemap",
    "sidebar": "Related Popular Most read More stories Archives Categories",
    "advert": "Advertisement Sponsored Buy now Offer Sale Free Click here",
    "notice": "We use cookies This site uses Accept Settings consent",
    "form": "Subscribe newsletter Email Search Share Submit Send",
    "comments": "Comments Reply replies says: wrote: Posted ago Thanks Great article!",
}
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _PageBuilder:
    """Builds one random page. `main_text` collects the article's text blocks as they are generated."""

    def __init__(self, prose: Sequence[str], rng: random.Random):
        self.main_text: list[str] = []
        self._prose, self._rng = prose, rng
        self._style = rng.choices(["semantic", "named", "bare"], [5, 4, 2])[0]
        self._in_cells = self._style == "bare" and self._chance(0.3)
        # Probability that boilerplate has no identifying tag or class. Nonzero only if the article itself has one.
        self._unmarked_share = 0.0

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _words(self, min_words: int, max_words: int, role: str | None = None) -> str:
        count = round(min_words * (max_words / min_words) ** self._rng.random())
        if role and self._chance(0.9 if self._style == "bare" else 0.3):
            return " ".join(
                self._rng.choices(_BOILERPLATE_WORDS[role].split(), k=min(count, 12))
            )
        start = self._rng.randrange(len(self._prose))
        return " ".join(self._prose[start : start + count])

    def _filler(self, tag: str, min_words: int, max_words: int, role: str) -> str:
        text = escape(self._words(min_words, max_words, role))
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _links(self, role: str, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler("", 1, max_words, role)}</a>'
            for _ in range(self._rng.randint(1, 7))
        ]
        if self._chance(0.4):
            return f"{self._rng.choice([' | ', '<br>']).join(links)}<hr>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _named(self, role: str, inner: str, tag: str = "div") -> str:
        return f'<{tag} class="{self._rng.choice(ROLE_WORDS[role].split())}">{inner}</{tag}>'

    def _bare(self, inner: str) -> str:
        if self._in_cells:
            return f"<td>{inner}</td>{'<tr>' * self._chance(0.5)}"
        return (
            f"<section>{inner}</section>"
            if self._chance(0.25)
            else f"<div>{inner}</div>"
        )

    def _comment(self) -> str:
        inner = self._filler("div", 1, 3, "comments") * self._chance(0.5)
        inner += self._filler(
            self._rng.choice(["p", "p", "div", "blockquote"]), 3, 80, "comments"
        )
        tag = self._rng.choice(
            ["div", "li", "article"] if self._style == "semantic" else ["div", "li"]
        )
        if self._style == "bare" or self._chance(0.4):
            return f"<{tag}>{inner}</{tag}>"
        return self._named(
            "comments",
            self._named("content", inner) if self._chance(0.2) else inner,
            tag,
        )

    def _boilerplate(self, role: str) -> str:
        heading = self._filler(
            self._rng.choice(["h2", "h3", "h4"]), 1, 4, role
        ) * self._chance(0.5)
        blurb = self._filler(
            self._rng.choice(["p", "p", ""]),
            2,
            15 if self._style == "bare" else 70,
            role,
        )
        if role == "menu":
            inner = self._links(role, 2)
        elif role == "header":
            inner = self._filler(self._rng.choice(["h1", "div", "p", ""]), 1, 6, role)
            inner += self._boilerplate("menu") * self._chance(0.5)
        elif role in ("sidebar", "footer"):
            teaser = (
                f"<article>{heading}{blurb}</article>"
                if self._style == "semantic"
                else blurb
            )
            inner = heading + "".join(
                self._rng.sample(
                    [self._links(role, 8), blurb, teaser], self._rng.randint(1, 2)
                )
            )
        elif role == "comments":
            inner = heading + "".join(
                self._comment() for _ in range(self._rng.randint(1, 4))
            )
        else:
            control = self._filler(self._rng.choice(["button", "label"]), 1, 3, role)
            inner = (
                heading * self._chance(0.3)
                + blurb
                + control * (role != "advert" and self._chance(0.6))
            )
        if self._style == "bare" or self._chance(self._unmarked_share):
            return self._bare(inner)
        tag = (
            _SEMANTIC_TAGS.get(role)
            if self._style == "semantic" and self._chance(0.8)
            else None
        )
        if tag and self._chance(0.7):
            return f"<{tag}>{inner}</{tag}>"
        if role == "notice" and self._chance(0.2):
            return self._rng.choice(
                [f"<div hidden>{inner}</div>", f"<dialog>{inner}</dialog>"]
            )
        fallback_tag = self._rng.choice(
            ["div", "div", "section", "div" if "<" in inner else "p"]
        )
        return self._named(role, inner, tag or fallback_tag)

    def _some(self, **role_probabilities: float) -> str:
        return "".join(
            self._boilerplate(role)
            for role, probability in role_probabilities.items()
            if self._chance(probability)
        )

    def _intruder(self) -> str:
        """Return inline boilerplate (a form control, ad or hidden element) that can appear mid-sentence."""
        if self._chance(0.35):
            return self._filler(
                self._rng.choice(["button", "button", "label"]), 1, 4, "form"
            )
        text = self._filler("", 1, 25, "advert")
        tag = self._rng.choice(["span", "ins"])
        inner = f'<a href="/">{text}</a>' if self._chance(0.4) else text
        return (
            self._named("advert", inner, tag)
            if self._chance(0.5)
            else f"<{tag} hidden>{inner}</{tag}>"
        )

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_text.append(self._words(min_words, max_words))
        words = escape(self.main_text[-1]).split(" ")
        if len(words) > 5 and self._chance(0.2):
            link_end = self._rng.randint(1, len(words) // 2)
            words[0], words[link_end] = (
                f'<a href="/">{words[0]}',
                f"</a>{words[link_end]}",
            )
        elif self._chance(0.05):
            words[self._rng.randrange(len(words))] += self._intruder()
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._rng.choices(
            ["paragraph", "heading", "list", "table", "quote", "insert"],
            [28, 4, 2, 1, 3, 4],
        )[0]
        if kind == "heading":
            return self._content(
                self._rng.choice(["h2", "h3", "h4", "h5"]), 1, 9
            ) + self._content(paragraph_tag, 8, 150)
        if kind == "list":
            outer_tag, inner_tag = self._rng.choice(
                [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd")]
            )
            return f"<{outer_tag}>{''.join(self._content(inner_tag, 1, 25) for _ in range(self._rng.randint(2, 5)))}</{outer_tag}>"
        if kind == "table":
            return f"<table><tr>{''.join(self._content('td', 1, 6) for _ in range(self._rng.randint(2, 6)))}</table>"
        if kind == "quote":
            outer_tag, inner_tag = self._rng.choice(
                [
                    ("blockquote", "p"),
                    ("pre", "code"),
                    ("figure", "i"),
                    ("section", "p"),
                ]
            )
            return f"<{outer_tag}>{self._content(inner_tag, 2, 60)}</{outer_tag}>"
        if kind == "insert" and self._chance(0.25):
            return self._intruder()
        if kind == "insert" and self._style != "bare":
            return self._boilerplate(
                self._rng.choice(
                    ["advert", "advert", "sidebar", "form", "notice", "menu"]
                )
            )
        return self._content(
            paragraph_tag, 1 if self._style != "bare" and self._chance(0.4) else 15, 200
        )

    def _article(self) -> str:
        title = (
            self._content(self._rng.choice(["h1", "h1", "h2"]), 1, 14)
            if self._chance(0.75)
            else ""
        )
        paragraph_tag = "p" if self._chance(0.85) else "div"
        inner = "".join(
            self._passage(paragraph_tag)
            for _ in range(round(25 ** self._rng.uniform(-0.2, 1)))
        )
        if self._style == "bare" or self._chance(0.25):
            if self._style != "bare" and self._chance(0.2):
                title = self._named("content", title)
            inner = f"<div>{title}{inner}</div>" if self._chance(0.2) else title + inner
            return self._bare(inner) if self._in_cells or self._chance(0.6) else inner
        if self._chance(0.25):
            title = (
                "<header>%s</header>"
                if self._style == "semantic"
                else '<div id="post-header">%s</div>'
            ) % title
        inner = title + (self._named("content", inner) if self._chance(0.3) else inner)
        inner += self._some(form=0.1, footer=0.1, comments=0.15)
        if len(self.main_text) > 1:
            self._unmarked_share = self._rng.choice([0, 0, 0.3, 0.9])
        if self._style == "named":
            return self._named("content", inner)
        tag = self._rng.choice(["article", "article", "main"])
        return (
            self._named("content", inner, tag)
            if self._chance(0.3)
            else f"<{tag}>{inner}</{tag}>"
        )

    def page(self) -> str:
        """Generate the page HTML. Some pages have no article, and some have only the article."""
        body = self._article() if self._chance(0.95) else ""
        if self._chance(0.2):
            return body
        body = (
            self._some(menu=0.15, sidebar=0.15, advert=0.3)
            + body
            + self._some(comments=0.4, sidebar=0.4)
        )
        if self._style != "bare" and self._chance(0.5):
            wrappers = [
                "<main>%s</main>",
                '<div id="content">%s</div>',
                '<div class="content sidebar-right">%s</div>',
            ]
            body = self._rng.choices(wrappers, [3, 3, 1])[0] % body
        page = (
            self._some(notice=0.25, header=0.6, menu=0.6)
            + body
            + self._some(form=0.2, footer=0.85, notice=0.15)
        )
        if self._in_cells:
            return f"<table><tr>{page}</table>"
        return (
            self._rng.choices(
                ["%s", "<div>%s</div>", "<form>%s</form>"],
                [12, 7, self._style != "bare"],
            )[0]
            % page
        )


def generate_random_page(prose: Sequence[str], rng: random.Random) -> tuple[str, str]:
    """Generate a random page from the words in `prose`, and return its HTML and its main text."""
    builder = _PageBuilder(prose, rng)
    return builder.page(), "\n".join(builder.main_text)
