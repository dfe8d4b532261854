"""Made-up web pages with labelled blocks, on which the main-text extractor is trained.

A page is a list of parts, each with the markup around it, the kind of text in it and whether it
belongs to the article. Words are invented, since only markup and the shape of texts should count.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Markup that holds an article, from well-marked pages to plain ones.
ARTICLES = (
    "<article>{}</article>", "<main><article>{}</article></main>", '<article class="post">{}</article>', "<main>{}</main>",
    '<div class="content">{}</div>', '<div id="main-content"><div class="entry">{}</div></div>', '<div class="article-body">{}</div>',
    '<section class="story">{}</section>', '<div class="post-text">{}</div>', '<div role="main">{}</div>',
)
#: Markup around an article, with the kind of text it holds.
AROUND = (
    ("<nav><ul>{}</ul></nav>", "links"), ('<ul class="menu">{}</ul>', "links"), ('<div id="navigation"><ul>{}</ul></div>', "links"),
    ("<header>{}</header>", "short"), ('<div class="header"><p>{}</p></div>', "short"), ('<div class="breadcrumb">{}</div>', "links"),
    ("<footer>{}</footer>", "rights"), ('<div class="footer"><p>{}</p></div>', "rights"), ("<footer><p>{}</p></footer>", "long"),
    ("<aside>{}</aside>", "long"), ('<div class="sidebar"><p>{}</p></div>', "long"), ('<aside class="related"><ul>{}</ul></aside>', "links"),
    ('<div class="ad">{}</div>', "long"), ('<div class="ads banner"><p>{}</p></div>', "short"), ('<div id="advert">{}</div>', "long"), ('<div class="promo">{}</div>', "long"), ('<div class="sponsored">{}</div>', "long"),
    ('<div class="cookie notice"><p>{}</p></div>', "long"), ('<div class="cookie-banner">{}<button>Yes</button></div>', "long"), ('<div role="alert">{}</div>', "long"), ('<div class="notice">{}</div>', "short"),
    ("<form><label>{}</label><input><button>Go</button></form>", "short"), ('<form class="newsletter subscribe"><p>{}</p></form>', "long"), ('<div class="share social"><ul>{}</ul></div>', "links"),
    ('<section class="comments"><h2>Comments</h2><div class="comment"><p>{}</p></div></section>', "long"), ('<div id="comments"><p>{}</p></div>', "long"), ('<ol class="comment-list"><li><p>{}</p></li></ol>', "long"),
)
_SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zu", "an", "er", "is", "on", "ul")


def _words(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + ("." if rng.random() < 0.12 else "," if rng.random() < 0.05 else "") for _ in range(n)]
    return " ".join(words).capitalize()


def _text(rng: random.Random, kind: str) -> str:
    if kind == "links":
        return "".join(f'<li><a href="/{i}">{_words(rng, rng.randint(1, 3))}</a></li>' for i in range(rng.randint(2, 7)))
    if kind == "rights":
        return f"&copy; {_words(rng, 2)} &middot; {_words(rng, rng.randint(1, 12))}"
    return _words(rng, rng.randint(1, 6) if kind == "short" else rng.randint(5, 60)) + "."


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(1, 10))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        text = _words(rng, rng.choice((1, 2, 5, 15, 40, 90))) + rng.choice((".", ".", ""))
        form = rng.random()
        if form < 0.7:
            parts.append(f"<p>{text}</p>")
        elif form < 0.78:
            parts.append(f"<p><b>{text}<br><p>")
        elif form < 0.84:
            parts.append(f"<h2>{text}</h2>")
        elif form < 0.9:
            parts.append(f"<ul><li>{text}</li><li>{_words(rng, 4)}</li></ul>")
        elif form < 0.95:
            parts.append(f'<blockquote><p>{text} <a href="/x">{_words(rng, 2)}</a> {_words(rng, 3)}</p></blockquote>')
        else:
            parts.append(f"<table><tr><td>{text}</td><td>12</td></tr></table>")
    return "".join(parts)


def labelled_pages(n: int, seed: int = 3) -> Iterator[list[tuple[str, bool]]]:
    """Pages as lists of (markup, belongs to the article), to be read one after another."""
    rng = random.Random(seed)
    for _ in range(n):
        before, after = rng.sample(AROUND, rng.randint(0, 4)), rng.sample(AROUND, rng.randint(0, 4))
        page = [(outer.format(_text(rng, kind)), False) for outer, kind in before]
        start, end = rng.choice(ARTICLES).split("{}")
        page.append((start + _article(rng), True))
        for outer, kind in rng.sample(AROUND[9:], rng.choice((0, 0, 1, 2))):
            page += [(outer.format(_text(rng, kind)), False), (_article(rng), True)]
        page.append((end, True))
        page += [(outer.format(_text(rng, kind)), False) for outer, kind in after]
        yield page
