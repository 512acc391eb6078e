"""Names of elements: what a part is about, and what kind of part it is."""

import itertools
import random

import pytest

from orbitlake.llm import page_text
from tests.llm.rows import prose

LONG = "A paragraph of the article, with many words in it."


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id='Search_engines'>{}</h2>",
        "<section id='social-impact'><h3>{}</h3></section>",
        "<p id='share-of-market'>{}</p>",
        "<h2 id='related-work'>{}</h2>",
        "<h2 class='banner'>{}</h2>",
        "<div id='comments-on-the-treaty'><p>{}</p></div>",
    ],
)
def test_names_about_the_text_keep_it(part):
    page = f"<article><h1>Title</h1><p>{LONG}</p>{part.format('Kept words')}<p>{LONG}</p></article>"
    assert page_text.main_text(page).split("\n") == ["Title", LONG, "Kept words", LONG]


@pytest.mark.parametrize("name", ["sidebar", "sidebar-left", "ad_box", "related posts", "share-buttons", "newsletter-signup", "user-comments"])
def test_names_of_other_parts_drop_them(name):
    aside = f"<div class='{name}'><p>Some other words.</p></div>"
    page = f"<article><h1>Title</h1><p>{LONG}</p>{aside}<p>{LONG}</p><p>{LONG}</p></article>"
    assert page_text.main_text(page).split("\n") == ["Title", LONG, LONG, LONG]


def made_up_page(seed: int) -> tuple[str, str]:
    """An invented page around a known article."""
    rng = random.Random(seed)
    words = iter(prose(seed, 5_000))
    take = lambda n: " ".join(itertools.islice(words, n))
    blocks, html = [], []
    for _ in range(rng.randint(3, 9)):
        title, text = take(3), take(rng.randint(20, 80))
        name = rng.choice(["", " id='share-of-votes'", " class='social history'", " id='search'"])
        blocks += [title, text]
        html.append(f"<h2{name}>{title}</h2>\n<p>{text}</p>")
        if rng.random() < 0.3:
            html.append(f"<div class='{rng.choice(['ad', 'related links', 'share-box'])}'><a href='/x'>{take(4)}</a></div>")
    menu = "".join(f"<li><a href='/{i}'>{take(1)}</a></li>" for i in range(8))
    body = f"<nav><ul>{menu}</ul></nav><{{0}}>{''.join(html)}</{{0}}><aside>{take(12)}</aside><footer>{take(6)}</footer>"
    return f"<html><body>{body.format(rng.choice(['article', 'main']))}</body></html>", "\n".join(blocks)


def test_pages_with_known_articles():
    for seed in range(60):
        page, article = made_up_page(seed)
        assert page_text.main_text(page) == article


def test_repeated_pages_and_clashing_columns(spark):
    page, article = made_up_page(1)
    rows = spark.createDataFrame([(1, "u", page, "x", 5), (1, "u", page, "x", 5)], "page_id long, url string, html string, text string, n_chars int")
    assert [(r["text"], r["n_chars"]) for r in page_text.page_texts(rows).collect()] == [(article, len(article))] * 2
    assert page_text.page_texts(rows.limit(0)).isEmpty()
