from __future__ import annotations

import random

import pytest

from sellstar.llm.main_text import extract_main_text, main_text

PARAGRAPHS = ["First sentence of the story.", "A second one, with <a href='/x'>a link</a> &amp; more.", "The end."]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "First sentence of the story. A second one, with a link & more. The end."


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><a href='/'>Home</a></nav><article>{ARTICLE}<div class='comments'><p>Nice!</p></div></article><footer>©</footer>",
        f"<body><ul class=menu><li>One<li>Two</ul><div>{ARTICLE}</div><div id='cookie-notice'>We use cookies</div>",
        f"<header>Site name</header><script>var a='<p>no</p>';</script><main>{ARTICLE}</main><aside>More</aside>",
        f"<article>{ARTICLE.replace('</p>', '')}<form><p>Your name</p></form>",
        f"<!-- <p>hidden</p> --><article>{ARTICLE}<div class='ad'><div>Buy</div></div></article>",
    ],
)
def test_article_without_furniture(page):
    assert main_text(page) == TEXT


STORY = "<p>" + "A long sentence of the story. " * 20 + "</p>"
COMMENTS = "".join(f"<article class='comment'><p>{'Reader number %d agrees. ' % i * 20}</p></article>" for i in range(5))


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='layout has-sidebar'>{STORY}<div class='sidebar'>More</div></div>",
        f"<form id='form1'><div class='widget'>{STORY}</div><div class='site-footer'>Terms</div></form>",
        f"<div>{STORY}</div><section class='comments'>{COMMENTS}</section>",
        f"<div>{STORY}</div><section id='comments'>{COMMENTS.replace(' class=', ' data-class=')}</section>",
        f"<div class='right-sidebar'>{STORY}</div>{COMMENTS}",
        f"<div>{STORY}</div><aside><article><p>Another story</p></article></aside>",
        f"<nav><a href='/'>Home</a><article>{STORY}</article>",
    ],
)
def test_stories_in_containers_and_beside_comments(page):
    assert main_text(page) == STORY[3:-5]


@pytest.mark.parametrize("between", ["<div class='ad'>Buy</div>", "<aside>Buy</aside>" * 4, "<p><a href='/x'>Buy</a></p>" * 4])
def test_short_openings_and_ends_stay_with_long_stories(between):
    opening, end = "An opening paragraph. " * 14, "The last paragraph. " * 5
    page = f"<div><p>{opening}</p>{between}{STORY * 10}{between}<p>{end}</p></div>"
    assert main_text(page).replace("Buy ", "") == " ".join([opening.strip(), *[STORY[3:-5]] * 10, end.strip()])


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (f"<p>One.</p><svg class='icon'/>{STORY}", "One. " + STORY[3:-5]),
        (f"<p>One.</p><button class=x>{STORY}<p>Two.</p>", f"One. {STORY[3:-5]} Two."),
        (f"{STORY}<ul>{'<li><a href=/r>A reference</a></li>' * 5}</ul>{STORY}", f"{STORY[3:-5]}{' A reference' * 5} {STORY[3:-5]}"),
        (f"{STORY}<figure><figcaption><a href=/r>A caption</a></figcaption></figure><p><a href=/s>Source</a></p>", f"{STORY[3:-5]} A caption Source"),
        (f"<p>One.</p><svg><text>x</text></svg><script>var a = '<p>';</script>{STORY}", "One. " + STORY[3:-5]),
    ],
)
def test_nothing_in_an_article_is_lost(inside, text):
    assert main_text(f"<nav><a href=/>Home</a></nav><article>{inside}</article><footer>Terms</footer>") == text


def test_generated_pages():
    """Articles of random blocks, with furniture that does not belong to them, come out whole."""
    rng = random.Random(7)
    blocks = [
        ("<p>{}</p>", 1), ("<h2>{}</h2>", 1), ("<blockquote><p>{}</p></blockquote>", 1), ("<p><a href='/x'>{}</a></p>", 1),
        ("<ul><li>{}<li>{}</ul>", 2), ("<table><tr><td>{}</td><td>{}</td></tr></table>", 2), ("<p>{}<br>{}", 2),
        ("<div class='ad'>Buy</div>", 0), ("<svg/>", 0), ("<button>Play</button>", 0), ("<!-- note --><img src='a>b'>", 0),
        ("<aside>More</aside>", 0), ("<style>p {{ color: red }}</style>", 0),
    ]
    for _ in range(300):
        inside, expected = [], []
        for pattern, n in rng.choices(blocks, k=rng.randrange(1, 15)):
            words = [" ".join(rng.choices(["word", "Ünicode", "a", "12.5"], k=rng.choice([1, 4, 60]))) for _ in range(n)]
            inside.append(pattern.format(*words))
            expected += words
        page = f"<html><header><nav>Home</nav></header><article>{' '.join(inside)}</article><footer>Terms</footer></html>"
        assert main_text(page) == " ".join(expected)


def test_white_space_and_inline_markup():
    assert main_text("<p>one\n  <b>tw</b>o&nbsp;three<br>four</p>") == "one two three four"


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p"), (4, "u", "<p>" * 5000 + "deep"), (5, "u", "plain")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "", 2: "", None: "<p", 4: "deep", 5: "plain"}
