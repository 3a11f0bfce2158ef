import itertools
import random
import time

import pytest

from mirrorline.llm.main_text import extract_main_text, main_text, minimum_cut

LONG = "This is a paragraph of the article, long enough to be read as prose, with commas and a full stop at its end, as people write."


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(3)
    for _ in range(300):
        size = pick.randint(1, 8)
        scores = [pick.choice([-3, -1, -0.5, 0.25, 0.75, 1, 2.5]) for _ in range(size)]
        ties = [(a, b, pick.choice([0.5, 1, 2])) for a, b in itertools.combinations(range(size), 2) if pick.random() < 0.5]
        cost = lambda labels: sum(abs(s) for s, on in zip(scores, labels) if (s > 0) != on) + sum(w for a, b, w in ties if labels[a] != labels[b])
        assert cost(minimum_cut(scores, ties)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=size))))


# Made-up pages, some of them deliberately malformed.
@pytest.mark.parametrize(
    "html, text",
    [
        (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Yes.</article><footer>&copy; me</footer>", f"Title\n{LONG}\nYes."),
        (f'<script>var a="</p><p>{LONG}";</script><article><p>a &amp; b&nbsp;c <b>d\n e</b><br>f</p></article>', "a & b c d e f"),
        (f'<div class="ad"><p>{LONG}</div><main><p>{LONG}</p><aside><p>{LONG}</aside></main>', LONG),
        (f'<article><p>{LONG}</p><section id="comments"><p>{LONG}</p></section></article>', LONG),
        (f"<div id=menu><a href=x>One</a></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>", f"{LONG}\nShort.\n{LONG}"),
        (f"<div class='cookie-notice'>{LONG}<article title='a > b'><p>{LONG}", LONG),
        (f"<article><form><p>{LONG}</p><input></form><p>1 < 2 &lt;p&gt;</p></article>", "1 < 2 <p>"),
        (f"<p hidden>{LONG}</p><!-- <p>{LONG}</p> -->", ""),
        ("", ""), ("<", ""), ("<nav>Home</nav>", ""),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


# Made-up pages, whose wrappers have words for side parts in their names.
@pytest.mark.parametrize(
    "html, text",
    [
        (f'<div class="site has-sidebar"><article><h1>Title</h1><p>{LONG}</p></article><div class="sidebar"><p>{LONG[:60]}</p></div></div>', f"Title\n{LONG}"),
        (f'<article class="post comments-open"><p>{LONG}</p><p>{LONG}</p></article>', f"{LONG}\n{LONG}"),
        (f'<article><h2 id="search">Search</h2><p>{LONG}</p><h2 class="share">Share</h2><p>{LONG}</p></article>', f"Search\n{LONG}\nShare\n{LONG}"),
        (f'<div class="has-sidebar"><div><p>{LONG}</p><p>{LONG}</p></div><div class="sidebar"><p>{LONG}</p></div></div>', f"{LONG}\n{LONG}"),
        (f'<div class="widget"><p>{LONG}</p></div><div class="widget"><p>{LONG}</p></div><div class="widget"><p>{LONG}</p></div>', "\n".join([LONG] * 3)),
        (f'<div class="no-ads modal-open"><main><div class="menu-left"><p>{LONG}</p></div></main></div>', LONG),
        (f'<div class="has-sidebar"><article><p>{LONG}</p></article><div id="comments">' + f'<article class="comment"><p>{LONG}</p></article>' * 5 + "</div></div>", LONG),
        (f'<div><p>{LONG}</p><p>{LONG}</p></div><div class="related"><article><p>{LONG}</p></article></div>', f"{LONG}\n{LONG}"),
        (f'<article><p>{LONG}</p><p class="notice">{LONG}</p><p>{LONG}</p><div class="ad">{LONG}</div><p>{LONG}</p></article>', "\n".join([LONG] * 4)),
    ],
)
def test_words_in_names_do_not_hide_the_article(html, text):
    assert main_text(html) == text


# Made-up pages without an element for their content, whose texts are short.
@pytest.mark.parametrize(
    "html, text",
    [
        ("<h1>About us</h1><p>We bake bread.</p><p>Open daily.</p><p>Come in</p>", "About us\nWe bake bread.\nOpen daily.\nCome in"),
        ("<div><a href=/>Home</a> <a href=/b>Blog</a></div><div><h2>Soup</h2><ul><li>2 carrots<li>1 onion</ul><p>Boil it all.</p></div><div class=footer>By me</div>", "Soup\n2 carrots\n1 onion\nBoil it all."),
        ("Hello", "Hello"), ("<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>", ""), ("<div>|</div>", ""),
        (f"<article><p>{LONG}</p></article><div>Hello</div>", LONG),
    ],
)
def test_short_plain_pages_keep_their_text(html, text):
    assert main_text(html) == text


def test_time_grows_in_proportion_to_the_page():
    def seconds(size):
        page = "".join(f"<p>Some words, {k} of them, in a row here{'.' * (k % 3 == 0)}</p><div><a href=x>Link {k}</a> and text</div>" for k in range(size))
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    assert min(seconds(8000) for _ in range(3)) < 25 * min(seconds(800) for _ in range(3))


# Made-up pages, with elements deliberately left open.
@pytest.mark.parametrize("name", ["button", "select", "svg", "object", "video", "audio", "canvas", "noscript", "template"])
def test_open_elements_do_not_end_the_page(name):
    article = f"<article><p>{LONG}</p></article>"
    assert main_text(f"<{name}>Menu{article}") == LONG
    assert main_text(f"<div><{name}>Menu</div><div><p>{LONG}</p><{name}>{LONG}</{name}><p>{LONG}</p></div>") == f"{LONG}\n{LONG}"
    assert main_text(f"<{name}>Menu<p>{LONG}</p><{name}>{LONG}</{name}><p>{LONG}</p>") == f"{LONG}\n{LONG}"
    assert main_text(f"<article><p>{LONG} <{name}>Menu</p><p>{LONG}</p></article></{name}>") == f"{LONG}\n{LONG}"
    assert main_text(f"<article><p>One <{name.upper()} a='>'>x<div><p>{LONG}</div></{name}>word of {LONG}</p></article>") == f"One word of {LONG}"


def test_formulas_are_text_and_raw_text_is_not():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn></math>"
    raw = "".join(f"<{n}>a < b <article><p>{LONG}</p></article><button></{n.upper()} >" for n in ("script", "style", "title", "textarea", "iframe"))
    assert main_text(f"{raw}<article><p>Let {formula} in {LONG}{raw}</p></article>") == f"Let x=2 in {LONG}"


def test_rows_stay_as_they_are(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, None, "u", "t"), (2, "", None, "t"), (3, page, "u", "t"), (3, page, "u", "t"), (4, "<article>" + f"<p>{LONG}</p>" * 3000, "u", "t")]
    table = spark.createDataFrame(rows, "id long, html string, row string, text string")
    found = sorted((r["id"], r["row"] or "", r["text"]) for r in extract_main_text(table).collect())
    assert found == [(1, "u", ""), (2, "", ""), (3, "u", LONG), (3, "u", LONG), (4, "u", "\n".join([LONG] * 3000))]
    assert extract_main_text(table.limit(0)).collect() == []
