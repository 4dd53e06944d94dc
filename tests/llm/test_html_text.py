"""Main text of pages built by the test, with and without an element that marks the article."""

import time

import pytest

from tripkit.llm.html_text import extract_main_text, fit_tag_weights, main_text, tokens

ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>text,<br>next\n line.<p>One.</p><ul><li>item a</li><li>item&nbsp;b</li></ul><div class='ad'>Buy now, buy more</div><p>End.</p>"
TEXT = "Title & more\nFirst boldtext, next line.\nOne.\nitem a\nitem b\nEnd."
AROUND = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><header class=masthead>Site name</header>"
          "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class=\"cookie-notice\">We use cookies</div>{}"
          "<div class=zz9>Made by people who like long closing lines</div><section id='comments'><p>{}</p></section><footer>&copy; us</footer>")


@pytest.mark.parametrize("page, expected", [
    (None, ""), ("", ""), ("<", "<"), ("plain  text", "plain text"), ("<nav>Home</nav>", ""), ("<p>a<p>b", "a\nb"), ("<div>a</span>b</div>", "ab"),
    (AROUND.format(f"<div>{ARTICLE}</div>", "reader says " * 50), TEXT), ("<p title='a > b'>x</p><!-- y", "x"),
])
def test_one_page(page, expected):
    assert main_text(page, {"div.zz9": -3.0}) == expected


PARAGRAPHS = [f"Paragraph {k} tells a part of the story in one plain sentence." for k in range(6)]


@pytest.mark.parametrize("page", [
    '<body class="right-sidebar">{}</body>', '<body class="sidebar">{}</body>', '<form action="/">{}</form>', '<div class="widget">{}</div>',
    "<head><title>A title of several words</title><div>{}</div>", '<p>Top</p><form><nav><a href="/">Home</a></nav>{}</form><footer>Us</footer>',
])
def test_wrappers_keep_their_text(page):
    found = main_text(page.format("".join(f"<p>{p}</p>" for p in PARAGRAPHS)), {}).split("\n")
    assert found[-6:] == PARAGRAPHS


def test_containers_of_single_paragraphs_keep_them():
    for name in ("elementor-widget-container", "widget"):
        assert main_text("".join(f'<div class="{name}"><p>{p}</p></div>' for p in PARAGRAPHS), {}) == "\n".join(PARAGRAPHS)


def test_labelled_pages_can_clear_a_well_known_name(spark):
    story = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    df = spark.createDataFrame([(k, f'<article><div class="notice">{story}</div></article>') for k in range(9)], "page_id long, html string")
    weights = fit_tag_weights(df)
    page = f'<div class="notice"><p>One short note.</p></div><div>{story}</div>'
    assert main_text(page, weights).startswith("One short note.") and not main_text(page, {}).startswith("One")


def test_menus_with_unknown_names_are_left_out():
    story = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    menu = "".join(f'<li><a href="/{k}">{t}</a></li>' for k, t in enumerate(["Home", "Terms of service", "Ten things to know before you travel"] * 3))
    page = f'<div class="qx1"><ul>{menu}</ul></div><div class="qx2">{story}</div><div class="qx3"><ul>{menu}</ul></div>'
    assert main_text(page, {}) == "\n".join(PARAGRAPHS)
    assert main_text(f'<div class="qx1"><ul>{menu}</ul></div>', {}) == ""


@pytest.mark.parametrize("weights", [{}, {"<a": -3.0, "<li": -3.0, "<ul": -3.0, "<td": -3.0}])
def test_links_lists_and_tables_in_an_article_stay(weights):
    story = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    menu = "<ul>" + "<li><a href=/>Home</a></li>" * 5 + "</ul>"
    page = (f'{menu}<div><h1><a href="/x">A linked headline</a></h1>{story}<table><tr><th>Length<td>30 m</tr><tr><th>Width</th><td>4 m</td></tr></table>'
            f'<ul><li>Salt</li><li>Oil</li></ul><p>See <a href="/r">the long report that everybody in town has read by now</a> and also the story before it, which ran last week.</p></div>{menu}')
    assert main_text(page, weights).split("\n") == ["A linked headline", *PARAGRAPHS, "Length 30 m", "Width 4 m", "Salt", "Oil",
                                                    "See the long report that everybody in town has read by now and also the story before it, which ran last week."]


@pytest.mark.parametrize("page, expected", [
    ('<p title="5" tall">Text here</p>', "Text here"), ('<p data-x="<b>no</b>" lang=en>Text > here</p>', "Text > here"), ("<p title='it>Text here</p><p>More", "Text here\nMore"),
    ("<p>Text here <a href='x", "Text here"), ("<p>1 < 2 text", "1 < 2 text"), ("<p>Text<!-- <p>no</p>", "Text"), ("<p>Text<! no", "Text"),
])
def test_broken_markup_stays_out(page, expected):
    assert main_text(page, {}) == expected


@pytest.mark.parametrize("part", ["<a '", '<a x="', "<a x='>\" ", '<a x=">" ', "<!", "<", "</", "<script ", "<a>", "&", "<p>a <b", "<!--"])
def test_time_grows_with_the_page(part):
    page, start = part * ((1 << 20) // len(part)), time.process_time()
    for _ in tokens(page):
        pass
    assert time.process_time() - start < 3


def test_learned_odds_move_the_region():
    page = f'<div class="qx1"><span>Tuesday</span> <span>Mild</span></div><div class="qx2"><p>{PARAGRAPHS[0]}</p></div>'
    assert main_text(page, {"<span": -3.0, "div.qx1": -0.5}) == PARAGRAPHS[0]


def test_weights_come_from_labelled_pages(spark):
    rows = [(k, "u", AROUND.format(f"<article>{ARTICLE}</article>", "no"), 1) for k in range(20)] + [(90, "u", None, 1), (90, None, AROUND.format(f"<div>{ARTICLE}</div>", "no"), 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    weights = fit_tag_weights(df)
    assert weights["div.zz9"] < -1 and weights["p"] > 0
    texts = sorted(r.text for r in extract_main_text(df).collect())
    assert texts == ["", *[TEXT] * 21]
    assert extract_main_text(df.limit(0)).count() == 0


def test_few_labelled_pages_are_all_found(spark):
    rows = [(k, AROUND.format(f"<article>{ARTICLE}</article>" if k % 50 == 0 else f"<div>{ARTICLE}</div>", "no")) for k in range(200)]
    df = spark.createDataFrame(rows, "page_id long, html string")
    assert fit_tag_weights(df, sample=4) == fit_tag_weights(df.where("page_id % 50 = 0"))
