"""Tests for text-density article extraction, with and without semantic markup. The pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from assaylake.llm import queries
from assaylake.llm.html_text import composite_density, extract, main_text
from assaylake.sources.literal import create_local_dataframe
from tests.llm.corpus import get_executed_plan, prose, add_conflicting_columns

PARAGRAPHS = [" ".join(prose(seed, 70).split()) for seed in range(6)]
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a>' for i in range(9)) + "</ul>"


def make_html_paragraphs(texts) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


ARTICLE = f"<h1>The headline</h1>{make_html_paragraphs(PARAGRAPHS)}"
COMMENTS = f"<h2>Readers say</h2>{make_html_paragraphs(prose(seed, 90) for seed in range(10, 22))}"
LAYOUTS = {
    "nothing but div": f"<div>{MENU}</div><div>Buy now</div><div>{ARTICLE}</div><div>Small print, all rights kept</div>",
    "no links": f"<div>{'<div>Mon 9 to 5</div>' * 30}</div><div>{ARTICLE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}<tr><td>Small print</table>",
    "semantic": f"<header><h1>Site</h1></header><main><article>{ARTICLE}<footer>Tags</footer></article></main><aside>Ad",
    "longer comments": f"<div class='post'>{ARTICLE}</div><div id='readerComments'>{COMMENTS}</div>",
    "comments inside": f"<article>{ARTICLE}<section class='comments'><article>{COMMENTS}</article></section></article>",
    "teasers": f"<article><h2>Other</h2><p>A short teaser</article><article>{ARTICLE}</article>",
    "wrapped in a form": f"<form><div class='with-sidebar'><div>{ARTICLE}</div><div class='sidebar'>About us</div></div>",
    "advert and form inside": f"<div>{ARTICLE}<div class='ad-slot'>Buy</div><form>Name <input></form></div>",
    "links inside": f"<div>{ARTICLE}<div>{MENU}</div></div><div class='cookie-notice'>We use cookies</div>",
    "headline apart": f"<div>{MENU}</div><div><h1>The headline</h1><div>{make_html_paragraphs(PARAGRAPHS)}</div></div>",
    "two sections": f"""<div>{MENU * 3}</div><div><h1>The headline</h1>{make_html_paragraphs(PARAGRAPHS[:3])}</div>
        <div>{MENU}</div><div>{make_html_paragraphs(PARAGRAPHS[3:])}</div>""",
    "unnamed comments": f"{MENU}<article>{ARTICLE}</article><section>{COMMENTS}</section>",
    "comments as articles": f"{MENU}<article>{ARTICLE}</article><section><article>{COMMENTS}</article></section>",
    "long notice first": f"<div>{COMMENTS}</div>{MENU}<article>{ARTICLE}</article>",
    "described by classes": f"<div class='has-comments tag-cookies'>{ARTICLE}</div><div id='comments'>{COMMENTS}</div>",
    "layout without h1": f"{MENU}<div class='with-sidebar'><h2>The headline</h2>{make_html_paragraphs(PARAGRAPHS)}</div>",
    "own header": f"{MENU}<div class='entry-header'><h1>The headline</h1></div><div>{make_html_paragraphs(PARAGRAPHS)}</div>",
    "header in main": f"""<header><h1>Site</h1>{MENU}</header>
        <main><header><h1>The headline</h1></header>{make_html_paragraphs(PARAGRAPHS)}</main>""",
    "lead and short section": f"""{MENU}<div><h1>The headline</h1><p>{PARAGRAPHS[0]}</p><div>Buy now</div>
        <div>{make_html_paragraphs(PARAGRAPHS[1:5])}</div><div>{make_html_paragraphs(PARAGRAPHS[5:])}</div></div>""",
    "unclosed anchor": f"{MENU}<div><a name='top'>{ARTICLE}</div><div>Small print, all rights kept</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head><body>'
    assert extract(head + LAYOUTS[layout]).split("\n") == ["The headline", *PARAGRAPHS]


@pytest.mark.parametrize("card", [["A teaser"], PARAGRAPHS * 3], ids=["short", "long"])
def test_nested_card_does_not_replace_parent_article(card):
    page = f"{MENU}<article>{ARTICLE}<article><h1>Card</h1>{make_html_paragraphs(card)}</article></article>"
    assert extract(page).split("\n") == ["The headline", *PARAGRAPHS, "Card", *card]


@pytest.mark.parametrize(
    "frame",
    ["{}", MENU + "<div>{}</div><div>Small print</div>"],
    ids=["bare", "framed"],
)
@pytest.mark.parametrize(
    "lead",
    [[], ["A short lead"], PARAGRAPHS[:1]],
    ids=["no lead", "short lead", "long lead"],
)
@pytest.mark.parametrize("subheading", ["", "Part one"])
def test_includes_sibling_body_when_article_has_only_title_and_lead(
    frame, lead, subheading
):
    intro_html = f"<article><h1>Title</h1>{make_html_paragraphs(lead)}</article>"
    page = frame.format(
        f"{intro_html}<div><h2>{subheading}</h2>{make_html_paragraphs(PARAGRAPHS[1:4])}</div>"
    )
    assert extract(page).split("\n") == list(
        filter(None, ["Title", *lead, subheading, *PARAGRAPHS[1:4]])
    )


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("cut", [2, 3, 4])
def test_includes_content_continuing_after_article_element(tag, cut):
    intro_html = (
        f"<article><h1>Title</h1>{make_html_paragraphs(PARAGRAPHS[:cut])}</article>"
    )
    page = f"{MENU}{intro_html}<{tag}>{make_html_paragraphs(PARAGRAPHS[cut:])}</{tag}><div>Small print</div>"
    assert extract(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("just  text", "just text"),
        ("<p>a &amp; b &lt;c&gt; &#233;&#x1F9FF;&nbsp;d\n\te</p>", "a & b <c> é🧿 d e"),
        (
            "<p><b>un<i>clo</i>sed<br>line<p>next <a href=x>link</a>, word",
            "unclosed\nline\nnext link, word",
        ),
        (
            "<p>one<!-- no --> two<span hidden>no</span><![if x]><svg><text>no</text></svg></p></div></b>",
            "one two",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            "<article><h2 id='related-work'>Related work</h2><h2 class='share'>Share</h2></article>",
            "Related work",
        ),
        ("<pre>x = 1 <span class='token comment'># why</span></pre>", "x = 1 # why"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(9),
)
def test_converts_markup_to_text_blocks(markup, text):
    assert extract(markup) == text


def test_links_and_tags_lower_density():
    plain, tagged, linked = (
        composite_density(500, *counts, 0.1)
        for counts in [(5, 0, 0), (50, 0, 0), (5, 400, 4)]
    )
    assert plain > tagged > linked > 0


@pytest.mark.parametrize("copies", [2, 0])
def test_main_text_handles_edge_case_pages(spark, copies):
    expected = {
        None: "",
        "": "",
        "<": "<",
        make_html_paragraphs(PARAGRAPHS * 2000): "\n".join(PARAGRAPHS * 2000),
    }
    pages_df = add_conflicting_columns(
        create_local_dataframe(
            spark,
            [(None, page) for page in expected] * copies,
            "page_id long, html string",
        )
    )
    actual = pages_df.select("html", main_text(pages_df)).collect()
    assert len(actual) == 4 * copies and all(
        text == expected[page] for page, text in actual
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(sample / "pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := get_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    result_df = queries.page_texts(spark, str(sample))
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("_extract_batch") == 1
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
