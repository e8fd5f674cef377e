"""Tests for article extraction across page layouts. The pages are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import generate_text, read_rows
from tillstar.llm import queries
from tillstar.llm.dom import parse
from tillstar.llm.extraction import extract_main_text, extract_page_text, measure

LAYOUTS = {
    "semantic": """<header><h1>{line}</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{article}
        <aside>{notice}</aside><footer>{line}</footer></article><section id="comments">{posts}</section></main>
        <aside>{notice}{menu}</aside><form><label>{line}</label><input><button>Go</button></form><footer>{line}""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-notice">{notice}</div>
        <div class="post tag-comments"><h1>{title}</h1><div class="entry">{article}<div class="ad">{notice}</div></div>
        </div><div class="comment-list">{comments}</div><div class="sidebar">{notice}</div></div>""",
    "nameless": """<div class="a">{menu}</div><div class="b">{notice} <a href="/">OK</a></div><div class="c">
        <div class="d"><h1>{title}</h1>{article}<div class="e">{menu}</div></div><div class="f">{comments}</div></div>
        <div class="g">{line}</div>""",
    "bare": """<div>{menu}</div><div>{line}</div><div><div><h1>{title}</h1>{article}</div><div>{menu}<p>{line}</div>
        </div><div><h3>{line}</h3>{comments}</div><div>{notice}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{article}<tr><td>{line}</table>""",
    "in a form": """<form><div>{menu}</div><div><h1>{title}</h1>{article}</div><div>{line}</div></form>""",
    "line breaks": """<div>{menu}</div><div><h1>{title}</h1>{broken}</div><div>{line} {menu}</div>""",
    "in two parts": """<div>{menu}</div><h1>{title}</h1><div class="t">{first_half}</div><div class="x">{line}</div>
        <div class="t">{second_half}</div><div>{menu}</div>""",
    "lead and box": """<div>{menu}</div><div><h1>{title}</h1>{first_half}<div class="m">{second_half}</div></div>""",
    "nameless thread": """<article><h1>{title}</h1>{article}<div><h3>{line}</h3>{comments}{comments}</div></article>""",
    "a box per paragraph": """<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div>{line}{menu}</div>""",
    "own header": """<header><h1>{line}</h1>{menu}</header><div><div class="post-header"><h1>{title}</h1>{line}</div>
        <div class="post-body">{article}</div></div><div>{line}</div>""",
    "long nameless posts": """<div>{menu}</div><div><h1>{title}</h1>{article}</div><section>{posts}</section>""",
    "counted comments": """<div>{menu}</div><div><h1>{title}</h1>{article}<div><h3>2 Comments</h3><p>{notice}
        <p>{notice}</div></div>""",
    "inserts": """<div>{menu}</div><article><h1>{title}</h1>{first_half}<div><i>Advertisement</i> {line}</div>
        <div data-ad-slot=1>{notice}</div><div><label>{line}</label><input type=email></div>{second_half}
        <div><a rel=sponsored href=/>Buy</a> {line}</div><p><a href=/>Print</a> | <a href=/>Send</a></article>""",
    "small print": """<div style="position: fixed"><p>{notice}<p>{notice}</div><div><h1>{line}</h1>{menu}</div>
        <div><h1>{title}</h1>{article}</div><div class="z"><p>{notice}<p>&copy; {notice}</div>""",
    "headline with its lead": """<div>{menu}</div><div class="top"><h1>{title}</h1>{lead}</div>
        <article>{after_lead}</article><div>{line}{menu}</div>""",
}


def generate_page(layout, rng):
    """Return the HTML of a random page and the expected lines of its article."""
    title = generate_text(rng, 6)
    paragraphs = [
        generate_text(rng, rng.randint(15, 90)) for _ in range(rng.randint(2, 9))
    ]
    styles = [r" \1 ", r" <b>\1</b> ", r' <a href="/">\1</a> ']
    styled_paragraphs = [
        re.sub(r" (\w+) ", rng.choice(styles), paragraph, count=1)
        for paragraph in paragraphs
    ]
    blocks = [f"<p>{paragraph}</p>" for paragraph in styled_paragraphs]
    comments = [
        generate_text(rng, rng.randint(5, 30)) for _ in range(rng.randint(1, 6))
    ]
    body = layout.format(
        title=title,
        article="".join(blocks),
        first_half="".join(blocks[: len(blocks) // 2]),
        second_half="".join(blocks[len(blocks) // 2 :]),
        lead=blocks[0],
        after_lead="".join(blocks[1:]),
        broken="<br><br>\n".join(styled_paragraphs),
        boxes="".join(f"<div>{paragraph}</div>" for paragraph in styled_paragraphs),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(6))
        + "</ul>",
        line=generate_text(rng, 7),
        notice=generate_text(rng, 25),
        comments="".join(
            f'<div><a href="/">{generate_text(rng, 2)}</a><p>{comment}</p></div>'
            for comment in comments
        ),
        posts="".join(
            f"<article><p>{comment * 20}</p></article>" for comment in comments
        ),
    )
    head = "<head><title>A site</title><style>p { margin: 0 }</style><script>write('</p>')</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", [
        title,
        *paragraphs,
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_text(name):
    pages = [generate_page(LAYOUTS[name], random.Random(seed)) for seed in range(100)]
    assert (
        sum(extract_page_text(markup).split("\n") == lines for markup, lines in pages)
        >= 97
    )


def test_densities_match_published_formula():
    body = parse(
        '<div><p>0123456789</p><p>01234<a href="/">56789</a></p></div><p>01234</p>'
    )
    metrics, (div, _) = measure(body), body.child_elements()
    plain_density, linked_density = (
        metrics[paragraph].density for paragraph in div.child_elements()
    )
    assert plain_density == pytest.approx(
        10 * math.log(10, math.log(5 / 25 * 10 + math.e))
    )
    assert linked_density == pytest.approx(
        10 * math.log(2, math.log(10 / 5 * 5 + 5 / 25 * 10 + math.e))
    )
    assert (
        metrics[div].density_sum == pytest.approx(plain_density + linked_density)
        and metrics[body].densest is div
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just text", "just text"),
        (
            "<p>a &amp; b&nbsp;&lt;c&gt; &#x1F600; &amp;amp;\n\t d",
            "a & b <c> 😀 &amp; d",
        ),
        ("<p>d<p>e<b>f</b> <!-- g -->h", "d\nef h"),
        (
            "<form><div>"
            + "<a href=/>menu</a>" * 3
            + "</div><div><p>all in a form</div></form>",
            "all in a form",
        ),
        (
            f"<div class=sidebar-left><h1>a</h1><p>{'b' * 600}</div><div id=comments>{'c' * 900}",
            "a\n" + "b" * 600,
        ),
        (
            "<article><p>kept<p hidden>no<p style='display: none'>no<p>kept</article>",
            "kept\nkept",
        ),
        (
            "<article><h2 id=comments>Remarks</h2><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            "Remarks\na\nb\nc\nd",
        ),
        ("<article>first</article><article>other</article>", "first"),
        (
            "<nav>menu</nav><div><a href='/'>only a link</a></div><footer>small print</footer>",
            "",
        ),
        ("<![broken]><p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        (
            f"<article><p>{'a' * 70}<ul><li><input type=checkbox>b</ul><p>see <a href=/>this",
            "a" * 70 + "\nb\nsee this",
        ),
        (
            "<article><h1>a</h1><div><p>short<form><input></form></div></article>",
            "a\nshort",
        ),
    ],
    ids=range(12),
)
def test_extracts_text_from_small_pages(markup, text):
    assert extract_page_text(markup) == text


def test_locates_article_by_heading_that_matches_page_title():
    paragraph, comment = (
        generate_text(random.Random(num_words), num_words) for num_words in (20, 200)
    )
    site_header = (
        "<title>Rain at last | Site</title><div><h1>Site</h1>"
        + "<a href=/>menu</a>" * 3
    )
    markup = f"{site_header}</div><div><h2>Rain at last</h2><p>{paragraph}<p>{paragraph}</div><article><p>{comment}</article>"
    assert extract_page_text(markup).split("\n") == [
        "Rain at last",
        paragraph,
        paragraph,
    ]


@pytest.mark.parametrize(
    ("layout", "opening"),
    [
        (
            "<article><h1>Teaser</h1><p>{other}</article><div><h1>Title</h1>{story}</div>",
            ["Title"],
        ),
        (
            "<article><h1>Teaser</h1><p>{other}<p>{other}</article><div><h1>Title</h1>{story}</div>",
            ["Title"],
        ),
        (
            "<article><h1>Title</h1><p>Lead</article><div>{story}</div>",
            ["Title", "Lead"],
        ),
        (
            "<article><h1>Title</h1><p>Lead</article><div>{story}</div><section>{posts}</section>",
            ["Title", "Lead"],
        ),
    ],
    ids=["teaser", "long teaser", "lead", "lead and denser thread"],
)
def test_extracts_denser_content_outside_article_tag(layout, opening):
    rng = random.Random(1)
    paragraphs = [generate_text(rng, 60) for _ in range(6)]
    posts = f"<article><p>{generate_text(rng, 900)}</article>" * 4
    body = layout.format(
        other=generate_text(rng, 20),
        story="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        posts=posts,
    )
    assert (
        extract_page_text("<div>" + "<a href=/>menu</a>" * 5 + "</div>" + body).split(
            "\n"
        )
        == opening + paragraphs
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert extract_page_text("<article>" + "<p><b>unclosed " * 20_000) == "\n".join(
        ["unclosed"] * 20_000
    )
    assert extract_page_text("<article>" + "<h2>unclosed " * 20_000) == "\n".join(
        ["unclosed"] * 20_000
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- <![ & &# ' x <p> </p> <td> <h1> <div> </div> <article> <header>".split()
        )
    )
)
def test_tolerates_malformed_html(fragments):
    assert "\n\n" not in extract_page_text(" ".join(fragments)) + extract_page_text(
        "<a href=x>".join(fragments)
    )


def test_handles_null_pages_duplicates_and_empty_input(frame):
    schema = "page_id long, url string, html string, text int, n_chars string"
    rows = [
        (1, None, None, 0, "x"),
        (None, "u", "<p>é😀", 0, "x"),
        (None, "u", "<p>é😀", 0, "x"),
    ]
    assert_rows(
        extract_main_text(frame(rows, schema)),
        [(1, None, "", 0), *[(None, "u", "é😀", 2)] * 2],
    )
    assert extract_main_text(frame([], schema)).collect() == []


def test_query_extracts_article_element_from_every_sample_page(spark, large_shop):
    expected = []
    for row in read_rows(large_shop, "pages"):
        blocks = re.split(
            "<[^>]*>", row["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(queries.page_main_text(spark, large_shop), expected)
