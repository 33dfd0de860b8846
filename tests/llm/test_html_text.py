"""Test main-text extraction on synthetic page layouts and the sample dataset."""

import html
import re

import pytest

from basketindex.llm import queries
from basketindex.llm.html_text import extract_text, extract_main_text
from tests.llm.support import (
    generate_random_strings,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

ONE, TWO, THREE, NOISE = (
    ", ".join(generate_text(8, 10 * i + n) for n in range(6)) for i in range(4)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINK_LIST_HTML = "<ul>" + f"<li><a href='/'>{NOISE}</a>" * 9 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header>{NOISE}</header><nav>x</nav><main>{ARTICLE_HTML}</main><footer>{NOISE}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Imprint, contact</div>",
        f"<div id='cookieNotice'>{NOISE}</div><div class='post'>{ARTICLE_HTML}</div><aside>{NOISE}",
        f"<article>{ARTICLE_HTML}</article><section id='comments'>{f'<article><p>{NOISE}' * 20}",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{NOISE}</div><form><p>{NOISE}</form>{LINK_LIST_HTML}",
        f"<article><section><p>{ONE}</section><section><p>{TWO}<p>{THREE}</section></article>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ONE}<br><br>{TWO}<br>\n<br>{THREE}<td>Weather</table>",
        f"<div class='part'><p>{ONE}<p>{TWO}</div><div>Buy</div><div class='part'><p>{THREE}</div>",
        f"<div><p>{ONE}</p><div><p>{TWO}<p>{THREE}</div></div><div><a href='/'>Home</a></div>",
        f"<body class='sidebar'><div class='has-sidebar'>{ARTICLE_HTML}<p hidden>{NOISE}</div>",
        f"<form><div>{NOISE}</div><main>{ARTICLE_HTML}</main></form>",
        f"<title>x</title><style>p{{}}</style><script>'</p><p>{NOISE}'</script><!--<p>x-->{ARTICLE_HTML}",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert extract_main_text(page) == f"{ONE}\n{TWO}\n{THREE}"


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<h1>A</h1><p>B<ul><li>C<li>D</ul>E", "A\nB\nC\nD\nE"),
        ("<p> a\n\t b&nbsp;c<br>d </p><p> </p>", "a b c d"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &nosuch;",
            "<b> &amp; é😀 © &nosuch;",
        ),
        ("<p>un<b>brok</b>en <a href='/'>link</a>.", "unbroken link."),
        ("<p><b>open<br><p>next</p></div></span><p>last", "open\nnext\nlast"),
        ("<b><p>bold</b> plain</p>", "bold plain"),
        ("<p>a <span class='ad'>buy</span>b<button>c</button>", "a b"),
        ("<p>a<![if x]>b<![bad", "ab"),
        ("<table><tr><th>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(inside, text):
    assert extract_main_text(f"<nav>menu</nav><article>{inside}") == text


def test_arbitrary_markup_does_not_raise():
    tags = "p a b div li td tr table main article nav br script select h1".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        *'<>&x,"',
        "<![",
        "<!--",
    ]
    for page in [*generate_random_strings(fragments, 5000), "<p>&#" + "9" * 5000]:
        assert isinstance(extract_main_text(page), str)


def test_extracts_article_blocks_from_sample(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("bare 😀", "bare 😀"),
        ("x", "x"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a" * 50_000, "\n".join("a" * 50_000)),
    ]
    keys = [(1, "u"), (2, None), (None, "u"), (4, "u"), (4, "u"), (6, "u"), (7, "u")]
    rows = [(*key, page) for key, (page, _) in zip(keys, cases)]
    pages = with_conflicting_columns(
        make_df(spark, "page_id int, url string, html string", rows)
    )
    expected = [(*key, text, len(text)) for key, (_, text) in zip(keys, cases)]
    assert_same_rows(
        extract_text(pages.selectExpr("*", "1 AS text", "2 AS n_chars")), expected
    )
    assert extract_text(pages.limit(0)).collect() == []
