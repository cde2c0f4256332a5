"""Tests for main text extraction across page layouts. All pages are synthetic."""

import codecs
import html
import re
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from storecast.llm import html_text
from storecast.llm.html_text import (
    extract_text,
    main_text,
    gaussian_smooth,
    upper_cluster,
)
from storecast.llm.queries import extract_page_texts
from storecast.llm.tables import SCHEMAS, read_corpus_table
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_sorted,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

BLOCKS = [
    "The headline",
    generate_text(1, 80),
    "Short.",
    generate_text(2, 60),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
MENU = f"<ul>{LINKS}</ul>"
FILLER_PARAGRAPH = f"<p>{generate_text(3, 400)}</p>"
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
REPLIES = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i, 60)}</p></div>" for i in range(5)
)
BARE_FOOTER = "<div>&copy; Someone. All rights reserved.</div>"
BARE_DIVS = "".join(f"<div>{block}</div>" for block in BLOCKS[1:])
NESTED_DIVS = "".join(
    f"<div class='w{len(block)}'><div><p>{block}</p></div></div>"
    for block in BLOCKS[1:]
)

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>a="</p>"</script></head>
        <header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>
        <aside>{FILLER_PARAGRAPH}</aside></main><footer>{FILLER_PARAGRAPH}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{FILLER_PARAGRAPH}</div>
        <div class="layout with-sidebar"><div class="post tag-social">{ARTICLE}</div>
        <div class="right-sidebar">{FILLER_PARAGRAPH}</div></div><div id="comments">{FILLER_PARAGRAPH}</div>""",
    "unnamed": f"""<div>{MENU}</div><div>Buy now!</div><div>{ARTICLE}</div>
        <div><b>Ann</b> <i>today</i> Nice one</div><div>&copy; Someone</div>""",
    "meaningless names": f"""<div class="a1">{MENU}<p>{generate_text(4, 15)}</p></div>
        <div class="b2">{ARTICLE}</div><div class="c3"><div><p>{generate_text(5, 70)}</p></div></div>""",
    "longer replies": f"<div id='left'>{ARTICLE}</div><div id='below'>{FILLER_PARAGRAPH}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>An offer</table>",
    "bare": f"{MENU}{ARTICLE}{MENU}",
    "headline apart": f"<div>{MENU}</div><h1>{BLOCKS[0]}</h1><div class='text'>{PARAGRAPHS}</div>",
    "a div per block": MENU
    + "".join(f"<div class='para'>{block}</div>" for block in BLOCKS)
    + MENU,
    "interrupted": f"""<article><header><h1>{BLOCKS[0]}</h1><span>By Ann</span></header>
        <div class="ad"><div>Buy</div>{FILLER_PARAGRAPH}</div><form><label>Mail<input></label></form>
        <p hidden>Secret</p>{PARAGRAPHS}{MENU}<!-- note -->
        <span class="share"><span>a</span>b</span>
        <section class="comments"><article>{FILLER_PARAGRAPH}</article></section></article>""",
    "wrapped": f"<form><div class='sidebar-wrap'><article>{ARTICLE}</article>{FILLER_PARAGRAPH}</div></form>",
    "teasers": f"<article><p>{generate_text(6, 12)}</p></article><article>{ARTICLE}</article>",
    "unclosed": "<p><b>".join(["<nav>Home<main><h1>The headline</h1>", *BLOCKS[1:]]),
    "captioned replies": f"<main>{ARTICLE}<section><h3>Comments (5)</h3>{REPLIES}</section></main>",
    "replies as articles": f"<article>{ARTICLE}<div><article>{FILLER_PARAGRAPH}</article></div></article>",
    "captioned advert": f"""<article>{HEADLINE}<div><small>Advertisement</small>{FILLER_PARAGRAPH}</div>
        {PARAGRAPHS}</article>""",
    "stray caption": f"{MENU}<div><p>Advertisement</p>{ARTICLE}</div>{BARE_FOOTER}",
    "run-together names": f"""<article>{ARTICLE}<div class="adbox">Buy</div>
        <ol class="commentlist"><li>{FILLER_PARAGRAPH}</ol></article>""",
    "header in main": f"<main><header>{HEADLINE}</header>{PARAGRAPHS}</main>",
    "header in a div": f"""<header><h1>Site</h1></header>
        <div><header>{HEADLINE}</header>{PARAGRAPHS}</div>{BARE_FOOTER}""",
    "named header": f"""{MENU}<div><div class="entry-header">{HEADLINE}</div>
        <div class="entry-content">{PARAGRAPHS}</div></div>{BARE_FOOTER}""",
    "site header": f"<body><header><h1>Site</h1></header>{ARTICLE}{BARE_FOOTER}</body>",
    "wrapper and footer": f"""<div class="content-sidebar-wrap"><div>{ARTICLE}</div>
        <div class="sidebar">{FILLER_PARAGRAPH}</div></div>{BARE_FOOTER}""",
    "page-wide form": f"<form>{MENU}<div>{ARTICLE}</div>{BARE_FOOTER}</form>",
    "open for comments": f"<article class='post comments-open'>{ARTICLE}</article>{BARE_FOOTER}",
    "bare divs": f"{MENU}<div>{HEADLINE}{BARE_DIVS}</div>{BARE_FOOTER}",
    "nested divs": f"{MENU}<div>{HEADLINE}{NESTED_DIVS}</div>{BARE_FOOTER}",
    "only teasers are articles": f"<div>{ARTICLE}</div><article><p>{generate_text(6, 12)}</p></article>",
    "headed menu": f"<main><div>{ARTICLE}</div><div><h3>Popular</h3>{MENU}</div></main>",
    "headline apart, longer replies": f"""{MENU}{HEADLINE}<div class="a">{PARAGRAPHS}</div>
        <div class="b">{FILLER_PARAGRAPH}<p>Me too.</p></div>""",
}

# In these layouts, only a class or ID distinguishes a long ad or reply from the article text.
NAME_DEPENDENT_LAYOUTS = {"named", "interrupted", "run-together names"}

SHORT_BOILERPLATE_BLOCKS = {
    "advert": "<div>Buy two and get a third one free!</div>",
    "foreign advert": "<div class='werbung'><p>Jetzt <b>kaufen</b> und sparen</p></div>",
    "foreign replies": f"""<section class='kommentare'><h3>Kommentare</h3>
        {"<div><b>Ann</b> <i>heute</i><p>Sehr gut, danke.</p></div>" * 40}</section>""",
    "rating": "<div><span>Rate this:</span> <i>1</i> <i>2</i> <i>3</i></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize("layout", sorted(set(LAYOUTS) - NAME_DEPENDENT_LAYOUTS))
def test_extracts_article_with_obfuscated_classes_and_ids(layout):
    attr_pattern = r"""(?:(?<=class=)|(?<=id=))(["']).*?\1"""
    obfuscated_page = re.sub(
        attr_pattern, lambda match: codecs.encode(match[0], "rot13"), LAYOUTS[layout]
    )
    assert main_text(obfuscated_page).split("\n\n") == BLOCKS


@pytest.mark.parametrize("box", SHORT_BOILERPLATE_BLOCKS)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_clustering_removes_low_density_boilerplate(tag, box, monkeypatch):
    content = ARTICLE.replace("<p>Short", f"{SHORT_BOILERPLATE_BLOCKS[box]}<p>Short")
    page = f"{MENU}<{tag}>{content}{SHORT_BOILERPLATE_BLOCKS[box]}</{tag}>"
    assert main_text(page).split("\n\n") == BLOCKS
    monkeypatch.setattr(html_text, "upper_cluster", lambda ratios: ratios >= 0)
    assert main_text(page).split("\n\n") != BLOCKS


@pytest.mark.parametrize(
    "wrapper",
    [
        "article id='social-history'",
        "div class='menu-closed'",
        "div class='page header-fixed'",
    ],
)
def test_boilerplate_keyword_within_class_or_id_does_not_drop_article(wrapper):
    page = f"{MENU}<{wrapper}>{ARTICLE}</{wrapper.split()[0]}>{BARE_FOOTER}"
    assert main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<section id='related-work'><h2>Work</h2><p>Little.</p></section>",
            ["Work", "Little."],
        ),
        (
            f"<div id='binary-search'><p>{generate_text(7, 40)}</p></div>",
            [generate_text(7, 40)],
        ),
        (
            "<p>Do <strong class='alert'>not</strong> mix them.</p>",
            ["Do not mix them."],
        ),
        ("<div><pre>x <span class='comment'># one</span></pre></div>", ["x # one"]),
        ("<ul><li><a>Paris</a></li><li>Rome</li></ul>", ["Paris", "Rome"]),
        ("<header><p>The lead.</p></header>", ["The lead."]),
        ("<div class='heading'><h2>Later</h2></div>", ["Later"]),
    ],
    ids=[
        "section",
        "named prose",
        "inline",
        "code",
        "linked item",
        "lead",
        "wrapped heading",
    ],
)
def test_preserves_article_content_that_resembles_boilerplate(markup, blocks):
    page = f"{MENU}<article>{HEADLINE}{markup}{PARAGRAPHS}</article>"
    assert main_text(page).split("\n\n") == [BLOCKS[0], *blocks, *BLOCKS[1:]]


@pytest.mark.parametrize(
    "ending",
    [
        "<ul><li>one<li>two</ul>",
        "<table><tr><td>one<td>two</table>",
        "<h2 class='section-header'>one</h2><p>two</p>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_trailing_lists_tables_and_subheadings(tag, ending):
    page = f"{MENU}<{tag}>{ARTICLE}{ending}</{tag}>{BARE_FOOTER}"
    assert main_text(page).split("\n\n") == [*BLOCKS, "one", "two"]


@pytest.mark.parametrize(
    "part",
    [
        f"<header><h1>Site</h1>{FILLER_PARAGRAPH}</header>",
        "<form><h1>Sign in</h1><label>Name<input></label></form>",
        f"<section class='comments'><article>{FILLER_PARAGRAPH}</article></section>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(part):
    assert main_text(f"{MENU}{part}<footer>{FILLER_PARAGRAPH}</footer>") == ""


def test_decodes_entities_once_and_normalizes_whitespace():
    page = "<article><p> a\n\t b<br>c<i>d</i> &amp;lt; &#x1F600;&eacute; 1 < 2</p><p> </p><li>e"
    assert main_text(page) == "a b cd &lt; 😀é 1 < 2\n\ne"


def test_selects_first_region_on_tie():
    assert main_text("<article>one</article><article>two</article>") == "one"


@given(st.lists(st.integers(0, 50), min_size=2, max_size=12, unique=True))
def test_threshold_minimizes_within_cluster_variance(numbers):
    ratios = np.array(numbers, float)

    def sum_squared_errors(is_upper):
        return sum(
            cluster.var() * len(cluster)
            for cluster in (ratios[is_upper], ratios[~is_upper])
        )

    min_error = min(
        sum_squared_errors(ratios >= threshold) for threshold in sorted(numbers)[1:]
    )
    assert sum_squared_errors(upper_cluster(ratios)) == pytest.approx(min_error)


def test_smoothing_has_gaussian_impulse_response():
    smoothed = gaussian_smooth(np.eye(21)[10], sigma=2)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[12] / smoothed[10] == pytest.approx(np.exp(-0.5))


MARKUP = """<p> </p> <div> </div> <article> <nav> <a> <li> <td> <![ <!-- <? </ &# ; x <script>
    <main> <h1> </h1> <h2> <header> </header> <form> <section> Comments"""


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP.split()) | st.text(max_size=3)))
def test_extraction_handles_arbitrary_markup(fragments):
    blocks = main_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_pickled_extractor_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p class=a>text'), end='')"
    command = [sys.executable, "-I", "-c", script]
    payload = cloudpickle.dumps(main_text)
    assert subprocess.check_output(command, input=payload, cwd=tmp_path) == b"text"


def test_handles_edge_case_rows(spark):
    long_html = "<p>word</p>" * 30_000
    nested_html = "<div>" * 30_000 + "deep" + "</span>" * 30_000
    pages = [(1, None, None), (2, "u", ""), (3, "u", MENU), (4, "u", long_html)]
    pages += [(None, "u", nested_html)] * 2
    pages = with_conflicting_columns(
        create_small_dataframe(spark, pages, SCHEMAS["pages"]), "text"
    )
    extracted_df = extract_text(pages)
    assert values(extracted_df, "text") == [
        "",
        "",
        "",
        "deep",
        "deep",
        "\n\n".join(["word"] * 30_000),
    ]
    assert (
        preserves_conflicting_columns(extracted_df)
        and extract_text(pages.limit(0)).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    pages = collect_sorted(read_corpus_table(spark, data_dir, "pages"), "page_id")
    for row, page in zip(
        collect_sorted(extract_page_texts(spark, data_dir), "page_id"),
        pages,
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            re.sub("<.*?>", "", block).split()
            for block in re.split("</?p>|</?h1>", article)
        ]
        expected = "\n\n".join(
            html.unescape(" ".join(words)) for words in blocks if words
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )
