"""Test main-text extraction on synthetic HTML pages."""

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm import plans
from ledgermart.llm.html_blocks import parse_blocks
from ledgermart.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import collect_sorted_by_id, generate_words, read_sample_rows

FIRST, SECOND, ASIDE = (
    " ".join(generate_words(random.Random(seed), 40)) for seed in range(3)
)
ARTICLE_TEMPLATE = f"<h1>Title</h1><p>{FIRST}</p>{{}}<p>{SECOND}<p>End."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Other story {n}</a>' for n in range(6))
    + "</ul>"
)
ADVERT = f'<div class="ad-slot"><div><span>Buy</span></div>{ASIDE}</div>'
COMMENTS = f'<section id="readerComments"><article><p>{ASIDE} {ASIDE} {ASIDE}</p></article></section>'
LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_TEMPLATE.format('')}</article><div>{ASIDE}</div>",
    "furniture_inside": f"<main><article>{ARTICLE_TEMPLATE.format(ADVERT)}{COMMENTS}<form>Say it</form></article>{ASIDE}</main>",
    "named_boxes": f'<body class="has-sidebar"><div class=cookie_notice>{ASIDE}</div><div>{ARTICLE_TEMPLATE.format(ADVERT)}</div>'
    f'<div class="sidebar">{ASIDE}</div>{COMMENTS}',
    "nameless_boxes": f"<div><div>{LINKS}</div><div>{ARTICLE_TEMPLATE.format('')}</div><div>{LINKS}</div><div>© Site</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_TEMPLATE.format('')}<tr><td><a href=/>Home</a> | <a href=/>Contact</a></table>",
    "boxed_lines": f"{LINKS}<div>"
    + "".join(
        f"<div class=t>{text}</div>" for text in ("Title", FIRST, SECOND, "End.")
    ),
    "wrapped_in_a_form": f"<form><div>Log in</div><main>{ARTICLE_TEMPLATE.format('<input><button>Go</button>')}</main></form>",
    "wrappers": f'<form><div class="layout sidebar-left"><div class=c4ad1f>{ARTICLE_TEMPLATE.format(ADVERT)}</div>{ADVERT}',
    "one_teaser": f"<div>{ARTICLE_TEMPLATE.format('')}</div><article><a href=/>Another story</a></article>",
    "sections": f"{LINKS}<section><h2>Title</h2><p>{FIRST}</section><section><h2>{SECOND}</h2><p>End.</section>",
    "teasers": f"<div>{ARTICLE_TEMPLATE.format('')}</div>"
    + "<article><h2><a href=/>Another story</a></h2></article>" * 3,
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_weights(plans.read_table(spark, sample_dir, "pages"))


@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[position] for position in find_max_subarray(scores)) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    assert learned.main_text(LAYOUTS[layout]) == f"Title\n{FIRST}\n{SECOND}\nEnd."
    assert (
        TokenWeights().main_text(LAYOUTS[layout]) == f"Title\n{FIRST}\n{SECOND}\nEnd."
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Title</h1><p>{FIRST}</header><p>{SECOND} {ASIDE}</article>",
        f'<main><div class="entry-header"><h1>Title</h1><p>{FIRST}</div><p>{SECOND} {ASIDE}</main>',
        f'<article><h1>Title</h1><div class="entry-content share-enabled"><p>{FIRST}{ADVERT}<p>{SECOND} {ASIDE}</div>',
        f'<div class="post-body comments-open"><h2>Title</h2><p>{FIRST}<p>{SECOND} {ASIDE}</div>',
    ],
    ids=range(4),
)
def test_keeps_article_content_that_resembles_boilerplate(page):
    page_with_boilerplate = (
        f'<header>{ASIDE}</header>{page}<div class="comment-body">{ASIDE}</div>'
    )
    assert (
        TokenWeights().main_text(page_with_boilerplate)
        == f"Title\n{FIRST}\n{SECOND} {ASIDE}"
    )


def test_embedded_table_does_not_truncate_article(learned):
    table = "<table>" + "<tr><td>cell</td></tr>" * 5 + "</table>"
    assert (
        learned.main_text(f"{LINKS}<div>{ARTICLE_TEMPLATE.format(table)}</div>").count(
            "\n"
        )
        == 8
    )


def test_only_word_tokens_have_positive_scores(learned):
    assert learned.shares and all(
        (learned.score(token) > 0) == (token[1] == "word") for token in learned.shares
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P> a\n\t b&nbsp;c </P>d<br/>e", ["a b c", "d", "e"]),
        ("un<b>brok</b>en <i>and</i> <i>apart</i>", ["unbroken and apart"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600; &copy &nothing; 1 < 2",
            ["<p> &amp; 😀 © ¬hing; 1 < 2"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        (
            '<script>x = "</p><p>"</SCRIPT >a<!-- <p>b --><style>c</style><title>d</title>',
            ["a"],
        ),
        (
            '<p title="a > b" class=it\'s>c</p><p hidden>d</p><p style="display: none">e',
            ["c"],
        ),
        (
            "<svg><path/><text>icon</text></svg>a</span></div>b<script>never closed",
            ["a", "b"],
        ),
        (
            '<h2 id="comments">A heading</h2><p class=ad>gone<p>kept',
            ["A heading", "kept"],
        ),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece", ["<", "<div>", "<a b='", "</p>", "<!--", "<b>x", "<i a=", "&#1"]
)
def test_pathological_markup_takes_linear_time(piece):
    assert TokenWeights().main_text(f"<p>{FIRST}</p><div>" + piece * 100_000)


@given(
    st.lists(
        st.sampled_from(
            [*"<p> </p> <article> </div> <li> <a> <nav> < x &#32;".split(), " "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = TokenWeights().main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_learns_article_boundary_from_labels(spark):
    def build_page(article_text):
        return f"<div><p>{article_text}</p><ul><li>Share</li></ul></div>"

    labelled_df = spark.createDataFrame(
        [(build_page(FIRST), FIRST)] * 200 + [(None, None)],
        "html string, wanted string",
    )
    assert TokenWeights().main_text(build_page(SECOND)) == f"{SECOND}\nShare"
    assert (
        fit_token_weights(labelled_df, main_text="wanted").main_text(build_page(SECOND))
        == SECOND
    )


def test_extraction_handles_edge_cases(spark):
    html_pages = [
        None,
        "",
        "<nav>only a menu</nav>",
        "plain",
        "plain",
        "<article>" + f"<p>{FIRST}" * 10_000,
    ]
    pages_df = spark.createDataFrame(
        enumerate(html_pages), "page_id long, html string"
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert [row.text for row in collect_sorted_by_id(extracted_df)] == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join([FIRST] * 10_000),
    ]
    assert "Exchange" not in get_query_plan(extracted_df)
    assert (
        extract_main_text(
            pages_df.limit(0), fit_token_weights(pages_df.limit(0))
        ).count()
        == 0
    )


def test_extracts_sample_pages_with_and_without_semantic_tags(
    spark, data_root, learned
):
    pages = read_sample_rows(f"{data_root}/sf0.01", "pages")
    expected = []
    for page in pages:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(plans.page_main_texts(spark, f"{data_root}/sf0.01"), expected)

    non_semantic_pages = [
        re.sub('(?<=[</])(article|nav|footer|div class="ad")>', "div>", page["html"])
        for page in pages
    ]
    extracted_texts = [learned.main_text(page) for page in non_semantic_pages]
    assert all(row[2] in text for row, text in zip(expected, extracted_texts))
    assert sum(row[3] for row in expected) / sum(map(len, extracted_texts)) > 0.97
