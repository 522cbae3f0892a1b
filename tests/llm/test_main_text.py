"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as some

from tallyard.llm import queries
from tallyard.llm.html_tokens import Token
from tallyard.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from tallyard.llm.tables import read_table
from tallyard.sources.inline import create_local_df
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import sample_dir, collect_multiset

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
OTHER = generate_text(3, 200)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some page</a>" * 8 + "</ul>"
COMMENTS_HTML = (
    "<div>" + f"<div><b>Someone</b><p>{generate_text(4, 35)}</p></div>" * 5 + "</div>"
)


@pytest.fixture(scope="module")
def weights(spark):
    return fit_weights(read_table(spark, sample_dir("sf0.001"), "pages"))


@given(some.lists(some.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:end]) == max(sums)


@given(
    some.lists(
        some.sampled_from([*"<>/&;=\"' a!-[?#", "<p>", "</p>", "<![", "<main>", "&#9"])
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(TokenWeights().main_text("".join(fragments)), str)


def test_extracts_article_text_from_sample_pages(spark):
    expected = Counter()
    for page_id, url, page in read_sample_rows(
        "sf0.01", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_multiset(queries.page_main_texts(spark, sample_dir("sf0.01")))
        == expected
    )


def test_only_text_tokens_have_positive_scores(weights):
    for kind, zone in weights.shares:
        text = None if kind.startswith("<") else "word"
        assert (weights.score(Token(kind, None, zone, 1, text)) > 0) == bool(text)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{NAV_LINKS_HTML}<div><p>{ONE}<p>{TWO}</div><div>{NAV_LINKS_HTML}</div><div>Imprint</div>",
            [ONE, TWO],
        ),
        (
            f"<div><h1>Hi</h1><div><p>{ONE}<p>{TWO}</div></div>{COMMENTS_HTML}",
            ["Hi", ONE, TWO],
        ),
        (f"<article><p>{ONE}</p></article><div><p>{OTHER}</p></div>", [ONE]),
        (
            f"<div><p>{ONE}</div><div id='readerComments'><article>{OTHER}</article></div>",
            [ONE],
        ),
        (
            f"<article><h1>Hi</h1><div class='ad'><p>{OTHER}</div><p>{ONE}<p>End",
            ["Hi", ONE, "End"],
        ),
        (
            f"<header>{OTHER}</header><article><header><h1>Hi</h1></header>{ONE}",
            ["Hi", ONE],
        ),
        (f"<main><p>{ONE}</p><form>{OTHER}</form><aside>{OTHER}</aside></main>", [ONE]),
        (f"<form><div class='has-sidebar'><main>{ONE}</main></div></form>", [ONE]),
        (
            f"{NAV_LINKS_HTML}<div class='sidebar-right'><h1>Hi</h1><p>{OTHER}</div>",
            ["Hi", OTHER],
        ),
        (
            f"<p class='cookie-notice'>{OTHER}<p><a href=x>Start</a> {ONE}",
            [f"Start {ONE}"],
        ),
        ("<article>a<b>b</b>\n &lt;c&gt;&#33;<br>d", ["ab <c>!", "d"]),
        ("<article>d<!-- e --><script>'</p>'</script>f", ["df"]),
        ("<article><table><tr><td>a<td>b</table></div>c", ["a", "b", "c"]),
        ("<article><p hidden>c<p>d<a href='cut", ["d"]),
        ("<article>a &#" + "9" * 5000 + "; b</article>", ["a � b"]),
        ("<title>Title</title><nav>Home</nav><footer>Imprint</footer>", []),
        ("just text", ["just text"]),
    ],
    ids=lambda value: "",
)
def test_extracts_main_text_from_varied_layouts(weights, page, expected):
    assert weights.main_text(page) == "\n".join(expected)


def test_fit_weights_learns_from_labelled_pages(spark):
    def make_labelled_page(seed):
        steps = [generate_text(seed + n, 3) for n in range(8)]
        list_html = "".join(f"<li>{step}</li>" for step in steps)
        return (
            f"<ol>{list_html}</ol><div><div>{generate_text(-seed, 60)}</div></div>",
            "\n".join(steps),
        )

    rows = [(n, *make_labelled_page(n * 10)) for n in range(1, 20)]
    labelled_df = create_local_df(
        spark, rows, "page_id bigint, html string, truth string"
    )
    holdout_page, expected = make_labelled_page(900)
    assert TokenWeights().main_text(holdout_page) != expected
    assert fit_weights(labelled_df, label="truth").main_text(holdout_page) == expected


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    long_text = generate_text(5, 60_000)
    cases = [
        ((None, None, None), ""),
        ((1, "u", ""), ""),
        *[((2, "u", f"<article>{ONE}"), ONE)] * 2,
        ((3, None, "<div>" * 20_000 + long_text), long_text),
    ]
    pages_df = create_local_df(
        spark, [row for row, _ in cases], "page_id bigint, url string, html string"
    )
    pages_df = add_conflicting_columns(pages_df.selectExpr("*", "1 AS text"))
    result_df = extract_main_text(pages_df, fit_weights(pages_df))
    assert collect_multiset(result_df) == Counter(
        (*row[:2], text) for row, text in cases
    )
    assert queries.page_main_texts(spark, write_corpus(tmp_path)).collect() == []
