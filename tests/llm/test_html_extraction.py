"""Tests for extracting article text without boilerplate. Pages are synthetic, and some are intentionally malformed."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kopeck.llm import queries
from kopeck.llm.corpus import PAGES_SCHEMA, read_pages
from kopeck.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_landmarks,
    main_text,
)
from kopeck.llm.html_tokens import TEXT_KIND
from tests.llm.support import generate_text
from tests.support import collect_row_counts

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 30).split()) for seed in range(3))
STORY = f"{FIRST}\n{SECOND}"
BODY = f"<p>{FIRST}</p>\n<p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/'>Home</a></li>" * 8 + "</ul>"
TEASERS = "<div class=sidebar>" + f"<article><p>{OTHER}</p></article>" * 3 + "</div>"

PAGES_AND_TEXTS = [
    (
        f"<header>Site name</header><nav>{MENU}</nav><article>{BODY}</article><footer>{OTHER}</footer>",
        STORY,
    ),
    (f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}<div>Imprint</div></div>", STORY),
    (
        f"<div>We use cookies, as all do.</div><main>{BODY}</main><div><p>{OTHER}</p></div>",
        STORY,
    ),
    (
        f"<article><p>{FIRST}<div class='inline ad'>Buy</div><aside>See</aside><p>{SECOND}</article>",
        STORY,
    ),
    (
        f"<article>{BODY}<section id=comments><article><p>{OTHER}</p></article></section></article>",
        STORY,
    ),
    (
        f"<main>{BODY}<form><label>Name</label><textarea></main></textarea><button>Go</button></form></main>",
        STORY,
    ),
    (
        f"<body class=comments><form><div class=layout-sidebar><article>{BODY}</article>{OTHER}</div></form>",
        STORY,
    ),
    (
        f"<title>T</title><SCRIPT>'</p><p>x'</SCRIPT><style>a>b{{}}</style><!-- <p>y -->{BODY}<p hidden>z",
        STORY,
    ),
    (
        f"<article><header><h1>Title</h1></header>{BODY}<p>End.</article>",
        f"Title\n{STORY}\nEnd.",
    ),
    (
        "<main><p> a\n\t<b>b</b>c <a title='1>2'>d</a>&nbsp;e<br>f</p><ul><li>g<li>h</ul></main>",
        "a bc d e\nf\ng\nh",
    ),
    (
        "<p>1 < 2 &amp;&amp; &lt;b&gt; &eacute;&#233;&#x1F600; &amp;lt; &nosuch;",
        "1 < 2 && <b> éé😀 &lt; &nosuch;",
    ),
    ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "� A"),
    (
        f"<article><p>{FIRST}<aside><ul><li>{OTHER}</ul></aside><p>{SECOND}</article>",
        STORY,
    ),
    (
        "<main><p>One <svg><g><text>icon</text></g></svg> sentence.</p></main>",
        "One sentence.",
    ),
    (
        f"<div class='post has-comments tag-social'>{BODY}</div><div class=comment-list>{OTHER}</div>",
        STORY,
    ),
    (f"<article>{BODY}</article>{TEASERS}", STORY),
    (f"<div class=layout-sidebar>{TEASERS}<article>{BODY}</article></div>", STORY),
    (
        f"<form><div>{MENU}</div><div id=content>{BODY}</div><div class=footer>{OTHER}</div></form>",
        STORY,
    ),
    (
        f"<div class=sidebar-right><div class=entryContent>{BODY}</div><div id=sidebar>{OTHER}</div></div>",
        STORY,
    ),
    (
        f"<div>{BODY}</div><div class=sidebar><div class=post-text>{OTHER}</div></div>",
        STORY,
    ),
    (f"<div itemprop=articleBody>{BODY}</div><div><p>{OTHER}</p></div>", STORY),
    (
        f"<main><p id=cookieNotice>{OTHER}</p>{BODY}<div id=disqus_thread>{OTHER}</div></main>",
        STORY,
    ),
    (f"<main><p style='color: red; DISPLAY: none'>{OTHER}</p>{BODY}</main>", STORY),
    (
        f"<article><h2 id=related-work>Related work</h2>{BODY}</article>",
        f"Related work\n{STORY}",
    ),
    (
        f"<main>{BODY}<pre>x = 1 <span class=comment># one</span></pre></main>",
        f"{STORY}\nx = 1 # one",
    ),
    (f"<form><p>{OTHER}</p></form><div class=sidebar>{OTHER}</div>", ""),
    (f"<div class='sc-kAdXeD hasComments'><article>{BODY}</article></div>", STORY),
    ("plain text", "plain text"),
    (f"<nav>{MENU}</nav><script>never closed", ""),
]


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return fit_weights(label_by_landmarks(read_pages(spark, small_dir), most=100))


def test_fitted_weights_are_positive_only_for_text_tokens(weights):
    assert all(
        (weight > 0) == (kind == TEXT_KIND) for (_, kind), weight in weights.items()
    )
    assert weights["unmarked", "a"] < -0.4 < -0.1 < weights["unmarked", "p"]


@pytest.mark.parametrize("page, text", PAGES_AND_TEXTS, ids=range(len(PAGES_AND_TEXTS)))
def test_extracts_article_from_unseen_layouts(weights, page, text):
    assert main_text(page, weights) == text


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for i in range(13) for j in range(13)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#;!-", "p", "a", "nav", "main", "script", "<!--", "</", "<p>"]
        )
    )
)
def test_malformed_markup_yields_normalised_non_empty_lines(weights, fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text("".join(fragments), weights).splitlines()
    )


@pytest.mark.parametrize(
    "part", ["<a ", "<a b='", "<!--", "<div>", "<b></i>", "<", "&"]
)
def test_parses_long_malformed_markup_in_linear_time(weights, part):
    assert main_text("start " + part * 100_000, weights).startswith("start")


def test_manual_labels_correct_layout_misclassified_by_prior(spark):
    cells = [f"cell{i}" for i in range(40)]
    page = (
        f"{MENU}<table>"
        + "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        + f"</table>{MENU}"
    )
    labelled_df = spark.createDataFrame(
        [(page, "\n".join(cells))] * 10 + [(None, None)], "html string, text string"
    )
    assert main_text(page, fit_weights(labelled_df.limit(0))) != "\n".join(cells)
    assert main_text(page, fit_weights(labelled_df)) == "\n".join(cells)


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_text = generate_text(9, 120_000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, None, BODY)] * 2,
        (2, "v", long_text.replace("\n", "<p>")),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": F.lit(0), "kind": F.lit("own")}
    )
    result = extract_main_text(pages, fit_weights(label_by_landmarks(pages)))
    assert collect_row_counts(result, "page_id", "url", "text", "kind") == {
        (None, None, "", "own"): 1,
        (1, "u", "", "own"): 1,
        (2, None, STORY, "own"): 2,
        (2, "v", long_text, "own"): 1,
    }


def test_extracts_sample_articles_with_and_without_landmarks(spark, small_dir, weights):
    expected = Counter()
    for page_id, url, page in read_pages(spark, small_dir).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
        assert main_text(page.replace("article>", "div>"), weights) == text
    assert collect_row_counts(queries.page_texts(spark, small_dir)) == expected
