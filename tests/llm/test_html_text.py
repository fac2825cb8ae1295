"""All HTML pages in this module are synthetic test data."""

from __future__ import annotations

import html
import random
import re
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.html_text import (
    ContentWeights,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    learn_weights,
    extract_page_text,
)
from tillbook.sources.tables import Tables, local_table

A = generate_text(1, 40)
B = generate_text(2, 30)
NOISE = generate_text(3, 25)
MENU = "<ul>" + '<li><a href="/x">Some section</a></li>' * 6 + "</ul>"
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "classes": f'<div id="cookieNotice">{NOISE}</div><div class="post-body">{BODY}</div>'
    f'<div class="comments">{f"<article><p>{NOISE}</p></article>" * 9}</div>',
    "anonymous": f"<div><div>We use cookies.</div></div><div>{MENU}</div>"
    f"<div><div>{BODY}</div></div><div>{MENU}</div><div>Copyright by the owners</div>",
    "wordy_neighbours": f"<div>{NOISE}</div><div><div>{BODY}</div><div><p>{NOISE}</p></div></div>"
    f"<div>{f'<div><b>A reader</b><p>{NOISE}</p></div>' * 9}</div>",
    "sections": f"<div>{NOISE}</div><div><h1>Title</h1><p>{A}</p><div><p>{B}<p>End.</div></div>",
    "table": f"<table><tr><td><div>{MENU}</div><td>{BODY}</table>",
    "inset": f"<article><header><h1><b>Title</b></h1><p>By someone</p></header><p>{A}"
    f'<div class="ad"><p>{NOISE}</p></div><form><input><label>Mail</label></form><p>{B}'
    f'<p style="display: none">Hidden<p>End.{MENU}</article>',
    "wrapped": f'<body class="nav-open"><form><div class="has-sidebar"><article>{BODY}</article>'
    f"<article><p>{NOISE}</p></article></div></form>",
}


@pytest.fixture(scope="module")
def sample_weights(spark, sample_tables):
    return learn_weights(
        label_by_markup(Tables(spark, sample_tables)["pages"], max_pages=100)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force_search(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[i:j]) for i in bounds for j in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(sample_weights, layout):
    for weights in (ContentWeights(), sample_weights):
        assert extract_page_text(LAYOUTS[layout], weights) == f"Title\n{A}\n{B}\nEnd."


def test_handles_markup_entities_and_whitespace():
    page = (
        '<title>No</title><article><p title="a > b">1 &lt; 2 < 3 &amp;amp; un<b>bro</b>ken \n\t'
        '<a href=x>link</a><!-- <p>no --><script>"</p>no"</script> caf&eacute;&#x21;<BR>next line'
    )
    assert (
        extract_page_text(page, ContentWeights())
        == "1 < 2 < 3 &amp; unbroken link café!\nnext line"
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <h1> <header> <article> </article> <nav> </div> <br>"
            f" <svg/> <!-- <script> < > </ = \" word &#{'9' * 5000};".split()
        ),
        max_size=20,
    )
)
def test_tolerates_malformed_html(fragments):
    text = extract_page_text("".join(fragments), ContentWeights())
    assert text == text.strip()


def test_learned_weights_outperform_priors_on_held_out_pages(spark):
    rng, rows = random.Random(1), []
    for n in range(80):
        lines = [generate_text(10 * n + k, rng.randint(2, 12)) for k in range(5)]
        article = "".join(f"<div>{line}</div>" for line in lines)
        quote = f"<blockquote>{generate_text(-n, 30)}</blockquote>"
        rows.append((f"{quote}<section>{article}</section>{quote}", "\n".join(lines)))
    weights = learn_weights(
        local_table(spark, rows[:40], "html string, main_text string")
    )
    assert (
        sum(extract_page_text(page, weights) == label for page, label in rows[40:])
        == 40
    )
    assert (
        sum(
            extract_page_text(page, ContentWeights()) == label
            for page, label in rows[40:]
        )
        == 0
    )


def test_extracts_article_blocks_from_sample_pages(spark, large_tables, sample_weights):
    pages = Tables(spark, large_tables)["pages"].withColumn("page", F.col("html"))
    for row in extract_main_text(pages, sample_weights).collect():
        article = re.search("<article>(.*)</article>", row.page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_learned_weights_generalise_to_pages_without_semantic_markup(
    spark, large_tables, sample_weights
):
    pages = [row.html for row in Tables(spark, large_tables)["pages"].collect()]
    labels = [extract_page_text(page, sample_weights) for page in pages]
    non_semantic_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    learned_accuracy, prior_accuracy = (
        mean(
            extract_page_text(page, weights) == label
            for page, label in zip(non_semantic_pages, labels)
        )
        for weights in (sample_weights, ContentWeights())
    )
    assert {"core", "margin"} <= {zone for zone, *_ in sample_weights.scores}
    assert learned_accuracy >= max(prior_accuracy, 0.95)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 30_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav>", ""),
        (None, "plain", "plain"),
    ]
    cases += [(4, "<div>" * 20_000 + long_text, long_text)] * 2
    for rows in (cases, []):
        pages = local_table(spark, rows, "page_id long, html string, text string")
        pages = with_conflicting_columns(pages.withColumn("text", F.lit(0)))
        extracted_df = extract_main_text(pages, learn_weights(label_by_markup(pages)))
        assert_same_rows(
            extracted_df.collect(),
            [(page_id, text, *CONFLICTING_COLUMNS) for page_id, _, text in rows],
        )
