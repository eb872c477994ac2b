"""Tests for main text extraction. All pages generated here are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from featuresieve.llm.dom import parse_page
from featuresieve.llm.dom_features import DomForest
from featuresieve.llm.main_text import (
    TrainingSettings,
    extract_main_text,
    fit_content_model,
    label_plain_articles,
    main_texts,
)
from featuresieve.llm.tree_model import WRAPPER, pair_marginals
from tests.llm.support import make_random_text
from tests.support import make_df


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a labelled HTML page and its expected main text."""
    rng = random.Random(seed)

    def make_text() -> str:
        return make_random_text(rng.random(), rng.choice([2, 10, 80]))

    def make_boilerplate() -> str:
        tag, css_class = rng.choice(
            [
                ("aside", ""),
                ("footer", ""),
                ("form", ""),
                ("div", "comments"),
                ("div", "ad"),
            ]
        )
        paragraphs = "".join(f"<p>{make_text()}</p>" for _ in range(rng.randint(1, 3)))
        block = f'<{tag} class="{css_class}" data-content="false">{paragraphs}</{tag}>'
        return rng.choice([block, ""])

    title, *paragraphs = [make_text() for _ in range(rng.randint(2, 6))]
    tag = rng.choice(["article", "div"])
    body = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>{make_boilerplate()}" for paragraph in paragraphs
    )
    menu = "<ul>" + '<li><a href="/">home</a>' * 4 + "</ul>"
    page = f'{menu}<div>{make_boilerplate()}<{tag} data-content="true">{body}</{tag}></div>{make_boilerplate()}'
    return page, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    pages = [[labelled_page(seed)[0]] for seed in range(300)] + [[None], [""]]
    return fit_content_model(
        make_df(spark, pages, "html string"), TrainingSettings(max_pages=200)
    )


def test_message_passing_matches_brute_force_marginals():
    forest = DomForest([parse_page("<div><p></p><ul><li></ul></div><p>")])
    potentials = np.random.default_rng(1).normal(size=(len(forest.parent), 3, 3))
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=len(forest.parent))):
        indices = np.arange(len(states)), [WRAPPER, *states[forest.parent[1:]]], states
        expected[indices] += np.exp(potentials[indices].sum())
    assert pair_marginals(forest, potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_exact_match_accuracy_on_held_out_pages(model):
    pages, expected = zip(*map(labelled_page, range(1000, 1200)))
    unlabelled = pa.array([re.sub(r' data-content="\w+"', "", page) for page in pages])
    actual = main_texts(unlabelled, model).to_pylist()
    assert (
        np.mean([prediction == target for prediction, target in zip(actual, expected)])
        >= 0.98
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; &#233;&eacute;&nbsp;\n\t b", "a &lt; \u00e9\u00e9 b"),
        ("<p>un<b>bro</b>ken<br>line<p>next</p>tail", "unbroken line next tail"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->x',
            "x",
        ),
        ("<b><p>one</b> two</p></i></div><![if x]>1 < 2", "one two 1 < 2"),
        ("<table><tr><td>a<td>b<tr><td>c</table><select><option>no</select>", "a b c"),
    ],
)
def test_strips_markup_and_separates_block_elements(markup, text):
    page = parse_page(markup)
    assert page.text_of([True] * len(page.elements)) == text


def test_handles_edge_cases_column_collisions_and_empty_input(spark, model):
    def make_page(body: str) -> str:
        return (
            f"<div><article><h1>Title</h1>{body}</article></div><footer><p>end</footer>"
        )

    cases = {
        None: "",
        "": "",
        "<script>alone()</script>": "",
        make_page("<p>A short paragraph." * 20_000): "Title"
        + " A short paragraph." * 20_000,
        make_page("<p>Deep text." + "<div>" * 5000): "Title Deep text.",
        make_page(
            '<p>Short text.<div class="comments">' + "<p>A reply." * 5000
        ): "Title Short text.",
    }
    pages_df = make_df(
        spark, [(markup, 7) for markup in cases] * 2, "html string, text int"
    )
    rows = extract_main_text(pages_df, model).collect()
    assert len(rows) == 2 * len(cases) and dict(rows) == cases
    assert extract_main_text(pages_df.filter("text = 0"), model).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(pages_df.filter("text = 0"))


def test_model_trained_on_plain_articles_generalizes_to_unseen_pages(
    spark, sample_data
):
    pages_df = spark.read.parquet(f"{sample_data}/pages.parquet")
    model = fit_content_model(label_plain_articles(pages_df.filter("page_id < 30")))
    for row in extract_main_text(pages_df.filter("page_id >= 30"), model).collect():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    ambiguous_pages = [
        ["<article><div>ad</div></article>"],
        ["<article>a</article>" * 2],
        ["a"],
        [None],
    ]
    assert (
        label_plain_articles(make_df(spark, ambiguous_pages, "html string")).collect()
        == []
    )
