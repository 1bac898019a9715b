"""Tests for main-text extraction on hand-written pages, and for message passing against brute force."""

import html
import itertools
import re

import numpy as np
import pytest

from tarmac.llm import jobs
from tarmac.llm.main_text import (
    build_synthetic_pages,
    predict_content_marginals,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tarmac.llm.page_layouts import generate_labelled_layouts
from tarmac.llm.page_tree import parse_page
from tarmac.llm.tree_field import Forest, TreeCrf
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import generate_prose, add_conflicting_columns
from tests.made_up import read_rows

# Synthetic pages: `BODY` is the article and `OTHER` is a paragraph unrelated to it.
BODY = (
    f"<h1>A title</h1><p>{generate_prose(1)}</p><p>Short.</p><p>{generate_prose(2)}</p>"
)
MAIN_TEXT = f"A title {generate_prose(1)} Short. {generate_prose(2)}"
OTHER = f"<p>{generate_prose(3, 120)}</p>"
LINKS = (
    "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About us</a></ul>"
)
PAGES = [
    f"<nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside><footer>Fine print</footer>",
    f"<header><h1>Site</h1>{LINKS}</header><main>{BODY}</main><div id=comments>{OTHER * 4}</div>",
    f"<div class=cookieNotice>{OTHER}</div><div class='post has-sidebar'>{BODY}</div>",
    f"<article><div class=ad-slot>{OTHER}</div>{BODY}<form>{OTHER}<button>Go</button></form>",
    f"<div>{LINKS}</div><div>{BODY}</div><div>All rights reserved</div>",
    f"<table><tr><td>{LINKS}<td>{BODY}</table>",
    BODY,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(build_synthetic_pages(spark))


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    rng = np.random.default_rng(0)
    crf = TreeCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(7, 4))
    children = np.flatnonzero(parents >= 0)
    marginals = np.zeros((7, 3))
    pair_counts = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=7):
        one_hot = np.eye(3)[list(states)]
        transitions = one_hot[parents[children]].T @ one_hot[children]
        weight = np.exp(
            np.vdot(features @ crf.node_weights, one_hot) + np.vdot(crf[1], transitions)
        )
        marginals = marginals + weight * one_hot
        pair_counts = pair_counts + weight * transitions

    beliefs = crf.infer(Forest(parents, depths=np.r_[0, 1, 2, 2, 1, 0, 1]), features)
    total = marginals[0].sum()
    assert beliefs.marginals == pytest.approx(marginals / total)
    assert beliefs.pair_counts == pytest.approx(pair_counts / total)
    assert beliefs.log_partition == pytest.approx(np.log(total))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d \n\t e<p>f", ["abc d e", "f"]),
        ("<P>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;x</P>", ["<b> &amp; é😀 x"]),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        ("<div>a<p>b</p>c</span></div></div>d", ["a", "b", "c", "d"]),
        ("1 < 2 <![odd]> <a title='>'>link</a>", ["1 < 2 link"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


@pytest.mark.parametrize(
    "damage", ["<a ", "<!--", "<p a='", "<title>", "&#" + "9" * 5000], ids=len
)
def test_parses_repeated_malformed_markup_in_one_pass(damage):
    page = "<p>Intact</p>" + damage * (500_000 // len(damage))
    assert parse_page(page)[2].text == "Intact"


def test_model_is_accurate_on_held_out_layouts(model):
    layouts = generate_labelled_layouts(150, seed=1)
    marginals = predict_content_marginals(model, [page for page, _ in layouts])
    is_correct = [
        (probability > 0.5) == (text in content)
        for (_, content), blocks in zip(layouts, marginals)
        for text, probability in blocks
    ]
    assert np.mean(is_correct) > 0.98


def test_extracts_main_text_from_hand_written_and_edge_case_pages(spark, model):
    expected = [(page, MAIN_TEXT) for page in [*PAGES, PAGES[0]]]
    expected += [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>Fine print</footer>", ""),
    ]
    expected += [
        ("No tags at all", "No tags at all"),
        (f"<nav>{LINKS}</nav><p>Hi</p>", "Hi"),
    ]
    expected += [
        (f"<article>{OTHER * 3000}", " ".join([generate_prose(3, 120)] * 3000))
    ]
    expected += [("<div>" * 3000 + PAGES[0], MAIN_TEXT)]
    rows = [(page, "mine") for page, _ in expected]
    pages = add_conflicting_columns(
        create_local_df(spark, rows, "html string, text string")
    )
    assert (
        collect_rows(extract_main_text(pages, model).select("html", "text")) == expected
    )
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_label_by_markup_only_labels_pages_with_an_article(spark):
    pages = create_local_df(spark, zip([PAGES[3], PAGES[4], None]), "html string")
    [labelled] = label_by_markup(pages).collect()
    assert " ".join(labelled.content) == MAIN_TEXT
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(label_by_markup(pages.limit(0)))


def test_job_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page in read_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_main_texts(spark, sample_tables), expected)
