import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelframe.llm import jobs
from modelframe.llm.dom import parse
from modelframe.llm.main_text import extract_main_text, train_content_model
from modelframe.llm.page_features import Nodes
from modelframe.llm.page_layouts import generate_layout_examples
from modelframe.llm.tree_model import FEATURE_COUNT, TreeModel
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import rows

# All pages in this module are synthetic test data.
FIRST, SECOND, COMMENT = (prose(seed, 40) + "." for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
SECTION_HTML = "<h2>More</h2><ul><li>One</li><li>Two</li></ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p>{SECTION_HTML}<p>{SECOND}</p>"
ARTICLE_TEXT = f"The title {FIRST} More One Two {SECOND}"
LAYOUTS = [
    f"""<header><b>Site</b><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main>
        <aside><p>{COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    f"""<body class="has-sidebar"><div id="cookie-bar">We use cookies. <button>OK</button></div>
        <div class="top-menu">{MENU_HTML}</div>
        <div class="postBody">{ARTICLE_HTML}<div class="ad">Buy it now.</div></div>
        <div class="comment-list">{f"<p>{COMMENT}</p>" * 5}</div>""",
    f'<div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">Imprint 2024</div>',
    f"""<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>
        <form><label>Mail</label><input>Sign up today.</form>""",
    f"""<article>{ARTICLE_HTML}<p hidden>{COMMENT}</p><aside>{COMMENT}</aside>
        <footer>Tags</footer></article>""",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(spark.createDataFrame([], "html string, text string"))


def run_extraction(spark, model, pages: list) -> list[str]:
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    pages_df = with_conflicting_columns(pages_df).selectExpr("*", "1 AS text")
    return [
        text for _, text in rows(extract_main_text(pages_df, model), "page_id", "text")
    ]


def extract_all_text(html: str) -> str:
    page = parse(html)
    return page.text_of([True] * len(page.leaves))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c<br>d<p>e\n\t f", "abc d e f"),
        (
            '<p>un<span class="x">bro</span>ken <i id="y">and</i> <i id="z">apart</i>',
            "unbroken and apart",
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", "<p> &amp; ééé 1 < 2"),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ('<a title="a>b" href=x>link</a></div></p>b<script>never closed', "link b"),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<hr>e", "a b c d e"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_all_text(html) == text


HTML_FRAGMENTS = '<p> </p> <b> </b> <li> </li> <td> </div> <a> </a> <svg> </svg> <!-- < > x " &'.split()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<i id=a>", "</i>", "<div ", " "]),
        max_size=25,
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    page = parse("".join(fragments))
    assert all(parent < node for node, parent in enumerate(page.parents) if node)
    assert Nodes([page]).forest().features.shape[1] == len(page.tags)


def test_message_passing_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    forest = Nodes([parse("<div><p>a</p>b</div>c")]).forest()
    model = TreeModel(
        rng.normal(0, 0.3, (FEATURE_COUNT, 3)), rng.normal(size=(2, 3, 3))
    )
    states = np.array(list(product(range(3), repeat=len(forest.parent))))

    def compute_joint_probs() -> np.ndarray:
        node_scores = model.node_weights[forest.features].sum(axis=0)[
            range(states.shape[1]), states
        ]
        edge_scores = model.edge_weights[forest.edge, states[:, forest.parent], states][
            :, 1:
        ]
        potentials = np.exp(node_scores.sum(axis=1) + edge_scores.sum(axis=1))
        return potentials / potentials.sum()

    expected = [
        np.bincount(node_states, compute_joint_probs()) for node_states in states.T
    ]
    assert np.allclose(model.marginals(forest)[0], expected)
    for weights, gradient in zip(
        model, model.gradients(forest, states[100]), strict=True
    ):
        delta = rng.normal(size=weights.shape) * 1e-7
        base_prob = compute_joint_probs()[100]
        weights += delta
        loss_change = np.log(base_prob / compute_joint_probs()[100]) / states.shape[1]
        assert loss_change == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_extracts_article_from_unseen_layouts(spark, model):
    assert run_extraction(spark, model, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages, expected_texts = zip(*generate_layout_examples(200, seed=1), strict=True)
    assert (
        np.mean(np.array(run_extraction(spark, model, pages)) == expected_texts) > 0.75
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [prose(seed, 30) + "." for seed in range(3000)]
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav>",
        "<div>" * 3000 + ARTICLE_HTML,
    ]
    pages += [f"<article><p>{'<p>'.join(paragraphs)}"] * 2
    assert run_extraction(spark, model, pages) == [
        "",
        "",
        "",
        "",
        ARTICLE_TEXT,
        *[" ".join(paragraphs)] * 2,
    ]
    assert run_extraction(spark, model, []) == []


def test_learns_custom_layout_from_labelled_pages(spark):
    def make_example(seed: int) -> tuple[str, str]:
        content = prose(seed, 10)
        boilerplate = prose(-seed, 60)
        return (
            f'<div class="kern">{content}</div><div class="rest"><p>{boilerplate}</p></div>',
            content,
        )

    examples = [*map(make_example, range(1, 30)), (None, ""), ("<p>unlabelled", None)]
    labelled_df = spark.createDataFrame(examples, "html string, text string")
    model = train_content_model(labelled_df, layouts=0, steps=30)
    assert run_extraction(spark, model, [make_example(99)[0]]) == [make_example(99)[1]]


def test_job_extracts_article_text(spark, data_root):
    expected = []
    for page in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows(jobs.page_texts(spark, f"{data_root}/sf0.01")) == sorted(expected)
