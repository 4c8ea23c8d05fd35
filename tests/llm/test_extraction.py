"""Test HTML block parsing, LSTM gradients, and extraction from handwritten and unseen pages. All pages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from carereach.llm import lstm
from carereach.llm.extraction import (
    TrainingConfig,
    fit_block_labeller,
    train_labeller,
    with_main_text,
)
from carereach.llm.html_blocks import FEATURE_BITS, extract_leaf_blocks
from carereach.llm.page_layouts import generate_random_page
from tests.llm.made_up import make_df, generate_prose

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})
FIRST_PARAGRAPH = "The council voted on Tuesday to extend the river path by four kilometres, ending a dispute of almost a decade."
SECOND_PARAGRAPH = "Work is to begin in spring. Residents of the eastern bank, who feared for their gardens, will get new plots."
COMMENT_TEXT = "I have lived on this bank for thirty years and nobody ever asked me what I think about any of these plans."
ARTICLE_HTML = f"<h1>River path</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = '<a href="/">Home</a> | <a href="/s">Sport</a>'
SAMPLE_PAGES = {
    "semantic": f"""<header><h1>Town Post</h1><nav>{NAV_LINKS_HTML}</nav></header><div class="cookie-banner">{COMMENT_TEXT}</div>
        <main><article>{ARTICLE_HTML}<div class="ad">Buy boots</div><form><label>Your email</label></form></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Town Post</footer>""",
    "named": f"""<div class="topMenu">{NAV_LINKS_HTML}</div><div id="wrap"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</div><div class="comment-list"><p>{COMMENT_TEXT}</div></div>""",
    "unnamed": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div>Copyright. All rights reserved.</div>',
    "plain": f"<html><head><title>Town Post</title></head><body>{ARTICLE_HTML}",
    "misleading names": f"""<div class="layout has-sidebar nav-open"><nav>{NAV_LINKS_HTML}</nav>
        <article class="post category-social tag-search comments-open">{ARTICLE_HTML}</article><aside>{COMMENT_TEXT}</aside>""",
    "run-together names": f"""<div id="topnav">{NAV_LINKS_HTML}</div><div id="cookiebar"><p>{COMMENT_TEXT}</div>
        <div id="maincontent">{ARTICLE_HTML}</div><div class="commentlist"><p>{COMMENT_TEXT}</div><p id="pagefooter">{COMMENT_TEXT}""",
    "custom elements": f"""<site-header>{NAV_LINKS_HTML}</site-header><blog-post>{ARTICLE_HTML}</blog-post>
        <comment-thread><p>{COMMENT_TEXT}</p></comment-thread>""",
    "unmarked surroundings": f"""<nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section><h2>Comments</h2><div><p>{COMMENT_TEXT}</p></div><div><p>{COMMENT_TEXT}</p></div></section></main>""",
    "intruders": f"""<article><h1 id="legal-notice">River <button>Copy link</button>path</h1>
        <p>{FIRST_PARAGRAPH[:30]}<span class="ad">Buy <span>boots</span> now</span>{FIRST_PARAGRAPH[30:]}</p>
        <ins class="adsbygoogle">{COMMENT_TEXT}</ins><p>{SECOND_PARAGRAPH}<span style="display:none">Cheap boots</span></article>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(
        make_df(
            spark,
            [(1, None), (2, f"<article><p>{generate_prose(1, 3000)}</article>")],
            PAGES_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n &amp;lt; &#233;&nbsp;<P>e", ["a bc d &lt; é", "e"]),
        ('<script>var t="</p>";</script>a<!-- <p>b --><style>p{}</style>c', ["ac"]),
        ('<div title="a>b">1 < 2</div></div></p><ul><li>x<li>y', ["1 < 2", "x", "y"]),
        ("<!DOCTYPE html><svg/>a<svg><text>b</text></svg><script>never closed", ["a"]),
        (f"a&#{'9' * 5000};<a {'<a ' * 50_000}", ["a�"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"]),
        ("<!-->a<!-- x --!>b<script src=/x/>y</script z>c<script src='x'/>d", ["abcd"]),
        (
            "<p>a<svg><svg><path/></svg><text>x</text></svg>b<video><p>y</p></video>c<audio>z</p>d",
            ["abc", "d"],
        ),
        (
            "<p><x-day>Monday</x-day> at <math><mn>4</mn></math>.</p><x-card>a</x-card>b",
            ["Monday at 4.", "a", "b"],
        ),
        (
            "<p>a <i hidden>x<i>y</i>z</i>b<p>c<button>never closed<p>d",
            ["xyz", "a b", "never closed", "c", "d"],
        ),
        ("<span hidden>x" * 50_000, ["x"] * 50_000),
    ],
    ids="inline unseen stray unclosed hostile deep odd-ends media unknown lifted deeply-lifted".split(),
)
def test_blocks_contain_decoded_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_blocks_record_path_and_link_features():
    ad_block, list_item = extract_leaf_blocks(
        '<article><div class="top-ad">a</div><ul><li><a href="/">bb</a>cc'
    )
    assert (ad_block.path, ad_block.section) == (
        FEATURE_BITS["article"] | FEATURE_BITS["div"] | FEATURE_BITS["role:advert"],
        FEATURE_BITS["role:advert"],
    )
    assert list_item[1:] == (
        FEATURE_BITS["article"] | FEATURE_BITS["ul"] | FEATURE_BITS["li"],
        FEATURE_BITS["article"],
        0.5,
        1,
        2,
    )


def test_unclosed_link_ends_with_parent_element():
    assert [
        block.link_share
        for block in extract_leaf_blocks('<nav><a href="/"><p>Home</p></nav>Story')
    ] == [1, 0]


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    network = lstm.Network(
        *(weights.astype(float) for weights in lstm.init_network(5, 6, 3, rng))
    )
    return network, rng.standard_normal((9, 5)), np.array([2, 0, 4, 3])


def test_gradients_match_finite_differences(small_network):
    network, inputs, lengths = small_network
    labels = np.arange(9) % 2 == 0

    def compute_loss() -> float:
        return np.logaddexp(
            0, np.where(labels, -1, 1) * lstm.predict(network, inputs, lengths)
        ).mean()

    for weights, gradient in zip(
        network, lstm.compute_gradients(network, inputs, lengths, labels)
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_lstm_is_bidirectional_and_isolates_sequences(small_network):
    network, inputs, lengths = small_network
    baseline = lstm.predict(network, inputs, lengths)
    for boundary_step in (2, 5):
        changed = (
            lstm.predict(
                network, inputs + (np.arange(9) == boundary_step)[:, None], lengths
            )
            != baseline
        )
        assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5]


@pytest.mark.parametrize("layout", SAMPLE_PAGES)
def test_extracts_article_from_handwritten_pages(labeller, layout):
    assert (
        labeller.extract(pa.array([SAMPLE_PAGES[layout]]))[0].as_py()
        == f"River path\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_exact_match_rate_on_unseen_layouts(labeller):
    words = generate_prose(2, 5000, "south").split()
    rng = random.Random(99)
    pages, expected = zip(*(generate_random_page(words, rng) for _ in range(300)))
    assert (
        np.mean(np.array(labeller.extract(pa.array(pages)).to_pylist()) == expected)
        > 0.93
    )


def test_training_on_labelled_pages_handles_misleading_markup():
    def make_labelled_page(seed: int) -> tuple[str, str]:
        text = " ".join(generate_prose(seed, 30).split())
        return (
            f"<article><address>{generate_prose(-seed, 30)}</address></article><dialog><pre>{text}</pre></dialog>",
            text,
        )

    site_labeller = train_labeller(
        [],
        TrainingConfig(n_layouts=100, n_steps=80),
        known=[make_labelled_page(n) for n in range(1, 40)],
    )
    assert (
        site_labeller.extract(pa.array([make_labelled_page(50)[0]]))[0].as_py()
        == make_labelled_page(50)[1]
    )


def test_handles_edge_case_pages_and_empty_input(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 12_000}</article><footer>{COMMENT_TEXT}</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_page),
        *[(None, "<article><p>Hé 😀")] * 2,
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"text": lit("extra"), "n_chars": lit(-1)}
    )
    expected_texts = [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 12_000),
        "Hé 😀",
        "Hé 😀",
    ]
    assert with_main_text(pages_df, labeller).select("text", "n_chars").collect() == [
        (t, len(t)) for t in expected_texts
    ]
    empty_df = make_df(spark, [], PAGES_SCHEMA)
    assert (
        with_main_text(
            empty_df,
            fit_block_labeller(empty_df, TrainingConfig(n_layouts=5, n_steps=1)),
        ).collect()
        == []
    )
