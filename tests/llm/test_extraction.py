"""Test main-text extraction. The inline HTML pages are synthetic."""

import html
import re

import numpy as np
import pytest

from shelfpulse.llm import bilstm
from shelfpulse.llm.corpus import read_corpus
from shelfpulse.llm.extraction import (
    LabellerSettings,
    extract_main_text,
    sample_pages,
    train_block_labeller,
)
from shelfpulse.llm.html_blocks import parse_blocks
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import read_as_dict, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE = [
    "Rivers return to the old valley",
    "After forty years behind a dam, the river has found its former bed again, and the people who"
    " farm along it have begun to plant willows where the water used to stand.",
    "Nobody had expected fish so soon.",
    "The council will decide in spring whether the second dam goes too. Engineers say that the work"
    " would take three summers and cost less than the repairs that are due.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = "<ul><li><a href=/>Home</a><li><a href=/>World</a><li><a href=/>Sport</a></ul>"
READER_COMMENT = "I grew up there and I still remember how the valley looked before they flooded it all."
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <aside><p>{READER_COMMENT}</p></aside></article><section id=comments><article><p>{READER_COMMENT}</article>
        </section><form><p>Your address<input><button>Send</button></form></main><footer>Ours""",
    "classes": f"""<body class=has-sidebar><div class=cookie-banner><p>{READER_COMMENT}</div>
        <div class=content-sidebar-wrap><div class="post category-social">{BODY}<div class=adSlot>
        {READER_COMMENT}</div></div><div id=sidebar><p>{READER_COMMENT}</div></div>""",
    "unmarked": f"""<div>{LINKS}</div><div>{BODY}</div><div><h3>Replies</h3><div><div><div>
        <a href=/>reader</a></div><p>{READER_COMMENT}</p></div></div></div><div>{LINKS}<p>© Daily</div>""",
    "all in a form": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div></form>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_block_labeller(read_corpus(spark, small_dir, "pages"))


def test_extracts_articles_from_unseen_sample_pages(spark, medium_dir, labeller):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        return "\n\n".join(filter(None, blocks))

    texts = {
        page_id: extract_article(page)
        for page_id, page in read_as_dict(
            medium_dir, "pages", "page_id", "html"
        ).items()
    }
    extracted_df = extract_main_text(read_corpus(spark, medium_dir, "pages"), labeller)
    assert rows(extracted_df.drop("url")) == [
        (page_id, text, len(text)) for page_id, text in texts.items()
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)


@pytest.mark.parametrize("name", LAYOUTS)
def test_removes_boilerplate_across_layouts(labeller, name):
    assert labeller.main_texts([LAYOUTS[name]])[0].split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    ("ending", "text"),
    [
        pytest.param('<a href="/cut/off', "Text", id="cut in a tag"),
        pytest.param("<!-- cut <b>off", "Text", id="cut in a comment"),
        pytest.param(
            "<!-->goes <!--->on <!-- ad --!>here",
            "Text goes on here",
            id="odd comments",
        ),
        pytest.param("<a " * 100_000, "Text", id="tags that never end"),
        pytest.param("&amp", "Text &", id="cut in a reference"),
        pytest.param("< 3 <", "Text < 3 <", id="no markup"),
        pytest.param(
            f"&#{'9' * 5000};", "Text \N{REPLACEMENT CHARACTER}", id="huge reference"
        ),
        pytest.param(f"&#{'0' * 5000}65;", "Text A", id="padded reference"),
    ],
)
def test_malformed_html_preserves_text_without_leaking_markup(ending, text):
    assert [block.text for block in parse_blocks(f"<p>Text {ending}")] == [text]


def test_handles_edge_case_pages(tables, labeller):
    long_page = "<article>" + f"<p>{ARTICLE[1]}" * 5000
    nested_page = f"<article>{'<div>' * 5000}<p>😀 {ARTICLE[1]}"
    pages = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"<nav>{LINKS}"),
        (3, long_page),
        (4, nested_page),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(tables.of(PAGE_SCHEMA, *pages)), labeller
    )
    block_length = len(ARTICLE[1]) + 2
    assert rows(extracted_df.select("page_id", "n_chars")) == [
        *[(page_id, 0) for page_id, _ in pages[:4]],
        (3, 5000 * block_length - 2),
        (4, block_length),
    ]


def test_training_on_empty_table_returns_usable_labeller(tables):
    labeller = train_block_labeller(tables.of(PAGE_SCHEMA))
    assert rows(extract_main_text(tables.of(PAGE_SCHEMA), labeller)) == []
    assert labeller.main_texts([LAYOUTS["semantic"]]) == ["\n\n".join(ARTICLE)]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p> a\n<b>b</b>c<br>d&nbsp;&amp;amp;&#x41; <p>e<div>f</div>g",
            ["a bc d &amp;A", *"efg"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c <svg><text>d</svg>e",
            ["c e"],
        ),
        ("<ul><li>a<li><i>b</ul></i></span>1 < 2", ["a", "b", "1 < 2"]),
        ("<![odd <p>a<p>b<![if x]>", ["a", "b"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_gradients_match_finite_differences_and_context_stays_within_a_sequence():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    weights = {
        name: weight.astype(float)
        for name, weight in bilstm.init_weights(4, 3, 0).items()
    }
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss(overrides):
        logits = bilstm.logits(weights | overrides, inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in bilstm.gradients(weights, inputs, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)

    perturbed = inputs + (np.arange(9) == 5)[:, None]
    changed_mask = ~np.isclose(
        *(bilstm.logits(weights, batch, lengths) for batch in (inputs, perturbed))
    )
    assert np.flatnonzero(changed_mask).tolist() == [3, 4, 5, 6, 7]


def test_deduplicates_pages_before_sampling(spark):
    pages_df = spark.range(3000).selectExpr(
        "concat('<p>page ', id % 30, '</p>') AS html"
    )
    sample = rows(
        sample_pages(pages_df, LabellerSettings(sample_pages=10)).selectExpr(
            "string(html)"
        )
    )
    assert len(sample) == len(set(sample)) == 10
