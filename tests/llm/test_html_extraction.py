"""Test HTML block parsing, BiLSTM gradients, and main-text extraction on unseen layouts."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from wardline.llm.bilstm import BiLstm
from wardline.llm.documents import read_pages
from wardline.llm.html_blocks import vectorize_blocks, leaf_blocks
from wardline.llm.html_extraction import extract_main_text, train_labeller
from wardline.llm.html_labels import LayoutGenerator, labels_from_markup
from wardline.sources.tables import create_small_dataframe

ARTICLE = ["A title", generate_text(60, 1) + ".", "Short.", generate_text(25, 2) + "."]
BODY = "<h1>{}</h1><p>{}<p>{}<p>{}".format(*ARTICLE)
LINKS = "<ul>" + "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(5)) + "</ul>"
OTHER = f"<p>{generate_text(30, 3)}.</p>"
# Synthetic pages that wrap the same article in different layouts.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}"
    f"<footer>Filed under news</footer></article><section id=comments><article>{OTHER}</article>"
    f"</section></main><aside>{OTHER}</aside><form><p>Sign up.</p></form><footer>{OTHER}</footer>",
    "classes": f"<body class='has-sidebar'><div class=cookie-bar>{OTHER}</div><div id=menu>{LINKS}"
    f"</div><div class='post has-comments'>{BODY}</div><div class=sidebar>{OTHER}</div>",
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}<p>&copy; Site</p></div>",
    "teasers": f"<div class=story>{BODY}</div><section>"
    + f"<article><h3><a href=/more>Read this too</a></h3>{OTHER}</article>" * 3,
    "table": f"<table><tr><td>{LINKS}<td>{BODY}</table>",
    "alone": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, small_council):
    return train_labeller(read_pages(spark, small_council))


def extract_texts(spark, labeller, pages) -> list[str]:
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, zip(pages), "html string")
    )
    return [
        text
        for (text,) in pages_df.select(extract_main_text("html", labeller)).collect()
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b>\n &amp;lt;&#233;&nbsp;c<br>d<p> <p>e<br> <br>f",
            ["ab &lt;é c d", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT >a<style>b</style><!-- <p> -->c",
            ["ac"],
        ),
        (
            "<div title='a>b'>1 < 2</b></div></div><p hidden>x<p>y<button>z</button>",
            ["1 < 2", "y"],
        ),
        ("<li>a<li>b<td>c</td>d<a href='", ["a", "b", "c", "d"]),
        (
            "&#" + "9" * 5000 + ";&#xD800;&nosuch;",
            ["\N{REPLACEMENT CHARACTER}" * 2 + "&nosuch;"],
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=["text", "not text", "broken", "cut off", "bad references", "hostile"],
)
def test_leaf_blocks_match_visible_text(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_markup_labels_require_one_unambiguous_article():
    def get_labels(page: str) -> list[bool]:
        return labels_from_markup(page, leaf_blocks(page))

    assert get_labels(f"<p>Menu<article>{BODY}<div class=ad>Buy") == [
        False,
        *[True] * 4,
        False,
    ]
    assert (
        get_labels(LAYOUTS["teasers"])
        == get_labels(f"<article>{BODY}{LINKS}")
        == get_labels(BODY)
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=(length, 3)) for length in (2, 5, 1, 5)]
    labels = [rng.integers(2, size=len(sequence)) for sequence in sequences]
    weights = {
        name: value.astype(float)
        for name, value in BiLstm.initial(3, 4).weights.items()
    }

    def compute_loss(overrides: dict) -> float:
        log_odds = BiLstm(weights | overrides).log_odds(sequences)
        return np.mean(np.logaddexp(0, log_odds) - np.concatenate(labels) * log_odds)

    for name, gradient in BiLstm(weights).gradients(sequences, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(2, size=(rng.integers(3, 9), 1)) * 2.0 - 1 for _ in range(400)
    ]
    labels = [np.full(len(bits), bits[0, 0] + bits[-1, 0] > 0) for bits in sequences]
    model = BiLstm.fit(sequences[:300], labels[:300], n_steps=300)
    assert (
        np.mean((model.log_odds(sequences[300:]) > 0) == np.concatenate(labels[300:]))
        > 0.97
    )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    actual = dict(zip(LAYOUTS, extract_texts(spark, labeller, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE))


def test_block_label_accuracy_on_held_out_layouts(labeller):
    pages = [
        LayoutGenerator(generate_text(999, 5).split(), 10**6 + seed).page()
        for seed in range(300)
    ]
    is_main = (
        labeller.log_odds([vectorize_blocks(leaf_blocks(page.html)) for page in pages])
        > 0
    )
    assert np.mean(is_main == [label for page in pages for label in page.labels]) > 0.98


def test_extracts_exact_article_text_from_held_out_pages(spark, council, labeller):
    pages = (
        read_pages(spark, council)
        .select("html", extract_main_text("html", labeller))
        .collect()
    )
    for page, text in pages:
        parts = re.split(
            "<p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        assert text == "\n".join(filter(None, blocks))


def test_trains_on_pages_without_spaces(spark):
    article = ["题目", "文字" * 20_000, "短"]
    page = "<nav><a>首页</a></nav><article><h1>{}</h1><p>{}<p>{}</article>".format(
        *article
    )
    labeller = train_labeller(
        create_small_dataframe(spark, [(page,), (page,), (None,)], "html string")
    )
    assert extract_texts(spark, labeller, [page]) == ["\n".join(article)]


def test_handles_edge_case_pages_with_empty_training_input(spark):
    labeller = train_labeller(create_small_dataframe(spark, [], "html string"))
    paragraphs = [generate_text(n % 30 + 1, n) for n in range(12_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{LINKS}</nav><footer>{OTHER}</footer>",
        long_page,
        long_page,
    ]
    assert (
        extract_texts(spark, labeller, pages) == [""] * 4 + ["\n".join(paragraphs)] * 2
    )
    assert extract_texts(spark, labeller, []) == []
