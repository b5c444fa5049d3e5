"""Tests for HTML main text extraction. All pages built here are synthetic."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import count_rows
from tests.llm.corpora import pages, prose, table, with_extra_columns
from tripstar.llm import crf
from tripstar.llm.html_blocks import Page
from tripstar.llm.html_extraction import (
    block_labels,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tripstar.llm.queries import read_table

BLOCK_CASES = {
    "<p>a <b>b</b>c<br>d\n\t e&nbsp;</p><p> </p>": ["a bc d e"],
    "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &nope; 1 < 2": ["<b> &amp; éé &nope; 1 < 2"],
    "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z -->a<svg><text>s</text></svg>b": [
        "ab"
    ],
    "<div>a<p>b<p>c</div>d</i></p>e<hr>f": ["a", "b", "c", "d", "e", "f"],
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>": list(
        "abcdef"
    ),
    "<a name=top><b><div>a</b>b <a>c</a></div>d": ["ab c", "d"],
    "<![odd]>a<?pi?><p>b<a href='cut": ["a", "b"],
}


def unmarked_page(seed):
    """Return (HTML, main text) for a page with no semantic tags or attributes identifying its main content."""
    rng = random.Random(seed)

    def make_texts(max_count, word_range):
        return [
            prose(rng.random(), rng.randint(*word_range))
            for _ in range(rng.randint(2, max_count))
        ]

    def make_div(template, parts):
        return f"<div>{''.join(map(template.format, parts))}</div>"

    title = prose(seed, 5)
    paragraphs = make_texts(8, (3, 90))
    article = (
        f"<div><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"
    )
    boilerplate = [
        make_div("<p><a href='/'>{}</a></p>", make_texts(6, (1, 9))),
        make_div("<p>{}</p>", make_texts(3, (5, 30))),
    ]
    return "".join(rng.sample([article, *boilerplate], 3)), "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(unmarked_page, range(150)), (None, "x"), ("<p>x</p>", None)]
    return train_extractor(
        table(spark, rows, "html string, main_text string"), max_chains=100
    )


@pytest.mark.parametrize("markup", BLOCK_CASES)
def test_parses_leaf_blocks(markup):
    assert [block.text for block in Page(markup).blocks] == BLOCK_CASES[markup]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <h1> </h2> <li> <td> <svg> </svg> <b <![ &# x > </ <nav>".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert len(page.features()) == len(page.blocks)


def test_parses_very_long_numeric_character_references():
    page = Page(
        f"<p title='&#{'7' * 5000};'>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000}; &#x{'0' * 5000}42;"
    )
    assert [block.text for block in page.blocks] == [
        "A \N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER} B"
    ]


def test_labels_duplicate_text_by_position():
    page = Page("<li>Title</li><li>Home</li><h1>Title</h1><p>Body</p>")
    assert block_labels(page, "Title\nBody") == [False, False, True, True]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 6, 3, 7])
    scores = rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    model = crf.ChainModel(
        {str(i): score for i, score in enumerate(scores.tolist())}, transitions.tolist()
    )
    marginals = []
    transition_counts = np.zeros((2, 2))
    for indices in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(indices))))
        weights = np.exp(
            [
                path @ scores[indices]
                + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        assert (
            model.decode([[str(i), "unknown"] for i in indices])
            == paths[weights.argmax()].tolist()
        )
        marginals += (weights @ paths / weights.sum()).tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = crf.forward_backward(
        scores, transitions, lengths
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_transition_counts == pytest.approx(transition_counts)


def test_transitions_determine_labels_when_features_are_uninformative():
    model = crf.fit(
        [
            ([[feature], ["?"], ["?"]], [feature == "yes"] * 3)
            for feature in ("yes", "no") * 20
        ]
    )
    model = crf.ChainModel.from_json(model.to_json())
    assert model.decode([["yes"], ["?"]]) == [True, True] and model.decode(
        [["no"], ["?"]]
    ) == [False, False]


def test_accuracy_on_held_out_pages_without_semantic_markup(model):
    is_correct = []
    for markup, main_text in map(unmarked_page, range(1000, 1200)):
        page = Page(markup)
        is_correct += np.equal(
            model.decode(page.features()), block_labels(page, main_text)
        ).tolist()
    assert np.mean(is_correct) >= 0.98


def test_extracts_main_text_from_held_out_corpus_pages(spark, data_root, corpus_dir):
    trained_model = train_extractor(
        label_by_markup(read_table(spark, str(data_root / "sf0.001"), "pages"))
    )
    for row in extract_main_text(
        read_table(spark, corpus_dir, "pages"), trained_model
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    paragraphs = [prose(seed, 40) for seed in range(3000)]
    article = f"<div><h1>Title</h1>{''.join(f'<p>{text}' for text in paragraphs)}"
    full_text = " ".join(["Title", *paragraphs])
    cases = [
        (None, ""),
        ("", ""),
        ("<script>unclosed", ""),
        (article, full_text),
        ("<div>" * 5000 + article, full_text),
    ] * 2
    input_df = with_extra_columns(
        pages(spark, [(None, None, markup) for markup, _ in cases]), "TEXT main_text"
    )
    assert count_rows(
        extract_main_text(input_df, model).select("html", "text", "main_text")
    ) == count_rows((*case, "extra") for case in cases)


def test_empty_input_extracts_nothing_and_fails_training(spark, model):
    assert extract_main_text(pages(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="nothing labelled"):
        train_extractor(label_by_markup(pages(spark, [])))
