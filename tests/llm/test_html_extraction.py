import itertools
import random

import numpy as np
import pytest

from fieldtoll.llm import crf
from fieldtoll.llm.crf import ChainCrf, LabelledChain, fit_crf
from fieldtoll.llm.frames import bounded_sample
from fieldtoll.llm.html_blocks import extract_leaf_blocks
from fieldtoll.llm.html_extraction import extract_main_text, train_extractor
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "html string, main_text string"
TRAINING_TEMPLATES = (
    "<nav>{menu}</nav><div class=ad>{0}</div><article>{main}</article><footer>{1}</footer>",
    "<div id=menu>{menu}</div><div id=content>{main}<div class=comments><p>{0}<p>{1}</div></div>",
    "<header><h1>{1}</h1></header><main>{main}<aside><p>{0}</aside></main>{menu}",
)
HELD_OUT_TEMPLATE = "<div class=cookieBar><p>{0}</div><section class=story>{main}</section><form><p>{1}</form>"


def make_page(seed, template):
    rng = random.Random(seed)
    lengths = rng.choices([2, 9, 50], k=rng.randint(7, 14))
    texts = [prose(rng.random(), length) for length in lengths]
    menu = "".join(f"<li><a href=/>{text}</a>" for text in texts[2:5])
    main = f"<h1>{texts[5]}</h1>" + "".join(f"<p>{text}" for text in texts[6:])
    return template.format(*texts, menu=f"<ul>{menu}</ul>", main=main), "\n".join(
        texts[5:]
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [make_page(n, TRAINING_TEMPLATES[n % 3]) for n in range(90)]
    return train_extractor(
        table(spark, [*pages, pages[0], (None, None), ("", "x")], LABELLED_SCHEMA), 80
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;f", ["a bc d e f"]),
        ("<p>a<p>&lt;i&gt; &amp;amp; &#233;", ["a", "<i> &amp; é"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        (
            "<title>t</title><script>x = '</p>y'</script><style>p{}</style><!-- c -->z",
            ["z"],
        ),
        ("<div>a<div>b</div>c</div></div></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a<p>b<span style='DISPLAY: none'>c</span><button>d</button>e",
            ["be"],
        ),
        ("<noscript><p>a</noscript>b<![weird]>c<![if x]>d", ["bcd"]),
        (
            "<p>a <span class=ad>buy</span> b <a class=related href=/>c</a>",
            ["a b c", "buy"],
        ),
        ("<pre>a <span class=ad>b</span></pre>", ["a b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
    ],
)
def test_extracts_blocks_from_malformed_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_unclosed_and_unmatched_tags_preserve_block_ancestors():
    blocks = extract_leaf_blocks(
        "<b><article><p><i>a</b><li>b<li><a href=/>c</a></article>d"
    )
    assert [set(block.context.names) for block in blocks] == [
        {"article", "p"},
        {"article", "li"},
        {"article", "li"},
        set(),
    ]
    assert [block.link_share for block in blocks] == [0, 0, 1, 0]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(20):
        weights = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(2, size=6)
        scores = transitions[edge_types] * (np.arange(6) > 0)[:, None, None]
        scores[..., 1] += weights[:, None]
        labellings = np.array(list(itertools.product([0, 1], repeat=6)))
        path_scores = scores[np.arange(6), np.roll(labellings, 1, 1), labellings].sum(1)
        model = ChainCrf(dict(zip("abcdef", weights.tolist())), transitions.tolist())
        assert model.decode("abcdef", edge_types) == list(
            labellings[path_scores.argmax()]
        )
        expected = np.exp(path_scores) @ labellings / np.exp(path_scores).sum()
        assert np.allclose(
            crf._edge_marginals(scores[None])[0, ..., 1].sum(1), expected
        )


def test_ambiguous_item_inherits_sibling_label():
    chains = [
        LabelledChain(
            [[feature], ["vague"], ["vague"]], [0, 1, 1], [feature == "yes"] * 3
        )
        for feature in ["yes", "no"] * 9
    ]
    model = ChainCrf.from_json(fit_crf(chains).to_json())
    assert all(model.decode(*chain[:2]) == chain.labels for chain in chains)
    assert model.decode([["unknown"]], [0]) == [False]


def test_training_uses_all_edges_of_long_chain():
    edge_types = [int(pos == 96) for pos in range(200)]
    chains = [
        LabelledChain(
            [[str(label)]] * 96 + [["vague"]] * 104,
            edge_types,
            [label] * 96 + [not label] * 104,
        )
        for label in (False, True)
    ]
    (stay_false, false_to_true), (true_to_false, stay_true) = fit_crf(
        chains * 5
    ).transitions[1]
    assert min(false_to_true, true_to_false) > max(stay_false, stay_true) + 1


@pytest.mark.parametrize(
    "template",
    [
        "<div class='wrap has-sidebar'><article>{main}</article><aside>{0}</aside></div>",
        "<nav>{menu}</nav><article class='post comments-open category-social'>{main}</article>",
        "<form><nav>{menu}</nav><div id=content>{main}</div><footer>{0}</footer></form>",
        "<main class='content sidebar-right'>{main}<ins class=ad>{0}</ins></main>",
    ],
)
def test_extracts_article_despite_misleading_ancestor_tag_or_class(
    spark, model, template
):
    pages = table(
        spark, [make_page(2000 + n, template) for n in range(20)], LABELLED_SCHEMA
    )
    assert extract_main_text(pages, model).filter("text = main_text").count() >= 19


def test_generalizes_to_held_out_pages_and_layout(spark, model):
    pages = [
        make_page(1000 + n, (*TRAINING_TEMPLATES, HELD_OUT_TEMPLATE)[n % 4])
        for n in range(200)
    ]
    extracted = extract_main_text(table(spark, pages, LABELLED_SCHEMA), model)
    assert extracted.filter("text = main_text").count() >= 196


def test_null_empty_duplicate_deeply_nested_and_very_long_pages(spark, model):
    lines = [prose(n, 9) for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><ul><li><a href=/>home</a></nav>", ""),
        make_page(1, TRAINING_TEMPLATES[0]),
        make_page(1, TRAINING_TEMPLATES[0]),
        ("<article>" + "<section>" * 20_000 + f"<p>{lines[0]}", lines[0]),
        ("<article><p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, cases, LABELLED_SCHEMA), "text"), model
    )
    assert_conflicting_columns_preserved(result)
    assert result.filter("text = main_text").count() == len(cases)


def test_empty_tables(spark, model):
    assert extract_main_text(table(spark, [], LABELLED_SCHEMA), model).collect() == []
    with pytest.raises(ValueError, match="nothing labelled"):
        train_extractor(table(spark, [], LABELLED_SCHEMA))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    left, right = (
        bounded_sample(spark.range(0, 9000, 1, parts), 40).collect() for parts in (1, 5)
    )
    assert len(left) == 40 and left == right
