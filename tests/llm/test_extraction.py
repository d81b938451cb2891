import numpy as np
import pytest

from soilbreath.llm.extraction import extract_main_text, train_block_labeller
from soilbreath.llm.html_blocks import leaf_blocks
from soilbreath.llm.recurrent import BiLstm
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    physical_plan,
    make_text,
    with_colliding_columns,
)

# Handwritten layouts that differ from the training layouts. Uppercase placeholders mark main text;
# lowercase placeholders mark boilerplate, including synthetic reader comments.
LAYOUTS = [
    """<html><head><title>{s}</title></head><body class="has-sidebar"><header><a href=/>{s}</a>
    <nav><a href=/a>{s}</a></nav></header><main><article><h1>{T}</h1><p>{A}<div class=ad>{m}</div>
    <p>{B}<ul><li>{C}</ul></article><section id=comments><h2>{s}</h2><article><p>{l}</article>
    </section></main><aside><p>{l}</aside><footer>{m}</footer>""",
    """<div id="cookie-notice"><p>{m}</p><button>{s}</button></div><div id="menu"><a>{s}</a></div>
    <div id="wrap"><div class="sidebar-left"><h3>{s}</h3><p>{l}</p></div><div class="postContent">
    <h2>{T}</h2><p>{A}</p><blockquote>{B}</blockquote><p>{C}</p></div><div class="user-comments">
    <div>{l}</div><div>{m}</div></div></div><form><p>{m}</p></form><div id="footer">{m}</div>""",
    """<div class=x1><a href=1>{s}</a> <a href=2>{s}</a></div><div class=x2><div class=x3>
    <h1>{T}</h1><p>{A}</p><p>{C}</p><p>{B}</p></div><div class=x4><ul><li><a>{s}</a><li><a>{s}</a>
    </ul></div></div><div class=x5>&copy; {s}</div>""",
]


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    word_counts = {"T": 5, "A": 70, "B": 40, "C": 3, "s": 2, "m": 14, "l": 50}
    texts = {
        name: make_text(n_words, (name, seed)) for name, n_words in word_counts.items()
    }
    main_placeholders = sorted("TABC", key=lambda name: layout.index(f"{{{name}}}"))
    return layout.format(**texts), " ".join(texts[name] for name in main_placeholders)


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "html string, expected string")


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(
        make_pages(spark, [(make_text(3000, 0), ""), (None, "")])
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e&amp;f &#233;&nbsp;&lt;p&gt;",
            ["ab c d", "e&f é <p>"],
        ),
        ("<script>a='</p>'</script><style>b</style><!-- <p>c -->d", ["d"]),
        ('<DIV title="a>b">c</DIV>1 < 2', ["c", "1 < 2"]),
        ("<p hidden>a<p style='display: none'>b<p>c<svg><g>d</g></svg><svg/>e", ["ce"]),
        ("<table><tr><td>a<td>b</table></div></b>c<script>d", ["a", "b", "c"]),
        ("a &#" + "9" * 5000 + ";", ["a \ufffd"]),
        ("<div><b>" * 20_000 + "a" + "<i " * 20_000, ["a"]),
    ],
    ids=["text", "code", "brackets", "hidden", "unclosed", "endless reference", "deep"],
)
def test_leaf_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in leaf_blocks(html, {})] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BiLstm.untrained(3, n_embedded=4, n_hidden=2).weights
    network = BiLstm(
        {
            name: rng.normal(size=weight.shape)
            for name, weight in initial_weights.items()
        }
    )
    inputs = rng.random((8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.random(8) < 0.5

    def compute_loss() -> float:
        logits = network.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        baseline_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name
        network.weights[name] -= delta


def test_context_is_bidirectional_and_isolated_per_page():
    network = BiLstm.untrained(3)
    lengths = np.array([3, 2])
    inputs = np.ones((5, 3), np.float32)
    baseline_logits = network.logits(inputs, lengths)
    inputs[1] = -1
    assert (network.logits(inputs, lengths) != baseline_logits).tolist() == [
        True
    ] * 3 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS, ids=["semantic", "named", "anonymous"])
def test_extracts_main_text_from_held_out_layouts(spark, labeller, layout):
    held_out_df = make_pages(spark, [render_layout(layout, seed) for seed in range(40)])
    extracted_df = extract_main_text(held_out_df, labeller)
    assert sum(row.text == row.expected for row in extracted_df.collect()) >= 38


def test_edge_case_pages(spark, labeller):
    paragraphs = [make_text(20, i) for i in range(3000)]
    rows = [
        (None, ""),
        ("", ""),
        ("<nav><ul><li><a href=/>home</a></ul></nav>", ""),
        (make_text(80, 0), make_text(80, 0)),
        ("<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
        *[render_layout(LAYOUTS[0], 0)] * 2,
    ]
    extracted_df = extract_main_text(
        with_colliding_columns(make_pages(spark, rows), "text", "blocks"), labeller
    )
    assert [row.text for row in extracted_df.collect()] == [
        expected for _, expected in rows
    ]
    assert_colliding_columns_preserved(extracted_df, "blocks")
    assert "Exchange" not in physical_plan(extracted_df)
    assert list(labeller.main_texts([b""])) == [""]


def test_empty_table(spark):
    empty_df = make_pages(spark, [])
    assert extract_main_text(
        empty_df, train_block_labeller(empty_df, n_layouts=20)
    ).isEmpty()
