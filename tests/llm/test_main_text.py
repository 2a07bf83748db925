"""Tests for main text extraction on held-out and handwritten pages. All pages are synthetic."""

import random

import pytest

from odograph.llm.main_text import find_max_subarray, extract_main_text, fit_main_text
from tests.llm.corpora import add_extra_columns, generate_random_words

LABELLED_SCHEMA = "html string, text string"


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate an (HTML, main text) pair whose only section marker is an optional article tag."""
    rng = random.Random(seed)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_random_words(rng, rng.randint(min_words, max_words)))

    blocks = [
        generate_text(30, 80),
        *(generate_text(2, 60) for _ in range(rng.randrange(6))),
        generate_text(15, 80),
    ]
    menu = "".join(f"<li><a href='/'>{generate_text(1, 3)}</a>" for _ in range(6))
    tag = rng.choice(["div", "article"])
    body = "".join(f"<p>{block}</p>" for block in blocks)
    boilerplate = f"<div><ul>{menu}</ul></div><div>{generate_text(3, 20)}</div>"
    return f"<body>{boilerplate}<{tag}>{body}</{tag}>{boilerplate}</body>", "\n\n".join(
        blocks
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(150)), (None, "x"), ("<p>x", None), ("", "")]
    return fit_main_text(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_only_word_features_have_positive_weights(model):
    assert all(
        (weight > 0) == name.startswith("word")
        for name, weight in model.weights.items()
    )


def test_exact_match_accuracy_on_held_out_pages(model):
    pages = map(labelled_page, range(1000, 1200))
    assert sum(model.extract(page) == text for page, text in pages) >= 196


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p>a &amp;lt; b&#233;\n c<br>d<P>e<b>f</b> g",
            "a &lt; bé c d\n\nef g",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<article><p>a b c<div class='top-ad'>buy</div><p>d e f</article>",
            "a b c\n\nd e f",
        ),
        (
            "<p>a b</p><div id=comments><article>" + "long " * 99 + "</article></div>",
            "a b",
        ),
        ("<form><nav>m</nav><article class='has-sidebar'>a b</article></form>", "a b"),
        ("<nav><a>only a menu</a></nav><footer>and this", ""),
        ("plain text<style>never closed", "plain text"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=range(9),
)
def test_extracts_text_from_handwritten_html(model, page, text):
    assert model.extract(page) == text


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='layout sidebar-right'><article>{}</article><div class=sidebar>s</div></div>",
        "<main><div class='layout sidebar-right'>{}<aside>s</aside></div></main>",
        "<form><nav>m</nav><div>{}</div><footer>f</footer></form>",
        "<div id=header><h1>site</h1></div><form><div class='page nav-left'>{}</div></form>",
        "<form>{}<div id=comments><p>" + "long " * 999 + "</div></form>",
        "<article class='post comments-open'>{}<form>write to us</form></article>",
        "<article><div class='entry share-enabled'>{}</div></article>",
        "<div class='layout sidebar-right'>" * 5_000 + "{}",
    ],
    ids=range(8),
)
def test_keeps_article_inside_boilerplate_like_wrapper(model, frame):
    blocks = [
        " ".join(generate_random_words(random.Random(seed), 60)) for seed in range(2)
    ]
    body = "<p>{}</p><div class=top-ad>buy</div><p>{}</p>".format(*blocks)
    assert model.extract(frame.format(body)) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "opening",
    [
        "<form>",
        "<div class=sidebar-right>",
        "<div class=comments-area>",
        "<div hidden>",
    ],
)
def test_excludes_long_boilerplate_next_to_short_article(model, opening):
    assert model.extract(f"<article>a b</article>{opening}<p>" + "long " * 99) == "a b"


def test_handles_edge_case_rows(spark, model):
    blocks = [f"paragraph number {n} of a very long article" for n in range(30_000)]
    long_html = "<article><p>" + "<p>".join(blocks)
    rows = [(None, None), (1, ""), (1, ""), (2, long_html)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    result_df = extract_main_text(add_extra_columns(pages_df, "text"), model)
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "",
        "\n\n".join(blocks),
    ]
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    assert (
        fit_main_text(spark.createDataFrame([], LABELLED_SCHEMA)).extract("<p>a b</p>")
        == "a b"
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for size in range(60):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(
            sum(scores[start:end])
            for end in range(size + 1)
            for start in range(end + 1)
        )
        assert sum(scores[n] for n in find_max_subarray(scores)) == max_sum
