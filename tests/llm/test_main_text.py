"""Main text of pages: decoding, held-out layouts and odd pages."""

import random
import time

import numpy as np
import pytest

from tristat.llm.html_blocks import leaf_blocks
from tristat.llm.main_text import Labeller, extract_main_text, labelled_page, main_texts, padded, sigmoid, trained
from tests.llm.site_pages import SITE_PAGES


def test_blocks_decode_and_join_white_space():
    page = "<p>a&nbsp;&amp;\n b<b>c</b>d<br>e<p>f<!-- <p>no</p> --><script>x='</p>'</script><ul><li>g<li>h</ul>i"
    blocks = leaf_blocks(page)
    assert [b.text for b in blocks] == ["a & bcd e", "f", "g", "h", "i"]
    assert blocks[2].path[-2:] == ("ul", "li") and leaf_blocks("<div class='a B-c' id=x>t")[0].path == ("div", ".a", ".b", ".c", ".x")


def test_missing_end_tags_keep_the_rest_of_the_page():
    # Made-up pages.
    cases = {
        "<html><head><meta charset=x><title>T</title><style>p{}</style><body><p>a": ["a"],
        "<head><title>T</title><p>a</p><p>b": ["a", "b"],
        "<p>a</p><svg class='x' /><p>b</p><svg><text>no</text></svg><p>c": ["a", "b", "c"],
        "<svg><path d='m'/><text>no</text><p>a</p><svg></svg><p>b": ["a", "b"],
        "<svg><foreignObject><div>no</div></foreignObject></svg>a": ["a"],
        "<select><option>no<option>no</option><p>a</p><select><option>no</select><p>b": ["a", "b"],
        "<noscript><p>a</p><iframe src=x><p>b": ["a", "b"],
        "<p>a<script>no<p>no": ["a"],
    }
    for page, texts in cases.items():
        assert [b.text for b in leaf_blocks(page)] == texts, page
    assert "head" not in leaf_blocks("<head><body><p>a")[0].path


def test_tags_as_browsers_read_them():
    # Made-up pages.
    cases = {
        "<p data-x=it's>Hello one</p><p>don't stop</p><p>end</p>": ["Hello one", "don't stop", "end"],
        "<p>a<!-->b</p><p>c<!--->d</p><!-- x --><p>e": ["ab", "cd", "e"],
        '<p class="a>x</p><p>y</p>': ["x", "y"],
        "<img alt='>'/>a<a href=\"x>y\">b</a>": ["ab"],
        "<script>no</script >a": ["a"],
    }
    for page, texts in cases.items():
        assert [b.text for b in leaf_blocks(page)] == texts, page


def test_time_grows_with_length():
    # Made-up pages of a megabyte in which something is never closed.
    for unit in ('<p a="', "<p a='x\"", "<title>", "<script ", "<svg><foreignObject>", "<svg><!--", "<div>", "<div></x>", '<p class="'):
        start = time.process_time()
        leaf_blocks(unit * (1_000_000 // len(unit)))
        assert time.process_time() - start < 5, unit


@pytest.mark.parametrize("name", sorted(SITE_PAGES))
def test_common_layouts(name):
    page, want = SITE_PAGES[name]
    assert main_texts([page], trained()) == [want]


def test_gradients_match_differences():
    rng = random.Random(3)
    pages = [labelled_page(rng) for _ in range(3)]
    model = Labeller(5)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    p, y = padded([b for b, _ in pages]), np.concatenate([y for _, y in pages]).astype(float)

    def loss():
        q = sigmoid(model.scores(p))
        return -(y * np.log(q) + (1 - y) * np.log(1 - q)).mean()

    grad = model.gradients(p, y)
    for name, g in grad.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w = model.w[name]
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        slope = (up - loss()) / 2e-3
        w[at] += 1e-3
        assert abs(slope - g[at]) < 0.02 * abs(g[at]) + 1e-5, name


def test_held_out_layouts():
    rng, wrong, total = random.Random(12345), 0, 0
    for _ in range(300):
        blocks, labels = labelled_page(rng)
        wrong += int(((trained().scores(padded([blocks])) > 0) != np.array(labels)).sum())
        total += len(labels)
    assert wrong / total < 0.01


def test_pages_table(spark):
    # A made-up page.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
        "<article><h1>Über &lt;cats&gt;</h1><p>One  two.</p><p>Three.</article><div class=comments><p>Nice post!</div>"
        "<footer>&copy; me</footer></body></html>"
    )
    rows = [(1, page, 5), (2, None, 5), (3, "", 5), (4, "<nav><a href=x>Home</a></nav>", 5), (5, page.replace("One", "long " * 50_000), 5)]
    pages = spark.createDataFrame(rows, "page_id int, html string, TEXT int")
    got = {r.page_id: r.text for r in extract_main_text(pages, keep_html=False).collect()}
    want = "Über <cats> One two. Three."
    assert got == {1: want, 2: "", 3: "", 4: "", 5: want.replace("One", "long " * 49_999 + "long")}
