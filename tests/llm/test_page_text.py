"""Main text of pages written by hand for these tests, which no training layout resembles word for word."""

import time
import tracemalloc

import pytest

from lakestage.llm import extract

PAGES = {
    "recipe": (
        '<!DOCTYPE html><html><head><title>Bread</title></head><body><header><a href=/>Home kitchen</a></header><nav><ul><li><a>Recipes</a><li><a>About</a></ul></nav>'
        '<article><h1>Plain white bread</h1><p>This loaf needs one bowl and one evening.</p><h2>What you need</h2><ul><li>500 g flour<li>7 g dry yeast<li>300 ml warm water</ul>'
        '<h3>How to bake it</h3><ol><li>Mix everything well and wait for an hour.</li><li>Shape the loaf, wait again, and bake it for forty minutes.</li></ol>'
        '<blockquote>My grandmother baked it every Friday.</blockquote><pre>220 C  40 min</pre></article>'
        '<aside class="sidebar"><h3>More recipes</h3><ul><li><a>Rye bread</a></li><li><a>Rolls</a></li></ul></aside><footer>Copyright Home kitchen</footer></body></html>',
        'Plain white bread This loaf needs one bowl and one evening. What you need 500 g flour 7 g dry yeast 300 ml '
        'warm water How to bake it Mix everything well and wait for an hour. Shape the loaf, wait again, and bake it '
        'for forty minutes. My grandmother baked it every Friday. 220 C 40 min'
    ),
    "report": (
        '<html><body><div id="header"><p>Town news</p></div><div class="cookie-notice"><p>We use cookies. Accept?</p></div><div class="content"><h1>River levels in spring</h1>'
        '<p>The river rose in three of the four towns.</p><table><tr><th>Town<th>Level<tr><td>Upper Mill<td>2.1 m<tr><td>Ford<td>1.7 m</table><figure><img src=a.png><figcaption>The bridge at Ford in April.</figcaption></figure>'
        '<p>Levels fell again in May.</p></div><section id="comments"><h3>Comments</h3><p>I saw it from my window, it was very high.</p><ul><li>Me too!</li></ul></section><div class="footer"><p>Contact us</p></div></body></html>',
        'River levels in spring The river rose in three of the four towns. Town Level Upper Mill 2.1 m Ford 1.7 m The '
        'bridge at Ford in April. Levels fell again in May.'
    ),
    "list": (
        '<html><body><nav class=menu><ul><li><a>News</a></li><li><a>Sport</a></li><li><a>Weather</a></li></ul></nav><main><h1>Five walks near the lake</h1><ul><li><p>The long way round takes four hours and has the best views.</p></li>'
        '<li><p>The forest path is short, and good in the rain.</p></li></ul><p>Bring water.</p></main><form class=newsletter><p>Get our letter</p><input name=mail></form><footer><ul><li>Imprint</li><li>Privacy</li></ul></footer></body></html>',
        'Five walks near the lake The long way round takes four hours and has the best views. The forest path is short,'
        ' and good in the rain. Bring water.'
    ),
}


@pytest.fixture(scope="module")
def labeller():
    texts = [" ".join(f"word{(i * 7 + j) % 400}" for j in range(80)) for i in range(50)]
    return extract.train(texts)


def labelled(labeller, html):
    blocks = extract.page_blocks(html)
    scores = labeller.scores([extract.block_vectors(blocks)])[:, 0]
    return " ".join(text for (_, text, _), s in zip(blocks, scores) if s > 0)


@pytest.mark.parametrize("name", PAGES)
def test_articles_come_out_whole(labeller, name):
    html, text = PAGES[name]
    assert labelled(labeller, html) == text


def test_omitted_end_tags_close_what_they_should():
    blocks = extract.page_blocks("<ul><li class=advert><p>buy<li class=story><p>news</ul><table><tr><td><p>a<td>b<tr><td>c</table>")
    assert [b[0] for b in blocks][:2] == [("<ul>", "<li>", "advert", "<p>"), ("<ul>", "<li>", "story", "<p>")]
    assert [b[0] for b in blocks][2:] == [("<table>", "<tr>", "<td>", "<p>"), ("<table>", "<tr>", "<td>"), ("<table>", "<tr>", "<td>")]


@pytest.mark.parametrize("tag", ["object", "iframe", "svg", "select", "noscript"])
def test_an_unclosed_element_hides_nothing_after_it(tag):
    assert [b[1] for b in extract.page_blocks(f"<p>a</p><{tag}><p>b</p><div>c</div>")][::2] == ["a", "c"]


def test_long_pages(labeller):
    start = time.time()
    rows = "<tr><td><p>cell one<td>cell two" * 35_000
    assert len(extract.page_blocks(f"<table>{rows}")) == 70_000
    assert len(extract.page_blocks("<div>x" * 20_000)) == 20_000
    assert time.time() - start < 30
    sizes = [1] * 100 + [3000] * 8 + [50_000]
    groups = [range(*g.indices(len(sizes))) for g in extract._together(sizes)]
    assert [i for g in groups for i in g] == list(range(len(sizes)))
    assert all(len(g) == 1 or len(g) * sizes[g[-1]] <= 20_000 for g in groups)
    blocks = [(("<p>",), "some words", False)] * 50_000
    tracemalloc.start()
    assert labeller.scores([extract.block_vectors(blocks)]).shape == (50_000, 1)
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
