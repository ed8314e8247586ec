"""Main text of pages made up for the tests, and of composed pages that the model never saw."""

import random
from collections import Counter
from itertools import product

import pytest

from ledgerlens.llm import main_text
from ledgerlens.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.composed_model(800)


def test_decoding_finds_the_best_consistent_choice():
    rnd = random.Random(6)
    for _ in range(200):
        size = rnd.randint(1, 9)
        parent = [-1] + [rnd.randrange(n) for n in range(1, size)]
        score = [rnd.uniform(-2, 2) for _ in range(size)]
        allowed = [c for c in product([0, 1], repeat=size) if all(p < 0 or c[p] >= c[n] for n, p in enumerate(parent))]
        best = max(sum(s for s, k in zip(score, c) if k) for c in allowed)
        kept = main_text.decode(parent, score)
        assert sum(score[n] for n in kept) == pytest.approx(best) and all(parent[n] < 0 or parent[n] in kept for n in kept)


def test_unseen_layouts(model):
    pages = list(labelled_pages(200, seed=77))
    found = wanted = both = 0
    for (html, main), text in zip(pages, model.texts([html for html, _ in pages], len(pages))):
        a = Counter(" ".join(t for t in main_text.read_nodes([html]).text if t in main).split())
        b = Counter(text.split())
        found, wanted, both = found + b.total(), wanted + a.total(), both + (a & b).total()
    assert both / found > 0.97 and both / wanted > 0.97


PROSE = "The river rose again in the night, and by morning the lower road was under water for a mile. "
PAGE = f"""<!DOCTYPE html><html><head><title>Flood - The Daily</title><style>p{{x:1}}</style><script>if (a<b) t="</p><p>no";</script></head>
<body><div class="cookie-notice"><p>We use cookies. Accept?</p></div><nav><a href=/>Home</a> <a href=/n>News</a></nav>
<main><article><h1>Flood &amp; rain</h1><p>{PROSE}<b>Not</b>hing&nbsp;more\n\t moved.<br>Still.<p>{PROSE * 2}</p>
<!-- <p>hidden</p> --><div class="ad">Buy boots now!</div><ul><li>One road<li>Two bridges</ul></article></main>
<section id="comments"><h3>Comments</h3><div class="comment"><p>Ann</p><p>{PROSE}</p></div></section>
<aside class="sidebar"><ul><li><a href=/1>Other story</a></li></ul></aside><footer>&copy; The Daily</footer></body></html>"""
TEXT = f"Flood & rain {PROSE}Nothing more moved. Still. {(PROSE * 2).strip()} One road Two bridges"


def test_pages_of_a_table(spark, model):
    odd = [None, "", " ", "<", "<p", "<!--", "<p>" * 5000, "<a<a<a" * 5000, "</p></div>", '<p class="x', "<script>never closed <p>x</p>"]
    pages = [PAGE, PAGE, *odd]
    table = spark.createDataFrame([(n, "u", html, "t") for n, html in enumerate(pages)], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(table, model).collect()}
    assert texts[0] == texts[1] == TEXT
    assert len(texts) == len(pages) and all(texts[n] == "" for n in (2, 3, 4, 7, 12))
    assert main_text.extract_main_text(table.limit(0), model).count() == 0


def test_tags_and_text():
    def leaves(html):
        return [t for t in main_text.Page(html).text if t is not None]
    assert leaves("a <i>b</i>c<p>d<p>e</div>f<td>g<td>h") == ["a bc", "d", "ef", "g", "h"]
    assert leaves("x < y &lt; z<!-- c > d --> w<p title=don't>v</p><!--> u <SCRIPT>s</script >t<b") == ["x < y < z w", "v", "u t"]
    assert leaves("cut <!-- off > here") == ["cut"] and leaves("<p title='a>b'>c</p> 5 > 4") == ["c", "5 > 4"]
