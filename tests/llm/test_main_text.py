"""Main text of pages made up for the tests, and accuracy on labelled pages that were not learned from."""

import pytest

from tillbook.llm.main_text import MainTextModel, Page, extract_main_text, training_pages
from tillbook.llm.page_samples import sample_pages, varied_pages


@pytest.fixture(scope="module")
def model():
    return MainTextModel(training_pages())


@pytest.mark.parametrize("pages, precision, recall", [(sample_pages, 0.97, 0.95), (varied_pages, 0.93, 0.87)])
def test_held_out_accuracy(model, pages, precision, recall):
    right = wrong = missed = 0
    for html in pages(200, seed=5):
        page = Page(html)
        labels = [0]
        for element in page.elements[1:]:
            labels.append(labels[element.parent] if element.label is None else int(element.label == "1"))
        chances = model.chances(page.elements)
        for number, _ in page.texts:
            right += chances[number] > 0.5 and labels[number]
            wrong += chances[number] > 0.5 and not labels[number]
            missed += chances[number] <= 0.5 and labels[number]
    assert right / (right + wrong) > precision and right / (right + missed) > recall


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no</p>";</script><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div>
<article><h1>Fish &amp; chips&#8212;a&nbsp;story</h1><p>First   line<br>second <b>bold</b> <i>text.<p>Unclosed &amp;lt; one.</p>
<!-- <p>hidden</p> --><ul><li>a<li>b</ul><div class="ad">Buy now</div><aside class="related"><a href="/x">More stories</a></aside><p>End.</p></article>
<section class="comments"><h3>Comments</h3><div class="comment"><p>Nice article, thanks for it.</p></div></section>
<form><label>Name</label><input></form><footer>&copy; Someone</footer></body></html>"""


def test_parts_of_a_page(model):
    assert model.extract(PAGE).split("\n\n") == ["Fish & chips—a story", "First line second bold text.", "Unclosed &lt; one.", "a", "b", "End."]


@pytest.mark.parametrize("silent", [
    '<svg class="icon"/>', '<svg class="icon"><path d="M0 0"/>', "<button>Share", '<video src="a.mp4">', "<select><option>One<option>Two",
    "<p><button>Share</p>", "<div><span><video></span></div>", "<button><div>Share</div></button>", "<noscript><p>No scripts</p></noscript>"])
def test_text_after_a_silent_element_stays(model, silent):
    page = f"<html><body><article><h1>Title of it</h1><p>First words.</p>{silent}<p>Second words.</p><p>Third words.</p></article></body></html>"
    assert model.extract(page).split("\n\n") == ["Title of it", "First words.", "Second words.", "Third words."]


@pytest.mark.parametrize("head", ["<head><title>T</title><meta charset=utf-8>", "<head><title>T</title></head>", "<head><script>var a;</script><body>"])
def test_head_ends_without_its_end_tag(model, head):
    assert model.extract(f"<!DOCTYPE html><html>{head}<article><h1>Title of it</h1><p>First words.</p></article>") == "Title of it\n\nFirst words."


# Pages made up for the test, laid out in ways that the training pages don't copy.
LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul>'
TEXT = ["How the river came back", *(f"{start} " + "the water rose slowly along the old quay and nobody in town had seen it so high before. " * 4 + "End."
                                     for start in ("That spring", "A week later", "Since then"))]
BODY = f"<h1>{TEXT[0]}</h1>" + "".join(f"<p>{t}</p>" for t in TEXT[1:])
SOURCES = ["The first source of this text", "Another source, in full"]
READERS = ("<h3>What readers say</h3><div class='item'><b>Ann</b><p>I liked this text a lot, thank you.</p></div>"
           "<div class='item'><b>Bob</b><p>Not true at all, I was there and saw it.</p></div>")


@pytest.mark.parametrize("main, expected", [
    (f'<div class="txt">{BODY}</div>', TEXT),
    (f'<div class="inhalt">{BODY}</div>', TEXT),
    (f"<div><div>{BODY}</div></div>", TEXT),
    (BODY, TEXT),
    (f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr></table>", TEXT),
    (f'<article><header class="entry-header"><h1>A title</h1><p>What this is about and why it matters.</p></header>{BODY}</article>',
     ["A title", "What this is about and why it matters.", *TEXT]),
    (f"<article>{BODY}<h2>Sources</h2><ul>" + "".join(f'<li><a href="http://example.org">{s}</a></li>' for s in SOURCES) + "</ul></article>",
     [*TEXT, "Sources", *SOURCES]),
    (f'<article>{BODY}</article><div id="reader-feedback">{READERS}</div>', TEXT),
    (f'<div class="beitrag">{BODY}</div><section class="lesermeinungen">{READERS}</section>', TEXT),
    (f'<div class="contenido">{BODY}</div><div class="lateral"><h3>Also read</h3>{LINKS}</div>', TEXT)])
def test_ordinary_layouts(model, main, expected):
    page = f'<html><body><div class="oben">{LINKS}</div>{main}<div class="fuss">&copy; 2024 A company. <a href="/i">Imprint</a></div></body></html>'
    assert [" ".join(t.split()) for t in expected] == model.extract(page).split("\n\n")


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "plain words"), (4, "u", "<<< </p></div> &bad; <p"), (4, "u", "<div>" * 3000 + "deep"),
            (5, "u", "<article><p>" + "long text " * 100000 + "</p></article>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text")
    out = extract_main_text(df).collect()
    assert len(out) == 6 and [len(r.text) for r in out if r.page_id == 5] == [999999]
    assert {r.text for r in out if r.page_id in (1, 2)} == {""}
    assert extract_main_text(df.limit(0)).collect() == []
