"""Main text of made-up pages in several layouts, each host with its own template."""

import pytest
from pyspark.sql import functions as F

from basketry.llm import page_text

#: Layouts with places for what changes from page to page, and the blocks of the article.
LAYOUTS = {
    "nested": (
        "<nav><a>Home</a></nav><article><h1>T{n}</h1><p>intro {n}</p><div><p>body {n}</p><p>Subscribe to our letters</p></div></article>"
        "<div class='ad-box'>Buy {n}</div><section id=comments-list><p>Reader {n}</p></section>",
        ["T{n}", "intro {n}", "body {n}"],
    ),
    "names": (
        "<div class='share-price'>Up {n}</div><div id='search-results-study'><p>found {n}</p></div><div class='shareButtons'>Send {n}</div>"
        "<ul class='menu'><li>x{n}</ul><div class='col main-story'>end {n}</div>",
        ["Up {n}", "found {n}", "end {n}"],
    ),
    "main": (
        "<header><h1>Paper</h1></header><main><header><h1>Title {n}</h1></header><p>text &lt;{n}&gt;</p><form>Mail {n}</form></main><div>Other {n}</div>",
        ["Title {n}", "text <{n}>"],
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(n, f"https://www.{name}.example/{n}", page.format(n=n)) for name, (page, _) in LAYOUTS.items() for n in range(12)]
    rows += rows[:5]
    # Copies of one article on a host must not be taken for its template.
    rows += [(n, "http://copies.example/", "<article><h1>same</h1><p>words</p><table><tr><td>cell</table></article>") for n in range(9)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit("h"), "tokens": F.lit(1)})
    return page_text.extract(docs.repartition(4)).collect()


@pytest.mark.parametrize("name", LAYOUTS)
def test_every_slot_of_the_article_comes_back_in_order(found, name):
    there = [r for r in found if f".{name}." in r.url]
    assert len(there) == 12 + (5 if name == "nested" else 0)
    for r in there:
        assert r.text == "\n".join(LAYOUTS[name][1]).format(n=r.page_id)
        assert (r.host, r.tokens) == ("h", 1)


def test_copies_of_an_article_stay(found):
    assert {r.text for r in found if "copies" in r.url} == {"same\nwords\ncell"}
