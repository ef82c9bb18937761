"""Articles behind the markup that real sites put around them; pages and texts are made up for the tests."""

import random
import time

import pytest

from newsframe.llm import wrappers

BODY = "<h1>{title}</h1><p>{first}</p><p>{second}</p>"
MARKUP = {
    "style that hides overflow": "<article><div style='overflow:hidden'>" + BODY + "</div></article>",
    "style on the article": "<article style='overflow:hidden'>" + BODY + "</article>",
    "shown to screen readers": "<article><div aria-hidden='false'>" + BODY + "</div></article>",
    "data attribute": "<article><div data-role='menu'>" + BODY + "</div></article>",
    "title attribute": "<article><h1 title='the hidden cost'>{title}</h1><p title='the hidden cost'>{first}</p><p>{second}</p></article>",
    "header of the article": "<article><header class='entry-header'><h1>{title}</h1></header><p>{first}</p><p>{second}</p></article>",
    "header without a class": "<article><header><h1>{title}</h1></header><p>{first}</p><p>{second}</p></article>",
    "category in the class": "<article class='post category-{category}'>" + BODY + "</article>",
    "only a category as class": "<article class='{category}'>" + BODY + "</article>",
    "no article element": "<div class='content'>" + BODY + "</div>",
    "no article element, category in the class": "<div class='story {category}'>" + BODY + "</div>",
    "deep inside": "<div>" * 70 + "<article>" + BODY + "</article>" + "</div>" * 70,
}
PAGE = ("<html><head><title>x</title></head><body class='has-sidebar'><header><a href='/'>Site</a></header><nav><ul><li>Home<li>News</ul></nav>"
        "<div class='teaser'>Read today: {other}</div>{article}<aside>More stories</aside>" + "<div class='menu'>" + "<div>" * 65 + "deep entry" + "</div>" * 66 + "<footer>About us</footer></body></html>")


def made_up_pages(markup, n):
    rng = random.Random(n)
    line = lambda k: " ".join(rng.choice(["amber", "river", "stone", "cloud", "lantern", "meadow"]) + str(rng.randrange(1000)) for _ in range(k))
    pages, texts = [], []
    for _ in range(n):
        parts = {"title": line(4), "first": line(40), "second": line(30), "category": "".join(rng.choice("abcdefghij") for _ in range(6))}
        pages.append(PAGE.format(other=line(3), article=markup.format(**parts)))
        texts.append("\n".join([parts["title"], parts["first"], parts["second"]]))
    return pages, texts


@pytest.mark.parametrize("markup", MARKUP.values(), ids=MARKUP)
def test_whole_article_and_nothing_else(markup):
    pages, texts = made_up_pages(markup, 8)
    wrapper = None
    for page in pages:
        own = wrappers.generalize(wrappers.parse(page))
        wrapper = wrappers._join(wrapper, own) if wrapper else own
    element, fixed = wrappers.main_element(wrapper)
    assert [wrappers.article_text(page, element, fixed) for page in pages] == texts


def test_odd_and_no_pages(spark):
    rows = [(1, None, None, "x"), (2, "http://a.b/c", "", None), (3, "http://a.b/c", "plain <b>text", "y"), (3, "http://a.b/c", "plain <b>text", "y")]
    schema = "page_id bigint, url string, html string, text string"
    assert [r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, schema)).orderBy("page_id").collect()] == ["", "", "plain text", "plain text"]
    assert wrappers.extract_articles(spark.createDataFrame([], schema)).count() == 0


def test_time_per_page_does_not_grow_with_the_host():
    pages, _ = made_up_pages(MARKUP["only a category as class"], 3000)
    wrapper, times = None, []
    for part in range(3):
        began = time.process_time()
        for page in pages[part * 1000 : part * 1000 + 1000]:
            own = wrappers.generalize(wrappers.parse(page))
            wrapper = wrappers._join(wrapper, own) if wrapper else own
        times.append(time.process_time() - began)
    assert times[2] < 2 * times[0]
