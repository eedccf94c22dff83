"""What site style trees cut and keep, and pages that nest deeply."""

from __future__ import annotations

import time

import pytest

from recordflow.llm import page_text

PAGES = "page_id long, url string, html string"
MENU = "<div class='a1'><ul><li>Home<li>Recipes<li>About us</ul></div>"


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_shared_headings_stay_and_unnamed_menus_go(spark, wrapper):
    def page(k: int) -> str:
        text = f"<h1>Dish {k}</h1><h2>Ingredients</h2><p>{k} eggs</p><h2>Method</h2><p>Boil for {k + 2} minutes.</p>"
        return f"<body>{MENU}<{wrapper} class='b2'>{text}</{wrapper}><div class='c3'><p>All rights reserved</p></div></body>"

    rows = [(k, f"https://cook.example/{k}", page(k)) for k in range(8)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {k: f"Dish {k}\nIngredients\n{k} eggs\nMethod\nBoil for {k + 2} minutes." for k in range(8)}


@pytest.mark.parametrize("tag", ["div", "center", "section", "blockquote"])
def test_deeply_nested_pages_take_seconds(tag):
    html = "".join(f"<{tag}>{i}</span>" for i in range(20_000)) + f"</{tag}>" * 20_000
    start = time.monotonic()
    assert page_text.main_text(html) == "\n".join(map(str, range(20_000)))
    assert len(list(page_text.page_nodes(html))) == 20_000
    assert time.monotonic() - start < 10


def test_no_pages_and_clashing_columns(spark):
    columns = PAGES + ", host string, node long, cut string, keep string, text string"
    assert page_text.extract_text(spark.createDataFrame([], columns)).count() == 0
    rows = [(1, None, "<p>a", "h", 1, "c", "k", "t"), (1, None, "<p>a", "h", 1, "c", "k", "t")]
    found = page_text.extract_text(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(r) for r in found] == [(1, None, "a")] * 2
