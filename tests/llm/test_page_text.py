"""Main text of made-up pages."""

import pytest

from clickpath.llm import html_text

LONG = "A long sentence, with commas, about one thing and another; it goes on for a while."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # The words after an inner element of an advert are still the advert's.
        (f'<article><p>{LONG}</p><p><span class="ad"><span>Buy</span> now</span> Then more.</p></article>', [LONG, "Then more."]),
        # Names that only contain a marked word are hints.
        (f'<article><p>{LONG}</p><section id="related-work"><h2>Related work</h2><p>{LONG}</p></section></article>', [LONG, "Related work", LONG]),
        (f'<article><p>{LONG}</p><div class="social-science"><p>{LONG}</p></div></article>', [LONG, LONG]),
        (f'<article><p>{LONG}</p><ul class="related-posts"><li><a href="/">More</a></li><li>Even more</li></ul></article>', [LONG]),
        (f'<article><p>{LONG}</p></article><div id="comments"><p>{LONG}</p></div>', [LONG]),
        # An unclosed element ends with the one that holds it.
        (f'<div><div class="sidebar"><p>{LONG}</div><p>{LONG} End.</div>', [f"{LONG} End."]),
    ],
)
def test_names_and_weights_decide_together(page, text):
    assert html_text.main_text(page) == "\n\n".join(text)


def test_weights_alone_find_the_text_of_plain_pages(monkeypatch):
    links = "".join(f'<div><a href="/{i}">Page {i}</a></div>' for i in range(9))
    page = f"<body><div>{links}</div><div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div><div><span>All rights</span></div></body>"
    assert html_text.main_text(page) == "\n\n".join(["Title", LONG, "Short.", LONG])
    monkeypatch.setattr(html_text, "THRESHOLD", 0)  # every path counts as content
    assert html_text.main_text(page).startswith("Page 0")


def test_empty_table(spark):
    found = html_text.with_main_text(spark.createDataFrame([], "page_id long, html string, text int"))
    assert found.columns == ["page_id", "html", "text"] and found.isEmpty()
