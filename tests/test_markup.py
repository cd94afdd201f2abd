"""Plain pages are read in one go; they must give what the full parser gives."""

import gc

import pytest

from proplake.functions import markup

PARTS = ("links", "ld_json", "rows", "siblings", "text")
PLAIN = [
    "<!DOCTYPE html><p>a &amp; b<p class='x' class=\"y\">c</b>d<!-- <a href='/no'> -->e<br/>f",
    '<div class="w data-row-wrapper"><div><h4>Floor</h4><p>1</p></div><div><h4>Garden</div></div><div><h4>Out</h4></div>',
    '<script type="application/ld+json">{"@type": "House", "t": "</p>"}</SCRIPT ><style></style><h1>Huis</h1>',
    '<B><a href="#location">Kerkstraat 1, 9000 Gent</a></b><span>Subtype</span><!-- --><i> Villa <u> X</u></i>',
    '<article data-url="/detail/1"><a HREF="/en/detail/2?a&amp;b">x</a></article></section>tail',
]
UNUSUAL = ["<a href=x>", "<script>open", "a < b", "<!-- a -- b -->", "<![CDATA[x]]>", "<p a='1'b='2'>"]


@pytest.mark.parametrize("html", PLAIN)
def test_plain_pages_give_what_the_full_parser_gives(html, monkeypatch):
    assert markup._plain_nodes(html) is not None
    found = markup.extract(html, PARTS, ("Floor",))
    monkeypatch.setattr(markup, "_plain_nodes", lambda html: None)
    assert found == markup.extract(html, PARTS, ("Floor",))


@pytest.mark.parametrize("html", UNUSUAL)
def test_unusual_markup_goes_to_the_full_parser(html):
    assert markup._plain_nodes(f"<p>{html}</p>") is None


@pytest.mark.parametrize("html", [PLAIN[1], UNUSUAL[0] + PLAIN[1]])
def test_a_page_leaves_nothing_for_the_garbage_collector(html):
    markup.extract(html, PARTS)
    gc.collect()
    gc.disable()
    try:
        markup.extract(html, PARTS)
        assert gc.collect() == 0
    finally:
        gc.enable()
