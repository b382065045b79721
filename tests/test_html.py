"""The lenient tree builder on small made-up fragments."""

from quarry.operators import html as H


def tags(node):
    return [n.tag for n in node.iter()]


def test_new_item_closes_open_item_but_not_outer_list():
    doc = H.parse("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>")
    outer = H.find(doc, "ul")
    items = [n for n in outer.children if isinstance(n, H.Node)]
    assert [i.tag for i in items] == ["li", "li"]
    assert items[0].text() == "abc" and items[1].text() == "d"


def test_block_closes_paragraph_and_end_tag_closes_inner():
    doc = H.parse("<div><p>one<p>two<div>three</div><b>x<i>y</div>after")
    ps = H.find_all(doc, "p")
    assert [p.text() for p in ps] == ["one", "two"]
    assert H.find(doc, "div").text() == "onetwothreexy"
    assert doc.children[-1] == "after"


def test_stray_end_tags_are_ignored():
    doc = H.parse("<span>a</p></li>b</span>c")
    assert H.find(doc, "span").text() == "ab"


def test_entities_and_attributes():
    doc = H.parse('<a href="/x?a=1&amp;b=2" class="c1  c2">Tom &amp; Jerry &eacute;</a>')
    a = H.find(doc, "a")
    assert a.get("href") == "/x?a=1&b=2" and a.classes() == ["c1", "c2"]
    assert a.text() == "Tom & Jerry é"
    assert H.find_all(doc, "a", cls_exact="c1  c2") == [a] and H.find_all(doc, "a", cls_exact="c1") == []


def test_void_and_self_closing_tags_take_no_children():
    doc = H.parse('<div><img src="a"><br/><span/>text</div>')
    div = H.find(doc, "div")
    assert tags(div) == ["img", "br", "span"] and div.text() == "text"
    assert H.find(doc, "img").markup() == '<img src="a"/>'


def test_script_body_stays_text():
    doc = H.parse("<p>a<script>if (x < 1) { s = '</p><li>'; }</script>b</p>")
    assert tags(doc) == ["p", "script"]
    assert H.find(doc, "p").text().startswith("a") and H.find(doc, "p").text().endswith("b")


def test_missing_page_and_missing_container():
    assert H.parse(None) is None
    assert H.links_in(None, {"tag": "ul"}, "/x") == []
    assert H.links_in(H.parse("<div><a href='/x/1'>"), {"tag": "ul"}, "/x") == []
    assert H.last_child_text(H.parse("<li class='address'>no span</li>"), {"tag": "li", "cls": "address"}, "span") is None


PIECES = ["<", ">", "</", "/>", "<!", "<!--", "-->", "<![CDATA[", "]]>", "<?", "&", "&amp;", "&#", "&#x", ";", "'",
          '"', "=", "<li", "<ul", "<p", "<a href=", "<script>", "</script>", "<div class=", "x", " ", "\n", "é",
          "\x00", "<!DOCTYPE", "</p>", "<b"]


def test_any_tag_soup_parses():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=60))
    def run(parts):
        doc = H.parse("".join(parts))
        H.links_in(doc, {"tag": "ul"}, "/")
        for n in doc.iter():
            n.markup()
            n.text()

    run()
