"""Lenient reading of stored web pages, run once per page inside Python workers.

The tree builder uses the standard library's ``html.parser``.  Unclosed
tags close implicitly (a new ``li`` closes the open one, a block element
closes an open ``p``, an end tag closes everything opened after its start
tag), void tags take no children, and entities are decoded in text and
attributes.  Script and style bodies stay raw text.

Selectors follow a common HTML-scraping convention: a class name matches
any class token, a class string with a space must equal the whole
attribute, and an element's text is all of its descendant text.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr", "keygen", "frame"}
# Elements whose start closes an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "dialog", "dir", "div", "dl",
            "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
            "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
            "table", "ul", "li", "dd", "dt"}
# Elements that bound the search for an element to close implicitly.
SCOPE = {"html", "table", "td", "th", "caption", "marquee", "object", "applet", "template", "button"}
LIST_SCOPE = SCOPE | {"ul", "ol"}
# Elements that can stand in a head; any other one, and text, ends a head left open.
IN_HEAD = {"head", "base", "basefont", "bgsound", "link", "meta", "title", "noframes", "noscript", "script", "style", "template"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: list, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str):
        for k, v in self.attrs:
            if k == name:
                return v
        return None

    def classes(self) -> list[str]:
        value = self.get("class")
        return value.split() if value else []

    def iter(self):
        """Descendants in document order (the node itself excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed(node.children))

    def text(self) -> str:
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                stack.extend(reversed(node.children))
            else:
                parts.append(node)
        return "".join(parts)

    def markup(self) -> str:
        """The element as HTML, attributes kept in source order."""
        out = []
        self._render(out)
        return "".join(out)

    def _render(self, out: list) -> None:
        attrs = "".join(f' {k}="{escape(v or "", quote=False)}"' if v is not None else f" {k}"
                        for k, v in self.attrs)
        if self.tag in VOID:
            out.append(f"<{self.tag}{attrs}/>")
            return
        out.append(f"<{self.tag}{attrs}>")
        for child in self.children:
            if isinstance(child, Node):
                child._render(out)
            else:
                out.append(escape(child, quote=False))
        out.append(f"</{self.tag}>")


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", [], None)
        self.stack = [self.root]

    def _close_to(self, tag: str, boundary: set) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close_to("head", {"template"})
        elif tag not in IN_HEAD and self.stack[-1].tag == "head":
            self.stack.pop()
        if tag in CLOSES_P:
            self._close_to("p", SCOPE)
        if tag == "li":
            self._close_to("li", LIST_SCOPE)
        elif tag in ("dd", "dt"):
            self._close_to("dd", LIST_SCOPE)
            self._close_to("dt", LIST_SCOPE)
        elif tag == "option":
            self._close_to("option", SCOPE)
        elif tag in ("td", "th"):
            self._close_to("td", {"table", "tr"})
            self._close_to("th", {"table", "tr"})
        elif tag == "tr":
            self._close_to("tr", {"table"})
        elif tag == "a":
            self._close_to("a", SCOPE)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        parent = self.stack[-1]
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag == "head" and data.strip():
            self.stack.pop()
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node | None:
    """Document tree of ``html``; None for a missing page."""
    if html is None:
        return None
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def find_all(node: Node, tag: str | None = None, cls: str | None = None,
             cls_exact: str | None = None, attr: tuple[str, str] | None = None,
             href_contains: str | None = None) -> list[Node]:
    """Matching descendants in document order."""
    out = []
    for n in node.iter():
        if tag is not None and n.tag != tag:
            continue
        if cls is not None and cls not in n.classes():
            continue
        if cls_exact is not None and n.get("class") != cls_exact:
            continue
        if attr is not None and n.get(attr[0]) != attr[1]:
            continue
        if href_contains is not None:
            href = n.get("href")
            if href is None or href_contains not in href:
                continue
        out.append(n)
    return out


def find(node: Node | None, tag: str | None = None, **kw) -> Node | None:
    if node is None:
        return None
    for n in find_all(node, tag, **kw):
        return n
    return None


def child_texts(doc: Node, parent_sel: dict, child_tag: str) -> list[str]:
    """Text of the first ``child_tag`` of every element matching ``parent_sel``;
    elements without such a child are skipped."""
    out = []
    for el in find_all(doc, **parent_sel):
        child = find(el, child_tag)
        if child is not None:
            out.append(child.text())
    return out


def last_child_text(doc: Node, parent_sel: dict, child_tag: str) -> str | None:
    """Text of the first ``child_tag`` in the *last* element matching ``parent_sel``."""
    matches = find_all(doc, **parent_sel)
    if not matches:
        return None
    child = find(matches[-1], child_tag)
    return None if child is None else child.text()


def links_in(doc: Node | None, container: dict, href_contains: str) -> list[str]:
    """``href`` of matching anchors inside the *first* ``container`` element."""
    if doc is None:
        return []
    box = find(doc, **container)
    if box is None:
        return []
    return [a.get("href") for a in find_all(box, "a", href_contains=href_contains)]
