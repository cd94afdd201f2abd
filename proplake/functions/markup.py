"""The markup pass: the one place where page HTML is read in Python.

Spark SQL has no forgiving HTML parser (its XPath functions reject unclosed
tags), and nested or sibling elements need a tree that regexes cannot give.
So each page is parsed once, on the executors, inside an ``arrow_udf`` built on
the standard library's ``html.parser``.  The pass only
*locates* strings -- link targets, script texts, label/value pairs, headings --
and returns them as a struct; every rule about which link, block or label
counts, and how values are typed, lives in Spark expressions downstream.

Parts (ask only for what a job needs; each part costs nothing when not asked):

``links``      ``a@href`` and ``article@data-url`` values in document order
``ld_json``    texts of ``script[type=application/ld+json]`` with a JSON check
``rows``       label/value rows of ``div`` elements inside ``div.data-row-wrapper``
``siblings``   text nodes equal to a known label, and the next sibling element
``text``       page text, first ``h1``, ``#location`` anchor, description meta tag

Text inside ``script``, ``style`` and comments is never page text and never
holds elements.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text, not markup.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])
_SPACE, _NAME = r"[ \t\n\r\f]", "[a-zA-Z][-a-zA-Z0-9]*"
_ATTRIBUTES = rf"""((?:{_SPACE}+[a-zA-Z][-a-zA-Z0-9:_]*(?:="[^"]*"|='[^']*')?)*+){_SPACE}*"""
#: Text and what follows it, as nearly all markup is written: an end tag, a script or style with its content, a start
#: tag, a declaration or comment.  The last group is anything else.
PLAIN_MARKUP = re.compile(
    rf"([^<]*)(?:</({_NAME}){_SPACE}*>|<(script|style){_ATTRIBUTES}>(.*?)(?i:</\s*\3\s*>)|<({_NAME}){_ATTRIBUTES}(/?)>"
    r"|(<!(?:--(?![->])(?:[^-]|-(?!-))*+--|(?:doctype|DOCTYPE)[^>]*)>)|\Z|(<.*))",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([a-zA-Z][-a-zA-Z0-9:_]*)(?:=("[^"]*"|'[^']*'))?""")
#: Pages are turned into Arrow values in groups of about so many characters, which bounds memory.
GROUP_CHARS = 2_000_000


class _Element:
    """An element; what it holds are the nodes ``at + 1`` to ``end`` of the page."""

    __slots__ = ("tag", "given", "parent", "at", "end")

    def __init__(self, tag, given, parent, at):
        self.tag = tag
        self.given = given
        self.parent = parent
        self.at = at
        self.end = at + 1

    @property
    def attrs(self):
        """The attributes, of which few are ever asked for; of repeated ones the first counts."""
        if isinstance(self.given, str):
            found = ATTRIBUTE.findall(self.given)
            self.given = {name.lower(): unescape(value[1:-1]) if value else None for name, value in reversed(found)}
        return self.given


class _Text:
    """A text node; ``hidden`` marks script and style content."""

    __slots__ = ("value", "parent", "hidden")

    def __init__(self, value, parent, hidden):
        self.value = value
        self.parent = parent
        self.hidden = hidden


def _plain_nodes(html):
    """The nodes that ``_TreeBuilder`` gives, in a fraction of its time, or None
    for a page with markup that only a full parser reads."""
    top = _Element("#document", {}, None, -1)
    stack, nodes, last, split = [top], [], None, False
    for text, closed, raw_tag, raw_attrs, raw_text, opened, attrs, empty, aside, other in PLAIN_MARKUP.findall(html):
        if text:
            if "&" in text:
                text = unescape(text)
            if last is not None and last.parent is top and not split:
                last.value += text
            else:
                last = _Text(text, top, False)
                nodes.append(last)
            split = False
        if closed:
            closed = closed.lower()
            if top.tag == closed and len(stack) > 1:
                stack.pop().end = len(nodes)
            elif any(node.tag == closed for node in stack[1:]):
                while top.tag != closed:
                    stack.pop().end = len(nodes)
                    top = stack[-1]
                stack.pop().end = len(nodes)
            top = stack[-1]
        elif opened:
            opened = opened.lower()
            node = _Element(opened, attrs, top, len(nodes))
            nodes.append(node)
            last, split = None, False
            if opened not in VOID_ELEMENTS and not empty:
                if opened in RAW_TEXT_ELEMENTS:
                    return None
                stack.append(node)
                top = node
        elif raw_tag:
            node = _Element(raw_tag, raw_attrs, top, len(nodes))
            nodes.append(node)
            last, split = None, False
            if raw_text:
                nodes.append(_Text(raw_text, node, True))
                node.end += 1
        elif aside:
            split = True
        elif other:
            return None
    for node in stack:
        node.end = len(nodes)
    return nodes


class _TreeBuilder(HTMLParser):
    """Lists a page's nodes in document order: unknown end tags are ignored, an
    end tag closes every element opened after its match, void elements stay
    empty.  Nodes know their parents but not their children, so a page's memory
    is free as soon as the page is done."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("#document", {}, None, -1)]
        self.nodes = []
        self.split_text = False

    def read(self, html):
        self.feed(html)
        self.close()
        for node in self.stack:
            node.end = len(self.nodes)
        return self.nodes

    def handle_comment(self, data):
        self.split_text = True

    def handle_decl(self, decl):
        self.split_text = True

    def handle_pi(self, data):
        self.split_text = True

    def handle_starttag(self, tag, attrs):
        node = _Element(tag, dict(reversed(attrs)), self.stack[-1], len(self.nodes))
        self.nodes.append(node)
        self.split_text = False
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self.stack.pop()

    def parse_marked_section(self, i, report=1):
        """A malformed section such as ``<![x[y]]>`` is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                for node in stack[i:]:
                    node.end = len(self.nodes)
                del stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        hidden = parent.tag in RAW_TEXT_ELEMENTS
        last = self.nodes[-1] if self.nodes else None
        if not self.split_text and isinstance(last, _Text) and last.parent is parent:
            last.value += data
        else:
            self.nodes.append(_Text(data, parent, hidden))
        self.split_text = False


def _text_of(nodes, node, strip_pieces=False):
    texts = [n.value for n in nodes[node.at + 1:node.end] if isinstance(n, _Text) and not n.hidden]
    return "".join(t.strip() for t in texts) if strip_pieces else "".join(texts)


def _first_within(node, elements, places):
    """The first of ``elements``, which begin at ``places``, that ``node`` holds."""
    i = bisect_right(places, node.at)
    return elements[i] if i < len(places) and places[i] < node.end else None


def _next_sibling_element(nodes, node):
    parent = node.parent
    if parent is None:
        return None
    for n in nodes[node.end:parent.end]:
        if isinstance(n, _Element):
            return n
    return None


def _no_number(name):
    raise ValueError(f"{name} is not JSON")


def _json_type(text):
    """The '@type' of a JSON-LD text when it is one valid JSON object with a
    string '@type', else None."""
    if text is None:
        return None
    try:
        block = json.loads(text, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(block, dict):
        return None
    kind = block.get("@type")
    return kind if isinstance(kind, str) else None


def _has_class(el, name):
    value = el.attrs.get("class")
    return value is not None and name in value.split()


def extract(html, parts, labels=(), subtype_label="Subtype", wrapper_class="data-row-wrapper"):
    """Parse one page and return a dict holding the requested parts."""
    out = {}
    if html is None:
        return None
    nodes = _plain_nodes(html)
    if nodes is None:
        nodes = _TreeBuilder().read(html)
    elements = [n for n in nodes if isinstance(n, _Element)]
    if "links" in parts:
        links = []
        for n in elements:
            if n.tag == "a" and n.attrs.get("href") is not None:
                links.append({"kind": "href", "value": n.attrs["href"]})
            elif n.tag == "article" and n.attrs.get("data-url") is not None:
                links.append({"kind": "data_url", "value": n.attrs["data-url"]})
        out["links"] = links
    if "ld_json" in parts:
        blocks = []
        for n in elements:
            if n.tag == "script" and n.attrs.get("type") == "application/ld+json":
                inside = nodes[n.at + 1:n.end]
                text = "".join(c.value for c in inside if isinstance(c, _Text) and c.parent is n) if inside else None
                blocks.append({"text": text, "block_type": _json_type(text)})
        out["ld_json"] = blocks
    if "rows" in parts:
        rows = []
        of = {tag: [n for n in elements if n.tag == tag] for tag in ("h4", "p")}
        places = {tag: [n.at for n in found] for tag, found in of.items()}
        wrapped = 0  # where the wrappers that began so far end
        for n in elements:
            if n.tag == "div":
                inside = n.at < wrapped
                if n.end > wrapped and _has_class(n, wrapper_class):
                    wrapped = n.end
                h4 = _first_within(n, of["h4"], places["h4"]) if inside else None
                if h4 is None:
                    continue
                p = _first_within(n, of["p"], places["p"])
                rows.append({
                    "label": _text_of(nodes, h4),
                    "raw": None if p is None else _text_of(nodes, p),
                    "has_p": p is not None,
                })
        out["rows"] = rows
    if "siblings" in parts:
        wanted = set(labels)
        pairs = []
        subtype_done = False
        for n in nodes:
            if not isinstance(n, _Text) or n.hidden:
                continue
            trimmed = n.value.strip()
            is_label = trimmed in wanted
            is_subtype = not subtype_done and subtype_label in n.value
            if not (is_label or is_subtype):
                continue
            sib = _next_sibling_element(nodes, n.parent)
            raw = None if sib is None else _text_of(nodes, sib, strip_pieces=True)
            if is_subtype:
                subtype_done = True
                pairs.append({"label": subtype_label, "raw": raw})
            if is_label:
                pairs.append({"label": trimmed, "raw": raw})
        out["siblings"] = pairs
    if "text" in parts:
        out["page_text"] = " ".join([n.value for n in nodes if isinstance(n, _Text) and not n.hidden])
        h1 = loc = meta = None
        for n in elements:
            if h1 is None and n.tag == "h1":
                h1 = n
            elif loc is None and n.tag == "a" and n.attrs.get("href") == "#location":
                loc = n
            elif meta is None and n.tag == "meta" and n.attrs.get("name") == "twitter:description":
                meta = n
        out["h1"] = None if h1 is None else _text_of(nodes, h1)
        out["location"] = None if loc is None else _text_of(nodes, loc)
        out["meta_description"] = None if meta is None else meta.attrs.get("content")
        out["has_meta"] = meta is not None
        out["has_meta_content"] = None if meta is None else meta.attrs.get("content") is not None
    return out


_LINK = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
_LD = T.StructType([T.StructField("text", T.StringType()), T.StructField("block_type", T.StringType())])
_ROW = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("has_p", T.BooleanType()),
])
_PAIR = T.StructType([T.StructField("label", T.StringType()), T.StructField("raw", T.StringType())])

_PART_FIELDS = {
    "links": [T.StructField("links", T.ArrayType(_LINK))],
    "ld_json": [T.StructField("ld_json", T.ArrayType(_LD))],
    "rows": [T.StructField("rows", T.ArrayType(_ROW))],
    "siblings": [T.StructField("siblings", T.ArrayType(_PAIR))],
    "text": [
        T.StructField("page_text", T.StringType()),
        T.StructField("h1", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("meta_description", T.StringType()),
        T.StructField("has_meta", T.BooleanType()),
        T.StructField("has_meta_content", T.BooleanType()),
    ],
}
PART_ORDER = ("links", "ld_json", "rows", "siblings", "text")


def markup_schema(parts) -> T.StructType:
    fields = []
    for p in PART_ORDER:
        if p in parts:
            fields.extend(_PART_FIELDS[p])
    return T.StructType(fields)


def markup(html: Column, parts, labels=(), subtype_label="Subtype") -> Column:
    """Column of the markup struct for ``html`` holding the requested parts."""
    parts = tuple(p for p in PART_ORDER if p in set(parts))
    unknown = set(parts) - set(_PART_FIELDS)
    if unknown:
        raise ValueError(f"unknown markup parts: {sorted(unknown)}")
    schema = markup_schema(parts)
    kind = to_arrow_type(schema)
    labels = tuple(labels)

    def groups(pages: pa.Array) -> Iterator[pa.Array]:
        """The markup of some pages after the other."""
        found, chars = [], 0
        for page in pages:
            html = page.as_py()
            found.append({} if html is None else extract(html, parts, labels, subtype_label))
            chars += len(html or "")
            if chars > GROUP_CHARS:
                yield pa.array(found, kind)
                found, chars = [], 0
        yield pa.array(found, kind)

    @F.arrow_udf(schema)
    def _markup(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(groups(pages)))

    return _markup(html)
