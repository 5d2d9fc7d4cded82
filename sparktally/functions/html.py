"""Parses one HTML page into its elements, inside Spark tasks.

The standard library's tokenizer keeps script and style text as text, drops comments and decodes
character references once. On top of it this module builds the tree by the rules of the HTML
standard that matter for real pages: void elements, implied end tags, end tags that only close an
element within scope, and formatting elements such as ``a`` that were left open, which open again
in the next block. Choosing elements and reading their text is left to Spark (see
``sparktally.operators.elements``).
"""

from __future__ import annotations

from collections import Counter
from html import unescape
from html.parser import HTMLParser

# Elements that never have content (the HTML standard's void elements).
VOID = frozenset("area base br col embed hr img input link meta param source track wbr keygen".split())
# Start tags that close an open <p> (the HTML standard's list).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt listing main menu nav ol p plaintext pre section summary "
    "table ul xmp".split())
# The HTML standard's "special" elements: an unmatched end tag does not close past them.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption center col "
    "colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 "
    "h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav "
    "noembed noframes noscript object ol p param plaintext pre script section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split())
# Elements that bound the default scope.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
# Elements that bound the scope of some end tags as well, and those that only a table bounds.
SCOPE_OF = {"li": frozenset(["ol", "ul"]), "p": frozenset(["button"])}
P_SCOPE = SCOPE | SCOPE_OF["p"]
ITEM_SCOPE = SPECIAL - {"address", "div", "p"}
TABLE = frozenset("table caption tbody thead tfoot tr td th".split())
# What bounds the scope of an end tag, where it is not the default.
END_SCOPES = {tag: SCOPE | bounds for tag, bounds in SCOPE_OF.items()} | dict.fromkeys(TABLE, frozenset(["table"]))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that open again in the next block when they were left open (the standard's formatting elements).
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements that formatting from outside does not reach into.
BARRIERS = frozenset("applet marquee object template td th caption".split())
# Besides those that close an open <p>, start tags before which nothing opens again.
PLAIN = (CLOSES_P - {"xmp"}) | frozenset(
    "html head body base basefont bgsound link meta noframes script style template title caption col colgroup tbody td tfoot th thead tr "
    "param source track textarea iframe noembed".split())
# Start tags that close an open element: the tags they close and those that they do not look beyond.
IMPLIED_ENDS = {
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
    "tbody": ("tbody thead tfoot", "table"), "thead": ("tbody thead tfoot", "table"), "tfoot": ("tbody thead tfoot", "table"),
    "option": ("option", "select"), "button": ("button", ""),
}
# Elements that hold text only; in the first two, character references still count.
TEXT_ONLY = ("title", "textarea", "xmp", "iframe", "noembed", "noframes")
SPACE = " \t\n\r\f"
TO_BLANKS = str.maketrans(dict.fromkeys(SPACE, " "))


class Node:
    """An element: tag, attributes, children (nodes and text), parent, and whether it is still open."""

    __slots__ = ("tag", "attrs", "children", "parent", "open")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.children, self.parent, self.open = tag, attrs, [], None, False

    def take(self, child: Node) -> None:
        """Makes ``child`` the last child, wherever it was before."""
        if child.parent is not None:
            child.parent.children.remove(child)
        child.parent = self
        self.children.append(child)


class _Builder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (*HTMLParser.CDATA_CONTENT_ELEMENTS, *TEXT_ONLY)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]
        # How many elements of each tag are open, so that most searches of the stack end at once.
        self.open_tags: Counter = Counter()
        # Formatting elements that may have to open again; None stands for a barrier.
        self.formatting: list[Node | None] = []

    def _push(self, node: Node, at: int | None = None) -> None:
        self.stack.insert(len(self.stack) if at is None else at, node)
        node.open = True
        self.open_tags[node.tag] += 1

    def _close(self, at: int = -1) -> Node:
        node = self.stack.pop(at)
        node.open = False
        self.open_tags[node.tag] -= 1
        if node.tag in BARRIERS:
            while self.formatting and self.formatting.pop() is not None:
                pass
        return node

    def _close_through(self, tags: frozenset | tuple) -> None:
        while self._close().tag not in tags:
            pass

    def _in_scope(self, tags: frozenset | tuple, bounds: frozenset | tuple = SCOPE) -> bool:
        for tag in tags:
            if self.open_tags.get(tag):
                break
        else:
            return False
        for node in reversed(self.stack):
            if node.tag in tags:
                return True
            if node.tag in bounds:
                return False
        return False

    def _insert(self, tag: str, attrs: dict[str, str]) -> Node:
        node = Node(tag, attrs)
        self.stack[-1].take(node)
        if tag not in VOID:
            self._push(node)
        return node

    def _unclosed(self) -> list[Node]:
        """Formatting elements since the last barrier."""
        since = next((i for i in range(len(self.formatting), 0, -1) if self.formatting[i - 1] is None), 0)
        return self.formatting[since:]

    def _reopen(self) -> None:
        """Opens formatting elements again that a block closed on their behalf."""
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and not self.formatting[at - 1].open:
            at -= 1
        for i in range(at, len(self.formatting)):
            self.formatting[i] = self._insert(self.formatting[i].tag, self.formatting[i].attrs)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body") and self.open_tags[tag]:
            return
        if tag in CLOSES_P and self._in_scope(("p",), P_SCOPE):
            self._close_through(("p",))
        if tag in ("li", "dd", "dt"):
            closes = ("li",) if tag == "li" else ("dd", "dt")
            if self._in_scope(closes, ITEM_SCOPE):
                self._close_through(closes)
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._close()
        elif tag in IMPLIED_ENDS:
            closes, bound = IMPLIED_ENDS[tag]
            if self._in_scope(tuple(closes.split()), (bound,) if bound else SCOPE):
                self._close_through(tuple(closes.split()))
        elif tag == "a" and any(n.tag == "a" for n in self._unclosed()):
            self._end_formatting("a")
        if tag not in PLAIN:
            self._reopen()
        own: dict[str, str] = {}
        for name, value in attrs:  # of equal attributes the first counts
            own.setdefault(name, value or "")
        node = self._insert(tag, own)
        if tag in FORMATTING:
            same = [n for n in self._unclosed() if n.tag == tag and n.attrs == own]
            if len(same) == 3:
                self.formatting.remove(same[0])
            self.formatting.append(node)
        elif tag in BARRIERS:
            self.formatting.append(None)

    def handle_startendtag(self, tag, attrs):
        # A self-closing flag only matters for void elements in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID or tag in ("html", "body"):
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
        elif tag not in SPECIAL:
            self._end_other(tag)
        else:
            tags = HEADINGS if tag in HEADINGS else (tag,)
            if self._in_scope(tags, END_SCOPES.get(tag, SCOPE)):
                self._close_through(tags)
            elif tag == "p":
                self._insert("p", {})
                self._close()

    def _end_other(self, tag: str) -> None:
        if self._in_scope((tag,), SPECIAL):
            self._close_through((tag,))

    def _end_formatting(self, tag: str) -> None:
        """Ends a formatting element; blocks inside it move out and take a copy of it along."""
        for _ in range(8):
            ended = next((n for n in reversed(self._unclosed()) if n.tag == tag), None)
            if ended is None:
                self._end_other(tag)
                return
            if not ended.open:
                self.formatting.remove(ended)
                return
            at = self.stack.index(ended)
            if any(n.tag in SCOPE for n in self.stack[at + 1:]):
                return
            block = next((n for n in self.stack[at + 1:] if n.tag in SPECIAL), None)
            if block is None:
                while self._close() is not ended:
                    pass
                self.formatting.remove(ended)
                return
            outside, moved, place = self.stack[at - 1], block, self.formatting.index(ended)
            # Open elements between the two are copied around the block (the nearest three) or end here.
            for depth, i in enumerate(range(self.stack.index(block) - 1, at, -1), 1):
                node = self.stack[i]
                if node not in self.formatting or depth > 3:
                    if node in self.formatting:
                        place -= self.formatting.index(node) < place
                        self.formatting.remove(node)
                    self._close(i)
                    continue
                copy = Node(node.tag, node.attrs)
                self.formatting[self.formatting.index(node)] = copy
                self._close(i)
                self._push(copy, i)
                if moved is block:
                    place = self.formatting.index(copy) + 1
                copy.take(moved)
                moved = copy
            outside.take(moved)
            copy = Node(ended.tag, ended.attrs)
            copy.children, block.children = block.children, []
            for child in copy.children:
                if isinstance(child, Node):
                    child.parent = copy
            block.take(copy)
            self.formatting.insert(place, copy)
            self.formatting.remove(ended)
            self._close(at)
            self._push(copy, self.stack.index(block) + 1)

    def handle_data(self, data):
        if self.cdata_elem is None and (self.stack[-1].tag not in ("table", "tbody", "thead", "tfoot", "tr") or data.strip(SPACE)):
            self._reopen()
        self.stack[-1].children.append(unescape(data) if self.cdata_elem in TEXT_ONLY[:2] else data)


def parse(html: str | None) -> Node:
    """The document tree of ``html`` (never fails; truncated input leaves elements open)."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def classes(node: Node) -> list[str]:
    """Distinct class names in the order of the attribute, which only the five HTML spaces separate."""
    return list(dict.fromkeys(node.attrs.get("class", "").translate(TO_BLANKS).split(" ")))


def outline(html: str | None) -> tuple[list[dict], list[str]]:
    """Elements and pieces of text of a page, both in document order.

    An element has its ``tag``, ``classes`` and ``attributes``, the number of its ``last``
    descendant (its own without any; elements count from 0), and the range of its text:
    the pieces from ``first_text`` up to, but without, ``end_text``.
    """
    elements: list[dict] = []
    texts: list[str] = []
    left: list = parse(html).children[::-1]
    while left:
        node = left.pop()
        if isinstance(node, str):
            texts.append(node)
        elif isinstance(node, int):
            element = elements[node]
            element["last"], element["end_text"] = len(elements) - 1, len(texts)
        else:
            left += [len(elements), *reversed(node.children)]
            elements.append({"tag": node.tag, "classes": [c for c in classes(node) if c], "attributes": list(node.attrs.items()),
                             "first_text": len(texts)})
    return elements, texts
