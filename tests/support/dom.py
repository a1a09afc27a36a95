"""A minimal DOM built on the standard library's HTML parser, used as a reference for the single-pass page parser."""

from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class Node:
    def __init__(self, tag=None, attrs=()):
        self.tag = tag
        self.attrs = {name: value or "" for name, value in attrs}
        self.children = []

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def has(self, attribute, value):
        if value is None:
            return True
        if attribute != "class":
            return self.attrs.get(attribute) == value
        classes = self.attrs.get("class", "").split()
        return " ".join(classes) == value if " " in value else value in classes

    def all(self, tag, value=None, attribute="class"):
        return [
            node
            for node in self.descendants()
            if node.tag == tag and node.has(attribute, value)
        ]

    def first(self, tag, value=None, attribute="class"):
        return next(iter(self.all(tag, value, attribute)), MISSING_NODE)


class _MissingNode(Node):
    text = None

    def __bool__(self):
        return False


MISSING_NODE = _MissingNode()


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html):
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
