"""A lenient HTML tree builder that infers omitted tags and resolves element visibility.

Follows the parsing and rendering sections of the HTML standard where they affect text placement.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple

# Elements nested deeper than this become siblings instead, as they do in browsers.
MAX_DEPTH = 128


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
BLOCKS = (HEADINGS | LISTS | PREFORMATTED - {"textarea"}) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li main nav p search section summary table"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_TABLE_CONTAINER_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPE_BOUNDARY_TAGS = CELLS | _tag_set("button caption object table template")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_BOUNDARY_TAGS | LISTS),
    "dd": ({"dd", "dt"}, _SCOPE_BOUNDARY_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE_BOUNDARY_TAGS | {"dl"}),
    "option": ({"option"}, _SCOPE_BOUNDARY_TAGS),
    "optgroup": ({"option", "optgroup"}, _SCOPE_BOUNDARY_TAGS),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "a": ({"a"}, _SCOPE_BOUNDARY_TAGS | BLOCKS),
}

# Matches a comment, tag or declaration. Unclosed markup consumes the rest of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]+)(\s*+!\s*+important)?"
)
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_OVERLONG_NUMBER = re.compile(r"&#0*+\d{9,}+;?")

# CSS specificity weights for each selector component and for inline ``style`` attributes.
_BY_TAG = 1
_BY_CLASS = 10
_BY_ID = 100
_INLINE = 1000


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that compares greater takes precedence."""

    important: bool
    specificity: int
    order: int
    name: str
    value: str


_HIDDEN_BY_ATTRIBUTE = _Declaration(False, _BY_CLASS, -1, "display", "none")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def child_elements(self, tags: Collection[str]) -> list["Element"]:
        return [
            child
            for child in self.children
            if isinstance(child, Element) and child.tag in tags
        ]


class Page:
    """A parsed HTML page with a ``body`` and ``title``. Accepts any input string."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.title: str | None = None
        self._open = [self.body]
        self._sheet: dict[str, dict[str, _Declaration]] = {}
        self._order = count()
        self._read(
            html.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the element's own ``display``, ``visibility`` and ``white-space`` values, where set.

        Rules for ``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id`` and the ``style`` attribute follow the CSS
        cascade: importance, then specificity, then source order. Fallback content (e.g. in ``video``) is always hidden.
        """
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return {"display": "none"}
        declarations = (
            self._declarations(attributes["style"], _INLINE)
            if "style" in attributes
            else []
        )
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            declarations.append(_HIDDEN_BY_ATTRIBUTE)
        for selector in _matching_selectors(element) if self._sheet else ():
            declarations += self._sheet.get(selector, {}).values()
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }

    def _declarations(self, text: str, specificity: int = 0) -> list[_Declaration]:
        """Parse a CSS block and return the highest-precedence declaration for each property."""
        matches = _DECLARATION.findall(text.lower())
        ranked = sorted(
            _Declaration(bool(important), specificity, next(self._order), *pair)
            for *pair, important in matches
        )
        return list({declaration.name: declaration for declaration in ranked}.values())

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(_decode_entities(html[position : match.start()]))
            position = match.end()
            is_end_tag, name, attributes = match.groups()
            if not name:
                continue
            tag = name.lower()
            if is_end_tag:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                content = html[position : end_match.start() if end_match else None]
                self._add_raw_text(tag, content)
                position += len(content)
        self._add_text(_decode_entities(html[position:]))

    def _start(self, tag: str, attribute_text: str) -> None:
        matches = _ATTRIBUTE.findall(attribute_text) if attribute_text else ()
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in reversed(matches)}
        )
        if tag in ("html", "body"):
            self.body.attributes |= element.attributes
        elif tag in _TABLE_PARTS:
            self._start_table_part(element)
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCKS:
                self._close(("p",), _SCOPE_BOUNDARY_TAGS)
            if tag in HEADINGS and self._open[-1].tag in HEADINGS:
                self._open.pop()
            if tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS:
                self._close(("table",), ())
            is_empty = tag in _VOID_TAGS or (
                attribute_text.endswith("/") and self._is_foreign(tag)
            )
            if (
                not is_empty
                and tag not in _RAW_TEXT_TAGS
                and len(self._open) >= MAX_DEPTH
            ):
                del self._open[MAX_DEPTH - 1 :]
            self._add(element)
            if not is_empty:
                self._open.append(element)

    def _start_table_part(self, element: Element) -> None:
        """Close the open cell or row and insert any implied row or row group. The tag is ignored outside a table."""
        table_depth = self._find(("table",), ("template",))
        if not table_depth:
            return
        parents = (ROW_GROUPS, {"tr"})[
            : 2 if element.tag in CELLS else 1 if element.tag == "tr" else 0
        ]
        for depth, (allowed_tags, implied_tag) in enumerate(
            zip(parents, ("tbody", "tr")), start=table_depth + 1
        ):
            if depth == len(self._open) or self._open[depth].tag not in allowed_tags:
                self._open_at(depth, Element(implied_tag))
        self._open_at(table_depth + 1 + len(parents), element)

    def _open_at(self, depth: int, element: Element) -> None:
        self._open[depth - 1].children.append(element)
        self._open[depth:] = [element]

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag and tag != "body":
            self._open.pop()
        elif tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), ("table", "template"))
        elif tag == "br" or (
            tag == "p" and not self._find(("p",), _SCOPE_BOUNDARY_TAGS)
        ):
            self._add(Element(tag))
        elif tag in BLOCKS or tag in _SCOPE_BOUNDARY_TAGS or tag in _HIDDEN_TAGS:
            self._close(
                HEADINGS if tag in HEADINGS else (tag,),
                () if tag == "template" else _SCOPE_BOUNDARY_TAGS,
            )
        elif depth := self._find((tag,), _SCOPE_BOUNDARY_TAGS):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Close an inline element. A nested block stays open, and its existing content keeps the element's style."""
        inline, *descendants = self._open[depth:]
        del self._open[depth:]
        block_index = next(
            (
                index
                for index, element in enumerate(descendants)
                if element.tag in BLOCKS
            ),
            None,
        )
        if block_index is not None:
            block = descendants[block_index]
            [inline, *descendants][block_index].children.pop()
            if self.style_of(inline):
                block.children = [
                    Element(inline.tag, inline.attributes, block.children)
                ]
                del descendants[block_index + 1 :]
            self._add(block)
            self._open += descendants[block_index:]

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost matching open element, or 0 if a boundary or the body is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]

    def _is_foreign(self, tag: str) -> bool:
        return tag in ("svg", "math") or self._find(("svg", "math"), ()) > 0

    def _add(self, node: Element | str) -> None:
        """Append to the current element. Nodes between table cells are inserted before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_CONTAINER_TAGS:
            self._open[self._find(("table",), ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in PREFORMATTED and not parent.children:
            text = text.removeprefix("\n")
        if text:
            self._add(text)

    def _add_raw_text(self, tag: str, content: str) -> None:
        if tag == "style":
            self._read_style_sheet(content)
        elif tag == "title" and self.title is None and not self._is_foreign(tag):
            self.title = " ".join(_decode_entities(content).split())
        elif tag in PREFORMATTED:
            self._add_text(_decode_entities(content) if tag == "textarea" else content)

    def _read_style_sheet(self, css: str) -> None:
        """Register the CSS rules that apply to all screens, skipping those nested in at-rules such as ``@media``."""
        if self._open[-1].attributes.get("media", "all") not in ("all", "screen"):
            return
        depth = 0
        for rule in _STYLE_COMMENT.sub("", css).split("}"):
            *preludes, declarations = rule.split("{")
            if (
                not depth
                and len(preludes) == 1
                and (style := self._declarations(declarations))
            ):
                for selector in preludes[0].rpartition(";")[2].split(","):
                    self._add_rule(selector.strip(), style)
            depth = max(depth + len(preludes) - 1, 0)

    def _add_rule(self, selector: str, style: list[_Declaration]) -> None:
        tag, qualifier = re.fullmatch(r"([^.#]*)(.*)", selector, re.DOTALL).groups()
        specificity = (
            _BY_TAG * bool(tag) + {".": _BY_CLASS, "#": _BY_ID, "": 0}[qualifier[:1]]
        )
        by_property = self._sheet.setdefault(tag.lower() + qualifier, {})
        for declaration in style:
            candidate = declaration._replace(specificity=specificity)
            by_property[candidate.name] = max(
                candidate, by_property.get(candidate.name, candidate)
            )


def _matching_selectors(element: Element) -> Iterator[str]:
    """Yield every selector matching the element that has at most a tag and one class or id."""
    yield element.tag
    for prefix, attribute in ((".", "class"), ("#", "id")):
        for name in element.attributes.get(attribute, "").split():
            yield from (prefix + name, element.tag + prefix + name)


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Overlong numeric references are replaced before they reach ``int``."""
    if "&#" in text:
        text = re.sub(r"&#0{2,}", "&#0", _OVERLONG_NUMBER.sub("\ufffd", text))
    return unescape(text)
